"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of inserted, deleted and recounted documents is reduced to one signed sum for
each group and committed under its own id. A batch appears in one rename, and an id
that was committed before changes nothing, so a failed or repeated job is safe to run
again. Totals are sums over the committed batches.
"""

from __future__ import annotations

import base64
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.session import new_run_id
from silverline.sources.tables import list_children, path_exists, rename_path

GROUP = ("source", "lang", "tokenizer")

#: How the byte-pair vocabulary of a .tiktoken file splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def count_tokens(docs: DataFrame, ranks_file: str | None = None, tokenizer: str | None = None,
                 text_col: str = "text") -> DataFrame:
    """``docs`` with the columns tokenizer and n_tokens in place of the text.

    ``ranks_file`` is a .tiktoken vocabulary, read once by this process and sent to the
    tasks; without one, words parted by white space are counted. ``tokenizer`` names the
    version and defaults to the file's name, or ``words``. A NULL text has no tokens.
    Columns of ``docs`` named tokenizer or n_tokens are replaced.
    """
    name = tokenizer or (os.path.basename(ranks_file).removesuffix(".tiktoken") if ranks_file else "words")
    rest = docs.drop("tokenizer", "n_tokens", text_col)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    if ranks_file is None:
        words = F.filter(F.split(text, "[ \t-\r]+"), lambda w: w != "")
        return docs.select(*rest.columns, F.lit(name).alias("tokenizer"), F.size(words).cast("long").alias("n_tokens"))
    with open(ranks_file, "rb") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(
            {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})
    names = [*rest.columns, "tokenizer", "n_tokens"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)

    def count(batches):
        import tiktoken

        encoding = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})
        for batch in batches:
            n = pa.array([len(encoding.encode_ordinary(t)) for t in batch.column(batch.num_columns - 1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([name] * batch.num_rows, pa.string()), n],
                names=names)

    return docs.select(*rest.columns, text.alias("_text")).mapInArrow(
        count, f"{fields}{', ' if fields else ''}tokenizer string, n_tokens bigint")


class TokenTotals:
    """Additive totals in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def commit(self, batch_id: str, added: DataFrame | None = None, removed: DataFrame | None = None) -> bool:
        """Commit one batch; False if its id was committed before.

        Both inputs have source, lang, tokenizer and n_tokens, one row per document.
        A recounted document is in both, with its old count in ``removed``.
        """
        place = f"{self.folder}/committed/{batch_id}"
        if path_exists(self.spark, place):
            return False
        signed = [rows.select(*GROUP, F.lit(sign).alias("n_docs"), (sign * F.col("n_tokens")).alias("n_tokens"))
                  for rows, sign in ((added, 1), (removed, -1)) if rows is not None]
        if not signed:
            raise ValueError("a batch needs added or removed rows")
        changes = signed[0] if len(signed) == 1 else signed[0].union(signed[1])
        draft = f"{self.folder}/drafts/{batch_id}-{new_run_id()}"
        changes.groupBy(*GROUP).agg(F.sum("n_docs").cast("long").alias("n_docs"),
                                    F.sum("n_tokens").cast("long").alias("n_tokens")).write.parquet(draft)
        return rename_path(self.spark, draft, place)

    def totals(self) -> DataFrame:
        """Documents and tokens of each group; groups that came to nothing are left out."""
        batches = [f"{self.folder}/committed/{name}" for name in list_children(self.spark, f"{self.folder}/committed")]
        schema = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
        rows = self.spark.read.schema(schema).parquet(*batches) if batches else self.spark.createDataFrame([], schema)
        return rows.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where(
            "n_docs != 0 or n_tokens != 0")
