"""Shows how document filters interact: what each one removes in every order of applying them.

A document is described by the set of filters that it fails, so a source has at most
32 kinds of documents. Each kind is folded over all 120 orders of the five filters, and
the results are added up place by place. The texts are read once.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: SQL conditions under which a text fails; ``words`` are its parts between white space.
TEXT_FILTERS = {
    "A": "size(words) < 50",
    "B": "100 * cast(size(array_distinct(words)) as bigint) < 65 * cast(size(words) as bigint)",
    "C": "100 * cast(regexp_count(text, '[A-Z]') as bigint) > 5 * cast(char_length(text) as bigint)",
    "D": "text rlike '[#$%&*|]'",
}
#: The filter that every copy but the one with the smallest id fails.
COPIES = "E"
FILTERS = "".join(TEXT_FILTERS) + COPIES

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source") -> DataFrame:
    """(part, failed, n, n_good, n_toxic): documents of each source by the set of filters they fail, as bits."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    words = texts.withColumn("words", F.expr(r"array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '')"))
    bits = " + ".join(f"if({fails}, {1 << k}, 0)" for k, fails in enumerate(TEXT_FILTERS.values()))
    judged = words.select("id", "part", F.expr(bits).alias("failed"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"))
    marks = labels.where("quality = 1 or toxic = 1").groupBy(F.col("doc_id").alias("id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    kind = ["part", "failed", "good", "toxic"]
    facts = judged.join(marks, "id", "left").fillna(False, ["good", "toxic"])
    # all documents by kind, and the first document of each text, in one aggregate
    counted = facts.groupingSets([kind, ["digest"]], "digest", *kind).agg(
        F.grouping("digest").alias("by_kind"), F.count("*").alias("n"), F.min(F.struct("id", *kind)).alias("first"))
    kinds = counted.select(
        *[F.when(F.col("by_kind") == 1, F.col(c)).otherwise(F.col("first")[c]).alias(c) for c in kind],
        F.when(F.col("by_kind") == 1, F.col("n")).otherwise(0).alias("n_all"), (1 - F.col("by_kind")).alias("n_first"),
    ).groupBy(*kind).agg(F.sum("n_all").alias("n_all"), F.sum("n_first").alias("n_first"))
    copy = 1 << FILTERS.index(COPIES)
    split = kinds.select(*kind, F.inline(F.array(
        F.struct(F.lit(0).alias("copy"), F.col("n_first").alias("n")),
        F.struct(F.lit(copy).alias("copy"), (F.col("n_all") - F.col("n_first")).alias("n")))))
    return split.groupBy("part", (F.col("failed") + F.col("copy")).alias("failed")).agg(
        F.sum("n").alias("n"), F.sum(F.expr("if(good, n, 0)")).alias("n_good"), F.sum(F.expr("if(toxic, n, 0)")).alias("n_toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source") -> DataFrame:
    """One row per source, order of the five filters and step, with counts of documents.

    ``kept`` pass all filters up to this step, ``removed`` fail this one first,
    ``redundant`` fail it but were removed earlier, ``unique_fails`` fail no other.
    ``good_lost`` and ``toxic_lost`` are the removed ones that ``labels`` calls so, and
    ``shapley`` is what the filter removes in all orders together. A NULL text or source
    is an empty one. Rows that share an id and a text count as copies of each other.
    """
    orders = list(permutations(range(len(FILTERS))))
    bits = "array(" + ", ".join("array(" + ", ".join(str(1 << k) for k in o) + ")" for o in orders) + ")"
    steps = f"""flatten(transform({bits}, filters -> aggregate(filters,
        named_struct('before', 0, 'steps', cast(array() as array<struct<{', '.join(f'{c}: bigint' for c in COUNTS)}>>)),
        (done, f) -> named_struct('before', done.before | f, 'steps', array_append(done.steps, named_struct(
            'kept', if(failed & (done.before | f) = 0, n, 0L),
            'removed', if(failed & (done.before | f) = f, n, 0L),
            'redundant', if(failed & f <> 0 and failed & done.before <> 0, n, 0L),
            'unique_fails', if(failed = f, n, 0L),
            'good_lost', if(failed & (done.before | f) = f, n_good, 0L),
            'toxic_lost', if(failed & (done.before | f) = f, n_toxic, 0L),
            'shapley', if(failed & f <> 0, n * {len(orders)} div bit_count(failed), 0L)))),
        done -> done.steps)))"""
    places = failed_filters(docs, labels, id_col, text_col, source_col).select("part", F.posexplode(F.expr(steps)).alias("place", "step"))
    total = places.groupBy("part", "place").agg(*[F.sum(F.col("step")[c]).alias(c) for c in COUNTS])
    names = F.array(*[F.lit("".join(FILTERS[k] for k in o)) for o in orders])
    size = len(FILTERS)
    return total.select("part", F.get(names, F.floor(F.col("place") / size).cast("int")).alias("filter_order"),
                        (F.col("place") % size + 1).cast("int").alias("step"), *COUNTS)
