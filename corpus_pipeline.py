"""Prepares a training corpus from a ``documents`` table in five stages.

Each stage works on all documents that the stage before kept, is written as Parquet
and read again. The first four return the columns of ``documents``; the last adds the
shard and the place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm import decontamination, language, mixing, near_duplicates, queries, sharding
from silverline.session import scratch_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any language and fills in missing language labels.

    Without any label there is nothing to learn from: all texts with a letter stay, unlabelled.
    """
    model = language.fit_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    found = language.predict_languages(rows, model, carry=("row",))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(
        *[F.coalesce("row.lang", "lang_pred").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate class."""
    return near_duplicates.keep_one_per_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more comes from benchmark passages."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.judge_contamination(decontamination.find_passages(docs, benchmark))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents by the rates of the training mix, which has no room for toxic text."""
    return mixing.draw_by_rate(docs, queries.mixing_rates(spark, docs, sf_dir)).select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds shard and slot: 24 shards of equal row counts, with documents that share a rare line together."""
    return sharding.shard_documents(docs, links=sharding.shared_line_links(docs))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("domain mixing", mix_domains),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; stage outputs lie in the shared folder."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
