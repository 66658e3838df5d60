"""Reports over the ``documents`` table of a source folder, one function per report.

Every function takes the session and the folder and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm import (
    decontamination, filter_audit, language, mixing, near_duplicates, personal_data, piece_codec, quality_rules, repeated_text,
    scoring, sharding, source_divergence, token_totals,
)
from silverline.session import scratch_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the file of the vocabulary, or set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def _draw(buckets: int):
    """Stable bucket of a document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate class of every document: three-word shingles, similarity from 0.85."""
    return near_duplicates.near_duplicate_classes(
        _table(spark, source_dir, "documents"), shingle_words=3, percent=85)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words inside 13-word benchmark passages and the items they come from."""
    found = decontamination.judge_contamination(decontamination.find_passages(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"), "contaminated", "spans")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the table is held out of the fit."""
    docs = _table(spark, source_dir, "documents")
    model = language.fit_language_model(docs.where(_draw(4) != 2))
    found = language.predict_languages(docs, model)
    return found.select("doc_id", (_draw(4) == 2).alias("held_out"), "lang_pred", "score")


def label_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """(doc_id, domain) of the labelled documents: toxic, or else good or poor by quality."""
    return _table(spark, source_dir, "labels").select("doc_id", F.expr(
        "case when toxic = 1 then 'toxic' when quality = 1 then 'good' when quality = 0 then 'poor' end").alias("domain"))


#: Token shares of the training mix; good text is used whole, poor text up to its share.
MIX = {"good": 0.95, "poor": 0.05, "toxic": 0.0}


def mixing_rates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Domain probabilities and rate of each document for the training mix."""
    model = mixing.fit_domains(docs, label_domains(spark, source_dir))
    predicted = mixing.predict_domains(docs, model).checkpoint()
    return mixing.mix_to_targets(predicted, model.domains, MIX)


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate of every document for a mix of all good text and up to 5 % poor text, without toxic text."""
    return mixing_rates(spark, _table(spark, source_dir, "documents"), source_dir)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, equal texts together where possible."""
    docs = _table(spark, source_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    found = sharding.balanced_shards(docs.select("doc_id"), sharding.equal_text_links(docs), 24)
    return facts.join(found.withColumnRenamed("id", "doc_id"), "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return quality_rules.judge_quality(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "char_distance", "word_distance")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts of plain finds, and all places."""
    found = personal_data.find_personal_data(_table(spark, source_dir, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(plain) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(F.array_join(F.transform(plain, place), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", place), ",").alias("spans"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document; a tenth of the table is held out of the model."""
    found = scoring.score_documents(
        _table(spark, source_dir, "documents"), learn="crc32(cast(cast(doc_id as string) as binary)) % 10 <> 0")
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier."""
    found = repeated_text.remove_repeated_text(_table(spark, source_dir, "documents"), with_text=False)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256", "spans")


def source_token_totals(spark: SparkSession, source_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Documents and tokens by source and language after moving from word counts to byte-pair tokens.

    The first batch adds all documents with their word counts; the second replaces
    those by tokens of ``ranks_file``, which defaults to the byte-level vocabulary in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    ranks_file = ranks_file or _tokenizer_file("byte_bpe_50k.tiktoken")
    docs = _table(spark, source_dir, "documents").select("source", "lang", "text")
    words = token_totals.count_tokens(docs)
    ledger = token_totals.TokenTotals(spark, scratch_dir(spark, "token-totals"))
    ledger.commit("words", added=words)
    ledger.commit("byte-pairs", added=token_totals.count_tokens(docs, ranks_file), removed=words)
    return ledger.totals()


def document_pieces(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count and checksums of every document's tokens and of the text that they decode to.

    ``model_file`` defaults to the 32,000-piece vocabulary in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or _tokenizer_file("piece_bpe_32k.model")
    encoded = piece_codec.encode_texts(_table(spark, source_dir, "documents"), model_file)
    return piece_codec.decode_texts(encoded, model_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def source_word_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the word use of the sources of a language lies apart, and the terms that set each source off."""
    return source_divergence.compare_sources(_table(spark, source_dir, "documents"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of five document filters removes per source, for every order of applying them."""
    return filter_audit.audit_filters(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
