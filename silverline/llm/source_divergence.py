"""Compares the word use of the sources of each language.

Terms travel as 64-bit digests; their text stays behind in the table that the one pass
over the documents writes. The smallest and the largest text of each digest show where
two terms share one, and those are told apart by a number. Text is joined back for the
few terms that are reported.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.llm.hashing import slices, span_hashes
from silverline.session import scratch_dir

#: Bytes of terms: ASCII letters and everything outside ASCII.
_TERM_BYTES = np.zeros(256, dtype=bool)
_TERM_BYTES[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

SLICE_BYTES = 8 << 20
#: Terms that one task compares at a time, and most numbers in one of its matrices.
TERMS_PER_GROUP = 1 << 13
_CELLS = 1 << 20

_SCALE_STEPS = 3  # a share of one is 1000 to this power


def _count_terms(lang: np.ndarray, texts, digest_bits: int) -> tuple[np.ndarray, ...]:
    """(group, term, occurrences, documents) per group and distinct term, then the terms and their digests."""
    inside = _TERM_BYTES[texts.data]
    edges = np.zeros(len(inside) + 1, dtype=bool)
    edges[texts.bounds[:-1]] = True
    first = inside & (edges[:-1] | ~np.concatenate(([False], inside[:-1])))
    body = _LOWER[texts.data[inside]]
    start = np.flatnonzero(first)
    bounds = np.append(np.flatnonzero(first[inside]), len(body)).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(bounds), pa.py_buffer(body)])
    coded = words.dictionary_encode()
    terms, code = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    size = max(1, len(terms))
    doc = np.searchsorted(texts.bounds, start, side="right") - 1
    in_doc, times = np.unique(doc * size + code, return_counts=True)
    found, place = np.unique(lang[in_doc // size] * size + in_doc % size, return_inverse=True)
    ends = np.cumsum(pc.binary_length(terms).to_numpy())
    digests = span_hashes(np.frombuffer(b"".join(terms.to_pylist()), np.uint8), np.concatenate(([0], ends[:-1])).astype(np.int64), ends)
    return (found // size, found % size, np.bincount(place, times, len(found)).astype(np.int64),
            np.bincount(place, minlength=len(found)), terms.cast(pa.large_string()), (digests >> np.uint64(64 - digest_bits)).view(np.int64))


def count_terms(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """(lang, source, digest, n, docs, term): partial counts of each term, for ``docs`` of (text, lang, source)."""
    def count(batches):
        for batch in batches:
            codes = [batch.column(k).dictionary_encode() for k in (1, 2)]
            size = max(1, len(codes[1].dictionary))
            groups, group = np.unique(codes[0].indices.to_numpy().astype(np.int64) * size + codes[1].indices.to_numpy(), return_inverse=True)
            for texts in slices(batch.column(0), SLICE_BYTES):
                own, term, n, n_docs, terms, digests = _count_terms(group[texts.first_row:texts.first_row + len(texts)], texts, digest_bits)
                yield pa.RecordBatch.from_arrays([
                    codes[0].dictionary.take(pa.array(groups[own] // size)), codes[1].dictionary.take(pa.array(groups[own] % size)),
                    pa.array(digests[term]), pa.array(n), pa.array(n_docs), terms.take(pa.array(term)).cast(pa.string())],
                    names=["lang", "source", "digest", "n", "docs", "term"])

    return docs.select("text", "lang", "source").mapInArrow(
        count, "lang string, source string, digest bigint, n bigint, docs bigint, term string")


def _shares(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * counts / whole), by long division, exact for whole numbers up to 9 * 10^15."""
    share, rest = np.zeros_like(counts), counts
    for _ in range(_SCALE_STEPS):
        rest = rest * 1000
        share, rest = share * 1000 + rest // whole, rest % whole
    return share + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(terms: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """Distances of some terms between all sources of one language, and the best terms of each source.

    ``terms`` has one row per term with an array of (source, n); ``groups`` has the sources.
    """
    groups = groups.sort_by("source")
    names = groups["source"].combine_chunks()
    n_kept, size = groups["vocabulary"][0].as_py(), len(names)
    whole = groups["total"].to_numpy() + 2 * n_kept
    all_sources = whole.sum() - 2 * n_kept * (size - 1)
    lists = terms["found"].combine_chunks()
    source = pc.index_in(pc.struct_field(lists.flatten(), "source"), names).to_numpy()
    times = pc.struct_field(lists.flatten(), "n").to_numpy()
    owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    sums, best = np.zeros((size, size), np.int64), []
    step = max(1, _CELLS // size)
    for low in range(0, len(lists), step):
        own = slice(*np.searchsorted(owner, [low, low + step]))
        counts = np.zeros((size, min(step, len(lists) - low)), np.int64)
        counts[source[own], owner[own] - low] = times[own]
        p = _shares(counts + 2, whole[:, None])
        for k in range(size - 1):
            sums[k, k + 1:] += _distance(p[k], p[k + 1:]).sum(axis=1)
        q = _shares(counts.sum(axis=0) + 2, all_sources)
        value = np.where((counts > 0) & (p > q), _distance(p, q), -1)
        if value.shape[1] > top:
            limit = -np.partition(-value, top - 1, axis=1)[:, top - 1]
            value = np.where(value >= limit[:, None], value, -1)
        k, t = np.nonzero(value >= 0)
        best.append((k, t + low, value[k, t]))
    sums += sums.T
    one, other = np.nonzero(~np.eye(size, dtype=bool))
    k, t, value = (np.concatenate(x) for x in zip(*best)) if best else (np.zeros(0, np.int64),) * 3
    pairs, found = pa.nulls(len(one), pa.int64()), pa.nulls(len(k), pa.string())
    return pa.table({
        "lang": pa.array([groups["lang"][0].as_py()] * (len(one) + len(k)), pa.string()),
        "source": pa.chunked_array([names.take(pa.array(one)), names.take(pa.array(k))]),
        "other": pa.chunked_array([names.take(pa.array(other)), found]),
        "digest": pa.chunked_array([pairs, terms["digest"].combine_chunks().take(pa.array(t))]),
        "part": pa.chunked_array([pairs, terms["part"].combine_chunks().take(pa.array(t))]),
        "value": np.concatenate([sums[one, other], value])})


def compare_sources(docs: DataFrame, min_docs: int = 10, top: int = 10, text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source", digest_bits: int = 64) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source's words are from the others', and by which terms.

    Terms are runs of letters and of characters outside ASCII, with A-Z taken as a-z; a
    language keeps those of at least ``min_docs`` of its documents. A term's share p in
    a group is 1 + floor(10^9 * (n + 2) / (N + 2 V)), for n of N kept terms and V
    distinct ones, and two shares are (p - q)^2 / (p + q) apart, rounded down. Part ``pair`` adds
    that up over all kept terms for every other source of the language; part ``term``
    names the ``top`` terms that a source uses more than its language does. NULL texts, languages
    and sources are empty ones; each row is a document of its own. Fewer ``digest_bits``
    make smaller shuffles and more digests to split. The list of sources of a
    language must fit a task, as its pairs are part of the result.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "source-divergence")
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    count_terms(plain, digest_bits).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")

    # digests with two texts: about one among ten billion terms, so their list is small
    texts = terms.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last"))
    clashes = terms.join(F.broadcast(texts.where("term <> last").select("digest")), "digest").select("digest", "term").distinct()
    split = clashes.withColumn("part", F.row_number().over(Window.partitionBy("digest").orderBy("term")).cast("bigint"))
    split.write.parquet(f"{folder}/split")
    split = spark.read.parquet(f"{folder}/split")

    coded = terms.join(F.broadcast(split), ["digest", "term"], "left").fillna(0, ["part"])
    counts = coded.groupBy("lang", "source", "digest", "part").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts.groupBy("lang", "digest", "part").agg(
        F.collect_list(F.struct("source", "n")).alias("found"), F.sum("docs").alias("docs")).where(
        F.col("docs") >= min_docs).drop("docs").write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")

    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("vocabulary"))
    totals = kept.select("lang", F.inline("found")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = plain.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(
        vocabulary, "lang", "left").fillna(0, ["total", "vocabulary"])
    n_parts = kept.count() // TERMS_PER_GROUP + 1
    bucket = F.pmod(F.xxhash64("digest"), F.lit(n_parts)).alias("bucket")
    found = kept.select("*", bucket).groupBy("lang", "bucket").cogroup(
        groups.withColumn("bucket", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_parts - 1).cast("bigint")))).groupBy("lang", "bucket")
    ).applyInArrow(lambda own, sources: _compare(own, sources, top),
                   "lang string, source string, other string, digest bigint, part bigint, value bigint").checkpoint()

    place = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = found.where("other is not null").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    pairs = pairs.withColumn("rank", F.row_number().over(place))
    found.where("other is null").withColumn(
        "tied", F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))).where(
        F.col("tied") <= top).write.parquet(f"{folder}/best")
    best = spark.read.parquet(f"{folder}/best").select("lang", "source", "digest", "part", "value")
    named = coded.join(best.select("digest", "part").distinct(), ["digest", "part"]).select("digest", "part", "term").distinct()
    best = best.join(named, ["digest", "part"]).select("lang", "source", F.col("term").alias("item"), "value").withColumn(
        "rank", F.row_number().over(place)).where(F.col("rank") <= top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).unionByName(best.withColumn("part", F.lit("term")).select(*columns))
