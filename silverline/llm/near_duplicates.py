"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets.

A document is the set of its distinct word shingles. Each set gets a HyperMinHash
sketch: one hash per shingle picks a register, and the register keeps the leading
zeros of its smallest hash with a few mantissa bits. Bands of registers bring
possible copies together, register agreement, corrected for chance collisions,
drops unlikely pairs, and the rest is confirmed on the full sets.

Equal sets are merged before anything else, so thousands of exact copies cost one
sketch. A large group of near copies is dealt into chunks: each chunk is compared
within itself and with a few shared members, which links nearly all of it. Members
still apart from the group's main class then meet every chunk, so no link is lost,
and no task ever holds more than about two chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.llm.hashing import find_words, join_hashes, slices, span_hashes
from silverline.operators.graph import connected_components
from silverline.session import shared_dir

REGISTERS = 256
MANTISSA_BITS = 10
BAND_ROWS = 7
BANDS = REGISTERS // BAND_ROWS
#: Documents of one group that are compared in one task.
CHUNK = 512
#: Members of a large group that are compared with all its chunks.
SHARED = 32

_U = np.uint64


def shingle_sets(column, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, sorted distinct shingle hashes of all texts, bounds per text) for each slice."""
    for texts in slices(column):
        words = find_words(texts)
        hashes = span_hashes(texts.data, words.start, words.end)
        n_words = np.diff(words.first)
        sets = []
        windows = join_hashes(*[hashes[k:len(hashes) - size + 1 + k] for k in range(size)]) if len(hashes) >= size else None
        for first, n in zip(words.first[:-1].tolist(), n_words.tolist()):
            if n >= size:
                own = np.sort(windows[first:first + n - size + 1])
                sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
            elif n:
                sets.append(join_hashes(*[hashes[k:k + 1] for k in range(first, first + n)], np.array([n], _U)))
            else:
                sets.append(np.zeros(0, _U))
        bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
        yield texts.first_row, np.concatenate(sets), bounds


def sketch(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """HyperMinHash registers (uint16) of each set; a row of an empty set is all zeros.

    An empty register copies one of the set's filled registers, tried in an order
    that depends on the register alone, so similar sets copy from the same place.
    """
    n = len(bounds) - 1
    least = np.full(n * REGISTERS, np.iinfo(_U).max, dtype=_U)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    np.minimum.at(least, owner * REGISTERS + (hashes >> _U(56)).astype(np.int64), hashes << _U(8))
    least = least.reshape(n, REGISTERS)
    filled = least != np.iinfo(_U).max
    mantissa, exponent = np.frexp(least.astype(np.float64))
    bits = ((mantissa - 0.5) * (2 << MANTISSA_BITS)).astype(np.int64).clip(0)
    registers = (((64 - exponent).clip(0, 62) + 1 << MANTISSA_BITS) + bits).astype(np.uint16)
    registers[~filled] = 0
    open_rows = np.flatnonzero(filled.any(axis=1) & ~filled.all(axis=1))
    if len(open_rows):
        own, was = registers[open_rows], filled[open_rows]
        done = was.copy()
        place = np.arange(REGISTERS)
        stride = 2 * (np.random.default_rng(7).integers(0, REGISTERS // 2, REGISTERS)) + 1
        todo = np.arange(len(own))
        for attempt in range(1, REGISTERS):
            source = (place + attempt * stride) % REGISTERS
            take = ~done[todo] & was[todo][:, source]
            own[todo] = np.where(take, registers[open_rows][todo][:, source], own[todo])
            done[todo] |= take
            todo = todo[~done[todo].all(axis=1)]
            if not len(todo):
                break
        registers[open_rows] = own
    return registers


def _described(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Per document: set size, a 128-bit hash of the set, and its sketch."""
    kind = docs.schema[id_col].dataType.simpleString()

    def describe(batches):
        for batch in batches:
            ids = batch.column(0)
            for first, hashes, bounds in shingle_sets(batch.column(1), size):
                n = len(bounds) - 1
                sums = np.concatenate((np.zeros((1, 2), _U), np.cumsum(
                    np.stack([join_hashes(hashes), join_hashes(hashes, hashes)], axis=1), axis=0, dtype=_U)))
                prints = sums[bounds[1:]] - sums[bounds[:-1]]
                registers = sketch(hashes, bounds)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(first, n), pa.array(np.diff(bounds).astype(np.int64)),
                    pa.array(prints[:, 0].view(np.int64)), pa.array(prints[:, 1].view(np.int64)),
                    pa.array([r.tobytes() for r in registers], pa.binary())],
                    names=["id", "n_shingles", "print_a", "print_b", "sketch"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        describe, f"id {kind}, n_shingles bigint, print_a bigint, print_b bigint, sketch binary")


def _bands(sets: DataFrame) -> DataFrame:
    """(id, band): one 64-bit value for each band of registers."""
    kind = sets.schema["id"].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            registers = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, REGISTERS)
            registers = registers[:, :BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).astype(_U)
            keys = join_hashes(*[registers[:, :, k].ravel() for k in range(BAND_ROWS)],
                               np.tile(np.arange(BANDS, dtype=_U), batch.num_rows))
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), BANDS)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(keys.view(np.int64))], names=["id", "band"])

    return sets.select("id", "sketch").mapInArrow(cut, f"id {kind}, band bigint")


def _chance_agreement(sizes: np.ndarray) -> np.ndarray:
    """Probability, per pair of sets, that registers of different smallest hashes agree."""
    levels = np.arange(48)
    at_least = 1 - (1 - 0.5 ** levels[None, :]) ** np.maximum(sizes[:, None] / REGISTERS, 1)
    exactly = at_least - np.concatenate([at_least[:, 1:], np.zeros((len(sizes), 1))], axis=1)
    return exactly @ exactly.T / (1 << MANTISSA_BITS)


def _linked_pairs(sets: list[np.ndarray], kinds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join these sets into their classes; pairs of two members of kind 0 are left out.

    Pairs whose estimated similarity is five deviations below the threshold are
    dropped; the others are confirmed on the sets unless already in one class.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    hashes, bounds = np.concatenate(sets), np.concatenate(([0], np.cumsum(sizes)))
    registers = sketch(hashes, bounds)
    chance = _chance_agreement(sizes.astype(float))
    filled = REGISTERS * (1 - (1 - 1 / REGISTERS) ** sizes)
    need = percent / 100
    values, code, count = np.unique(hashes, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    common = count[code] > 1
    owner, code = owner[common], code[common]
    code = np.unique(code, return_inverse=True)[1]
    by_row = np.searchsorted(owner, np.arange(n + 1))
    holds = np.zeros(int(code.max()) + 1 if len(code) else 1, dtype=bool)
    root = np.arange(n)
    links = []
    for i in range(n - 1):
        others = np.arange(i + 1, n)
        others = others[(root[others] != root[i]) & ((kinds[others] != 0) | (kinds[i] != 0))]
        if not len(others):
            continue
        agree = (registers[others] == registers[i]).mean(axis=1)
        estimate = (agree - chance[i, others]) / (1 - chance[i, others])
        slack = 5 * np.sqrt(need * (1 - need) / np.minimum(filled[others], filled[i]))
        short = np.minimum(sizes[others], sizes[i]) * 100 >= percent * np.maximum(sizes[others], sizes[i])
        others = others[(estimate >= need - slack) & short]
        if not len(others):
            continue
        holds[code[by_row[i]:by_row[i + 1]]] = True
        for j in others.tolist():
            if root[j] == root[i]:
                continue
            both = int(np.count_nonzero(holds[code[by_row[j]:by_row[j + 1]]]))
            if 100 * both >= percent * (int(sizes[i] + sizes[j]) - both):
                links.append((i, j))
                root[root == root[j]] = root[i]
        holds[code[by_row[i]:by_row[i + 1]]] = False
    return links


def _sets_of(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """(id, shingles): the sorted distinct shingle hashes of the documents in ``wanted``."""
    kind = docs.schema[id_col].dataType.simpleString()

    def describe(batches):
        for batch in batches:
            for first, hashes, bounds in shingle_sets(batch.column(1), size):
                own = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(own)), own], names=["id", "shingles"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.join(wanted.select("id"), "id", "left_semi").mapInArrow(describe, f"id {kind}, shingles binary")


def _confirmed(sets: DataFrame, places: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) among the documents that ``places`` puts in the same group and chunk.

    ``places`` has id, group, chunks (array) and kind; two documents of kind 0 are
    not compared with each other.
    """
    kind = sets.schema["id"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").combine_chunks()
        own = [np.frombuffer(s, _U) for s in table.column("shingles").to_pylist()]
        links = _linked_pairs(own, table.column("kind").to_numpy(), percent)
        a, b = (pa.array([x[k] for x in links], pa.int64()) for k in (0, 1))
        return pa.table({"a": ids.take(a), "b": ids.take(b)})

    dealt = sets.join(places, "id").withColumn("chunk", F.explode("chunks")).drop("chunks")
    return dealt.groupBy("group", "chunk").applyInArrow(compare, f"a {kind}, b {kind}")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: id, n_shingles, component_id and kept.

    Two documents are linked when their distinct shingles agree to ``percent`` of
    their union; links are transitive, and ``component_id`` is the smallest id of
    the class. ``kept`` marks that document. Words are separated by white space, and
    A-Z counts as a-z. A text of fewer words is one shingle; one without words, or
    NULL, has none and stands alone. Other columns of ``docs`` are ignored. Ids are
    not NULL; a repeated row counts once. An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    described = _described(docs, id_col, text_col, shingle_words).checkpoint()
    worded = described.where("n_shingles > 0")
    same = ["n_shingles", "print_a", "print_b"]
    first = worded.groupBy(*same).agg(F.min("id").alias("first"))
    copies = worded.join(first, same).select("id", "first")
    sets = described.join(first.select(F.col("first").alias("id")), "id", "left_semi")

    bands = _bands(sets)
    leaders = bands.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    possible = bands.join(leaders, "band").where("id != leader").select("id", "leader").distinct()
    groups = connected_components(possible).select(F.col("node").alias("id"), F.col("component").alias("group"))
    counted = groups.groupBy("group").agg(F.count("*").alias("size"))
    groups = groups.join(counted, "group").withColumn(
        "n_chunks", F.ceil(F.col("size") / CHUNK)).withColumn("draw", F.xxhash64("id")).checkpoint()

    own = F.pmod(F.shiftrightunsigned("draw", 8), "n_chunks")
    shared = (F.col("n_chunks") > 1) & (F.pmod("draw", F.greatest(F.floor(F.col("size") / SHARED), F.lit(1))) == 0)
    every = F.sequence(F.lit(0).cast("bigint"), F.col("n_chunks") - 1)
    places = groups.select("id", "group", F.when(shared, every).otherwise(F.array(own)).alias("chunks"),
                           F.lit(1).alias("kind"))
    whole_sets = _sets_of(docs, groups, id_col, text_col, shingle_words).checkpoint()
    links = _confirmed(whole_sets, places, percent).checkpoint()

    large = groups.where("n_chunks > 1")
    if large.limit(1).count():
        links = links.union(_rest(whole_sets, large, links, percent))
    classes = connected_components(links).select(F.col("node").alias("first"), "component")
    found = copies.join(classes, "first", "left").select("id", F.coalesce("component", "first").alias("component_id"))
    return described.select("id", "n_shingles").distinct().join(found.distinct(), "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))


def _rest(sets: DataFrame, large: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links of large groups' members outside the main class, each compared with its whole group."""
    classes = connected_components(links).select(F.col("node").alias("id"), "component")
    members = large.join(classes, "id", "left").withColumn("component", F.coalesce("component", "id"))
    by_class = members.groupBy("group", "component").agg(F.count("*").alias("n"))
    main = by_class.groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                         (F.sum("n") - F.max("n")).alias("apart"))
    members = members.join(main.where("apart > 0"), "group")
    parts = F.ceil(F.col("apart") / CHUNK)
    part = F.pmod(F.shiftrightunsigned("draw", 20), parts)
    chunk = F.pmod(F.shiftrightunsigned("draw", 8), "n_chunks")
    number = lambda p, c: (p * F.col("n_chunks") + c).cast("bigint")
    whole = members.select("id", "group", F.transform(
        F.sequence(F.lit(0).cast("bigint"), parts - 1), lambda p: number(p, chunk)).alias("chunks"), F.lit(0).alias("kind"))
    apart = members.where("component != main").select("id", "group", F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("n_chunks") - 1), lambda c: number(part, c)).alias("chunks"),
        F.lit(1).alias("kind"))
    return _confirmed(sets, whole.union(apart), percent).where("a != b")


def keep_one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stand for their near-duplicate class, with all their columns."""
    kept = near_duplicate_classes(docs, id_col, text_col, shingle_words, percent).where("kept").select(id_col)
    return docs.join(kept, id_col, "left_semi")
