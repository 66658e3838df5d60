"""Finds benchmark passages in training documents with an FM-index per shard.

Two neighbouring words that are nowhere neighbours in the benchmark cannot be inside
a passage. They part runs, and a shard's index holds all runs long enough for a passage.
All passages are searched backwards at once through wavelet-tree ranks, and their
places come from sampled suffix positions. The benchmark is sent to the tasks in
passes of a bounded size, whatever its length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.hashing import ALPHANUMERIC, find_words, slices, span_hashes

#: Text bytes of benchmark items sent to the tasks in one pass over the documents.
PASS_BYTES = 8 << 20
SAMPLE_EVERY = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order, by prefix doubling."""
    rank, n, k = text.astype(np.int64), len(text), 1
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[:-k or None] = rank[k:] + 1 if k < n else 0
        key = rank * (max(n, int(after.max(initial=0))) + 1) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        rank = np.empty(n, dtype=np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        k *= 2


class FmIndex:
    """Full-text index of a sequence of small non-negative integers."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        order = suffix_array(text)
        self.last = text[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_symbols))))
        self.sampled = order % SAMPLE_EVERY == 0
        self.positions = order
        self.levels = []
        part = self.last
        for level in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            bit = (part >> level) & 1
            zeros = np.concatenate(([0], np.cumsum(1 - bit)))
            self.levels.append((level, zeros))
            part = np.concatenate((part[bit == 0], part[bit == 1]))
        self.positions = np.where(self.sampled, order, -1)

    def _rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs among the first ``at`` entries of the transformed text."""
        low = np.zeros_like(at)
        for level, zeros in self.levels:
            one = (symbol >> level) & 1 == 1
            at = np.where(one, zeros[-1] + at - zeros[at], zeros[at])
            low = np.where(one, zeros[-1] + low - zeros[low], zeros[low])
        return at - low

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of suffixes that start with each phrase (rows of ``phrases``, right-aligned)."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last), dtype=np.int64)
        active = np.arange(len(phrases))
        for k in range(1, phrases.shape[1] + 1):
            active = active[(lengths[active] >= k) & (high[active] > low[active])]
            if not len(active):
                break
            symbol = phrases[active, -k]
            low[active] = self.before[symbol] + self._rank(symbol, low[active])
            high[active] = self.before[symbol] + self._rank(symbol, high[active])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each suffix row, by stepping back to a sampled position."""
        out = np.zeros(len(rows), dtype=np.int64)
        rows, todo, steps = rows.copy(), np.arange(len(rows)), 0
        while len(todo):
            at = rows[todo]
            found = self.sampled[at]
            out[todo[found]] = self.positions[at[found]] + steps
            todo, at = todo[~found], at[~found]
            symbol = self.last[at]
            rows[todo] = self.before[symbol] + self._rank(symbol, at)
            steps += 1
        return out


@dataclass
class Phrases:
    """Distinct word windows of some benchmark items."""

    vocabulary: np.ndarray
    pairs: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    items: list[list[int]]
    names: list[str | None]


def phrases_of(names: list[str | None], texts: list[str | None], window: int) -> Phrases:
    """Every run of ``window`` words of each item; a shorter item is one run."""
    runs: dict[tuple, set[int]] = {}
    row = 0
    for part in slices(pa.array(texts, pa.string())):
        words = find_words(part, ALPHANUMERIC)
        hashes = span_hashes(part.data, words.start, words.end).tolist()
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            for k in range(a, max(a + 1, b - window + 1) if b > a else a):
                runs.setdefault(tuple(hashes[k:min(k + window, b)]), set()).add(row)
            row += 1
    vocabulary = np.unique(np.array([h for run in runs for h in run], dtype=np.uint64))
    codes = np.zeros((len(runs), window), dtype=np.int64)
    for i, run in enumerate(runs):
        codes[i, window - len(run):] = np.searchsorted(vocabulary, np.array(run, dtype=np.uint64)) + 1
    left, right = codes[:, :-1].ravel(), codes[:, 1:].ravel()
    pairs = np.unique((left * (len(vocabulary) + 1) + right)[(left > 0) & (right > 0)])
    return Phrases(vocabulary, pairs, codes, np.array([len(run) for run in runs], dtype=np.int64),
                   [sorted(x) for x in runs.values()], names)


def _search_shard(column: pa.Array, phrases: Phrases) -> tuple[np.ndarray, list, list]:
    """Per text: number of words, merged hit spans in word positions, and the rows of items found."""
    n_words, kept, owner, place = np.zeros(len(column), np.int64), [], [], []
    shortest = int(phrases.lengths.min()) if len(phrases.lengths) else 1
    mask = np.uint64((1 << 22) - 1)
    known = np.zeros(1 << 22, dtype=bool)
    known[phrases.vocabulary & mask] = True
    for texts in slices(column):
        words = find_words(texts, ALPHANUMERIC)
        n_words[texts.first_row:texts.first_row + len(texts)] = np.diff(words.first)
        if not len(words.start) or not len(phrases.vocabulary):
            continue
        hashes = span_hashes(texts.data, words.start, words.end)
        likely = np.flatnonzero(known[hashes & mask])
        code = np.searchsorted(phrases.vocabulary, hashes[likely]).clip(max=len(phrases.vocabulary) - 1)
        same = phrases.vocabulary[code] == hashes[likely]
        at, code = likely[same], code[same] + 1
        row = np.searchsorted(words.first, at, side="right") - 1
        if not len(at):
            continue
        next_to = (at[1:] == at[:-1] + 1) & (row[1:] == row[:-1])
        next_to[next_to] = np.isin((code[:-1] * (len(phrases.vocabulary) + 1) + code[1:])[next_to], phrases.pairs)
        new = np.concatenate(([True], ~next_to))
        run = np.cumsum(new) - 1
        long = np.bincount(run)[run] >= shortest
        at, code, row, new = at[long], code[long], row[long], new[long]
        breaks = np.flatnonzero(new)
        kept.append(np.insert(code, breaks, 0))
        owner.append(np.insert(row + texts.first_row, breaks, -1))
        place.append(np.insert(at - words.first[row], breaks, -1))
    spans: list = [[] for _ in range(len(column))]
    items: list = [[] for _ in range(len(column))]
    text = np.concatenate([*kept, [0]]).astype(np.int64)
    if len(text) == 1:
        return n_words, spans, items
    owner, place = np.concatenate(owner), np.concatenate(place)
    index = FmIndex(text, len(phrases.vocabulary) + 1)
    low, high = index.search(phrases.codes, phrases.lengths)
    count = high - low
    phrase = np.repeat(np.arange(len(count)), count)
    rows = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
    start = index.locate(rows)
    cover = np.bincount(start, minlength=len(text) + 1) - np.bincount(start + phrases.lengths[phrase], minlength=len(text) + 1)
    hit = np.concatenate(([False], np.cumsum(cover)[:-1] > 0, [False]))
    edges = np.flatnonzero(hit[1:] != hit[:-1])
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        spans[owner[a]].append({"start": int(place[a]), "end": int(place[b - 1]) + 1})
    for row, run in np.unique(np.stack([owner[start], phrase], axis=1), axis=0).tolist():
        items[row].extend(phrases.items[run])
    return n_words, spans, items


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = 13) -> DataFrame:
    """Per document: id, n_words, spans and items.

    ``spans`` are the word ranges (end exclusive, merged where they touch or
    overlap) inside any run of ``window`` consecutive words of a benchmark item; an
    item with fewer words counts as a whole. ``items`` are the ids of the items
    found, as text, each once. Words are letters, digits and anything outside ASCII,
    with A-Z taken as a-z. NULL texts have no words, items with NULL ids mark spans
    but are not named, and repeated items count once. Without benchmark items
    nothing is found. Document ids must be unique.
    """
    items = benchmark.select(F.col(item_id_col).cast("string").alias("name"),
                             F.col(item_text_col).cast("string").alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / PASS_BYTES))
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sc = docs.sparkSession.sparkContext
    found = None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == k).collect()
        phrases = sc.broadcast(phrases_of([r[0] for r in rows], [r[1] for r in rows], window))

        def search(batches, phrases=phrases):
            for batch in batches:
                n_words, spans, found_items = _search_shard(batch.column(1), phrases.value)
                names = phrases.value.names
                named = [sorted({names[i] for i in x if names[i] is not None}) for x in found_items]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(n_words),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(named, pa.list_(pa.string()))], names=["id", "n_words", "spans", "items"])

        part = texts.mapInArrow(
            search, f"id {kind}, n_words bigint, spans array<struct<start: bigint, end: bigint>>, items array<string>")
        found = part if found is None else found.union(part)
    if passes > 1:
        found = found.groupBy("id").agg(
            F.first("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
        found = found.withColumn("spans", _merged(F.array_sort("spans")))
    return found.withColumnRenamed("id", id_col)


def _merged(spans):
    """Sorted spans with touching and overlapping ones joined."""
    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(F.size(done) == 0, F.array(span)).when(
            span["start"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)"), add)


def judge_contamination(found: DataFrame, percent: int = 5) -> DataFrame:
    """``found`` with n_hit and contaminated: at least ``percent`` of a document's words are hit."""
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent))


