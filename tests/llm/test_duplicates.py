"""Near duplicates, repeated text and contamination against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from silverline.llm import near_duplicates
from silverline.llm.decontamination import find_passages, judge_contamination
from silverline.llm.hashing import Texts, slices
from silverline.llm.near_duplicates import keep_one_per_class, near_duplicate_classes
from silverline.llm.repeated_text import _around, remove_repeated_text
from tests.llm.corpus import documents, sentence, texts


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def expected_classes(rows, size, percent):
    sets = [shingles(t, size) for t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and label[i] != label[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(sets[i]), label[i], label[i] == i) for i in range(len(rows))}


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicate_classes(spark, size, percent):
    got = {r[0]: tuple(r)[1:] for r in near_duplicate_classes(documents(spark), shingle_words=size, percent=percent).collect()}
    assert got == expected_classes(texts(), size, percent)


def test_large_groups_lose_no_link(spark, monkeypatch):
    """A group over several chunks, with members that only a few others link to."""
    import random
    rng = random.Random(3)
    words = sentence(rng, 60).split()
    rows = []
    for k in range(60):
        own = list(words)
        for _ in range(k % 4):
            own[rng.randrange(len(own))] = f"edit{rng.random()}"
        rows.append(" ".join(own))
    monkeypatch.setattr(near_duplicates, "CHUNK", 8)
    monkeypatch.setattr(near_duplicates, "SHARED", 2)
    got = {r[0]: tuple(r)[1:] for r in near_duplicate_classes(documents(spark, rows), shingle_words=3, percent=85).collect()}
    assert got == expected_classes(rows, 3, 85)


def test_kept_rows_have_all_columns(spark):
    docs = documents(spark)
    kept = keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, x in expected_classes(texts(), 5, 80).items() if x[2]]


@pytest.mark.parametrize("pack_bytes", [2_000, 1 << 20])
def test_repeated_text(spark, pack_bytes):
    seen, expected = set(), {}
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k:k + 100])
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        expected[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), kept, hashlib.sha256(kept).hexdigest())
    got = remove_repeated_text(documents(spark), pack_bytes=pack_bytes).collect()
    assert {r[0]: (r[1], r[2], len(r[3]), bytes(r[4]), r[5]) for r in got} == expected


def test_contamination(spark):
    rows = texts()
    items = [(0, rows[3]), (1, rows[5]), (2, "one"), (2, "one"), (3, None), (None, rows[6]), (4, ""), (5, "--- !")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = {}
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[k:k + 13]), set()).add(item)
    found = judge_contamination(find_passages(documents(spark), benchmark)).collect()
    assert len(found) == len(rows)
    for r in found:
        own, hit, names = words(rows[r.doc_id]), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    names |= windows[tuple(own[k:k + size])]
        assert (r.n_words, r.n_hit, sorted(r["items"])) == (len(own), len(hit), sorted(str(n) for n in names if n is not None))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_empty_tables(spark):
    none = documents(spark, [])
    assert near_duplicate_classes(none).count() == 0
    assert remove_repeated_text(none).count() == 0
    assert find_passages(none, none.select("doc_id", "text"), item_id_col="doc_id").count() == 0
    assert find_passages(documents(spark), none, item_id_col="doc_id").where("size(spans) > 0").count() == 0


def test_repeated_text_needs_little_memory_beside_the_text():
    rng = np.random.default_rng(5)
    data = rng.integers(97, 123, 1 << 20, dtype=np.uint8)
    texts = Texts(0, data, np.arange(0, len(data) + 1, 1 << 11))
    tracemalloc.start()
    try:
        _around(texts, np.arange(len(texts)), 100)
        assert tracemalloc.get_traced_memory()[1] < 52 * len(data)
    finally:
        tracemalloc.stop()


def test_anchors_spread_over_all_buckets():
    """One bucket with most anchors of the corpus would fill a task's memory."""
    texts = next(slices(pa.array([sentence(random.Random(3), 20_000)])))
    seeds = _around(texts, np.array([1]), 100)[4]
    shares = np.bincount((seeds >> np.uint64(61)).astype(int), minlength=8) / len(seeds)
    assert len(seeds) > 1000 and shares.max() < 0.2
