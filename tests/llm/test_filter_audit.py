"""What each document filter removes, in every order of applying them."""

from __future__ import annotations

import random
import re
from itertools import permutations

from silverline.llm.filter_audit import COUNTS, audit_filters
from tests.llm.corpus import documents, sentence, texts


def failures(rows: list[str | None]) -> list[set[str]]:
    seen, found = set(), []
    for text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        found.append({f for f, failed in fails.items() if failed})
    return found


def by_hand(rows, sources, labels) -> dict:
    expected = {}
    failed = failures(rows)
    for part in set(sources):
        own = [k for k, s in enumerate(sources) if s == part]
        for order in permutations("ABCDE"):
            left = set(own)
            for step, f in enumerate(order, 1):
                removed = {k for k in left if f in failed[k]}
                redundant = {k for k in own if f in failed[k]} - left
                left -= removed
                expected[part, "".join(order), step] = [
                    len(left), len(removed), len(redundant), sum(failed[k] == {f} for k in own),
                    sum(labels.get(k, (0, 0))[0] == 1 for k in removed), sum(labels.get(k, (0, 0))[1] == 1 for k in removed)]
        for f in "ABCDE":
            places = [(part, "".join(o), o.index(f) + 1) for o in permutations("ABCDE")]
            total = sum(expected[p][1] for p in places)
            for p in places:
                expected[p].append(total)
    return expected


def test_every_order_equals_filtering_by_hand(spark):
    rng = random.Random(3)
    rows = texts() + [None, "", "A|B " * 60, "SHOUT " + sentence(rng, 80), sentence(rng, 80) + " 5 % off", "SHOUT %", "SHOUT %"]
    labels = {k: (rng.randint(0, 1), rng.randint(0, 1)) for k in range(0, len(rows), 2)} | {1: (None, 1), 3: (1, None)}
    docs = documents(spark, rows)
    sources = [r.source or "" for r in docs.orderBy("doc_id").collect()]
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id bigint, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS] for r in audit_filters(docs, marks).collect()}
    assert got == by_hand(rows, sources, labels)


def test_repeated_rows_and_empty_tables(spark):
    marks = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    docs = spark.createDataFrame([(1, "same", "a"), (1, "same", "a"), (None, "same", "b")], "doc_id bigint, text string, source string")
    first = {r.part: (r.kept, r.removed) for r in audit_filters(docs, marks).where("filter_order = 'EABCD' and step = 1").collect()}
    assert first == {"a": (0, 2), "b": (1, 0)}
    assert audit_filters(docs.where("false"), marks).count() == 0
