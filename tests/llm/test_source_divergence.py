"""Word use of sources, compared with plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from silverline.llm.source_divergence import _shares, compare_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_hand(rows, min_docs):
    counts, n_docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((*(x or "" for x in row),) for row in rows):
        words = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(words)
        n_docs[lang].update(set(words))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in n_docs[lang].items() if n >= min_docs]

        def shares(own: Counter) -> dict[str, int]:
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        apart = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            best = [(-apart(p[s][t], q[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(best)[:10])):
                out += [(lang, s, part, item, -v, k) for k, (v, _, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.mark.parametrize("digest_bits", [64, 6])
def test_equals_plain_counting(spark, monkeypatch, digest_bits):
    """With 6-bit digests most terms share one; small groups of terms are compared by many tasks."""
    monkeypatch.setattr("silverline.llm.source_divergence.TERMS_PER_GROUP", 20)
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("ka", "Lo", "é", "ø", "ter") for b in ("mi", "na", "VEL", "ñ", "s", "日本")] + ["x1y", "it's", "[a`b]"]
    rows = [(" ".join(rng.choices(words, [rng.random() + 0.1 for _ in words], k=rng.randint(0, 60))), rng.choice(["en", "de", "", None]),
             rng.choice(["a", "b", "B", "c", None])) for _ in range(300)]
    rows += [(None, "en", "empty"), ("", "fr", "only"), ("rare words here", "fr", "second"), ("a" * 5000, "en", "a"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "x", "x") for r in rows], "text string, lang string, source string, digest string, part string")
    got = compare_sources(docs, digest_bits=digest_bits).collect()
    assert sorted(tuple(r) for r in got) == by_hand(rows, 10)


def test_empty_table(spark):
    assert compare_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_shares_of_very_large_counts():
    n, whole = 4 * 10**15 + 1, 9 * 10**15
    assert _shares(np.array([n]), np.array([whole]))[0] == 1 + 10**9 * n // whole
