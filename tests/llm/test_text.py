"""Language, quality, personal data, scores and token totals."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter

import pytest

from silverline.llm.language import fit_language_model, predict_languages
from silverline.llm.personal_data import find_personal_data, find_spans
from silverline.llm.quality_rules import judge_quality
from silverline.llm.scoring import score_documents
from silverline.llm.token_totals import TokenTotals, count_tokens
from silverline.session import scratch_dir
from tests.llm.corpus import documents, texts

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("pack_bytes", [2_000, 1 << 20])
def test_scores(spark, pack_bytes):
    rows = texts()
    tokens = [WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in rows]
    counts = Counter(w for k, own in enumerate(tokens) if k % 5 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    got = score_documents(documents(spark), learn="doc_id % 5 != 0", pack_bytes=pack_bytes).collect()
    assert len(got) == len(rows)
    for r in got:
        own = tokens[r.doc_id]
        assert (r.learned, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 5 != 0, len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own), rel_tol=1e-9)
        assert r.score <= 0


class PlainModel:
    """The smoothed model worked out from lists of words."""

    def __init__(self, learned: list[list[str]], order: int):
        self.order, self.texts = order, [["<"] * (order - 1) + t + [">"] for t in learned]
        self.counts = [Counter(tuple(t[k - n + 1:k + 1]) for t in self.texts for k in range(order - 1, len(t))) for n in range(1, order + 1)]
        self.total = sum(self.counts[0].values())
        once = [sum(v == 1 for v in c.values()) for c in self.counts]
        self.unknown = (once[0] + 0.5) / (self.total + 1)
        self.share = [min(0.95, max(0.05, k / self.total)) for k in once]

    def chance(self, history: tuple[str, ...], word: str) -> float:
        if not history:
            n = self.counts[0][(word,)]
            return (1 - self.unknown) * n / self.total if n else self.unknown
        shorter = self.chance(history[1:], word)
        held = len(self.texts) if set(history) == {"<"} else self.counts[len(history) - 1][history]
        share = self.share[len(history)]
        return (1 - share) * self.counts[len(history)][(*history, word)] / held + share * shorter if held else shorter

    def score(self, text: list[str]) -> float:
        words = ["<"] * (self.order - 1) + text + [">"]
        return sum(math.log10(self.chance(tuple(words[k - self.order + 1:k]), words[k])) for k in range(self.order - 1, len(words)))


@pytest.mark.parametrize("order, pack_bytes", [(1, 50), (2, 50), (2, 1 << 20), (3, 200)])
def test_scores_of_the_plain_model(spark, order, pack_bytes):
    rng = random.Random(order)
    rows = [" ".join(rng.choices("a b c d e f".split(), [8, 5, 3, 2, 1, 1], k=rng.randint(0, 12))) for _ in range(60)]
    rows += ["new a b", "a new new b c", "new", None]
    split = [(t or "").split() for t in rows]
    model = PlainModel(split[:40], order)
    histories = {("<",) * (order - 1)} | {tuple(t[k:k + order - 1]) for t in split for k in range(len(t) - order + 2)}
    for history in histories:  # one over all known words, the end and the unknown word
        assert math.isclose(sum(model.chance(history, w) for w in [*(w for w, in model.counts[0]), "new"]), 1, rel_tol=1e-9)
    got = score_documents(documents(spark, rows), learn="doc_id < 40", order=order, pack_bytes=pack_bytes).collect()
    assert len(got) == len(rows)
    for r in got:
        assert math.isclose(r.score, model.score(split[r.doc_id]), rel_tol=1e-9), rows[r.doc_id]


def test_scores_without_learning_rows(spark):
    got = score_documents(documents(spark), learn="false").collect()
    assert {r.n_known for r in got} == {0} and all(math.isfinite(r.score) for r in got)


def test_languages(spark):
    rng = random.Random(1)
    vocabulary = {"en": "the of and thing with that house", "de": "der die und nicht haus schule ist", "fr": "le les une avec maison dans que"}
    rows = [(k, " ".join(rng.choices(vocabulary[lang].split(), k=40)), lang) for k, lang in enumerate(list(vocabulary) * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 - 34", "de"), (902, "", None)], "doc_id bigint, text string, lang string")
    model = fit_language_model(docs.where("doc_id % 4 != 0"))
    got = {r.doc_id: r for r in predict_languages(docs, model).collect()}
    assert [got[k].lang_pred for k in (900, 901, 902)] == ["und"] * 3
    assert sum(got[k].lang_pred == lang for k, _, lang in rows if k % 4 == 0) >= 29
    assert all(0 <= r.score <= 1 for r in got.values())
    assert fit_language_model(docs.where("false")) is None
    assert {r.lang_pred for r in predict_languages(docs, None, carry=("lang",)).collect()} == {"und"}


def test_quality(spark):
    rows = texts() + ["THIS IS!! ALL SHOUTED!! " * 2 + " ".join(f"WORD{k}X!!" for k in range(90))]
    judged = {r.doc_id: r for r in judge_quality(documents(spark, rows)).collect()}
    assert len(judged) == len(rows)
    for r in judged.values():
        text = rows[r.doc_id] or ""
        words, lines = WORDS.findall(text), [line for line in text.split("\n") if WORDS.search(line)]
        places = {}
        for k in range(len(words) - 2):
            places.setdefault(tuple(words[k:k + 3]), []).append(k)
        repeated = {k + i for found in places.values() if len(found) > 1 for k in found for i in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r.kept)
    assert not judged[len(rows) - 1].kept and judged[0].kept
    assert judge_quality(documents(spark, [])).count() == 0


def test_text_without_common_words_is_rejected(spark):
    """Letters as in the other texts, but only made-up long words, as in a keyword list."""
    rng = random.Random(4)
    common = "the of and to in is was that for with".split()
    names = ["".join(rng.choices(["ka", "lo", "mi", "ter", "su", "na", "vel", "dor", "esh"], k=3)) for _ in range(400)]
    rows = [" ".join(rng.choice(common if rng.random() < 0.2 else names) for _ in range(150)) for _ in range(60)]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate([*rows, " ".join(rng.sample(names, 150))])],
                                 "doc_id bigint, text string, lang string")
    assert [r.doc_id for r in judge_quality(docs).where("not kept").collect()] == [60]


#: Made-up contact data.
DISGUISED = [
    ("plain ann@mail.example.com.", [("email", "ann@mail.example.com", False)]),
    ("write to ann.lee (at) example [dot] com now", [("email", "ann.lee (at) example [dot] com", True)]),
    ("it is ann at example dot org", [("email", "ann at example dot org", True)]),
    ("it is ann at example dot ca", [("email", "ann at example dot ca", True)]),
    ("or bob at mail dot example dot it, please", [("email", "bob at mail dot example dot it", True)]),
    ("look at the dot on the map", []),
    ("host 127 dot 0 dot 0 dot 1 is up", [("ip", "127 dot 0 dot 0 dot 1", True)]),
    ("call plus four, nine, one, five, five, five, zero, one, two, three", [
        ("phone", "plus four, nine, one, five, five, five, zero, one, two, three", True)]),
    ("item one, ４111 1111 1111 1111", [("card", "４111 1111 1111 1111", True)]),
    ("аnn@example.com", [("email", "аnn@example.com", True), ("email", "nn@example.com", False)]),
    ("call plus one five five five one two three four five six seven", [
        ("phone", "plus one five five five one two three four five six seven", True)]),
    ("card ４１１１ 1111 1111 1111 and 10.0.0.256", [("card", "４１１１ 1111 1111 1111", True)]),
    ("host 10.0.0.25, call +1 (555) 010-2030", [("ip", "10.0.0.25", False), ("phone", "+1 (555) 010-2030", False)]),
    ("", []),
]


@pytest.mark.parametrize("text, expected", DISGUISED)
def test_personal_data(text, expected):
    assert [(kind, text[a:b], hidden) for a, b, kind, hidden in find_spans(text)] == expected


@pytest.mark.parametrize("text", [
    "7" * 5_000_000, "x dot" + " " * 5_000_000 + "y", "x [at] a" + " dot a" * 800_000, "a at " * 1_000_000, "( " * 2_000_000 + "dot", "one " * 1_000_000,
    "a@b.co " * 300_000, "a at b dot c " * 300_000, "1, " * 1_000_000, "+1" + "(" * 5_000_000, "@" * 5_000_000, "é dot com " * 300_000])
def test_long_odd_texts_take_seconds(text):
    start = time.process_time()
    find_spans(text)
    assert time.process_time() - start < 60


def plain_by_pattern(text):
    """The undisguised identifiers by one pattern for each kind, and checks on what it finds."""
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub(r"\D", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return sorted((m.start(), k, m.end(), kind) for k, (kind, (pattern, valid)) in enumerate(kinds.items())
                  for m in re.finditer(pattern, text) if valid(m))


def test_plain_finds_equal_the_patterns():
    rng = random.Random(8)
    parts = ["a", "@", ".", "b.co", "1", "25", "255", "4111 1111 1111 1111", "+", "-", " ", "(", "x@y.z", "10.0.0.", "٣", "%", " at ", " dot "]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert [(a, b, k) for a, b, k, hidden in find_spans(text) if not hidden] == [(a, b, k) for a, _, b, k in plain_by_pattern(text)], text


def test_personal_data_of_a_table(spark):
    rows = [text for text, _ in DISGUISED] + texts()
    got = {r.doc_id: r.spans for r in find_personal_data(documents(spark, rows)).collect()}
    assert len(got) == len(rows)
    assert all(len(got[k]) == len(expected) for k, (_, expected) in enumerate(DISGUISED))


def test_token_totals(spark):
    docs = documents(spark)
    totals = TokenTotals(spark, scratch_dir(spark, "totals-test"))
    assert totals.totals().count() == 0
    words = count_tokens(docs)
    assert totals.commit("a", added=words)
    assert not totals.commit("a", added=words)
    expected = sum(len(WORDS.findall(t or "")) for t in texts())
    assert totals.totals().groupBy().sum("n_tokens").first()[0] == expected
    assert totals.commit("b", removed=words.where("source = 'big'"))
    assert {r.source for r in totals.totals().collect()} == {"small", None}
    assert totals.commit("c", removed=words.where("source = 'small' or source is null"))
    assert totals.totals().count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_byte_pair_counts(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    got = count_tokens(documents(spark, ["hello world", None, ""]), file).orderBy("doc_id").collect()
    assert [(r.tokenizer, r.n_tokens) for r in got] == [("byte_bpe_50k", 2), ("byte_bpe_50k", 0), ("byte_bpe_50k", 0)]
