"""Language identification in two levels: the language family, then the language within it.

Both levels are sets of one-versus-one linear support vector machines over hashed
byte trigrams. They are fitted on a bounded, balanced sample of labelled documents
and applied to every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.llm.hashing import slices

FEATURES = 1 << 13
#: Labelled documents per language that a model is fitted on, about.
SAMPLE_PER_LANGUAGE = 400

#: Languages of each family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "pl", "ru", "sk", "uk"),
}

UNKNOWN = "und"


def trigram_shares(column) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, square roots of hashed trigram shares per text), A-Z taken as a-z."""
    lower = np.arange(256, dtype=np.uint32)
    lower[65:91] += 32
    for texts in slices(column, 1 << 20):
        data = np.concatenate((lower[texts.data], np.zeros(2, np.uint32)))
        code = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(19)
        for low in range(0, len(texts), 256):
            bounds = texts.bounds[low:low + 257]
            n = len(bounds) - 1
            size = np.diff(bounds)
            row = np.repeat(np.arange(n), size)
            inside = np.arange(bounds[0], bounds[-1]) < np.repeat(bounds[1:] - 2, size)
            counts = np.bincount(row[inside] * FEATURES + code[bounds[0]:bounds[-1]][inside], minlength=n * FEATURES)
            counts = counts.reshape(n, FEATURES).astype(np.float32)
            yield texts.first_row + low, np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_svm(x: np.ndarray, own: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine for y in -1, 1, by dual ascent over the rows ``own`` of ``x``.

    The last column of ``x`` is 1 and its weight the bias. Rows are read in place, as copies of ``x``
    would take several times its memory.
    """
    weights, alpha, norm = np.zeros(x.shape[1], np.float64), np.zeros(len(own)), np.array([x[k] @ x[k] for k in own])
    random = np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for i in random.permutation(len(own)):
            row = x[own[i]]
            new = min(max(alpha[i] - (y[i] * (row @ weights) - 1) / norm[i], 0.0), cost)
            if new != alpha[i]:
                weights += (new - alpha[i]) * y[i] * row
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights


@dataclass
class Duels:
    """One-versus-one machines between labels; most duels won wins, then the larger margins."""

    labels: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, names: np.ndarray, among: np.ndarray) -> "Duels":
        """Machines for the labels ``names`` of the rows of ``x`` where ``among`` is true."""
        labels = sorted(set(names[among].tolist()))
        weights = []
        for a, b in combinations(labels, 2):
            own = np.flatnonzero(among & ((names == a) | (names == b)))
            weights.append(fit_svm(x, own, np.where(names[own] == a, 1.0, -1.0)))
        return cls(labels, np.array(weights, np.float32).reshape(-1, x.shape[1]))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winner and its confidence, from its narrowest duel."""
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        won = np.zeros((len(x), len(self.labels)))
        least = np.full((len(x), len(self.labels)), np.inf)
        for k, (a, b) in enumerate(combinations(range(len(self.labels)), 2)):
            for label, margin in ((a, margins[:, k]), (b, -margins[:, k])):
                won[:, label] += (margin > 0) + 0.5 * np.tanh(margin) / len(self.labels)
                least[:, label] = np.minimum(least[:, label], margin)
        best = won.argmax(axis=1)
        return best, 1 / (1 + np.exp(-3 * np.clip(least[np.arange(len(x)), best], -10, 10)))


@dataclass
class LanguageModel:
    """Machines between families, and between the languages of each family."""

    families: Duels
    languages: dict[str, Duels]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.predict(x)
        names = np.empty(len(x), dtype=object)
        for k, label in enumerate(self.families.labels):
            own = np.flatnonzero(family == k)
            best, sure = self.languages[label].predict(x[own])
            names[own] = np.array(self.languages[label].labels, dtype=object)[best]
            score[own] = score[own] * sure
        return names, score


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       families: Mapping[str, tuple[str, ...]] = FAMILIES,
                       per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """A model of the languages named in ``lang_col``.

    It is fitted on about ``per_language`` documents of each language, drawn by a
    hash of the id. Rows without text or language are left out; None if none is left.
    """
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.col(lang_col).cast("string").alias("lang")).where(
        "lang is not null and text rlike '\\\\p{L}'")
    counts = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < share[F.col("lang")] * (1 << 40))

    def describe(batches):
        for batch in batches:
            for first, x in trigram_shares(batch.column(0)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(first, len(x)), pa.array([v.astype(np.float16).tobytes() for v in x], pa.binary())],
                    names=["lang", "x"])

    sample = drawn.select("text", "lang").mapInArrow(describe, "lang string, x binary").collect()
    sample.sort()
    names = np.array([r[0] for r in sample], dtype=object)
    x = np.ones((len(sample), FEATURES + 1), np.float32)
    for k, (_, shares) in enumerate(sample):
        x[k, :-1] = np.frombuffer(shares, np.float16)
    del sample
    if not len(names):
        return None
    family_of = {lang: family for family, langs in families.items() for lang in langs}
    family = np.array([family_of.get(n, n) for n in names], dtype=object)
    return LanguageModel(Duels.fit(x, family, np.ones(len(x), dtype=bool)), {f: Duels.fit(x, names, family == f) for f in set(family)})


def predict_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                      text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Per document: id, the columns named in ``carry``, lang_pred and score (0 to 1).

    The prediction rests on the text alone. A text that is NULL or has no letter gets
    ``und`` with score 0, as does every text if there is no model. Columns of ``docs``
    named lang_pred or score are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    carried = [id_col, *[c for c in carry if c not in (id_col, "lang_pred", "score")]]

    def predict(batches):
        for batch in batches:
            model = shared.value
            text, lettered = batch.columns[-2:]
            lettered = lettered.to_numpy(zero_copy_only=False).astype(bool)
            for first, x in trigram_shares(text):
                if model is None:
                    names, score = np.full(len(x), UNKNOWN, dtype=object), np.zeros(len(x))
                else:
                    names, score = model.predict(x)
                none = ~lettered[first:first + len(x)]
                names[none], score[none] = UNKNOWN, 0.0
                yield pa.RecordBatch.from_arrays(
                    [*[c.slice(first, len(x)) for c in batch.columns[:-2]], pa.array(names, pa.string()),
                     pa.array(score.astype(np.float64))], names=[*carried, "lang_pred", "score"])

    text = F.col(text_col).cast("string")
    schema = T.StructType([*[docs.schema[c] for c in carried], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return docs.select(*[F.col(c) for c in carried], text.alias("_text"),
                       F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("_lettered")).mapInArrow(predict, schema)
