"""Mixes documents to target token shares when each belongs to several domains in part.

A softmax classifier, fitted on labelled documents, gives every document a
probability for each domain. Non-negative rates are then fitted by projected
gradient steps, so that the expected tokens of each domain meet the targets. A step
needs one number for each domain from all documents; a document's rate follows from
the past steps, so nothing per document is stored between them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.hashing import find_words, slices, span_hashes
from silverline.session import shared_dir

#: Labelled documents that the classifier is fitted on, about.
SAMPLE_ROWS = 6_000
#: Documents of the sample that must use a word for it to count.
LEAST_DOCS = 5
#: Pull of each rate towards 1, against the squared error of the domain shares.
PULL = 0.001
#: A domain with a smaller share of all tokens counts as if it had this one, so that the pull does not outweigh it.
LEAST_WEIGHT = 0.05
#: From the higher rate on a document is kept for sure, up to the lower one it is left out.
SURE_RATE, NO_RATE = 0.8, 0.05

_MASK = np.uint64((1 << 20) - 1)


def _style(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Shares of capitals, digits, exclamation marks and symbols in the bytes of each text."""
    kinds = np.zeros((5, 256), dtype=bool)
    kinds[0, 65:91] = kinds[1, 48:58] = True
    kinds[2, [33, 63]] = kinds[3, [ord(c) for c in "#*$%&|<>{}=~^\\"]] = kinds[4, [10]] = True
    size = np.maximum(np.diff(bounds), 1)
    sums = [np.concatenate(([0], np.cumsum(k[data]))) for k in kinds]
    return np.sqrt(np.stack([(s[bounds[1:]] - s[bounds[:-1]]) / size for s in sums], axis=1))


def _features(column):
    """(first row, number of words, style shares, row and hash of each distinct word) for each slice."""
    for texts in slices(column):
        words = find_words(texts)
        hashes = span_hashes(texts.data, words.start, words.end)
        row = np.repeat(np.arange(len(texts)), np.diff(words.first))
        yield texts.first_row, np.diff(words.first), _style(texts.data, texts.bounds), row, hashes


@dataclass
class DomainModel:
    """Softmax weights over known words and style shares."""

    domains: list[str]
    vocabulary: np.ndarray
    words: np.ndarray
    style: np.ndarray
    bias: np.ndarray

    def __post_init__(self):
        self.likely = np.zeros(1 << 20, dtype=bool)
        self.likely[self.vocabulary & _MASK] = True

    def known(self, row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, word number) of every known word, once for each text."""
        maybe = np.flatnonzero(self.likely[hashes & _MASK])
        code = np.searchsorted(self.vocabulary, hashes[maybe]).clip(max=max(0, len(self.vocabulary) - 1))
        same = self.vocabulary[code] == hashes[maybe] if len(self.vocabulary) else np.zeros(0, bool)
        pairs = np.unique(row[maybe[same]] * len(self.vocabulary) + code[same])
        return np.divmod(pairs, max(1, len(self.vocabulary)))

    def predict(self, style: np.ndarray, row: np.ndarray, code: np.ndarray) -> np.ndarray:
        scores = style @ self.style + self.bias
        for k in range(len(self.domains)):
            scores[:, k] += np.bincount(row, self.words[code, k], minlength=len(style))
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def fit(self, style: np.ndarray, row: np.ndarray, code: np.ndarray, truth: np.ndarray, steps: int = 250) -> None:
        """Adam steps on the cross entropy, with a small penalty on large weights."""
        parts = [self.words, self.style, self.bias]
        mean, spread = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        for step in range(1, steps + 1):
            error = (self.predict(style, row, code) - truth) / len(truth)
            by_word = np.stack([np.bincount(code, error[row, k], minlength=len(self.vocabulary))
                                for k in range(truth.shape[1])], axis=1)
            for k, slope in enumerate((by_word, style.T @ error, error.sum(axis=0))):
                slope = slope + 2e-5 * parts[k]
                mean[k] += 0.1 * (slope - mean[k])
                spread[k] += 0.01 * (slope * slope - spread[k])
                parts[k] -= 0.1 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)


def _even_shares(counts: Mapping[str, int], rows: int) -> dict[str, float]:
    """Share of each domain to draw for about ``rows`` rows: small domains whole, the others evenly."""
    shares, left = {}, float(rows)
    for k, (domain, n) in enumerate(sorted(counts.items(), key=lambda c: c[1])):
        shares[domain] = min(1.0, left / (len(counts) - k) / n)
        left -= shares[domain] * n
    return shares


def fit_domains(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> DomainModel:
    """A classifier of the domains in ``labelled``, whose columns are (id, domain).

    It is fitted on about ``sample_rows`` labelled documents, drawn by a hash of the
    id, as many of each domain as of the others if there are enough. The bias is then
    set to the true shares of the domains. Rows with a NULL are left out. With nothing
    labelled there is one domain, ''.
    """
    shared_dir(docs.sparkSession)
    labelled = labelled.toDF("id", "domain").where("id is not null and domain is not null")
    counts = {str(r[0]): r[1] for r in labelled.groupBy("domain").count().collect()}
    domains = sorted(counts) or [""]
    drawn_share = _even_shares(counts, sample_rows)
    share = F.create_map(*[F.lit(x) for pair in drawn_share.items() for x in pair]) if counts else F.create_map(F.lit(""), F.lit(0.0))
    drawn = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < share[F.col("domain").cast("string")] * (1 << 40))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(
        F.broadcast(drawn), "id").select("domain", "text")

    def describe(batches):
        for batch in batches:
            for first, n_words, style, row, hashes in _features(batch.column(1)):
                ends = np.concatenate(([0], np.cumsum(n_words)))
                own = [np.unique(hashes[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(own)).cast(pa.string()), pa.array(list(style), pa.list_(pa.float64())),
                     pa.array(own, pa.binary())], names=["domain", "style", "words"])

    described = rows.mapInArrow(describe, "domain string, style array<double>, words binary")
    sample = sorted(described.collect())
    none = np.zeros(0, np.uint64)
    if not sample:
        return DomainModel(domains, none, np.zeros((0, len(domains))), np.zeros((5, len(domains))), np.zeros(len(domains)))
    sets = [np.frombuffer(r[2], np.uint64) for r in sample]
    vocabulary, used = np.unique(np.concatenate(sets), return_counts=True)
    vocabulary = vocabulary[used >= LEAST_DOCS]
    model = DomainModel(domains, vocabulary, np.zeros((len(vocabulary), len(domains))), np.zeros((5, len(domains))),
                        np.zeros(len(domains)))
    row, code = model.known(np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets))
    truth = np.array([[float(r[0] == d) for d in domains] for r in sample])
    model.fit(np.array([r[1] for r in sample]), row, code, truth)
    model.bias -= np.log([drawn_share[d] for d in domains])
    return model


def predict_domains(docs: DataFrame, model: DomainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, posteriors): the number of words and a probability for each domain of the model."""
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            for first, n_words, style, row, hashes in _features(batch.column(1)):
                found = shared.value.predict(style, *shared.value.known(row, hashes))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(found)), pa.array(n_words.astype(np.int64)),
                     pa.array(list(found), pa.list_(pa.float64()))], names=["id", "n_tokens", "posteriors"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        predict, f"id {kind}, n_tokens bigint, posteriors array<double>").withColumnRenamed("id", id_col)


def _rates(posteriors: np.ndarray, slopes: list[np.ndarray], pull: float) -> np.ndarray:
    """Rates after projected gradient steps with momentum, given the slope of each step."""
    rate = ahead = np.ones(len(posteriors))
    for k, slope in enumerate(slopes):
        new = np.maximum(0.0, ahead - (posteriors @ slope + pull * (ahead - 1)) / (1 + pull))
        ahead = new + k / (k + 3) * (new - rate)
        rate = new
    return ahead, rate


def mix_to_targets(predicted: DataFrame, domains: list[str], shares: Mapping[str, float], tokens: float | None = None,
                   steps: int = 60, pull: float = PULL) -> DataFrame:
    """``predicted`` with a non-negative ``rate`` for each document.

    Rates make the expected tokens of each domain meet ``shares`` of ``tokens``;
    a domain without a share gets none. Without ``tokens`` the domain with the largest
    share is used whole and sets the total; the others get their share of it at most,
    and a scarce one falls short. Among equal solutions, rates near 1 win. The
    input should be a stored table, since each step reads it. Without any tokens all
    rates are 1.
    """
    wanted = np.array([max(0.0, float(shares.get(d, 0.0))) for d in domains])
    wanted = wanted / (wanted.sum() or 1.0)

    def totals(slopes: list[np.ndarray]) -> np.ndarray:
        def add(batches):
            total = np.zeros(len(domains))
            for batch in batches:
                p = batch.column(1).flatten().to_numpy().reshape(-1, len(domains))
                total += (batch.column(0).to_numpy() * _rates(p, slopes, pull)[0]) @ p
            yield pa.RecordBatch.from_arrays([pa.array([list(total)], pa.list_(pa.float64()))], names=["total"])

        part = predicted.select("n_tokens", "posteriors").mapInArrow(add, "total array<double>")
        return np.array(part.agg(*[F.sum(F.col("total")[k]) for k in range(len(domains))]).first(), float)

    all_tokens = totals([])
    whole = float(np.nansum(all_tokens))
    slopes: list[np.ndarray] = []
    if whole > 0 and wanted.sum() > 0:
        if tokens is None:
            main = max(range(len(domains)), key=lambda k: (wanted[k], all_tokens[k]))
            target = np.minimum(wanted * all_tokens[main] / wanted[main], all_tokens) / whole
        else:
            target = wanted * tokens / whole
        weight = LEAST_WEIGHT / np.clip(all_tokens / whole, 1e-12, LEAST_WEIGHT)
        for _ in range(steps):
            slope = weight * (totals(slopes) / whole - target)
            slopes.append(slope)
            if len(slopes) > 1 and np.abs(slopes[-1] - slopes[-2]).max() < 1e-5:
                break

    def rate(batches):
        for batch in batches:
            p = batch.column(batch.schema.get_field_index("posteriors")).flatten().to_numpy().reshape(-1, len(domains))
            yield batch.append_column("rate", pa.array(_rates(p, slopes, pull)[1]))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in predicted.schema)
    return predicted.mapInArrow(rate, f"{fields}, rate double")


def draw_by_rate(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id", sure_rate: float = SURE_RATE,
                 no_rate: float = NO_RATE) -> DataFrame:
    """The rows of ``docs`` drawn with their rate as probability.

    From ``sure_rate`` on all rows are kept and up to ``no_rate`` none, so that the
    classifier's small doubts neither lose clean documents nor let unwanted ones in.
    """
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
    kept = rates.where((F.col("rate") >= sure_rate) | ((F.col("rate") > no_rate) & (draw < F.col("rate")))).select(id_col)
    return docs.join(kept, id_col, "left_semi")
