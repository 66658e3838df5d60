"""Scores documents with a smoothed n-gram model, read as a weighted backoff automaton.

Seen n-grams are states. An arc reads a word at its smoothed probability; a failure
arc drops the oldest word of the history at a cost. One pass from left to right over
a document carries the state along and adds up log probabilities.

The counts cover the whole learning part of the corpus and stay distributed: each
pack of documents is sent the counts of its own n-grams and builds the part of the
automaton that its documents can reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.hashing import find_words, join_hashes, mix, span_hashes
from silverline.llm.packs import PACK_BYTES, ask, pack_documents, unpack, with_replies

ORDER = 2

_END = mix(np.array([1], np.uint64))[0]
_BEGIN = mix(np.array([2], np.uint64))[0]


def _tokens(texts) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each text closed by an end token, and bounds per text."""
    words = find_words(texts)
    hashes = np.insert(span_hashes(texts.data, words.start, words.end), words.first[1:], _END)
    return hashes, words.first + np.arange(len(words.first))


def _ngrams(tokens: np.ndarray, bounds: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length up to ``order``, the n-gram that ends at each token; texts start with begin marks."""
    place = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
    parts, found = [tokens], [tokens]
    for back in range(1, order):
        earlier = np.concatenate((np.full(back, _BEGIN), tokens[:-back]))[:len(tokens)]
        parts.insert(0, np.where(place >= back, earlier, _BEGIN))
        found.append(join_hashes(*parts))
    return found


def score_documents(docs: DataFrame, learn: str = "true", id_col: str = "doc_id", text_col: str = "text",
                    order: int = ORDER, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Log10 probability of every document under a model of those where ``learn`` holds.

    Returns id, learned, n_tokens, n_known, train_tokens, base_score and score. Tokens
    are words parted by white space, with A-Z taken as a-z, and one end for each
    document; a NULL or empty text is just its end. ``base_score`` is that of single
    tokens with 0.1 added to each count. In ``score`` each length of n-gram is mixed with
    the next shorter one by the share of n-grams seen once, and unknown words share the
    mass of words seen once. With nothing to learn from, all tokens are unknown.
    """
    packs = pack_documents(docs, id_col, text_col, learn, pack_bytes)

    def send(row):
        _, learned, texts = unpack(row)
        tokens, bounds = _tokens(texts)
        counted = np.repeat(learned, np.diff(bounds)).astype(np.int64)
        for n, grams in enumerate(_ngrams(tokens, bounds, order), 1):
            distinct, code = np.unique(grams, return_inverse=True)
            yield n, distinct, np.bincount(code, counted, minlength=len(distinct))

    def answer(topic, hashes, counts):
        distinct, code = np.unique(hashes, return_inverse=True)
        total = np.bincount(code, counts[:, 0], minlength=len(distinct)).astype(np.int64)
        return total[code], [total.sum(), (total > 0).sum(), (total == 1).sum()]

    replies = ask(packs, packs.count(), send, answer).checkpoint()
    facts = {r[0]: r[1:] for r in replies.where("pack is null").groupBy("topic").agg(
        *[F.sum(F.col("facts")[k]) for k in range(3)]).collect()}
    total, distinct, once = facts.get(1, (0.0, 0.0, 0.0))
    unknown = (once + 0.5) / (total + 1)
    backoff = {n: min(0.95, max(0.05, x[2] / x[0])) if x[0] else 0.5 for n, x in facts.items()}

    def score(row, counts):
        ids, learned, texts = unpack(row)
        tokens, bounds = _tokens(texts)
        grams = [np.unique(g, return_index=True, return_inverse=True)[1:] for g in _ngrams(tokens, bounds, order)]
        words, known = grams[0][1], counts[1] > 0
        base = np.log10((counts[1] + 0.1) / (total + 0.1 * (distinct + 1)))[words]
        known = np.concatenate(([0], np.cumsum(known[words])))
        ends = counts[1][words[bounds[1] - 1]]
        arcs, costs, depths = _automaton(grams, [counts[n] for n in range(1, order + 1)], bounds, int(ends), total, unknown, backoff)
        return pa.table({
            "id": ids, "learned": learned, "n_tokens": np.diff(bounds), "n_known": known[bounds[1:]] - known[bounds[:-1]],
            "train_tokens": np.full(len(ids), int(total)), "base_score": np.add.reduceat(base, bounds[:-1]),
            "score": _traverse(arcs, costs, depths, bounds, order - 1 if ends else 0)})

    return with_replies(packs, replies, score, "id bigint, learned boolean, n_tokens bigint, n_known bigint, "
                        "train_tokens bigint, base_score double, score double").withColumnRenamed("id", id_col)


_NO_ARC = 1.0


def _automaton(grams, seen, bounds, n_texts: int, total: float, unknown: float, backoff: dict[int, float]):
    """The part of the automaton that these texts can reach: (arcs, costs, depths).

    A state is a seen n-gram, found by its length and by the token that it ends at.
    ``arcs[d]`` is, for each token, the log probability of the arc that reads it in the state of
    length d, or _NO_ARC; ``costs[d]`` is what the failure arc to the next shorter state
    costs, and ``depths`` the length of the state that a token leads to. Each distinct
    n-gram is worked out once, at its first place.
    """
    starts = np.zeros(int(bounds[-1]), dtype=bool)
    starts[bounds[:-1]] = True
    code = [c for _, c in grams]
    chance = np.where(seen[0] > 0, (1 - unknown) * seen[0] / max(total, 1), unknown)
    arcs, costs = [np.log10(chance)[code[0]].tolist()], [0.0]
    depths = np.zeros(len(starts), np.int64)
    for k in range(1, len(grams)):
        depths = np.where(seen[k - 1][code[k - 1]] > 0, k, depths)
        at, share = grams[k][0], backoff[k + 1]
        held = np.where(starts[at], n_texts, seen[k - 1][code[k - 1][at - 1]])
        shorter = chance[code[k - 1][at]]
        chance = np.where(held > 0, (1 - share) * seen[k] / np.maximum(held, 1) + share * shorter, shorter)
        arcs.append(np.where(seen[k] > 0, np.log10(chance), _NO_ARC)[code[k]].tolist())
        costs.append(float(np.log10(share)))
    return arcs, costs, depths.tolist()


def _traverse(arcs: list[list[float]], costs: list[float], depths: list[int], bounds: np.ndarray, first: int) -> list[float]:
    """Runs each text through the automaton once, from left to right; ``first`` is the length of the begin state."""
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        depth, score = first, 0.0
        for k in range(a, b):
            weight = arcs[depth][k]
            while weight > 0:
                score += costs[depth]
                depth -= 1
                weight = arcs[depth][k]
            score += weight
            depth = depths[k]
        found.append(score)
    return found
