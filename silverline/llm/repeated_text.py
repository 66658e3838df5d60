"""Finds and removes long byte strings that occur earlier in the corpus.

Instead of sorting every suffix of the corpus, it looks at sampled ones. Every stretch of ``length`` bytes has one
anchor, the place in it where a 32-byte hash is least, so equal stretches have equal
anchors wherever they are. In the first round anchors are ranked by these 32 bytes and
by all the text around them that they stand for: those whose bytes occur once are
settled, as are whole surroundings that occurred before. Only stretches around anchors
left undecided are ranked by all their ``length`` bytes in the second round.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from silverline.llm.hashing import join_hashes, mix
from silverline.llm.packs import ask, ask_again, pack_documents, unpack, with_replies

LENGTH = 100
PACK_BYTES = 1 << 20
SEED = 32
#: Places looked at in one go, so that intermediate arrays stay small beside the text.
PIECE = 1 << 16

_U = np.uint64
_PLACE = _U((1 << 32) - 1)
_BASE = 0x9E3779B97F4A7C15


class _Ranges:
    """Hashes of any byte ranges of a buffer, capitals kept apart."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        base = np.full(n, _BASE, dtype=_U)
        back = np.full(n, pow(_BASE, -1, 1 << 64), dtype=_U)
        base[0] = back[0] = 1
        np.multiply.accumulate(base, out=base)
        self.back = np.multiply.accumulate(back, out=back)
        values = mix(np.arange(1, 257, dtype=_U) * _U(0xA24BAED4963EE407))
        self.sums = np.zeros(n, dtype=_U)
        for k in range(0, n - 1, PIECE):
            self.sums[k + 1:k + 1 + PIECE] = values[data[k:k + PIECE]] * base[k:min(k + PIECE, n - 1)]
        np.cumsum(self.sums, out=self.sums)

    def __call__(self, start: np.ndarray, end: np.ndarray | int) -> np.ndarray:
        """Hashes of the ranges from ``start`` to ``end``, or of ``end`` bytes each."""
        out = np.empty(len(start), dtype=_U)
        for k in range(0, len(start), PIECE):
            a = start[k:k + PIECE]
            b = a + end if isinstance(end, int) else end[k:k + PIECE]
            out[k:k + PIECE] = mix((self.sums[b] - self.sums[a]) * self.back[a] + (b - a).astype(_U))
        return out


def _least_places(ranges: _Ranges, count: int, width: int) -> np.ndarray:
    """For each of the first ``count`` places, the one of ``width`` places from there on whose seed hash is least."""
    out = np.empty(count, dtype=np.int64)
    for k in range(0, count, PIECE):
        at = np.arange(k, min(k + PIECE, count) + width - 1)
        least = (ranges(at, SEED) & ~_PLACE) | at.astype(_U)
        covered = 1
        while covered < width:  # least value over ever wider runs of places
            step = min(covered, width - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        out[k:k + PIECE] = least & _PLACE
    return out


def _anchors(texts, length: int):
    """(hashes, starts, anchor of each start, first and last start of each anchor's run)."""
    ranges = _Ranges(texts.data)
    whole = np.ones(len(texts.data), dtype=bool)
    for low, high in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist()):
        whole[max(low, high - length + 1):high] = False
    starts = np.flatnonzero(whole)
    if not len(starts):
        return ranges, starts, starts, starts, starts
    anchor = _least_places(ranges, len(texts.data) - length + 1, length - SEED + 1)[starts]
    # starts of one text follow each other without a gap
    new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (starts[1:] - starts[:-1] > 1)))
    first = np.flatnonzero(new)
    last = np.concatenate((first[1:], [len(starts)])) - 1
    return ranges, starts, anchor[first], first, last


def _distinct(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes, the least id of each, the index of its first place, and the inverse."""
    order = np.lexsort((ids, hashes))
    ranked = hashes[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1])) if len(ranked) else np.zeros(0, bool)
    del ranked
    inverse = np.empty(len(hashes), dtype=np.int64)
    inverse[order] = np.cumsum(new) - 1
    place = order[new]
    return hashes[place], ids[place], place, inverse


def _around(texts, ids: np.ndarray, length: int):
    """Anchors of a pack: hashes of their seeds and of all the text each stands for, and their documents."""
    ranges, starts, anchor, first, last = _anchors(texts, length)
    low, high = starts[first], starts[last] + length
    whole = join_hashes(ranges(low, high), (anchor - low).astype(_U))
    # anchors have the least hashes of all places; mixed again, they spread evenly over the buckets
    return ranges, starts, first, last, mix(ranges(anchor, SEED)), whole, ids[np.searchsorted(texts.bounds, low, side="right") - 1]


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                         with_text: bool = True, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Per document: n_bytes, n_removed, spans, kept_text (if ``with_text``) and kept_sha256.

    A byte goes if some ``length`` bytes around it also start earlier: in a document
    with a smaller id, or before in the same one. All judgements rest on the input.
    ``spans`` are the removed byte ranges, end exclusive; cuts may fall inside a
    character, so ``kept_text`` is binary. Ids are unique whole numbers. NULL and
    shorter texts lose nothing.
    """
    packs = pack_documents(docs, id_col, text_col, pack_bytes=pack_bytes)
    n_packs = packs.count()

    def send_anchors(row):
        ids, _, texts = unpack(row)
        seed, whole, owner = _around(texts, ids, length)[-3:]
        distinct, least, place, _ = _distinct(whole, owner)
        order = np.argsort(seed[place], kind="stable")
        yield 1, seed[place][order], np.stack([distinct.view(np.int64), least], axis=1)[order]

    def judge_anchors(topic, seeds, values):
        """0: its seed is nowhere else; otherwise 2 for the first place of a surrounding, 3 for a later one."""
        whole, ids = values[:, 0].copy().view(_U), values[:, 1]
        distinct, least, place, code = _distinct(whole, ids)
        kinds = np.unique(seeds[place], return_counts=True)
        alone = kinds[1][np.searchsorted(kinds[0], seeds)] == 1
        return np.where(ids > least[code], 3, np.where(alone, 0, 2)), []

    around = ask(packs, n_packs, send_anchors, judge_anchors).checkpoint()

    def undecided(row, replies):
        """Stretches removed for sure, and those still to be compared as a whole."""
        ids, _, texts = unpack(row)
        ranges, starts, first, last, seed, whole, owner = _around(texts, ids, length)
        gone = np.zeros(len(starts), dtype=bool)
        if not len(starts):
            return ids, texts, starts, gone, starts, np.zeros(0, _U), np.zeros(0, np.int64)
        distinct, _, place, code = _distinct(whole, owner)
        told = np.empty(len(distinct), np.int64)
        told[np.argsort(seed[place], kind="stable")] = replies[1]
        verdict = np.where(place[code] != np.arange(len(code)), 3, told[code])
        run = last - first + 1
        gone = np.repeat(verdict == 3, run)
        open_ = np.flatnonzero(np.repeat(verdict == 2, run))
        at = starts[open_]
        return ids, texts, starts, gone, open_, ranges(at, length), np.repeat(owner[verdict == 2], run[verdict == 2])

    def send_stretches(row, replies):
        _, _, _, _, _, hashes, owner = undecided(row, replies)
        distinct, least, _, _ = _distinct(hashes, owner)
        yield 2, distinct, least

    def judge_stretches(topic, hashes, values):
        ids = values[:, 0]
        _, least, _, code = _distinct(hashes, ids)
        return (ids > least[code]).astype(np.int64), []

    def finish(row, replies):
        ids, texts, starts, gone, open_, hashes, owner = undecided(row, replies)
        if len(open_):
            _, _, place, code = _distinct(hashes, owner)
            gone[open_] = (replies[2][code] == 1) | (place[code] != np.arange(len(code)))
        n = len(texts.data)
        cover = np.bincount(starts[gone], minlength=n + 1) - np.bincount(starts[gone] + length, minlength=n + 1)
        removed = np.cumsum(cover)[:n] > 0
        out = []
        for k, (a, b) in enumerate(zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist())):
            own = removed[a:b]
            edges = np.flatnonzero(np.diff(np.concatenate(([False], own, [False]))))
            kept = texts.data[a:b][~own].tobytes() if len(edges) else texts.data[a:b].tobytes()
            out.append({"id": int(ids[k]), "n_bytes": b - a, "n_removed": int(own.sum()),
                        "spans": [{"start": int(x), "end": int(y)} for x, y in zip(edges[::2], edges[1::2])],
                        "kept_text": kept if with_text else None, "kept_sha256": hashlib.sha256(kept).hexdigest()})
        return pa.Table.from_pylist(out, _RESULT)

    stretches = ask_again(packs, around, n_packs, send_stretches, judge_stretches)
    return with_replies(packs, around.union(stretches), finish, _RESULT_DDL).withColumnRenamed("id", id_col)


_RESULT = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                     ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     ("kept_text", pa.binary()), ("kept_sha256", pa.string())])
_RESULT_DDL = ("id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, "
               "kept_text binary, kept_sha256 string")
