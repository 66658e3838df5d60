"""Word and window hashes over Arrow text columns, computed with numpy.

The text of an Arrow batch is one contiguous byte buffer. These helpers find the
words in it and hash each one from prefix sums, so no Python object is made per
word. Work goes through the buffer in short pieces, which bounds memory for very
long texts. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U)
    out[0] = 1
    return np.multiply.accumulate(out)


def _byte_values() -> np.ndarray:
    """A 64-bit value per byte; A-Z share the values of a-z."""
    values = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_POWERS = _powers(_BASE, PIECE_BYTES + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), PIECE_BYTES + 1)

#: Bytes that end a word: space and the controls from tab to carriage return.
SPACE_SEPARATED = np.ones(256, dtype=bool)
SPACE_SEPARATED[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of words made of ASCII letters, ASCII digits and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x41, 0x5B), *range(0x80, 0x100)]] = True


@dataclass
class Texts:
    """UTF-8 bytes of consecutive rows; text i is data[bounds[i]:bounds[i + 1]]."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of some texts in order; those of text i are [first[i], first[i + 1])."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = 1 << 20) -> Iterator[Texts]:
    """Whole texts in slices of about ``max_bytes``; NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + max_bytes, side="right")) - 1)
        yield Texts(at, data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
        at = to


def find_words(texts: Texts, word_bytes: np.ndarray = SPACE_SEPARATED) -> Words:
    """Maximal runs of word bytes, none of them across two texts."""
    inside = np.zeros(len(texts.data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[texts.data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    cuts = np.unique(texts.bounds[1:-1])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):
        start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
    return Words(start, end, np.searchsorted(start, texts.bounds))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of data[start[i]:end[i]] for ascending starts and ends, A-Z taken as a-z."""
    out = np.empty(len(start), dtype=_U)
    at = 0
    while at < len(start):
        low = int(start[at])
        to = max(at + 1, int(np.searchsorted(end, low + PIECE_BYTES, side="right")))
        high = int(end[to - 1])
        if high - low > PIECE_BYTES:
            out[at] = _long_hash(data[low:high])
        else:
            sums = np.zeros(high - low + 1, dtype=_U)
            np.cumsum(_VALUES[data[low:high]] * _POWERS[:high - low], out=sums[1:])
            s, e = start[at:to] - low, end[at:to] - low
            out[at:to] = (sums[e] - sums[s]) * _INVERSE[s]
        at = to
    return mix(out + (end - start).astype(_U) * _U(0xD6E8FEB86659FD93))


def _long_hash(data: np.ndarray) -> np.uint64:
    total, shift = 0, 1
    step = pow(_BASE, PIECE_BYTES, 1 << 64)
    for at in range(0, len(data), PIECE_BYTES):
        piece = _VALUES[data[at:at + PIECE_BYTES]]
        total += shift * int(np.sum(piece * _POWERS[:len(piece)], dtype=_U))
        shift = shift * step % (1 << 64)
    return _U(total % (1 << 64))


def join_hashes(*parts: np.ndarray) -> np.ndarray:
    """One hash for a sequence of hashes, element by element."""
    out = np.zeros(len(parts[0]), dtype=_U)
    for part in parts:
        out = mix(out * _U(0xA24BAED4963EE407) + part + _U(1))
    return out
