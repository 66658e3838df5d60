"""Encodes texts with a published byte-pair vocabulary in sentencepiece format, and decodes them.

Each distinct word of a batch is encoded once. All of them lie in one flat array of
symbols; a round finds the best pair of every word and merges it, leftmost first, until
no word has a pair left. Token ids are those of the sentencepiece library.
"""

from __future__ import annotations

import codecs
import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.hashing import Texts, slices

SLICE_BYTES = 4 << 20
#: Words of more symbols are merged pair by pair, as rounds would take a pass over them for each merge.
LONG_WORD = 256

_SPACE, _MARK = 0x20, "▁"
_BITS = np.int64(32)
_PLACE = np.int64((1 << 32) - 1)
_NEVER = np.int64(1 << 30)  # worse than any rank


@dataclass
class Vocabulary:
    """Pieces of a byte-pair model. A symbol is a piece's id, or ``size`` plus the code point of any other character."""

    pieces: list[bytes]
    begin: int
    end: int
    byte_ids: np.ndarray
    characters: dict[int, int]  # code points with a piece of their own, and its id
    pairs: np.ndarray  # sorted; left symbol in the high half, right one in the low half
    merged: np.ndarray  # the piece that each pair makes
    ranks: np.ndarray  # by piece; lower merges first
    neighbours: np.ndarray  # sorted pairs of symbols of single characters that stand side by side in a piece
    stripped: np.ndarray  # by piece; whether it starts with a space that a text's first piece loses

    @property
    def size(self) -> int:
        return len(self.pieces)

    @cached_property
    def symbols(self) -> np.ndarray:
        """The symbol of each code point."""
        found = np.arange(self.size, self.size + 0x110000)
        found[list(self.characters)] = list(self.characters.values())
        return found

    @cached_property
    def merges(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.merged.tolist()))

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or -1."""
        wanted = (left << _BITS) | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], -1)


def load_vocabulary(model_file: str) -> Vocabulary:
    """Reads a byte-pair model with byte fallback whose only rewriting is a space before each text."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    if model.normalize(" Ａ  ﬁ ") != f"{_MARK}{_MARK}Ａ{_MARK}{_MARK}ﬁ{_MARK}" or not any(map(model.is_byte, ids)):
        raise ValueError(f"{model_file} rewrites its input or has no pieces for single bytes")
    plain = {model.id_to_piece(i).replace(_MARK, " "): i for i in ids
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    size = len(ids)
    symbol = lambda part: plain.get(part, size + ord(part) if len(part) == 1 else None)
    merges, neighbours = {}, set()
    for piece, i in plain.items():
        for cut in range(1, len(piece)):
            left, right = symbol(piece[:cut]), symbol(piece[cut:])
            neighbours.add(symbol(piece[cut - 1]) << 32 | symbol(piece[cut]))
            if left is not None and right is not None:
                merges[left << 32 | right] = i
    pairs = np.array(sorted(merges), np.int64)
    scores = np.array([model.get_score(i) for i in ids])
    text, byte_ids = [b""] * size, np.zeros(256, np.int64)
    for i in ids:
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[1:-1], 16)
            byte_ids[value], text[i] = i, bytes([value])
        elif model.is_unknown(i):
            text[i] = model.decode([i]).encode()
        elif not model.is_control(i):
            text[i] = model.id_to_piece(i).replace(_MARK, " ").encode()
    return Vocabulary(
        text, model.bos_id(), model.eos_id(), byte_ids, {ord(p): i for p, i in plain.items() if len(p) == 1}, pairs, np.array([merges[p] for p in pairs.tolist()], np.int64),
        np.unique(-scores, return_inverse=True)[1].astype(np.int64), np.array(sorted(neighbours), np.int64),
        np.array([not model.is_byte(i) and model.id_to_piece(i).startswith(_MARK) for i in ids]))


def _merge_long(vocabulary: Vocabulary, symbols: list[int]) -> tuple[list[int], list[int]]:
    """Places and symbols left of one long word after merging its best pair, leftmost first, again and again."""
    merges, ranks = vocabulary.merges, vocabulary.ranks
    after, before = [*range(1, len(symbols)), -1], list(range(-1, len(symbols) - 1))
    queue: list[tuple[int, int, int, int]] = []

    def offer(left: int, right: int) -> None:
        piece = merges.get(symbols[left] << 32 | symbols[right]) if left >= 0 and right >= 0 else None
        if piece is not None:
            heapq.heappush(queue, (int(ranks[piece]), left, right, symbols[left] << 32 | symbols[right]))

    for k in range(len(symbols) - 1):
        offer(k, k + 1)
    while queue:
        _, left, right, pair = heapq.heappop(queue)
        if after[left] != right or symbols[left] << 32 | symbols[right] != pair:
            continue
        symbols[left], symbols[right] = merges[pair], -1
        after[left], after[right] = after[right], -1
        if after[left] >= 0:
            before[after[left]] = left
        offer(before[left], left)
        offer(left, after[left])
    places = [k for k, s in enumerate(symbols) if s >= 0]
    return places, [symbols[k] for k in places]


def merge_words(vocabulary: Vocabulary, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and symbols that are left after merging; ``first`` marks the symbols that start a word."""
    place, done = np.arange(len(symbols)), []
    sizes = np.diff(np.append(np.flatnonzero(first), len(first)))
    if (sizes > LONG_WORD).any():
        for start, size in zip(np.flatnonzero(first)[sizes > LONG_WORD].tolist(), sizes[sizes > LONG_WORD].tolist()):
            places, left = _merge_long(vocabulary, symbols[start:start + size].tolist())
            done.append((np.array(places) + start, np.array(left)))
        short = np.repeat(sizes <= LONG_WORD, sizes)
        place, symbols, first = place[short], symbols[short], first[short]
    # the piece that each symbol makes with the next one of its word
    piece = np.full(len(symbols), -1, np.int64)
    inner = np.flatnonzero(~first)
    piece[inner - 1] = vocabulary.merge(symbols[inner - 1], symbols[inner])
    while len(symbols):
        starts = np.flatnonzero(first)
        key = np.where(piece >= 0, vocabulary.ranks[piece], _NEVER) << _BITS | np.arange(len(piece))
        best = np.minimum.reduceat(key, starts)
        live = best < _NEVER << _BITS
        if not live.all():
            stay = np.repeat(live, np.diff(np.append(starts, len(first))))
            done.append((place[~stay], symbols[~stay]))
            moved = np.cumsum(stay) - 1
            place, symbols, first, piece = place[stay], symbols[stay], first[stay], piece[stay]
            at = moved[best[live] & _PLACE]
        else:
            at = best & _PLACE
        if not len(at):
            break
        symbols[at] = piece[at]
        stay = np.ones(len(symbols), dtype=bool)
        stay[at + 1] = False
        place, symbols, first, piece = place[stay], symbols[stay], first[stay], piece[stay]
        at = at - np.arange(len(at))  # each word has lost one symbol
        closed = np.append(first[1:], True)
        piece[at] = -1
        for left in (at[~closed[at]], at[~first[at]] - 1):
            piece[left] = vocabulary.merge(symbols[left], symbols[left + 1])
    place, symbols = (np.concatenate(x) for x in zip(*done)) if done else (place, symbols)
    order = np.argsort(place, kind="stable")
    return place[order], symbols[order]


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """values[starts[i]:starts[i] + sizes[i]] for all i, one after another."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def encode_words(vocabulary: Vocabulary, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, one after another, and the number of each word's."""
    text = b"".join(words.to_pylist()).decode()
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    symbols = vocabulary.symbols[points]
    n_bytes = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
    byte_place = np.cumsum(n_bytes) - n_bytes
    ends = np.cumsum([len(w) for w in words.to_pylist()])
    word = np.searchsorted(ends, byte_place, side="right")
    # characters that no piece has side by side can be parted: no merge crosses them
    pairs = (symbols[:-1] << _BITS) | symbols[1:]
    at = np.minimum(np.searchsorted(vocabulary.neighbours, pairs), len(vocabulary.neighbours) - 1)
    first = np.ones(len(symbols), dtype=bool)
    first[1:] = (word[1:] != word[:-1]) | (vocabulary.neighbours[at] != pairs)
    place, symbols = merge_words(vocabulary, symbols, first)
    word = word[place]
    known = symbols < vocabulary.size
    if not known.all():  # other characters become their bytes
        sizes = np.where(known, 1, n_bytes[place])
        raw = vocabulary.byte_ids[np.frombuffer(text.encode(), np.uint8)]
        spelled = _gather(raw, byte_place[place], sizes)
        symbols, word = np.where(np.repeat(known, sizes), np.repeat(symbols, sizes), spelled), np.repeat(word, sizes)
    return symbols, np.bincount(word, minlength=len(words))


def encode(vocabulary: Vocabulary, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, one after another, with begin and end ids, and bounds per text."""
    data, bounds = texts.data, texts.bounds
    mark = _MARK.encode()
    if mark in (raw := data.tobytes()):  # the character that stands for a space is read as one
        parts = [raw[a:b].replace(mark, b" ") for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        data, bounds = np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])
    filled = np.diff(bounds) > 0
    starts = bounds[:-1][filled]
    data = np.insert(data, starts, _SPACE)
    starts = starts + np.arange(len(starts))
    if not len(data):
        return np.tile([vocabulary.begin, vocabulary.end], len(texts)), 2 * np.arange(len(texts) + 1)
    space = data == _SPACE
    first = space & ~np.concatenate(([False], space[:-1]))
    first[starts] = True
    edges = np.append(np.flatnonzero(first), len(data)).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
    ids, sizes = encode_words(vocabulary, words.dictionary)
    # begin and end ids are two more words
    ids, sizes = np.append(ids, [vocabulary.begin, vocabulary.end]), np.append(sizes, [1, 1])
    code = words.indices.to_numpy()
    word_bounds = np.zeros(len(texts) + 1, np.int64)
    word_bounds[1:][filled] = np.diff(np.append(np.searchsorted(edges[:-1], starts), len(code)))
    word_bounds = np.cumsum(word_bounds)
    code = np.insert(code, np.stack([word_bounds[:-1], word_bounds[1:]], 1).ravel(), np.tile([len(sizes) - 2, len(sizes) - 1], len(texts)))
    all_ids = _gather(ids, (np.cumsum(sizes) - sizes)[code], sizes[code])
    ends = np.concatenate(([0], np.cumsum(sizes[code])))
    return all_ids, ends[word_bounds + 2 * np.arange(len(texts) + 1)]


def _one_mark_per_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("one-mark-per-byte", _one_mark_per_byte)


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): the tokens of every whole text as little-endian unsigned 32-bit numbers, as token files hold them.

    Ids start with the model's begin id and close with its end id; NULL and empty texts
    have just those. Every row gives one row, also where ids repeat or are NULL.
    """
    vocabulary = load_vocabulary(model_file)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for texts in slices(batch.column(1), SLICE_BYTES):
                ids, bounds = encode(vocabulary, texts)
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(texts), [None, pa.py_buffer((bounds * 4).astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first_row, len(texts)), data.cast(pa.binary())], names=["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {kind}, ids binary").withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """Adds ``decoded``, the text of the token ids in ``ids_col``; NULL ids have none.

    Begin and end ids are left out, as is the space that encoding put before the text.
    Bytes that are not valid UTF-8 become one replacement character each.
    """
    vocabulary = load_vocabulary(model_file)
    sizes = np.array([len(p) for p in vocabulary.pieces], np.int64)
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)

    def decode(raw: bytes) -> str:
        ids = np.frombuffer(raw, "<u4")
        ids = ids[sizes[ids] > 0]
        text = _gather(data, starts[ids], sizes[ids])[int(len(ids) > 0 and vocabulary.stripped[ids[0]]):]
        return text.tobytes().decode("utf-8", "one-mark-per-byte")

    def run(batches):
        for batch in batches:
            texts = [None if raw is None else decode(raw) for raw in batch.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, decoded string")
