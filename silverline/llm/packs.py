"""Questions that every part of a corpus asks about all the others.

Documents are put into packs of a few megabytes of compressed text. A pack sends the
sorted distinct hashes of what it holds to the buckets that own them; an owner sees
each hash once per pack, works out an answer from all packs, and sends it back in the
same order. So a hash that occurs in every document costs one entry per pack, and no
pack or bucket grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.hashing import Texts, slices
from silverline.session import shared_dir

PACK_BYTES = 2 << 20
#: Packs whose hashes one bucket's share amounts to.
PACKS_PER_BUCKET = 4

_U = np.uint64


def squeeze(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, lowest bytes of all first."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return zstandard.compress(planes.tobytes(), 1)


def stretch(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``squeeze`` was given."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(kind).ravel()


def pack_documents(docs: DataFrame, id_col: str, text_col: str, flag: str | None = None,
                   pack_bytes: int = PACK_BYTES) -> DataFrame:
    """(pack, ids, flags, bounds, text): documents in packs, stored in the shared folder.

    Ids are unique whole numbers; rows without one are left out. A NULL text is empty.
    """
    shared_dir(docs.sparkSession)

    def pack(batches):
        for batch in batches:
            for texts in slices(batch.column(2), pack_bytes):
                ids = batch.column(0).slice(texts.first_row, len(texts)).to_numpy()
                flags = batch.column(1).slice(texts.first_row, len(texts)).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([
                    pa.array([int(ids[0])], pa.int64()), pa.array([squeeze(ids)]), pa.array([flags.astype(np.uint8).tobytes()]),
                    pa.array([squeeze(texts.bounds)]), pa.array([zstandard.compress(texts.data.tobytes(), 3)])],
                    names=["pack", "ids", "flags", "bounds", "text"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.expr(flag or "true"), F.lit(False)).alias("flag"),
                       F.col(text_col).cast("string").alias("text"))
    return rows.where("id is not null").mapInArrow(pack, "pack bigint, ids binary, flags binary, bounds binary, text binary").checkpoint()


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray, Texts]:
    """(ids, flags, texts) of a pack."""
    text = np.frombuffer(zstandard.decompress(row["text"]), np.uint8)
    return (stretch(row["ids"], np.int64), np.frombuffer(row["flags"], np.uint8).astype(bool),
            Texts(0, text, stretch(row["bounds"], np.int64)))


def ask(packs: DataFrame, n_packs: int, send: Callable, answer: Callable) -> DataFrame:
    """Answers to what ``send`` asks for each pack: (pack, topic, bucket, reply, facts).

    ``send(row)`` yields (topic, sorted hashes, values), with one or more whole numbers
    for each hash. ``answer(topic, hashes, values)`` gets those of all packs that fall
    into a bucket and returns one number for each, and a list of facts about the
    bucket, which come back in rows with a NULL pack.
    """
    def deal(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield from _dealt(row["pack"], send(row), n_packs).to_batches()

    return _answered(packs.mapInArrow(deal, _DEALT_DDL), answer)


def ask_again(packs: DataFrame, replies: DataFrame, n_packs: int, send: Callable, answer: Callable) -> DataFrame:
    """Like ``ask``, for questions that depend on the replies to earlier ones: ``send(row, replies)``."""
    return _answered(with_replies(packs, replies, lambda row, own: _dealt(row["pack"], send(row, own), n_packs), _DEALT_DDL), answer)


_DEALT = pa.schema([("pack", pa.int64()), ("topic", pa.int32()), ("bucket", pa.int64()), ("hashes", pa.binary()), ("data", pa.binary())])
_DEALT_DDL = "pack bigint, topic int, bucket bigint, hashes binary, data binary"


def _dealt(pack: int, questions: Iterable, n_packs: int) -> pa.Table:
    """What a pack asks, cut by the buckets that own the hashes."""
    n_buckets = max(1, n_packs // PACKS_PER_BUCKET)
    out = []
    for topic, hashes, values in questions:
        bucket = ((hashes >> _U(32)) * _U(n_buckets)) >> _U(32)
        cuts = np.searchsorted(bucket, np.arange(n_buckets + 1, dtype=_U))
        for k in np.flatnonzero(np.diff(cuts)).tolist():
            own = slice(cuts[k], cuts[k + 1])
            steps = np.diff(hashes[own], prepend=_U(0))
            out.append({"pack": pack, "topic": topic, "bucket": k, "hashes": squeeze(steps),
                        "data": squeeze(values[own].astype(np.int64).ravel())})
    return pa.Table.from_pylist(out, _DEALT)


def _answered(asked: DataFrame, answer: Callable) -> DataFrame:
    """The replies of every bucket to the packs that asked it."""
    def reply(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        hashes = [np.cumsum(stretch(r["hashes"], _U), dtype=_U) for r in rows]
        values = [stretch(r["data"], np.int64).reshape(len(h), -1) for r, h in zip(rows, hashes)]
        ends = np.cumsum([len(h) for h in hashes])
        found, fact = answer(rows[0]["topic"], np.concatenate(hashes), np.concatenate(values))
        own = [squeeze(x) for x in np.split(found.astype(np.int64), ends[:-1])]
        return pa.table({
            "pack": pa.array([*[r["pack"] for r in rows], None], pa.int64()),
            "topic": pa.array([rows[0]["topic"]] * (len(rows) + 1), pa.int32()),
            "bucket": pa.array([rows[0]["bucket"]] * (len(rows) + 1), pa.int64()),
            "reply": pa.array([*own, None], pa.binary()),
            "facts": pa.array([*[None] * len(rows), [float(x) for x in fact]], pa.list_(pa.float64()))})

    return asked.groupBy("topic", "bucket").applyInArrow(
        reply, "pack bigint, topic int, bucket bigint, reply binary, facts array<double>")


def with_replies(packs: DataFrame, replies: DataFrame, use: Callable, schema: str) -> DataFrame:
    """``use(row, replies)`` for each pack, where replies[topic] lines up with the hashes that it sent."""
    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        found: dict[int, list] = {}
        for r in sorted(right.to_pylist(), key=lambda r: r["bucket"]):
            found.setdefault(r["topic"], []).append(stretch(r["reply"], np.int64))
        own = {t: np.concatenate(x) for t, x in found.items()}
        return pa.concat_tables([use(row, own) for row in left.to_pylist()])

    told = replies.where("pack is not null").select("pack", "topic", "bucket", "reply")
    return packs.groupBy("pack").cogroup(told.groupBy("pack")).applyInArrow(join, schema)
