"""Whole Arrow columns of text as flat byte arrays, with hashes of any span of them.

The text operators work on a few megabytes of documents at a time, laid end to
end in one array, so that NumPy handles all of their bytes or words at once.
What a task has to tell the others goes out as *parcels*: rows of a bucket
number and packed arrays.  Spark deals the parcels out by bucket and never
handles single words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

#: Bytes of text that are handled at once; a longer document is handled alone.
CHUNK = 2 << 20

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_BACK = _U(pow(int(_STEP), -1, 1 << 64))
_LETTERS = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=_U)
_powers: dict[str, np.ndarray] = {"up": np.ones(1, _U), "down": np.ones(1, _U)}


def text_chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, data, offsets)``: texts ``first`` to ``last`` as bytes; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if not len(column):
        return
    kind = pa.large_binary() if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else pa.large_string()
    column = column.cast(kind)
    if column.null_count:
        column = column.fill_null(b"" if kind == pa.large_binary() else "")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def _power(name: str, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        base = np.full(n + n // 4, _STEP if name == "up" else _BACK, _U)
        base[0] = 1
        _powers[name] = np.cumprod(base)
    return _powers[name]


class Spans:
    """Hashes of any span of a sequence: equal content gives equal hashes, wherever it lies."""

    def __init__(self, values: np.ndarray):
        """``values``: bytes, or 64-bit hashes of words."""
        coded = _LETTERS[values] if values.dtype == np.uint8 else values
        self.total = np.zeros(len(values) + 1, _U)
        np.cumsum(coded * _power("up", len(values) + 1)[: len(values)], out=self.total[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        down = _power("down", len(self.total) + 1)
        return mix((self.total[ends] - self.total[starts]) * down[starts] + (ends - starts).astype(_U))


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``data``, and each text's first word (with the total at the end).

    ``inside`` says for each of the 256 byte values whether it belongs to words.
    Words never cross from one text into the next.
    """
    within = np.zeros(len(data) + 1, bool)
    within[: len(data)] = inside[data]
    begins = within.copy()
    begins[1:] &= ~within[:-1]
    cuts = offsets[1:-1]
    begins[cuts] = within[cuts]
    starts = np.flatnonzero(begins)
    stops = within.copy()
    stops[:-1] &= ~(within[1:] & ~begins[1:])
    ends = np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def owners(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Index of the text that holds each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``starts[i], starts[i] + 1, ...`` (``lengths[i]`` numbers each) in one array."""
    lengths = np.asarray(lengths, np.int64)
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    steps = np.ones(total, np.int64)
    used = lengths > 0
    begin = np.asarray(starts, np.int64)[used]
    size = lengths[used]
    at = np.concatenate([[0], np.cumsum(size)[:-1]])
    steps[at] = begin - np.concatenate([[0], begin[:-1] + size[:-1] - 1])
    return np.cumsum(steps)


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mark the positions below ``length`` that lie in any of the spans."""
    change = np.bincount(np.minimum(starts, length), minlength=length + 1).astype(np.int64)
    change -= np.bincount(np.minimum(ends, length), minlength=length + 1)
    return np.cumsum(change[:length]) > 0


def runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches in which ``marked`` holds."""
    edge = np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def pairs(ids: np.ndarray, hit_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of documents and sorted hits with equal ids."""
    low, high = np.searchsorted(hit_ids, ids, "left"), np.searchsorted(hit_ids, ids, "right")
    return np.repeat(np.arange(len(ids)), high - low), ranges(low, high - low)


def parcels(bucket: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket in use, holding its entries of every array as packed bytes."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    columns = [pa.array(bucket[cuts], pa.int32())]
    for values in arrays.values():
        dealt = np.ascontiguousarray(values[order])
        ends = np.append(cuts, len(bucket)).astype(np.int64) * dealt.dtype.itemsize
        packed = pa.Array.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(ends), pa.py_buffer(dealt)])
        columns.append(packed.cast(pa.binary()))
    return pa.RecordBatch.from_arrays(columns, names=["bucket", *arrays])


def unpack(table: pa.Table | list[pa.RecordBatch], **kinds: str) -> dict[str, np.ndarray]:
    """The arrays of all parcels in ``table``, each of the given NumPy kind, laid end to end."""
    if isinstance(table, list):
        if not table:
            return {name: np.zeros(0, kind) for name, kind in kinds.items()}
        table = pa.Table.from_batches(table)
    found = {}
    for name, kind in kinds.items():
        parts = [np.frombuffer(x.as_buffer(), kind) for c in table[name].chunks for x in c if x.is_valid]
        found[name] = np.concatenate(parts) if parts else np.zeros(0, kind)
    return found


def parcel_schema(*names: str) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in names)])


def with_rest(columns: str, rest: DataType) -> StructType:
    """Schema of ``columns`` and ``rest``, whose fields may have any name."""
    return StructType.fromDDL(columns).add("rest", rest)


def shuffle_width(spark: SparkSession) -> int:
    """Partitions of a shuffle, as the session sets them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shelf(doc_id: np.ndarray, shelves: int) -> np.ndarray:
    """The shelf that a document stands on; ``shelf_of`` gives the same for a column."""
    doc_id = doc_id.astype(np.int64)
    return ((doc_id ^ (doc_id >> 15)) % shelves).astype(np.int32)


def shelf_of(doc_id: Column, shelves: int) -> Column:
    return F.pmod(doc_id.bitwiseXOR(F.shiftright(doc_id, 15)), F.lit(shelves)).cast("int")


def shelved(docs: DataFrame, shelves: int) -> DataFrame:
    """``doc_id``, ``text``, all other columns as ``rest``, and the shelf as ``bucket``.

    Rows without a ``doc_id`` can't be referred to and are left out.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    doc_id = F.col("doc_id").cast("long")
    return docs.where(F.col("doc_id").isNotNull()).select(
        shelf_of(doc_id, shelves).alias("bucket"),
        doc_id.alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        (F.struct(*others) if others else F.lit(None).cast("int")).alias("rest"),
    )
