"""Byte passages that occur more than once, found with a family of suffix arrays.

A suffix array of every byte of a corpus would be many times its size, so these
arrays are sparse.  Each window of ``min_bytes`` bytes is anchored at its
16-byte piece with the smallest hash (the leftmost, if equal), and all
consecutive windows with one anchor form a *stretch*.  An array holds one
suffix for each stretch, about one for every ninety bytes, ordered by what the
suffix begins with (the anchor's hash) and then by the hash of the stretch's
text.  Equal windows have equal anchors, so all places where a window occurs
stand together in that order:

* stretches with equal text match in all of their windows;
* different stretches that begin alike may match in some.  If they are also
  alike on one side of the anchor, their windows are compared one by one, dealt
  by their own hashes.

The suffixes of a new batch are put in order together with the arrays that
exist, and one scan finds their matches.  Two arrays of one rank merge into one
of the next rank, in which each stretch is kept once, so there are never more
arrays than the logarithm of the number of batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm import buffers as b
from tabprep.session import work_dir

GRAM = 16
#: Documents are brought together with their matches in so many groups for each shuffle partition.
SHELVES = 2

_ENTRY = {"anchor": "u8", "content": "u8", "doc_id": "i8", "start": "i4", "windows": "i4", "before": "u4", "after": "u4"}
_SPAN = {"doc_id": "i8", "start": "i4", "windows": "i4"}


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, text index, start in ``data`` and window count of every stretch, and hashes of its sides.

    A window has half of its other bytes before its anchor or half of them
    after it, so stretches with an equal window are alike on one side at least.
    A side that is shorter than that is 0.
    """
    empty = (np.zeros(0, "u8"), np.zeros(0, "u8"), *(np.zeros(0, np.int64) for _ in range(3)), *(np.zeros(0, "u4") for _ in range(2)))
    if not len(data) or np.diff(offsets).max() < length:
        return empty
    n = len(data)
    padded = np.concatenate([data, np.zeros(GRAM, np.uint8)])
    eight = np.ndarray(n + 8, "<u8", padded, strides=(1,))
    gram = eight[:n] * np.uint64(0xFF51AFD7ED558CCD)
    gram ^= gram >> np.uint64(32)
    gram += eight[8:]
    gram *= np.uint64(0xC4CEB9FE1A85EC53)
    gram ^= gram >> np.uint64(29)
    place = np.uint64((1 << n.bit_length()) - 1)
    least = (gram & ~place) | np.arange(n, dtype=np.uint64)
    width, step = length - GRAM + 1, 1
    while step * 2 <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if width > step:
        least = np.minimum(least[: step - width], least[width - step :])
    anchors = (least & place).astype(np.int64)
    first, last = offsets[:-1], offsets[1:] - length + 1
    long_enough = last > first
    window = b.ranges(first[long_enough], (last - first)[long_enough])
    at = anchors[window]
    cuts = np.flatnonzero(np.diff(at, prepend=-1))
    starts, counts = window[cuts], np.diff(np.append(cuts, len(at)))
    spans, anchor, ends, half = b.Spans(data), at[cuts], starts + counts + length - 1, (length - GRAM + 1) // 2
    sides = []
    for low, high in ((anchor - half, anchor), (anchor + GRAM, anchor + GRAM + half)):
        inside = (low >= starts) & (high <= ends)
        side = np.zeros(len(anchor), "u4")
        side[inside] = spans.hash(low[inside], high[inside]).astype("u4") | np.uint32(1)
        sides.append(side)
    return gram[anchor], spans.hash(starts, ends), b.owners(offsets, starts), starts, counts, *sides


def _array_of(docs: DataFrame, length: int, parts: int) -> DataFrame:
    """The suffixes of ``docs``, dealt by anchor."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for i, _, data, offsets in b.text_chunks(batch.column("text")):
                anchor, content, text, start, windows, before, after = _stretches(data, offsets, length)
                if len(anchor):
                    yield b.parcels(
                        (anchor % np.uint64(parts)).astype(np.int32),
                        anchor=anchor,
                        content=content,
                        doc_id=ids[i + text].astype("i8"),
                        start=(start - offsets[text]).astype("i4"),
                        windows=windows.astype("i4"),
                        before=before,
                        after=after,
                    )

    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(build, b.parcel_schema(*_ENTRY))


def _in_order(batches: Iterator[pa.RecordBatch]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """All suffixes in order, which of them are of the new batch, and which go into the merged array."""
    parts = []
    for batch in batches:
        for fresh, merged in ((True, True), (False, True), (False, False)):
            chosen = pc.and_(pc.equal(batch["fresh"], fresh), pc.equal(batch["merged"], merged))
            entries = b.unpack([batch.filter(chosen)], **_ENTRY)
            parts.append((entries, np.full(len(entries["anchor"]), fresh), np.full(len(entries["anchor"]), merged)))
    if not parts:
        return {k: np.zeros(0, v) for k, v in _ENTRY.items()}, np.zeros(0, bool), np.zeros(0, bool)
    entries = {k: np.concatenate([x[0][k] for x in parts]) for k in _ENTRY}
    order = np.lexsort((entries["start"], entries["doc_id"], entries["content"], entries["anchor"]))
    fresh, merged = (np.concatenate([x[k] for x in parts])[order] for k in (1, 2))
    return {k: v[order] for k, v in entries.items()}, fresh, merged


def _first_merged(content: np.ndarray, merged: np.ndarray) -> np.ndarray:
    """The first suffix of each content among those to be merged."""
    at = np.flatnonzero(merged)
    picked = np.zeros(len(merged), bool)
    picked[at[np.diff(content[at], prepend=-1) != 0]] = True
    return picked


def _alike(anchor: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Which stretches have a side in common with another one of their anchor."""
    _, at, count = np.unique(anchor.astype("u8") << np.uint64(32) | side, return_inverse=True, return_counts=True)
    return (side > 0) & (count[at] > 1)


class SuffixFamily:
    """Suffix arrays of the batches added so far, and the matches between them.

    ``folder`` must be one that all executors share.  With ``first`` the
    earliest place of a passage (smallest ``doc_id``, then position) doesn't
    count as repeated; without it all places do.
    """

    def __init__(self, spark: SparkSession, folder: str, min_bytes: int = 200, first: bool = False):
        if min_bytes <= GRAM:
            raise ValueError(f"min_bytes must be over {GRAM}")
        self.spark, self.folder, self.min_bytes, self.first = spark, folder.rstrip("/"), min_bytes, first
        self.parts = b.shuffle_width(spark)
        self.shelves = SHELVES * self.parts
        self.levels: list[tuple[int, str]] = []
        self.batches: list[str] = []

    def add(self, docs: DataFrame) -> None:
        """Index a batch and note its matches with itself and with all earlier batches.

        One pass over the suffixes in order finds the matches and also writes
        the array in which the batch and all arrays of equal rank are merged.
        """
        rank = 0
        merging = []
        while self.levels and self.levels[-1][0] == rank:
            merging.append(self.levels.pop()[1])
            rank += 1
        rows = _array_of(docs, self.min_bytes, self.parts).withColumns({"fresh": F.lit(True), "merged": F.lit(True)})
        for path in [*merging, *(path for _, path in self.levels)]:
            level = self._read("array", [path], *(k for k in _ENTRY if k not in _SPAN)).select("bucket", *_ENTRY)
            rows = rows.union(level.withColumns({"fresh": F.lit(False), "merged": F.lit(path in merging)}))
        parts, first, shelves = self.parts, self.first, self.shelves

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries, fresh, merged = _in_order(batches)
            if not len(fresh):
                return
            new_anchor = np.ones(len(fresh), bool)
            new_anchor[1:] = entries["anchor"][1:] != entries["anchor"][:-1]
            new_content = new_anchor.copy()
            new_content[1:] |= entries["content"][1:] != entries["content"][:-1]
            content = np.cumsum(new_content) - 1
            whole = np.bincount(content)[content] > 1
            if first:
                whole &= ~new_content
            anchor = np.cumsum(new_anchor) - 1
            touched = np.bincount(anchor, weights=fresh) > 0
            varied = np.bincount(anchor, weights=new_content) > 1
            unsure = new_content & (touched & varied)[anchor]
            unsure[unsure] = _alike(anchor[unsure], entries["before"][unsure]) | _alike(anchor[unsure], entries["after"][unsure])
            for kind, picked in (("whole", whole), ("unsure", unsure), ("array", _first_merged(content, merged))):
                if picked.any():
                    found = {k: v[picked] for k, v in entries.items()}
                    if kind == "array":
                        bucket = (found["anchor"] % np.uint64(parts)).astype(np.int32)
                    else:
                        bucket = b.shelf(found["doc_id"], shelves)
                        found = {k: found[k] for k in _SPAN}
                    made = b.parcels(bucket, **found)
                    blank = pa.nulls(made.num_rows, pa.binary())
                    columns = [made[k] if k in found else blank for k in _ENTRY]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([kind] * made.num_rows), made["bucket"], *columns], names=["kind", "bucket", *_ENTRY]
                    )

        path = f"{self.folder}/batch-{uuid.uuid4().hex[:12]}"
        dealt = rows.repartitionById(parts, F.col("bucket"))
        dealt.mapInArrow(scan, "kind string, " + b.parcel_schema(*_ENTRY)).write.partitionBy("kind").parquet(path)
        self.batches.append(path)
        self.levels.append((rank, path))

    def _read(self, kind: str, paths: list[str], *more: str) -> DataFrame:
        rows = None
        for path in paths:
            one = self.spark.read.schema("kind string, " + b.parcel_schema(*_ENTRY)).parquet(path)
            one = one.where(F.col("kind") == kind).select("bucket", *_SPAN, *more)
            rows = one if rows is None else rows.union(one)
        return rows

    def without_repeats(self, docs: DataFrame, whole_characters: bool = False) -> DataFrame:
        """Cut the repeated bytes out of ``docs``, which are all documents added so far.

        Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
        spans), ``kept`` (binary) and ``rest`` (the other columns).  With
        ``whole_characters`` a character goes only if all of its bytes do.
        """
        length, parts, shelves, first = self.min_bytes, self.parts, self.shelves, self.first
        whole, unsure = self._read("whole", self.batches), self._read("unsure", self.batches)
        shelved = b.shelved(docs, shelves).groupBy("bucket")

        def windows_of(texts: pa.Table, hits: pa.Table) -> pa.Table:
            """The different windows of a shelf's stretches that match in part, dealt by their own hashes."""
            doc_id, _, hashes = _windows(texts, hits, length)
            made = [_dealt_windows(doc_id, hashes, parts)] if len(hashes) else []
            return pa.Table.from_batches(made, pa.schema([("bucket", pa.int32()), ("hashes", pa.binary()), ("doc_id", pa.binary())]))

        def elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """For each shelf, those of its windows that occur on another one (with ``first``: on one with an earlier document)."""
            rows = b.unpack([x for x in batches if x.num_rows], hashes="u8", doc_id="i8")
            order = np.lexsort((rows["doc_id"], rows["hashes"]))
            hashes, doc_id = rows["hashes"][order], rows["doc_id"][order]
            met = _met(hashes, first)
            if met.any():
                yield b.parcels(b.shelf(doc_id[met], shelves), hashes=hashes[met])

        def cut(texts: pa.Table, hits: pa.Table) -> pa.Table:
            kind = {k: hits.filter(pc.equal(hits["kind"], k)) for k in ("whole", "unsure", "elsewhere")}
            hit = b.unpack(kind["whole"], **_SPAN)
            doc_id, start, hashes = _windows(texts, kind["unsure"], length)
            order = np.lexsort((start, doc_id, hashes))
            doc_id, start, hashes = doc_id[order], start[order], hashes[order]
            met = _met(hashes, first) | np.isin(hashes, b.unpack(kind["elsewhere"], hashes="u8")["hashes"])
            single = {"doc_id": doc_id[met], "start": start[met], "windows": np.ones(int(met.sum()), "i4")}
            hit = {k: np.concatenate([v, single[k]]) for k, v in hit.items()}
            order = np.argsort(hit["doc_id"], kind="stable")
            hit = {k: v[order] for k, v in hit.items()}
            ids, made = texts["doc_id"].to_numpy(), []
            for i, j, data, offsets in b.text_chunks(texts["text"]):
                row, at = b.pairs(ids[i:j], hit["doc_id"])
                start = offsets[row] + hit["start"][at]
                end = np.minimum(start + hit["windows"][at] + length - 1, offsets[row + 1])
                gone = b.covered(len(data), start, end)
                if whole_characters and len(data):
                    lead = np.flatnonzero((data & 0xC0) != 0x80)
                    gone = np.repeat(np.logical_and.reduceat(gone, lead), np.diff(np.append(lead, len(data))))
                removed = np.concatenate([[0], np.cumsum(gone)])[offsets]
                head = gone & ~np.concatenate([[False], gone[:-1]])
                borders = offsets[:-1][offsets[:-1] < len(data)]
                head[borders] = gone[borders]
                kept = pa.Array.from_buffers(
                    pa.large_binary(), j - i, [None, pa.py_buffer(offsets - removed), pa.py_buffer(data[~gone])]
                )
                made.append(
                    pa.table(
                        {
                            "doc_id": ids[i:j],
                            "n_bytes": np.diff(offsets),
                            "n_removed": np.diff(removed),
                            "n_spans": np.diff(np.concatenate([[0], np.cumsum(head)])[offsets]),
                            "kept": kept.cast(pa.binary()),
                            "rest": texts["rest"].slice(i, j - i),
                        }
                    )
                )
            return pa.concat_tables(made) if made else _empty(texts)

        dealt = shelved.cogroup(unsure.groupBy("bucket")).applyInArrow(windows_of, b.parcel_schema("hashes", "doc_id"))
        met = dealt.repartitionById(parts, F.col("bucket")).mapInArrow(elsewhere, b.parcel_schema("hashes"))
        hits = whole.withColumn("kind", F.lit("whole")).union(unsure.withColumn("kind", F.lit("unsure")))
        hits = hits.unionByName(met.withColumn("kind", F.lit("elsewhere")), allowMissingColumns=True)
        rest = b.shelved(docs, shelves).schema["rest"].dataType
        return shelved.cogroup(hits.groupBy("bucket")).applyInArrow(
            cut, b.with_rest("doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", rest)
        )


def _windows(texts: pa.Table, hits: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and hash of every single window of the stretches in ``hits``."""
    hit = b.unpack(hits, **_SPAN)
    order = np.lexsort((hit["start"], hit["doc_id"]))
    hit = {k: v[order] for k, v in hit.items()}
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hit["doc_id"]) != 0) | (np.diff(hit["start"]) != 0)
    hit = {k: v[new] for k, v in hit.items()}
    ids = texts["doc_id"].to_numpy()
    made = [(np.zeros(0, "i8"), np.zeros(0, "i4"), np.zeros(0, "u8"))]
    for i, j, data, offsets in b.text_chunks(texts["text"]) if len(order) else ():
        row, at = b.pairs(ids[i:j], hit["doc_id"])
        if len(row):
            count = hit["windows"][at].astype(np.int64)
            start = b.ranges(offsets[row] + hit["start"][at], count)
            hashes = b.Spans(data).hash(start, np.minimum(start + length, len(data)))
            made.append((np.repeat(ids[i + row], count), (start - np.repeat(offsets[row], count)).astype("i4"), hashes))
    return tuple(np.concatenate(x) for x in zip(*made, strict=True))


def _dealt_windows(doc_id: np.ndarray, hashes: np.ndarray, parts: int) -> pa.RecordBatch:
    """Each different window once, with the smallest document that holds it.

    However common a window is, its task gets one entry from each shelf at most.
    """
    order = np.lexsort((doc_id, hashes))
    doc_id, hashes = doc_id[order], hashes[order]
    new = ~_met(hashes, True)
    return b.parcels((hashes[new] % np.uint64(parts)).astype(np.int32), hashes=hashes[new], doc_id=doc_id[new])


def _met(hashes: np.ndarray, first: bool) -> np.ndarray:
    """Which of the sorted hashes occur more than once; with ``first`` all but the first of each."""
    same = hashes[1:] == hashes[:-1]
    met = np.zeros(len(hashes), bool)
    met[1:] = same
    if not first:
        met[:-1] |= same
    return met


def _empty(texts: pa.Table) -> pa.Table:
    counts = {k: pa.array([], pa.int64()) for k in ("doc_id", "n_bytes", "n_removed", "n_spans")}
    return pa.table({**counts, "kept": pa.array([], pa.binary()), "rest": texts["rest"].slice(0, 0)})


def repeated_passages(docs: DataFrame, min_bytes: int = 200, batches: int = 3, first: bool = False, whole_characters: bool = False) -> DataFrame:
    """Cut every byte covered by a ``min_bytes``-byte string that also starts somewhere else.

    ``docs`` has ``doc_id`` and ``text``; further columns come back in ``rest``.
    The documents go through a :class:`SuffixFamily` in ``batches`` parts.
    Null texts are empty; rows without a ``doc_id`` are left out; rows that
    share a ``doc_id`` count as one document and get the same spans.  Matches
    never cross documents and are judged on the whole input.
    """
    spark = docs.sparkSession
    family = SuffixFamily(spark, work_dir(spark, "suffixes"), min_bytes, first)
    for k in range(batches):
        family.add(docs.where(b.shelf_of(F.col("doc_id").cast("long"), batches) == k))
    return family.without_repeats(docs, whole_characters)


def cut_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once every repeated 200-byte string is gone, as counts and a digest."""
    cut = repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
