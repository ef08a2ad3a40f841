"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each document's set of word shingles gets ``TREES * DEPTH`` MinHash values.
Each tree of the forest is one sorted order of the documents by ``DEPTH`` of
these values, range-partitioned by Spark, so that similar documents have long
common prefixes and lie side by side.  A region of that order is as deep as it
has to be: documents that share one value form a region, and a region of more
than ``REGION`` documents is divided by further values.  Small parts of it stay
together with their neighbours and with its most central documents, so nobody
is left alone.  Within a region the documents whose signatures agree well
enough are candidates.  Their full shingle sets then meet, and only exact
similarities make links.  Where even several values in common leave a region
too large, its documents share a template; :mod:`tabprep.llm.crowds` finds the
links among them that signatures miss.

Documents with equal sets are one node of the forest, so thousands of copies
cost as much as one; a region reports a spanning forest of its links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm import buffers as b
from tabprep.llm import crowds
from tabprep.llm.components import connected_components
from tabprep.llm.decontamination import LOWER
from tabprep.llm.passages import INSIDE
from tabprep.session import work_dir

TREES = 8
DEPTH = 8
REGION = 1024
#: How far below the threshold the share of equal signature values may be: over four deviations.
SLACK = 0.2
#: Values in common after which a region that is still too large counts as a crowd.
SETTLED = 3
SHELVES = 2
#: Documents with an equal set from which they are looked up apart from the others.
FREQUENT = 1000

_FACTORS = np.random.default_rng(6).integers(0, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACED = {"doc_id": "i8", "region": "u8"}
_SHIPPED = {"region": "u8", "doc_id": "i8", "size": "i4", "shingles": "u8"}


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in order, and where each text's begin.

    A text of fewer than ``width`` words has one shingle, an empty one none.
    """
    data = LOWER[data]
    starts, ends, first = b.word_spans(data, offsets, INSIDE)
    words = np.diff(first)
    size = np.minimum(words, width)
    count = np.where(words > 0, words - size + 1, 0)
    text = np.repeat(np.arange(len(words)), count)
    at = b.ranges(first[:-1], count)
    shingle = b.Spans(b.Spans(data).hash(starts, ends)).hash(at, at + size[text])
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
    return shingle[new], np.searchsorted(text[new], np.arange(len(words) + 1))


def _signatures(shingle: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values of every non-empty set, one row each."""
    begins = first[:-1][np.diff(first) > 0]
    values = np.empty((len(begins), len(_FACTORS)), np.uint32)
    for k, factor in enumerate(_FACTORS):
        values[:, k] = (b.mix(np.minimum.reduceat(shingle * factor, begins)) >> np.uint64(32)).astype(np.uint32)
    return values


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``size``, ``content`` (a hash of the set, or of the id if it is empty) and ``signature``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype("i8")
            for i, j, data, offsets in b.text_chunks(batch.column("text")):
                shingle, first = shingle_sets(data, offsets, width)
                size = np.diff(first)
                total = np.concatenate([[np.uint64(0)], np.cumsum(b.mix(shingle))])
                content = total[first[1:]] - total[first[:-1]]
                content = np.where(size > 0, content, b.mix(ids[i:j].view("u8")))
                values = _signatures(shingle, first) if len(shingle) else np.zeros((0, len(_FACTORS)), np.uint32)
                ends = np.concatenate([[0], np.cumsum(size > 0)]) * values.itemsize * len(_FACTORS)
                packed = pa.Array.from_buffers(pa.large_binary(), j - i, [None, pa.py_buffer(ends), pa.py_buffer(values)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[i:j]), pa.array(size.astype("i8")), pa.array(content.view("i8")), packed.cast(pa.binary())],
                    names=["doc_id", "size", "content", "signature"],
                )

    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(sign, "doc_id long, size long, content long, signature binary")


def _with_first(rows: DataFrame, sets: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id``, ``size`` and ``same``, the smallest document with an equal set.

    Sets of ``frequent`` documents or more are few.  They are written to a table
    of their own, so that Spark knows its size: while it is small enough to be
    broadcast, their documents stay where they are and only the others are shuffled.
    """
    key = ["content", "size"]
    rows = rows.select("doc_id", *key)
    path = work_dir(rows.sparkSession, "frequent")
    sets.where(F.col("copies") >= frequent).select(*key, "same").coalesce(1).write.parquet(path)
    many = rows.sparkSession.read.parquet(path)
    few = sets.where(F.col("copies") < frequent).select(*key, "same")
    return rows.join(many, key).union(rows.join(many, key, "left_anti").join(few, key)).select("doc_id", "size", "same")


def _central(short: np.ndarray, wanted: int) -> np.ndarray:
    """Documents whose signatures agree best with the most common value at each place."""
    common = np.array([np.bincount(column, minlength=256).argmax() for column in short.T], np.uint8)
    return np.argsort(-(short == common).sum(axis=1), kind="stable")[:wanted]


def _regions(tree: np.ndarray, values: np.ndarray, short: np.ndarray, limit: int) -> Iterator[np.ndarray]:
    """Positions in a sorted order that share a prefix, two to about ``limit`` at a time.

    A larger region is divided by its next value.  Parts that are small enough
    are then packed together with their neighbours, and each pack also meets the
    region's most central documents, so a document that is alone in its part
    is still compared with those that share its next shorter prefix.
    """
    steps = np.concatenate([[True], (tree[1:] != tree[:-1]) | (values[1:, 0] != values[:-1, 0]), [True]])
    cuts = np.flatnonzero(steps)
    size = np.diff(cuts)
    todo = [(int(cuts[k]), int(cuts[k + 1]), 1) for k in np.flatnonzero(size > 1)]
    while todo:
        low, high, depth = todo.pop()
        if high - low <= limit:
            yield np.arange(low, high)
            continue
        central = low + _central(short[low:high], max(1, limit // 8))
        if depth < values.shape[1]:
            inner = low + np.flatnonzero(np.diff(values[low:high, depth], prepend=values[low, depth]) != 0)
            cut = [low, *inner.tolist(), high]
            pack: list[np.ndarray] = []
            held = 0
            for x, y in zip(cut[:-1], cut[1:], strict=True):
                if y - x > limit:
                    todo.append((x, y, depth + 1))
                    continue
                if held + y - x > limit:
                    yield np.union1d(np.concatenate(pack), central)
                    pack, held = [], 0
                pack.append(np.arange(x, y))
                held += y - x
            if pack:
                yield np.union1d(np.concatenate(pack), central)
        else:  # alike in all values: overlapping stretches, ordered by the values of the other trees
            order = low + np.lexsort(short[low:high].T)
            for start in range(0, high - low - 1, max(1, limit // 2)):
                yield np.union1d(order[start : start + limit], central)


def _agreeing(short: np.ndarray, least: float) -> np.ndarray:
    """Documents whose signature agrees with another one's in at least this share of values."""
    found = np.zeros(len(short), bool)
    for k in range(0, len(short), 64):
        share = (short[k : k + 64, None, :] == short[None, :, :]).mean(axis=2)
        share[np.arange(len(share)), k + np.arange(len(share))] = 0
        found[k : k + 64] = (share >= least).any(axis=1)
    return found


def _links(doc_id: np.ndarray, size: np.ndarray, shingle: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the pairs with enough shingles in common, compared exactly."""
    code = np.unique(shingle, return_inverse=True)[1]
    first = np.concatenate([[0], np.cumsum(size)])
    root = np.arange(len(doc_id))
    held = np.zeros(int(code.max()) + 1, np.int32)
    for k in range(len(doc_id) - 1):
        own = code[first[k] : first[k + 1]]
        held[own] = 1
        common = np.add.reduceat(held[code[first[k + 1] :]], first[k + 1 : -1] - first[k + 1])
        held[own] = 0
        linked = k + 1 + np.flatnonzero(100 * common >= percent * (size[k] + size[k + 1 :] - common))
        for other in linked[root[linked] != root[k]]:
            if root[other] != root[k]:
                yield int(doc_id[k]), int(doc_id[other])
                root[root == root[other]] = root[k]


def near_duplicate_groups(docs: DataFrame, percent: int = 80, width: int = 5, region: int = REGION) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    Compares sets of ``width``-word shingles, with A-Z lower-cased and words
    parted by ASCII white space.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest document reached over links.  Texts without
    words are linked with nothing; rows without a ``doc_id`` are left out;
    further rows with a ``doc_id`` already seen are judged like the first.
    About ``region`` documents are compared with each other at a time.
    """
    spark = docs.sparkSession
    parts = b.shuffle_width(spark)
    shelves = SHELVES * parts
    least = percent / 100 - SLACK
    path = work_dir(spark, "signatures")
    _signed(docs, width).write.parquet(f"{path}/documents")
    rows = spark.read.parquet(f"{path}/documents")
    equal = rows.groupBy("content", "size").agg(F.min("doc_id").alias("same"), F.count("*").alias("copies"), F.min("signature").alias("signature"))
    equal.write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Candidates of each region; regions of the same documents in several trees get one name."""
        rows = [x for x in batches if x.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows).combine_chunks()
        doc_id, tree = table["doc_id"].to_numpy(), table["tree"].to_numpy()
        values = b.unpack(table, order="u4")["order"].reshape(-1, DEPTH)
        short = b.unpack(table, short="u1")["short"].reshape(len(doc_id), -1)
        ids, names = [], []
        for at in _regions(tree, values, short, region):
            own = np.unique(doc_id[at][_agreeing(short[at], least)])
            if len(own) > 1:
                ids.append(own)
                names.append(np.full(len(own), b.mix(own.view("u8")).sum(), "u8"))
        if ids:
            doc_id = np.concatenate(ids)
            yield b.parcels(b.shelf(doc_id, shelves), doc_id=doc_id, region=np.concatenate(names))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, name = (batch.column(k).to_numpy() for k in ("doc_id", "region"))
            yield b.parcels(b.shelf(doc_id, shelves), doc_id=doc_id, region=name.view("u8"))

    def ship(texts: pa.Table, placed: pa.Table) -> pa.Table:
        """Full shingle sets of the candidates, dealt by region."""
        made = []
        rows = b.unpack(placed, **_PLACED)
        pairs = np.unique(np.stack([rows["doc_id"], rows["region"].view("i8")], axis=1), axis=0)
        ids = texts["doc_id"].to_numpy()
        wanted = texts.filter(pa.array(np.isin(ids, pairs[:, 0]) & _first_of_each(ids)))
        ids = wanted["doc_id"].to_numpy()
        for i, j, data, offsets in b.text_chunks(wanted["text"]):
            shingle, first = shingle_sets(data, offsets, width)
            row, at = b.pairs(ids[i:j], pairs[:, 0])
            region = pairs[at, 1].view("u8")
            bucket = (region % np.uint64(parts)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            row, region, bucket = row[order], region[order], bucket[order]
            size = np.diff(first)[row]
            heads = b.parcels(bucket, region=region, doc_id=ids[i + row], size=size.astype("i4"))
            bodies = b.parcels(np.repeat(bucket, size), shingles=shingle[b.ranges(first[row], size)])
            made.append(pa.RecordBatch.from_arrays([*heads.columns, bodies["shingles"]], names=[*heads.schema.names, "shingles"]))
        return pa.Table.from_batches(made, pa.schema([("bucket", pa.int32()), *((k, pa.binary()) for k in _SHIPPED)]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = b.unpack([x for x in batches if x.num_rows], **_SHIPPED)
        first = np.concatenate([[0], np.cumsum(rows["size"], dtype=np.int64)])
        order = np.argsort(rows["region"], kind="stable")
        cuts = np.flatnonzero(np.diff(rows["region"][order].view("i8"), prepend=0, append=0) != 0)
        found = []
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            own = order[low:high]
            size = rows["size"][own].astype(np.int64)
            found += _links(rows["doc_id"][own], size, rows["shingles"][b.ranges(first[own], size)], percent)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], names=["a", "b"])

    signed = sets.where("size > 0").withColumnRenamed("same", "doc_id")
    short = F.concat(*(F.substring("signature", 4 * k + 1, 1) for k in range(TREES * DEPTH)))
    trees = F.explode(F.array(*(F.struct(F.lit(t).alias("tree"), F.substring("signature", 4 * DEPTH * t + 1, 4 * DEPTH).alias("order")) for t in range(TREES))))
    forest = (
        signed.select("doc_id", short.alias("short"), trees.alias("at"))
        .select("doc_id", "short", "at.tree", "at.order")
        .repartitionByRange(parts, "tree", "order", "doc_id")
        .sortWithinPartitions("tree", "order", "doc_id")
    )
    placed = forest.mapInArrow(place, b.parcel_schema(*_PLACED))

    def exact_links(docs: DataFrame, placed: DataFrame) -> DataFrame:
        texts = b.shelved(docs.select("doc_id", "text"), shelves)
        shipped = texts.groupBy("bucket").cogroup(placed.groupBy("bucket")).applyInArrow(ship, b.parcel_schema(*_SHIPPED))
        return shipped.repartitionById(parts, F.col("bucket")).mapInArrow(compare, "a long, b long")

    groups = connected_components(exact_links(docs, placed))

    crowds.crowd_members(signed, TREES, DEPTH, SETTLED, region).write.parquet(f"{path}/crowd")
    crowd = spark.read.parquet(f"{path}/crowd")
    if not crowd.isEmpty():
        grouped = crowd.join(signed.select("doc_id", "size"), "doc_id").join(groups, F.col("doc_id") == F.col("node"), "left")
        members = grouped.select("doc_id", "size", F.coalesce("component", "doc_id").alias("component"))
        texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        texts.join(members, "doc_id").write.parquet(f"{path}/texts")
        texts = spark.read.parquet(f"{path}/texts")

        def sets_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return shingle_sets(data, offsets, width)

        keys = crowds.rarest_shingles(texts, sets_of, percent, crowds.common_shingles(texts, sets_of))
        keys.write.parquet(f"{path}/keys")
        met = crowds.meetings(spark.read.parquet(f"{path}/keys"), region)
        more = exact_links(texts, met.mapInArrow(deal, b.parcel_schema(*_PLACED)))
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    named = sets.join(groups, sets["same"] == groups["node"], "left").withColumn("same", F.coalesce("component", "same"))
    return _with_first(rows, named).select("doc_id", F.col("size").alias("n_shingles"), F.col("same").alias("component_id"))


def _first_of_each(ids: np.ndarray) -> np.ndarray:
    first = np.zeros(len(ids), bool)
    first[np.unique(ids, return_index=True)[1]] = True
    return first


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document at a similarity of 0.85, and whether it is the one to keep."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
