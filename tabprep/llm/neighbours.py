"""Nearest vectors by inner product, along shifted Hilbert curves.

The vectors are projected onto a few random directions, and a Hilbert curve
through that space puts them in one order in which close ones mostly lie close
together.  One curve parts some neighbours, so there are ``CURVES`` of them,
each with directions and a shift of its own.  Spark deals every order out by
ranges of its keys (cells).  A query looks at the cells around its own place on
every curve; the best of each cell meet by query and are ranked by their exact
inner products.

How far a query has to look depends on the data.  It is measured on a bounded
sample against brute force, so vectors in clear clusters are found in a few
cells, while for shapeless data the windows get as wide as recall demands.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm import buffers as b

CURVES = 16
DIRECTIONS = 8
BITS = 8
#: Vectors in a cell, about.
CELL = 2048
#: Vectors that bounds and windows are fitted on, about, and queries among them.
SAMPLE, TRIALS = 10_000, 400
#: Recall of the windows on the sample.
RECALL = 0.97

_FOUND = {"query": "i8", "vec_id": "i8", "score": "f8"}


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places of integer ``points`` (one row each, ``bits`` bits a coordinate) on a Hilbert curve."""
    x = points.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        lower = np.uint64((1 << level) - 1)
        for axis in x:
            high = (axis >> np.uint64(level)) & one == 1
            swap = np.where(high, np.uint64(0), (x[0] ^ axis) & lower)
            x[0] ^= np.where(high, lower, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros(x.shape[1], np.uint64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(level)) & one == 1, np.uint64((1 << level) - 1), np.uint64(0))
    x ^= turn
    key = np.zeros(x.shape[1], np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << one) | ((axis >> np.uint64(level)) & one)
    return key


@dataclass(frozen=True)
class CurveIndex:
    """Directions, origins and cell sizes of all curves; the bounds of their cells; cells to look at on each side."""

    directions: np.ndarray
    low: np.ndarray
    width: np.ndarray
    longest: float
    bounds: np.ndarray
    reach: int

    def keys(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """A row of keys for each curve.

        One more coordinate lengthens all vectors to the longest one, which turns
        the largest inner product into the smallest distance.
        """
        norm = np.sqrt((vectors**2).sum(axis=1))
        if queries:
            lifted = np.column_stack([vectors * (self.longest / norm)[:, None], np.zeros(len(norm))])
        else:
            lifted = np.column_stack([vectors, np.sqrt(np.maximum(self.longest**2 - norm**2, 0))])
        found = np.empty((len(self.directions), len(vectors)), np.uint64)
        for k, (axes, low, width) in enumerate(zip(self.directions, self.low, self.width, strict=True)):
            grid = np.clip((lifted @ axes - low) / width, 0, (1 << BITS) - 1)
            found[k] = hilbert_keys(grid, BITS)
        return found


def _fit(sample: np.ndarray, count: int, longest: float, cell: int, seed: int = 4) -> CurveIndex:
    rng = np.random.default_rng(seed)
    size = sample.shape[1] + 1
    axes = min(DIRECTIONS, size)
    directions = np.stack([np.linalg.qr(rng.normal(size=(size, axes)))[0] for _ in range(CURVES)])
    lifted = np.column_stack([sample, np.sqrt(np.maximum(longest**2 - (sample**2).sum(axis=1), 0))])
    spread = np.stack([lifted @ d for d in directions])
    low, high = spread.min(axis=1), spread.max(axis=1)
    extent = np.maximum(high - low, 1e-12) * 1.3  # room for the shift
    low = low - rng.uniform(0, 0.3, low.shape) / 1.3 * extent
    cells = max(1, math.ceil(count / cell))
    index = CurveIndex(directions, low, extent / (1 << BITS), longest, np.zeros((CURVES, 0), np.uint64), 0)
    keys = np.sort(index.keys(sample, False), axis=1)
    bounds = keys[:, (np.arange(1, cells) * len(sample)) // cells]
    reach = _reach(index, sample, keys, rng) * cells
    return CurveIndex(directions, low, index.width, longest, bounds, math.ceil(reach))


def _reach(index: CurveIndex, sample: np.ndarray, keys: np.ndarray, rng: np.random.Generator) -> float:
    """The share of a curve to look at on each side, so that the sample's nearest 20 are found."""
    trials = rng.permutation(len(sample))[:TRIALS]
    score = sample[trials] @ sample.T
    score[np.arange(len(trials)), trials] = -np.inf
    near = np.argsort(-score, axis=1)[:, : min(20, len(sample) - 1)]
    place = np.stack([np.searchsorted(k, x) for k, x in zip(keys, index.keys(sample, False), strict=True)])
    start = np.stack([np.searchsorted(k, x) for k, x in zip(keys, index.keys(sample[trials], True), strict=True)])
    off = np.abs(place[:, near] - start[:, :, None]).min(axis=0)
    return float(np.quantile(off, RECALL)) / len(sample) if off.size else 0.0


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, cell: int = CELL) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row in ``queries``, itself excluded.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; equal scores rank by ``vec_id``.
    Unusable vectors and rows without an id take no part, nor do vectors of
    another length than most; rows that repeat a ``vec_id`` count once.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("asks")
    )
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("longest"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    if common is None:
        return spark.createDataFrame([], schema)
    size, count, longest = common
    rows = rows.where(F.size("embedding") == size)
    share = min(1.0, SAMPLE / count)
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int(math.ceil(share * (1 << 20)))).select("vec_id", "embedding").toArrow()
    if not sample.num_rows:
        sample = rows.limit(1).select("vec_id", "embedding").toArrow()
    matrix = _matrix(sample["embedding"], size)[np.argsort(sample["vec_id"].to_numpy(), kind="stable")]
    index = spark.sparkContext.broadcast(_fit(matrix, count, longest, cell))
    parts = b.shuffle_width(spark)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every vector to its cell on each curve, every query to the cells around its own."""
        own = index.value
        last = own.bounds.shape[1]
        for batch in batches:
            for part in range(0, batch.num_rows, 2048):
                piece = batch.slice(part, 2048)
                ids, data = piece.column("vec_id").to_numpy(), _matrix(piece.column("embedding"), size)
                asks = np.flatnonzero(piece.column("asks").fill_null(False).to_numpy(zero_copy_only=False))
                at, row, kind = [], [], []
                placed, sought = own.keys(data, False), own.keys(data[asks], True)
                for curve, bounds in enumerate(own.bounds):
                    # Equal keys may fill several cells: vectors spread over them, queries look at all.
                    low, high = np.searchsorted(bounds, placed[curve], "left"), np.searchsorted(bounds, placed[curve], "right")
                    at.append(curve * (last + 1) + low + (b.mix(ids.view("u8")) % (high - low + 1).astype("u8")).astype("i8"))
                    row.append(np.arange(len(ids)))
                    low = np.maximum(np.searchsorted(bounds, sought[curve], "left") - own.reach, 0)
                    high = np.minimum(np.searchsorted(bounds, sought[curve], "right") + own.reach, last)
                    at.append(curve * (last + 1) + b.ranges(low, high - low + 1))
                    row.append(np.repeat(asks, high - low + 1))
                    kind += [np.zeros(len(ids), "u1"), np.ones(len(row[-1]), "u1")]
                at, row, kind = (np.concatenate(x) for x in (at, row, kind))
                yield b.parcels(at.astype("i4"), vec_id=ids[row], asks=kind, vector=data.view(f"V{8 * size}").ravel()[row])

    def search(cell_rows: pa.Table) -> pa.Table:
        rows = b.unpack(cell_rows, vec_id="i8", asks="u1", vector="f8")
        data = rows["vector"].reshape(-1, size)
        asks, others = np.flatnonzero(rows["asks"]), np.flatnonzero(rows["asks"] == 0)
        others = others[np.argsort(rows["vec_id"][others], kind="stable")]
        ids, made = rows["vec_id"][others], []
        for part in range(0, len(asks) if len(others) else 0, 256):
            query = asks[part : part + 256]
            score = data[query] @ data[others].T
            score[rows["vec_id"][query][:, None] == ids[None, :]] = -np.inf
            least = np.partition(score, -k, axis=1)[:, -k] if len(others) > k else np.full(len(query), -np.inf)
            row, column = np.nonzero((score >= least[:, None]) & (score > -np.inf))
            made.append(_best(rows["vec_id"][query][row], ids[column], score[row, column], k))
        found = [np.concatenate([x[i] for x in made]) if made else np.zeros(0, kind) for i, kind in enumerate(_FOUND.values())]
        home = (b.mix(found[0].view("u8")) % np.uint64(parts)).astype("i4")
        return pa.Table.from_batches([b.parcels(home, **dict(zip(_FOUND, found, strict=True)))])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = b.unpack([x for x in batches if x.num_rows], **_FOUND)
        query, vec_id, score = _best(*(rows[x] for x in _FOUND), k)
        if len(query):
            new = np.flatnonzero(np.diff(query, prepend=query[0] - 1) != 0)
            rank = np.arange(len(query)) - np.repeat(new, np.diff(np.append(new, len(query)))) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(rank.astype("i4")), pa.array(vec_id), pa.array(score)], names=["query_id", "rank", "vec_id", "score"]
            )

    cells = rows.mapInArrow(deal, b.parcel_schema("vec_id", "asks", "vector")).groupBy("bucket")
    found = cells.applyInArrow(search, b.parcel_schema(*_FOUND))
    return found.repartitionById(parts, F.col("bucket")).mapInArrow(merge, schema)


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.ascontiguousarray(column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size))


def _best(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``k`` different vectors of each query, best first."""
    order = np.lexsort((score, vec_id, query))
    same = np.zeros(len(order), bool)
    same[:-1] = (query[order][1:] == query[order][:-1]) & (vec_id[order][1:] == vec_id[order][:-1])
    order = order[~same]
    order = order[np.lexsort((vec_id[order], -score[order], query[order]))]
    owner = query[order]
    place = np.arange(len(order)) - np.searchsorted(owner, owner, "left")
    order = order[place < k]
    return query[order], vec_id[order], score[order]


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, searched among all."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
