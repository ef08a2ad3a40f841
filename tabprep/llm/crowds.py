"""Similar documents within crowds: very many documents that share a long template.

Signatures can't tell the members of such a crowd apart, because most of their
values come from the template.  Their rarest shingles can: in any common order
of shingles, two sets that are similar enough share one of the first few, and
with the rare ones first that one is hardly ever part of the template.  So
documents meet where they share such a shingle, and none of their links is lost.

Most members are linked already when this search begins, so only shingles whose
documents belong to different groups bring anyone together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm import buffers as b

#: Most shingles whose frequency every task knows; the others count as rare.  It bounds memory, not results.
KNOWN = 1 << 20

ShingleSets = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def crowd_members(signed: DataFrame, trees: int, depth: int, shared: int, limit: int) -> DataFrame:
    """``doc_id`` of documents that begin some tree's order like more than ``limit`` documents.

    To begin alike is to have the first ``shared`` of a tree's ``depth`` signature values in common.
    """
    begins = F.array(*(F.xxhash64(F.lit(t), F.substring("signature", 4 * depth * t + 1, 4 * shared)) for t in range(trees)))
    rows = signed.select("doc_id", F.explode(begins).alias("begin"))
    crowds = rows.groupBy("begin").count().where(F.col("count") > limit).select("begin")
    return rows.join(crowds, "begin", "left_semi").select("doc_id").distinct()


def common_shingles(texts: DataFrame, sets: ShingleSets, known: int = KNOWN) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in order, and document counts of the most common shingles, at most ``known`` of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in b.text_chunks(batch.column("text")):
                shingle, n = np.unique(sets(data, offsets)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shingle.view("i8")), pa.array(n)], names=["shingle", "n"])

    total = texts.agg(F.sum("size")).first()[0] or 0
    least = max(2, -(-total // known))  # no more than ``known`` shingles can occur this often
    counts = texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= least).toArrow()
    shingle, n = found["shingle"].to_numpy().view("u8"), found["n"].to_numpy()
    order = np.argsort(shingle)
    return shingle[order], n[order]


def rarest_shingles(texts: DataFrame, sets: ShingleSets, percent: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The shingles by which each document can be found: ``key``, ``doc_id``, ``component``, ``short``.

    Of two documents similar by ``percent`` hundredths, the one with fewer
    shingles (either, if equal) has a key in common with the other that is ``short`` for it.
    """
    known = texts.sparkSession.sparkContext.broadcast(common)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = known.value
        for batch in batches:
            ids, component = (batch.column(k).to_numpy() for k in ("doc_id", "component"))
            for i, j, data, offsets in b.text_chunks(batch.column("text")):
                shingle, first = sets(data, offsets)
                size = np.diff(first)
                text = np.repeat(np.arange(j - i), size)
                n = np.zeros(len(shingle), np.int64)
                if len(hashes):
                    at = np.minimum(np.searchsorted(hashes, shingle), len(hashes) - 1)
                    n = np.where(hashes[at] == shingle, counts[at], 0)
                order = np.lexsort((shingle, n, text))
                place = np.arange(len(shingle)) - first[:-1][text]
                # Sets that are similar enough differ in fewer shingles than this, so they share one of the first.
                wanted = size + (-percent * size) // 100 + 1
                short = size + (-2 * percent * size) // (100 + percent) + 1
                used = place < wanted[text]
                text, place, shingle = text[used], place[used], shingle[order][used]
                columns = [shingle.view("i8"), ids[i:j][text], component[i:j][text], place < short[text]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["key", "doc_id", "component", "short"])

    rows = texts.select("doc_id", "component", "text")
    return rows.mapInArrow(choose, "key long, doc_id long, component long, short boolean")


def meetings(keys: DataFrame, limit: int) -> DataFrame:
    """``doc_id`` and ``region``: documents of different groups to be compared, about ``limit`` at a time.

    Keys with the same documents make one region.  The documents of a more
    frequent key are dealt into blocks, and each block for which the key is
    short meets every block, in a region of their own.
    """
    found = keys.groupBy("key").agg(
        F.count("*").alias("n"),
        F.count_if("short").alias("n_short"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.bit_xor(F.xxhash64("doc_id")).alias("same"),
    )
    useful = found.where("n_short > 0 and low <> high").select("key", "n", "n_short", "same")
    met = keys.select("key", "doc_id", "short").join(useful, "key")
    few = met.where(F.col("n") <= limit).select("doc_id", F.col("same").alias("region"))

    half = max(1, limit // 2)
    many = met.where(F.col("n") > limit).select(
        "key", "doc_id", "short", F.ceil(F.col("n_short") / half).alias("rows"), F.ceil(F.col("n") / half).alias("columns")
    )

    def block(blocks: str):
        return F.pmod(F.xxhash64("doc_id", "key"), F.col(blocks))

    def every(blocks: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    across = many.where("short").select("key", "doc_id", block("rows").alias("row"), every("columns").alias("column"))
    down = many.select("key", "doc_id", every("rows").alias("row"), block("columns").alias("column"))
    dealt = across.union(down).select("doc_id", F.xxhash64("key", "row", "column").alias("region"))
    return few.union(dealt).distinct()
