"""Benchmark passages in training text, found with a distributed positional inverted index.

The index has one row for each shard of a few megabytes of documents: the
shard's terms in order, and for each term the positions at which it stands.
A phrase is looked up in every shard from its rarest term there: each position
of that term proposes a place for the phrase, and the lists of the other terms,
moved by their distance in the phrase, are intersected with those places in
order of rarity.  Shards that lack a term are done at once.

Phrases come from the benchmark in blocks of bounded size, so neither the
driver nor an executor ever holds a benchmark of unknown size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm import buffers as b
from tabprep.session import work_dir

#: Phrases that are looked up in one pass over the index.
BLOCK = 200_000

#: Letters, digits and everything beyond ASCII belong to words; case of A-Z is ignored.
INSIDE = np.zeros(256, bool)
INSIDE[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_INDEX = {"doc_id": "i8", "words": "i4", "term": "u8", "size": "i4", "step": "i4"}
_NAMES = "doc_id binary, words binary, term binary, size binary, step binary"


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and each text's first word."""
    data = LOWER[data]
    starts, ends, first = b.word_spans(data, offsets, INSIDE)
    return b.Spans(data).hash(starts, ends), first


def positional_index(docs: DataFrame) -> DataFrame:
    """Term postings of ``docs`` (``doc_id``, ``text``), one row for each shard of documents.

    Null and empty texts are indexed without words; rows without a ``doc_id`` are left out.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype("i8")
            for i, j, data, offsets in b.text_chunks(batch.column("text")):
                terms, first = _terms(data, offsets)
                order = np.argsort(terms, kind="stable")
                terms = terms[order]
                at = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])) if len(terms) else order
                columns = {
                    "doc_id": ids[i:j],
                    "words": np.diff(first),
                    "term": terms[at],
                    "size": np.diff(np.append(at, len(terms))),
                    "step": np.diff(order, prepend=0),
                }
                packed = [pa.array([columns[k].astype(kind).tobytes()], pa.binary()) for k, kind in _INDEX.items()]
                yield pa.RecordBatch.from_arrays(packed, names=list(_INDEX))

    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(build, _NAMES)


def _phrases(items: DataFrame, window: int, block: int) -> Iterator[list[tuple[np.ndarray, np.ndarray, list[str | None]]]]:
    """Blocks of phrases by length: their terms, the item of each, and the items' names."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, keys, sizes = [], [], []
            for i, _, data, offsets in b.text_chunks(batch.column("text")):
                terms, first = _terms(data, offsets)
                for k in range(len(first) - 1):
                    own = terms[first[k] : first[k + 1]]
                    size = min(window, len(own))
                    if size:
                        phrases = np.lib.stride_tricks.sliding_window_view(own, size)
                        for part in range(0, len(phrases), block):  # an item may be longer than a block
                            names.append(batch.column("name")[i + k].as_py())
                            keys.append(np.ascontiguousarray(phrases[part : part + block]).tobytes())
                            sizes.append(size)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(keys, pa.binary()), pa.array(sizes, pa.int32())], names=["name", "phrases", "size"])

    rows = items.select(F.col("item_id").cast("string").alias("name"), F.col("text").cast("string").alias("text"))
    held: dict[int, list] = {}
    count = 0
    for row in rows.mapInArrow(cut, "name string, phrases binary, size int").toLocalIterator():
        phrases = np.frombuffer(row["phrases"], "u8").reshape(-1, row["size"])
        held.setdefault(row["size"], []).append((row["name"], phrases))
        count += len(phrases)
        if count >= block:
            yield _grouped(held)
            held, count = {}, 0
    if held:
        yield _grouped(held)


def _grouped(held: dict[int, list]) -> list[tuple[np.ndarray, np.ndarray, list[str | None]]]:
    return [
        (np.concatenate([p for _, p in x]), np.repeat(np.arange(len(x)), [len(p) for _, p in x]), [name for name, _ in x])
        for x in held.values()
    ]


def _places(phrases: np.ndarray, term: np.ndarray, ends: np.ndarray, posting: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrase numbers and starting positions in one shard.

    ``posting`` holds ``term number << 32 | position`` in order, and ``ends`` where each term's list ends.
    """
    at = np.minimum(np.searchsorted(term, phrases), len(term) - 1)
    present = np.flatnonzero((term[at] == phrases).all(axis=1))
    at = at[present]
    begins = np.concatenate([[0], ends[:-1]])
    size = (ends - begins)[at]
    rarity = np.argsort(size, axis=1, kind="stable")
    rarest = np.take_along_axis(at, rarity[:, :1], 1)[:, 0]
    count = (ends - begins)[rarest]
    number = np.repeat(np.arange(len(present)), count)
    start = (posting[b.ranges(begins[rarest], count)] & 0xFFFFFFFF) - rarity[number, 0]
    for k in range(1, phrases.shape[1]):
        place = rarity[number, k]
        wanted = (at[number, place].astype(np.int64) << 32) + np.maximum(start + place, 0)
        found = np.searchsorted(posting, wanted - np.minimum(slop, wanted & 0xFFFFFFFF))
        near = (found < len(posting)) & (start + place >= 0)
        near &= posting[np.minimum(found, len(posting) - 1)] <= wanted + slop
        number, start = number[near], start[near]
    return present[number], start


def find_phrases(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0, block: int = BLOCK) -> DataFrame:
    """Occurrences of every ``window``-word phrase of ``items`` (``item_id``, ``text``) in the index.

    An item with fewer words is one phrase; one without words or text has none.
    With ``slop`` over 0 these are proximity matches: each word may stand up to
    ``slop`` words off its place beside the phrase's rarest word.  Returns
    ``doc_id``, ``spans`` (starting word and end, merged) and ``items`` for each
    document and block of phrases with a match.  Items without an id are matched, not listed.
    """
    spark = index.sparkSession
    found = None
    for phrases in _phrases(items, window, block):
        shared = spark.sparkContext.broadcast(phrases)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    yield _search_shard(b.unpack([batch.slice(k, 1)], **_INDEX), shared.value, slop)

        path = work_dir(spark, "phrases")
        schema = "doc_id long, spans array<struct<start: long, end: long>>, items array<string>"
        index.mapInArrow(search, schema).write.parquet(path)
        shared.unpersist()
        rows = spark.read.parquet(path)
        found = rows if found is None else found.union(rows)
    return found if found is not None else spark.createDataFrame([], schema="doc_id long, spans array<struct<start: long, end: long>>, items array<string>")


def _search_shard(shard: dict[str, np.ndarray], phrases: list, slop: int) -> pa.RecordBatch:
    first = np.concatenate([[0], np.cumsum(shard["words"], dtype=np.int64)])
    ends = np.cumsum(shard["size"], dtype=np.int64)
    posting = np.cumsum(shard["step"], dtype=np.int64) + (np.repeat(np.arange(len(ends)), shard["size"]) << 32)
    starts, stops, texts, names = [], [], [], []
    for keys, item, named in phrases if len(posting) else ():
        number, start = _places(keys, shard["term"], ends, posting, slop)
        text = b.owners(first, start)
        inside = start + keys.shape[1] <= first[text + 1]
        starts.append(start[inside])
        stops.append(start[inside] + keys.shape[1])
        texts.append(text[inside])
        names.append(np.array(named, object)[item[number[inside]]])
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ("items", pa.list_(pa.string())),
        ]
    )
    if not starts or not sum(map(len, starts)):
        return pa.RecordBatch.from_pylist([], schema)
    start, stop, text, name = (np.concatenate(x) for x in (starts, stops, texts, names))
    rows = []
    for k in np.unique(text):
        own = text == k
        begin, end = b.runs(b.covered(int(shard["words"][k]), start[own] - first[k], stop[own] - first[k]))
        spans = [{"start": x, "end": y} for x, y in zip(begin.tolist(), end.tolist(), strict=True)]
        rows.append({"doc_id": int(shard["doc_id"][k]), "spans": spans, "items": sorted({x for x in name[own] if x is not None})})
    return pa.RecordBatch.from_pylist(rows, schema)


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0, block: int = BLOCK) -> DataFrame:
    """For each document: ``n_words``, ``n_hit`` (words inside a phrase of ``items``) and the sorted ``items`` found."""
    spark = docs.sparkSession
    path = work_dir(spark, "index")
    positional_index(docs).write.option("compression", "zstd").parquet(path)
    index = spark.read.parquet(path)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = b.unpack([batch] if batch.num_rows else [], doc_id="i8", words="i4")
            yield pa.RecordBatch.from_arrays([pa.array(rows["doc_id"]), pa.array(rows["words"].astype("i8"))], names=["doc_id", "n_words"])

    words = index.select("doc_id", "words").mapInArrow(lengths, "doc_id long, n_words long")
    hits = find_phrases(index, items, window, slop, block).groupBy("doc_id").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    reach = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit"))

    def add(done, span):
        new = F.greatest(span["end"] - F.greatest(span["start"], done["end"]), F.lit(0).cast("long"))
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"), (done["hit"] + new).alias("hit"))

    return words.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.aggregate("spans", reach, add)["hit"], F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, how many words that makes, and of which items."""
    documents, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return contamination(documents, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
