"""Word passages that an earlier document holds too, found through difference-cover anchors.

A difference cover of a period ``v`` is a small set of remainders such that any
two positions can both be moved onto it by one shift of less than ``v``.
Windows are therefore hashed only at positions whose remainder is in the cover,
a fifth of all words for ``v = 31``: two equal passages of 50 words, wherever
they start, share at least one such window of ``50 - v + 1`` words at the same
distance from their starts.  Only around shared anchors are the full 50-word
windows then hashed and compared, which extends the anchors to exact matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm import buffers as b

#: Perfect difference covers: every remainder but 0 is the difference of exactly one pair.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
SHELVES = 2

#: Words are anything between ASCII white space.
INSIDE = np.ones(256, bool)
INSIDE[[0x20, *range(0x09, 0x0E)]] = False

_PLACE = {"doc_id": "i8", "word": "i4"}
_KEYED = {"key": "u8", **_PLACE}
_WHOLE = -1


def _keyed(parts: int, key: np.ndarray, doc_id: np.ndarray, word: np.ndarray) -> pa.RecordBatch:
    return b.parcels((key % np.uint64(parts)).astype(np.int32), key=key, doc_id=doc_id.astype("i8"), word=word.astype("i4"))


def without_earlier_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Cut every word covered by a ``min_words``-word window that a document with a smaller id holds too.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the words left,
    joined by single spaces) and ``rest`` (further columns of ``docs``).
    Windows are judged on the whole input.  Null and empty texts have no words;
    rows without a ``doc_id`` are left out; rows that share one count as one
    document.
    """
    parts = b.shuffle_width(docs.sparkSession)
    shelves = SHELVES * parts
    period = max(v for v in COVERS if v <= max(1, min_words * 2 // 3))
    length = min_words - period + 1
    on_cover = np.isin(np.arange(period), COVERS[period])

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hashes of short windows at cover positions, and of whole texts."""
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for i, j, data, offsets in b.text_chunks(batch.column("text")):
                starts, ends, first = b.word_spans(data, offsets, INSIDE)
                count = np.diff(first)
                long_enough = np.flatnonzero(count >= min_words)
                if not len(long_enough):
                    continue
                spans = b.Spans(b.Spans(data).hash(starts, ends))
                fits = count[long_enough] - length + 1
                word = b.ranges(np.zeros(len(fits), np.int64), fits)
                text = np.repeat(long_enough, fits)
                chosen = on_cover[word % period]
                word, text = word[chosen], text[chosen]
                at = first[text] + word
                short = spans.hash(at, at + length)
                whole = b.mix(spans.hash(first[long_enough], first[long_enough + 1]))
                yield _keyed(
                    parts,
                    np.concatenate([short, whole]),
                    ids[i + np.concatenate([text, long_enough])],
                    np.concatenate([word, np.full(len(whole), _WHOLE)]),
                )

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchors that stand in several documents; whole texts that an earlier document repeats."""
        rows = b.unpack([x for x in batches if x.num_rows], **_KEYED)
        if not len(rows["key"]):
            return
        order = np.lexsort((rows["doc_id"], rows["key"]))
        key, doc_id, word = (rows[k][order] for k in _KEYED)
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        at = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        least, most = doc_id[at], doc_id[np.append(at[1:], len(key)) - 1]
        picked = np.where(word == _WHOLE, doc_id > least[group], (least < most)[group])
        if picked.any():
            yield b.parcels(b.shelf(doc_id[picked], shelves), doc_id=doc_id[picked], word=word[picked])

    def extend(texts: pa.Table, hits: pa.Table) -> pa.Table:
        """Hashes of all full windows that hold a shared anchor within their first ``period`` words."""
        made = []
        hit_ids, hit_words = _by_document(hits)
        copies = np.unique(hit_ids[hit_words == _WHOLE])
        partly = (hit_words != _WHOLE) & ~np.isin(hit_ids, copies)
        hit_ids, hit_words = hit_ids[partly], hit_words[partly]
        ids = texts["doc_id"].to_numpy()
        for i, j, data, offsets in b.text_chunks(texts["text"]) if len(hit_ids) else ():
            row, at = b.pairs(ids[i:j], hit_ids)
            if not len(row):
                continue
            starts, ends, first = b.word_spans(data, offsets, INSIDE)
            anchor = first[row] + hit_words[at]
            near = b.covered(len(starts), np.maximum(anchor - period + 1, first[row]), anchor + 1)
            last = np.repeat(first[1:] - min_words, np.diff(first))
            window = np.flatnonzero(near & (np.arange(len(starts)) <= last))
            text = b.owners(first, window)
            keys = b.Spans(b.Spans(data).hash(starts, ends)).hash(window, window + min_words)
            made.append(_keyed(parts, keys, ids[i + text], window - first[text]))
        return pa.Table.from_batches(made, pa.schema([("bucket", pa.int32()), *((k, pa.binary()) for k in _KEYED)]))

    def earlier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Full windows that a document with a smaller id holds."""
        rows = b.unpack([x for x in batches if x.num_rows], **_KEYED)
        if not len(rows["key"]):
            return
        order = np.lexsort((rows["doc_id"], rows["key"]))
        key, doc_id, word = (rows[k][order] for k in _KEYED)
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        later = doc_id > doc_id[new][np.cumsum(new) - 1]
        if later.any():
            yield b.parcels(b.shelf(doc_id[later], shelves), doc_id=doc_id[later], word=word[later])

    def cut(texts: pa.Table, hits: pa.Table) -> pa.Table:
        hit_ids, hit_words = _by_document(hits)
        ids, made = texts["doc_id"].to_numpy(), []
        for i, j, data, offsets in b.text_chunks(texts["text"]):
            starts, ends, first = b.word_spans(data, offsets, INSIDE)
            row, at = b.pairs(ids[i:j], hit_ids)
            whole = hit_words[at] == _WHOLE
            begin = first[row] + np.where(whole, 0, hit_words[at])
            end = np.where(whole, first[row + 1], np.minimum(begin + min_words, first[row + 1]))
            gone = b.covered(len(starts), begin, end)
            made.append(
                pa.table(
                    {
                        "doc_id": ids[i:j],
                        "n_words": np.diff(first),
                        "n_removed": np.diff(np.concatenate([[0], np.cumsum(gone)])[first]),
                        "kept": _joined(data, starts, ends, first, ~gone),
                        "rest": texts["rest"].slice(i, j - i),
                    }
                )
            )
        return pa.concat_tables(made)

    shelved = b.shelved(docs, shelves)
    rest = shelved.schema["rest"].dataType
    keyed, place = b.parcel_schema(*_KEYED), b.parcel_schema(*_PLACE)
    texts = shelved.groupBy("bucket")
    short = shelved.select("doc_id", "text").mapInArrow(anchors, keyed)
    near = short.repartitionById(parts, F.col("bucket")).mapInArrow(shared, place)
    full = texts.cogroup(near.groupBy("bucket")).applyInArrow(extend, keyed)
    found = full.repartitionById(parts, F.col("bucket")).mapInArrow(earlier, place)
    found = found.union(near.mapInArrow(_only_whole(shelves), place))
    schema = b.with_rest("doc_id long, n_words long, n_removed long, kept string", rest)
    return texts.cogroup(found.groupBy("bucket")).applyInArrow(cut, schema)


def _only_whole(shelves: int):
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                hits = b.unpack([batch], **_PLACE)
                ids = hits["doc_id"][hits["word"] == _WHOLE]
                if len(ids):
                    yield b.parcels(b.shelf(ids, shelves), doc_id=ids, word=np.full(len(ids), _WHOLE, "i4"))

    return pick


def _by_document(hits: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hit = b.unpack(hits, **_PLACE)
    order = np.argsort(hit["doc_id"], kind="stable")
    return hit["doc_id"][order], hit["word"][order]


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """For each text, its kept words joined by single spaces."""
    size = np.where(kept, ends - starts + 1, 0)
    padded = np.append(data, np.uint8(0x20))
    out = padded[b.ranges(starts, size)]
    stops = np.cumsum(size)
    out[stops[kept] - 1] = 0x20
    after = np.concatenate([[0], stops])[first]
    filled = np.diff(after) > 0
    trailing = after[1:][filled] - 1
    shift = np.concatenate([[0], np.cumsum(filled)])
    joined = pa.Array.from_buffers(
        pa.large_string(), len(filled), [None, pa.py_buffer(after - shift), pa.py_buffer(np.delete(out, trailing))]
    )
    return joined.cast(pa.string())


def cut_earlier_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once passages of 50 words from earlier documents are gone, as counts and a digest."""
    cut = without_earlier_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
