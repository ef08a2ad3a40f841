"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

This is multiple-instance learning: a document is a bag of sentences, and only
the bag has a label.  A linear model gives each sentence a probability, and a
document is toxic if at least one of its sentences is (noisy-or):
``1 - product(1 - p)``.  The gradient of the document's loss reaches the
sentences through that product, so blame settles on the sentences that explain
the labels.  Features are words and their beginnings, which also catches
inflected and compound forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm import buffers as b
from tabprep.llm.decontamination import INSIDE, LOWER

#: Labelled documents that the model is fitted on, at most; chosen by a hash of their ids.
SAMPLE = 5000
#: Bytes of the word beginnings that serve as features beside whole words.
BEGINNINGS = (4, 5, 6, 7, 8)
_SIEVE = 22


@dataclass(frozen=True)
class SentenceModel:
    """Weights of features (hashes in order), and the score of a sentence without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        sieve = np.zeros(1 << _SIEVE, bool)
        sieve[(self.features >> np.uint64(64 - _SIEVE)).astype(np.int64)] = True
        object.__setattr__(self, "sieve", sieve)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of known features in ``keys``, and their numbers."""
        at = np.flatnonzero(self.sieve[(keys >> np.uint64(64 - _SIEVE)).astype(np.int64)])
        number = np.minimum(np.searchsorted(self.features, keys[at]), max(len(self.features) - 1, 0))
        known = self.features[number] == keys[at] if len(self.features) else np.zeros(len(at), bool)
        return at[known], number[known]


def _sentences(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where sentences begin: at each text, and after full stops, question and exclamation marks and line ends."""
    stops = np.flatnonzero(np.isin(data, np.frombuffer(b".!?\n", np.uint8))) + 1
    return np.unique(np.concatenate([offsets[:-1], stops[stops < len(data)]]))


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature hashes and the positions of their words, one kind after the other."""
    data = LOWER[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[1:] != 0x97)) + 1
    data[accented] += 0x20
    starts, ends, _ = b.word_spans(data, offsets, INSIDE)
    spans = b.Spans(data)
    yield spans.hash(starts, ends), starts
    for size in BEGINNINGS:
        longer = np.flatnonzero(ends - starts > size)
        yield b.mix(spans.hash(starts[longer], starts[longer] + size)), starts[longer]


def _fit(bags: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], steps: int = 400) -> SentenceModel:
    """``bags``: labels, sentences of each text, and every feature with its sentence, per chunk of texts."""
    labels, text_of, keys, places = [np.zeros(0, "i8")], [np.zeros(0, "i8")], [np.zeros(0, "u8")], [np.zeros(0, "i8")]
    n_texts = n_sentences = 0
    for label, sentences, key, place in bags:
        labels.append(label)
        text_of.append(n_texts + np.repeat(np.arange(len(label)), sentences))
        keys.append(key)
        places.append(n_sentences + place)
        n_texts += len(label)
        n_sentences += int(sentences.sum())
    label, text, key, place = (np.concatenate(x) for x in (labels, text_of, keys, places))
    order = np.lexsort((place, key))
    key, place = key[order], place[order]
    again = (np.diff(key.view("i8"), prepend=~key[:1].view("i8")) == 0) & (np.diff(place, prepend=-1) == 0)
    key, place = key[~again], place[~again]
    # Features that go with the label beyond chance, by their likelihood ratio over documents.
    new = np.diff(key.view("i8"), prepend=~key[:1].view("i8")) != 0
    number = np.cumsum(new) - 1
    owner = text[place]
    once = new | (np.diff(owner, prepend=-1) != 0)
    seen = np.bincount(number[once], minlength=int(new.sum())).astype(float)
    toxic = np.bincount(number[once], weights=label[owner[once]], minlength=int(new.sum()))
    rate = (label.sum() + 0.5) / (len(label) + 1)
    share = (toxic + 0.05) / (seen + 0.1)
    ratio = 2 * (toxic * np.log(share / rate) + (seen - toxic) * np.log(np.maximum(1 - share, 1e-9) / (1 - rate)))
    chosen = (ratio > 2 * np.log(len(seen) + 1) - 9) & (toxic >= 3) & (share > rate)
    features = key[new][chosen]
    used = chosen[number]
    column, place = (np.cumsum(chosen) - 1)[number[used]], place[used]
    weights, bias = np.full(len(features), 1.0), -5.0
    memory = np.full(len(features) + 1, 1e-8)
    for _ in range(steps):
        z = np.clip(bias + np.bincount(place, weights=weights[column], minlength=n_sentences), -30, 30)
        doubt = np.bincount(text, weights=np.log1p(np.exp(z)), minlength=n_texts)  # -log of "no sentence is toxic"
        slope = np.where(label > 0, -1 / np.expm1(np.clip(doubt, 1e-6, 50)), 1.0)
        push = np.clip(slope, -50, 1)[text] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(column, weights=push[place], minlength=len(features)) + 0.02 * weights, push.sum())
        memory += gradient**2
        step = 0.5 * gradient / np.sqrt(memory)
        weights, bias = np.maximum(weights - step[:-1], 0), min(bias - step[-1], -4.0)
    return SentenceModel(features, weights, float(bias))


def fit_sentence_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SentenceModel:
    """Fit on at most ``sample`` documents of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers.

    Null labels and ids are skipped.  Without toxic examples nothing is toxic to the model.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bags():
            for batch in batches:
                toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype("i8")
                for i, j, data, offsets in b.text_chunks(batch.column("text")):
                    begins = _sentences(data, offsets) if len(data) else np.zeros(0, "i8")
                    found = list(_features(data, offsets))
                    key = np.concatenate([k for k, _ in found])
                    place = b.owners(begins, np.concatenate([p for _, p in found]))
                    yield toxic[i:j], np.diff(np.searchsorted(begins, offsets)), key, place

        model = _fit(bags())
        packed = [pa.array([x], t) for x, t in ((model.features.tobytes(), pa.binary()), (model.weights.tobytes(), pa.binary()), (model.bias, pa.float64()))]
        yield pa.RecordBatch.from_arrays(packed, names=["features", "weights", "bias"])

    row = texts.select("toxic", "text").repartition(1).mapInArrow(fit, "features binary, weights binary, bias double").first()
    if row is None:
        return SentenceModel(np.zeros(0, "u8"), np.zeros(0), -5.0)
    return SentenceModel(np.frombuffer(row["features"], "u8"), np.frombuffer(row["weights"], "f8"), row["bias"])


def score_toxicity(docs: DataFrame, model: SentenceModel, located: float = 0.5) -> DataFrame:
    """Add ``score`` and ``sentences``, the texts of those with a probability of at least ``located``.

    Returns ``doc_id``, ``score``, ``sentences`` and ``rest`` (``text`` and further columns).
    Null and empty texts hold no toxic sentence and score near 0.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for i, j, data, offsets in b.text_chunks(batch.column("text")):
                begins = _sentences(data, offsets) if len(data) else np.zeros(0, "i8")
                keys, places = [], []
                for key, place in _features(data, offsets):
                    at, number = model.find(key)
                    keys.append(number)
                    places.append(b.owners(begins, place[at]))
                number, place = np.concatenate(keys), np.concatenate(places)
                pairs = np.unique(place * max(len(model.features), 1) + number)
                place, number = np.divmod(pairs, max(len(model.features), 1))
                z = np.clip(model.bias + np.bincount(place, weights=model.weights[number], minlength=len(begins)), -30, 30)
                z = np.where(np.bincount(place, minlength=len(begins)) > 0, z, -30)
                first = np.searchsorted(begins, offsets)
                doubt = np.concatenate([[0], np.cumsum(np.log1p(np.exp(z)))])[first]
                ends = np.append(begins[1:], len(data))
                named: list[list[str]] = [[] for _ in range(j - i)]
                for k in np.flatnonzero(z >= np.log(located / (1 - located))):
                    named[np.searchsorted(first, k, "right") - 1].append(data[begins[k] : ends[k]].tobytes().decode(errors="replace"))
                columns = [
                    batch.column("doc_id").slice(i, j - i),
                    pa.array(np.clip(-np.expm1(-np.diff(doubt)), 0.0, 1.0)),
                    pa.array(named, pa.list_(pa.string())),
                    batch.column("rest").slice(i, j - i),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "sentences", "rest"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.struct("*").alias("rest"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, b.with_rest(f"doc_id {kind}, score double, sentences array<string>", rows.schema["rest"].dataType))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, which models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a held-out third of the labels is not learned from."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_sentence_model(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "sentences",
    )
