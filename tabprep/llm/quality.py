"""Document quality from two views that teach each other (co-training).

One classifier sees only how a text is written, the other only what is known
about the page: source, language, length.  Both start from the labelled
documents.  In every round each of them labels the unlabelled documents it is
surest about, and these join the training rows of the *other* one.  At the end
each view is calibrated on labelled rows it did not learn from, and the log
odds of the two are added up by a small model fitted on the same rows, so a
view that knows little has little say.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm import buffers as b
from tabprep.llm.passages import INSIDE
from tabprep.llm.toxicity import held_out

#: Labelled and unlabelled documents that the models are fitted on, at most; chosen by a hash of their ids.
SAMPLE = 10_000
ROUNDS = 5
#: Share of the unlabelled sample that each view labels in a round.
TAUGHT = 0.05
#: Slots for sources and languages.
SLOTS = 64

_CLASSES = np.zeros((6, 256), bool)
_CLASSES[0, [*range(0x61, 0x7B), *range(0xC0, 0x100)]] = True  # letters; one count for each beyond ASCII
_CLASSES[1, 0x41:0x5B] = True
_CLASSES[2, 0x30:0x3A] = True
_CLASSES[3, list(b".,;:'\"()-")] = True
_CLASSES[4, list(b"!?")] = True
_CLASSES[5, [x for x in range(0x21, 0x7F) if not chr(x).isalnum() and x not in b".,;:'\"()-!?"]] = True


def _text_view(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How each text is written: shares of character kinds, word lengths, repetition, line breaks."""
    starts, ends, first = b.word_spans(data, offsets, INSIDE)
    words = np.maximum(np.diff(first), 1)
    size = np.maximum(np.diff(offsets), 1)

    def total(values: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=float)])[at])

    columns = [total(kind[data], offsets) / size for kind in _CLASSES]
    length = ends - starts
    columns += [total(length, first) / words / 10, np.sqrt(np.maximum(total(length**2, first) / words, 0)) / 10]
    owner = np.repeat(np.arange(len(size)), np.diff(first))
    keys = b.Spans(data).hash(starts, ends)
    order = np.lexsort((keys, owner))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(keys[order].view("i8")) != 0) | (np.diff(owner[order]) != 0)
    columns.append(np.bincount(owner[order][new], minlength=len(size)) / words)
    columns.append(total(data == 0x0A, offsets) / words)
    single = length == 1
    columns.append(total(single & _CLASSES[5][data[starts]], first) / words)
    columns.append(np.log1p(words) / 10)
    return np.stack(columns, axis=1)


def _page_view(source: np.ndarray, lang: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Source and language as slots, and the length in powers of two."""
    view = np.zeros((len(length), 2 * SLOTS + 24))
    rows = np.arange(len(length))
    view[rows, source] = 1
    view[rows, SLOTS + lang] = 1
    view[rows, 2 * SLOTS + np.minimum(np.log2(length + 1), 23).astype(int)] = 1
    return view


@dataclass(frozen=True)
class _Linear:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def odds(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights[1:] + self.weights[0]


def _logistic(rows: np.ndarray, label: np.ndarray, ridge: float = 1.0) -> _Linear:
    """Logistic regression by Newton's method; ``label`` may hold probabilities."""
    mean, scale = rows.mean(axis=0), rows.std(axis=0)
    scale = np.where(scale > 1e-9, scale, 1.0)
    x = np.column_stack([np.ones(len(rows)), np.clip((rows - mean) / scale, -8, 8)])
    weights = np.zeros(x.shape[1])
    penalty = np.full(len(weights), ridge)
    penalty[0] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, x.T @ (label - p) - penalty * weights)
        weights = weights + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return _Linear(mean, scale, weights)


@dataclass(frozen=True)
class QualityModel:
    views: tuple[_Linear, _Linear]
    calibrations: tuple[_Linear, _Linear]
    both: _Linear

    def scores(self, text: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities of good quality: by text, by page, by both."""
        odds = [c.odds(v.odds(x)[:, None]) for v, c, x in zip(self.views, self.calibrations, (text, page), strict=True)]
        return tuple(1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in (*odds, self.both.odds(np.column_stack(odds))))


def co_train(text: np.ndarray, page: np.ndarray, label: np.ndarray, rounds: int = ROUNDS) -> QualityModel:
    """Fit on rows of both views; ``label`` is 1, 0 or, for unlabelled rows, -1."""
    labelled = np.flatnonzero(label >= 0)
    checked = labelled[::4]  # kept apart for the calibration
    learned = np.setdiff1d(labelled, checked)
    if not len(learned):
        learned = checked
    rate = label[learned].mean() if len(learned) else 0.5
    views, known = (text, page), [np.full(len(label), -1.0) for _ in range(2)]
    for own in known:
        own[learned] = label[learned]
    fitted: list[_Linear] = []
    for step in range(rounds + 1):
        fitted = []
        for view, own in zip(views, known, strict=True):
            rows = np.flatnonzero(own >= 0)
            fitted.append(_logistic(view[rows], own[rows]) if len(rows) else _logistic(view[:1] * 0, np.array([0.5])))
        if step == rounds:
            break
        for k, other in ((0, 1), (1, 0)):
            free = np.flatnonzero((known[other] < 0) & (label < 0))
            odds = fitted[k].odds(views[k][free])
            order = np.argsort(odds, kind="stable")
            good = int(TAUGHT * (label < 0).sum() * rate)
            bad = int(TAUGHT * (label < 0).sum() * (1 - rate))
            sure_good, sure_bad = order[len(order) - good :], order[:bad]
            known[other][free[sure_good[odds[sure_good] > np.log(9)]]] = 1.0  # over nine to one
            known[other][free[sure_bad[odds[sure_bad] < -np.log(9)]]] = 0.0
    rows = checked if len(checked) else np.arange(min(1, len(label)))
    target = np.where(label[rows] >= 0, label[rows], 0.5).astype(float)
    calibrations = tuple(_logistic(m.odds(v[rows])[:, None], target) for m, v in zip(fitted, views, strict=True))
    odds = np.column_stack([c.odds(m.odds(v[rows])[:, None]) for c, m, v in zip(calibrations, fitted, views, strict=True)])
    return QualityModel(tuple(fitted), calibrations, _logistic(odds, target))


def _viewed(docs: DataFrame, *more: str) -> DataFrame:
    """Text and page columns that the views are made of; missing page columns count as null."""
    slot = [
        F.pmod(F.xxhash64(F.coalesce(F.col(c).cast("string"), F.lit(""))), F.lit(SLOTS)).cast("int").alias(c)
        if c in docs.columns
        else F.lit(0).alias(c)
        for c in ("source", "lang")
    ]
    text = F.col("text").cast("string")
    return docs.select("doc_id", *more, text.alias("text"), *slot, F.coalesce(F.length(text), F.lit(0)).alias("length"))


def _views(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    source, lang, length = (batch.column(k).to_numpy(zero_copy_only=False) for k in ("source", "lang", "length"))
    for i, j, data, offsets in b.text_chunks(batch.column("text")):
        yield i, j, _text_view(data, offsets), _page_view(source[i:j], lang[i:j], length[i:j])


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Co-train on ``docs`` and ``labels`` (``doc_id``, ``quality`` 0 or 1), at most ``sample`` rows of either kind."""
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    spread = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.orderBy(*spread).limit(sample)
    others = docs.select("doc_id").where("doc_id is not null").join(labels.select("doc_id").distinct(), "doc_id", "left_anti")
    chosen = chosen.union(others.orderBy(*spread).limit(sample).select("doc_id", F.lit(-1)))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, text, page in _views(batch):
                rows = [pa.array([x.tobytes() for x in v.astype("f4")], pa.binary()) for v in (text, page)]
                yield pa.RecordBatch.from_arrays([batch.column("quality").slice(i, j - i), *rows], names=["quality", "text", "page"])

    rows = _viewed(docs.join(F.broadcast(chosen), "doc_id"), F.col("quality").cast("int").alias("quality"))
    found = rows.mapInArrow(look, "quality int, text binary, page binary").toArrow()
    if not found.num_rows:
        return co_train(np.zeros((1, 12)), np.zeros((1, 2 * SLOTS + 24)), np.array([-1]))
    text, page = (b.unpack(found, **{k: "f4"})[k].reshape(found.num_rows, -1).astype(float) for k in ("text", "page"))
    order = np.lexsort((*page.T[::-1], *text.T[::-1]))  # the same rows give the same model in any order
    return co_train(text[order], page[order], found["quality"].to_numpy()[order])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and the probability of good quality by text, by page and by both, for every document.

    Null and empty texts are scored like any other; missing page data counts as a source of its own.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, text, page in _views(batch):
                scores = [pa.array(x) for x in model.scores(text, page)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, j - i), *scores], names=["doc_id", "text_score", "page_score", "score"])

    rows = _viewed(docs)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, text_score double, page_score double, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; a held-out third of the labels is not learned from."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    learned = labels.select("doc_id", F.when(~held_out(F.col("doc_id")), F.col("quality")).alias("quality"))
    model = fit_quality_model(docs, learned)
    return score_quality(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        "text_score",
        "page_score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
