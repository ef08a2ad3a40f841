"""From raw documents to token ids: a corpus cleaned in five stages.

Each stage takes all documents that its predecessor kept and returns those it
keeps, with the same columns; the last one returns them encoded.  :func:`run`
writes every stage's result to the shared work folder and reads it back, so a
lost executor costs one stage at most.

Rows without a ``doc_id`` can't be compared with others and leave at the second
stage, as do all but one of the rows that share a ``doc_id``: that whose text
sorts first stays.  Null texts count as empty and are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm import decontamination, near_duplicates, pieces, suffixes, toxicity
from tabprep.session import work_dir

#: Documents that score at least this much are toxic.
TOXIC = 0.7
#: Consecutive words shared with a benchmark item that make a document unfit for training.
LEAKED = 10


def _columns(docs: DataFrame) -> list[Column]:
    """All columns, whatever characters their names hold."""
    return [F.col(f"`{c}`") for c in docs.columns]


def _one_row_each(docs: DataFrame) -> DataFrame:
    """One row for each ``doc_id``.

    Repeated ids are written to a table of their own: Spark then knows how few
    they are, and shuffles no other documents to set theirs apart.
    """
    path = work_dir(docs.sparkSession, "repeated_ids")
    docs.groupBy("doc_id").count().where("count > 1").select("doc_id").coalesce(1).write.parquet(path)
    repeated = docs.sparkSession.read.parquet(path)
    if repeated.isEmpty():
        return docs
    order = Window.partitionBy("doc_id").orderBy(F.coalesce("text", F.lit("")), F.xxhash64(*_columns(docs)))
    ranked = docs.join(repeated, "doc_id", "left_semi").select(*_columns(docs), F.row_number().over(order).alias("row of its id"))
    first = ranked.where("`row of its id` = 1").select(*_columns(docs))
    return docs.join(repeated, "doc_id", "left_anti").select(*_columns(docs)).union(first)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic sentences, as the stored labels teach it."""
    model = toxicity.fit_sentence_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, model).where(F.col("score") < TOXIC).select("rest.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of copies and near copies."""
    docs = _one_row_each(docs.where(F.col("doc_id").isNotNull()))
    groups = near_duplicates.near_duplicate_groups(docs)
    kept = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*_columns(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each repeated passage only where it comes first; those with nothing else go."""
    cut = suffixes.repeated_passages(docs, first=True, whole_characters=True)
    text = F.col("kept").cast("string")
    left = cut.where((F.col("n_removed") == 0) | text.rlike("\\S"))
    made = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return left.select(*(made.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no run of ten words with a benchmark item.

    Items of fewer words have no such run: they make no document unfit, however often it holds them.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    long_enough = items.where(F.size(F.regexp_extract_all("text", F.lit(r"([0-9A-Za-z\x{80}-\x{10FFFF}]+)"))) >= LEAKED)
    leaked = decontamination.contamination(docs, long_enough, window=LEAKED).where("n_hit > 0").select("doc_id")
    return docs.join(leaked, "doc_id", "left_anti").select(*_columns(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    return pieces.encoded_with_check(docs, pieces.model_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put the documents of ``sf_dir`` through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
