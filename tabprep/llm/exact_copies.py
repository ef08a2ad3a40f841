"""Exact copies of texts, found by a 128-bit digest and confirmed byte by byte.

Texts are equal when they agree after every run of white space has become one
space.  Rows are grouped by the digest of that text and the text itself: the
digest spreads the groups evenly over tasks, the text keeps apart what only
shares a digest.  Copies are merged within each task first, so a text that a
third of all rows hold costs one row a task.  Each document then looks its
group up by digest alone; only documents whose digest stands for several texts
are matched by their text again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.session import work_dir
from tabprep.sources.lookup import lookup_join
from tabprep.sources.tables import read_table

# What changes when every run of white space becomes one space; single spaces stay as they are.
UNEVEN_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def even_spaces(text: Column) -> Column:
    """The text with one space for each run of white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), UNEVEN_SPACE, " ")


def digest_128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = digest_128) -> DataFrame:
    """One row per row of ``docs``: which document stays for its text, and how many rows share it.

    Columns: ``doc_id``, ``keep_id`` (the smallest id among equal texts), ``group_size``,
    ``kept`` and ``text_sha256`` of the evenly spaced text.  Other columns of ``docs`` play
    no part, whatever their names.

    Null and empty texts are equal.  Ids should be unique: rows that repeat the smallest
    id of their group all stay.  A row without an id stays only if no row of its group has one.
    """
    texts = docs.select("doc_id", even_spaces(F.col("text")).alias("text")).withColumn("digest", digest(F.col("text")))
    path = f"{work_dir(docs.sparkSession, 'exact-copies')}/groups"
    groups = texts.groupBy("digest", "text").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups.select("digest", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256")).write.parquet(path)
    groups = docs.sparkSession.read.parquet(path)

    shared = groups.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("digest")
    if shared.isEmpty():
        found = texts.select("doc_id", "digest").join(groups, "digest")
    else:
        alone = groups.join(shared, "digest", "left_anti")
        unclear = lookup_join(texts, shared, ["digest"], "left_semi")
        by_text = unclear.groupBy("digest", "text").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        by_text = by_text.withColumn("text_sha256", F.sha2("text", 256))
        found = (
            texts.select("doc_id", "digest").join(alone, "digest").unionByName(unclear.join(by_text, ["digest", "text"]).drop("text"))
        )
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text no document with a smaller id has."""
    kept = exact_copies(docs).where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` with the one that stays for its text."""
    return exact_copies(read_table(spark, folder, "documents", spread=False))
