"""Profiling jobs over the raw applicant export.

They all start from the value-count table of the ``VAR`` columns: one scan,
one unpivot and one aggregation, after which only per-variable summaries are
computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators import inference, profile, tiles
from tabprep.session import materialize
from tabprep.sources.tables import read_table

TRAIN = "applicant_train"
SCORE = "applicant_score"


def train_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_counts(read_table(spark, folder, TRAIN))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type, rows, distinct values and missing rows of every variable (one scan, two aggregations)."""
    pc = inference.pattern_counts(train_counts(spark, folder), with_distinct=True)
    return pc.select(
        "variable",
        inference.type_rule(
            F.col("rows"), F.col("empty"), F.col("integer"), F.col("double"), F.col("date"), F.col("boolean")
        ).alias("data_type"),
        "rows",
        "distinct",
        F.col("empty").alias("missing"),
    )


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (variable, value)."""
    return train_counts(spark, folder)


def column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_cardinality(train_counts(spark, folder))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_profile(train_counts(spark, folder))


def value_frequency_rank(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_frequency_rank(train_counts(spark, folder), k=5)


def numeric_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.numeric_histogram(train_counts(spark, folder))


def column_mean(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_mean(profile.numeric_histogram(train_counts(spark, folder)))


def column_stddev(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_stddev(materialize(profile.numeric_histogram(train_counts(spark, folder))))


def column_top_two(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_top_two(profile.numeric_histogram(train_counts(spark, folder)))


def column_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_percentiles(profile.numeric_histogram(train_counts(spark, folder)))


def percentiles_by_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of :func:`column_percentiles`, for tables whose numbers are too many to count and order all."""
    return tiles.exact_tiles(read_table(spark, folder, TRAIN), profile.DEFAULT_TILES)


def sentinel_detect(spark: SparkSession, folder: str) -> DataFrame:
    return profile.sentinel_detect(profile.numeric_histogram(train_counts(spark, folder)))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.numeric_summary(materialize(train_counts(spark, folder)))


def pattern_counts(spark: SparkSession, folder: str) -> DataFrame:
    return inference.pattern_counts(train_counts(spark, folder))


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    return inference.infer_column_types(train_counts(spark, folder))


def refine_variable_types(spark: SparkSession, folder: str) -> DataFrame:
    vc = materialize(train_counts(spark, folder))
    return inference.refine_variable_types(inference.infer_column_types(vc), vc)


def type_drift(spark: SparkSession, folder: str) -> DataFrame:
    train = inference.infer_column_types(train_counts(spark, folder))
    score = inference.infer_column_types(profile.value_counts(read_table(spark, folder, SCORE)))
    return inference.type_drift(train, score)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_distinct_counts(read_table(spark, folder, TRAIN))


def approx_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_percentiles(read_table(spark, folder, TRAIN))


def approx_top_values(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_top_values(read_table(spark, folder, TRAIN))
