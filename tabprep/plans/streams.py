"""Streaming jobs over the applicant tables, run until the files present are processed."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tabprep.plans.applicants import SCORE, TRAIN, fit_scoring_model
from tabprep.operators.columns import variable_columns
from tabprep.plans.stores import type_catalog
from tabprep.session import work_dir
from tabprep.sources.tables import table_path
from tabprep.streaming.counts import current_counts, start_value_counts
from tabprep.streaming.scoring import start_scoring
from tabprep.streaming.sources import file_stream
from tabprep.streaming.types import check_results, current_types, start_type_checks, start_type_tracking


def stream_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(variable, value, n) of the raw export read as a file stream, from the maintained count table."""
    out = work_dir(spark, "stream-value-counts")
    query = start_value_counts(file_stream(spark, table_path(folder, TRAIN)), f"{out}/counts", f"{out}/checkpoint")
    query.awaitTermination()
    return current_counts(spark, f"{out}/counts")


def stream_score_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """(ID, score) of the new applicants read as a file stream, under a fit saved beforehand."""
    out = work_dir(spark, "stream-score-applicants")
    model = PipelineModel.load(fit_scoring_model(spark, folder, f"{out}/fit"))
    query = start_scoring(file_stream(spark, table_path(folder, SCORE)), model, f"{out}/scores", f"{out}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{out}/scores")


def stream_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """(variable, data_type) of the raw export read as a file stream, inferred as its files arrive."""
    out = work_dir(spark, "stream-infer-types")
    query = start_type_tracking(file_stream(spark, table_path(folder, TRAIN)), f"{out}/types", f"{out}/checkpoint")
    query.awaitTermination()
    return current_types(spark, f"{out}/types")


def stream_check_types(spark: SparkSession, folder: str) -> DataFrame:
    """(variable, data_type, rows, misfits): arriving applicants held against the training table's saved types.

    Values that don't fit are set aside with their ID and variable.
    """
    out = work_dir(spark, "stream-check-types")
    stream = file_stream(spark, table_path(folder, SCORE))
    shared = set(variable_columns(stream))
    types = {r["variable"]: r["data_type"] for r in type_catalog(spark, folder).collect() if r["variable"] in shared}
    start_type_checks(stream, types, f"{out}/checks", f"{out}/checkpoint").awaitTermination()
    return check_results(spark, types, f"{out}/checks")
