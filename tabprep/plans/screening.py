"""Jobs that choose and watch variables of the raw applicant export, after one fitted cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.text import parse_number
from tabprep.operators import clean, profile, quality, screening
from tabprep.sources.tables import read_table

TRAIN = "applicant_train"
SCORE = "applicant_score"


def screen_variables(spark: SparkSession, folder: str) -> DataFrame:
    """(column, rows, auc): how well each cleaned column alone tells responders from the rest."""
    df = read_table(spark, folder, TRAIN)
    cleaned = clean.fit_cleaning(df).apply(df).where(quality.label_problem("target").isNull())
    return screening.label_separation(cleaned, parse_number("target") == 1.0)


def population_drift(spark: SparkSession, folder: str) -> DataFrame:
    """(column, train_missing, score_missing, distance): how far new applicants have moved from the training table.

    The training table is read once, to count its values.
    """
    df = read_table(spark, folder, TRAIN)
    vc = profile.value_counts(df).persist()
    spec = clean.fit_cleaning(df, vc=vc)
    # Columns that are copied as they are have no value counts.
    counts = None if screening.measured_columns(df) else spec.cleaned_counts(vc)
    drift = screening.value_drift(spec.apply(df), spec.apply(read_table(spark, folder, SCORE)), counts)
    vc.unpersist()
    return drift.withColumnsRenamed({"before_missing": "train_missing", "after_missing": "score_missing"})


def column_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """(column_a, column_b, n, r) of every pair of cleaned numeric columns."""
    df = read_table(spark, folder, TRAIN)
    cleaned = clean.fit_cleaning(df).apply(df)
    return screening.pair_correlations(cleaned, [c for c in cleaned.columns if c.startswith("DEC_")])
