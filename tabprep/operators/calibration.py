"""Scores of any scale as response probabilities."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.text import quote_name


def usable(score: Column, label: Column) -> Column:
    """True for a label of 0 or 1 and a finite score."""
    return label.isin(0.0, 1.0) & score.isNotNull() & ~F.isnan(score) & (F.abs(score) < float("inf"))


def calibrated(fitted: DataFrame, scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Add ``probability`` to ``scored``: a rising function of the score, learned from ``fitted``.

    The function is the non-decreasing one nearest to the labels in least squares, with one value
    for equal scores.  Between two learned scores it is a straight line; beyond the outermost
    it stays level.  Without rows to learn from there are no rows.

    Equal scores are merged first, so the work grows with the distinct scores.
    """
    if fitted.isEmpty():
        return scored.withColumn("probability", F.lit(None).cast("double")).limit(0)
    value = F.col(quote_name(score))
    merged = fitted.groupBy(value.alias("at")).agg(F.avg(label).alias("share"), F.count(F.lit(1)).cast("double").alias("rows"))
    columns = {"featuresCol": "at", "labelCol": "share", "weightCol": "rows", "predictionCol": "probability"}
    model = IsotonicRegression(**columns).fit(merged)
    return model.transform(scored.withColumn("at", value)).drop("at")
