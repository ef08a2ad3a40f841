"""Type inference for all-text variables, from the value-count table.

A type must hold for every non-missing value: one odd value makes the
variable a string.  Patterns are evaluated once per distinct value, not per
row, because they run over ``vc``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.text import BOOLEAN_VALUES, DATE_PREFIX_PATTERN, DOUBLE_PATTERN, INTEGER_PATTERN, NUMBER_PATTERN

NUMERIC_TYPES = ("integer", "long", "double")


def _rows_where(cond):
    return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0))).cast("bigint")


def pattern_counts(vc: DataFrame, with_distinct: bool = False) -> DataFrame:
    """Rows per variable that are empty or look integer, double, date-like or boolean.

    With ``with_distinct`` the number of distinct values is added from the
    same aggregation.
    """
    v = F.col("value")
    extra = [F.count(F.lit(1)).alias("distinct")] if with_distinct else []
    return vc.groupBy("variable").agg(
        *extra,
        F.sum("n").cast("bigint").alias("rows"),
        _rows_where(v == "").alias("empty"),
        _rows_where(v.rlike(INTEGER_PATTERN)).alias("integer"),
        _rows_where(v.rlike(DOUBLE_PATTERN)).alias("double"),
        _rows_where(v.rlike(DATE_PREFIX_PATTERN)).alias("date"),
        _rows_where(v.isin(*BOOLEAN_VALUES)).alias("boolean"),
    )


def type_rule(rows, empty, integer, double, date, boolean):
    """The first rule that covers every non-missing row wins; all-missing is integer."""
    filled = rows - empty
    return (
        F.when(integer == filled, "integer")
        .when(integer + double == filled, "double")
        .when(date == filled, "date")
        .when(boolean == filled, "boolean")
        .otherwise("string")
    )


def infer_column_types(vc: DataFrame) -> DataFrame:
    """(variable, data_type) with data_type one of integer, double, date, boolean, string."""
    pc = pattern_counts(vc)
    return pc.select(
        "variable",
        type_rule(F.col("rows"), F.col("empty"), F.col("integer"), F.col("double"), F.col("date"), F.col("boolean")).alias(
            "data_type"
        ),
    )


def variable_facts(vc: DataFrame) -> DataFrame:
    """Rows, distinct values, missing rows, and max and mean of the numbers, per variable."""
    v = F.col("value")
    x = F.when(v.rlike(NUMBER_PATTERN), v.try_cast("double"))
    return vc.groupBy("variable").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct"),
        _rows_where(v == "").alias("missing"),
        F.max(x).alias("max"),
        (F.sum(x * F.col("n")) / F.sum(F.when(x.isNotNull(), F.col("n")))).alias("mean"),
    )


def refine_variable_types(
    types: DataFrame,
    vc: DataFrame,
    few_values: int = 5,
    mostly_missing: float = 0.9,
    outlier_distinct: int = 50,
    outlier_ratio: float = 10.0,
) -> DataFrame:
    """Turn numeric variables that behave like codes into strings, with the reason.

    First rule wins: under ``few_values`` distinct values; more than
    ``mostly_missing`` of rows missing; under ``outlier_distinct`` values with
    max / mean above ``outlier_ratio`` (at mean 0: max above 0).
    """
    facts = variable_facts(vc)
    t = types.join(facts, "variable", "left")
    numeric = F.col("data_type").isin(*NUMERIC_TYPES)
    mean, mx = F.col("mean"), F.col("max")
    outlier = F.when(mean == 0, mx > 0).otherwise(mx / mean > F.lit(outlier_ratio))
    outlier = F.coalesce(outlier, F.lit(False))
    reason = (
        F.when(~numeric, "unchanged")
        .when(F.col("distinct") < few_values, "few_values")
        .when(F.col("missing") / F.col("rows") > F.lit(mostly_missing), "mostly_missing")
        .when((F.col("distinct") < outlier_distinct) & outlier, "outlier")
        .otherwise("numeric")
    )
    refined = (
        F.when(reason == "unchanged", F.col("data_type")).when(reason == "numeric", "double").otherwise("string")
    )
    return t.select("variable", refined.alias("data_type"), reason.alias("reason"))


def type_drift(train_types: DataFrame, score_types: DataFrame) -> DataFrame:
    """Inferred types side by side; ``changed`` when they differ or one side lacks the variable."""
    a = train_types.select("variable", F.col("data_type").alias("train_type"))
    b = score_types.select("variable", F.col("data_type").alias("score_type"))
    j = a.join(b, "variable", "full_outer")
    return j.select(
        "variable",
        "train_type",
        "score_type",
        (~F.col("train_type").eqNullSafe(F.col("score_type")) | F.col("train_type").isNull() | F.col("score_type").isNull()).alias(
            "changed"
        ),
    )
