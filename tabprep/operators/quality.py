"""Checks on the raw export: usable labels and repeated applicant IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.text import NUMBER_PATTERN, quote_name
from tabprep.operators.columns import melt
from tabprep.sources.lookup import lookup_join


def label_problem(label: str = "target") -> Column:
    """Why a row's label can't be used: missing, not a number, or not 0 or 1; NULL for a good one."""
    t = F.col(quote_name(label))
    x = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return (
        F.when(t.isNull() | (t == ""), "missing")
        .when(x.isNull(), "not_a_number")
        .when(~x.isin(0.0, 1.0), "not_binary")
    )


def label_problems(df: DataFrame, id_col: str = "ID", label: str = "target") -> DataFrame:
    """(ID, target, reason) of rows whose label is missing, not a number, or not 0 or 1."""
    shown = F.col(quote_name(label)).alias(label)
    return df.select(F.col(quote_name(id_col)).alias(id_col), shown, label_problem(label).alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def duplicate_ids(df: DataFrame, id_col: str = "ID") -> DataFrame:
    """IDs with two or more rows: copies, distinct whole rows, and columns that differ.

    Only the ID column is aggregated over the whole table; the rows of
    repeated IDs are then picked by a size-checked join.  Distinct rows are
    counted by a SHA-256 digest of the row's JSON form (NULL fields omitted,
    so NULL equals NULL and differs from '').  Differences are found in long
    form: per (ID, column), min, max and non-NULL count combine map-side, so
    a hot ID costs one partial row per column and task.  A column differs
    when min and max differ or when some but not all copies are NULL.
    """
    key = F.col(quote_name(id_col))
    cols = list(df.columns)
    copies = df.groupBy(key.alias(id_col)).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
    repeated = lookup_join(df, copies.select(id_col), [id_col], how="left_semi")
    digest = F.sha2(F.to_json(F.struct(*[F.col(quote_name(c)) for c in cols])), 256)
    versions = (
        repeated.select(key.alias(id_col), digest.alias("d"))
        .groupBy(id_col)
        .agg(F.count_distinct("d").alias("versions"))
    )
    others = [c for c in cols if c != id_col]
    long = melt(repeated, others, keep=[id_col], name="column", value="value")
    per_column = long.groupBy(id_col, "column").agg(
        F.min("value").alias("mn"),
        F.max("value").alias("mx"),
        F.count("value").alias("nn"),
        F.count(F.lit(1)).alias("rows"),
    )
    differs = (F.col("mn") != F.col("mx")) | ((F.col("nn") > 0) & (F.col("nn") < F.col("rows")))
    names = (
        per_column.filter(F.coalesce(differs, F.lit(False)))
        .groupBy(id_col)
        .agg(F.array_sort(F.collect_list("column")).alias("differing_columns"))
    )
    return (
        copies.join(versions, id_col)
        .join(names, id_col, "left")
        .select(
            id_col,
            "copies",
            "versions",
            F.coalesce(F.col("differing_columns"), F.array().cast("array<string>")).alias("differing_columns"),
        )
    )
