"""Value counts and the column statistics derived from them.

Profiling reads the table once: ``value_counts`` unpivots the requested
variables and counts rows per (variable, value) with a hash aggregate that
combines map-side, so a hot value costs one partial row per task.  Every
other statistic is computed from that count table ``vc(variable, value, n)``,
which is never collected.  Numeric statistics use ``numeric_histogram``:
one row per (variable, distinct number) with its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprep.functions.text import NUMBER_PATTERN, folded, parse_number, quote_name
from tabprep.operators.columns import in_groups, melt, variable_columns
from tabprep.operators.ordered import running_total, top_rows

DEFAULT_TILES = (0, 5, 25, 50, 75, 95, 100)


def long_values(df: DataFrame, columns: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """(``keep``..., variable, value) rows with NULL folded into ''."""
    columns = variable_columns(df) if columns is None else list(columns)
    return melt(df, columns, keep=keep, fold_null=True)


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact rows per distinct value of each variable: (variable, value, n)."""
    columns = variable_columns(df) if columns is None else list(columns)
    long = in_groups(columns, lambda group: long_values(df, group))
    return long.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))


def column_cardinality(vc: DataFrame) -> DataFrame:
    """Rows and distinct values per variable, most distinct first."""
    return (
        vc.groupBy("variable")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct"))
        .orderBy(F.col("distinct").desc(), F.col("variable"))
    )


def missing_profile(vc: DataFrame) -> DataFrame:
    """Missing rows (NULL or '') and their share of all rows, per variable."""
    return (
        vc.groupBy("variable")
        .agg(
            F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(F.lit(0))).alias("missing"),
            F.sum("n").alias("rows"),
        )
        .select("variable", "missing", (F.col("missing") / F.col("rows")).alias("missing_fraction"))
    )


def value_frequency_rank(vc: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values per variable, ties broken by value."""
    ranked = top_rows(vc, ["variable"], [F.col("n").desc(), F.col("value")], k, rank_name="rank")
    return ranked.select("variable", F.col("rank").cast("int").alias("rank"), "value", "n")


def numeric_histogram(vc: DataFrame) -> DataFrame:
    """(variable, x, n): rows per distinct number; spellings of one number add up."""
    return (
        vc.filter(F.col("value").rlike(NUMBER_PATTERN))
        .select("variable", F.col("value").try_cast("double").alias("x"), "n")
        .groupBy("variable", "x")
        .agg(F.sum("n").alias("n"))
    )


def column_mean(hist: DataFrame) -> DataFrame:
    """Mean over rows holding a number."""
    return hist.groupBy("variable").agg((F.sum(F.col("x") * F.col("n")) / F.sum("n")).alias("mean"))


def column_stddev(hist: DataFrame) -> DataFrame:
    """Population standard deviation over rows holding a number (two passes over the histogram)."""
    means = hist.groupBy("variable").agg((F.sum(F.col("x") * F.col("n")) / F.sum("n")).alias("mean"))
    return (
        hist.join(means, "variable")
        .groupBy("variable")
        .agg(F.sqrt(F.sum(F.col("n") * (F.col("x") - F.col("mean")) ** 2) / F.sum("n")).alias("stddev"))
    )


def column_top_two(hist: DataFrame) -> DataFrame:
    """Largest and second-largest distinct number (the second equals the first when alone)."""
    top = top_rows(hist, ["variable"], [F.col("x").desc()], 2)
    return top.groupBy("variable").agg(F.max("x").alias("max"), F.min("x").alias("second"))


def sentinel_flag(max_col, second_col, limit: float = 1_000_000.0, ratio: float = 10.0):
    """A maximum above ``limit`` and above ``ratio`` times the runner-up."""
    return (max_col > F.lit(limit)) & (max_col > F.lit(ratio) * second_col)


def sentinel_detect(hist: DataFrame, limit: float = 1_000_000.0, ratio: float = 10.0) -> DataFrame:
    """Top two numbers per variable and whether the maximum looks like a sentinel code."""
    top = column_top_two(hist)
    return top.withColumn("flagged", sentinel_flag(F.col("max"), F.col("second"), limit, ratio))


def column_percentiles(hist: DataFrame, tiles: Sequence[int] = DEFAULT_TILES) -> DataFrame:
    """Tile values without interpolation.

    The value at tile ``t`` is the smallest number ``x`` with
    ``100 * rows(<= x) >= t * rows``, compared as integers.
    """
    wide = tile_values(hist, tiles)
    return melt(
        wide,
        [f"p{t}" for t in tiles],
        keep=["variable"],
        name="tile",
        value="value",
        as_string=False,
    ).select("variable", F.regexp_extract("tile", "[0-9]+", 0).cast("int").alias("tile"), "value")


def tile_values(hist: DataFrame, tiles: Sequence[int]) -> DataFrame:
    """One row per variable with a column ``p<t>`` for every tile."""
    cum = running_total(hist, ["variable"], "x", "n", "cum", "total")
    aggs = [
        F.min(F.when(F.col("cum") * F.lit(100) >= F.col("total") * F.lit(int(t)), F.col("x"))).alias(f"p{t}")
        for t in tiles
    ]
    return cum.groupBy("variable").agg(*aggs)


def numeric_summary(vc: DataFrame, tiles: Sequence[int] = (5, 95)) -> DataFrame:
    """Counts, mean, deviation, extremes, tiles and sentinel flag per numeric variable.

    Everything is derived from the one value-count table, so the raw table is
    scanned once; the per-variable pieces are one row per variable each.
    """
    rows = vc.groupBy("variable").agg(F.sum("n").alias("rows"))
    hist = numeric_histogram(vc)
    basic = hist.groupBy("variable").agg(
        F.sum("n").alias("numbers"),
        (F.sum(F.col("x") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min("x").alias("min"),
    )
    out = (
        rows.join(basic, "variable")
        .join(column_stddev(hist), "variable")
        .join(column_top_two(hist), "variable")
        .join(tile_values(hist, tiles), "variable")
    )
    return out.select(
        "variable",
        "rows",
        "numbers",
        "mean",
        "stddev",
        "min",
        "max",
        "second",
        *[F.col(f"p{t}") for t in tiles],
        sentinel_flag(F.col("max"), F.col("second")).alias("flagged"),
    )


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per variable.

    The sketch is one fixed-size buffer per variable and task, merged after a
    shuffle of one partial row per variable and task; the relative standard
    error is ``rsd``.
    """
    columns = variable_columns(df) if columns is None else list(columns)
    return (
        long_values(df, columns)
        .groupBy("variable")
        .agg(F.approx_count_distinct("value", rsd).alias("estimate"))
        .select("variable", F.greatest(F.col("estimate"), F.lit(1)).cast("bigint").alias("estimate"))
    )


def approx_percentiles(
    df: DataFrame, columns: Sequence[str] | None = None, tiles: Sequence[int] = (5, 50, 95), accuracy: int = 2000
) -> DataFrame:
    """Greenwald-Khanna percentiles of every variable's numbers; rank error about 1/accuracy."""
    columns = variable_columns(df) if columns is None else list(columns)
    fractions = F.array(*[F.lit(t / 100.0) for t in tiles])
    wide = df.agg(*[F.percentile_approx(parse_number(c), fractions, accuracy).alias(c) for c in columns])
    long = melt(wide, columns, as_string=False, value="values")
    exploded = long.filter(F.col("values").isNotNull()).select(
        "variable", F.posexplode(F.col("values")).alias("i", "value")
    )
    tile_array = F.array(*[F.lit(int(t)) for t in tiles])
    return exploded.select("variable", F.element_at(tile_array, F.col("i") + 1).alias("tile"), "value")


def approx_top_values(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    threshold: float = 0.05,
    slack: float = 0.005,
    tracked: int = 4096,
) -> DataFrame:
    """Values holding at least ``threshold`` of a variable's rows, with sketch counts.

    A frequent-items sketch per variable keeps memory bounded by ``tracked``;
    its count error is at most about ``3.5 / tracked`` of the rows.  Values are
    kept when their estimate reaches ``threshold - slack``.
    """
    columns = variable_columns(df) if columns is None else list(columns)
    k = int(1 / max(threshold - slack, 1e-6)) + 1
    long = long_values(df, columns)
    sketched = long.groupBy("variable").agg(
        F.count(F.lit(1)).alias("rows"),
        F.expr(f"approx_top_k(value, {k}, {int(tracked)})").alias("top"),
    )
    items = sketched.select("variable", "rows", F.explode("top").alias("t"))
    return items.filter(F.col("t.count") >= F.lit(threshold - slack) * F.col("rows")).select(
        "variable", F.col("t.item").alias("value"), F.col("t.count").cast("bigint").alias("estimate")
    )


def column_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct folded values of one column with their rows."""
    return df.groupBy(folded(column).alias("value")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(column).alias("variable"), "value", "n"
    )


__all__ = [
    "DEFAULT_TILES",
    "Window",
    "approx_distinct_counts",
    "approx_percentiles",
    "approx_top_values",
    "column_cardinality",
    "column_mean",
    "column_percentiles",
    "column_stddev",
    "column_top_two",
    "column_values",
    "long_values",
    "missing_profile",
    "numeric_histogram",
    "numeric_summary",
    "quote_name",
    "sentinel_detect",
    "sentinel_flag",
    "tile_values",
    "value_counts",
    "value_frequency_rank",
]
