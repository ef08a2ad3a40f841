"""Comparing cleaned columns: with the label, between two tables, and with each other.

``DEC_`` columns hold numbers and ``STR_`` columns text, as the cleaning
writes them.  Every measure starts from one pass that counts rows per column
and value (or, for correlations, adds up moments), combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.text import quote_name
from tabprep.operators.columns import melt_records
from tabprep.operators.evaluation import auc_of_counts
from tabprep.operators.ordered import running_sums
from tabprep.session import materialize
from tabprep.sources.lookup import lookup_join


def measured_columns(df: DataFrame) -> list[str]:
    """The cleaned columns, in table order."""
    return [c for c in df.columns if c.startswith(("DEC_", "STR_"))]


def _long(df: DataFrame, columns: Sequence[str], keep: Sequence[Column]) -> DataFrame:
    """(keep..., column, number, text): one row per row and column; text is NULL for numbers only."""
    folded = [F.coalesce(F.col(quote_name(c)), F.lit("")).alias(c) if c.startswith("STR_") else F.col(quote_name(c)) for c in columns]
    kept = [f"_keep{i}" for i in range(len(keep))]
    wide = df.select(*[k.alias(n) for k, n in zip(keep, kept)], *folded)
    records = [(c, [c, None] if c.startswith("DEC_") else [None, c]) for c in columns]
    return melt_records(wide, records, ["number", "text"], ["double", "string"], keep=kept)


def _every_column(df: DataFrame, columns: Sequence[str], result: DataFrame) -> DataFrame:
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(F.broadcast(result), "column", "left")


def label_separation(df: DataFrame, positive: Column) -> DataFrame:
    """(column, rows, auc): how well each cleaned column alone ranks positive rows apart from the rest.

    A number is its own score, and a text the share of positive rows that hold
    it.  The area is turned to lie in [0.5, 1]; it is NULL where the rows with a
    score are all of one kind.
    """
    columns = measured_columns(df)
    long = _long(df, columns, [positive.cast("int")])
    long = long.where("number IS NOT NULL OR text IS NOT NULL")
    by_value = long.groupBy("column", "number", "text").agg(
        F.sum("_keep0").alias("p"), F.sum(1 - F.col("_keep0")).alias("q")
    )
    share = F.col("p") / (F.col("p") + F.col("q"))
    scored = by_value.select("column", F.when(F.col("text").isNotNull(), share).otherwise(F.col("number")).alias("score"), "p", "q")
    by_score = scored.groupBy("column", "score").agg(F.sum("p").alias("p"), F.sum("q").alias("q"))
    auc = auc_of_counts(by_score, ["column"]).select(
        "column", (F.col("positives") + F.col("negatives")).alias("rows"), F.greatest("auc", 1 - F.col("auc")).alias("auc")
    )
    return _every_column(df, columns, auc).select("column", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"), "auc")


def value_drift(before: DataFrame, after: DataFrame, before_counts: DataFrame | None = None) -> DataFrame:
    """(column, before_missing, after_missing, distance) between two tables cleaned alike.

    For numbers the distance is the largest gap between the two shares of rows
    up to a number, missing rows left out; for text it is half the sum of the
    gaps between the shares of each value.  It is NULL if a table has no value
    to compare.

    ``before_counts`` may give the rows per value of all these columns of
    ``before`` (column, number, text, n); its rows are then not read.
    """
    columns = measured_columns(before)
    known = _long(before, columns, [F.lit(1), F.lit(0)]) if before_counts is None else before_counts.select(
        F.col("n").alias("_keep0"), F.lit(0).alias("_keep1"), "column", "number", "text"
    )
    long = known.unionAll(_long(after, columns, [F.lit(0), F.lit(1)]))
    counts = materialize(
        long.groupBy("column", "number", "text").agg(F.sum("_keep0").alias("b"), F.sum("_keep1").alias("a"))
    )
    is_number = F.col("column").startswith("DEC_")
    empty = F.when(is_number, F.col("number").isNull()).otherwise(F.col("text") == "")
    used = ~is_number | F.col("number").isNotNull()
    totals = materialize(
        counts.groupBy("column").agg(
            *[F.try_divide(F.sum(F.when(empty, F.col(t)).otherwise(0)), F.sum(t)).alias(f"{t}_missing") for t in "ba"],
            *[F.nullif(F.sum(F.when(used, F.col(t)).otherwise(0)), F.lit(0)).alias(f"{t}_used") for t in "ba"],
        )
    )

    def gap(b: str, a: str) -> Column:
        return F.abs(F.col(b) / F.col("b_used") - F.col(a) / F.col("a_used"))

    numbers = counts.where(is_number & F.col("number").isNotNull()).select("column", "number", "b", "a")
    through = running_sums(numbers, ["column"], [F.col("number")], {"b": "b_through", "a": "a_through"})
    far = lookup_join(through, totals, ["column"]).groupBy("column").agg(F.max(gap("b_through", "a_through")).alias("distance"))
    texts = lookup_join(counts.where(~is_number), totals, ["column"])
    moved = texts.groupBy("column").agg((F.sum(gap("b", "a")) / 2).alias("distance"))
    result = totals.join(far.unionAll(moved), "column", "left")
    return _every_column(before, columns, result).select(
        "column", F.col("b_missing").alias("before_missing"), F.col("a_missing").alias("after_missing"), "distance"
    )


MOMENTS = ("n", "mean_a", "mean_b", "square_a", "square_b", "product", "min_a", "max_a", "min_b", "max_b")


# Rows whose pair moments are taken at once, so that they stay in the processor's cache.
BLOCK_ROWS = 500


def _pair_moments(x: np.ndarray) -> list[np.ndarray]:
    """For each column (a) but the last: moments with every later column (b) over the rows that hold both, a row per pair."""
    gap = np.isnan(x)
    filled, held = np.where(gap, 0.0, x), (~gap).astype(float)
    missing = np.where(gap, np.nan, 0.0)
    finite = bool(np.isfinite(filled).all())

    def only(values: np.ndarray, held: np.ndarray) -> np.ndarray:
        # A product is several times faster than a choice, but infinity times 0 is not 0.
        return values * held if finite else np.where(held > 0, values, 0.0)

    found = []
    for j in range(x.shape[1] - 1):
        rows = ~gap[:, j]
        a, b, h = x[rows, j : j + 1], filled[rows, j + 1 :], held[rows, j + 1 :]
        n = h.sum(axis=0)
        some = np.maximum(n, 1)
        mean_a, mean_b = only(a, h).sum(axis=0) / some, b.sum(axis=0) / some
        da, db = only(a - mean_a, h), only(b - mean_b, h)
        sums = [(da * da).sum(axis=0), (db * db).sum(axis=0), (da * db).sum(axis=0)]
        ends = []
        for v in (a + missing[rows, j + 1 :], x[rows, j + 1 :]):
            ends += [np.fmin.reduce(v, axis=0, initial=np.inf), np.fmax.reduce(v, axis=0, initial=-np.inf)]
        found.append(np.column_stack([n, mean_a, mean_b, *sums, *ends]))
    return found


def _added_moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The moments of two sets of rows together, one row per pair."""
    n = x[:, :1] + y[:, :1]
    share = y[:, :1] / np.maximum(n, 1)
    apart = y[:, 1:3] - x[:, 1:3]
    moved = apart * x[:, :1] * share
    squares = x[:, 3:5] + y[:, 3:5] + moved * apart
    product = x[:, 5] + y[:, 5] + moved[:, 0] * apart[:, 1]
    low, high = np.minimum(x[:, 6::2], y[:, 6::2]), np.maximum(x[:, 7::2], y[:, 7::2])
    return np.column_stack([n, x[:, 1:3] + apart * share, squares, product, low[:, 0], high[:, 0], low[:, 1], high[:, 1]])


def pair_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_a, column_b, n, r): Pearson correlation of each pair of columns over the rows that hold both.

    ``column_a`` sorts first.  r is NULL under two rows, or where either column
    holds a single number in them.  Each task gives centred moments of every
    pair once; Spark adds them up around the mean of all tasks, which keeps the
    digits that plain sums of squares would lose.
    """
    names = sorted(columns)

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: list[np.ndarray] = []
        for batch in batches:
            x = batch.to_numpy(dtype=float)
            for start in range(0, len(x), BLOCK_ROWS):
                found = _pair_moments(x[start : start + BLOCK_ROWS])
                total = [_added_moments(t, f) for t, f in zip(total, found)] if total else found
        for j, of_column in enumerate(total):
            out = pd.DataFrame(of_column, columns=list(MOMENTS))
            out.insert(0, "b", np.arange(j + 1, len(names), dtype="int32"))
            out.insert(0, "a", np.int32(j))
            yield out[out["n"] > 0]

    spark = df.sparkSession
    index = [(i, c) for i, c in enumerate(names)]
    named = spark.createDataFrame(index, "i int, name string")
    pairs = (
        named.select(F.col("i").alias("a"), F.col("name").alias("column_a"))
        .withColumn("b", F.explode(F.sequence(F.col("a") + 1, F.lit(len(names)))))
        .join(F.broadcast(named.select(F.col("i").alias("b"), F.col("name").alias("column_b"))), "b")
    )
    schema = "a int, b int, " + ", ".join(f"{m} double" for m in MOMENTS)
    parts = materialize(df.select(*[F.col(quote_name(c)) for c in names]).mapInPandas(moments, schema))
    n = F.col("n")
    means = parts.groupBy("a", "b").agg(*[(F.sum(n * F.col(f"mean_{s}")) / F.sum(n)).alias(f"all_{s}") for s in "ab"])
    da, db = F.col("mean_a") - F.col("all_a"), F.col("mean_b") - F.col("all_b")
    whole = lookup_join(parts, means, ["a", "b"]).groupBy("a", "b").agg(
        F.sum(n).cast("long").alias("n"),
        F.sum(F.col("square_a") + n * da * da).alias("aa"),
        F.sum(F.col("square_b") + n * db * db).alias("bb"),
        F.sum(F.col("product") + n * da * db).alias("ab"),
        ((F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))).alias("varied"),
    )
    r = F.try_divide(F.try_divide(F.col("ab"), F.sqrt("aa")), F.sqrt("bb"))
    bounded = F.when(F.col("varied"), F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)))
    return pairs.join(whole, ["a", "b"], "left").select(
        "column_a", "column_b", F.coalesce(n, F.lit(0).cast("long")).alias("n"), bounded.alias("r")
    )
