"""Ranking quality of scores: exact ROC AUC and its five-step grade."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.operators.ordered import running_sums, running_total
from tabprep.session import materialize
from tabprep.sources.lookup import lookup_join

# Lower AUC bounds of each grade, best first, and the grade below them all.
GRADE_STEPS = ((0.9, "excellent"), (0.8, "decent"), (0.7, "fair"), (0.6, "poor"))
LOWEST_GRADE = "FAIL"


def auc_grade(auc: Column) -> Column:
    """Under 0.6 FAIL, under 0.7 poor, under 0.8 fair, under 0.9 decent, else excellent; NULL stays NULL."""
    expr = F.when(auc.isNull() | F.isnan(auc), F.lit(None).cast("string"))
    for bound, name in GRADE_STEPS:
        expr = expr.when(auc >= F.lit(bound), F.lit(name))
    return expr.otherwise(F.lit(LOWEST_GRADE))


def roc_auc(df: DataFrame, group_cols: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Exact area under the ROC curve per group, ties counted half.

    Rows are first reduced to (group, score) with positive and negative
    counts, so the ordered pass runs over distinct scores only.  AUC is
    ``sum(p * (negatives below + q / 2)) / (P * Q)``; NULL without both labels.
    """
    clean = df.filter(
        F.col(score).isNotNull() & ~F.isnan(score) & F.col(label).isNotNull() & ~F.isnan(label)
    )
    by_score = clean.groupBy(*group_cols, score).agg(
        F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).cast("bigint").alias("p"),
        F.sum(F.when(F.col(label) == 1.0, 0).otherwise(1)).cast("bigint").alias("q"),
    )
    return auc_of_counts(by_score, group_cols, score)


def auc_of_counts(by_score: DataFrame, group_cols: Sequence[str], score: str = "score") -> DataFrame:
    """(group..., positives, negatives, auc) from one row per group and score with its counts ``p`` and ``q``."""
    cum = running_total(by_score, list(group_cols), score, "q", "cq", "total_q")
    return cum.groupBy(*group_cols).agg(
        F.sum("p").cast("bigint").alias("positives"),
        F.sum("q").cast("bigint").alias("negatives"),
        (
            F.sum(F.col("p") * (F.col("cq") - F.col("q") / 2.0)) / (F.sum("p") * F.sum("q"))
        ).alias("auc"),
    ).select(
        *group_cols,
        "positives",
        "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("auc")).alias("auc"),
    )


def auc_intervals(df: DataFrame, group_cols: Sequence[str], score: str = "score", label: str = "label", width: float = 1.96) -> DataFrame:
    """(group..., auc, standard_error, lower, upper): the area under the ROC curve and how far chance moves it.

    A row's placement is the share of rows of the other label that it is ranked rightly
    against, equal scores counting half.  The area is the mean placement of either label; its
    error follows from how much the placements of both vary.  NULL where a label has no row
    (``auc``) or fewer than two (the others).  Placements come from running totals over distinct scores.
    """
    groups = list(group_cols)
    usable = df.filter(F.col(score).isNotNull() & ~F.isnan(score) & F.col(label).isin(0.0, 1.0))
    by_score = materialize(
        usable.groupBy(*groups, score).agg(F.sum(label).cast("long").alias("p"), F.sum(1 - F.col(label)).cast("long").alias("q"))
    )
    totals = by_score.groupBy(*groups).agg(F.sum("p").alias("m"), F.sum("q").alias("n"))
    ranked = lookup_join(running_sums(by_score, groups, [F.col(score)], {"p": "cp", "q": "cq"}), totals, groups, "inner")
    # Measured from one half, so that the sums of squares below stay accurate.
    below = (F.col("cq") - F.col("q") / 2) / F.nullif("n", F.lit(0)) - 0.5
    above = (F.col("m") - F.col("cp") + F.col("p") / 2) / F.nullif("m", F.lit(0)) - 0.5
    sums = ranked.groupBy(*groups, "m", "n").agg(
        (F.sum(F.col("p") * below) / F.nullif("m", F.lit(0))).alias("mean"),
        F.sum(F.col("p") * below * below).alias("below"),
        F.sum(F.col("q") * above * above).alias("above"),
    )

    def spread(squares: str, rows: str) -> Column:
        variance = (F.col(squares) - F.col(rows) * F.col("mean") * F.col("mean")) / (F.col(rows) - 1)
        return F.greatest(variance, F.lit(0.0)) / F.col(rows)

    error = F.when((F.col("m") > 1) & (F.col("n") > 1), F.sqrt(spread("below", "m") + spread("above", "n")))
    found = sums.select(*groups, F.when((F.col("m") > 0) & (F.col("n") > 0), F.col("mean") + 0.5).alias("auc"), error.alias("standard_error"))
    reach = F.col("standard_error") * width
    lower = F.when(reach.isNotNull(), F.greatest(F.col("auc") - reach, F.lit(0.0)))
    upper = F.when(reach.isNotNull(), F.least(F.col("auc") + reach, F.lit(1.0)))
    return found.withColumns({"lower": lower, "upper": upper})


def response_gains(
    df: DataFrame, group_cols: Sequence[str], score: str = "score", label: str = "label", depths: Sequence[int] = tuple(range(10, 101, 10))
) -> DataFrame:
    """(group..., depth, contacted, reached, lift): label-1 rows among the best-scored ``depth`` percent.

    Rows that tie at the cut share it: they add their label-1 rows times the
    part of them that is contacted.  Rows without a usable score or label are
    left out; lift is NULL where no row has label 1.
    """
    groups = list(group_cols)
    usable = df.filter(F.col(score).isNotNull() & ~F.isnan(score) & F.col(label).isNotNull() & ~F.isnan(label))
    by_score = usable.groupBy(*groups, score).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).cast("bigint").alias("p")
    )
    ranked = running_sums(by_score, groups, [F.col(score).desc()], {"n": "through"})
    totals = by_score.groupBy(*groups).agg(F.sum("n").alias("rows"), F.sum("p").alias("responders"))
    ranked = lookup_join(ranked, totals, groups, how="inner")

    def reached(depth: int) -> Column:
        places = F.col("rows") * depth / 100 - (F.col("through") - F.col("n"))
        return F.sum(F.col("p") * F.least(F.greatest(places / F.col("n"), F.lit(0.0)), F.lit(1.0)))

    wide = ranked.groupBy(*groups, "rows", "responders").agg(*[reached(d).alias(f"reached_{d}") for d in depths])
    pairs = ", ".join(f"{d}, reached_{d}" for d in depths)
    long = wide.select(*groups, "rows", "responders", F.expr(f"stack({len(depths)}, {pairs}) AS (depth, reached)"))
    contacted = F.col("rows") * F.col("depth") / 100
    lift = F.when(F.col("responders") > 0, (F.col("reached") / contacted) / (F.col("responders") / F.col("rows")))
    return long.select(*groups, "depth", contacted.alias("contacted"), "reached", lift.alias("lift"))
