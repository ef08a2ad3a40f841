"""Order-dependent helpers: top rows per group and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.session import materialize
from tabprep.sources.lookup import lookup_join


def top_rows(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "_rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their 1-based rank.

    Filtering ``row_number() <= k`` lets Spark insert a partial group limit
    before the shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    keep = df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= F.lit(int(k)))
    if rank_name == "_rank":
        keep = keep.drop(rank_name)
    return keep


def running_sums(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], sums: dict[str, str]) -> DataFrame:
    """Add, for each ``weight: name`` of ``sums``, the running sum of ``weight`` in ``order`` within the group.

    ``order`` must tell all rows of a group apart (aggregate first), so the
    running sum at a row counts every row up to and including it.

    A window over a whole group would sort all of it in one task.  Instead
    the table is range-partitioned by group and order, so that a large group
    spans many partitions; the sums of each group's earlier partitions (one
    row per group and partition) are added to a window inside the partition.
    The partition of each row is written down before it is used, so a
    recomputed task can't move rows.
    """
    groups = list(group_cols)
    ranged = df.repartitionByRange(*[F.col(g) for g in groups], *order)
    placed = materialize(ranged.withColumn("_part", F.spark_partition_id()))
    per_part = placed.groupBy(*groups, "_part").agg(*[F.sum(w).alias(f"_sum_{w}") for w in sums])
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        *groups, "_part", *[F.coalesce(F.sum(f"_sum_{w}").over(before), F.lit(0)).alias(f"_offset_{w}") for w in sums]
    )
    inside = Window.partitionBy(*groups, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = lookup_join(placed, offsets, [*groups, "_part"], how="inner")
    return joined.select(
        *df.columns, *[(F.col(f"_offset_{w}") + F.sum(w).over(inside)).alias(name) for w, name in sums.items()]
    )


def running_total(
    df: DataFrame, group_cols: Sequence[str], order_col: str, weight_col: str, cum_name: str = "cum", total_name: str = "total"
) -> DataFrame:
    """Add the running sum of ``weight_col`` in ``order_col`` order, and the group total."""
    groups = list(group_cols)
    cum = running_sums(df, groups, [F.col(order_col)], {weight_col: cum_name})
    totals = cum.groupBy(*groups).agg(F.max(cum_name).alias(total_name))
    return lookup_join(cum, totals, groups, how="inner")
