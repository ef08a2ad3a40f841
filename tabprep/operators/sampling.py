"""Sampling and train/test/validation splits that depend only on a seed and a row key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.random import hash_uniform

SPLIT_NAMES = ("training", "test", "validation")
SPLIT_WEIGHTS = (0.6, 0.2, 0.2)


def split_label(key: Column, seed: int, weights: Sequence[float] = SPLIT_WEIGHTS, names: Sequence[str] = SPLIT_NAMES) -> Column:
    """The split a row falls in: the first whose cumulative weight exceeds the row's hash draw."""
    total = float(sum(weights))
    u = hash_uniform(seed, "split", key)
    expr = None
    cum = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        cum += w / total
        expr = F.when(u < F.lit(cum), F.lit(name)) if expr is None else expr.when(u < F.lit(cum), F.lit(name))
    last = F.lit(names[len(weights) - 1])
    return last if expr is None else expr.otherwise(last)


def split_dataset(df: DataFrame, key: str, seed: int, weights: Sequence[float] = SPLIT_WEIGHTS, names: Sequence[str] = SPLIT_NAMES, output: str = "split") -> DataFrame:
    """Add the split of every row; repeatable for a seed whatever the partitioning."""
    return df.withColumn(output, split_label(F.col(key), seed, weights, names))


def sample_rows(df: DataFrame, fraction: float, seed: int, key: str | None = None) -> DataFrame:
    """A Bernoulli sample; the whole table at fraction 1 or more.

    With ``key`` the draw is a hash of seed and key, so the sample does not
    depend on partitioning; without it Spark's seeded sampler is used.
    """
    if fraction >= 1.0:
        return df
    if key is None:
        return df.sample(False, fraction, seed)
    return df.filter(hash_uniform(seed, "sample", F.col(key)) < F.lit(fraction))
