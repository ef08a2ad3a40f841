"""Reading the named tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives inside ``folder`` (one Parquet file or folder per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = True) -> DataFrame:
    """Read table ``name`` from ``folder``.

    A table stored as a single row group arrives as one or two partitions,
    which would leave most cores idle while a wide row is unpivoted.  With
    ``spread`` such an input is redistributed over the default parallelism;
    a large input already has more splits than cores and is left alone.
    """
    df = spark.read.parquet(table_path(folder, name))
    return spread_partitions(df) if spread else df


# Inputs of more bytes than this are never shuffled just to fill idle cores.
SPREAD_BYTES = 256 << 20


def spread_partitions(df: DataFrame) -> DataFrame:
    """Round-robin repartition when a small input has fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size <= SPREAD_BYTES and df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
