"""Stores that let a later run reuse earlier work: column types and value counts.

Each store reads the union of one or more tables (for example a snapshot
shipped with the data and the store's own table) and appends only to its own
table.  Only a missing path counts as an empty store; any other read error
propagates.  Rows are keyed by a dataset key ``table:fraction:seed``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.operators import inference, profile
from tabprep.sources.stores import read_parquet_or_none

TYPE_SCHEMA = "dataset_key string, variable string, data_type string, saved_at timestamp_ntz"
COUNT_SCHEMA = "dataset_key string, variable string, value string, n bigint"


def dataset_key(table: str, fraction: float = 1.0, seed: int = 0) -> str:
    """``table:fraction:seed``, the key of one profiled sample of a table."""
    return f"{table}:{float(fraction)}:{int(seed)}"


def _union(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    frames = []
    for p in paths:
        df = read_parquet_or_none(spark, p)
        if df is not None:
            frames.append(df.select(*[F.col(c.split()[0]) for c in schema.split(", ")]))
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


class TypeCatalog:
    """Column types saved per dataset key; a stored type wins over inference."""

    def __init__(self, spark: SparkSession, own_path: str, read_paths: Sequence[str] = ()):
        self.spark = spark
        self.own_path = own_path
        self.read_paths = [*read_paths, own_path]

    def stored(self, key: str) -> DataFrame:
        """(variable, data_type): the latest saved type per variable, alphabetically first on a tie."""
        rows = _union(self.spark, self.read_paths, TYPE_SCHEMA).filter(F.col("dataset_key") == key)
        w = Window.partitionBy("variable").orderBy(F.col("saved_at").desc(), F.col("data_type"))
        return rows.withColumn("r", F.row_number().over(w)).filter("r = 1").select("variable", "data_type")

    def resolve(self, df: DataFrame, key: str, variables: Sequence[str], vc: DataFrame | None = None) -> DataFrame:
        """(variable, data_type, source) for ``variables``: stored types win, the rest are inferred and saved."""
        wanted = self.spark.createDataFrame([(v,) for v in variables], "variable string")
        stored = self.stored(key).join(wanted, "variable", "left_semi")
        stored_names = {r["variable"] for r in stored.select("variable").collect()}
        missing = [v for v in variables if v not in stored_names]
        frames = [stored.withColumn("source", F.lit("stored"))]
        if missing:
            counts = (
                vc.filter(F.col("variable").isin(*missing)) if vc is not None else profile.value_counts(df, missing)
            )
            inferred = inference.infer_column_types(counts)
            (
                inferred.select(F.lit(key).alias("dataset_key"), "variable", "data_type")
                .withColumn("saved_at", F.localtimestamp())
                .write.mode("append")
                .parquet(self.own_path)
            )
            frames.append(
                _union(self.spark, [self.own_path], TYPE_SCHEMA)
                .filter((F.col("dataset_key") == key) & F.col("variable").isin(*missing))
                .groupBy("variable")
                .agg(F.min("data_type").alias("data_type"))
                .withColumn("source", F.lit("inferred"))
            )
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


class CountStore:
    """Value counts saved per dataset key and variable."""

    def __init__(self, spark: SparkSession, own_path: str, read_paths: Sequence[str] = ()):
        self.spark = spark
        self.own_path = own_path
        self.read_paths = [*read_paths, own_path]

    def stored(self, key: str) -> DataFrame:
        """(variable, value, n): exact repeats of a stored row count once, distinct rows of one value add up."""
        rows = _union(self.spark, self.read_paths, COUNT_SCHEMA).filter(F.col("dataset_key") == key).distinct()
        return rows.groupBy("variable", "value").agg(F.sum("n").cast("bigint").alias("n"))

    def counts(self, df: DataFrame, key: str, variables: Sequence[str]) -> DataFrame:
        """(dataset_key, variable, value, n) for ``variables``: stored counts reused, the others counted and appended."""
        stored_names = {
            r["variable"]
            for r in _union(self.spark, self.read_paths, COUNT_SCHEMA)
            .filter(F.col("dataset_key") == key)
            .select("variable")
            .distinct()
            .collect()
        }
        missing = [v for v in variables if v not in stored_names]
        if missing:
            fresh = profile.value_counts(df, missing)
            fresh.select(F.lit(key).alias("dataset_key"), "variable", "value", "n").write.mode("append").parquet(
                self.own_path
            )
        wanted = self.spark.createDataFrame([(v,) for v in variables], "variable string")
        return (
            self.stored(key)
            .join(F.broadcast(wanted), "variable", "left_semi")
            .select(F.lit(key).alias("dataset_key"), "variable", "value", "n")
        )
