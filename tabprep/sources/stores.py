"""Tables written by one run and read by the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators import features
from tabprep.sources.versions import VersionedTable


def is_missing_path(error: AnalysisException) -> bool:
    """True when a read failed only because nothing is stored at the path."""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_parquet_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when the path does not exist; other errors propagate."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as e:
        if is_missing_path(e):
            return None
        raise


def write_feature_table(rows: DataFrame, path: str, arities: Sequence[int], names: Sequence[str] | None = None) -> int:
    """Replace the feature table at ``path``; the categorical array keeps its nominal slot metadata.

    The rows become a new version, see :class:`tabprep.sources.versions.VersionedTable`: the table
    is whole at any time, ``rows`` may come from it, and earlier versions stay.  Returns the version.
    """
    meta = features.array_metadata(arities, names)
    out = rows.withColumn("categorical", F.col("categorical").alias("categorical", metadata=meta))
    return VersionedTable(rows.sparkSession, path).write(out)


def read_feature_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The feature table at ``path``, or an earlier version of it; fails if nothing was ever written there."""
    table = VersionedTable(spark, path).read(version)
    if table is None:
        raise FileNotFoundError(f"no feature table at {path}")
    return table


def save_and_reload_label_counts(counts: DataFrame, path: str) -> DataFrame:
    """Save label counts keyed by variable and ordered by position, then read both back.

    Returns the rows by position, with each count checked against the one
    stored under its variable name.
    """
    by_name = f"{path}/by_name"
    by_position = f"{path}/by_position"
    counts.select("variable", "n_labels").dropDuplicates(["variable"]).write.mode("overwrite").json(by_name)
    counts.select("position", "variable", "n_labels").orderBy("position").coalesce(1).write.mode("overwrite").json(by_position)
    spark = counts.sparkSession
    named = spark.read.schema("variable string, n_labels int").json(by_name)
    positioned = spark.read.schema("position int, variable string, n_labels int").json(by_position)
    check = F.when(
        F.col("n_labels") == F.col("named_n"), F.col("n_labels")
    ).otherwise(F.raise_error(F.lit("label counts by name and by position disagree")))
    return (
        positioned.join(named.withColumnRenamed("n_labels", "named_n"), "variable", "left")
        .select("position", "variable", check.cast("int").alias("n_labels"))
    )


def load_pipeline_or_none(path: str):
    """The saved pipeline model at ``path``, or None when nothing is saved there."""
    from pyspark.ml import PipelineModel

    try:
        return PipelineModel.load(path)
    except Exception as e:
        text = str(e)
        if "PATH_NOT_FOUND" in text or "does not exist" in text or "FileNotFoundException" in text:
            return None
        raise


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table was fully written at ``path`` (its commit marker exists)."""
    return read_parquet_or_none(spark, f"{path}/_SUCCESS".rsplit("/", 1)[0]) is not None and _has_marker(spark, path)


def _has_marker(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return bool(p.getFileSystem(conf).exists(p))
