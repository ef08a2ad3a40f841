"""CSV, Parquet and JSON copies of a raw export.

A raw export arrives as headered CSV.  It is always read with every column
as text, because type inference is the library's job and Spark's reader
would decide types from a sample.  The read-through helpers keep a columnar
copy: the first run converts, later runs read the copy.  Only a missing copy
triggers the conversion; any other read error propagates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tabprep.session import materialize
from tabprep.sources import csv_records
from tabprep.sources.stores import read_parquet_or_none
from tabprep.sources.versions import path_exists, publish

# Written in place of NULL by ``write_csv`` so that NULL and '' survive a round trip.
NULL_MARKER = "\\N"


def read_csv_as_text(
    spark: SparkSession, path: str, null_marker: str | None = None, multi_line: bool = True
) -> DataFrame:
    """A headered CSV with every column as a nullable string.

    The header is read first to build an all-text schema, so no sampling
    pass infers types.  Quoted fields may hold commas, quotes and line breaks;
    large files are still read by many tasks, see :mod:`tabprep.sources.csv_records`.
    For a file known to have no line breaks inside fields, ``multi_line=False``
    saves the pass that looks for them.
    Empty fields read as NULL unless ``null_marker`` names the text that
    stands for NULL, as in files written by :func:`write_csv`.
    """
    options = {"escape": '"', "mode": "FAILFAST"}
    if null_marker is not None:
        options["nullValue"] = null_marker
    columns = csv_columns(spark, path)
    if multi_line:
        lines = csv_records.csv_lines(spark, path)
        starts = materialize(csv_records.split_starts(lines))
        if not starts.where("broken").isEmpty():
            return csv_records.parsed(csv_records.joined_records(lines, starts), columns, {**options, "multiLine": "true"})
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return spark.read.schema(schema).option("header", True).options(**options).csv(path)


def csv_columns(spark: SparkSession, path: str) -> list[str]:
    """The names in the header of a CSV export."""
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).columns


def write_csv(df: DataFrame, path: str, null_marker: str = NULL_MARKER) -> None:
    """Write ``df`` as headered CSV to the new folder ``path``.

    Values are written as they are (no trimming); '' is written quoted and
    NULL as ``null_marker``.
    """
    (
        df.write.option("header", True)
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("nullValue", null_marker)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def parquet_read_through(
    spark: SparkSession, csv_path: str, parquet_path: str, null_marker: str | None = None, multi_line: bool = True
) -> DataFrame:
    """The Parquet copy of a CSV export, converting it first when the copy is missing.

    The copy appears under its path when it is complete, so a stopped conversion is done again.
    """
    existing = read_parquet_or_none(spark, parquet_path)
    if existing is not None:
        return existing
    publish(spark, lambda path: read_csv_as_text(spark, csv_path, null_marker, multi_line).write.parquet(path), parquet_path)
    return spark.read.parquet(parquet_path)


def json_read_through(
    spark: SparkSession, csv_path: str, json_path: str, null_marker: str | None = None, multi_line: bool = True
) -> DataFrame:
    """The JSON-lines copy of a CSV export, converting it first when the copy is missing.

    JSON lines don't say which columns there are, in what order, if some hold only NULLs.  The
    columns are therefore stored beside a copy made here, and the CSV is no longer needed.
    For a copy made elsewhere they come from the CSV's header, or if that is gone from the
    copy itself, in alphabetical order.  Every column is read as text.
    """
    stored = f"{json_path.rstrip('/')}.columns"
    if not path_exists(spark, json_path):
        source = read_csv_as_text(spark, csv_path, null_marker, multi_line)
        if not path_exists(spark, stored):
            publish(spark, source.limit(0).write.parquet, stored)
        publish(spark, source.write.json, json_path)
    if path_exists(spark, stored):
        columns = spark.read.parquet(stored).columns
    elif path_exists(spark, csv_path):
        columns = csv_columns(spark, csv_path)
    else:
        columns = spark.read.option("primitivesAsString", True).json(json_path).columns
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return spark.read.schema(schema).json(json_path)
