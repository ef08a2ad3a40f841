"""Jobs that reuse and extend the stored types and value counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.operators.columns import variable_columns
from tabprep.session import work_dir
from tabprep.sources.catalog import CountStore, TypeCatalog, dataset_key
from tabprep.sources.file_counts import FileCounts
from tabprep.sources.tables import read_table, table_path

TRAIN = "applicant_train"


def type_catalog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """(variable, data_type, source): stored types for the full-table key win, the others are inferred and saved.

    Types saved in ``out`` by an earlier call are used again; without it each call starts a new store.
    """
    df = read_table(spark, folder, TRAIN)
    catalog = TypeCatalog(spark, out or work_dir(spark, "type-catalog"), [table_path(folder, "type_catalog")])
    return catalog.resolve(df, dataset_key(TRAIN, 1.0, 0), variable_columns(df))


def value_counts_incremental(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """(dataset_key, variable, value, n) of every variable, counting only those not yet stored.

    Counts saved in ``out`` by an earlier call are used again; without it each call starts a new store.
    """
    df = read_table(spark, folder, TRAIN)
    store = CountStore(spark, out or work_dir(spark, "count-store"), [table_path(folder, "count_cache")])
    return store.counts(df, dataset_key(TRAIN, 1.0, 0), variable_columns(df))


def value_counts_by_file(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """(variable, value, n) of every variable, reading only files that changed since they were last counted.

    A call with the ``out`` of an earlier one goes on from its counts; without it each call counts all files.
    """
    counts = FileCounts(spark, out or work_dir(spark, "file-counts"), table_path(folder, TRAIN))
    counts.update()
    return counts.totals()
