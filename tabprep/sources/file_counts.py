"""Value counts of a folder of export files, kept current file by file.

Every file is counted by itself.  What is counted is told by a file's path, size and time
of change, so after files were added, changed or removed only the new and changed ones are
read; counts of files that are gone, or have changed since, no longer take part.
Each update adds the counts of the files that it read as one more version of the store, so
a stopped update leaves no trace and of two at a time only one succeeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators.columns import in_groups, melt, variable_columns
from tabprep.sources.lookup import lookup_join
from tabprep.sources.versions import VersionedTable

#: What tells one state of a file from another.
STATE = ["file", "length", "modified"]


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, file, length, modified) of the Parquet files at ``path``; their contents aren't read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    return files.select("path", F.col("_metadata.file_path").alias("file"), "length", F.col("modificationTime").alias("modified"))


def counts_by_file(rows: DataFrame) -> DataFrame:
    """(file, variable, value, n) of the ``VAR`` columns; the null variable has a file's rows."""
    variables = variable_columns(rows)
    named = rows.select(F.col("_metadata.file_path").alias("file"), *[F.col(f"`{v}`") for v in variables])
    values = in_groups(variables, lambda group: melt(named, group, keep=["file"], fold_null=True))
    sizes = named.select("file", *[F.lit(None).cast("string").alias(c) for c in ("variable", "value")])
    return values.union(sizes).groupBy("file", "variable", "value").agg(F.count(F.lit(1)).alias("n"))


class FileCounts:
    """Value counts of the ``VAR`` columns of all files at ``path``, stored under ``store``.

    All files have the same columns.
    """

    def __init__(self, spark: SparkSession, store: str, path: str):
        self.spark = spark
        self.path = path
        self.deltas = VersionedTable(spark, store)

    def _counted(self) -> DataFrame | None:
        """(file, length, modified, variable, value, n) of all updates; the null variable has a file's rows."""
        return self.deltas.read_all()

    def update(self) -> list[str]:
        """Count the files that are new or have changed, and return their paths."""
        new, counted = stored_files(self.spark, self.path), self._counted()
        if counted is not None:
            new = new.join(counted.where("variable IS NULL"), STATE, "left_anti")
        paths = sorted(r["path"] for r in new.select("path").collect())
        if paths:
            counts = counts_by_file(self.spark.read.parquet(*paths))
            # A file without rows has no counts; this row keeps it from being read each time.
            empty = new.select("file", *[F.lit(None).cast("string").alias(c) for c in ("variable", "value")], F.lit(0).alias("n"))
            self.deltas.write(lookup_join(counts.union(empty), new.select(*STATE), ["file"], "inner").select(*STATE, "variable", "value", "n"))
        return paths

    def totals(self) -> DataFrame:
        """(variable, value, n) over the files that are there now, as last counted; missing values are ''."""
        counted = self._counted()
        if counted is None:
            return self.spark.createDataFrame([], "variable string, value string, n long")
        present = lookup_join(counted.where("variable IS NOT NULL"), stored_files(self.spark, self.path).select(*STATE), STATE, "left_semi")
        return present.groupBy("variable", "value").agg(F.sum("n").alias("n"))
