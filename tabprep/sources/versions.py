"""Tables that change as a whole: readers see the old version or the new one, never a part.

A version is written to a folder of its own and gets its name when it is
complete, by one rename that fails if the name is taken.  A writer that stops
halfway leaves the table as it was, two writers can't both make the same version,
and older versions stay readable.  This needs a file system that renames folders in
one step, such as HDFS.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _hadoop_path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    return bool(_file_system(spark, path).exists(_hadoop_path(spark, path)))


def publish(spark: SparkSession, write: Callable[[str], None], path: str) -> None:
    """Let ``write`` fill a new folder, then name it ``path``; fails if ``path`` exists by then."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    unfinished = f"{parent}/_unfinished-{name}-{uuid.uuid4().hex[:12]}"
    write(unfinished)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    source, target = (_file_system(spark, path).makeQualified(_hadoop_path(spark, p)) for p in (unfinished, path))
    context = hadoop.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(source, target, spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0))


class VersionedTable:
    """A Parquet table in numbered versions under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        """The numbers of all complete versions, oldest first."""
        if not path_exists(self.spark, self.path):
            return []
        names = [f.getPath().getName() for f in _file_system(self.spark, self.path).listStatus(_hadoop_path(self.spark, self.path))]
        return sorted(int(n[1:]) for n in names if n.startswith("v") and n[1:].isdigit())

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given version, else the newest; None if there is none yet."""
        known = self.versions()
        if not known:
            return None
        return self.spark.read.parquet(f"{self.path}/v{known[-1] if version is None else version}")

    def read_all(self) -> DataFrame | None:
        """The rows of all versions together, for tables to which each version only adds."""
        known = self.versions()
        return self.spark.read.parquet(*[f"{self.path}/v{n}" for n in known]) if known else None

    def write(self, df: DataFrame) -> int:
        """Add ``df`` as the next version and return its number.

        ``df`` may read the present version.  If another writer adds that number first, this fails.
        """
        number = max(self.versions(), default=0) + 1
        publish(self.spark, df.write.parquet, f"{self.path}/v{number}")
        return number
