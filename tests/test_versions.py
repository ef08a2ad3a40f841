"""Versioned tables and what is stored in them."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tabprep.operators import profile
from tabprep.sources import stores
from tabprep.sources.file_counts import FileCounts
from tabprep.sources.versions import VersionedTable

FEATURES = "row_id long, numeric array<double>, categorical array<double>"


def test_versions_follow_each_other_and_stay(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    assert table.read() is None and table.versions() == []
    assert table.write(spark.range(3)) == 1
    assert table.write(table.read().union(spark.range(10, 12))) == 2
    assert [r[0] for r in table.read().orderBy("id").collect()] == [0, 1, 2, 10, 11]
    assert table.read(1).count() == 3 and table.read_all().count() == 8


def test_writer_that_stops_halfway_leaves_the_old_table(spark, scratch):
    rows = spark.createDataFrame([(i, [float(i)], [1.0]) for i in range(40)], FEATURES)
    stores.write_feature_table(rows, f"{scratch}/f", [3])
    # Made-up failure: one of the rows can't be computed, after other tasks have written theirs.
    broken = rows.repartition(8).withColumn("row_id", F.when(F.col("row_id") == 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("row_id")))
    with pytest.raises(Exception, match="stopped"):
        stores.write_feature_table(broken, f"{scratch}/f", [3])
    assert stores.read_feature_table(spark, f"{scratch}/f").count() == 40
    stores.write_feature_table(stores.read_feature_table(spark, f"{scratch}/f").where("row_id < 5"), f"{scratch}/f", [4])
    assert stores.read_feature_table(spark, f"{scratch}/f").count() == 5
    old = stores.read_feature_table(spark, f"{scratch}/f", 1)
    assert old.count() == 40 and old.schema["categorical"].metadata["ml_attr"]["attrs"]["nominal"][0]["num_vals"] == 3


def test_two_writers_of_one_version(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.write(spark.range(1))
    slow = spark.range(2)

    class Overtaken(VersionedTable):
        def versions(self):
            return []

    with pytest.raises(Exception, match="(?i)exist"):
        Overtaken(spark, f"{scratch}/t").write(slow)
    assert table.versions() == [1] and table.read().count() == 1


def test_only_new_and_changed_files_are_counted(spark, scratch):
    inbox = f"{scratch}/inbox of files"
    os.makedirs(inbox)

    def put(name, rows):
        part = f"{scratch}/{name}-{len(rows)}"
        spark.createDataFrame(rows, "ID string, VAR_1 string, `VAR_2.x` string").coalesce(1).write.parquet(part)
        shutil.copy(next(f"{part}/{f}" for f in os.listdir(part) if f.endswith(".parquet")), f"{inbox}/{name}.parquet")

    def check(read):
        counts = FileCounts(spark, f"{scratch}/store", inbox)
        assert [os.path.basename(p) for p in counts.update()] == read
        whole = profile.value_counts(spark.read.parquet(inbox))
        assert sorted(map(tuple, counts.totals().collect())) == sorted(map(tuple, whole.collect()))

    put("a", [("1", "x", None), ("2", "x", "")])
    put("b", [("3", "y", "é")])
    put("none", [])
    check(["a.parquet", "b.parquet", "none.parquet"])
    check([])
    put("c", [("4", "x", "z")])
    check(["c.parquet"])
    put("a", [("1", "x", None), ("2", "w", ""), ("2", "w", "")])
    os.remove(f"{inbox}/b.parquet")
    check(["a.parquet"])
    assert len(FileCounts(spark, f"{scratch}/store", inbox).deltas.versions()) == 3
