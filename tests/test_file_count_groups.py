"""Files of wide tables are counted in groups of columns."""

from tabprep.operators import profile
from tabprep.operators.columns import COLUMN_GROUP
from tabprep.sources.file_counts import FileCounts, counts_by_file


def test_files_of_a_wide_table_are_read_in_batches(spark, scratch):
    columns = [f"nullif(CAST(id % {i + 2} AS STRING), '1') AS VAR_{i:04d}" for i in range(3 * COLUMN_GROUP + 1)]
    spark.range(40).selectExpr(*columns).write.parquet(f"{scratch}/wide")
    rows = spark.read.parquet(f"{scratch}/wide")
    plan = counts_by_file(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Batched: true" in plan and "Batched: false" not in plan
    counts = FileCounts(spark, f"{scratch}/store", f"{scratch}/wide")
    counts.update()
    assert sorted(map(tuple, counts.totals().collect())) == sorted(map(tuple, profile.value_counts(rows).collect()))
