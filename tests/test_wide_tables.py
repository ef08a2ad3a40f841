"""Wide tables are read in groups of columns."""

import pytest

from tabprep.operators import profile
from tabprep.operators.columns import COLUMN_GROUP


@pytest.fixture()
def wide(spark, scratch):
    columns = [f"CASE WHEN id % 5 = {i % 5} THEN NULL ELSE CAST(id % {i + 2} AS STRING) END AS VAR_{i:04d}" for i in range(3 * COLUMN_GROUP + 1)]
    spark.range(40).selectExpr(*columns).write.parquet(f"{scratch}/wide")
    return f"{scratch}/wide"


def test_value_counts_read_a_wide_table_in_batches(spark, wide):
    rows = spark.read.parquet(wide)
    counts = profile.value_counts(rows)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Batched: true" in plan and "Batched: false" not in plan
    got = {(r["variable"], r["value"]): r["n"] for r in counts.collect()}
    want = {}
    for row in rows.collect():
        for name, value in row.asDict().items():
            want[name, value or ""] = want.get((name, value or ""), 0) + 1
    assert got == want
