"""Profiling and inference rules on small made-up tables, including the boundary cases."""

import pytest
from pyspark.sql import functions as F

from tabprep.operators import inference, profile


def hist_of(spark, counts):
    # made-up histogram rows for the test: (value, count) of one variable
    return spark.createDataFrame([("v", float(x), int(n)) for x, n in counts], "variable string, x double, n long")


def tiles(spark, counts):
    rows = profile.column_percentiles(hist_of(spark, counts), tiles=list(range(101))).collect()
    return {r["tile"]: r["value"] for r in rows}


def test_percentiles_at_the_edges_of_counts(spark):
    # made-up counts for the test: 15%, 5% and 80% of the rows
    t = tiles(spark, [(-2.5, 3), (0.0, 1), (7.0, 16)])
    assert [t[i] for i in (0, 15, 16, 20, 21, 100)] == [-2.5, -2.5, 0.0, 0.0, 7.0, 7.0]


@pytest.mark.parametrize(
    "top,flag", [((1_000_000.0, 1.0), False), ((1_000_001.0, 1.0), True), ((2_000_000.0, 200_000.0), False)]
)
def test_sentinel_thresholds(spark, top, flag):
    row = profile.sentinel_detect(hist_of(spark, [(top[0], 1), (top[1], 5)])).first()
    assert row["flagged"] is flag


def test_top_two_with_one_distinct_number(spark):
    row = profile.column_top_two(hist_of(spark, [(3.0, 4)])).first()
    assert row["max"] == 3.0 and row["second"] == 3.0


def types_of(spark, columns):
    # made-up text columns for the test
    width = max(len(v) for v in columns.values())
    rows = [tuple(columns[c][i] if i < len(columns[c]) else None for c in columns) for i in range(width)]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))
    return {r["variable"]: r["data_type"] for r in inference.infer_column_types(profile.value_counts(df)).collect()}


def test_inference_rules(spark):
    t = types_of(
        spark,
        {
            "VAR_exp": ["1", "1e5"],
            "VAR_dot": ["1", ".5"],
            "VAR_plus": ["1", "+1"],
            "VAR_upper": ["true", "TRUE"],
            "VAR_na": ["1", "NA"],
            "VAR_lowdate": ["12OCT11", "12oct11"],
            "VAR_int": ["007", "12345678901234567890", "", None],
            "VAR_dbl": ["1", "1.5", "-2.25"],
            "VAR_date": ["12OCT11:13:04:05", "02DEC95"],
            "VAR_bool": ["true", "false", ""],
            "VAR_empty": [None, ""],
            "VAR_space": [" 1", "2"],
        },
    )
    assert t["VAR_exp"] == t["VAR_dot"] == t["VAR_plus"] == t["VAR_upper"] == t["VAR_na"] == "string"
    assert t["VAR_lowdate"] == "string" and t["VAR_space"] == "string"
    assert t["VAR_int"] == "integer" and t["VAR_dbl"] == "double"
    assert t["VAR_date"] == "date" and t["VAR_bool"] == "boolean" and t["VAR_empty"] == "integer"


def refine(spark, values):
    # made-up numeric column for the test
    df = spark.createDataFrame([(v,) for v in values], "VAR_x string")
    vc = profile.value_counts(df)
    return inference.refine_variable_types(inference.infer_column_types(vc), vc).first()


def test_refine_few_values(spark):
    assert refine(spark, ["1", "2", "3", "4"] * 5)["reason"] == "few_values"
    assert refine(spark, [str(i) for i in range(1, 6)] * 5)["reason"] == "numeric"


def test_refine_mostly_missing(spark):
    filled = [str(i) for i in range(10)]
    assert refine(spark, filled + [""] * 90)["reason"] == "numeric"
    assert refine(spark, filled[:9] + [""] * 91)["reason"] == "mostly_missing"


def test_refine_outlier(spark):
    base = [str(i % 10 + 1) for i in range(200)]
    with_outlier = base[:-1] + ["100000"]
    many = [str(i) for i in range(1, 51)] * 4 + ["100000"]
    assert refine(spark, with_outlier)["reason"] == "outlier"
    assert refine(spark, many)["reason"] == "numeric"


def test_refine_mean_zero(spark):
    assert refine(spark, ["-2", "-1", "0", "1", "2", "0"])["reason"] == "outlier"
    assert refine(spark, ["0", "0", "0", "0", "0", ""] + ["0"])["data_type"] == "string"


def test_odd_column_names(spark):
    # made-up table with dots and spaces in column names
    df = spark.createDataFrame([("a", "x"), ("b", None)], "`VAR.a b` string, `VAR'q` string")
    rows = {(r["variable"], r["value"]): r["n"] for r in profile.value_counts(df).collect()}
    assert rows == {("VAR.a b", "a"): 1, ("VAR.a b", "b"): 1, ("VAR'q", "x"): 1, ("VAR'q", ""): 1}


def test_empty_table(spark):
    df = spark.createDataFrame([], "ID string, VAR_1 string")
    assert profile.value_counts(df).count() == 0


def test_counts_sum_to_rows(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/applicant_train.parquet")
    n = df.count()
    sums = profile.value_counts(df).groupBy("variable").agg(F.sum("n").alias("s")).collect()
    assert all(r["s"] == n for r in sums) and len(sums) == 300


def test_approximations_within_bounds(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/applicant_train.parquet")
    vc = profile.value_counts(df).persist()
    exact = {r["variable"]: r["distinct"] for r in profile.column_cardinality(vc).collect()}
    for r in profile.approx_distinct_counts(df).collect():
        d = exact[r["variable"]]
        assert abs(r["estimate"] - d) <= 0.1 * d and r["estimate"] >= 1
    rows = df.count()
    top = {(r["variable"], r["value"]): r["estimate"] for r in profile.approx_top_values(df).collect()}
    for r in vc.collect():
        c = r["n"]
        key = (r["variable"], r["value"])
        if c >= 0.05 * rows:
            assert key in top
        if c < 0.04 * rows:
            assert key not in top
        if key in top:
            assert abs(top[key] - c) <= 0.01 * rows
    hist = profile.numeric_histogram(vc).collect()
    by_var = {}
    for r in hist:
        by_var.setdefault(r["variable"], []).append((r["x"], r["n"]))
    for r in profile.approx_percentiles(df).collect():
        pts = by_var[r["variable"]]
        total = sum(n for _, n in pts)
        below = sum(n for x, n in pts if x < r["value"])
        upto = sum(n for x, n in pts if x <= r["value"])
        assert any(x == r["value"] for x, _ in pts)
        assert below <= (r["tile"] / 100 + 0.01) * total and upto >= (r["tile"] / 100 - 0.01) * total
    vc.unpersist()


def test_percentiles_match_brute_force_over_many_buckets(spark):
    import random

    rnd = random.Random(11)
    # made-up histogram for the test: many distinct numbers, uneven counts
    counts = {}
    for _ in range(5000):
        x = round(rnd.gauss(0, 100), 1)
        counts[x] = counts.get(x, 0) + rnd.randint(1, 3)
    items = sorted(counts.items())
    total = sum(n for _, n in items)
    got = tiles(spark, items)
    for t in range(101):
        cum = 0
        for x, n in items:
            cum += n
            if cum * 100 >= t * total:
                assert got[t] == x, t
                break
