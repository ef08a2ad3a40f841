"""Cleaning, encoding and vector rules on small made-up tables."""

from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from tabprep.operators import clean, features, profile
from tabprep.operators.clean import AutoCleaner, AutoCleanModel
from tabprep.plans.cleaning import merged_rare_values


def one_column(spark, values, name="VAR_x"):
    # made-up single-column table for the test
    return spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], f"ID string, {name} string")


def test_boolean_codes(spark):
    df = one_column(spark, ["true", "false", "", None, "TRUE", "NA"])
    got = [r[0] for r in df.orderBy("ID").select(clean.encode_boolean("VAR_x")).collect()]
    assert got == ["1", "0", "", "", "", ""]


def fitted(spark, df):
    return clean.fit_cleaning(df, keep=("ID",))


def test_cap_keeps_32_values(spark):
    values = [f"v{i:02d}" for i in range(32) for _ in range(i + 1)]
    spec = fitted(spark, one_column(spark, values))
    assert spec.rules[0].kind == "string" and spec.rules[0].kept is None


def test_cap_merges_beyond_32(spark):
    values = [f'v"{i:02d}' for i in range(33) for _ in range(i + 1)]
    df = one_column(spark, values)
    spec = fitted(spark, df)
    out = spec.apply(df).select("STR_VAR_x").distinct().collect()
    kept = {r[0] for r in out}
    assert len(kept) == 32 and clean.INFREQUENT_VALUE in kept
    assert 'v"00' not in kept and 'v"01' not in kept and 'v"32' in kept
    unseen = spec.apply(one_column(spark, ["never seen", 'v"32'])).orderBy("ID").collect()
    assert unseen[0]["STR_VAR_x"] == clean.INFREQUENT_VALUE and unseen[1]["STR_VAR_x"] == 'v"32'


@pytest.mark.parametrize(
    ("counts", "merged"),
    [({"often": 31, "nine": 9, "ten": 10}, set()), ({"often": 31, "nine": 9, "five": 5, "once": 1, None: 2}, {"nine", "five", "once", None})],
)
def test_merge_rare_needs_two(spark, counts, merged):
    df = one_column(spark, [v for v, n in counts.items() for _ in range(n)])
    name = next(c for c in df.columns if c.startswith("VAR"))
    assert clean.merged_variables(profile.value_counts(df)) == ([name] if merged else [])
    got = Counter(r["value"] for r in merged_rare_values(df, [name], profile.value_counts(df)).collect())
    expected = Counter()
    for v, n in counts.items():
        expected[clean.INFREQUENT_VALUE if v in merged else v or ""] += n
    assert got == expected


def test_drop_constant(spark):
    # made-up two-variable table for the test
    df = spark.createDataFrame([("1", "k", "k"), ("2", "k", None), ("3", "k", "")], "ID string, VAR_a string, VAR_b string")
    spec = clean.fit_cleaning(df, keep=("ID",))
    kinds = {r.name: r.kind for r in spec.rules}
    assert kinds == {"VAR_a": "drop", "VAR_b": "string"}


def test_sentinel_replaced_numerically(spark):
    values = ["999999999", "999999999.0", "5", "7", ""]
    df = one_column(spark, values)
    spec = fitted(spark, df)
    got = sorted((r[0] for r in spec.apply(df).select("DEC_VAR_x").collect()), key=lambda v: (v is None, v))
    assert got == [5.0, 7.0, 7.0, 7.0, None]


def test_gaussian_imputation_repeatable(spark):
    values = [str(i % 50) for i in range(400)] + [""] * 400
    df = one_column(spark, values)
    expr = clean.impute_gaussian("VAR_x", 24.5, 14.43, 7, "VAR_x", F.col("ID"))
    a = {r["ID"]: r["v"] for r in df.select("ID", expr.alias("v")).collect()}
    b = {r["ID"]: r["v"] for r in df.repartition(7).select("ID", expr.alias("v")).collect()}
    assert a == b
    filled = [a[str(i)] for i in range(400, 800)]
    m = sum(filled) / len(filled)
    s = (sum((x - m) ** 2 for x in filled) / len(filled)) ** 0.5
    assert abs(m - 24.5) <= 5 * 14.43 / 20 and abs(s - 14.43) <= 0.2 * 14.43
    assert all(a[str(i)] == float(i % 50) for i in range(400))


def test_auto_cleaner_saves_and_applies(spark, scratch, small_dir):
    train = spark.read.parquet(f"{small_dir}/applicant_train.parquet")
    model = AutoCleaner().fit(train)
    model.write().overwrite().save(f"{scratch}/cleaner")
    again = AutoCleanModel.load(f"{scratch}/cleaner")
    score = spark.read.parquet(f"{small_dir}/applicant_score.parquet")
    a = model.transform(score)
    b = again.transform(score)
    assert a.columns == b.columns and "target" not in a.columns
    assert a.exceptAll(b).count() == 0
    capped = [f"STR_{r.name}" for r in model.cleaning().rules if r.kind == "string" and r.kept is not None]
    assert capped
    for c in capped:
        assert a.select(c).distinct().count() <= 32


def test_label_must_be_usable(spark):
    # made-up labels for the test
    df = spark.createDataFrame([("1",), ("1.0",), ("0",)], "target string")
    assert [r[0] for r in df.select(features.label_value("target")).collect()] == [1.0, 1.0, 0.0]
    bad = spark.createDataFrame([("1",), (None,)], "target string")
    with pytest.raises(Exception):
        bad.select(features.label_value("target")).collect()
    bad = spark.createDataFrame([("yes",)], "target string")
    with pytest.raises(Exception):
        bad.select(features.label_value("target")).collect()


def test_empty_feature_groups(spark):
    df = spark.createDataFrame([("1", "0")], "ID string, target string")
    asm = features.FeatureAssembler(numericCols=[], categoricalCols=[], arities=[])
    row = asm.transform(df).first()
    assert row["label"] == 0.0 and row["features"].size == 0


def test_preparation_round_trip(spark, scratch, small_dir):
    from tabprep.plans.applicants import fit_preparation

    train = spark.read.parquet(f"{small_dir}/applicant_train.parquet")
    prep = fit_preparation(train)
    prep.write().overwrite().save(f"{scratch}/prep")
    again = PipelineModel.load(f"{scratch}/prep")
    score = spark.read.parquet(f"{small_dir}/applicant_score.parquet")
    a = prep.transform(score).select("ID", "features")
    b = again.transform(score).select("ID", "features")
    assert a.count() == score.count() and a.exceptAll(b).count() == 0


def test_mean_of_equal_numbers_is_that_number(spark):
    # made-up column for the test: the sum of eleven times 0.03 divided by eleven rounds below 0.03
    df = one_column(spark, ["0.03"] * 11 + [""])
    name = next(c for c in df.columns if c != "ID")
    mean = clean.numeric_stats(profile.value_counts(df.select(name))).first()["mean"]
    assert mean == 0.03
    labels = [r[0] for r in df.select(clean.bucket_by_mean(name, mean)).distinct().collect()]
    assert len(labels) == 2 and not any(x.startswith(">") for x in labels)
