"""Separation, drift and correlation of cleaned columns against brute force over the same rows."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabprep.operators import clean, screening
from tabprep.plans import screening as jobs


def brute_auc(scores, positive):
    pos, neg = [s for s, y in zip(scores, positive) if y], [s for s, y in zip(scores, positive) if not y]
    if not pos or not neg:
        return None
    auc = sum((n < p) + 0.5 * (n == p) for p in pos for n in neg) / (len(pos) * len(neg))
    return max(auc, 1 - auc)


@pytest.fixture(scope="module")
def cleaned(spark, tiny_dir):
    train = spark.read.parquet(f"{tiny_dir}/applicant_train.parquet")
    spec = clean.fit_cleaning(train)
    return spec.apply(train).toPandas(), spec.apply(spark.read.parquet(f"{tiny_dir}/applicant_score.parquet")).toPandas()


def test_screening_matches_brute_force(spark, tiny_dir, cleaned):
    train = cleaned[0]
    positive = train["target"] == "1"
    got = {r["column"]: r for r in jobs.screen_variables(spark, tiny_dir).collect()}
    assert set(got) == {c for c in train.columns if c.startswith(("DEC_", "STR_"))}
    for c, row in got.items():
        scores = train[c] if c.startswith("DEC_") else positive.groupby(train[c]).transform("mean")
        held = scores.notna()
        expected = brute_auc(scores[held], positive[held])
        assert row["rows"] == held.sum(), c
        assert row["auc"] is None if expected is None else math.isclose(row["auc"], expected, rel_tol=1e-9), c


def test_drift_matches_brute_force(spark, tiny_dir, cleaned):
    train, score = cleaned
    for r in jobs.population_drift(spark, tiny_dir).collect():
        a, b = train[r["column"]], score[r["column"]]
        if r["column"].startswith("DEC_"):
            missing = [x.isna().mean() for x in (a, b)]
            a, b = a.dropna(), b.dropna()
            points = set(a) | set(b)
            expected = max((abs((a <= x).mean() - (b <= x).mean()) for x in points), default=None) if len(a) and len(b) else None
        else:
            missing = [(x == "").mean() for x in (a, b)]
            expected = sum(abs((a == v).mean() - (b == v).mean()) for v in set(a) | set(b)) / 2
        assert [r["train_missing"], r["score_missing"]] == pytest.approx(missing), r
        assert r["distance"] is None if expected is None else r["distance"] == pytest.approx(expected, abs=1e-9), r


def test_drift_against_an_empty_table(spark):
    # made-up cleaned rows for the test
    rows = spark.createDataFrame([(1.0, "a"), (None, "")], "DEC_x double, STR_y string")
    got = {r["column"]: tuple(r)[1:] for r in screening.value_drift(rows, rows.limit(0)).collect()}
    assert got == {"DEC_x": (0.5, None, None), "STR_y": (0.5, None, None)}
    same = screening.value_drift(rows, rows.unionAll(rows)).collect()
    assert all(r["distance"] == 0 for r in same)


def test_correlations_match_brute_force(spark):
    rnd = np.random.default_rng(4)
    # made-up numbers for the test: related, far from zero, sparse, constant and empty columns
    x = rnd.normal(1e6, 1.0, 500)
    table = pd.DataFrame({"b": x, "a": x * -2 + rnd.normal(0, 1, 500), "sparse": np.where(rnd.random(500) < 0.02, x, np.nan)})
    table["same"], table["none"] = 0.1, np.nan
    table["Upper"] = np.where(np.arange(500) % 3 == 0, np.nan, rnd.integers(0, 5, 500))
    rows = [tuple(None if v != v else float(v) for v in r) for r in table.itertuples(index=False)]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` double" for c in table.columns)).repartition(7)
    got = {(r["column_a"], r["column_b"]): (r["n"], r["r"]) for r in screening.pair_correlations(df, df.columns).collect()}
    assert set(got) == set(itertools.combinations(sorted(table.columns), 2))
    for (a, b), (n, r) in got.items():
        both = table[[a, b]].dropna()
        assert n == len(both)
        if n < 2 or both[a].nunique() == 1 or both[b].nunique() == 1:
            assert r is None, (a, b)
        else:
            assert r == pytest.approx(np.corrcoef(both[a], both[b])[0, 1], abs=1e-9), (a, b)


def test_label_separation_without_rows(spark):
    df = spark.createDataFrame([], "DEC_x double, STR_y string, target string")
    got = screening.label_separation(df, F.col("target") == "1").collect()
    assert sorted(tuple(r) for r in got) == [("DEC_x", 0, None), ("STR_y", 0, None)]


def test_drift_counts_the_training_rows_once(spark, scratch, monkeypatch):
    # Made-up applicants: odd numbers, a sentinel, dates, booleans and a capped text variable, missing values and repeated rows.
    df = spark.range(200).selectExpr(
        "CAST(id AS STRING) AS ID",
        "element_at(array('1', '1.0', '-0', '0', '', '9999999999', NULL, '01'), CAST(id % 8 AS INT) + 1) AS VAR_1",
        "IF(id % 7 = 0, NULL, concat('1', id % 9, 'JAN05', IF(id % 2 = 0, ':20:52:31', ''))) AS VAR_2",
        "IF(id % 5 = 0, NULL, CAST(id % 3 = 0 AS STRING)) AS VAR_3",
        "IF(id % 13 = 0, NULL, concat('c', CAST(sqrt(id) * 3 AS INT))) AS VAR_4",
        "CAST(id % 2 AS STRING) AS target",
    )
    train, score = df.union(df.where("id % 3 = 0")), df.where("id % 4 < 2").drop("target")
    train.write.parquet(f"{scratch}/applicant_train.parquet")
    score.write.parquet(f"{scratch}/applicant_score.parquet")
    spec = clean.fit_cleaning(train)
    expected = {tuple(r) for r in screening.value_drift(spec.apply(train), spec.apply(score)).collect()}
    unpivoted, unpivot = [], screening._long
    monkeypatch.setattr(screening, "_long", lambda df, *args: unpivoted.append(df) or unpivot(df, *args))
    got = {tuple(r) for r in jobs.population_drift(spark, scratch).collect()}
    assert len(got) == 7 and {r[:3] for r in got} == {r[:3] for r in expected}
    assert {r[0]: r[3] for r in got} == pytest.approx({r[0]: r[3] for r in expected}, abs=1e-9)
    assert len(unpivoted) == 1 and "target" not in unpivoted[0].columns


def test_each_task_gives_a_pair_once(spark, monkeypatch):
    # made-up numbers for the test: far from zero, one value in every batch, filled in few batches only, and empty
    i = np.arange(1200)
    table = pd.DataFrame({"a": 1e6 + i % 7, "b": i // 50 * 0.1, "c": np.where(i < 60, i % 11, np.nan), "d": 0.1, "e": np.nan})
    rows = [tuple(None if v != v else float(v) for v in r) for r in table.itertuples(index=False)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double").coalesce(1)
    stored, store = [], screening.materialize
    monkeypatch.setattr(screening, "materialize", lambda part: stored.append(store(part)) or stored[-1])
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "50")
    try:
        got = {(r["column_a"], r["column_b"]): (r["n"], r["r"]) for r in screening.pair_correlations(df, df.columns).collect()}
    finally:
        spark.conf.set(batch, before)
    assert stored[0].count() == 6
    for (a, b), (n, r) in got.items():
        both = table[[a, b]].dropna()
        assert n == len(both)
        varied = n > 1 and both[a].nunique() > 1 and both[b].nunique() > 1
        assert r == (pytest.approx(np.corrcoef(both[a], both[b])[0, 1], abs=1e-9) if varied else None), (a, b)
