"""Evaluation, splits, stores, streams and saved models."""

import glob
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from tabprep.operators import evaluation, models, profile, sampling
from tabprep.plans import features as feature_jobs
from tabprep.plans import modeling
from tabprep.sources import stores
from tabprep.sources.catalog import CountStore, TypeCatalog
from tabprep.streaming.counts import current_counts, start_value_counts
from tabprep.streaming.sources import file_stream


def test_auc_small_case(spark):
    # made-up scores for the test
    df = spark.createDataFrame([(0.1, 0.0), (0.4, 0.0), (0.4, 1.0), (0.8, 1.0)], "score double, label double")
    row = evaluation.roc_auc(df.withColumn("g", F.lit("a")), ["g"]).first()
    assert row["auc"] == pytest.approx(0.875) and row["positives"] == 2 and row["negatives"] == 2


def test_auc_needs_both_labels_and_skips_nan(spark):
    df = spark.createDataFrame([(0.1, 1.0), (float("nan"), 0.0), (None, 0.0)], "score double, label double")
    row = evaluation.roc_auc(df.withColumn("g", F.lit("a")), ["g"]).first()
    assert row["auc"] is None and row["negatives"] == 0


def test_auc_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    pts = [(round(rnd.random(), 1), float(rnd.random() < 0.4)) for _ in range(300)]
    pos = [s for s, y in pts if y == 1.0]
    neg = [s for s, y in pts if y == 0.0]
    brute = sum((n < p) + 0.5 * (n == p) for p in pos for n in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame(pts, "score double, label double").withColumn("g", F.lit("a"))
    assert evaluation.roc_auc(df, ["g"]).first()["auc"] == pytest.approx(brute, rel=1e-12)


@pytest.mark.parametrize("auc,grade", [(0.59, "FAIL"), (0.6, "poor"), (0.7, "fair"), (0.8, "decent"), (0.9, "excellent"), (None, None)])
def test_grades(spark, auc, grade):
    df = spark.createDataFrame([(auc,)], "auc double")
    assert df.select(evaluation.auc_grade(F.col("auc"))).first()[0] == grade


def test_split_is_complete_and_stable(spark, small_dir):
    a = feature_jobs.split_dataset(spark, small_dir)
    rows = {r["row_id"]: r["split"] for r in a.collect()}
    again = sampling.split_dataset(
        spark.read.parquet(f"{small_dir}/feature_rows.parquet").repartition(5).select("row_id"), "row_id", 42
    )
    assert rows == {r["row_id"]: r["split"] for r in again.collect()}
    n = len(rows)
    for name, w in zip(sampling.SPLIT_NAMES, sampling.SPLIT_WEIGHTS):
        k = sum(1 for s in rows.values() if s == name)
        assert abs(k - w * n) <= 4 * math.sqrt(n * w * (1 - w))


def test_type_catalog_rerun_infers_nothing(spark, scratch, small_dir):
    df = spark.read.parquet(f"{small_dir}/applicant_train.parquet")
    names = [c for c in df.columns if c.startswith("VAR")]
    catalog = TypeCatalog(spark, f"{scratch}/types", [f"{small_dir}/type_catalog.parquet"])
    first = {r["variable"]: (r["data_type"], r["source"]) for r in catalog.resolve(df, "applicant_train:1.0:0", names).collect()}
    assert len(first) == len(names)
    inferred = [v for v, (_, s) in first.items() if s == "inferred"]
    assert inferred
    again = {r["variable"]: (r["data_type"], r["source"]) for r in catalog.resolve(df, "applicant_train:1.0:0", names).collect()}
    assert all(s == "stored" for _, s in again.values())
    assert {v: t for v, (t, _) in again.items()} == {v: t for v, (t, _) in first.items()}


def test_count_store_counts_only_missing(spark, scratch, small_dir):
    df = spark.read.parquet(f"{small_dir}/applicant_train.parquet")
    names = [c for c in df.columns if c.startswith("VAR")]
    store = CountStore(spark, f"{scratch}/counts", [f"{small_dir}/count_cache.parquet"])
    first = store.counts(df, "applicant_train:1.0:0", names)
    n_first = first.count()
    files = set(glob.glob(f"{scratch}/counts/*.parquet"))
    assert files
    second = store.counts(df, "applicant_train:1.0:0", names)
    assert second.count() == n_first
    assert set(glob.glob(f"{scratch}/counts/*.parquet")) == files


def test_missing_store_is_empty_but_other_errors_fail(spark, scratch):
    assert stores.read_parquet_or_none(spark, f"{scratch}/nothing-here") is None
    bad = f"{scratch}/not-parquet"
    os.makedirs(bad)
    with open(f"{bad}/part-0.parquet", "w") as f:
        f.write("this is not a parquet file")
    with pytest.raises(Exception):
        stores.read_parquet_or_none(spark, bad).count()


def test_feature_table_keeps_slot_metadata(spark, small_dir):
    table = feature_jobs.feature_table_store(spark, small_dir)
    meta = table.schema["categorical"].metadata["ml_attr"]["attrs"]["nominal"]
    lists = spark.read.parquet(f"{small_dir}/category_lists.parquet").orderBy("position").collect()
    assert [a["num_vals"] for a in sorted(meta, key=lambda a: a["idx"])] == [len(r["labels"]) + 1 for r in lists]


def test_stream_counts_survive_restart(spark, scratch, small_dir):
    src = pd.read_parquet(f"{small_dir}/applicant_train.parquet")
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    parts = [src.iloc[i::3] for i in range(3)]
    parts[0].to_parquet(f"{inbox}/a.parquet", index=False)
    q = start_value_counts(file_stream(spark, inbox), f"{scratch}/table", f"{scratch}/ckpt")
    q.awaitTermination()
    for i, p in enumerate(parts[1:], start=1):
        p.to_parquet(f"{inbox}/{'bc'[i - 1]}.parquet", index=False)
    q = start_value_counts(file_stream(spark, inbox), f"{scratch}/table", f"{scratch}/ckpt")
    q.awaitTermination()
    q = start_value_counts(file_stream(spark, inbox), f"{scratch}/table", f"{scratch}/ckpt")
    q.awaitTermination()
    got = current_counts(spark, f"{scratch}/table")
    batch = profile.value_counts(spark.read.parquet(f"{small_dir}/applicant_train.parquet"))
    assert got.count() == batch.count()
    assert got.exceptAll(batch.select("variable", "value", "n")).count() == 0


def test_saved_model_scores_equal(spark, small_dir):
    scored = modeling.score_model(spark, small_dir)
    rows = scored.collect()
    assert rows and all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert {r["segment"] for r in rows} == {"test", "validation"}
    assert 0.3 <= len(rows) / spark.read.parquet(f"{small_dir}/feature_rows.parquet").count() <= 0.5


def test_boosted_trees_reach_quality(spark, small_dir):
    rows = modeling.train_gbt(spark, small_dir).collect()
    assert {r["segment"] for r in rows} == {"test", "validation"}
    assert all(r["auc"] >= 0.82 for r in rows)


def test_forest_and_svm_reach_quality(spark, small_dir):
    bars = {"random_forest": 0.82, "svm": 0.70}
    rows = modeling.compare_models(spark, small_dir, names=tuple(bars)).collect()
    assert {(r["model"], r["segment"]) for r in rows} == {(m, s) for m in bars for s in ("test", "validation")}
    assert all(r["auc"] >= bars[r["model"]] for r in rows), rows


def test_reloaded_model_gives_equal_scores(spark, scratch, small_dir):
    data, arities = modeling.split_vectors(spark, small_dir)
    train, held = data.where("split = 'training'"), data.where("split <> 'training'")
    stages = [*modeling.reduced_numeric_stages(40, 40 + len(arities), 5), models.gbt(arities, rounds=5, features="reduced")]
    fitted = Pipeline(stages=stages).fit(train)
    fitted.write().save(f"{scratch}/model")
    before, after = (
        {r["row_id"]: r["score"] for r in models.scored(m, held, "gbt", ["row_id"]).collect()}
        for m in (fitted, PipelineModel.load(f"{scratch}/model"))
    )
    assert before == after and len(before) == held.count() and len(set(before.values())) > 10
    reduced = fitted.transform(held).first()["reduced"]
    assert reduced.size == 5 + len(arities)


def numeric_slots(folder):
    table = pd.read_parquet(f"{folder}/feature_rows.parquet").sort_values("row_id")
    return np.vstack(table["numeric"])


def by_row(df, column):
    return np.array([r[column] for r in df.orderBy("row_id").collect()])


def test_scaling_matches_numpy(spark, small_dir):
    x = numeric_slots(small_dir)
    deviation = x.std(axis=0, ddof=1)
    expected = np.where(deviation > 0, x / np.where(deviation > 0, deviation, 1), 0.0)
    np.testing.assert_allclose(by_row(feature_jobs.scale_features(spark, small_dir), "scaled"), expected, rtol=1e-9)


def test_projection_matches_numpy(spark, small_dir):
    x = numeric_slots(small_dir)
    _, axes = np.linalg.eigh(np.cov(x, rowvar=False))
    expected = x @ axes[:, ::-1][:, :5]
    got = by_row(feature_jobs.pca_project(spark, small_dir), "projected")
    for i in range(5):
        sign = np.sign(got[:, i] @ expected[:, i])
        np.testing.assert_allclose(got[:, i] * sign, expected[:, i], rtol=1e-6, atol=1e-6 * np.abs(expected[:, i]).max())


def test_sample_depends_on_the_key_alone(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/applicant_train.parquet").select("ID")
    ids = [r["ID"] for r in sampling.sample_rows(df, 0.2, 42, key="ID").collect()]
    again = [r["ID"] for r in sampling.sample_rows(df.repartition(5), 0.2, 42, key="ID").collect()]
    assert sorted(ids) == sorted(again)
    n = df.count()
    assert abs(len(ids) - 0.2 * n) <= 5 * math.sqrt(0.16 * n)
    assert set(ids) != {r["ID"] for r in sampling.sample_rows(df, 0.2, 43, key="ID").collect()}


def test_interval_of_few_rows_and_constant_scores(spark):
    # Made-up scores: a constant model, one that lacks a label, one with a single responder.
    rows = [("same", 0.5, float(i % 2)) for i in range(8)] + [("none", 0.1, 0.0)] + [("one", 0.9, 1.0), ("one", 0.1, 0.0), ("one", 0.9, 0.0)]
    df = spark.createDataFrame(rows + [("one", float("nan"), 1.0), ("one", None, 1.0), ("one", 0.2, 3.0)], "model string, score double, label double")
    got = {r["model"]: tuple(r)[1:] for r in evaluation.auc_intervals(df, ["model"]).collect()}
    assert got == {"same": (0.5, 0.0, 0.5, 0.5), "none": (None,) * 4, "one": (0.75, None, None, None)}
