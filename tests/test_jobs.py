"""End-to-end behaviour of the preparation, scoring and streaming jobs."""

import glob
import os

import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tabprep.plans import applicants
from tabprep.plans.applicants import RejectedLabels, prepare
from tabprep.streaming.scoring import start_scoring
from tabprep.streaming.sources import file_stream


def test_bad_labels_stop_preparation(spark, scratch, small_dir):
    raw = spark.read.parquet(f"{small_dir}/applicant_train.parquet")
    df = raw.limit(50).toPandas()
    # made-up label damage for the test
    df.loc[3, "target"] = "yes"
    df.loc[7, "target"] = None
    df.loc[9, "target"] = "2"
    bad = spark.createDataFrame(df, schema=raw.schema)
    with pytest.raises(RejectedLabels):
        prepare(spark, bad, f"{scratch}/run")
    rejected = {r["reason"] for r in spark.read.parquet(f"{scratch}/run/quarantine").collect()}
    assert rejected == {"not_a_number", "missing", "not_binary"}
    assert not os.path.exists(f"{scratch}/run/features")


def test_rerun_redoes_only_unfinished_steps(spark, scratch, small_dir):
    df = spark.read.parquet(f"{small_dir}/applicant_train.parquet")
    first = applicants.prepare_features(spark, small_dir, out=f"{scratch}/run")
    n = first.count()
    stamp = {p: os.path.getmtime(p) for p in glob.glob(f"{scratch}/run/features/*.parquet")}
    counts = set(glob.glob(f"{scratch}/run/counts/*.parquet"))
    types = set(glob.glob(f"{scratch}/run/types/*.parquet"))
    second = applicants.prepare_features(spark, small_dir, out=f"{scratch}/run")
    assert second.count() == n == df.count()
    assert {p: os.path.getmtime(p) for p in glob.glob(f"{scratch}/run/features/*.parquet")} == stamp
    assert set(glob.glob(f"{scratch}/run/counts/*.parquet")) == counts
    assert set(glob.glob(f"{scratch}/run/types/*.parquet")) == types
    widths = second.selectExpr("size(numeric) AS a", "size(categorical) AS b").distinct().collect()
    assert len(widths) == 1
    meta = second.schema["categorical"].metadata["ml_attr"]["attrs"]["nominal"]
    assert len(meta) == widths[0]["b"]


def test_stream_scores_equal_batch_scores(spark, scratch, small_dir):
    model_path = applicants.fit_scoring_model(spark, small_dir, f"{scratch}/fit")
    model = PipelineModel.load(model_path)
    rows = pd.read_parquet(f"{small_dir}/applicant_score.parquet")
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    rows.iloc[::2].to_parquet(f"{inbox}/a.parquet", index=False)
    q = start_scoring(file_stream(spark, inbox), model, f"{scratch}/scores", f"{scratch}/ckpt")
    q.awaitTermination()
    rows.iloc[1::2].to_parquet(f"{inbox}/b.parquet", index=False)
    for _ in range(2):
        q = start_scoring(file_stream(spark, inbox), model, f"{scratch}/scores", f"{scratch}/ckpt")
        q.awaitTermination()
    streamed = spark.read.parquet(f"{scratch}/scores")
    batch = applicants.score_applicants(model, spark.read.parquet(f"{small_dir}/applicant_score.parquet"))
    assert streamed.count() == len(rows)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    scores = [r["score"] for r in streamed.collect()]
    assert all(0.0 <= s <= 1.0 for s in scores)
    test_auc = {r["segment"]: r["auc"] for r in spark.read.parquet(f"{scratch}/fit/metrics").collect()}
    assert test_auc["test"] >= 0.70
