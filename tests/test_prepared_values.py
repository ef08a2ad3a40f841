"""Values of prepared tables against what plain Python makes of the cleaned rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from tabprep.operators import clean
from tabprep.plans import applicants, modeling


@pytest.fixture(scope="module")
def cleaned(spark, small_dir):
    """Cleaned training rows with, for every text column, its values by frequency, then alphabet."""
    df = spark.read.parquet(f"{small_dir}/applicant_train.parquet")
    rows = [r.asDict() for r in clean.fit_cleaning(df).apply(df).collect()]
    ranks = {}
    for column in (c for c in rows[0] if c.startswith("STR_")):
        counts = Counter(r[column] for r in rows)
        ranks[column] = {v: i for i, v in enumerate(sorted(counts, key=lambda v: (-counts[v], v.encode())))}
    return rows, ranks


def test_indices_follow_frequency(spark, small_dir, cleaned):
    rows, ranks = cleaned
    expected = Counter((r["ID"], f"I{c}", float(rank[r[c]])) for r in rows for c, rank in ranks.items())
    got = Counter((r["ID"], r["column"], r["value"]) for r in applicants.index_categoricals(spark, small_dir).collect())
    assert got == expected and len(ranks) > 50


def test_vectors_hold_numbers_and_indices_in_column_order(spark, small_dir, cleaned):
    rows, ranks = cleaned
    numeric = [c for c in rows[0] if c.startswith("DEC_")]
    expected = Counter(
        (r["ID"], float(r["target"]), tuple(r[c] or 0.0 for c in numeric), tuple(float(rank[r[c]]) for c, rank in ranks.items())) for r in rows
    )
    got = applicants.feature_vectors(spark, small_dir).collect()
    assert Counter((r["ID"], r["label"], tuple(r["numeric"]), tuple(r["categorical"])) for r in got) == expected


def test_new_applicants_are_cleaned_by_what_training_kept(spark, small_dir, cleaned):
    _, ranks = cleaned
    raw = Counter()
    arrived = spark.read.parquet(f"{small_dir}/applicant_score.parquet").select("ID", "VAR_0001", "VAR_0002").collect()
    for r in arrived:
        for v in ("VAR_0001", "VAR_0002"):
            value, kept = r[v] or "", ranks[f"STR_{v}"]
            capped = "infrequent-value" in kept
            raw[r["ID"], f"STR_{v}", value if value in kept or not capped else "infrequent-value"] += 1
    got = applicants.clean_new_applicants(spark, small_dir).where("column IN ('STR_VAR_0001', 'STR_VAR_0002')").collect()
    assert Counter((r["ID"], r["column"], r["text"]) for r in got) == raw
    assert any(text == "infrequent-value" for _, _, text in raw)


def test_reduced_logistic_model_matches_numpy(spark, small_dir):
    data, _ = modeling.split_vectors(spark, small_dir)
    rows = data.select("split", "label", vector_to_array("features").alias("x")).toPandas()
    x, y, split = np.vstack(rows["x"]), rows["label"].to_numpy(), rows["split"].to_numpy()
    train = split == "training"
    axes = np.linalg.eigh(np.cov(x[train], rowvar=False))[1][:, ::-1][:, :5]
    z = x @ axes
    z = np.column_stack([np.ones(len(z)), (z - z[train].mean(0)) / z[train].std(0)])
    w = np.zeros(6)
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-z[train] @ w))
        w += np.linalg.solve((z[train] * (p * (1 - p))[:, None]).T @ z[train], z[train].T @ (y[train] - p))
    got = {r["segment"]: (r["rows"], r["auc"]) for r in modeling.train_pca_logistic(spark, small_dir).collect()}
    for segment in ("test", "validation"):
        score, label = (z @ w)[split == segment], y[split == segment]
        ones, zeros = score[label == 1][:, None], score[label == 0]
        auc = ((ones > zeros) + 0.5 * (ones == zeros)).mean()
        assert got[segment] == (len(label), pytest.approx(auc, abs=2e-3))
