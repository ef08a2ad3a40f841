"""Calibrated probabilities against pooling done by hand."""

import random

import numpy as np
import pandas as pd
import pytest

from tabprep.operators.calibration import calibrated
from tabprep.plans import modeling


def pooled(scores, labels):
    """The distinct scores and their non-decreasing values: neighbours that fall are pooled until none does."""
    at = sorted(set(scores))
    blocks = [[[y for s, y in zip(scores, labels) if s == x], 1] for x in at]
    i = 0
    while i < len(blocks) - 1:
        if np.mean(blocks[i][0]) >= np.mean(blocks[i + 1][0]):
            after = blocks.pop(i + 1)
            blocks[i] = [blocks[i][0] + after[0], blocks[i][1] + after[1]]
            i = max(i - 1, 0)
        else:
            i += 1
    return at, [float(np.mean(y)) for y, n in blocks for _ in range(n)]


@pytest.mark.parametrize(("digits", "factor"), [(1, 1.0), (3, 1000.0), (0, 1.0)])
def test_probabilities_match_pooling_by_hand(spark, digits, factor):
    rng = random.Random(digits)
    rows = [(round(rng.random(), digits) * factor, float(rng.random() < 0.4)) for _ in range(300)]
    new = [(x * factor / 50,) for x in range(-5, 60)]
    at, values = pooled(*zip(*rows))
    got = calibrated(spark.createDataFrame(rows, "score double, label double"), spark.createDataFrame(new, "score double")).collect()
    np.testing.assert_allclose([r["probability"] for r in got], np.interp([r["score"] for r in got], at, values), atol=1e-9)


def test_every_model_is_calibrated_by_its_validation_rows(spark, small_dir):
    stored = pd.read_parquet(f"{small_dir}/model_scores.parquet")
    stored = stored[np.isfinite(stored["score"])]
    expected = {}
    for name, rows in stored.groupby("model"):
        fit, test = rows[rows.segment == "validation"], rows[rows.segment == "test"]
        values = np.interp(test.score, *pooled(list(fit.score), list(fit.label)))
        expected |= {(name, i): v for i, v in zip(test.row_id, values)}
    got = {(r["model"], r["row_id"]): r["probability"] for r in modeling.calibrate_scores(spark, small_dir).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], abs=1e-9) for k in got)
