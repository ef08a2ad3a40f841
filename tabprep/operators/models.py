"""Binary classifiers on a ``features`` vector and their continuous scores.

Trees read nominal slots from the vector's metadata; the bin count must
cover the largest arity.  Scores are always continuous: probability of
label 1 for trees and logistic regression, the raw margin for the SVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.operators.features import categorical_arities


def bins_for(arities: Sequence[int], floor: int = 32) -> int:
    """Enough bins for every nominal slot."""
    return max([floor, *[int(a) for a in arities]])


# Fewest training rows a boosted-tree leaf may hold.  Deep trees with
# single-row leaves memorise small training sets; this floor keeps depth-8
# trees general without limiting rounds or depth.
MIN_LEAF_ROWS = 20


def gbt(
    arities: Sequence[int] = (),
    rounds: int = 100,
    depth: int = 8,
    seed: int = 42,
    features: str = "features",
    min_leaf: int = MIN_LEAF_ROWS,
) -> GBTClassifier:
    return GBTClassifier(
        featuresCol=features,
        labelCol="label",
        maxIter=rounds,
        maxDepth=depth,
        maxBins=bins_for(arities),
        minInstancesPerNode=min_leaf,
        seed=seed,
    )


def random_forest(arities: Sequence[int] = (), trees: int = 250, depth: int = 8, seed: int = 42) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=trees,
        maxDepth=depth,
        impurity="gini",
        featureSubsetStrategy="auto",
        maxBins=bins_for(arities),
        seed=seed,
    )


def svm(iterations: int = 500, reg: float = 0.01, features: str = "features") -> LinearSVC:
    return LinearSVC(featuresCol=features, labelCol="label", maxIter=iterations, regParam=reg, fitIntercept=True)


def logistic(features: str = "features") -> LogisticRegression:
    return LogisticRegression(featuresCol=features, labelCol="label", fitIntercept=True)


def pca_then(model, k: int = 5) -> Pipeline:
    """Project ``features`` on ``k`` principal components, then fit ``model`` on them."""
    model.setFeaturesCol("pca")
    return Pipeline(stages=[PCA(k=k, inputCol="features", outputCol="pca"), model])


def scaler(input_col: str, output_col: str) -> StandardScaler:
    """Unit sample deviation per slot, no centring; a constant slot becomes 0."""
    return StandardScaler(inputCol=input_col, outputCol=output_col, withStd=True, withMean=False)


def score_column(kind: str) -> Column:
    """The continuous score: class-1 probability, or the raw margin for margin models."""
    if kind in ("svm", "pca_svm"):
        return vector_to_array(F.col("rawPrediction"))[1]
    return vector_to_array(F.col("probability"))[1]


def build(kind: str, arities: Sequence[int], seed: int = 42, k: int = 5):
    """The estimator for a model name."""
    if kind == "gbt":
        return gbt(arities, seed=seed)
    if kind == "random_forest":
        return random_forest(arities, seed=seed)
    if kind == "svm":
        return svm()
    if kind == "pca_svm":
        return pca_then(svm(), k)
    if kind == "pca_gbt":
        return pca_then(gbt((), rounds=100, depth=5, seed=seed), k)
    if kind == "pca_logistic":
        return pca_then(logistic(), k)
    raise ValueError(f"unknown model {kind!r}")


def scored(model, df: DataFrame, kind: str, keep: Sequence[str]) -> DataFrame:
    """(keep..., score) of ``df`` under a fitted model."""
    return model.transform(df).select(*keep, score_column(kind).alias("score"))
