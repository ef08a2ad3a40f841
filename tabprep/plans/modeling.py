"""Model jobs over stored feature rows: split, fit, save, score and grade.

Every job splits the rows 60/20/20 by a hash of the seed and ``row_id``
before anything is fitted, fits on the training rows only, saves the fitted
model under the session's checkpoint folder, and reports the two held-out
sets.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators import calibration, evaluation, features, models, sampling
from tabprep.plans.features import FEATURES, LISTS, SEED, slot_arities
from tabprep.session import materialize, per_core, work_dir
from tabprep.sources.tables import read_table

HELD_OUT = ("test", "validation")
MODEL_NAMES = ("gbt", "random_forest", "svm", "pca_svm", "pca_gbt", "pca_logistic")


def split_vectors(spark: SparkSession, folder: str, seed: int = SEED) -> tuple[DataFrame, list[int]]:
    """Feature rows with nominal-slot ``features`` and their split, plus the slot arities."""
    rows = read_table(spark, folder, FEATURES)
    slots = slot_arities(read_table(spark, folder, LISTS, spread=False))
    arities = [a for _, a in slots]
    vec = features.assemble(rows, "numeric", "categorical", arities, names=[v for v, _ in slots])
    return sampling.split_dataset(vec, "row_id", seed).select("row_id", "label", "features", "split"), arities


def held_out_auc(scored: DataFrame) -> DataFrame:
    """(segment, rows, auc) of scored held-out rows."""
    auc = evaluation.roc_auc(scored, ["segment"])
    return auc.select("segment", (F.col("positives") + F.col("negatives")).alias("rows"), "auc").orderBy("segment")


def fit_and_report(spark: SparkSession, folder: str, kind: str, seed: int = SEED) -> DataFrame:
    """Fit one model on the training split, save and reload it, and report held-out AUC."""
    data, arities = split_vectors(spark, folder, seed)
    train = data.filter(F.col("split") == "training")
    estimator = models.build(kind, arities, seed=seed)
    fitted = Pipeline(stages=[estimator]).fit(train)
    path = work_dir(spark, f"model-{kind}")
    fitted.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    held = data.filter(F.col("split").isin(*HELD_OUT))
    scored = models.scored(reloaded, held, kind, ["row_id", "label", F.col("split").alias("segment")])
    return held_out_auc(scored)


def train_gbt(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees, 100 rounds of depth 8, nominal categorical slots."""
    return fit_and_report(spark, folder, "gbt")


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest of 250 Gini trees of depth 8, scored by class-1 probability."""
    return fit_and_report(spark, folder, "random_forest")


def train_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Linear SVM with intercept, L2 0.01, up to 500 iterations, scored by its raw margin."""
    return fit_and_report(spark, folder, "svm")


def train_pca_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Five principal components of the unscaled vector, then a linear SVM."""
    return fit_and_report(spark, folder, "pca_svm")


def train_pca_gbt(spark: SparkSession, folder: str) -> DataFrame:
    """Five principal components, then boosted trees of depth 5 with continuous features."""
    return fit_and_report(spark, folder, "pca_gbt")


def train_pca_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Five principal components, then logistic regression."""
    return fit_and_report(spark, folder, "pca_logistic")


def score_model(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """(row_id, segment, score, label) of held-out rows, scored by a saved and reloaded boosted-tree model."""
    data, arities = split_vectors(spark, folder, seed)
    fitted = Pipeline(stages=[models.gbt(arities, seed=seed)]).fit(data.filter(F.col("split") == "training"))
    path = work_dir(spark, "model-gbt")
    fitted.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    held = data.filter(F.col("split").isin(*HELD_OUT))
    return models.scored(reloaded, held, "gbt", ["row_id", F.col("split").alias("segment"), "label"]).select(
        "row_id", "segment", "score", "label"
    )


def reduced_numeric_stages(numeric_width: int, total_width: int, k: int) -> list:
    """Stages that replace the numeric slots by ``k`` components of their scaled values."""
    numeric = list(range(numeric_width))
    categorical = list(range(numeric_width, total_width))
    stages = [
        VectorSlicer(inputCol="features", outputCol="num_part", indices=numeric),
        models.scaler("num_part", "num_scaled"),
        PCA(k=k, inputCol="num_scaled", outputCol="num_pca"),
    ]
    if categorical:
        stages.append(VectorSlicer(inputCol="features", outputCol="cat_part", indices=categorical))
        stages.append(VectorAssembler(inputCols=["num_pca", "cat_part"], outputCol="reduced"))
    else:
        stages.append(VectorAssembler(inputCols=["num_pca"], outputCol="reduced"))
    return stages


def train_and_evaluate(spark: SparkSession, folder: str, k: int = 0, seed: int = SEED) -> DataFrame:
    """(segment, rows, auc, grade) of boosted trees on the stored feature rows.

    With ``k > 0`` the numeric slots are first scaled and projected on ``k``
    components, fitted on the training rows only.
    """
    data, arities = split_vectors(spark, folder, seed)
    train = data.filter(F.col("split") == "training")
    if k > 0:
        width = len(data.schema["features"].metadata["ml_attr"]["attrs"].get("numeric", []))
        stages = reduced_numeric_stages(width, width + len(arities), k)
        stages.append(models.gbt(arities, seed=seed, features="reduced"))
    else:
        stages = [models.gbt(arities, seed=seed)]
    fitted = Pipeline(stages=stages).fit(train)
    path = work_dir(spark, "model-train-and-evaluate")
    fitted.write().overwrite().save(path)
    held = data.filter(F.col("split").isin(*HELD_OUT))
    scored = models.scored(PipelineModel.load(path), held, "gbt", ["row_id", "label", F.col("split").alias("segment")])
    return held_out_auc(scored).withColumn("grade", evaluation.auc_grade(F.col("auc")))


def compare_models(spark: SparkSession, folder: str, names: Sequence[str] = MODEL_NAMES, seed: int = SEED) -> DataFrame:
    """(model, segment, rows, auc, grade) of every classifier on one shared split; the table is also written."""
    data, arities = split_vectors(spark, folder, seed)
    data = per_core(data).persist()
    train = data.filter(F.col("split") == "training")
    held = data.filter(F.col("split").isin(*HELD_OUT))
    root = work_dir(spark, "compare-models")
    parts = []
    for kind in names:
        fitted = Pipeline(stages=[models.build(kind, arities, seed=seed)]).fit(train)
        fitted.write().overwrite().save(f"{root}/{kind}")
        scored = models.scored(fitted, held, kind, ["label", F.col("split").alias("segment")])
        parts.append(scored.withColumn("model", F.lit(kind)))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    auc = evaluation.roc_auc(union, ["model", "segment"])
    table = auc.select(
        "model",
        "segment",
        (F.col("positives") + F.col("negatives")).alias("rows"),
        "auc",
        evaluation.auc_grade(F.col("auc")).alias("grade"),
    )
    table.write.mode("overwrite").parquet(f"{root}/comparison")
    data.unpersist()
    return spark.read.parquet(f"{root}/comparison")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """(model, segment, positives, negatives, auc) of the stored held-out scores."""
    return evaluation.roc_auc(read_table(spark, folder, "model_scores"), ["model", "segment"])


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """(model, row_id, score, probability) of the test rows, by what the validation rows of each model show."""
    rows = read_table(spark, folder, "model_scores").where(calibration.usable(F.col("score"), F.col("label")))
    rows = materialize(rows)
    fitted, test = rows.where("segment = 'validation'"), rows.where("segment = 'test'").select("model", "row_id", "score")
    out = test.withColumn("probability", F.lit(None).cast("double")).limit(0)
    for r in fitted.select("model").distinct().orderBy("model").collect():
        mine = F.col("model") == r["model"]
        out = out.union(calibration.calibrated(fitted.where(mine), test.where(mine)))
    return out


def auc_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """(model, segment, auc, standard_error, lower, upper): held-out AUC with its 95% interval."""
    return evaluation.auc_intervals(read_table(spark, folder, "model_scores"), ["model", "segment"])


def auc_grade(spark: SparkSession, folder: str) -> DataFrame:
    """(model, segment, auc, grade) of the stored held-out scores."""
    auc = evaluation.roc_auc(read_table(spark, folder, "model_scores"), ["model", "segment"])
    return auc.select("model", "segment", "auc", evaluation.auc_grade(F.col("auc")).alias("grade"))


def response_gains(spark: SparkSession, folder: str) -> DataFrame:
    """(model, segment, depth, contacted, reached, lift) of the stored held-out scores."""
    return evaluation.response_gains(read_table(spark, folder, "model_scores"), ["model", "segment"])


def tune_gbt(
    spark: SparkSession, folder: str, depths: Sequence[int] = (4, 8), leaves: Sequence[int] = (1, 20), rounds: int = 100, seed: int = SEED
) -> DataFrame:
    """(depth, min_leaf_rows, validation_auc, chosen, test_auc) of boosted trees of each depth and leaf size.

    The model with the best validation AUC is chosen (ties: smaller depth,
    then larger leaves), saved, and measured on the test rows, which have no
    part in the choice.  Candidates are fitted side by side, as the trees of one
    fit rarely fill a cluster.
    """
    data, arities = split_vectors(spark, folder, seed)
    root = work_dir(spark, "tune-gbt")
    data.write.parquet(f"{root}/rows")
    data = spark.read.parquet(f"{root}/rows")
    train = per_core(data.filter(F.col("split") == "training"))

    def fit(candidate: tuple[int, int]) -> PipelineModel:
        depth, leaf = candidate
        return Pipeline(stages=[models.gbt(arities, rounds, depth, seed, min_leaf=leaf)]).fit(train)

    def auc(model: PipelineModel, segment: str) -> float | None:
        rows = data.filter(F.col("split") == segment)
        scored = models.scored(model, rows, "gbt", ["label", F.col("split").alias("segment")])
        found = held_out_auc(scored).first()
        return found["auc"] if found else None

    candidates = [(d, leaf) for d in depths for leaf in leaves]
    with ThreadPoolExecutor(len(candidates)) as pool:
        fitted = list(pool.map(inheritable_thread_target(spark)(fit), candidates))
    measured = [auc(m, "validation") for m in fitted]

    def merit(i: int) -> tuple[float, int, int]:
        depth, leaf = candidates[i]
        return (-1.0 if measured[i] is None else measured[i], -depth, leaf)

    best = max(range(len(candidates)), key=merit)
    fitted[best].write().save(f"{root}/model")
    test = auc(PipelineModel.load(f"{root}/model"), "test")
    rows = [(*c, measured[i], i == best, test if i == best else None) for i, c in enumerate(candidates)]
    return spark.createDataFrame(
        rows, "depth int, min_leaf_rows int, validation_auc double, chosen boolean, test_auc double"
    )
