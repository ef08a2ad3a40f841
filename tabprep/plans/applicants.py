"""Jobs from the raw applicant export to features, models and scores.

The preparation is a ``PipelineModel`` of three stages - the fitted
cleaning, the category indexer and the feature assembler - so it can be
saved with the classifier and applied unchanged to new applicants, in batch
or as a stream.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.text import quote_name
from tabprep.operators import clean, encode, evaluation, features, models, profile, quality, sampling
from tabprep.operators.columns import melt, variable_columns
from tabprep.plans.cleaning import long_cleaned, typed_variables
from tabprep.session import per_core, work_dir
from tabprep.sources.catalog import CountStore, TypeCatalog, dataset_key
from tabprep.sources.tables import read_table, table_path

TRAIN = "applicant_train"
SCORE = "applicant_score"
SEED = 42
HELD_OUT = ("test", "validation")

log = logging.getLogger(__name__)


class RejectedLabels(ValueError):
    """Raised when training rows carry unusable labels; they are written to a quarantine table first."""


def check_labels(df: DataFrame, quarantine: str) -> None:
    """Write rows with unusable labels to ``quarantine`` and stop when there are any."""
    bad = quality.label_problems(df)
    if bad.limit(1).count() > 0:
        bad.write.mode("overwrite").parquet(quarantine)
        raise RejectedLabels(f"rows with unusable labels were written to {quarantine}")


def fit_preparation(df: DataFrame, types: dict[str, str] | None = None, vc: DataFrame | None = None) -> PipelineModel:
    """Fit cleaning, indexing and assembly on a raw training table.

    The table is read once, to count its values.  Counts given as ``vc`` may be older than the
    table, so its cleaned categories are then counted anew.
    """
    counts = profile.value_counts(df).persist() if vc is None else None
    spec = clean.fit_cleaning(df, types=types, vc=vc if counts is None else counts)
    cleaner = clean.AutoCleanModel(spec=spec.to_json())
    cleaned = cleaner.transform(df)
    str_cols = [c for c in cleaned.columns if c.startswith("STR_")]
    dec_cols = [c for c in cleaned.columns if c.startswith("DEC_")]
    indexing = encode.CategoryIndexer(inputCols=str_cols, outputCols=[f"I{c}" for c in str_cols])
    if counts is None:
        indexer = indexing.fit(cleaned)
    else:
        categories = spec.category_counts(counts)
        copied = [c for c in str_cols if c in df.columns]
        if copied:
            categories = categories.union(profile.value_counts(df, copied))
        indexer = indexing.fit_counts(categories)
        counts.unpersist()
    assembler = features.FeatureAssembler(
        numericCols=dec_cols, categoricalCols=[f"I{c}" for c in str_cols], arities=indexer.arities()
    )
    return PipelineModel(stages=[cleaner, indexer, assembler])


def preparation_arities(prep: PipelineModel) -> list[int]:
    return prep.stages[2].getOrDefault("arities")


def feature_arrays(prepared: DataFrame, prep: PipelineModel) -> DataFrame:
    """(ID, label, numeric, categorical) from the assembled table."""
    asm = prep.stages[2]
    num = asm.getOrDefault("numericCols")
    cat = asm.getOrDefault("categoricalCols")
    return prepared.select(
        "ID",
        "label",
        features.numeric_array(num).alias("numeric"),
        features.index_array(cat).alias("categorical", metadata=features.array_metadata(asm.getOrDefault("arities"), cat)),
    )


def index_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    """(ID, column, value): the frequency index of every cleaned STR_ column, as ISTR_<column>."""
    df = read_table(spark, folder, TRAIN)
    spec = clean.fit_cleaning(df)
    cleaned = spec.apply(df)
    str_cols = [c for c in cleaned.columns if c.startswith("STR_")]
    model = encode.CategoryIndexer(inputCols=str_cols, outputCols=[f"I{c}" for c in str_cols]).fit(cleaned)
    out = model.transform(cleaned)
    return melt(out, [f"I{c}" for c in str_cols], keep=["ID"], name="column", value="value", as_string=False)


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """(ID, label, numeric, categorical) of every raw training row."""
    df = read_table(spark, folder, TRAIN)
    prep = fit_preparation(df)
    return feature_arrays(prep.transform(df), prep)


def numeric_labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    """(ID, label, features): the label and every integer or double variable as one array, NULL read as 0."""
    df = read_table(spark, folder, TRAIN)
    types = typed_variables(df)
    numeric = [v for v in variable_columns(df) if types.get(v) in clean.NUMERIC_TYPES]
    return df.select(
        "ID",
        features.label_value("target").alias("label"),
        F.array(*[F.coalesce(clean.cast_numeric(v), F.lit(0.0)) for v in numeric]).cast("array<double>").alias("features"),
    )


def category_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """(variable, value, idx, n) of every raw string variable, written as a table and read back."""
    df = read_table(spark, folder, TRAIN)
    vc = profile.value_counts(df).persist()
    types = typed_variables(df, vc)
    strings = [v for v in variable_columns(df) if types.get(v) == "string"]
    ranked = encode.ranked_labels(vc.filter(F.col("variable").isin(*strings)))
    path = work_dir(spark, "category-dictionary")
    ranked.write.mode("overwrite").parquet(path)
    vc.unpersist()
    return spark.read.parquet(path)


def validate_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(ID, target, reason) of training rows with unusable labels, also written to a quarantine table."""
    df = read_table(spark, folder, TRAIN)
    path = work_dir(spark, "quarantine")
    quality.label_problems(df).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """IDs sent more than once, with copies, distinct versions and the columns that differ."""
    return quality.duplicate_ids(read_table(spark, folder, TRAIN))


def clean_new_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """New applicants cleaned with the cleaning fitted on the training table, as (ID, column, number, text)."""
    train = read_table(spark, folder, TRAIN)
    spec = clean.fit_cleaning(train)
    cleaned = spec.apply(read_table(spark, folder, SCORE))
    return long_cleaned(cleaned, spec, with_target=False)


def prepare(
    spark: SparkSession,
    df: DataFrame,
    out: str,
    key: str | None = None,
    type_paths: tuple[str, ...] = (),
    count_paths: tuple[str, ...] = (),
) -> tuple[PipelineModel, DataFrame]:
    """Prepare a raw training table under the run folder ``out``.

    Steps, each skipped on a rerun once its output is complete: check labels
    (rejects go to ``out/quarantine``); resolve types through the type
    catalog and counts through the count store (both under ``out``, reading
    ``type_paths`` and ``count_paths`` as earlier snapshots); fit and save the
    preparation; write the feature table; save label counts by name and by
    position.
    """
    from tabprep.sources import stores

    check_labels(df, f"{out}/quarantine")
    variables = variable_columns(df)
    prep_path = f"{out}/preparation"
    prep = stores.load_pipeline_or_none(prep_path)
    if prep is None:
        if key is not None:
            vc = CountStore(spark, f"{out}/counts", count_paths).counts(df, key, variables).drop("dataset_key")
            types_df = TypeCatalog(spark, f"{out}/types", type_paths).resolve(df, key, variables, vc=vc)
            types = {r["variable"]: r["data_type"] for r in types_df.collect()}
            prep = fit_preparation(df, types=types, vc=vc)
        else:
            prep = fit_preparation(df)
        prep.write().overwrite().save(prep_path)
    table_path_out = f"{out}/features"
    if not stores.is_complete(spark, table_path_out):
        arrays = feature_arrays(prep.transform(df), prep)
        arrays.write.mode("overwrite").parquet(table_path_out)
    asm = prep.stages[2]
    names = asm.getOrDefault("categoricalCols")
    counts = spark.createDataFrame(
        [(i, n[1:] if n.startswith("I") else n, a - 1) for i, (n, a) in enumerate(zip(names, asm.getOrDefault("arities")))],
        "position int, variable string, n_labels int",
    )
    stores.save_and_reload_label_counts(counts, f"{out}/label_counts").count()
    return prep, spark.read.parquet(table_path_out)


def prepare_features(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """(ID, label, numeric, categorical) of the raw training table, reusing stored types and counts.

    A call with the ``out`` of an earlier one goes on where that one stopped;
    without it each call starts in a new work folder.
    """
    df = read_table(spark, folder, TRAIN)
    out = out or work_dir(spark, "prepare-features")
    key = dataset_key(TRAIN, 1.0, 0)
    _, table = prepare(
        spark,
        df,
        out,
        key=key,
        type_paths=(table_path(folder, "type_catalog"),),
        count_paths=(table_path(folder, "count_cache"),),
    )
    return table


def training_split(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Split raw rows 60/20/20 by a hash of the seed and the applicant ID (copies stay together)."""
    return sampling.split_dataset(df, "ID", seed)


def fit_and_score_model(spark: SparkSession, df: DataFrame, out: str, seed: int = SEED) -> tuple[PipelineModel, DataFrame]:
    """Fit preparation and boosted trees on the training split; save them as one model.

    Returns the reloaded model and the held-out rows scored by it.
    """
    split = training_split(df, seed)
    check_labels(df, f"{out}/quarantine")
    prep = fit_preparation(split.filter(F.col("split") == "training").drop("split"))
    # All rows are prepared at once: reading and cleaning the wide table costs far more than its stored vectors.
    prep.transform(split).select("ID", "split", "label", "features").write.mode("overwrite").parquet(f"{out}/features")
    table = spark.read.parquet(f"{out}/features")
    train = per_core(table.filter(F.col("split") == "training").drop("split"))
    booster = models.gbt(preparation_arities(prep), seed=seed).fit(train)
    full = PipelineModel(stages=[*prep.stages, booster])
    full.write().overwrite().save(f"{out}/model")
    reloaded = PipelineModel.load(f"{out}/model")
    held = table.filter(F.col("split").isin(*HELD_OUT))
    scored = reloaded.stages[-1].transform(held).select(
        F.col("split").alias("segment"), "label", models.score_column("gbt").alias("score")
    )
    # Written first: the metrics read the scores several times, and each read would run all trees again.
    scored.write.mode("overwrite").parquet(f"{out}/scored")
    return reloaded, spark.read.parquet(f"{out}/scored")


def raw_to_grade(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """(segment, rows, auc, grade) of boosted trees fitted from the raw export in one call."""
    df = read_table(spark, folder, TRAIN)
    out = work_dir(spark, "raw-to-grade")
    _, scored = fit_and_score_model(spark, df, out, seed)
    auc = evaluation.roc_auc(scored, ["segment"])
    return auc.select(
        "segment",
        (F.col("positives") + F.col("negatives")).alias("rows"),
        "auc",
        evaluation.auc_grade(F.col("auc")).alias("grade"),
    ).orderBy("segment")


def fit_scoring_model(spark: SparkSession, folder: str, out: str, seed: int = SEED) -> str:
    """Fit and save the applicant scoring model under ``out``; returns the model path.

    The test-set AUC of the fit is written to ``out/metrics``.
    """
    df = read_table(spark, folder, TRAIN)
    _, scored = fit_and_score_model(spark, df, out, seed)
    metrics = evaluation.roc_auc(scored, ["segment"])
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    for r in spark.read.parquet(f"{out}/metrics").collect():
        log.info("held-out %s AUC %s", r["segment"], r["auc"])
    return f"{out}/model"


def score_applicants(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(ID, score): the fitted probability that the applicant responds."""
    return model.transform(rows).select("ID", models.score_column("gbt").alias("score"))


def score_new_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """(ID, score) of every new applicant under the saved and reloaded fit."""
    out = work_dir(spark, "score-new-applicants")
    path = fit_scoring_model(spark, folder, out)
    return score_applicants(PipelineModel.load(path), read_table(spark, folder, SCORE))
