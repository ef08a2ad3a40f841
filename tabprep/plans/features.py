"""Jobs over stored feature rows and saved category lists."""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators import encode, features, models, sampling
from tabprep.session import materialize, work_dir
from tabprep.sources import stores
from tabprep.sources.tables import read_table
from tabprep.sources.versions import VersionedTable

FEATURES = "feature_rows"
LISTS = "category_lists"
SCORE = "applicant_score"
SEED = 42


def slot_arities(lists: DataFrame) -> list[tuple[str, int]]:
    """(variable, label count + 1) of every saved list, in position order (a small table)."""
    return [(r["variable"], r["arity"]) for r in lists.select("variable", (F.size("labels") + 1).alias("arity"), "position").orderBy("position").collect()]


def vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows with a ``features`` vector whose categorical slots are nominal."""
    rows = read_table(spark, folder, FEATURES)
    slots = slot_arities(read_table(spark, folder, LISTS, spread=False))
    return features.assemble(rows, "numeric", "categorical", [a for _, a in slots], names=[v for v, _ in slots])


def widths(rows: DataFrame) -> tuple[int, int]:
    """The numbers of numeric and categorical slots, as the first row has them; 0 in an empty table."""
    first = rows.select(F.size("numeric"), F.size("categorical")).first()
    return tuple(first) if first else (0, 0)


def concat_features(spark: SparkSession, folder: str) -> DataFrame:
    """(row_id, label, features): numeric then categorical slots; a row of another width fails the job."""
    rows = read_table(spark, folder, FEATURES)
    a, b = widths(rows)
    ok = (F.size("numeric") == a) & (F.size("categorical") == b)
    joined = F.when(ok, F.concat("numeric", "categorical")).otherwise(F.raise_error(F.lit("feature arrays of unexpected width")))
    return rows.select("row_id", "label", joined.alias("features"))


def categorical_slots(spark: SparkSession, folder: str) -> DataFrame:
    """(slot, variable, arity): slot = numeric width + list position; arity counts the unseen value."""
    width, _ = widths(read_table(spark, folder, FEATURES, spread=False))
    lists = read_table(spark, folder, LISTS, spread=False)
    return lists.select(
        (F.lit(int(width)) + F.col("position")).cast("int").alias("slot"),
        "variable",
        (F.size("labels") + 1).cast("int").alias("arity"),
    ).orderBy("slot")


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """(row_id, scaled): numeric slots divided by their sample deviation, not centred."""
    rows = read_table(spark, folder, FEATURES).select("row_id", array_to_vector("numeric").alias("v"))
    model = models.scaler("v", "s").fit(rows)
    return model.transform(rows).select("row_id", vector_to_array("s").alias("scaled"))


def pca_project(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """(row_id, projected): uncentred numeric vector times the top ``k`` principal axes."""
    rows = read_table(spark, folder, FEATURES).select("row_id", array_to_vector("numeric").alias("v"))
    model = PCA(k=k, inputCol="v", outputCol="p").fit(rows)
    return model.transform(rows).select("row_id", vector_to_array("p").alias("projected"))


def split_dataset(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """(row_id, split): training, test or validation, 60/20/20 by a hash of seed and row_id."""
    rows = read_table(spark, folder, FEATURES).select("row_id")
    return sampling.split_dataset(rows, "row_id", seed)


def feature_table_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature rows with nominal slot metadata, replacing any table there, and read them back."""
    rows = read_table(spark, folder, FEATURES)
    slots = slot_arities(read_table(spark, folder, LISTS, spread=False))
    path = work_dir(spark, "feature-table")
    stores.write_feature_table(rows, path, [a for _, a in slots], [v for v, _ in slots])
    return stores.read_feature_table(spark, path)


def label_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    """(position, variable, n_labels) of the saved lists, as read back after saving by name and by position."""
    counts = encode.label_counts(read_table(spark, folder, LISTS, spread=False))
    return stores.save_and_reload_label_counts(counts, work_dir(spark, "label-counts"))


def apply_category_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """(ID, position, variable, value, idx) of every new applicant under every saved list."""
    rows = read_table(spark, folder, SCORE)
    lists = read_table(spark, folder, LISTS, spread=False)
    return encode.apply_category_lists(rows, lists).drop("unseen")


def unseen_category_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved list, the share of new applicants whose value is not among its labels."""
    rows = read_table(spark, folder, SCORE)
    lists = read_table(spark, folder, LISTS, spread=False)
    return encode.unseen_rates(rows, lists)


def extend_category_dictionary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """(position, variable, value, idx, added): the saved dictionary with the new applicants' unseen values.

    The saved lists are the first version of the dictionary under ``out``.  New values make a
    further version in which no index has moved, so rows indexed before stay valid; without
    any, the newest version stays.
    """
    dictionary = VersionedTable(spark, out or work_dir(spark, "category-dictionary"))
    if dictionary.read() is None:
        dictionary.write(encode.dictionary_entries(read_table(spark, folder, LISTS, spread=False)))
    entries = dictionary.read()
    new = materialize(encode.new_entries(entries, read_table(spark, folder, SCORE)))
    if not new.isEmpty():
        dictionary.write(entries.unionByName(new))
    return dictionary.read()
