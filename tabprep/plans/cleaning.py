"""Cleaning jobs over the raw applicant export.

Each job infers the variable types of ``applicant_train`` from its value
counts, then cleans in one projection and returns the cleaned values in long
form: one row per input row and output column, keyed by ``ID``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators import clean, inference, profile
from tabprep.operators.columns import in_groups, melt, melt_records, variable_columns
from tabprep.session import materialize, work_dir
from tabprep.sources.tables import read_table
from tabprep.sources.lookup import lookup_join

TRAIN = "applicant_train"


def typed_variables(df: DataFrame, vc: DataFrame | None = None) -> dict[str, str]:
    """Inferred type per variable (a small driver-side map, one entry per column)."""
    vc = profile.value_counts(df) if vc is None else vc
    return {r["variable"]: r["data_type"] for r in inference.infer_column_types(vc).collect()}


def _of_type(df: DataFrame, types: dict[str, str], kinds) -> list[str]:
    return [v for v in variable_columns(df) if types.get(v) in kinds]


def _long_numbers(wide: DataFrame, out_cols: list[str]) -> DataFrame:
    return melt(wide, out_cols, keep=["ID"], name="column", value="value", as_string=False)


def _numeric_stats(vc: DataFrame, numeric: list[str]) -> dict:
    if not numeric:
        return {}
    vc = vc.filter(F.col("variable").isin(*numeric))
    return {r["variable"]: r for r in clean.numeric_stats(vc).collect()}


def _numeric_setup(df: DataFrame) -> tuple[list[str], dict]:
    """Numeric variables and their statistics, from one value-count pass kept in memory meanwhile."""
    vc = profile.value_counts(df).persist()
    try:
        numeric = _of_type(df, typed_variables(df, vc), clean.NUMERIC_TYPES)
        return numeric, _numeric_stats(vc, numeric)
    finally:
        vc.unpersist()


def cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """DEC_ value of every integer or double variable; missing and odd text become NULL."""
    df = read_table(spark, folder, TRAIN)
    numeric = _of_type(df, typed_variables(df), clean.NUMERIC_TYPES)
    wide = df.select("ID", *[clean.cast_numeric(v).alias(f"DEC_{v}") for v in numeric])
    return _long_numbers(wide, [f"DEC_{v}" for v in numeric])


def replace_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """DEC_ value with a sentinel maximum replaced by the runner-up in flagged variables."""
    df = read_table(spark, folder, TRAIN)
    numeric, stats = _numeric_setup(df)
    cols = []
    for v in numeric:
        s = stats.get(v)
        mx, second = (s["max"], s["second"]) if s is not None else (None, None)
        flagged = mx is not None and mx > 1_000_000 and mx > 10 * second
        cols.append(clean.replace_sentinel(v, mx if flagged else None, second).alias(f"DEC_{v}"))
    wide = df.select("ID", *cols)
    return _long_numbers(wide, [f"DEC_{v}" for v in numeric])


def nullify_value(spark: SparkSession, folder: str, variable: str = "VAR_0011", code: str = "null") -> DataFrame:
    """The variable read as numbers with the text ``code`` treated as missing."""
    df = read_table(spark, folder, TRAIN, spread=False)
    return df.select("ID", clean.nullify_value(variable, code).alias(f"DEC_{variable}"))


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """DEC_ value with rows lacking a number filled by the variable mean."""
    df = read_table(spark, folder, TRAIN)
    numeric, stats = _numeric_setup(df)
    cols = [clean.impute_mean(v, stats[v]["mean"] if v in stats else None).alias(f"DEC_{v}") for v in numeric]
    return _long_numbers(df.select("ID", *cols), [f"DEC_{v}" for v in numeric])


def impute_gaussian(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """DEC_ value with rows lacking a number filled by seeded normal draws (mean, population deviation)."""
    df = read_table(spark, folder, TRAIN)
    numeric, stats = _numeric_setup(df)
    cols = []
    for v in numeric:
        s = stats.get(v)
        cols.append(
            clean.impute_gaussian(v, s["mean"] if s else None, s["stddev"] if s else None, seed, v, F.col("ID")).alias(
                f"DEC_{v}"
            )
        )
    return _long_numbers(df.select("ID", *cols), [f"DEC_{v}" for v in numeric])


def bucket_by_mean(spark: SparkSession, folder: str) -> DataFrame:
    """STR_<name>_VAL: 'missing', '<=m' or '>m' against the variable mean."""
    df = read_table(spark, folder, TRAIN)
    numeric, stats = _numeric_setup(df)
    cols = [clean.bucket_by_mean(v, stats[v]["mean"] if v in stats else None).alias(f"STR_{v}_VAL") for v in numeric]
    return melt(df.select("ID", *cols), [f"STR_{v}_VAL" for v in numeric], keep=["ID"], name="column")


def extract_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month letters, day and hour of every date variable."""
    df = read_table(spark, folder, TRAIN)
    dates = _of_type(df, typed_variables(df), ("date",))
    cols = []
    for v in dates:
        cols.extend(clean.date_columns(v, v))
    wide = df.select("ID", *cols)
    records = [
        (v, [f"DEC_{v}_DATE_YEAR", f"STR_{v}_DATE_MONTH", f"DEC_{v}_DATE_DAY", f"DEC_{v}_DATE_HOUR"]) for v in dates
    ]
    return melt_records(
        wide, records, ["year", "month", "day", "hour"], ["double", "string", "double", "double"], keep=["ID"], label="variable"
    )


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar date, ISO weekday and ISO week of every date variable."""
    df = read_table(spark, folder, TRAIN)
    dates = _of_type(df, typed_variables(df), ("date",))
    cols = []
    for v in dates:
        cols.extend(clean.calendar_columns(v, v))
    wide = df.select("ID", *cols)
    records = [(v, [f"DATE_{v}", f"DEC_{v}_DATE_WEEKDAY", f"DEC_{v}_DATE_WEEK"]) for v in dates]
    return melt_records(wide, records, ["date", "weekday", "week"], ["date", "double", "double"], keep=["ID"], label="variable")


def encode_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """STR_ code '1', '0' or '' of every boolean variable."""
    df = read_table(spark, folder, TRAIN)
    booleans = _of_type(df, typed_variables(df), ("boolean",))
    wide = df.select("ID", *[clean.encode_boolean(v).alias(f"STR_{v}") for v in booleans])
    return melt(wide, [f"STR_{v}" for v in booleans], keep=["ID"], name="column")


def cap_categories(spark: SparkSession, folder: str) -> DataFrame:
    """STR_ value of every string variable, keeping its 31 most frequent values when it has over 32."""
    df = read_table(spark, folder, TRAIN)
    vc = profile.value_counts(df).persist()
    try:
        strings = _of_type(df, typed_variables(df, vc), ("string",))
        kept: dict[str, list[str]] = {}
        for r in clean.kept_categories(vc.filter(F.col("variable").isin(*strings))).collect():
            kept.setdefault(r["variable"], []).append(r["value"])
    finally:
        vc.unpersist()
    wide = df.select("ID", *[clean.cap_categories(v, kept.get(v)).alias(f"STR_{v}") for v in strings])
    return melt(wide, [f"STR_{v}" for v in strings], keep=["ID"], name="column")


def merge_rare_categories(spark: SparkSession, folder: str, minimum: int = clean.RARE_MINIMUM) -> DataFrame:
    """STR_ value of every string variable, merging values under ``minimum`` rows when two or more are that rare."""
    df = read_table(spark, folder, TRAIN)
    vc = materialize(profile.value_counts(df))
    return merged_rare_values(df, _of_type(df, typed_variables(df, vc), ("string",)), vc, minimum)


def merged_rare_values(df: DataFrame, strings: list[str], vc: DataFrame, minimum: int = clean.RARE_MINIMUM) -> DataFrame:
    """(ID, column, value) of the ``strings`` of ``df``, whose value counts are ``vc``, with rare values merged.

    Rows are looked up in the table of values that stay: a variable has few of them even where
    nearly every row has a value of its own, so the table is small and the rows stay where they are.
    """
    merged = F.col("variable").isin(*clean.merged_variables(vc.where(F.col("variable").isin(*strings)), minimum))
    stays = vc.where(merged & (F.col("n") >= minimum)).select("variable", "value", F.lit(True).alias("stays"))
    joined = lookup_join(melt(df, strings, keep=["ID"], fold_null=True), stays, ["variable", "value"])
    return joined.select(
        "ID",
        F.concat(F.lit("STR_"), F.col("variable")).alias("column"),
        F.when(merged & F.col("stays").isNull(), F.lit(clean.INFREQUENT_VALUE)).otherwise(F.col("value")).alias("value"),
    )


def drop_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The table without variables of under two distinct values, in long form (ID, column, value)."""
    df = read_table(spark, folder, TRAIN)
    variables = variable_columns(df)
    vc = profile.value_counts(df, variables)
    distinct = {r["variable"]: r["distinct"] for r in profile.column_cardinality(vc).collect()}
    kept = [c for c in df.columns if c != "ID" and (c not in variables or distinct.get(c, 0) >= 2)]
    return melt(df, kept, keep=["ID"], name="column")



def long_cleaned(cleaned: DataFrame, spec: clean.CleaningSpec, with_target: bool = True) -> DataFrame:
    """(ID, column, number, text) rows of a cleaned table: DEC_ in number, STR_ and target in text."""
    records = []
    for c in cleaned.columns:
        if c == "ID":
            continue
        if c.startswith("DEC_"):
            records.append((c, [c, None]))
        elif c == "target" and not with_target:
            continue
        else:
            records.append((c, [None, c]))
    return in_groups(
        records, lambda group: melt_records(cleaned, group, ["number", "text"], ["double", "string"], keep=["ID"])
    )


def auto_clean(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole table cleaned by inferred type, in long form (ID, column, number, text).

    The fitted cleaning is saved in ``out`` (a new work folder by default) as an
    ``AutoCleanModel`` for later tables; the rows are cleaned by the saved one.
    """
    df = read_table(spark, folder, TRAIN)
    path = f"{out or work_dir(spark, 'auto-clean')}/cleaner"
    clean.AutoCleaner().fit(df).write().overwrite().save(path)
    spec = clean.AutoCleanModel.load(path).cleaning()
    return long_cleaned(spec.apply(df), spec)



def missing_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """DEC_<name>_MISSING: 1 where an integer or double variable is NULL or '', else 0."""
    df = read_table(spark, folder, TRAIN)
    numeric = _of_type(df, typed_variables(df), clean.NUMERIC_TYPES)
    wide = df.select("ID", *[clean.missing_indicator(v).cast("double").alias(f"DEC_{v}_MISSING") for v in numeric])
    return _long_numbers(wide, [f"DEC_{v}_MISSING" for v in numeric])


def select_by_role(spark: SparkSession, folder: str, role: str = "categorical") -> DataFrame:
    """The variables of one role of the typed line items (text variables by default)."""
    from tabprep.operators.columns import select_by_role as pick

    return pick(read_table(spark, folder, "lineitem", spread=False), role, prefix="l_")


def sample_rows(spark: SparkSession, folder: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample of the raw export, drawn by a hash of seed and ID."""
    from tabprep.operators.sampling import sample_rows as draw

    return draw(read_table(spark, folder, TRAIN), fraction, seed, key="ID")


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The raw export written as headered CSV and read back with every column as text."""
    from tabprep.sources import files

    path = work_dir(spark, "csv-sink")
    files.write_csv(read_table(spark, folder, TRAIN, spread=False), path)
    return files.read_csv_as_text(spark, path, files.NULL_MARKER)
