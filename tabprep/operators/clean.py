"""Cleaning untyped variables by type.

Each rule is a column expression, so a whole table is cleaned by one
``select``.  Rules that depend on the data (sentinel replacement, category
caps, means) take their constants from statistics computed once, from the
value-count table, when the cleaning is fitted.  Only one small summary row
per variable, plus at most ``cap - 1`` kept values per categorical variable,
reaches the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.dates import calendar_date, date_parts, iso_week, iso_weekday
from tabprep.functions.random import hash_normal
from tabprep.functions.text import (
    INFREQUENT_VALUE,
    NUMBER_PATTERN,
    col_of,
    folded,
    is_missing,
    parse_number,
    quote_name,
    sql_string,
)
from tabprep.operators import inference, profile
from tabprep.operators.columns import variable_columns
from tabprep.operators.ordered import top_rows

NUMERIC_TYPES = ("integer", "long", "double")
CATEGORY_CAP = 32
RARE_MINIMUM = 10


# ---------------------------------------------------------------- expressions


def cast_numeric(c: str | Column) -> Column:
    """Missing or non-numeric text gives NULL, a plain number its double value."""
    return parse_number(c)


def replace_sentinel(c: str | Column, maximum: float | None, second: float | None) -> Column:
    """The number, with every occurrence of ``maximum`` replaced by ``second``."""
    x = parse_number(c)
    if maximum is None:
        return x
    return F.when(x == F.lit(float(maximum)), F.lit(float(second))).otherwise(x)


def nullify_value(c: str | Column, code: str) -> Column:
    """NULL where the text equals ``code`` exactly, else the number."""
    c = col_of(c)
    return F.when(c == F.lit(code), F.lit(None).cast("double")).otherwise(parse_number(c))


def missing_indicator(c: str | Column) -> Column:
    """1 when the value is NULL or '', else 0."""
    return is_missing(c).cast("int")


def impute_mean(c: str | Column, mean: float | None) -> Column:
    """The number, or ``mean`` where the row holds none."""
    return F.coalesce(parse_number(c), F.lit(mean).cast("double"))


def impute_gaussian(c: str | Column, mean: float | None, std: float | None, seed: int, salt: str, key: Column) -> Column:
    """The number, or a normal draw with ``mean`` and ``std`` keyed by seed, salt and row key."""
    if mean is None:
        return parse_number(c)
    draw = F.lit(float(mean)) + F.lit(float(std or 0.0)) * hash_normal(seed, salt, key)
    return F.coalesce(parse_number(c), draw)


def bucket_by_mean(c: str | Column, mean: float | None) -> Column:
    """'missing', '<=m' or '>m' against the column mean."""
    x = parse_number(c)
    if mean is None:
        return F.lit("missing")
    return F.when(x.isNull(), "missing").when(x <= F.lit(float(mean)), "<=m").otherwise(">m")


def encode_boolean(c: str | Column) -> Column:
    """'0' for exactly 'false', '1' for exactly 'true', '' for anything else."""
    c = col_of(c)
    return F.when(c == "false", "0").when(c == "true", "1").otherwise("")


def cap_categories(c: str | Column, kept: Sequence[str] | None) -> Column:
    """The value when it is among ``kept`` (or when nothing is capped), else 'infrequent-value'."""
    v = folded(c)
    if kept is None:
        return v
    if isinstance(c, str) and kept:
        known = F.expr(f"coalesce({quote_name(c)}, '') IN ({', '.join(map(sql_string, kept))})")
    else:
        known = v.isin(*kept)
    return F.when(known, v).otherwise(F.lit(INFREQUENT_VALUE))


def date_columns(c: str | Column, name: str) -> list[Column]:
    """The four date-part columns of variable ``name``."""
    p = date_parts(col_of(c))
    return [
        p["year"].alias(f"DEC_{name}_DATE_YEAR"),
        p["month"].alias(f"STR_{name}_DATE_MONTH"),
        p["day"].alias(f"DEC_{name}_DATE_DAY"),
        p["hour"].alias(f"DEC_{name}_DATE_HOUR"),
    ]


def calendar_columns(c: str | Column, name: str) -> list[Column]:
    """Calendar date, ISO weekday and ISO week of variable ``name``."""
    d = calendar_date(col_of(c))
    return [
        d.alias(f"DATE_{name}"),
        iso_weekday(d).cast("double").alias(f"DEC_{name}_DATE_WEEKDAY"),
        iso_week(d).cast("double").alias(f"DEC_{name}_DATE_WEEK"),
    ]


# ----------------------------------------------------------------- statistics


def numeric_stats(vc: DataFrame) -> DataFrame:
    """Per variable: distinct values, rows, max, runner-up, mean and population deviation of numbers.

    Two hash aggregations over the value counts: the first gives counts,
    sums and maxima; the second, with each variable's max and mean joined
    to it, gives the runner-up and the squared deviations.  Only one row
    per variable is collected in between.
    """
    v = F.col("value")
    x = F.when(v.rlike(NUMBER_PATTERN), v.try_cast("double"))
    n = F.col("n")
    first = vc.groupBy("variable").agg(
        F.count(F.lit(1)).alias("distinct"),
        F.sum(n).alias("rows"),
        F.sum(F.when(x.isNotNull(), n)).alias("numbers"),
        F.sum(x * n).alias("total"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )
    facts = {r["variable"]: r for r in first.collect()}
    spark = vc.sparkSession
    with_numbers = {k: r for k, r in facts.items() if r["numbers"]}
    # Rounding may put the mean of equal numbers just beside them.
    means = {k: min(max(r["total"] / r["numbers"], r["min"]), r["max"]) for k, r in with_numbers.items()}
    facts_table = spark.createDataFrame(
        [(k, r["max"], means[k]) for k, r in with_numbers.items()], "variable string, max double, mean double"
    )
    mean, mx = F.col("mean"), F.col("max")
    # One row per variable with numbers, so never more than the table is wide.
    second = (
        vc.join(F.broadcast(facts_table), "variable")
        .groupBy("variable")
        .agg(F.max(F.when(x < mx, x)).alias("second"), F.sum(n * (x - mean) * (x - mean)).alias("squares"))
        .collect()
    )
    rest = {r["variable"]: r for r in second}
    rows = []
    for k, r in facts.items():
        s = rest.get(k)
        mean_k = means.get(k)
        sec = s["second"] if s is not None and s["second"] is not None else r["max"]
        std = math.sqrt(s["squares"] / r["numbers"]) if s is not None and r["numbers"] else None
        rows.append((k, r["distinct"], r["rows"], r["max"], sec, mean_k, std))
    return spark.createDataFrame(
        rows, "variable string, distinct long, rows long, max double, second double, mean double, stddev double"
    )


def kept_categories(vc: DataFrame, cap: int = CATEGORY_CAP) -> DataFrame:
    """(variable, value) of the ``cap - 1`` most frequent values of variables with over ``cap`` values."""
    wide = vc.groupBy("variable").agg(F.count(F.lit(1)).alias("distinct")).filter(F.col("distinct") > cap)
    ranked = top_rows(vc.join(wide.select("variable"), "variable", "left_semi"), ["variable"], [F.col("n").desc(), F.col("value")], cap - 1)
    return ranked.select("variable", "value")


def merged_variables(vc: DataFrame, minimum: int = RARE_MINIMUM) -> list[str]:
    """Variables of which at least two values have under ``minimum`` rows; these values are merged."""
    rare = F.sum((F.col("n") < minimum).cast("int")).alias("rare")
    return sorted(r["variable"] for r in vc.groupBy("variable").agg(rare).where("rare >= 2").collect())


# ------------------------------------------------------------ fitted cleaning


@dataclass
class VariableRule:
    """How one raw variable is cleaned."""

    name: str
    kind: str  # numeric, date, boolean, string or drop
    maximum: float | None = None
    second: float | None = None
    kept: list[str] | None = None
    mean: float | None = None


@dataclass
class CleaningSpec:
    """Everything needed to clean a table: one rule per variable, in input order."""

    rules: list[VariableRule] = field(default_factory=list)
    keep: list[str] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps({"rules": [asdict(r) for r in self.rules], "keep": self.keep})

    @staticmethod
    def from_json(text: str) -> CleaningSpec:
        d = json.loads(text)
        return CleaningSpec([VariableRule(**r) for r in d["rules"]], list(d["keep"]))

    def output_columns(self) -> list[Column]:
        cols: list[Column] = []
        for r in self.rules:
            if r.kind == "drop":
                continue
            if r.kind == "numeric":
                if r.maximum is not None:
                    cols.append(replace_sentinel(r.name, r.maximum, r.second).alias(f"DEC_{r.name}"))
                else:
                    cols.append(cast_numeric(r.name).alias(f"DEC_{r.name}"))
            elif r.kind == "date":
                cols.extend(date_columns(r.name, r.name))
            elif r.kind == "boolean":
                cols.append(encode_boolean(r.name).alias(f"STR_{r.name}"))
            else:
                cols.append(cap_categories(r.name, r.kept).alias(f"STR_{r.name}"))
        return cols

    def apply(self, df: DataFrame) -> DataFrame:
        """One projection: the other columns first (ID, label, ...), then the cleaned variables in input order.

        A variable absent from ``df`` is read as all missing.
        """
        names = {r.name for r in self.rules}
        present = set(df.columns)
        missing = [r.name for r in self.rules if r.kind != "drop" and r.name not in present]
        if missing:
            df = df.select("*", *[F.lit(None).cast("string").alias(m) for m in missing])
        passthrough = [F.col(quote_name(c)) for c in df.columns if c not in names]
        return df.select(*passthrough, *self.output_columns())

    def category_counts(self, vc: DataFrame) -> DataFrame:
        """Value counts of the cleaned STR_ columns, from those of the raw variables: no row is read again."""
        suffix = {"date": "_DATE_MONTH", "boolean": "", "string": ""}
        rules = [(r.name, f"STR_{r.name}{suffix[r.kind]}", r.kind, r.kept) for r in self.rules if r.kind in suffix]
        # One row per variable, so never more than the table is wide.
        table = vc.sparkSession.createDataFrame(rules, "variable string, column string, kind string, kept array<string>")
        v, kind, kept = F.col("value"), F.col("kind"), F.col("kept")
        cleaned = (
            F.when(kind == "date", date_parts(v)["month"])
            .when(kind == "boolean", encode_boolean(v))
            .when(kept.isNull() | F.array_contains(kept, v), v)
            .otherwise(F.lit(INFREQUENT_VALUE))
        )
        counts = vc.join(F.broadcast(table), "variable").select(F.col("column").alias("variable"), cleaned.alias("value"), "n")
        return counts.groupBy("variable", "value").agg(F.sum("n").alias("n"))

    def cleaned_counts(self, vc: DataFrame) -> DataFrame:
        """(column, number, text, n) of all cleaned columns, from the value counts of the raw variables: no row is read again.

        Raw values that are cleaned to the same number keep a row each.
        """
        rules = []
        for r in self.rules:
            if r.kind == "numeric":
                rules.append((r.name, f"DEC_{r.name}", "number", r.maximum, r.second))
            elif r.kind == "date":
                rules.extend((r.name, f"DEC_{r.name}_DATE_{part.upper()}", part, None, None) for part in ("year", "day", "hour"))
        # One row per cleaned column, so never more than the cleaned table is wide.
        table = vc.sparkSession.createDataFrame(rules, "variable string, column string, part string, maximum double, second double")
        v, part, x = F.col("value"), F.col("part"), F.col("x")
        dates = date_parts(v)
        read = F.when(part == "number", parse_number(v))
        for name in ("year", "day", "hour"):
            read = read.when(part == name, dates[name])
        numbers = vc.join(F.broadcast(table), "variable").withColumn("x", read)
        number = F.when(x == F.col("maximum"), F.col("second")).otherwise(x)
        texts = self.category_counts(vc)
        return numbers.select("column", number.alias("number"), F.lit(None).cast("string").alias("text"), "n").unionAll(
            texts.select(F.col("variable").alias("column"), F.lit(None).cast("double").alias("number"), F.col("value").alias("text"), "n")
        )


def fit_cleaning(
    df: DataFrame,
    types: dict[str, str] | None = None,
    variables: Sequence[str] | None = None,
    keep: Sequence[str] = ("ID", "target"),
    cap: int = CATEGORY_CAP,
    vc: DataFrame | None = None,
) -> CleaningSpec:
    """Fit the cleaning of ``df``: types, dropped variables, sentinels and kept categories.

    ``types`` maps variables to stored types; variables without one are
    inferred.  ``vc`` may pass value counts that are already known; if they are
    cached, they stay so.
    """
    variables = variable_columns(df) if variables is None else list(variables)
    if vc is None:
        vc = profile.value_counts(df, variables)
    cached = vc.is_cached
    vc = vc.persist()
    try:
        inferred = {r["variable"]: r["data_type"] for r in inference.infer_column_types(vc).collect()}
        chosen = {v: (types or {}).get(v, inferred.get(v, "integer")) for v in variables}
        stats = {r["variable"]: r for r in numeric_stats(vc).collect()}
        string_vars = [v for v in variables if chosen[v] not in NUMERIC_TYPES + ("date", "boolean")]
        kept_rows = (
            kept_categories(vc.filter(F.col("variable").isin(*string_vars)), cap).collect() if string_vars else []
        )
    finally:
        if not cached:
            vc.unpersist()
    kept: dict[str, list[str]] = {}
    for r in kept_rows:
        kept.setdefault(r["variable"], []).append(r["value"])
    rules = []
    for v in variables:
        s = stats.get(v)
        t = chosen[v]
        if s is None or s["distinct"] < 2:
            rules.append(VariableRule(v, "drop"))
        elif t in NUMERIC_TYPES:
            mx, second = s["max"], s["second"]
            flagged = mx is not None and mx > 1_000_000 and mx > 10 * second
            rules.append(
                VariableRule(v, "numeric", mx if flagged else None, second if flagged else None, mean=s["mean"])
            )
        elif t == "date":
            rules.append(VariableRule(v, "date"))
        elif t == "boolean":
            rules.append(VariableRule(v, "boolean"))
        else:
            rules.append(VariableRule(v, "string", kept=sorted(kept[v]) if v in kept else None))
    return CleaningSpec(rules, [k for k in keep if k in df.columns])


class _CleaningParams(Params):
    spec = Param(Params._dummy(), "spec", "fitted cleaning as JSON", typeConverter=TypeConverters.toString)
    keepCols = Param(Params._dummy(), "keepCols", "columns copied unchanged", typeConverter=TypeConverters.toListString)
    cap = Param(Params._dummy(), "cap", "most categories kept per variable", typeConverter=TypeConverters.toInt)
    storedTypes = Param(Params._dummy(), "storedTypes", "types that win over inference, as JSON", typeConverter=TypeConverters.toString)


class AutoCleaner(Estimator, _CleaningParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator that fits the cleaning of an untyped table (see :func:`fit_cleaning`)."""

    @keyword_only
    def __init__(self, keepCols=("ID", "target"), cap=CATEGORY_CAP, storedTypes="{}"):
        super().__init__()
        self._setDefault(keepCols=["ID", "target"], cap=CATEGORY_CAP, storedTypes="{}")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> AutoCleanModel:
        spec = fit_cleaning(
            dataset,
            types=json.loads(self.getOrDefault(self.storedTypes)),
            keep=self.getOrDefault(self.keepCols),
            cap=self.getOrDefault(self.cap),
        )
        return AutoCleanModel(spec=spec.to_json())


class AutoCleanModel(Model, _CleaningParams, DefaultParamsReadable, DefaultParamsWritable):
    """The fitted cleaning: one projection of the raw table."""

    @keyword_only
    def __init__(self, spec="{\"rules\": [], \"keep\": []}"):
        super().__init__()
        self._set(**self._input_kwargs)

    def cleaning(self) -> CleaningSpec:
        return CleaningSpec.from_json(self.getOrDefault(self.spec))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.cleaning().apply(dataset)
