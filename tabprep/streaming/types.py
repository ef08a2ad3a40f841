"""Column types watched while raw export files arrive.

:func:`start_type_tracking` infers types as files come in.  Whether a type holds follows from
how many values match each pattern, and such counts add up, so a batch adds one row per
variable and no file is read again.  :func:`start_type_checks` holds arriving values
against types that are known, and sets aside those that don't fit.

Each batch writes to its own partition (``batch=<id>``).  A batch replayed after a
restart reads the same files and overwrites that partition, so every row counts once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.text import BOOLEAN_VALUES, DATE_PREFIX_PATTERN, INTEGER_PATTERN, NUMBER_PATTERN, col_of, is_missing
from tabprep.operators.columns import variable_columns
from tabprep.operators.inference import pattern_counts, type_rule
from tabprep.operators.profile import long_values
from tabprep.sources.stores import read_parquet_or_none

PATTERNS = ("rows", "empty", "integer", "double", "date", "boolean")
CHANGE = "variable string, was string, now string"


def fits(value: str | Column, data_type: str) -> Column:
    """True when the value is missing or its whole text matches the type; everything fits other types."""
    value = col_of(value)
    rules = {
        "integer": value.rlike(INTEGER_PATTERN),
        "long": value.rlike(INTEGER_PATTERN),
        "double": value.rlike(NUMBER_PATTERN),
        "date": value.rlike(DATE_PREFIX_PATTERN),
        "boolean": value.isin(*BOOLEAN_VALUES),
    }
    return is_missing(value) | rules.get(data_type, F.lit(True))


def _start(stream: DataFrame, write_batch, checkpoint: str, available_now: bool):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _types_of(counts: DataFrame) -> DataFrame:
    sums = counts.groupBy("variable").agg(*[F.sum(c).alias(c) for c in PATTERNS])
    return sums.select("variable", type_rule(*[F.col(c) for c in PATTERNS]).alias("data_type"))


def start_type_tracking(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep the inferred types of ``stream``'s VAR columns current in the folder ``table``."""
    columns = variable_columns(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = pattern_counts(long_values(batch, columns).withColumn("n", F.lit(1)))
        counts.write.mode("overwrite").parquet(f"{table}/patterns/batch={int(batch_id)}")
        patterns = spark.read.parquet(f"{table}/patterns")
        before = _types_of(patterns.where(F.col("batch") < batch_id)).withColumnRenamed("data_type", "was")
        now = _types_of(patterns.where(F.col("batch") <= batch_id)).withColumnRenamed("data_type", "now")
        changed = now.join(before, "variable").where("was <> now").select("variable", "was", "now")
        changed.write.mode("overwrite").parquet(f"{table}/changes/batch={int(batch_id)}")

    return _start(stream, write_batch, checkpoint, available_now)


def current_types(spark: SparkSession, table: str) -> DataFrame:
    """(variable, data_type) as inferred from all rows so far."""
    return _types_of(spark.read.parquet(f"{table}/patterns"))


def type_changes(spark: SparkSession, table: str) -> DataFrame:
    """(variable, was, now, batch): the batches whose rows changed an inferred type."""
    return spark.read.schema(f"{CHANGE}, batch long").parquet(f"{table}/changes")


def start_type_checks(
    stream: DataFrame, types: Mapping[str, str], table: str, checkpoint: str, id_col: str = "ID", available_now: bool = True
):
    """Check the columns of ``stream`` that ``types`` names; misfits go to ``table`` with their row's ID."""
    checked = [c for c in variable_columns(stream) if c in types]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        found = [F.when(~fits(v, types[v]), F.struct(F.lit(v).alias("variable"), col_of(v).alias("value"))) for v in checked]
        none = F.lit(None).cast("struct<variable:string,value:string>")
        misfits = F.filter(F.array(none, *found), lambda x: x.isNotNull())
        rows = batch.select(F.col(id_col), F.explode(misfits).alias("misfit")).select(id_col, "misfit.*")
        rows.write.mode("overwrite").parquet(f"{table}/misfits/batch={int(batch_id)}")
        batch.agg(F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{table}/rows/batch={int(batch_id)}")

    return _start(stream, write_batch, checkpoint, available_now)


def check_results(spark: SparkSession, types: Mapping[str, str], table: str) -> DataFrame:
    """(variable, data_type, rows, misfits) of all rows checked so far, for every variable of ``types``."""
    known = spark.createDataFrame(sorted(types.items()), "variable string, data_type string")
    batches = read_parquet_or_none(spark, f"{table}/rows")
    rows = (batches.agg(F.sum("rows")).first()[0] if batches is not None else None) or 0
    misfits = read_parquet_or_none(spark, f"{table}/misfits", "variable string")
    if misfits is None:
        misfits = known.select("variable").limit(0)
    counted = misfits.groupBy("variable").agg(F.count(F.lit(1)).alias("misfits"))
    return known.join(counted, "variable", "left").select(
        "variable", "data_type", F.lit(rows).cast("long").alias("rows"), F.coalesce("misfits", F.lit(0)).cast("long").alias("misfits")
    )
