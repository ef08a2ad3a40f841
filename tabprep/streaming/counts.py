"""Value counts kept current while raw export files arrive.

Each micro-batch is unpivoted and counted by itself, and its counts go to its
own partition of the count table (``batch=<id>``).  A batch replayed after a
restart reads the same files and overwrites that partition, so every row counts
once.  The stream keeps no state; the current counts are the sums over batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators.columns import variable_columns
from tabprep.operators.profile import long_values


def start_value_counts(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Start counting ``stream``'s VAR columns into the count table ``table``."""
    columns = variable_columns(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = long_values(batch, columns).groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))
        counts.write.mode("overwrite").parquet(f"{table}/batch={int(batch_id)}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_counts(spark: SparkSession, table: str) -> DataFrame:
    """(variable, value, n): the counts of all batches so far."""
    return spark.read.parquet(table).groupBy("variable", "value").agg(F.sum("n").alias("n"))
