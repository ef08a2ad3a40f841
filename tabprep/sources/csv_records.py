"""CSV records that may span lines, read by many tasks.

A line break inside quotes doesn't end a record, and whether a line starts inside
quotes depends on everything before it.  So the lines are read twice.  First
every split of a file reports whether it holds an odd number of quotes, and running
totals tell each split whether it starts inside a quoted field.  Then all splits put
their lines together at once; the few records that cross a split's border are joined
from their parts.

Quotes inside a quoted field are doubled, and unquoted fields hold none.  Line
breaks inside fields stay as they are, also in files with Windows line ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.session import materialize, work_dir

SPLIT = ["file", "split"]
#: Stands for the start of a file, where its header begins.
HEADER = -1
#: Up to so many splits (about 20 MB), every task gets the starts of all of them.
BROADCAST_SPLITS = 100_000


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line, odd, file, split) of all files at ``path``: ``odd`` if the line changes what is quoted."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("value").alias("line"),
            (quotes % 2 == 1).alias("odd"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
        )
    )


def _line_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each split: if it changes what is quoted, and if lines end as it started and the other way."""
    found: dict[tuple[str, int], list[bool]] = {}
    for batch in batches:
        for file, split, odd, returns in zip(*(c.to_pylist() for c in batch.columns)):
            state = found.setdefault((file, split), [False, False, False, False])
            state[0] ^= odd
            state[2 if state[0] else 1] = True
            state[3] |= returns
    rows = [(*split, *state) for split, state in found.items()]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["file", "split", "odd", "same", "other", "returns"])


def split_starts(lines: DataFrame) -> DataFrame:
    """(file, split, inside, origin, broken): how each split starts.

    ``inside``: within quotes.  ``origin``: the split in which the record that goes on here began,
    ``HEADER`` for the first record of a file, null if a new one begins.  ``broken``: line breaks
    lie inside quotes.
    """
    returns = F.instr("line", "\r").between(1, F.length("line") - 1).alias("returns")
    ends = materialize(
        lines.select("file", "split", "odd", returns).mapInArrow(
            _line_ends, "file string, split long, odd boolean, same boolean, other boolean, returns boolean"
        )
    )
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum(F.col("odd").cast("int")).over(before) % 2 == 1, F.lit(False))
    placed = ends.withColumn("inside", inside).withColumn("closes", F.when(F.col("inside"), F.col("other")).otherwise(F.col("same")))
    closed = F.last(F.when(F.col("closes"), F.col("split")), ignorenulls=True).over(before)
    return placed.select(
        *SPLIT,
        "inside",
        F.when(F.col("inside") | closed.isNull(), F.coalesce(closed, F.lit(HEADER))).alias("origin"),
        (F.when(F.col("inside"), F.col("same")).otherwise(F.col("other")) | F.col("returns")).alias("broken"),
    )


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records as text; those that cross a border come in parts, with the split where they began."""
    now, inside, origin, held = None, False, None, []
    for batch in batches:
        rows = []
        for line, odd, file, split, starts_inside, goes_on in zip(*(c.to_pylist() for c in batch.columns)):
            if now != (file, split):
                if held:
                    rows.append(("\n".join(held), now[0], now[1] if origin is None else origin, now[1]))
                now, inside, origin, held = (file, split), starts_inside, goes_on, []
            inside ^= odd
            held.append(line)
            if not inside:
                rows.append(("\n".join(held), file, origin, split))
                origin, held = None, []
        yield _parts(rows)
    if held:
        yield _parts([("\n".join(held), now[0], now[1] if origin is None else origin, now[1])])


def _parts(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["record", "file", "origin", "split"])


def joined_records(lines: DataFrame, starts: DataFrame) -> DataFrame:
    """(record): the text of every record but the headers, its line breaks included."""
    spark = lines.sparkSession
    if starts.count() <= BROADCAST_SPLITS:
        ordered = lines.join(F.broadcast(starts), SPLIT)
    else:
        # This join deals the lines anew, so their order is written down first.
        numbered = lines.withColumn("number", F.monotonically_increasing_id())
        ordered = numbered.join(starts, SPLIT).repartition(*SPLIT).sortWithinPartitions(*SPLIT, "number")
    path = f"{work_dir(spark, 'csv-records')}/parts"
    ordered.select("line", "odd", *SPLIT, "inside", "origin").mapInArrow(
        _join_lines, "record string, file string, origin long, split long"
    ).write.parquet(path)
    parts = spark.read.parquet(path)
    whole = parts.where("origin IS NULL").select("record")
    crossing = parts.where(F.col("origin") > HEADER).groupBy("file", "origin")
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("split", "record"))), lambda p: p["record"]), "\n")
    return whole.union(crossing.agg(text.alias("record")).select("record"))


def parsed(records: DataFrame, columns: list[str], options: dict[str, str]) -> DataFrame:
    """The fields of every record as text; blank records are skipped."""
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in columns)
    text: Column = F.regexp_replace("record", r"\r\z", "")
    fields = records.select(text.alias("record")).where("record <> ''").select(F.from_csv("record", schema, options).alias("fields"))
    return fields.select("fields.*")
