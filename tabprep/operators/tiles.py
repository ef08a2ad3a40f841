"""Exact tile values of many numeric variables without ordering all of their numbers.

A KLL sketch of every variable, made in one pass, tells within which narrow range each
tile must lie.  A second pass counts every number inside a range, and all those between
two ranges as one; only these counts are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.text import parse_number, quote_name
from tabprep.operators.columns import melt, variable_columns
from tabprep.operators.ordered import running_sums
from tabprep.session import materialize
from tabprep.sources.lookup import lookup_join

#: Size of a sketch; ranks are then right within about a quarter of a percent.
SKETCH = 1_000
#: How far, as a share of all numbers, a range reaches to both sides of its tile.
REACH = 0.01


def tile_ranges(df: DataFrame, columns: Sequence[str], tiles: Sequence[int], reach: float) -> DataFrame:
    """(variable, ranges): for every tile an interval that almost certainly holds it; none for variables without numbers."""
    sketches = materialize(df.agg(*[F.kll_sketch_agg_double(parse_number(c), F.lit(SKETCH)).alias(c) for c in columns]))
    inner = [(t / 100 - reach, t / 100 + reach) for t in tiles]
    ranks = sorted({r for pair in inner for r in pair if 0 < r < 1})
    held = melt_sketches(sketches, columns).where(F.kll_sketch_get_n_double("sketch") > 0)
    if not ranks:
        whole = F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
        return held.select("variable", F.array(whole).alias("ranges"))
    values = held.select("variable", F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(r) for r in ranks])).alias("v"))

    def bound(rank: float, beyond: float):
        return F.element_at("v", ranks.index(rank) + 1) if rank in ranks else F.lit(beyond)

    ranges = [F.struct(bound(a, float("-inf")).alias("low"), bound(b, float("inf")).alias("high")) for a, b in inner]
    return values.select("variable", F.array(*ranges).alias("ranges"))


def melt_sketches(sketches: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("variable"), F.col(quote_name(c)).alias("sketch")) for c in columns]
    return sketches.select(F.inline(F.array(*pairs)))


def exact_tiles(df: DataFrame, tiles: Sequence[int], columns: Sequence[str] | None = None, reach: float = REACH) -> DataFrame:
    """(variable, tile, value): the smallest number ``x`` with ``100 * rows(<= x) >= tile * rows``.

    Only values that are plain numbers count; a variable without any has no rows.  Should a
    range miss its tile, which the counts reveal, that variable is done again with all numbers.
    """
    columns = variable_columns(df) if columns is None else list(columns)
    if not columns:
        return df.sparkSession.createDataFrame([], "variable string, tile int, value double")
    numbers = melt(df.select(*[parse_number(c).alias(c) for c in columns]), columns, value="x", as_string=False).where("x IS NOT NULL")
    placed = lookup_join(numbers, tile_ranges(df, columns, tiles, reach), ["variable"], "inner")
    x = F.col("x")
    inside = F.exists("ranges", lambda r: x.between(r["low"], r["high"]))
    above = F.size(F.filter("ranges", lambda r: r["low"] > x))
    merged = placed.select("variable", "x", F.when(~inside, above).alias("between"), F.when(inside, x).alias("single"))
    counts = materialize(merged.groupBy("variable", "between", "single").agg(F.max("x").alias("x"), F.count(F.lit(1)).alias("n")))
    rows = counts.groupBy("variable").agg(F.sum("n").alias("rows"))
    ordered = running_sums(counts, ["variable"], [x], {"n": "through"})
    reached = [F.min(F.when(100 * F.col("through") >= t * F.col("rows"), F.struct("x", "between"))).alias(f"p{t}") for t in tiles]
    wide = lookup_join(ordered, rows, ["variable"]).groupBy("variable").agg(*reached)
    each = F.array(*[F.struct(F.lit(int(t)).alias("tile"), F.col(f"p{t}").alias("at")) for t in tiles])
    found = materialize(wide.select("variable", F.inline(each)).select("variable", "tile", F.col("at.x").alias("value"), "at.between"))
    again = [r["variable"] for r in found.where("between IS NOT NULL").select("variable").distinct().collect()]
    done = found.where(~F.col("variable").isin(again)).select("variable", "tile", "value")
    return done.union(exact_tiles(df, tiles, again, reach=1.0)) if again else done
