"""Joining rows with a lookup table whose size is checked first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.session import materialize

# Lookup tables with at most this many bytes of text are broadcast to every task.
BROADCAST_BYTES = 16 << 20


def lookup_join(rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left", limit: int = BROADCAST_BYTES) -> DataFrame:
    """Join ``rows`` with ``table`` on ``keys``.

    The table is written to the checkpoint folder and measured first, so its
    plan runs once.  When it holds at most ``limit`` bytes it is broadcast,
    so the large side is never shuffled and a hot key costs nothing extra.
    A larger table is joined by shuffle, where adaptive execution splits
    partitions skewed by hot keys.
    """
    table = materialize(table)
    text = F.length(F.to_json(F.struct(*(F.col(f"`{c}`") for c in table.columns))))
    size = table.agg(F.sum(text)).first()[0] or 0
    side = F.broadcast(table) if size <= limit else table
    return rows.join(side, list(keys), how)
