"""Choosing columns by role and reshaping wide tables to long ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabprep.functions.text import quote_name, sql_string


# Columns of a wide table that are unpivoted together.  Spark reads Parquet in batches and compiles
# a query to fast code only for some dozens of columns at a time.
COLUMN_GROUP = 50


def variable_columns(df: DataFrame, prefix: str = "VAR") -> list[str]:
    """Columns whose names start with ``prefix`` (case matters), in table order."""
    return [c for c in df.columns if c.startswith(prefix)]


def columns_by_type(df: DataFrame, string: bool, prefix: str = "VAR") -> list[str]:
    """Variables that are (``string=True``) or are not stored as text."""
    out = []
    for field in df.schema.fields:
        if field.name.startswith(prefix) and isinstance(field.dataType, StringType) == string:
            out.append(field.name)
    return out


def select_by_role(df: DataFrame, role: str, prefix: str = "VAR") -> DataFrame:
    """Project the columns of one role.

    ``role`` is ``variables`` (all ``prefix`` columns), ``categorical`` (text
    variables), ``numerical`` (non-text variables), ``decimal`` (``DEC_``
    columns) or ``string`` (``STR_`` columns).
    """
    if role == "variables":
        cols = variable_columns(df, prefix)
    elif role == "categorical":
        cols = columns_by_type(df, True, prefix)
    elif role == "numerical":
        cols = columns_by_type(df, False, prefix)
    elif role == "decimal":
        cols = [c for c in df.columns if c.startswith("DEC_")]
    elif role == "string":
        cols = [c for c in df.columns if c.startswith("STR_")]
    else:
        raise ValueError(f"unknown role {role!r}")
    return df.select([F.col(quote_name(c)) for c in cols])


def melt(
    df: DataFrame,
    columns: Sequence[str],
    keep: Iterable[str | Column] = (),
    name: str = "variable",
    value: str = "value",
    as_string: bool = True,
    fold_null: bool = False,
) -> DataFrame:
    """Unpivot ``columns`` into (``keep``..., ``name``, ``value``) rows.

    One ``stack`` generator does it in a single projection, so the wide row is
    read once and never joined back.  Values are cast to text when
    ``as_string`` is set; ``fold_null`` turns NULL into ''.
    """
    keep = [F.col(quote_name(k)) if isinstance(k, str) else k for k in keep]
    if not columns:
        schema_value = "string" if as_string else "double"
        return df.select(*keep, F.lit(None).cast("string").alias(name), F.lit(None).cast(schema_value).alias(value)).limit(0)
    parts = []
    for c in columns:
        v = quote_name(c)
        if as_string:
            v = f"CAST({v} AS STRING)"
        if fold_null:
            v = f"coalesce({v}, '')"
        parts.append(f"{sql_string(c)}, {v}")
    gen = F.expr(f"stack({len(columns)}, {', '.join(parts)}) AS ({quote_name(name)}, {quote_name(value)})")
    return df.select(*keep, gen)


def in_groups(items: Sequence, unpivot: Callable[[Sequence], DataFrame], size: int = COLUMN_GROUP) -> DataFrame:
    """The rows that ``unpivot`` gives for all ``items`` (columns or records), made from ``size`` of them at a time.

    For tables that are read from columnar files: each group reads only its own columns, and a
    task holds the values of one group, not of the whole width.
    """
    return reduce(DataFrame.union, [unpivot(items[i : i + size]) for i in range(0, max(len(items), 1), size)])


def melt_records(
    df: DataFrame,
    records: Sequence[tuple[str, Sequence[str | None]]],
    names: Sequence[str],
    types: Sequence[str],
    keep: Iterable[str | Column] = (),
    label: str = "column",
) -> DataFrame:
    """Unpivot groups of columns: each record becomes one row (``keep``..., label, names...).

    ``records`` pairs a label with one source column per output name; a
    ``None`` source gives a NULL of the matching type in ``types``.
    """
    keep = [F.col(quote_name(k)) if isinstance(k, str) else k for k in keep]
    if not records:
        empty = [F.lit(None).cast("string").alias(label)] + [F.lit(None).cast(t).alias(n) for n, t in zip(names, types)]
        return df.select(*keep, *empty).limit(0)
    parts = []
    for lab, sources in records:
        vals = [
            f"CAST(NULL AS {t})" if s is None else f"CAST({quote_name(s)} AS {t})" for s, t in zip(sources, types)
        ]
        parts.append(", ".join([sql_string(lab), *vals]))
    out = ", ".join(quote_name(n) for n in [label, *names])
    return df.select(*keep, F.expr(f"stack({len(records)}, {', '.join(parts)}) AS ({out})"))
