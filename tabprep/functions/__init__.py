"""Column expressions shared by the operators."""

from tabprep.functions.text import (
    BOOLEAN_VALUES,
    DATE_PREFIX_PATTERN,
    DOUBLE_PATTERN,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    folded,
    is_missing,
    parse_number,
    quote_name,
)

__all__ = [
    "BOOLEAN_VALUES",
    "DATE_PREFIX_PATTERN",
    "DOUBLE_PATTERN",
    "INTEGER_PATTERN",
    "NUMBER_PATTERN",
    "folded",
    "is_missing",
    "parse_number",
    "quote_name",
]
