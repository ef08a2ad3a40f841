"""How raw text values are recognised and read.

All patterns must match the whole value.  ``\\z`` anchors the true end of the
text (``$`` in Java regular expressions would also accept a final newline), and
``[0-9]`` keeps digits to ASCII.  Exponents, a leading ``+``, ``.5`` and spaces
match nothing, so ``try_cast`` alone (which accepts ``1e5`` or ``NaN``) is never
used to decide what a value is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus, then digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Optional minus, digits, a dot, digits.
DOUBLE_PATTERN = r"^-?[0-9]+\.[0-9]+\z"
# Either of the two above: the values that are read as numbers.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Text that starts like 21MAR05: two digits, three capitals, two digits.
DATE_PREFIX_PATTERN = r"^[0-9]{2}[A-Z]{3}[0-9]{2}"
# The only spellings read as booleans.
BOOLEAN_VALUES = ("true", "false")

INFREQUENT_VALUE = "infrequent-value"


def col_of(c: str | Column) -> Column:
    return F.col(quote_name(c)) if isinstance(c, str) else c


def quote_name(name: str) -> str:
    """Quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """The text as an SQL literal.  One SQL text is built much faster than a column object for each of many values."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def folded(c: str | Column) -> Column:
    """The value with NULL folded into the empty string."""
    return F.coalesce(col_of(c), F.lit(""))


def is_missing(c: str | Column) -> Column:
    """True when the value is NULL or empty."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def is_number(c: str | Column) -> Column:
    """True when the value is wholly a plain decimal number (NULL for NULL)."""
    return col_of(c).rlike(NUMBER_PATTERN)


def parse_number(c: str | Column) -> Column:
    """The value as a double when it is a plain decimal number, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
