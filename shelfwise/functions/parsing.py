"""Strict, lenient-by-default parsing of feed text.

Each parser is a plain column expression (no UDF), so it stays inside
whole-stage code generation.  A value is accepted only when its whole text
has the expected shape; Spark's own casts trim blanks and accept forms such as
``'5.0'`` for integers, so every cast is guarded by a regular expression first.
Anything that does not read becomes NULL here; the cleaning operators then
apply the ingest's defaults.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted by the feed parsers.  \z is the very end: $ also matches before a last line end.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DATE_FORMAT = "yyyy-M-d"

DEFAULT_DATE = _dt.date(1970, 1, 1)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(c: str | Column, dtype: str = "bigint") -> Column:
    """Optional sign and decimal digits that fit ``dtype``; otherwise NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(dtype).cast("bigint"))


def parse_decimal(c: str | Column, dtype: str = "decimal(18,4)") -> Column:
    """A plain decimal number (sign, digits, point, exponent) that fits ``dtype``."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(dtype))


def parse_float32_decimal(c: str | Column, dtype: str = "decimal(18,4)") -> Column:
    """The value rounded through a 32-bit float, as narrow older loads stored it.

    The text is read as the nearest 32-bit float, written as its shortest
    decimal spelling and read back as ``dtype`` (131072.01 becomes 131072.02).
    NaN and infinities do not pass the shape check and give NULL.
    """
    c = _col(c)
    as_float = c.try_cast("float")
    # Nine significant digits always read back as the same float; fewer do for most.
    spellings = [F.format_string(f"%.{digits - 1}e", as_float.cast("double"))
                 for digits in range(6, 10)]
    shortest = F.coalesce(*[F.when(text.try_cast("float") == as_float, text)
                            for text in spellings])
    return F.when(c.rlike(DECIMAL_PATTERN) & parse_decimal(c, dtype).isNotNull(),
                  shortest.try_cast(dtype))


def parse_date(c: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """A real calendar day spelt year-month-day with hyphens; otherwise NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, fmt))


def is_blank(c: str | Column) -> Column:
    """NULL or empty text (a lone space is not blank)."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def null_if(c: str | Column, sentinel: str = "None") -> Column:
    """NULL where the text is exactly ``sentinel`` (case-sensitive, untrimmed)."""
    return F.nullif(_col(c), F.lit(sentinel))


def valid_sale_key(c: str | Column) -> Column:
    """True where a sale id text reads as a 64-bit integer."""
    return parse_long(c).isNotNull()
