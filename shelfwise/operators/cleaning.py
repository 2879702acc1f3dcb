"""Cleaning operators: repair feed text so it fits the raw table's types.

All are narrow projections (no shuffle) and keep every row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions import parsing


def fill_blank(df: DataFrame, cols: Iterable[str] = schemas.TEXT_COLUMNS,
               default: str = "Unknown") -> DataFrame:
    """NULL or empty text becomes ``default``; everything else is kept as sent."""
    return df.withColumns({
        c: F.when(parsing.is_blank(c), F.lit(default)).otherwise(F.col(c)) for c in cols})


def coerce_int(df: DataFrame, cols: Iterable[str] = schemas.INTEGER_COLUMNS,
               dtype: str = "bigint", default: int = 0) -> DataFrame:
    """Strict integers; unreadable or out-of-range values become ``default``.

    ``dtype='tinyint'`` reproduces narrow loads that zeroed values outside -128..127.
    """
    return df.withColumns({
        c: F.coalesce(parsing.parse_long(c, dtype), F.lit(default).cast("bigint")) for c in cols})


def coerce_number(df: DataFrame, cols: Iterable[str] = (schemas.PRICE_COLUMN,),
                  dtype: str = "decimal(18,4)", default: int = 0,
                  float32: bool = False) -> DataFrame:
    """Exact decimals; unreadable values become ``default``.

    ``float32=True`` rounds through a 32-bit float, as narrow older loads did.
    """
    parse = parsing.parse_float32_decimal if float32 else parsing.parse_decimal
    return df.withColumns({
        c: F.coalesce(parse(c, dtype), F.lit(default).cast(dtype)) for c in cols})


def coerce_date(df: DataFrame, cols: Iterable[str] = (schemas.DATE_COLUMN,),
                fmt: str = parsing.DATE_FORMAT, default=parsing.DEFAULT_DATE) -> DataFrame:
    """Year-month-day dates naming a real day; anything else becomes ``default``."""
    return df.withColumns({
        c: F.coalesce(parsing.parse_date(c, fmt), F.lit(default)) for c in cols})


def clean_sales_rows(feed: DataFrame, narrow: bool = False) -> DataFrame:
    """Apply the ingest's fixed defaults to every feed row.

    Text columns: blank becomes 'Unknown'.  Ids and quantity: strict 64-bit
    integers (8-bit with ``narrow``), else 0.  Price: exact decimal(18,4)
    (rounded through a 32-bit float with ``narrow``), else 0.  Date: strict
    year-month-day, else 1970-01-01.  The sale id, location and any lineage
    columns pass through unchanged; no row is dropped or added.
    """
    out = fill_blank(feed)
    out = coerce_int(out, dtype="tinyint" if narrow else "bigint")
    out = coerce_number(out, float32=narrow)
    return coerce_date(out)


def filter_equals(df: DataFrame, column: str | None = None, value: str | None = None) -> DataFrame:
    """Keep rows whose cleaned ``column`` equals ``value`` (the ingest's filter mode).

    Skipped when either argument is missing or empty.  The column is found by
    name ignoring case.  The value is read with the column's own cleaning rule;
    a value that does not read that way matches nothing (it never matches a
    default it would only have been replaced by).
    """
    if column is None or value is None or column == "" or value == "":
        return df
    matches = [c for c in df.columns if c.lower() == column.lower()]
    if not matches:
        raise ValueError(f"unknown filter column {column!r}")
    name = matches[0]
    literal = F.lit(value)
    if name in schemas.INTEGER_COLUMNS:
        target = parsing.parse_long(literal)
    elif name == schemas.PRICE_COLUMN:
        target = parsing.parse_decimal(literal)
    elif name == schemas.DATE_COLUMN:
        target = parsing.parse_date(literal)
    else:
        target = literal
    return df.where(F.col(name) == target)


def with_total(df: DataFrame, price: str = "price", quantity: str = "quantity",
               name: str = "total") -> DataFrame:
    """Exact, unrounded line total; NULL if either factor is NULL."""
    return df.withColumn(name, (F.col(price) * F.col(quantity)).cast(schemas.TOTAL))


def none_to_null(df: DataFrame, cols: Iterable[str] = ("channel", "location"),
                 sentinel: str = "None") -> DataFrame:
    """Exact text ``sentinel`` becomes NULL (case-sensitive, no trimming)."""
    return df.withColumns({c: parsing.null_if(c, sentinel) for c in cols})


def keep_positive(df: DataFrame, quantity: str = "quantity", total: str = "total") -> DataFrame:
    """Sales with both a positive quantity and a positive line total."""
    return df.where((F.col(quantity) > 0) & (F.col(total) > 0))


def defaulted_flags(feed: DataFrame) -> dict[str, F.Column]:
    """Per sale column, a boolean expression telling whether cleaning replaced it.

    Text columns are defaulted when blank; numbers and dates when they do not read.
    A text '0' that reads as 0 is not defaulted.
    """
    flags = {c: parsing.is_blank(c) for c in schemas.TEXT_COLUMNS}
    flags.update({c: parsing.parse_long(c).isNull() for c in schemas.INTEGER_COLUMNS})
    flags[schemas.PRICE_COLUMN] = parsing.parse_decimal(schemas.PRICE_COLUMN).isNull()
    flags[schemas.DATE_COLUMN] = parsing.parse_date(schemas.DATE_COLUMN).isNull()
    return flags
