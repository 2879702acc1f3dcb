"""Profiling operators: report on an uncleaned batch without changing it.

Counting repeats is a grouped aggregation over rows that nearly all differ, so they are
dealt to their groups first: no task holds more than its share of the groups in memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators import keys


def any_null(cols: Sequence[str]) -> Column:
    """True where at least one of ``cols`` is NULL (empty text is not NULL)."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def rows_with_nulls(df: DataFrame, cols: Sequence[str] = schemas.SALE_COLUMNS) -> DataFrame:
    """Every row with a NULL in any of ``cols``, unchanged."""
    return df.where(any_null(cols))


def repeated_groups(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Groups of rows equal in ``cols`` (NULL equal to NULL) that occur more than once.

    Returns ``by`` columns plus ``copies``.  Grouping treats NULLs as equal.
    """
    return (keys.dealt_by(df, *by, *cols).groupBy(*by, *cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select(*by, "copies"))


def duplicate_row_count(df: DataFrame, cols: Sequence[str] = schemas.SALE_COLUMNS) -> DataFrame:
    """One row: rows that have at least one identical twin, every copy counted."""
    return (repeated_groups(df, cols)
            .agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("duplicate_rows")))


def duplicate_key_summary(df: DataFrame, key: str = schemas.KEY_COLUMN) -> DataFrame:
    """One row: whether any key text repeats (two NULLs count) and how many values do."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.coalesce(F.max(F.col("n") > 1), F.lit(False)).alias("has_duplicates"),
        F.count(F.when(F.col("n") > 1, True)).cast("bigint").alias("duplicate_key_values"))


def batch_profile(df: DataFrame, cols: Sequence[str] = schemas.SALE_COLUMNS,
                  key: str = schemas.KEY_COLUMN, by: Sequence[str] = ()) -> DataFrame:
    """Profile of an uncleaned batch, per ``by`` group (one row when ``by`` is empty).

    rows_read, duplicate_rows (rows with an identical twin in ``cols``, every
    copy counted, NULLs equal), null_rows (rows with a NULL in ``cols``) and
    duplicate_keys (some key text occurs twice, two NULLs counting).

    One chain of aggregations and no join: rows are first collapsed to their
    distinct values with a copy count, then to keys, then to the group.  Only the
    first step moves full rows.
    """
    by = list(by)
    if key not in cols:
        raise ValueError("the key must be one of the profiled columns")
    distinct_rows = keys.dealt_by(df, *by, *cols).groupBy(*by, *cols).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(any_null(cols)).alias("has_null"))
    per_key = distinct_rows.groupBy(*by, key).agg(
        F.sum("copies").alias("n"),
        F.sum(F.when(F.col("copies") > 1, F.col("copies")).otherwise(0)).alias("dups"),
        F.sum(F.when(F.col("has_null"), F.col("copies")).otherwise(0)).alias("nulls"))
    grouped = per_key.groupBy(*by) if by else per_key
    return grouped.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum("dups"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.max(F.col("n") > 1), F.lit(False)).alias("duplicate_keys"))
