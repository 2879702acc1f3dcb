"""Calendar expressions used by the monthly tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c: str | Column) -> Column:
    """First day of the date's month, kept as a date (not a timestamp)."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def year_of(c: str | Column) -> Column:
    return F.year(F.col(c) if isinstance(c, str) else c).cast("int")


def month_of(c: str | Column) -> Column:
    return F.month(F.col(c) if isinstance(c, str) else c).cast("int")


def month_index(year: str | Column, month: str | Column) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + m - 1
