"""Dimensional operators: distinct members, validity stamps, lookups and star joins.

No join here forces a strategy: adaptive execution turns a join into a
broadcast only when the runtime size of a side is below the broadcast
threshold, and splits skewed partitions otherwise.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of ``cols`` (NULL equal to NULL)."""
    return df.select(*cols).distinct()


def with_validity(df: DataFrame, as_of: _dt.date | None = None, start: bool = True) -> DataFrame:
    """Stamp members as current: start_date (the run date), end_date NULL, is_current true."""
    cols: dict[str, Column] = {}
    if start:
        cols["start_date"] = F.lit(as_of) if as_of is not None else F.current_date()
    cols["end_date"] = F.lit(None).cast("date")
    cols["is_current"] = F.lit(True)
    return df.withColumns(cols)


def lookup(df: DataFrame, dim: DataFrame, left_on: str, right_on: str, key: str,
           null_safe: bool = False) -> DataFrame:
    """Left join ``df`` to ``dim`` on a name to fetch ``key``; no match gives NULL.

    With ``null_safe`` a NULL name finds the NULL member's key.
    """
    right = dim.select(F.col(right_on).alias("_lookup_name"), F.col(key).alias(key))
    cond = (F.col(left_on).eqNullSafe(F.col("_lookup_name")) if null_safe
            else F.col(left_on) == F.col("_lookup_name"))
    return df.join(right, cond, "left").drop("_lookup_name")


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Inner-join a fact to each dimension on its id.

    Orphans drop out; an id with k dimension rows multiplies its facts by k.
    """
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, "inner")
    return out


def new_members(candidates: DataFrame, existing: DataFrame, key: str,
                existing_key: str | None = None, null_safe: bool = True) -> DataFrame:
    """Candidates whose ``key`` is not yet in ``existing`` (NULL equal to NULL)."""
    existing_key = existing_key or key
    right = existing.select(F.col(existing_key).alias("_known")).distinct()
    cond = (F.col(key).eqNullSafe(F.col("_known")) if null_safe
            else F.col(key) == F.col("_known"))
    return candidates.join(right, cond, "left_anti")


def versions(rows: DataFrame, key: str, attributes: Sequence[str], day: str,
             order: str) -> DataFrame:
    """The history of a dimension: one row for each time that a member's attributes changed.

    A day's attributes are those of its row with the highest ``order``; a version lasts until
    the day before the next one.  Rows are reduced to one a member and day before they are
    put in order, so a member with very many rows fills no task.
    """
    last = F.max(F.struct(order, *attributes))
    daily = rows.groupBy(key, day).agg(last.alias("_last")) \
        .select(key, day, F.struct(*[F.col(f"_last.{c}") for c in attributes]).alias("_now"))
    by_day = Window.partitionBy(key).orderBy(day)
    starts = daily.withColumn("_before", F.lag("_now").over(by_day)) \
        .where(~F.col("_now").eqNullSafe(F.col("_before")))
    following = F.lead(day).over(by_day)
    return starts.select(key, "_now.*", F.col(day).alias("start_date"),
                         F.date_sub(following, 1).alias("end_date"),
                         following.isNull().alias("is_current"))


def as_of(rows: DataFrame, versions: DataFrame, key: str, day: str,
          attributes: Sequence[str]) -> DataFrame:
    """``rows`` with the ``attributes`` that their member had on their day.

    ``versions`` has ``key``, start_date, end_date (NULL: still valid) and the attributes; the
    spans of a member must not overlap.  A row without a version valid on its day, or without
    a key, gets NULLs.  Rows and version starts are put in one order by day, in which each row
    takes the last version before it, so a member's rows are never paired with all of its
    versions.  They come together in one task: sum the rows up by key and day first.
    """
    kind = versions.select(F.struct("end_date", *attributes)).schema[0].dataType
    dated = rows.select(F.col(key).alias("_key"), F.col(day).alias("_day"), F.lit(1).alias("_turn"),
                        F.struct(*rows.columns).alias("_row"), F.lit(None).cast(kind).alias("_version"))
    starts = versions.select(
        F.col(key).alias("_key"), F.col("start_date").alias("_day"), F.lit(0).alias("_turn"),
        F.lit(None).cast(dated.schema["_row"].dataType).alias("_row"),
        F.struct("end_date", *attributes).alias("_version"))
    so_far = Window.partitionBy("_key").orderBy("_day", "_turn") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = dated.unionByName(starts) \
        .withColumn("_last", F.last("_version", ignorenulls=True).over(so_far)).where("_turn = 1")
    valid = F.col("_last.end_date").isNull() | (F.col("_last.end_date") >= F.col("_day"))
    return found.select("_row.*", *[F.when(valid, F.col(f"_last.{c}")).alias(c) for c in attributes])
