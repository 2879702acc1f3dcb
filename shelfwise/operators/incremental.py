"""Incremental maintenance: high-water marks, date slices, keyed upserts and period refreshes.

Upserts rewrite only the partitions that hold changed rows.  The list of
touched partitions is small (one entry per month) and is the only thing that
reaches the Spark driver; the rows themselves move executor to storage.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import month_start
from shelfwise.sources import storage
from shelfwise.sources.key_index import KeyIndex


def high_water_mark(df: DataFrame, col: str) -> DataFrame:
    """One row: the latest value of ``col``; NULL for an empty table."""
    return df.agg(F.max(col).alias("max_date"))


def mark_value(df: DataFrame, col: str):
    """The latest value of ``col`` as a Python value (None if empty)."""
    return df.agg(F.max(col)).first()[0]


def after_high_water_mark(source: DataFrame, target: DataFrame, source_col: str,
                          target_col: str) -> DataFrame:
    """Source rows dated strictly after the target's latest date (all rows if it is empty).

    The mark is an uncorrelated scalar subquery, evaluated once.
    """
    mark = target.agg(F.max(target_col)).scalar()
    return source.where(mark.isNull() | (F.col(source_col) > mark))


def latest_day(df: DataFrame, date_col: str) -> DataFrame:
    """Rows dated on the latest date present (a scalar subquery, no join)."""
    return df.where(F.col(date_col) == df.agg(F.max(date_col)).scalar())


def latest_month(df: DataFrame, date_col: str, anchor: DataFrame | None = None,
                 anchor_col: str | None = None) -> DataFrame:
    """Rows on or after the first day of the latest month of ``anchor`` (default ``df``)."""
    anchor = df if anchor is None else anchor
    anchor_col = anchor_col or date_col
    start = anchor.agg(month_start(F.max(anchor_col))).scalar()
    return df.where(F.col(date_col) >= start)


def upsert(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is not in ``delta``, plus all of ``delta`` (as a plan)."""
    return target.join(delta.select(key), key, "left_anti").unionByName(delta)


def _partition_dir(names: Sequence[str], values: Sequence) -> str:
    parts = []
    for name, value in zip(names, values):
        text = value.isoformat() if isinstance(value, _dt.date) else str(value)
        parts.append(f"{name}={text}")
    return "/".join(parts)


def upsert_partitioned(spark: SparkSession, path: str, delta: DataFrame, key: str,
                       partition_cols: Sequence[str],
                       partition_exprs: dict[str, Column],
                       sort_by: Sequence[str] = (), discard_replaced: bool = False,
                       options: dict[str, str] | None = None,
                       index: KeyIndex | None = None) -> list[tuple]:
    """Upsert ``delta`` by ``key`` into the partitioned table at ``path``.

    Touched partitions are those of the delta rows and those holding old
    copies of delta keys (a key whose date moved).  Only they are rewritten:
    their new content (kept rows plus delta rows) is written to a staged folder
    and swapped in; a touched partition left without rows disappears.  An ``index`` of the
    table's keys (with its only partition column as place) tells where old copies may be;
    without one the keys of the whole table are read.  ``options`` are the table's write
    options.  Returns the touched partition values.
    """
    stored = storage.read_parquet(spark, path)
    delta_p = delta.withColumns(partition_exprs)
    delta_keys = delta.select(key).distinct()
    old_parts = index.find(delta_keys).select(index.place) if index is not None else \
        stored.join(delta_keys, key, "left_semi").select(*partition_cols)
    new_parts = delta_p.select(*partition_cols)
    touched = [tuple(r) for r in old_parts.unionByName(new_parts).distinct().collect()]
    if not touched:
        return []
    in_touched = _in_partitions(partition_cols, touched)
    kept = stored.where(in_touched).join(delta_keys, key, "left_anti")
    content = kept.unionByName(delta_p.select(*stored.columns))
    staged = storage.write_staged_partitions(content, path, partition_cols, sort_by, options)
    if index is not None:
        index.add(delta_p)
    storage.swap_partitions(spark, path, staged,
                            [_partition_dir(partition_cols, t) for t in touched],
                            discard_replaced=discard_replaced)
    return touched


def _in_partitions(cols: Sequence[str], values: Sequence[tuple]) -> Column:
    if len(cols) == 1:
        return F.col(cols[0]).isin([v[0] for v in values])
    cond = F.lit(False)
    for v in values:
        one = F.lit(True)
        for c, x in zip(cols, v):
            one = one & (F.col(c) == F.lit(x))
        cond = cond | one
    return cond


def replace_partitions(spark: SparkSession, path: str, recomputed: DataFrame,
                       partition_cols: Sequence[str], touched: Sequence[tuple],
                       sort_by: Sequence[str] = (), discard_replaced: bool = False,
                       options: dict[str, str] | None = None) -> None:
    """Replace the ``touched`` partitions of the table at ``path`` by ``recomputed``.

    ``recomputed`` must hold exactly the new rows of the touched partitions;
    a touched partition with no recomputed rows disappears.
    """
    if not touched:
        return
    staged = storage.write_staged_partitions(
        recomputed.where(_in_partitions(partition_cols, touched)), path, partition_cols, sort_by,
        options)
    storage.swap_partitions(spark, path, staged,
                            [_partition_dir(partition_cols, t) for t in touched],
                            discard_replaced=discard_replaced)


def differing(old: DataFrame, new: DataFrame, by: Sequence[str]) -> DataFrame:
    """The values of ``by`` whose rows are not the same in both tables (any order, NULL equal).

    Each group of rows is summed up in its number and two sums of 64-bit row hashes, which
    are combined map-side: no row is shuffled, and a large group fills no single task.
    """
    columns = [F.col(c) for c in new.columns]
    # A hash passes over NULLs, so which columns are NULL goes into it as well.
    row = [*columns, *[c.isNull() for c in columns]]
    sides = old.select(*new.columns, F.lit(-1).alias("_side")).unionByName(
        new.withColumn("_side", F.lit(1)))

    def balance(value: Column) -> Column:
        return F.sum(F.col("_side") * value.cast("decimal(20,0)"))

    return (sides.groupBy(*by).agg(F.sum("_side").alias("_n"),
                                   balance(F.xxhash64(*row)).alias("_a"),
                                   balance(F.xxhash64(F.lit("second"), *row)).alias("_b"))
            .where("_n <> 0 OR _a <> 0 OR _b <> 0").select(*by))


def touched_months(df: DataFrame, date_col: str) -> list[tuple[int, int]]:
    """Distinct (year, month) of ``date_col`` (a short list, one entry per month)."""
    rows = (df.select(F.year(date_col).cast("int").alias("y"),
                      F.month(date_col).cast("int").alias("m")).distinct().collect())
    return sorted((r["y"], r["m"]) for r in rows)

