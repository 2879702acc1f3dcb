"""A sales table stored for lookups by product, by retailer or by day.

Files sorted by one column answer lookups by the others badly.  Here rows are sorted along a
space-filling curve: each column is ranked by quantiles of its values, and the bits of the
ranks are interleaved.  Rows that are near in all three columns end up near each other, so
every file and row group spans a small part of each column, and Parquet's own minimums and
maximums tell a reader which of them to skip.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.sources import storage

CLUSTERED_BY = ["productid", "retailerid", "date"]
# Each column is cut into 2^5 ranks.
RANK_BITS = 5
# Small row groups, so that much of a file can be skipped.
ROW_GROUP_BYTES = 8 * 1024 * 1024


def with_curve_position(rows: DataFrame, columns: Sequence[str], name: str,
                        bits: int = RANK_BITS) -> DataFrame:
    """``rows`` with their place on the curve through ``columns`` (NULL ranks first)."""
    steps = [n / (1 << bits) for n in range(1, 1 << bits)]
    bounds = rows.agg(*[F.percentile_approx(F.col(c), steps, 1 << (bits + 5)).alias(c)
                        for c in columns]).first()
    ranks = {}
    for c in columns:
        # One constant list to search: a comparison written out for each bound would make the
        # generated code too long to be compiled.
        below = F.array(*[F.lit(bound) for bound in bounds[c] or ()])
        ranks[f"_rank_{c}"] = F.size(F.filter(below, lambda bound: F.coalesce(
            F.col(c) > bound, F.lit(False)))) if bounds[c] else F.lit(0)
    place = F.lit(0)
    for at, rank in enumerate(ranks):
        for bit in range(bits):
            one = F.shiftright(rank, bit).bitwiseAND(F.lit(1))
            place = place.bitwiseOR(F.shiftleft(one, bit * len(columns) + at))
    return rows.withColumns(ranks).withColumn(name, place).drop(*ranks)


def _along_curve(rows: DataFrame, files: int | None) -> DataFrame:
    # The place is a column of its own, so that sorting does not work it out again and again.
    placed = with_curve_position(rows.select(*schemas.SALE_COLUMNS), CLUSTERED_BY, "_place")
    order = ["_place", *CLUSTERED_BY]
    dealt = placed.repartitionByRange(files, *order) if files else placed.repartitionByRange(*order)
    return dealt.sortWithinPartitions(*order).drop("_place")


def publish(rows: DataFrame, path: str, files: int | None = None) -> str:
    """Store ``rows`` at ``path`` for lookups, by default in as many files as Spark finds fit."""
    return storage.publish(_along_curve(rows, files), path,
                           options={"parquet.block.size": str(ROW_GROUP_BYTES)})


def append(rows: DataFrame, path: str) -> str:
    """Add ``rows``, which follow a curve of their own, to the table at ``path``."""
    return storage.append(_along_curve(rows, None), path)


def find(spark: SparkSession, path: str, product: int | None = None, retailer: int | None = None,
         day: _dt.date | None = None) -> DataFrame:
    """The sales with all of the given values; at least one must be given."""
    wanted = {c: v for c, v in zip(CLUSTERED_BY, (product, retailer, day)) if v is not None}
    if not wanted:
        raise ValueError("a product, a retailer or a day must be given")
    rows = storage.read_parquet(spark, path)
    for column, value in wanted.items():
        rows = rows.where(F.col(column) == F.lit(value))
    return rows
