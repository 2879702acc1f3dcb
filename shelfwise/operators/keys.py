"""Surrogate keys and key constraints.

``dense_keys`` numbers distinct values 1..n in a total order.  Spark's plain
``row_number().over(Window.orderBy(...))`` moves every row into one task, so the
values are dealt into ranges first; each range is numbered in its own task and
shifted by the sizes of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import parsing


def dense_keys(values: DataFrame, order_by: str, key: str, offset: int | Column = 0) -> DataFrame:
    """Number the distinct rows of ``values`` 1..n by ``order_by`` (binary order, NULL last).

    ``values`` must already be distinct on ``order_by``.  ``offset`` is added to
    every key (use the largest existing key to continue a sequence).  Returns
    ``values`` with a bigint ``key`` column.

    The ranges are checkpointed (to ``spark.checkpoint.dir``): the plan that produced
    the values (often a distinct over a large table) runs once, and a task that runs
    again finds its values in the same range.
    """
    order = F.col(order_by).asc_nulls_last()
    ranged = values.repartitionByRange(order).withColumn("_range", F.spark_partition_id()) \
        .checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size")) \
        .select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(order))
    offset = offset if isinstance(offset, Column) else F.lit(offset)
    # ``starts`` has one row for each shuffle partition: broadcast it.
    return ranged.withColumn("_place", place).join(F.broadcast(starts), "_range") \
        .withColumn(key, (F.col("_start") + F.col("_place") + offset).cast("bigint")) \
        .drop("_range", "_start", "_place")


def dealt_by(df: DataFrame, *cols: str) -> DataFrame:
    """The rows of ``df``, those equal in ``cols`` in the same task, for grouping by ``cols``.

    Where nearly all rows differ, counting them before the shuffle joins none of them but
    holds all that an input split has in memory: delivered text unpacks to some twenty times
    its stored size.  Dealt first, each task holds its share of the groups only.  The shares
    keep their number, as stored bytes tell little of the memory that the groups take.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)


def max_key(df: DataFrame, key: str) -> int:
    """Largest stored key, 0 for an empty table (a one-row aggregate)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def key_text_status(c: str | Column) -> Column:
    """'null_key', 'bad_key' or NULL for a readable 64-bit integer key."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.when(c.isNull(), F.lit("null_key"))
            .when(parsing.parse_long(c).isNull(), F.lit("bad_key")))


def key_violations(batch: DataFrame, stored_keys: DataFrame, key: str = "saleid",
                   stored_key: str = "saleid") -> DataFrame:
    """Every key that would fail the raw table's key constraint, and why.

    (violation, sale_key, rows): 'null_key' and 'bad_key' with a NULL key,
    'repeated' for an integer key in two or more batch rows, 'stored' for a key
    already stored.  Batch and stored keys are counted together in one pass.
    """
    keyed = batch.select(key_text_status(key).alias("status"),
                         parsing.parse_long(key).alias("sale_key"))
    bad = (keyed.where(F.col("status").isNotNull()).groupBy("status")
           .agg(F.count(F.lit(1)).alias("rows"))
           .select(F.col("status").alias("violation"), F.lit(None).cast("bigint").alias("sale_key"),
                   "rows"))
    both = keyed.where(F.col("status").isNull()).select("sale_key", F.lit(1).alias("sent")) \
        .unionByName(stored_keys.select(F.col(stored_key).alias("sale_key"), F.lit(0).alias("sent")))
    per_key = (dealt_by(both, "sale_key").groupBy("sale_key")
               .agg(F.sum("sent").alias("rows"), F.min("sent").alias("least"))
               .where(F.col("rows") > 0))
    faults = F.array_compact(F.array(F.when(F.col("rows") > 1, F.lit("repeated")),
                                     F.when(F.col("least") == 0, F.lit("stored"))))
    found = per_key.select(F.explode(faults).alias("violation"), "sale_key", "rows")
    return bad.unionByName(found).select(
        "violation", "sale_key", F.col("rows").cast("bigint").alias("rows"))
