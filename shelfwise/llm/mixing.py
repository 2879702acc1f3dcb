"""Mixing sources to target weights by Poisson replication.

A source that shall make up a given share of the mixture needs each of its documents
``rate`` times on average.  A document's count is a Poisson variable with that mean,
found by inverting the distribution at a number hashed from the document and a seed;
so each document decides alone, reruns repeat the draw, and no source is ever
gathered in one place.  The copies are then spread over all partitions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import packed, prepare_python

# Sources up to which the table of rates is broadcast; beyond it, it is joined.
BROADCAST_SOURCES = 100_000
# exp(-mean) must not vanish: larger means are drawn in parts, which add up.
LARGEST_MEAN = 500.0
MASS_LEFT = 1e-300


def poisson(uniform: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """The counts at which Poisson distributions first exceed ``uniform`` (in [0, 1))."""
    count = np.zeros(len(mean), dtype=np.int64)
    uniform, mean = uniform.copy(), np.maximum(mean, 0)
    while len(mean):
        part = np.minimum(mean, LARGEST_MEAN)
        mass = np.exp(-part)
        below, k = mass.copy(), np.zeros(len(mean), dtype=np.int64)
        going = np.flatnonzero(uniform >= below)
        while len(going):
            k[going] += 1
            mass[going] *= part[going] / k[going]
            below[going] += mass[going]
            # Past the mean the mass may end before rounding lets the sum reach 1.
            more = (uniform[going] >= below[going]) \
                & ((k[going] < part[going]) | (mass[going] > MASS_LEFT))
            going = going[more]
        count += k
        mean = mean - part
        if not (mean > 0).any():
            return count
        # The next part needs a number of its own.
        uniform = (uniform * 7919.0 + 0.6180339887498949) % 1.0
    return count


def even_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """(source, weight) with weights in proportion to a power of each source's characters.

    1 keeps the sources' shares, 0 makes them equal; between, small sources gain.
    """
    return docs.groupBy("source").agg(F.sum(F.length("text")).alias("chars")) \
        .select("source", F.pow(F.coalesce("chars", F.lit(0)).cast("double"),
                                F.lit(power)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """(source, rate): how often each document of a source shall occur on average.

    The mixture has as many characters as the weighted sources have now.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length("text")).alias("chars"))
    joined = sizes.alias("s").join(weights.alias("w"),
                                   F.col("s.source").eqNullSafe(F.col("w.source"))) \
        .select("s.source", F.coalesce("chars", F.lit(0)).alias("chars"),
                F.greatest("weight", F.lit(0.0)).alias("weight"))
    chars, weight = joined.agg(F.sum("chars"), F.sum(F.when(F.col("chars") > 0, F.col("weight")))) \
        .first()
    known = (F.col("chars") > 0) & F.lit(bool(weight))
    return joined.select("source", F.when(known, F.col("weight") / F.lit(float(weight or 1))
                                          * F.lit(float(chars or 0)) / F.col("chars"))
                         .alias("rate"))


def mix(docs: DataFrame, weights: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` replicated so that each source gets its weight, in random order.

    ``weights`` has one row for each ``source``: a number from 0 up, in any unit.
    Sources without a weight, and sources without any text, keep each document once;
    NULL is a source like any other.  Each copy is a row with all columns of ``docs``.
    Rows that are equal in id and text get the same count.
    """
    prepare_python(docs.sparkSession)
    rates = repetition_rates(docs, weights).checkpoint()
    few = rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    rows = packed(docs).withColumn(
        "uniform", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), 11)
        / F.lit(float(1 << 53)))
    rated = rows.join(F.broadcast(rates) if few else rates,
                      F.col("row.source").eqNullSafe(F.col("source")), "left")

    @F.pandas_udf("long")
    def copies(uniform: pd.Series, rate: pd.Series) -> pd.Series:
        return pd.Series(poisson(uniform.to_numpy(), rate.to_numpy()))

    count: Column = F.when(F.col("rate").isNull(), F.lit(1)) \
        .otherwise(copies("uniform", F.coalesce("rate", F.lit(0.0))))
    drawn = rated.withColumn("copies", count).where(F.col("copies") > 0) \
        .select("row", "uniform", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
                .alias("copy")) \
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "uniform", "copy", "row.doc_id"))
    return drawn.repartition("place").sortWithinPartitions("place").select("row.*")
