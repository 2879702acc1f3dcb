"""Exact top-k search by inner product, block by block with early stops.

A vector's components are the weights of its terms.  Documents are ordered by their
strongest term and cut into ranges; a task holds one range and a share of the queries.
Within a range, blocks of neighbouring documents keep the largest and smallest weight of
each term.  A query sums the maxima of its terms to a bound for each block, visits the
blocks from the highest bound down, and scores all of a block's documents through the
block's forward index (its matrix of weights).  It stops where the next bound is below
its k-th best score, so nothing that could still enter the result is passed over.

Ranges are searched in rounds, each of twice as many ranges as the one before.  A query takes
its k-th best score so far along, and later ranges return only what reaches it.  So the rows
that leave the ranges grow with the number of queries and of rounds, not of ranges.

All scores are integers, so results do not depend on the order of summation.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import ship_package

# Documents of a range, queries that meet a range at once, and documents of a block.
RANGE_DOCUMENTS = 4096
QUERIES_AT_ONCE = 4096
BLOCK_DOCUMENTS = 64
SCALE = 64
NO_SCORE = -np.iinfo(np.int64).max  # its negative fits as well


def integer_weights(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component; NULL if the vector or a component is NULL,
    or if a component is not finite.  One that does not fit 64 bits raises an error."""
    usable = vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))


    def weight(x: Column) -> Column:
        scaled = F.lit(float(scale)) * x.cast("double")
        return F.when(F.abs(scaled) < float(1 << 63), F.floor(scaled)).otherwise(
            F.raise_error(F.lit("a vector component is too large to be scored")).cast("long"))

    return F.when(usable, F.transform(vector, weight))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as the rows of a matrix; shorter ones are filled up with 0."""
    lists = column.combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def search_range(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray,
                 documents: np.ndarray, document_ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best (scores, ids) of each query in one range; ``NO_SCORE`` fills up short rows.

    Only scores from the query's ``least`` on are looked for.  A document with the query's own
    id is passed over; ties go to the smaller id.  A score beyond 64 bits raises an error.
    """
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(documents).max(initial=0)) \
        * queries.shape[1]
    # Sums below 2^53 are exact in floating point, and faster; beyond 2^63 Python's integers are.
    exact = np.float64 if largest < 2 ** 53 else np.int64 if largest < 2 ** 63 else object
    queries, documents = queries.astype(exact), documents.astype(exact)
    starts = np.arange(0, len(documents), BLOCK_DOCUMENTS)
    highest = np.maximum.reduceat(documents, starts)
    lowest = np.minimum.reduceat(documents, starts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), NO_SCORE, dtype=np.int64)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max, dtype=np.int64)
    searching = np.arange(len(queries))
    for turn in range(len(starts)):
        block = order[searching, turn]
        # An equal bound may still bring a smaller id.
        going = bounds[searching, block] >= np.maximum(scores[searching, -1], least[searching])
        searching, block = searching[going], block[going]
        if not len(searching):
            break
        by_block = np.argsort(block, kind="stable")
        for own in np.split(by_block, np.flatnonzero(np.diff(block[by_block])) + 1):
            rows, start = searching[own], starts[block[own[0]]]
            there = slice(start, start + BLOCK_DOCUMENTS)
            found = (queries[rows] @ documents[there].T).astype(np.int64)
            found[query_ids[rows][:, None] == document_ids[there]] = NO_SCORE
            found[found < least[rows][:, None]] = NO_SCORE
            better = (found > NO_SCORE) & (found >= scores[rows, -1][:, None])
            better = better.any(axis=1)
            rows, found = rows[better], found[better]
            if not len(rows):
                continue
            new = np.concatenate([scores[rows], found], axis=1)
            new_ids = np.concatenate([ids[rows], np.broadcast_to(document_ids[there],
                                                                 found.shape)], axis=1)
            best = np.lexsort((new_ids, -new), axis=1)[:, :k]
            scores[rows] = np.take_along_axis(new, best, axis=1)
            ids[rows] = np.take_along_axis(new_ids, best, axis=1)
    return scores, ids


def top_k(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k documents with the highest inner product for each query.

    Both tables have ``id`` (long) and ``weights`` (array of long); rows where one is NULL
    take no part, and shorter vectors count as filled up with zeros.  Of queries with the
    same id the smallest vector stays; documents repeated whole are found repeatedly.
    Returns query_id, rank (from 1), id and score, ties to the smaller id, without the
    documents that have the query's own id.
    """
    ship_package(documents.sparkSession)
    usable = F.col("id").isNotNull() & F.col("weights").isNotNull()
    documents = documents.where(usable).select("id", "weights")
    queries = queries.where(usable).groupBy(F.col("id").alias("query_id")) \
        .agg(F.min("weights").alias("weights")) \
        .checkpoint()
    ranges = max(1, math.ceil(documents.count() / RANGE_DOCUMENTS))
    shares = max(1, math.ceil(queries.count() / QUERIES_AT_ONCE))
    strongest = F.array_position("weights", F.array_max("weights"))
    # Stored, so that a document keeps its range if a task is run again.
    dealt = documents.repartitionByRange(ranges, strongest, "id") \
        .withColumn("range", F.spark_partition_id()).checkpoint()
    ranges = dealt.agg(F.coalesce(F.max("range"), F.lit(0)) + 1).first()[0]
    dealt = dealt.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))

    def run(range_: pa.Table, asked: pa.Table) -> pa.Table:
        found = {"query_id": [], "id": [], "score": []}
        if range_.num_rows and asked.num_rows:
            width = max(int(np.max(t.column("weights").combine_chunks().value_lengths().to_numpy(),
                                   initial=0)) for t in (range_, asked))
            own = _matrix(range_.column("weights"), width)
            ids = range_.column("id").to_numpy()
            order = np.lexsort((ids, own.max(axis=1, initial=0), own.argmax(axis=1))) \
                if width else np.argsort(ids)
            asked_ids = asked.column("query_id").to_numpy()
            scores, best = search_range(_matrix(asked.column("weights"), width), asked_ids,
                                        asked.column("least").to_numpy(), own[order], ids[order], k)
            real = scores != NO_SCORE
            found = {"query_id": np.repeat(asked_ids, real.sum(axis=1)), "id": best[real],
                     "score": scores[real]}
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = dealt.sparkSession.createDataFrame([], "query_id long, id long, score long, rank int")
    start, size = 0, 1
    while start < ranges:
        least = best.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
        asked = queries.join(least, "query_id", "left").na.fill(NO_SCORE, "least").select(
            F.explode(F.sequence(F.lit(start), F.lit(min(start + size, ranges) - 1))).alias("range"),
            F.pmod(F.xxhash64("query_id"), F.lit(shares)).cast("int").alias("share"),
            "query_id", "weights", "least")
        there = dealt.where(F.col("range").between(start, start + size - 1))
        found = there.groupBy("range", "share").cogroup(asked.groupBy("range", "share")) \
            .applyInArrow(run, "query_id long, id long, score long")
        best = best.drop("rank").unionByName(found).withColumn("rank", F.row_number().over(by_score)) \
            .where(F.col("rank") <= k).checkpoint()
        start, size = start + size, size * 2
    return best.select("query_id", "rank", "id", "score")
