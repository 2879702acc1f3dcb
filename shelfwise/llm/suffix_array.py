"""The order of all suffixes of a corpus, and the strings that stand in it more than once.

The difference-cover algorithm, as Spark sorts and joins: suffixes at two of every three places
are sampled and named by the rank of their first three symbols.  While names repeat, the names
are a shorter text of which the same is asked.  The remaining suffixes are ordered by their first
symbol and the sampled suffix after it, and merged in by counting how many come before them.
Equal strings then start next to each other, so each suffix is compared with its neighbours only.

No comparison depends on hashes but the last one, of neighbours' first ``length`` bytes.  Each
byte is sorted and shuffled many times over; to clean a large corpus of repeats,
``suffix_dedup`` gives the same strings at a fraction of the cost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.batches import prepare_python
from shelfwise.llm.suffix_dedup import Hashes
from shelfwise.llm.words import text_bytes

# Places are dealt to tasks in blocks of this many bits.
BLOCK_BITS = 18
# Symbols: 0 lies behind the end of the corpus, 1 ends a text, bytes follow.
TEXT_END, FIRST_BYTE = 1, 2


def running(rows: DataFrame, order: Sequence[str], sums: dict[str, Column]) -> DataFrame:
    """``rows`` with running sums, each row included, in an ``order`` without ties.

    Ranges of rows are summed in their own tasks and shifted by the sums of earlier ranges.
    """
    ranged = rows.withColumns(sums).repartitionByRange(*order) \
        .withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(*[F.sum(c).alias(c) for c in sums]).select(
        "_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in sums])
    so_far = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # One row for each range: broadcast it.
    return ranged.withColumns({c: F.sum(c).over(so_far) for c in sums}) \
        .join(F.broadcast(starts), "_range") \
        .withColumns({c: F.col(c) + F.col(f"_{c}") for c in sums}) \
        .drop("_range", *[f"_{c}" for c in sums])


def with_following(rows: DataFrame, at: str, columns: Sequence[str], steps: int = 2) -> DataFrame:
    """``rows`` with ``columns`` of the next places as ``<column>1``, ``<column>2``; 0 past the end.

    ``at`` must count all rows without gaps.  The first rows of a block also go to the one before.
    """
    block = F.shiftright(at, BLOCK_BITS)
    edge = F.col(at).bitwiseAND((1 << BLOCK_BITS) - 1) < steps
    dealt = rows.withColumn("_block", F.explode(
        F.when(edge & (block > 0), F.array(block, block - 1)).otherwise(F.array(block))))
    ahead = Window.partitionBy("_block").orderBy(at)
    return dealt.withColumns({f"{c}{n}": F.lead(c, n, 0).over(ahead)
                              for c in columns for n in range(1, steps + 1)}) \
        .where(F.col("_block") == block).drop("_block")


def suffix_order(text: DataFrame) -> DataFrame:
    """(at, place): the place from 1 of the suffix at each position of ``text``.

    ``text`` has a ``symbol`` above 0 for each position ``at`` from 0, without gaps.  It is read
    several times, so it should be stored or checkpointed.
    """
    size = text.count()
    if size < 2:
        return text.select("at", F.lit(1).cast("bigint").alias("place"))
    # Sampled names of the first kind must end in one that reaches past the end.
    extra = size % 3 == 1
    if extra:
        text = text.unionByName(text.sparkSession.range(size, size + 1).select(
            F.col("id").alias("at"), F.lit(0).cast("bigint").alias("symbol")))
    kind = F.col("at") % 3
    three = with_following(text.select("at", "symbol"), "at", ["symbol"])
    triple = ["symbol", "symbol1", "symbol2"]
    sampled = three.where(kind != 0)
    names = running(sampled.select(*triple).distinct(), triple, {"name": F.lit(1).cast("bigint")})
    named = sampled.join(names, triple).select("at", "name").checkpoint()
    firsts = (size + 1) // 3 + int(extra)  # positions 1, 4, 7, ...
    if names.agg(F.max("name")).first()[0] == named.count():
        ranks = named.select("at", F.col("name").alias("rank"))
    else:
        index = F.floor((F.col("at") - kind) / 3) + F.when(kind == 1, 0).otherwise(firsts)
        shorter = suffix_order(named.select(index.alias("at"), F.col("name").alias("symbol")).checkpoint())
        ranks = shorter.select(F.when(F.col("at") < firsts, F.col("at") * 3 + 1)
                               .otherwise((F.col("at") - firsts) * 3 + 2).alias("at"),
                               F.col("place").alias("rank"))
    ranked = with_following(text.join(ranks, "at", "left").select(
        "at", "symbol", F.coalesce("rank", F.lit(0)).cast("bigint").alias("rank")), "at",
        ["symbol", "rank"]).where(F.col("at") < size).checkpoint()
    # The suffix past the end, if sampled, ranks first; it is none of the text's.
    own = F.col("rank") - int(extra)

    def merged(other: int, order: Sequence[str]) -> DataFrame:
        """How many suffixes each one passes, of remaining ones and one kind of sampled ones."""
        both = running(ranked.where(kind.isin(0, other)), order,
                       {"rest": (kind == 0).cast("bigint"), "others": (kind == other).cast("bigint")})
        # Remaining suffixes are counted among themselves once.
        rest = F.col("rest") if other == 1 else F.lit(0)
        return both.select("at", F.when(kind == 0, F.col("others") + rest)
                           .otherwise(F.col("rest") + own).alias("passed"))

    return merged(1, ["symbol", "rank1"]).unionByName(merged(2, ["symbol", "symbol1", "rank2"])) \
        .groupBy("at").agg(F.sum("passed").alias("place"))


def repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, start): the strings of ``length`` bytes that start in another place too.

    ``start`` counts the bytes of the text's UTF-8 form; strings do not cross documents.  Other
    columns of ``docs`` are ignored, NULL texts count as empty, and rows repeated whole are
    copies of each other.
    """
    prepare_python(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("row", F.monotonically_increasing_id()).checkpoint()
    ends = running(texts.select("row", F.octet_length("text").alias("size")), ["row"],
                   {"end": (F.col("size") + 1).cast("bigint")})

    def to_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column(2))
            hashes, begins = Hashes(data), batch.column(1).to_numpy()
            for n, row in enumerate(batch.column(0).to_pylist()):
                size = int(at[n + 1] - at[n])
                start = np.arange(at[n], at[n + 1] + 1)
                whole = start + length <= at[n + 1]
                names = np.zeros(size + 1, dtype=np.uint64)
                names[whole] = hashes.of(start[whole], start[whole] + length)
                symbols = np.append(data[at[n]:at[n + 1]].astype(np.int64) + FIRST_BYTE, TEXT_END)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(begins[n] + np.arange(size + 1)), pa.array(symbols),
                     pa.array(np.full(size + 1, row)), pa.array(np.arange(size + 1)),
                     pa.array(names.view(np.int64), mask=~whole)],
                    names=["at", "symbol", "row", "start", "string"])

    text = texts.join(ends, "row").select("row", F.col("end") - F.col("size") - 1, "text") \
        .mapInArrow(to_symbols, "at long, symbol long, row long, start long, string long").checkpoint()
    # Strings too short to count are told apart from hashes of 0 by a flag.
    placed = text.join(suffix_order(text.select("at", "symbol")), "at").select(
        (F.col("place") - 1).alias("place"), "row", "start", F.coalesce("string", F.lit(0)).alias("string"),
        F.col("string").isNotNull().cast("int").alias("whole"))
    pairs = with_following(placed, "place", ["string", "whole", "row", "start"], steps=1) \
        .where("whole = 1 AND whole1 = 1 AND string = string1")
    return pairs.select(F.explode(F.array(F.struct("row", "start"), F.struct(
        F.col("row1").alias("row"), F.col("start1").alias("start")))).alias("s")).select("s.*") \
        .distinct().join(texts.select("row", "doc_id"), "row").select("doc_id", "start")
