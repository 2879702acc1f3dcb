"""Removal of long passages that stand elsewhere too, down to the byte.

Sorting every suffix of a corpus moves each byte many times over.  This does the steps of
the difference-cover algorithm on far fewer suffixes, as only equality over ``LENGTH``
bytes matters here, not the order of suffixes:

1. Sample a cover.  Each string of ``LENGTH`` bytes picks the smallest hashed ``SEED``-byte
   string in it.  The pick depends on the string's own bytes only, so two equal strings
   pick the same place: any two of them share a sampled position, as in a difference
   cover, yet only about one position in seventy is sampled.
2. Name the samples.  Strings that pick the same place lie next to each other and form a
   unit; it is named by its sampled bytes and by all of its bytes.
3. Compare units.  A unit that occurs twice is repeated as a whole, and one whose sampled
   bytes occur nowhere else has no repeated string.
4. Merge the rest.  Only in units that share their sampled bytes with different units are
   the single strings named and compared.

Each batch of texts first compares its own units and strings.  Only one unit of each
sampled name, and one string of each name, is then compared with other batches, standing
for all of them; so a passage that a third of all documents share fills no single task.

Names are 64-bit hashes.  Texts are read twice and moved once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.batches import prepare_python
from shelfwise.llm.words import text_bytes
from shelfwise.session import new_work_dir

LENGTH = 200
SEED = 64
# Hashes are cut to make room for a place in a batch, so the leftmost of equals is least.
PLACE_BITS = 31
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xD6E8FEB86659FD93)
# What a batch knows of a unit.  ASKED and MIXED ones stand for their batch, MIXED where it has
# different units with the same sampled bytes.  The others are settled: a COPY is repeated, so is
# a MODEL, with which open units are compared, and an OPEN one has its strings compared.
ASKED, MIXED, COPY, MODEL, OPEN = range(5)
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


class Hashes:
    """Hashes of any substring of a byte array, from sums of bytes times powers."""

    def __init__(self, data: np.ndarray):
        def powers(base: int) -> np.ndarray:
            steps = np.full(len(data) + 1, base, dtype=np.uint64)
            steps[0] = 1
            return np.cumprod(steps)

        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE)[:-1], out=self.sums[1:])
        self.back = powers(BASE_INVERSE)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
        return mixed ^ (mixed >> np.uint64(29))


def units(data: np.ndarray, texts: np.ndarray, length: int, seed: int):
    """(text, first, last, sampled name, unit name): the strings from first to last pick one place."""
    hashes = Hashes(data)
    none = np.empty(0, dtype=np.int64)
    if len(data) < length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    places = np.arange(len(data) - seed + 1)
    names = hashes.of(places, places + seed)
    cut = np.uint64(PLACE_BITS)
    least = (names >> cut << cut) | places.astype(np.uint64)
    width, covered = length - seed + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    text = np.repeat(np.arange(len(texts) - 1), np.diff(texts))[:len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + length <= texts[text + 1])
    if not len(starts):
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    picked = (least[starts] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    new = np.r_[True, (picked[1:] != picked[:-1]) | (np.diff(text[starts]) > 0)]
    first, last = starts[new], starts[np.r_[new[1:], True]]
    picked = picked[new]
    whole = hashes.of(first, last + length) + (picked - first).astype(np.uint64) * MIX
    return text[first], first - texts[text[first]], last - texts[text[first]], names[picked], whole


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each row of sorted keys is the first of its group, and the group's number."""
    first = np.ones(len(keys[0]), dtype=bool)
    first[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return first, np.cumsum(first) - 1


def settle_units(sampled: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a batch knows of each unit, and for how many equal ones it stands (settled: 0)."""
    order = np.lexsort((whole, sampled))
    leads, seed = _groups(sampled[order])
    first, unit = _groups(sampled[order], whole[order])
    count = np.bincount(unit)[unit]
    mixed = np.bincount(seed, weights=first)[seed] > 1
    state, weight = np.empty(len(order), dtype=np.int8), np.empty(len(order), dtype=np.int32)
    state[order] = np.select([leads & mixed, leads, ~first, count > 1],
                             [MIXED, ASKED, COPY, MODEL], OPEN)
    weight[order] = np.where(leads, count, 0)
    return state, weight


def _dealt(names: np.ndarray, weight: np.ndarray, rows: np.ndarray, places: np.ndarray) -> pa.Array:
    """The names that rows are shuffled by; settled ones are spread evenly."""
    spread = (rows.view(np.uint64) ^ places.astype(np.uint64)) * MIX
    return pa.array(np.where(weight > 0, names, spread).view(np.int64))


def _spans(repeated: DataFrame, start: str, end: str) -> DataFrame:
    return repeated.select("row", F.struct(F.col(start).cast("int").alias("start"),
                                           F.col(end).cast("int").alias("end")).alias("span"))


def cut_out(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """What is left without the spans, the bytes removed and the runs they form."""
    left, done, runs = [], 0, 0
    reached = -1
    for start, end in sorted(spans):
        if start > reached:
            left.append(data[done:start])
            runs += 1
        reached = max(reached, end)
        done = reached
    left.append(data[done:])
    kept = b"".join(left)
    return kept, len(data) - len(kept), runs


def remove_repeats(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """Every document without the bytes of ``length``-byte strings that start elsewhere too.

    Elsewhere is any other place in the same or another document; strings do not cross
    documents, and all are judged on the texts as given.  ``docs`` needs doc_id and text;
    other columns are ignored.  Returns doc_id, n_bytes, n_removed, n_spans (runs of
    removed bytes) and kept (binary).  NULL texts count as empty; rows repeated whole are
    copies of each other; an empty table gives an empty result.  ``docs`` should come from
    a stored table, so that a task that runs again sees the same batches.
    """
    prepare_python(docs.sparkSession)
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"),
                        F.coalesce("text", F.lit("")).alias("text"))

    def to_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column(1))
            text, first, last, sampled, whole = units(data, at, length, seed)
            state, weight = settle_units(sampled, whole)
            rows = batch.column(0).to_numpy()[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
                 _dealt(sampled, weight, rows, first), pa.array(whole.view(np.int64)),
                 pa.array(state), pa.array(weight)],
                names=["row", "first", "last", "sampled", "whole", "state", "weight"])

    found = texts.select("row", "text").mapInArrow(
        to_units, "row long, first int, last int, sampled long, whole long, state byte, weight int")
    alike, same = Window.partitionBy("sampled"), Window.partitionBy("sampled", "whole")
    mixed, settled = F.col("state") == MIXED, F.col("weight") == 0
    # Dealt by the sampled bytes once, which serves both windows.
    shared = found.repartition("sampled").withColumn("times", F.sum("weight").over(same)) \
        .withColumn("one", F.row_number().over(same.orderBy("row", "first")) == 1) \
        .withColumn("all", F.sum(F.col("weight") + mixed.cast("int")).over(alike)) \
        .withColumn("fewest", F.min(F.when(mixed, 1).otherwise(F.col("times"))).over(alike)) \
        .where(settled | (F.col("all") > 1)) \
        .select("row", "first", "last",
                F.when(settled, F.col("state") != OPEN).otherwise(F.col("times") > 1)
                .alias("repeated"),
                F.when(settled, F.col("state") != COPY)
                .otherwise(F.col("one") & (F.col("fewest") <= 1)).alias("compare"))
    # Read several times; as Parquet it takes a fraction of a checkpoint's room.
    path = new_work_dir(docs.sparkSession, "repeats")
    shared.write.parquet(path)
    shared = docs.sparkSession.read.parquet(path)

    # Single strings of the units that differ though they share their sampled bytes.
    open_units = shared.where("compare").groupBy("row").agg(
        F.collect_list(F.struct("first", "last", (~F.col("repeated")).alias("open")))
        .alias("units"))

    def to_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column(1))
            hashes = Hashes(data)
            lists = batch.column(2)
            own, flat = lists.value_lengths().to_numpy(), lists.flatten()
            first, last = (flat.field(i).to_numpy().astype(np.int64) for i in range(2))
            count = last - first + 1
            text = np.repeat(np.repeat(np.arange(len(own)), own), count)
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)
            start = at[text] + place
            # Strings of units that are known to be repeated are only compared with.
            known = ~np.repeat(flat.field(2).to_numpy(zero_copy_only=False), count)
            names = hashes.of(start, start + length)
            order = np.argsort(names, kind="stable")
            leads, name = _groups(names[order])
            weight = np.zeros(len(order), dtype=np.int32)
            weight[order[leads]] = np.bincount(name)
            rows = batch.column(0).to_numpy()[text]
            yield pa.RecordBatch.from_arrays(
                [_dealt(names, weight, rows, place), pa.array(rows, mask=known),
                 pa.array(place.astype(np.int32), mask=known), pa.array(weight)],
                names=["name", "row", "place", "weight"]).filter(pa.array(~known | (weight > 0)))
    # With the same columns as below, so that one shuffle of the texts serves both joins.
    once = texts.join(open_units, "row").dropDuplicates(["row"])
    strings = once.select("row", "text", "units", "doc_id").mapInArrow(
        to_strings, "name long, row long, place int, weight int")
    repeated = strings.withColumn("times", F.sum("weight").over(Window.partitionBy("name"))) \
        .where(F.col("row").isNotNull() & (settled | (F.col("times") > 1)))

    spans = _spans(shared.where("repeated").withColumn("end", F.col("last") + length),
                   "first", "end") \
        .unionByName(_spans(repeated.withColumn("end", F.col("place") + length), "place", "end")) \
        .groupBy("row").agg(F.collect_set("span").alias("spans"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def to_kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).cast(pa.binary()).to_pylist(),
                                   batch.column(2).to_pylist()):
                rows.append((len(text), *cut_out(text, [(s["start"], s["end"])
                                                        for s in spans or ()])))
            size, kept, removed, runs = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        to_kept, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
