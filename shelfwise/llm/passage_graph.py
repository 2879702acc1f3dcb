"""Removal of passages that an earlier document holds as well, by a compacted de Bruijn graph.

The graph's edges are all runs of ``LENGTH`` consecutive words; two edges are joined where
one follows the other in a text.  An edge found in several documents is a repeated passage.
Most edges belong to long paths that never branch, and a path can be handled as one thing:

1. Cut the texts into paths.  Each edge has an anchor, its run of ``ANCHOR`` words with the
   smallest hash.  Equal edges have equal anchors, and the edges of a text with the same
   anchor follow each other.  They form a piece of a path, named by all of its words.
2. Join the pieces.  Where all documents with an anchor have the same piece, the path does
   not branch: the piece is repeated as a whole in all but the first document, or is unique.
   Copies of a piece in later documents are repeated as a whole at branches, too.
3. Take branches apart.  Only a first copy of a piece whose anchor leads to other pieces as
   well is compared edge by edge, with the edges of those.
4. Follow the source coordinates.  Each repeated piece or edge knows the document and place
   where it stands first.  Neighbours that continue each other there make one long passage.

The first copy is found by minimums that are combined before the shuffle, and the joins have
one row for each name on one side, so a passage that a third of all documents share can be
split over many tasks.  A name is a 64-bit hash beside the anchor's own 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import prepare_python
from shelfwise.llm.words import Words, split_words, text_bytes
from shelfwise.session import new_work_dir

LENGTH = 50
ANCHOR = 10
# Hashes are cut to make room for a place in a batch, so the leftmost of equals is least.
PLACE_BITS = 31
BASES = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
MIX = np.uint64(0xD6E8FEB86659FD93)
PASSAGES = "array<struct<start: int, end: int, source: {0}, source_start: int>>"


class Runs:
    """64-bit names of any run of words, from sums of the words' hashes times powers."""

    def __init__(self, hashes: np.ndarray, base: int):
        def powers(of: int) -> np.ndarray:
            steps = np.full(len(hashes) + 1, of, dtype=np.uint64)
            steps[0] = 1
            return np.cumprod(steps)

        mixed = (hashes ^ np.uint64(base)) * MIX
        self.sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum((mixed ^ (mixed >> np.uint64(32))) * powers(base)[:-1], out=self.sums[1:])
        self.back = powers(pow(base, -1, 1 << 64))

    def names(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
        return mixed ^ (mixed >> np.uint64(29))


def anchors(words: Words, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(text, first word of the edge, its anchor's name, its anchor's place) of every edge."""
    short = Runs(words.hashes(), BASES[0])
    places = np.arange(max(0, len(words.starts) - anchor + 1))
    names = short.names(places, places + anchor)
    cut = np.uint64(PLACE_BITS)
    least = (names >> cut << cut) | places.astype(np.uint64)
    width, covered = length - anchor + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    text = words.text_of_word()[:len(least)]
    edges = np.flatnonzero(np.arange(len(least)) + length <= words.first[text + 1])
    picked = (least[edges] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    return text[edges], edges, names[picked], picked


def _signed(names: np.ndarray) -> pa.Array:
    return pa.array(names.view(np.int64))


def _is_later(doc: str, source: str) -> Column:
    """Whether one document comes after another; a missing id comes before all others."""
    return F.coalesce(F.col(doc) > F.col(source), F.col(doc).isNotNull() & F.col(source).isNull())


def cut_out(text: bytes, passages: list[dict]) -> tuple[int, int, bytes, list[dict]]:
    """(words, words removed, what is left, the passages joined where they continue each other)."""
    words = text.split()
    if not passages:
        return len(words), 0, b" ".join(words), []
    joined: list[dict] = []
    left, done = [], 0
    for p in sorted(passages, key=lambda p: p["start"]):
        last = joined[-1] if joined else None
        if last and p["source"] == last["source"] and p["start"] <= last["end"] \
                and p["start"] - p["source_start"] == last["start"] - last["source_start"]:
            last["end"] = max(last["end"], p["end"])
        else:
            joined.append(p)
        left += words[done:max(done, p["start"])]
        done = max(done, p["end"])
    left += words[done:]
    return len(words), len(words) - len(left), b" ".join(left), joined


def remove_known_passages(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Every document without the runs of ``length`` words that a smaller doc_id has as well.

    All runs are judged on the texts as given; a word goes if any such run covers it.
    ``docs`` needs doc_id and text; other columns are ignored.  A NULL text has no words, a
    NULL doc_id comes before all others, rows with the same doc_id do not take words from
    each other, and an empty table gives an empty result.  Returns doc_id, n_words,
    n_removed, kept (the words left, joined by blanks) and passages: what was removed, as
    word places, with the document and word where it stands first.  Passages may overlap if
    they stem from different documents.
    """
    spark = docs.sparkSession
    prepare_python(spark)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"),
                        F.coalesce("text", F.lit("")).alias("text"))

    def to_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column(2))
            text, edges, names, picked = anchors(words, length, anchor)
            new = np.ones(len(edges), dtype=bool)
            new[1:] = (picked[1:] != picked[:-1]) | (text[1:] != text[:-1])
            first, last = edges[new], edges[np.r_[new[1:], True][:len(new)]]
            text, names = text[new], names[new]
            whole = Runs(words.hashes(), BASES[1]).names(first, last + length)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text)),
                 pa.array((first - words.first[text]).astype(np.int32)),
                 pa.array((last - first + 1).astype(np.int32)), _signed(names), _signed(whole)],
                names=["doc_id", "row", "first", "edges", "anchor", "name"])

    folder = new_work_dir(spark, "passages")
    texts.mapInArrow(to_pieces, f"doc_id {id_type}, row long, first int, edges int, anchor long, "
                                "name long").write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    name = ["anchor", "name"]

    def first_copies(found: DataFrame) -> DataFrame:
        """Where each name stands first, if it stands in several places."""
        return found.groupBy(*name).agg(F.min(F.struct("doc_id", "first")).alias("source"),
                                        F.count("*").alias("copies"))

    copies = first_copies(pieces)
    branches = copies.groupBy("anchor").agg((F.count("*") > 1).alias("branches"),
                                            F.sum("copies").alias("all")).where("all > 1")
    known = copies.join(branches, "anchor").select(
        *name, "branches", F.col("source.doc_id").alias("source"),
        F.col("source.first").alias("source_start"))
    repeated = _is_later("doc_id", "source")
    pieces.join(known, name).where(repeated | F.col("branches")) \
        .select("row", "first", "edges", "source", "source_start", repeated.alias("repeated")) \
        .write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")

    def to_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column(2))
            _, edges, names, _ = anchors(words, length, anchor)
            lists = batch.column(3)
            own, flat = lists.value_lengths().to_numpy(), lists.flatten()
            first, count = (flat.field(i).to_numpy().astype(np.int64) for i in range(2))
            text = np.repeat(np.repeat(np.arange(len(own)), own), count)
            first = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)
            start = words.first[text] + first
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text)),
                 pa.array(first.astype(np.int32)), _signed(names[np.searchsorted(edges, start)]),
                 _signed(Runs(words.hashes(), BASES[1]).names(start, start + length))],
                names=["doc_id", "row", "first", "anchor", "name"])

    branching = judged.where(~F.col("repeated")).groupBy("row").agg(
        F.collect_list(F.struct("first", "edges")).alias("pieces"))
    # With the same columns as below, so that one shuffle of the texts serves both joins.
    edges = texts.join(branching, "row").select("doc_id", "row", "text", "pieces").mapInArrow(
        to_edges, f"doc_id {id_type}, row long, first int, anchor long, name long")
    known = first_copies(edges).where("copies > 1").select(
        *name, F.col("source.doc_id").alias("source"), F.col("source.first").alias("source_start"))
    edges = edges.join(known, name).where(repeated).withColumn("edges", F.lit(1))

    columns = ["row", "first", "edges", "source", "source_start"]
    passages = judged.where("repeated").select(*columns).unionByName(edges.select(*columns)) \
        .groupBy("row").agg(F.collect_set(F.struct(
            F.col("first").alias("start"),
            (F.col("first") + F.col("edges") + (length - 1)).alias("end"),
            "source", "source_start")).alias("passages"))

    def to_kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column(1))
            data = data.tobytes()
            rows = [cut_out(data[start:end], found) for start, end, found
                    in zip(at[:-1], at[1:], batch.column(2).to_pylist())]
            count, removed, kept, joined = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(count, pa.int64()),
                 pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string()),
                 pa.array(joined, batch.schema.field(2).type)],
                names=["doc_id", "n_words", "n_removed", "kept", "passages"])

    return texts.join(passages, "row", "left").select("doc_id", "text", "passages").mapInArrow(
        to_kept, f"doc_id {id_type}, n_words long, n_removed long, kept string, "
                 f"passages {PASSAGES.format(id_type)}")
