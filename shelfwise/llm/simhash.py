"""Near-duplicate detection with SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; bit k is 1 if it is set in over half of the XXH64
hashes (seed 42) of a text's word shingles.  Texts whose fingerprints differ in
few bits are linked, and linked texts form groups.

Fingerprints are compared once each, however many texts share them.  Cut into
``max_distance + 2`` parts, two linked fingerprints agree on at least two parts;
so every pair of parts deals the fingerprints into shards (equal bits in both
parts), and a link is found in some shard.  Each shard gets a BK-tree, in which
the children of a node are keyed by their integer Hamming distance to it.  A
search follows only the edges whose key is within ``max_distance`` of the query's
own distance to the node.  A shard keeps one link for each fingerprint, to the
smallest one it reaches there, so a dense group never turns into all its pairs;
the links then join up to components.

Trees are built where their shard lies and are never broadcast: their total size
grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import prepare_python, text_key, texts
from shelfwise.operators.graph import linked_components

SEED = 42
BITS = 64
# Shingles whose bits are counted at once, and (query, node) pairs of one search
# step: both bound a worker's memory, not what is compared.
COUNT_AT_ONCE = 1 << 16
SEARCH_AT_ONCE = 1 << 20
# Fingerprints gathered before their shards are searched together.
SHARDS_AT_ONCE = 1 << 17


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text, as an unsigned integer.

    A-Z is lower-cased, words are separated by blanks, tabs and line ends.  A
    text shorter than a shingle is one shingle; a text without words gets 0.
    """
    # bytes.lower and bytes.split know ASCII letters and ASCII white space only.
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
    if len(gaps) + 1 <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)][shingle_words - 1:]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(ends), COUNT_AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + COUNT_AT_ONCE], ends[at:at + COUNT_AT_ONCE])],
                          dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    ones = np.packbits(2 * counts > len(ends), bitorder="little")
    return int(ones.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, row_key, fingerprint) of every document; NULL texts count as empty."""
    prepare_python(docs.sparkSession)
    rows = docs.select("doc_id", text_key().alias("row_key"), "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in texts(batch.column(2))],
                             dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found)],
                                             names=["doc_id", "row_key", "fingerprint"])

    return rows.mapInArrow(run, f"doc_id {id_type}, row_key string, fingerprint long")


def build_trees(prints: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BK-trees over distinct fingerprints; ``roots`` has the first position of each one's shard.

    Returns the sorted edge keys ``parent * 65 + distance`` and the child of each.
    """
    waiting = np.flatnonzero(roots != np.arange(len(prints)))
    at = roots[waiting]
    keys, children = [], []
    while len(waiting):
        key = at * (BITS + 1) + np.bitwise_count(prints[waiting] ^ prints[at]).astype(np.int64)
        edge, first, place = np.unique(key, return_index=True, return_inverse=True)
        keys.append(edge)
        children.append(waiting[first])
        # The first fingerprint at each edge becomes the child; the rest go down to it.
        down = np.ones(len(waiting), dtype=bool)
        down[first] = False
        at = waiting[first][place][down]
        waiting = waiting[down]
    if not keys:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    keys, children = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(keys, kind="stable")
    return keys[order], children[order]


def unite(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair (a, b); ``group`` maps a position to its smallest member."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(group, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(higher := group[group], group):
            group[:] = higher


def shard_links(shards: np.ndarray, prints: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint the smallest position it is linked to within its shard.

    ``shards`` is sorted; fingerprints are distinct within a shard.
    """
    count = len(prints)
    new = np.ones(count, dtype=bool)
    new[1:] = shards[1:] != shards[:-1]
    roots = np.flatnonzero(new)[np.cumsum(new) - 1]
    keys, children = build_trees(prints, roots)
    group = np.arange(count)
    stack = [(np.arange(count), roots)]
    while stack:
        query, node = stack.pop()
        if len(query) > SEARCH_AT_ONCE:
            half = len(query) // 2
            stack += [(query[:half], node[:half]), (query[half:], node[half:])]
            continue
        apart = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
        near = (apart <= max_distance) & (query != node)
        unite(group, query[near], node[near])
        low = np.searchsorted(keys, node * (BITS + 1) + np.maximum(apart - max_distance, 0))
        high = np.searchsorted(keys, node * (BITS + 1) + np.minimum(apart + max_distance, BITS),
                               side="right")
        steps = high - low
        total = int(steps.sum())
        if total:
            edge = np.arange(total) - np.repeat(np.cumsum(steps) - steps, steps) \
                + np.repeat(low, steps)
            stack.append((np.repeat(query, steps), children[edge]))
    return group


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """(a, b) links that connect all fingerprints within ``max_distance`` bits of each other.

    ``prints`` has distinct values in its one column ``fingerprint``.
    """
    parts = max_distance + 2
    cuts = [BITS * i // parts for i in range(parts + 1)]
    masks = [((1 << (high - low)) - 1) << low for low, high in zip(cuts, cuts[1:])]
    pairs = [np.array([a | b], dtype=np.uint64).view(np.int64).item()
             for a, b in combinations(masks, 2)]
    dealt = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
        for i, mask in enumerate(pairs)])).alias("shard")) \
        .select("shard.pair", "shard.bits", "fingerprint") \
        .repartition("pair", "bits").sortWithinPartitions("pair", "bits")

    def linked(table: pa.Table) -> pa.RecordBatch:
        pair, bits, prints = (table.column(i).to_numpy() for i in range(3))
        shard = np.cumsum(np.r_[False, (pair[1:] != pair[:-1]) | (bits[1:] != bits[:-1])])
        alone = np.bincount(shard)[shard] == 1
        shard, prints = shard[~alone], prints[~alone]
        group = shard_links(shard, prints.view(np.uint64), max_distance)
        moved = group != np.arange(len(group))
        return pa.RecordBatch.from_arrays([pa.array(prints[moved]), pa.array(prints[group][moved])],
                                          names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows < SHARDS_AT_ONCE:
                continue
            table = pa.Table.from_batches(held)
            pair, bits = table.column(0).to_numpy(), table.column(1).to_numpy()
            # Shards lie together; the last one may go on in the next batch.
            starts = np.flatnonzero((pair[1:] != pair[:-1]) | (bits[1:] != bits[:-1])) + 1
            if len(starts):
                yield linked(table.slice(0, starts[-1]))
                held = table.slice(starts[-1]).to_batches()
                rows -= int(starts[-1])
        if held:
            yield linked(pa.Table.from_batches(held))

    return dealt.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: doc_id, row_key (id and text hash), fingerprint (long),
    component_id (the smallest doc_id of the group; NULL if none has an id) and
    chosen_key (the row_key of the document that stands for the group: the
    smallest doc_id, then the smallest key).  NULL texts count as empty, and texts
    without words share fingerprint 0.  Repeated rows are linked like any others.
    An empty table gives an empty result.
    """
    marked = fingerprints(docs, shingle_words).checkpoint()
    prints = marked.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    found = linked_components(near_links(prints.select("fingerprint"), max_distance), "a", "b")
    grouped = prints.join(found, prints["fingerprint"] == found["node"], "left") \
        .select("fingerprint", "doc_id", "first",
                F.coalesce("component", "fingerprint").alias("component")).checkpoint()
    chosen = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"),
                                              F.min("first")["row_key"].alias("chosen_key"))
    labels = grouped.select("fingerprint", "component").join(chosen, "component") \
        .select("fingerprint", "component_id", "chosen_key")
    return marked.join(labels, "fingerprint") \
        .select("doc_id", "row_key", "fingerprint", "component_id", "chosen_key")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; all columns stay."""
    kept = near_duplicates(docs, shingle_words, max_distance) \
        .where(F.col("row_key") == F.col("chosen_key")).select("row_key").distinct()
    columns = [F.col(f"row.`{name}`").alias(name) for name in docs.columns]
    rows = docs.select(text_key().alias("row_key"),
                       F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    # Rows repeated whole share a key: one of them stays.
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*columns)
