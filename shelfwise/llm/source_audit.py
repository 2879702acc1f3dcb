"""How far the sources of each language are apart in the words they use, and which words
set a source apart.

Every source is compared with every other source of its language over all the terms of the
language, most of which are rare and have the same few counts.  So the terms are dealt into
blocks, and in a block each source is a segment tree over the term ids: leaves are counts,
and a node stands for its two children.  Nodes are shared: two subtrees with equal counts,
in one tree or in several, are the same node.  Two trees are compared from their roots
down, side by side; where the same pair of nodes is met again it is only counted, so the
price of two counts is worked out once, not for each term.

All arithmetic is on integers.  A term's share of a group with N terms is
``1 + floor(SCALE * (count + 1) / (N + V))``, V being the number of terms, and the distance
of a share p from a share q is ``floor((p - q)^2 / q)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.batches import prepare_python
from shelfwise.llm.words import split_words
from shelfwise.session import new_work_dir

# SCALE is reached in steps, so that no product of a count outgrows 64 bits.
STEP, STEPS = 1000, 3
# Counts (terms x sources) that one task compares at once.
BLOCK_COUNTS = 1 << 18
# Bytes of text whose terms are counted together before they leave a task.
COUNTED_AT_ONCE = 1 << 24
ABSENT = -1
# Terms are letters and everything beyond ASCII; only A-Z is lower-cased.
TERM_BYTES = np.zeros(256, dtype=bool)
TERM_BYTES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
PAIR, TERM = "pair", "term"


class Forest:
    """Segment trees over the same term ids, one for each row of ``counts``.

    Equal subtrees of the same height are one node.  The width is a power of two; places
    without a term hold ``ABSENT``.
    """

    def __init__(self, counts: np.ndarray):
        self.counts, nodes = np.unique(counts, return_inverse=True)
        nodes = nodes.reshape(counts.shape)
        self.levels, size = [], len(self.counts)
        while nodes.shape[1] > 1:
            pairs, joined = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.levels.append((size, pairs // size, pairs % size))
            nodes, size = joined.reshape(len(nodes), -1), len(pairs)
        self.roots = nodes[:, 0]

    def compare(self, tree: int, others: np.ndarray) -> tuple[np.ndarray, ...]:
        """(place in others, count in tree, count in the other, terms with these counts)."""
        other, times = np.arange(len(others)), np.ones(len(others), dtype=np.int64)
        left, right = np.full(len(others), self.roots[tree]), self.roots[others]
        for size, low, high in reversed(self.levels):
            pairs = (np.concatenate([low[left], high[left]]) + np.tile(other, 2) * size) * size \
                + np.concatenate([low[right], high[right]])
            pairs, place = np.unique(pairs, return_inverse=True)
            times = np.bincount(place, np.tile(times, 2), len(pairs)).astype(np.int64)
            other, pairs = np.divmod(pairs, size * size)
            left, right = np.divmod(pairs, size)
        there = self.counts[left] != ABSENT
        return other[there], self.counts[left[there]], self.counts[right[there]], times[there]


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (count + 1) / total)``, exactly."""
    whole, rest = np.divmod(count + 1, total)
    for _ in range(STEPS):
        digits, rest = np.divmod(rest * STEP, total)
        whole = whole * STEP + digits
    return whole + 1


def distance(own: np.ndarray, base: np.ndarray) -> np.ndarray:
    return (own - base) ** 2 // base


def _count_terms(table: pa.Table) -> pa.RecordBatch:
    """(lang, source, term, n, docs) of a table of lang, source and text."""
    words = split_words(table.column("text").combine_chunks(), TERM_BYTES)
    found = words.strings(lower=True).dictionary_encode()
    size = max(1, len(found.dictionary))
    langs, sources = (table.column(c).combine_chunks().dictionary_encode()
                      for c in ("lang", "source"))
    group = langs.indices.to_numpy().astype(np.int64) * max(1, len(sources.dictionary)) \
        + sources.indices.to_numpy()
    # Once for each document and term, then for each group and term.
    in_doc, times = np.unique(words.text_of_word() * size + found.indices.to_numpy(),
                              return_counts=True)
    key, place = np.unique(group[in_doc // size] * size + in_doc % size, return_inverse=True)
    group, term = np.divmod(key, size)
    lang, source = np.divmod(group, max(1, len(sources.dictionary)))
    return pa.RecordBatch.from_arrays(
        [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)),
         found.dictionary.take(pa.array(term)).cast(pa.string()),
         pa.array(np.bincount(place, times, len(key)).astype(np.int64)),
         pa.array(np.bincount(place, minlength=len(key)))],
        names=["lang", "source", "term", "n", "docs"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.nbytes for b in waiting) >= COUNTED_AT_ONCE:
            yield _count_terms(pa.Table.from_batches(waiting))
            waiting = []
    if waiting:
        yield _count_terms(pa.Table.from_batches(waiting))


def _compare_block(terms: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """What a block of terms adds to each pair of groups, and each group's ``top`` terms in it."""
    found = {"source": [], "part": [], "item": [], "value": []}
    names = groups.column("source").combine_chunks()
    # One row for each group and one for the language as a whole.
    totals = groups.column("n").to_numpy()
    totals = np.append(totals, totals.sum()) + groups.column("terms").to_numpy()[:1].sum()
    language = len(names)
    lists = terms.column("counts").combine_chunks()
    counts = np.zeros((language + 1, len(lists)), dtype=np.int64)
    flat = lists.flatten()
    counts[pc.index_in(flat.field("source"), names).to_numpy(),
           np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())] = \
        flat.field("n").to_numpy()
    counts[language] = counts.sum(axis=0)
    words = terms.column("term").combine_chunks()
    spelled = np.empty(len(words), dtype=np.int64)
    spelled[pc.sort_indices(words.cast(pa.binary())).to_numpy()] = np.arange(len(words))
    # Neighbours of like frequency have more subtrees in common.
    order = np.lexsort((spelled, -counts[language]))
    width = 1 << max(0, len(lists) - 1).bit_length()
    trees = np.full((language + 1, width), ABSENT, dtype=np.int64)
    trees[:, :len(lists)] = counts[:, order]
    forest = Forest(trees)

    def add(source: pa.Array, part: str, item: pa.Array, value: np.ndarray) -> None:
        found["source"].append(source)
        found["part"].append(pa.repeat(part, len(value)))
        found["item"].append(item)
        found["value"].append(pa.array(value, pa.int64()))

    for group in range(language):
        others = np.arange(group + 1, language)
        other, mine, theirs, times = forest.compare(group, others)
        mine = share(mine, totals[group]) if len(mine) else mine
        theirs = share(theirs, totals[others[other]]) if len(theirs) else theirs
        own = pa.repeat(names[group], len(others))
        for source, item, p, q in ((own, names.take(pa.array(others)), mine, theirs),
                                   (names.take(pa.array(others)), own, theirs, mine)):
            value = np.zeros(len(others), dtype=np.int64)
            np.add.at(value, other, distance(p, q) * times)
            add(source, PAIR, item, value)
        if not len(lists):
            continue
        _, mine, whole, _ = forest.compare(group, np.array([language]))
        p, q = share(mine, totals[group]), share(whole, totals[language])
        prices = np.where((p > q) & (mine > 0), distance(p, q), ABSENT)
        # Counts of the group and the language, in the order in which they were compared.
        base = forest.counts[-1] + 1
        known = np.argsort(mine * base + whole)
        at = known[np.searchsorted((mine * base + whole)[known],
                                   counts[group] * base + counts[language])]
        telling = np.flatnonzero(prices[at] >= 0)
        value = prices[at[telling]]
        best = np.lexsort((spelled[telling], -value))[:top]
        add(pa.repeat(names[group], len(best)), TERM, words.take(pa.array(telling[best])),
            value[best])
    return pa.table({name: pa.chunked_array(parts, pa.int64() if name == "value" else pa.string())
                     for name, parts in found.items()})


def audit(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each apart.

    Terms found in at least ``least_docs`` documents of the language are compared.  ``docs``
    needs text, lang and source; other columns are ignored.  NULLs count as empty text, rows
    repeated whole as documents of their own; an empty table gives an empty result.  Returns
    lang, source, part, item, value and rank (from 1 for each source and part, by falling
    value, ties by item).  Part 'pair' has each other source of the language as item; part
    'term' the ``top`` terms with a larger share in the source than in its language.
    """
    spark = docs.sparkSession
    prepare_python(spark)
    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                           for c in ("lang", "source", "text")])
    counted = filled.mapInArrow(_counted, "lang string, source string, term string, n long, docs long") \
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    folder = new_work_dir(spark, "terms")
    # One row for each term, with a count for each source that uses it.
    counted.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("docs").alias("docs")) \
        .where(F.col("docs") >= least_docs).drop("docs").write.parquet(folder)
    terms = spark.read.parquet(folder)
    used = terms.select("lang", F.explode("counts").alias("c")) \
        .groupBy("lang", F.col("c.source").alias("source")).agg(F.sum("c.n").alias("n"))
    groups = filled.select("lang", "source").distinct().join(used, ["lang", "source"], "left") \
        .join(terms.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left") \
        .na.fill(0, ["n", "terms"]).checkpoint()
    size = groups.groupBy("lang").agg((F.count("*") * F.max("terms")).alias("counts")) \
        .agg(F.max("counts")).first()[0] or 0
    blocks = size // BLOCK_COUNTS + 1
    left = terms.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"))
    right = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def run(key: tuple, terms: pa.Table, groups: pa.Table) -> pa.Table:
        found = _compare_block(terms, groups, top)
        return found.add_column(0, "lang", pa.repeat(key[0], len(found)))

    found = left.groupBy("lang", "block").cogroup(right.groupBy("lang", "block")) \
        .applyInArrow(run, "lang string, source string, part string, item string, value long")
    # Parts are told apart before the sum; a term is in one block only.
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = found.withColumn("rank", F.row_number().over(best))
    return ranked.where((F.col("part") == PAIR) | (F.col("rank") <= top))
