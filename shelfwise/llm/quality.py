"""A quality classifier for documents: a factorisation machine over what a text shows.

Features are a text's hashed words and its structure (length, word length, repeated
words and lines, shares of letter case, digits, punctuation and symbols), each cut
into steps.  The model adds a weight for each feature and the products of low-rank
factors for each pair of features; the sum over all pairs takes linear time by

    sum_{i<j} <v_i, v_j> x_i x_j = 1/2 (|sum_i v_i x_i|^2 - sum_i |v_i x_i|^2).

It is fitted on at most ``SAMPLE`` labelled documents, in the Spark driver, and
scores every document in the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import int_lists, prepare_python, text_key
from shelfwise.llm.words import split_words

# Labelled documents the model is fitted on at most, drawn by a hash of their id.
SAMPLE = 12_000
WORD_BITS = 17
WORDS = 1 << WORD_BITS
STEPS = 24
STRUCTURE = ("words", "word_length", "distinct", "repeats", "line_repeats", "upper", "digits",
             "punctuation", "symbols", "beyond_ascii")
FEATURES = WORDS + STEPS * len(STRUCTURE)
FACTORS = 8
EPOCHS = 3
BATCH = 128
# A small sample is gone through more often, until so many steps are made.
LEAST_STEPS = 280
RATE = 0.1
DECAY = 1e-5
# A document counts as good from this score on.
KEEP_FROM = 0.3

# Kinds of bytes: 0 lower case and the rest, 1 A-Z, 2 digits, 3 punctuation of
# prose, 4 other symbols, 5 bytes of characters beyond ASCII.
KIND = np.zeros(256, dtype=np.uint8)
KIND[ord("A"):ord("Z") + 1] = 1
KIND[ord("0"):ord("9") + 1] = 2
KIND[list(b".,;:!?'\"()-")] = 3
KIND[list(b"#*$%&|<>[]{}\\/^_~=+@`")] = 4
KIND[128:] = 5


def _repeated_lines(text: bytes) -> float:
    lines = [line for line in text.split(b"\n") if line]
    return 1 - len(set(lines)) / len(lines) if lines else 0.0


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text: ids, and the number of ids of each text."""
    words = split_words(column)
    count = len(words.first) - 1
    hashed = words.hashes()
    of = words.text_of_word()
    n_words = np.diff(words.first)
    ids = (hashed >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    keys = np.unique(of * FEATURES + ids)
    distinct = np.bincount(keys // FEATURES, minlength=count)
    again = (hashed[1:] == hashed[:-1]) & (of[1:] == of[:-1])
    repeats = np.bincount(of[1:][again], minlength=count)
    size = np.bincount(of, weights=words.ends - words.starts, minlength=count)
    bounds = list(zip(words.texts[:-1].tolist(), words.texts[1:].tolist()))
    kinds = np.array([np.bincount(KIND[words.data[a:b]], minlength=6) for a, b in bounds])
    lines = np.array([_repeated_lines(words.data[a:b].tobytes()) for a, b in bounds])
    some, chars = np.maximum(n_words, 1), np.maximum(size, 1)
    shares = np.stack([distinct / some, repeats / some, lines,
                       *(kinds[:, 1:] / chars[:, None]).T])
    steps = np.vstack([np.log2(n_words + 1), 2 * size / some, STEPS * np.sqrt(shares)])
    steps = np.minimum(steps, STEPS - 1).astype(np.int64)
    structure = WORDS + STEPS * np.arange(len(STRUCTURE))[:, None] + steps
    keys = np.concatenate([keys, (np.arange(count) * FEATURES + structure).ravel()])
    keys.sort()
    return keys % FEATURES, np.bincount(keys // FEATURES, minlength=count)


@dataclass
class Model:
    """Bias, weights and factors; ``score`` gives the chance of label 1."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def parts(self, ids: np.ndarray, counts: np.ndarray):
        """Feature values, the summed factors of each text and its score before the logistic."""
        starts = np.cumsum(counts) - counts
        words = counts - len(STRUCTURE)
        value = np.where(ids < WORDS, np.repeat(1 / np.sqrt(np.maximum(words, 1)), counts), 1.0) \
            .astype(np.float32)
        scaled = self.factors[ids] * value[:, None]
        total = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat(np.einsum("ij,ij->i", scaled, scaled), starts)
        pairs = 0.5 * (np.einsum("ij,ij->i", total, total) - squares)
        return value, total, self.bias + np.add.reduceat(self.weights[ids] * value, starts) + pairs

    def score(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.parts(ids, counts)[2].astype(np.float64), -30, 30)))


def fit(ids: np.ndarray, counts: np.ndarray, labels: np.ndarray, seed: int = 7) -> Model:
    """Fit by stochastic gradient descent with adaptive steps on the logistic loss.

    Without any label, every score is 0.5.
    """
    rng = np.random.default_rng(seed)
    model = Model(0.0, np.zeros(FEATURES, dtype=np.float32),
                  rng.normal(0, 0.02, (FEATURES, FACTORS)).astype(np.float32))
    if not len(labels):
        model.factors[:] = 0
        return model
    share = np.clip(labels.mean(), 0.01, 0.99)
    model.bias = float(np.log(share / (1 - share)))
    seen_w = np.full(FEATURES, 1e-6, dtype=np.float32)
    seen_v = np.full((FEATURES, FACTORS), 1e-6, dtype=np.float32)
    starts = np.cumsum(counts) - counts
    for _ in range(max(EPOCHS, -(-LEAST_STEPS * BATCH // len(labels)))):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            own = counts[rows]
            place = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            batch = ids[place + np.repeat(starts[rows], own)]
            value, total, raw = model.parts(batch, own)
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]
            slope = (np.repeat(error, own) * value / len(rows)).astype(np.float32)
            change = slope[:, None] * (np.repeat(total, own, axis=0)
                                       - model.factors[batch] * value[:, None])
            touched, back = np.unique(batch, return_inverse=True)
            for table, seen, step in ((model.weights, seen_w, slope),
                                      (model.factors, seen_v, change)):
                summed = np.zeros((len(touched), *step.shape[1:]), dtype=np.float32)
                np.add.at(summed, back, step)
                summed += DECAY * table[touched]
                seen[touched] += summed ** 2
                table[touched] -= RATE * summed / np.sqrt(seen[touched])
            model.bias -= RATE * 0.1 * float(error.mean())
    return model


def is_held_out(doc_id: str = "doc_id"):
    """True for the fifth of the ids whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """A model of ``labels`` (doc_id, quality 0 or 1) over the texts of ``docs``.

    Held-out ids and NULL labels are passed over; of an id with several labels the
    lowest counts.  At most ``sample`` labelled documents reach the Spark driver.
    """
    prepare_python(docs.sparkSession)
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()
                         & ~is_held_out()) \
        .groupBy("doc_id").agg(F.min("quality").alias("quality")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    drawn = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id") \
        .groupBy("doc_id").agg(F.min("text").alias("text"), F.min("quality").alias("quality"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, counts = features(batch.column(0))
                yield pa.RecordBatch.from_arrays(
                    [int_lists(ids.astype(np.int32), counts), batch.column(1), batch.column(2)],
                    names=["ids", "quality", "doc_id"])

    id_type = drawn.schema["doc_id"].dataType.simpleString()
    found = drawn.select("text", F.col("quality").cast("int"), "doc_id") \
        .mapInArrow(run, f"ids array<int>, quality int, doc_id {id_type}").toArrow() \
        .sort_by("doc_id")
    lists = found.column("ids").combine_chunks()
    return fit(lists.flatten().to_numpy().astype(np.int64), lists.value_lengths().to_numpy(),
               found.column("quality").to_numpy().astype(np.float32))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, row_key, score) of every document, score from 0 to 1.

    Only the text is looked at.  NULL and empty texts are scored by their empty
    structure; repeated rows score alike; an empty table gives an empty result.
    """
    prepare_python(docs.sparkSession)
    rows = docs.select("doc_id", text_key().alias("row_key"), "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES * (FACTORS + 1) floats

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1),
                     pa.array(sent.value.score(*features(batch.column(2))))],
                    names=["doc_id", "row_key", "score"])

    return rows.mapInArrow(run, f"doc_id {id_type}, row_key string, score double")


def keep_good(docs: DataFrame, model: Model, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``keep_from``, with all columns."""
    prepare_python(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = sent.value.score(*features(batch.column(place)))
                yield batch.filter(pa.array(scores >= keep_from))

    return docs.mapInArrow(run, docs.schema)
