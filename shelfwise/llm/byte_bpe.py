"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by the split pattern, and each piece becomes the token ids that its
bytes merge to: again and again the leftmost pair of neighbours with the smallest
rank becomes one token, until no pair has a rank.

Pieces repeat a great deal, so a batch encodes each different piece once.  Pieces
of similar length form the rows of one padded matrix.  In a round every row merges
its best pair; only the two pairs beside a merge are looked up again, in a hash
table of pairs, and rows without a further pair leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.batches import int_lists, prepare_python, texts

# The split pattern that belongs to the rank files.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NO_RANK = np.iinfo(np.int32).max
# A round costs as much as the matrix is wide; longer pieces merge through a heap.
WIDEST = 512
# Different pieces a worker remembers twice over: since the last and since the last
# but one time that it met so many.
REMEMBERED = 250_000
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """An open-addressing hash table from a pair of token ids to the id they merge to."""

    def __init__(self, pairs: dict[int, int]):
        bits = max(4, (4 * len(pairs)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.last = (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, dtype=np.int64)
        self.ids = np.full(1 << bits, NO_RANK, dtype=np.int32)
        keys = np.fromiter(pairs.keys(), dtype=np.int64, count=len(pairs))
        ids = np.fromiter(pairs.values(), dtype=np.int32, count=len(pairs))
        slots = self.slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ids[slots[placed]] = ids[placed]
            keys, ids, slots = (x[~placed] for x in (keys, ids, (slots + 1) & self.last))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * HASH_FACTOR) >> self.shift).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id each pair merges to, ``NO_RANK`` where it does not merge or an id is -1."""
        keys = np.where((left < 0) | (right < 0), -2, (left.astype(np.int64) << 32) | right)
        slots = self.slots(keys)
        found = np.full(len(keys), NO_RANK, dtype=np.int32)
        open_ = np.arange(len(keys))
        while len(open_):
            there = self.keys[slots]
            hit = there == keys[open_]
            found[open_[hit]] = self.ids[slots[hit]]
            go_on = ~hit & (there != -1)
            open_, slots = open_[go_on], (slots[go_on] + 1) & self.last
        return found


class Encoder:
    """Encodes and decodes texts by a table of ranks (a token's id is its rank)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.tokens = {i: token for token, i in ranks.items()}
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int32)
        pairs = {}
        for token, merged in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[(left << 32) | right] = merged
        self.pairs = PairTable(pairs)
        # The ids of pieces met, as the bytes of 32-bit integers.
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}

    def encode(self, documents: Iterable[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        split = [self.split(text) for text in documents]
        if len(self.known) > REMEMBERED:
            self.known, self.known_before = {}, self.known
        new = set(chain.from_iterable(split)).difference(self.known)
        if self.known_before:
            again = new.intersection(self.known_before)
            self.known.update((piece, self.known_before[piece]) for piece in again)
            new -= again
        self.learn(list(new))
        ids = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids, pieces)), dtype=np.int32) for pieces in split]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def learn(self, pieces: list[str]) -> None:
        buckets: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode()
            if data in self.ranks:
                self.known[piece] = self.ranks[data].to_bytes(4, sys.byteorder)
            elif len(data) > WIDEST:
                merged = self.merge_long(self.bytes[list(data)].tolist())
                self.known[piece] = np.array(merged, dtype=np.int32).tobytes()
            else:
                width = -(-len(data) // 4) if len(data) <= 32 else 8 + len(data).bit_length()
                buckets.setdefault(width, []).append((piece, data))
        for bucket in buckets.values():
            self.merge_rows(bucket)

    def merge_rows(self, pieces: list[tuple[str, bytes]]) -> None:
        """Encode pieces of similar length as the rows of one matrix."""
        lengths = np.array([len(data) for _, data in pieces])
        width = int(lengths.max())
        row = np.arange(len(pieces))
        ids = np.full((len(pieces), width + 1), -1, dtype=np.int32)
        ids[np.arange(width + 1) < lengths[:, None]] = \
            self.bytes[np.frombuffer(b"".join(data for _, data in pieces), dtype=np.uint8)]
        ranks = self.pairs.merged(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(-1, width)
        while len(row):
            best = ranks.argmin(axis=1)  # the first of equal ranks: the leftmost pair
            merged = ranks[np.arange(len(row)), best]
            done = merged == NO_RANK
            if done.any():
                tokens, step = ids[done].tobytes(), 4 * ids.shape[1]
                for n, (i, length) in enumerate(zip(row[done].tolist(), lengths[done].tolist())):
                    self.known[pieces[i][0]] = tokens[n * step:n * step + 4 * length]
                row, ids, ranks, lengths, best, merged = (
                    x[~done] for x in (row, ids, ranks, lengths, best, merged))
                if not len(row):
                    break
            # Every row has lost a token, so the matrices get a column narrower.
            at, width = np.arange(len(row)), ids.shape[1] - 1
            columns = np.arange(width)
            ids = np.take_along_axis(ids, columns + (columns > best[:, None]), axis=1)
            ids[at, best] = merged
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= best[:, None]), axis=1)
            lengths = lengths - 1
            inner = best < width - 1
            ranks[at[inner], best[inner]] = self.pairs.merged(merged[inner],
                                                              ids[at[inner], best[inner] + 1])
            inner = best > 0
            ranks[at[inner], best[inner] - 1] = self.pairs.merged(ids[at[inner], best[inner] - 1],
                                                                  merged[inner])

    def merge_long(self, ids: list[int]) -> list[int]:
        """The same merges for one long piece, the best pair taken from a heap."""
        after = [*range(1, len(ids)), -1]
        before = [-1, *range(len(ids) - 1)]
        ranks = self.pairs.merged(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(rank, i) for i, rank in enumerate(ranks) if rank != NO_RANK]
        heapq.heapify(heap)
        ranks.append(NO_RANK)
        while heap:
            rank, i = heapq.heappop(heap)
            if ranks[i] != rank:
                continue  # one of its two tokens has merged meanwhile
            gone = after[i]
            ids[i], ids[gone], ranks[gone] = rank, -1, NO_RANK
            after[i] = after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            near = [(before[i], i), (i, after[i])]
            found = self.pairs.merged(np.array([ids[a] if a >= 0 else -1 for a, _ in near]),
                                      np.array([ids[b] if b >= 0 else -1 for _, b in near]))
            for (a, _), new in zip(near, found.tolist()):
                if a >= 0:
                    ranks[a] = new
                    if new != NO_RANK:
                        heapq.heappush(heap, (new, a))
        return [i for i in ids if i >= 0]


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> Encoder:
    """The encoder of a rank file's content; a worker builds it once."""
    lines = (line.split() for line in vocabulary.splitlines() if line.strip())
    return Encoder({base64.b64decode(token): int(rank) for token, rank in lines})


def read_vocabulary(path: str) -> bytes:
    """The content of a rank file, read by the driver and sent to the executors."""
    with open(path, "rb") as file:
        return file.read()


def _send(spark: SparkSession, vocabulary: bytes):
    prepare_python(spark)
    return spark.sparkContext.broadcast(vocabulary)  # one rank file, under a few MB


def encode(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """(doc_id, ids) of every row of ``docs``; ``ids`` is an array of ints.

    NULL and empty texts give an empty array, repeated rows one result each; other
    columns are ignored.  Special tokens in a text are ordinary text.
    """
    sent = _send(docs.sparkSession, vocabulary)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(sent.value)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = bpe.encode(text.decode() for text in texts(batch.column(1)))
            lists = int_lists(np.concatenate(ids), np.array([len(x) for x in ids]))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the bytes that the ids stand for.

    NULL ids give no bytes.  An id outside the vocabulary raises KeyError.
    """
    sent = _send(encoded.sparkSession, vocabulary)
    id_type = encoded.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(sent.value)
        for batch in batches:
            found = [bpe.decode(ids or ()) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())],
                                             names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids") \
        .mapInArrow(run, f"doc_id {id_type}, ids array<int>, decoded binary")
