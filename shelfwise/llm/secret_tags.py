"""Secrets in texts: fixed patterns and a linear-chain conditional random field.

Patterns find credentials of known form.  The random field tags every word as the
begin of a secret, inside one or outside, from the word's shape (length, kinds of
characters, changes between them), the words before and after it and the make-up of
the whole text.  It learns from a bounded sample of documents in which the patterns
mark the secrets.  What only restates the patterns (the name and the sign before a value,
its quotes, its exact length) is hidden in part of the examples, so the field has to learn
what such values look like in themselves, and also finds them in other forms.

Tags are decoded by Viterbi over whole texts.  Nearly all words are outside any
secret by such a margin that no neighbour could change their tag; those words cut a
text into short stretches, which are decoded together.  The result is that of one
pass over the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import prepare_python, text_key
from shelfwise.llm.words import Words, split_words

# Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_CHARS, ACCESS_CHARS, HEX_CHARS = 6, 20, 24
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"api")

# Documents the random field is fitted on at most, drawn by a hash of their id.
SAMPLE = 6_000
AROUND = 6  # words on each side of a training example
# What looks random but is no secret: addresses without a login, and UUIDs.
HARMLESS = re.compile(r"""\W*(?:(?:https?|ftp)://[^@]*|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\W*)""",
                      re.IGNORECASE)
OUTSIDE, BEGIN, INSIDE = range(3)
NEIGHBOUR_BITS = 10
# The feature groups of a word and the number of values of each.
GROUPS = {"length_digits": 16 * 8, "changes": 16, "upper": 8, "symbols": 8, "assigned": 2,
          "before": 1 << NEIGHBOUR_BITS, "before_that": 1 << NEIGHBOUR_BITS,
          "after": 1 << NEIGHBOUR_BITS, "shape_before": 16, "shape_after": 16, "file": 8}
OFFSETS = np.cumsum([0, *GROUPS.values()])
# What is hidden in the first, second and third way of showing an example.
SETTING = ("symbols", "assigned", "before", "before_that", "after", "shape_before", "shape_after")
HIDDEN = [(), SETTING, (*SETTING, "length_digits")]
STEPS, RATE, DECAY = 80, 0.3, 1e-4

CLASS = np.zeros(256, dtype=np.uint8)  # 0: anything else
CLASS[ord("a"):ord("z") + 1] = 1
CLASS[ord("A"):ord("Z") + 1] = 2
CLASS[ord("0"):ord("9") + 1] = 3
CLASS[128:] = 1  # letters beyond ASCII, for the most part


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(kind, start, end, start of the value) of each pattern match, by start and kind."""
    found = []
    for match in ASSIGN.finditer(text):
        if len(match[2]) >= ASSIGN_CHARS:
            found.append((0, match.start(), match.end(), match.start(2)))
    for match in ACCESS.finditer(text):
        if match.end() - match.start() >= ACCESS_CHARS:
            found.append((1, match.start(), match.end(), match.start()))
    found += [(2, match.start(), match.end(), match.start()) for match in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], span[0]))


def worth_a_look(words: Words) -> np.ndarray:
    """Texts that can hold a pattern: an assigned name, an access key or a long hex run."""
    data, at = words.data, words.texts
    other = np.flatnonzero(~(((data >= 48) & (data <= 57)) | ((data >= 97) & (data <= 102))))
    other = np.r_[-1, other, len(data)]
    runs = other[:-1][np.diff(other) > HEX_CHARS] + 1
    found = np.zeros(len(at), dtype=bool)
    for run in runs:  # a run may go over into the next texts
        first, last = np.searchsorted(at, [run, other[np.searchsorted(other, run)] - 1], "right")
        found[first - 1:last] = True
    whole = data.tobytes()
    for needle, where in [(b"AKIA", whole), *((word, whole.lower()) for word in ASSIGN_WORDS)]:
        place = where.find(needle)
        while place >= 0:
            text = int(np.searchsorted(at, place, "right")) - 1
            found[text] = True
            place = where.find(needle, int(at[text + 1]))
    return np.flatnonzero(found[:-1])


def word_features(words: Words) -> np.ndarray:
    """One feature id of each group for every word (words x groups)."""
    data, starts, ends = words.data, words.starts, words.ends
    kinds = CLASS[data]
    length = ends - starts

    def count(flags: np.ndarray) -> np.ndarray:
        summed = np.concatenate([[0], np.cumsum(flags, dtype=np.int32)])
        return summed[ends] - summed[starts]

    digits, upper = count(kinds == 3), count(kinds == 2)
    symbols = count(kinds == 0)
    changes = count(np.r_[False, kinds[1:] != kinds[:-1]])
    assigned = count((data == ord("=")) | (data == ord(":")))
    hashed = (words.hashes() >> np.uint64(64 - NEIGHBOUR_BITS)).astype(np.int64)
    steps = np.minimum(np.log2(length + 1) * 2.5, 15).astype(np.int64)
    of = words.text_of_word()
    shape = np.minimum(length // 6, 3) * 4 + np.minimum(digits, 3)

    def moved(values: np.ndarray, by: int) -> np.ndarray:
        """The value of the word ``by`` places on, 0 beyond the text's ends."""
        out = np.zeros_like(values)
        if len(values) > abs(by):
            here, there = (slice(None, -by), slice(by, None)) if by > 0 else \
                (slice(-by, None), slice(None, by))
            out[here] = np.where(of[here] == of[there], values[there], 0)
        return out

    total = np.maximum(np.bincount(of, weights=length, minlength=len(words.first) - 1), 1)
    file_digits = np.bincount(of, weights=digits, minlength=len(total)) / total
    file_step = np.minimum(np.sqrt(file_digits) * 12, 7).astype(np.int64)
    columns = [steps * 8 + (7 * digits) // np.maximum(length, 1), np.minimum(changes, 15),
               (7 * upper) // np.maximum(length, 1), np.minimum(symbols, 7),
               np.minimum(assigned, 1), moved(hashed, -1), moved(hashed, -2), moved(hashed, 1),
               moved(shape, -1), moved(shape, 1), file_step[of]]
    return np.stack(columns, axis=1) + OFFSETS[:-1]


@dataclass
class Field:
    """Weights of each feature for each tag, and of each step from tag to tag."""

    weights: np.ndarray
    steps: np.ndarray

    def decode(self, features: np.ndarray, of: np.ndarray) -> np.ndarray:
        """The best tags of every text's words; ``of`` numbers the text of each word."""
        scores = np.zeros((len(features), 3))
        for group in range(features.shape[1]):
            scores += self.weights[features[:, group]]
        tags = np.zeros(len(scores), dtype=np.int8)
        # What a word can gain at most, through its neighbours, by not being outside.
        gain = max(self.steps[a, tag] + self.steps[tag, b]
                   - self.steps[a, OUTSIDE] - self.steps[OUTSIDE, b]
                   for tag in (BEGIN, INSIDE) for a in range(3) for b in range(3))
        unsure = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= gain)
        if not len(unsure):
            return tags
        new = np.r_[True, (np.diff(unsure) > 1) | (np.diff(of[unsure]) > 0)]
        first = unsure[new]
        length = np.diff(np.r_[np.flatnonzero(new), len(unsure)])
        order = np.argsort(-length, kind="stable")
        first, length = first[order], length[order]
        # Stretches stand between words that are outside, as do a text's ends.
        best = self.steps[OUTSIDE] + scores[first]
        back = np.zeros((len(scores), 3), dtype=np.int8)
        for place in range(1, int(length[0])):
            active = int(np.searchsorted(-length, -place, "left"))
            ways = best[:active, :, None] + self.steps
            back[first[:active] + place] = ways.argmax(axis=1)
            best[:active] = ways.max(axis=1) + scores[first[:active] + place]
        tag = (best + self.steps[:, OUTSIDE]).argmax(axis=1)
        for place in range(int(length[0]) - 1, -1, -1):
            active = int(np.searchsorted(-length, -place, "left"))
            at = first[:active] + place
            tags[at] = tag[:active]
            tag[:active] = back[at, tag[:active]]
        return tags


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + np.squeeze(top, axis=axis)


def fit(features: np.ndarray, tags: np.ndarray) -> Field:
    """Fit on examples of equal length (examples x words x groups, examples x words).

    Maximises the likelihood of the tag sequences by adaptive gradient steps, the
    expected counts coming from the forward-backward recursions.  Without an example
    of a secret the field tags nothing.
    """
    weights, steps = np.zeros((int(OFFSETS[-1]), 3)), np.zeros((3, 3))
    if not (tags != OUTSIDE).any():
        weights[:, OUTSIDE] = 1.0
        return Field(weights, steps)
    seen_w, seen_s = np.full(weights.shape, 1e-8), np.full(steps.shape, 1e-8)
    count, width, groups = features.shape
    flat = features.reshape(-1, groups)
    one = np.eye(3)
    real = one[tags]
    real_steps = np.einsum("nwa,nwb->ab", real[:, :-1], real[:, 1:])
    for _ in range(STEPS):
        scores = weights[flat].sum(axis=1).reshape(count, width, 3)
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, width):
            forward[:, t] += _log_sum(forward[:, t - 1, :, None] + steps, 1)
        for t in range(width - 2, -1, -1):
            backward[:, t] = _log_sum(steps + (scores[:, t + 1] + backward[:, t + 1])[:, None], 2)
        total = _log_sum(forward[:, -1], 1)
        expected = np.exp(forward + backward - total[:, None, None])
        pairs = np.exp(forward[:, :-1, :, None] + steps
                       + (scores + backward)[:, 1:, None, :] - total[:, None, None, None])
        slope = (expected - real).reshape(-1, 3)
        change = np.stack([np.bincount(flat.ravel(), weights=np.repeat(slope[:, tag], groups),
                                       minlength=len(weights)) for tag in range(3)], axis=1)
        for table, seen, by in ((weights, seen_w, change / count + DECAY * weights),
                                (steps, seen_s, (pairs.sum(axis=(0, 1)) - real_steps) / count)):
            seen += by ** 2
            table -= RATE * by / np.sqrt(seen)
    return Field(weights, steps)


def _chars_before(data: np.ndarray) -> np.ndarray:
    """The number of characters before each byte of a UTF-8 text, and in all of it."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def _examples(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of words around each secret the patterns know, and around ordinary words."""
    words = split_words(column)
    features = word_features(words)
    tags = np.zeros(len(features), dtype=np.int64)
    for i in worth_a_look(words):
        data = words.data[words.texts[i]:words.texts[i + 1]]
        low, high = words.first[i], words.first[i + 1]
        chars = _chars_before(data)
        starts = chars[words.starts[low:high] - words.texts[i]]
        for _, _, end, value in pattern_spans(data.tobytes().decode()):
            a, b = np.searchsorted(starts, value, "right") - 1, np.searchsorted(starts, end)
            tags[low + a:low + b] = INSIDE
            tags[low + a] = BEGIN
    # An ordinary word comes from anywhere in a text, as the text's first word decides.
    filled = np.flatnonzero(np.diff(words.first))
    first, count = words.first[filled], np.diff(words.first)[filled]
    drawn = (words.hashes()[first] >> np.uint64(11)).astype(np.int64)
    secrets = np.flatnonzero(tags == BEGIN)
    centres = np.r_[np.repeat(secrets, len(HIDDEN)), first + drawn % count]
    # Each secret is shown in all ways, an ordinary word in one.
    way = np.r_[np.tile(np.arange(len(HIDDEN)), len(secrets)), drawn % len(HIDDEN)]
    # Beyond a text's ends stand words without features.
    of = np.r_[words.text_of_word(), -1]
    places = centres[:, None] + np.arange(-AROUND, AROUND + 1)
    places[(places < 0) | (places >= len(tags))] = len(tags)
    places[of[places] != of[centres][:, None]] = len(tags)
    features, tags = np.vstack([features, OFFSETS[:-1]])[places], np.r_[tags, OUTSIDE][places]
    for number, hidden in enumerate(HIDDEN):
        for group in map(list(GROUPS).index, hidden):
            features[way == number, :, group] = OFFSETS[group]
    return features, tags


def train(docs: DataFrame, sample: int = SAMPLE) -> Field:
    """A field fitted on the secrets that the patterns find in at most ``sample`` documents."""
    prepare_python(docs.sparkSession)
    drawn = docs.select("doc_id").where(F.col("doc_id").isNotNull()).distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id") \
        .groupBy("doc_id").agg(F.min("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, tags = _examples(batch.column(0))
            flat = np.concatenate([features, tags[:, :, None]], axis=2).astype(np.int32)
            rows = [row.tobytes() for row in flat]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["example"])

    found = sorted(row["example"] for row in
                   texts.select("text").mapInArrow(run, "example binary").toArrow().to_pylist())
    examples = np.frombuffer(b"".join(found), dtype=np.int32) \
        .reshape(-1, 2 * AROUND + 1, len(GROUPS) + 1).astype(np.int64)
    return fit(examples[:, :, :-1], examples[:, :, -1])


def find_spans(column: pa.Array, field: Field) -> list[list[tuple[int, int, int]]]:
    """(kind, start, end) of each secret of each text, in code points, by start and kind."""
    words = split_words(column)
    of = words.text_of_word()
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(column))]
    known = {int(i) for i in worth_a_look(words)}
    tags = field.decode(word_features(words), of)
    tagged = np.flatnonzero(tags)
    # A secret begins at its tag, or where an inside tag follows none of its own.
    begins = tagged[(tags[tagged] == BEGIN)
                    | np.r_[True, (np.diff(tagged) > 1) | (np.diff(of[tagged]) > 0)][:len(tagged)]]
    lasts = tagged[np.searchsorted(tagged, np.r_[begins[1:], len(tags)]) - 1] \
        if len(begins) else begins
    marked: dict[int, list[tuple[int, int]]] = {}
    for a, b in zip(begins.tolist(), lasts.tolist()):
        marked.setdefault(int(of[a]), []).append((int(words.starts[a]), int(words.ends[b])))
    for i in sorted(known | set(marked)):
        at = int(words.texts[i])
        data = words.data[at:words.texts[i + 1]]
        own = [span[:3] for span in pattern_spans(data.tobytes().decode())] if i in known else []
        if i in marked:
            marked[i] = [(a, b) for a, b in marked[i]
                         if not HARMLESS.fullmatch(words.data[a:b].tobytes().decode())]
            chars = _chars_before(data)
            for a, b in marked[i]:
                a, b = int(chars[a - at]), int(chars[b - at])
                if not any(a < end and start < b for _, start, end in own if _ < 3):
                    own.append((3, a, b))
        found[i] = sorted(own, key=lambda span: (span[1], span[0]))
    return found


def secret_spans(docs: DataFrame, field: Field) -> DataFrame:
    """(doc_id, row_key, spans) of every document; a span has kind, start and end.

    Places count code points and the end is exclusive.  A tagged span is listed only
    where it touches no pattern match.  NULL and empty texts have no spans, repeated
    rows the same ones; other columns are ignored.
    """
    prepare_python(docs.sparkSession)
    rows = docs.select("doc_id", text_key().alias("row_key"), "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(field)  # a fixed number of weights
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in own]
                     for own in find_spans(batch.column(2), sent.value)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(spans, kind)],
                names=["doc_id", "row_key", "spans"])

    return rows.mapInArrow(run, f"doc_id {id_type}, row_key string, "
                                "spans array<struct<kind:string,start:long,end:long>>")


def mask(text: str, spans: list[tuple[int, int, int]], by: str) -> str:
    """``text`` with every secret replaced; secrets that touch become one."""
    parts, done = [], 0
    for _, start, end in spans:
        if start > done or (start == 0 and not parts):
            parts += [text[done:start], by]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def without_secrets(docs: DataFrame, field: Field, by: str = "[secret]") -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by ``by``; all else stays.

    NULL texts stay NULL.
    """
    prepare_python(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(field)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(place)
            texts = column.to_pylist()
            for i, spans in enumerate(find_spans(column, sent.value)):
                if spans:
                    texts[i] = mask(texts[i], spans, by)
            columns = list(batch.columns)
            columns[place] = pa.array(texts, column.type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)
