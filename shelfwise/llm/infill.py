"""Fill-in-the-middle: a text is cut in three, and its middle is moved to the end.

A model trained on such texts learns to write what belongs between a given beginning and
end.  Cuts fall between units: characters, words or lines.  To find the place after the
n-th unit of a long text without walking through it, the text is divided into blocks of
``BLOCK`` bytes.  A Fenwick tree holds the number of units and of code points that begin in
each block; its descent by halving steps leads to the block with the cut, and only that
block is searched.

What a document becomes depends on its id and text alone, not on its neighbours or on how
the table is divided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import prepare_python, texts
from shelfwise.llm.words import NOT_SPACE

BLOCK = 1024
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Forms of a document: as it was, prefix first, suffix first.
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def character_starts(data: np.ndarray) -> np.ndarray:
    """Marks the first byte of each code point of UTF-8 text."""
    return (data & 0xC0) != 0x80


def _word_starts(data: np.ndarray) -> np.ndarray:
    inside = NOT_SPACE[data]
    inside[1:] &= ~inside[:-1]
    return inside


def _line_starts(data: np.ndarray) -> np.ndarray:
    starts = np.ones(len(data), dtype=bool)
    starts[1:] = data[:-1] == 10
    return starts


UNITS = {"character": character_starts, "word": _word_starts, "line": _line_starts}


class BlockTree:
    """A Fenwick tree over the blocks of a text: how many units and code points begin in each."""

    def __init__(self, text: bytes, unit: str = "character"):
        data = np.frombuffer(text, dtype=np.uint8)
        self.size = len(data)
        self.characters = character_starts(data)
        self.starts = self.characters if unit == "character" else UNITS[unit](data)
        edges = np.arange(0, self.size, BLOCK)
        sums = np.zeros((len(edges) + 1, 2), dtype=np.int64)
        if self.size:
            for kind, marks in enumerate((self.starts, self.characters)):
                np.cumsum(np.add.reduceat(marks, edges, dtype=np.int64), out=sums[1:, kind])
        self.n_units, self.n_characters = sums[-1].tolist()
        place = np.arange(len(sums))
        self.tree = (sums - sums[place - (place & -place)]).tolist()

    def after(self, units: int) -> tuple[int, int]:
        """Where the first ``units`` units end, in bytes and in code points.

        What stands before the first unit belongs to it, and what follows a unit as well.
        """
        if units <= 0:
            return 0, 0
        if units >= self.n_units:
            return self.size, self.n_characters
        block, characters, left = 0, 0, units
        step = 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if block + step < len(self.tree) and self.tree[block + step][0] <= left:
                block += step
                left -= self.tree[block][0]
                characters += self.tree[block][1]
        start = block * BLOCK
        cut = start + int(np.flatnonzero(self.starts[start:start + BLOCK])[left])
        return cut, characters + int(np.count_nonzero(self.characters[start:cut]))


def _draw(seed: int, number: int) -> Column:
    """A number below 2^32 that follows from the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"),
                                                           F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def transform(docs: DataFrame, percent: int = 90, suffix_first_percent: int = 20,
              unit: str = "character", seed: int = 1) -> DataFrame:
    """Every document, ``percent`` % of them with their middle moved to the end.

    Of those, ``suffix_first_percent`` % begin with the suffix.  Texts that are empty or hold
    one of the marks stay plain, so that every text can be restored.  ``docs`` needs doc_id
    and text; other columns are ignored, whatever their names.  A NULL text counts as empty,
    a NULL id as the empty id; rows repeated whole stay repeated; an empty table gives an
    empty result.  Returns doc_id, n_units, form, prefix_chars and middle_chars (code points,
    NULL if plain) and output.
    """
    prepare_python(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((text == "") | marked | (_draw(seed, 2) % 100 >= percent), PLAIN) \
        .when(_draw(seed, 3) % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    drawn = docs.select("doc_id", text.alias("text"), form.alias("form"),
                        _draw(seed, 0).alias("one"), _draw(seed, 1).alias("other"))
    before, after, last = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))

    def cut(text: bytes, form: str, one: int, other: int) -> tuple:
        tree = BlockTree(text, unit)
        if form == PLAIN:
            return tree.n_units, None, None, text
        cuts = sorted((one % (tree.n_units + 1), other % (tree.n_units + 1)))
        (start, prefix), (end, reached) = map(tree.after, cuts)
        parts = [before + text[:start], after + text[end:]]
        if form == SUFFIX_FIRST:
            parts.reverse()
        return tree.n_units, prefix, reached - prefix, b"".join([*parts, last, text[start:end]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = [batch.column(i).to_pylist() for i in (2, 3, 4)]
            rows = [cut(*row) for row in zip(texts(batch.column(1)), *drawn)]
            count, prefix, middle, output = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(count, pa.int64()), batch.column(2),
                 pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                 pa.array(output, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return drawn.mapInArrow(run, f"doc_id {id_type}, n_units long, form string, "
                                 "prefix_chars long, middle_chars long, output string")


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from.

    No mark can arise where a part meets a mark, so exactly three are found.
    """
    parts = F.split(output, "<[PSM]>", -1)
    first, second, middle = (F.element_at(parts, i) for i in (2, 3, 4))
    return F.when(form == PREFIX_FIRST, F.concat(first, middle, second)) \
        .when(form == SUFFIX_FIRST, F.concat(second, middle, first)).otherwise(output)
