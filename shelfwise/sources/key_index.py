"""An index of a stored table's keys: where the rows of a batch's keys may stand.

Each entry is a key and its place, such as the month partition that holds its row.  Entries
are stored by ranges of keys and sorted by key, so looking up a batch opens only the files of
the ranges that its keys fall into.  New sales have new, high keys: a batch of them finds an
almost empty range, and nothing of the table needs to be read.

An index never misses a place, but may name one that a key has left since.  So entries are
added before the table changes, and a run that stops in between does no harm.  What counts is
always the table; the index only tells where to look.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources import storage

RANGE = "key_range"
# A range spans 2^22 keys, a few megabytes of entries.
RANGE_BITS = 22


def key_range(key: str, bits: int = RANGE_BITS) -> Column:
    return F.shiftright(key, bits).alias(RANGE)


def key_ranges(keys: DataFrame, key: str, bits: int = RANGE_BITS) -> list[int]:
    """The ranges that a batch's keys fall into, at most one for each range there is."""
    found = keys.where(F.col(key).isNotNull()).select(key_range(key, bits)).distinct().collect()
    return [r[RANGE] for r in found]


class KeyIndex:
    """The entries (``key``, ``place``) stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str, key: str, place: str,
                 range_bits: int = RANGE_BITS):
        self.spark, self.path = spark, path
        self.key, self.place = key, place
        self.range_bits = range_bits

    def exists(self) -> bool:
        return storage.exists(self.spark, self.path)

    def _entries(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.key, self.place).distinct() \
            .select("*", key_range(self.key, self.range_bits))

    def publish(self, rows: DataFrame, discard_replaced: bool = False) -> None:
        """Index the keys of ``rows`` anew."""
        storage.publish(self._entries(rows), self.path, [RANGE], [self.key],
                        discard_replaced=discard_replaced)

    def add(self, rows: DataFrame) -> None:
        """Add the keys of ``rows`` at their places, as far as they aren't there yet."""
        new = self._entries(rows)
        if self.exists():
            new = new.join(self._around(rows), [self.key, self.place], "left_anti")
        storage.append(new, self.path, [RANGE], [self.key])

    def entries(self, ranges: list[int]) -> DataFrame:
        """All entries in ``ranges``; no file of another range is opened."""
        return storage.read_parquet(self.spark, self.path).where(F.col(RANGE).isin(ranges)).drop(RANGE)

    def _around(self, keys: DataFrame) -> DataFrame:
        return self.entries(key_ranges(keys, self.key, self.range_bits))

    def find(self, keys: DataFrame) -> DataFrame:
        """The entries of ``keys`` (a table with the key column)."""
        return self._around(keys).join(keys.select(self.key), self.key, "left_semi")

    def places(self, keys: DataFrame) -> Sequence:
        """The places where rows of ``keys`` may stand: a short list, such as months."""
        return [r[0] for r in self.find(keys).select(self.place).distinct().collect()]
