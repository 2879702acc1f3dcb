"""The raw sales table: stored by sale month, clustered by product, retailer and date.

A read of the sales after a date touches only the files of that month and later ones, and
an append adds files only to the months it brings sales for.  A table published with
``keyed`` has an index of its sale ids beside it, which tells the months to read for a batch.

Appended batches are numbered, and their files bear the number.  So what was loaded since an
earlier moment is known whatever its dates are, and read from its own files only.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions import month_start
from shelfwise.sources import storage
from shelfwise.sources.key_index import KeyIndex

MONTH = "sale_month"
CLUSTERED_BY = ["productid", "retailerid", "date"]
NUMBER, WRITES = "load", "writes"
# The number of an appended batch, if any, and Spark's own name of the write.
_FILE = re.compile(r"(?:load-(\d+)-)?part-\d+-([0-9a-f-]{36})")


def by_month(rows: DataFrame) -> DataFrame:
    """The sale columns of ``rows`` and the month partition that each belongs to."""
    return rows.select(*schemas.SALE_COLUMNS, month_start(schemas.DATE_COLUMN).alias(MONTH))


def key_index(spark: SparkSession, path: str) -> KeyIndex:
    """The index of the sale ids of the raw table at ``path``."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return KeyIndex(spark, f"{parent}/_keys/{name}", schemas.KEY_COLUMN, MONTH)


def publish(rows: DataFrame, path: str, discard_replaced: bool = False, keyed: bool = False) -> str:
    """Make ``rows`` the raw table at ``path``, replacing an existing one.

    With ``keyed`` its sale ids are indexed, and later appends keep the index up.
    """
    index = key_index(rows.sparkSession, path)
    monthly = by_month(rows)
    if keyed or index.exists():
        # An index over both the old and the new table is right at any moment.
        index.add(monthly)
    storage.publish(monthly, path, partition_by=[MONTH], sort_by=CLUSTERED_BY,
                    discard_replaced=discard_replaced)
    return path


def append(rows: DataFrame, path: str) -> str:
    """Add ``rows`` to the raw table at ``path`` (created if missing), all at once."""
    index = key_index(rows.sparkSession, path)
    monthly = by_month(rows)
    if index.exists():
        index.add(monthly)
    number = loads(rows.sparkSession, path).get(NUMBER, 0) + 1 \
        if storage.exists(rows.sparkSession, path) else 0
    return storage.append(monthly, path, partition_by=[MONTH], sort_by=CLUSTERED_BY,
                          label=f"load-{number:09d}")


def _written_by(spark: SparkSession, path: str) -> dict[str, tuple[int | None, str]]:
    """Each data file of the table, with the number of its load or None, and its write."""
    storage.settle(spark, path)
    found = {}
    for file in storage._files_below(spark, path.rstrip("/")):
        name = file.rpartition("/")[2]
        if not file.startswith("_") and (match := _FILE.match(name)):
            found[file] = (int(match[1]) if match[1] else None, match[2])
    return found


def loads(spark: SparkSession, path: str) -> dict:
    """What the table is made of now: its latest load, and writes of the table or of months."""
    files = _written_by(spark, path).values()
    return {NUMBER: max((number for number, _ in files if number is not None), default=0),
            WRITES: sorted({write for number, write in files if number is None})}


def loaded_since(spark: SparkSession, path: str, seen: dict | None) -> DataFrame:
    """The sales in files that are not part of ``seen``, an earlier result of ``loads``.

    No other file is opened.  Months that were rewritten since are returned as a whole.
    """
    rows = read(spark, path)
    if seen is None:
        return rows
    new = [f"{path.rstrip('/')}/{file}" for file, (number, write) in _written_by(spark, path).items()
           if (write not in seen[WRITES] if number is None else number > seen[NUMBER])]
    if not new:
        return rows.where(F.lit(False))
    return spark.read.schema(rows.schema).option("basePath", path).parquet(*new)


def holding(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """The months of the raw table in which sales with the ids of ``keys`` may stand.

    All other months are left unread.  A table without an index is read as a whole.
    """
    rows, index = read(spark, path), key_index(spark, path)
    if not index.exists():
        return rows
    return rows.where(F.col(MONTH).isin(index.places(keys)))


def read(spark: SparkSession, path: str) -> DataFrame:
    """The sale columns of the raw table and its partition column ``sale_month``."""
    return storage.read_parquet(spark, path)


def after(raw: DataFrame, mark: _dt.date | None) -> DataFrame:
    """Sales dated after ``mark`` (all without one); months before it are not read."""
    if mark is None:
        return raw
    rows = raw.where(F.col(schemas.DATE_COLUMN) > F.lit(mark))
    if MONTH in raw.columns:
        rows = rows.where(F.col(MONTH) >= F.lit(mark.replace(day=1)))
    return rows
