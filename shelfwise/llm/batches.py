"""Helpers for operators that hand whole texts to Python in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import ship_package

# Rows of one Arrow batch of texts.  Spark has no bound in bytes, so this keeps
# a batch of very long documents within a worker's memory.
TEXT_ROWS = 512
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare_python(spark: SparkSession) -> None:
    """Ready a session for operators that read texts in Python.

    Sends this package to the executors and lowers the session's Arrow batch size
    to ``TEXT_ROWS`` rows, if it is larger.
    """
    ship_package(spark)
    rows = int(spark.conf.get(BATCH_ROWS, "10000"))
    if rows <= 0 or rows > TEXT_ROWS:
        spark.conf.set(BATCH_ROWS, str(TEXT_ROWS))


def texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text of an Arrow column; NULL gives an empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def text_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key naming a row by its id and its text, usable where ids repeat or are NULL."""
    return F.concat_ws(":", F.coalesce(F.col(doc_id).cast("string"), F.lit("none")),
                       F.hex(F.xxhash64(F.coalesce(F.col(text), F.lit("")))))


def packed(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` in one struct ``row``, so that added columns never clash."""
    return docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))


def int_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and the length of each list."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
