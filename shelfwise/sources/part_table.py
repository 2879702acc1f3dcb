"""A table of parts, such as months, any of which are replaced together in one step.

Each write goes to a folder of its own, and a small file names the folder that holds each part
now.  A reader takes the parts as they were before a change or after it, never a mixture, and
parts that a change leaves alone are neither copied nor moved.  The same small file keeps a note
of the writer's, such as the last batch taken in, so note and rows always belong together.
One writer at a time; folders of earlier writes stay for those who still read them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.sources import storage

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class PartTable:
    """The table at ``path``, whose column ``part`` (a date or plain words) tells its parts."""

    def __init__(self, spark: SparkSession, path: str, part: str, sort_by: Sequence[str] = ()):
        self.spark, self.path = spark, path.rstrip("/")
        self.part, self.sort_by = part, sort_by

    def _now(self) -> dict | None:
        text = storage.pointed(self.spark, f"{self.path}/_parts")
        return json.loads(text) if text else None

    def exists(self) -> bool:
        return self._now() is not None

    def note(self):
        """What the last change noted; None before the first."""
        now = self._now()
        return now and now["note"]

    def _folder(self, value) -> str:
        return f"{self.part}={NO_VALUE if value is None else value}"

    def read(self) -> DataFrame:
        """All rows as of now; filters on ``part`` leave other parts unread."""
        now = self._now()
        if now is None:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = StructType.fromJson(now["schema"])
        if not now["parts"]:
            return self.spark.createDataFrame([], schema)
        folders = [f"{self.path}/{write}/{part}" for part, write in sorted(now["parts"].items())]
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders) \
            .select(*schema.names)

    def replace(self, rows: DataFrame, parts: Iterable | None = None, note=None) -> None:
        """Let ``rows`` be all there is of ``parts``, by default of the whole table.

        ``rows`` must lie in these parts; one without rows disappears.  ``rows`` may come from the
        table itself.
        """
        now = self._now()
        kept = {}
        if now is not None and parts is not None:
            gone = {self._folder(value) for value in parts}
            kept = {part: write for part, write in now["parts"].items() if part not in gone}
            rows = rows.select(*StructType.fromJson(now["schema"]).names)
        write = f"write=w{uuid.uuid4().hex[:12]}"
        storage.publish(rows, f"{self.path}/{write}", [self.part], self.sort_by)
        written = {file.partition("/")[0] for file in
                   storage._files_below(self.spark, f"{self.path}/{write}")
                   if file.startswith(f"{self.part}=")}
        if both := written & set(kept):
            raise ValueError(f"rows outside the replaced parts: {sorted(both)[:5]}")
        storage.point(self.spark, f"{self.path}/_parts", json.dumps({
            "schema": rows.schema.jsonValue(), "note": note,
            "parts": kept | dict.fromkeys(written, write)}))
