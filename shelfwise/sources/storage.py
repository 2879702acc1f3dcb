"""Parquet table storage: staged publish, clustered layout and partition swaps.

Plain Parquet has no transactions, so every write goes to a staged folder
first and is published by renaming directories with the Hadoop FileSystem
API (a metadata operation on HDFS-like stores).  A table is never
overwritten by a plan that reads it, and readers never see a half-written
table.  Replaced data is moved aside into a hidden ``_replaced`` folder of the
table (ignored by Spark's file listing) rather than destroyed; callers that
created the table in the same run may drop it with ``discard_replaced``.

Where a change takes several renames, they are written down first (in a hidden
``_moves`` folder beside the table).  If a run stops midway, the next read or
write of the table through this module finishes them.  A table also keeps its
schema (in a hidden file), so that one without rows can be read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


SCHEMA_FILE = "_schema.json"


def filesystem(spark: SparkSession, path: str):
    """The Hadoop FileSystem holding ``path``, and ``path`` as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return bool(fs.exists(jpath))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = filesystem(spark, src)
    jdst = hadoop_path(spark, dst)
    fs.mkdirs(jdst.getParent())
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not publish {src} as {dst}")


def _remove(spark: SparkSession, path: str) -> None:
    fs, jpath = filesystem(spark, path)
    fs.delete(jpath, True)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file so that it is there as a whole or not at all."""
    fs, _ = filesystem(spark, path)
    parent, _, name = path.rpartition("/")
    draft = f"{parent}/_draft-{name}-{uuid.uuid4().hex[:12]}"
    out = fs.create(hadoop_path(spark, draft), True)
    out.write(bytearray(text.encode()))
    out.close()
    _rename(spark, draft, path)


def _read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = filesystem(spark, path)
    source = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def _record_path(path: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_moves/{name}.json"


def _carry_out(spark: SparkSession, moves: Sequence[Sequence[str]]) -> None:
    """Make the moves that were not made yet, in order."""
    for source, target in moves:
        if exists(spark, source) and not exists(spark, target):
            _rename(spark, source, target)


def _move(spark: SparkSession, path: str, moves: Sequence[Sequence[str]]) -> None:
    """Change the table at ``path`` by renames that a later run finishes if this one stops."""
    record = _record_path(path)
    _write_text(spark, record, json.dumps(list(moves)))
    _carry_out(spark, moves)
    _remove(spark, record)


def settle(spark: SparkSession, path: str) -> None:
    """Finish the renames of a run that stopped while it changed the table at ``path``."""
    record = _record_path(path)
    if exists(spark, record):
        _carry_out(spark, json.loads(_read_text(spark, record)))
        _rename(spark, record, f"{record}.done-{uuid.uuid4().hex[:12]}")


def _staged_name(path: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_staging/{name}-{uuid.uuid4().hex[:12]}"


def _write(df: DataFrame, path: str, partition_by: Sequence[str] = (),
           sort_by: Sequence[str] = (), fmt: str = "parquet",
           options: dict[str, str] | None = None, rebalance: bool = True) -> None:
    data = df
    if partition_by and rebalance:
        # Group rows by partition value before writing, so each value gets few
        # files; the rebalance hint lets adaptive execution split a hot value
        # (one month may hold a large share of the rows) over several tasks.
        data = data.hint("rebalance", *partition_by)
    if sort_by:
        data = data.sortWithinPartitions(*partition_by, *sort_by)
    writer = data.write.mode("errorifexists").format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    if fmt == "parquet":
        _write_text(df.sparkSession, f"{path}/{SCHEMA_FILE}", df.schema.json())


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = (),
            sort_by: Sequence[str] = (), options: dict[str, str] | None = None,
            discard_replaced: bool = False, fmt: str = "parquet",
            rebalance: bool = True) -> str:
    """Write ``df`` to a staged folder, then make it the table at ``path``.

    An existing table at ``path`` is moved aside (or dropped when
    ``discard_replaced`` and the caller created it in this run).  ``df`` may
    read the table it replaces, since the old files stay in place until the
    new ones are complete.  ``rebalance=False`` keeps the caller's
    partitioning (one writer task per partition value).  Returns ``path``.
    """
    spark = df.sparkSession
    settle(spark, path)
    staged = _staged_name(path)
    _write(df, staged, partition_by, sort_by, fmt=fmt, options=options, rebalance=rebalance)
    if exists(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        aside = f"{parent}/_replaced/{name}-{uuid.uuid4().hex[:12]}"
        _move(spark, path, [(path, aside), (staged, path)])
        if discard_replaced:
            _remove(spark, aside)
    else:
        _rename(spark, staged, path)
    return path


def append(df: DataFrame, path: str, partition_by: Sequence[str] = (),
           sort_by: Sequence[str] = (), label: str | None = None) -> str:
    """Append ``df`` to the table at ``path`` (created if missing), all files at once.

    New files are written to a staged folder and then moved into the table, so a
    failed write leaves no part of the batch; a stop during the moves is made good
    by the next use of the table.  ``partition_by`` must be that of the table.  The names of
    the new files begin with ``label``, by default a random one.
    """
    spark = df.sparkSession
    settle(spark, path)
    if not exists(spark, path):
        return publish(df, path, partition_by, sort_by)
    staged = _staged_name(path)
    _write(df, staged, partition_by, sort_by)
    batch = label or uuid.uuid4().hex[:12]
    moves = []
    for inner in _files_below(spark, staged):
        folder, _, name = inner.rpartition("/")
        if name.startswith("part-"):
            moves.append((f"{staged}/{inner}",
                          "/".join(filter(None, [path.rstrip("/"), folder, f"{batch}-{name}"]))))
    _move(spark, path, moves)
    return path


def _files_below(spark: SparkSession, folder: str) -> list[str]:
    """The files in a folder and its subfolders, as paths relative to it."""
    fs, jfolder = filesystem(spark, folder)
    top = f"/{folder.rpartition('/')[2]}/"
    files, found = fs.listFiles(jfolder, True), []
    while files.hasNext():
        found.append(files.next().getPath().toString().split(top, 1)[1])
    return found


def point(spark: SparkSession, path: str, text: str) -> None:
    """Make ``text`` what ``pointed`` returns for ``path``, in one step.

    Each text becomes a new small file, which is there as a whole or not at all, and the one
    with the highest number counts.  So a reader finds the old text or the new one, but never
    none.  Two writers must not point the same path at once.
    """
    last = max((int(name.split(".")[0]) for name in _texts(spark, path)), default=0)
    _write_text(spark, f"{path.rstrip('/')}/{last + 1:012d}.txt", text)


def pointed(spark: SparkSession, path: str) -> str | None:
    """The text that ``path`` was pointed to last; None before the first."""
    names = _texts(spark, path)
    return _read_text(spark, f"{path.rstrip('/')}/{max(names)}") if names else None


def _texts(spark: SparkSession, path: str) -> list[str]:
    if not exists(spark, path):
        return []
    return [name for name in _files_below(spark, path.rstrip("/")) if name[:1].isdigit()
            and name.endswith(".txt")]


def swap_partitions(spark: SparkSession, path: str, staged: str,
                    partitions: Iterable[str], discard_replaced: bool = False) -> None:
    """Replace the partition folders named in ``partitions`` by those of ``staged``.

    ``partitions`` are relative folder names such as ``sale_month=2024-01-01``.
    A partition missing from ``staged`` is emptied (its old folder moved aside).
    """
    fs, _ = filesystem(spark, path)
    moves = []
    aside_root = f"{path.rstrip('/')}/_replaced/{uuid.uuid4().hex[:12]}"
    for part in partitions:
        old = f"{path.rstrip('/')}/{part}"
        new = f"{staged.rstrip('/')}/{part}"
        if fs.exists(hadoop_path(spark, old)):
            moves.append((old, f"{aside_root}/{part}"))
        if fs.exists(hadoop_path(spark, new)):
            moves.append((new, old))
    _move(spark, path, moves)
    if discard_replaced and fs.exists(hadoop_path(spark, aside_root)):
        _remove(spark, aside_root)


def write_staged_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                            sort_by: Sequence[str] = (),
                            options: dict[str, str] | None = None) -> str:
    """Write ``df`` partitioned into a staged folder next to ``path``; return that folder."""
    staged = _staged_name(path)
    _write(df, staged, partition_by, sort_by, options=options)
    return staged


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``, also if it has no rows or its last change was cut short."""
    settle(spark, path)
    described = f"{path.rstrip('/')}/{SCHEMA_FILE}"
    if not exists(spark, described):
        return spark.read.parquet(path)
    schema = StructType.fromJson(json.loads(_read_text(spark, described)))
    return spark.read.schema(schema).parquet(path)
