"""Headed CSV files: the delivered sales feed format.

Writing: NULL becomes an unquoted empty field and empty text a quoted ``""``;
leading and trailing blanks are kept, quotes are doubled, fields with commas or
line breaks are quoted.  Reading: every column is text and bound by header
name; the ``nullValue`` token never occurs, so an unquoted empty field reads
as NULL while ``""`` reads as empty text.  ``multiLine`` keeps quoted line
breaks inside one record (it makes each file one read task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources import storage

# A token that never occurs in feed text, so no field is read as NULL because
# of its content; only an empty unquoted field is.
NULL_TOKEN = "\u0001"

# The column that takes the text of a record whose fields do not match the header, or its
# place in the file.
RECORD = "_record"

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A file with quoted line breaks is read by one task, so its size bounds what a task reads.
RECORDS_PER_FILE = 1_000_000


def read_csv(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] | None = None,
             multiline: bool = True) -> DataFrame:
    """Read headed CSV files with every column as text, binding columns by header name.

    Adds ``source_file`` (the file path).  When ``columns`` is given, the
    header names are matched to them ignoring case and put first; other
    columns (such as partition folder values) follow.
    """
    reader = (spark.read.option("header", "true").option("escape", '"')
              .option("inferSchema", "false").option("nullValue", NULL_TOKEN)
              .option("multiLine", "true" if multiline else "false")
              .option("enforceSchema", "false"))
    df = reader.csv(path if isinstance(path, str) else list(path))
    df = df.withColumn("source_file", F.col("_metadata.file_path"))
    if columns is not None:
        by_lower = {c.lower(): c for c in df.columns}
        wanted = {c.lower() for c in columns}
        extra = [c for c in df.columns if c.lower() not in wanted]
        df = df.select(*[F.col(by_lower[c.lower()]).alias(c) for c in columns], *extra)
    return df


def read_ragged_csv(spark: SparkSession, path: str | Sequence[str],
                    columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Headed CSV files in which records may have too few or too many fields.

    Returns the records with at most as many fields as the header, every column as text,
    with ``is_short`` (fields are absent, which read as NULL), and the longer ones, their whole
    text in ``record``.  Both have ``source_file`` and the partition folder values.  Commas, quotes and
    line breaks within quotes do not count as fields.
    """
    paths = path if isinstance(path, str) else list(path)
    by_lower = {c.lower(): c for c in columns}
    found = spark.read.option("header", "true").csv(paths).columns
    # In the files' own order, as the header check asks for it.
    names = [c for c in found if c.lower() in by_lower]
    extra = [c for c in found if c.lower() not in by_lower]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*names, RECORD]])
    rows = (spark.read.schema(schema).option("header", "true").option("escape", '"')
            .option("nullValue", NULL_TOKEN).option("multiLine", "true")
            .option("enforceSchema", "false").option("columnPruning", "false")
            .option("columnNameOfCorruptRecord", RECORD)
            .csv(paths).withColumn("source_file", F.col("_metadata.file_path")))
    # Only records whose number of fields is not the header's come with their text.
    outside_quotes = F.regexp_replace(F.col(RECORD), '"[^"]*"', "")
    fields = F.length(outside_quotes) - F.length(F.replace(outside_quotes, F.lit(","))) + 1
    is_long = F.coalesce(fields > len(names), F.lit(False))
    named = {by_lower[c.lower()]: F.col(c).alias(by_lower[c.lower()]) for c in names}
    values = [*[named[c] for c in columns], *extra, "source_file"]
    return (rows.where(~is_long).select(*values, F.col(RECORD).isNotNull().alias("is_short")),
            rows.where(is_long).select(*values, F.col(RECORD).alias("record")))


def with_record_numbers(df: DataFrame, file_col: str = "source_file",
                        name: str = "line_no", first: int = 2) -> DataFrame:
    """Number each file's records in file order (the header is line 1).

    Each file is read by one task in order (multi-line mode does not split
    files), so the increasing row id orders a file's records as they appear.
    """
    ordered = df.withColumn("_pos", F.monotonically_increasing_id())
    w = Window.partitionBy(file_col).orderBy("_pos")
    return ordered.withColumn(name, (F.row_number().over(w) + first - 1).cast("bigint")).drop("_pos")


def _numbers_path(path: str) -> str:
    """Where the line numbers of the files at ``path`` are kept: beside them, out of their readers' way."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_line_numbers/{name}"


def write_numbered_csv(df: DataFrame, path: str, columns: Sequence[str], one_file_per: str,
                       number: str, header: Sequence[str] | None = None) -> str:
    """Write headed CSV files in the order of ``number``, and keep each line's number beside them.

    The numbers of a file may have gaps, and different lines may share one; rows equal in
    every column are written once.  ``read_numbered_csv`` gives each line its number back.
    """
    rows = df.select(*columns, one_file_per, number)
    # Equal rows are told by their digests here, so that the texts are dealt to their files once only.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)).alias("_digest")
    lines = rows.select(one_file_per, number, digest).repartition(F.col(one_file_per)).distinct()
    place = F.row_number().over(Window.partitionBy(one_file_per).orderBy(number))
    storage.publish(lines.select(one_file_per, place.cast("bigint").alias(RECORD), number),
                    _numbers_path(path))
    return write_csv(rows, path, columns, header, one_file_per, [number, *columns], repeats=False)


def read_numbered_csv(spark: SparkSession, path: str, columns: Sequence[str], one_file_per: str,
                      number: str) -> DataFrame:
    """The lines of ``write_numbered_csv`` as text, with their file and number."""
    lines = read_csv(spark, path, columns).select(
        *columns, one_file_per, F.monotonically_increasing_id().alias("_pos"))
    numbers = storage.read_parquet(spark, _numbers_path(path))
    # Lines and numbers meet in the tasks of their files, where a line's place is found as well.
    both = lines.unionByName(numbers, allowMissingColumns=True).repartition(F.col(one_file_per))
    in_file = Window.partitionBy(one_file_per, F.col("_pos").isNull()).orderBy("_pos")
    placed = both.withColumn(RECORD, F.coalesce(RECORD, F.row_number().over(in_file)))
    same_place = Window.partitionBy(one_file_per, RECORD)
    return placed.withColumn(number, F.max(number).over(same_place)) \
        .where(F.col("_pos").isNotNull()).select(*columns, one_file_per, number)


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None,
              header: Sequence[str] | None = None, one_file_per: str | None = None,
              order_by: Sequence[str] = (), repeats: bool = True) -> str:
    """Write headed CSV files to a staged folder and publish them at ``path``.

    ``columns`` are written in order, named ``header`` on the header line.
    With ``one_file_per`` every value of that column gets exactly one file
    (all its rows go to one writer task), rows ordered by ``order_by``; the
    value becomes the file's folder name.  Without ``repeats`` rows of a file that are
    equal in ``order_by`` are written once.  Other files end after ``RECORDS_PER_FILE``.
    """
    columns = list(columns or [c for c in df.columns if c != one_file_per])
    header = list(header or columns)
    data = df
    if one_file_per:
        data = data.repartition(F.col(one_file_per))
    if not repeats:
        # Sorted, equal rows follow each other: none but the current ones are held.
        equal = Window.partitionBy(*([one_file_per] if one_file_per else []), *order_by)
        data = data.withColumn("_copy", F.row_number().over(equal.orderBy(order_by[0]))) \
            .where("_copy = 1")
    if one_file_per or order_by:
        data = data.sortWithinPartitions(*([one_file_per] if one_file_per else []), *order_by)
    data = data.select(*[F.col(c).alias(h) for c, h in zip(columns, header)],
                       *([one_file_per] if one_file_per else []))
    options = WRITE_OPTIONS if one_file_per else \
        {**WRITE_OPTIONS, "maxRecordsPerFile": str(RECORDS_PER_FILE)}
    return storage.publish(data, path, partition_by=[one_file_per] if one_file_per else (),
                           options=options, fmt="csv", rebalance=False)


def cast_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text columns to ``schema`` (for files written from already typed rows)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

