"""Ingest jobs over the delivered feed and the stored raw table.

Each job works in a fresh folder below the session's checkpoint folder: the
raw table it starts from is the stored ``sales_stored`` table, which is only
read; loads go to the job's own copy.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators import cleaning, feed_quality
from shelfwise.plans import ingest
from shelfwise.plans.feed_jobs import (
    CLEAN_COLUMNS_SQL,
    FILTER_COLUMN,
    FILTER_VALUE,
    QUARANTINED_SQL,
    SALE_COLS_SQL,
    int_sql,
)
from shelfwise.session import new_work_dir
from shelfwise.sources import csv_files, raw_table, storage, tables
from shelfwise.sources.part_table import PartTable

_KEY = int_sql("saleid")
INGEST_REPLACE_RAW_SQL = f"""WITH d AS (
  SELECT COUNT(*) AS n, BOOL_OR({' OR '.join(f'{c} IS NULL' for c in schemas.SALE_COLUMNS)})
         AS has_null
  FROM sales_feed GROUP BY {SALE_COLS_SQL}),
p AS (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows_read,
             CAST(COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS duplicate_rows,
             CAST(COALESCE(SUM(n) FILTER (WHERE has_null), 0) AS BIGINT) AS null_rows FROM d),
k AS (SELECT COALESCE(MAX(n) > 1, FALSE) AS duplicate_keys
      FROM (SELECT saleid, COUNT(*) AS n FROM sales_feed GROUP BY 1)),
g AS (SELECT {_KEY} AS k, COUNT(*) AS n FROM sales_feed GROUP BY 1),
a AS (SELECT COALESCE(SUM(n), 0) > 0
             AND COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) = 0
             AND COALESCE(SUM(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) = 0 AS accepted
      FROM g)
SELECT p.rows_read, p.duplicate_rows, p.null_rows, k.duplicate_keys,
       CASE WHEN a.accepted THEN p.rows_read ELSE 0 END AS rows_loaded, a.accepted
FROM p, k, a"""
INGEST_APPEND_RAW_SQL = f"""WITH g AS (
  SELECT {_KEY} AS k, COUNT(*) AS n FROM sales_feed GROUP BY 1),
r AS (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows_read,
             CAST(COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS bad_keys,
             CAST(COALESCE(SUM(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) AS BIGINT)
               AS repeated_key_rows,
             CAST(COALESCE(SUM(n) FILTER (WHERE k IN (SELECT saleid FROM sales_stored)), 0)
                  AS BIGINT) AS stored_key_rows
      FROM g)
SELECT rows_read, bad_keys, repeated_key_rows, stored_key_rows,
       CASE WHEN rows_read > 0 AND bad_keys = 0 AND repeated_key_rows = 0 AND stored_key_rows = 0
            THEN rows_read ELSE 0 END AS rows_loaded,
       rows_read > 0 AND bad_keys = 0 AND repeated_key_rows = 0 AND stored_key_rows = 0
         AS accepted
FROM r"""
INGEST_FILTERED_BATCH_SQL = (f"SELECT * FROM (SELECT {CLEAN_COLUMNS_SQL} FROM sales_feed) "
                             f"WHERE channel = '{FILTER_VALUE}'")
CONFORM_RAW_SCHEMA_SQL = f"""WITH c AS (SELECT {CLEAN_COLUMNS_SQL} FROM sales_feed)
SELECT {_KEY} AS saleid, productid, productname, brand, category, retailerid, retailername,
       channel, location, quantity, price, date
FROM c WHERE NOT EXISTS (SELECT 1 FROM sales_feed WHERE ({_KEY}) IS NULL)"""
# The file whose batch the guarded replacement uses by default: the first one requested.
FIRST_FILE_SUBQUERY = ("(SELECT file_name FROM ingest_runs "
                            "ORDER BY requested_at, run_id LIMIT 1)")
FULL_REFRESH_EMPTY_GUARD_SQL = f"""WITH b AS (
  SELECT {CLEAN_COLUMNS_SQL} FROM sales_feed WHERE file_name = {FIRST_FILE_SUBQUERY}),
g AS (SELECT {_KEY} AS k, COUNT(*) AS n FROM b GROUP BY 1),
a AS (SELECT COALESCE(SUM(n), 0) > 0 AND COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) = 0
             AND COALESCE(SUM(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) = 0 AS ok FROM g)
SELECT {_KEY} AS saleid, productid, productname, brand, category, retailerid, retailername,
       channel, location, quantity, price, date FROM b WHERE (SELECT ok FROM a)
UNION ALL
SELECT * FROM sales_stored WHERE NOT (SELECT ok FROM a)"""
QUARANTINE_COLUMNS = ["file_name", "line_no", "saleid", "reasons", "quarantined"]
_MERGE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in
                        ["file_time", "file_name", "line_no", "productid", "productname",
                         "brand", "category", "retailerid", "retailername", "channel",
                         "location", "quantity", "price", "date"])
# w: the latest delivered version of each sale.
_WINNERS = f"""t AS (
  SELECT file_name, MIN(requested_at) AS file_time FROM ingest_runs GROUP BY 1),
c AS (SELECT {_KEY} AS sale_key, {CLEAN_COLUMNS_SQL}, f.file_name, f.line_no, t.file_time
      FROM sales_feed f JOIN t USING (file_name)),
w AS (SELECT * FROM c WHERE sale_key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY sale_key ORDER BY {_MERGE_ORDER}) = 1)"""
MERGE_FEED_INTO_RAW_SQL = f"""WITH {_WINNERS}
SELECT * FROM sales_stored WHERE saleid NOT IN (SELECT sale_key FROM w)
UNION ALL
SELECT sale_key, productid, productname, brand, category, retailerid, retailername, channel,
       location, quantity, price, date FROM w"""
RELOAD_PERIOD_SQL = f"""WITH {_WINNERS},
p AS (SELECT saleid FROM sales_stored
      WHERE date >= (SELECT date_trunc('month', MAX(date)) FROM sales_stored)),
new AS (SELECT * FROM w WHERE sale_key IN (SELECT saleid FROM p) OR date BETWEEN
        (SELECT date_trunc('month', MAX(date)) FROM sales_stored) AND (SELECT MAX(date) FROM sales_stored))
SELECT * FROM sales_stored WHERE NOT EXISTS (SELECT 1 FROM new)
   OR (saleid NOT IN (SELECT saleid FROM p) AND saleid NOT IN (SELECT sale_key FROM new))
UNION ALL
SELECT sale_key, productid, productname, brand, category, retailerid, retailername, channel,
       location, quantity, price, date FROM new"""
# Feed rows whose every value reads, cleaned, equal ones once.
GOOD_FEED_ROWS_SQL = f"""SELECT DISTINCT {_KEY} AS saleid, * EXCLUDE (saleid) FROM (
  SELECT {CLEAN_COLUMNS_SQL} FROM sales_feed WHERE NOT ({QUARANTINED_SQL}))"""
LOAD_GOOD_FEED_ROWS_SQL = f"""SELECT * FROM sales_stored
UNION ALL
SELECT * EXCLUDE (n) FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY saleid) AS n FROM ({GOOD_FEED_ROWS_SQL}))
WHERE n = 1 AND saleid NOT IN (SELECT saleid FROM sales_stored)"""
# Round trips: the files read back equal what was written.
WRITE_RAW_BY_MONTH_SQL = "SELECT * FROM sales_stored"
READ_FEED_CSV_SQL = "SELECT DISTINCT * FROM sales_feed"
WRITE_CLEAN_CSV_SQL = f"SELECT {CLEAN_COLUMNS_SQL} FROM sales_feed"


def ingest_replace_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """All feed lines as one batch: profile, clean, key-check, replace the raw table."""
    work = new_work_dir(spark, "ingest_replace")
    result = ingest.ingest_replace(spark, tables.sales_feed(spark, base_dir), f"{work}/raw")
    return spark.createDataFrame([result.report], ingest.REPLACE_REPORT)


def ingest_append_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """All feed lines as one batch appended to the raw table after the key check."""
    work = new_work_dir(spark, "ingest_append")
    result = ingest.ingest_append(spark, tables.sales_feed(spark, base_dir),
                                  tables.sales_stored(spark, base_dir), f"{work}/raw")
    return spark.createDataFrame([result.report], ingest.APPEND_REPORT)


def ingest_filtered_batch(spark: SparkSession, base_dir: str,
                          filter_column: str | None = FILTER_COLUMN,
                          filter_value: str | None = FILTER_VALUE) -> DataFrame:
    """Cleaned feed lines whose chosen column equals a value (filter after cleaning)."""
    clean = cleaning.clean_sales_rows(tables.sales_feed(spark, base_dir).select(
        *schemas.SALE_COLUMNS))
    return cleaning.filter_equals(clean, filter_column, filter_value)


def conform_raw_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned feed in the raw types; nothing when any sale id is unreadable."""
    clean = cleaning.clean_sales_rows(tables.sales_feed(spark, base_dir).select(
        *schemas.SALE_COLUMNS))
    try:
        return ingest.conform(clean)
    except ingest.BatchRejected:
        return spark.createDataFrame([], schemas.RAW_SCHEMA)


def _file_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.ingest_runs(spark, base_dir).groupBy("file_name") \
        .agg(F.min("requested_at").alias("file_time"))


def merge_feed_into_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the whole feed into the raw table by sale id; the latest delivery wins."""
    feed = tables.sales_feed(spark, base_dir)
    ingest.set_aside_unreadable(feed, f"{new_work_dir(spark, 'merge')}/set_aside")
    return ingest.merge_feed(feed_quality.keyed_clean_rows(feed), _file_times(spark, base_dir),
                             tables.sales_stored(spark, base_dir))


def reload_period(spark: SparkSession, base_dir: str, first_day: _dt.date | None = None,
                  last_day: _dt.date | None = None) -> DataFrame:
    """The raw table after a period's sales were replaced by what the feed now holds for it.

    By default the period is the month of the latest stored sale, up to that sale's day.
    """
    stored = tables.sales_stored(spark, base_dir)
    last_day = last_day or stored.agg(F.max("date")).first()[0]
    if last_day is None:
        return stored
    work = new_work_dir(spark, "reload")
    raw = PartTable(spark, f"{work}/sales_data_raw", raw_table.MONTH, raw_table.CLUSTERED_BY)
    raw.replace(raw_table.by_month(stored))
    delivered = ingest.latest_versions(
        feed_quality.keyed_clean_rows(tables.sales_feed(spark, base_dir)), _file_times(spark, base_dir))
    ingest.reload_period(raw, delivered, first_day or last_day.replace(day=1), last_day,
                         f"{work}/removed")
    return raw.read().select(*schemas.SALE_COLUMNS)


def quarantine_faulty_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows with their fault reasons; faulty ones are stored apart, the others loaded."""
    work = new_work_dir(spark, "quarantine")
    flagged = feed_quality.fault_reasons(tables.sales_feed(spark, base_dir))
    storage.publish(flagged, f"{work}/rows", partition_by=["quarantined"], rebalance=False)
    back = storage.read_parquet(spark, f"{work}/rows")
    # Partition values are read back as text; restore the flag's type.
    back = back.withColumn("quarantined", F.col("quarantined").cast("boolean"))
    good = back.where(~F.col("quarantined")).select(*[f.name for f in schemas.FEED_SCHEMA.fields])
    ingest.load_good_rows(spark, good, spark.createDataFrame([], schemas.RAW_SCHEMA),
                          f"{work}/sales_data_raw", f"{work}/set_aside")
    return back.select(*QUARANTINE_COLUMNS)


def load_good_feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw table after the feed's good rows were loaded and the others set aside."""
    work = new_work_dir(spark, "good_rows")
    stored = tables.sales_stored(spark, base_dir)
    ingest.load_good_rows(spark, tables.sales_feed(spark, base_dir), stored, f"{work}/loaded",
                          f"{work}/set_aside")
    return stored.unionByName(raw_table.read(spark, f"{work}/loaded")
                              .select(*schemas.SALE_COLUMNS))


def write_raw_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw table stored by sale month, clustered by product, retailer and date, read back."""
    path = raw_table.publish(tables.sales_stored(spark, base_dir),
                             f"{new_work_dir(spark, 'raw_by_month')}/sales_data_raw")
    return raw_table.read(spark, path).select(*schemas.SALE_COLUMNS)


def first_requested_file(spark: SparkSession, base_dir: str) -> str | None:
    first = tables.ingest_runs(spark, base_dir).orderBy("requested_at", "run_id").first()
    return first["file_name"] if first else None


def full_refresh_empty_guard(spark: SparkSession, base_dir: str,
                             file_name: str | None = None) -> DataFrame:
    """Replace the raw table by one file's batch only if it is non-empty and valid."""
    name = file_name if file_name is not None else first_requested_file(spark, base_dir)
    feed = tables.sales_feed(spark, base_dir)
    clean = cleaning.clean_sales_rows(
        feed.where(F.col("file_name") == F.lit(name)).select(*schemas.SALE_COLUMNS))
    work = new_work_dir(spark, "guarded_replace")
    return ingest.replace_if_valid(spark, clean, tables.sales_stored(spark, base_dir),
                                   f"{work}/raw")


def _replay(spark: SparkSession, base_dir: str) -> ingest.IngestLog:
    log = ingest.IngestLog(spark, new_work_dir(spark, "ingest_runs"),
                           tables.table_path(base_dir, tables.SALES_STORED))
    log.run(tables.ingest_runs(spark, base_dir), tables.sales_feed(spark, base_dir))
    return log


def replay_ingest_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ingest request in order: loaded, skipped or rejected, with the table size after."""
    return _replay(spark, base_dir).log_frame().select(
        "run_id", "rows_read", "rows_kept", "status", "table_rows")


def expected_run_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The status each ingest request will end with, worked out without loading any."""
    return ingest.expected_statuses(tables.ingest_runs(spark, base_dir),
                                    tables.sales_feed(spark, base_dir),
                                    tables.sales_stored(spark, base_dir))


def resume_ingest_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw table after all ingest requests, built by the restartable replay."""
    return _replay(spark, base_dir).table()


def read_feed_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each delivered file as headed CSV and read the folder back as text."""
    path = f"{new_work_dir(spark, 'feed_csv')}/files"
    csv_files.write_numbered_csv(tables.sales_feed(spark, base_dir), path, schemas.SALE_COLUMNS,
                                 "file_name", "line_no", schemas.CSV_HEADER)
    return csv_files.read_numbered_csv(spark, path, schemas.SALE_COLUMNS, "file_name", "line_no")


def write_clean_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned feed as headed CSV and read it back in the raw types."""
    work = new_work_dir(spark, "clean_csv")
    clean = cleaning.clean_sales_rows(tables.sales_feed(spark, base_dir).select(
        *schemas.SALE_COLUMNS))
    path = csv_files.write_csv(clean, f"{work}/files", header=schemas.CSV_HEADER)
    back = csv_files.read_csv(spark, path, columns=schemas.SALE_COLUMNS)
    return csv_files.cast_to(back, schemas.CLEAN_SCHEMA)
