"""Streaming jobs: the feed replayed as files arriving in request order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.feed_jobs import CLEAN_COLUMNS_SQL, int_sql
from shelfwise.session import new_work_dir
from shelfwise.sources import tables
from shelfwise.streaming.feed_stream import FeedStream, run_feed_stream


def _stream(spark: SparkSession, base_dir: str, outputs: tuple[str, ...]) -> FeedStream:
    return run_feed_stream(spark, tables.sales_feed(spark, base_dir),
                           tables.ingest_runs(spark, base_dir),
                           tables.sales_stored(spark, base_dir),
                           new_work_dir(spark, "feed_stream"), outputs=outputs)


def stream_ingest_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw table after streaming every requested file: each new sale inserted once."""
    return _stream(spark, base_dir, ("inserted", "set_aside")).raw_table(tables.sales_stored(spark, base_dir))


def stream_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly units and revenue of the streamed inserts, kept current per micro-batch."""
    return _stream(spark, base_dir, ("monthly",)).monthly_table()


def stream_dedupe_sale_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """First arrival and copy count of every readable sale id in the stream."""
    return _stream(spark, base_dir, ("arrivals",)).first_arrivals()


def stream_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arriving file, lines older than a one-week event-time watermark."""
    return _stream(spark, base_dir, ("late",)).late_report()


# The final state of each stream stated as plain SQL over the input tables.
def _arrivals_sql() -> str:
    tie_break = ", ".join(f"{c} NULLS FIRST" for c in
                          ["saleid", "productid", "productname", "brand", "category",
                           "retailerid", "retailername", "channel", "location", "quantity",
                           "price", "date", "file_name", "arrival"])
    return f"""arr AS (
  SELECT file_name, MIN(requested_at) AS arrival FROM ingest_runs
  WHERE file_name IN (SELECT file_name FROM sales_feed) GROUP BY 1),
seq AS (SELECT file_name, arrival, row_number() OVER (ORDER BY arrival, file_name) AS s FROM arr),
clean AS (SELECT {CLEAN_COLUMNS_SQL}, file_name, line_no FROM sales_feed),
arrived AS (SELECT c.*, q.s, q.arrival, {int_sql('c.saleid')} AS sale_key
            FROM clean c JOIN seq q USING (file_name)),
keyed AS (SELECT * FROM arrived WHERE sale_key IS NOT NULL),
firsts AS (SELECT * FROM keyed QUALIFY row_number() OVER (
             PARTITION BY sale_key ORDER BY s, line_no, {tie_break}) = 1),
inserted AS (SELECT * FROM firsts WHERE sale_key NOT IN (SELECT saleid FROM sales_stored))"""


STREAM_INGEST_FEED_SQL = f"""WITH {_arrivals_sql()}
SELECT * FROM sales_stored
UNION ALL
SELECT sale_key AS saleid, productid, productname, brand, category, retailerid, retailername,
       channel, location, quantity, price, date FROM inserted"""
STREAM_MONTHLY_SALES_SQL = f"""WITH {_arrivals_sql()}
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       productname AS product_name, retailername AS retailer_name,
       NULLIF(channel, 'None') AS channel, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(CAST(price * quantity AS DECIMAL(38,4))) AS DECIMAL(38,4)) AS total_revenue
FROM inserted WHERE quantity > 0 AND price * quantity > 0
GROUP BY 1, 2, 3, 4, 5"""
STREAM_DEDUPE_SALE_IDS_SQL = f"""WITH {_arrivals_sql()}
SELECT sale_key, arg_min(file_name, [s, line_no]) AS file_name,
       arg_min(line_no, [s, line_no]) AS line_no, COUNT(*) AS copies
FROM keyed GROUP BY sale_key"""
STREAM_LATE_ARRIVALS_SQL = f"""WITH {_arrivals_sql()},
pf AS (SELECT file_name, s, ANY_VALUE(arrival) AS arrival, COUNT(*) AS lines,
              MAX(date) FILTER (WHERE date <> DATE '1970-01-01') AS maxev
       FROM arrived GROUP BY file_name, s),
wm AS (SELECT *, MAX(maxev) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - INTERVAL 7 DAY AS watermark FROM pf)
SELECT wm.file_name, CAST(wm.arrival AS TIMESTAMP) AS arrival, wm.lines,
       (SELECT COUNT(*) FROM arrived a WHERE a.s = wm.s AND a.date < wm.watermark) AS late_lines
FROM wm"""
