"""Jobs over the delivered feed lines: cleaning, profiling, key faults and audits.

The SQL statements use the same strict shapes as ``shelfwise.functions.parsing``:
the regular expression decides whether a text reads at all, the cast then
gives its value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators import cleaning, feed_quality, incremental, keys, profiling
from shelfwise.sources import tables

# Strict readers in SQL, mirroring the column expressions of the library.
INT_RE = "'[+-]?[0-9]+'"
DEC_RE = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
DATE_RE = "'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'"


def int_sql(c: str, dtype: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({c}, {INT_RE}) THEN TRY_CAST({c} AS {dtype}) END"


def decimal_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {DEC_RE}) THEN TRY_CAST({c} AS DECIMAL(18,4)) END"


def date_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {DATE_RE}) THEN TRY_CAST({c} AS DATE) END"


def text_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'Unknown' ELSE {c} END"


CLEAN_COLUMNS_SQL = f"""saleid, COALESCE({int_sql('productid')}, 0) AS productid,
       {text_sql('productname')} AS productname, {text_sql('brand')} AS brand,
       {text_sql('category')} AS category, COALESCE({int_sql('retailerid')}, 0) AS retailerid,
       {text_sql('retailername')} AS retailername, {text_sql('channel')} AS channel, location,
       COALESCE({int_sql('quantity')}, 0) AS quantity,
       COALESCE({decimal_sql('price')}, 0) AS price,
       COALESCE({date_sql('date')}, DATE '1970-01-01') AS date"""
CLEAN_CTE = f"clean AS (SELECT {CLEAN_COLUMNS_SQL}, file_name, line_no FROM sales_feed)"
KEYED_CTE = f"keyed AS (SELECT {int_sql('saleid')} AS sale_key, * FROM clean)"
SALE_COLS_SQL = ", ".join(schemas.SALE_COLUMNS)
OTHER_COLS_SQL = ", ".join(feed_quality.OTHER_COLUMNS)

CLEAN_SALES_ROWS_SQL = f"WITH {CLEAN_CTE}\nSELECT * FROM clean"
CLEAN_SALES_ROWS_NARROW_SQL = f"""SELECT saleid, COALESCE({int_sql('productid', 'TINYINT')}, 0)
         AS productid,
       {text_sql('productname')} AS productname, {text_sql('brand')} AS brand,
       {text_sql('category')} AS category,
       COALESCE({int_sql('retailerid', 'TINYINT')}, 0) AS retailerid,
       {text_sql('retailername')} AS retailername, {text_sql('channel')} AS channel, location,
       COALESCE({int_sql('quantity', 'TINYINT')}, 0) AS quantity,
       COALESCE(CASE WHEN {decimal_sql('price')} IS NOT NULL
                THEN TRY_CAST(CAST(CAST(price AS FLOAT) AS VARCHAR) AS DECIMAL(18,4)) END, 0)
         AS price,
       COALESCE({date_sql('date')}, DATE '1970-01-01') AS date, file_name, line_no
FROM sales_feed"""
FILL_BLANK_TEXT_SQL = f"""SELECT saleid, productid, {text_sql('productname')} AS productname,
       {text_sql('brand')} AS brand, {text_sql('category')} AS category, retailerid,
       {text_sql('retailername')} AS retailername, {text_sql('channel')} AS channel, location,
       quantity, price, date, file_name, line_no
FROM sales_feed"""
COERCE_INTEGERS_SQL = f"""SELECT file_name, line_no, COALESCE({int_sql('productid')}, 0) AS productid,
       COALESCE({int_sql('retailerid')}, 0) AS retailerid,
       COALESCE({int_sql('quantity')}, 0) AS quantity
FROM sales_feed"""
COERCE_PRICES_SQL = (f"SELECT file_name, line_no, COALESCE({decimal_sql('price')}, 0) AS price "
                     "FROM sales_feed")
COERCE_DATES_SQL = (f"SELECT file_name, line_no, COALESCE({date_sql('date')}, "
                    "DATE '1970-01-01') AS date FROM sales_feed")
DUPLICATE_ROW_COUNT_SQL = f"""SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT COUNT(*) AS n FROM sales_feed GROUP BY {SALE_COLS_SQL}) WHERE n > 1"""
ROWS_WITH_NULLS_SQL = ("SELECT * FROM sales_feed WHERE "
                       + " OR ".join(f"{c} IS NULL" for c in schemas.SALE_COLUMNS))
HAS_DUPLICATE_SALE_IDS_SQL = """SELECT COALESCE(MAX(n) > 1, FALSE) AS has_duplicates,
       COUNT(*) FILTER (WHERE n > 1) AS duplicate_key_values
FROM (SELECT saleid, COUNT(*) AS n FROM sales_feed GROUP BY saleid)"""
DEDUPE_EXACT_COPIES_SQL = f"SELECT DISTINCT {SALE_COLS_SQL} FROM sales_feed"
CHANGED_RESENT_SALES_SQL = f"""WITH {CLEAN_CTE}, {KEYED_CTE},
v AS (SELECT sale_key, COUNT(*) AS versions FROM
       (SELECT DISTINCT sale_key, {OTHER_COLS_SQL} FROM keyed WHERE sale_key IS NOT NULL)
      GROUP BY 1),
f AS (SELECT sale_key, COUNT(DISTINCT file_name) AS files FROM keyed
      WHERE sale_key IS NOT NULL GROUP BY 1)
SELECT v.sale_key, v.versions, f.files FROM v JOIN f USING (sale_key) WHERE v.versions > 1"""
STORED_KEY_OVERLAP_SQL = f"""WITH {CLEAN_CTE}, {KEYED_CTE}
SELECT k.sale_key, COUNT(*) AS feed_rows,
       BOOL_OR(NOT ({' AND '.join(f'k.{c} IS NOT DISTINCT FROM s.{c}'
                                  for c in feed_quality.OTHER_COLUMNS)})) AS changed
FROM keyed k JOIN sales_stored s ON k.sale_key = s.saleid
GROUP BY 1"""
KEY_VIOLATIONS_SQL = f"""WITH k AS (
  SELECT CASE WHEN saleid IS NULL THEN 'null_key'
              WHEN ({int_sql('saleid')}) IS NULL THEN 'bad_key' END AS status,
         {int_sql('saleid')} AS sale_key
  FROM sales_feed),
g AS (SELECT sale_key, COUNT(*) AS rows FROM k WHERE status IS NULL GROUP BY 1)
SELECT status AS violation, CAST(NULL AS BIGINT) AS sale_key, COUNT(*) AS rows
FROM k WHERE status IS NOT NULL GROUP BY 1
UNION ALL SELECT 'repeated', sale_key, rows FROM g WHERE rows > 1
UNION ALL SELECT 'stored', sale_key, rows FROM g
          WHERE sale_key IN (SELECT saleid FROM sales_stored)"""
_FLAG_SQL = {
    **{c: f"({c} IS NULL OR {c} = '')" for c in schemas.TEXT_COLUMNS},
    **{c: f"({int_sql(c)}) IS NULL" for c in schemas.INTEGER_COLUMNS},
    "price": f"({decimal_sql('price')}) IS NULL",
    "date": f"({date_sql('date')}) IS NULL",
}
CLEANING_FAULT_REPORT_SQL = " UNION ALL ".join(
    f"SELECT file_name, '{c}' AS \"column\", COUNT(*) AS defaulted FROM sales_feed "
    f"WHERE {flag} GROUP BY file_name" for c, flag in _FLAG_SQL.items())
_REASON_SQL = {
    "bad_date": f"({date_sql('date')}) IS NULL",
    "bad_key": f"({int_sql('saleid')}) IS NULL",
    "bad_price": f"({decimal_sql('price')}) IS NULL",
    "bad_product": f"({int_sql('productid')}) IS NULL",
    "bad_quantity": f"({int_sql('quantity')}) IS NULL",
    "bad_retailer": f"({int_sql('retailerid')}) IS NULL",
}
QUARANTINED_SQL = " OR ".join(f"({t})" for t in _REASON_SQL.values())
QUARANTINE_FAULTY_ROWS_SQL = f"""WITH r AS (
  SELECT file_name, line_no, saleid,
         list_filter([{', '.join(f"CASE WHEN {t} THEN '{n}' END" for n, t in _REASON_SQL.items())}],
                     lambda x: x IS NOT NULL) AS reasons
  FROM sales_feed)
SELECT file_name, line_no, saleid, reasons, len(reasons) > 0 AS quarantined FROM r"""
FEED_FILE_AUDIT_SQL = f"""WITH c AS (
  SELECT file_name, line_no, COALESCE({date_sql('date')}, DATE '1970-01-01') AS d,
         CAST(strptime(regexp_extract(file_name, 'sales_([0-9]{{8}})', 1), '%Y%m%d') AS DATE)
           AS file_day
  FROM sales_feed),
l AS (SELECT file_name, line_no, COUNT(*) AS n FROM c GROUP BY 1, 2)
SELECT c.file_name, COUNT(*) AS lines, COUNT(DISTINCT c.line_no) AS distinct_lines,
       (SELECT MAX(n) > 1 FROM l WHERE l.file_name = c.file_name) AS delivered_twice,
       MIN(d) FILTER (WHERE d <> DATE '1970-01-01') AS min_date,
       MAX(d) FILTER (WHERE d <> DATE '1970-01-01') AS max_date,
       ANY_VALUE(file_day) AS file_day,
       COUNT(*) FILTER (WHERE d <> DATE '1970-01-01' AND file_day - d > 31) AS late_lines
FROM c GROUP BY c.file_name"""
NEW_DIMENSION_MEMBERS_SQL = f"""WITH {CLEAN_CTE}
SELECT DISTINCT 'retailer' AS kind, retailerid AS id, retailername AS name FROM clean
WHERE retailerid NOT IN (SELECT retailerid FROM sales_stored WHERE retailerid IS NOT NULL)
UNION
SELECT DISTINCT 'product', productid, productname FROM clean
WHERE productid NOT IN (SELECT productid FROM sales_stored WHERE productid IS NOT NULL)"""
DENSE_NAME_KEYS_SQL = f"""WITH {CLEAN_CTE},
e AS (SELECT DISTINCT productname AS name FROM sales_stored),
ek AS (SELECT CAST(row_number() OVER (ORDER BY name ASC NULLS LAST) AS BIGINT) AS name_key, name
       FROM e),
n AS (SELECT DISTINCT productname AS name FROM clean
      WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.name IS NOT DISTINCT FROM clean.productname))
SELECT name_key, name FROM ek
UNION ALL
SELECT CAST((SELECT COUNT(*) FROM e) + row_number() OVER (ORDER BY name ASC NULLS LAST) AS BIGINT),
       name FROM n"""
AFTER_HIGH_WATER_MARK_SQL = f"""WITH {CLEAN_CTE}
SELECT * FROM clean
WHERE (SELECT MAX(date) FROM sales_stored) IS NULL OR date > (SELECT MAX(date) FROM sales_stored)"""
INGEST_PROFILE_SQL = f"""WITH d AS (
  SELECT file_name, COUNT(*) AS n, BOOL_OR({' OR '.join(f'{c} IS NULL' for c in schemas.SALE_COLUMNS)})
         AS has_null
  FROM sales_feed GROUP BY file_name, {SALE_COLS_SQL}),
k AS (SELECT file_name, MAX(n) > 1 AS duplicate_keys FROM
      (SELECT file_name, saleid, COUNT(*) AS n FROM sales_feed GROUP BY 1, 2) GROUP BY 1)
SELECT d.file_name, CAST(SUM(n) AS BIGINT) AS rows_read,
       CAST(COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS duplicate_rows,
       CAST(COALESCE(SUM(n) FILTER (WHERE has_null), 0) AS BIGINT) AS null_rows,
       ANY_VALUE(k.duplicate_keys) AS duplicate_keys, CAST(SUM(n) AS BIGINT) AS rows_after_clean
FROM d JOIN k USING (file_name) GROUP BY d.file_name"""
# The default filter of the incremental ingest mode.
FILTER_COLUMN, FILTER_VALUE = "Channel", "Online"
HEAVY_HITTER_RETAILERS_SQL = """SELECT retailerid, COUNT(*) AS lines FROM sales_feed
GROUP BY 1 HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM sales_feed)"""


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.sales_feed(spark, base_dir)


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_sales_rows(_feed(spark, base_dir))


def clean_sales_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed line repaired with the ingest's fixed defaults."""
    return _clean(spark, base_dir)


def clean_sales_rows_narrow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines cleaned with the narrow number types of earlier loads."""
    return cleaning.clean_sales_rows(_feed(spark, base_dir), narrow=True)


def fill_blank_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blank names, brand, category and channel replaced by 'Unknown'."""
    return cleaning.fill_blank(_feed(spark, base_dir))


def coerce_integers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product id, retailer id and quantity read as strict 64-bit integers."""
    return cleaning.coerce_int(_feed(spark, base_dir)).select(
        "file_name", "line_no", *schemas.INTEGER_COLUMNS)


def coerce_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prices read as exact decimals."""
    return cleaning.coerce_number(_feed(spark, base_dir)).select("file_name", "line_no", "price")


def coerce_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates read as strict year-month-day."""
    return cleaning.coerce_date(_feed(spark, base_dir)).select("file_name", "line_no", "date")


def duplicate_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines with an identical twin in the twelve sale columns."""
    return profiling.duplicate_row_count(_feed(spark, base_dir))


def rows_with_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines with a NULL in any sale column."""
    return profiling.rows_with_nulls(_feed(spark, base_dir))


def has_duplicate_sale_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether any raw sale id text repeats, and how many values do."""
    return profiling.duplicate_key_summary(_feed(spark, base_dir))


def dedupe_exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct twelve-column value."""
    return feed_quality.dedupe_exact(_feed(spark, base_dir))


def changed_resent_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys resent with different values."""
    return feed_quality.changed_resent_sales(_feed(spark, base_dir))


def stored_key_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed keys already stored, and whether their values changed."""
    return feed_quality.stored_key_overlap(_feed(spark, base_dir),
                                           tables.sales_stored(spark, base_dir))


def key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale id that would fail the raw table's key constraint, and why."""
    return keys.key_violations(_feed(spark, base_dir),
                               tables.sales_stored(spark, base_dir).select("saleid"))


def cleaning_fault_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file and column, values that cleaning replaced by a default."""
    return feed_quality.cleaning_fault_report(_feed(spark, base_dir))


def feed_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: lines, repeats, covered days and late lines."""
    return feed_quality.feed_file_audit(_feed(spark, base_dir))


def new_dimension_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed retailers and products with ids unseen in the stored table."""
    return feed_quality.new_dimension_members(_clean(spark, base_dir),
                                              tables.sales_stored(spark, base_dir))


def dense_name_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense keys for product names: stored names first, then new feed names."""
    stored = tables.sales_stored(spark, base_dir).select(F.col("productname").alias("name"))
    new = _clean(spark, base_dir).select(F.col("productname").alias("name"))
    return feed_quality.dense_name_keys(stored, new)


def after_high_water_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned feed lines dated strictly after the latest stored date."""
    return incremental.after_high_water_mark(_clean(spark, base_dir),
                                             tables.sales_stored(spark, base_dir), "date", "date")


def ingest_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-file profile of the uncleaned feed."""
    prof = profiling.batch_profile(_feed(spark, base_dir), by=["file_name"])
    # Cleaning keeps every row, so the rows after cleaning equal the rows read.
    return prof.withColumn("rows_after_clean", F.col("rows_read"))


def heavy_hitter_retailers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retailer id texts holding at least one percent of the feed lines."""
    return feed_quality.heavy_hitters(_feed(spark, base_dir), "retailerid")


def audit_sample_per_file(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Up to twenty random lines of every delivered file, reproducible for a seed."""
    return feed_quality.sample_per_group(_feed(spark, base_dir), "file_name", "line_no",
                                         k=20, seed=seed)
