"""Build jobs: full and incremental warehouse builds and their companion reports.

Incremental jobs split the stored raw table at a sale id ``cut`` (sale ids
rise with load order): rows below it are the history the warehouse was built
from, the others are the newly loaded rows.  The default cut is nine tenths
of the way through the stored id range.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions import month_start
from shelfwise.operators import checks, cleaning, dimensional, incremental, keys
from shelfwise.plans import build, check_details, ingest, ingest_jobs, models
from shelfwise.plans.build import Warehouse
from shelfwise.plans.feed_jobs import CLEAN_COLUMNS_SQL, QUARANTINED_SQL, date_sql, int_sql
from shelfwise.plans.ingest_jobs import GOOD_FEED_ROWS_SQL
from shelfwise.plans.warehouse_jobs import RAW_KEY_UNIQUE, WAREHOUSE_CTES
from shelfwise.session import new_work_dir
from shelfwise.sources import raw_table, tables

AS_OF_FIRST = _dt.date(2025, 1, 1)
AS_OF_SECOND = _dt.date(2025, 1, 2)

CUT_SQL = ("(SELECT MIN(saleid) + (MAX(saleid) - MIN(saleid)) * 9 // 10 FROM sales_stored)")
_CTE_NAMES = re.compile(r"\b(stg|fact|brands|categories|products|retailers|gold)\b")


def warehouse_ctes_over(source_sql: str, suffix: str) -> str:
    """The warehouse CTEs over ``source_sql`` instead of the raw table, names suffixed."""
    ctes = _CTE_NAMES.sub(lambda m: m.group(1) + suffix, WAREHOUSE_CTES)
    return ctes.replace("FROM sales_stored)", f"FROM ({source_sql}) AS src{suffix})")


_HISTORY = f"SELECT * FROM sales_stored WHERE saleid < {CUT_SQL}"
_INCREMENTAL_CTES = f"""{warehouse_ctes_over(_HISTORY, '1')},
mark AS (SELECT MAX(sale_date) AS m FROM stg1),
delta AS (
  SELECT saleid AS sale_id, date AS sale_date, productid AS product_id,
         productname AS product_name, brand, category, retailerid AS retailer_id,
         retailername AS retailer_name, channel, location, price, quantity,
         CAST(price * quantity AS DECIMAL(38,4)) AS total
  FROM sales_stored
  WHERE (SELECT m FROM mark) IS NULL OR date > (SELECT m FROM mark)),
stg2 AS (SELECT * FROM stg1 WHERE sale_id NOT IN (SELECT sale_id FROM delta)
         UNION ALL SELECT * FROM delta)"""
FACT_COLS_SQL = ", ".join(schemas.FACT_COLUMNS)
BUILD_WAREHOUSE_INCREMENTAL_SQL = f"""WITH {_INCREMENTAL_CTES}
SELECT {FACT_COLS_SQL} FROM fact1 WHERE sale_id NOT IN (SELECT sale_id FROM delta)
UNION ALL SELECT {FACT_COLS_SQL} FROM delta"""
LATE_ROWS_LEFT_OUT_SQL = f"""WITH {_INCREMENTAL_CTES}
SELECT saleid AS sale_id, date AS sale_date, (SELECT m FROM mark) AS mark_date
FROM sales_stored WHERE saleid NOT IN (SELECT sale_id FROM stg2)"""
STG_SALES_INCREMENTAL_SQL = f"WITH {_INCREMENTAL_CTES}\nSELECT * FROM stg2"
_NEW_NAMES_SQL = """SELECT CAST((SELECT COALESCE(MAX({key}), 0) FROM {dim}1)
         + row_number() OVER (ORDER BY {name} ASC NULLS LAST) AS BIGINT) AS {key}, {name},
       DATE '2025-01-02' AS start_date, CAST(NULL AS DATE) AS end_date, TRUE AS is_current
FROM (SELECT DISTINCT {src} AS {name} FROM delta
      WHERE NOT EXISTS (SELECT 1 FROM {dim}1 d WHERE d.{name} IS NOT DISTINCT FROM delta.{src}))"""
DIM_BRANDS_INCREMENTAL_SQL = f"""WITH {_INCREMENTAL_CTES}
SELECT * FROM brands1 UNION ALL
{_NEW_NAMES_SQL.format(key='brand_id', name='brand_name', dim='brands', src='brand')}"""
DIM_CATEGORIES_INCREMENTAL_SQL = f"""WITH {_INCREMENTAL_CTES}
SELECT * FROM categories1 UNION ALL
{_NEW_NAMES_SQL.format(key='category_id', name='category_name', dim='categories', src='category')}"""
DIM_PRODUCTS_INCREMENTAL_SQL = f"""WITH {_INCREMENTAL_CTES},
brands2 AS (SELECT * FROM brands1 UNION ALL
  {_NEW_NAMES_SQL.format(key='brand_id', name='brand_name', dim='brands', src='brand')}),
categories2 AS (SELECT * FROM categories1 UNION ALL
  {_NEW_NAMES_SQL.format(key='category_id', name='category_name', dim='categories',
                         src='category')})
SELECT * FROM products1 UNION ALL
SELECT p.product_id, p.product_name, c.category_id, b.brand_id, p.category AS category_name,
       DATE '2025-01-02' AS start_date, CAST(NULL AS DATE) AS end_date, TRUE AS is_current
FROM (SELECT DISTINCT product_id, product_name, category, brand FROM delta
      WHERE NOT EXISTS (SELECT 1 FROM products1 s
                        WHERE s.product_id IS NOT DISTINCT FROM delta.product_id)) p
LEFT JOIN categories2 c ON p.category = c.category_name
LEFT JOIN brands2 b ON p.brand = b.brand_name"""
DIM_RETAILERS_INCREMENTAL_SQL = f"""WITH {_INCREMENTAL_CTES}
SELECT * FROM retailers1 UNION ALL
SELECT DISTINCT retailer_id, retailer_name, NULLIF(channel, 'None') AS channel,
       NULLIF(location, 'None') AS location, CAST(NULL AS DATE) AS end_date, TRUE AS is_current
FROM delta WHERE NOT EXISTS (SELECT 1 FROM retailers1 s
                             WHERE s.retailer_id IS NOT DISTINCT FROM delta.retailer_id)"""
GOLD_REFRESH_MONTHS_SQL = f"""WITH {warehouse_ctes_over(_HISTORY, '1')},
{warehouse_ctes_over('SELECT * FROM sales_stored', '2')},
touched AS (SELECT DISTINCT CAST(year(date) AS INTEGER) AS year,
                   CAST(month(date) AS INTEGER) AS month
            FROM sales_stored WHERE saleid >= {CUT_SQL})
SELECT * FROM gold1 g WHERE NOT EXISTS
  (SELECT 1 FROM touched t WHERE t.year = g.year AND t.month = g.month)
UNION ALL
SELECT * FROM gold2 g WHERE EXISTS
  (SELECT 1 FROM touched t WHERE t.year = g.year AND t.month = g.month)"""

INCREMENTAL_VS_FULL_DIFF_SQL = f"""WITH {_INCREMENTAL_CTES},
{warehouse_ctes_over('SELECT * FROM sales_stored', '3')},
products2 AS (
  SELECT product_id, product_name FROM products1
  UNION ALL
  SELECT product_id, product_name FROM (
    SELECT DISTINCT product_id, product_name, category, brand FROM delta
    WHERE NOT EXISTS (SELECT 1 FROM products1 s
                      WHERE s.product_id IS NOT DISTINCT FROM delta.product_id))),
retailers2 AS (
  SELECT retailer_id, retailer_name, channel FROM retailers1
  UNION ALL
  SELECT retailer_id, retailer_name, channel FROM (
    SELECT DISTINCT retailer_id, retailer_name, NULLIF(channel, 'None') AS channel,
           NULLIF(location, 'None') AS location FROM delta
    WHERE NOT EXISTS (SELECT 1 FROM retailers1 s
                      WHERE s.retailer_id IS NOT DISTINCT FROM delta.retailer_id))),
fact2 AS (SELECT DISTINCT {FACT_COLS_SQL} FROM stg2),
touched AS (SELECT DISTINCT CAST(year(sale_date) AS INTEGER) AS y,
                   CAST(month(sale_date) AS INTEGER) AS m FROM delta),
gold_inc AS (
  SELECT * FROM gold1 g
  WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.y = g.year AND t.m = g.month)
  UNION ALL
  SELECT CAST(year(f.sale_date) AS INTEGER), CAST(month(f.sale_date) AS INTEGER),
         p.product_name, r.retailer_name, r.channel, CAST(SUM(f.quantity) AS BIGINT),
         CAST(SUM(f.total) AS DECIMAL(38,4))
  FROM fact2 f JOIN products2 p ON f.product_id = p.product_id
  JOIN retailers2 r ON f.retailer_id = r.retailer_id
  WHERE f.quantity > 0 AND f.total > 0
    AND EXISTS (SELECT 1 FROM touched t
                WHERE t.y = year(f.sale_date) AND t.m = month(f.sale_date))
  GROUP BY 1, 2, 3, 4, 5)
SELECT COALESCE(a.year, b.year) AS year, COALESCE(a.month, b.month) AS month,
       COALESCE(a.product_name, b.product_name) AS product_name,
       COALESCE(a.retailer_name, b.retailer_name) AS retailer_name,
       COALESCE(a.channel, b.channel) AS channel,
       a.total_quantity AS quantity_incremental, a.total_revenue AS revenue_incremental,
       b.total_quantity AS quantity_full, b.total_revenue AS revenue_full
FROM gold_inc a FULL JOIN gold3 b
  ON a.year = b.year AND a.month = b.month
 AND a.product_name IS NOT DISTINCT FROM b.product_name
 AND a.retailer_name IS NOT DISTINCT FROM b.retailer_name
 AND a.channel IS NOT DISTINCT FROM b.channel
WHERE a.year IS NULL OR b.year IS NULL OR a.total_quantity <> b.total_quantity
   OR a.total_revenue <> b.total_revenue"""

SYNC_WAREHOUSE_AFTER_MERGE_SQL = (
    f"WITH {warehouse_ctes_over(ingest_jobs.MERGE_FEED_INTO_RAW_SQL, '4')}\nSELECT * FROM gold4")
# The day's good rows are all dated after the stored sales, so they are the delta; ids new
# to the dimensions bring their attributes, and only the day's month is computed anew.
DAILY_FEED_RUN_SQL = f"""WITH {warehouse_ctes_over('SELECT * FROM sales_stored', '1')},
good AS (SELECT * FROM ({GOOD_FEED_ROWS_SQL})),
day AS (SELECT MIN(d) AS day FROM (SELECT {date_sql('date')} AS d FROM sales_feed)
        WHERE d > (SELECT MAX(date) FROM sales_stored)),
delta AS (SELECT * EXCLUDE (n) FROM (
            SELECT *, COUNT(*) OVER (PARTITION BY saleid) AS n FROM good
            WHERE date = (SELECT day FROM day))
          WHERE n = 1 AND saleid NOT IN (SELECT saleid FROM sales_stored)),
products2 AS (SELECT product_id, product_name FROM products1 UNION ALL
  SELECT productid, productname FROM (
    SELECT DISTINCT productid, productname, category, brand FROM delta
    WHERE productid NOT IN (SELECT product_id FROM products1 WHERE product_id IS NOT NULL))),
retailers2 AS (SELECT retailer_id, retailer_name, channel FROM retailers1 UNION ALL
  SELECT retailerid, retailername, channel FROM (
    SELECT DISTINCT retailerid, retailername, NULLIF(channel, 'None') AS channel,
           NULLIF(location, 'None') AS location FROM delta
    WHERE retailerid NOT IN (SELECT retailer_id FROM retailers1 WHERE retailer_id IS NOT NULL))),
months AS (SELECT DISTINCT date_trunc('month', date) AS m FROM delta),
sales AS (SELECT saleid, date, productid, retailerid, price, quantity FROM sales_stored
          UNION ALL SELECT saleid, date, productid, retailerid, price, quantity FROM delta)
SELECT * FROM gold1 WHERE make_date(year, month, 1) NOT IN (SELECT m FROM months)
UNION ALL
SELECT CAST(year(date) AS INTEGER), CAST(month(date) AS INTEGER), product_name, retailer_name,
       channel, CAST(SUM(quantity) AS BIGINT), CAST(SUM(price * quantity) AS DECIMAL(38,4))
FROM sales JOIN products2 ON productid = product_id JOIN retailers2 ON retailerid = retailer_id
WHERE quantity > 0 AND price * quantity > 0 AND date_trunc('month', date) IN (SELECT m FROM months)
GROUP BY 1, 2, 3, 4, 5"""

# Every model as (model, row, column, value as text): declared rules then
# read their column, and a conditional rule the same row's other column.
_MODEL_CTES = {"sales_data_raw": "sales_stored", "stg_sales_data": "stg",
               "dim_brands": "brands", "dim_categories": "categories",
               "dim_products": "products", "dim_retailers": "retailers",
               "fact_sales": "fact", "year_month_product_sales": "gold"}
_MODEL_COLUMNS = {
    "sales_data_raw": schemas.SALE_COLUMNS,
    "stg_sales_data": schemas.STAGING_COLUMNS,
    "dim_brands": ["brand_id", "brand_name", "start_date", "end_date", "is_current"],
    "dim_categories": ["category_id", "category_name", "start_date", "end_date", "is_current"],
    "dim_products": ["product_id", "product_name", "category_id", "brand_id", "category_name",
                     "start_date", "end_date", "is_current"],
    "dim_retailers": ["retailer_id", "retailer_name", "channel", "location", "end_date",
                      "is_current"],
    "fact_sales": schemas.FACT_COLUMNS,
    "year_month_product_sales": schemas.GOLD_COLUMNS,
}
_CELLS = "\nUNION ALL\n".join(
    f"SELECT '{model}' AS model, rid, name AS col, value AS val FROM "
    f"(SELECT row_number() OVER () AS rid, CAST(COLUMNS(*) AS VARCHAR) FROM {cte}) "
    f"UNPIVOT INCLUDE NULLS (value FOR name IN ({', '.join(_MODEL_COLUMNS[model])}))"
    for model, cte in _MODEL_CTES.items())
CHECK_SUITE_SQL = f"""WITH {WAREHOUSE_CTES},
cells AS ({_CELLS}),
uniq AS (SELECT model, col, COUNT(*) AS failures FROM (
           SELECT model, col, val FROM cells WHERE val IS NOT NULL
           GROUP BY model, col, val HAVING COUNT(*) > 1) GROUP BY model, col),
nulls AS (SELECT model, col, COUNT(*) AS failures FROM cells WHERE val IS NULL
          GROUP BY model, col),
failures AS (
  SELECT r.rule_id,
         CASE r.check_name
           WHEN 'unique' THEN COALESCE((SELECT failures FROM uniq u
                                        WHERE u.model = r.model_name AND u.col = r.column_name), 0)
           WHEN 'not_null' THEN COALESCE((SELECT failures FROM nulls n
                                          WHERE n.model = r.model_name
                                            AND n.col = r.column_name), 0)
           WHEN 'not_null_where' THEN (
             SELECT COUNT(*) FROM cells c JOIN cells w
               ON w.model = c.model AND w.rid = c.rid
             WHERE c.model = r.model_name AND c.col = r.column_name AND c.val IS NULL
               AND w.col = r.when_column AND w.val = r.when_value)
           WHEN 'allowed_values' THEN (
             SELECT COUNT(*) FROM (SELECT DISTINCT val FROM cells c
                                   WHERE c.model = r.model_name AND c.col = r.column_name)
             WHERE val IS NULL OR NOT list_contains(r.allowed_values, val))
         END AS failures
  FROM check_rules r)
SELECT r.rule_id, r.model_name, r.column_name, r.check_name,
       CAST(f.failures AS BIGINT) AS failures, f.failures = 0 AS passed
FROM check_rules r JOIN failures f USING (rule_id)"""

# The gated build: a model is skipped when a table it is built from failed a
# check or was skipped itself; skipped models report no failures.
BUILD_WAREHOUSE_FULL_SQL = f"""WITH suite AS ({CHECK_SUITE_SQL}),
f AS (SELECT
  COALESCE(BOOL_OR(failures > 0) FILTER (WHERE model_name = 'sales_data_raw'), FALSE) AS raw,
  COALESCE(BOOL_OR(failures > 0) FILTER (WHERE model_name = 'stg_sales_data'), FALSE) AS stg,
  COALESCE(BOOL_OR(failures > 0) FILTER (WHERE model_name = 'dim_brands'), FALSE) AS brands,
  COALESCE(BOOL_OR(failures > 0) FILTER (WHERE model_name = 'dim_categories'), FALSE) AS cats,
  COALESCE(BOOL_OR(failures > 0) FILTER (WHERE model_name = 'dim_retailers'), FALSE) AS rets,
  COALESCE(BOOL_OR(failures > 0) FILTER (WHERE model_name = 'fact_sales'), FALSE) AS fact,
  COALESCE(BOOL_OR(failures > 0) FILTER (WHERE model_name = 'dim_products'), FALSE) AS prods
  FROM suite),
s1 AS (SELECT *, raw AS skip_stg FROM f),
s2 AS (SELECT *, skip_stg OR stg AS skip_level2 FROM s1),
s3 AS (SELECT *, skip_level2 OR brands OR cats AS skip_prods FROM s2),
s4 AS (SELECT *, skip_level2 OR fact OR rets OR skip_prods OR prods AS skip_gold FROM s3),
skipped AS (
  SELECT 'stg_sales_data' AS model_name, skip_stg AS skip FROM s4
  UNION ALL SELECT 'dim_brands', skip_level2 FROM s4
  UNION ALL SELECT 'dim_categories', skip_level2 FROM s4
  UNION ALL SELECT 'dim_retailers', skip_level2 FROM s4
  UNION ALL SELECT 'fact_sales', skip_level2 FROM s4
  UNION ALL SELECT 'dim_products', skip_prods FROM s4
  UNION ALL SELECT 'year_month_product_sales', skip_gold FROM s4)
SELECT u.rule_id, u.model_name, u.column_name, u.check_name,
       CASE WHEN COALESCE(k.skip, FALSE) THEN NULL ELSE u.failures END AS failures,
       CASE WHEN COALESCE(k.skip, FALSE) THEN 'skip'
            WHEN u.failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM suite u LEFT JOIN skipped k USING (model_name)"""

# The scheduled run: the raw table becomes the cleaned feed when the feed's
# keys are all readable and distinct, and the gated build runs on it.
_NEW_RAW = (f"SELECT {int_sql('saleid')} AS saleid, * EXCLUDE (saleid) FROM "
            f"(SELECT {CLEAN_COLUMNS_SQL} FROM sales_feed)")
_ACCEPTED = f"""(SELECT COUNT(*) > 0 AND COUNT(*) FILTER (WHERE k IS NULL) = 0
        AND COUNT(*) = COUNT(DISTINCT k)
 FROM (SELECT {int_sql('saleid')} AS k FROM sales_feed))"""
INGEST_THEN_BUILD_SQL = (
    "SELECT * FROM ("
    + BUILD_WAREHOUSE_FULL_SQL.replace("FROM sales_stored)", f"FROM ({_NEW_RAW}) AS new_raw)")
    + f") WHERE {_ACCEPTED}")


def default_cut(stored: DataFrame) -> int:
    """Nine tenths of the way through the stored sale id range (one-row aggregate)."""
    lo, hi = stored.agg(F.min("saleid"), F.max("saleid")).first()
    if lo is None:
        return 0
    return lo + (hi - lo) * 9 // 10


def _rules(spark: SparkSession, base_dir: str) -> list[checks.Rule]:
    return checks.rules_from_table(tables.check_rules(spark, base_dir))


def _report(spark: SparkSession, rows: list[tuple], passed: bool = False) -> DataFrame:
    frame = checks.report_frame(spark, rows)
    if passed:
        return frame.select("rule_id", "model_name", "column_name", "check_name", "failures",
                            (F.col("failures") == 0).alias("passed"))
    return frame


def build_warehouse_full(spark: SparkSession, base_dir: str,
                         as_of: _dt.date = models.DEFAULT_AS_OF) -> DataFrame:
    """Full rebuild of the seven tables with their checks; downstream of a failure is skipped."""
    wh = Warehouse(new_work_dir(spark, "warehouse"), discard_replaced=True)
    rows = build.build_full(spark, tables.sales_stored(spark, base_dir),
                            _rules(spark, base_dir), wh, as_of, gate=True)
    return _report(spark, rows)


def check_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every declared check on the raw table and all fully refreshed models."""
    wh = Warehouse(new_work_dir(spark, "check_suite"), discard_replaced=True)
    rows = build.build_full(spark, tables.sales_stored(spark, base_dir),
                            _rules(spark, base_dir), wh, gate=False)
    return _report(spark, rows, passed=True)


def ingest_then_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the raw table from the feed, then rebuild and check only if the ingest succeeded."""
    work = new_work_dir(spark, "scheduled_run")
    raw_path = f"{work}/sales_data_raw"
    result = ingest.ingest_replace(spark, tables.sales_feed(spark, base_dir), raw_path)
    if not result.accepted:
        return spark.createDataFrame([], checks.REPORT_SCHEMA)
    wh = Warehouse(f"{work}/warehouse", discard_replaced=True)
    rows = build.build_full(spark, raw_table.read(spark, raw_path), _rules(spark, base_dir), wh)
    return _report(spark, rows)


def _split(spark: SparkSession, base_dir: str, cut: int | None):
    stored = tables.sales_stored(spark, base_dir)
    cut = default_cut(stored) if cut is None else cut
    return stored, stored.where(F.col("saleid") < cut), stored.where(F.col("saleid") >= cut)


def _incremental_run(spark: SparkSession, base_dir: str, cut: int | None = None,
                     as_of1: _dt.date = AS_OF_FIRST, as_of2: _dt.date = AS_OF_SECOND):
    """Build at as_of1 from the history, append the new rows, build incrementally at as_of2."""
    stored, history, new_rows = _split(spark, base_dir, cut)
    rules = _rules(spark, base_dir)
    work = new_work_dir(spark, "incremental")
    wh = Warehouse(f"{work}/warehouse", discard_replaced=True)
    raw_path = f"{work}/sales_data_raw"
    raw_table.publish(history, raw_path)
    # The history build only sets the warehouse up; the incremental run is checked.
    build.build_full(spark, raw_table.read(spark, raw_path), [], wh, as_of1, gate=False)
    raw_table.append(new_rows, raw_path)
    raw = raw_table.read(spark, raw_path)
    result = build.build_incremental(spark, raw, rules, wh, as_of2)
    return wh, raw, result


def build_warehouse_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table after folding newly loaded rows into the built warehouse."""
    wh, _, _ = _incremental_run(spark, base_dir)
    return wh.read(spark, "fact_sales")


def late_rows_left_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw sales the incremental build leaves out of staging (dated on or before the mark)."""
    wh, raw, result = _incremental_run(spark, base_dir)
    staged = wh.read(spark, "stg_sales_data").select("sale_id")
    return (raw.select(F.col("saleid").alias("sale_id"), F.col("date").alias("sale_date"))
            .join(staged, "sale_id", "left_anti")
            .withColumn("mark_date", F.lit(result.mark).cast("date")))


def incremental_vs_full_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows where the incrementally kept monthly table differs from a full rebuild."""
    wh, raw, _ = _incremental_run(spark, base_dir)
    inc = wh.read(spark, "year_month_product_sales")
    full = models.build_all(raw, key_is_unique=RAW_KEY_UNIQUE)["year_month_product_sales"]
    a = inc.select(*[F.col(k).alias(f"a_{k}") for k in schemas.GOLD_KEY],
                   F.col("total_quantity").alias("quantity_incremental"),
                   F.col("total_revenue").alias("revenue_incremental"))
    b = full.select(*[F.col(k).alias(f"b_{k}") for k in schemas.GOLD_KEY],
                    F.col("total_quantity").alias("quantity_full"),
                    F.col("total_revenue").alias("revenue_full"))
    cond = None
    for k in schemas.GOLD_KEY:
        c = F.col(f"a_{k}").eqNullSafe(F.col(f"b_{k}"))
        cond = c if cond is None else cond & c
    joined = a.join(b, cond, "full")
    differs = ~(F.col("quantity_incremental").eqNullSafe(F.col("quantity_full"))
                & F.col("revenue_incremental").eqNullSafe(F.col("revenue_full"))
                & F.col("a_year").isNotNull() & F.col("b_year").isNotNull())
    return joined.where(differs).select(
        *[F.coalesce(F.col(f"a_{k}"), F.col(f"b_{k}")).alias(k) for k in schemas.GOLD_KEY],
        "quantity_incremental", "revenue_incremental", "quantity_full", "revenue_full")


def _incremental_frames(spark: SparkSession, base_dir: str, cut: int | None = None):
    stored, history, _ = _split(spark, base_dir, cut)
    stg1 = models.staging(history)
    delta = models.staging(incremental.after_high_water_mark(stored, stg1, "date", "sale_date"))
    return stg1, delta


def stg_sales_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging after upserting raw rows dated strictly after the staged mark."""
    stg1, delta = _incremental_frames(spark, base_dir)
    return incremental.upsert(stg1, delta, "sale_id")


def _continued(stored_dim: DataFrame, delta: DataFrame, src: str, name: str, key: str,
               as_of: _dt.date) -> DataFrame:
    new = dimensional.new_members(delta.select(F.col(src).alias(name)).distinct(), stored_dim,
                                  name)
    numbered = keys.dense_keys(new, order_by=name, key=key,
                               offset=keys.max_key(stored_dim, key))
    return stored_dim.unionByName(dimensional.with_validity(numbered.select(key, name), as_of))


def dim_brands_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored brands plus brands first seen in the delta, keys continuing."""
    stg1, delta = _incremental_frames(spark, base_dir)
    return _continued(models.dim_brands(stg1, AS_OF_FIRST), delta, "brand", "brand_name",
                      "brand_id", AS_OF_SECOND)


def dim_categories_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored categories plus categories first seen in the delta, keys continuing."""
    stg1, delta = _incremental_frames(spark, base_dir)
    return _continued(models.dim_categories(stg1, AS_OF_FIRST), delta, "category",
                      "category_name", "category_id", AS_OF_SECOND)


def dim_products_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored products plus delta products with unseen ids."""
    stg1, delta = _incremental_frames(spark, base_dir)
    brands1 = models.dim_brands(stg1, AS_OF_FIRST)
    cats1 = models.dim_categories(stg1, AS_OF_FIRST)
    stored = models.dim_products(stg1, brands1, cats1, AS_OF_FIRST)
    brands2 = _continued(brands1, delta, "brand", "brand_name", "brand_id", AS_OF_SECOND)
    cats2 = _continued(cats1, delta, "category", "category_name", "category_id", AS_OF_SECOND)
    candidates = models.product_rows(delta, brands2, cats2, AS_OF_SECOND)
    return stored.unionByName(dimensional.new_members(candidates, stored, "product_id"))


def dim_retailers_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored retailers plus delta retailers with unseen ids."""
    stg1, delta = _incremental_frames(spark, base_dir)
    stored = models.dim_retailers(stg1)
    return stored.unionByName(dimensional.new_members(models.dim_retailers(delta), stored,
                                                      "retailer_id"))


def gold_refresh_months(spark: SparkSession, base_dir: str, cut: int | None = None) -> DataFrame:
    """Monthly table with the months touched by new facts recomputed, others as stored."""
    stored, history, new_rows = _split(spark, base_dir, cut)
    wh = Warehouse(new_work_dir(spark, "gold_refresh"), discard_replaced=True)
    wh.write("year_month_product_sales",
             models.build_all(history, key_is_unique=RAW_KEY_UNIQUE)["year_month_product_sales"])
    months = incremental.touched_months(new_rows, "date")
    everything = models.build_all(stored, key_is_unique=RAW_KEY_UNIQUE)
    starts = [_dt.date(y, m, 1) for y, m in months]
    recomputed = models.monthly_sales(
        everything["fact_sales"].where(month_start("sale_date").isin(starts)),
        everything["dim_products"], everything["dim_retailers"])
    incremental.replace_partitions(spark, wh.path("year_month_product_sales"), recomputed,
                                   build.GOLD_PARTITIONS, months,
                                   sort_by=build.SORT_BY["year_month_product_sales"],
                                   discard_replaced=True)
    return wh.read(spark, "year_month_product_sales")


def next_day(stored: DataFrame, feed: DataFrame) -> _dt.date | None:
    """The first day that the feed has sales of after the latest stored sale."""
    clean = cleaning.coerce_date(feed.select("date"))
    return incremental.after_high_water_mark(clean, stored, "date", "date") \
        .agg(F.min("date")).first()[0]


def daily_feed_run(spark: SparkSession, base_dir: str, day: _dt.date | None = None,
                   as_of1: _dt.date = AS_OF_FIRST, as_of2: _dt.date = AS_OF_SECOND) -> DataFrame:
    """The monthly table after one day's feed was loaded and folded into the warehouse.

    ``day`` is by default the first one after the stored sales.
    """
    stored, feed = tables.sales_stored(spark, base_dir), tables.sales_feed(spark, base_dir)
    day = day or next_day(stored, feed) or as_of1
    work = new_work_dir(spark, "daily")
    wh = Warehouse(f"{work}/warehouse", discard_replaced=True)
    raw_path = raw_table.publish(stored, f"{work}/sales_data_raw")
    build.build_full(spark, raw_table.read(spark, raw_path), [], wh, as_of1, gate=False)
    build.run_day(spark, feed, day, raw_path, f"{work}/set_aside", [], wh, as_of2)
    return wh.read(spark, "year_month_product_sales")


def sync_warehouse_after_merge(spark: SparkSession, base_dir: str, as_of1: _dt.date = AS_OF_FIRST,
                               as_of2: _dt.date = AS_OF_SECOND) -> DataFrame:
    """The monthly table after the warehouse took over all changes of a merge into the raw table."""
    work = new_work_dir(spark, "sync")
    wh = Warehouse(f"{work}/warehouse", discard_replaced=True)
    build.build_full(spark, tables.sales_stored(spark, base_dir), [], wh, as_of1, gate=False)
    raw_path = raw_table.publish(ingest_jobs.merge_feed_into_raw(spark, base_dir),
                                 f"{work}/sales_data_raw")
    build.sync(spark, raw_table.read(spark, raw_path), wh, as_of2)
    return wh.read(spark, "year_month_product_sales")


def roll_back_delivered_file(spark: SparkSession, base_dir: str,
                             file: str | None = None) -> DataFrame:
    """The monthly table after the good rows of all files were loaded and one file was withdrawn.

    ``file`` is by default the one whose name comes last.
    """
    stored, feed = tables.sales_stored(spark, base_dir), tables.sales_feed(spark, base_dir)
    if file is None:
        file = feed.agg(F.max("file_name")).first()[0]
    work = new_work_dir(spark, "withdrawal")
    raw_path = raw_table.publish(ingest_jobs.load_good_feed_rows(spark, base_dir),
                                 f"{work}/sales_data_raw", keyed=True)
    wh = Warehouse(f"{work}/warehouse", discard_replaced=True)
    build.build_full(spark, raw_table.read(spark, raw_path), [], wh, gate=False)
    build.withdraw_file(spark, feed, file, stored, raw_path, f"{work}/removed", wh)
    return wh.read(spark, "year_month_product_sales")


_WITHDRAWN = f"""SELECT * FROM ({ingest_jobs.LOAD_GOOD_FEED_ROWS_SQL}) WHERE saleid NOT IN (
  SELECT {int_sql('saleid')} FROM sales_feed WHERE NOT ({QUARANTINED_SQL})
  GROUP BY 1 HAVING bool_and(file_name = (SELECT MAX(file_name) FROM sales_feed)))
OR saleid IN (SELECT saleid FROM sales_stored)"""
ROLL_BACK_DELIVERED_FILE_SQL = (
    f"WITH {warehouse_ctes_over(_WITHDRAWN, '5')}\nSELECT * FROM gold5")


def gate_merge_on_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the feed into a warehouse apart, and release it if no check that held is broken."""
    root = new_work_dir(spark, "releases")
    present = Warehouse(f"{root}/first")
    stored = tables.sales_stored(spark, base_dir)
    present.write(build.RAW, stored)
    build.build_full(spark, stored, [], present, gate=False)
    build.release(spark, root, present)
    rows = build.release_if_sound(spark, root, ingest_jobs.merge_feed_into_raw(spark, base_dir),
                                  _rules(spark, base_dir), Warehouse(f"{root}/merged"))
    return spark.createDataFrame(rows, "rule_id long, failures_before long, failures_after long, "
                                       "broken boolean, published boolean")


_MERGED_SUITE = CHECK_SUITE_SQL.replace(
    "FROM sales_stored)", f"FROM ({ingest_jobs.MERGE_FEED_INTO_RAW_SQL}) AS merged)")
GATE_MERGE_ON_CHECKS_SQL = f"""SELECT rule_id, b.failures AS failures_before,
       a.failures AS failures_after, b.failures = 0 AND a.failures > 0 AS broken,
       NOT bool_or(b.failures = 0 AND a.failures > 0) OVER () AS published
FROM ({CHECK_SUITE_SQL}) b JOIN ({_MERGED_SUITE}) a USING (rule_id)"""


# No name of a brand may begin or end with a space: an example of a user's own check.
TIDY_BRANDS = checks.Rule(
    None, "dim_brands", "brand_name", "no_outer_spaces",
    find=lambda brands: brands.where(F.col("brand_name").startswith(" ")
                                     | F.col("brand_name").endswith(" ")))


def failed_check_details(spark: SparkSession, base_dir: str,
                         own: tuple[checks.Rule, ...] = (TIDY_BRANDS,)) -> DataFrame:
    """The offending values of every failed check, and how many sales each affects."""
    rules = [*_rules(spark, base_dir), *own]
    stored = tables.sales_stored(spark, base_dir)
    wh = Warehouse(new_work_dir(spark, "check_details"), discard_replaced=True)
    wh.write(build.RAW, stored)
    build.build_full(spark, stored, [], wh, gate=False)
    return check_details.failure_details(spark, wh, rules)


_NUMBERED = ",\n".join(f"n_{model} AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM {cte})"
                       for model, cte in _MODEL_CTES.items())
_NUMBERED_CELLS = "\nUNION ALL\n".join(
    f"SELECT '{model}' AS model, rid, name AS col, value AS val FROM "
    f"(SELECT rid, CAST(COLUMNS(* EXCLUDE (rid)) AS VARCHAR) FROM n_{model}) "
    f"UNPIVOT INCLUDE NULLS (value FOR name IN ({', '.join(_MODEL_COLUMNS[model])}))"
    for model in _MODEL_CTES)


def _same(pairs: dict[str, str]) -> str:
    return " AND ".join(f"d.{a} IS NOT DISTINCT FROM {b}" for a, b in pairs.items())


FAILED_CHECK_DETAILS_SQL = f"""WITH {WAREHOUSE_CTES},
{_NUMBERED},
cells AS ({_NUMBERED_CELLS}),
behind AS (
  SELECT 'sales_data_raw' AS model, rid, saleid AS sale FROM n_sales_data_raw
  UNION ALL SELECT 'stg_sales_data', rid, sale_id FROM n_stg_sales_data
  UNION ALL SELECT 'fact_sales', rid, sale_id FROM n_fact_sales
  UNION ALL SELECT 'dim_brands', rid, sale_id FROM n_dim_brands d JOIN stg s
    ON {_same({'brand_name': 's.brand'})}
  UNION ALL SELECT 'dim_categories', rid, sale_id FROM n_dim_categories d JOIN stg s
    ON {_same({'category_name': 's.category'})}
  UNION ALL SELECT 'dim_products', rid, sale_id FROM n_dim_products d
    LEFT JOIN brands b ON b.brand_id = d.brand_id JOIN stg s
    ON {_same({'product_id': 's.product_id', 'product_name': 's.product_name',
               'category_name': 's.category'})} AND b.brand_name IS NOT DISTINCT FROM s.brand
  UNION ALL SELECT 'dim_retailers', rid, sale_id FROM n_dim_retailers d JOIN stg s
    ON {_same({'retailer_id': 's.retailer_id', 'retailer_name': 's.retailer_name',
               'channel': "NULLIF(s.channel, 'None')", 'location': "NULLIF(s.location, 'None')"})}
  UNION ALL SELECT 'year_month_product_sales', rid, sale_id
  FROM fact f JOIN products p USING (product_id) JOIN retailers r USING (retailer_id)
    JOIN n_year_month_product_sales d
    ON {_same({'year': 'year(f.sale_date)', 'month': 'month(f.sale_date)',
               'product_name': 'p.product_name', 'retailer_name': 'r.retailer_name',
               'channel': 'r.channel'})}
  WHERE f.quantity > 0 AND f.total > 0),
counted AS (SELECT *, COUNT(*) OVER (PARTITION BY model, col, val) AS times FROM cells),
offending AS (
  SELECT r.rule_id, c.model, c.rid, c.val FROM check_rules r JOIN counted c
    ON c.model = r.model_name AND c.col = r.column_name
  WHERE CASE r.check_name
    WHEN 'unique' THEN c.val IS NOT NULL AND times > 1
    WHEN 'not_null' THEN c.val IS NULL
    WHEN 'allowed_values' THEN c.val IS NULL OR NOT list_contains(r.allowed_values, c.val)
    ELSE c.val IS NULL AND EXISTS (
      SELECT 1 FROM cells w WHERE w.model = c.model AND w.rid = c.rid AND w.col = r.when_column
                              AND w.val = r.when_value) END
  UNION ALL
  SELECT NULL, model, rid, val FROM cells
  WHERE model = 'dim_brands' AND col = 'brand_name' AND (val LIKE ' %' OR val LIKE '% '))
SELECT rule_id, val AS value, COUNT(DISTINCT rid) AS table_rows, COUNT(DISTINCT sale) AS sales
FROM offending JOIN behind USING (model, rid) GROUP BY 1, 2"""
