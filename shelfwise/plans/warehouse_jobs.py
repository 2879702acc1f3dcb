"""Jobs that build the warehouse models from the stored raw table.

Each job takes a Spark session and the folder holding the input tables, and
returns a DataFrame.  Jobs whose tables must be stored in a given layout
write them below the session's checkpoint folder and return the stored table
read back.  The ``*_SQL`` constants state the same results in plain SQL over
the input tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import DEFAULT_DATE
from shelfwise.operators import dimensional
from shelfwise.plans import models
from shelfwise.plans.build import Warehouse
from shelfwise.session import new_work_dir
from shelfwise.sources import storage, tables

AS_OF_SQL = "DATE '2025-01-01'"  # models.DEFAULT_AS_OF
# The stored raw table is keyed by saleid (the ingest rejects repeated and
# already stored keys), so its fact rows are distinct without a shuffle.
RAW_KEY_UNIQUE = True

# Shared SQL building blocks over the raw table ``sales_stored``.
STAGING_CTE = """stg AS (
  SELECT saleid AS sale_id, date AS sale_date, productid AS product_id,
         productname AS product_name, brand, category, retailerid AS retailer_id,
         retailername AS retailer_name, channel, location, price, quantity,
         CAST(price * quantity AS DECIMAL(38,4)) AS total
  FROM sales_stored)"""
FACT_CTE = """fact AS (
  SELECT DISTINCT sale_id, sale_date, product_id, retailer_id, price, quantity, total FROM stg)"""
BRANDS_CTE = f"""brands AS (
  SELECT CAST(row_number() OVER (ORDER BY brand_name ASC NULLS LAST) AS BIGINT) AS brand_id,
         brand_name, {AS_OF_SQL} AS start_date, CAST(NULL AS DATE) AS end_date,
         TRUE AS is_current
  FROM (SELECT DISTINCT brand AS brand_name FROM stg))"""
CATEGORIES_CTE = f"""categories AS (
  SELECT CAST(row_number() OVER (ORDER BY category_name ASC NULLS LAST) AS BIGINT) AS category_id,
         category_name, {AS_OF_SQL} AS start_date, CAST(NULL AS DATE) AS end_date,
         TRUE AS is_current
  FROM (SELECT DISTINCT category AS category_name FROM stg))"""
PRODUCTS_CTE = f"""products AS (
  SELECT p.product_id, p.product_name, c.category_id, b.brand_id, p.category AS category_name,
         {AS_OF_SQL} AS start_date, CAST(NULL AS DATE) AS end_date, TRUE AS is_current
  FROM (SELECT DISTINCT product_id, product_name, category, brand FROM stg) p
  LEFT JOIN categories c ON p.category = c.category_name
  LEFT JOIN brands b ON p.brand = b.brand_name)"""
RETAILERS_CTE = """retailers AS (
  SELECT DISTINCT retailer_id, retailer_name, NULLIF(channel, 'None') AS channel,
         NULLIF(location, 'None') AS location, CAST(NULL AS DATE) AS end_date,
         TRUE AS is_current
  FROM stg)"""
GOLD_CTE = """gold AS (
  SELECT CAST(year(f.sale_date) AS INTEGER) AS year, CAST(month(f.sale_date) AS INTEGER) AS month,
         p.product_name, r.retailer_name, r.channel,
         CAST(SUM(f.quantity) AS BIGINT) AS total_quantity,
         CAST(SUM(f.total) AS DECIMAL(38,4)) AS total_revenue
  FROM fact f
  JOIN products p ON f.product_id = p.product_id
  JOIN retailers r ON f.retailer_id = r.retailer_id
  WHERE f.quantity > 0 AND f.total > 0
  GROUP BY 1, 2, 3, 4, 5)"""
WAREHOUSE_CTES = ",\n".join([STAGING_CTE, FACT_CTE, BRANDS_CTE, CATEGORIES_CTE, PRODUCTS_CTE,
                             RETAILERS_CTE, GOLD_CTE])

STG_SALES_DATA_SQL = f"WITH {STAGING_CTE}\nSELECT * FROM stg"
DIM_BRANDS_SQL = f"WITH {STAGING_CTE},\n{BRANDS_CTE}\nSELECT * FROM brands"
DIM_CATEGORIES_SQL = f"WITH {STAGING_CTE},\n{CATEGORIES_CTE}\nSELECT * FROM categories"
DIM_PRODUCTS_SQL = (f"WITH {STAGING_CTE},\n{BRANDS_CTE},\n{CATEGORIES_CTE},\n{PRODUCTS_CTE}\n"
                    "SELECT * FROM products")
DIM_RETAILERS_SQL = f"WITH {STAGING_CTE},\n{RETAILERS_CTE}\nSELECT * FROM retailers"
FACT_SALES_SQL = f"WITH {STAGING_CTE},\n{FACT_CTE}\nSELECT * FROM fact"
YEAR_MONTH_PRODUCT_SALES_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM gold"
DENORMALIZED_SALES_SQL = f"""WITH {WAREHOUSE_CTES}
SELECT f.sale_id, f.sale_date, f.product_id, p.product_name, p.brand_id, p.category_id,
       p.category_name, f.retailer_id, r.retailer_name, r.channel, r.location,
       f.price, f.quantity, f.total
FROM fact f
JOIN products p ON f.product_id = p.product_id
JOIN retailers r ON f.retailer_id = r.retailer_id"""


def _staging(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.staging(tables.sales_stored(spark, base_dir))


def stg_sales_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging model: raw sales with warehouse names and line totals."""
    return _staging(spark, base_dir)


def dim_brands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brand dimension with dense keys in binary name order."""
    return models.dim_brands(_staging(spark, base_dir))


def dim_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category dimension with dense keys in binary name order."""
    return models.dim_categories(_staging(spark, base_dir))


def _dims(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    stg = _staging(spark, base_dir)
    brands = models.dim_brands(stg)
    categories = models.dim_categories(stg)
    return {"stg": stg, "products": models.dim_products(stg, brands, categories),
            "retailers": models.dim_retailers(stg)}


def dim_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product dimension: distinct attribute sets with brand and category keys."""
    return _dims(spark, base_dir)["products"]


def dim_retailers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retailer dimension: distinct attribute sets, 'None' read as missing."""
    return models.dim_retailers(_staging(spark, base_dir))


def fact_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales fact, stored partitioned by sale month and read back."""
    wh = Warehouse(new_work_dir(spark, "fact_sales"), discard_replaced=True)
    wh.write("fact_sales", models.fact_sales(_staging(spark, base_dir), RAW_KEY_UNIQUE))
    return wh.read(spark, "fact_sales")


def _monthly(stg: DataFrame, by: Sequence[str] = models.NAMES) -> DataFrame:
    return models.monthly_sales(models.fact_sales(stg, RAW_KEY_UNIQUE),
                                models.product_members(stg), models.dim_retailers(stg), by)


def year_month_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship monthly table, stored partitioned by (year, month) and read back."""
    gold = _monthly(_staging(spark, base_dir))
    wh = Warehouse(new_work_dir(spark, "monthly_sales"), discard_replaced=True)
    wh.write("year_month_product_sales", gold)
    return wh.read(spark, "year_month_product_sales")


def monthly_sales_plan(spark: SparkSession, base_dir: str,
                       by: Sequence[str] = models.NAMES) -> DataFrame:
    """The monthly table as a lazy plan (nothing stored), summed over the names not in ``by``."""
    return _monthly(_staging(spark, base_dir), by)


def denormalized_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sale joined to every product and retailer row of its ids (no value filter)."""
    d = _dims(spark, base_dir)
    fact = models.fact_sales(d["stg"], RAW_KEY_UNIQUE)
    products = d["products"].select("product_id", "product_name", "brand_id", "category_id",
                                    "category_name")
    retailers = d["retailers"].select("retailer_id", "retailer_name", "channel", "location")
    joined = fact.join(products, "product_id").join(retailers, "retailer_id")
    return joined.select("sale_id", "sale_date", "product_id", "product_name", "brand_id",
                         "category_id", "category_name", "retailer_id", "retailer_name",
                         "channel", "location", "price", "quantity", "total")


def write_fact_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact stored by sale month, clustered by product, retailer and date; read back."""
    return fact_sales(spark, base_dir)


def gold_by_month_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly table stored by (year, month), clustered by product, retailer, channel."""
    return year_month_product_sales(spark, base_dir)


def read_fact_month(spark: SparkSession, fact_path: str, month) -> DataFrame:
    """One month of a stored fact table; the partition filter prunes every other month."""
    return (storage.read_parquet(spark, fact_path).where(F.col("sale_month") == F.lit(month))
            .drop("sale_month"))


def dim_products_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product dimension with its past: a version for each change of name, brand or category.

    Sales with a defaulted date, product or attribute tell nothing of a product and are
    passed over.
    """
    sales = tables.sales_stored(spark, base_dir).select(
        F.col("productid").alias("product_id"), F.col("productname").alias("product_name"),
        F.col("brand").alias("brand_name"), F.col("category").alias("category_name"),
        "date", "saleid")
    attributes = ["product_name", "brand_name", "category_name"]
    known = (F.col("product_id") != 0) & (F.col("date") != F.lit(DEFAULT_DATE))
    for name in attributes:
        known &= F.col(name) != F.lit("Unknown")
    return dimensional.versions(sales.where(known), "product_id", attributes, "date", "saleid")


DIM_PRODUCTS_HISTORY_SQL = """WITH d AS (
  SELECT productid AS product_id, date, productname AS product_name, brand AS brand_name,
         category AS category_name
  FROM sales_stored
  WHERE productid <> 0 AND date <> DATE '1970-01-01' AND productname <> 'Unknown'
    AND brand <> 'Unknown' AND category <> 'Unknown'
  QUALIFY row_number() OVER (PARTITION BY productid, date ORDER BY saleid DESC) = 1),
v AS (SELECT * FROM d QUALIFY
  (product_name, brand_name, category_name) IS DISTINCT FROM
  lag((product_name, brand_name, category_name)) OVER (PARTITION BY product_id ORDER BY date))
SELECT product_id, product_name, brand_name, category_name, date AS start_date,
       CAST(lead(date) OVER w - 1 AS DATE) AS end_date, lead(date) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY product_id ORDER BY date)"""
