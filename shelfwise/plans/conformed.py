"""A warehouse in which every product and retailer id has one set of attributes.

Dirty master data gives an id several names, and joining sales to all of them counts sales more
than once.  Here one sale decides for each id: a complete row before an incomplete one, then the
latest.  The attribute sets that were not chosen are kept apart, for whoever mends the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions import month_of, month_start, parsing, year_of
from shelfwise.operators import checks
from shelfwise.session import new_work_dir
from shelfwise.sources import storage, tables

PRODUCT = ["productname", "brand", "category"]
RETAILER = ["retailername", "channel", "location"]


def _known(name: str) -> Column:
    return F.coalesce(F.col(name) != "Unknown", F.lit(False))


def complete_product() -> Column:
    return _known("productname") & _known("brand") & _known("category")


def complete_retailer() -> Column:
    placed = (F.col("channel") == "Offline") & (F.col("location") != "None")
    return _known("retailername") & F.coalesce((F.col("channel") == "Online") | placed, F.lit(False))


def one_row_per_id(sales: DataFrame, key: str, attributes: Sequence[str],
                   complete: Column) -> tuple[DataFrame, DataFrame]:
    """(the chosen attributes of each id, the sets that were not chosen).

    The choice is a grouped maximum, combined map-side, so an id with a large share of the
    sales fills no task.  Ids that are missing or 0 stand for no member and have no row.
    """
    members = sales.where(F.col(key) != 0)
    chosen = members.groupBy(key).agg(F.max(F.struct(
        complete.alias("complete"), "date", "saleid", *attributes)).alias("_row")) \
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in attributes])
    return chosen, members.select(key, *attributes).distinct().exceptAll(chosen)


def build_conformed_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly table over dimensions with one row for each id; every sale counts once."""
    sales = tables.sales_stored(spark, base_dir)
    work = new_work_dir(spark, "conformed")
    dimensions = {}
    for name, key, attributes, complete in (
            ("products", "productid", PRODUCT, complete_product()),
            ("retailers", "retailerid", RETAILER, complete_retailer())):
        chosen, others = one_row_per_id(sales, key, attributes, complete)
        storage.publish(chosen, f"{work}/dim_{name}")
        storage.publish(others, f"{work}/not_chosen_{name}")
        dimensions[name] = storage.read_parquet(spark, f"{work}/dim_{name}")
    failed = checks.run_checks(spark, dimensions, [
        checks.Rule(1, "products", "productid", checks.UNIQUE),
        checks.Rule(2, "retailers", "retailerid", checks.UNIQUE)])
    if any(failures for _, failures in failed):
        raise ValueError("an id has several rows in a dimension")
    sums = sales.where("quantity > 0 AND price > 0") \
        .groupBy(month_start("date").alias("_month"), "productid", "retailerid").agg(
            F.sum("quantity").alias("units"),
            F.sum((F.col("price") * F.col("quantity")).cast(schemas.TOTAL)).alias("total"))
    product = dimensions["products"].select("productid", F.struct("productname").alias("product"))
    retailer = dimensions["retailers"].select(
        "retailerid", F.struct("retailername", parsing.null_if("channel").alias("channel"))
        .alias("retailer"))
    # A sale without a member has no struct; a member may still lack a name.
    named = sums.join(product, "productid", "left").join(retailer, "retailerid", "left").select(
        "_month", "units", "total", F.col("retailer.channel").alias("channel"),
        F.when(F.col("product").isNull(), "Unknown").otherwise(F.col("product.productname"))
        .alias("product_name"),
        F.when(F.col("retailer").isNull(), "Unknown").otherwise(F.col("retailer.retailername"))
        .alias("retailer_name"))
    return named.groupBy(year_of("_month").alias("year"), month_of("_month").alias("month"),
                         "product_name", "retailer_name", "channel").agg(
        F.sum("units").cast("bigint").alias("total_quantity"),
        F.sum("total").cast(schemas.TOTAL).alias("total_revenue"))


BUILD_CONFORMED_WAREHOUSE_SQL = """WITH p AS (
  SELECT productid, productname FROM sales_stored WHERE productid <> 0
  QUALIFY row_number() OVER (PARTITION BY productid ORDER BY
    COALESCE(productname <> 'Unknown' AND brand <> 'Unknown' AND category <> 'Unknown', FALSE) DESC,
    date DESC, saleid DESC) = 1),
r AS (
  SELECT retailerid, retailername, NULLIF(channel, 'None') AS channel FROM sales_stored
  WHERE retailerid <> 0
  QUALIFY row_number() OVER (PARTITION BY retailerid ORDER BY
    COALESCE(retailername <> 'Unknown' AND (channel = 'Online' OR channel = 'Offline'
             AND location <> 'None'), FALSE) DESC, date DESC, saleid DESC) = 1)
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CASE WHEN p.productid IS NULL THEN 'Unknown' ELSE p.productname END AS product_name,
       CASE WHEN r.retailerid IS NULL THEN 'Unknown' ELSE r.retailername END AS retailer_name,
       r.channel, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(price * quantity) AS DECIMAL(38,4)) AS total_revenue
FROM sales_stored s LEFT JOIN p USING (productid) LEFT JOIN r USING (retailerid)
WHERE quantity > 0 AND price > 0 GROUP BY 1, 2, 3, 4, 5"""
