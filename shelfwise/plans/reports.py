"""Reports over the warehouse: monthly revenue views, rankings, trends and slices.

All reports aggregate first and join or window only the aggregated rows, so
the large inputs are reduced map-side before any shuffle, and a retailer or
product holding a large share of the sales cannot skew a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions import DEFAULT_DATE, month_index, month_of, month_start, year_of
from shelfwise.operators import checks, cleaning, incremental

# Revenue values are summed exactly as decimal(38,4).


def _sum_money(c: str) -> F.Column:
    return F.sum(c).cast(schemas.TOTAL)


def monthly_category_revenue(stg: DataFrame) -> DataFrame:
    """Units, revenue and sales of positive sales per (year, month, category)."""
    return (cleaning.keep_positive(stg)
            .groupBy(year_of("sale_date").alias("year"), month_of("sale_date").alias("month"),
                     "category")
            .agg(F.sum("quantity").cast("bigint").alias("total_quantity"),
                 _sum_money("total").alias("total_revenue"),
                 F.count(F.lit(1)).cast("bigint").alias("sales")))


def monthly_brand_revenue(stg: DataFrame, brands: DataFrame) -> DataFrame:
    """Positive sales per (year, month, brand key); a NULL brand takes the NULL brand's key."""
    per_brand = (cleaning.keep_positive(stg)
                 .groupBy(year_of("sale_date").alias("year"),
                          month_of("sale_date").alias("month"), "brand")
                 .agg(F.sum("quantity").cast("bigint").alias("total_quantity"),
                      _sum_money("total").alias("total_revenue"),
                      F.count(F.lit(1)).cast("bigint").alias("sales")))
    keyed = per_brand.join(brands.select("brand_id", "brand_name"),
                           F.col("brand").eqNullSafe(F.col("brand_name")), "left")
    return keyed.select("year", "month", "brand_id", "brand_name", "total_quantity",
                        "total_revenue", "sales")


def _with_month_share(df: DataFrame, value: str) -> DataFrame:
    """Add ``share``: ``value`` over the month's total (one small row per month joined back)."""
    totals = df.groupBy("year", "month").agg(F.sum(value).alias("_month_total"))
    return (df.join(totals, ["year", "month"])
            .withColumn("share", F.col(value).cast("double") / F.col("_month_total").cast("double"))
            .drop("_month_total"))


def retailer_monthly_revenue(stg: DataFrame) -> DataFrame:
    """Revenue and sales per (year, month, retailer id) with the retailer's monthly share."""
    per_retailer = (cleaning.keep_positive(stg)
                    .groupBy(year_of("sale_date").alias("year"),
                             month_of("sale_date").alias("month"), "retailer_id")
                    .agg(_sum_money("total").alias("revenue"),
                         F.count(F.lit(1)).cast("bigint").alias("sales")))
    return _with_month_share(per_retailer, "revenue").select(
        "year", "month", "retailer_id", "revenue", "sales", "share")


def channel_monthly_share(gold: DataFrame) -> DataFrame:
    """Each channel's revenue and share of the month, from the monthly table."""
    per_channel = (gold.groupBy("year", "month", "channel")
                   .agg(_sum_money("total_revenue").alias("revenue")))
    return _with_month_share(per_channel, "revenue").select(
        "year", "month", "channel", "revenue", "share")


def top_per_group(df: DataFrame, group: list[str], item: str, value: str, k: int = 10,
                  buckets: int = 64) -> DataFrame:
    """Rows whose rank within ``group`` is at most ``k``, ties kept.

    rank = 1 + the number of items of the group with a strictly higher value.
    Two phases keep a large group from landing in one task: items are ranked
    within (group, hash bucket) first, keeping local ranks <= k, which always
    contains the group's true top k; the survivors are then ranked per group.
    """
    local = Window.partitionBy(*group, "_bucket").orderBy(F.col(value).desc())
    candidates = (df.withColumn("_bucket", F.pmod(F.xxhash64(item), F.lit(buckets)))
                  .withColumn("_local_rank", F.rank().over(local))
                  .where(F.col("_local_rank") <= k).drop("_bucket", "_local_rank"))
    final = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return (candidates.withColumn("rank", F.rank().over(final).cast("int"))
            .where(F.col("rank") <= k))


def top_products_per_month(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with the highest revenue in each month, ties kept."""
    per_product = (gold.groupBy("year", "month", "product_name")
                   .agg(_sum_money("total_revenue").alias("revenue")))
    return top_per_group(per_product, ["year", "month"], "product_name", "revenue", k).select(
        "year", "month", "product_name", "revenue", "rank")


def month_over_month_growth(category_revenue: DataFrame) -> DataFrame:
    """Each category-month's revenue against the same category in the previous calendar month."""
    cur = category_revenue.select(
        "year", "month", "category", F.col("total_revenue").alias("revenue"),
        month_index("year", "month").alias("_idx"))
    prev = category_revenue.select(
        F.col("category").alias("_pcat"), F.col("total_revenue").alias("previous_revenue"),
        (month_index("year", "month") + 1).alias("_pidx"))
    joined = cur.join(prev, (F.col("_idx") == F.col("_pidx"))
                      & F.col("category").eqNullSafe(F.col("_pcat")), "left")
    growth = F.when(F.col("previous_revenue").isNull() | (F.col("previous_revenue") == 0), None) \
        .otherwise(F.col("revenue").cast("double") / F.col("previous_revenue").cast("double") - 1)
    return joined.select("year", "month", "category", "revenue", "previous_revenue",
                         growth.alias("growth"))


def returns_by_product(stg: DataFrame) -> DataFrame:
    """Returned units and value per (year, month, product id) from negative quantities."""
    return (stg.where(F.col("quantity") < 0)
            .groupBy(year_of("sale_date").alias("year"), month_of("sale_date").alias("month"),
                     "product_id")
            .agg((-F.sum("quantity")).cast("bigint").alias("returned_units"),
                 (-F.sum("total")).cast(schemas.TOTAL).alias("returned_value"),
                 F.count(F.lit(1)).cast("bigint").alias("returns")))


def retailer_running_revenue(stg: DataFrame) -> DataFrame:
    """Daily revenue per retailer and its running total over the retailer's days.

    The window runs over one row per (retailer, day), so its partitions are
    bounded by the number of days, however many sales a retailer has.
    """
    daily = (cleaning.keep_positive(stg).groupBy("retailer_id", "sale_date")
             .agg(_sum_money("total").alias("day_revenue")))
    w = (Window.partitionBy("retailer_id").orderBy("sale_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_revenue", F.sum("day_revenue").over(w).cast(schemas.TOTAL))


def daily_sales_summary(stg: DataFrame) -> DataFrame:
    """Per sale date: sales, units, positive revenue, return rows, distinct products and retailers."""
    positive = (F.col("quantity") > 0) & (F.col("total") > 0)
    return stg.groupBy("sale_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("sales"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.coalesce(F.sum(F.when(positive, F.col("total"))),
                   F.lit(0)).cast(schemas.TOTAL).alias("revenue"),
        F.count(F.when(F.col("quantity") < 0, True)).cast("bigint").alias("return_rows"),
        F.countDistinct("product_id").cast("bigint").alias("products"),
        F.countDistinct("retailer_id").cast("bigint").alias("retailers"))


def first_sale_per_product(raw: DataFrame) -> DataFrame:
    """First and last real sale date per product id (defaulted dates ignored)."""
    return (raw.where(F.col("date") != F.lit(DEFAULT_DATE)).groupBy("productid")
            .agg(F.min("date").alias("first_sale"), F.max("date").alias("last_sale"),
                 F.count(F.lit(1)).cast("bigint").alias("sales"))
            .withColumnRenamed("productid", "product_id"))


def raw_high_water_mark(raw: DataFrame) -> DataFrame:
    """One row: the latest date loaded and how many rows carry it (0 when empty)."""
    per_day = raw.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    return per_day.agg(F.max("date").alias("max_date"),
                       F.coalesce(F.max_by("n", "date"), F.lit(0)).cast("bigint")
                       .alias("rows_on_max_date"))


def conflicting_attributes(df: DataFrame, key: str, attrs: list[str], out_key: str) -> DataFrame:
    """Ids recorded with two or more distinct attribute sets (NULL equal to NULL)."""
    sets = df.groupBy(key, *attrs).agg(F.count(F.lit(1)).alias("_rows"))
    return (sets.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("attribute_sets"),
                                  F.sum("_rows").cast("bigint").alias("sales"))
            .where(F.col("attribute_sets") > 1)
            .select(F.col(key).alias(out_key), "attribute_sets", "sales"))


def conflicting_product_attributes(raw: DataFrame) -> DataFrame:
    return conflicting_attributes(raw, "productid", ["productname", "brand", "category"],
                                  "product_id")


def conflicting_retailer_attributes(raw: DataFrame) -> DataFrame:
    cleaned = cleaning.none_to_null(raw)
    return conflicting_attributes(cleaned, "retailerid", ["retailername", "channel", "location"],
                                  "retailer_id")


def reconcile_gold_to_fact(fact: DataFrame, products: DataFrame, retailers: DataFrame,
                           gold: DataFrame) -> DataFrame:
    """Per month, positive fact revenue whose ids resolve against the monthly table's revenue."""
    positive = (F.col("quantity") > 0) & (F.col("total") > 0)
    per_ids = (fact.groupBy(month_start("sale_date").alias("_m"), "product_id", "retailer_id")
               .agg(F.sum(F.when(positive, F.col("total"))).alias("_rev")))
    product_ids = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    retailer_ids = retailers.select("retailer_id").distinct().withColumn("_r", F.lit(True))
    flagged = per_ids.join(product_ids, "product_id", "left").join(retailer_ids, "retailer_id",
                                                                   "left")
    fact_side = (flagged.groupBy(year_of("_m").alias("year"), month_of("_m").alias("month"))
                 .agg(F.sum(F.when(F.col("_p") & F.col("_r"), F.col("_rev"))).alias("fact_revenue")))
    gold_side = gold.groupBy("year", "month").agg(F.sum("total_revenue").alias("gold_revenue"))
    both = fact_side.join(gold_side, ["year", "month"], "full")
    fact_rev = F.coalesce(F.col("fact_revenue"), F.lit(0)).cast(schemas.TOTAL)
    gold_rev = F.coalesce(F.col("gold_revenue"), F.lit(0)).cast(schemas.TOTAL)
    return both.select("year", "month", fact_rev.alias("fact_revenue"),
                       gold_rev.alias("gold_revenue"),
                       (gold_rev - fact_rev).cast(schemas.TOTAL).alias("difference"))


def latest_day_slice(stg: DataFrame) -> DataFrame:
    return incremental.latest_day(stg, "sale_date")


def latest_month_slice(fact: DataFrame, stg: DataFrame) -> DataFrame:
    return incremental.latest_month(fact, "sale_date", anchor=stg, anchor_col="sale_date")


def check_unique_values(products: DataFrame) -> DataFrame:
    return checks.check_unique(products, "product_id")


def check_not_null(products: DataFrame) -> DataFrame:
    return checks.check_not_null(products, "brand_id")


def check_offline_location(retailers: DataFrame) -> DataFrame:
    return checks.check_not_null(retailers, "location", "channel", "Offline")


def check_allowed_channels(retailers: DataFrame) -> DataFrame:
    return checks.check_allowed(retailers, "channel", ["Online", "Offline"])
