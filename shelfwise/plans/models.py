"""The seven warehouse models, as DataFrame functions.

Lineage::

    raw -> stg_sales_data -> dim_brands, dim_categories, dim_retailers, fact_sales
    stg_sales_data + dim_brands + dim_categories -> dim_products
    fact_sales + dim_products + dim_retailers -> year_month_product_sales

Each function returns a lazy plan; the build jobs decide what is stored.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions import month_of, month_start, year_of
from shelfwise.operators import cleaning, dimensional, keys

# Default validity date stamped on dimension members when none is given, so
# that repeated runs give identical tables.
DEFAULT_AS_OF = _dt.date(2025, 1, 1)
# What the monthly table tells sales apart by, besides the month.
NAMES = ("product_name", "retailer_name", "channel")


def staging(raw: DataFrame) -> DataFrame:
    """Raw sales renamed to warehouse names, with the exact line total."""
    renamed = raw.select(
        F.col("saleid").alias("sale_id"), F.col("date").alias("sale_date"),
        F.col("productid").alias("product_id"), F.col("productname").alias("product_name"),
        "brand", "category",
        F.col("retailerid").alias("retailer_id"), F.col("retailername").alias("retailer_name"),
        "channel", "location", "price", "quantity")
    return cleaning.with_total(renamed)


def _name_dimension(stg: DataFrame, source: str, name: str, key: str,
                    as_of: _dt.date | None) -> DataFrame:
    members = stg.select(F.col(source).alias(name)).distinct()
    numbered = keys.dense_keys(members, order_by=name, key=key)
    return dimensional.with_validity(numbered.select(key, name), as_of)


def dim_brands(stg: DataFrame, as_of: _dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """One row per distinct brand text (exact; NULL is a member), keys in binary name order."""
    return _name_dimension(stg, "brand", "brand_name", "brand_id", as_of)


def dim_categories(stg: DataFrame, as_of: _dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """One row per distinct category text, keys in binary name order."""
    return _name_dimension(stg, "category", "category_name", "category_id", as_of)


def product_rows(stg: DataFrame, brands: DataFrame, categories: DataFrame,
                 as_of: _dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Distinct product attribute sets of ``stg`` with their brand and category keys."""
    members = product_members(stg)
    with_cat = dimensional.lookup(members, categories, "category", "category_name", "category_id")
    with_brand = dimensional.lookup(with_cat, brands, "brand", "brand_name", "brand_id")
    out = with_brand.select("product_id", "product_name", "category_id", "brand_id",
                            F.col("category").alias("category_name"))
    return dimensional.with_validity(out, as_of)


def product_members(stg: DataFrame) -> DataFrame:
    """The product dimension's rows without their keys: distinct (id, name, category, brand).

    Enough for the monthly table, which uses only ids and names; it spares
    numbering brands and categories when no key is needed.
    """
    return dimensional.distinct_rows(stg, ["product_id", "product_name", "category", "brand"])


def dim_products(stg: DataFrame, brands: DataFrame, categories: DataFrame,
                 as_of: _dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Each distinct (id, name, category, brand); a repeated id gives several rows."""
    return product_rows(stg, brands, categories, as_of)


def dim_retailers(stg: DataFrame) -> DataFrame:
    """Each distinct (id, name, channel, location) after the text 'None' becomes NULL."""
    members = cleaning.none_to_null(
        stg.select("retailer_id", "retailer_name", "channel", "location"))
    return dimensional.with_validity(members.distinct(), start=False)


def fact_sales(stg: DataFrame, key_is_unique: bool = False) -> DataFrame:
    """Distinct sales with their keys and measures; no value filter.

    When the caller has verified that ``sale_id`` is unique in ``stg`` (the
    build checks the raw key first), rows are already distinct and the
    de-duplicating shuffle is skipped.
    """
    if key_is_unique:
        return stg.select(*schemas.FACT_COLUMNS)
    return dimensional.distinct_rows(stg, schemas.FACT_COLUMNS)


def monthly_sales(fact: DataFrame, products: DataFrame, retailers: DataFrame,
                  by: Sequence[str] = NAMES) -> DataFrame:
    """Units and revenue of positive sales per month, product name, retailer name, channel.

    Facts are first summed per (month, product id, retailer id), map-side
    combined, so the star join sees one row per id pair and month instead of
    one per sale; a hot retailer cannot skew the join.  Multiplying a
    pre-summed row by k matching dimension rows equals multiplying each sale,
    so the result is the same as joining every sale.  With fewer names in ``by``
    it is the monthly table summed over the others.
    """
    return named_sums(sums_by_id(fact), products, retailers, by)


def sums_by_id(fact: DataFrame) -> DataFrame:
    """Units ``_q`` and revenue ``_t`` of positive sales by ``_month``, product and retailer id."""
    return (cleaning.keep_positive(fact)
            .groupBy(month_start("sale_date").alias("_month"), "product_id", "retailer_id")
            .agg(F.sum("quantity").alias("_q"), F.sum("total").alias("_t")))


def named_sums(per_ids: DataFrame, products: DataFrame, retailers: DataFrame,
               by: Sequence[str] = NAMES) -> DataFrame:
    """The monthly table from units ``_q`` and revenue ``_t`` by ``_month``, product and retailer id.

    An id without readable text may stand for thousands of names.  A dimension is therefore
    reduced to the names in ``by`` and how often each occurs, and one that gives none is
    joined first and summed away, so its names never multiply the rows.
    """
    sums, ids = per_ids, ["product_id", "retailer_id"]
    dims = [(dim, key, [c for c in NAMES if c in by and c in dim.columns])
            for dim, key in ((products, "product_id"), (retailers, "retailer_id"))]
    for dim, key, names in sorted(dims, key=lambda d: bool(d[2])):
        times = dim.groupBy(key, *names).agg(F.count("*").alias("_times"))
        sums = dimensional.star_join(sums, [(times, key)]).withColumns(
            {"_q": F.col("_q") * F.col("_times"), "_t": F.col("_t") * F.col("_times")}).drop("_times")
        ids.remove(key)
        if not names:
            sums = sums.groupBy("_month", *ids).agg(F.sum("_q").alias("_q"), F.sum("_t").alias("_t"))
    return (sums.groupBy("_month", *by)
            .agg(F.sum("_q").alias("total_quantity"), F.sum("_t").alias("total_revenue"))
            .select(year_of("_month").alias("year"), month_of("_month").alias("month"), *by,
                    F.col("total_quantity").cast("bigint"),
                    F.col("total_revenue").cast(schemas.TOTAL)))


def build_all(raw: DataFrame, as_of: _dt.date | None = DEFAULT_AS_OF,
              key_is_unique: bool = False) -> dict[str, DataFrame]:
    """All seven models as lazy plans over ``raw`` (no checks, nothing stored).

    ``key_is_unique`` tells that ``raw`` is keyed by ``saleid`` (as the raw
    table is: the ingest rejects any batch with a repeated or stored key), so
    the fact needs no de-duplicating shuffle.
    """
    stg = staging(raw)
    brands = dim_brands(stg, as_of)
    categories = dim_categories(stg, as_of)
    products = dim_products(stg, brands, categories, as_of)
    retailers = dim_retailers(stg)
    fact = fact_sales(stg, key_is_unique=key_is_unique)
    gold = monthly_sales(fact, products, retailers)
    return {"stg_sales_data": stg, "dim_brands": brands, "dim_categories": categories,
            "dim_products": products, "dim_retailers": retailers, "fact_sales": fact,
            "year_month_product_sales": gold}
