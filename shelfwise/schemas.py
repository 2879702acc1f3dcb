"""Declared schemas of the feed, the raw table and the warehouse models."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
TOTAL = T.DecimalType(38, 4)

# The twelve sale columns of a delivered CSV file, as its header spells them.
CSV_HEADER = ["SaleID", "ProductID", "ProductName", "Brand", "Category", "RetailerID",
              "RetailerName", "Channel", "Location", "Quantity", "Price", "Date"]

# The same columns as stored (unquoted names fold to lower case).
SALE_COLUMNS = [name.lower() for name in CSV_HEADER]

# Lineage columns a feed row carries besides its sale columns.
FEED_LINEAGE = ["file_name", "line_no"]

TEXT_COLUMNS = ["productname", "brand", "category", "retailername", "channel"]
INTEGER_COLUMNS = ["productid", "retailerid", "quantity"]
PRICE_COLUMN = "price"
DATE_COLUMN = "date"
KEY_COLUMN = "saleid"

FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SALE_COLUMNS]
    + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())])

RAW_SCHEMA = T.StructType([
    T.StructField("saleid", T.LongType()),
    T.StructField("productid", T.LongType()),
    T.StructField("productname", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("retailerid", T.LongType()),
    T.StructField("retailername", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", MONEY),
    T.StructField("date", T.DateType()),
])

# A cleaned feed batch: the raw types, except that the key is still text
# until the load checks it.
CLEAN_SCHEMA = T.StructType(
    [T.StructField("saleid", T.StringType())] + list(RAW_SCHEMA.fields[1:]))

STAGING_COLUMNS = ["sale_id", "sale_date", "product_id", "product_name", "brand", "category",
                   "retailer_id", "retailer_name", "channel", "location", "price", "quantity",
                   "total"]
FACT_COLUMNS = ["sale_id", "sale_date", "product_id", "retailer_id", "price", "quantity", "total"]
GOLD_COLUMNS = ["year", "month", "product_name", "retailer_name", "channel",
                "total_quantity", "total_revenue"]
GOLD_KEY = ["year", "month", "product_name", "retailer_name", "channel"]
