"""Lookups, product versions by day of sale, and stored sketches of assortments.

All sales here are made up for the tests.
"""

import datetime as dt
import glob

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F
from shelfwise.operators import dimensional
from shelfwise.plans import conformed
from shelfwise.sources import lookup_table
from test_raw_table_and_loads import DAYS, keys, raw_rows, sale


def test_rows_take_the_version_valid_on_their_day(spark):
    versions = spark.createDataFrame([
        (1, dt.date(2024, 1, 1), dt.date(2024, 1, 9), "tea"),
        (1, dt.date(2024, 1, 10), dt.date(2024, 1, 19), "drinks"),   # then withdrawn for a while
        (1, dt.date(2024, 2, 1), None, "food"), (2, dt.date(2024, 1, 5), None, "home")],
        "id int, start_date date, end_date date, category string")
    rows = spark.createDataFrame(
        [(1, dt.date(2023, 12, 31)), (1, dt.date(2024, 1, 9)), (1, dt.date(2024, 1, 10)),
         (1, dt.date(2024, 1, 25)), (1, dt.date(2024, 3, 1)), (2, dt.date(2024, 1, 5)),
         (3, dt.date(2024, 1, 5)), (None, dt.date(2024, 1, 5)), (1, None)], "id int, day date")
    found = dimensional.as_of(rows, versions, "id", "day", ["category"])
    assert found.columns == ["id", "day", "category"]
    assert [r["category"] for r in sorted(found.collect(), key=lambda r: (
        r["id"] or 9, r["day"] or dt.date.max))] == [
            None, "tea", "drinks", None, "food", None, "home", None, None]


@pytest.fixture(scope="module")
def lookup_path(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('lookups')}/sales"
    many = spark.range(40_000).select(
        F.col("id").alias("saleid"), (F.xxhash64("id") % 500).alias("productid"),
        *[F.lit("x").alias(c) for c in ("productname", "brand", "category")],
        # One retailer has a third of all sales.
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id", F.lit(1)) % 300)
        .cast("long").alias("retailerid"),
        *[F.lit("x").alias(c) for c in ("retailername", "channel", "location")],
        F.lit(1).cast("long").alias("quantity"), F.lit(1).cast("decimal(18,4)").alias("price"),
        F.date_add(F.lit(dt.date(2022, 1, 1)), (F.xxhash64("id", F.lit(2)) % 500).cast("int"))
        .alias("date"))
    return lookup_table.publish(many, path, files=64)


@pytest.mark.parametrize("column,value", [
    ("productid", 123), ("retailerid", 200), ("date", dt.date(2022, 9, 1))])
def test_a_lookup_skips_most_row_groups(lookup_path, column, value):
    groups = []
    for file in glob.glob(f"{lookup_path}/*.parquet"):
        footer = parquet.ParquetFile(file).metadata
        at = footer.schema.names.index(column)
        groups += [footer.row_group(n).column(at).statistics for n in range(footer.num_row_groups)]
    read = sum(group.min <= value <= group.max for group in groups)
    assert len(groups) >= 60 and 0 < read < 0.5 * len(groups)


def test_lookups_by_any_combination(spark, tmp_path):
    path = lookup_table.publish(raw_rows(spark, [
        sale(1, DAYS[0], product=5), sale(2, DAYS[1], product=5), sale(3, DAYS[1], product=None)]),
        f"{tmp_path}/sales")
    lookup_table.append(raw_rows(spark, [sale(4, DAYS[1], product=5)]), path)
    assert keys(lookup_table.find(spark, path, product=5)) == [1, 2, 4]
    assert keys(lookup_table.find(spark, path, product=5, day=DAYS[1])) == [2, 4]
    assert keys(lookup_table.find(spark, path, retailer=7)) == [1, 2, 3, 4]
    assert keys(lookup_table.find(spark, path, product=6)) == []
    with pytest.raises(ValueError, match="must be given"):
        lookup_table.find(spark, path)
    empty = lookup_table.publish(raw_rows(spark, []), f"{tmp_path}/none")
    assert keys(lookup_table.find(spark, empty, product=1)) == []


def test_one_sale_decides_for_each_product(spark):
    sales = raw_rows(spark, [
        sale(1, DAYS[0], name="kettle"), sale(2, DAYS[1], name="pot"), sale(3, DAYS[1], name="pan"),
        sale(4, DAYS[3], name="Unknown"),                      # latest, but incomplete
        sale(5, DAYS[0], product=2, name="Unknown"), sale(6, DAYS[1], product=2, name=None),
        sale(7, DAYS[0], product=0), sale(8, DAYS[0], product=None)])
    chosen, others = conformed.one_row_per_id(sales, "productid", conformed.PRODUCT,
                                              conformed.complete_product())
    assert sorted(tuple(r)[:2] for r in chosen.collect()) == [(1, "pan"), (2, None)]
    assert sorted(tuple(r)[:2] for r in others.collect()) == [
        (1, "Unknown"), (1, "kettle"), (1, "pot"), (2, "Unknown")]
