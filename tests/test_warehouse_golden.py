"""Hand-worked warehouse cases: a first batch built in full, a second folded in incrementally.

The sales below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from sales_tables import as_bag, sql_rows

from shelfwise import schemas
from shelfwise.operators import cleaning
from shelfwise.plans import ingest
from shelfwise.sources import csv_files

FIRST = """SaleID,ProductID,ProductName,Brand,Category,RetailerID,RetailerName,Channel,Location,Quantity,Price,Date
1,10,Kettle,Borealis,Kitchen,1,Corner Shop,Offline,Lyon,2,19.99,2023-01-05
2,10,Kettle,Borealis,Kitchen,1,Corner Shop,Offline,Lyon,1,19.99,2023-01-20
3,11,Lamp,Alder,Lighting,2,Web Store,Online,None,3,5.50,2024-01-07
4,10,Kettle,Borealis,Kitchen,1,Corner Shop,Offline,Lyon,4,20.00,2024-01-09
5,300,Rug,,Decor,2,Web Store,Online,,1,80.00,2024-02-24
6,11,Lamp,Alder,Lighting,2,Web Store,Online,None,-1,5.50,2024-02-24
7,11,Lamp,Alder,Lighting,1,Corner Shop,Offline,Lyon,2,5.50USD,2024-02-24
8,11,Lamp,Alder,Lighting,2,Web Store,Online,None,2,5.50,2024/02/25
"""
SECOND = """SaleID,ProductID,ProductName,Brand,Category,RetailerID,RetailerName,Channel,Location,Quantity,Price,Date
9,12,Vase,Aardvark,Garden,3,Market Hall,Offline,Oslo,1,12.00,2024-02-26
10,300,Rug,,Decor,2,Web Store,Online,None,2,80.00,2024-02-28
11,10,Kettle,Borealis,Kitchen,1,Corner Shop,Offline,Lyon,1,20.00,2024-03-01
12,11,Lamp,Alder,Lighting,2,Web Store,Online,None,9,5.50,2024-02-24
"""
AS_OF = dt.date(2024, 3, 1)


def load(spark, tmp_path, name, text):
    path = tmp_path / f"{name}.csv"
    path.write_text(text)
    df = csv_files.read_csv(spark, str(path), columns=schemas.SALE_COLUMNS)
    return ingest.to_raw(cleaning.clean_sales_rows(df.select(*schemas.SALE_COLUMNS)))


def gold_rows(df):
    return sorted((r["year"], r["month"], r["product_name"], r["retailer_name"], r["channel"],
                   r["total_quantity"], r["total_revenue"]) for r in df.collect())


def test_ingest_csv_replace_then_append(spark, tmp_path):
    first = tmp_path / "first.csv"
    first.write_text(FIRST)
    second = tmp_path / "second.csv"
    second.write_text(SECOND)
    table = str(tmp_path / "sales_data_raw")
    report = ingest.ingest_csv(spark, str(first), table, replace=True)
    assert report["accepted"] and report["rows_loaded"] == 8
    report = ingest.ingest_csv(spark, str(second), table)
    assert report["accepted"] and report["rows_loaded"] == 4
    # The same file again repeats stored keys: rejected, table unchanged.
    report = ingest.ingest_csv(spark, str(second), table)
    assert not report["accepted"] and report["stored_key_rows"] == 4
    assert spark.read.parquet(table).count() == 12
    # A header-only file leaves the table in place.
    empty = tmp_path / "empty.csv"
    empty.write_text(FIRST.splitlines()[0] + "\n")
    report = ingest.ingest_csv(spark, str(empty), table, replace=True)
    assert not report["accepted"]
    assert spark.read.parquet(table).count() == 12


def test_scheduled_run_builds_after_an_accepted_ingest(spark, tmp_path, small_dir):
    """A clean feed (the made-up first batch) is loaded, then the warehouse is built."""
    from shelfwise.plans import build_jobs

    lines = FIRST.strip().splitlines()[1:]
    feed = [tuple(line.split(",")) + ("incoming/sales_20240301_a.csv", i + 2)
            for i, line in enumerate(lines)]
    feed_df = spark.createDataFrame([tuple(None if v == "" else v for v in row[:12]) + row[12:]
                                     for row in feed], schemas.FEED_SCHEMA)
    base = tmp_path / "tables"
    feed_df.write.parquet(str(base / "sales_feed.parquet"))
    for name in ("sales_stored", "check_rules"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(
            str(base / f"{name}.parquet"))
    result = build_jobs.ingest_then_build(spark, str(base))
    report = {r["rule_id"]: r for r in result.collect()}
    assert len(report) == 37
    cols, expected = sql_rows(str(base), build_jobs.INGEST_THEN_BUILD_SQL)
    assert result.columns == cols
    assert as_bag(result.collect()) == as_bag(expected)
    # The batch is clean, so every table is built and every check passes.
    assert {r["status"] for r in report.values()} == {"pass"}
