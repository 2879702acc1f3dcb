"""Golden cases for parsing and cleaning, on small hand-made rows (made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfwise import schemas
from shelfwise.operators import cleaning, profiling


def feed_rows(spark, rows):
    """Feed rows from partial dicts; unnamed sale columns are NULL."""
    full = []
    for i, r in enumerate(rows):
        full.append(tuple(r.get(c) for c in schemas.SALE_COLUMNS) + (r.get("file_name", "f"),
                                                                     r.get("line_no", i + 2)))
    return spark.createDataFrame(full, schemas.FEED_SCHEMA)


def test_integers(spark):
    values = ["+5", "128", "5.0", "x", "", None, " 5", "-3", "007", "99999999999999999999"]
    df = feed_rows(spark, [{"quantity": v} for v in values])
    got = [r["quantity"] for r in cleaning.coerce_int(df).orderBy("line_no").collect()]
    assert got == [5, 128, 0, 0, 0, 0, 0, -3, 7, 0]
    narrow = [r["quantity"] for r in
              cleaning.coerce_int(df, dtype="tinyint").orderBy("line_no").collect()]
    assert narrow == [5, 0, 0, 0, 0, 0, 0, -3, 7, 0]


def test_prices(spark):
    values = ["1e3", "131072.01", "1,5", "NaN", "3.10USD", " 2", "-4.5", ".5", "Infinity"]
    df = feed_rows(spark, [{"price": v} for v in values])
    got = [r["price"] for r in cleaning.coerce_number(df).orderBy("line_no").collect()]
    assert got == [Decimal("1000"), Decimal("131072.01"), 0, 0, 0, 0, Decimal("-4.5"),
                   Decimal("0.5"), 0]
    narrow = cleaning.coerce_number(df, float32=True).orderBy("line_no").collect()
    assert narrow[1]["price"] == Decimal("131072.02")
    assert narrow[3]["price"] == 0


def test_dates(spark):
    values = ["2024-2-4", "2024-02-30", "2024", "2024-02-24 10:00:00", "24.02.2024",
              "2024/02/24", None, "2024-08-03"]
    df = feed_rows(spark, [{"date": v} for v in values])
    got = [r["date"] for r in cleaning.coerce_date(df).orderBy("line_no").collect()]
    epoch = dt.date(1970, 1, 1)
    assert got == [dt.date(2024, 2, 4), epoch, epoch, epoch, epoch, epoch, epoch,
                   dt.date(2024, 8, 3)]


def test_blank_text_keeps_a_lone_space(spark):
    df = feed_rows(spark, [{"brand": " "}, {"brand": ""}, {"brand": None}, {"channel": " Offline"}])
    got = cleaning.fill_blank(df).orderBy("line_no").collect()
    assert [r["brand"] for r in got] == [" ", "Unknown", "Unknown", "Unknown"]
    assert got[3]["channel"] == " Offline"


def test_cleaning_keeps_every_row(spark, small_dir):
    feed = spark.read.parquet(f"{small_dir}/sales_feed.parquet")
    assert cleaning.clean_sales_rows(feed).count() == feed.count()


def test_filter_after_cleaning(spark):
    df = cleaning.clean_sales_rows(feed_rows(spark, [
        {"brand": None, "date": "bad", "quantity": "2"},
        {"brand": "Acme", "date": "2024-01-05", "quantity": "x"}]))
    assert cleaning.filter_equals(df, "Brand", "Unknown").count() == 1
    assert cleaning.filter_equals(df, "date", "1970-01-01").count() == 1
    assert cleaning.filter_equals(df, "quantity", "0").count() == 1
    # A value that does not read as the column's type matches nothing.
    assert cleaning.filter_equals(df, "quantity", "x").count() == 0
    assert cleaning.filter_equals(df, "Channel", "").count() == 2


def test_profile_counts_every_copy(spark):
    rows = [{"saleid": "1", "brand": "a"}] * 3 + [{"saleid": "01", "brand": "a"},
                                                  {"saleid": None}, {"saleid": None}]
    df = feed_rows(spark, rows).drop("file_name", "line_no")
    prof = profiling.batch_profile(df).first()
    assert prof["rows_read"] == 6
    assert prof["duplicate_rows"] == 5       # three equal rows plus two equal all-NULL rows
    assert prof["null_rows"] == 6
    assert prof["duplicate_keys"] is True
    assert profiling.duplicate_row_count(df).first()["duplicate_rows"] == 5


def test_empty_profile(spark):
    df = feed_rows(spark, []).drop("file_name", "line_no")
    prof = profiling.batch_profile(df).first()
    assert (prof["rows_read"], prof["duplicate_rows"], prof["duplicate_keys"]) == (0, 0, False)
