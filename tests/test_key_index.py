"""The index of sale ids: which files and months a batch reads, and that nothing is missed.

All sales here are made up for the tests.
"""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F
from shelfwise.operators import incremental
from shelfwise.plans import ingest
from shelfwise.sources import key_index, raw_table, storage
from test_raw_table_and_loads import DAYS, delivered, keys, raw_rows, sale


def files_read(df):
    """How many files a scan opens."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return plan.metrics().apply("numFiles").value()


@pytest.fixture
def index(spark, tmp_path):
    made = key_index.KeyIndex(spark, f"{tmp_path}/keys", "id", "month", range_bits=4)
    made.publish(spark.range(-32, 128).select("id", (F.col("id") % 3).alias("month")))
    return made


def test_a_batch_opens_only_the_files_of_its_ranges(spark, index):
    everything = files_read(storage.read_parquet(spark, index.path))
    batch = spark.createDataFrame([(35,), (36,), (None,), (500,)], "id long")
    ranges = key_index.key_ranges(batch, "id", 4)
    assert sorted(ranges) == [2, 31]
    assert files_read(index.entries(ranges)) == 1 < 10 == everything
    assert sorted(map(tuple, index.find(batch).collect())) == [(35, 2), (36, 0)]
    assert sorted(index.places(batch)) == [0, 2]
    assert index.places(batch.where("id > 400")) == []


def test_entries_are_added_once(spark, index):
    index.add(spark.createDataFrame([(35, 2), (35, 0), (999, 1), (999, 1)], "id long, month long"))
    found = index.find(spark.createDataFrame([(35,), (999,)], "id long"))
    assert sorted(map(tuple, found.collect())) == [(35, 0), (35, 2), (999, 1)]


def test_appended_sales_are_checked_against_their_months_only(spark, tmp_path):
    path = f"{tmp_path}/raw"
    raw_table.publish(raw_rows(spark, [sale(n, day) for n, day in enumerate(DAYS)]), path, keyed=True)

    def held(*ids):
        batch = spark.createDataFrame([(i,) for i in ids], "saleid long")
        return keys(raw_table.holding(spark, path, batch))

    assert held(50, 51) == []           # new sales: no month is read
    assert held(0, 50) == [0]           # January only
    raw_table.append(raw_rows(spark, [sale(50, DAYS[0])]), path)
    assert held(50) == [0, 50]
    feed = delivered(spark, [("50", "2", "2024-03-09"), ("60", "2", "2024-03-09")])
    batch = raw_table.holding(spark, path, ingest.key_column(feed))
    assert ingest.ingest_append(spark, feed, batch, path).report["stored_key_rows"] == 1
    # A replaced table is indexed as well.
    raw_table.publish(raw_rows(spark, [sale(70, DAYS[1])]), path)
    assert held(70) == [70]


def test_upsert_finds_old_copies_through_the_index(spark, tmp_path):
    path, by_month = f"{tmp_path}/raw", {"sale_month": F.trunc("date", "month")}
    start = raw_rows(spark, [sale(n, day) for n, day in enumerate(DAYS)]).withColumns(by_month)
    storage.publish(start, path, ["sale_month"])
    index = key_index.KeyIndex(spark, f"{tmp_path}/keys", "saleid", "sale_month")
    index.publish(start)
    for day in (DAYS[3], DAYS[1], DAYS[1]):  # sale 0 moves twice, then stays
        delta = raw_rows(spark, [sale(0, day, quantity=9), sale(8, DAYS[3])])
        touched = incremental.upsert_partitioned(spark, path, delta, "saleid", ["sale_month"],
                                                 by_month, index=index)
        assert dt.date(2024, 3, 1) in {month for (month,) in touched}
        rows = storage.read_parquet(spark, path).select("saleid", "date").collect()
        assert sorted(map(tuple, rows)) == [(0, day), (1, DAYS[1]), (2, DAYS[2]), (3, DAYS[3]),
                                            (8, DAYS[3])]
