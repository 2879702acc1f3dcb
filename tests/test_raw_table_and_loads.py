"""The raw table's layout, loads of dirty batches and the warehouse kept in line with them.

All sales here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise import schemas
from shelfwise.operators import incremental
from shelfwise.plans import ingest, ingest_jobs
from shelfwise.sources import raw_table, storage

DAYS = [dt.date(2024, 1, 5), dt.date(2024, 2, 3), dt.date(2024, 2, 20), dt.date(2024, 3, 9)]


def sale(key, day, product=1, name="kettle", quantity=2):
    return (key, product, name, "acme", "home", 7, "corner shop", "Online", None, quantity,
            Decimal("1.5000"), day)


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_SCHEMA)


def delivered(spark, rows):
    """Feed lines (saleid, quantity, date) of one file, all else alike."""
    return spark.createDataFrame(
        [(key, "1", "kettle", "acme", "home", "7", "corner shop", "Online", None, quantity, "1.5",
          day, "a.csv", n) for n, (key, quantity, day) in enumerate(rows, 2)], schemas.FEED_SCHEMA)


def keys(df):
    return sorted(r["saleid"] for r in df.select("saleid").collect())


def test_sales_after_a_date_are_read_from_their_months_only(spark, tmp_path):
    path = f"{tmp_path}/raw"
    raw_table.publish(raw_rows(spark, [sale(n, day) for n, day in enumerate(DAYS[:3])]), path)
    before = {f for f in storage._files_below(spark, path) if "2024-01" in f}
    raw_table.append(raw_rows(spark, [sale(3, DAYS[3]), sale(4, DAYS[2])]), path)
    assert {f for f in storage._files_below(spark, path) if "2024-01" in f} == before
    late = raw_table.after(raw_table.read(spark, path), dt.date(2024, 2, 10))
    assert keys(late) == [2, 3, 4]
    assert all("sale_month=2024-01" not in file for file in
               [r[0] for r in late.select("_metadata.file_path").distinct().collect()])
    plan = late._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_month" in plan and "2024-02-01" in plan


def test_good_rows_are_loaded_and_the_others_set_aside(spark, tmp_path):
    feed = delivered(spark, [("1", "2", "2024-01-05"), ("2", "2", "2024-01-05"),
                             ("2", "2", "2024-01-05"),                            # equal copies
                             ("3", "2", "2024-01-05"), ("3", "9", "2024-01-05"),  # different rows
                             ("4", "x", "2024-01-05"), (None, "2", "2024-01-05"),
                             ("5", "2", "2024-01-05")])
    stored = raw_rows(spark, [sale(5, DAYS[0])])
    ingest.load_good_rows(spark, feed, stored, f"{tmp_path}/raw", f"{tmp_path}/aside")
    loaded = raw_table.read(spark, f"{tmp_path}/raw").select(*schemas.SALE_COLUMNS)
    assert keys(loaded) == [1, 2]
    aside = storage.read_parquet(spark, f"{tmp_path}/aside")
    assert sorted((r["line_no"], r["reasons"]) for r in aside.collect()) == [
        (5, ["repeated_key"]), (6, ["repeated_key"]), (7, ["bad_quantity"]), (8, ["bad_key"]),
        (9, ["stored_key"])]
    # Loading the same batch again adds nothing.
    ingest.load_good_rows(spark, feed, stored.unionByName(loaded), f"{tmp_path}/raw",
                          f"{tmp_path}/aside")
    assert keys(raw_table.read(spark, f"{tmp_path}/raw")) == [1, 2]


def test_groups_that_differ_only_in_where_a_null_stands(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", "c"), (3, None, None)],
                                "g int, x string, y string")
    new = spark.createDataFrame([(1, None, "a"), (2, "b", "c"), (4, None, None)],
                                "g int, x string, y string")
    assert sorted(r["g"] for r in incremental.differing(old, new, ["g"]).collect()) == [1, 3, 4]


def test_expected_statuses_are_those_of_the_replay(spark, small_dir):
    expected = ingest_jobs.expected_run_statuses(spark, small_dir).collect()
    replayed = ingest_jobs.replay_ingest_runs(spark, small_dir).select("run_id", "status").collect()
    assert sorted(expected) == sorted(replayed)
