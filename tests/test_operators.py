"""Laws of the operators without a SQL statement: dense keys at any size, sketches within
their error bounds, connected components, per-file samples, storage swaps and plans."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sales_tables import duck
from shelfwise import schemas
from shelfwise.operators import feed_quality, keys
from shelfwise.plans import feed_jobs, models, warehouse_jobs
from shelfwise.session import new_work_dir
from shelfwise.sources import storage, tables


def test_dense_keys_number_names_in_order(spark, small_dir):
    names = (tables.sales_feed(spark, small_dir).select(F.col("productname").alias("name"))
             .unionByName(spark.createDataFrame([(None,)], "name string")).distinct())
    got = sorted((r["k"], r["name"]) for r in keys.dense_keys(names, "name", "k", offset=5).collect())
    assert [k for k, _ in got] == list(range(6, 6 + len(got)))
    assert got[-1][1] is None  # NULL sorts last
    texts = [name.encode() for _, name in got if name is not None]
    assert texts == sorted(texts)


def test_heavy_hitters_bounds(spark, table_dir):
    got = {r["retailerid"]: r["lines"] for r in
           feed_jobs.heavy_hitter_retailers(spark, table_dir).collect()}
    rows = duck(table_dir).execute("SELECT retailerid FROM sales_feed").fetchall()
    n = len(rows)
    exact = Counter(r[0] for r in rows)
    for value, count in exact.items():
        if count >= 0.01 * n:
            assert value in got
        if count < 0.009 * n:
            assert value not in got
    for value, lines in got.items():
        assert abs(lines - exact[value]) <= 0.001 * n


def union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for pid, name in pairs:
        a, b = find(("p", pid)), find(("n", name))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for pid, _ in pairs:
        members[find(("p", pid))].append(pid)
    out = {}
    for ids in members.values():
        ids = set(ids)
        for pid in ids:
            out[pid] = (min(ids), len(ids))
    return out


def test_sample_per_file_laws(spark, table_dir):
    first = feed_jobs.audit_sample_per_file(spark, table_dir, seed=7)
    again = feed_jobs.audit_sample_per_file(spark, table_dir, seed=7)
    other = feed_jobs.audit_sample_per_file(spark, table_dir, seed=8)
    rows = first.collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again.collect()))
    assert sorted(map(repr, rows)) != sorted(map(repr, other.collect()))
    lines = dict(duck(table_dir).execute(
        "SELECT file_name, COUNT(DISTINCT line_no) FROM sales_feed GROUP BY 1").fetchall())
    per_file = Counter(r["file_name"] for r in rows)
    assert per_file == {f: min(20, n) for f, n in lines.items()}
    assert len({(r["file_name"], r["line_no"]) for r in rows}) == len(rows)
    feed = tables.sales_feed(spark, table_dir)
    assert first.subtract(feed.select(*first.columns)).count() == 0


def test_sample_two_phase_matches_single_window(spark, small_dir):
    feed = tables.sales_feed(spark, small_dir)
    got = feed_quality.sample_per_group(feed, "file_name", "line_no", k=5, seed=3, buckets=4)
    prio = feed.select("file_name", "line_no").distinct().withColumn(
        "_p", F.xxhash64(F.lit(3), F.col("file_name"), F.col("line_no")))
    w = Window.partitionBy("file_name").orderBy("_p", "line_no")
    expected = prio.withColumn("_r", F.row_number().over(w)).where("_r <= 5")
    assert sorted((r["file_name"], r["line_no"]) for r in got.collect()) == \
        sorted((r["file_name"], r["line_no"]) for r in expected.collect())


def test_publish_and_partition_swap(spark):
    root = new_work_dir(spark, "storage-test")
    df = spark.range(10).select(F.col("id"), (F.col("id") % 3).alias("part"))
    storage.publish(df, f"{root}/t", partition_by=["part"])
    # A plan may replace the table it reads.
    storage.publish(spark.read.parquet(f"{root}/t").where("id < 5"), f"{root}/t",
                    partition_by=["part"])
    assert spark.read.parquet(f"{root}/t").count() == 5
    staged = storage.write_staged_partitions(
        spark.range(100, 102).select(F.col("id"), F.lit(1).alias("part")), f"{root}/t", ["part"])
    storage.swap_partitions(spark, f"{root}/t", staged, ["part=1", "part=2"])
    got = sorted((r["id"], r["part"]) for r in spark.read.parquet(f"{root}/t").collect())
    assert got == [(0, 0), (3, 0), (100, 1), (101, 1)]  # part=2 emptied and gone


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [warehouse_jobs.denormalized_sales,
                                 feed_jobs.clean_sales_rows, feed_jobs.ingest_profile])
def test_plans_stay_in_the_jvm(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_month_read_prunes_partitions(spark, small_dir):
    fact = warehouse_jobs.fact_sales(spark, small_dir)
    path = fact.inputFiles()[0].rsplit("/sale_month=", 1)[0]
    month = fact.agg(F.max("sale_date")).first()[0].replace(day=1)
    one = warehouse_jobs.read_fact_month(spark, path, month)
    assert {r["sale_date"].replace(day=1) for r in one.collect()} == {month}
    text = plan_text(one)
    assert "PartitionFilters: [isnotnull(sale_month" in text
    assert "(sale_month" in text and month.isoformat() in text.split("PartitionFilters")[1]


@pytest.mark.parametrize("job", [
                                 warehouse_jobs.monthly_sales_plan,
                                 feed_jobs.audit_sample_per_file])
def test_no_single_task_exchange(spark, small_dir, job):
    """Windows and rankings are partitioned: no step gathers all rows into one task."""
    assert "SinglePartition" not in plan_text(job(spark, small_dir))


def test_monthly_table_sums_before_joining(spark, small_dir):
    text = plan_text(warehouse_jobs.monthly_sales_plan(spark, small_dir))
    first_join = min(i for i in (text.find("BroadcastHashJoin"), text.find("SortMergeJoin"))
                     if i >= 0)
    assert text.find("partial_sum(quantity") > first_join  # the pre-sum lies below the join


def test_monthly_table_with_one_hot_retailer(spark):
    """One retailer carries a third of the sales (made-up rows); the sums stay exact."""
    rows = []
    for i in range(3000):
        retailer = 7 if i % 3 == 0 else 100 + i % 50
        rows.append((i, i % 40, f"P{i % 40}", "B", "C", retailer, f"R{retailer}", "Online",
                     "None", 1 + i % 4, Decimal("2.5000"), dt.date(2024, 1 + i % 12, 1)))
    raw = spark.createDataFrame(rows, schemas.RAW_SCHEMA)
    gold = models.build_all(raw, key_is_unique=True)["year_month_product_sales"]
    hot = gold.where("retailer_name = 'R7'").agg(F.sum("total_quantity"), F.sum("total_revenue"))
    qty, revenue = hot.first()
    expected_qty = sum(1 + i % 4 for i in range(0, 3000, 3))
    assert qty == expected_qty
    assert revenue == Decimal("2.5") * expected_qty
    assert gold.agg(F.sum("total_quantity")).first()[0] == sum(1 + i % 4 for i in range(3000))
