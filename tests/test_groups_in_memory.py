"""Delivered lines nearly all differ, so they are dealt to their groups before they are counted.

The sales are made up for the test.
"""

from shelfwise.operators import feed_quality, keys, profiling
from shelfwise.plans import ingest
from test_raw_table_and_loads import delivered

LINES = [("1", "1", "2024-01-05"), ("1", "1", "2024-01-05"), ("2", "1", "2024-01-05"),
         ("x", "1", "2024-01-06")]


def counted_when_dealt(found) -> bool:
    """Whether no input split is counted as a whole, before its rows are dealt out."""
    _, dealt, below = found._jdf.queryExecution().executedPlan().toString() \
        .partition("REPARTITION_BY_NUM")
    return bool(dealt) and "Aggregate" not in below


def test_repeated_lines(spark):
    found = profiling.duplicate_row_count(delivered(spark, LINES))
    assert counted_when_dealt(found)
    assert found.first()["duplicate_rows"] == 2


def test_distinct_lines(spark):
    found = feed_quality.dedupe_exact(delivered(spark, LINES))
    assert counted_when_dealt(found)
    assert found.count() == 3


def test_resent_sales(spark):
    found = feed_quality.changed_resent_sales(delivered(spark, [*LINES, ("2", "3", "2024-01-05")]))
    assert counted_when_dealt(found)
    assert [(r["sale_key"], r["versions"]) for r in found.collect()] == [(2, 2)]


def test_profile(spark):
    found = profiling.batch_profile(delivered(spark, LINES), by=["file_name"])
    assert counted_when_dealt(found)
    assert [(r["rows_read"], r["duplicate_rows"], r["duplicate_keys"]) for r in found.collect()] \
        == [(4, 2, True)]


def test_faulty_keys(spark):
    stored = spark.createDataFrame([(2,), (7,)], "saleid long")
    found = keys.key_violations(delivered(spark, LINES), stored)
    assert counted_when_dealt(found)
    assert sorted((r["violation"], r["sale_key"], r["rows"]) for r in found.collect()) \
        == [("bad_key", None, 1), ("repeated", 1, 2), ("stored", 2, 1)]


def test_latest_versions(spark):
    times = spark.createDataFrame([("a.csv", 1)], "file_name string, file_time long")
    sent = feed_quality.keyed_clean_rows(delivered(spark, [*LINES, ("2", "3", "2024-01-05")]))
    found = ingest.latest_versions(sent, times)
    assert counted_when_dealt(found)
    assert sorted((r["saleid"], r["quantity"]) for r in found.collect()) == [(1, 1), (2, 3)]
