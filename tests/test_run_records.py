"""Ingest runs are recorded together, and an interruption loses none that finished.

The sales are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.plans.ingest import IngestLog
from shelfwise.sources import storage
from test_raw_table_and_loads import delivered, raw_rows


def files_and_runs(spark):
    """Four files of one sale each, and a request for each file."""
    feed = delivered(spark, [(str(n), "1", "2024-01-05") for n in range(4)]) \
        .withColumn("file_name", F.concat("saleid", F.lit(".csv")))
    runs = feed.select(F.col("saleid").cast("long").alias("run_id"), "file_name",
                       F.lit(dt.datetime(2024, 1, 6)).alias("requested_at"),
                       F.lit(False).alias("replace_table"), F.lit(None).cast("string").alias("filter_column"),
                       F.lit(None).cast("string").alias("filter_value"))
    return feed, runs


def test_runs_are_recorded_together(spark, tmp_path, monkeypatch):
    feed, runs = files_and_runs(spark)
    log = IngestLog(spark, f"{tmp_path}/state", storage.publish(raw_rows(spark, []), f"{tmp_path}/raw"))
    written, append = [], storage.append
    monkeypatch.setattr(storage, "append", lambda df, path: written.append(df.count()) or append(df, path))

    def stop(run_id):
        if run_id == 3:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        log.run(runs, feed, before_commit=stop)
    assert log.run(runs, feed) == 1
    assert written == [3, 1]
    assert [r["table_rows"] for r in log.finished()] == [1, 2, 3, 4]


def test_the_feed_is_cleaned_once_for_all_statistics(spark, tmp_path, monkeypatch):
    feed, runs = files_and_runs(spark)
    feed = spark.read.parquet(storage.publish(feed, f"{tmp_path}/delivered_lines"))
    log = IngestLog(spark, f"{tmp_path}/state", storage.publish(raw_rows(spark, []), f"{tmp_path}/raw"))
    plans, publish = {}, storage.publish

    def noted(df, path, *args, **kwargs):
        plans[path.rpartition("/")[2]] = df._jdf.queryExecution().optimizedPlan().toString()
        return publish(df, path, *args, **kwargs)

    monkeypatch.setattr(storage, "publish", noted)
    assert log.prepare(runs, feed).count() == 4
    # Lines carry their number until they are counted by key.
    assert sum(plan.count("line_no") > 0 for plan in plans.values()) == 2
    assert "line_no" not in plans["stats"]
