"""Whole sales are moved and stored no more often than a result needs.

The sales are made up for the tests.
"""

import datetime as dt
import os

from shelfwise import schemas
from shelfwise.plans import ingest, ingest_jobs
from shelfwise.sources import csv_files, raw_table, storage
from test_raw_table_and_loads import delivered, keys, raw_rows

DAY = "2024-01-05"


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def checkpoints(spark) -> set[str]:
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return {name for name in os.listdir(folder) if name.startswith("rdd-")}


def test_long_tables_become_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "RECORDS_PER_FILE", 10)
    csv_files.write_csv(spark.range(25).coalesce(1), f"{tmp_path}/files")
    written = [name for name in storage._files_below(spark, f"{tmp_path}/files") if name.endswith(".csv")]
    assert len(written) == 3
    back = csv_files.read_csv(spark, f"{tmp_path}/files", ["id"])
    assert sorted(int(r["id"]) for r in back.collect()) == list(range(25))


def test_lines_meet_their_numbers_in_one_shuffle(spark, tmp_path):
    lines = delivered(spark, [("1", "1", DAY), ("2", "1", DAY), (None, "", DAY), ("", None, DAY)])
    shared = lines.replace({4: 3, 5: 90}, subset=["line_no"])  # a number twice, and a gap
    csv_files.write_numbered_csv(shared.unionByName(shared), f"{tmp_path}/files", schemas.SALE_COLUMNS,
                                 "file_name", "line_no", schemas.CSV_HEADER)
    back = csv_files.read_numbered_csv(spark, f"{tmp_path}/files", schemas.SALE_COLUMNS, "file_name",
                                       "line_no")
    assert shuffles(back) == 1
    assert sorted(map(repr, back.collect())) == sorted(map(repr, shared.select(*back.columns).collect()))


def test_good_rows_are_stored_by_column(spark, tmp_path):
    before = checkpoints(spark)
    ingest.load_good_rows(spark, delivered(spark, [("1", "2", DAY), ("2", "x", DAY)]), raw_rows(spark, []),
                          f"{tmp_path}/raw", f"{tmp_path}/aside")
    assert keys(raw_table.read(spark, f"{tmp_path}/raw")) == [1]
    assert checkpoints(spark) == before


def test_quarantined_rows_are_stored_by_column(spark, tmp_path):
    delivered(spark, [("1", "2", DAY), ("2", "x", DAY)]).write.parquet(f"{tmp_path}/sales_feed.parquet")
    before = checkpoints(spark)
    found = ingest_jobs.quarantine_faulty_rows(spark, str(tmp_path))
    assert sorted((r["saleid"], r["quarantined"]) for r in found.collect()) == [("1", False), ("2", True)]
    assert checkpoints(spark) == before
