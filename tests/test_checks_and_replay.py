"""The check suite against a rule-by-rule brute force, and the ingest replay against a
plain-Python simulation of the same requests, including stops and restarts."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

import pytest

from sales_tables import duck
from shelfwise import schemas
from shelfwise.plans import build_jobs, ingest, ingest_jobs
from shelfwise.plans.feed_jobs import CLEAN_COLUMNS_SQL
from shelfwise.plans.warehouse_jobs import WAREHOUSE_CTES
from shelfwise.session import new_work_dir
from shelfwise.sources import tables

TABLE_SQL = {
    "sales_data_raw": "SELECT * FROM sales_stored",
    "stg_sales_data": "SELECT * FROM stg", "dim_brands": "SELECT * FROM brands",
    "dim_categories": "SELECT * FROM categories", "dim_products": "SELECT * FROM products",
    "dim_retailers": "SELECT * FROM retailers", "fact_sales": "SELECT * FROM fact",
    "year_month_product_sales": "SELECT * FROM gold",
}


def brute_force_failures(base_dir: str) -> dict[int, int]:
    con = duck(base_dir)
    out = {}
    for rule in con.execute("SELECT * FROM check_rules").fetchall():
        rule_id, model, col, check, when_col, when_val, allowed = rule
        rows = con.execute(f"WITH {WAREHOUSE_CTES} {TABLE_SQL[model]}").fetchdf()
        if check == "unique":
            counts = rows[col].dropna().value_counts()
            out[rule_id] = int((counts > 1).sum())
        elif check == "not_null":
            out[rule_id] = int(rows[col].isna().sum())
        elif check == "not_null_where":
            out[rule_id] = int((rows[col].isna() & (rows[when_col] == when_val)).sum())
        else:
            values = set(rows[col].where(rows[col].notna(), None).tolist())
            out[rule_id] = len({v for v in values if v is None or v not in set(allowed)})
    return out


def test_check_suite_matches_brute_force(spark, table_dir):
    got = {r["rule_id"]: (r["failures"], r["passed"])
           for r in build_jobs.check_suite(spark, table_dir).collect()}
    expected = brute_force_failures(table_dir)
    assert {k: v[0] for k, v in got.items()} == expected
    assert all(v[1] == (v[0] == 0) for v in got.values())


def test_gated_build_skips_downstream(spark, table_dir):
    report = {r["rule_id"]: r for r in build_jobs.build_warehouse_full(spark, table_dir).collect()}
    failures = brute_force_failures(table_dir)
    inputs = {"stg_sales_data": ["sales_data_raw"], "dim_brands": ["stg_sales_data"],
              "dim_categories": ["stg_sales_data"], "dim_retailers": ["stg_sales_data"],
              "fact_sales": ["stg_sales_data"],
              "dim_products": ["stg_sales_data", "dim_brands", "dim_categories"],
              "year_month_product_sales": ["fact_sales", "dim_products", "dim_retailers"]}
    failed = {r["model_name"] for r in report.values() if r["status"] == "fail"}
    skipped = {r["model_name"] for r in report.values() if r["status"] == "skip"}
    for model, deps in inputs.items():
        blocked = any(d in failed or d in skipped for d in deps)
        assert (model in skipped) == blocked
    for rule_id, r in report.items():
        if r["status"] != "skip":
            assert r["failures"] == failures[rule_id]


# ---------------------------------------------------------------- replay simulation

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")


def read_filter_value(column: str, value: str):
    if column in ("productid", "retailerid", "quantity"):
        return int(value) if INT.match(value) and -2**63 <= int(value) < 2**63 else object()
    if column == "price":
        try:
            return Decimal(value).quantize(Decimal("0.0001")) if DEC.match(value) else object()
        except InvalidOperation:
            return object()
    if column == "date":
        if not DATE.match(value):
            return object()
        y, m, d = (int(p) for p in value.split("-"))
        try:
            return dt.date(y, m, d)
        except ValueError:
            return object()
    return value


def simulate_replay(base_dir: str):
    con = duck(base_dir)
    stored = {r[0] for r in con.execute("SELECT saleid FROM sales_stored").fetchall()}
    table_keys, table_rows = set(stored), len(stored)
    runs = con.execute("SELECT run_id, file_name, replace_table, filter_column, filter_value "
                       "FROM ingest_runs ORDER BY requested_at, run_id").fetchall()
    files = {r[0] for r in con.execute("SELECT DISTINCT file_name FROM sales_feed").fetchall()}
    out = {}
    for run_id, file_name, replace, fcol, fval in runs:
        if file_name not in files:
            out[run_id] = (0, 0, "missing_file", table_rows)
            continue
        res = con.execute(f"SELECT {CLEAN_COLUMNS_SQL} FROM (SELECT DISTINCT * FROM sales_feed "
                          "WHERE file_name = ?)", [file_name])
        cols = [c[0] for c in res.description]
        batch = [dict(zip(cols, r)) for r in res.fetchall()]
        kept = batch
        if fcol and fval:
            name = next(c for c in cols if c.lower() == fcol.lower())
            target = read_filter_value(name, fval)
            kept = [r for r in batch if r[name] == target]
        keys = [int(r["saleid"]) if r["saleid"] is not None and INT.match(r["saleid"])
                and -2**63 <= int(r["saleid"]) < 2**63 else None for r in kept]
        if not kept:
            status = "empty"
        elif any(k is None for k in keys):
            status = "bad_key"
        elif len(set(keys)) < len(keys):
            status = "repeated_key"
        elif not replace and table_keys & set(keys):
            status = "stored_key"
        else:
            status = "loaded"
            if replace:
                table_keys, table_rows = set(keys), len(keys)
            else:
                table_keys |= set(keys)
                table_rows += len(keys)
        out[run_id] = (len(batch), len(kept), status, table_rows)
    return out, table_keys


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_replay_matches_simulation(spark, name, small_dir):
    base_dir = small_dir.replace("sf0.001", name)
    log = ingest.IngestLog(spark, new_work_dir(spark, "replay-test"),
                           tables.table_path(base_dir, tables.SALES_STORED))
    log.run(tables.ingest_runs(spark, base_dir), tables.sales_feed(spark, base_dir))
    got = {r["run_id"]: (r["rows_read"], r["rows_kept"], r["status"], r["table_rows"])
           for r in log.log_frame().collect()}
    expected, keys = simulate_replay(base_dir)
    assert got == expected
    assert {r["saleid"] for r in log.table().select("saleid").collect()} == keys


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_expected_statuses_do_not_depend_on_the_replay(spark, name, small_dir, monkeypatch):
    base_dir = small_dir.replace("sf0.001", name)
    monkeypatch.setattr(ingest.IngestLog, "_decisions", lambda *_: iter(()))
    got = {r["run_id"]: r["status"]
           for r in ingest_jobs.expected_run_statuses(spark, base_dir).collect()}
    assert got == {run: row[2] for run, row in simulate_replay(base_dir)[0].items()}


def test_requests_for_one_file_are_not_paired(spark, small_dir):
    feed = tables.sales_feed(spark, small_dir)
    name = feed.where("try_cast(saleid AS bigint) > 0").first()["file_name"]
    runs = spark.range(30).selectExpr(
        "id AS run_id", f"'{name}' AS file_name", "false AS replace_table",
        "'' AS filter_column", "'' AS filter_value")
    log = ingest.IngestLog(spark, new_work_dir(spark, "replay-shared"),
                           tables.table_path(small_dir, tables.SALES_STORED))
    assert [len(r["key_sets"]) for r in log.prepare(runs, feed).collect()] == [1] * 30


class Interrupted(Exception):
    """Simulated crash between writing a batch and recording the run."""


def test_resume_after_stops_gives_the_same_table(spark, small_dir):
    runs = tables.ingest_runs(spark, small_dir)
    feed = tables.sales_feed(spark, small_dir)
    base = tables.table_path(small_dir, tables.SALES_STORED)
    straight = ingest.IngestLog(spark, new_work_dir(spark, "replay-straight"), base)
    straight.run(runs, feed)
    expected = sorted(tuple(r) for r in straight.table().collect())

    resumed = ingest.IngestLog(spark, new_work_dir(spark, "replay-resumed"), base)
    assert resumed.run(runs, feed, max_runs=2) == 2          # planned stop after two runs

    def crash(run_id):
        raise Interrupted(run_id)

    with pytest.raises(Interrupted):                          # crash inside the third run
        resumed.run(runs, feed, before_commit=crash)
    assert len(resumed.finished()) == 2
    resumed.run(runs, feed)
    again = resumed.run(runs, feed)                           # nothing left to do
    assert again == 0
    assert sorted(tuple(r) for r in resumed.table().collect()) == expected
    assert [r["status"] for r in resumed.finished()] == \
        [r["status"] for r in straight.finished()]


def test_filter_amended_before_a_restart_loads_the_new_rows(spark, small_dir):
    stored = tables.table_path(small_dir, tables.SALES_STORED)
    text = {c: "1" for c in schemas.SALE_COLUMNS}
    feed = spark.createDataFrame(
        [{**text, "saleid": str(-n), "channel": channel, "date": "2024-01-05", "file_name": "a.csv"}
         for n, channel in ((1, "Online"), (2, "Offline"))])

    def request(column, value):
        return spark.createDataFrame(
            [(1, "a.csv", "2024-02-01", True, column, value)],
            "run_id long, file_name string, requested_at string, replace_table boolean, "
            "filter_column string, filter_value string")

    log = ingest.IngestLog(spark, new_work_dir(spark, "replay-amended"), stored)

    def crash(run_id):
        raise Interrupted(run_id)

    with pytest.raises(Interrupted):
        log.run(request("channel", "Online"), feed, before_commit=crash)
    log.run(request("channel", "Offline"), feed)
    assert [r["saleid"] for r in log.table().collect()] == [-2]

    # A column that isn't there does no harm without a value: every row is kept.
    unfiltered = ingest.IngestLog(spark, new_work_dir(spark, "replay-no-value"), stored)
    unfiltered.run(request("no such column", ""), feed)
    assert sorted(r["saleid"] for r in unfiltered.table().collect()) == [-2, -1]
