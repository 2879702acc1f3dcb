"""Ingest: profile, clean, key-check and load delivered sales batches.

A batch is validated completely before the raw table is touched: the key
check is a grouped count of the batch keys (plus, when appending, a join of
the distinct batch keys against the stored keys), reduced to one row.  Only
then is the batch written, to a staged folder, and published.

``IngestLog`` replays ingest requests in order with a durable record of
finished runs: each run's batch is written to its own folder and the run is
committed by appending one row to the log, so a job stopped at any point can
be restarted without applying a run twice or exposing a partial batch.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import schemas
from shelfwise.functions import parsing
from shelfwise.operators import cleaning, feed_quality, keys, profiling
from shelfwise.session import new_work_dir
from shelfwise.sources import csv_files, raw_table, storage
from shelfwise.sources.key_index import KeyIndex
from shelfwise.sources.part_table import PartTable


class BatchRejected(Exception):
    """A batch failed the raw table's key constraint and was not loaded."""


def to_raw(clean: DataFrame) -> DataFrame:
    """Cleaned rows in the raw table's columns and types (the key read as bigint)."""
    return clean.select(parsing.parse_long(schemas.KEY_COLUMN).alias("saleid"),
                        *[F.col(f.name) for f in schemas.RAW_SCHEMA.fields[1:]])


def key_report(clean: DataFrame, stored_keys: DataFrame | None = None) -> DataFrame:
    """One row: rows_read, bad_keys, repeated_key_rows, stored_key_rows of a batch.

    bad_keys: rows whose key is NULL or not a 64-bit integer; repeated_key_rows:
    rows whose integer key occurs more than once; stored_key_rows: rows whose
    key is already stored.  Keys are counted map-side first, so the join with
    the stored keys sees each batch key once.
    """
    per_key = (clean.select(parsing.parse_long(schemas.KEY_COLUMN).alias("_k"))
               .groupBy("_k").agg(F.count(F.lit(1)).alias("_n")))
    stored_flag = F.lit(False)
    if stored_keys is not None:
        known = stored_keys.select(F.col(stored_keys.columns[0]).alias("_k")).distinct() \
            .withColumn("_stored", F.lit(True))
        per_key = per_key.join(known, "_k", "left")
        stored_flag = F.coalesce(F.col("_stored"), F.lit(False))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("bad_keys"),
        F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & (F.col("_n") > 1), F.col("_n"))),
                   F.lit(0)).cast("bigint").alias("repeated_key_rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & stored_flag, F.col("_n"))),
                   F.lit(0)).cast("bigint").alias("stored_key_rows"))


def key_column(feed: DataFrame) -> DataFrame:
    """The readable sale ids of a delivered batch, as ``saleid``."""
    return feed.select(parsing.parse_long(schemas.KEY_COLUMN).alias(schemas.KEY_COLUMN))


def conform(clean: DataFrame) -> DataFrame:
    """The batch in the raw table's types; raises ``BatchRejected`` on any unreadable key."""
    bad = clean.where(parsing.parse_long(schemas.KEY_COLUMN).isNull()).limit(1).count()
    if bad:
        raise BatchRejected("a sale id is NULL or not a 64-bit integer")
    return to_raw(clean)


def _accepts(report, check_stored: bool) -> bool:
    ok = report["rows_read"] > 0 and report["bad_keys"] == 0 and report["repeated_key_rows"] == 0
    return ok and (not check_stored or report["stored_key_rows"] == 0)


REPLACE_REPORT = T.StructType([
    T.StructField("rows_read", T.LongType()), T.StructField("duplicate_rows", T.LongType()),
    T.StructField("null_rows", T.LongType()), T.StructField("duplicate_keys", T.BooleanType()),
    T.StructField("rows_loaded", T.LongType()), T.StructField("accepted", T.BooleanType())])
APPEND_REPORT = T.StructType([
    T.StructField("rows_read", T.LongType()), T.StructField("bad_keys", T.LongType()),
    T.StructField("repeated_key_rows", T.LongType()),
    T.StructField("stored_key_rows", T.LongType()),
    T.StructField("rows_loaded", T.LongType()), T.StructField("accepted", T.BooleanType())])


@dataclass
class IngestResult:
    report: dict
    accepted: bool
    table_path: str | None


def ingest_replace(spark: SparkSession, feed: DataFrame, target: str,
                   filter_column: str | None = None, filter_value: str | None = None,
                   discard_replaced: bool = False, keyed: bool = False) -> IngestResult:
    """Profile, clean, filter and key-check a text batch; replace ``target`` if it passes.

    The table at ``target`` is left as it is when the batch is empty or rejected.  With
    ``keyed`` its sale ids are indexed, so that later appends read few of them.
    """
    batch = feed.select(*schemas.SALE_COLUMNS)
    prof = profiling.batch_profile(batch).first().asDict()
    clean = cleaning.filter_equals(cleaning.clean_sales_rows(batch), filter_column, filter_value)
    counts = key_report(clean).first().asDict()
    accepted = _accepts(counts, check_stored=False)
    if accepted:
        raw_table.publish(to_raw(clean), target, discard_replaced=discard_replaced, keyed=keyed)
    report = {**prof, "rows_loaded": counts["rows_read"] if accepted else 0, "accepted": accepted}
    return IngestResult(report, accepted, target if accepted else None)


def ingest_append(spark: SparkSession, feed: DataFrame, stored: DataFrame, target: str,
                  filter_column: str | None = None, filter_value: str | None = None) -> IngestResult:
    """Clean and key-check a batch against itself and ``stored``; append it to ``target`` if it passes.

    ``stored`` is all that the raw table holds so far, in ``target`` or elsewhere; only
    its keys are read, and nothing of it is copied.  A rejected or empty batch leaves
    ``target`` unchanged.
    """
    clean = cleaning.filter_equals(cleaning.clean_sales_rows(feed.select(*schemas.SALE_COLUMNS)),
                                   filter_column, filter_value)
    counts = key_report(clean, stored.select("saleid")).first().asDict()
    accepted = _accepts(counts, check_stored=True)
    if accepted:
        raw_table.append(to_raw(clean), target)
    report = {**counts, "rows_loaded": counts["rows_read"] if accepted else 0, "accepted": accepted}
    return IngestResult(report, accepted, target if accepted else None)


def replace_if_valid(spark: SparkSession, clean: DataFrame, current: DataFrame,
                     target: str) -> DataFrame:
    """Replace the raw table by ``clean`` only when it is non-empty and passes the key check.

    Returns the raw table afterwards: the new table, or ``current`` unchanged.
    The new table is published only once it is completely written.
    """
    counts = key_report(clean).first().asDict()
    if not _accepts(counts, check_stored=False):
        return current
    raw_table.publish(to_raw(clean), target)
    return raw_table.read(spark, target).select(*schemas.SALE_COLUMNS)


# Parts that the rows of one faulty key are dealt into when they are set aside.
SHARES = 16


def load_good_rows(spark: SparkSession, feed: DataFrame, stored: DataFrame, target: str,
                   set_aside: str) -> None:
    """Append the good rows of a dirty batch to ``target`` and store the others with reasons.

    Rows with an unreadable value are set aside with the faults of their values.  Of the
    others, cleaned rows that are equal count as one.  A key that still has different rows
    is set aside as a whole ('repeated_key'), and so are keys that ``stored``, the raw table
    so far, already holds ('stored_key').  The rows at ``set_aside`` are as delivered, with
    file, line and ``reasons``.  Loading the same batch again adds nothing.
    """
    flagged = feed_quality.fault_reasons(feed)
    sound = flagged.where(~F.col("quarantined")).drop("reasons", "quarantined")
    row = F.struct(*feed_quality.OTHER_COLUMNS)
    held = stored.select(F.col("saleid").alias("sale_key"), F.lit(True).alias("held"))
    # Different rows of a key have a smallest and a largest one, which are found map-side.
    judged = (feed_quality.keyed_clean_rows(sound).groupBy("sale_key")
              .agg(F.min(row).alias("row"), F.max(row).alias("other"))
              .join(held, "sale_key", "left")
              .select("sale_key", "row", F.array_compact(F.array(
                  F.when(~F.col("row").eqNullSafe(F.col("other")), F.lit("repeated_key")),
                  F.when(F.col("held"), F.lit("stored_key")))).alias("reasons")))
    # Stored by column, these rows take a fraction of a checkpoint's space.
    judged = storage.read_parquet(
        spark, storage.publish(judged, f"{new_work_dir(spark, 'judged')}/sales"))

    columns = [*schemas.SALE_COLUMNS, *schemas.FEED_LINEAGE, "reasons"]
    refused = judged.where(F.size("reasons") > 0).select(
        "sale_key", "reasons", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    delivered = (sound.withColumn("sale_key", parsing.parse_long(schemas.KEY_COLUMN))
                 .withColumn("share", F.pmod(F.xxhash64("file_name", "line_no"), F.lit(SHARES))
                             .cast("int")))
    storage.publish(flagged.where("quarantined").select(*columns).unionByName(
        delivered.join(refused, ["sale_key", "share"]).select(*columns)), set_aside)

    good = judged.where(F.size("reasons") == 0).select(F.col("sale_key").alias("saleid"), "row.*")
    counts = key_report(good.withColumn("saleid", F.col("saleid").cast("string")),
                      stored.select("saleid")).first()
    if counts["rows_read"] and not _accepts(counts, check_stored=True):
        raise BatchRejected("the raw table changed while a batch was loaded")
    if counts["rows_read"] or not storage.exists(spark, target):
        raw_table.append(good, target)


# ---------------------------------------------------------------- replay of ingest requests

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("rows_read", T.LongType()), T.StructField("rows_kept", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("table_rows", T.LongType()),
    T.StructField("replace_table", T.BooleanType()), T.StructField("batch_path", T.StringType()),
    T.StructField("finished_at", T.TimestampType())])


# Runs recorded in one step: each step is a Spark job, which takes longer than deciding a run.
RUNS_PER_RECORD = 1000


class IngestLog:
    """Restartable, in-order replay of ingest requests against a raw table.

    The raw table is the base table (or the batch of the latest loaded
    replacing run) plus the batches of the loaded appending runs after it.
    Each batch is a published folder; the run log (one appended row per
    finished run) is the commit record.  An interrupted run leaves at most an
    uncommitted folder that no reader lists, and is redone on restart.
    """

    def __init__(self, spark: SparkSession, state_dir: str, base_path: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.base_path = base_path
        self.log_path = f"{self.state_dir}/run_log"

    def finished(self) -> list:
        if not storage.exists(self.spark, self.log_path):
            return []
        return sorted(self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.log_path).collect(),
                      key=lambda r: r["seq"])

    def table_paths(self, log: list | None = None) -> list[str]:
        paths = [self.base_path]
        for r in (self.finished() if log is None else log):
            if r["status"] == "loaded":
                paths = [r["batch_path"]] if r["replace_table"] else paths + [r["batch_path"]]
        return paths

    def table(self) -> DataFrame:
        """The raw table after the finished runs."""
        return self.spark.read.schema(schemas.RAW_SCHEMA).parquet(*self.table_paths())

    def log_frame(self) -> DataFrame:
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.log_path)

    def prepare(self, runs: DataFrame, feed: DataFrame, prepared: str | None = None) -> DataFrame:
        """Per-request batch statistics and typed batches, for all requests in one pass.

        Each request is joined to the distinct rows of its file (a file asked
        for twice is read for both requests), cleaned, and its filter is
        evaluated as one column expression over every possible column.  The
        kept rows are written per request to ``batches`` (loading a request
        later only records that folder), and one row per request gives rows
        read and kept, unreadable and repeated keys, and how many kept keys the
        base table already holds.  Stored in the state folder under a
        fingerprint of the requests and the feed, so a restart with the same ones
        reuses it, and changed or added requests or feed rows are prepared afresh.
        """
        prepared = prepared or self._prepared_dir(runs, feed)
        stats_path = f"{prepared}/stats"
        if storage.exists(self.spark, stats_path):
            return storage.read_parquet(self.spark, stats_path)
        requests = runs.select("run_id", "file_name", "replace_table", "filter_column",
                               "filter_value")
        asked = {r["filter_column"].lower() for r in
                 requests.where("filter_value <> ''").select("filter_column").distinct().collect()
                 if r["filter_column"]}
        unknown = asked - set(schemas.SALE_COLUMNS)
        if unknown:
            raise ValueError(f"unknown filter column(s) {sorted(unknown)}")
        rows = requests.join(feed_quality.dedupe_exact(feed, feed.columns), "file_name")
        clean = cleaning.clean_sales_rows(rows)
        keyed = (clean.withColumn("_kept", _request_filter())
                 .withColumn("_k", parsing.parse_long(schemas.KEY_COLUMN)))
        kept_rows = keyed.where("_kept").select(
            F.col("_k").alias("saleid"), *[F.col(f.name) for f in schemas.RAW_SCHEMA.fields[1:]],
            "run_id")
        storage.publish(kept_rows, f"{prepared}/batches", partition_by=["run_id"])
        # Stored, as two summaries follow from the counts: the feed is cleaned for them once.
        per_key = storage.read_parquet(self.spark, storage.publish(keyed.groupBy("run_id", "_k").agg(
            F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("_kept"), True)).alias("_nk")),
            f"{prepared}/key_counts"))
        base_keys = (storage.read_parquet(self.spark, self.base_path).select(F.col("saleid").alias("_k"))
                     .distinct().withColumn("_base", F.lit(True)))
        flagged = per_key.join(base_keys, "_k", "left")
        # Requests share keys if both are in one of the few different sets of requests that keep
        # a key.  A set is named by its smallest key, as each key has one set.
        sets = (per_key.where("_nk > 0 AND _k IS NOT NULL").groupBy("_k")
                .agg(F.array_sort(F.collect_set("run_id")).alias("runs"))
                .where(F.size("runs") > 1).groupBy("runs").agg(F.min("_k").alias("key_set")))
        shared = (sets.select(F.explode("runs").alias("run_id"), "key_set")
                  .groupBy("run_id").agg(F.collect_set("key_set").alias("key_sets")))
        stats = flagged.groupBy("run_id").agg(
            F.sum("_n").cast("bigint").alias("rows_read"),
            F.sum("_nk").cast("bigint").alias("rows_kept"),
            F.sum(F.when(F.col("_k").isNull(), F.col("_nk")).otherwise(0))
            .cast("bigint").alias("bad_keys"),
            F.sum(F.when(F.col("_k").isNotNull() & (F.col("_nk") > 1), F.col("_nk"))
                  .otherwise(0)).cast("bigint").alias("repeated_key_rows"),
            F.sum(F.when(F.col("_base") & (F.col("_nk") > 0), F.col("_nk")).otherwise(0))
            .cast("bigint").alias("base_key_rows")).join(shared, "run_id", "left")
        storage.publish(stats, stats_path)
        return storage.read_parquet(self.spark, stats_path)

    def _prepared_dir(self, runs: DataFrame, feed: DataFrame) -> str:
        def content(rows: DataFrame) -> tuple:
            """The number of rows and the sum of their hashes, which their order leaves as it is."""
            row_hash = F.xxhash64(F.to_json(F.struct(*rows.columns)))
            return tuple(rows.agg(F.count(F.lit(1)), F.sum(row_hash.cast("decimal(38,0)"))).first())

        # With the name of the layout, so that statistics stored in another one are not read.
        told = repr(("key_sets", content(runs), content(feed)))
        digest = hashlib.sha256(told.encode()).hexdigest()[:16]
        return f"{self.state_dir}/prepared/{digest}"

    def run(self, runs: DataFrame, feed: DataFrame, max_runs: int | None = None,
            before_commit: Callable[[int], None] | None = None) -> int:
        """Apply the unfinished runs in (requested_at, run_id) order; returns how many ran.

        Which keys are shared between requests, the base table and the batches of
        earlier calls is found in bulk, so deciding a run needs no Spark job.
        ``max_runs`` stops early (a planned stop); ``before_commit`` is called with the
        run id before the run is recorded (an interruption there leaves it unfinished).
        Runs are recorded many at a time, also when one is interrupted.  If the process is
        killed, those not recorded yet are decided again, with the same outcome.
        """
        applied, entries = 0, []
        log = self.finished()

        def record() -> None:
            if entries:
                storage.append(self.spark.createDataFrame(entries, RUN_LOG_SCHEMA).coalesce(1),
                               self.log_path)
                entries.clear()

        try:
            for entry in self._decisions(runs, feed, log):
                if max_runs is not None and applied >= max_runs:
                    break
                if before_commit is not None:
                    before_commit(entry["run_id"])
                entry["seq"] = log[-1]["seq"] + 1 + applied if log else applied
                entry["finished_at"] = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                entries.append(entry)
                applied += 1
                if len(entries) == RUNS_PER_RECORD:
                    record()
        finally:
            record()
        return applied

    def preview(self, runs: DataFrame, feed: DataFrame) -> DataFrame:
        """(run_id, status) that the unfinished runs would end with; no run is applied."""
        return self.spark.createDataFrame(
            [(entry["run_id"], entry["status"])
             for entry in self._decisions(runs, feed, self.finished())],
            "run_id long, status string")

    def _decisions(self, runs: DataFrame, feed: DataFrame, log: list) -> Iterator[dict]:
        """The log entry of each unfinished run, in order, given that all before it were applied."""
        done = {r["run_id"] for r in log}
        table_rows = log[-1]["table_rows"] if log else \
            storage.read_parquet(self.spark, self.base_path).count()
        prepared = self._prepared_dir(runs, feed)
        stats = self.prepare(runs, feed, prepared)
        batches = f"{prepared}/batches"
        paths = self.table_paths(log)
        on_base = paths[0] == self.base_path
        # Runs that keep a key of the batches loaded before this call, which stay until replaced.
        earlier = self._holding_keys_of(paths[1:] if on_base else paths, batches)
        loaded: set[int] = set()  # the key sets of the runs loaded since
        for run in (runs.select("run_id", "requested_at", "replace_table")
                    .join(stats, "run_id", "left").orderBy("requested_at", "run_id").collect()):
            if run["run_id"] in done:
                continue
            replace = bool(run["replace_table"])
            if run["rows_read"] is None:
                status = "missing_file"
            elif not run["rows_kept"]:
                status = "empty"
            elif run["bad_keys"]:
                status = "bad_key"
            elif run["repeated_key_rows"]:
                status = "repeated_key"
            elif not replace and (on_base and run["base_key_rows"] or run["run_id"] in earlier
                                  or not loaded.isdisjoint(run["key_sets"] or ())):
                status = "stored_key"
            else:
                status = "loaded"
                if replace:
                    on_base, earlier, loaded, table_rows = False, set(), set(), 0
                loaded.update(run["key_sets"] or ())
                table_rows += run["rows_kept"]
            yield {"run_id": run["run_id"], "replace_table": replace, "status": status,
                   "rows_read": run["rows_read"] or 0, "rows_kept": run["rows_kept"] or 0,
                   "table_rows": table_rows, "batch_path":
                   f"{batches}/run_id={run['run_id']}" if status == "loaded" else None}

    def _holding_keys_of(self, paths: list[str], batches: str) -> set[int]:
        """The runs whose prepared batch has a key of the batches at ``paths``."""
        if not paths:
            return set()
        held = self.spark.read.schema(schemas.RAW_SCHEMA).parquet(*paths).select("saleid")
        found = storage.read_parquet(self.spark, batches).select("run_id", "saleid") \
            .join(held, "saleid", "left_semi").select("run_id").distinct().collect()
        return {r["run_id"] for r in found}


def _request_filter() -> Column:
    """Whether a cleaned row passes its own request's filter (one expression for all).

    No filter when the column or the value is missing or empty; otherwise the
    value is read with the named column's cleaning rule and compared exactly.
    """
    name = F.lower(F.col("filter_column"))
    value = F.col("filter_value")
    test = F.lit(None).cast("boolean")
    for c in schemas.SALE_COLUMNS:
        if c in schemas.INTEGER_COLUMNS:
            target = parsing.parse_long(value)
        elif c == schemas.PRICE_COLUMN:
            target = parsing.parse_decimal(value)
        elif c == schemas.DATE_COLUMN:
            target = parsing.parse_date(value)
        else:
            target = value
        test = F.when(name == F.lit(c), F.coalesce(F.col(c) == target, F.lit(False))) \
            .otherwise(test)
    no_filter = (F.col("filter_column").isNull() | (F.col("filter_column") == "")
                 | value.isNull() | (value == ""))
    return F.when(no_filter, F.lit(True)).otherwise(F.coalesce(test, F.lit(False)))


def expected_statuses(runs: DataFrame, feed: DataFrame, stored: DataFrame) -> DataFrame:
    """(run_id, status) that a replay of all requests on the table ``stored`` must end with.

    Worked out from joins and grouped counts, apart from ``IngestLog``, so that a replay can
    be checked against it.  A sound replacing run always loads and starts a new stretch of the
    table.  Within a stretch, an appending run loads once it is the first undecided one for
    all of its keys, and fails once a loaded run has one of them; each round settles the
    earliest undecided run of every stretch at least.
    """
    requests = runs.withColumn("turn", F.struct("requested_at", "run_id"))
    asked = requests.select("run_id", "file_name", "filter_column", "filter_value")
    delivered = feed_quality.dedupe_exact(feed, feed.columns)
    keys = (cleaning.clean_sales_rows(asked.join(delivered, "file_name"))
            .select("run_id", parsing.parse_long(schemas.KEY_COLUMN).alias("key"),
                    _request_filter().alias("kept"))
            .groupBy("run_id", "key").agg(F.count_if("kept").alias("kept")).checkpoint())
    counted = keys.groupBy("run_id").agg(
        F.sum("kept").alias("kept"),
        F.count_if(F.col("key").isNull() & (F.col("kept") > 0)).alias("bad"),
        F.count_if(F.col("key").isNotNull() & (F.col("kept") > 1)).alias("repeated"))
    judged = requests.join(counted, "run_id", "left").select(
        "run_id", "turn", F.coalesce("replace_table", F.lit(False)).alias("replaces"),
        F.when(F.col("kept").isNull(), "missing_file").when(F.col("kept") == 0, "empty")
        .when(F.col("bad") > 0, "bad_key").when(F.col("repeated") > 0, "repeated_key")
        .alias("fault"))
    replaced = F.when(F.col("fault").isNull() & F.col("replaces"), F.col("turn"))
    # One row for each request, so a single ordered window is small.
    judged = judged.withColumn("stretch", F.max(replaced).over(Window.orderBy("turn"))).checkpoint()

    claims = (keys.where("kept > 0").join(judged.where("fault IS NULL"), "run_id")
              .select("run_id", "turn", "stretch", "key").checkpoint())
    on_stored = (claims.where("stretch IS NULL")
                 .join(stored.select(F.col("saleid").alias("key")), "key", "left_semi")
                 .select("run_id", F.lit("stored_key").alias("found")).distinct())
    state = judged.join(on_stored, "run_id", "left").select("run_id", F.coalesce(
        "fault", F.when(F.col("replaces"), "loaded"), "found").alias("status")).checkpoint()
    same_key = Window.partitionBy("stretch", "key")
    while not state.where("status IS NULL").isEmpty():
        found = (claims.join(state, "run_id")
                 .withColumn("held", F.max(F.coalesce(F.col("status") == "loaded", F.lit(False)))
                             .over(same_key))
                 .withColumn("next", F.min(F.when(F.col("status").isNull(), F.col("turn")))
                             .over(same_key))
                 .where("status IS NULL").groupBy("run_id").agg(
                     F.when(F.bool_or("held"), "stored_key")
                     .when(F.bool_and(F.col("next") == F.col("turn")), "loaded").alias("found")))
        state = state.join(found, "run_id", "left") \
            .select("run_id", F.coalesce("status", "found").alias("status")).checkpoint()
    return state


def merge_feed(clean_keyed: DataFrame, file_times: DataFrame, stored: DataFrame) -> DataFrame:
    """Upsert feed rows into the raw table by key, the latest delivered version winning.

    Stored rows whose key has a winner are replaced, never duplicated.
    """
    winners = latest_versions(clean_keyed, file_times)
    kept = stored.join(winners.select("saleid"), "saleid", "left_anti")
    return kept.unionByName(winners.select(*schemas.SALE_COLUMNS))


def latest_versions(clean_keyed: DataFrame, file_times: DataFrame) -> DataFrame:
    """One raw row for each key of the feed: its latest delivered version.

    ``clean_keyed`` holds cleaned feed rows with a readable integer ``sale_key``
    and their ``file_name`` and ``line_no``; ``file_times`` gives each merged
    file its time (files without one are not merged).  The winner of a key is
    the row from the latest file (then file name), then the highest line
    number.  Rows are dealt to their keys first, so that no task holds a whole
    input split; the rows of a key sent very many times are sorted by one task.
    """
    rows = keys.dealt_by(clean_keyed.join(file_times.select("file_name", "file_time"), "file_name"),
                         "sale_key")
    value_cols = [f.name for f in schemas.RAW_SCHEMA.fields[1:]]
    return (rows.groupBy("sale_key")
            .agg(F.max(F.struct("file_time", "file_name", "line_no", *value_cols)).alias("_w"))
            .select(F.col("sale_key").alias("saleid"), *[F.col(f"_w.{c}") for c in value_cols]))


def reload_period(raw: PartTable, delivered: DataFrame, first_day: _dt.date, last_day: _dt.date,
                  removed: str, index: KeyIndex | None = None) -> int:
    """Replace the sales of a period by what was delivered for it; both days belong to it.

    ``raw`` is the raw table in parts by ``sale_month``, ``delivered`` has one row for each key
    (``latest_versions``).  Taken are the delivered sales of the period and those that the raw
    table had in it, whatever their date is now; if there are none, nothing changes.  Stored
    sales of the period that were not delivered again are stored at ``removed``.  Readers see
    the period as it was or as it will be, and other months are not copied.  An ``index`` of
    the raw table's sale ids spares reading them all.  Returns the number of sales taken.
    """
    months = F.col(raw_table.MONTH).between(first_day.replace(day=1), last_day)
    in_period = F.col(schemas.DATE_COLUMN).between(first_day, last_day)
    stored = raw.read()
    before = stored.where(months & in_period)
    had = before.select(schemas.KEY_COLUMN, F.lit(True).alias("_had"))
    new = raw_table.by_month(delivered.join(had, schemas.KEY_COLUMN, "left")
                             .where(in_period | F.col("_had"))).checkpoint()
    taken = new.count()
    if not taken:
        return 0
    held = stored if index is None else stored.where(F.col(raw_table.MONTH).isin(index.places(new)))
    touched = [r[0] for r in new.select(raw_table.MONTH).unionByName(before.select(raw_table.MONTH))
               .unionByName(held.join(new, schemas.KEY_COLUMN, "left_semi").select(raw_table.MONTH))
               .distinct().collect()]
    missing = before.join(new, schemas.KEY_COLUMN, "left_anti")
    if not missing.isEmpty():  # a repeated reload leaves what the first one stored
        storage.publish(missing, removed)
    if index is not None:
        index.add(new)
    kept = stored.where(F.col(raw_table.MONTH).isin(touched) & ~in_period) \
        .join(new, schemas.KEY_COLUMN, "left_anti")
    raw.replace(kept.unionByName(new), touched)
    return taken


def set_aside_unreadable(feed: DataFrame, path: str) -> None:
    """Store the delivered rows whose sale id cannot be read, with the reason."""
    status = keys.key_text_status(schemas.KEY_COLUMN)
    storage.publish(feed.withColumn("reason", status).where(F.col("reason").isNotNull()), path)


def ingest_csv(spark: SparkSession, csv_path: str, table: str, replace: bool = False,
               filter_column: str | None = None, filter_value: str | None = None,
               multiline: bool = False) -> dict:
    """Ingest delivered CSV files into the raw table at ``table``.

    This is what ``python -m shelfwise ingest`` runs.  Large files are read in parts by many
    tasks; files with line breaks inside quotes need ``multiline`` and are read whole.
    Reads the files with every column as text (bound by header name), profiles
    the uncleaned batch, cleans it, applies the optional equality filter, checks
    the keys and then replaces or appends.  Returns the profile and load report.
    """
    feed = csv_files.read_csv(spark, csv_path, schemas.SALE_COLUMNS, multiline)
    batch = feed.select(*schemas.SALE_COLUMNS).persist()
    try:
        if replace or not storage.exists(spark, table):
            return ingest_replace(spark, batch, table, filter_column, filter_value,
                                  keyed=True).report
        profile = profiling.batch_profile(batch).first().asDict()
        result = ingest_append(spark, batch, raw_table.holding(spark, table, key_column(batch)),
                               table, filter_column, filter_value)
        return {**profile, **result.report}
    finally:
        batch.unpersist()
