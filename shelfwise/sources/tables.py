"""Readers of the stored tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Names of the stored input tables.
SALES_FEED = "sales_feed"
SALES_STORED = "sales_stored"
INGEST_RUNS = "ingest_runs"
CHECK_RULES = "check_rules"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet folder or file each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def sales_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the delivered CSV files: twelve text columns plus file_name and line_no."""
    return read_table(spark, base_dir, SALES_FEED)


def sales_stored(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed raw sales table already loaded by earlier ingests."""
    return read_table(spark, base_dir, SALES_STORED)


def ingest_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests to ingest one delivered file each."""
    return read_table(spark, base_dir, INGEST_RUNS)


def check_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared data checks of the warehouse tables."""
    return read_table(spark, base_dir, CHECK_RULES)
