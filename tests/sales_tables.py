"""Helpers that run reference SQL over the stored tables and compare rows."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``base_dir`` as a view under its name."""
    con = duckdb.connect()
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM "
                        f"read_parquet('{os.path.join(base_dir, name)}')")
    return con


def norm(value):
    """A comparable form of a value: decimals to 4 places, floats rounded, dates as text."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.0001")))
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def as_bag(rows) -> list:
    return sorted((tuple(norm(v) for v in row) for row in rows), key=repr)


def sql_rows(base_dir: str, sql: str) -> tuple[list[str], list]:
    res = duck(base_dir).execute(sql)
    return [c[0] for c in res.description], res.fetchall()
