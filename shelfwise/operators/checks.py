"""Declarative data checks.

A check returns the offending rows (empty means pass).  ``check_failures``
counts the failures of many declared rules over one table with as few passes
as possible: every not-null rule of a table shares one conditional
aggregation, and each uniqueness or allowed-values rule is one grouped
aggregation (map-side combined, so a hot value does not skew it).

A user adds a check by giving a rule a function from the table to its offending rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNIQUE = "unique"
NOT_NULL = "not_null"
NOT_NULL_WHERE = "not_null_where"
ALLOWED_VALUES = "allowed_values"


@dataclass(frozen=True)
class Rule:
    """One declared check of one column of one table.

    With ``find`` it is a check of the user's own, under any name: ``find`` takes the table and
    returns the rows that offend.  One rule at most may have no id.
    """
    rule_id: int | None
    model_name: str
    column_name: str
    check_name: str
    when_column: str | None = None
    when_value: str | None = None
    allowed_values: tuple[str, ...] = field(default_factory=tuple)
    find: Callable[[DataFrame], DataFrame] | None = None


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` occurring more than once, with their row counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
            .select(col, F.col("rows").cast("bigint")))


def check_not_null(df: DataFrame, col: str, where_column: str | None = None,
                   where_value: str | None = None) -> DataFrame:
    """Rows whose ``col`` is NULL, optionally only where ``where_column`` equals ``where_value``."""
    out = df
    if where_column is not None:
        out = out.where(F.col(where_column) == F.lit(where_value))
    return out.where(F.col(col).isNull())


def check_allowed(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Distinct values of ``col`` outside ``allowed`` (exact); NULL is one more value."""
    return (df.select(col).distinct()
            .where(F.col(col).isNull() | ~F.col(col).isin(list(allowed))))


def offending_rows(df: DataFrame, rule: Rule) -> DataFrame:
    """The rows of ``df`` that ``rule`` objects to."""
    if rule.find is not None:
        return rule.find(df)
    column = F.col(rule.column_name)
    if rule.check_name == UNIQUE:
        return df.join(check_unique(df, rule.column_name).select(rule.column_name),
                       rule.column_name, "left_semi")
    if rule.check_name == ALLOWED_VALUES:
        return df.where(column.isNull() | ~column.isin(list(rule.allowed_values)))
    if rule.check_name in (NOT_NULL, NOT_NULL_WHERE):
        return check_not_null(df, rule.column_name, rule.when_column, rule.when_value)
    raise ValueError(f"unknown check {rule.check_name!r}")


def rules_from_table(rules: DataFrame) -> list[Rule]:
    """Read declared rules (a small, fixed table) into ``Rule`` objects."""
    out = []
    for r in rules.collect():
        out.append(Rule(int(r["rule_id"]), r["model_name"], r["column_name"], r["check_name"],
                        r["when_column"], r["when_value"],
                        tuple(r["allowed_values"] or ())))
    return sorted(out, key=lambda rule: rule.rule_id)


def check_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(rule_id, failures) for ``rules``, all of which check ``df``."""
    spark = df.sparkSession
    parts: list[DataFrame] = []
    null_rules = [r for r in rules if r.find is None and r.check_name in (NOT_NULL, NOT_NULL_WHERE)]
    if null_rules:
        aggs, missing = [], F.lit(False)
        for r in null_rules:
            missing = missing | F.col(r.column_name).isNull()
            cond = F.col(r.column_name).isNull()
            if r.check_name == NOT_NULL_WHERE:
                cond = cond & (F.col(r.when_column) == F.lit(r.when_value))
            aggs.append(F.count(F.when(cond, True)).alias(f"r{r.rule_id}"))
        # Only rows that lack a value count, and Spark can tell them before it joins or sums.
        counts = df.where(missing).agg(*aggs)
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                     F.col(f"r{r.rule_id}").cast("bigint").alias("failures"))
            for r in null_rules])).alias("s")).select("s.*"))
    for r in rules:
        if r.find is not None:
            found = r.find(df)
        elif r.check_name == UNIQUE:
            found = check_unique(df, r.column_name)
        elif r.check_name == ALLOWED_VALUES:
            found = check_allowed(df, r.column_name, r.allowed_values)
        elif r.check_name in (NOT_NULL, NOT_NULL_WHERE):
            continue
        else:
            raise ValueError(f"unknown check {r.check_name!r}")
        parts.append(found.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                     .select(F.lit(r.rule_id).cast("bigint").alias("rule_id"), "failures"))
    if not parts:
        return spark.createDataFrame([], "rule_id bigint, failures bigint")
    return reduce(DataFrame.unionByName, parts)


REPORT_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()), T.StructField("model_name", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("check_name", T.StringType()),
    T.StructField("failures", T.LongType()), T.StructField("status", T.StringType()),
])


def run_checks(spark: SparkSession, tables: Mapping[str, DataFrame],
               rules: Sequence[Rule]) -> list[tuple[Rule, int]]:
    """Failures of every rule whose table is in ``tables``.

    All tables' checks form one plan and one small collect (a row per rule),
    so independent checks run as parallel stages of a single job.
    """
    parts, checked = [], []
    for name, df in tables.items():
        mine = [r for r in rules if r.model_name == name]
        if mine:
            parts.append(check_failures(df, mine))
            checked.extend(mine)
    if not parts:
        return []
    counts = {row["rule_id"]: int(row["failures"])
              for row in reduce(DataFrame.unionByName, parts).collect()}
    return [(r, counts[r.rule_id]) for r in checked]


def report_frame(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """The check report as a DataFrame (one row per rule, a few dozen rows)."""
    return spark.createDataFrame(list(rows), REPORT_SCHEMA)
