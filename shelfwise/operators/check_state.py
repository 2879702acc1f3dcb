"""Data checks of a large table that read only the parts changed since they last ran.

For each part of a table, such as a month, the state of its checks is stored: how many values are
missing, how often a value that must be unique occurs, which values are not allowed.  The number
of failures follows from these by addition, so when some parts have changed, their old state is
taken off and their new one added.  Whether a value that came or went is unique is looked up in
the state of the other parts, where the values are stored in order.

Which parts changed is told by the names of their files.  Nobody has to announce a change, and a
run that stopped leaves nothing to mend.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import checks
from shelfwise.sources import storage
from shelfwise.sources.part_table import NO_VALUE, PartTable

PART = "part"
# How often a value may occur before it counts as one failure; missing values count singly.
MAY_OCCUR = {checks.UNIQUE: 1, checks.ALLOWED_VALUES: 0}


def mergeable(rule: checks.Rule) -> bool:
    """Whether the failures of a rule follow from those of the parts; a user's own may not."""
    return rule.find is None


def _part(columns: Sequence[str]) -> Column:
    return F.concat_ws("_", *[F.coalesce(F.col(c).cast("string"), F.lit(NO_VALUE)) for c in columns])


def _files(spark: SparkSession, path: str, columns: Sequence[str]) -> dict[str, str]:
    """A digest of the names of each part's files."""
    storage.settle(spark, path)
    found: dict[str, list[str]] = {}
    for file in storage._files_below(spark, path.rstrip("/")):
        *folders, name = file.split("/")
        if len(folders) == len(columns) and name[:1] not in "._" and not file.startswith("_"):
            part = "_".join(folder.partition("=")[2] for folder in folders)
            found.setdefault(part, []).append(name)
    return {part: hashlib.sha256("\n".join(sorted(names)).encode()).hexdigest()
            for part, names in found.items()}


def _value(df: DataFrame, column: str) -> Column:
    """A column as text that tells NULL from all else and keeps whole numbers in order."""
    text = F.col(column).cast("string")
    if df.schema[column].dataType.typeName() in ("byte", "short", "integer", "long"):
        text = F.lpad(text, 20, "0")
    return F.coalesce(F.concat(F.lit("="), text), F.lit(""))


def part_states(df: DataFrame, rules: Sequence[checks.Rule]) -> DataFrame:
    """(part, rule_id, value, rows) of a table with the column ``part``."""
    missing = [r for r in rules if r.check_name not in MAY_OCCUR]
    found = []
    if missing:
        counts = df.groupBy(PART).agg(*[
            F.count_if(F.col(r.column_name).isNull()
                       & (F.lit(True) if r.when_column is None else F.col(r.when_column) == r.when_value))
            .alias(f"r{r.rule_id}") for r in missing])
        found.append(counts.select(PART, F.explode(F.array(*[
            F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), F.lit("").alias("value"),
                     F.col(f"r{r.rule_id}").alias("rows")) for r in missing])).alias("s"))
            .select(PART, "s.*").where("rows > 0"))
    for rule in rules:
        if rule.check_name in MAY_OCCUR:
            rows = df.where(F.col(rule.column_name).isNotNull()) if rule.check_name == checks.UNIQUE \
                else checks.offending_rows(df, rule)
            found.append(rows.groupBy(PART, _value(df, rule.column_name).alias("value"))
                         .agg(F.count("*").alias("rows"))
                         .select(PART, F.lit(rule.rule_id).cast("bigint").alias("rule_id"), "value", "rows"))
    return reduce(DataFrame.unionByName, found)


def failures(spark: SparkSession, path: str, part_columns: Sequence[str],
             rules: Sequence[checks.Rule], state_path: str) -> list[tuple[checks.Rule, int]]:
    """The failures of each rule on the table at ``path``, as ``checks.run_checks`` finds them.

    ``part_columns`` are the partition columns of the table; all ``rules`` must be mergeable.
    The state is kept at ``state_path``.  The first run, and one with other rules, reads the
    whole table.
    """
    if not rules:
        return []
    state = PartTable(spark, state_path, PART, sort_by=["rule_id", "value"])
    asked = [repr(rule) for rule in rules]
    noted = state.note()
    known = noted if noted and noted["rules"] == asked else None
    files = _files(spark, path, part_columns)
    before = known["files"] if known else {}
    changed = sorted(part for part in files.keys() | before.keys() if files.get(part) != before.get(part))
    totals = known["failures"] if known else {str(rule.rule_id): 0 for rule in rules}
    if changed or not known:
        table = storage.read_parquet(spark, path).withColumn(PART, _part(part_columns))
        new = part_states(table.where(F.col(PART).isin(changed)), rules).checkpoint()
        gains = _gains(new, state.read() if known else new.where("false"), changed, rules)
        totals = {rule: total + gains.get(int(rule), 0) for rule, total in totals.items()}
        state.replace(new, changed if known else None,
                      {"rules": asked, "files": files, "failures": totals})
    return [(rule, totals[str(rule.rule_id)]) for rule in rules]


def _gains(new: DataFrame, stored: DataFrame, changed: Sequence[str],
           rules: Sequence[checks.Rule]) -> dict[int, int]:
    """By how much each rule's failures change with the states of the ``changed`` parts."""
    key = ["rule_id", "value"]
    is_changed = F.col(PART).isin(list(changed))
    moved = (new.select(*key, F.col("rows").alias("now"), F.lit(0).alias("was"))
             .unionByName(stored.where(is_changed).select(*key, F.lit(0).alias("now"),
                                                          F.col("rows").alias("was")))
             .groupBy(*key).agg(F.sum("now").alias("now"), F.sum("was").alias("was"))
             .where("now <> was").checkpoint())
    first, last = moved.where("value <> ''").agg(F.min("value"), F.max("value")).first()
    # Sorted files: only the stretches between the first and last moved value are read.
    near = (F.col("value") == "") | F.col("value").between(first or "", last or "")
    rest = stored.where(~is_changed & near).join(moved.select(*key), key, "left_semi") \
        .groupBy(*key).agg(F.sum("rows").alias("rest"))
    limits = {kind: [r.rule_id for r in rules if r.check_name == kind] for kind in MAY_OCCUR}

    def failing(rows: Column) -> Column:
        count = rows
        for kind, ids in limits.items():
            count = F.when(F.col("rule_id").isin(ids), (rows > MAY_OCCUR[kind]).cast("bigint")) \
                .otherwise(count)
        return count

    others = F.coalesce("rest", F.lit(0))
    found = moved.join(rest, key, "left").groupBy("rule_id").agg(
        F.sum(failing(others + F.col("now")) - failing(others + F.col("was"))).alias("gain"))
    return {r["rule_id"]: r["gain"] for r in found.collect()}
