"""Feed-level quality operators: repeats, key faults, defaults, quarantine and audits.

Inputs are the raw feed lines (twelve text columns plus ``file_name`` and
``line_no``).  Every operator is an aggregation or a projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions import DEFAULT_DATE, parsing
from shelfwise.operators import cleaning, keys

OTHER_COLUMNS = [c for c in schemas.SALE_COLUMNS if c != schemas.KEY_COLUMN]
REASONS = {
    "bad_key": lambda: parsing.parse_long(schemas.KEY_COLUMN).isNull(),
    "bad_date": lambda: parsing.parse_date(schemas.DATE_COLUMN).isNull(),
    "bad_quantity": lambda: parsing.parse_long("quantity").isNull(),
    "bad_price": lambda: parsing.parse_decimal("price").isNull(),
    "bad_product": lambda: parsing.parse_long("productid").isNull(),
    "bad_retailer": lambda: parsing.parse_long("retailerid").isNull(),
}


def dedupe_exact(feed: DataFrame, cols=schemas.SALE_COLUMNS) -> DataFrame:
    """One row per distinct value of ``cols`` (NULL equal to NULL)."""
    return keys.dealt_by(feed.select(*cols), *cols).distinct()


def keyed_clean_rows(feed: DataFrame) -> DataFrame:
    """Cleaned rows with a readable integer key in ``sale_key`` (others set aside)."""
    clean = cleaning.clean_sales_rows(feed)
    return (clean.withColumn("sale_key", parsing.parse_long(schemas.KEY_COLUMN))
            .where(F.col("sale_key").isNotNull()))


def changed_resent_sales(feed: DataFrame) -> DataFrame:
    """Keys arriving with two or more distinct value sets over the other sale columns."""
    keyed = keys.dealt_by(keyed_clean_rows(feed), "sale_key", *OTHER_COLUMNS, "file_name")
    return (keyed.groupBy("sale_key")
            .agg(F.countDistinct(F.struct(*OTHER_COLUMNS)).cast("bigint").alias("versions"),
                 F.countDistinct("file_name").cast("bigint").alias("files"))
            .where(F.col("versions") > 1))


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def stored_key_overlap(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Feed keys already stored: their feed rows and whether any differs from the stored row.

    Exact repeats are collapsed before the join, so the join carries one row
    per distinct (key, values) instead of every delivered copy.
    """
    keyed = keyed_clean_rows(feed).groupBy("sale_key", *OTHER_COLUMNS) \
        .agg(F.count(F.lit(1)).alias("_copies"))
    right = stored.select(F.col("saleid").alias("sale_key"),
                          *[F.col(c).alias(f"_s_{c}") for c in OTHER_COLUMNS])
    joined = keyed.join(right, "sale_key")
    same = F.lit(True)
    for c in OTHER_COLUMNS:
        same = same & _same(c, f"_s_{c}")
    return (joined.groupBy("sale_key")
            .agg(F.sum("_copies").cast("bigint").alias("feed_rows"),
                 F.max(~same).alias("changed")))


def cleaning_fault_report(feed: DataFrame) -> DataFrame:
    """Per (file, column): how many values cleaning replaced by a default."""
    flags = cleaning.defaulted_flags(feed)
    per_file = feed.groupBy("file_name").agg(
        *[F.count(F.when(flag, True)).alias(c) for c, flag in flags.items()])
    stacked = per_file.select("file_name", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("defaulted"))
        for c in flags])).alias("s")).select("file_name", "s.*")
    return stacked.where(F.col("defaulted") > 0)


def fault_reasons(feed: DataFrame) -> DataFrame:
    """Each feed row's sorted fault reasons and whether it must be quarantined."""
    reasons = F.array_sort(F.array_compact(F.array(*[
        F.when(test(), F.lit(name)) for name, test in REASONS.items()])))
    return feed.withColumn("reasons", reasons).withColumn("quarantined", F.size("reasons") > 0)


def feed_file_audit(feed: DataFrame) -> DataFrame:
    """Per delivered file: lines, repeats, covered days and lines arriving late."""
    clean_date = cleaning.coerce_date(feed.select("file_name", "line_no", "date"))
    real = F.col("date") != F.lit(DEFAULT_DATE)
    file_day = F.try_to_date(F.regexp_extract("file_name", r"sales_([0-9]{8})", 1), "yyyyMMdd")
    rows = clean_date.withColumn("_day", file_day)
    late = real & (F.datediff(F.col("_day"), F.col("date")) > 31)
    per_line = rows.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.when(real, F.col("date"))).alias("_min"),
        F.max(F.when(real, F.col("date"))).alias("_max"),
        F.count(F.when(late, True)).alias("_late"),
        F.first("_day").alias("_day"))
    return per_line.groupBy("file_name").agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_lines"),
        F.max(F.col("_n") > 1).alias("delivered_twice"),
        F.min("_min").alias("min_date"), F.max("_max").alias("max_date"),
        F.first("_day").alias("file_day"),
        F.sum("_late").cast("bigint").alias("late_lines"))


def new_dimension_members(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """Feed retailers and products (id, name) whose id the stored table has never seen."""
    parts = []
    for kind, id_col, name_col in (("retailer", "retailerid", "retailername"),
                                   ("product", "productid", "productname")):
        seen = stored.select(id_col).distinct()
        members = clean.select(id_col, name_col).distinct()
        parts.append(members.join(seen, members[id_col].eqNullSafe(seen[id_col]), "left_anti")
                     .select(F.lit(kind).alias("kind"), F.col(id_col).alias("id"),
                             F.col(name_col).alias("name")))
    return parts[0].unionByName(parts[1])


def dense_name_keys(existing_names: DataFrame, new_names: DataFrame, name: str = "name",
                    key: str = "name_key") -> DataFrame:
    """Keys 1..m for existing names in binary order, then m+1.. for unseen new names.

    An existing name's key depends only on the existing names.
    """
    existing = existing_names.select(F.col(name)).distinct()
    numbered = keys.dense_keys(existing, order_by=name, key=key)
    m = numbered.count()
    unseen = new_names.select(F.col(name)).distinct().join(
        existing.withColumnRenamed(name, "_known"), F.col(name).eqNullSafe(F.col("_known")),
        "left_anti")
    added = keys.dense_keys(unseen, order_by=name, key=key, offset=m)
    return numbered.select(key, name).unionByName(added.select(key, name))


def heavy_hitters(df: DataFrame, col: str, fraction: float = 0.01,
                  out: str = "lines") -> DataFrame:
    """Values of ``col`` (NULL one value) holding at least ``fraction`` of all rows.

    Counts are exact: a grouped count is combined map-side, so it costs one
    shuffle of one row per value per task, and the threshold is a scalar
    subquery over the same scan.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias(out))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col(out) >= total * F.lit(fraction))


def sample_per_group(df: DataFrame, group: str, item: str, k: int = 20, seed: int = 42,
                     buckets: int = 64) -> DataFrame:
    """Draw min(k, n) of each group's n distinct ``item`` values uniformly without replacement.

    Each (group, item) gets a pseudo-random priority from a seeded hash; the
    k smallest priorities form a uniform sample, reproducible for a seed.
    Repeated rows of one item are first reduced to one (the smallest, so the
    choice is deterministic).  Selection runs in two phases over hash buckets,
    so a group holding a large share of the rows is never ranked in one task.
    """
    others = [c for c in df.columns if c not in (group, item)]
    one_per_item = (df.groupBy(group, item)
                    .agg(F.min(F.struct(*others)).alias("_row"))
                    .withColumn("_prio", F.xxhash64(F.lit(seed), F.col(group), F.col(item))))
    local = Window.partitionBy(group, "_bucket").orderBy("_prio", item)
    candidates = (one_per_item.withColumn("_bucket", F.pmod(F.xxhash64(item), F.lit(buckets)))
                  .withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k))
    final = Window.partitionBy(group).orderBy("_prio", item)
    picked = candidates.withColumn("_r", F.row_number().over(final)).where(F.col("_r") <= k)
    return picked.select(*[F.col(f"_row.{c}").alias(c) if c in others else F.col(c)
                           for c in df.columns])
