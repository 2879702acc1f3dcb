"""A change of a stored table that stops midway is finished by the next use of the table."""

import pytest

from shelfwise.functions import parsing
from shelfwise.operators import graph, keys
from shelfwise.sources import storage


class Stopped(Exception):
    pass


@pytest.fixture
def stop_after(monkeypatch):
    """Makes the storage module stop before its n-th rename from now on."""
    real = storage._rename

    def arm(count):
        left = [count]

        def rename(spark, src, dst):
            if left[0] == 0:
                raise Stopped
            left[0] -= 1
            real(spark, src, dst)
        monkeypatch.setattr(storage, "_rename", rename)
    yield arm
    monkeypatch.setattr(storage, "_rename", real)


def ids(df):
    return sorted(row["id"] for row in df.select("id").collect())


# Renames from 2 on: the schema file and the record of moves are renamed into place first.
@pytest.mark.parametrize("stop", [2, 3])
def test_publish_stopped_midway(spark, tmp_path, monkeypatch, stop_after, stop):
    path = f"{tmp_path}/table"
    storage.publish(spark.range(3), path)
    real = storage._rename
    stop_after(stop)
    with pytest.raises(Stopped):
        storage.publish(spark.range(5, 9), path)
    monkeypatch.setattr(storage, "_rename", real)
    monkeypatch.undo()
    assert ids(storage.read_parquet(spark, path)) == [5, 6, 7, 8]


def test_swap_stopped_midway_loses_no_rows(spark, tmp_path, monkeypatch, stop_after):
    path = f"{tmp_path}/table"
    rows = spark.range(4).selectExpr("id", "id % 2 AS part")
    storage.publish(rows, path, partition_by=["part"])
    new = spark.range(4, 8).selectExpr("id", "id % 2 AS part")
    staged = storage.write_staged_partitions(new, path, ["part"])
    stop_after(2)  # the record, then the old folder of the first partition
    with pytest.raises(Stopped):
        storage.swap_partitions(spark, path, staged, ["part=0", "part=1"])
    monkeypatch.undo()
    assert ids(storage.read_parquet(spark, path)) == [4, 5, 6, 7]


def test_tables_without_rows_can_be_read(spark, tmp_path):
    path = f"{tmp_path}/empty"
    storage.publish(spark.range(0).selectExpr("id", "id AS part"), path, partition_by=["part"])
    assert storage.read_parquet(spark, path).columns == ["id", "part"]
    assert storage.read_parquet(spark, path).count() == 0


def test_numbers_with_a_last_line_end_do_not_read(spark):
    df = spark.createDataFrame([("5",), ("5\n",), ("0.1\n",), ("33560727.89",)], "t string")
    got = df.select(parsing.parse_long("t"), parsing.parse_decimal("t").cast("string"),
                    parsing.parse_float32_decimal("t").cast("string")).collect()
    assert [row[0] for row in got] == [5, None, None, None]
    assert [row[1] for row in got] == ["5.0000", None, None, "33560727.8900"]
    assert [row[2] for row in got] == ["5.0000", None, None, "33560730.0000"]


def test_long_chain_is_one_component(spark):
    links = spark.range(3000).selectExpr("id * 7919 % 3001 AS a", "(id + 1) * 7919 % 3001 AS b")
    found = graph.linked_components(links, "a", "b").groupBy("component").count().collect()
    assert [(row["component"], row["count"]) for row in found] == [(0, 3001)]


def test_dense_keys_follow_the_order_over_all_ranges(spark):
    names = spark.range(500).selectExpr("lpad(id, 5, '0') AS name").union(
        spark.sql("SELECT CAST(NULL AS string)"))
    got = keys.dense_keys(names, "name", "k", offset=3).orderBy("k").collect()
    assert [row["k"] for row in got] == list(range(4, 505))
    assert [row["name"] for row in got] == [f"{i:05d}" for i in range(500)] + [None]
