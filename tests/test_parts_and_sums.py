"""Tables replaced by parts, reloaded periods, and monthly sales kept up by what changed.

All sales here are made up for the tests.
"""

import datetime as dt

import pytest

from shelfwise.plans import ingest
from shelfwise.sources import raw_table, storage
from shelfwise.sources.key_index import KeyIndex
from shelfwise.sources.part_table import PartTable
from sales_tables import as_bag
from test_raw_table_and_loads import DAYS, keys, raw_rows, sale

JAN, FEB, MAR = [dt.date(2024, m, 1) for m in (1, 2, 3)]


def parts(spark, path, rows):
    made = PartTable(spark, path, raw_table.MONTH)
    made.replace(raw_table.by_month(raw_rows(spark, rows)), note="first")
    return made


def test_parts_change_together_and_others_stay(spark, tmp_path):
    table = parts(spark, f"{tmp_path}/raw", [sale(n, day) for n, day in enumerate(DAYS)])
    before = table.read()
    files = set(before.inputFiles())
    new = raw_table.by_month(raw_rows(spark, [sale(10, DAYS[1])]))
    table.replace(new, [FEB, MAR], note={"batch": 2})
    assert keys(table.read()) == [0, 10] and table.note() == {"batch": 2}
    assert keys(before) == [0, 1, 2, 3]  # a reader who began earlier
    assert len(set(table.read().inputFiles()) & files) == 1
    with pytest.raises(ValueError):
        table.replace(new, [JAN])
    assert keys(table.read()) == [0, 10]
    table.replace(new.where("false"), [JAN, FEB])
    assert keys(table.read()) == [] and table.read().columns == before.columns


@pytest.mark.parametrize("indexed", [False, True])
def test_a_reloaded_period_holds_what_was_delivered(spark, tmp_path, indexed):
    table = parts(spark, f"{tmp_path}/raw", [sale(n, day) for n, day in enumerate(DAYS)])
    index = KeyIndex(spark, f"{tmp_path}/keys", "saleid", raw_table.MONTH) if indexed else None
    if indexed:
        index.publish(table.read())
    delivered = raw_rows(spark, [
        sale(0, DAYS[2], quantity=5),   # moved into the period
        sale(1, DAYS[3], quantity=6),   # moved out of it
        sale(3, DAYS[3], quantity=7),   # outside before and after: not taken
        sale(9, DAYS[1], quantity=8)])  # new; sale 2 was not delivered again
    period = dt.date(2024, 2, 1), dt.date(2024, 2, 29)
    for taken in (3, 2):
        assert ingest.reload_period(table, delivered, *period, f"{tmp_path}/removed", index) == taken
        found = table.read().select("saleid", "quantity", "date").collect()
        assert as_bag(found) == as_bag([(0, 5, DAYS[2]), (1, 6, DAYS[3]), (3, 2, DAYS[3]), (9, 8, DAYS[1])])
        assert keys(storage.read_parquet(spark, f"{tmp_path}/removed")) == [2]
    empty = dt.date(2030, 1, 1), dt.date(2030, 1, 31)
    assert ingest.reload_period(table, delivered, *empty, f"{tmp_path}/none") == 0


def changes(spark, rows):
    """(merge number, 'in' or 'out', sale) as a record of changes."""
    sales = raw_rows(spark, [made for _, _, made in rows]).schema
    return spark.createDataFrame([(no, f"{no}.csv", change, *made) for no, change, made in rows],
                                 f"merge_no bigint, file_name string, change string, "
                                 + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sales))
