"""Builds from numbered loads, withdrawn files, and warehouses released as a whole.

All sales here are made up for the tests.
"""

import datetime as dt
import threading

import pytest
from shelfwise.session import new_work_dir
from shelfwise.sources import raw_table
from test_raw_table_and_loads import DAYS, keys, raw_rows, sale


@pytest.fixture
def raw_path(spark):
    path = f"{new_work_dir(spark, 'test-loads')}/raw"
    return raw_table.publish(raw_rows(spark, [sale(n, day) for n, day in enumerate(DAYS)]), path)


def test_only_new_files_are_read(spark, raw_path):
    seen = [raw_table.loads(spark, raw_path)]
    for key, day in ((10, DAYS[0]), (11, DAYS[3])):
        raw_table.append(raw_rows(spark, [sale(key, day)]), raw_path)
        seen.append(raw_table.loads(spark, raw_path))
    assert [keys(raw_table.loaded_since(spark, raw_path, s)) for s in seen] == [[10, 11], [11], []]
    new = raw_table.loaded_since(spark, raw_path, seen[1])
    assert len(new.inputFiles()) == 1 and "load-000000002" in new.inputFiles()[0]
    assert keys(raw_table.loaded_since(spark, raw_path, None)) == [0, 1, 2, 3, 10, 11]
    # A table published anew is new as a whole.
    raw_table.publish(raw_rows(spark, [sale(20, DAYS[0])]), raw_path)
    assert keys(raw_table.loaded_since(spark, raw_path, seen[2])) == [20]
