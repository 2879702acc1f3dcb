"""Checks that read only changed months report what checks of the whole tables do.

All sales here are made up for the tests.
"""

from shelfwise.operators import check_state, checks
from shelfwise.sources import raw_table, storage
from test_raw_table_and_loads import DAYS, raw_rows, sale

RULES = [checks.Rule(1, "raw", "saleid", checks.UNIQUE),
         checks.Rule(2, "raw", "location", checks.NOT_NULL),
         checks.Rule(3, "raw", "location", checks.NOT_NULL_WHERE, "channel", "Online"),
         checks.Rule(4, "raw", "productname", checks.ALLOWED_VALUES, allowed_values=("kettle",)),
         checks.Rule(5, "raw", "retailername", checks.UNIQUE)]


def test_failures_follow_from_changed_months(spark, tmp_path, monkeypatch):
    path, read = f"{tmp_path}/raw", []
    whole = check_state.part_states

    def counted(df, rules):
        read.append(sorted(r[0] for r in df.select("part").distinct().collect()))
        return whole(df, rules)

    monkeypatch.setattr(check_state, "part_states", counted)
    steps = [
        lambda: raw_table.publish(raw_rows(spark, [sale(n, day) for n, day in enumerate(DAYS)]), path),
        lambda: None,
        # A key that another month has already, a name that is not allowed, and a missing one.
        lambda: raw_table.append(raw_rows(spark, [sale(0, DAYS[3]), sale(11, DAYS[3], name="pot"),
                                                  sale(-12, DAYS[3], name=None)]), path),
        lambda: raw_table.append(raw_rows(spark, [sale(12, DAYS[0], name="pot")]), path),
        lambda: storage.swap_partitions(spark, path, f"{tmp_path}/none", ["sale_month=2024-03-01"]),
    ]
    for step in steps:
        step()
        found = check_state.failures(spark, path, ["sale_month"], RULES, f"{tmp_path}/state")
        assert found == checks.run_checks(spark, {"raw": raw_table.read(spark, path)}, RULES)
    assert read == [["2024-01-01", "2024-02-01", "2024-03-01"], ["2024-03-01"], ["2024-01-01"], []]
