"""Ids that stand for many names do not multiply the work of reports and builds.

All sales here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import checks
from shelfwise.plans import models
from sales_tables import as_bag
from test_raw_table_and_loads import DAYS, raw_rows, sale


@pytest.fixture
def raw(spark):
    """Twenty sales whose product could not be read, each under a name of its own, and one more."""
    return raw_rows(spark, [sale(n, DAYS[n % 2], product=0, name=f"kettle {n}") for n in range(20)]
                    + [sale(20, DAYS[0])])


@pytest.mark.parametrize("by", [["channel"], ["product_name"], []])
def test_sums_by_some_names_are_those_of_the_monthly_table(raw, by):
    made = models.build_all(raw)
    whole = made["year_month_product_sales"].groupBy("year", "month", *by).agg(
        F.sum("total_quantity"), F.sum("total_revenue"))
    some = models.monthly_sales(made["fact_sales"], made["dim_products"], made["dim_retailers"], by)
    assert as_bag(some.collect()) == as_bag(whole.collect())


def test_missing_values_are_looked_for_before_names_are_joined(raw):
    monthly = models.build_all(raw)["year_month_product_sales"]
    found = checks.check_failures(monthly, [checks.Rule(1, "monthly", "year", checks.NOT_NULL)])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "isnull" in plan.partition("Join")[2]
    assert [tuple(row) for row in found.collect()] == [(1, 0)]
