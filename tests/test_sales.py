"""Daily sales and restated revenue: against SQL, and a refresh that stops, repeats or gets late orders."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck, odd_dir
from tidemark.jobs import sales
from tidemark.plans.increments import SummedTable
from tidemark.session import new_workspace

FOLDERS = pytest.mark.parametrize("folder", [data_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])


@FOLDERS
def test_refreshed_sales_equal_sales_built_anew(spark, folder):
    assert_same(sales.product_sales_refresh(spark, folder), duck(folder), sales.PRODUCT_SALES_SQL)


@FOLDERS
def test_restated_revenue_matches_sql(spark, folder):
    found = sales.revenue_restatement(spark, folder)
    rounded = found.select(*found.columns[:4], *[F.round(name, 4).alias(name) for name in found.columns[4:]])
    assert_same(rounded, duck(folder), sales.REVENUE_RESTATEMENT_SQL)


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


def test_refresh_survives_a_stop_and_counts_lines_once(spark):
    # Line 3 is there before its order, line 4 never gets one, line 5 comes late for an old day.
    orders = spark.createDataFrame(
        [(1, at(1).date(), " eur", at(1)), (2, at(1).date(), "EUR", at(5))],
        "order_id long, order_date date, currency_code string, created_at timestamp_ntz")
    lines = spark.createDataFrame(
        [(1, 7, 2, Decimal(10), at(1)), (1, 8, 1, Decimal(5), at(1)), (2, 7, 1, Decimal(3), at(2)), (3, 7, 1, Decimal(99), at(2)),
         (1, 9, 4, Decimal(1), at(6))],
        "order_id long, product_id long, quantity int, line_amount decimal(18,2), created_at timestamp_ntz")
    table = SummedTable(spark, new_workspace(spark, "sales-test"), sales.SALES_KEYS, sales.SALES_SUMS)

    def rows():
        return {r["product_id"]: (r["currency_code"], r["lines"], r["quantity"], int(r["revenue"]), r["dw_run_timestamp"].day)
                for r in table.read().collect()}

    def stop():
        raise KeyboardInterrupt

    assert rows() == {}
    assert sales.refresh_sales(table, orders, lines, "2024-01-03", until="2024-01-03")
    first = {7: ("EUR", 1, 2, 10, 3), 8: ("EUR", 1, 1, 5, 3)}
    assert rows() == first
    with pytest.raises(KeyboardInterrupt):
        sales.refresh_sales(table, orders, lines, "2024-01-08", before_publish=stop)
    assert rows() == first
    assert sales.refresh_sales(table, orders, lines, "2024-01-09")
    assert rows() == {7: ("EUR", 2, 3, 13, 9), 8: ("EUR", 1, 1, 5, 3), 9: ("EUR", 1, 4, 1, 9)}
    assert table.increments().where("run = 2").count() == 2
    assert not sales.refresh_sales(table, orders, lines, "2024-01-10") and len(table.runs()) == 2
