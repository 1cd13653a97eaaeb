"""Daily sales: a table that follows the loads, and how reported revenue changed afterwards."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import EPOCH, ntz
from tidemark.jobs.common import RUN_TIME, Landing
from tidemark.jobs.orders import BASE_CURRENCY
from tidemark.plans.increments import SummedTable
from tidemark.session import new_workspace

SALES_KEYS = {"order_date": "date", "product_id": "bigint", "currency_code": "string"}
SALES_SUMS = {"lines": "bigint", "quantity": "bigint", "revenue": "decimal(28,2)"}


def _dated(orders: DataFrame) -> DataFrame:
    """What order lines need of their orders."""
    return orders.select("order_id", "order_date", F.upper(F.trim("currency_code")).alias("currency_code"), F.col("created_at").alias("ordered_at"))


def refresh_sales(table: SummedTable, orders: DataFrame, lines: DataFrame, run_time: str, until: str | None = None,
                  before_publish: Callable[[], None] | None = None) -> bool:
    """Count the order lines that became countable since the last run; returns whether there were any.

    A line counts once both it and its order are there, so an order that arrives
    after its lines brings them in.  ``until`` leaves out rows created later.
    """
    seen = table.counted()
    sources = {"orders": orders, "lines": lines}
    if until:
        sources = {name: rows.where(F.col("created_at") <= ntz(until)) for name, rows in sources.items()}
    # Both ends are fixed first: rows that arrive meanwhile are left to the next run.
    ends = {name: rows.agg(F.max("created_at").cast("string")).first()[0] or seen.get(name, EPOCH) for name, rows in sources.items()}
    known = {name: rows.where(F.col("created_at") <= ntz(ends[name])) for name, rows in sources.items()}
    new, old = dict(known), None
    if seen:
        new = {name: rows.where(F.col("created_at") > ntz(seen[name])) for name, rows in known.items()}
        old = known["lines"].where(F.col("created_at") <= ntz(seen["lines"]))

    def sales(of_orders: DataFrame, of_lines: DataFrame) -> DataFrame:
        return of_lines.join(_dated(of_orders), "order_id").select(
            *SALES_KEYS, F.lit(1).alias("lines"), "quantity", F.col("line_amount").alias("revenue"))

    rows = sales(known["orders"], new["lines"])
    if old is not None:
        rows = rows.union(sales(new["orders"], old))
    return table.add(rows, ends, run_time, before_publish)


def product_sales_refresh(spark: SparkSession, data_dir: str, first_run: str = "2024-04-01 12:00:00", run_time: str = RUN_TIME) -> DataFrame:
    """Daily sales per product and currency, built by a first run and brought up to date by a second."""
    sources = Landing(spark, data_dir).sources
    orders, lines = sources.read_file("ops_orders"), sources.read_file("ops_order_lines")
    table = SummedTable(spark, new_workspace(spark, "product-sales"), SALES_KEYS, SALES_SUMS)
    refresh_sales(table, orders, lines, first_run, until=first_run)
    refresh_sales(table, orders, lines, run_time)
    return table.read()


PRODUCT_SALES_SQL = """
SELECT o.order_date, l.product_id, upper(trim(o.currency_code)) AS currency_code, count(*) AS lines,
       CAST(sum(l.quantity) AS BIGINT) AS quantity, CAST(sum(l.line_amount) AS DECIMAL(28,2)) AS revenue,
       CASE WHEN max(greatest(l.created_at, o.created_at)) <= TIMESTAMP '2024-04-01 12:00:00'
            THEN TIMESTAMP '2024-04-01 12:00:00' ELSE TIMESTAMP '2024-07-02 02:00:00' END AS dw_run_timestamp
FROM ops_order_lines l JOIN ops_orders o USING (order_id) GROUP BY ALL
"""


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's USD revenue as first reported after midnight, and as it is known now.

    Lines that came later and rates that were restated make the difference.  A day
    has one rate per currency, so amounts are summed before they are converted.
    """
    sources = Landing(spark, data_dir).sources
    orders = _dated(sources.read_file("ops_orders"))
    report = F.date_add("order_date", 1).cast("timestamp_ntz")
    known = F.coalesce((F.col("created_at") < report) & (F.col("ordered_at") < report), F.lit(False))
    days = sources.read_file("ops_order_lines").select("order_id", "line_amount", "created_at").join(orders, "order_id").groupBy(
        "order_date", "currency_code").agg(
        F.count_if(known).alias("known_lines"), F.count_if(~known).alias("late_lines"),
        F.sum(F.when(known, F.col("line_amount"))).alias("known"), F.sum(F.when(~known, F.col("line_amount"))).alias("late"))
    in_time = F.col("updated_at") < F.date_add("rate_date", 1).cast("timestamp_ntz")
    rates = (
        sources.read_file("erp_fx_rates").where((F.col("rate_type") == "SPOT") & (F.col("from_currency") == BASE_CURRENCY))
        .groupBy(F.col("to_currency").alias("currency_code"), F.col("rate_date").alias("order_date"))
        .agg(F.max_by("rate", "updated_at").alias("rate"), F.max_by("rate", F.when(in_time, F.col("updated_at"))).alias("first_rate"))
    )

    def usd(amount: str, rate: str):
        divisor = F.when(F.col("currency_code") == BASE_CURRENCY, 1.0).when(F.col(rate) > 0, F.col(rate).cast("double"))
        return F.coalesce(F.col(amount).cast("double") / divisor, F.lit(0.0))

    return days.join(rates, ["currency_code", "order_date"], "left").select(
        "order_date", "currency_code", "known_lines", "late_lines", usd("known", "first_rate").alias("reported_usd"),
        usd("late", "rate").alias("late_usd"), (usd("known", "rate") + usd("late", "rate")).alias("current_usd"))


REVENUE_RESTATEMENT_SQL = """
WITH lines AS (
  SELECT o.order_date, upper(trim(o.currency_code)) AS currency_code, l.line_amount,
         greatest(l.created_at, o.created_at) < o.order_date + INTERVAL 1 DAY AS known
  FROM ops_order_lines l JOIN ops_orders o USING (order_id)
),
spot AS (SELECT * FROM erp_fx_rates WHERE rate_type = 'SPOT' AND from_currency = 'USD'),
latest AS (SELECT to_currency, rate_date, arg_max(rate, updated_at) AS rate FROM spot GROUP BY ALL),
first AS (SELECT to_currency, rate_date, arg_max(rate, updated_at) AS rate FROM spot WHERE updated_at < rate_date + INTERVAL 1 DAY GROUP BY ALL),
valued AS (
  SELECT lines.*,
         CASE WHEN currency_code = 'USD' THEN line_amount WHEN latest.rate > 0 THEN line_amount / latest.rate::DOUBLE ELSE 0 END::DOUBLE AS now_usd,
         CASE WHEN currency_code = 'USD' THEN line_amount WHEN first.rate > 0 THEN line_amount / first.rate::DOUBLE ELSE 0 END::DOUBLE AS then_usd
  FROM lines LEFT JOIN latest ON latest.to_currency = currency_code AND latest.rate_date = order_date
  LEFT JOIN first ON first.to_currency = currency_code AND first.rate_date = order_date
)
SELECT order_date, currency_code, count(*) FILTER (WHERE known) AS known_lines, count(*) FILTER (WHERE NOT known) AS late_lines,
       round(coalesce(sum(then_usd) FILTER (WHERE known), 0), 4) AS reported_usd, round(coalesce(sum(now_usd) FILTER (WHERE NOT known), 0), 4) AS late_usd,
       round(coalesce(sum(now_usd), 0), 4) AS current_usd
FROM valued GROUP BY ALL
"""
