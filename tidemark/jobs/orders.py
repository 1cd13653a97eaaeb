"""What the replicated order tables are loaded for: order facts and the status timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.jobs.common import Landing
from tidemark.operators.as_of import join_as_of

BASE_CURRENCY = "USD"


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order: revenue, cost and margin in USD, and what the customer was when ordering.

    Amounts are 0 for orders without lines and null in USD without a usable rate of
    the day.  Lines are summed per order before anything is joined to them.
    """
    landing = Landing(spark, data_dir)
    lines = landing.sources.read_file("ops_order_lines").groupBy("order_id").agg(
        F.sum("line_amount").alias("revenue"), F.sum(F.col("quantity") * F.col("unit_cost_usd")).alias("cost_usd"))
    rates = (
        landing.sources.read_file("erp_fx_rates").where((F.col("rate_type") == "SPOT") & (F.col("from_currency") == BASE_CURRENCY))
        .groupBy(F.col("to_currency").alias("currency_code"), F.col("rate_date").alias("order_date"))
        .agg(F.max_by("rate", "updated_at").alias("rate"))
    )
    orders = landing.sources.read_file("ops_orders").select(
        "order_id", "customer_id", "order_date", F.upper(F.trim("currency_code")).alias("currency_code"), "created_at")
    placed = join_as_of(orders, landing.sources.read_file("ops_customers"), "customer_id", "created_at", "updated_at", ["segment", "region"])
    usd_rate = F.when(F.col("currency_code") == BASE_CURRENCY, F.lit(1)).when(F.col("rate") > 0, F.col("rate")).cast("decimal(18,8)")
    amount = "decimal(28,2)"
    return (
        placed.join(lines, "order_id", "left").join(rates, ["currency_code", "order_date"], "left")
        .withColumns({"revenue": F.coalesce("revenue", F.lit(0)).cast(amount), "cost_usd": F.coalesce("cost_usd", F.lit(0)).cast(amount),
                      "usd_rate": usd_rate})
        .withColumn("revenue_usd", F.col("revenue").cast("double") / F.col("usd_rate").cast("double"))
        .select("order_id", "customer_id", "segment", "region", "order_date", "currency_code", "revenue", "cost_usd", "usd_rate", "revenue_usd",
                (F.col("revenue_usd") - F.col("cost_usd").cast("double")).alias("margin_usd"))
    )


ORDER_FACTS_SQL = """
WITH lines AS (
  SELECT order_id, sum(line_amount) AS revenue, sum(quantity * unit_cost_usd) AS cost FROM ops_order_lines GROUP BY order_id
),
rates AS (
  SELECT to_currency, rate_date, arg_max(rate, updated_at) AS rate FROM erp_fx_rates
  WHERE rate_type = 'SPOT' AND from_currency = 'USD' GROUP BY to_currency, rate_date
),
facts AS (
  SELECT o.order_id, o.customer_id, o.order_date, upper(trim(o.currency_code)) AS currency_code,
         CAST(coalesce(l.revenue, 0) AS DECIMAL(28,2)) AS revenue, CAST(coalesce(l.cost, 0) AS DECIMAL(28,2)) AS cost_usd,
         CAST(CASE WHEN upper(trim(o.currency_code)) = 'USD' THEN 1 WHEN r.rate > 0 THEN r.rate END AS DECIMAL(18,8)) AS usd_rate,
         (SELECT arg_max(struct_pack(segment := c.segment, region := c.region), c.updated_at) FROM ops_customers c
          WHERE c.customer_id = o.customer_id AND c.updated_at <= o.created_at) AS customer
  FROM ops_orders o LEFT JOIN lines l USING (order_id)
  LEFT JOIN rates r ON r.to_currency = upper(trim(o.currency_code)) AND r.rate_date = o.order_date
)
SELECT order_id, customer_id, customer.segment, customer.region, order_date, currency_code, revenue, cost_usd, usd_rate,
       CAST(revenue AS DOUBLE) / CAST(usd_rate AS DOUBLE) AS revenue_usd,
       CAST(revenue AS DOUBLE) / CAST(usd_rate AS DOUBLE) - CAST(cost_usd AS DOUBLE) AS margin_usd
FROM facts
"""


def status_timeline(events: DataFrame) -> DataFrame:
    """When each order entered and left each status, whatever the order in which events arrive.

    An event that was sent again counts once, as it was first recorded.  Late events
    take their place by the time at which they happened.
    """
    arrival = F.struct("recorded_at", "order_status_event_id", "occurred_at", "new_status")
    # Grouped by order from the start, so that one shuffle serves both steps.
    first = events.repartition("order_id").groupBy("order_id", "source_event_id").agg(F.min(arrival).alias("e")).select("order_id", "e.*")
    in_order = Window.partitionBy("order_id").orderBy("occurred_at", "recorded_at", "order_status_event_id")
    following = F.lead("order_status_event_id").over(in_order)
    return first.select(
        "order_status_event_id", "order_id", F.row_number().over(in_order).alias("step"), F.upper(F.trim("new_status")).alias("status"),
        F.col("occurred_at").alias("entered_at"), F.lead("occurred_at").over(in_order).alias("left_at"), following.isNull().alias("is_current"))


def order_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeline of every order in the replicated status history."""
    return status_timeline(Landing(spark, data_dir).sources.read_file("ops_order_status_history"))


ORDER_STATUS_TIMELINE_SQL = """
WITH events AS (
  SELECT * FROM ops_order_status_history
  QUALIFY row_number() OVER (PARTITION BY order_id, source_event_id ORDER BY recorded_at, order_status_event_id) = 1
)
SELECT order_status_event_id, order_id, row_number() OVER w AS step, upper(trim(new_status)) AS status, occurred_at AS entered_at,
       lead(occurred_at) OVER w AS left_at, lead(order_status_event_id) OVER w IS NULL AS is_current
FROM events WINDOW w AS (PARTITION BY order_id ORDER BY occurred_at, recorded_at, order_status_event_id)
"""
