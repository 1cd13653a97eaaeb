"""Extract jobs: what a load would read, without writing anything.

Each returns the rows a load would append (or a step of it): the raw scan,
the contract projection, casts, the run stamp and the strict mark filter.
The SQL constants state the same results over the landed tables registered
as views under their file names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import ntz
from tidemark.jobs.common import RUN_TIME, Landing
from tidemark.operators.projection import extract, past_mark, project, with_run_stamp

# Mark of the flagship question: which events are new since this instant.
EVENTS_SINCE = "2024-01-20 00:00:00"


def events_delta(spark: SparkSession, data_dir: str, since: str = EVENTS_SINCE) -> DataFrame:
    """How many events are new since ``since``, and where the mark moves to.

    Always one row: the strict delta's size and its greatest ``ts`` (the old
    mark itself when nothing is new).  A global aggregate: partial counts and
    maxima per task, one tiny final merge.
    """
    events = spark.read.parquet(f"{data_dir}/events.parquet")
    ts = F.col("ts").cast("timestamp_ntz")
    return (
        events.where(ts > ntz(since))
        .agg(F.count(F.lit(1)).alias("delta_rows"), F.max(ts).alias("top"))
        .select(
            F.lit("events").alias("table_name"),
            "delta_rows",
            F.coalesce(F.col("top"), ntz(since)).alias("highest_watermark"),
        )
    )


EVENTS_DELTA_SQL = """
SELECT 'events' AS table_name, count(*) AS delta_rows,
       coalesce(max(ts), TIMESTAMP '2024-01-20 00:00:00') AS highest_watermark
FROM events WHERE ts > TIMESTAMP '2024-01-20 00:00:00'
"""


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row and column of the ops.orders source exactly as stored."""
    return Landing(spark, data_dir).sources.read_file("ops_orders")


TABLE_SCAN_SQL = "SELECT * FROM ops_orders"


def contract_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """ops.orders with exactly its declared columns, in declared order, as stored."""
    landing = Landing(spark, data_dir)
    contract = landing.contract("ops", "orders")
    return project(landing.read(contract), contract)


CONTRACT_PROJECTION_SQL = """
SELECT order_id, customer_id, opportunity_ref, rep_id, order_date, requested_delivery_date,
       currency_code, status, sales_channel, order_discount_pct, po_number, created_at, updated_at
FROM ops_orders
"""


def run_stamp(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Projected ops.order_lines rows with the run time as last column."""
    landing = Landing(spark, data_dir)
    contract = landing.contract("ops", "order_lines")
    return with_run_stamp(project(landing.read(contract), contract), run_time)


RUN_STAMP_SQL = """
SELECT order_line_id, order_id, product_id, quantity, unit_price, discount_pct, line_amount,
       unit_cost_usd, created_at, updated_at, TIMESTAMP '2024-07-02 02:00:00' AS dw_run_timestamp
FROM ops_order_lines
"""


def watermark_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """ops.order_status_history rows strictly past the stored mark, all columns."""
    landing = Landing(spark, data_dir)
    contract = landing.contract("ops", "order_status_history")
    w = landing.stored_mark("ops", "order_status_history")
    return past_mark(landing.read(contract), contract, w)


STORED_MARK_SQL = """(SELECT coalesce(max(highest_watermark), TIMESTAMP '1970-01-01 00:00:00')
  FROM watermark_log WHERE source_system = '{source}' AND table_name = '{table}')"""

WATERMARK_FILTER_SQL = f"""
SELECT * FROM ops_order_status_history
WHERE recorded_at > {STORED_MARK_SQL.format(source='ops', table='order_status_history')}
"""


def snapshot_extract(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """All ops.products rows, declared columns cast, with the run stamp; no mark."""
    landing = Landing(spark, data_dir)
    contract = landing.contract("ops", "products")
    return extract(landing.read(contract), contract, None, run_time)


SNAPSHOT_EXTRACT_SQL = """
SELECT CAST(product_id AS INTEGER) AS product_id, sku, product_name, category, product_family,
       list_price_usd, standard_cost_usd, is_discontinued, discontinued_on, launch_date,
       created_at, updated_at, TIMESTAMP '2024-07-02 02:00:00' AS dw_run_timestamp
FROM ops_products
"""


def _delta(spark: SparkSession, data_dir: str, source: str, table: str, run_time: str) -> DataFrame:
    landing = Landing(spark, data_dir)
    contract = landing.contract(source, table)
    return extract(landing.read(contract), contract, landing.stored_mark(source, table), run_time)


def incremental_extract(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """The ops.orders delta past its stored mark, cast and stamped; nothing written."""
    return _delta(spark, data_dir, "ops", "orders", run_time)


ORDERS_DELTA_SQL = f"""
SELECT order_id, CAST(customer_id AS INTEGER) AS customer_id, opportunity_ref, rep_id, order_date,
       requested_delivery_date, currency_code, status, sales_channel, order_discount_pct, po_number,
       created_at, updated_at, TIMESTAMP '2024-07-02 02:00:00' AS dw_run_timestamp
FROM ops_orders
WHERE created_at > {STORED_MARK_SQL.format(source='ops', table='orders')}
"""


def bulk_extract(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """The ops.order_lines delta as one unordered parallel read.

    The same plan as the incremental extract: a parallel Parquet scan with the
    mark filter pushed down, no sort and no shuffle.
    """
    return _delta(spark, data_dir, "ops", "order_lines", run_time)


ORDER_LINES_DELTA_SQL = f"""
SELECT order_line_id, order_id, CAST(product_id AS INTEGER) AS product_id, quantity, unit_price,
       discount_pct, line_amount, unit_cost_usd, created_at, updated_at,
       TIMESTAMP '2024-07-02 02:00:00' AS dw_run_timestamp
FROM ops_order_lines
WHERE created_at > {STORED_MARK_SQL.format(source='ops', table='order_lines')}
"""


def ordered_extract(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """The ops.order_status_history delta in ascending mark order.

    A global sort is a range-partitioning shuffle; it is requested only here,
    where the order is the feature.  Loads never sort globally.  Ties on the
    mark are broken by the key, so one mark value shared by many rows is
    still split across sort partitions instead of landing in one.
    """
    landing = Landing(spark, data_dir)
    contract = landing.contract("ops", "order_status_history")
    delta = extract(landing.read(contract), contract, landing.stored_mark("ops", "order_status_history"), run_time)
    return delta.orderBy(contract.marking_column, *contract.primary_keys)


STATUS_HISTORY_DELTA_SQL = f"""
SELECT order_status_event_id, order_id, previous_status, new_status, occurred_at, recorded_at,
       source_event_id, sla_due_at, sla_status, anomaly_type,
       TIMESTAMP '2024-07-02 02:00:00' AS dw_run_timestamp
FROM ops_order_status_history
WHERE recorded_at > {STORED_MARK_SQL.format(source='ops', table='order_status_history')}
"""
