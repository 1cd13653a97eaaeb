"""Load jobs: append deltas to warehouse targets and advance the stored marks.

Each job loads into a fresh warehouse under the session's shared scratch
folder (``spark.checkpoint.dir``), starting from the landed state log unless
it says otherwise, and returns what it reads back from storage: the target's
rows, the stored state, or audit records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import EPOCH, ntz
from tidemark.jobs.common import RUN_TIME, Landing
from tidemark.jobs.extracts import ORDER_LINES_DELTA_SQL, STATUS_HISTORY_DELTA_SQL, ORDERS_DELTA_SQL
from tidemark.catalog import TableContract
from tidemark.operators.constraints import violations_by_row
from tidemark.operators.projection import mark_value, past_mark, project
from tidemark.plans.backfill import backfill
from tidemark.plans.load import LoadResult, load_table
from tidemark.sinks.audit import read_audit, write_audit
from tidemark.sinks.warehouse import Warehouse


def _load(landing: Landing, warehouse: Warehouse, source: str, table: str, run_time, mark=None,
          frame: DataFrame | None = None) -> LoadResult:
    contract = landing.contract(source, table)
    return load_table(warehouse, contract, landing.read(contract) if frame is None else frame, run_time, mark=mark)


def _target(landing: Landing, warehouse: Warehouse, source: str, table: str) -> DataFrame:
    return warehouse.read_target(landing.contract(source, table))


def load_past_mark(spark: SparkSession, data_dir: str, source: str, table: str, run_time: str = RUN_TIME,
                   with_state: bool = True) -> DataFrame:
    """Load one table's delta past its stored mark into an empty target; read it back."""
    landing = Landing(spark, data_dir)
    warehouse = landing.warehouse(f"load-{source}-{table}", with_state=with_state)
    _load(landing, warehouse, source, table, run_time)
    return _target(landing, warehouse, source, table)


def incremental_load(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Append the ops.order_lines rows past the stored mark and advance the mark."""
    return load_past_mark(spark, data_dir, "ops", "order_lines", run_time)


INCREMENTAL_LOAD_SQL = ORDER_LINES_DELTA_SQL


def insert_once_load(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Load insert-once ops.orders past its created_at mark; later updates are never captured."""
    return load_past_mark(spark, data_dir, "ops", "orders", run_time)


INSERT_ONCE_LOAD_SQL = ORDERS_DELTA_SQL


def event_history_load(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Load ops.order_status_history by arrival time (recorded_at), whatever occurred_at."""
    return load_past_mark(spark, data_dir, "ops", "order_status_history", run_time)


EVENT_HISTORY_LOAD_SQL = STATUS_HISTORY_DELTA_SQL


def first_load_from_epoch(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """First load of ops.products: no state, no target; everything after the epoch loads."""
    return load_past_mark(spark, data_dir, "ops", "products", run_time)


FIRST_LOAD_FROM_EPOCH_SQL = """
SELECT CAST(product_id AS INTEGER) AS product_id, sku, product_name, category, product_family,
       list_price_usd, standard_cost_usd, is_discontinued, discontinued_on, launch_date,
       created_at, updated_at, TIMESTAMP '2024-07-02 02:00:00' AS dw_run_timestamp
FROM ops_products WHERE updated_at > TIMESTAMP '1970-01-01 00:00:00'
"""


def _load_from_epoch(spark: SparkSession, data_dir: str, name: str, run_time: str) -> DataFrame:
    """Load all of ops.order_lines after the epoch."""
    landing = Landing(spark, data_dir)
    contract = landing.contract("ops", "order_lines")
    warehouse = landing.warehouse(name, with_state=False)
    source = landing.read(contract)
    load_table(warehouse, contract, source, run_time, mark=EPOCH)
    return warehouse.read_target(contract)


def bulk_load(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Load ops.order_lines from the epoch on the bulk path; rows equal the incremental path.

    One write path serves both labels; BULK only changes write parallelism
    (files capped by rows), never the rows.
    """
    return _load_from_epoch(spark, data_dir, "bulk_load", run_time)


def bulk_append(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Append every ops.order_lines row after the epoch to an empty target in one write."""
    return _load_from_epoch(spark, data_dir, "bulk_append", run_time)


ORDER_LINES_FROM_EPOCH_SQL = """
SELECT order_line_id, order_id, CAST(product_id AS INTEGER) AS product_id, quantity, unit_price,
       discount_pct, line_amount, unit_cost_usd, created_at, updated_at,
       TIMESTAMP '2024-07-02 02:00:00' AS dw_run_timestamp
FROM ops_order_lines WHERE created_at > TIMESTAMP '1970-01-01 00:00:00'
"""

# Second run of the rerun job: a day after the nightly run.
RERUN_TIME = "2024-07-03 02:00:00"


def noop_rerun(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME,
               rerun_time: str = RERUN_TIME) -> DataFrame:
    """Load ops.order_lines, then rerun with nothing new: nothing changes.

    The second run finds no pending rows, writes no rows and no state row, so
    the stored mark keeps the first run's stamp.
    """
    landing = Landing(spark, data_dir)
    warehouse = landing.warehouse("noop_rerun")
    _load(landing, warehouse, "ops", "order_lines", run_time)
    _load(landing, warehouse, "ops", "order_lines", rerun_time)
    target = _target(landing, warehouse, "ops", "order_lines")
    counts = target.groupBy(F.lit("ops").alias("source_system"), F.lit("order_lines").alias("table_name")).agg(
        F.count(F.lit(1)).alias("target_rows"),
        F.count_if(F.col("dw_run_timestamp") == ntz(rerun_time)).alias("rows_stamped_r2"),
    )
    state = warehouse.state().where((F.col("source_system") == "ops") & (F.col("table_name") == "order_lines"))
    return state.join(counts, ["source_system", "table_name"]).select(
        "source_system", "table_name", "target_rows", "rows_stamped_r2", "highest_watermark", "dw_run_timestamp")


NOOP_RERUN_SQL = f"""
WITH d AS ({ORDER_LINES_DELTA_SQL})
SELECT 'ops' AS source_system, 'order_lines' AS table_name, count(*) AS target_rows, 0 AS rows_stamped_r2,
       max(created_at) AS highest_watermark, TIMESTAMP '2024-07-02 02:00:00' AS dw_run_timestamp
FROM d
"""


def load_in_runs(spark: SparkSession, data_dir: str, source: str, table: str,
                 runs: list[tuple[str, str | None]], name: str) -> DataFrame:
    """Replay a table's loads as successive runs into an empty target, no prior state.

    Each run ``(run_time, cutoff)`` sees the source as it stood then (rows
    with a mark at or before ``cutoff``; ``None`` for all rows) and appends
    the rows past the mark it starts with.
    """
    landing = Landing(spark, data_dir)
    contract = landing.contract(source, table)
    warehouse = landing.warehouse(name, with_state=False)
    rows = landing.read(contract)
    for run_time, cutoff in runs:
        seen = rows if cutoff is None else rows.where(mark_value(rows, contract) <= ntz(cutoff))
        load_table(warehouse, contract, seen, run_time)
    return warehouse.read_target(contract)


# Runs of the two-run replays: the April run saw rows up to its cut-off,
# the nightly run of 2024-07-02 saw everything.
FIRST_RUN = ("2024-04-01 02:00:00", "2024-04-01 00:00:00")
SECOND_RUN = (RUN_TIME, None)


def successive_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """ops.order_status_history loaded in two runs equals one load, apart from stamps."""
    return load_in_runs(spark, data_dir, "ops", "order_status_history", [FIRST_RUN, SECOND_RUN],
                        "successive_loads")


SUCCESSIVE_LOADS_SQL = """
SELECT order_status_event_id, order_id, previous_status, new_status, occurred_at, recorded_at,
       source_event_id, sla_due_at, sla_status, anomaly_type,
       CASE WHEN recorded_at <= TIMESTAMP '2024-04-01 00:00:00' THEN TIMESTAMP '2024-04-01 02:00:00'
            ELSE TIMESTAMP '2024-07-02 02:00:00' END AS dw_run_timestamp
FROM ops_order_status_history WHERE recorded_at > TIMESTAMP '1970-01-01 00:00:00'
"""


def versioned_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned ops.customers in two runs: each observed version becomes its own row."""
    return load_in_runs(spark, data_dir, "ops", "customers", [FIRST_RUN, SECOND_RUN], "versioned_table_load")


VERSIONED_TABLE_LOAD_SQL = """
SELECT CAST(customer_id AS INTEGER) AS customer_id, account_number, customer_name, segment, industry, region,
       company_code, country, employee_count, credit_limit_usd, payment_terms_days, is_active, created_at,
       updated_at,
       CASE WHEN updated_at <= TIMESTAMP '2024-04-01 00:00:00' THEN TIMESTAMP '2024-04-01 02:00:00'
            ELSE TIMESTAMP '2024-07-02 02:00:00' END AS dw_run_timestamp
FROM ops_customers WHERE updated_at > TIMESTAMP '1970-01-01 00:00:00'
"""


def sliced_backfill(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Backfill ops.order_lines from the epoch in daily slices, each its own commit."""
    landing = Landing(spark, data_dir)
    contract = landing.contract("ops", "order_lines")
    warehouse = landing.warehouse("sliced_backfill", with_state=False)
    backfill(warehouse, contract, landing.read(contract), run_time)
    return warehouse.read_target(contract)


def audited_load(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Load the ops.order_status_history delta and write one audit record, read back."""
    landing = Landing(spark, data_dir)
    warehouse = landing.warehouse("audited_load")
    result = _load(landing, warehouse, "ops", "order_status_history", run_time)
    folder = f"{warehouse.root}/_audit"
    write_audit(spark, folder, [result])
    return read_audit(spark, folder).drop("table_name")



def load_summary(warehouse: Warehouse, contract: TableContract, run_time) -> DataFrame:
    """One row after a load: the stored state, the target's rows and the rows this run appended.

    Columns: ``source_system``, ``table_name``, ``highest_watermark``,
    ``dw_run_timestamp``, ``target_rows``, ``rows_appended`` (target rows
    stamped with ``run_time``), all counted from storage.
    """
    target = warehouse.read_target(contract)
    counts = target.agg(
        F.count(F.lit(1)).alias("target_rows"),
        F.count_if(F.col("dw_run_timestamp") == ntz(run_time)).alias("rows_appended"),
    ).select(F.lit(contract.source_system).alias("source_system"), F.lit(contract.table_name).alias("table_name"),
             "*")
    state = warehouse.state().where(
        (F.col("source_system") == contract.source_system) & (F.col("table_name") == contract.table_name))
    return counts.join(state, ["source_system", "table_name"], "left").select(
        "source_system", "table_name", "highest_watermark", "dw_run_timestamp", "target_rows", "rows_appended")


def load_or_report(warehouse: Warehouse, contract: TableContract, source: DataFrame,
                   run_time) -> tuple[LoadResult, DataFrame]:
    """Load a table's delta all or nothing; with it, every violation that rejected it.

    The report has one row per (key, rule, column) broken in the delta, in
    the key's columns plus ``rule`` and ``column_name``; it is empty when the
    load was accepted.
    """
    result = load_table(warehouse, contract, source, run_time)
    delta = past_mark(source, contract, result.watermark_before)
    report = violations_by_row(project(delta, contract), contract)
    if result.status != "failed":
        report = report.limit(0)
    return result, report
