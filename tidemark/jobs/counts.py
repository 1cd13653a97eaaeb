"""Counting jobs: pending volumes, row counts, load labels and pre-load reports.

Catalog-wide counts are a union of per-table aggregates, each filtered by that
table's own mark as a literal (so the filter reaches the Parquet scan), run as
one Spark job that returns one small row per table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog import TableContract
from tidemark.functions.timestamps import EPOCH, ntz, to_datetime
from tidemark.jobs.common import Landing
from tidemark.jobs.extracts import STORED_MARK_SQL
from tidemark.operators.constraints import repeated_keys
from tidemark.operators.projection import mark_value, past_mark, source_column
from tidemark.plans.catalog_run import pending_counts
from tidemark.plans.load import BULK_THRESHOLD
from tidemark.sources.api_pages import PAGE_KEY, distinct_pages


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def catalog_marks(landing: Landing) -> dict[tuple[str, str], dt.datetime]:
    """Every catalog table's stored mark (greatest non-null), else the epoch."""
    rows = (
        landing.log()
        .where(F.col("highest_watermark").isNotNull())
        .groupBy("source_system", "table_name")
        .agg(F.max("highest_watermark").alias("m"))
        .collect()
    )
    found = {(r.source_system, r.table_name): r.m for r in rows}
    return {
        (c.source_system, c.table_name): found.get((c.source_system, c.table_name), to_datetime(EPOCH))
        for c in landing.catalog.tables()
    }


def pending_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """ops.orders rows past the stored mark, as ``egress_volume``; always one row."""
    landing = Landing(spark, data_dir)
    contract = landing.contract("ops", "orders")
    w = landing.stored_mark("ops", "orders")
    return pending_counts(landing.sources, [contract], {("ops", "orders"): w})


PENDING_COUNT_SQL = f"""
SELECT 'orders' AS table_name, 'ops' AS schema_name, count(*) AS egress_volume
FROM ops_orders WHERE created_at > {STORED_MARK_SQL.format(source='ops', table='orders')}
"""


def catalog_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending rows of every catalog table with a source, each against its own mark."""
    landing = Landing(spark, data_dir)
    contracts = landing.sources.existing(landing.catalog)
    return pending_counts(landing.sources, contracts, catalog_marks(landing))


def load_strategy(spark: SparkSession, data_dir: str, threshold: int = BULK_THRESHOLD) -> DataFrame:
    """Each catalog table labelled SKIP (0 pending), BULK (over threshold) or INCREMENTAL."""
    pending = catalog_pending(spark, data_dir)
    return pending.select(
        "schema_name",
        "table_name",
        "egress_volume",
        F.when(F.col("egress_volume") == 0, "SKIP")
        .when(F.col("egress_volume") > threshold, "BULK")
        .otherwise("INCREMENTAL")
        .alias("execution_type"),
    )


def strategy_summary(spark: SparkSession, data_dir: str, threshold: int = BULK_THRESHOLD) -> DataFrame:
    """Number of catalog tables in total and per load strategy; one row."""
    labels = load_strategy(spark, data_dir, threshold)
    return labels.agg(
        F.count(F.lit(1)).alias("total_tables"),
        F.count_if(F.col("execution_type") == "SKIP").alias("skip_tables"),
        F.count_if(F.col("execution_type") == "INCREMENTAL").alias("incremental_tables"),
        F.count_if(F.col("execution_type") == "BULK").alias("bulk_tables"),
    )


def _source_rows(landing: Landing, contract: TableContract) -> DataFrame:
    """Row count of one source; API pages are counted by record array sizes."""
    sources = landing.sources
    if sources.is_paged(contract):
        # Only keys and sizes are shuffled, never the records.
        pages = sources.read_file(sources.pages_name(contract)).select(*PAGE_KEY, F.size("records").alias("n"))
        counted = distinct_pages(pages).agg(F.sum(F.greatest("n", F.lit(0))).cast("bigint").alias("row_count"))
    else:
        counted = sources.read(contract).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.lit(contract.source_system).alias("schema_name"),
                          F.lit(contract.table_name).alias("table_name"), F.coalesce("row_count", F.lit(0))
                          .cast("bigint").alias("row_count"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count of every catalog table's source, in one result."""
    landing = Landing(spark, data_dir)
    return _union([_source_rows(landing, c) for c in landing.sources.existing(landing.catalog)])


def estimated_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row estimates of every catalog table's source, from stored statistics.

    Parquet tables: the row counts kept in file footers (a count that decodes
    no column).  API pages: the record total the API reported per request
    (``total_size``), taken once per request.
    """
    landing = Landing(spark, data_dir)
    frames = []
    for c in landing.sources.existing(landing.catalog):
        sources = landing.sources
        if sources.is_paged(c):
            pages = sources.read_file(sources.pages_name(c))
            est = (
                pages.groupBy("request_id")
                .agg(F.max("total_size").alias("n"))
                .agg(F.sum("n").alias("estimated_rows"))
            )
        else:
            est = sources.read(c).agg(F.count(F.lit(1)).alias("estimated_rows"))
        frames.append(est.select(F.lit(c.source_system).alias("schema_name"), F.lit(c.table_name).alias("table_name"),
                                 F.coalesce(F.col("estimated_rows"), F.lit(0)).cast("double").alias("estimated_rows")))
    return _union(frames)


def missed_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog table, the rows a strict-bound incremental load never picks up.

    ``null_mark_rows`` (null or unparseable mark), ``epoch_rows`` (at or before
    the epoch), ``below_mark_rows`` (after the epoch, at or below the stored
    mark) and ``loadable_rows`` (strictly above it) add up to the source rows.
    """
    landing = Landing(spark, data_dir)
    marks = catalog_marks(landing)
    frames = []
    for c in landing.sources.existing(landing.catalog):
        df = landing.read(c, [c.marking_column])
        m = mark_value(df, c)
        w = ntz(marks[(c.source_system, c.table_name)])
        frames.append(
            df.agg(
                F.count_if(m.isNull()).alias("null_mark_rows"),
                F.count_if(m <= ntz(EPOCH)).alias("epoch_rows"),
                F.count_if((m > ntz(EPOCH)) & (m <= w)).alias("below_mark_rows"),
                F.count_if(m > w).alias("loadable_rows"),
            ).select(F.lit(c.source_system).alias("source_system"), F.lit(c.table_name).alias("table_name"),
                     "null_mark_rows", "epoch_rows", "below_mark_rows", "loadable_rows")
        )
    return _union(frames)


def key_uniqueness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog table, whether its declared key is unique over the whole source.

    One grouping by the key columns per table (partial aggregation map-side,
    so a hot key is pre-counted before the shuffle); null key parts group as
    values.
    """
    landing = Landing(spark, data_dir)
    frames = []
    for c in landing.sources.existing(landing.catalog):
        df = landing.read(c, c.primary_keys)
        keys = c.primary_keys
        per_key = df.select(*[source_column(df, k).alias(k) for k in keys]).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"))
        frames.append(
            per_key.agg(
                F.sum("n").alias("source_rows"),
                F.count(F.lit(1)).alias("distinct_keys"),
                F.count_if(F.col("n") > 1).alias("repeated_keys"),
                F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("rows_in_repeats"),
            ).select(
                F.lit(c.source_system).alias("source_system"),
                F.lit(c.table_name).alias("table_name"),
                F.array(*[F.lit(k) for k in keys]).alias("key_columns"),
                F.coalesce(F.col("source_rows"), F.lit(0)).cast("bigint").alias("source_rows"),
                F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
                F.col("repeated_keys").cast("bigint").alias("repeated_keys"),
                F.coalesce(F.col("rows_in_repeats"), F.lit(0)).cast("bigint").alias("rows_in_repeats"),
            )
        )
    return _union(frames)


def extraction_slices(spark: SparkSession, data_dir: str, slice_days: int = 1) -> DataFrame:
    """Pending ops.order_status_history rows cut into day slices ``(start, end]``.

    Slice k covers ``(w + k days, w + (k+1) days]``; slices run from 0 to the
    slice holding the greatest pending mark, empty ones included with 0.  The
    counts are one grouped aggregate; the slice list is generated from its
    largest slice number.
    """
    landing = Landing(spark, data_dir)
    contract = landing.contract("ops", "order_status_history")
    w = landing.stored_mark("ops", "order_status_history")
    df = landing.read(contract)
    pending = past_mark(df, contract, w)
    width_us = slice_days * 86_400_000_000
    start = ntz(w)
    micros = F.timestamp_diff("MICROSECOND", start, mark_value(pending, contract))
    counts = pending.select(((micros - 1) / width_us).cast("long").cast("int").alias("slice_number")).groupBy(
        "slice_number").agg(F.count(F.lit(1)).alias("expected_records"))
    slices = counts.agg(F.max("slice_number").alias("top")).where(F.col("top").isNotNull()).select(
        F.explode(F.sequence(F.lit(0), F.col("top"))).alias("slice_number"))
    span = F.make_dt_interval(F.col("slice_number") * slice_days)
    return slices.join(counts, "slice_number", "left").select(
        F.col("slice_number").cast("int").alias("slice_number"),
        F.lit(contract.table_name).alias("object_name"),
        F.lit(contract.marking_column).alias("partition_field"),
        (start + span).alias("partition_start"),
        (start + span + F.make_dt_interval(F.lit(slice_days))).alias("partition_end"),
        F.coalesce(F.col("expected_records"), F.lit(0)).cast("bigint").alias("expected_records"),
    )


def run_intervals(runs: list[tuple[dt.datetime, dt.datetime]]) -> list[tuple[dt.datetime | None, dt.datetime,
                                                                              dt.datetime]]:
    """Disjoint mark intervals ``(low, high]`` and the run that loaded each.

    ``runs`` are (stamp, mark) in stamp order.  A run loads the marks above
    every earlier run's mark up to its own; a run whose mark reaches no
    further loads nothing.  The first interval has no lower bound (None).
    """
    intervals = []
    reached = None
    for stamp, mark in runs:
        if reached is not None and mark <= reached:
            continue
        intervals.append((reached, mark, stamp))
        reached = mark
    return intervals


def loaded_by(spark: SparkSession, rows: DataFrame, created: str,
              runs: list[tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """``rows`` with ``loaded_run``: the stamp of the first run whose mark covers ``created``.

    Rows at or below the first run's mark belong to it.  Later intervals are
    cut into the days they span, and rows join them on their day (an equi
    join) and then on the interval bounds.  The interval-day table grows with
    the days the runs cover, not with the data.  Rows no run covers are dropped.
    """
    intervals = run_intervals(runs)
    if not intervals:
        return rows.withColumn("loaded_run", F.lit(None).cast("timestamp_ntz")).limit(0)
    _, first_mark, first_stamp = intervals[0]
    early = rows.where(F.col(created) <= ntz(first_mark)).withColumn("loaded_run", ntz(first_stamp))
    later = intervals[1:]
    if not later:
        return early
    table = spark.createDataFrame(
        [(low.isoformat(sep=" "), high.isoformat(sep=" "), stamp.isoformat(sep=" ")) for low, high, stamp in later],
        "low string, high string, run string",
    ).select(*[F.col(c).cast("timestamp_ntz").alias(c) for c in ("low", "high", "run")])
    days = table.select("*", F.explode(F.sequence(F.to_date("low"), F.to_date("high"))).alias("day"))
    joined = (
        rows.where(F.col(created) > ntz(first_mark))
        .join(days, (F.to_date(F.col(created)) == days["day"]) & (F.col(created) > days["low"])
              & (F.col(created) <= days["high"]))
        .select(*rows.columns, F.col("run").alias("loaded_run"))
    )
    return early.unionByName(joined)


def uncaptured_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """ops.orders rows changed after the run that loaded them.

    ops.orders is marked on ``created_at``, so an update after a row's load is
    never loaded.  Load runs are the table's state rows with a mark, in run
    order; a row was loaded by the first run whose mark reaches its
    ``created_at``.
    """
    landing = Landing(spark, data_dir)
    runs = [
        (r.dw_run_timestamp, r.highest_watermark)
        for r in landing.log()
        .where((F.col("source_system") == "ops") & (F.col("table_name") == "orders"))
        .where(F.col("highest_watermark").isNotNull())
        .select("dw_run_timestamp", "highest_watermark")
        .distinct()
        .orderBy("dw_run_timestamp", "highest_watermark")
        .collect()
    ]
    contract = landing.contract("ops", "orders")
    orders = landing.read(contract)
    rows = orders.select(
        source_column(orders, "order_id").alias("order_id"),
        source_column(orders, "created_at").alias("created_at"),
        source_column(orders, "updated_at").alias("updated_at"),
    )
    loaded = loaded_by(spark, rows, "created_at", runs)
    return loaded.where(F.col("updated_at") > F.col("loaded_run"))


UNCAPTURED_UPDATES_SQL = """
WITH runs AS (
  SELECT DISTINCT dw_run_timestamp, highest_watermark FROM watermark_log
  WHERE source_system = 'ops' AND table_name = 'orders' AND highest_watermark IS NOT NULL
), loaded AS (
  SELECT o.order_id, o.created_at, o.updated_at,
         (SELECT min(dw_run_timestamp) FROM runs r WHERE r.highest_watermark >= o.created_at) AS loaded_run
  FROM ops_orders o
)
SELECT order_id, created_at, updated_at, loaded_run FROM loaded
WHERE loaded_run IS NOT NULL AND updated_at > loaded_run
"""


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values of lineitem ``(l_orderkey, l_linenumber)`` on more than one row.

    The whole table is one delta into an empty target, so only repeats inside
    it violate the key.
    """
    lineitem = spark.read.parquet(f"{data_dir}/lineitem.parquet")
    return repeated_keys(lineitem.select("l_orderkey", "l_linenumber"), ["l_orderkey", "l_linenumber"])


PRIMARY_KEY_CHECK_SQL = """
SELECT l_orderkey, l_linenumber, count(*) AS occurrences FROM lineitem
GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1
"""


# SQL statements of the catalog-wide counts over the landed tables.  The
# catalog tables with a source and their marking columns, with API page
# records read once per page and their text marks parsed as UTC instants.
ISO_INSTANT_SQL = (
    "CASE WHEN regexp_full_match({v}, "
    "'\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}:?\\d{{2}})') "
    "THEN CAST(timezone('UTC', try_cast({v} AS TIMESTAMPTZ)) AS TIMESTAMP) END"
)

ACCOUNT_RECORDS_SQL = """
pages AS (SELECT DISTINCT ON (request_id, page_number) * FROM crm_account_pages),
account AS (
  SELECT request_id, page_number, CAST(unnest(range(len(records))) AS INTEGER) AS record_index,
         unnest(records) AS r
  FROM pages
)"""

CATALOG_MARKS_SQL = f"""
{ACCOUNT_RECORDS_SQL},
src AS (
  SELECT 'erp' AS s, 'fx_rates' AS t, updated_at AS m FROM erp_fx_rates
  UNION ALL SELECT 'ops', 'customers', updated_at FROM ops_customers
  UNION ALL SELECT 'ops', 'order_lines', created_at FROM ops_order_lines
  UNION ALL SELECT 'ops', 'order_status_history', recorded_at FROM ops_order_status_history
  UNION ALL SELECT 'ops', 'orders', created_at FROM ops_orders
  UNION ALL SELECT 'ops', 'products', updated_at FROM ops_products
  UNION ALL SELECT 'crm', 'account', {ISO_INSTANT_SQL.format(v='r.LastModifiedDate')} FROM account
),
tables AS (SELECT DISTINCT s, t FROM src),
marks AS (
  SELECT tables.s, tables.t,
         coalesce(max(l.highest_watermark), TIMESTAMP '1970-01-01 00:00:00') AS w
  FROM tables LEFT JOIN watermark_log l ON l.source_system = tables.s AND l.table_name = tables.t
  GROUP BY tables.s, tables.t
)"""

CATALOG_PENDING_SQL = f"""
WITH {CATALOG_MARKS_SQL}
SELECT src.t AS table_name, src.s AS schema_name, count(*) FILTER (WHERE src.m > marks.w) AS egress_volume
FROM src JOIN marks ON src.s = marks.s AND src.t = marks.t
GROUP BY src.s, src.t
"""

TABLE_ROW_COUNTS_SQL = f"""
WITH {CATALOG_MARKS_SQL}
SELECT s AS schema_name, t AS table_name, count(*) AS row_count FROM src GROUP BY s, t
"""

LOAD_STRATEGY_SQL = f"""
WITH p AS ({CATALOG_PENDING_SQL})
SELECT schema_name, table_name, egress_volume,
       CASE WHEN egress_volume = 0 THEN 'SKIP' WHEN egress_volume > 200000 THEN 'BULK'
            ELSE 'INCREMENTAL' END AS execution_type
FROM p
"""

STRATEGY_SUMMARY_SQL = f"""
WITH l AS ({LOAD_STRATEGY_SQL})
SELECT count(*) AS total_tables, count(*) FILTER (WHERE execution_type = 'SKIP') AS skip_tables,
       count(*) FILTER (WHERE execution_type = 'INCREMENTAL') AS incremental_tables,
       count(*) FILTER (WHERE execution_type = 'BULK') AS bulk_tables
FROM l
"""

MISSED_ROWS_REPORT_SQL = f"""
WITH {CATALOG_MARKS_SQL}
SELECT src.s AS source_system, src.t AS table_name,
       count(*) FILTER (WHERE src.m IS NULL) AS null_mark_rows,
       count(*) FILTER (WHERE src.m <= TIMESTAMP '1970-01-01 00:00:00') AS epoch_rows,
       count(*) FILTER (WHERE src.m > TIMESTAMP '1970-01-01 00:00:00' AND src.m <= marks.w) AS below_mark_rows,
       count(*) FILTER (WHERE src.m > marks.w) AS loadable_rows
FROM src JOIN marks ON src.s = marks.s AND src.t = marks.t
GROUP BY src.s, src.t
"""

EXTRACTION_SLICES_SQL = f"""
WITH w AS (SELECT {STORED_MARK_SQL.format(source='ops', table='order_status_history')} AS w),
p AS (
  SELECT CAST(floor((epoch_us(recorded_at) - epoch_us(w.w) - 1) / 86400000000) AS INTEGER) AS k
  FROM ops_order_status_history, w WHERE recorded_at > w.w
),
ks AS (SELECT CAST(unnest(range(0, max(k) + 1)) AS INTEGER) AS k FROM p HAVING count(*) > 0)
SELECT ks.k AS slice_number, 'order_status_history' AS object_name, 'recorded_at' AS partition_field,
       w.w + ks.k * INTERVAL 1 DAY AS partition_start, w.w + (ks.k + 1) * INTERVAL 1 DAY AS partition_end,
       (SELECT count(*) FROM p WHERE p.k = ks.k) AS expected_records
FROM ks, w
"""


def _key_report_part(source: str, table: str, keys: list[str], relation: str) -> str:
    cols = ", ".join(keys)
    key_list = ", ".join(f"'{k}'" for k in keys)
    return f"""SELECT '{source}' AS source_system, '{table}' AS table_name, [{key_list}] AS key_columns,
       sum(n) AS source_rows, count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS repeated_keys,
       coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rows_in_repeats
FROM (SELECT {cols}, count(*) AS n FROM {relation} GROUP BY ALL)"""


KEY_UNIQUENESS_REPORT_SQL = f"""
WITH {ACCOUNT_RECORDS_SQL},
account_rows AS (SELECT r.Id AS Id, r.LastModifiedDate AS LastModifiedDate FROM account)
""" + "\nUNION ALL\n".join(
    [
        _key_report_part("crm", "account", ["Id", "LastModifiedDate"], "account_rows"),
        _key_report_part("erp", "fx_rates", ["from_currency", "to_currency", "rate_type", "rate_date", "updated_at"],
                         "erp_fx_rates"),
        _key_report_part("ops", "customers", ["customer_id", "updated_at"], "ops_customers"),
        _key_report_part("ops", "order_lines", ["order_line_id"], "ops_order_lines"),
        _key_report_part("ops", "order_status_history", ["order_status_event_id"], "ops_order_status_history"),
        _key_report_part("ops", "orders", ["order_id"], "ops_orders"),
        _key_report_part("ops", "products", ["product_id", "updated_at"], "ops_products"),
    ]
)
