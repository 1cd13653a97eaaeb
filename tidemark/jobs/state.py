"""Load-state jobs: reading, defaulting, upserting and syncing stored marks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import EPOCH, ntz
from tidemark.jobs.common import RUN_TIME, Landing
from tidemark.operators.projection import mark_value
from tidemark.operators.watermarks import (
    candidate_rows,
    history,
    marks_or_epoch,
    merged_state,
)


def _target_summaries(landing: Landing, source_system: str) -> DataFrame:
    """Greatest mark and run stamp of each table's target, grouped by constants.

    Grouping by the four constant columns (rather than a global aggregate)
    makes an empty table give no row instead of a row of nulls.
    """
    frames = []
    for c in landing.sources.existing(landing.catalog, source_system):
        df = landing.read(c)
        frames.append(
            df.groupBy(
                F.lit(c.source_system).alias("source_system"),
                F.lit(c.table_name).alias("table_name"),
                F.lit(c.source_system).alias("schema_name"),
                F.lit(c.marking_column).alias("marking_column"),
            ).agg(
                F.max(mark_value(df, c)).alias("highest_watermark"),
                F.max(F.col("dw_run_timestamp").cast("timestamp_ntz")).alias("dw_run_timestamp"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def watermark_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ops table summarised as a target: greatest mark and run stamp."""
    return _target_summaries(Landing(spark, data_dir), "ops")


WATERMARK_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT 'ops' AS source_system, '{t}' AS table_name, 'ops' AS schema_name, '{m}' AS marking_column,
       max({m}) AS highest_watermark, max(dw_run_timestamp) AS dw_run_timestamp
FROM ops_{t} GROUP BY 1, 2, 3, 4"""
    for t, m in [("customers", "updated_at"), ("order_lines", "created_at"),
                 ("order_status_history", "recorded_at"), ("orders", "created_at"), ("products", "updated_at")]
)


def watermark_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored state of every key in the state log, one merged row per key."""
    return merged_state(Landing(spark, data_dir).log())


WATERMARK_LOOKUP_SQL = """
SELECT source_system, table_name, arg_min(schema_name, dw_run_timestamp) AS schema_name,
       arg_min(marking_column, dw_run_timestamp) AS marking_column,
       max(highest_watermark) AS highest_watermark, max(dw_run_timestamp) AS dw_run_timestamp
FROM watermark_log GROUP BY source_system, table_name
"""


def watermark_default(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Every catalog table's mark: its stored one, or the epoch stamped with this run."""
    landing = Landing(spark, data_dir)
    return marks_or_epoch(landing.catalog.keys_frame(spark), landing.log(), run_time)


WATERMARK_DEFAULT_SQL = """
WITH keys AS (SELECT DISTINCT source_system, table_name, marking_column FROM catalog_columns),
stored AS (
  SELECT source_system, table_name, max(highest_watermark) AS m, max(dw_run_timestamp) AS r
  FROM watermark_log WHERE highest_watermark IS NOT NULL GROUP BY ALL
)
SELECT k.source_system, k.table_name, k.source_system AS schema_name, k.marking_column,
       coalesce(s.m, TIMESTAMP '1970-01-01 00:00:00') AS highest_watermark,
       CASE WHEN s.m IS NULL THEN TIMESTAMP '2024-07-02 02:00:00' ELSE s.r END AS dw_run_timestamp,
       s.m IS NULL AS is_default
FROM keys k LEFT JOIN stored s USING (source_system, table_name)
"""


def watermark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state log row as stored, numbered by run within its table."""
    return history(Landing(spark, data_dir).log())


WATERMARK_HISTORY_SQL = """
SELECT source_system, table_name, schema_name, marking_column, highest_watermark, dw_run_timestamp,
       CAST(dense_rank() OVER (PARTITION BY source_system, table_name ORDER BY dw_run_timestamp) AS INTEGER)
         AS run_number
FROM watermark_log
"""

# Candidate marks offered by the upsert job: (source, table, mark or None).
UPSERT_CANDIDATES = (
    ("ops", "orders", "2024-04-25 00:00:00"),
    ("ops", "products", "2024-06-30 12:00:00"),
    ("crm", "orders", "2024-02-01 00:00:00"),
    ("ops", "customers", None),
)


def watermark_upsert(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME,
                     candidates=UPSERT_CANDIDATES) -> DataFrame:
    """Upsert candidate marks into the stored state and read the merged state back.

    Candidates are appended to the state log; the fold then inserts new keys,
    raises mark and run stamp independently and never lowers either.
    """
    landing = Landing(spark, data_dir)
    warehouse = landing.warehouse("watermark_upsert")
    warehouse.append_state(candidate_rows(spark, list(candidates), landing.catalog.keys_frame(spark), run_time))
    return warehouse.state()


WATERMARK_UPSERT_SQL = """
WITH candidates(source_system, table_name, m) AS (VALUES
  ('ops', 'orders', TIMESTAMP '2024-04-25 00:00:00'), ('ops', 'products', TIMESTAMP '2024-06-30 12:00:00'),
  ('crm', 'orders', TIMESTAMP '2024-02-01 00:00:00'), ('ops', 'customers', CAST(NULL AS TIMESTAMP))),
keys AS (SELECT DISTINCT source_system, table_name, marking_column FROM catalog_columns),
log AS (
  SELECT source_system, table_name, schema_name, marking_column, highest_watermark, dw_run_timestamp
  FROM watermark_log
  UNION ALL
  SELECT c.source_system, c.table_name, c.source_system, k.marking_column, c.m, TIMESTAMP '2024-07-02 02:00:00'
  FROM candidates c LEFT JOIN keys k USING (source_system, table_name)
)
SELECT source_system, table_name, arg_min(schema_name, dw_run_timestamp) AS schema_name,
       arg_min(marking_column, dw_run_timestamp) AS marking_column,
       max(highest_watermark) AS highest_watermark, max(dw_run_timestamp) AS dw_run_timestamp
FROM log GROUP BY source_system, table_name
"""


def watermark_sync(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME,
                   source_system: str = "ops") -> DataFrame:
    """Derive each table's mark from its target and upsert it with this run's stamp.

    Each source file of ``source_system`` stands in as its table's target
    (it carries a run stamp).  The target mark (the epoch if empty) is
    appended to the state log stamped with this run; the synced state is
    read back.
    """
    landing = Landing(spark, data_dir)
    warehouse = landing.warehouse("watermark_sync")
    contracts = landing.sources.existing(landing.catalog, source_system)
    frames = []
    for c in contracts:
        df = landing.read(c)
        frames.append(
            df.agg(F.max(mark_value(df, c)).alias("m")).select(
                F.lit(c.source_system).alias("source_system"),
                F.lit(c.table_name).alias("table_name"),
                F.lit(c.source_system).alias("schema_name"),
                F.lit(c.marking_column).alias("marking_column"),
                F.coalesce(F.col("m"), ntz(EPOCH)).alias("highest_watermark"),
                ntz(run_time).alias("dw_run_timestamp"),
                F.lit(None).cast("string").alias("load_id"),
            )
        )
    warehouse.append_state(reduce(lambda a, b: a.unionByName(b), frames))
    synced = warehouse.state().where(F.col("source_system") == source_system)
    names = [c.table_name for c in contracts]
    return synced.where(F.col("table_name").isin(names)).select(
        "source_system", "table_name", "highest_watermark", "dw_run_timestamp")


WATERMARK_SYNC_SQL = """
WITH targets AS (
  SELECT 'customers' AS t, max(updated_at) AS m FROM ops_customers
  UNION ALL SELECT 'order_lines', max(created_at) FROM ops_order_lines
  UNION ALL SELECT 'order_status_history', max(recorded_at) FROM ops_order_status_history
  UNION ALL SELECT 'orders', max(created_at) FROM ops_orders
  UNION ALL SELECT 'products', max(updated_at) FROM ops_products
),
log AS (
  SELECT table_name AS t, highest_watermark AS m, dw_run_timestamp AS r FROM watermark_log
  WHERE source_system = 'ops'
  UNION ALL
  SELECT t, coalesce(m, TIMESTAMP '1970-01-01 00:00:00'), TIMESTAMP '2024-07-02 02:00:00' FROM targets
)
SELECT 'ops' AS source_system, t AS table_name, max(m) AS highest_watermark, max(r) AS dw_run_timestamp
FROM log WHERE t IN (SELECT t FROM targets) GROUP BY t
"""
