"""Catalog-run jobs: load whole sources of the catalog into an empty warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import ntz
from tidemark.jobs.common import RUN_TIME, Landing
from tidemark.jobs.counts import _source_rows
from tidemark.operators.projection import live_names, past_mark
from tidemark.operators.watermarks import STATE_KEY
from tidemark.plans.catalog_run import TableOutcome, not_loaded, outcomes_frame, run_source
from tidemark.plans.load import BULK_THRESHOLD, LoadResult
from tidemark.sinks.audit import read_audit, write_audit
from tidemark.sinks.warehouse import Warehouse

# Sources of the nightly warehouse run, in run order.
WAREHOUSE_SOURCES = ("erp", "ops")


def run_sources(landing: Landing, warehouse: Warehouse, sources, run_time,
                threshold: int = BULK_THRESHOLD) -> list[TableOutcome]:
    """Run sources in order; a failed source stops the run (later ones do not run)."""
    outcomes: list[TableOutcome] = []
    stopped = False
    for source in sources:
        if stopped:
            contracts = sorted(landing.catalog.tables(source), key=lambda c: c.table_name)
            outcomes.extend(not_loaded(warehouse, contracts, {}))
            continue
        part = run_source(landing.spark, warehouse, landing.sources, landing.catalog, source, run_time, threshold)
        outcomes.extend(part)
        stopped = any(o.status == "failed" for o in part)
    return outcomes


def warehouse_run(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Load sources erp then ops into an empty warehouse under one run time."""
    landing = Landing(spark, data_dir)
    warehouse = landing.warehouse("warehouse_run")
    return outcomes_frame(spark, run_sources(landing, warehouse, WAREHOUSE_SOURCES, run_time))


def catalog_sync(spark: SparkSession, data_dir: str, source_system: str = "ops",
                 run_time: str = RUN_TIME) -> DataFrame:
    """Validate, repair, count, label and load every table of one source."""
    landing = Landing(spark, data_dir)
    warehouse = landing.warehouse(f"catalog_sync-{source_system}")
    return outcomes_frame(spark, run_sources(landing, warehouse, [source_system], run_time))


def load_reconciliation(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """After the erp and ops runs, reconcile source, pending, written and target rows.

    Counts are read back from storage after the run: source rows, rows stamped
    with this run in each target, target rows, and rows still past each
    table's new mark.  All per-table counts run as one union job.  A table
    that did not load has no target rows; one that cannot be read has null
    source counts.
    """
    landing = Landing(spark, data_dir)
    warehouse = landing.warehouse("load_reconciliation")
    outcomes = run_sources(landing, warehouse, WAREHOUSE_SOURCES, run_time)
    unknown = spark.range(1).select(F.lit(None).cast("bigint").alias("n"))
    frames = []
    for o in outcomes:
        c = landing.contract(o.source_system, o.table_name)
        warehouse.create_target(c)
        key = [F.lit(c.source_system).alias("source_system"), F.lit(c.table_name).alias("table_name")]
        target = warehouse.read_target(c)
        targets = target.agg(F.count(F.lit(1)).alias("target_rows"),
                             F.count_if(F.col("dw_run_timestamp") == ntz(run_time)).alias("rows_written")
                             ).select(*key, "*")
        source_rows, before, after = unknown, unknown, unknown
        if landing.sources.exists(c):
            source_rows = _source_rows(landing, c).select(F.col("row_count").alias("n"))
            if c.marking_column.lower() in live_names(landing.read(c)):
                before, after = (past_mark(landing.read(c), c, w).agg(F.count(F.lit(1)).alias("n"))
                                 for w in (o.watermark_before, o.watermark_after))
        if o.pending is not None:
            before = spark.range(1).select(F.lit(o.pending).cast("bigint").alias("n"))
        sides = [side.select(*key, F.col("n").alias(name)) for name, side in (
            ("source_rows", source_rows), ("pending_before", before), ("pending_after", after))]
        # Each side is one global-aggregate row per table, joined on the table's key.
        frames.append(
            reduce(lambda a, b: a.join(b, STATE_KEY), sides, targets).select(
                *STATE_KEY,
                "source_rows",
                "pending_before",
                "rows_written",
                "target_rows",
                "pending_after",
                (F.col("source_rows") - F.col("target_rows")).alias("not_loaded"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_audit(spark: SparkSession, data_dir: str, source_system: str = "ops",
               run_time: str = RUN_TIME) -> DataFrame:
    """The ops catalog run with one audit record per table load attempt, read back.

    Tables with nothing pending still get a record with zero counts.
    """
    landing = Landing(spark, data_dir)
    warehouse = landing.warehouse("load_audit")
    outcomes = run_sources(landing, warehouse, [source_system], run_time)
    results = []
    for o in outcomes:
        if o.load is not None:
            results.append(o.load)
        else:
            c = landing.contract(o.source_system, o.table_name)
            results.append(LoadResult(o.source_system, o.table_name, o.status, o.watermark_before,
                                      o.watermark_after, destination_uri=warehouse.target_path(c)))
    folder = f"{warehouse.root}/_audit"
    write_audit(spark, folder, results)
    audit = read_audit(spark, folder)
    return audit.select(
        "table_name",
        "status",
        F.col("metrics.records_received").alias("records_received"),
        F.col("metrics.records_written").alias("records_written"),
        F.col("metrics.records_rejected").alias("records_rejected"),
        F.col("error.type").alias("error_type"),
        F.col("error.message").alias("error_message"),
        "destination_uri",
        "partition_id",
        F.col("timestamp").alias("created_at"),
    )
