"""A catalog run: validate, repair, count, label and load every table of a source.

For one source system, in this order:

1. **Validate** every table before anything is written: its source must exist
   and carry every declared column (names compared ignoring case).  A failure
   fails the run before any write: the failing tables are ``failed``, the
   others ``not_run``.
2. **Repair**: create missing targets; give tables without stored state a
   state row derived from their target (greatest mark, or the epoch), stamped
   with this run.
3. **Count** the pending rows of every table in one Spark job (a union of
   per-table counts, each filtered by its own literal mark) and label each
   table SKIP, INCREMENTAL or BULK.
4. **Load** tables in ascending name, each all or nothing with its own commit.
   The first failure stops the run; tables already loaded stay loaded.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog import Catalog, TableContract
from tidemark.functions.timestamps import EPOCH, to_datetime
from tidemark.operators.projection import MissingColumnsError, missing_columns, past_mark
from tidemark.plans.load import (
    BULK_THRESHOLD,
    LoadResult,
    adopt_target,
    load_table,
    recover_published_loads,
    strategy_for,
)
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.tables import SourceTables

RESULT_SCHEMA = (
    "source_system string, table_name string, strategy string, pending bigint, rows_written bigint, "
    "watermark_before timestamp_ntz, watermark_after timestamp_ntz, status string"
)


@dataclass
class TableOutcome:
    source_system: str
    table_name: str
    strategy: str | None
    pending: int | None
    rows_written: int
    watermark_before: dt.datetime | None
    watermark_after: dt.datetime | None
    status: str
    load: LoadResult | None = None

    def as_tuple(self):
        return (self.source_system, self.table_name, self.strategy, self.pending, self.rows_written,
                self.watermark_before, self.watermark_after, self.status)


def pending_counts(sources: SourceTables, contracts: list[TableContract],
                   marks: dict[tuple[str, str], dt.datetime]) -> DataFrame:
    """Rows past each table's own mark, all tables in one result.

    Each table's count is filtered by its mark as a literal, so the filter
    reaches each scan; the union runs as one Spark job.
    """
    frames = []
    for c in contracts:
        df = sources.read(c)
        frames.append(
            past_mark(df, c, marks[(c.source_system, c.table_name)])
            .agg(F.count(F.lit(1)).alias("egress_volume"))
            .select(F.lit(c.table_name).alias("table_name"), F.lit(c.source_system).alias("schema_name"),
                    "egress_volume")
        )
    if not frames:
        return sources.spark.createDataFrame([], "table_name string, schema_name string, egress_volume bigint")
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def stored_marks(warehouse: Warehouse, contracts: list[TableContract]) -> dict[tuple[str, str], dt.datetime]:
    """Each table's stored mark, or the epoch (one small action)."""
    keys = {(c.source_system, c.table_name) for c in contracts}
    rows = warehouse.state().where(F.col("highest_watermark").isNotNull()).collect()
    found = {(r.source_system, r.table_name): r.highest_watermark for r in rows
             if (r.source_system, r.table_name) in keys}
    return {k: found.get(k, to_datetime(EPOCH)) for k in keys}


def sync_missing_state(warehouse: Warehouse, contracts: list[TableContract],
                       run_time: dt.datetime) -> dict[tuple[str, str], dt.datetime]:
    """State rows for tables that have none, derived from their targets.

    The mark is the greatest mark in the target (the epoch if it is empty),
    stamped with this run.  Returns the synced marks.
    """
    stored = {(r.source_system, r.table_name) for r in warehouse.state().select("source_system", "table_name").collect()}
    return {
        (c.source_system, c.table_name): adopt_target(warehouse, c, run_time)
        for c in contracts
        if (c.source_system, c.table_name) not in stored
    }


def validation_error(sources: SourceTables, contract: TableContract) -> tuple[str, str] | None:
    """Type and message of what keeps a table's source from being loaded."""
    if not sources.exists(contract):
        return "MissingSource", f"no source for {contract.qualified_name}"
    missing = missing_columns(sources.read(contract), contract)
    if missing:
        return MissingColumnsError.__name__, f"missing declared columns: {', '.join(missing)}"
    return None


def not_loaded(warehouse: Warehouse, contracts: list[TableContract],
               errors: dict[str, tuple[str, str]]) -> list[TableOutcome]:
    """Outcomes of a source that did not run; marks stay as stored."""
    marks = stored_marks(warehouse, contracts)
    outcomes = []
    for c in contracts:
        w = marks[(c.source_system, c.table_name)]
        status = "failed" if c.table_name in errors else "not_run"
        error_type, message = errors.get(c.table_name, (None, None))
        result = LoadResult(c.source_system, c.table_name, status, w, w, destination_uri=warehouse.target_path(c),
                            error_type=error_type, error_message=message)
        outcomes.append(TableOutcome(c.source_system, c.table_name, None, None, 0, w, w, status, result))
    return outcomes


def run_source(
    spark: SparkSession,
    warehouse: Warehouse,
    sources: SourceTables,
    catalog: Catalog,
    source_system: str,
    run_time: str | dt.datetime,
    threshold: int = BULK_THRESHOLD,
    sync_state: bool = True,
) -> list[TableOutcome]:
    """Validate, repair, count, label and load every table of one source."""
    run_time = to_datetime(run_time)
    contracts = sorted(catalog.tables(source_system), key=lambda c: c.table_name)

    errors = {c.table_name: error for c in contracts if (error := validation_error(sources, c))}
    if errors:
        return not_loaded(warehouse, contracts, errors)

    for c in contracts:
        warehouse.create_target(c)
    if sync_state:
        sync_missing_state(warehouse, contracts, run_time)
    for c in contracts:
        recover_published_loads(warehouse, c)
    marks = stored_marks(warehouse, contracts)
    counts = {r.table_name: r.egress_volume for r in pending_counts(sources, contracts, marks).collect()}

    outcomes: list[TableOutcome] = []
    stopped = False
    for c in contracts:
        key = (c.source_system, c.table_name)
        pending = int(counts.get(c.table_name, 0))
        strategy = strategy_for(pending, threshold)
        w = marks[key]
        if stopped:
            outcomes.append(TableOutcome(*key, strategy, pending, 0, w, w, "not_run"))
            continue
        if strategy == "SKIP":
            outcomes.append(TableOutcome(*key, strategy, pending, 0, w, w, "skipped"))
            continue
        result = load_table(warehouse, c, sources.read(c), run_time, mark=w, mark_is_stored=True)
        status = result.status
        if status == "skipped":
            outcomes.append(TableOutcome(*key, strategy, pending, 0, w, w, "skipped", result))
            continue
        outcomes.append(TableOutcome(*key, strategy, pending, result.records_written, w,
                                     result.watermark_after, status, result))
        if status == "failed":
            stopped = True
    return outcomes


def outcomes_frame(spark: SparkSession, outcomes: list[TableOutcome]) -> DataFrame:
    return spark.createDataFrame([o.as_tuple() for o in outcomes], RESULT_SCHEMA)
