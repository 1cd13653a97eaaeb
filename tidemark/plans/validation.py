"""Catalog validation and repair, before any load writes.

Validation compares declared column names with live ones, ignoring case; extra
live columns, types, nullability and the run stamp are ignored.  It reads only
schemas (Parquet footers, target contracts) and the state log's keys, never
table data.  An absent table lacks every declared column.

Repair turns validation into actions: a missing source is an ``error`` (the
table cannot load); a missing target is created (``create_table``); a table
with no state row gets one derived from its target (``watermark_sync``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog import Catalog, TableContract
from tidemark.functions.timestamps import EPOCH, to_datetime
from tidemark.operators.projection import mark_value
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.tables import SourceTables

VALIDATION_SCHEMA = (
    "source_system string, table_name string, source_exists boolean, source_missing array<string>, "
    "source_ok boolean, target_exists boolean, target_missing array<string>, target_ok boolean, "
    "watermark_exists boolean"
)


@dataclass
class Validation:
    contract: TableContract
    source_exists: bool
    source_missing: list[str]
    target_exists: bool
    target_missing: list[str]
    watermark_exists: bool

    @property
    def source_ok(self) -> bool:
        return self.source_exists and not self.source_missing

    @property
    def target_ok(self) -> bool:
        return self.target_exists and not self.target_missing

    def as_tuple(self):
        c = self.contract
        return (c.source_system, c.table_name, self.source_exists, self.source_missing, self.source_ok,
                self.target_exists, self.target_missing, self.target_ok, self.watermark_exists)


def _missing(declared: list[str], live: list[str] | None) -> list[str]:
    if live is None:
        return sorted(declared)
    lowered = {n.lower() for n in live}
    return sorted(n for n in declared if n.lower() not in lowered)


def stored_keys(warehouse: Warehouse) -> set[tuple[str, str]]:
    return {(r[0], r[1]) for r in warehouse.log().select("source_system", "table_name").distinct().collect()}


def validate(warehouse: Warehouse, sources: SourceTables, catalog: Catalog) -> list[Validation]:
    keys = stored_keys(warehouse)
    results = []
    for c in catalog.tables():
        source_live = sources.read(c).columns if sources.exists(c) else None
        target_live = [f.name for f in warehouse.read_target(c).schema.fields] if warehouse.target_exists(c) else None
        results.append(
            Validation(c, source_live is not None, _missing(c.column_names, source_live),
                       target_live is not None, _missing(c.column_names, target_live),
                       (c.source_system, c.table_name) in keys)
        )
    return results


def validation_frame(spark: SparkSession, results: list[Validation]) -> DataFrame:
    return spark.createDataFrame([r.as_tuple() for r in results], VALIDATION_SCHEMA)


RESOLUTION_SCHEMA = "source_system string, table_name string, action string, synced_watermark timestamp_ntz"


def resolve(warehouse: Warehouse, sources: SourceTables, catalog: Catalog,
            run_time: str | dt.datetime) -> list[tuple]:
    """Decide and apply each table's repairs; returns the actions taken."""
    run_time = to_datetime(run_time)
    actions = []
    for v in validate(warehouse, sources, catalog):
        c = v.contract
        if not v.source_exists:
            actions.append((c.source_system, c.table_name, "error", None))
            continue
        if not v.target_exists:
            warehouse.create_target(c)
            actions.append((c.source_system, c.table_name, "create_table", None))
        if not v.watermark_exists:
            target = warehouse.read_target(c)
            top = target.agg(F.max(mark_value(target, c)).alias("m")).first()["m"]
            mark = top if top is not None else to_datetime(EPOCH)
            warehouse.append_state_values(
                [(c.source_system, c.table_name, c.source_system, c.marking_column, mark, run_time, None)])
            actions.append((c.source_system, c.table_name, "watermark_sync", mark))
    return actions
