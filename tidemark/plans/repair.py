"""Repair a target that drifted from its source.

Marks only tell what arrived late, not what was missed or changed without moving its
mark.  A repair compares both tables whole, but only their keys and version times: the
target is first reduced to the latest version of each key.  Source rows whose key is
missing, or which are newer, are then appended through a normal checked load.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.catalog import TableContract
from tidemark.functions.types import cast_to
from tidemark.operators.projection import source_column
from tidemark.plans.load import LoadResult, load_table, new_load_id, starting_mark
from tidemark.sinks.warehouse import Warehouse


@dataclass
class Repair:
    """The load that appended rows, and the keys that the source no longer has, with their latest version."""

    result: LoadResult
    deleted: DataFrame


def repair_target(warehouse: Warehouse, contract: TableContract, source: DataFrame, run_time: str | dt.datetime,
                  version_column: str) -> Repair:
    """Append what the target lacks: missing keys, and newer versions of present ones.

    Rows in the target never change.  A row whose version time is null counts only
    when its key is missing.  The report of deleted keys stays in the warehouse.  A
    second repair of the same source appends nothing.
    """
    mark = starting_mark(warehouse, contract, run_time)
    keys = contract.primary_keys
    latest = warehouse.read_target(contract).groupBy(*keys).agg(F.max(version_column).alias("version")).select(
        *[F.col(key).alias(f"_known_{key}") for key in keys], F.col("version").alias("_known_version"), F.lit(True).alias("_known"))

    def same_key(rows: DataFrame) -> list:
        return [cast_to(source_column(rows, key), contract.column(key).declared).eqNullSafe(F.col(f"_known_{key}")) for key in keys]

    newer = F.col("_known").isNull() | (source_column(source, version_column) > F.col("_known_version"))
    lacking = source.join(latest, same_key(source), "left").where(newer).select(*[source[name] for name in source.columns])
    deleted = latest.join(source.select(*[source_column(source, key).alias(key) for key in keys]), [
        cast_to(F.col(key), contract.column(key).declared).eqNullSafe(F.col(f"_known_{key}")) for key in keys], "left_anti")
    report = f"{warehouse.root}/_deleted/{contract.source_system}/{contract.table_name}/{new_load_id(run_time)}"
    deleted.select(*[F.col(f"_known_{key}").alias(key) for key in keys], F.col("_known_version").alias(version_column)).write.parquet(report)
    # A newer version repeats its key on purpose.
    result = load_table(warehouse, contract, lacking, run_time, mark=mark, whole=True, check_keys=False)
    return Repair(result, warehouse.spark.read.parquet(report))
