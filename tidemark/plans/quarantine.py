"""Load the rows that meet their contract and set the others aside, with reasons.

A normal load is all or nothing, so one bad record blocks its table.  Here every row
is judged on its own and goes to exactly one of two places:

1. All rows are staged once with the row rules they break, so both places and all
   counts come from the same rows.  Keys that repeat among them, or that the target
   already holds, are found from the key columns alone.
2. Bad rows, with every field as sent, and good rows, cast and stamped, are written
   to folders that no reader sees yet.
3. The bad rows' folder is put in place, but counts only once the load of the same id
   is published.  Publishing is one rename, so both commit together.  Then the mark
   is stored.

A run that stops earlier leaves nothing that counts.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark import fs
from tidemark.catalog import TableContract
from tidemark.functions.timestamps import to_datetime
from tidemark.operators.constraints import RowRule, repeated_keys, row_rules
from tidemark.operators.projection import cast_columns, mark_value, source_column, with_run_stamp
from tidemark.plans.load import LoadResult, new_load_id, starting_mark
from tidemark.sinks.warehouse import LOAD_ID, Warehouse

BROKEN_RULES = "broken_rules"


@dataclass
class Quarantined:
    """A load's result, and every judged row with the names of the rules it breaks (none: loaded)."""

    result: LoadResult
    judged: DataFrame


def _folder(warehouse: Warehouse, contract: TableContract) -> str:
    return f"{warehouse.root}/_quarantine/{contract.source_system}/{contract.table_name}"


def read_quarantine(warehouse: Warehouse, contract: TableContract) -> DataFrame | None:
    """The rows set aside by all published loads, as sent, with ``broken_rules``; None if there never were any."""
    folder = _folder(warehouse, contract)
    loads = [name for name in fs.list_names(warehouse.spark, folder) if fs.exists(warehouse.spark, f"{warehouse.target_path(contract)}/{name}")]
    if not loads:
        return None
    return warehouse.spark.read.option("basePath", folder).option("mergeSchema", True).parquet(*[f"{folder}/{name}" for name in loads]).drop(LOAD_ID)


def _rules(rows: DataFrame, contract: TableContract) -> list[RowRule]:
    """The contract's row rules, and that a mark must be readable as one."""
    text = source_column(rows, contract.marking_column)
    unreadable = text.isNotNull() & mark_value(rows, contract).isNull()
    return [*row_rules(rows, contract), RowRule("unparseable", contract.mark.name, unreadable)]


def load_or_quarantine(warehouse: Warehouse, contract: TableContract, rows: DataFrame, run_time: str | dt.datetime) -> Quarantined:
    """Append the good rows of ``rows`` to the target, whatever their mark, and quarantine the rest.

    ``rows`` may have columns beyond the declared ones; the quarantine keeps them.  A
    key shared by several rows breaks all of them; null keys are no duplicates.
    """
    spark, run_time = warehouse.spark, to_datetime(run_time)
    before = starting_mark(warehouse, contract, run_time)
    warehouse.extend_target(contract)
    load_id = new_load_id(run_time)
    broken = F.array_compact(F.array(F.lit(None).cast("string"), *[F.when(r.broken, F.lit(r.rule)) for r in _rules(rows, contract)]))

    staging = warehouse.staging_path(contract, f"{load_id}.{uuid.uuid4().hex[:8]}")
    rows.withColumn(BROKEN_RULES, broken).write.parquet(f"{staging}/rows")
    staged = spark.read.parquet(f"{staging}/rows")
    if keys := contract.primary_keys:
        own = staged.select(*[source_column(staged, key).alias(key) for key in keys]).dropna()
        taken = repeated_keys(own, keys).select(*keys)
        if warehouse.published_loads(contract):
            taken = taken.unionByName(own.join(warehouse.read_target(contract).select(*keys), keys, "left_semi")).distinct()
        taken = taken.select(*[F.col(key).alias(f"_taken_{key}") for key in keys], F.lit(True).alias("_taken"))
        same = [source_column(staged, key) == F.col(f"_taken_{key}") for key in keys]
        staged = staged.join(taken, same, "left").withColumn(
            BROKEN_RULES, F.when(F.col("_taken"), F.array_append(BROKEN_RULES, "duplicate_key")).otherwise(F.col(BROKEN_RULES))
        ).drop("_taken", *[f"_taken_{key}" for key in keys])
    judged_path = f"{warehouse.root}/_judged/{contract.source_system}/{contract.table_name}/{load_id}"
    counts = Observation(f"judged_{uuid.uuid4().hex[:8]}")
    is_good = F.size(BROKEN_RULES) == 0
    staged.withColumn(BROKEN_RULES, F.array_sort(F.array_distinct(BROKEN_RULES))).observe(
        counts, F.count(F.lit(1)).alias("rows"), F.count_if(is_good).alias("good"),
        F.max(F.when(is_good, mark_value(staged, contract))).alias("mark")).write.parquet(judged_path)
    judged = spark.read.parquet(judged_path)
    received, written, top = int(counts.get["rows"]), int(counts.get["good"]), counts.get["mark"]

    good = judged.where(is_good)
    with_run_stamp(good.select(*cast_columns(good, contract)), run_time).write.parquet(f"{staging}/good")
    if written < received:
        judged.where(~is_good).write.parquet(f"{staging}/bad")
        fs.rename(spark, f"{staging}/bad", f"{_folder(warehouse, contract)}/{LOAD_ID}={load_id}")
    if received:
        fs.rename(spark, f"{staging}/good", warehouse.load_path(contract, load_id))
    after = before if top is None else max(before, top)
    if received:
        warehouse.append_state_values([(contract.source_system, contract.table_name, contract.source_system, contract.marking_column,
                                        after, run_time, load_id)])
    fs.delete_own(spark, staging)
    return Quarantined(LoadResult(
        contract.source_system, contract.table_name, "loaded" if received else "skipped", before, after, records_received=received,
        records_written=written, load_id=load_id, destination_uri=warehouse.target_path(contract)), judged)
