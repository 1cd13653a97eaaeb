"""Upkeep of targets: compaction and rollback.

Both write what they need first and then start a new generation of the table (see
:mod:`tidemark.sinks.warehouse`).  Before that moment nothing has changed; from it on
everything has.  A job that stops at any point can simply be run again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import fs
from tidemark.catalog import RUN_STAMP, TableContract
from tidemark.functions.timestamps import EPOCH, ntz, to_datetime
from tidemark.operators.projection import mark_value
from tidemark.plans.load import ROWS_PER_FILE, starting_mark
from tidemark.sinks.warehouse import LOAD_ID, MERGED, Warehouse


def _merge(warehouse: Warehouse, contract: TableContract, rows: DataFrame, n_rows: int, rows_per_file: int) -> str:
    """Write rows of several loads as one, in as many files as their number needs; it does not count yet."""
    load_id = f"{MERGED}{uuid.uuid4().hex[:12]}"
    order = contract.primary_keys or [contract.mark.name]
    staging = warehouse.staging_path(contract, load_id)
    # Cut and ordered by key, so that later key checks can skip files and row groups.
    rows.repartitionByRange(1 + (n_rows - 1) // rows_per_file, *order).sortWithinPartitions(*order).write.parquet(staging)
    fs.rename(warehouse.spark, staging, warehouse.load_path(contract, load_id))
    return load_id


def compact_target(warehouse: Warehouse, contract: TableContract, run_time: str | dt.datetime,
                   rows_per_file: int = ROWS_PER_FILE) -> str | None:
    """Merge all loads of a target into one and its state rows into one; returns the new load's id.

    Rows, their run stamps and the mark stay as they are.  With fewer than two
    loads nothing is merged.  State rows that no longer count move to an archive.
    """
    mark = starting_mark(warehouse, contract, run_time)
    merged = None
    if len(warehouse.published_loads(contract)) > 1:
        rows = warehouse.read_target(contract)
        merged = _merge(warehouse, contract, rows, rows.count(), rows_per_file)
        warehouse.start_generation(contract, [merged], mark, warehouse.stored_state(contract)[RUN_STAMP])
    warehouse.archive_state()
    return merged


def roll_back(warehouse: Warehouse, contract: TableContract, run_time: str | dt.datetime,
              rows_per_file: int = ROWS_PER_FILE) -> dt.datetime:
    """Withdraw every row stamped at ``run_time`` or later; returns the mark of the rows left.

    The mark falls to the greatest mark left, or to the epoch, so the next load
    reads the withdrawn range again.  Loads are withdrawn or kept whole; only one
    that holds both kinds of rows, as after a compaction, is written anew.
    """
    starting_mark(warehouse, contract, run_time)
    target = warehouse.read_target(contract, with_load_id=True)
    stays = F.col(RUN_STAMP) < ntz(run_time)
    loads = target.groupBy(LOAD_ID).agg(
        F.count_if(stays).alias("kept"), F.count(F.lit(1)).alias("rows"), F.max(F.when(stays, mark_value(target, contract))).alias("mark"),
        F.max(F.when(stays, F.col(RUN_STAMP))).alias("run")).where("kept > 0").collect()
    kept = [row[LOAD_ID] for row in loads if row["kept"] == row["rows"]]
    if mixed := [row for row in loads if row["kept"] < row["rows"]]:
        rows = target.where(F.col(LOAD_ID).isin([row[LOAD_ID] for row in mixed])).where(stays).drop(LOAD_ID)
        kept.append(_merge(warehouse, contract, rows, sum(row["kept"] for row in mixed), rows_per_file))
    mark = max((row["mark"] for row in loads if row["mark"] is not None), default=to_datetime(EPOCH))
    warehouse.start_generation(contract, kept, mark, max((row["run"] for row in loads), default=None))
    warehouse.archive_state()
    return mark
