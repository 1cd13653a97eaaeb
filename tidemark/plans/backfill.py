"""Backfill a table in time slices, one committed load per slice.

Slice k covers marks in ``(d + k*width, d + (k+1)*width]``, where d is the
latest midnight strictly before the earliest mark above the epoch, so the
slicing is a property of the source and a restarted backfill cuts the same
slices.  Slices commit in time order, each its rows and then its mark; a
slice without rows writes nothing.  After a stop the job resumes from the
stored mark: completed slices are never reloaded.

The work does not grow with the number of slices:

1. the pending rows are read once and staged, each with its slice and the
   rules it breaks, so that every later step sees the same rows;
2. one aggregate over the staged rows gives every slice's row count, greatest
   mark and broken-rule counts (a few rows per day of data), and keys are
   checked once over the whole range plus the target;
3. one write lays out every slice at once, range-partitioned by time so each
   slice is a few files;
4. each slice then commits by one folder rename and one state row.

A slice with broken rows fails and stops the backfill; earlier slices stay
committed.  If keys repeat, the slice that fails is the first one whose load
would repeat a key (see :func:`first_repeat`), as if the slices had been
loaded one by one with a key check each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark import fs
from tidemark.catalog import RUN_STAMP, TableContract
from tidemark.functions.timestamps import EPOCH, ntz, to_datetime
from tidemark.functions.types import cast_to
from tidemark.operators.constraints import repeated_keys, row_rules
from tidemark.operators.projection import cast_columns, mark_value, past_mark, source_column
from tidemark.plans.load import LoadResult, new_load_id, starting_mark
from tidemark.sinks.warehouse import Warehouse

# Staging columns: each row's slice, its comparable mark and the rules it breaks.
SLICE = "backfill_slice"
MARK = "backfill_mark"
BROKEN = "backfill_broken_rules"


def slice_origin(source: DataFrame, contract: TableContract) -> dt.datetime | None:
    """Latest midnight strictly before the earliest mark above the epoch."""
    first = past_mark(source, contract, EPOCH).agg(F.min(mark_value(source, contract)).alias("m")).first()["m"]
    if first is None:
        return None
    midnight = dt.datetime.combine(first.date(), dt.time())
    return midnight - dt.timedelta(days=1) if midnight == first else midnight


def backfill(warehouse: Warehouse, contract: TableContract, source: DataFrame, run_time: str | dt.datetime,
             slice_days: int = 1) -> list[LoadResult]:
    run_time = to_datetime(run_time)
    w = starting_mark(warehouse, contract, run_time)
    warehouse.extend_target(contract)
    # Daily slices are calendar days wherever they are counted from.
    origin = to_datetime(EPOCH) if slice_days == 1 else slice_origin(source, contract)
    if origin is None:
        return []
    pending = past_mark(source, contract, w)
    mark = mark_value(pending, contract)
    micros = F.timestamp_diff("MICROSECOND", ntz(origin), mark)
    slice_of = F.call_function("div", micros - 1, F.lit(slice_days * 86_400_000_000))

    rules = [(f"{r.rule}:{r.column_name}", r.broken) for r in row_rules(pending, contract)]
    broken = F.array_compact(F.array(F.lit(None).cast("string"), *[F.when(b, F.lit(name)) for name, b in rules]))
    load_key = new_load_id(run_time)
    delta_path = warehouse.staging_path(contract, f"{load_key}.delta")
    staged = pending.select(*cast_columns(pending, contract), ntz(run_time).alias(RUN_STAMP),
                            slice_of.alias(SLICE), mark.alias(MARK), broken.alias(BROKEN))
    staged.write.mode("errorifexists").parquet(delta_path)
    delta = warehouse.spark.read.schema(staged.schema).parquet(delta_path)

    stats = (
        delta.groupBy(SLICE)
        .agg(F.count(F.lit(1)).alias("rows"), F.max(MARK).alias("max_mark"),
             *[F.count_if(F.array_contains(BROKEN, name)).alias(name) for name, _ in rules])
        .orderBy(SLICE)
        .collect()
    )
    keys = contract.primary_keys
    repeat = first_repeat(warehouse, contract, delta, F.col(SLICE)) if keys and stats else None
    # Slices from the first failing one on can never commit, so they are not written again.
    bad = [row[SLICE] for row in stats if any(row[name] for name, _ in rules)]
    if repeat is not None:
        bad.append(repeat[0])
    committable = delta.where(F.col(SLICE) < min(bad)) if bad else delta
    staging = warehouse.staging_path(contract, f"{load_key}.slices")
    # Range-partitioned by (slice, mark, key): each write task holds a
    # contiguous stretch of time, so a slice is a few files however many
    # slices there are, and the key splits a mark value shared by many rows.
    # Files are ordered by key, so later key checks can skip row groups.
    (
        committable.drop(MARK, BROKEN)
        .repartitionByRange(SLICE, contract.mark.name, *keys)
        .sortWithinPartitions(SLICE, *(keys or [contract.mark.name]))
        .write.partitionBy(SLICE)
        .mode("errorifexists")
        .parquet(staging)
    )

    results = []
    destination = warehouse.target_path(contract)
    for row in stats:
        k = row[SLICE]
        violations = {name: int(row[name]) for name, _ in rules if row[name]}
        if repeat is not None and k >= repeat[0]:
            violations["duplicate_key:"] = repeat[1]
        if violations:
            results.append(LoadResult(contract.source_system, contract.table_name, "failed", w, w,
                                      records_received=int(row["rows"]), destination_uri=destination,
                                      error_type="ConstraintViolation",
                                      error_message="; ".join(f"{n}={v}" for n, v in sorted(violations.items())),
                                      violations=violations))
            break
        load_id = f"{load_key}-{k:06d}"
        fs.rename(warehouse.spark, f"{staging}/{SLICE}={k}", warehouse.load_path(contract, load_id))
        new_mark = max(w, row["max_mark"])
        warehouse.append_state_values(
            [(contract.source_system, contract.table_name, contract.source_system, contract.marking_column,
              new_mark, run_time, load_id)]
        )
        results.append(LoadResult(contract.source_system, contract.table_name, "loaded", w, new_mark,
                                  records_received=int(row["rows"]), records_written=int(row["rows"]),
                                  load_id=load_id, destination_uri=destination))
        w = new_mark
    fs.delete_own(warehouse.spark, staging)
    fs.delete_own(warehouse.spark, delta_path)
    return results


def first_repeat(warehouse: Warehouse, contract: TableContract, pending: DataFrame, slice_of) -> tuple[int, int] | None:
    """The first slice whose load would repeat a key, and how many keys repeat there.

    Loading slice by slice, a key fails in the slice where its running count
    (target rows first, then slices in order) reaches two.  A cheap check
    for any repeated key runs first; only then are rows counted per key and
    slice (partial aggregation collapses a hot key to one row per slice) and
    a running sum per key finds each key's failing slice.  None when no key
    repeats.
    """
    keys = contract.primary_keys
    remaining = pending.select(
        *[cast_to(source_column(pending, k), contract.column(k).declared).alias(k) for k in keys],
        slice_of.alias(SLICE))
    present = warehouse.read_target(contract).select(*keys, F.lit(-1).cast("long").alias(SLICE))
    rows = remaining.unionByName(present)
    if not repeated_keys(rows.select(*keys), keys).limit(1).count():
        return None
    per_slice = rows.groupBy(*keys, SLICE).agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    failing = (
        per_slice.select(*keys, SLICE, F.sum("n").over(in_order).alias("seen"))
        .where(F.col("seen") >= 2)
        .groupBy(*keys)
        .agg(F.min(SLICE).alias("fails_at"))
        .groupBy("fails_at")
        .agg(F.count(F.lit(1)).alias("keys"))
        .orderBy("fails_at")
        .first()
    )
    return int(failing["fails_at"]), int(failing["keys"])
