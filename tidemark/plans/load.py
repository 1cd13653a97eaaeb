"""One table's load: extract past the mark, check, publish, advance the mark.

The load of table T with stored mark w and run time r::

    delta  = source rows with mark > w, declared columns cast, plus r
    target = target + delta      all or nothing: one violation rejects delta
    w'     = greatest(w, max mark of delta), stored with run stamp r

Steps, each restartable:

1. **Recover.**  Published loads missing from the state log (a crash after
   the rename, before the state append) are folded into the state first, so
   their rows are never extracted twice.  A table with no state at all adopts
   a populated target: the mark is the target's greatest mark, stamped with
   this run.
2. **Stage.**  The delta is written once to a staging folder.  While it is
   written, ``observe`` gathers the row count, the greatest mark and a count
   per row rule, so the source is read exactly once and the counts describe
   the rows actually written.
3. **Check keys.**  Repeated keys are found on the staged copy, reading only
   the key columns.  Keys already in the target are checked by a semi join
   over the delta's key range (see :func:`keys_in_target`).  That check is
   skipped only when the mark is part of the key and the delta starts at the
   recovered stored mark, since every new mark then exceeds every stored one.
4. **Publish.**  One folder rename makes the load visible; then the state
   row, tagged with the load id, is appended.

With nothing pending, nothing is written: no rows, no state row, no stamp.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark import fs
from tidemark.catalog import RUN_STAMP, TableContract
from tidemark.functions.timestamps import EPOCH, ntz, to_datetime
from tidemark.functions.types import cast_to
from tidemark.operators.constraints import RowRule, repeated_keys, row_rules
from tidemark.operators.projection import (
    MissingColumnsError,
    cast_columns,
    mark_value,
    missing_columns,
    past_mark,
    source_column,
)
from tidemark.sinks.warehouse import LOAD_ID, ContractChangeError, Warehouse

# Pending rows above which a load is labelled BULK.
BULK_THRESHOLD = 200_000

# Most rows in one output file.
ROWS_PER_FILE = 2_000_000


def strategy_for(pending: int, threshold: int = BULK_THRESHOLD) -> str:
    if pending == 0:
        return "SKIP"
    return "BULK" if pending > threshold else "INCREMENTAL"


@dataclass
class LoadResult:
    source_system: str
    table_name: str
    status: str
    watermark_before: dt.datetime
    watermark_after: dt.datetime
    records_received: int = 0
    records_written: int = 0
    load_id: str | None = None
    destination_uri: str | None = None
    error_type: str | None = None
    error_message: str | None = None
    violations: dict[str, int] = field(default_factory=dict)

    @property
    def records_rejected(self) -> int:
        return self.records_received - self.records_written


def new_load_id(run_time: str | dt.datetime) -> str:
    return f"{to_datetime(run_time):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def recover_published_loads(warehouse: Warehouse, contract: TableContract) -> list[str]:
    """Fold published loads that the state log lacks into the state.

    Reads only the missing loads' folders (partition pruning) and only the
    mark and run stamp columns.  Returns the recovered load ids.
    """
    published = warehouse.published_loads(contract)
    if not published:
        return []
    missing = sorted(set(published) - warehouse.logged_load_ids(contract))
    if not missing:
        return []
    target = warehouse.read_target(contract, with_load_id=True).where(F.col(LOAD_ID).isin(missing))
    marks = (
        target.groupBy(LOAD_ID)
        .agg(F.max(mark_value(target, contract)).alias("mark"), F.max(RUN_STAMP).alias("run"))
        .collect()
    )
    warehouse.append_state_values(
        [
            (contract.source_system, contract.table_name, contract.source_system, contract.marking_column,
             r["mark"], r["run"], r[LOAD_ID])
            for r in marks
        ]
    )
    return missing


def adopt_target(warehouse: Warehouse, contract: TableContract, run_time: str | dt.datetime) -> dt.datetime:
    """Give a table without stored state a mark derived from its target.

    The mark is the greatest mark in the target (the epoch if it is empty),
    stamped with this run.  Every load already in the target is recorded as
    covered, so it is not folded into the state a second time.  Returns the
    adopted mark.
    """
    published = warehouse.published_loads(contract)
    top = None
    if published:
        target = warehouse.read_target(contract)
        top = target.agg(F.max(mark_value(target, contract)).alias("m")).first()["m"]
    mark = top if top is not None else to_datetime(EPOCH)
    loads = published or [None]
    warehouse.append_state_values(
        [(contract.source_system, contract.table_name, contract.source_system, contract.marking_column,
          mark, to_datetime(run_time), load_id) for load_id in loads]
    )
    return mark


def current_mark(warehouse: Warehouse, contract: TableContract) -> dt.datetime:
    state = warehouse.stored_state(contract)
    if state is None or state["highest_watermark"] is None:
        return to_datetime(EPOCH)
    return state["highest_watermark"]


def _literal(value):
    return ntz(value) if isinstance(value, dt.datetime) else F.lit(value)


def starting_mark(warehouse: Warehouse, contract: TableContract, run_time: str | dt.datetime) -> dt.datetime:
    """The mark a load starts from, after repairing what an earlier run left behind.

    Published loads missing from the state are folded in first.  A table new
    to the state adopts a populated target; an empty one starts at the epoch
    and stores nothing until a load succeeds.
    """
    warehouse.create_target(contract)
    state = warehouse.stored_state(contract)
    if state is None:
        published = warehouse.published_loads(contract)
        return adopt_target(warehouse, contract, run_time) if published else to_datetime(EPOCH)
    if recover_published_loads(warehouse, contract):
        return current_mark(warehouse, contract)
    return state["highest_watermark"] or to_datetime(EPOCH)


def keys_in_target(warehouse: Warehouse, contract: TableContract, staged_keys: DataFrame, low=None, high=None) -> int:
    """How many distinct keys of the staged delta the target already holds.

    Only the target's key columns are read, and only inside the delta's range
    of the first key column, so the Parquet reader can skip files and row
    groups outside it.
    """
    keys = contract.primary_keys
    existing = warehouse.read_target(contract).select(*keys)
    if low is not None and high is not None:
        existing = existing.where(F.col(keys[0]).between(_literal(low), _literal(high)))
    # Distinct keys first: the partial aggregate collapses a hot key before the shuffle.
    return staged_keys.distinct().join(existing, keys, "left_semi").count()


def _violation_summary(violations: dict[str, int]) -> str:
    return "; ".join(f"{k}={v}" for k, v in sorted(violations.items()))


def load_table(
    warehouse: Warehouse,
    contract: TableContract,
    source: DataFrame,
    run_time: str | dt.datetime,
    mark: str | dt.datetime | None = None,
    store_state: bool = True,
    load_id: str | None = None,
    check_keys: bool = True,
    whole: bool = False,
    mark_is_stored: bool = False,
) -> LoadResult:
    """Load one table's delta into its target and advance its mark.

    ``mark`` overrides the stored mark (a backfill slice, a fixed stream mark);
    by default the stored state decides.  A target that lacks newly declared columns gets
    them first, or the load fails where that cannot be.  ``mark_is_stored`` says that a given
    mark came from :func:`starting_mark`.  The target is created if missing.
    ``check_keys=False`` skips the key checks when the caller has already
    proven the keys unique over this delta and the target (a backfill checks
    its whole range once, then loads it slice by slice).  ``whole=True``
    appends every source row (a snapshot), with no mark filter.  A load whose
    id is already published is not loaded again (a replayed stream batch).
    """
    run_time = to_datetime(run_time)
    warehouse.create_target(contract)
    destination = warehouse.target_path(contract)
    from_stored_mark = (mark is None or mark_is_stored) and not whole
    w = starting_mark(warehouse, contract, run_time) if mark is None else to_datetime(mark)
    missing = missing_columns(source, contract)
    if missing:
        return LoadResult(contract.source_system, contract.table_name, "failed", w, w,
                          destination_uri=destination, error_type=MissingColumnsError.__name__,
                          error_message=f"missing declared columns: {', '.join(missing)}")
    try:
        if not missing_columns(source, contract):
            warehouse.extend_target(contract)
    except ContractChangeError as refused:
        return LoadResult(contract.source_system, contract.table_name, "failed", w, w, destination_uri=destination,
                          error_type=ContractChangeError.__name__, error_message=str(refused))

    load_id = load_id or new_load_id(run_time)
    if fs.exists(warehouse.spark, warehouse.load_path(contract, load_id)):
        return LoadResult(contract.source_system, contract.table_name, "skipped", w, w, load_id=load_id,
                          destination_uri=destination)
    delta = source if whole else past_mark(source, contract, w)
    rules: list[RowRule] = row_rules(delta, contract)
    observation = Observation(f"load_{uuid.uuid4().hex[:8]}")
    key_range = []
    if contract.primary_keys:
        first_key = contract.column(contract.primary_keys[0])
        cast_key = cast_to(source_column(delta, first_key.name), first_key.declared)
        key_range = [F.min(cast_key).alias("key_low"), F.max(cast_key).alias("key_high")]
    observed = delta.observe(
        observation,
        F.count(F.lit(1)).alias("rows"),
        F.max(mark_value(delta, contract)).alias("max_mark"),
        *key_range,
        *[F.count_if(r.broken).alias(f"{r.rule}:{r.column_name}") for r in rules],
    )
    staged = observed.select(*cast_columns(observed, contract), F.lit(run_time.isoformat(sep=" "))
                             .cast("timestamp_ntz").alias(RUN_STAMP))
    staging = warehouse.staging_path(contract, f"{load_id}.{uuid.uuid4().hex[:8]}")
    # Ordered by key, so that later key checks can skip files and row groups.
    order = contract.primary_keys or [contract.mark.name]
    writer = staged.sortWithinPartitions(*order).write.mode("errorifexists")
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(staging)
    metrics = observation.get
    received = int(metrics.get("rows") or 0)
    violations = {
        f"{r.rule}:{r.column_name}": int(metrics.get(f"{r.rule}:{r.column_name}") or 0) for r in rules
    }
    violations = {k: v for k, v in violations.items() if v}

    if received == 0:
        fs.delete_own(warehouse.spark, staging)
        return LoadResult(contract.source_system, contract.table_name, "skipped", w, w,
                          destination_uri=destination)

    keys = contract.primary_keys if check_keys else []
    if keys:
        staged_rows = warehouse.spark.read.schema(contract.target_schema).parquet(staging)
        dupes = repeated_keys(staged_rows.select(*keys), keys).agg(
            F.sum("occurrences").alias("rows")).first()["rows"]
        if dupes:
            violations["duplicate_key:"] = int(dupes)
        if not (contract.mark_in_key and from_stored_mark) and warehouse.published_loads(contract):
            clashes = keys_in_target(warehouse, contract, staged_rows.select(*keys),
                                     metrics.get("key_low"), metrics.get("key_high"))
            if clashes:
                violations["duplicate_key:"] = violations.get("duplicate_key:", 0) + int(clashes)

    if violations:
        fs.delete_own(warehouse.spark, staging)
        return LoadResult(contract.source_system, contract.table_name, "failed", w, w,
                          records_received=received, destination_uri=destination,
                          error_type="ConstraintViolation", error_message=_violation_summary(violations),
                          violations=violations)

    fs.rename(warehouse.spark, staging, warehouse.load_path(contract, load_id))
    new_mark = max(w, metrics["max_mark"]) if metrics.get("max_mark") is not None else w
    if store_state:
        warehouse.append_state_values(
            [(contract.source_system, contract.table_name, contract.source_system, contract.marking_column,
              new_mark, run_time, load_id)]
        )
    return LoadResult(contract.source_system, contract.table_name, "loaded", w, new_mark,
                      records_received=received, records_written=received, load_id=load_id,
                      destination_uri=destination)
