"""Upkeep of targets: rows, stamps and marks after each job, also when it stops at any step."""

import datetime as dt

import pytest

from conftest import data_dir
from tidemark import fs
from tidemark.catalog import DeclaredColumn, TableContract
from tidemark.functions.timestamps import EPOCH, to_datetime
from tidemark.jobs.common import Landing
from tidemark.plans.load import load_table, starting_mark
from tidemark.plans.maintenance import compact_target, roll_back

PRICES = TableContract("test", "prices", (
    DeclaredColumn("item", 1, "INTEGER", "no", 1), DeclaredColumn("changed_at", 2, "TIMESTAMP", "no")), "changed_at")
OTHERS = TableContract("test", "others", PRICES.columns, "changed_at")


def run(day: int) -> dt.datetime:
    return dt.datetime(2024, 2, day)


@pytest.fixture
def warehouse(spark):
    """Five loads of one row each, and another table's load."""
    warehouse = Landing(spark, data_dir()).warehouse("upkeep", with_state=False)
    for day in range(1, 6):
        assert load(warehouse, day, range(1, day + 1)) == 1
    load(warehouse, 9, [9], OTHERS)
    return warehouse


def load(warehouse, day: int, seen, contract=PRICES) -> int:
    rows = warehouse.spark.createDataFrame([(k, dt.datetime(2024, 1, k)) for k in seen], "item int, changed_at timestamp_ntz")
    return load_table(warehouse, contract, rows, run(day)).records_written


def contents(warehouse, contract=PRICES) -> dict:
    rows = warehouse.read_target(contract).collect()
    found = {r["item"]: r["dw_run_timestamp"].day for r in rows}
    assert len(found) == len(rows)
    return found


class Stopped(Exception):
    pass


def stop_at(monkeypatch, call: int) -> None:
    """Let the job stop at its n-th rename, the only steps that change what others see."""
    rename, calls = fs.rename, []

    def counted(*args):
        calls.append(args)
        if len(calls) == call:
            raise Stopped
        rename(*args)

    monkeypatch.setattr(fs, "rename", counted)


# Publishing the merged rows, starting the generation, archiving the first and a later state file.
@pytest.mark.parametrize("call", [1, 2, 3, 5])
def test_compaction_may_stop_anywhere(spark, warehouse, monkeypatch, call):
    before, state = contents(warehouse), warehouse.stored_state(PRICES)
    with monkeypatch.context() as patched:
        stop_at(patched, call)
        try:
            compact_target(warehouse, PRICES, run(20))
        except Stopped:
            assert contents(warehouse) == before
            assert warehouse.stored_state(PRICES) == state
    compact_target(warehouse, PRICES, run(20))
    assert contents(warehouse) == before == {k: k for k in range(1, 6)}
    assert warehouse.stored_state(PRICES) == state
    assert warehouse.log().where("table_name = 'prices'").count() == 1
    assert warehouse.archived_log().count() == 5
    assert len(warehouse.read_target(PRICES).inputFiles()) == 1
    assert contents(warehouse, OTHERS) == {9: 9}
    assert load(warehouse, 21, range(1, 8)) == 2
    assert contents(warehouse) == before | {6: 21, 7: 21}


def test_files_follow_the_size_and_a_stopped_load_is_compacted_too(spark, warehouse):
    rows = spark.createDataFrame([(k, dt.datetime(2024, 1, k)) for k in range(6, 21)], "item int, changed_at timestamp_ntz")
    # Stopped after publishing: the state row is missing.
    load_table(warehouse, PRICES, rows, run(6), store_state=False)
    compact_target(warehouse, PRICES, run(20), rows_per_file=7)
    assert len(warehouse.read_target(PRICES).inputFiles()) == 3
    assert starting_mark(warehouse, PRICES, run(21)) == dt.datetime(2024, 1, 20)
    assert load(warehouse, 21, range(1, 21)) == 0


@pytest.mark.parametrize("compacted,call", [(False, 1), (False, 2), (True, 1), (True, 2)])
def test_rollback_changes_rows_and_mark_together(warehouse, monkeypatch, compacted, call):
    if compacted:
        compact_target(warehouse, PRICES, run(20))
    before, after = {k: k for k in range(1, 6)}, {1: 1, 2: 2}
    with monkeypatch.context() as patched:
        stop_at(patched, call)
        try:
            roll_back(warehouse, PRICES, run(3))
        except Stopped:
            found = contents(warehouse)
            assert found in (before, after)
            assert warehouse.stored_state(PRICES)["highest_watermark"] == dt.datetime(2024, 1, max(found))
    assert roll_back(warehouse, PRICES, run(3)) == dt.datetime(2024, 1, 2)
    assert contents(warehouse) == after
    assert load(warehouse, 21, range(1, 7)) == 4
    assert contents(warehouse) == after | dict.fromkeys(range(3, 7), 21)


def test_rollback_of_everything_starts_over(warehouse):
    assert roll_back(warehouse, PRICES, run(1)) == to_datetime(EPOCH)
    assert contents(warehouse) == {}
    assert load(warehouse, 21, range(1, 4)) == 3
    assert contents(warehouse, OTHERS) == {9: 9}
