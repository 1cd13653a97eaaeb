"""Quarantine, repair and contract changes: each row has one place, and nothing is written when a load is refused."""

import datetime as dt
from dataclasses import replace

import pytest

from conftest import assert_same, data_dir, duck, odd_dir
from tidemark import fs
from tidemark.catalog import DeclaredColumn, TableContract
from tidemark.functions.timestamps import EPOCH, to_datetime
from tidemark.jobs import api
from tidemark.jobs.common import Landing
from tidemark.plans.load import load_table
from tidemark.plans.quarantine import load_or_quarantine, read_quarantine
from tidemark.plans.repair import repair_target

STOCK = TableContract("test", "stock", (
    DeclaredColumn("item", 1, "INTEGER", "no", 1), DeclaredColumn("place", 2, "VARCHAR(3)", "no"),
    DeclaredColumn("changed_at", 3, "TIMESTAMP", "no")), "changed_at")
SCHEMA = "item int, place string, changed_at timestamp_ntz"


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


@pytest.fixture
def warehouse(spark):
    return Landing(spark, data_dir()).warehouse("drift", with_state=False)


@pytest.mark.parametrize("folder", [data_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_accounts_are_judged_like_in_sql(spark, folder):
    assert_same(api.accounts_quarantine_load(spark, folder), duck(folder), api.ACCOUNTS_QUARANTINE_LOAD_SQL)


def test_rows_are_loaded_or_quarantined_once(spark, warehouse, monkeypatch):
    rows = [(1, "a", day(1)), (2, "long", day(9)), (3, None, day(2)), (4, "a", day(3)), (4, "long", day(4)), (None, "a", day(5)), (None, "b", day(5))]
    source = spark.createDataFrame([(*r, "note") for r in rows], f"{SCHEMA}, note string")
    rename = fs.rename

    def stop_before_publishing(session, start, end):
        if end.startswith(warehouse.target_path(STOCK)):
            raise RuntimeError("stopped")
        rename(session, start, end)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(fs, "rename", stop_before_publishing)
        load_or_quarantine(warehouse, STOCK, source, day(20))
    assert warehouse.read_target(STOCK).isEmpty() and read_quarantine(warehouse, STOCK) is None
    found = load_or_quarantine(warehouse, STOCK, source, day(20)).result
    assert (found.records_received, found.records_written, found.watermark_after) == (7, 1, day(1))
    assert [r["item"] for r in warehouse.read_target(STOCK).collect()] == [1]
    bad = read_quarantine(warehouse, STOCK).collect()
    assert sorted((str(r["item"]), r["place"], ",".join(r["broken_rules"]), r["note"]) for r in bad if r["place"]) == [
        ("2", "long", "too_long", "note"), ("4", "a", "duplicate_key", "note"), ("4", "long", "duplicate_key,too_long", "note"),
        ("None", "a", "not_null", "note"), ("None", "b", "not_null", "note")]
    # A key that the target holds is a duplicate too, and a run without good rows stores no new mark.
    again = load_or_quarantine(warehouse, STOCK, source.where("item = 1"), day(21)).result
    assert again.records_written == 0 and warehouse.stored_state(STOCK)["highest_watermark"] == day(1)
    assert read_quarantine(warehouse, STOCK).count() == 7
    assert load_or_quarantine(warehouse, STOCK, source.limit(0), day(22)).result.status == "skipped"


def test_repair_appends_what_is_missing_or_newer(spark, warehouse):
    old = [(1, "a", day(1)), (2, "a", day(2)), (3, "a", day(3))]
    load_table(warehouse, STOCK, spark.createDataFrame(old, SCHEMA), day(10), mark=EPOCH)
    # Item 1 was missed nowhere, 2 changed, 3 was deleted, 4 and 5 were missed; 5 lies below the mark.
    source = spark.createDataFrame([(1, "b", day(1)), (2, "b", day(4)), (4, "b", day(6)), (5, "b", day(1))], SCHEMA)
    found = repair_target(warehouse, STOCK, source, day(20), "changed_at")
    assert found.result.records_written == 3 and found.result.watermark_after == day(6)
    assert [tuple(r) for r in found.deleted.collect()] == [(3, day(3))]
    rows = {(r["item"], r["place"], r["dw_run_timestamp"].day) for r in warehouse.read_target(STOCK).collect()}
    assert rows == {(1, "a", 10), (2, "a", 10), (3, "a", 10), (2, "b", 20), (4, "b", 20), (5, "b", 20)}
    assert repair_target(warehouse, STOCK, source, day(21), "changed_at").result.status == "skipped"


def test_targets_follow_new_columns_or_refuse_them(spark, warehouse):
    rows = spark.createDataFrame([(1, "a", day(1), 7)], f"{SCHEMA}, shelf int")
    later = spark.createDataFrame([(2, "a", day(2), 8)], f"{SCHEMA}, shelf int")
    load_table(warehouse, STOCK, rows, day(10))

    def changed(*columns: DeclaredColumn) -> TableContract:
        return replace(STOCK, columns=columns)

    required = changed(*STOCK.columns, DeclaredColumn("shelf", 4, "INTEGER", "no"))
    other_type = changed(STOCK.columns[0], DeclaredColumn("place", 2, "INTEGER", "no"), STOCK.columns[2])
    for contract in (required, other_type):
        assert load_table(warehouse, contract, later, day(11)).error_type == "ContractChangeError"
    assert warehouse.read_target(STOCK).count() == 1 and warehouse.stored_state(STOCK)["highest_watermark"] == day(1)
    wider = changed(*STOCK.columns, DeclaredColumn("shelf", 4, "INTEGER", "yes"))
    assert load_table(warehouse, wider, later, day(12)).records_written == 1
    assert warehouse.extend_target(wider) == []
    assert {(r["item"], r["shelf"]) for r in warehouse.read_target(wider).collect()} == {(1, None), (2, 8)}
    assert to_datetime(EPOCH) < warehouse.stored_state(wider)["highest_watermark"] == day(2)
