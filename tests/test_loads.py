import pytest

from conftest import assert_same, data_dir, duck
from tidemark.jobs import loads

SQL_CASES = [
    (loads.incremental_load, loads.INCREMENTAL_LOAD_SQL),
    (loads.insert_once_load, loads.INSERT_ONCE_LOAD_SQL),
    (loads.event_history_load, loads.EVENT_HISTORY_LOAD_SQL),
    (loads.first_load_from_epoch, loads.FIRST_LOAD_FROM_EPOCH_SQL),
    (loads.bulk_load, loads.ORDER_LINES_FROM_EPOCH_SQL),
    (loads.bulk_append, loads.ORDER_LINES_FROM_EPOCH_SQL),
    (loads.noop_rerun, loads.NOOP_RERUN_SQL),
    (loads.successive_loads, loads.SUCCESSIVE_LOADS_SQL),
    (loads.versioned_table_load, loads.VERSIONED_TABLE_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_load_matches_sql(spark, job, sql):
    folder = data_dir("0.01")
    assert_same(job(spark, folder), duck(folder), sql)


def test_sliced_backfill_equals_one_load(spark):
    folder = data_dir("0.001")
    assert_same(loads.sliced_backfill(spark, folder), duck(folder), loads.ORDER_LINES_FROM_EPOCH_SQL)


def test_audited_load_counts(spark):
    folder = data_dir("0.001")
    row = loads.audited_load(spark, folder).first()
    want = duck(folder).execute(f"SELECT count(*) FROM ({loads.EVENT_HISTORY_LOAD_SQL})").fetchall()[0][0]
    assert row.status == "loaded" and row.error is None
    assert row.metrics.records_received == want == row.metrics.records_written
    assert row.metrics.records_rejected == 0
    assert row.destination_uri.endswith("ops/order_status_history")


def test_key_already_in_target_rejects_the_delta(spark):
    from tidemark.functions.timestamps import EPOCH
    from tidemark.jobs.common import Landing
    from tidemark.plans.load import load_table

    landing = Landing(spark, data_dir("0.001"))
    contract = landing.contract("ops", "order_lines")
    warehouse = landing.warehouse("clash-test", with_state=False)
    source = landing.read(contract)
    first = load_table(warehouse, contract, source, "2024-07-02 02:00:00")
    assert first.status == "loaded" and first.records_written > 0
    again = load_table(warehouse, contract, source, "2024-07-03 02:00:00", mark=EPOCH)
    assert again.status == "failed"
    assert again.violations == {"duplicate_key:": first.records_written}
    assert warehouse.read_target(contract).count() == first.records_written
    assert warehouse.stored_state(contract)["highest_watermark"] == first.watermark_after
