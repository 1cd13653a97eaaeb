import pytest

from conftest import assert_same, data_dir, duck, odd_dir
from tidemark.jobs import api, catalog_runs, counts, files

FOLDERS = [data_dir("0.01"), odd_dir()]
FOLDER_IDS = ["sf0.01", "odd"]


def pending_by_table(folder):
    rows = duck(folder).execute(counts.CATALOG_PENDING_SQL).fetchall()
    return {(schema, table): n for table, schema, n in rows}


@pytest.mark.parametrize("folder", FOLDERS, ids=FOLDER_IDS)
def test_warehouse_run_loads_erp_then_ops(spark, folder):
    rows = catalog_runs.warehouse_run(spark, folder).collect()
    pending = pending_by_table(folder)
    assert [(r.source_system, r.table_name) for r in rows] == sorted(
        k for k in pending if k[0] in ("erp", "ops"))
    for r in rows:
        assert r.pending == pending[(r.source_system, r.table_name)]
        assert r.strategy == ("SKIP" if r.pending == 0 else "BULK" if r.pending > 200_000 else "INCREMENTAL")
        if r.status == "loaded":
            assert r.rows_written == r.pending and r.watermark_after >= r.watermark_before
        else:
            assert r.rows_written == 0 and r.watermark_after == r.watermark_before


def test_catalog_sync_fails_a_source_with_a_missing_table_before_writing(spark):
    rows = {r.table_name: r for r in catalog_runs.catalog_sync(spark, data_dir("0.01"), source_system="crm").collect()}
    # crm.opportunity is declared but has no source, so no crm table loads.
    assert rows["opportunity"].status == "failed"
    assert rows["account"].status == "not_run"
    for r in rows.values():
        assert r.strategy is None and r.pending is None and r.rows_written == 0
        assert r.watermark_after == r.watermark_before


@pytest.mark.parametrize("folder", FOLDERS, ids=FOLDER_IDS)
def test_reconciliation_adds_up(spark, folder):
    pending = pending_by_table(folder)
    for r in catalog_runs.load_reconciliation(spark, folder).collect():
        assert r.pending_before == pending[(r.source_system, r.table_name)]
        assert r.not_loaded == r.source_rows - r.target_rows
        if r.rows_written:
            assert r.rows_written == r.pending_before == r.target_rows
            assert r.pending_after == 0


def test_load_audit_one_record_per_table(spark):
    folder = data_dir("0.01")
    pending = pending_by_table(folder)
    records = catalog_runs.load_audit(spark, folder).collect()
    assert sorted(r.table_name for r in records) == sorted(t for s, t in pending if s == "ops")
    for r in records:
        assert r.records_rejected == r.records_received - r.records_written
        assert r.destination_uri.endswith(f"ops/{r.table_name}")
        if r.status == "loaded":
            assert r.records_written == pending[("ops", r.table_name)] and r.error_type is None


@pytest.mark.parametrize("folder", FOLDERS, ids=FOLDER_IDS)
def test_api_accounts_load_matches_sql(spark, folder):
    assert_same(api.api_accounts_load(spark, folder), duck(folder), api.API_ACCOUNTS_LOAD_SQL)


@pytest.mark.parametrize("folder", FOLDERS, ids=FOLDER_IDS)
def test_csv_export_round_trip(spark, folder):
    assert_same(files.csv_export(spark, folder), duck(folder), files.CSV_EXPORT_SQL)
