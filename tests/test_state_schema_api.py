import pytest

from conftest import assert_same, data_dir, duck, odd_dir
from tidemark.jobs import api, schema, state

SQL_CASES = [
    (state.watermark_summary, state.WATERMARK_SUMMARY_SQL),
    (state.watermark_lookup, state.WATERMARK_LOOKUP_SQL),
    (state.watermark_default, state.WATERMARK_DEFAULT_SQL),
    (state.watermark_history, state.WATERMARK_HISTORY_SQL),
    (state.watermark_upsert, state.WATERMARK_UPSERT_SQL),
    (state.watermark_sync, state.WATERMARK_SYNC_SQL),
    (api.contract_cast, api.CONTRACT_CAST_SQL),
    (api.text_mark_normalization, api.TEXT_MARK_NORMALIZATION_SQL),
    (api.not_null_check, api.NOT_NULL_CHECK_SQL),
    (api.type_bounds_check, api.TYPE_BOUNDS_CHECK_SQL),
    (api.api_pages_ingest, api.API_PAGES_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", [data_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    assert_same(job(spark, folder), duck(folder), sql)


def test_upsert_never_lowers(spark):
    rows = {(r.source_system, r.table_name): r for r in state.watermark_upsert(spark, data_dir("0.001")).collect()}
    orders = rows[("ops", "orders")]
    assert str(orders.highest_watermark) == "2024-05-01 00:00:00"
    assert str(orders.dw_run_timestamp) == "2024-07-02 02:00:00"
    assert rows[("ops", "customers")].highest_watermark is None
    assert rows[("ops", "products")].marking_column == "updated_at"


def test_describe_columns(spark):
    rows = schema.describe_columns(spark, data_dir("0.001")).collect()
    by = {(r.schema_name, r.table_name, r.column_name): r for r in rows}
    assert by[("ops", "orders", "legacy_channel_code")].data_type == "TEXT"
    assert by[("ops", "orders", "order_discount_pct")].data_type == "NUMERIC(5,2)"
    assert by[("crm", "account", "AnnualRevenue")].data_type == "DOUBLE PRECISION"
    assert by[("ops", "orders", "created_at")].data_type == "TIMESTAMP"
    assert {r.nullability for r in rows} == {"yes"}
    assert not any(r.table_name == "opportunity" for r in rows)


def test_missing_columns(spark):
    rows = {(r.source_system, r.table_name): r.missing for r in schema.missing_columns(spark, data_dir("0.001")).collect()}
    assert rows[("ops", "orders")] == []
    assert rows[("crm", "account")] == []
    assert rows[("crm", "opportunity")] == sorted(rows[("crm", "opportunity")]) and len(rows[("crm", "opportunity")]) == 10


def test_catalog_validation(spark):
    rows = {(r.source_system, r.table_name): r for r in schema.catalog_validation(spark, data_dir("0.001")).collect()}
    assert len(rows) == 8
    opp = rows[("crm", "opportunity")]
    assert not opp.source_exists and not opp.source_ok and len(opp.source_missing) == 10
    orders = rows[("ops", "orders")]
    assert orders.source_ok and not orders.target_exists and len(orders.target_missing) == 13
    assert orders.watermark_exists and not rows[("ops", "products")].watermark_exists


def test_resolve_targets(spark):
    rows = {(r.source_system, r.table_name, r.action): r.synced_watermark
            for r in schema.resolve_targets(spark, data_dir("0.001")).collect()}
    assert ("crm", "opportunity", "error") in rows
    assert ("crm", "opportunity", "create_table") not in rows
    assert str(rows[("ops", "products", "watermark_sync")]) == "1970-01-01 00:00:00"
    assert ("ops", "orders", "create_table") in rows and ("ops", "orders", "watermark_sync") not in rows


def test_create_target(spark):
    rows = schema.create_target(spark, data_dir("0.001")).orderBy("column_position").collect()
    assert len(rows) == 14
    assert rows[-1].column_name == "dw_run_timestamp" and rows[-1].required and rows[-1].declared_type == "TIMESTAMP"
    assert rows[1].spark_type == "int" and rows[0].key_position == 1
    assert rows[9].spark_type == "decimal(5,2)"
    assert not rows[2].required
