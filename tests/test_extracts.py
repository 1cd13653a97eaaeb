import pytest

from conftest import assert_same, data_dir, duck
from tidemark.jobs import extracts

CASES = [
    (extracts.events_delta, extracts.EVENTS_DELTA_SQL),
    (extracts.table_scan, extracts.TABLE_SCAN_SQL),
    (extracts.contract_projection, extracts.CONTRACT_PROJECTION_SQL),
    (extracts.run_stamp, extracts.RUN_STAMP_SQL),
    (extracts.watermark_filter, extracts.WATERMARK_FILTER_SQL),
    (extracts.snapshot_extract, extracts.SNAPSHOT_EXTRACT_SQL),
    (extracts.incremental_extract, extracts.ORDERS_DELTA_SQL),
    (extracts.bulk_extract, extracts.ORDER_LINES_DELTA_SQL),
    (extracts.ordered_extract, extracts.STATUS_HISTORY_DELTA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_extract_matches_sql(spark, job, sql):
    folder = data_dir("0.01")
    assert_same(job(spark, folder), duck(folder), sql)


def test_events_delta_counts(spark):
    row = extracts.events_delta(spark, data_dir("0.001")).first()
    assert row["delta_rows"] == 331


def test_ordered_extract_is_sorted(spark):
    rows = extracts.ordered_extract(spark, data_dir("0.01")).select("recorded_at").collect()
    marks = [r[0] for r in rows]
    assert marks == sorted(marks) and len(marks) > 0


def test_extract_schema(spark):
    df = extracts.incremental_extract(spark, data_dir("0.001"))
    assert df.columns[-1] == "dw_run_timestamp"
    assert dict(df.dtypes)["customer_id"] == "int"
    assert dict(df.dtypes)["dw_run_timestamp"] == "timestamp_ntz"
    assert "legacy_channel_code" not in df.columns


def test_mark_date_partitions_are_pruned(spark):
    from pyspark.sql import functions as F

    from conftest import rows_of
    from tidemark.jobs.common import Landing
    from tidemark.operators.projection import past_mark
    from tidemark.session import new_workspace

    landing = Landing(spark, data_dir("0.01"))
    contract = landing.contract("ops", "order_lines")
    source = landing.read(contract)
    folder = f"{new_workspace(spark, 'dated-source')}/ops_order_lines.parquet"
    source.withColumn("created_date", F.to_date("created_at")).write.partitionBy("created_date").parquet(folder)
    dated = spark.read.parquet(folder)
    w = landing.stored_mark("ops", "order_lines")
    pruned = past_mark(dated, contract.with_mark_date("created_date"), w)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(created_date" in plan and "created_date" in plan.split("PartitionFilters")[1]
    plain = past_mark(source, contract, w)
    assert rows_of(pruned.drop("created_date").collect()) == rows_of(plain.collect())
