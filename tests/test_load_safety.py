"""Repeated loads, stopped streams and failed runs must neither lose nor double rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.catalog import DeclaredColumn, TableContract
from tidemark.functions.timestamps import EPOCH, parse_iso_instant
from tidemark.jobs import catalog_runs
from tidemark.jobs.common import RUN_TIME, Landing
from tidemark.operators.constraints import violation_counts
from tidemark.operators.projection import mark_value
from tidemark.plans.load import load_table, starting_mark
from tidemark.session import new_workspace
from tidemark.sources.csv_files import read_headed_csv
from tidemark.streaming.loads import BatchRejected, stream_load
from tidemark.streaming.runs import start_run

NEXT_NIGHT = "2024-07-03 02:00:00"
PRICES = TableContract("test", "prices", (
    DeclaredColumn("item", 1, "INTEGER", "no", 1), DeclaredColumn("price", 2, "NUMERIC(6,2)", "yes"),
    DeclaredColumn("changed_at", 3, "TIMESTAMP", "no", 2)), "changed_at")


def prices(spark, rows):
    return spark.createDataFrame([(k, None, dt.datetime(2024, 1, day)) for k, day in rows],
                                 "item int, price decimal(6,2), changed_at timestamp_ntz")


@pytest.fixture
def warehouse(spark):
    return Landing(spark, data_dir()).warehouse("load-safety", with_state=False)


def test_second_snapshot_of_a_versioned_table_is_rejected(spark, warehouse):
    rows = prices(spark, [(1, 2), (2, 3), (1, 4)])
    assert load_table(warehouse, PRICES, rows, RUN_TIME, mark=EPOCH, whole=True).status == "loaded"
    again = load_table(warehouse, PRICES, rows, NEXT_NIGHT, mark=EPOCH, whole=True)
    assert again.violations == {"duplicate_key:": 3}
    assert warehouse.read_target(PRICES).count() == 3


def test_row_repeated_in_a_later_batch_stops_the_stream(spark, warehouse):
    files = f"{new_workspace(spark, 'repeat')}/files"
    for _ in range(2):
        prices(spark, [(1, 2)]).coalesce(1).write.mode("append").parquet(files)
    with pytest.raises(Exception, match=BatchRejected.__name__):
        stream_load(warehouse, PRICES, files, RUN_TIME, max_files_per_trigger=1)
    assert warehouse.read_target(PRICES).count() == 1


def test_stopped_stream_resumes_with_its_own_mark(spark, warehouse):
    scratch = new_workspace(spark, "resume")
    files, checkpoint = f"{scratch}/files", f"{scratch}/checkpoint"
    # The newest rows arrive first; then the run stops before it has finished.
    prices(spark, [(1, 20)]).coalesce(1).write.parquet(files)
    run = stream_load(warehouse, PRICES, files, RUN_TIME, checkpoint=checkpoint)
    record = os.path.join(checkpoint, "_run.json")
    with open(record) as f:
        text = f.read()
    assert '"finished": true' in text
    os.remove(os.path.join(checkpoint, "._run.json.crc"))
    with open(record, "w") as f:
        f.write(text.replace('"finished": true', '"finished": false'))
    prices(spark, [(1, 5), (2, 6)]).coalesce(1).write.mode("append").parquet(files)
    assert stream_load(warehouse, PRICES, files, NEXT_NIGHT, checkpoint=checkpoint) == run
    # All rows of one run carry its own time, whenever it was resumed.
    assert [str(r["dw_run_timestamp"]) for r in warehouse.read_target(PRICES).collect()] == [RUN_TIME] * 3
    # A finished run's checkpoint gives a later night its own mark.
    assert start_run(spark, checkpoint, "2024-07-04 02:00:00", lambda: "2024-01-20").run_key != run.run_key


def test_load_after_a_crash_takes_the_recovered_mark(spark, warehouse):
    load_table(warehouse, PRICES, prices(spark, [(1, 2)]), RUN_TIME)
    rows = prices(spark, [(1, 2), (1, 3), (2, 4)])
    # Stopped after publishing: the state row is missing.
    load_table(warehouse, PRICES, rows, RUN_TIME, store_state=False)
    mark = starting_mark(warehouse, PRICES, NEXT_NIGHT)
    assert mark == dt.datetime(2024, 1, 4)
    assert load_table(warehouse, PRICES, rows, NEXT_NIGHT, mark=mark, mark_is_stored=True).status == "skipped"
    assert warehouse.read_target(PRICES).count() == 3


def test_csv_parts_are_bound_by_their_own_headers(spark, tmp_path):
    (tmp_path / "t_1.csv").write_text("order_id,customer_id\n1,10\n")
    (tmp_path / "t_2.csv").write_text("customer_id,order_id,note\n20,2,x\n")
    rows = read_headed_csv(spark, f"{tmp_path}/*.csv").select("order_id", "customer_id", "note").collect()
    assert {tuple(r) for r in rows} == {("1", "10", None), ("2", "20", "x")}


def landing_copy(spark, tmp_path, broken: str, change):
    """The landing folder with one source table changed."""
    folder = data_dir()
    for name in os.listdir(folder):
        if name != f"{broken}.parquet":
            os.symlink(os.path.join(folder, name), tmp_path / name)
    change(spark.read.parquet(f"{folder}/{broken}.parquet")).write.parquet(f"{tmp_path}/{broken}.parquet")
    return str(tmp_path)


def test_reports_cover_a_source_that_lacks_a_column(spark, tmp_path):
    folder = landing_copy(spark, tmp_path, "ops_orders", lambda df: df.drop("currency_code"))
    rows = {r.table_name: r for r in catalog_runs.load_reconciliation(spark, folder).collect()}
    assert len(rows) == 6 and rows["orders"].rows_written == 0 and rows["orders"].source_rows > 0
    audit = {r.table_name: r for r in catalog_runs.load_audit(spark, folder).collect()}
    assert audit["orders"].error_type == "MissingColumnsError" and "currency_code" in audit["orders"].error_message
    assert audit["products"].error_type is None


def test_table_that_fails_midway_stops_the_run_and_keeps_loaded_tables(spark, tmp_path):
    folder = landing_copy(spark, tmp_path, "ops_orders", lambda df: df.union(df))
    rows = {r.table_name: r for r in catalog_runs.catalog_sync(spark, folder).collect()}
    assert {name: r.status for name, r in rows.items()} == {
        "customers": "loaded", "order_lines": "loaded", "order_status_history": "loaded", "orders": "failed",
        "products": "not_run"}


def test_sources_after_a_failed_one_keep_their_stored_marks(spark, tmp_path):
    folder = landing_copy(spark, tmp_path, "erp_fx_rates", lambda df: df.drop("rate"))
    rows = catalog_runs.warehouse_run(spark, folder).collect()
    assert all(r.watermark_before is not None and r.watermark_after == r.watermark_before for r in rows)


def test_instants_dates_and_overflows(spark):
    texts = [("2024-01-01T00:00:00Z",), ("2024-01-01T00:00:00Z\n",), ("2024-01-02T00:00:00+19:00",)]
    found = [r[0] for r in spark.createDataFrame(texts, "t string").select(parse_iso_instant(F.col("t"))).collect()]
    assert found == [dt.datetime(2024, 1, 1), None, dt.datetime(2024, 1, 1, 5)]
    dated = prices(spark, [(1, 2)]).withColumn("changed_at", F.col("changed_at").cast("date"))
    assert dated.select(mark_value(dated, PRICES)).first()[0] == dt.datetime(2024, 1, 2)
    text = spark.createDataFrame([("99999999999", "1", "2024-01-01"), ("x", "123456", "2024-01-02")],
                                 "item string, price string, changed_at string")
    counts = {(r.rule, r.column_name): r.violating_rows for r in violation_counts(text, PRICES).collect()}
    assert counts == {("out_of_range", "item"): 1, ("unparseable", "item"): 1, ("out_of_range", "price"): 1}
