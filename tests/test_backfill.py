import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from tidemark.functions.timestamps import ntz
from tidemark.jobs.common import Landing
from tidemark.plans.backfill import backfill

RUN_1 = "2024-07-02 02:00:00"
RUN_2 = "2024-07-03 02:00:00"


def lines(spark):
    landing = Landing(spark, data_dir("0.001"))
    contract = landing.contract("ops", "order_lines")
    return landing, contract, landing.read(contract)


def test_backfill_resumes_where_it_stopped(spark):
    landing, contract, source = lines(spark)
    warehouse = landing.warehouse("backfill-resume", with_state=False)
    cut = dt.datetime(2024, 3, 1)
    first = backfill(warehouse, contract, source.where(F.col("created_at") <= ntz(cut)), RUN_1)
    assert first and all(r.status == "loaded" for r in first)
    second = backfill(warehouse, contract, source, RUN_2)
    assert all(r.status == "loaded" for r in second)
    target = warehouse.read_target(contract)
    assert target.count() == source.count() == target.select("order_line_id").distinct().count()
    stamps = {(r.before, r.dw_run_timestamp) for r in target.select(
        (F.col("created_at") <= ntz(cut)).alias("before"), "dw_run_timestamp").distinct().collect()}
    assert stamps == {(True, dt.datetime(2024, 7, 2, 2)), (False, dt.datetime(2024, 7, 3, 2))}
    assert warehouse.stored_state(contract)["highest_watermark"] == target.agg(F.max("created_at")).first()[0]


def test_backfill_stops_at_the_first_bad_slice(spark):
    landing, contract, source = lines(spark)
    warehouse = landing.warehouse("backfill-bad", with_state=False)
    days = sorted({r[0] for r in source.select(F.to_date("created_at")).distinct().collect()})
    bad_day = days[len(days) // 2]
    # Made-up fault for the test: one day's lines lose their required quantity.
    broken = source.withColumn(
        "quantity", F.when(F.to_date("created_at") == F.lit(bad_day), F.lit(None)).otherwise(F.col("quantity")))
    results = backfill(warehouse, contract, broken, RUN_1)
    assert [r.status for r in results[:-1]] == ["loaded"] * (len(results) - 1)
    assert results[-1].status == "failed" and "not_null:quantity" in results[-1].violations
    target = warehouse.read_target(contract)
    assert target.where(F.to_date("created_at") >= F.lit(bad_day)).count() == 0
    assert target.count() == source.where(F.to_date("created_at") < F.lit(bad_day)).count()
    assert warehouse.stored_state(contract)["highest_watermark"] == results[-2].watermark_after


def test_backfill_with_a_repeated_key_loads_until_the_repeat(spark):
    landing, contract, source = lines(spark)
    warehouse = landing.warehouse("backfill-repeat", with_state=False)
    last = source.orderBy(F.col("created_at").desc()).limit(1)
    # Made-up fault for the test: the newest line arrives again a day later.
    again = last.withColumn("created_at", F.col("created_at") + F.expr("INTERVAL 1 DAY"))
    results = backfill(warehouse, contract, source.unionByName(again), RUN_1)
    assert results[-1].status == "failed"
    assert all(r.status == "loaded" for r in results[:-1])
    assert rows_of(warehouse.read_target(contract).select("order_line_id").collect()) == rows_of(
        source.select("order_line_id").collect())


def test_backfill_reads_its_source_once(spark):
    landing, contract, source = lines(spark)
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    warehouse = landing.warehouse("backfill-once", with_state=False)
    backfill(warehouse, contract, source.mapInArrow(counted, source.schema), RUN_1)
    assert reads.value == source.count() == warehouse.read_target(contract).count()
