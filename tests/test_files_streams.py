import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck, rows_of
from tidemark.catalog import DeclaredColumn, TableContract
from tidemark.jobs.common import RUN_TIME, Landing
from tidemark.jobs.extracts import STATUS_HISTORY_DELTA_SQL
from tidemark.jobs.files import export_delta, read_exported
from tidemark.operators.projection import with_run_stamp
from tidemark.session import new_workspace
from tidemark.streaming.loads import stream_load

NOTES = TableContract(
    "test", "notes",
    (
        DeclaredColumn("note_id", 1, "BIGINT", "no", 1),
        DeclaredColumn("body", 2, "VARCHAR(100)", "yes"),
        DeclaredColumn("amount", 3, "NUMERIC(12,2)", "yes"),
        DeclaredColumn("flag", 4, "BOOLEAN", "yes"),
        DeclaredColumn("written_at", 5, "TIMESTAMP", "no"),
    ),
    "written_at",
)


def test_csv_parts_keep_every_value(spark):
    # Made-up notes with the characters CSV must quote, plus empty text and nulls.
    at = dt.datetime(2024, 5, 1, 0, 0, 0, 1)
    rows = [
        (1, "plain", Decimal("12.34"), True, at),
        (2, "comma, inside", Decimal("-0.01"), False, at),
        (3, 'say "hi"', None, None, at),
        (4, "two\nlines", Decimal("9999999999.99"), True, at),
        (5, "", Decimal("0.00"), False, at),
        (6, None, Decimal("1.00"), True, at),
        (7, "  padded  ", Decimal("2.50"), True, at),
        (8, "é—ü 字", Decimal("3.00"), False, at),
    ]
    frame = spark.createDataFrame(rows, "note_id bigint, body string, amount decimal(12,2), flag boolean, "
                                        "written_at timestamp_ntz")
    delta = with_run_stamp(frame, RUN_TIME)
    folder = export_delta(delta.repartition(3), f"{new_workspace(spark, 'csv-test')}/exports", "My Notes", RUN_TIME)
    assert folder.split("/exports/")[1].startswith("2024/07/02/my_notes/")
    back = read_exported(spark, folder, NOTES)
    assert rows_of([tuple(r)[:-1] for r in back.collect()]) == rows_of([tuple(r) for r in delta.collect()])
    assert {r.folder for r in back.select("folder").collect()} == {"2024/07/02/my_notes"}


def test_stream_load_resumes_without_loss_or_repeats(spark):
    folder = data_dir("0.001")
    landing = Landing(spark, folder)
    contract = landing.contract("ops", "order_status_history")
    rows = landing.sources.read_file("ops_order_status_history")
    first, second = rows.randomSplit([0.5, 0.5], seed=3)
    scratch = new_workspace(spark, "stream-test")
    files, checkpoint = f"{scratch}/files", f"{scratch}/checkpoint"
    warehouse = landing.warehouse("stream-test")

    first.repartition(3, F.rand(1)).write.parquet(files)
    stream_load(warehouse, contract, files, RUN_TIME, checkpoint=checkpoint, max_files_per_trigger=1)
    second.repartition(3, F.rand(2)).write.mode("append").parquet(files)
    stream_load(warehouse, contract, files, RUN_TIME, checkpoint=checkpoint, max_files_per_trigger=1)

    # Forget that the last batch finished, as if the run stopped right after publishing it.
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    stream_load(warehouse, contract, files, RUN_TIME, checkpoint=checkpoint, max_files_per_trigger=1)

    target = warehouse.read_target(contract)
    assert_same(target, duck(folder), STATUS_HISTORY_DELTA_SQL)
    state = warehouse.stored_state(contract)
    assert state["highest_watermark"] == target.agg(F.max("recorded_at")).first()[0]
