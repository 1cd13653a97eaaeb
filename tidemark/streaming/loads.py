"""Catch up a table from its rows arriving as files, with Structured Streaming.

One run reads every file available in the landing folder
(``trigger(availableNow=True)``), in as many micro-batches as the source
limits ask for, and stops.  Each micro-batch is one all-or-nothing load of
the rows past the run's fixed mark (see :mod:`tidemark.streaming.runs`),
published under a load id derived from the batch id; a replayed batch finds
its load published and is skipped, so a restart neither loses nor repeats
rows.  A rejected batch stops the stream with an error.  When the run ends,
the published batches are folded into the stored state, which moves the mark
to the greatest mark in the target.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.catalog import TableContract
from tidemark.plans.load import load_table, recover_published_loads, starting_mark
from tidemark.sinks.warehouse import Warehouse
from tidemark.streaming.runs import StreamRun, finish_run, start_run


class BatchRejected(RuntimeError):
    """A micro-batch broke the table's contract; the stream stops."""


def read_landed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of a landing folder as a stream, with the files' own schema."""
    schema = spark.read.parquet(folder).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def batch_loader(warehouse: Warehouse, contract: TableContract, run: StreamRun):
    """The ``foreachBatch`` function: load one micro-batch past the run's mark, stamped with the run's own time."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        result = load_table(warehouse, contract, batch, run.run_time, mark=run.mark, store_state=False,
                            load_id=run.load_id(batch_id))
        if result.status == "failed":
            raise BatchRejected(f"{contract.qualified_name} batch {batch_id}: {result.error_message}")

    return load_batch


def stream_load(warehouse: Warehouse, contract: TableContract, folder: str, run_time: str | dt.datetime,
                checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> StreamRun:
    """Load everything available in ``folder`` past the run's fixed mark, then stop.

    ``checkpoint`` keeps the stream's progress; restarting with the same
    checkpoint resumes a stopped run with its own mark.  By default the checkpoint lives
    in the warehouse, one per table.
    """
    spark = warehouse.spark
    checkpoint = checkpoint or f"{warehouse.target_path(contract)}/_streams/checkpoint"
    warehouse.create_target(contract)
    run = start_run(spark, checkpoint, run_time, lambda: starting_mark(warehouse, contract, run_time))
    query = (
        read_landed(spark, folder, max_files_per_trigger)
        .writeStream.foreachBatch(batch_loader(warehouse, contract, run))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    recover_published_loads(warehouse, contract)
    finish_run(spark, run)
    return run
