"""Stage API records from landed pages read as a stream.

Pages arrive as Parquet files in any order and possibly more than once.  One
run reads everything available (``trigger(availableNow=True)``) and stops:

* a page counts once per ``(request_id, page_number)``: the stream's
  ``dropDuplicates`` keeps the page keys seen so far in its state store, so a
  copy arriving in a later file or a later run is dropped too;
* every record of every kept page is exploded, and records whose mark is
  past the run's fixed mark are cast to the contract and stamped;
* rows go to a Parquet staging folder through the file sink, whose commit
  log makes a restarted run write each batch exactly once.

The state holds one small key per page; for large page counts use the
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.catalog import TableContract
from tidemark.operators.projection import extract
from tidemark.sources.api_pages import records_only
from tidemark.streaming.loads import read_landed
from tidemark.streaming.runs import StreamRun, finish_run, start_run


def stage_pages(spark: SparkSession, contract: TableContract, pages_folder: str, staging: str,
                mark: str | dt.datetime, run_time: str | dt.datetime, checkpoint: str | None = None,
                max_files_per_trigger: int | None = None) -> StreamRun:
    """Stage the records past ``mark`` from every page file available; then stop.

    ``mark`` is fixed for the run: a restart with the same checkpoint
    reuses the mark and run time recorded when the stopped run first started.
    """
    checkpoint = checkpoint or f"{staging.rstrip('/')}.checkpoint"
    run = start_run(spark, checkpoint, run_time, lambda: mark)
    records = records_only(read_landed(spark, pages_folder, max_files_per_trigger))
    query = (
        extract(records, contract, run.mark, run.run_time)
        .writeStream.format("parquet")
        .option("path", staging)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    finish_run(spark, run)
    return run


def read_staged(spark: SparkSession, staging: str) -> DataFrame:
    """The committed rows of a staging folder (the sink's log lists its files)."""
    return spark.read.parquet(staging)
