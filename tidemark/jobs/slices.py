"""Slices of pending rows for parallel reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import Landing
from tidemark.operators.projection import mark_value, past_mark
from tidemark.operators.ranges import balanced_ends, count_by_range


def balanced_slices(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Cut the pending ops.order_lines rows into at most ``n`` time slices of nearly equal row count.

    A slice excludes its start and includes its end.  Unlike equal time spans, a burst
    of rows is spread over several slices.
    """
    landing = Landing(spark, data_dir)
    contract = landing.contract("ops", "order_lines")
    start = landing.stored_mark("ops", "order_lines")
    pending = past_mark(landing.read(contract), contract, start)
    marks = pending.select(mark_value(pending, contract).alias("mark"))
    ends = balanced_ends(marks, "mark", n)
    bounds = spark.createDataFrame(
        [(k, low, high) for k, (low, high) in enumerate(zip([start, *ends], ends))],
        "slice_number int, partition_start timestamp_ntz, partition_end timestamp_ntz")
    return bounds.join(count_by_range(marks, "mark", ends), "slice_number").select(
        "slice_number", F.lit(contract.table_name).alias("object_name"), F.lit(contract.marking_column).alias("partition_field"),
        "partition_start", "partition_end", F.col("rows").alias("expected_records"))
