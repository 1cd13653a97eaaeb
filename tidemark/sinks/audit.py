"""Load audit records: one JSON record per load attempt, appended to a folder.

Record: ``timestamp`` (when written), ``partition_id`` (the load id),
``status``, ``destination_uri`` (the target's location), ``metrics``
(records received, rejected, written) and ``error`` (type and message, null on
success).  Counts come from the rows the load actually wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.load import LoadResult

AUDIT_SCHEMA = (
    "timestamp timestamp_ntz, table_name string, partition_id string, status string, destination_uri string, "
    "metrics struct<records_received:bigint,records_rejected:bigint,records_written:bigint>, "
    "error struct<type:string,message:string>"
)

AUDIT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def audit_row(result: LoadResult, written_at: dt.datetime | None = None) -> tuple:
    error = None if result.error_type is None else (result.error_type, result.error_message)
    return (
        written_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
        result.table_name,
        result.load_id or uuid.uuid4().hex,
        result.status,
        result.destination_uri,
        (result.records_received, result.records_rejected, result.records_written),
        error,
    )


def write_audit(spark: SparkSession, folder: str, results: list[LoadResult]) -> None:
    """Append one audit record per load attempt."""
    frame = spark.createDataFrame([audit_row(r) for r in results], AUDIT_SCHEMA)
    frame.coalesce(1).write.mode("append").option("timestampNTZFormat", AUDIT_TIME_FORMAT).json(folder)


def read_audit(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).option("timestampNTZFormat", AUDIT_TIME_FORMAT).json(folder)
