"""Stored load state: the watermark log and the state merged from it.

State is an append-only log.  Each row names a table by ``(source_system,
table_name)`` (one table name may exist in several sources, each with its own
mark), its schema and marking column, a mark and the run that wrote it.  The
state of a table is the log folded per key:

* ``highest_watermark``: greatest non-null mark, so a later run with a lower
  mark never lowers it and a null never wins;
* ``dw_run_timestamp``: greatest run stamp, raised independently of the mark;
* ``schema_name`` and ``marking_column``: from the key's earliest row.

Upserting is appending candidate rows and folding again, so no row is ever
updated in place and a repeated row changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timestamps import EPOCH, ntz

STATE_KEY = ["source_system", "table_name"]
STATE_COLUMNS = [
    "source_system",
    "table_name",
    "schema_name",
    "marking_column",
    "highest_watermark",
    "dw_run_timestamp",
]
LOG_SCHEMA = (
    "source_system string, table_name string, schema_name string, marking_column string, "
    "highest_watermark timestamp_ntz, dw_run_timestamp timestamp_ntz, load_id string"
)


def normalise_log(log: DataFrame) -> DataFrame:
    """Log rows with the log columns, adding an empty ``load_id`` if absent."""
    load_id = F.col("load_id") if "load_id" in log.columns else F.lit(None).cast("string")
    return log.select(
        *[F.col(c) for c in STATE_COLUMNS[:4]],
        F.col("highest_watermark").cast("timestamp_ntz").alias("highest_watermark"),
        F.col("dw_run_timestamp").cast("timestamp_ntz").alias("dw_run_timestamp"),
        load_id.alias("load_id"),
    )


def merged_state(log: DataFrame) -> DataFrame:
    """One row per ``(source_system, table_name)`` present in the log."""
    return log.groupBy(*STATE_KEY).agg(
        F.min_by("schema_name", "dw_run_timestamp").alias("schema_name"),
        F.min_by("marking_column", "dw_run_timestamp").alias("marking_column"),
        F.max("highest_watermark").alias("highest_watermark"),
        F.max("dw_run_timestamp").alias("dw_run_timestamp"),
    ).select(*STATE_COLUMNS)


def marks_or_epoch(keys: DataFrame, log: DataFrame, run_time: str | dt.datetime) -> DataFrame:
    """Every key of ``keys`` with a mark: its stored one, or the epoch default.

    A key with a non-null stored mark keeps its greatest mark and greatest run
    stamp over those rows (``is_default`` false); any other key starts at the
    epoch, stamped with this run (``is_default`` true).  ``keys`` is the small
    per-table catalog frame, so the join is broadcast.
    """
    stored = (
        log.where(F.col("highest_watermark").isNotNull())
        .groupBy(*STATE_KEY)
        .agg(F.max("highest_watermark").alias("stored_mark"), F.max("dw_run_timestamp").alias("stored_run"))
    )
    joined = keys.join(stored, STATE_KEY, "left")
    found = F.col("stored_mark").isNotNull()
    return joined.select(
        "source_system",
        "table_name",
        F.col("source_system").alias("schema_name"),
        "marking_column",
        F.when(found, F.col("stored_mark")).otherwise(ntz(EPOCH)).alias("highest_watermark"),
        F.when(found, F.col("stored_run")).otherwise(ntz(run_time)).alias("dw_run_timestamp"),
        (~found).alias("is_default"),
    )


def history(log: DataFrame) -> DataFrame:
    """Every log row with its run number per table (dense rank of run stamp)."""
    by_table = Window.partitionBy(*STATE_KEY).orderBy("dw_run_timestamp")
    return log.select(*STATE_COLUMNS, F.dense_rank().over(by_table).cast("int").alias("run_number"))


def candidate_rows(spark: SparkSession, candidates: list[tuple], catalog_marks: DataFrame,
                   run_time: str | dt.datetime) -> DataFrame:
    """Candidate state rows ``(source, table, mark-or-None)`` stamped with a run.

    New keys take ``schema_name`` = source and the catalog's marking column;
    for stored keys those descriptive values are ignored by the fold, which
    keeps the key's first row.
    """
    frame = spark.createDataFrame(
        [(s, t, None if m is None else str(m)) for s, t, m in candidates],
        "source_system string, table_name string, mark string",
    )
    return frame.join(F.broadcast(catalog_marks), STATE_KEY, "left").select(
        "source_system",
        "table_name",
        F.col("source_system").alias("schema_name"),
        "marking_column",
        F.col("mark").cast("timestamp_ntz").alias("highest_watermark"),
        ntz(run_time).alias("dw_run_timestamp"),
        F.lit(None).cast("string").alias("load_id"),
    )
