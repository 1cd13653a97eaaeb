"""Tables of sums that each run adds to.

A run never rewrites the table.  It writes the sums of the source rows that no
earlier run counted, for the keys that such rows touch, in a folder of its own::

    <root>/run=00000001/*.parquet     keys, sums and the run's stamp
    <root>/run=00000001/_counted.json up to where each source was counted
    <root>/_staging/<id>/             a run that is not finished (ignored by readers)

Readers add up the runs.  A run's rows and its marks appear by one rename, so a run
that stops half way leaves the table as it was, and the next one starts from there.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import fs
from tidemark.catalog import RUN_STAMP
from tidemark.functions.timestamps import ntz

RUN = "run"


class SummedTable:
    """A table with the key columns ``keys`` and the summed columns ``sums``, each with its type."""

    def __init__(self, spark: SparkSession, root: str, keys: dict[str, str], sums: dict[str, str]):
        self.spark, self.root, self.keys, self.sums = spark, root.rstrip("/"), keys, sums

    def runs(self) -> list[str]:
        return [name for name in fs.list_names(self.spark, self.root) if name.startswith(f"{RUN}=")]

    def counted(self) -> dict[str, str]:
        """Up to where each source was counted; empty before the first run."""
        runs = self.runs()
        return json.loads(fs.read_text(self.spark, f"{self.root}/{runs[-1]}/_counted.json")) if runs else {}

    def increments(self) -> DataFrame:
        """What each run added."""
        schema = ", ".join(f"{name} {kind}" for name, kind in [*self.keys.items(), *self.sums.items(), (RUN_STAMP, "timestamp_ntz"), (RUN, "int")])
        return self.spark.read.schema(schema).parquet(self.root) if self.runs() else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """The table: one row per key, stamped by the last run that changed it."""
        return self.increments().groupBy(*self.keys).agg(
            *[F.sum(name).cast(kind).alias(name) for name, kind in self.sums.items()], F.max(RUN_STAMP).alias(RUN_STAMP))

    def add(self, rows: DataFrame, counted: dict[str, str], run_time: str | dt.datetime,
            before_publish: Callable[[], None] | None = None) -> bool:
        """Add the sums of source rows that were not counted yet; returns whether there were any.

        ``before_publish`` is called when everything is written but does not count yet.
        """
        number = len(self.runs()) + 1
        staging = f"{self.root}/_staging/{uuid.uuid4().hex}"
        rows.groupBy(*self.keys).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in self.sums.items()]).withColumn(
            RUN_STAMP, ntz(run_time)).write.parquet(staging)
        if self.spark.read.parquet(staging).isEmpty():
            fs.delete_own(self.spark, staging)
            return False
        fs.write_text(self.spark, f"{staging}/_counted.json", json.dumps(counted))
        if before_publish:
            before_publish()
        fs.rename(self.spark, staging, f"{self.root}/{RUN}={number:08d}")
        return True
