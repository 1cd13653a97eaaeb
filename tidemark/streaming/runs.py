"""The fixed start of a streaming catch-up run, kept beside its checkpoint.

A catch-up run reads everything available as a stream and stops.  Its mark
is fixed when the run first starts and must not move between micro-batches
(files arrive in any order), nor when a stopped run is restarted.  So the
first start records its run time, mark and a run key in
``<checkpoint>/_run.json``; until the run has finished, every later start
reads them back, whatever its own run time.  Micro-batch ``n`` of the
run publishes as load ``<run key>-<n>``, so a batch replayed after a restart
finds its load already published and adds nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tidemark import fs
from tidemark.functions.timestamps import to_datetime


@dataclass(frozen=True)
class StreamRun:
    checkpoint: str
    run_key: str
    mark: dt.datetime
    run_time: str

    def load_id(self, batch_id: int) -> str:
        return f"{self.run_key}-{batch_id:08d}"


def _record(spark: SparkSession, run: StreamRun, finished: bool) -> None:
    fs.mkdirs(spark, run.checkpoint)
    fs.write_text(spark, f"{run.checkpoint}/_run.json", json.dumps({
        "run_time": run.run_time, "run_key": run.run_key, "mark": run.mark.isoformat(sep=" "), "finished": finished}))


def start_run(spark: SparkSession, checkpoint: str, run_time: str | dt.datetime,
              mark: Callable[[], str | dt.datetime]) -> StreamRun:
    """The unfinished run recorded at ``checkpoint``, or a new one from ``mark()``.

    A run that stopped is resumed with its own mark and key, also by a later
    night's start: the files it had not read yet may hold rows below the marks
    it already loaded.  A repeated start with a finished run's time belongs to
    that run too.  ``mark`` is only called for a new run.
    """
    checkpoint = checkpoint.rstrip("/")
    stamp = to_datetime(run_time).isoformat(sep=" ")
    text = fs.read_text(spark, f"{checkpoint}/_run.json")
    if text:
        saved = json.loads(text)
        if not saved.get("finished") or saved["run_time"] == stamp:
            return StreamRun(checkpoint, saved["run_key"], to_datetime(saved["mark"]), saved["run_time"])
    run = StreamRun(checkpoint, uuid.uuid4().hex[:12], to_datetime(mark()), stamp)
    _record(spark, run, finished=False)
    return run


def finish_run(spark: SparkSession, run: StreamRun) -> None:
    """Record that everything available to the run was processed."""
    _record(spark, run, finished=True)
