"""Constraint report over every catalog table's pending delta."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import Landing
from tidemark.jobs.counts import catalog_marks
from tidemark.operators.constraints import violation_counts
from tidemark.operators.projection import past_mark, project


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each contract rule, per table and column, in each pending delta.

    The delta of a table is its rows strictly past its own stored mark (the
    epoch if none).  Rules: ``not_null``, ``too_long``, ``out_of_range``,
    ``unparseable`` and ``duplicate_key`` (every row sharing a repeated key,
    column null).  Rules nobody breaks are absent.
    """
    landing = Landing(spark, data_dir)
    marks = catalog_marks(landing)
    frames = []
    for c in landing.sources.existing(landing.catalog):
        rows = landing.read(c, [column.name for column in c.columns])
        delta = project(past_mark(rows, c, marks[(c.source_system, c.table_name)]), c)
        frames.append(
            violation_counts(delta, c).select(
                F.lit(c.source_system).alias("source_system"), F.lit(c.table_name).alias("table_name"),
                "rule", "column_name", "violating_rows")
        )
    return reduce(lambda a, b: a.unionByName(b), frames)
