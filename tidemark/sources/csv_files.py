"""Headed CSV files and export parts, read by header name.

CSV carries no types, so every column is read as text and bound to the
contract by header name (ignoring case and file column order), then cast to
the declared types.  An unquoted empty field is NULL and a quoted empty
string is empty text: Spark's reader would turn both into NULL, so quoted
empty strings are read as a private marker and turned back into ``""``.
Export parts follow ``<root>/YYYY/MM/DD/<table>/<job_id>/<table>_<n>.csv``;
the date, job and part number come from each row's file path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import fs

# Marker a quoted empty field is read as, before it becomes empty text.
QUOTED_EMPTY = "\u0001"

# <root>/YYYY/MM/DD/<table>/<job_id>/<file>: groups year, month, day, table, job.
EXPORT_PATH = r"/(\d{4})/(\d{2})/(\d{2})/([^/]+)/([^/]+)/[^/]+$"

# A numbered part file name, ``<table>_<n>.csv``: group n.
PART_NAME = r"_(\d+)\.csv$"


def read_headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the headed CSV file(s) at ``path`` as text, plus its file path.

    Files are read together with those of the same header, so columns may come
    in another order in each file; a column that a file lacks is null there.
    """
    by_header: dict[str, list[str]] = {}
    for file in fs.files(spark, path):
        by_header.setdefault(fs.first_line(spark, file), []).append(file)
    # Without any file, Spark's reader names the missing path.
    frames = [_read_same_header(spark, files) for files in by_header.values()] or [_read_same_header(spark, [path])]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _read_same_header(spark: SparkSession, paths: list[str]) -> DataFrame:
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("emptyValue", QUOTED_EMPTY)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .csv(paths)
    )
    text = [F.when(F.col(f"`{c}`") == QUOTED_EMPTY, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c)
            for c in raw.columns]
    return raw.select(*text, F.col("_metadata.file_path").alias("source_file"))


def export_date(path: Column) -> Column:
    return F.to_date(F.concat_ws("-", *[F.regexp_extract(path, EXPORT_PATH, i) for i in (1, 2, 3)]))


def export_job(path: Column) -> Column:
    return F.regexp_extract(path, EXPORT_PATH, 5)


def export_part(path: Column) -> Column:
    return F.regexp_extract(path, PART_NAME, 1).try_cast("int")


def export_folder(path: Column) -> Column:
    """``YYYY/MM/DD/<table>`` of an export part's path."""
    return F.concat_ws("/", *[F.regexp_extract(path, EXPORT_PATH, i) for i in (1, 2, 3, 4)])


def read_export_job(spark: SparkSession, root: str, table: str, job_id: str, date_path: str = "*/*/*") -> DataFrame:
    """All numbered parts of one export job as one table, with date, job and part."""
    parts = read_headed_csv(spark, f"{root.rstrip('/')}/{date_path}/{table}/{job_id}/*.csv")
    path = F.col("source_file")
    return parts.withColumn("export_date", export_date(path)).withColumn(
        "job_id", export_job(path)).withColumn("part_number", export_part(path))
