"""Write a delta as headed CSV parts in the dated export layout.

Layout: ``<root>/YYYY/MM/DD/<table>/<job_id>/``, the date folders from the
run date and the table folder the table name in lower case with spaces as
underscores.  Spark names the part files.  NULL is written as an unquoted
empty field and empty text as a quoted empty string, so the two stay apart;
leading and trailing blanks are kept; timestamps keep their microseconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from tidemark.functions.timestamps import to_datetime


def export_path(root: str, table: str, run_time: str | dt.datetime, job_id: str) -> str:
    day = to_datetime(run_time)
    clean = table.lower().replace(" ", "_")
    return f"{root.rstrip('/')}/{day:%Y/%m/%d}/{clean}/{job_id}"


def write_csv_parts(df: DataFrame, path: str) -> None:
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
