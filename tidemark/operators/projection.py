"""Contract projection, casts, the run stamp and the mark filter.

Source columns bind to declared names ignoring case (sources and contracts do
not agree on case) and are output under the declared names, in declared order;
undeclared columns, including a stale upstream run stamp, are dropped.  These
are plain ``select`` / ``where`` expressions, so Catalyst prunes the scan to the
declared columns and pushes the mark comparison into the Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from tidemark.catalog import RUN_STAMP, TableContract
from tidemark.functions.timestamps import ntz, parse_iso_instant
from tidemark.functions.types import cast_to


class MissingColumnsError(ValueError):
    """The source lacks declared columns; nothing may be loaded."""

    def __init__(self, table: str, missing: list[str]):
        super().__init__(f"{table} lacks declared columns {missing}")
        self.table = table
        self.missing = missing


def live_names(df: DataFrame) -> dict[str, str]:
    """Lower-case name to stored name of each live column."""
    return {f.name.lower(): f.name for f in df.schema.fields}


def missing_columns(df: DataFrame, contract: TableContract) -> list[str]:
    live = live_names(df)
    return sorted(n for n in contract.column_names if n.lower() not in live)


def source_column(df: DataFrame, name: str) -> Column:
    """The live column bound to a declared name, ignoring case."""
    live = live_names(df)
    if name.lower() not in live:
        raise MissingColumnsError("source", [name])
    return df[live[name.lower()]]


def source_type(df: DataFrame, name: str) -> T.DataType:
    live = live_names(df)
    return df.schema[live[name.lower()]].dataType


def project(df: DataFrame, contract: TableContract) -> DataFrame:
    """Declared columns in declared order, stored types kept."""
    missing = missing_columns(df, contract)
    if missing:
        raise MissingColumnsError(contract.qualified_name, missing)
    return df.select(*[source_column(df, n).alias(n) for n in contract.column_names])


def cast_columns(df: DataFrame, contract: TableContract) -> list[Column]:
    """Each declared column cast to its declared type (null if it does not fit)."""
    return [cast_to(source_column(df, c.name), c.declared).alias(c.name) for c in contract.columns]


def cast(df: DataFrame, contract: TableContract) -> DataFrame:
    """Declared columns in declared order, cast to declared types."""
    missing = missing_columns(df, contract)
    if missing:
        raise MissingColumnsError(contract.qualified_name, missing)
    return df.select(*cast_columns(df, contract))


def with_run_stamp(df: DataFrame, run_time: str | dt.datetime) -> DataFrame:
    """Append the constant run stamp as the last column (replacing any)."""
    return df.drop(RUN_STAMP).withColumn(RUN_STAMP, ntz(run_time))


def mark_value(df: DataFrame, contract: TableContract) -> Column:
    """The comparable mark of each row.

    Timestamp marks compare as stored, dates as their midnight.  A mark stored as text is read by its
    declared type: declared text (API dates) as an ISO 8601 instant with
    offset, converted to UTC; declared timestamp (a CSV column) as a plain
    timestamp.  Text that does not parse is null, so it never passes a filter.
    """
    column = source_column(df, contract.marking_column)
    data_type = source_type(df, contract.marking_column)
    if isinstance(data_type, T.StringType):
        if contract.mark.declared.is_text:
            return parse_iso_instant(column)
        return column.try_cast("timestamp_ntz")
    if isinstance(data_type, (T.TimestampType, T.DateType)):
        return column.cast("timestamp_ntz")
    return column


def past_mark(df: DataFrame, contract: TableContract, mark: str | dt.datetime) -> DataFrame:
    """Rows whose mark is strictly above ``mark``; null marks never pass.

    When the contract names a mark-date column the source has, rows dated
    before the mark's day are also filtered out on that column, which prunes
    date partitions (the mark filter alone decides which rows pass).
    """
    rows = df.where(mark_value(df, contract) > ntz(mark))
    date_column = contract.mark_date_column
    if date_column and date_column.lower() in live_names(df):
        rows = rows.where(source_column(df, date_column) >= ntz(mark).cast("date"))
    return rows


def extract(df: DataFrame, contract: TableContract, mark: str | dt.datetime | None,
            run_time: str | dt.datetime) -> DataFrame:
    """The delta of a load: rows past the mark, cast, then stamped."""
    rows = df if mark is None else past_mark(df, contract, mark)
    return with_run_stamp(cast(rows, contract), run_time)
