"""Relational sources and targets through JDBC.

Reads push the mark filter and the declared columns into the database: the
delta is split into mark ranges, one per partition, each sent as its own
``WHERE`` clause, so every row is read exactly once however the read is
split.  Timestamps are read without zone (``preferTimestampNTZ``) so no
session zone shifts them.  Writes append by explicit column names; a JDBC
target commits per write partition, so a failed write can leave part of the
rows (unlike the warehouse's all-or-nothing publish).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.catalog import TableContract
from tidemark.functions.timestamps import to_datetime


def quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def ts_literal(value: dt.datetime) -> str:
    return "{ts '" + value.strftime("%Y-%m-%d %H:%M:%S.%f") + "'}"


def mark_ranges(low: dt.datetime, high: dt.datetime | None, parts: int, column: str) -> list[str]:
    """WHERE clauses splitting ``(low, +inf)`` into ``parts`` ranges by the mark."""
    col = quote(column)
    if high is None or high <= low or parts <= 1:
        return [f"{col} > {ts_literal(low)}"]
    step = (high - low) / parts
    bounds = [low + step * i for i in range(parts)] + [None]
    clauses = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        clause = f"{col} > {ts_literal(lo)}"
        if hi is not None:
            clause += f" AND {col} <= {ts_literal(hi)}"
        clauses.append(clause)
    return clauses


def read_delta(spark: SparkSession, url: str, table: str, contract: TableContract, mark: str | dt.datetime,
               parts: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Declared columns of the rows past ``mark``, filtered inside the database."""
    props = {"preferTimestampNTZ": "true", "fetchsize": "10000", **(properties or {})}
    w = to_datetime(mark)
    mark_col = quote(contract.mark.name)
    top = (
        spark.read.format("jdbc").option("url", url).options(**props)
        .option("query", f"SELECT MAX({mark_col}) AS top FROM {table} WHERE {mark_col} > {ts_literal(w)}")
        .load().first()[0]
    )
    columns = ", ".join(quote(c) for c in contract.column_names)
    subquery = f"(SELECT {columns} FROM {table}) delta_rows"
    predicates = mark_ranges(w, top, parts, contract.mark.name)
    return spark.read.jdbc(url, subquery, predicates=predicates, properties=props)


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000) -> None:
    """Append rows by column name into an existing or new table."""
    (
        df.write.format("jdbc").option("url", url).option("dbtable", table)
        .option("batchsize", batch_size).options(**(properties or {})).mode("append").save()
    )


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props).load()
