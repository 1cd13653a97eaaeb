"""File and database connectors around a load: CSV exports and parts, JDBC.

A delta can leave the warehouse as headed CSV parts in a dated folder layout
and come back in the same way: CSV files are bound to the contract by header
name and cast to the declared types, so a round trip changes no value.  Each
function takes the landed input it works on (a CSV path, an export root, a
JDBC URL) and does the load work itself.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog import RUN_STAMP, TableContract
from tidemark.functions.timestamps import EPOCH
from tidemark.jobs.common import RUN_TIME, Landing
from tidemark.jobs.extracts import ORDERS_DELTA_SQL
from tidemark.operators.projection import cast, cast_columns, extract, with_run_stamp
from tidemark.plans.load import LoadResult, load_table, starting_mark
from tidemark.session import new_workspace
from tidemark.sinks.csv_parts import export_path, write_csv_parts
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources import jdbc
from tidemark.sources.csv_files import export_folder, read_export_job, read_headed_csv


def export_delta(delta: DataFrame, root: str, table: str, run_time: str | dt.datetime,
                 job_id: str | None = None) -> str:
    """Write a delta as headed CSV parts under the dated export layout; returns the folder."""
    folder = export_path(root, table, run_time, job_id or uuid.uuid4().hex[:12])
    write_csv_parts(delta, folder)
    return folder


def read_exported(spark: SparkSession, folder: str, contract: TableContract) -> DataFrame:
    """The parts of one export folder read back by header and cast to the contract.

    Columns: the declared columns, the run stamp, and ``folder``
    (``YYYY/MM/DD/<table>`` from each row's file path).
    """
    parts = read_headed_csv(spark, f"{folder.rstrip('/')}/*.csv")
    return parts.select(
        *cast_columns(parts, contract),
        parts[RUN_STAMP].try_cast("timestamp_ntz").alias(RUN_STAMP),
        export_folder(F.col("source_file")).alias("folder"),
    )


def csv_export(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Write the ops.orders delta as dated headed CSV parts and read it back unchanged."""
    landing = Landing(spark, data_dir)
    contract = landing.contract("ops", "orders")
    delta = extract(landing.read(contract), contract, landing.stored_mark("ops", "orders"), run_time)
    folder = export_delta(delta, f"{new_workspace(spark, 'csv_export')}/exports", contract.table_name, run_time)
    return read_exported(spark, folder, contract)


CSV_EXPORT_SQL = f"SELECT *, '2024/07/02/orders' AS folder FROM ({ORDERS_DELTA_SQL})"


def load_csv_snapshot(warehouse: Warehouse, contract: TableContract, csv_path: str,
                      run_time: str | dt.datetime) -> LoadResult:
    """Append every row of headed CSV file(s) to the table's target, bound by header.

    A snapshot: no mark filter, but the contract's checks still apply, and the
    mark is stored from the loaded rows.
    """
    rows = read_headed_csv(warehouse.spark, csv_path)
    return load_table(warehouse, contract, rows, run_time, mark=EPOCH, whole=True)


def ingest_export_parts(spark: SparkSession, root: str, contract: TableContract, job_id: str) -> DataFrame:
    """Every part of one export job as one table: cast records, export date, job and part."""
    parts = read_export_job(spark, root, contract.table_name, job_id)
    return parts.select(*cast_columns(parts, contract), "export_date", "job_id", "part_number")


def load_export_parts(warehouse: Warehouse, contract: TableContract, root: str, job_id: str,
                      run_time: str | dt.datetime) -> LoadResult:
    """Load the rows of one export job past the stored mark into the table's target."""
    parts = read_export_job(warehouse.spark, root, contract.table_name, job_id)
    return load_table(warehouse, contract, parts, run_time)


def jdbc_delta(spark: SparkSession, url: str, table: str, contract: TableContract, mark,
               run_time: str | dt.datetime, parts: int = 8) -> DataFrame:
    """The delta read from a database (filter and columns pushed down), cast and stamped."""
    rows = jdbc.read_delta(spark, url, table, contract, mark, parts)
    return with_run_stamp(cast(rows, contract), run_time)


def load_from_jdbc(warehouse: Warehouse, contract: TableContract, url: str, table: str,
                   run_time: str | dt.datetime, parts: int = 8) -> LoadResult:
    """Load a table's delta from a database into the warehouse target."""
    w = starting_mark(warehouse, contract, run_time)
    rows = jdbc.read_delta(warehouse.spark, url, table, contract, w, parts)
    return load_table(warehouse, contract, rows, run_time, mark=w, mark_is_stored=True)


def append_delta_to_jdbc(delta: DataFrame, url: str, table: str) -> DataFrame:
    """Append a stamped delta into a database table by column names; read the table back."""
    jdbc.append_rows(delta, url, table)
    return jdbc.read_table(delta.sparkSession, url, table)
