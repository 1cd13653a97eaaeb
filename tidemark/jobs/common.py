"""Shared pieces of the ready-made jobs.

Every job takes ``(spark, data_dir)``: ``data_dir`` is a landing folder with
the catalog (``catalog_columns``), the stored state (``watermark_log``) and the
source tables (``S_T`` for table ``S.T``).  Run time and other settings are
keyword arguments; their defaults reproduce the nightly run of 2024-07-02.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog import Catalog, TableContract
from tidemark.functions.timestamps import EPOCH, to_datetime
from tidemark.operators.watermarks import normalise_log
from tidemark.session import new_workspace
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.tables import SourceTables

# Run time of the nightly load the jobs reproduce unless told otherwise.
RUN_TIME = "2024-07-02 02:00:00"


class Landing:
    """A landing folder: catalog, stored state and source tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.sources = SourceTables(spark, data_dir)
        self._catalog: Catalog | None = None

    @property
    def catalog(self) -> Catalog:
        if self._catalog is None:
            self._catalog = self.sources.catalog()
        return self._catalog

    def contract(self, source_system: str, table_name: str) -> TableContract:
        return self.catalog.contract(source_system, table_name)

    def read(self, contract: TableContract, columns: list[str] | None = None) -> DataFrame:
        return self.sources.read(contract, columns)

    def catalog_frame(self) -> DataFrame:
        return self.sources.read_file("catalog_columns")

    def log(self) -> DataFrame:
        return normalise_log(self.sources.read_file("watermark_log"))

    def stored_mark(self, source_system: str, table_name: str) -> dt.datetime:
        """Greatest non-null stored mark of a table, else the epoch."""
        row = (
            self.log()
            .where((F.col("source_system") == source_system) & (F.col("table_name") == table_name))
            .agg(F.max("highest_watermark").alias("m"))
            .first()
        )
        return row["m"] if row["m"] is not None else to_datetime(EPOCH)

    def warehouse(self, name: str, with_state: bool = True) -> Warehouse:
        """A fresh, empty warehouse for one job run, starting from the stored state."""
        root = new_workspace(self.spark, name)
        return Warehouse(self.spark, root, self.sources.read_file("watermark_log") if with_state else None)
