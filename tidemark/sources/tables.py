"""Source tables of a catalog, as landed Parquet files.

Source table ``S.T`` lives in file ``<root>/S_T.parquet``.  A table that is
delivered as landed API pages lives in ``<root>/S_T_pages.parquet`` and is read
as the records of its distinct pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import fs
from tidemark.catalog import Catalog, TableContract
from tidemark.sources.api_pages import records_only


class SourceTables:
    """Reader for the source tables of one landing folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._exists: dict[str, bool] = {}

    def file(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def has_file(self, name: str) -> bool:
        if name not in self._exists:
            self._exists[name] = fs.exists(self.spark, self.file(name))
        return self._exists[name]

    def read_file(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.file(name))

    def pages_name(self, contract: TableContract) -> str:
        return f"{contract.source_system}_{contract.table_name}_pages"

    def table_name(self, contract: TableContract) -> str:
        return f"{contract.source_system}_{contract.table_name}"

    def is_paged(self, contract: TableContract) -> bool:
        return not self.has_file(self.table_name(contract)) and self.has_file(self.pages_name(contract))

    def exists(self, contract: TableContract) -> bool:
        return self.has_file(self.table_name(contract)) or self.has_file(self.pages_name(contract))

    def read(self, contract: TableContract, columns: list[str] | None = None) -> DataFrame:
        """All rows of a source table, as stored.

        Name the ``columns`` needed where few are: of a paged source no others are shuffled.
        """
        if self.has_file(self.table_name(contract)):
            return self.read_file(self.table_name(contract))
        if self.has_file(self.pages_name(contract)):
            return records_only(self.read_file(self.pages_name(contract)), columns)
        raise FileNotFoundError(f"no source for {contract.qualified_name} under {self.root}")

    def catalog(self) -> Catalog:
        return Catalog.from_frame(self.read_file("catalog_columns"))

    def existing(self, catalog: Catalog, source_system: str | None = None) -> list[TableContract]:
        return [c for c in catalog.tables(source_system) if self.exists(c)]
