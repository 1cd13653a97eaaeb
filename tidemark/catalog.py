"""Table contracts and the catalog that holds them.

A contract is plain data: the ordered declared columns of a table (name, SQL
type text, nullability text, place in the primary key) and its marking column.
The catalog is configuration, one row per declared column, so it is bounded by
the number of declared columns, never by data volume; it is the one input the
driver reads whole.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.types import DeclaredType, parse_declared_type

RUN_STAMP = "dw_run_timestamp"

CATALOG_COLUMNS = (
    "source_system",
    "table_name",
    "column_position",
    "column_name",
    "data_type",
    "nullability",
    "marking_column",
    "key_position",
)


@dataclass(frozen=True)
class DeclaredColumn:
    name: str
    position: int
    data_type: str
    nullability: str
    key_position: int | None = None

    @cached_property
    def declared(self) -> DeclaredType:
        return parse_declared_type(self.data_type)

    @property
    def nullable_declared(self) -> bool:
        return self.nullability.strip().lower() not in ("no", "false")

    @property
    def required(self) -> bool:
        """Null is rejected: declared not-nullable, or part of the key."""
        return (not self.nullable_declared) or self.key_position is not None


@dataclass(frozen=True)
class TableContract:
    """A table's declared columns and marking column.

    ``mark_date_column`` optionally names a source column holding the
    calendar date of the mark, such as the date partition column of a large
    source (``<root>/S_T.parquet/created_date=2024-05-01/...``).  Mark filters
    then also filter on it, so whole partitions are skipped before any file
    is opened.
    """

    source_system: str
    table_name: str
    columns: tuple[DeclaredColumn, ...]
    marking_column: str
    mark_date_column: str | None = None

    @property
    def qualified_name(self) -> str:
        return f"{self.source_system}.{self.table_name}"

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def primary_keys(self) -> list[str]:
        keyed = [c for c in self.columns if c.key_position is not None]
        return [c.name for c in sorted(keyed, key=lambda c: c.key_position)]

    def column(self, name: str) -> DeclaredColumn:
        for c in self.columns:
            if c.name.lower() == name.lower():
                return c
        raise KeyError(name)

    @property
    def mark(self) -> DeclaredColumn:
        return self.column(self.marking_column)

    @property
    def mark_in_key(self) -> bool:
        return self.mark.name in self.primary_keys

    def with_mark_date(self, column: str) -> TableContract:
        """This contract with its sources partitioned by the mark's date in ``column``."""
        return replace(self, mark_date_column=column)

    @property
    def target_schema(self) -> T.StructType:
        """Declared columns with declared types, then the run stamp."""
        fields = [T.StructField(c.name, c.declared.spark_type, True) for c in self.columns]
        fields.append(T.StructField(RUN_STAMP, T.TimestampNTZType(), True))
        return T.StructType(fields)


class Catalog:
    """All table contracts, keyed by ``(source_system, table_name)``."""

    def __init__(self, contracts: dict[tuple[str, str], TableContract]):
        self._contracts = dict(contracts)

    @classmethod
    def from_frame(cls, catalog_columns: DataFrame) -> Catalog:
        """Build contracts from a catalog frame (one row per declared column).

        Repeated rows of one column count once.
        """
        rows = (
            catalog_columns.select(*CATALOG_COLUMNS)
            .dropDuplicates(["source_system", "table_name", "column_name"])
            .collect()
        )
        grouped: dict[tuple[str, str], list] = {}
        for row in rows:
            grouped.setdefault((row.source_system, row.table_name), []).append(row)
        contracts = {}
        for key, members in grouped.items():
            members.sort(key=lambda r: r.column_position)
            columns = tuple(
                DeclaredColumn(
                    name=r.column_name,
                    position=int(r.column_position),
                    data_type=r.data_type,
                    nullability=r.nullability,
                    key_position=None if r.key_position is None else int(r.key_position),
                )
                for r in members
            )
            contracts[key] = TableContract(key[0], key[1], columns, members[0].marking_column)
        return cls(contracts)

    def tables(self, source_system: str | None = None) -> list[TableContract]:
        """Contracts in (source, table) order, optionally of one source."""
        return [
            self._contracts[k]
            for k in sorted(self._contracts)
            if source_system is None or k[0] == source_system
        ]

    def contract(self, source_system: str, table_name: str) -> TableContract:
        return self._contracts[(source_system, table_name)]

    def __contains__(self, key: tuple[str, str]) -> bool:
        return key in self._contracts

    def keys_frame(self, spark) -> DataFrame:
        """The catalog's tables with their marking columns, as a small frame."""
        rows = [(c.source_system, c.table_name, c.marking_column) for c in self.tables()]
        return spark.createDataFrame(
            rows, "source_system string, table_name string, marking_column string"
        )


def declared_columns_frame(catalog_columns: DataFrame) -> DataFrame:
    """Distinct declared columns of the catalog frame, for set-based checks."""
    return catalog_columns.select(*CATALOG_COLUMNS).dropDuplicates(
        ["source_system", "table_name", "column_name"]
    ).withColumn("column_position", F.col("column_position").cast("int"))
