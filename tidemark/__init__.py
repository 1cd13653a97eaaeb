"""tidemark: incremental warehouse loading on Spark.

Given a catalog of declared table contracts, tidemark validates sources and
targets, measures what is new since each table's high-water mark, extracts
those rows, enforces the contract's type, null and key constraints, appends
them with a run timestamp and advances the stored mark, so that reruns are
safe.  All data work is expressed with DataFrames; only per-table scalars
(counts, marks) ever reach the Spark driver.
"""

from tidemark.catalog import Catalog, DeclaredColumn, TableContract

__all__ = ["Catalog", "DeclaredColumn", "TableContract"]
