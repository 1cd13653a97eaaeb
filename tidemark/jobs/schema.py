"""Schema jobs: describe live columns, find missing ones, validate and repair."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import fs
from tidemark.catalog import RUN_STAMP, declared_columns_frame
from tidemark.functions.types import describe_spark_type
from tidemark.jobs.common import RUN_TIME, Landing
from tidemark.plans.validation import RESOLUTION_SCHEMA, resolve, validate, validation_frame

DESCRIBE_SCHEMA = (
    "schema_name string, table_name string, column_position int, column_name string, "
    "data_type string, nullability string"
)


def _live_columns(landing: Landing):
    """(source, table, position, name, type) of every live source column."""
    for c in landing.sources.existing(landing.catalog):
        for i, f in enumerate(landing.read(c).schema.fields, start=1):
            yield c.source_system, c.table_name, i, f.name, f.dataType


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live columns of every catalog table's source, with normalised type names.

    Files declare no constraints, so every column reports nullability 'yes'.
    Built from schemas alone (file footers); no data is scanned.
    """
    landing = Landing(spark, data_dir)
    rows = [(s, t, i, n, describe_spark_type(dt), "yes") for s, t, i, n, dt in _live_columns(landing)]
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog table, the declared columns its source lacks (sorted).

    A set difference: declared columns anti-joined with the live ones on
    (source, table, lower-case name); a table without a source lacks all.
    """
    landing = Landing(spark, data_dir)
    declared = declared_columns_frame(landing.catalog_frame()).select(
        "source_system", "table_name", "column_name", F.lower("column_name").alias("lname"))
    live = spark.createDataFrame(
        [(s, t, n.lower()) for s, t, _, n, _ in _live_columns(landing)],
        "source_system string, table_name string, lname string",
    )
    absent = declared.join(live, ["source_system", "table_name", "lname"], "left_anti")
    per_table = absent.groupBy("source_system", "table_name").agg(
        F.sort_array(F.collect_list("column_name")).alias("missing"))
    tables = declared.select("source_system", "table_name").distinct()
    return tables.join(per_table, ["source_system", "table_name"], "left").select(
        "source_system", "table_name",
        F.coalesce(F.col("missing"), F.array().cast("array<string>")).alias("missing"))


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog table against its source, an empty warehouse and the state log."""
    landing = Landing(spark, data_dir)
    warehouse = landing.warehouse("catalog_validation")
    return validation_frame(spark, validate(warehouse, landing.sources, landing.catalog))


def resolve_targets(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Decide and apply each table's repairs against an empty warehouse.

    Missing source: ``error``.  Missing target: ``create_table`` (created).
    No state row: ``watermark_sync``, storing the mark of the new target.
    """
    landing = Landing(spark, data_dir)
    warehouse = landing.warehouse("resolve_targets")
    actions = resolve(warehouse, landing.sources, landing.catalog, run_time)
    return spark.createDataFrame(actions, RESOLUTION_SCHEMA)


CREATE_TARGET_SCHEMA = (
    "column_position int, column_name string, spark_type string, required boolean, "
    "key_position int, declared_type string"
)


def create_target(spark: SparkSession, data_dir: str, source_system: str = "ops",
                  table_name: str = "orders") -> DataFrame:
    """Create a table's empty target from its contract and describe what was recorded.

    Creating it again changes nothing.  The description is read back from
    the created target: its schema, required columns and key.
    """
    landing = Landing(spark, data_dir)
    contract = landing.contract(source_system, table_name)
    warehouse = landing.warehouse("create_target", with_state=False)
    warehouse.create_target(contract)
    warehouse.create_target(contract)
    recorded = json.loads(fs.read_text(spark, f"{warehouse.target_path(contract)}/_contract.json"))
    schema = warehouse.read_target(contract).schema
    required = set(recorded["required"])
    keys = recorded["primary_key"]
    declared = {c.name: c.data_type for c in contract.columns}
    rows = []
    for i, f in enumerate(schema.fields, start=1):
        rows.append((
            i, f.name, f.dataType.simpleString(), f.name in required,
            keys.index(f.name) + 1 if f.name in keys else None,
            declared.get(f.name, "TIMESTAMP" if f.name == RUN_STAMP else None),
        ))
    return spark.createDataFrame(rows, CREATE_TARGET_SCHEMA)

