"""The warehouse: target tables plus the state log, in one folder.

Layout under the warehouse root::

    <source>/<table>/_contract.json       created target (its declared schema)
    <source>/<table>/_contract.<n>.json   its schema after columns were added
    <source>/<table>/load_id=<id>/*.parquet   one folder per published load
    <source>/<table>/_staging/<id>.<n>/   a load attempt being checked (ignored by readers)
    _state/watermark_log/*.json           appended state rows (JSON lines)
    _state/generations/<source>.<table>/<n>.json   what a table consists of from then on

A load becomes visible by one folder rename, and its state row names its load
id, so a crash between publishing rows and storing the mark is detected and
repaired on the next run (see :mod:`tidemark.plans.load`).  Targets are read
with their declared schema, never by inference.

Loads only ever add to a target and raise its mark.  To replace or withdraw loads,
or to lower the mark, a table starts a new *generation*: one small file that lists
the loads which count and holds the table's state.  It appears by one rename, so
rows and state change together.  Readers follow the latest generation and the loads
published since; older folders and state rows no longer count, and none is removed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import fs
from tidemark.catalog import TableContract
from tidemark.functions.timestamps import to_datetime
from tidemark.operators.watermarks import LOG_SCHEMA, STATE_KEY, merged_state, normalise_log

LOAD_ID = "load_id"

# Loads with this prefix hold rows of earlier loads; they count only where a generation lists them.
MERGED = "merged-"

# Text form of state timestamps: microseconds kept, no zone.
STATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# State rows as stored: each belongs to a generation of its table, at first to number 0.
STORED_LOG_SCHEMA = f"{LOG_SCHEMA}, generation int"


def _state_time(value) -> str | None:
    return None if value is None else to_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")


class ContractChangeError(ValueError):
    """A target cannot follow its changed contract; nothing may be loaded."""


class Warehouse:
    """Targets and load state under one root folder.

    ``base_log`` is an existing state log to start from (for example the
    production watermark log); rows this warehouse appends are kept in its
    own log folder, and the state is always the fold of both.
    """

    def __init__(self, spark: SparkSession, root: str, base_log: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_log = None if base_log is None else normalise_log(base_log)
        self.state_path = f"{self.root}/_state/watermark_log"
        self.archive_path = f"{self.root}/_state/archived_log"
        self.generations_path = f"{self.root}/_state/generations"

    # Targets -------------------------------------------------------------

    def target_path(self, contract: TableContract) -> str:
        return f"{self.root}/{contract.source_system}/{contract.table_name}"

    def target_exists(self, contract: TableContract) -> bool:
        return fs.exists(self.spark, f"{self.target_path(contract)}/_contract.json")

    def create_target(self, contract: TableContract) -> bool:
        """Create the empty target; an existing target is left unchanged."""
        if self.target_exists(contract):
            return False
        fs.mkdirs(self.spark, self.target_path(contract))
        fs.write_text(self.spark, f"{self.target_path(contract)}/_contract.json", json.dumps(self._description(contract)))
        return True

    def _description(self, contract: TableContract) -> dict:
        return {
            "table": contract.qualified_name,
            "schema": json.loads(contract.target_schema.json()),
            "primary_key": contract.primary_keys,
            "required": [c.name for c in contract.columns if c.required] + ["dw_run_timestamp"],
            "marking_column": contract.marking_column,
        }

    def _contract_versions(self, contract: TableContract) -> list[str]:
        """The target's descriptions, latest last."""
        names = fs.list_names(self.spark, self.target_path(contract), directories=False)
        return sorted((n for n in names if n.startswith("_contract.")), key=lambda n: (len(n), n))

    def target_schema(self, contract: TableContract) -> T.StructType:
        """The schema that an existing target has now."""
        latest = self._contract_versions(contract)[-1]
        return T.StructType.fromJson(json.loads(fs.read_text(self.spark, f"{self.target_path(contract)}/{latest}"))["schema"])

    def extend_target(self, contract: TableContract) -> list[str]:
        """Add the declared columns that an existing target lacks; returns their names.

        Rows already there read null in them, so a required column cannot be added
        while there are rows, nor can a column change its type.  Such a contract is
        refused with a ContractChangeError and nothing is written.
        """
        existing = {f.name.lower(): f.dataType for f in self.target_schema(contract)}
        changed = [c.name for c in contract.columns if existing.get(c.name.lower(), c.declared.spark_type) != c.declared.spark_type]
        if changed:
            raise ContractChangeError(f"{contract.qualified_name} has other types in the target: {', '.join(changed)}")
        added = [c for c in contract.columns if c.name.lower() not in existing]
        required = [c.name for c in added if c.required]
        if required and not self.read_target(contract).isEmpty():
            raise ContractChangeError(f"{contract.qualified_name} has rows without the new required columns {', '.join(required)}")
        if added:
            number = len(self._contract_versions(contract)) + 1
            self._put_whole(f"{self.target_path(contract)}/_contract.{number}.json", json.dumps(self._description(contract)))
        return [c.name for c in added]

    def read_schema(self, contract: TableContract) -> T.StructType:
        return T.StructType(contract.target_schema.fields + [T.StructField(LOAD_ID, T.StringType(), True)])

    def read_target(self, contract: TableContract, with_load_id: bool = False) -> DataFrame:
        """The target's rows, read with its declared schema."""
        reader = self.spark.read.schema(self.read_schema(contract))
        folders = self._load_folders(contract)
        loads = self._counted(contract, folders)
        if len(loads) == len(folders):
            df = reader.parquet(self.target_path(contract))
        elif loads:
            paths = [self.load_path(contract, load_id) for load_id in loads]
            df = reader.option("basePath", self.target_path(contract)).parquet(*paths)
        else:
            df = self.spark.createDataFrame([], self.read_schema(contract))
        return df if with_load_id else df.drop(LOAD_ID)

    def published_loads(self, contract: TableContract) -> list[str]:
        """The loads that the target consists of."""
        return self._counted(contract, self._load_folders(contract))

    def _load_folders(self, contract: TableContract) -> list[str]:
        prefix = f"{LOAD_ID}="
        return [
            name[len(prefix):]
            for name in fs.list_names(self.spark, self.target_path(contract))
            if name.startswith(prefix)
        ]

    def _counted(self, contract: TableContract, folders: list[str]) -> list[str]:
        """Those of the load folders that count."""
        current = self.generation(contract) or {"loads": [], "withdrawn": []}
        counted, withdrawn = set(current["loads"]), set(current["withdrawn"])
        return [name for name in folders if name in counted or not (name in withdrawn or name.startswith(MERGED))]

    def staging_path(self, contract: TableContract, load_id: str) -> str:
        return f"{self.target_path(contract)}/_staging/{load_id}"

    def load_path(self, contract: TableContract, load_id: str) -> str:
        return f"{self.target_path(contract)}/{LOAD_ID}={load_id}"

    # State ---------------------------------------------------------------

    def _stored_log(self, path: str) -> DataFrame:
        reader = self.spark.read.schema(STORED_LOG_SCHEMA).option("recursiveFileLookup", True)
        return reader.option("timestampNTZFormat", STATE_TIME_FORMAT).json(path)

    def _generations(self) -> DataFrame | None:
        """Each table's latest generation as a state row with its number; None while no table has one."""
        if not fs.exists(self.spark, self.generations_path):
            return None
        found = self._stored_log(self.generations_path)
        latest = found.groupBy(*STATE_KEY).agg(F.max_by(F.struct(*found.columns), "generation").alias("latest"))
        return latest.select("latest.*")

    def log(self) -> DataFrame:
        """Every state row that counts: the base log, then the rows appended here."""
        if fs.exists(self.spark, self.state_path):
            own = self._stored_log(self.state_path)
        else:
            own = self.spark.createDataFrame([], STORED_LOG_SCHEMA)
        rows = own if self.base_log is None else self.base_log.withColumn("generation", F.lit(0)).unionByName(own)
        latest = self._generations()
        if latest is not None:
            number = latest.select(*STATE_KEY, F.col("generation").alias("latest"))
            rows = rows.join(number, STATE_KEY, "left").where(
                F.coalesce("generation", F.lit(0)) == F.coalesce("latest", F.lit(0))).drop("latest").unionByName(latest)
        return rows.drop("generation")

    def state(self) -> DataFrame:
        return merged_state(self.log())

    def stored_state(self, contract: TableContract):
        """The merged state row of one table, or None (one small action)."""
        rows = (
            self.state()
            .where((F.col("source_system") == contract.source_system) & (F.col("table_name") == contract.table_name))
            .collect()
        )
        return rows[0] if rows else None

    def logged_load_ids(self, contract: TableContract) -> set[str]:
        rows = (
            self.log()
            .where((F.col("source_system") == contract.source_system) & (F.col("table_name") == contract.table_name))
            .where(F.col(LOAD_ID).isNotNull())
            .select(LOAD_ID)
            .distinct()
            .collect()
        )
        return {r[0] for r in rows} | set((self.generation(contract) or {"loads": []})["loads"])

    def append_state(self, rows: DataFrame) -> None:
        """Append state rows computed by Spark (already in log shape)."""
        columns = [f.split()[0] for f in LOG_SCHEMA.split(", ")]
        latest = self._generations()
        if latest is not None:
            rows = rows.drop("generation").join(latest.select(*STATE_KEY, "generation"), STATE_KEY, "left")
            columns.append("generation")
        rows.select(*columns).coalesce(1).write.mode("append").option(
            "timestampNTZFormat", STATE_TIME_FORMAT).json(self.state_path)

    def append_state_values(self, values: list[tuple]) -> None:
        """Append state rows given as driver-side tuples in log column order.

        Each append is one small JSON-lines file, written under a hidden name
        and renamed into place, so readers see all of it or none of it.
        """
        columns = [f.split()[0] for f in LOG_SCHEMA.split(", ")]
        lines = []
        for value in values:
            record = dict(zip(columns, value))
            record |= {name: _state_time(record[name]) for name in ("highest_watermark", "dw_run_timestamp")}
            current = self._latest_generation(record["source_system"], record["table_name"])
            lines.append(json.dumps(record | {"generation": current["generation"] if current else 0}))
        self._put_whole(f"{self.state_path}/{uuid.uuid4().hex}.json", "\n".join(lines) + "\n")

    def _put_whole(self, path: str, text: str) -> None:
        """Write a small new file under a hidden name and rename it into place."""
        folder, name = path.rsplit("/", 1)
        hidden = f"{folder}/_{uuid.uuid4().hex}"
        fs.mkdirs(self.spark, folder)
        fs.write_text(self.spark, hidden, text)
        fs.rename(self.spark, hidden, path)

    # Generations ---------------------------------------------------------

    def _latest_generation(self, source_system: str, table_name: str) -> dict | None:
        folder = f"{self.generations_path}/{source_system}.{table_name}"
        names = [n for n in fs.list_names(self.spark, folder, directories=False) if n[0] not in "._"]
        return json.loads(fs.read_text(self.spark, f"{folder}/{max(names)}")) if names else None

    def generation(self, contract: TableContract) -> dict | None:
        """What the table was set to consist of last, or None if it only ever grew."""
        return self._latest_generation(contract.source_system, contract.table_name)

    def start_generation(self, contract: TableContract, loads: list[str], mark, run_time) -> None:
        """From now on the target consists of ``loads``, with this mark and run stamp as its state.

        Fails if another writer started a generation at the same time.
        """
        current = self.generation(contract) or {"generation": 0, "withdrawn": []}
        number = current["generation"] + 1
        record = {
            "source_system": contract.source_system, "table_name": contract.table_name, "schema_name": contract.source_system,
            "marking_column": contract.marking_column, "highest_watermark": _state_time(mark), "dw_run_timestamp": _state_time(run_time),
            "generation": number, "loads": sorted(loads),
            "withdrawn": sorted({*current["withdrawn"], *self.published_loads(contract)} - set(loads)),
        }
        folder = f"{self.generations_path}/{contract.source_system}.{contract.table_name}"
        self._put_whole(f"{folder}/{number:08d}.json", json.dumps(record))

    def archive_state(self) -> int:
        """Move the state files without any row that still counts to the archive; returns how many moved.

        The rows stopped counting when a generation started, so a stop half way changes nothing.
        """
        latest = self._generations()
        if latest is None or not fs.exists(self.spark, self.state_path):
            return 0
        rows = self._stored_log(self.state_path).withColumn("file", F.col("_metadata.file_name"))
        counts = F.coalesce("generation", F.lit(0)) == F.coalesce("latest", F.lit(0))
        past = (
            rows.join(latest.select(*STATE_KEY, F.col("generation").alias("latest")), STATE_KEY, "left")
            .groupBy("file").agg(F.max(counts).alias("counts")).where("not counts").select("file").collect()
        )
        for row in past:
            fs.rename(self.spark, f"{self.state_path}/{row['file']}", f"{self.archive_path}/{row['file']}")
        return len(past)

    def archived_log(self) -> DataFrame:
        """The state rows moved to the archive."""
        if not fs.exists(self.spark, self.archive_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self._stored_log(self.archive_path).drop("generation")
