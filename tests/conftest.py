import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(sf: str = "0.001") -> str:
    return os.path.join(DATA_ROOT, f"sf{sf}")


def odd_dir() -> str:
    return os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidemark-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tidemark-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of a folder registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return _norm(value.tolist())
    if value is None:
        return None
    return str(value) if not isinstance(value, (int, bool)) else value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def assert_same(spark_df, con, sql: str) -> None:
    """The Spark result equals the SQL result as a multiset of rows."""
    got = rows_of([tuple(r) for r in spark_df.collect()])
    want = rows_of(con.execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
