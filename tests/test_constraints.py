from collections import Counter

from conftest import data_dir, odd_dir
from tidemark.catalog import DeclaredColumn, TableContract
from tidemark.jobs.common import Landing
from tidemark.jobs.constraints import constraint_violations
from tidemark.operators.constraints import violation_counts
from tidemark.operators.projection import project


def _contract():
    cols = (
        DeclaredColumn("id", 1, "INTEGER", "no", 1),
        DeclaredColumn("name", 2, "VARCHAR(3)", "yes"),
        DeclaredColumn("qty", 3, "SMALLINT", "YES "),
        DeclaredColumn("amount", 4, "NUMERIC(4, 1)", "true"),
        DeclaredColumn("flag", 5, "boolean", "False"),
    )
    return TableContract("t", "x", cols, "id")


def test_violation_rules_against_brute_force(spark):
    rows = [
        (1, "abc  ", 5, 123.44, "true"),     # trailing blanks do not count
        (2, "abcd", 40000, 999.96, "yes?"),  # too long, smallint overflow, rounds to 1000.0, unparseable
        (None, None, None, None, None),      # null key and required flag
        (4, "é" * 3, -32768, -999.9, "false"),
        (4, "", 1, 0.05, "TRUE"),            # repeated key
        (3000000000, "a", 1, 1.0, "t"),      # integer overflow
    ]
    df = spark.createDataFrame(rows, "id long, name string, qty int, amount double, flag string")
    got = {(r.rule, r.column_name): r.violating_rows for r in violation_counts(df, _contract()).collect()}
    want = {
        ("too_long", "name"): 1,
        ("out_of_range", "qty"): 1,
        ("out_of_range", "amount"): 1,
        ("unparseable", "flag"): 1,
        ("not_null", "id"): 1,
        ("not_null", "flag"): 1,
        ("duplicate_key", None): 2,
        ("out_of_range", "id"): 1,
    }
    assert got == want


def test_constraint_violations_runs_on_catalog(spark):
    for folder in (data_dir("0.01"), odd_dir()):
        rows = constraint_violations(spark, folder).collect()
        rules = {r.rule for r in rows}
        assert rules <= {"not_null", "too_long", "out_of_range", "unparseable", "duplicate_key"}
        assert all(r.violating_rows > 0 for r in rows)
        assert any(r.table_name == "account" for r in rows)


def test_null_and_key_counts_of_whole_tables_by_value(spark):
    landing = Landing(spark, odd_dir())
    want, got = {}, {}
    for c in landing.sources.existing(landing.catalog):
        table = project(landing.read(c), c)
        rows = [r.asDict() for r in table.collect()]
        for column in c.columns:
            if column.required and (n := sum(r[column.name] is None for r in rows)):
                want[c.table_name, "not_null", column.name] = n
        keys = Counter(tuple(r[k] for k in c.primary_keys) for r in rows)
        if n := sum(n for n in keys.values() if n > 1):
            want[c.table_name, "duplicate_key", None] = n
        got |= {(c.table_name, r.rule, r.column_name): r.violating_rows for r in violation_counts(table, c).collect()
                if r.rule in ("not_null", "duplicate_key")}
    assert want
    assert got == want
