"""Customer history, current accounts and column profiles: against SQL, and on small rows with ties and returns."""

import datetime as dt
import random

import pytest

from conftest import assert_same, data_dir, duck, odd_dir
from tidemark.jobs import parties, profiles
from tidemark.operators.profile import profile

FOLDERS = pytest.mark.parametrize("folder", [data_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])


@FOLDERS
@pytest.mark.parametrize("job,sql", [(parties.customer_history, parties.CUSTOMER_HISTORY_SQL), (parties.current_accounts, parties.CURRENT_ACCOUNTS_SQL)],
                         ids=["history", "accounts"])
def test_jobs_match_sql(spark, job, sql, folder):
    assert_same(job(spark, folder), duck(folder), sql)


def test_periods_follow_changes_only(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    # Key 1 goes from a to b, to nothing and back to a; day 2 holds a repeated version.
    rows = [(1, day(1), "a"), (1, day(2), "a"), (1, day(2), "a"), (1, day(3), "b"), (1, day(4), None), (1, day(5), None), (1, day(6), "a"), (2, day(9), None)]
    random.Random(3).shuffle(rows)
    found = parties.unchanged_periods(spark.createDataFrame(rows, "id int, at timestamp_ntz, kind string"), "id", "at", ["kind"]).collect()
    assert {tuple(r) for r in found} == {
        (1, day(1), day(3), False, 3, "a"), (1, day(3), day(4), False, 1, "b"), (1, day(4), day(6), False, 2, None),
        (1, day(6), None, True, 1, "a"), (2, day(9), None, True, 1, None)}


def test_latest_account_record_decides(spark):
    fields = ("Id string, Name string, AccountNumber string, Industry string, Type string, BillingCountry string, AnnualRevenue double, "
              "NumberOfEmployees int, OwnerId string, CreatedDate string, LastModifiedDate string, IsDeleted boolean")
    record = lambda account, name, at, deleted: (account, name, None, None, None, None, None, None, None, None, at, deleted)
    # Made-up records: a is deleted, b deleted and restored, c told apart by when its page was fetched.
    first = [record("a", "old", "2024-01-01T10:00:00Z", None), record("b", "gone", "2024-01-02T10:00:00Z", True),
             record("c", "early", "2024-01-01T12:00:00+02:00", False), record(None, "x", "2024-01-01T10:00:00Z", False),
             record("d", "undated", "2024-01-01", False)]
    second = [record("a", "old", "2024-01-01T10:00:01Z", True), record("b", "back", "2024-01-03T10:00:00Z", None),
              record("c", "late", "2024-01-01T10:00:00Z", None)]
    pages = spark.createDataFrame(
        [("r", 1, dt.datetime(2024, 2, 1), first), ("r", 2, dt.datetime(2024, 2, 2), second), ("r", 1, dt.datetime(2024, 2, 1), first)],
        f"request_id string, page_number int, fetched_at timestamp_ntz, records array<struct<{fields.replace(' ', ': ').replace(',: ', ', ')}>>")
    assert {(r["Id"], r["Name"], r["last_modified"]) for r in parties.latest_accounts(pages).collect()} == {
        ("b", "back", dt.datetime(2024, 1, 3, 10)), ("c", "late", dt.datetime(2024, 1, 1, 10))}


def test_profile_of_odd_values(spark):
    rows = [(0.5, -1000, "", None), (float("inf"), 7, " é ", None), (-0.25, None, None, None), (float("nan"), 7, "  ", None)]
    found = {r["column_name"]: tuple(r)[1:] for r in profile(spark.createDataFrame(rows, "part double, `a.b` long, name string, none date")).collect()}
    assert found == {"part": (4, 0, 0, 0, 4), "a.b": (4, 1, 0, 4, 2), "name": (4, 1, 2, 3, 3), "none": (4, 4, 0, None, 0)}


def test_source_profile_matches_exact_counts(spark):
    con = duck(data_dir("0.01"))
    found = {(r["table_name"], r["column_name"]): r for r in profiles.source_profile(spark, data_dir("0.01")).collect()}
    for table in ("customers", "products", "orders", "order_lines", "order_status_history"):
        for name, kind in con.execute(f"SELECT column_name, column_type FROM (DESCRIBE ops_{table})").fetchall():
            longest = f"max(length({name}))" if kind == "VARCHAR" else "NULL"
            rows, filled, distinct, length = con.execute(f"SELECT count(*), count({name}), count(DISTINCT {name}), {longest} FROM ops_{table}").fetchone()
            row = found[table, name]
            assert (row["row_count"], row["null_count"]) == (rows, rows - filled)
            assert abs(row["distinct_values"] - distinct) <= 0.1 * distinct
            assert kind != "VARCHAR" or row["max_length"] == length
    assert {table for table, _ in found} >= {"account", "fx_rates"}
