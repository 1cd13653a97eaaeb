"""Order facts and the status timeline: against SQL, and on small rows with late, repeated and missing ones."""

import datetime as dt
import random

import pytest

from conftest import assert_same, data_dir, duck, odd_dir
from tidemark.jobs import orders
from tidemark.operators.as_of import join_as_of


@pytest.mark.parametrize("folder", [data_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(orders.order_facts, orders.ORDER_FACTS_SQL), (orders.order_status_timeline, orders.ORDER_STATUS_TIMELINE_SQL)],
                         ids=["facts", "timeline"])
def test_order_jobs_match_sql(spark, job, sql, folder):
    assert_same(job(spark, folder), duck(folder), sql)


def test_join_as_of_finds_the_latest_version(spark):
    rng = random.Random(4)
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    # Key 1 has most rows; key 7 has no version; some times are equal, some versions repeated.
    rows = [(k, rng.choice([1, 1, 1, 2, 3, 7, None]), day(rng.randint(0, 20)), "own") for k in range(300)]
    versions = {(key, rng.randint(0, 20)): f"v{n}" for n, key in enumerate([1] * 9 + [2] * 3 + [3])}
    copies = [(key, day(at), name) for (key, at), name in versions.items()] * 2
    found = join_as_of(
        spark.createDataFrame(rows, "id int, key int, at timestamp_ntz, since string"),
        spark.createDataFrame(copies, "key int, since timestamp_ntz, name string"), "key", "at", "since", ["name"]).collect()
    want = {k: max(((at, name) for (own, at), name in versions.items() if own == key and day(at) <= time), default=(0, None))[1]
            for k, key, time, _ in rows}
    assert len(found) == len(rows) and {r["id"]: r["name"] for r in found} == want and found[0]["since"] == "own"


def test_timeline_does_not_depend_on_the_order_of_arrival(spark):
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    # Event 4 is a replay of event 2; event 5 is recorded last but happened first.
    events = [(1, 9, " new", at(2), at(2), "a"), (2, 9, "Paid", at(3), at(3), "b"), (3, 9, "paid", at(3), at(4), "c"),
              (4, 9, "PAID", at(3), at(6), "b"), (5, 9, "draft ", at(1), at(7), "d"), (6, 8, "new", at(1), at(1), "a")]
    schema = ("order_status_event_id long, order_id long, new_status string, occurred_at timestamp_ntz, recorded_at timestamp_ntz, "
              "source_event_id string")
    want = {(5, 1, "DRAFT", at(2), False), (1, 2, "NEW", at(3), False), (2, 3, "PAID", at(3), False), (3, 4, "PAID", None, True),
            (6, 1, "NEW", None, True)}
    for seed in range(3):
        random.Random(seed).shuffle(events)
        found = orders.status_timeline(spark.createDataFrame(events, schema)).collect()
        assert {(r["order_status_event_id"], r["step"], r["status"], r["left_at"], r["is_current"]) for r in found} == want
