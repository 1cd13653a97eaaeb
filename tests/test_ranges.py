"""Balanced slices and drifted ranges."""

import datetime as dt
import random

import pytest

from conftest import data_dir, duck, odd_dir
from tidemark.jobs.slices import balanced_slices
from tidemark.operators.ranges import balanced_ends, count_by_range, differing_ranges


@pytest.mark.parametrize("folder", [data_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_slices_are_balanced_and_cover_every_pending_row(spark, folder):
    rows = sorted(balanced_slices(spark, folder).collect())
    con = duck(folder)
    start = dt.datetime(2024, 5, 1, 0, 1, 30)
    pending, top = con.execute("SELECT count(*), max(created_at) FROM ops_order_lines WHERE created_at > ?", [start]).fetchone()
    assert [r["slice_number"] for r in rows] == list(range(len(rows))) and 1 < len(rows) <= 16
    assert [r["partition_start"] for r in rows] == [start, *(r["partition_end"] for r in rows[:-1])]
    assert rows[-1]["partition_end"] == top and sum(r["expected_records"] for r in rows) == pending
    for r in rows:
        inside = "SELECT count(*), count(*) FILTER (WHERE created_at < $2) FROM ops_order_lines WHERE created_at > $1 AND created_at <= $2"
        count, before_end = con.execute(inside, [r["partition_start"], r["partition_end"]]).fetchone()
        assert count == r["expected_records"] > 0 and before_end <= 1.2 * pending / 16


def test_a_common_mark_and_no_rows_at_all(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    marks = spark.createDataFrame([(day(9),)] * 90 + [(day(k),) for k in range(1, 11)], "mark timestamp_ntz")
    ends = balanced_ends(marks, "mark", 4)
    assert ends == [day(9), day(10)]
    assert sorted(map(tuple, count_by_range(marks, "mark", ends).collect())) == [(0, 99), (1, 1)]
    assert balanced_ends(marks.limit(0), "mark", 4) == []


def test_every_difference_lies_in_a_reported_range(spark):
    rng = random.Random(6)
    value = lambda: rng.choice([None, "a", "b"])
    ours = {k: (value(), value()) for k in rng.sample(range(-50, 400), 300)}
    theirs = {k: v for k, v in ours.items() if k % 97} | {401: ("a", None), -77: (None, None)}
    # Values that only trade places are a change too.
    for k in rng.sample(sorted(theirs), 5):
        theirs[k] = theirs[k][::-1]
    frames = [spark.createDataFrame([(k, *v) for k, v in t.items()], "id long, x string, y string") for t in (ours, theirs)]
    want = {}
    for k in ours.keys() | theirs.keys():
        kind = 0 if k not in theirs else 1 if k not in ours else 2 if ours[k] != theirs[k] else None
        if kind is not None:
            want.setdefault(k // 10 * 10, [0, 0, 0])[kind] += 1
    found = differing_ranges(*frames, "id", ["x", "y"], 10).collect()
    assert {r["range_start"]: list(r)[2:] for r in found} == want and all(r["range_end"] == r["range_start"] + 9 for r in found)
    assert differing_ranges(frames[0], frames[0], "id", ["x", "y"], 10).count() == 0
