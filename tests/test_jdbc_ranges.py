import datetime as dt

from hypothesis import given
from hypothesis import strategies as st

from tidemark.sources.jdbc import mark_ranges, quote

LOW = dt.datetime(2024, 5, 1)


def covering(clauses, value):
    """Which clauses a mark value satisfies, read back from the clause text."""
    hits = []
    for clause in clauses:
        parts = clause.split(" AND ")
        low = dt.datetime.fromisoformat(parts[0].split("{ts '")[1].rstrip("'}"))
        ok = value > low
        if len(parts) > 1:
            high = dt.datetime.fromisoformat(parts[1].split("{ts '")[1].rstrip("'}"))
            ok = ok and value <= high
        hits.append(ok)
    return hits


@given(st.integers(min_value=1, max_value=16), st.integers(min_value=0, max_value=10**9),
       st.integers(min_value=-10**9, max_value=2 * 10**9))
def test_every_mark_past_low_falls_in_exactly_one_range(parts, span_us, offset_us):
    high = LOW + dt.timedelta(microseconds=span_us)
    clauses = mark_ranges(LOW, high, parts, "updated_at")
    value = LOW + dt.timedelta(microseconds=offset_us)
    hits = covering(clauses, value)
    assert sum(hits) == (1 if value > LOW else 0)


def test_no_upper_bound_reads_everything_past_the_mark():
    assert mark_ranges(LOW, None, 8, "m") == ["\"m\" > {ts '2024-05-01 00:00:00.000000'}"]


def test_names_are_quoted():
    assert quote('we"ird') == '"we""ird"'
