"""Timestamps without time zone: literals, the epoch default and ISO 8601 text.

Marks and run stamps are ``TIMESTAMP_NTZ`` throughout, so no session time zone
can shift them.  Literals are built from ISO text cast to ``timestamp_ntz``
(a Python ``datetime`` literal would become a zoned timestamp).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default mark of a table that has no stored state.
EPOCH = "1970-01-01 00:00:00"

# ISO 8601 date-time with 'T', seconds, an optional fraction of up to six
# digits and a mandatory offset: Z, +hhmm or +hh:mm.
ISO_INSTANT = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|([+-])(\d{2}):?(\d{2}))\z"


def ntz(value: str | dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from ISO text or a naive datetime."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def to_datetime(value: str | dt.datetime) -> dt.datetime:
    """A naive ``datetime`` from ISO text, for driver-side bookkeeping."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def parse_iso_instant(text: Column) -> Column:
    """Parse ISO 8601 text with an offset into the UTC instant, without zone.

    Text of any other shape, impossible dates or times, and text without an
    offset give null.  Equal instants written with different offsets give
    equal values.  Pure NTZ arithmetic: independent of the session zone.
    """
    local = F.concat_ws(
        "T",
        F.regexp_extract(text, ISO_INSTANT, 1),
        F.regexp_extract(text, ISO_INSTANT, 2),
    )
    sign = F.when(F.regexp_extract(text, ISO_INSTANT, 4) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(text, ISO_INSTANT, 5).try_cast("int")
    minutes = F.regexp_extract(text, ISO_INSTANT, 6).try_cast("int")
    offset_minutes = F.when(F.regexp_extract(text, ISO_INSTANT, 3) == "Z", F.lit(0)).otherwise(
        sign * (hours * 60 + minutes)
    )
    valid_offset = (F.regexp_extract(text, ISO_INSTANT, 3) == "Z") | (
        (hours < 24) & (minutes < 60)
    )
    instant = local.try_cast("timestamp_ntz") - F.make_dt_interval(
        F.lit(0), F.lit(0), offset_minutes, F.lit(0)
    )
    return F.when(text.rlike(ISO_INSTANT) & valid_offset, instant)
