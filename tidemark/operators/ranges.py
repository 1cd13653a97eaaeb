"""Cut rows into ranges: of nearly equal row count, or to find where two tables differ."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timestamps import ntz


def balanced_ends(marks: DataFrame, column: str, n: int) -> list[dt.datetime]:
    """At most ``n`` marks that end ranges of nearly equal row count, in order; the last is the greatest mark.

    They come from a quantile sketch, so no sort is needed, and are marks that occur,
    so no range is empty.  A mark that very many rows share ends one range, not several.
    """
    found = marks.agg(F.percentile_approx(column, [k / n for k in range(1, n)] or [1.0], 10_000).alias("cuts"), F.max(column).alias("top")).first()
    return sorted({*found["cuts"], found["top"]}) if found["top"] is not None else []


def count_by_range(marks: DataFrame, column: str, ends: list[dt.datetime]) -> DataFrame:
    """Exact row count (``rows``) of every range ``slice_number``: above the previous end, up to its own."""
    passed = [F.when(F.col(column) > ntz(end), 1).otherwise(0) for end in ends[:-1]]
    return marks.groupBy(reduce(Column.__add__, passed, F.lit(0)).cast("int").alias("slice_number")).agg(F.count(F.lit(1)).alias("rows"))


def _checksums(rows: DataFrame, key: str, columns: list[str], width: int, name: str) -> DataFrame:
    # The hash skips nulls, so where they stand is hashed too.
    digest = F.xxhash64(key, *columns, *[F.col(c).isNull() for c in columns])
    return rows.groupBy(_start(key, width)).agg(F.struct(
        F.count(F.lit(1)), F.sum(digest.cast("decimal(38,0)")), F.bit_xor(digest)).alias(name))


def _start(key: str, width: int) -> Column:
    return (F.col(key) - F.pmod(F.col(key), F.lit(width))).alias("range_start")


def differing_ranges(source: DataFrame, target: DataFrame, key: str, columns: list[str], width: int) -> DataFrame:
    """The key ranges in which two tables differ, with the numbers of missing, extra and changed rows.

    Both tables are first reduced to a checksum for each range of ``width`` keys.
    Only rows of ranges whose checksums differ are then compared one by one, so equal
    tables cost one scan and a small join.  ``key`` is a whole number, unique in each table.
    """
    sums = _checksums(source, key, columns, width, "ours").join(_checksums(target, key, columns, width, "theirs"), "range_start", "full")
    differing = sums.where(~F.col("ours").eqNullSafe(F.col("theirs"))).select("range_start")

    def rows(table: DataFrame, name: str) -> DataFrame:
        own = table.select(_start(key, width), F.col(key).alias("key"), F.struct(*columns).alias(name))
        return own.join(differing, "range_start", "left_semi")

    both = rows(source, "ours").join(rows(target, "theirs"), ["range_start", "key"], "full")
    missing, extra = F.col("theirs").isNull(), F.col("ours").isNull()
    return both.groupBy("range_start").agg(
        F.count_if(missing).alias("missing_rows"), F.count_if(extra).alias("extra_rows"),
        F.count_if(~missing & ~extra & ~F.col("ours").eqNullSafe(F.col("theirs"))).alias("changed_rows"),
    ).where("missing_rows + extra_rows + changed_rows > 0").select(
        F.col("range_start").cast("long").alias("range_start"), (F.col("range_start") + width - 1).cast("long").alias("range_end"),
        "missing_rows", "extra_rows", "changed_rows")
