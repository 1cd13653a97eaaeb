"""Join rows to the version of something that was valid at their own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, at: str, version_time: str, columns: list[str]) -> DataFrame:
    """Every row once, with ``columns`` of the latest version of its key at or before ``at``.

    They are null where no version is that old.  Versions are turned into periods,
    so a plain left join on the key remains: Spark can send few versions to every
    task, and it splits a key that very many rows share.  A repeated version
    counts once.
    """
    taken = {name: f"_version_{name}" for name in [key, version_time, *columns]}
    own = versions.groupBy(key, version_time).agg(F.min(F.struct(*columns)).alias("v")).select(
        F.col(key).alias(taken[key]), F.col(version_time).alias(taken[version_time]), *[F.col(f"v.{c}").alias(taken[c]) for c in columns])
    following = F.lead(taken[version_time]).over(Window.partitionBy(taken[key]).orderBy(taken[version_time]))
    periods = own.withColumn("_version_until", following)
    valid = (F.col(taken[version_time]) <= F.col(at)) & (F.col("_version_until").isNull() | (F.col(at) < F.col("_version_until")))
    return rows.join(periods, (F.col(key) == F.col(taken[key])) & valid, "left").select(
        *rows.columns, *[F.col(taken[c]).alias(c) for c in columns])
