"""What the sources hold, column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import Landing
from tidemark.operators.profile import PROFILE_FIELDS, profile


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every stored column of every source in the catalog, declared or not.

    The figures tell which declared types, lengths and nullability a source needs.
    """
    sources = Landing(spark, data_dir).sources
    return reduce(DataFrame.union, [
        profile(sources.read(contract)).select(
            F.lit(contract.source_system).alias("source_system"), F.lit(contract.table_name).alias("table_name"), *PROFILE_FIELDS)
        for contract in sources.existing(sources.catalog())])
