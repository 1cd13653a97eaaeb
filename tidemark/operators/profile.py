"""Profile the columns of a table in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sketches of 2**14 registers count distinct values with an error of about 1 percent.
SKETCH_BITS = 14

PROFILE_FIELDS = ["column_name", "row_count", "null_count", "blank_count", "max_length", "distinct_values"]


def _integer_digits(number: Column, is_float: bool) -> Column:
    """Digits before the decimal point, without sign and leading zeros."""
    # Text of large floats has an exponent, and a format would round.
    text = F.format_string("%.0f", number.cast("double") - number.cast("double") % 1) if is_float else number.cast("string")
    return F.when(number.isNotNull(), F.length(F.regexp_extract(text, r"^-?([1-9]\d*)", 1)))


def profile(table: DataFrame) -> DataFrame:
    """One row per column, in the table's order: nulls, blank texts, longest value and distinct values.

    ``max_length`` is in characters for text and in digits before the decimal point
    for numbers, of which only finite ones count; null for other types and where no
    value counts.  Everything but ``distinct_values`` is exact.
    """
    measures, columns = [F.count(F.lit(1)).alias("rows")], []
    for k, field in enumerate(table.schema.fields):
        value = F.col(f"`{field.name}`")
        own = {"nulls": F.count_if(value.isNull()),
               "distinct": F.hll_sketch_estimate(F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), F.lit(SKETCH_BITS)))}
        blank, longest = F.lit(0), F.lit(None)
        if isinstance(field.dataType, T.StringType):
            own |= {"blank": F.count_if(F.trim(value) == ""), "longest": F.max(F.char_length(value))}
            blank, longest = F.col(f"blank_{k}"), F.col(f"longest_{k}")
        elif isinstance(field.dataType, T.NumericType):
            is_float = isinstance(field.dataType, (T.FloatType, T.DoubleType))
            if is_float:
                value = F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)
            own |= {"low": F.min(value), "high": F.max(value)}
            # The longest number is an extreme, so digits are counted once per column.
            longest = F.greatest(*[_integer_digits(F.col(f"{end}_{k}"), is_float) for end in ("low", "high")])
        measures += [measure.alias(f"{name}_{k}") for name, measure in own.items()]
        columns.append(F.struct(
            F.lit(field.name).alias("column_name"), F.col("rows").alias("row_count"), F.col(f"nulls_{k}").alias("null_count"),
            blank.cast("long").alias("blank_count"), longest.cast("int").alias("max_length"), F.col(f"distinct_{k}").alias("distinct_values")))
    return table.agg(*measures).select(F.inline(F.array(*columns)))
