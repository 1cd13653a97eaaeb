"""Row constraints of a contract, as operators that find the offending rows.

File tables enforce neither ``NOT NULL`` nor keys nor declared lengths, so the
loader checks them itself before publishing a load:

* ``not_null``: a required column (declared not-nullable, or in the key) null;
* ``too_long``: text over its declared length after trailing blanks go;
* ``out_of_range``: an integer beyond its declared type, or a numeric with
  more integer digits than its declared precision allows after rounding;
* ``unparseable``: text declared as another type that does not parse;
* ``duplicate_key``: a key value carried by more than one row.

Per-row rules are one projection (no shuffle); the key rule is one aggregate
over the key columns only, whose partial aggregation absorbs hot keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.catalog import TableContract
from tidemark.functions.types import does_not_fit, fit_rule, too_long
from tidemark.operators.projection import source_column, source_type

RULE_ORDER = ("not_null", "too_long", "out_of_range", "unparseable", "duplicate_key")


@dataclass(frozen=True)
class RowRule:
    rule: str
    column_name: str
    broken: Column


def row_rules(df: DataFrame, contract: TableContract, nulls: bool = True,
              bounds: bool = True) -> list[RowRule]:
    """The per-row checks of a contract over a frame with stored types."""
    rules = []
    for col in contract.columns:
        value = source_column(df, col.name)
        if nulls and col.required:
            rules.append(RowRule("not_null", col.name, value.isNull()))
        if bounds:
            long_text = too_long(value, col.declared)
            if long_text is not None:
                rules.append(RowRule("too_long", col.name, value.isNotNull() & long_text))
            stored = source_type(df, col.name)
            unfit = does_not_fit(value, stored, col.declared)
            if unfit is not None:
                rule = fit_rule(col.declared, stored)
                if rule == "unparseable" and col.declared.is_number:
                    # Text can be a number and still exceed the declared type.
                    number = value.try_cast("double").isNotNull()
                    rules.append(RowRule("out_of_range", col.name, unfit & number))
                    unfit = unfit & ~number
                rules.append(RowRule(rule, col.name, unfit))
    return rules


def broken_columns(rules: list[RowRule]) -> Column:
    """Names of the columns a row breaks, in declared order, as an array."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(r.broken, F.lit(r.column_name)) for r in rules]))


def broken_rules(rules: list[RowRule]) -> Column:
    """``struct(rule, column_name)`` of every rule a row breaks."""
    if not rules:
        return F.array().cast("array<struct<rule:string,column_name:string>>")
    return F.array_compact(
        F.array(
            *[
                F.when(r.broken, F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column_name).alias("column_name")))
                for r in rules
            ]
        )
    )


def rule_counts(df: DataFrame, rules: list[RowRule]) -> list[Column]:
    """One ``count_if`` per rule, for a single-pass aggregate or observation."""
    return [F.count_if(r.broken).alias(f"{r.rule}:{r.column_name}") for r in rules]


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values carried by more than one row, with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def violation_counts(df: DataFrame, contract: TableContract) -> DataFrame:
    """Rows breaking each (rule, column) in ``df``; only rules that are broken.

    Columns: ``rule``, ``column_name``, ``violating_rows``.  For
    ``duplicate_key`` the column is null and the count is every row that
    shares a repeated key.  The row rules take one pass that shuffles nothing
    but counts; the key rule reads the key columns alone.
    """
    rules = row_rules(df, contract)
    # One row of counts, turned into a row per rule.
    found = [F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column_name).alias("column_name"),
                      F.col(f"`{r.rule}:{r.column_name}`").alias("violating_rows")) for r in rules]
    none = F.array().cast("array<struct<rule:string,column_name:string,violating_rows:bigint>>")
    per_row = (
        df.agg(F.count(F.lit(1)).alias("rows"), *rule_counts(df, rules))
        .select(F.inline(F.array(*found) if found else none))
        .where("violating_rows > 0")
    )
    keys = contract.primary_keys
    if not keys:
        return per_row
    key_cols = [source_column(df, k).alias(k) for k in keys]
    dupes = (
        repeated_keys(df.select(*key_cols), keys)
        .agg(F.sum("occurrences").alias("violating_rows"))
        .where(F.col("violating_rows").isNotNull())
        .select(F.lit("duplicate_key").alias("rule"), F.lit(None).cast("string").alias("column_name"),
                "violating_rows")
    )
    return per_row.unionByName(dupes)


def violations_by_row(df: DataFrame, contract: TableContract) -> DataFrame:
    """One row per (row key, rule, column) broken in ``df``.

    Columns: the key columns, ``rule``, ``column_name``.  A repeated key is
    reported once, with a null column; copies of a row breaking a rule are
    reported once (the shuffle carries only the broken rows).
    """
    keys = contract.primary_keys
    key_cols = [source_column(df, k).alias(k) for k in keys]
    per_row = df.select(*key_cols, F.explode(broken_rules(row_rules(df, contract))).alias("v")).select(
        *keys, "v.rule", "v.column_name").distinct()
    if not keys:
        return per_row
    dupes = repeated_keys(df.select(*key_cols), keys).select(
        *keys, F.lit("duplicate_key").alias("rule"), F.lit(None).cast("string").alias("column_name"))
    return per_row.unionByName(dupes)
