"""Declared SQL types of table contracts and their Spark counterparts.

A contract declares each column's type as free SQL text (``NUMERIC(14, 2)``,
``varchar(20)``, ``timestamp``...).  This module parses that text once and
derives the Spark type, the cast used when loading and the bound checks used
by the constraint operators.  All checks are built-in Column expressions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spellings accepted for each canonical declared type name.
_ALIASES = {
    "BIGINT": "BIGINT",
    "INT8": "BIGINT",
    "INTEGER": "INTEGER",
    "INT": "INTEGER",
    "INT4": "INTEGER",
    "SMALLINT": "SMALLINT",
    "INT2": "SMALLINT",
    "NUMERIC": "NUMERIC",
    "DECIMAL": "NUMERIC",
    "VARCHAR": "VARCHAR",
    "CHARACTER VARYING": "VARCHAR",
    "CHAR": "CHAR",
    "CHARACTER": "CHAR",
    "TEXT": "TEXT",
    "BOOLEAN": "BOOLEAN",
    "BOOL": "BOOLEAN",
    "DATE": "DATE",
    "TIMESTAMP": "TIMESTAMP",
    "TIMESTAMP WITHOUT TIME ZONE": "TIMESTAMP",
    "TIMESTAMP WITH TIME ZONE": "TIMESTAMP",
    "TIMESTAMPTZ": "TIMESTAMP",
    "DOUBLE PRECISION": "DOUBLE",
    "DOUBLE": "DOUBLE",
    "FLOAT8": "DOUBLE",
    "REAL": "REAL",
    "FLOAT4": "REAL",
}

_TYPE_TEXT = re.compile(
    r"^\s*([A-Za-z][A-Za-z0-9 ]*?)\s*(?:\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\))?\s*$"
)

# Inclusive value ranges of the declared integer types.
INTEGER_RANGES = {
    "SMALLINT": (-32768, 32767),
    "INTEGER": (-2147483648, 2147483647),
    "BIGINT": (-9223372036854775808, 9223372036854775807),
}


class UnknownTypeError(ValueError):
    """A declared type text that the loader cannot map to a Spark type."""


@dataclass(frozen=True)
class DeclaredType:
    """A parsed declared type: canonical name plus its length or precision."""

    name: str
    length: int | None = None
    precision: int | None = None
    scale: int | None = None

    @property
    def is_text(self) -> bool:
        return self.name in ("VARCHAR", "CHAR", "TEXT")

    @property
    def is_integer(self) -> bool:
        return self.name in INTEGER_RANGES

    @property
    def is_number(self) -> bool:
        return self.is_integer or self.name == "NUMERIC"

    @property
    def spark_type(self) -> T.DataType:
        if self.name == "BIGINT":
            return T.LongType()
        if self.name == "INTEGER":
            return T.IntegerType()
        if self.name == "SMALLINT":
            return T.ShortType()
        if self.name == "NUMERIC":
            if self.precision is None:
                return T.DecimalType(38, 18)
            return T.DecimalType(self.precision, self.scale or 0)
        if self.is_text:
            return T.StringType()
        if self.name == "BOOLEAN":
            return T.BooleanType()
        if self.name == "DATE":
            return T.DateType()
        if self.name == "TIMESTAMP":
            return T.TimestampNTZType()
        if self.name == "DOUBLE":
            return T.DoubleType()
        if self.name == "REAL":
            return T.FloatType()
        raise UnknownTypeError(self.name)

    @property
    def canonical_text(self) -> str:
        if self.name == "NUMERIC" and self.precision is not None:
            return f"NUMERIC({self.precision},{self.scale or 0})"
        if self.length is not None:
            return f"{self.name}({self.length})"
        return self.name


def parse_declared_type(text: str) -> DeclaredType:
    """Parse SQL type text such as ``numeric(18, 2)`` or ``VARCHAR(30)``."""
    match = _TYPE_TEXT.match(text or "")
    if not match:
        raise UnknownTypeError(text)
    base = " ".join(match.group(1).upper().split())
    name = _ALIASES.get(base)
    if name is None:
        raise UnknownTypeError(text)
    first = int(match.group(2)) if match.group(2) else None
    second = int(match.group(3)) if match.group(3) else None
    if name == "NUMERIC":
        return DeclaredType(name, precision=first, scale=second if first is not None else None)
    if name in ("VARCHAR", "CHAR"):
        return DeclaredType(name, length=first if first is not None else (1 if name == "CHAR" else None))
    return DeclaredType(name)


def cast_to(value: Column, declared: DeclaredType) -> Column:
    """Cast to the declared type; a value that does not fit becomes null."""
    return value.try_cast(declared.spark_type)


def too_long(value: Column, declared: DeclaredType) -> Column | None:
    """True where text exceeds its declared length once trailing blanks go."""
    if declared.name in ("VARCHAR", "CHAR") and declared.length is not None:
        return F.length(F.rtrim(value.cast("string"))) > F.lit(declared.length)
    return None


def does_not_fit(value: Column, source_type: T.DataType, declared: DeclaredType) -> Column | None:
    """True where a non-null value cannot be represented in the declared type.

    Integers out of range and numerics with too many integer digits after
    rounding to the declared scale are out of range; text that does not parse
    as a boolean, date or timestamp is unparseable.  Text columns never fail
    here; their length is checked by :func:`too_long`.
    """
    if declared.is_text:
        return None
    if declared.spark_type == source_type:
        return None
    return value.isNotNull() & cast_to(value, declared).isNull()


def fit_rule(declared: DeclaredType, source_type: T.DataType) -> str:
    """Name of the rule a value breaks when it does not fit its type."""
    if isinstance(source_type, T.StringType) and declared.name in ("BOOLEAN", "DATE", "TIMESTAMP"):
        return "unparseable"
    if isinstance(source_type, T.StringType) and not declared.is_text:
        return "unparseable"
    return "out_of_range"


def describe_spark_type(data_type: T.DataType) -> str:
    """Upper-case SQL name of a live Spark column type, as a catalog reports it."""
    if isinstance(data_type, T.LongType):
        return "BIGINT"
    if isinstance(data_type, T.IntegerType):
        return "INTEGER"
    if isinstance(data_type, T.ShortType):
        return "SMALLINT"
    if isinstance(data_type, T.ByteType):
        return "SMALLINT"
    if isinstance(data_type, T.DecimalType):
        return f"NUMERIC({data_type.precision},{data_type.scale})"
    if isinstance(data_type, T.StringType):
        return "TEXT"
    if isinstance(data_type, T.BooleanType):
        return "BOOLEAN"
    if isinstance(data_type, T.DateType):
        return "DATE"
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP"
    if isinstance(data_type, T.DoubleType):
        return "DOUBLE PRECISION"
    if isinstance(data_type, T.FloatType):
        return "REAL"
    return data_type.simpleString().upper()
