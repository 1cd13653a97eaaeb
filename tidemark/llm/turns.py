"""What the conversation operators share: turn ids and digests of long lists."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def turn_id(role: Column, text: Column) -> Column:
    """Sixteen bytes that are equal for turns of equal role and text."""
    return F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))


def joined_sha256(rows: DataFrame, key: str, order: list[str], value: str, separator: str) -> DataFrame:
    """Per ``key``: the SHA-256 (``sha256``, lower-case hex) of its values in order, joined by ``separator``.

    The values pass through one by one, so the memory needed does not depend on
    how many a key has.
    """
    source = rows.select(key, *order, F.col(value).cast("string").alias("_value")).repartition(key).sortWithinPartitions(key, *order).select(key, "_value")
    schema = T.StructType([source.schema[key], T.StructField("sha256", T.StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = running = None
        for batch in batches:
            keys, found = [], []
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                for own, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    if running is None or own != current:
                        if running is not None:
                            keys.append(current)
                            found.append(running.hexdigest())
                        current, running = own, hashlib.sha256(text.encode())
                    else:
                        running.update((separator + text).encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.column(0).type), pa.array(found, pa.string())], names=schema.names)
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.column(0).type), pa.array([running.hexdigest()])], names=schema.names)

    return source.mapInArrow(digest, schema)
