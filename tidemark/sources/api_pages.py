"""Landed API query pages as rows.

A paged API query lands as one row per page: the request id, the page number
within the request, paging fields and an array of records.  A page may land
twice; it counts once per ``(request_id, page_number)``.  Every record of every
page counts, including the last page of a request and lone pages; empty pages
add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_KEY = ["request_id", "page_number"]
RECORD_POSITION = ["request_id", "page_number", "record_index"]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per page; copies of a page collapse (partial dedup map-side)."""
    return pages.dropDuplicates(PAGE_KEY)


def with_fields(pages: DataFrame, fields: list[str]) -> DataFrame:
    """The page key and the records, cut down to those of ``fields`` that they have (names in any case)."""
    wanted = {name.lower() for name in fields}
    kept = [f.name for f in pages.schema["records"].dataType.elementType if f.name.lower() in wanted]
    if not kept:
        return pages
    records = F.transform("records", lambda record: F.struct(*[record[name].alias(name) for name in kept]))
    return pages.select(*PAGE_KEY, records.alias("records"))


def page_records(pages: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Every record of every distinct page, with its page and 0-based position.

    Columns: ``request_id``, ``page_number``, ``record_index``, then the record
    fields as top-level columns.  Telling copies of a page apart shuffles the
    records, so name the ``fields`` needed where not all are.
    """
    exploded = distinct_pages(pages if fields is None else with_fields(pages, fields)).select(
        "request_id", "page_number", F.posexplode("records").alias("record_index", "record")
    )
    return exploded.select(*PAGE_KEY, F.col("record_index").cast("int").alias("record_index"), "record.*")


def records_only(pages: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Record fields alone: the rows of the table the pages carry."""
    return page_records(pages, fields).drop(*RECORD_POSITION)
