"""Jobs over landed API pages of crm.account: casts, marks and record checks.

Each page counts once per ``(request_id, page_number)``; records keep their
page and 0-based position so every finding points at one record.  All
checks are built-in expressions over the exploded records: one pass, no
Python in the hot path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog import TableContract
from tidemark.functions.timestamps import parse_iso_instant
from tidemark.functions.types import does_not_fit
from tidemark.jobs.common import RUN_TIME, Landing
from tidemark.jobs.counts import ACCOUNT_RECORDS_SQL, ISO_INSTANT_SQL
from tidemark.operators.constraints import broken_columns, row_rules
from tidemark.operators.projection import cast_columns, extract, past_mark, project, source_column, source_type
from tidemark.plans.load import load_table
from tidemark.plans.quarantine import load_or_quarantine
from tidemark.sinks.audit import write_audit
from tidemark.sources.api_pages import RECORD_POSITION, page_records

SOURCE, TABLE = "crm", "account"


def _records(landing: Landing, fields: list[str] | None = None) -> tuple[DataFrame, TableContract]:
    """The records with ``fields``, by default those the contract declares."""
    contract = landing.contract(SOURCE, TABLE)
    pages = landing.sources.read_file(landing.sources.pages_name(contract))
    return page_records(pages, fields or [c.name for c in contract.columns]), contract


def contract_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record cast to its declared types, with the fields that did not fit.

    A non-null value that does not fit becomes null and its field is listed
    in ``cast_failures`` (declared order); declared text lengths are not
    checked here.
    """
    records, contract = _records(Landing(spark, data_dir))
    failures = []
    for c in contract.columns:
        unfit = does_not_fit(source_column(records, c.name), source_type(records, c.name), c.declared)
        if unfit is not None:
            failures.append(F.when(unfit, F.lit(c.name)))
    cast_failures = F.array_compact(F.array(*failures)) if failures else F.array().cast("array<string>")
    return records.select(*RECORD_POSITION, *cast_columns(records, contract), cast_failures.alias("cast_failures"))


CONTRACT_CAST_SQL = f"""
WITH {ACCOUNT_RECORDS_SQL}
SELECT request_id, page_number, record_index, r.Id, r.Name, r.AccountNumber, r.Industry, r.Type,
       r.BillingCountry, try_cast(r.AnnualRevenue AS DECIMAL(18,2)) AS AnnualRevenue, r.NumberOfEmployees,
       r.OwnerId, r.CreatedDate, r.LastModifiedDate, r.IsDeleted,
       CASE WHEN r.AnnualRevenue IS NOT NULL AND try_cast(r.AnnualRevenue AS DECIMAL(18,2)) IS NULL
            THEN ['AnnualRevenue'] ELSE [] END AS cast_failures
FROM account
"""


def text_mark_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record date texts parsed as ISO 8601 instants and converted to UTC."""
    records, _ = _records(Landing(spark, data_dir), ["Id", "LastModifiedDate", "CreatedDate"])
    return records.select(
        *RECORD_POSITION,
        "Id",
        F.col("LastModifiedDate").alias("last_modified_text"),
        parse_iso_instant(F.col("LastModifiedDate")).alias("last_modified_utc"),
        parse_iso_instant(F.col("CreatedDate")).alias("created_utc"),
    )


TEXT_MARK_NORMALIZATION_SQL = f"""
WITH {ACCOUNT_RECORDS_SQL}
SELECT request_id, page_number, record_index, r.Id, r.LastModifiedDate AS last_modified_text,
       {ISO_INSTANT_SQL.format(v='r.LastModifiedDate')} AS last_modified_utc,
       {ISO_INSTANT_SQL.format(v='r.CreatedDate')} AS created_utc
FROM account
"""


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that leave a required field null, with those fields in declared order.

    Required: declared not-nullable (``no``/``false`` in any case) or part of
    the key.  An empty string is not null.
    """
    records, contract = _records(Landing(spark, data_dir))
    nulls = broken_columns(row_rules(records, contract, nulls=True, bounds=False))
    return records.select(*RECORD_POSITION, "Id", nulls.alias("null_columns")).where(F.size("null_columns") > 0)


NOT_NULL_CHECK_SQL = f"""
WITH {ACCOUNT_RECORDS_SQL},
checked AS (
  SELECT request_id, page_number, record_index, r.Id AS Id,
         list_filter([CASE WHEN r.Id IS NULL THEN 'Id' END, CASE WHEN r.Name IS NULL THEN 'Name' END,
                      CASE WHEN r.AccountNumber IS NULL THEN 'AccountNumber' END,
                      CASE WHEN r.CreatedDate IS NULL THEN 'CreatedDate' END,
                      CASE WHEN r.LastModifiedDate IS NULL THEN 'LastModifiedDate' END,
                      CASE WHEN r.IsDeleted IS NULL THEN 'IsDeleted' END], lambda x: x IS NOT NULL) AS null_columns
  FROM account
)
SELECT * FROM checked WHERE len(null_columns) > 0
"""


def type_bounds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with values beyond their declared types.

    Over-long text (characters after trailing blanks go), numerics with too
    many integer digits after rounding, integers out of range, and text that
    does not parse as its declared boolean, date or timestamp.  Nulls are not
    checked here.
    """
    records, contract = _records(Landing(spark, data_dir))
    bad = F.array_distinct(broken_columns(row_rules(records, contract, nulls=False, bounds=True)))
    return records.select(*RECORD_POSITION, "Id", bad.alias("bad_columns")).where(F.size("bad_columns") > 0)


def _too_long_sql(field: str, n: int) -> str:
    return f"CASE WHEN length(rtrim(r.{field})) > {n} THEN '{field}' END"


TYPE_BOUNDS_CHECK_SQL = f"""
WITH {ACCOUNT_RECORDS_SQL},
checked AS (
  SELECT request_id, page_number, record_index, r.Id AS Id,
         list_filter([{_too_long_sql('Id', 18)}, {_too_long_sql('Name', 200)},
                      {_too_long_sql('AccountNumber', 20)}, {_too_long_sql('Industry', 60)},
                      {_too_long_sql('Type', 40)}, {_too_long_sql('BillingCountry', 60)},
                      CASE WHEN r.AnnualRevenue IS NOT NULL AND try_cast(r.AnnualRevenue AS DECIMAL(18,2)) IS NULL
                           THEN 'AnnualRevenue' END,
                      {_too_long_sql('OwnerId', 12)}, {_too_long_sql('CreatedDate', 30)},
                      {_too_long_sql('LastModifiedDate', 30)}], lambda x: x IS NOT NULL) AS bad_columns
  FROM account
)
SELECT * FROM checked WHERE len(bad_columns) > 0
"""


def api_pages_ingest(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Account rows past the stored mark from landed pages, cast and stamped.

    Text is kept as sent (dates too); the mark compares the parsed UTC
    instant of ``LastModifiedDate``, and text that does not parse never passes.
    """
    landing = Landing(spark, data_dir)
    contract = landing.contract(SOURCE, TABLE)
    records = landing.read(contract, [c.name for c in contract.columns])
    return extract(records, contract, landing.stored_mark(SOURCE, TABLE), run_time)


API_PAGES_INGEST_SQL = f"""
WITH {ACCOUNT_RECORDS_SQL}
SELECT r.Id, r.Name, r.AccountNumber, r.Industry, r.Type, r.BillingCountry,
       try_cast(r.AnnualRevenue AS DECIMAL(18,2)) AS AnnualRevenue, r.NumberOfEmployees, r.OwnerId,
       r.CreatedDate, r.LastModifiedDate, r.IsDeleted, TIMESTAMP '2024-07-02 02:00:00' AS dw_run_timestamp
FROM account
WHERE {ISO_INSTANT_SQL.format(v='r.LastModifiedDate')} >
      (SELECT max(highest_watermark) FROM watermark_log WHERE source_system = 'crm' AND table_name = 'account')
"""


def api_accounts_load(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Load crm.account from landed pages past the stored mark, all or nothing; one outcome row.

    ``violating_rows`` counts records that break a row rule or share a key
    with another pending record, from one grouping by key (pre-aggregated
    map-side).  Any violation rejects the whole delta and keeps the mark.
    """
    landing = Landing(spark, data_dir)
    contract = landing.contract(SOURCE, TABLE)
    records = landing.read(contract, [c.name for c in contract.columns])
    w = landing.stored_mark(SOURCE, TABLE)
    delta = project(past_mark(records, contract, w), contract)
    rules = row_rules(delta, contract)
    broken = reduce(lambda a, b: a | b, [r.broken for r in rules]) if rules else F.lit(False)
    keys = contract.primary_keys
    stats = (
        delta.select(*keys, broken.alias("broken"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("broken").alias("nb"))
        .agg(F.sum("n").alias("pending"),
             F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(F.col("nb"))).alias("violating"))
        .first()
    )
    warehouse = landing.warehouse("api_accounts_load")
    result = load_table(warehouse, contract, records, run_time, mark=w)
    state = warehouse.stored_state(contract)
    return spark.createDataFrame(
        [(SOURCE, TABLE, int(stats["pending"] or 0), int(stats["violating"] or 0), result.records_written,
          state["highest_watermark"] if state is not None else w)],
        "source_system string, table_name string, pending bigint, violating_rows bigint, rows_appended bigint, "
        "highest_watermark timestamp_ntz",
    )


API_ACCOUNTS_LOAD_SQL = f"""
WITH {ACCOUNT_RECORDS_SQL},
stored AS (SELECT max(highest_watermark) AS w FROM watermark_log
           WHERE source_system = 'crm' AND table_name = 'account'),
pending AS (
  SELECT r, {ISO_INSTANT_SQL.format(v='r.LastModifiedDate')} AS instant
  FROM account
  WHERE {ISO_INSTANT_SQL.format(v='r.LastModifiedDate')} > (SELECT w FROM stored)
),
checked AS (
  SELECT instant,
         r.Id IS NULL OR r.Name IS NULL OR r.AccountNumber IS NULL OR r.CreatedDate IS NULL
         OR r.LastModifiedDate IS NULL OR r.IsDeleted IS NULL
         OR length(rtrim(r.Id)) > 18 OR length(rtrim(r.Name)) > 200 OR length(rtrim(r.AccountNumber)) > 20
         OR length(rtrim(r.Industry)) > 60 OR length(rtrim(r.Type)) > 40 OR length(rtrim(r.BillingCountry)) > 60
         OR length(rtrim(r.OwnerId)) > 12 OR length(rtrim(r.CreatedDate)) > 30
         OR length(rtrim(r.LastModifiedDate)) > 30
         OR (r.AnnualRevenue IS NOT NULL AND try_cast(r.AnnualRevenue AS DECIMAL(18,2)) IS NULL)
         OR count(*) OVER (PARTITION BY r.Id, r.LastModifiedDate) > 1 AS bad
  FROM pending
)
SELECT 'crm' AS source_system, 'account' AS table_name, count(*) AS pending,
       count(*) FILTER (WHERE bad) AS violating_rows,
       CASE WHEN count(*) FILTER (WHERE bad) = 0 THEN count(*) ELSE 0 END AS rows_appended,
       CASE WHEN count(*) FILTER (WHERE bad) = 0 AND count(*) > 0
            THEN greatest(max(instant), (SELECT w FROM stored)) ELSE (SELECT w FROM stored) END AS highest_watermark
FROM checked
"""


def accounts_quarantine_load(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Load every landed account record that meets its contract, quarantine the others; one row per record.

    ``broken_rules`` are the names of the rules that a quarantined record breaks.
    An audit record tells how many records were received, written and rejected.
    """
    landing = Landing(spark, data_dir)
    records, contract = _records(landing)
    warehouse = landing.warehouse("accounts_quarantine_load", with_state=False)
    found = load_or_quarantine(warehouse, contract, records, run_time)
    write_audit(spark, f"{warehouse.root}/_audit", [found.result])
    return found.judged.select(
        *RECORD_POSITION, "Id", F.when(F.size("broken_rules") == 0, "loaded").otherwise("quarantined").alias("outcome"),
        F.array_join("broken_rules", ",").alias("broken_rules"))


ACCOUNTS_QUARANTINE_LOAD_SQL = f"""
WITH {ACCOUNT_RECORDS_SQL},
checked AS (
  SELECT request_id, page_number, record_index, r.Id AS Id, array_to_string(list_filter([
    CASE WHEN r.Id IS NOT NULL AND r.LastModifiedDate IS NOT NULL AND count(*) OVER (PARTITION BY r.Id, r.LastModifiedDate) > 1
         THEN 'duplicate_key' END,
    CASE WHEN r.Id IS NULL OR r.Name IS NULL OR r.AccountNumber IS NULL OR r.CreatedDate IS NULL
           OR r.LastModifiedDate IS NULL OR r.IsDeleted IS NULL THEN 'not_null' END,
    CASE WHEN r.AnnualRevenue IS NOT NULL AND try_cast(r.AnnualRevenue AS DECIMAL(18,2)) IS NULL THEN 'out_of_range' END,
    CASE WHEN length(rtrim(r.Id)) > 18 OR length(rtrim(r.Name)) > 200 OR length(rtrim(r.AccountNumber)) > 20
           OR length(rtrim(r.Industry)) > 60 OR length(rtrim(r.Type)) > 40 OR length(rtrim(r.BillingCountry)) > 60
           OR length(rtrim(r.OwnerId)) > 12 OR length(rtrim(r.CreatedDate)) > 30 OR length(rtrim(r.LastModifiedDate)) > 30
         THEN 'too_long' END,
    CASE WHEN r.LastModifiedDate IS NOT NULL AND {ISO_INSTANT_SQL.format(v='r.LastModifiedDate')} IS NULL THEN 'unparseable' END
  ], lambda x: x IS NOT NULL), ',') AS broken_rules
  FROM account
)
SELECT request_id, page_number, record_index, Id, CASE WHEN broken_rules = '' THEN 'loaded' ELSE 'quarantined' END AS outcome, broken_rules
FROM checked
"""
