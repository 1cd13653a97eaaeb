"""Who the customers and accounts are: their history, and how they stand now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timestamps import parse_iso_instant
from tidemark.jobs.common import Landing
from tidemark.jobs.counts import ISO_INSTANT_SQL
from tidemark.sources.api_pages import PAGE_KEY

CUSTOMER_ATTRIBUTES = ["segment", "industry", "region", "company_code", "country", "payment_terms_days", "is_active"]


def unchanged_periods(versions: DataFrame, key: str, version_time: str, attributes: list[str]) -> DataFrame:
    """One row per period in which all attributes of a key stayed the same.

    Adds ``valid_from``, ``valid_to`` (null for the last period), ``is_current`` and
    ``versions``, the number of rows that a period covers.  A return to earlier
    values is a new period, and null equals null.  Rows of one key and time count as
    one version, with the smallest attributes if they differ.
    """
    in_order = Window.partitionBy(key).orderBy(version_time)
    # Spread by key alone from the start, so that one shuffle serves every step.
    states = versions.repartition(key).groupBy(key, version_time).agg(F.min(F.struct(*attributes)).alias("now"), F.count(F.lit(1)).alias("n"))
    numbered = states.withColumn("changed", ~F.col("now").eqNullSafe(F.lag("now").over(in_order))).withColumn(
        "period", F.count_if("changed").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    periods = numbered.groupBy(key, "period").agg(
        F.min(version_time).alias("valid_from"), F.sum("n").alias("versions"), F.first("now").alias("now"))
    by_period = Window.partitionBy(key).orderBy("period")
    return periods.select(
        key, "valid_from", F.lead("valid_from").over(by_period).alias("valid_to"), F.lead("period").over(by_period).isNull().alias("is_current"),
        "versions", "now.*")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which a customer's segment, industry, place, terms and activity stayed the same."""
    customers = Landing(spark, data_dir).sources.read_file("ops_customers").withColumn("segment", F.upper(F.trim("segment")))
    return unchanged_periods(customers, "customer_id", "updated_at", CUSTOMER_ATTRIBUTES)


CUSTOMER_HISTORY_SQL = f"""
WITH states AS (
  SELECT customer_id, updated_at, count(*) AS n,
         min(struct_pack(segment := upper(trim(segment)), {', '.join(f'{c} := {c}' for c in CUSTOMER_ATTRIBUTES[1:])})) AS attributes
  FROM ops_customers GROUP BY customer_id, updated_at
),
marked AS (
  SELECT *, lag(updated_at) OVER w IS NULL OR attributes IS DISTINCT FROM lag(attributes) OVER w AS changed
  FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
),
numbered AS (SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY customer_id ORDER BY updated_at) AS period FROM marked),
periods AS (
  SELECT customer_id, period, min(updated_at) AS valid_from, CAST(sum(n) AS BIGINT) AS versions, any_value(attributes) AS attributes
  FROM numbered GROUP BY customer_id, period
)
SELECT customer_id, valid_from, lead(valid_from) OVER w AS valid_to, lead(period) OVER w IS NULL AS is_current, versions,
       {', '.join(f'attributes.{c}' for c in CUSTOMER_ATTRIBUTES)}
FROM periods WINDOW w AS (PARTITION BY customer_id ORDER BY period)
"""


ACCOUNT_FIELDS = ["Id", "Name", "AccountNumber", "Industry", "Type", "BillingCountry", "AnnualRevenue", "NumberOfEmployees", "OwnerId"]


def latest_accounts(pages: DataFrame) -> DataFrame:
    """Each account's latest record among all pages, without accounts whose latest record is a deletion.

    Records without an Id or a readable ``LastModifiedDate`` do not count.  Among
    records of the same instant the one fetched last decides.  Every task keeps one
    record per account before anything is shuffled, so pages that landed twice need no
    step of their own.
    """
    records = pages.select(*PAGE_KEY, "fetched_at", F.posexplode("records").alias("position", "r")).withColumn(
        "last_modified", parse_iso_instant(F.col("r.LastModifiedDate")))
    recency = F.struct("last_modified", "fetched_at", *PAGE_KEY, "position")
    latest = records.where("r.Id is not null and last_modified is not null").groupBy(F.col("r.Id").alias("account")).agg(
        F.max_by(F.struct("last_modified", *[f"r.{name}" for name in [*ACCOUNT_FIELDS, "IsDeleted"]]), recency).alias("latest"))
    return latest.where(~F.coalesce("latest.IsDeleted", F.lit(False))).select(
        *[f"latest.{name}" for name in [*ACCOUNT_FIELDS, "last_modified"]])


def current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crm accounts as they stand now."""
    return latest_accounts(Landing(spark, data_dir).sources.read_file("crm_account_pages"))


CURRENT_ACCOUNTS_SQL = f"""
WITH records AS (
  SELECT request_id, page_number, fetched_at, unnest(range(len(records))) AS position, unnest(records) AS r FROM crm_account_pages
),
dated AS (SELECT *, {ISO_INSTANT_SQL.format(v='r.LastModifiedDate')} AS last_modified FROM records WHERE r.Id IS NOT NULL),
latest AS (
  SELECT * FROM dated WHERE last_modified IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.Id ORDER BY last_modified DESC, fetched_at DESC, request_id DESC, page_number DESC, position DESC) = 1
)
SELECT {', '.join(f'r.{name}' for name in ACCOUNT_FIELDS)}, last_modified FROM latest WHERE NOT coalesce(r.IsDeleted, false)
"""
