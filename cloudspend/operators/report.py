"""Consolidation: the three feeds conformed, tagged with an engagement, and totalled.

Staging rows keep one row per loaded row of every feed, none dropped or merged. The
report totals them per month, engagement, provider and currency. Sums stay in exact
decimals, so non-null cost is conserved per currency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.joins import bounded_broadcast
from cloudspend.functions.records import union_batches

from cloudspend.functions.periods import month_keys, open_months
from cloudspend.operators.aws_daily_cost import daily_cost_sql
from cloudspend.operators.aws_line_items import aws_line_items_sql
from cloudspend.operators.azure_usage import azure_usage_sql

UNMAPPED = "UNMAPPED"
DEFAULT_AZURE_CURRENCY = "USD"
STAGING_COLUMNS = [
    "report_date", "provider", "data_source", "account_key", "usage_date", "service", "cost", "currency",
]


def staging_sql(as_of: str, months: int | None, azure_currency: str = "USD") -> str:
    """The staging rows in DuckDB SQL: the three loads conformed, with their engagement."""
    window = open_months(as_of, months)
    return f"""
WITH conformed AS (
  SELECT report_date, 'AWS' AS provider, 'AWS' AS data_source, linked_account_name AS account_key,
         CAST(usage_start_date AS DATE) AS usage_date, product_name AS service, total_cost AS cost,
         currency_code AS currency
  FROM ({aws_line_items_sql(month_keys(window, "yyyy-MM"))}) items
  UNION ALL
  SELECT report_date, provider, data_source, linked_account_name, usage_start_date, service, amount, unit
  FROM ({daily_cost_sql(month_keys(window, "yyyy-MM-dd"))}) daily
  UNION ALL
  SELECT report_date, source, data_source, subscription_guid, billing_date, meter_category, extended_cost,
         '{azure_currency}'
  FROM ({azure_usage_sql(month_keys(window, "MM-yyyy"))}) usage
), lookup AS (
  SELECT provider, account_key, max(engagement) AS engagement FROM engagement_map GROUP BY ALL
)
SELECT c.report_date, c.provider, c.data_source, c.account_key, c.usage_date, c.service, c.cost, c.currency,
       coalesce(l.engagement, '{UNMAPPED}') AS engagement
FROM conformed c LEFT JOIN lookup l ON l.provider = c.provider AND l.account_key = c.account_key
"""


def report_sql(as_of: str, months: int | None, azure_currency: str = "USD") -> str:
    """The engagement report in DuckDB SQL."""
    return f"""
SELECT report_date, engagement, provider, currency, CAST(sum(cost) AS DECIMAL(38,10)) AS total_cost
FROM ({staging_sql(as_of, months, azure_currency)}) staging GROUP BY ALL
"""


# The report and its staging rows for the default window, in DuckDB SQL.
STAGING_ROWS_SQL = staging_sql("2024-12-18", 2)
BUILD_ENGAGEMENT_REPORT_SQL = report_sql("2024-12-18", 2)


def conform_aws_line_items(items: DataFrame) -> DataFrame:
    """AWS line items in the consolidated shape."""
    return items.select(
        "report_date",
        F.lit("AWS").alias("provider"),
        F.lit("AWS").alias("data_source"),
        F.col("linked_account_name").alias("account_key"),
        F.to_date("usage_start_date").alias("usage_date"),
        F.col("product_name").alias("service"),
        F.col("total_cost").alias("cost"),
        F.col("currency_code").alias("currency"),
    )


def conform_aws_daily_cost(daily: DataFrame) -> DataFrame:
    """AWS daily cost rows in the consolidated shape."""
    return daily.select(
        "report_date",
        "provider",
        "data_source",
        F.col("linked_account_name").alias("account_key"),
        F.col("usage_start_date").alias("usage_date"),
        "service",
        F.col("amount").alias("cost"),
        F.col("unit").alias("currency"),
    )


def conform_azure_usage(usage: DataFrame, azure_currency: str = DEFAULT_AZURE_CURRENCY) -> DataFrame:
    """Azure usage rows in the consolidated shape; the export has no currency, so it is given."""
    return usage.select(
        "report_date",
        F.col("source").alias("provider"),
        "data_source",
        F.col("subscription_guid").alias("account_key"),
        F.col("billing_date").alias("usage_date"),
        F.col("meter_category").alias("service"),
        F.col("extended_cost").alias("cost"),
        F.lit(azure_currency).alias("currency"),
    )


def consolidate_providers(
    aws_items: DataFrame | None = None,
    aws_daily: DataFrame | None = None,
    azure: DataFrame | None = None,
    azure_currency: str = DEFAULT_AZURE_CURRENCY,
) -> DataFrame:
    """Stacks the conformed feeds (UNION ALL); any feed may be omitted."""
    parts = []
    if aws_items is not None:
        parts.append(conform_aws_line_items(aws_items))
    if aws_daily is not None:
        parts.append(conform_aws_daily_cost(aws_daily))
    if azure is not None:
        parts.append(conform_azure_usage(azure, azure_currency))
    if not parts:
        raise ValueError("at least one feed is required")
    return union_batches(*parts)


def engagement_lookup(mapping: DataFrame) -> DataFrame:
    """One row per (provider, account_key) of the hand-kept map.

    Repeated identical rows count once; a key with two different non-null engagements
    fails the job when the lookup runs.
    """
    grouped = mapping.groupBy("provider", "account_key").agg(
        F.count_distinct("engagement").alias("_engagements"),
        F.max("engagement").alias("_engagement"),
    )
    conflict = F.concat(
        F.lit("engagement map key has conflicting engagements: "),
        F.col("provider"),
        F.lit("/"),
        F.col("account_key"),
    )
    return grouped.select(
        "provider",
        "account_key",
        F.when(F.col("_engagements") > 1, F.raise_error(conflict)).otherwise(F.col("_engagement")).alias("engagement"),
    )


def assign_engagement(costs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Adds `engagement`: exact match on provider and account_key, else 'UNMAPPED'.

    The lookup has one row per key, so the left join keeps the row count. The map is
    hand-kept configuration; its row count bounds the lookup, which is broadcast
    when within the broadcast limit.
    """
    lookup = engagement_lookup(mapping).withColumnRenamed("engagement", "_engagement")
    joined = costs.join(bounded_broadcast(lookup, mapping.count()), ["provider", "account_key"], "left")
    return joined.withColumn("engagement", F.coalesce(F.col("_engagement"), F.lit(UNMAPPED))).drop("_engagement")


def staging_rows(
    aws_items: DataFrame | None,
    aws_daily: DataFrame | None,
    azure: DataFrame | None,
    mapping: DataFrame,
    azure_currency: str = DEFAULT_AZURE_CURRENCY,
) -> DataFrame:
    """Conformed cost rows of all feeds with their engagement (the staging table)."""
    rows = assign_engagement(consolidate_providers(aws_items, aws_daily, azure, azure_currency), mapping)
    return rows.select(*STAGING_COLUMNS, "engagement")


def aws_feed_overlap_keys(aws_items: DataFrame, aws_daily: DataFrame) -> DataFrame:
    """(account_key, report_date) present in both AWS feeds, compared exactly."""
    a = aws_items.select(F.col("linked_account_name").alias("account_key"), "report_date").distinct()
    b = aws_daily.select(F.col("linked_account_name").alias("account_key"), "report_date").distinct()
    return a.join(b, ["account_key", "report_date"])


def cost_by_engagement(staging: DataFrame) -> DataFrame:
    """The report's totals of staging rows; fails when an account-month is in both AWS feeds.

    Staging rows are first summed per account and data source. A window over each
    account-month of that small aggregate (a few rows each) flags keys that both AWS
    feeds carry, and the final totals raise if any flag is set, so the check rides
    in the same plan and each feed is scanned once.
    """
    fine = staging.groupBy("report_date", "engagement", "provider", "currency", "account_key", "data_source").agg(
        F.sum("cost").alias("cost")
    )
    aws_source = F.when((F.col("provider") == "AWS") & F.col("account_key").isNotNull(), F.col("data_source"))
    account_month = Window.partitionBy("account_key", "report_date")
    flagged = fine.withColumn(
        "_both_feeds", F.coalesce(F.min(aws_source).over(account_month) != F.max(aws_source).over(account_month), F.lit(False))
    )
    totals = flagged.groupBy("report_date", "engagement", "provider", "currency").agg(
        F.sum("cost").cast("decimal(38,10)").alias("total_cost"), F.max("_both_feeds").alias("_both_feeds")
    )
    message = F.lit("an AWS account and month is present in both AWS feeds and would be counted twice")
    return totals.select(
        "report_date",
        "engagement",
        "provider",
        "currency",
        F.when(F.col("_both_feeds"), F.raise_error(message).cast("decimal(38,10)"))
        .otherwise(F.col("total_cost"))
        .alias("total_cost"),
    )


def build_engagement_report(
    aws_items: DataFrame | None,
    aws_daily: DataFrame | None,
    azure: DataFrame | None,
    mapping: DataFrame,
    azure_currency: str = DEFAULT_AZURE_CURRENCY,
) -> DataFrame:
    """The engagement cost report of loaded feed rows."""
    return cost_by_engagement(staging_rows(aws_items, aws_daily, azure, mapping, azure_currency))
