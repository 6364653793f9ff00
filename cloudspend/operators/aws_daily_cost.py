"""AWS daily cost: landed cost responses to one row per day and cost group.

Each configured account's response pages for each open month are read, pages that
landed more than once count once, and every page counts (not only the first). The
first group key is the service and the last the instance type, the order in which
the two dimensions are requested.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.periods import month_keys, open_months
from cloudspend.functions.records import first_last_key
from cloudspend.functions.values import iso_date, to_money
from cloudspend.schemas import AWS_DAILY_COST_COLUMNS
from cloudspend.sources.cost_pages import distinct_pages, extract_metric, flatten_cost_groups

DATA_SOURCE = "COST_API_AWS"
PROVIDER = "AWS"


def daily_cost_sql(period_starts: list[str] | None) -> str:
    """The daily cost load in DuckDB SQL, for the given period starts (None: all)."""
    where = "" if period_starts is None else "WHERE period_start IN (" + ", ".join(f"'{p}'" for p in period_starts) + ")"
    return f"""
WITH pages AS (
  SELECT DISTINCT ON (account_id, period_start, page_no) account_id, period_start, page_no, body
  FROM aws_cost_pages {where}
), buckets AS (
  SELECT p.account_id, a.name AS linked_account_name, p.period_start,
         unnest(json_extract(p.body, '$.results_by_time[*]')) AS b
  FROM pages p JOIN cost_accounts a ON a.account_id = p.account_id
), grp AS (
  SELECT account_id, linked_account_name, period_start, b, unnest(json_extract(b, '$.groups[*]')) AS g
  FROM buckets
)
SELECT account_id, linked_account_name, CAST(period_start AS DATE) AS report_date,
       CAST(json_extract_string(b, '$.time_period.start') AS DATE) AS usage_start_date,
       CAST(json_extract_string(b, '$.time_period.end') AS DATE) AS usage_end_date,
       CAST(json_extract(g, '$.keys') AS VARCHAR[])[1] AS service,
       CAST(json_extract(g, '$.keys') AS VARCHAR[])[-1] AS instance_type,
       TRY_CAST(json_extract_string(g, '$.metrics.UnblendedCost.amount') AS DECIMAL(28,10)) AS amount,
       json_extract_string(g, '$.metrics.UnblendedCost.unit') AS unit,
       '{DATA_SOURCE}' AS data_source, '{PROVIDER}' AS provider, 1 AS auto_generated
FROM grp
"""


# The open-month load of the default window (2024-11 and 2024-12) in DuckDB SQL.
LOAD_AWS_DAILY_COST_SQL = daily_cost_sql(["2024-11-01", "2024-12-01"])


def account_period_pages(pages: DataFrame, accounts: DataFrame, as_of: str | dt.date, months: int | None) -> DataFrame:
    """Distinct pages of configured accounts in the open months, with the account's name.

    The account list is small configuration; one account id maps to one name.
    """
    keys = month_keys(open_months(as_of, months), "yyyy-MM-dd")
    scoped = pages if keys is None else pages.filter(F.col("period_start").isin(*keys))
    named = accounts.select("account_id", F.col("name").alias("linked_account_name"))
    return distinct_pages(scoped).join(named, "account_id")


def project_aws_daily_cost(groups: DataFrame, swap_dimensions: bool = False) -> DataFrame:
    """Names and types the flattened cost groups.

    With `swap_dimensions` the first key is stored as the instance type and the last
    as the service instead.
    """
    first, last = first_last_key(F.col("keys"))
    service, instance_type = (last, first) if swap_dimensions else (first, last)
    metric = extract_metric(F.col("metrics"))
    return groups.select(
        "account_id",
        "linked_account_name",
        iso_date(F.col("period_start")).alias("report_date"),
        iso_date(F.col("bucket_start")).alias("usage_start_date"),
        iso_date(F.col("bucket_end")).alias("usage_end_date"),
        service.alias("service"),
        instance_type.alias("instance_type"),
        to_money(metric.getField("amount")).alias("amount"),
        metric.getField("unit").alias("unit"),
        F.lit(DATA_SOURCE).alias("data_source"),
        F.lit(PROVIDER).alias("provider"),
        F.lit(1).alias("auto_generated"),
    )


def load_aws_daily_cost(
    pages: DataFrame,
    accounts: DataFrame,
    as_of: str | dt.date,
    months: int | None = 2,
    swap_dimensions: bool = False,
) -> DataFrame:
    """One row per day and cost group for every configured account and open month."""
    groups = flatten_cost_groups(account_period_pages(pages, accounts, as_of, months))
    return project_aws_daily_cost(groups, swap_dimensions).select(*AWS_DAILY_COST_COLUMNS)
