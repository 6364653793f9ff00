"""Analytics over the AWS daily cost feed and its landed pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.periods import as_date
from cloudspend.functions.values import iso_date

from cloudspend.operators.aws_daily_cost import daily_cost_sql

SUM = "decimal(38,10)"

# Monthly totals of every landed month's daily cost rows, in DuckDB SQL.
DAILY_COST_MONTHLY_TOTALS_SQL = f"""
SELECT account_id, report_date, unit, max(linked_account_name) AS linked_account_name,
       CAST(sum(amount) AS DECIMAL(38,10)) AS cost, count(DISTINCT usage_start_date) AS days, count(*) AS groups
FROM ({daily_cost_sql(None)}) d
GROUP BY account_id, report_date, unit
"""

# Spend per month, service, instance type and unit over every landed month, in DuckDB SQL.
COST_BY_INSTANCE_TYPE_SQL = f"""
SELECT report_date, service, instance_type, unit, CAST(sum(amount) AS DECIMAL(38,10)) AS cost,
       count(DISTINCT account_id) AS accounts
FROM ({daily_cost_sql(None)}) d
GROUP BY report_date, service, instance_type, unit
"""

# Days of each account's landed months up to 2024-12-18 without cost groups, in DuckDB SQL.
MISSING_COST_DAYS_SQL = f"""
WITH months AS (
  SELECT DISTINCT p.account_id, CAST(p.period_start AS DATE) AS month
  FROM aws_cost_pages p WHERE p.account_id IN (SELECT account_id FROM cost_accounts)
    AND CAST(p.period_start AS DATE) <= DATE '2024-12-18'
), days AS (
  SELECT account_id, CAST(d AS DATE) AS day
  FROM months, unnest(generate_series(month, least(CAST(month + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE),
                                                   DATE '2024-12-18'), INTERVAL 1 DAY)) AS t(d)
), seen AS (SELECT DISTINCT account_id, usage_start_date AS day FROM ({daily_cost_sql(None)}) d)
SELECT account_id, day FROM days
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.account_id = days.account_id AND s.day = days.day)
"""

# Page completeness per configured account and month of the landed span, in DuckDB SQL.
PAGE_COMPLETENESS_SQL = """
WITH span AS (
  SELECT min(CAST(period_start AS DATE)) AS lo, max(CAST(period_start AS DATE)) AS hi FROM aws_cost_pages
), grid AS (
  SELECT a.account_id, CAST(m AS DATE) AS period_start
  FROM (SELECT DISTINCT account_id FROM cost_accounts) a,
       span, unnest(generate_series(span.lo, span.hi, INTERVAL 1 MONTH)) AS t(m)
), stats AS (
  SELECT account_id, CAST(period_start AS DATE) AS period_start, count(*) AS n_rows,
         count(DISTINCT page_no) AS pages, min(page_no) AS lo, max(page_no) AS hi,
         count(DISTINCT page_no) FILTER (WHERE next_page_token IS NULL) AS null_pages,
         max(page_no) FILTER (WHERE next_page_token IS NULL) AS null_page
  FROM aws_cost_pages GROUP BY 1, 2
)
SELECT g.account_id, g.period_start, CAST(coalesce(s.pages, 0) AS INTEGER) AS pages,
       CAST(coalesce(s.n_rows, 0) - coalesce(s.pages, 0) AS INTEGER) AS duplicates,
       coalesce(s.pages > 0 AND s.lo = 1 AND s.hi = s.pages AND s.null_pages = 1 AND s.null_page = s.hi, false)
         AS complete
FROM grid g LEFT JOIN stats s ON s.account_id = g.account_id AND s.period_start = g.period_start
"""


def daily_cost_monthly_totals(daily: DataFrame) -> DataFrame:
    """Monthly totals per account and unit, with days that carry cost and group count."""
    return daily.groupBy("account_id", "report_date", "unit").agg(
        F.max("linked_account_name").alias("linked_account_name"),
        F.sum("amount").cast(SUM).alias("cost"),
        F.count_distinct("usage_start_date").alias("days"),
        F.count(F.lit(1)).alias("groups"),
    )


def cost_by_instance_type(daily: DataFrame) -> DataFrame:
    """Spend per month, service, instance type and unit across all configured accounts."""
    return daily.groupBy("report_date", "service", "instance_type", "unit").agg(
        F.sum("amount").cast(SUM).alias("cost"),
        F.count_distinct("account_id").alias("accounts"),
    )


def page_completeness(pages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per configured account and month of the data span: are the landed pages one complete set?

    The months run from the earliest to the latest landed period (a scalar subquery),
    generated per account with `sequence`, so the grid is one small row per account
    and month. Pages per account-month are reduced by plain aggregates.
    """
    start = iso_date(F.col("period_start"))
    span = pages.select(F.min(start).alias("lo"), F.max(start).alias("hi"))
    months = accounts.select("account_id").distinct().select(
        "account_id",
        F.explode(F.sequence(span.select("lo").scalar(), span.select("hi").scalar(), F.expr("INTERVAL 1 MONTH"))).alias(
            "period_start"
        ),
    )
    null_token = F.col("next_page_token").isNull()
    stats = (
        pages.withColumn("period_start", start)
        .groupBy("account_id", "period_start")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_distinct("page_no").alias("_pages"),
            F.min("page_no").alias("_lo"),
            F.max("page_no").alias("_hi"),
            F.count_distinct(F.when(null_token, F.col("page_no"))).alias("_null_pages"),
            F.max(F.when(null_token, F.col("page_no"))).alias("_null_page"),
        )
    )
    out = months.join(stats, ["account_id", "period_start"], "left")
    pages_n = F.coalesce(F.col("_pages"), F.lit(0))
    complete = (
        (pages_n > 0)
        & (F.col("_lo") == 1)
        & (F.col("_hi") == pages_n)
        & (F.col("_null_pages") == 1)
        & (F.col("_null_page") == F.col("_hi"))
    )
    return out.select(
        "account_id",
        "period_start",
        pages_n.cast("int").alias("pages"),
        (F.coalesce(F.col("_rows"), F.lit(0)) - pages_n).cast("int").alias("duplicates"),
        F.coalesce(complete, F.lit(False)).alias("complete"),
    )


def missing_cost_days(daily: DataFrame, pages: DataFrame, accounts: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Days of each account's landed months (up to as_of) with no cost group at all.

    Days are generated per account-month with `sequence` (at most 31 rows each) and
    the days that carry cost are removed with an anti join on (account, day).
    """
    last = F.lit(as_date(as_of))
    months = (
        pages.join(accounts.select("account_id").distinct(), "account_id", "left_semi")
        .select("account_id", iso_date(F.col("period_start")).alias("month"))
        .distinct()
        .filter(F.col("month") <= last)
    )
    month_end = F.date_sub(F.add_months("month", 1), 1)
    days = months.select(
        "account_id", F.explode(F.sequence("month", F.least(month_end, last))).alias("day")
    )
    seen = daily.select("account_id", F.col("usage_start_date").alias("day")).distinct()
    return days.join(seen, ["account_id", "day"], "left_anti")
