"""Whether a month's report can be published as final."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.periods import as_date, billing_periods, month_key_to_date, shift_month
from cloudspend.operators.aws_analytics import INVOICE_STATUS_SQL
from cloudspend.operators.daily_cost_analytics import PAGE_COMPLETENESS_SQL
from cloudspend.operators.line_audit import CSV_REJECTS_SQL
from cloudspend.operators.spend_analytics import UNMAPPED_SPEND_SQL

BLOCKING = ["estimated_payers", "incomplete_accounts", "missing_sheets"]

# The checklist of January 2023 to December 2024 in DuckDB SQL.
MONTH_CLOSE_CHECKLIST_SQL = f"""
WITH months AS (
  SELECT CAST(m AS DATE) AS report_date FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)
), counts AS (
  SELECT m.report_date,
    (SELECT count(*) FROM ({INVOICE_STATUS_SQL}) i WHERE i.report_date = m.report_date AND status <> 'invoiced') AS estimated_payers,
    (SELECT count(*) FROM ({PAGE_COMPLETENESS_SQL}) p WHERE p.period_start = m.report_date AND NOT complete) AS incomplete_accounts,
    (SELECT count(DISTINCT enrollment) FROM azure_usage_lines l WHERE usage_month = strftime(m.report_date, '%m-%Y')
       AND NOT EXISTS (SELECT 1 FROM azure_price_sheets s WHERE s.enrollment = l.enrollment
                       AND billing_period = substr(usage_month, 4, 4) || substr(usage_month, 1, 2))) AS missing_sheets,
    (SELECT count(*) FROM ({CSV_REJECTS_SQL}) r LEFT JOIN aws_bill_lines a ON r.feed = 'aws' AND a.line_id = r.line_id
       LEFT JOIN azure_usage_lines u ON r.feed = 'azure' AND u.line_id = r.line_id
     WHERE a.bill_month = strftime(m.report_date, '%Y-%m') OR u.usage_month = strftime(m.report_date, '%m-%Y')) AS malformed_lines,
    (SELECT count(DISTINCT (provider, account_key)) FROM ({UNMAPPED_SPEND_SQL}) s WHERE s.report_date = m.report_date) AS unmapped_accounts
  FROM months m
)
SELECT *, report_date < DATE '2024-12-01' AND estimated_payers = 0 AND incomplete_accounts = 0 AND missing_sheets = 0 AS ready
FROM counts
"""


def missing_price_sheets(usage_lines: DataFrame, price_sheets: DataFrame) -> DataFrame:
    """report_date and enrollment where usage has landed but no price sheet has."""
    used = usage_lines.select(month_key_to_date(F.col("usage_month"), "MM-yyyy").alias("report_date"), "enrollment").distinct()
    priced = price_sheets.select(month_key_to_date(F.col("billing_period"), "yyyyMM").alias("report_date"), "enrollment")
    return used.join(priced, ["report_date", "enrollment"], "left_anti")


def month_close_checklist(
    invoices: DataFrame,
    pages: DataFrame,
    missing_sheets: DataFrame,
    rejects: DataFrame,
    unmapped: DataFrame,
    as_of: str | dt.date,
    months: int,
) -> DataFrame:
    """One row per month up to that of `as_of`, with what is still open in each feed.

    A month is ready when it is over, every payer is invoiced, every account's cost pages are
    complete and every enrollment has a price sheet. Malformed lines and accounts without an
    engagement are counted but don't hold it up.
    """
    one = F.lit(1)
    accounts = unmapped.select("report_date", "provider", "account_key").distinct()
    parts = {
        "estimated_payers": invoices.filter(F.col("status") != "invoiced"),
        "incomplete_accounts": pages.filter(~F.col("complete")).withColumnRenamed("period_start", "report_date"),
        "missing_sheets": missing_sheets,
        "malformed_lines": rejects,
        "unmapped_accounts": accounts,
    }
    grid = billing_periods(invoices.sparkSession, as_of, months).withColumnRenamed("period_start", "report_date")
    for name, found in parts.items():
        counts = found.groupBy("report_date").agg(F.count(one).alias(name))
        grid = grid.join(counts, "report_date", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    clear = F.forall(F.array(*BLOCKING), lambda n: n == 0)
    return grid.withColumn("ready", (F.col("report_date") < F.lit(shift_month(as_date(as_of), 0))) & clear)
