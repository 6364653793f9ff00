"""The engagement report in one reporting currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.periods import month_key_to_date
from cloudspend.operators.report import report_sql

# The report of every landed month converted to the reporting currency, in DuckDB SQL.
CROSS_CURRENCY_REPORT_SQL = f"""
SELECT r.report_date, r.engagement, r.provider,
       CAST(sum(round(CAST(r.total_cost AS DECIMAL(24,10)) * CAST(x.rate AS DECIMAL(14,8)), 6)) AS DECIMAL(38,6)) AS total_cost,
       count(*) FILTER (WHERE r.total_cost IS NOT NULL AND x.rate IS NULL) AS unconverted
FROM ({report_sql("2024-12-18", None)}) r
LEFT JOIN (SELECT DISTINCT * FROM exchange_rates) x
  ON x.currency = r.currency AND x.rate_month = strftime(r.report_date, '%Y-%m')
GROUP BY ALL
"""


def cross_currency_report(report: DataFrame, rates: DataFrame) -> DataFrame:
    """Report totals converted at the rate of their own month and currency, per engagement and provider.

    Amounts are rounded to six decimals, halves away from zero, before they are added up.
    `unconverted` counts the rows with a cost but no rate, so every cost is in one or the
    other. Repeated rates count once.
    """
    known = rates.select(month_key_to_date(F.col("rate_month"), "yyyy-MM").alias("report_date"), "currency", "rate").distinct()
    converted = F.round(F.col("total_cost") * F.col("rate"), 6).cast("decimal(38,6)")
    missing = F.col("total_cost").isNotNull() & F.col("rate").isNull()
    return report.join(known, ["report_date", "currency"], "left").groupBy("report_date", "engagement", "provider").agg(
        F.sum(converted).cast("decimal(38,6)").alias("total_cost"), F.count_if(missing).alias("unconverted")
    )
