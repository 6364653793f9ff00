"""What changes between two monthly price sheets cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.periods import month_keys, open_months
from cloudspend.operators.azure_usage import azure_usage_sql, kept_usage_records, project_azure_usage
from cloudspend.sources.price_sheets import PRICE_SHEET_ENTRIES_SQL, price_sheet_entries

# December's usage at November's prices, in DuckDB SQL.
PRICE_CHANGE_IMPACT_SQL = f"""
WITH prices AS (
  SELECT enrollment, billing_period, meter_id, min(unit_price) AS price
  FROM ({PRICE_SHEET_ENTRIES_SQL.replace("azure_price_sheets", "azure_revised_price_sheets")}) GROUP BY ALL
), spend AS (
  SELECT l.enrollment, u.meter, CAST(coalesce(sum(u.extended_cost), 0) AS DECIMAL(38,10)) AS cost
  FROM ({azure_usage_sql(["12-2024"])}) u JOIN azure_usage_lines l USING (line_id) GROUP BY ALL
)
SELECT s.enrollment, s.meter, s.cost, b.price AS previous_price, a.price,
       CASE WHEN a.price <> 0 THEN CAST(s.cost AS DOUBLE) * CAST(b.price AS DOUBLE) / CAST(a.price AS DOUBLE) END AS repriced_cost,
       CASE WHEN a.price <> 0 THEN CAST(s.cost AS DOUBLE) * CAST(a.price - b.price AS DOUBLE) / CAST(a.price AS DOUBLE) + 0.0 END AS price_effect
FROM spend s
LEFT JOIN prices a ON a.enrollment = s.enrollment AND a.meter_id = s.meter AND a.billing_period = '202412'
LEFT JOIN prices b ON b.enrollment = s.enrollment AND b.meter_id = s.meter AND b.billing_period = '202411'
"""


def price_change_impact(usage_lines: DataFrame, price_sheets: DataFrame, as_of: str | dt.date) -> DataFrame:
    """The month's Azure spend per enrollment and meter, and what it would be at last month's prices.

    A meter's price is the lowest that the enrollment's sheet of the month lists for it.
    price_effect is the part of the cost due to the change, exactly 0 for an unchanged price.
    Both results are null where a price is missing or the current one is 0. A null meter has
    no price.
    """
    before, now = month_keys(open_months(as_of, 2), "yyyyMM")
    spend = project_azure_usage(kept_usage_records(usage_lines, as_of, 1)).groupBy("enrollment", "meter").agg(
        F.coalesce(F.sum("extended_cost"), F.lit(0)).cast("decimal(38,10)").alias("cost")
    )
    entries = price_sheet_entries(price_sheets.filter(F.col("billing_period").isin(before, now)))
    lowest = lambda period: F.min(F.when(F.col("billing_period") == period, F.col("unit_price")))
    # Both months in one pass over the entries.
    prices = entries.groupBy("enrollment", F.col("meter_id").alias("meter")).agg(lowest(before).alias("previous_price"), lowest(now).alias("price"))
    cost, price, previous = F.col("cost").cast("double"), F.col("price"), F.col("previous_price")
    change = (price - previous).cast("double")
    return spend.join(prices, ["enrollment", "meter"], "left").select(
        "enrollment", "meter", "cost", "previous_price", "price",
        F.when(price != 0, cost * previous.cast("double") / price.cast("double")).alias("repriced_cost"),
        # Adding 0 turns the -0 of a credit at an unchanged price into 0.
        F.when(price != 0, cost * change / price.cast("double") + F.lit(0.0)).alias("price_effect"),
    )
