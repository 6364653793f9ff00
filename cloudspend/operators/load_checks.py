"""Checks of a load before it is published: control totals per feed and open month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.functions.csv_lines import is_well_formed
from cloudspend.functions.periods import month_key_to_date, open_months
from cloudspend.operators.aws_line_items import open_bill_lines
from cloudspend.operators.azure_usage import open_usage_lines

SUM = "decimal(38,10)"
FEEDS = ("aws_line_items", "aws_daily_cost", "azure_usage")


def _loaded(df: DataFrame, feed: str, cost: str) -> DataFrame:
    return df.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.sum(cost).cast(SUM).alias("cost")
    ).withColumn("feed", F.lit(feed))


def _rejected(lines: DataFrame, feed: str, month_col: str, style: str) -> DataFrame:
    return (
        lines.filter(~is_well_formed(F.col("line")))
        .groupBy(month_key_to_date(F.col(month_col), style).alias("report_date"))
        .agg(F.count(F.lit(1)).alias("rejected_lines"))
        .withColumn("feed", F.lit(feed))
    )


def load_control_totals(
    spark: SparkSession,
    items: DataFrame,
    daily: DataFrame,
    usage: DataFrame,
    bill_lines: DataFrame,
    usage_lines: DataFrame,
    as_of: str | dt.date,
    months: int = 2,
) -> DataFrame:
    """Rows loaded, lines rejected and cost loaded per feed and open month.

    The grid of feeds and open months comes from the parameters, so a month with no
    data still reports zeros.
    """
    window = open_months(as_of, months)
    grid = spark.createDataFrame([(f, m) for f in FEEDS for m in window], "feed string, report_date date")
    loaded = (
        _loaded(items, "aws_line_items", "total_cost")
        .unionByName(_loaded(daily, "aws_daily_cost", "amount"))
        .unionByName(_loaded(usage, "azure_usage", "extended_cost"))
    )
    rejected = _rejected(open_bill_lines(bill_lines, as_of, months), "aws_line_items", "bill_month", "yyyy-MM").unionByName(
        _rejected(open_usage_lines(usage_lines, as_of, months).filter(F.col("line_no") > 1), "azure_usage", "usage_month", "MM-yyyy")
    )
    out = grid.join(loaded, ["feed", "report_date"], "left").join(rejected, ["feed", "report_date"], "left")
    return out.select(
        "feed",
        "report_date",
        F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint").alias("loaded_rows"),
        F.coalesce(F.col("rejected_lines"), F.lit(0)).cast("bigint").alias("rejected_lines"),
        "cost",
    )
