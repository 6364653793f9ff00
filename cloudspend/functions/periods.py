"""Billing periods: the open reload window and the period keys each feed uses.

Time enters only through an explicit `as_of` date. The open months are the month of
`as_of` and the `months - 1` months before it; they are computed on the driver as
literals so that filters on them reach the scan and prune partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    """Accept an ISO date string or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def shift_month(day: dt.date, months: int) -> dt.date:
    """First day of the month `months` away from the month of `day`."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def open_months(as_of: str | dt.date, months: int | None) -> list[dt.date] | None:
    """First days of the open months, oldest first; None means every month is open."""
    if months is None:
        return None
    if months < 1:
        raise ValueError("months must be at least 1")
    day = as_date(as_of)
    return [shift_month(day, -k) for k in range(months - 1, -1, -1)]


def refresh_cutoff(as_of: str | dt.date, months: int) -> dt.date:
    """Newest month that a reload keeps: the first day `months` months before as_of's month."""
    return shift_month(as_date(as_of), -months)


def billing_periods(spark: SparkSession, as_of: str | dt.date, months: int = 2) -> DataFrame:
    """One row per open month, as a DataFrame with `period_start` (date)."""
    first = shift_month(as_date(as_of), 1 - months)
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(first), F.add_months(F.lit(first), months - 1), F.expr("INTERVAL 1 MONTH"))
        ).alias("period_start")
    )


def month_start(col: Column) -> Column:
    """First day of the month of a date column."""
    return F.trunc(col, "MM")


def period_end(col: Column) -> Column:
    """First day of the month after the month of `col`."""
    return F.add_months(F.trunc(col, "MM"), 1)


def month_key_to_date(key: Column, style: str) -> Column:
    """Period key text to the first day of its month.

    Styles: 'yyyy-MM' (AWS exports), 'MM-yyyy' (Azure usage), 'yyyyMM' (price sheets)
    and 'yyyy-MM-dd' (cost responses).
    """
    return F.try_to_date(key, style)


def format_period_key(col: Column, style: str) -> Column:
    """First-of-month date to the period key text of a feed (see month_key_to_date)."""
    return F.date_format(col, style)


def in_open_months(report_date: Column, months: list[dt.date] | None) -> Column:
    """Filter for the open months; always true when every month is open."""
    if months is None:
        return F.lit(True)
    return report_date.isin(*months)


def month_keys(months: list[dt.date] | None, style: str) -> list[str] | None:
    """The open months written as period keys of a feed (for filters on raw key columns)."""
    if months is None:
        return None
    pattern = {"yyyy-MM": "%Y-%m", "MM-yyyy": "%m-%Y", "yyyyMM": "%Y%m", "yyyy-MM-dd": "%Y-%m-%d"}[style]
    return [m.strftime(pattern) for m in months]
