"""Engagement spend against budgets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.periods import as_date, month_key_to_date, shift_month
from cloudspend.operators.report import UNMAPPED

SUM = "decimal(38,10)"
BUDGET = "decimal(28,2)"
RUN_RATE_MONTHS = 3
LAST_MONTH = dt.date(9999, 12, 1)


def monthly_budgets(budgets: DataFrame) -> DataFrame:
    """report_date, engagement, currency and budget: the month's rows added up, null while none is approved."""
    month = month_key_to_date(F.col("budget_month"), "yyyy-MM").alias("report_date")
    return budgets.groupBy(month, "engagement", "currency").agg(F.sum("amount").cast(BUDGET).alias("budget"))


def _months_until(spent: Column, per_month: Column, limit: Column) -> Column:
    """After how many more months (1 or more) the spend exceeds `limit`; null if it never does.

    The rate is given for RUN_RATE_MONTHS months, so that everything stays exact.
    """
    left = (limit - spent) * RUN_RATE_MONTHS
    far = left.cast("double") / per_month.cast("double") > 12 * 9999
    return F.when(per_month > left, 1).when((per_month > 0) & ~far, F.floor(left / per_month).cast("int") + 1)


def engagement_budget_burn(spend: DataFrame, budgets: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Monthly and running spend against the budget, and the month in which the budget runs out.

    `spend` has report_date, engagement, currency and cost. There is a row for every month up
    to that of `as_of` with spend or a budget. The budget runs out in the first earlier month
    whose running spend exceeds the total budget, or else in the month by whose end the spend
    so far, continued at the mean of the last three months, exceeds it. The month is computed,
    not searched for, so a budget that lasts for centuries costs no more than another.
    """
    now = shift_month(as_date(as_of), 0)
    recent = shift_month(now, -RUN_RATE_MONTHS)
    costs = spend.select("report_date", "engagement", "currency", "cost", F.lit(None).cast(BUDGET).alias("budget"))
    amounts = monthly_budgets(budgets).select("report_date", "engagement", "currency", F.lit(None).cast(SUM).alias("cost"), "budget")
    months = costs.unionByName(amounts).groupBy("report_date", "engagement", "currency").agg(
        F.coalesce(F.sum("cost"), F.lit(0)).cast(SUM).alias("cost"), F.sum("budget").cast(BUDGET).alias("_budget")
    )
    whole = Window.partitionBy("engagement", "currency")
    running = whole.orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    date, cost = F.col("report_date"), F.col("cost")
    totals = months.withColumns(
        {
            "cumulative_cost": F.sum("cost").over(running).cast(SUM),
            "cumulative_budget": F.coalesce(F.sum("_budget").over(running), F.lit(0)).cast("decimal(38,2)"),
            "total_budget": F.sum("_budget").over(whole).cast(BUDGET),
            "_spent": F.coalesce(F.sum(F.when(date < now, cost)).over(whole), F.lit(0)).cast(SUM),
            "_recent": F.coalesce(F.sum(F.when((date >= recent) & (date < now), cost)).over(whole), F.lit(0)).cast(SUM),
        }
    )
    exceeded = F.min(F.when((date < now) & (F.col("cumulative_cost") > F.col("total_budget")), date)).over(whole)
    later = F.add_months(F.lit(now), _months_until(F.col("_spent"), F.col("_recent"), F.col("total_budget")) - 1)
    runs_out = F.coalesce(exceeded, F.when(later <= LAST_MONTH, later))
    return totals.withColumn("runs_out", runs_out).filter(date <= now).select(
        "report_date", "engagement", "currency", "cost", F.coalesce("_budget", F.lit(0)).cast(BUDGET).alias("budget"),
        "cumulative_cost", "cumulative_budget", "total_budget",
        (F.col("_recent").cast("double") / RUN_RATE_MONTHS).alias("run_rate"), "runs_out",
    )


def budget_alerts(spend: DataFrame, budgets: DataFrame) -> DataFrame:
    """Months in which an engagement's spend exceeds its budget in the same currency.

    `spend` has report_date, engagement, currency and cost. Spend without an engagement and
    months without an approved amount raise no alert.
    """
    costs = spend.filter(F.col("engagement") != UNMAPPED).groupBy("report_date", "engagement", "currency").agg(F.sum("cost").cast(SUM).alias("cost"))
    over = costs.join(monthly_budgets(budgets), ["report_date", "engagement", "currency"]).filter("cost > budget")
    return over.withColumn("excess", (F.col("cost") - F.col("budget")).cast(SUM))
