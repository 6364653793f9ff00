"""Cross-feed spend analytics over the conformed staging rows.

The staging rows carry report_date, provider, data_source, account_key, usage_date,
service, cost, currency and engagement for every loaded row of every feed. Each
analytic first reduces them with a partial aggregation, so windows and rankings
only ever see one row per account, service or day, never raw cost rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.periods import as_date, shift_month

from cloudspend.operators.report import cost_by_engagement, staging_sql

SUM = "decimal(38,10)"
GROUP = ["report_date", "engagement", "provider", "currency"]

# DuckDB statements over the staging rows of every landed month.
_STAGING = f"({staging_sql('2024-12-18', None)}) staging"

COST_BY_SERVICE_MONTH_SQL = f"""
SELECT report_date, provider, service, currency, CAST(sum(cost) AS DECIMAL(38,10)) AS cost
FROM {_STAGING} GROUP BY ALL
"""

DAILY_SPEND_BY_ACCOUNT_SQL = f"""
SELECT provider, account_key, usage_date, currency, CAST(sum(cost) AS DECIMAL(38,10)) AS cost, count(*) AS rows
FROM {_STAGING} GROUP BY ALL
"""

TOP_ACCOUNTS_BY_MONTH_SQL = f"""
SELECT report_date, currency, CAST(rank AS INTEGER) AS rank, provider, account_key, engagement, cost FROM (
  SELECT *, row_number() OVER (PARTITION BY report_date, currency
                               ORDER BY cost DESC, provider ASC NULLS LAST, account_key ASC NULLS LAST) AS rank
  FROM (SELECT report_date, currency, provider, account_key, max(engagement) AS engagement,
               CAST(sum(cost) AS DECIMAL(38,10)) AS cost
        FROM {_STAGING} GROUP BY report_date, currency, provider, account_key)
  WHERE cost IS NOT NULL
) WHERE rank <= 10
"""

TOP_SERVICES_PER_ENGAGEMENT_SQL = f"""
SELECT report_date, engagement, currency, CAST(rank AS INTEGER) AS rank, service, cost FROM (
  SELECT *, row_number() OVER (PARTITION BY report_date, engagement, currency
                               ORDER BY cost DESC, service ASC NULLS LAST) AS rank
  FROM (SELECT report_date, engagement, currency, service, CAST(sum(cost) AS DECIMAL(38,10)) AS cost
        FROM {_STAGING} GROUP BY ALL)
  WHERE cost IS NOT NULL
) WHERE rank <= 5
"""

ENGAGEMENT_CUMULATIVE_SPEND_SQL = f"""
SELECT report_date, engagement, currency, cost,
       CAST(sum(cost) OVER (PARTITION BY engagement, currency ORDER BY report_date) AS DECIMAL(38,10)) AS cumulative
FROM (SELECT report_date, engagement, currency, CAST(coalesce(sum(cost), 0) AS DECIMAL(38,10)) AS cost
      FROM {_STAGING} GROUP BY ALL)
"""

MONTH_TO_DATE_SPEND_SQL = f"""
SELECT engagement, provider, currency, usage_date, daily_cost,
       CAST(sum(daily_cost) OVER (PARTITION BY engagement, provider, currency, date_trunc('month', usage_date)
                                  ORDER BY usage_date) AS DECIMAL(38,10)) AS month_to_date
FROM (SELECT engagement, provider, currency, usage_date, CAST(sum(cost) AS DECIMAL(38,10)) AS daily_cost
      FROM {_STAGING} WHERE usage_date IS NOT NULL AND cost IS NOT NULL GROUP BY ALL)
"""

ENGAGEMENT_MONTH_OVER_MONTH_SQL = f"""
WITH totals AS (
  SELECT report_date, engagement, provider, currency, CAST(coalesce(sum(cost), 0) AS DECIMAL(38,10)) AS cost
  FROM {_STAGING} GROUP BY ALL
), landed AS (SELECT DISTINCT report_date FROM totals),
keys AS (
  SELECT report_date, engagement, provider, currency FROM totals
  UNION
  SELECT CAST(t.report_date + INTERVAL 1 MONTH AS DATE), t.engagement, t.provider, t.currency
  FROM totals t JOIN landed l ON l.report_date = CAST(t.report_date + INTERVAL 1 MONTH AS DATE)
)
SELECT k.report_date, k.engagement, k.provider, k.currency,
       coalesce(c.cost, 0) AS cost, coalesce(p.cost, 0) AS previous_cost,
       CAST(coalesce(c.cost, 0) - coalesce(p.cost, 0) AS DECIMAL(38,10)) AS change
FROM keys k
LEFT JOIN totals c ON c.report_date = k.report_date AND c.engagement = k.engagement AND c.provider = k.provider
  AND c.currency IS NOT DISTINCT FROM k.currency
LEFT JOIN totals p ON p.report_date = CAST(k.report_date - INTERVAL 1 MONTH AS DATE) AND p.engagement = k.engagement
  AND p.provider = k.provider AND p.currency IS NOT DISTINCT FROM k.currency
"""

NEW_AND_DROPPED_ACCOUNTS_SQL = f"""
WITH present AS (SELECT DISTINCT provider, account_key, report_date FROM {_STAGING}),
landed AS (SELECT DISTINCT report_date FROM present)
SELECT c.provider, c.account_key, c.report_date, 'new' AS status
FROM present c JOIN landed l ON l.report_date = CAST(c.report_date - INTERVAL 1 MONTH AS DATE)
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.provider = c.provider
                  AND p.account_key IS NOT DISTINCT FROM c.account_key
                  AND p.report_date = CAST(c.report_date - INTERVAL 1 MONTH AS DATE))
UNION ALL
SELECT p.provider, p.account_key, CAST(p.report_date + INTERVAL 1 MONTH AS DATE), 'dropped'
FROM present p JOIN landed l ON l.report_date = CAST(p.report_date + INTERVAL 1 MONTH AS DATE)
WHERE NOT EXISTS (SELECT 1 FROM present c WHERE c.provider = p.provider
                  AND c.account_key IS NOT DISTINCT FROM p.account_key
                  AND c.report_date = CAST(p.report_date + INTERVAL 1 MONTH AS DATE))
"""

UNMAPPED_SPEND_SQL = f"""
SELECT provider, account_key, report_date, currency, CAST(sum(cost) AS DECIMAL(38,10)) AS cost, count(*) AS rows
FROM {_STAGING} WHERE engagement = 'UNMAPPED' GROUP BY ALL
"""


def _total(col: str = "cost", alias: str = "cost") -> F.Column:
    return F.sum(col).cast(SUM).alias(alias)


def cost_by_service_month(staging: DataFrame) -> DataFrame:
    """Spend per month, provider, service and currency."""
    return staging.groupBy("report_date", "provider", "service", "currency").agg(_total())


def daily_spend_by_account(staging: DataFrame) -> DataFrame:
    """Daily spend per provider, account and currency."""
    return staging.groupBy("provider", "account_key", "usage_date", "currency").agg(
        _total(), F.count(F.lit(1)).alias("rows")
    )


def unmapped_spend(staging: DataFrame) -> DataFrame:
    """Accounts with spend but no engagement, per month and currency."""
    return (
        staging.filter(F.col("engagement") == "UNMAPPED")
        .groupBy("provider", "account_key", "report_date", "currency")
        .agg(_total(), F.count(F.lit(1)).alias("rows"))
    )


def engagement_spend_by_account(staging: DataFrame) -> DataFrame:
    """Each engagement's monthly spend by account, with the account's share of the total."""
    per_account = staging.groupBy(*GROUP, "account_key").agg(_total())
    totals = per_account.groupBy(*(F.col(key).alias(f"_{key}") for key in GROUP)).agg(_total("cost", "engagement_total"))
    same = reduce(Column.__and__, (F.col(key).eqNullSafe(F.col(f"_{key}")) for key in GROUP))
    return per_account.join(totals, same).withColumn(
        "share",
        F.when(
            F.col("cost").isNotNull() & (F.col("engagement_total") != 0),
            F.col("cost").cast("double") / F.col("engagement_total").cast("double"),
        ),
    ).select(*GROUP, "account_key", "cost", "engagement_total", "share")


def engagement_cumulative_spend(staging: DataFrame) -> DataFrame:
    """Monthly and running spend per engagement and currency across providers.

    The months are those of the engagement report, so an account that both AWS feeds
    carry in one month fails the job here as well.
    """
    monthly = cost_by_engagement(staging).groupBy("report_date", "engagement", "currency").agg(
        F.coalesce(F.sum("total_cost"), F.lit(0)).cast(SUM).alias("cost")
    )
    running = (
        Window.partitionBy("engagement", "currency")
        .orderBy("report_date")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.withColumn("cumulative", F.sum("cost").over(running).cast(SUM))


def _ranked(df: DataFrame, partition: list[str], order: list, n: int) -> DataFrame:
    """Rows ranked 1..n within each partition; planned as a per-task top-n first."""
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(*partition).orderBy(*order))).filter(
        F.col("rank") <= n
    )


def top_accounts_by_month(staging: DataFrame, n: int = 10) -> DataFrame:
    """The `n` highest-spending accounts per month and currency across providers."""
    per_account = (
        staging.groupBy("report_date", "currency", "provider", "account_key")
        .agg(_total(), F.max("engagement").alias("engagement"))
        .filter(F.col("cost").isNotNull())
    )
    order = [F.desc("cost"), F.asc_nulls_last("provider"), F.asc_nulls_last("account_key")]
    return _ranked(per_account, ["report_date", "currency"], order, n).select(
        "report_date", "currency", "rank", "provider", "account_key", "engagement", "cost"
    )


def top_services_per_engagement(staging: DataFrame, n: int = 5) -> DataFrame:
    """The `n` most expensive services of each engagement per month and currency."""
    per_service = (
        staging.groupBy("report_date", "engagement", "currency", "service")
        .agg(_total())
        .filter(F.col("cost").isNotNull())
    )
    order = [F.desc("cost"), F.asc_nulls_last("service")]
    return _ranked(per_service, ["report_date", "engagement", "currency"], order, n).select(
        "report_date", "engagement", "currency", "rank", "service", "cost"
    )


def month_to_date_spend(staging: DataFrame) -> DataFrame:
    """Running month-to-date spend per engagement, provider and currency, by day."""
    daily = (
        staging.filter(F.col("usage_date").isNotNull() & F.col("cost").isNotNull())
        .groupBy("engagement", "provider", "currency", "usage_date")
        .agg(_total("cost", "daily_cost"))
    )
    mtd = (
        Window.partitionBy("engagement", "provider", "currency", F.trunc("usage_date", "MM"))
        .orderBy("usage_date")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("month_to_date", F.sum("daily_cost").over(mtd).cast(SUM))


def engagement_month_over_month(staging: DataFrame) -> DataFrame:
    """Each engagement's monthly total next to the previous month's, per provider and currency.

    Every monthly total is emitted twice, once as its own month's cost and once as
    the next month's previous cost (when that month is landed), and the two are
    summed per group: no self join of the totals is needed.
    """
    totals = staging.groupBy(*GROUP).agg(F.coalesce(F.sum("cost"), F.lit(0)).cast(SUM).alias("_cost"))
    # one row per landed month: bounded by the calendar, so it is broadcast
    landed = staging.select(F.col("report_date").alias("_m")).distinct()
    zero = F.lit(0).cast(SUM)
    current = totals.select(
        "report_date", "engagement", "provider", "currency", F.col("_cost").alias("cost"), zero.alias("previous_cost")
    )
    shifted = totals.withColumn("report_date", F.add_months("report_date", 1)).join(
        F.broadcast(landed), F.col("report_date") == F.col("_m"), "left_semi"
    )
    following = shifted.select(
        "report_date", "engagement", "provider", "currency", zero.alias("cost"), F.col("_cost").alias("previous_cost")
    )
    both = current.unionByName(following)
    return (
        both.groupBy(*GROUP)
        .agg(_total("cost", "cost"), _total("previous_cost", "previous_cost"))
        # operands narrowed to decimal(37,10) so the difference keeps all 10 decimals
        .withColumn("change", (F.col("cost").cast("decimal(37,10)") - F.col("previous_cost").cast("decimal(37,10)")).cast(SUM))
    )


def new_and_dropped_accounts(staging: DataFrame) -> DataFrame:
    """Accounts that start or stop appearing from one landed month to the next, per provider."""
    present = staging.select("provider", "account_key", "report_date").distinct()
    # one row per landed month: bounded by the calendar, so it is broadcast
    landed = F.broadcast(staging.select(F.col("report_date").alias("_m")).distinct())
    keys = ["provider", "account_key", "report_date"]

    def absent_from(left: DataFrame, right: DataFrame) -> DataFrame:
        other = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
        cond = (
            F.col("provider").eqNullSafe(F.col("_r_provider"))
            & F.col("account_key").eqNullSafe(F.col("_r_account_key"))
            & (F.col("report_date") == F.col("_r_report_date"))
        )
        return left.join(other, cond, "left_anti")

    # accounts of month m-1, dated m, where m is a landed month
    prior = present.withColumn("report_date", F.add_months("report_date", 1)).join(
        landed, F.col("report_date") == F.col("_m"), "left_semi"
    )
    # accounts of month m, where m-1 is a landed month
    current = present.join(landed, F.add_months(F.col("report_date"), -1) == F.col("_m"), "left_semi")
    new = absent_from(current, prior).withColumn("status", F.lit("new"))
    dropped = absent_from(prior, present).withColumn("status", F.lit("dropped"))
    return new.unionByName(dropped)


def daily_spend_anomalies(daily: DataFrame, window_days: int = 28, min_days: int = 14, sigmas: float = 3.0) -> DataFrame:
    """Days whose spend jumps far above the account's own trailing level.

    Input: daily spend per provider, account and currency. The baseline of day d is
    the days with cost among d-28..d-1; a window partition is one account's daily
    series, which is bounded by the calendar, not by the volume of cost rows.
    """
    rows = daily.filter(F.col("cost").isNotNull()).withColumn("_day", F.unix_date("usage_date"))
    trailing = (
        Window.partitionBy("provider", "account_key", "currency").orderBy("_day").rangeBetween(-window_days, -1)
    )
    cost = F.col("cost").cast("double")
    stats = rows.select(
        "provider",
        "account_key",
        "currency",
        "usage_date",
        "cost",
        F.count(cost).over(trailing).alias("_n"),
        F.avg(cost).over(trailing).alias("baseline_mean"),
        F.stddev_samp(cost).over(trailing).alias("baseline_stddev"),
    )
    jump = (cost > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_stddev")) & (
        cost - F.col("baseline_mean") > 1
    )
    return stats.filter((F.col("_n") >= min_days) & jump).select(
        "provider",
        "account_key",
        "currency",
        "usage_date",
        F.col("cost").cast(SUM).alias("cost"),
        "baseline_mean",
        "baseline_stddev",
    )


def daily_cost_quantiles(staging: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of daily per-account spend per month, provider, service and currency.

    Daily totals are exact sums; quantiles use Spark's mergeable quantile summaries,
    whose rank error is at most days/accuracy, and whose state per group is bounded.
    """
    totals = (
        staging.filter(F.col("usage_date").isNotNull() & F.col("cost").isNotNull())
        .groupBy("provider", "account_key", "service", "currency", "usage_date")
        .agg(F.sum("cost").cast(SUM).alias("total"))
        .withColumn("month", F.trunc("usage_date", "MM"))
    )
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (
        totals.groupBy("month", "provider", "service", "currency")
        .agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
        .select(
            "month",
            "provider",
            "service",
            "currency",
            "days",
            F.col("_q")[0].cast(SUM).alias("p50"),
            F.col("_q")[1].cast(SUM).alias("p90"),
            F.col("_q")[2].cast(SUM).alias("p99"),
        )
    )


def engagement_map_issues(mapping: DataFrame, staging: DataFrame) -> DataFrame:
    """Map keys with a problem: repeats, conflicts, missing engagements, stray spaces, case variants, unused."""
    norm = F.lower(F.regexp_replace("account_key", r"(?U)^\s+|\s+$", ""))
    keys = mapping.groupBy("provider", "account_key").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.count_distinct("engagement").cast("int").alias("engagements"),
        F.max(F.col("engagement").isNull()).alias("null_engagement"),
    )
    keys = keys.withColumn("untrimmed", F.col("account_key").rlike(r"(?U)^\s|\s$")).withColumn("_norm", norm)
    variants = (
        keys.groupBy("provider", "_norm").agg(F.count(F.lit(1)).alias("_variants"))
    )
    used = staging.select("provider", "account_key").distinct().withColumn("_used", F.lit(True))
    out = keys.join(variants, ["provider", "_norm"]).join(used, ["provider", "account_key"], "left")
    out = out.withColumn("case_variant", F.col("_variants") > 1).withColumn("unused", F.col("_used").isNull())
    issue = (
        (F.col("copies") > 1)
        | (F.col("engagements") > 1)
        | F.col("null_engagement")
        | F.col("untrimmed")
        | F.col("case_variant")
        | F.col("unused")
    )
    return out.filter(issue).select(
        "provider", "account_key", "copies", "engagements", "null_engagement", "untrimmed", "case_variant", "unused"
    )


def aws_feed_overlap(items: DataFrame, daily: DataFrame) -> DataFrame:
    """Account names with spend in both AWS feeds in one month, with each feed's spend."""
    a = items.groupBy(F.col("linked_account_name").alias("account_name"), "report_date").agg(
        _total("total_cost", "line_item_cost")
    )
    b = daily.groupBy(F.col("linked_account_name").alias("account_name"), "report_date").agg(
        _total("amount", "daily_cost")
    )
    return a.join(b, ["account_name", "report_date"])


def month_end_spend_forecast(staging: DataFrame, as_of: str | dt.date, history_months: int = 3) -> DataFrame:
    """Forecast of each engagement's month-end spend for the open, partial month of as_of.

    Per engagement, provider and currency: spend so far (usage days up to as_of), the
    run rate over the elapsed days, and the average complete-month total of the
    previous `history_months` months. The forecast blends the two: spend so far plus
    the remaining days at the mean of the run rate and the historical daily rate
    (only the run rate when there is no history, only history when nothing is spent
    yet).
    """
    day = as_date(as_of)
    month = dt.date(day.year, day.month, 1)
    days_in_month = (shift_month(month, 1) - month).days
    elapsed = day.day
    first_hist = shift_month(month, -history_months)
    keys = ["engagement", "provider", "currency"]
    rows = staging.filter(F.col("cost").isNotNull())
    current = (
        rows.filter((F.col("report_date") == F.lit(month)) & (F.col("usage_date") <= F.lit(day)))
        .groupBy(*keys)
        .agg(F.sum("cost").cast(SUM).alias("spend_to_date"))
    )
    history = (
        rows.filter((F.col("report_date") >= F.lit(first_hist)) & (F.col("report_date") < F.lit(month)))
        .groupBy(*keys, "report_date")
        .agg(F.sum("cost").alias("_month_total"))
        .withColumn("_daily", F.col("_month_total").cast("double") / F.dayofmonth(F.last_day("report_date")))
        .groupBy(*keys)
        .agg(
            F.avg(F.col("_month_total").cast("double")).alias("history_month_avg"),
            F.avg("_daily").alias("_hist_rate"),
            F.count(F.lit(1)).alias("history_months"),
        )
    )
    past = history.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = reduce(Column.__and__, (F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys))
    out = current.join(past, same, "full").withColumns({key: F.coalesce(key, f"_{key}") for key in keys})
    run_rate = F.col("spend_to_date").cast("double") / F.lit(elapsed)
    rate = (
        F.when(F.col("spend_to_date").isNull(), F.col("_hist_rate"))
        .when(F.col("_hist_rate").isNull(), run_rate)
        .otherwise((run_rate + F.col("_hist_rate")) / 2)
    )
    forecast = F.coalesce(F.col("spend_to_date").cast("double"), F.lit(0.0)) + rate * F.lit(days_in_month - elapsed)
    return out.select(
        F.lit(month).alias("report_date"),
        *keys,
        F.coalesce(F.col("spend_to_date"), F.lit(0).cast(SUM)).alias("spend_to_date"),
        F.lit(elapsed).alias("days_elapsed"),
        F.lit(days_in_month).alias("days_in_month"),
        run_rate.alias("run_rate"),
        "history_month_avg",
        F.coalesce(F.col("history_months"), F.lit(0)).alias("history_months"),
        F.round(forecast, 10).alias("forecast"),
    )
