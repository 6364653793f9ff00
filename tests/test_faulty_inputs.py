"""Inputs that must fail a job, and odd ones that must not bend its result. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from cloudspend import jobs
from cloudspend.operators import  report, spend_analytics
from cloudspend.plans import cycle
from cloudspend.sources.cost_pages import flatten_cost_groups
from cloudspend.sources.landed import SCHEMAS, Landing

STAGING = "report_date date, provider string, data_source string, account_key string, usage_date date, service string, cost decimal(28,10), currency string, engagement string"
NOV, DEC = dt.date(2024, 11, 1), dt.date(2024, 12, 1)


def cost(day: dt.date, account: str, amount: int, source: str = "line_items", currency: str | None = "USD") -> tuple:
    return (day.replace(day=1), "AWS", source, account, day, "compute", Decimal(amount), currency, "alpha")


@pytest.mark.parametrize("body", ['{"error": "throttled"}', '{"results_by_time": [{"time_per', None])
def test_unreadable_cost_page_fails(spark, body):
    pages = spark.createDataFrame([("1", "2024-12-01", 1, None, body)], SCHEMAS["aws_cost_pages"])
    with pytest.raises(Exception):
        flatten_cost_groups(pages).collect()


def test_cost_page_without_buckets_has_no_rows(spark):
    pages = spark.createDataFrame([("1", "2024-12-01", 1, None, '{"results_by_time": []}')], SCHEMAS["aws_cost_pages"])
    assert flatten_cost_groups(pages).collect() == []


def test_account_in_both_aws_feeds_fails_report_and_running_spend(spark):
    rows = spark.createDataFrame([cost(DEC, "a", 1), cost(DEC, "a", 2, "daily")], STAGING)
    for job in (report.cost_by_engagement, spend_analytics.engagement_cumulative_spend):
        with pytest.raises(Exception, match="both AWS feeds"):
            job(rows).collect()


def test_conflicting_map_keys_fail(spark):
    mapping = spark.createDataFrame([("AWS", "a", "x"), ("AWS", "a", "y")], SCHEMAS["engagement_map"])
    with pytest.raises(Exception, match="conflicting"):
        report.engagement_lookup(mapping).collect()


def test_refresh_rejects_rows_before_the_window(spark):
    wh = cycle.create_warehouse(spark, feeds=("aws_daily_cost",), report=False)
    schema = spark.table(wh.feed("aws_daily_cost").history).schema
    for day in (dt.date(2024, 10, 1), None):
        late = spark.createDataFrame([tuple(day if f.name == "report_date" else None for f in schema)], schema)
        with pytest.raises(Exception, match="outside the refresh window"):
            cycle.refresh_feed(wh, "aws_daily_cost", late, "2024-12-18", 2)


def test_forecast_joins_missing_currencies(spark):
    rows = spark.createDataFrame([cost(NOV, "a", 30, currency=None), cost(DEC, "a", 18, currency=None)], STAGING)
    (row,) = spend_analytics.month_end_spend_forecast(rows, "2024-12-18").collect()
    assert (row["spend_to_date"], row["history_months"], row["forecast"]) == (18, 1, 31.0)


def test_account_shares_of_an_engagement(spark):
    rows = spark.createDataFrame([cost(DEC, "a", 30, currency=None), cost(DEC, "b", 10, currency=None)], STAGING)
    found = {r["account_key"]: (r["engagement_total"], r["share"]) for r in spend_analytics.engagement_spend_by_account(rows).collect()}
    assert found == {"a": (40, 0.75), "b": (40, 0.25)}


def test_streams_read_tables_that_are_folders(spark, small_root, tmp_path):
    landing = Landing(spark, small_root)
    for table in ("aws_bill_lines", "aws_cost_pages", "cost_accounts"):
        getattr(landing, table).repartition(3).write.parquet(os.path.join(tmp_path, f"{table}.parquet"))
    for stream, batch in (
        (jobs.stream_ingest_aws_bill_lines, jobs._aws),
        (jobs.stream_ingest_cost_pages, jobs._daily),
    ):
        got, want = stream(spark, str(tmp_path)), batch(spark, small_root, None)
        assert got.count() > 0 and got.exceptAll(want.select(*got.columns)).isEmpty() and want.select(*got.columns).exceptAll(got).isEmpty()


def test_cycle_drops_withdrawn_months_and_keeps_closed_rejects(spark, small_root):
    wh, inputs = cycle.create_warehouse(spark), jobs._inputs(spark, small_root)
    broken = spark.createDataFrame([(-1, "1", "2024-10", "broken.csv", 2, 'a,"b')], SCHEMAS["aws_bill_lines"])
    inputs.bill_lines = inputs.bill_lines.unionByName(broken)
    cycle.monthly_refresh_cycle(wh, inputs, "2024-11-20", 2)
    october = spark.table(wh.rejects).filter("report_date = '2024-10-01'").count()
    cycle.monthly_refresh_cycle(wh, inputs, "2024-12-18", 2)
    assert october > 0 and spark.table(wh.rejects).filter("report_date = '2024-10-01'").count() == october
    inputs.bill_lines = inputs.bill_lines.filter("bill_month != '2024-12'")
    inputs.usage_lines = inputs.usage_lines.filter("usage_month != '12-2024'")
    inputs.cost_pages = inputs.cost_pages.filter("period_start != '2024-12-01'")
    left = cycle.monthly_refresh_cycle(wh, inputs, "2024-12-18", 2)
    assert [r[0] for r in left.select("report_date").distinct().collect()] == [NOV]
    assert spark.table(wh.report).filter("report_date = '2024-10-01'").count() > 0
