"""Budget burn against a month-by-month loop, and budget alerts over streamed lines. All figures are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cloudspend import jobs
from cloudspend.functions.periods import shift_month
from cloudspend.operators import budgets
from cloudspend.sources.landed import SCHEMAS, Landing
from cloudspend.streaming import alerts, ingest

NOW = dt.date(2024, 12, 1)
SPEND = "report_date date, engagement string, currency string, cost decimal(38,10)"


def expected_burn(spend, amounts):
    """Rows by key, with the run-out month found by going from month to month."""
    cost, budget, keys = defaultdict(Decimal), defaultdict(Decimal), set()
    approved = set()
    for day, engagement, currency, value in spend:
        cost[engagement, currency, day] += value or 0
        keys.add((engagement, currency, day))
    for _, engagement, currency, month, amount in amounts:
        day = dt.date.fromisoformat(f"{month}-01")
        budget[engagement, currency, day] += amount or 0
        keys.add((engagement, currency, day))
        if amount is not None:
            approved.add((engagement, currency))
    rows = {}
    for engagement, currency, day in keys:
        if day > NOW:
            continue
        own = lambda values, last: sum(v for (e, c, d), v in values.items() if (e, c) == (engagement, currency) and d <= last)
        total = own(budget, dt.date.max) if (engagement, currency) in approved else None
        recent = sum(cost.get((engagement, currency, shift_month(NOW, -k)), Decimal(0)) for k in (1, 2, 3))
        runs_out = None
        if total is not None:
            month, spent = dt.date(2023, 1, 1), Decimal(0)
            while month < NOW and runs_out is None:
                spent = own(cost, month)
                present = (engagement, currency, month) in keys
                runs_out = month if present and spent > total else None
                month = shift_month(month, 1)
            spent, k = own(cost, shift_month(NOW, -1)) * 3, 0
            while runs_out is None and month.year < 2600:
                k += 1
                runs_out = month if spent + recent * k > total * 3 else None
                month = shift_month(month, 1)
        rows[engagement, currency, day] = (cost[engagement, currency, day], budget[engagement, currency, day], own(cost, day), own(budget, day), total, float(recent) / 3, runs_out)
    return rows


def test_burn_equals_a_loop_over_months(spark):
    rng = random.Random(3)
    months = [shift_month(NOW, -k) for k in range(24)]
    spend, amounts = [], []
    for k in range(60):
        for month in rng.sample(months, rng.randint(0, 10)):
            spend.append((month, f"E{k}", "USD", Decimal(rng.randint(-300, 1000)) / 100))
        for month in rng.sample([*months, shift_month(NOW, 2)], rng.randint(0, 8)):
            amounts.append((len(amounts), f"E{k}", "USD", f"{month:%Y-%m}", rng.choice([None, Decimal(rng.randint(-500, 3000)) / 100])))
    spend += [(shift_month(NOW, -1), "even", "EUR", Decimal(1)), (shift_month(NOW, -1), "slow", "EUR", Decimal("0.0000000001"))]
    amounts += [(9001, "even", "EUR", "2024-01", Decimal(2)), (9002, "slow", "EUR", "2024-01", Decimal(10**12))]
    found = budgets.engagement_budget_burn(spark.createDataFrame(spend, SPEND), spark.createDataFrame(amounts, SCHEMAS["engagement_budgets"]), "2024-12-18")
    rows = {(r["engagement"], r["currency"], r["report_date"]): tuple(r)[3:] for r in found.collect()}
    wanted = expected_burn(spend, amounts)
    assert rows.keys() == wanted.keys()
    for key, row in wanted.items():
        assert rows[key][:5] == row[:5] and rows[key][5] == pytest.approx(row[5]) and rows[key][6] == row[6], key
    ends = {key[0]: row[6] for key, row in rows.items()}
    assert ends["slow"] is None and ends["even"] == dt.date(2025, 3, 1)


def test_burn_of_landed_months(spark, mid_root):
    rows = jobs.engagement_budget_burn(spark, mid_root).collect()
    spend = [tuple(r) for r in jobs.engagement_cumulative_spend(spark, mid_root).select("report_date", "engagement", "currency", "cost").collect()]
    amounts = [tuple(r) for r in Landing(spark, mid_root).engagement_budgets.collect()]
    wanted = expected_burn(spend, amounts)
    assert {(r["engagement"], r["currency"], r["report_date"]) for r in rows} == wanted.keys()
    assert all(tuple(r)[3:8] == wanted[r["engagement"], r["currency"], r["report_date"]][:5] for r in rows)


def line(name: str, cost: str, month: str = "2024/05") -> str:
    fields = [""] * 29
    fields[3], fields[9], fields[19], fields[23], fields[28] = "LinkedLineItem", name, f"{month}/01 00:00:00", "USD", cost
    return ",".join(fields)


def land(spark, folder, number, lines):
    rows = [(number * 100 + k, "p", "2024-05", "o", number * 100 + k, text) for k, text in enumerate(lines)]
    spark.createDataFrame(rows, SCHEMAS["aws_bill_lines"]).coalesce(1).write.parquet(os.path.join(folder, f"batch={number}"))


def test_alerts_come_and_go_across_restarts(spark, tmp_path):
    source, owners = str(tmp_path / "lines"), [("AWS", "a", "E1"), ("AWS", "b", "E1"), ("AWS", "b", "E1"), ("AWS", "c", None), ("AWS", "d", "E2")]
    amounts = [(1, "E1", "USD", "2024-05", Decimal(10)), (2, "E1", "USD", "2024-05", Decimal(5)), (3, "E2", "USD", "2024-05", None), (4, "UNMAPPED", "USD", "2024-05", Decimal(1))]

    def run(lines, number, owners=owners):
        land(spark, source, number, lines)
        stream = ingest.read_landed_stream(spark, f"{source}/*", "aws_bill_lines")
        owned, planned = spark.createDataFrame(owners, SCHEMAS["engagement_map"]), spark.createDataFrame(amounts, SCHEMAS["engagement_budgets"])
        ingest.await_all(alerts.stream_budget_alerts(stream, lambda: owned, lambda: planned, str(tmp_path / "alerts"), str(tmp_path / "progress")))
        return [tuple(map(str, row)) for row in spark.read.parquet(str(tmp_path / "alerts")).select("engagement", "cost", "budget", "excess").collect()]

    assert run([line("a", "9"), line("d", "99"), line("c", "99"), line("zz", "99"), 'x"y'], 1) == []
    assert run([line("b", "6.5"), line("a", "")], 2) == [("E1", "15.5000000000", "15.00", "0.5000000000")]
    assert run([line("a", "-1")], 3) == []
    with pytest.raises(PySparkException, match="conflicting engagements"):
        run([line("a", "50")], 4, [*owners, ("AWS", "a", "E2")])
    assert run([line("a", "1")], 5) == [("E1", "65.5000000000", "15.00", "50.5000000000")]


def test_alerts_of_landed_lines(spark, mid_root):
    found = jobs.stream_budget_alerts(spark, mid_root)
    owned = jobs.report_ops.staging_rows(jobs._aws(spark, mid_root, None), None, None, Landing(spark, mid_root).engagement_map)
    cost = owned.groupBy("report_date", "engagement", "currency").agg(F.sum("cost").alias("cost"))
    totals = {tuple(r)[:3]: r["cost"] for r in cost.collect()}
    limits = defaultdict(Decimal)
    for r in Landing(spark, mid_root).engagement_budgets.filter("amount is not null").collect():
        limits[dt.date.fromisoformat(f"{r['budget_month']}-01"), r["engagement"], r["currency"]] += r["amount"]
    wanted = {(*key, totals[key], limits[key]) for key in limits if totals.get(key) is not None and totals[key] > limits[key]}
    assert wanted and {tuple(r)[:5] for r in found.collect()} == wanted
