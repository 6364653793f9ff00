"""Analytics checked against brute-force recomputations in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cloudspend import jobs
from cloudspend.operators import spend_analytics as spend


@pytest.fixture(scope="module")
def staging(spark, mid_root):
    return [r.asDict() for r in jobs._staging(spark, mid_root, None).collect()]


@pytest.fixture(scope="module")
def items(spark, mid_root):
    return [r.asDict() for r in jobs._aws(spark, mid_root, None).collect()]


def dsum(values):
    vals = [v for v in values if v is not None]
    return sum(vals, Decimal(0)) if vals else None


def as_map(rows, keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_top_accounts_by_month(spark, mid_root, staging):
    groups = defaultdict(list)
    for r in staging:
        groups[(r["report_date"], r["currency"], r["provider"], r["account_key"])].append(r["cost"])
    per_month = defaultdict(list)
    for (d, cur, prov, acct), costs in groups.items():
        total = dsum(costs)
        if total is not None:
            per_month[(d, cur)].append((total, prov, acct))

    def order(x):
        total, prov, acct = x
        return (-total, prov is None, prov or "", acct is None, (acct or "").encode())

    want = {}
    for key, vals in per_month.items():
        for rank, (total, prov, acct) in enumerate(sorted(vals, key=order)[:10], 1):
            want[(key[0], key[1], rank)] = (prov, acct, total)
    got = {(r["report_date"], r["currency"], r["rank"]): (r["provider"], r["account_key"], r["cost"])
           for r in jobs.top_accounts_by_month(spark, mid_root).collect()}
    assert got == want


def test_engagement_month_over_month(spark, mid_root, staging):
    totals = defaultdict(lambda: Decimal(0))
    months = set()
    for r in staging:
        months.add(r["report_date"])
        key = (r["report_date"], r["engagement"], r["provider"], r["currency"])
        totals[key] += r["cost"] if r["cost"] is not None else Decimal(0)
    want = {}
    for (m, e, p, c), v in totals.items():
        want.setdefault((m, e, p, c), [Decimal(0), Decimal(0)])[0] += v
        nxt = dt.date(m.year + m.month // 12, m.month % 12 + 1, 1)
        if nxt in months:
            want.setdefault((nxt, e, p, c), [Decimal(0), Decimal(0)])[1] += v
    got = {(r["report_date"], r["engagement"], r["provider"], r["currency"]): [r["cost"], r["previous_cost"]]
           for r in jobs.engagement_month_over_month(spark, mid_root).collect()}
    assert got == want


def test_new_and_dropped_accounts(spark, mid_root, staging):
    present = defaultdict(set)
    for r in staging:
        present[(r["provider"], r["report_date"])].add(r["account_key"])
    months = sorted({r["report_date"] for r in staging})
    providers = {r["provider"] for r in staging}
    want = set()
    for prev, cur in zip(months, months[1:]):
        for p in providers:
            a, b = present[(p, prev)], present[(p, cur)]
            want |= {(p, k, cur, "new") for k in b - a}
            want |= {(p, k, cur, "dropped") for k in a - b}
    got = {tuple(r) for r in jobs.new_and_dropped_accounts(spark, mid_root).collect()}
    assert got == want


def test_daily_spend_anomalies(spark, mid_root, staging):
    daily = defaultdict(list)
    for r in staging:
        daily[(r["provider"], r["account_key"], r["currency"], r["usage_date"])].append(r["cost"])
    series = defaultdict(dict)
    for (p, a, c, d), costs in daily.items():
        total = dsum(costs)
        if total is not None and d is not None:
            series[(p, a, c)][d] = total
    want = set()
    for key, days in series.items():
        for d, cost in days.items():
            base = [float(v) for e, v in days.items() if 1 <= (d - e).days <= 28]
            if len(base) < 14:
                continue
            mean = sum(base) / len(base)
            sd = math.sqrt(sum((x - mean) ** 2 for x in base) / (len(base) - 1))
            if float(cost) > mean + 3 * sd and float(cost) - mean > 1:
                want.add((*key, d))
    got = {(r["provider"], r["account_key"], r["currency"], r["usage_date"])
           for r in jobs.daily_spend_anomalies(spark, mid_root).collect()}
    assert got == want


def test_month_to_date_spend(spark, mid_root, staging):
    daily = defaultdict(lambda: Decimal(0))
    for r in staging:
        if r["usage_date"] is not None and r["cost"] is not None:
            daily[(r["engagement"], r["provider"], r["currency"], r["usage_date"])] += r["cost"]
    got = {(r["engagement"], r["provider"], r["currency"], r["usage_date"]): (r["daily_cost"], r["month_to_date"])
           for r in jobs.month_to_date_spend(spark, mid_root).collect()}
    for (e, p, c, d), v in daily.items():
        mtd = sum((w for (e2, p2, c2, d2), w in daily.items()
                   if (e2, p2, c2) == (e, p, c) and d2.replace(day=1) == d.replace(day=1) and d2 <= d), Decimal(0))
        assert got[(e, p, c, d)] == (v, mtd)
    assert len(got) == len(daily)


def test_account_identity_groups(spark, mid_root, items):
    accounts = spark.read.parquet(f"{mid_root}/cost_accounts.parquet").collect()
    pairs = {(r["linked_account_id"], r["linked_account_name"]) for r in items
             if r["linked_account_id"] is not None and r["linked_account_name"] is not None}
    pairs |= {(r["account_id"], r["name"]) for r in accounts}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for i, n in pairs:
        parent[find(("i", i))] = find(("n", n))
    comps = defaultdict(lambda: (set(), set()))
    for i, n in pairs:
        comps[find(("i", i))][0].add(i)
        comps[find(("i", i))][1].add(n)
    want = {}
    for ids, names in comps.values():
        for i in ids:
            want[i] = (min(ids, key=lambda s: s.encode()), len(ids), len(names))
    got = {r["account_id"]: (r["group_id"], r["group_ids"], r["group_names"])
           for r in jobs.account_identity_groups(spark, mid_root).collect()}
    assert got == want


def test_account_identity_groups_long_chains(spark):
    # Made-up ids and names: a chain of 41 ids through 40 names, listed in descending order, a star of ids
    # on one name, and an id alone with its name.
    from cloudspend.operators.identity import account_identity_groups

    chain = [(f"{i:03d}", f"n{i}") for i in range(40, 0, -1)] + [(f"{i:03d}", f"n{i + 1}") for i in range(40)]
    star = [(f"5{i:02d}", "shared") for i in range(10)]
    pairs = chain + star + [("900", "alone")]
    got = {r["account_id"]: (r["group_id"], r["group_ids"], r["group_names"])
           for r in account_identity_groups(spark.createDataFrame(pairs, "account_id string, name string")).collect()}
    want = {f"{i:03d}": ("000", 41, 40) for i in range(41)}
    want |= {f"5{i:02d}": ("500", 10, 1) for i in range(10)}
    want["900"] = ("900", 1, 1)
    assert got == want


def test_approx_distinct_instances_within_five_percent(spark, mid_root):
    usage = jobs._azure(spark, mid_root, None)
    exact = {(r[0], r[1]): r[2] for r in usage.groupBy("report_date", "subscription_guid")
             .agg(F.count_distinct("instance_id")).collect()}
    for r in jobs.approx_distinct_instances(spark, mid_root).collect():
        n = exact[(r["report_date"], r["subscription_guid"])]
        assert (r["instances"] == 0) if n == 0 else abs(r["instances"] - n) <= 0.05 * n


def test_daily_cost_quantiles_ranks(spark, mid_root, staging):
    totals = defaultdict(lambda: Decimal(0))
    for r in staging:
        if r["usage_date"] is not None and r["cost"] is not None:
            totals[(r["provider"], r["account_key"], r["service"], r["currency"], r["usage_date"])] += r["cost"]
    groups = defaultdict(list)
    for (p, a, s, c, d), v in totals.items():
        groups[(d.replace(day=1), p, s, c)].append(v)
    for r in jobs.daily_cost_quantiles(spark, mid_root).collect():
        vals = sorted(groups[(r["month"], r["provider"], r["service"], r["currency"])])
        assert r["days"] == len(vals)
        tol = max(1, math.ceil(0.01 * len(vals)))
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_repeated_record_ids(spark, mid_root, items):
    groups = defaultdict(list)
    for r in items:
        if r["record_id"] is not None:
            groups[(r["report_date"], r["record_id"])].append(r)
    want = {}
    for key, rows in groups.items():
        if len(rows) > 1:
            payload = {tuple((k, v) for k, v in r.items() if k != "line_id") for r in rows}
            identical = len(payload) == 1
            extra = rows[0]["total_cost"] * (len(rows) - 1) if identical and rows[0]["total_cost"] is not None else None
            want[key] = (len(rows), identical, extra)
    got = {(r["report_date"], r["record_id"]): (r["rows"], r["identical"], r["extra_cost"])
           for r in jobs.repeated_record_ids(spark, mid_root).collect()}
    assert got == want


def test_repeated_record_ids_split_lines_once_and_group_few_columns(spark, mid_root):
    plan = jobs.repeated_record_ids(spark, mid_root)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert not any("taxation_address" in line for line in plan.splitlines() if "Aggregate" in line)


_FIELD = r'(?:"[^"]*(?:""[^"]*)*"|[^",]*)'
_LINE = re.compile(r"\A" + _FIELD + r"(?:," + _FIELD + r")*\Z")


def test_export_layout_and_preamble(spark, mid_root):
    lines = spark.read.parquet(f"{mid_root}/azure_usage_lines.parquet").collect()
    by_file = defaultdict(list)
    for r in lines:
        by_file[r["object_key"]].append(r)
    preamble = {r["object_key"]: r for r in jobs.azure_preamble_check(spark, mid_root).collect()}
    layout = {r["object_key"]: r for r in jobs.export_layout_check(spark, mid_root).collect() if r["feed"] == "azure"}
    for key, rows in by_file.items():
        rows.sort(key=lambda r: r["line_no"])
        kept = [r for r in rows if r["line_no"] > 1 and _LINE.match(r["line"]) and not r["line"].startswith(",")
                and r["line"] != ""]
        assert preamble[key]["skipped_line_nos"] == [r["line_no"] for r in kept[:2]]
        assert preamble[key]["loaded_records"] == max(len(kept) - 2, 0)
        header = [r for r in rows if r["line_no"] == 3]
        width = len(re.findall(r"(?:^|,)(" + _FIELD + ")", header[0]["line"])) if header else None
        if header and (header[0]["line"] == "" or not _LINE.match(header[0]["line"])):
            width = None
        assert layout[key]["header_width"] == width


def test_new_and_dropped_sees_exact_keys(spark):
    rows = [
        (dt.date(2024, 1, 1), "AWS", "AWS", "a", None, None, None, "USD", "E"),
        (dt.date(2024, 2, 1), "AWS", "AWS", "A", None, None, None, "USD", "E"),
        (dt.date(2024, 2, 1), "AWS", "AWS", None, None, None, None, "USD", "E"),
    ]
    df = spark.createDataFrame(rows, "report_date date, provider string, data_source string, account_key string, "
                               "usage_date date, service string, cost decimal(28,10), currency string, engagement string")
    got = {tuple(r) for r in spend.new_and_dropped_accounts(df).collect()}
    assert got == {("AWS", "A", dt.date(2024, 2, 1), "new"), ("AWS", None, dt.date(2024, 2, 1), "new"),
                   ("AWS", "a", dt.date(2024, 2, 1), "dropped")}


def test_differences_keep_ten_decimals(spark, mid_root):
    for r in jobs.reconcile_invoice_totals(spark, mid_root).collect():
        if r["invoice_total"] is not None:
            assert r["difference"] == r["invoice_total"] - r["line_total"]
    for r in jobs.engagement_month_over_month(spark, mid_root).collect():
        assert r["change"] == r["cost"] - r["previous_cost"]


def test_azure_cost_by_tag(spark, mid_root):
    import json

    usage = jobs._azure(spark, mid_root, None).select("line_id", "report_date", "extended_cost")
    fields = jobs.parse_export_lines(spark, mid_root).filter(F.col("feed") == "azure").select("line_id", "fields")
    rows = usage.join(fields, "line_id").collect()
    want = defaultdict(lambda: [Decimal(0), 0])
    for r in rows:
        try:
            tags = json.loads(r["fields"][25]) if r["fields"][25] else None
        except ValueError:
            tags = None
        pairs = list(tags.items()) if isinstance(tags, dict) and tags else [(None, None)]
        for k, v in pairs:
            cell = want[(r["report_date"], k, None if v is None else str(v))]
            cell[0] += r["extended_cost"] or Decimal(0)
            cell[1] += 1
    got = {(r["report_date"], r["tag_key"], r["tag_value"]): [r["cost"] or Decimal(0), r["rows"]]
           for r in jobs.azure_cost_by_tag(spark, mid_root).collect()}
    assert got == {k: v for k, v in want.items()}
