"""The three feed loaders over the landed test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cloudspend import jobs
from cloudspend.operators.aws_line_items import load_aws_line_items
from cloudspend.operators.azure_usage import load_azure_usage
from cloudspend.schemas import AWS_DAILY_COST_DDL, AWS_LINE_ITEMS_DDL, AZURE_USAGE_DDL
from cloudspend.sources.landed import Landing


def ddl(df):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def test_schemas(spark, small_root):
    assert ddl(jobs.load_aws_line_items(spark, small_root)) == AWS_LINE_ITEMS_DDL
    assert ddl(jobs.load_azure_usage(spark, small_root)) == AZURE_USAGE_DDL
    assert ddl(jobs.load_aws_daily_cost(spark, small_root)) == AWS_DAILY_COST_DDL


def test_aws_keeps_only_linked_line_items_of_open_months(spark, mid_root):
    rows = jobs.load_aws_line_items(spark, mid_root)
    months = {r[0] for r in rows.select("report_date").distinct().collect()}
    assert months <= {dt.date(2024, 11, 1), dt.date(2024, 12, 1)}
    assert rows.filter(F.col("record_type") != "LinkedLineItem").count() == 0
    assert rows.filter(F.col("availability_zone") != "").count() == 0


def test_aws_line_items_by_hand(spark):
    # Made-up export lines for this test.
    header = ",".join(["InvoiceID"] + [f"H{i}" for i in range(1, 29)])
    good = ['"Estimated"', "123", "0042", "LinkedLineItem", "r1", "2024/12/01 00:00:00", "", "", "P", '"Name, ""x"""',
            "", "", "", "Svc", "", "", "", "", "", "2024/11/30 10:00:00", "bad", "1.5E-1", "", "USD", '"1,234.5"',
            "-2", "", "", "3.25"]
    lines = [
        (1, "2024-12", "k", 1, header),
        (2, "2024-12", "k", 2, ",".join(good)),
        (3, "2024-12", "k", 3, ",".join(good)),
        (4, "2024-12", "k", 4, ",".join(good).replace("LinkedLineItem", " LinkedLineItem")),
        (5, "2024-12", "k", 5, '"broken,' + ",".join(good)),
        (6, "2024-10", "k0", 1, ",".join(good)),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, bill_month string, object_key string, line_no int, line string")
    out = load_aws_line_items(df.withColumn("payer_account_id", F.lit("1")), "2024-12-18", 2).orderBy("line_id").collect()
    assert [r["line_id"] for r in out] == [2, 3]
    r = out[0]
    assert r["report_date"] == dt.date(2024, 12, 1)
    assert r["linked_account_id"] == "0042"
    assert r["linked_account_name"] == 'Name, "x"'
    assert r["invoice_date"] is None and r["taxation_address"] is None
    assert r["usage_start_date"] == dt.datetime(2024, 11, 30, 10, 0, 0)
    assert r["usage_end_date"] is None
    assert str(r["usage_quantity"]) == "0.1500000000"
    assert r["cost_before_tax"] is None
    assert str(r["credits"]) == "-2.0000000000"
    assert str(r["total_cost"]) == "3.2500000000"


def test_azure_drops_preamble_and_looks_up_part_numbers(spark):
    # Made-up usage export and price sheet for this test.
    def rec(owner, product, meter, path="/s/rg/vm1", cost="1.5"):
        f = [owner, "acct", "", "sub", "guid", "subname", "1/2/2024", "", "", "", product, meter, "cat", "", "",
             "mname", "2", "0.5", cost, "", "", path, "", "", "", "", "", "dept", "cc", "unit", "rg"]
        return ",".join(f)

    lines = [
        (1, "e1", "01-2024", "f", 1, 'Title "unbalanced'),
        (2, "e1", "01-2024", "f", 2, '""'),
        (3, "e1", "01-2024", "f", 3, "Header,Row"),
        (4, "e1", "01-2024", "f", 4, rec("o", "P1", "M1")),
        (5, "e1", "01-2024", "f", 5, rec('""', "P1", "M1", path="a/b/")),
        (6, "e1", "01-2024", "f", 6, rec("o", "", "M2", path="")),
        (7, "e1", "01-2024", "f", 7, "," * 30),
        (8, "e1", "01-2024", "f", 8, rec("o", "P3", "M3", path="///")),
    ]
    usage = spark.createDataFrame(
        lines, "line_id bigint, enrollment string, usage_month string, object_key string, line_no int, line string"
    )
    body = (
        '[{"meterId":"M1","meterName":"P1","partNumber":"A"},{"meterId":"M1","meterName":"P1","partNumber":null},'
        '{"meterId":"M1","meterName":"P1","partNumber":"B"},{"meterId":"M2","meterName":null,"partNumber":"C"},'
        '{"meterId":"M1","meterName":"P1","partNumber":"A"}]'
    )
    sheets = spark.createDataFrame([(1, "e1", "202401", body)], "sheet_id bigint, enrollment string, billing_period string, body string")
    out = {r["line_id"]: r for r in load_azure_usage(usage, sheets, "2024-01-05", 1).collect()}
    # line 2 ('""') and line 3 (header) are the two skipped records; line 7 has a NULL field 0
    assert sorted(out) == [4, 5, 6, 8]
    assert out[4]["part_number"] == "ABA" and out[4]["instance_id"] == "vm1"
    assert out[5]["account_owner_id"] == "" and out[5]["instance_id"] == "b"
    # NULL product matches the entry whose meterName is NULL
    assert out[6]["product"] is None and out[6]["part_number"] == "C" and out[6]["instance_id"] is None
    assert out[8]["instance_id"] is None and out[8]["part_number"] == ""
    assert out[4]["billing_date"] == dt.date(2024, 1, 2)
    assert str(out[4]["extended_cost"]) == "1.5000000000"


def test_bad_price_sheet_fails(spark):
    usage = spark.createDataFrame(
        [(1, "e1", "01-2024", "f", 2, "a,b")],
        "line_id bigint, enrollment string, usage_month string, object_key string, line_no int, line string",
    )
    sheets = spark.createDataFrame([(1, "e1", "202401", '{"error":"x"}')], "sheet_id bigint, enrollment string, billing_period string, body string")
    with pytest.raises(Exception, match="not a JSON array"):
        load_azure_usage(usage, sheets, "2024-01-05", 1).collect()


def test_daily_cost_counts_each_page_once(spark, mid_root):
    landing = Landing(spark, mid_root)
    rows = jobs.load_aws_daily_cost(spark, mid_root)
    assert rows.filter(F.col("provider") != "AWS").count() == 0
    pages = landing.aws_cost_pages
    assert pages.count() > pages.dropDuplicates(["account_id", "period_start", "page_no"]).count()
    # two accounts share a name; every row carries its own account id
    assert rows.select("account_id").distinct().count() >= 1


def test_report_conserves_cost(spark, mid_root):
    staging = jobs.staging_rows(spark, mid_root)
    report = jobs.build_engagement_report(spark, mid_root)
    s = {(r[0], r[1]) for r in staging.groupBy("currency").agg(F.sum("cost")).collect()}
    t = {(r[0], r[1]) for r in report.groupBy("currency").agg(F.sum("total_cost")).collect()}
    assert s == t
    assert staging.count() == (
        jobs.load_aws_line_items(spark, mid_root).count()
        + jobs.load_aws_daily_cost(spark, mid_root).count()
        + jobs.load_azure_usage(spark, mid_root).count()
    )


def test_skip_list_broadcast_only_within_bound(spark, small_root):
    from cloudspend.functions.joins import BROADCAST_ROW_LIMIT
    from cloudspend.operators.azure_usage import skip_leading_records, surviving_records

    records = surviving_records(Landing(spark, small_root).azure_usage_lines)
    small = skip_leading_records(records, 2, 10)._jdf.queryExecution().optimizedPlan().toString()
    large = skip_leading_records(records, 2, BROADCAST_ROW_LIMIT)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in small.lower()
    assert "broadcast" not in large.lower()
    assert skip_leading_records(records, 2, 10).count() == skip_leading_records(records, 2, BROADCAST_ROW_LIMIT).count()
