"""History and recent tables: refresh, clear and the monthly cycle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cloudspend import jobs
from cloudspend.plans import cycle
from cloudspend.plans import tables as t


def same_rows(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_equals_fresh_load_and_is_idempotent(spark, small_root):
    wh = cycle.create_warehouse(spark)
    inputs = jobs._inputs(spark, small_root)
    full = cycle.feed_loads(inputs, "2024-12-18", None)["aws_line_items"]
    tables = wh.feed("aws_line_items")
    t.append_batch(full, tables.history)
    # an extra closed-month row, a NULL-dated row and a stale future month
    odd = full.limit(3).withColumn(
        "report_date",
        F.element_at(F.array(F.lit(dt.date(2023, 5, 1)), F.lit(None).cast("date"), F.lit(dt.date(2025, 2, 1))),
                     (F.monotonically_increasing_id() % 3 + 1).cast("int")),
    )
    odd = spark.createDataFrame(odd.collect(), full.schema)
    t.append_batch(odd, tables.history)
    before_closed = spark.table(tables.history).select(*full.columns).filter(
        (F.col("report_date") < dt.date(2024, 11, 1)) | F.col("report_date").isNull()
    )
    before_closed = spark.createDataFrame(before_closed.collect(), full.schema)

    load = cycle.feed_loads(inputs, "2024-12-18", 2)["aws_line_items"]
    cycle.refresh_feed(wh, "aws_line_items", load, "2024-12-18", 2)
    once = spark.createDataFrame(spark.table(tables.history).select(*full.columns).collect(), full.schema)
    cycle.refresh_feed(wh, "aws_line_items", load, "2024-12-18", 2)
    twice = spark.table(tables.history)

    assert same_rows(once, twice)
    open_part = twice.filter(F.col("report_date") >= dt.date(2024, 11, 1))
    assert same_rows(open_part, load)
    closed = twice.filter((F.col("report_date") < dt.date(2024, 11, 1)) | F.col("report_date").isNull())
    assert same_rows(closed, before_closed)
    assert twice.filter(F.col("report_date") == dt.date(2025, 2, 1)).count() == 0
    assert same_rows(spark.table(tables.recent), load)


def test_refresh_completes_after_a_stop(spark, small_root):
    wh = cycle.create_warehouse(spark)
    inputs = jobs._inputs(spark, small_root)
    tables = wh.feed("azure_usage")
    t.append_batch(cycle.feed_loads(inputs, "2024-12-18", None)["azure_usage"], tables.history)
    load = cycle.feed_loads(inputs, "2024-12-18", 2)["azure_usage"]
    # a run that stopped after staging and overwriting part of the history
    t.overwrite_table(load, tables.stage)
    t.overwrite_partitions(load.filter(F.col("report_date") == dt.date(2024, 12, 1)), tables.history)
    cycle.refresh_feed(wh, "azure_usage", load, "2024-12-18", 2)
    reference = cycle.create_warehouse(spark)
    t.append_batch(cycle.feed_loads(inputs, "2024-12-18", None)["azure_usage"], reference.feed("azure_usage").history)
    cycle.refresh_feed(reference, "azure_usage", load, "2024-12-18", 2)
    assert same_rows(spark.table(tables.history), spark.table(reference.feed("azure_usage").history))


def test_clear_reload_window_keeps_cutoff_and_null(spark):
    wh = cycle.create_warehouse(spark)
    tables = wh.feed("aws_daily_cost")
    schema = spark.table(tables.history).schema
    dates = [dt.date(2024, 9, 1), dt.date(2024, 10, 1), dt.date(2024, 11, 1), dt.date(2024, 12, 1),
             dt.date(2025, 3, 1), None]
    rows = [tuple(d if f.name == "report_date" else None for f in schema.fields) for d in dates]
    t.append_batch(spark.createDataFrame(rows, schema), tables.history)
    t.append_batch(spark.createDataFrame(rows[2:4], schema), tables.recent)
    out = {r["table_name"]: r for r in cycle.clear_reload_window(spark, wh, "2024-12-18", 2).collect()}
    left = sorted((r[0] for r in spark.table(tables.history).select("report_date").collect()),
                  key=lambda d: (d is None, d))
    assert left == [dt.date(2024, 9, 1), dt.date(2024, 10, 1), None]
    assert spark.table(tables.recent).count() == 0
    hist = out["aws_daily_cost_history"]
    assert (hist["rows_before"], hist["rows_after"]) == (6, 3)


def test_monthly_cycle_matches_report_and_reruns_cleanly(spark, small_root):
    wh = cycle.create_warehouse(spark)
    inputs = jobs._inputs(spark, small_root)
    cycle.backfill_history(wh, inputs, "2024-12-18")
    result = cycle.monthly_refresh_cycle(wh, inputs, "2024-12-18", 2)
    first = spark.createDataFrame(result.collect(), result.schema)
    hist1 = {f: spark.table(wh.feed(f).history).count() for f in cycle.FEEDS}
    second = cycle.monthly_refresh_cycle(wh, inputs, "2024-12-18", 2)
    hist2 = {f: spark.table(wh.feed(f).history).count() for f in cycle.FEEDS}
    assert hist1 == hist2
    assert same_rows(first, second)
    assert same_rows(second, jobs.build_engagement_report(spark, small_root))
    consistency = cycle.recent_history_consistency(spark, wh, "2024-12-18", 2)
    assert consistency.filter(~F.col("consistent")).count() == 0
