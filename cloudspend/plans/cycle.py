"""The monthly cycle and its parts, as jobs over catalog tables.

A cycle clears the reload window, loads the three feeds into their history and
recent tables, then writes the staging rows and the engagement report. Every step
writes whole partitions or whole tables, so rerunning the cycle, or rerunning it
after a stop, leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.functions.periods import as_date, open_months, shift_month
from cloudspend.operators import report as report_ops
from cloudspend.operators.aws_daily_cost import load_aws_daily_cost
from cloudspend.operators.aws_line_items import aws_line_rejects, load_aws_line_items
from cloudspend.operators.azure_usage import azure_line_rejects, load_azure_usage
from cloudspend.plans import tables as t
from cloudspend.schemas import AWS_DAILY_COST_DDL, AWS_LINE_ITEMS_DDL, AZURE_USAGE_DDL, REPORT_DDL, STAGING_DDL
from cloudspend.session import run_folder

FEEDS = ("aws_line_items", "aws_daily_cost", "azure_usage")
REPORT_COLUMNS = ["report_date", "engagement", "provider", "currency", "total_cost"]
_DDL = {"aws_line_items": AWS_LINE_ITEMS_DDL, "aws_daily_cost": AWS_DAILY_COST_DDL, "azure_usage": AZURE_USAGE_DDL}
_COST = {"aws_line_items": "total_cost", "aws_daily_cost": "amount", "azure_usage": "extended_cost"}


@dataclass(frozen=True)
class Warehouse:
    """The tables of one deployment, all in one database."""

    database: str

    def feed(self, name: str) -> t.FeedTables:
        return t.FeedTables(
            history=f"`{self.database}`.{name}_history",
            recent=f"`{self.database}`.{name}_recent",
            stage=f"`{self.database}`.{name}_stage",
            ddl=_DDL[name],
        )

    @property
    def staging(self) -> str:
        return f"`{self.database}`.engagement_staging"

    @property
    def report(self) -> str:
        return f"`{self.database}`.engagement_report"

    @property
    def rejects(self) -> str:
        return f"`{self.database}`.export_rejects"


def create_warehouse(
    spark: SparkSession,
    location: str | None = None,
    database: str | None = None,
    feeds: tuple[str, ...] = FEEDS,
    report: bool = True,
) -> Warehouse:
    """Creates the database and the (empty) tables of the given feeds below a shared folder.

    With `report`, the staging and report tables are created as well; the rejects
    table always is.
    """
    name = database or f"cloudspend_{uuid.uuid4().hex[:12]}"
    t.create_database(spark, name, location or run_folder(spark, name))
    wh = Warehouse(name)
    for feed in feeds:
        t.ensure_feed_tables(spark, wh.feed(feed))
    if report:
        t.ensure_table(spark, wh.staging, STAGING_DDL)
        t.ensure_table(spark, wh.report, REPORT_DDL)
        t.ensure_table(spark, f"{wh.report}_stage", REPORT_DDL)
    t.ensure_table(spark, wh.rejects, "feed string, line_id bigint, object_key string, line_no int, raw_line string, report_date date")
    return wh


@dataclass
class Inputs:
    """The landed tables a cycle reads; a load of one feed needs only that feed's."""

    bill_lines: DataFrame | None = None
    usage_lines: DataFrame | None = None
    price_sheets: DataFrame | None = None
    cost_pages: DataFrame | None = None
    cost_accounts: DataFrame | None = None
    engagement_map: DataFrame | None = None


def feed_load(inputs: Inputs, feed: str, as_of: str | dt.date, months: int | None) -> DataFrame:
    """One feed's load for one window."""
    if feed == "aws_line_items":
        return load_aws_line_items(inputs.bill_lines, as_of, months)
    if feed == "aws_daily_cost":
        return load_aws_daily_cost(inputs.cost_pages, inputs.cost_accounts, as_of, months)
    return load_azure_usage(inputs.usage_lines, inputs.price_sheets, as_of, months)


def feed_loads(inputs: Inputs, as_of: str | dt.date, months: int | None) -> dict[str, DataFrame]:
    """The three load jobs for one window."""
    return {feed: feed_load(inputs, feed, as_of, months) for feed in FEEDS}


def feed_rejects(inputs: Inputs, feed: str, as_of: str | dt.date, months: int | None) -> DataFrame | None:
    """Malformed lines of a CSV feed's open months (None for the JSON feed)."""
    if feed == "aws_line_items":
        return aws_line_rejects(inputs.bill_lines, as_of, months)
    if feed == "azure_usage":
        return azure_line_rejects(inputs.usage_lines, as_of, months)
    return None


def load_feed(wh: Warehouse, inputs: Inputs, feed: str, as_of: str | dt.date, months: int = 2) -> DataFrame:
    """One feed's load job: set malformed lines aside, append rows to history and recent.

    Returns the recent table's rows, which are the load's rows.
    """
    spark = inputs.bill_lines.sparkSession
    rejects = feed_rejects(inputs, feed, as_of, months)
    if rejects is not None:
        t.append_batch(rejects, wh.rejects)
    tables = wh.feed(feed)
    t.write_history_and_recent(feed_load(inputs, feed, as_of, months), tables.history, tables.recent)
    return spark.table(tables.recent)


def consolidate(
    wh: Warehouse,
    inputs: Inputs,
    feeds: dict[str, DataFrame],
    azure_currency: str = report_ops.DEFAULT_AZURE_CURRENCY,
) -> DataFrame:
    """Writes the staging rows and the report's months from loaded feed rows.

    The staging table is replaced; report months present in the new totals are
    replaced and older report months are kept. Returns the new report rows.
    """
    spark = inputs.bill_lines.sparkSession
    loaded = (feeds["aws_line_items"], feeds["aws_daily_cost"], feeds["azure_usage"])
    t.overwrite_table(report_ops.staging_rows(*loaded, inputs.engagement_map, azure_currency), wh.staging)
    t.overwrite_table(report_ops.cost_by_engagement(spark.table(wh.staging)), f"{wh.report}_stage")
    fresh = spark.table(f"{wh.report}_stage")
    t.overwrite_partitions(fresh, wh.report)
    return fresh.select(*REPORT_COLUMNS)


def backfill_history(wh: Warehouse, inputs: Inputs, as_of: str | dt.date) -> DataFrame:
    """Loads every landed month of all feeds into the history tables; rows and cost per feed and month."""
    for feed, df in feed_loads(inputs, as_of, None).items():
        t.append_batch(df, wh.feed(feed).history)
    return history_summary(inputs.bill_lines.sparkSession, wh)


def history_summary(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Row count and exact cost per feed and report_date of the history tables."""
    parts = [
        spark.table(wh.feed(feed).history)
        .groupBy("report_date")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum(_COST[feed]).cast("decimal(38,10)").alias("total_cost"))
        .select(F.lit(feed).alias("feed"), "report_date", "row_count", "total_cost")
        for feed in FEEDS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def refresh_feed(wh: Warehouse, feed: str, load: DataFrame, as_of: str | dt.date, months: int = 2) -> DataFrame:
    """Restates one feed's open months; returns its history table afterwards."""
    tables = wh.feed(feed)
    t.refresh_window(load, tables, as_of, months)
    return load.sparkSession.table(tables.history).select(*load.columns)


def clear_reload_window(spark: SparkSession, wh: Warehouse, as_of: str | dt.date, months: int = 2) -> DataFrame:
    """Deletes history after the cutoff and empties the recent and staging tables.

    Returns one row per table touched (its name within the database) with its row
    count before and after. The report table and the engagement map are left alone.
    """
    histories = [wh.feed(f).history for f in FEEDS]
    emptied = [wh.feed(f).recent for f in FEEDS] + [wh.staging]
    before = {name: spark.table(name).count() for name in histories + emptied}
    for name in histories:
        t.delete_open_periods(spark, name, as_of, months)
    t.truncate_tables(spark, emptied)
    rows = [(name.split(".")[-1], before[name], spark.table(name).count()) for name in histories + emptied]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def monthly_refresh_cycle(
    wh: Warehouse,
    inputs: Inputs,
    as_of: str | dt.date,
    months: int = 2,
    azure_currency: str = report_ops.DEFAULT_AZURE_CURRENCY,
) -> DataFrame:
    """Clear, load the three feeds into history and recent, then write staging and report.

    Returns the report rows of the open months read back from the report table.
    """
    spark = inputs.bill_lines.sparkSession
    clear_reload_window(spark, wh, as_of, months)
    t.delete_open_periods(spark, wh.rejects, as_of, months)
    loaded = {feed: load_feed(wh, inputs, feed, as_of, months) for feed in FEEDS}
    # open months without any row left must leave the report too
    t.delete_open_periods(spark, wh.report, as_of, months)
    consolidate(wh, inputs, loaded, azure_currency)
    window = open_months(as_of, months)
    return spark.table(wh.report).filter(F.col("report_date").isin(*window)).select(*REPORT_COLUMNS)


def recent_history_consistency(spark: SparkSession, wh: Warehouse, as_of: str | dt.date, months: int = 2) -> DataFrame:
    """Per feed and open month: do the recent rows equal the history rows as multisets?

    Multiset differences use EXCEPT ALL (all columns, NULLs equal). Recent rows
    outside the open months are reported on one extra row with a NULL report_date.
    """
    window = open_months(as_of, months)
    grid = spark.createDataFrame([(f, m) for f in FEEDS for m in window], "feed string, report_date date")
    parts = []
    for feed in FEEDS:
        tables = wh.feed(feed)
        hist = spark.table(tables.history).filter(F.col("report_date").isin(*window))
        rec = spark.table(tables.recent)
        rec_in = rec.filter(F.col("report_date").isin(*window))
        rec_out = rec.filter(~F.col("report_date").isin(*window) | F.col("report_date").isNull())

        def counted(df: DataFrame, name: str) -> DataFrame:
            return df.groupBy("report_date").agg(F.count(F.lit(1)).alias(name)).withColumn("feed", F.lit(feed))

        per_month = (
            counted(hist, "history_rows")
            .join(counted(rec_in, "recent_rows"), ["feed", "report_date"], "full")
            .join(counted(hist.exceptAll(rec_in), "missing_in_recent"), ["feed", "report_date"], "full")
            .join(counted(rec_in.exceptAll(hist), "extra_in_recent"), ["feed", "report_date"], "full")
        )
        outside = rec_out.agg(F.count(F.lit(1)).alias("extra_in_recent")).filter(F.col("extra_in_recent") > 0).select(
            F.lit(feed).alias("feed"),
            F.lit(None).cast("date").alias("report_date"),
            F.lit(0).cast("bigint").alias("history_rows"),
            F.col("extra_in_recent").alias("recent_rows"),
            F.lit(0).cast("bigint").alias("missing_in_recent"),
            "extra_in_recent",
        )
        parts.append((per_month, outside))
    months_rows = parts[0][0].unionByName(parts[1][0]).unionByName(parts[2][0])
    filled = grid.join(months_rows, ["feed", "report_date"], "left").select(
        "feed",
        "report_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ("history_rows", "recent_rows", "missing_in_recent", "extra_in_recent")],
    )
    out = filled
    for _, outside in parts:
        out = out.unionByName(outside)
    return out.withColumn("consistent", (F.col("missing_in_recent") == 0) & (F.col("extra_in_recent") == 0))


def restate_closed_month(
    wh: Warehouse,
    inputs: Inputs,
    month: str | dt.date,
    azure_currency: str = report_ops.DEFAULT_AZURE_CURRENCY,
) -> DataFrame:
    """Replaces one month's rows in the three history tables and in the report table.

    Each feed's load of the month is staged and then takes the place of the month's
    partition; the report's totals come from the staged rows. Every step can be repeated, so
    a rerun after a stop ends in the same tables. Other months, rows without a month and the
    recent tables are left alone. Returns the history's rows per feed and month before and
    after, with the cost after.
    """
    spark = inputs.engagement_map.sparkSession
    day = shift_month(as_date(month), 0)
    before = {(row["feed"], row["report_date"]): row["row_count"] for row in history_summary(spark, wh).collect()}
    for feed in FEEDS:
        tables = wh.feed(feed)
        t.overwrite_table(feed_load(inputs, feed, day, 1), tables.stage)
        t.replace_month(spark, tables.stage, tables.history, day)
    loaded = [spark.table(wh.feed(feed).stage) for feed in FEEDS]
    report = report_ops.build_engagement_report(*loaded, inputs.engagement_map, azure_currency)
    t.overwrite_table(report, f"{wh.report}_stage")
    t.replace_month(spark, f"{wh.report}_stage", wh.report, day)
    # One row per feed and month of the history: a short list.
    counted = spark.createDataFrame([(*key, n) for key, n in before.items()], "feed string, report_date date, rows_before bigint")
    after = history_summary(spark, wh).withColumnsRenamed({"feed": "_feed", "report_date": "_date"})
    same = (F.col("feed") == F.col("_feed")) & F.col("report_date").eqNullSafe(F.col("_date"))
    return after.join(F.broadcast(counted), same, "full").select(
        F.coalesce("feed", "_feed").alias("feed"),
        F.coalesce("report_date", "_date").alias("report_date"),
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("rows_before", "row_count")],
        "total_cost",
    )
