"""Job entry points over a landing root.

Each function takes a SparkSession and the root folder that holds the landed tables
and returns the job's result as a DataFrame. Defaults follow the landed data: the
reload window is the month of 2024-12-18 and the month before it; analytics that
look at history open every landed month. Loads, refreshes and the report take another
`as_of` and number of `months`, and a `database` of their own tables to continue; streams
take the `folder` that holds their tables and progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend import DEFAULT_AS_OF, DEFAULT_MONTHS
from cloudspend.functions.periods import month_key_to_date
from cloudspend.operators import aws_analytics, azure_analytics, budgets, daily_cost_analytics, identity, load_checks, month_close
from cloudspend.operators import aws_daily_cost as daily_ops
from cloudspend.operators import aws_line_items as aws_ops
from cloudspend.operators import azure_usage as azure_ops
from cloudspend.operators import line_audit as audit
from cloudspend.operators import price_changes
from cloudspend.operators import report as report_ops
from cloudspend.operators import reporting_currency
from cloudspend.operators import spend_analytics as spend
from cloudspend.operators import split_records
from cloudspend.plans import cycle, tables
from cloudspend.schemas import (
    AWS_DAILY_COST_COLUMNS,
    AWS_DAILY_COST_DDL,
    AWS_LINE_ITEMS_COLUMNS,
    AWS_LINE_ITEMS_DDL,
    AZURE_USAGE_COLUMNS,
    AZURE_USAGE_DDL,
)
from cloudspend.session import run_folder
from cloudspend.streaming import alerts
from cloudspend.streaming import ingest as streams
from cloudspend.sources import export_files, price_sheets
from cloudspend.sources.landed import Landing, table_path

ALL = None  # every landed month open


def _aws(spark: SparkSession, root: str, months: int | None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return aws_ops.load_aws_line_items(Landing(spark, root).aws_bill_lines, as_of, months)


def _azure(spark: SparkSession, root: str, months: int | None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    landing = Landing(spark, root)
    return azure_ops.load_azure_usage(landing.azure_usage_lines, landing.azure_price_sheets, as_of, months)


def _daily(spark: SparkSession, root: str, months: int | None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    landing = Landing(spark, root)
    return daily_ops.load_aws_daily_cost(landing.aws_cost_pages, landing.cost_accounts, as_of, months)


def _staging(spark: SparkSession, root: str, months: int | None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return report_ops.staging_rows(
        _aws(spark, root, months, as_of),
        _daily(spark, root, months, as_of),
        _azure(spark, root, months, as_of),
        Landing(spark, root).engagement_map,
    )


def _inputs(spark: SparkSession, root: str) -> cycle.Inputs:
    landing = Landing(spark, root)
    return cycle.Inputs(
        bill_lines=landing.aws_bill_lines,
        usage_lines=landing.azure_usage_lines,
        price_sheets=landing.azure_price_sheets,
        cost_pages=landing.aws_cost_pages,
        cost_accounts=landing.cost_accounts,
        engagement_map=landing.engagement_map,
    )


# Loads of the open months and the report. Each run appends to fresh history and
# recent tables below the shared checkpoint folder (malformed lines set aside in a
# rejects table) and returns the rows the tables received.


def _load_job(spark: SparkSession, root: str, feed: str, columns: list[str], as_of: str, months: int, database: str | None) -> DataFrame:
    wh = cycle.create_warehouse(spark, database=database, feeds=(feed,), report=False)
    return cycle.load_feed(wh, _inputs(spark, root), feed, as_of, months).select(*columns)


def load_aws_line_items(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS, database: str | None = None
) -> DataFrame:
    """Typed AWS linked-account line items of the open months."""
    return _load_job(spark, root, "aws_line_items", AWS_LINE_ITEMS_COLUMNS, as_of, months, database)


def load_azure_usage(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS, database: str | None = None
) -> DataFrame:
    """Typed Azure usage rows of the open months, with part numbers."""
    return _load_job(spark, root, "azure_usage", AZURE_USAGE_COLUMNS, as_of, months, database)


def load_aws_daily_cost(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS, database: str | None = None
) -> DataFrame:
    """Daily cost rows of every configured account for the open months."""
    return _load_job(spark, root, "aws_daily_cost", AWS_DAILY_COST_COLUMNS, as_of, months, database)


def ingest_raw_exports(
    spark: SparkSession,
    folder: str,
    price_sheets: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    months: int = DEFAULT_MONTHS,
    database: str | None = None,
) -> DataFrame:
    """Loads both CSV feeds from raw export files and returns every physical line of the files.

    The open months' line items and usage rows go to the database's tables, as the loads of
    landed lines write them. See `sources.export_files` for the layout of `folder`.
    """
    lines = export_files.read_export_files(spark, folder)
    inputs = cycle.Inputs(bill_lines=export_files.bill_lines(lines), usage_lines=export_files.usage_lines(lines), price_sheets=price_sheets)
    feeds = ("aws_line_items", "azure_usage")
    wh = cycle.create_warehouse(spark, database=database, feeds=feeds, report=False)
    for feed in feeds:
        cycle.load_feed(wh, inputs, feed, as_of, months)
    month = F.coalesce(month_key_to_date(F.col("month"), "yyyy-MM"), month_key_to_date(F.col("month"), "MM-yyyy"))
    return lines.select("feed", month.alias("report_date"), "object_key", "line_no", "line")


def _consolidated(
    spark: SparkSession, root: str, as_of: str, months: int, azure_currency: str, database: str | None
) -> tuple[cycle.Warehouse, DataFrame]:
    wh = cycle.create_warehouse(spark, database=database, feeds=())
    inputs = _inputs(spark, root)
    return wh, cycle.consolidate(wh, inputs, cycle.feed_loads(inputs, as_of, months), azure_currency)


def build_engagement_report(
    spark: SparkSession,
    root: str,
    as_of: str = DEFAULT_AS_OF,
    months: int = DEFAULT_MONTHS,
    azure_currency: str = report_ops.DEFAULT_AZURE_CURRENCY,
    database: str | None = None,
) -> DataFrame:
    """Engagement cost report of the open months, written with its staging table."""
    return _consolidated(spark, root, as_of, months, azure_currency, database)[1]


def staging_rows(
    spark: SparkSession,
    root: str,
    as_of: str = DEFAULT_AS_OF,
    months: int = DEFAULT_MONTHS,
    azure_currency: str = report_ops.DEFAULT_AZURE_CURRENCY,
    database: str | None = None,
) -> DataFrame:
    """Conformed cost rows of the open months with their engagement, as written to the staging table."""
    wh, _ = _consolidated(spark, root, as_of, months, azure_currency, database)
    return spark.table(wh.staging).select(*report_ops.STAGING_COLUMNS, "engagement")


# Audits of the raw export lines, all months.


def csv_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every malformed line of both CSV feeds."""
    landing = Landing(spark, root)
    return audit.csv_rejects(landing.aws_bill_lines, landing.azure_usage_lines)


def count_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines and malformed lines per landed file."""
    landing = Landing(spark, root)
    return audit.count_lines(landing.aws_bill_lines, landing.azure_usage_lines)


def parse_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every well-formed line of both CSV feeds split into positional fields."""
    landing = Landing(spark, root)
    return audit.parse_export_lines(landing.aws_bill_lines, landing.azure_usage_lines)


def duplicate_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty lines repeated within one file."""
    landing = Landing(spark, root)
    return audit.duplicate_export_lines(landing.aws_bill_lines, landing.azure_usage_lines)


def export_layout_check(spark: SparkSession, root: str) -> DataFrame:
    """Header and record widths of each file against its feed's layout."""
    landing = Landing(spark, root)
    return audit.export_layout_check(landing.aws_bill_lines, landing.azure_usage_lines)


def azure_preamble_check(spark: SparkSession, root: str) -> DataFrame:
    """Records the Azure loader skips as preamble, per file."""
    return audit.azure_preamble_check(Landing(spark, root).azure_usage_lines)


def aws_record_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed AWS records per month and raw record type."""
    return audit.aws_record_type_counts(Landing(spark, root).aws_bill_lines)


def reconcile_invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    """Linked line items against the invoice total row, per AWS file."""
    return audit.reconcile_invoice_totals(Landing(spark, root).aws_bill_lines)


def azure_instance_names(spark: SparkSession, root: str) -> DataFrame:
    """Instance name stored for each Azure resource path."""
    return audit.azure_instance_names(Landing(spark, root).azure_usage_lines)


# The price dimension.


def price_sheet_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per entry of every monthly price sheet."""
    return price_sheets.price_sheet_entries(Landing(spark, root).azure_price_sheets)


def part_number_index(spark: SparkSession, root: str) -> DataFrame:
    """Part-number text per sheet and meter key, as the Azure loader attaches it."""
    return price_sheets.part_number_index(price_sheet_entries(spark, root))


def part_number_changes(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a meter's part numbers or lowest price change."""
    return azure_analytics.part_number_changes(price_sheet_entries(spark, root))


# AWS line-item analytics, every landed month.


def linked_account_monthly_cost(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend per payer, linked account and currency."""
    return aws_analytics.linked_account_monthly_cost(_aws(spark, root, ALL))


def payer_cost_share(spark: SparkSession, root: str) -> DataFrame:
    """Each linked account's share of its payer's monthly total."""
    return aws_analytics.payer_cost_share(linked_account_monthly_cost(spark, root))


def credits_and_tax_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cost before tax, credits, tax and total per payer, month and currency."""
    return aws_analytics.credits_and_tax_summary(_aws(spark, root, ALL))


def aws_usage_type_cost(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cost and quantity per product, usage type and operation."""
    return aws_analytics.aws_usage_type_cost(_aws(spark, root, ALL))


def invoice_status(spark: SparkSession, root: str) -> DataFrame:
    """Invoiced or estimated, per payer and month."""
    return aws_analytics.invoice_status(_aws(spark, root, ALL))


def rate_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Line items whose cost disagrees with quantity times rate."""
    return aws_analytics.rate_consistency_check(_aws(spark, root, ALL))


def late_usage_rows(spark: SparkSession, root: str) -> DataFrame:
    """Line items used outside the month that billed them."""
    return aws_analytics.late_usage_rows(_aws(spark, root, ALL))


def repeated_record_ids(spark: SparkSession, root: str) -> DataFrame:
    """Record ids exported more than once in a month."""
    return aws_analytics.repeated_record_ids(_aws(spark, root, ALL))


def daily_cost_by_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Daily line-item cost per account, service and usage type over the open months."""
    return aws_analytics.daily_cost_by_dimensions(_aws(spark, root, DEFAULT_MONTHS), DEFAULT_AS_OF, DEFAULT_MONTHS)


def recover_split_records(spark: SparkSession, root: str) -> DataFrame:
    """Line items lost to a line break inside a quoted field, put together again."""
    return split_records.recover_split_records(Landing(spark, root).aws_bill_lines)


def account_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """AWS account ids grouped through shared display names."""
    return identity.account_identity_groups(
        identity.identity_pairs(_aws(spark, root, ALL), Landing(spark, root).cost_accounts)
    )


# Azure usage analytics, every landed month.


def azure_department_chargeback(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend per department and cost center."""
    return azure_analytics.azure_department_chargeback(_azure(spark, root, ALL))


def azure_region_cost(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend per meter category and region."""
    return azure_analytics.azure_region_cost(_azure(spark, root, ALL))


def cost_per_resource_group(spark: SparkSession, root: str) -> DataFrame:
    """Spend per subscription, resource group and month."""
    return azure_analytics.cost_per_resource_group(_azure(spark, root, ALL))


def approx_distinct_instances(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct instances per subscription and month."""
    return azure_analytics.approx_distinct_instances(_azure(spark, root, ALL))


def top_instances_per_subscription(spark: SparkSession, root: str) -> DataFrame:
    """The ten most expensive instances per subscription and month."""
    return azure_analytics.top_instances_per_subscription(_azure(spark, root, ALL))


def unpriced_azure_usage(spark: SparkSession, root: str) -> DataFrame:
    """Usage without a part number, per month, meter and product."""
    return azure_analytics.unpriced_azure_usage(_azure(spark, root, ALL))


def meter_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and cost per meter, unit and month."""
    return azure_analytics.meter_usage_summary(_azure(spark, root, ALL))


def subscription_activity(spark: SparkSession, root: str) -> DataFrame:
    """First and last usage day, active months and spend per subscription."""
    return azure_analytics.subscription_activity(_azure(spark, root, ALL))


def azure_cost_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Monthly Azure spend per resource tag key and value."""
    return azure_analytics.azure_cost_by_tag(
        azure_ops.kept_usage_records(Landing(spark, root).azure_usage_lines, DEFAULT_AS_OF, ALL)
    )


# Daily cost feed analytics, every landed month.


def daily_cost_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals of the daily feed per account and unit."""
    return daily_cost_analytics.daily_cost_monthly_totals(_daily(spark, root, ALL))


def cost_by_instance_type(spark: SparkSession, root: str) -> DataFrame:
    """Daily-feed spend per month, service and instance type."""
    return daily_cost_analytics.cost_by_instance_type(_daily(spark, root, ALL))


def page_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each account-month's landed pages form one complete set."""
    landing = Landing(spark, root)
    return daily_cost_analytics.page_completeness(landing.aws_cost_pages, landing.cost_accounts)


def missing_cost_days(spark: SparkSession, root: str) -> DataFrame:
    """Days of landed months without any cost group."""
    landing = Landing(spark, root)
    return daily_cost_analytics.missing_cost_days(
        _daily(spark, root, ALL), landing.aws_cost_pages, landing.cost_accounts, DEFAULT_AS_OF
    )


# Cross-feed spend analytics over the staging rows of every landed month.


def cost_by_service_month(spark: SparkSession, root: str) -> DataFrame:
    """Spend per month, provider, service and currency."""
    return spend.cost_by_service_month(_staging(spark, root, ALL))


def daily_spend_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend per provider, account and currency."""
    return spend.daily_spend_by_account(_staging(spark, root, ALL))


def unmapped_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend of accounts without an engagement."""
    return spend.unmapped_spend(_staging(spark, root, ALL))


def engagement_spend_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Engagement spend by account with shares."""
    return spend.engagement_spend_by_account(_staging(spark, root, ALL))


def engagement_cumulative_spend(spark: SparkSession, root: str) -> DataFrame:
    """Running spend per engagement and currency."""
    return spend.engagement_cumulative_spend(_staging(spark, root, ALL))


def top_accounts_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-spending accounts per month and currency."""
    return spend.top_accounts_by_month(_staging(spark, root, ALL))


def top_services_per_engagement(spark: SparkSession, root: str) -> DataFrame:
    """The five most expensive services per engagement, month and currency."""
    return spend.top_services_per_engagement(_staging(spark, root, ALL))


def month_to_date_spend(spark: SparkSession, root: str) -> DataFrame:
    """Running month-to-date spend per engagement by day."""
    return spend.month_to_date_spend(_staging(spark, root, ALL))


def engagement_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Engagement spend against the previous month."""
    return spend.engagement_month_over_month(_staging(spark, root, ALL))


def new_and_dropped_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts appearing or disappearing between consecutive months."""
    return spend.new_and_dropped_accounts(_staging(spark, root, ALL))


def daily_spend_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days far above an account's trailing 28-day level."""
    return spend.daily_spend_anomalies(daily_spend_by_account(spark, root))


def daily_cost_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate spread of daily per-account spend."""
    return spend.daily_cost_quantiles(_staging(spark, root, ALL))


def engagement_map_issues(spark: SparkSession, root: str) -> DataFrame:
    """Problems in the hand-kept engagement map."""
    return spend.engagement_map_issues(Landing(spark, root).engagement_map, _staging(spark, root, ALL))


def engagement_budget_burn(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Engagement spend against its budget, and the month in which the budget runs out."""
    return budgets.engagement_budget_burn(engagement_cumulative_spend(spark, root), Landing(spark, root).engagement_budgets, as_of)


def cross_currency_report(spark: SparkSession, root: str) -> DataFrame:
    """The engagement report of every landed month in US dollars."""
    report = report_ops.cost_by_engagement(_staging(spark, root, ALL))
    return reporting_currency.cross_currency_report(report, Landing(spark, root).exchange_rates)


def price_change_impact(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The open month's Azure spend at the previous month's prices, per enrollment and meter."""
    landing = Landing(spark, root)
    return price_changes.price_change_impact(landing.azure_usage_lines, landing.azure_revised_price_sheets, as_of)


def month_close_checklist(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, months: int = 24) -> DataFrame:
    """Whether each month's report can be published as final, and what is still open."""
    landing = Landing(spark, root)
    bills, usage = landing.aws_bill_lines, landing.azure_usage_lines
    rejects = aws_ops.aws_line_rejects(bills, as_of, ALL).select("report_date").unionAll(azure_ops.azure_line_rejects(usage, as_of, ALL).select("report_date"))
    return month_close.month_close_checklist(
        invoice_status(spark, root), page_completeness(spark, root), month_close.missing_price_sheets(usage, landing.azure_price_sheets),
        rejects, unmapped_spend(spark, root), as_of, months,
    )


def aws_feed_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Account names with spend in both AWS feeds in one month."""
    return spend.aws_feed_overlap(_aws(spark, root, ALL), _daily(spark, root, ALL))


def month_end_spend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Month-end spend forecast for the open, partial month."""
    return spend.month_end_spend_forecast(_staging(spark, root, ALL), DEFAULT_AS_OF)


def load_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded, lines rejected and cost per feed and open month."""
    landing = Landing(spark, root)
    return load_checks.load_control_totals(
        spark,
        _aws(spark, root, DEFAULT_MONTHS),
        _daily(spark, root, DEFAULT_MONTHS),
        _azure(spark, root, DEFAULT_MONTHS),
        landing.aws_bill_lines,
        landing.azure_usage_lines,
        DEFAULT_AS_OF,
        DEFAULT_MONTHS,
    )


# Jobs that write tables. Each run creates its own database of tables below the
# session's shared checkpoint folder, fills the history as the job expects to find
# it, runs the job, and returns what the job's tables hold afterwards.


def _refresh(spark: SparkSession, root: str, feed: str, as_of: str, months: int, database: str | None) -> DataFrame:
    wh = cycle.create_warehouse(spark, database=database, feeds=(feed,), report=False)
    inputs = _inputs(spark, root)
    if database is None:
        tables.append_batch(cycle.feed_load(inputs, feed, as_of, ALL), wh.feed(feed).history)
    return cycle.refresh_feed(wh, feed, cycle.feed_load(inputs, feed, as_of, months), as_of, months)


def refresh_aws_line_items(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS, database: str | None = None
) -> DataFrame:
    """AWS line-item history after restating the open months of a full history, or of the database's."""
    return _refresh(spark, root, "aws_line_items", as_of, months, database)


def refresh_azure_usage(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS, database: str | None = None
) -> DataFrame:
    """Azure usage history after restating the open months of a full history, or of the database's."""
    return _refresh(spark, root, "azure_usage", as_of, months, database)


def refresh_aws_daily_cost(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS, database: str | None = None
) -> DataFrame:
    """AWS daily cost history after restating the open months of a full history, or of the database's."""
    return _refresh(spark, root, "aws_daily_cost", as_of, months, database)


def restate_closed_month(spark: SparkSession, root: str, month: str, database: str) -> DataFrame:
    """Replaces one month, given by any of its days, in the database's history and report tables."""
    return cycle.restate_closed_month(cycle.create_warehouse(spark, database=database), _inputs(spark, root), month)


def backfill_history(spark: SparkSession, root: str) -> DataFrame:
    """Every landed month loaded into empty history tables; rows and cost per feed and month."""
    wh = cycle.create_warehouse(spark, report=False)
    return cycle.backfill_history(wh, _inputs(spark, root), DEFAULT_AS_OF)


def clear_reload_window(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the tables cleared before a reload, from filled tables."""
    wh = cycle.create_warehouse(spark)
    inputs = _inputs(spark, root)
    cycle.backfill_history(wh, inputs, DEFAULT_AS_OF)
    loads = cycle.feed_loads(inputs, DEFAULT_AS_OF, DEFAULT_MONTHS)
    for feed, df in loads.items():
        tables.append_batch(df, wh.feed(feed).recent)
    staging = report_ops.staging_rows(
        loads["aws_line_items"], loads["aws_daily_cost"], loads["azure_usage"], inputs.engagement_map
    )
    tables.append_batch(staging, wh.staging)
    return cycle.clear_reload_window(spark, wh, DEFAULT_AS_OF, DEFAULT_MONTHS)


def monthly_refresh_cycle(spark: SparkSession, root: str) -> DataFrame:
    """The whole monthly cycle over a full history; the report rows of the open months."""
    wh = cycle.create_warehouse(spark)
    inputs = _inputs(spark, root)
    cycle.backfill_history(wh, inputs, DEFAULT_AS_OF)
    return cycle.monthly_refresh_cycle(wh, inputs, DEFAULT_AS_OF, DEFAULT_MONTHS)


def recent_history_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Recent against history per feed and open month, after refreshing all three feeds."""
    wh = cycle.create_warehouse(spark)
    inputs = _inputs(spark, root)
    cycle.backfill_history(wh, inputs, DEFAULT_AS_OF)
    for feed, df in cycle.feed_loads(inputs, DEFAULT_AS_OF, DEFAULT_MONTHS).items():
        cycle.refresh_feed(wh, feed, df, DEFAULT_AS_OF, DEFAULT_MONTHS)
    return cycle.recent_history_consistency(spark, wh, DEFAULT_AS_OF, DEFAULT_MONTHS)


# Streaming loads. Each run streams the landed table (as new files of a folder) with
# an available-now trigger into sinks below a fresh folder of the shared checkpoint
# folder, then returns what the sink holds.


def _stream_source(spark: SparkSession, root: str, table: str) -> DataFrame:
    # As a glob, the path names the table's file or, where it is a folder, the files in it.
    return streams.read_landed_stream(spark, table_path(root, f"{{{table}}}"), table)


def stream_ingest_aws_bill_lines(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """AWS line items loaded continuously from landed export lines."""
    out = folder or run_folder(spark, "aws-line-items-stream")
    streams.await_all(
        streams.ingest_aws_bill_lines(
            _stream_source(spark, root, "aws_bill_lines"), f"{out}/history", f"{out}/rejects", f"{out}/checkpoint"
        )
    )
    return spark.read.schema(AWS_LINE_ITEMS_DDL).parquet(f"{out}/history").select(*AWS_LINE_ITEMS_COLUMNS)


def stream_ingest_azure_usage(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Azure usage loaded continuously from landed export lines, with part numbers."""
    out = folder or run_folder(spark, "azure-usage-stream")
    streams.await_all(
        streams.ingest_azure_usage(
            _stream_source(spark, root, "azure_usage_lines"),
            lambda: Landing(spark, root).azure_price_sheets,
            f"{out}/history",
            f"{out}/state",
            f"{out}/rejects",
            f"{out}/checkpoint",
        )
    )
    return spark.read.schema(AZURE_USAGE_DDL).parquet(f"{out}/history").select(*AZURE_USAGE_COLUMNS)


def stream_ingest_cost_pages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Daily cost rows flattened continuously from landed response pages."""
    out = folder or run_folder(spark, "cost-pages-stream")
    streams.await_all(
        streams.ingest_cost_pages(
            _stream_source(spark, root, "aws_cost_pages"),
            lambda: Landing(spark, root).cost_accounts,
            f"{out}/history",
            f"{out}/state",
            f"{out}/checkpoint",
        )
    )
    return spark.read.schema(AWS_DAILY_COST_DDL).parquet(f"{out}/history").select(*AWS_DAILY_COST_COLUMNS)


def stream_daily_spend(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per-account daily AWS spend kept current over streamed export lines."""
    out = folder or run_folder(spark, "daily-spend-stream")
    streams.await_all(
        streams.stream_daily_spend(_stream_source(spark, root, "aws_bill_lines"), f"{out}/totals", f"{out}/checkpoint")
    )
    return spark.read.parquet(f"{out}/totals")


def stream_budget_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Budgets exceeded by AWS spend, kept current over streamed export lines."""
    out = folder or run_folder(spark, "budget-alerts-stream")
    landing = Landing(spark, root)
    source = _stream_source(spark, root, "aws_bill_lines")
    streams.await_all(alerts.stream_budget_alerts(source, lambda: landing.engagement_map, lambda: landing.engagement_budgets, f"{out}/alerts", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/alerts")


def stream_reject_monitor(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Lines and malformed lines per file, counted over streamed export lines."""
    out = folder or run_folder(spark, "reject-monitor-stream")
    streams.await_all(
        streams.stream_reject_monitor(
            _stream_source(spark, root, "aws_bill_lines"),
            _stream_source(spark, root, "azure_usage_lines"),
            f"{out}/counts",
            f"{out}/rejects",
            f"{out}/checkpoint",
        )
    )
    return spark.read.parquet(f"{out}/counts")
