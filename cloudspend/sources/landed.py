"""Landed raw tables, read with explicit schemas.

The feeds land as Parquet tables of raw text: one row per physical export line, one
row per cost response page and one row per monthly price sheet. Reading with a
declared schema keeps column pruning and filter pushdown at the scan and fails fast
when a table's layout changes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "aws_bill_lines": "line_id bigint, payer_account_id string, bill_month string, object_key string, "
    "line_no int, line string",
    "azure_usage_lines": "line_id bigint, enrollment string, usage_month string, object_key string, "
    "line_no int, line string",
    "azure_price_sheets": "sheet_id bigint, enrollment string, billing_period string, body string",
    "aws_cost_pages": "account_id string, period_start string, page_no int, next_page_token string, body string",
    "cost_accounts": "account_id string, name string",
    "engagement_map": "provider string, account_key string, engagement string",
    "azure_revised_price_sheets": "sheet_id bigint, enrollment string, billing_period string, body string",
    "engagement_budgets": "budget_id bigint, engagement string, currency string, budget_month string, "
    "amount decimal(18,2)",
    "exchange_rates": "rate_month string, currency string, rate decimal(18,8)",
}


def table_path(root: str, name: str) -> str:
    """Location of a landed table below a landing root."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table by name from a landing root."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Landing:
    """The landed tables below one root, read lazily by attribute name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_landed(self.spark, self.root, name)
        raise AttributeError(name)
