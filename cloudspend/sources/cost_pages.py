"""Landed daily cost responses: pages of nested JSON flattened to one row per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = (
    "struct<results_by_time: array<struct<"
    "time_period: struct<start: string, `end`: string>, "
    "groups: array<struct<keys: array<string>, "
    "metrics: map<string, struct<amount: string, unit: string>>>>>>>"
)


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (account_id, period_start, page_no); pages landed twice are copies."""
    return pages.dropDuplicates(["account_id", "period_start", "page_no"])


def flatten_cost_groups(pages: DataFrame) -> DataFrame:
    """One row per group of each time bucket; a bucket without groups gives no row.

    A body that is no cost response (cut off, or an error message) fails the job.
    Output: the page's columns except body, plus bucket_start, bucket_end, keys and metrics.
    """
    keep = [c for c in pages.columns if c != "body"]
    results = F.from_json("body", RESPONSE_SCHEMA, {"mode": "FAILFAST"}).getField("results_by_time")
    unreadable = F.raise_error(F.concat(F.lit("not a cost response: "), F.coalesce(F.left("body", F.lit(200)), F.lit("null"))))
    buckets = pages.select(*keep, F.explode(F.coalesce(results, unreadable)).alias("b"))
    return buckets.select(
        *keep,
        F.col("b.time_period.start").alias("bucket_start"),
        F.col("b.time_period.end").alias("bucket_end"),
        F.explode("b.groups").alias("g"),
    ).select(*keep, "bucket_start", "bucket_end", F.col("g.keys").alias("keys"), F.col("g.metrics").alias("metrics"))


def extract_metric(metrics, name: str = "UnblendedCost"):
    """The named metric of a group; fails the job when a group lacks it."""
    metric = F.try_element_at(metrics, F.lit(name))
    return F.when(metric.isNull(), F.raise_error(F.lit(f"cost group without metric {name}"))).otherwise(metric)
