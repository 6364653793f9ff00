"""Streams fed in shuffled pieces with a restart between pieces equal the batch loads."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cloudspend.operators import aws_daily_cost, azure_usage
from cloudspend.schemas import (
    AWS_DAILY_COST_COLUMNS,
    AWS_DAILY_COST_DDL,
    AZURE_USAGE_COLUMNS,
    AZURE_USAGE_DDL,
)
from cloudspend.sources.landed import Landing
from cloudspend.streaming import ingest

PIECES = 3


def same_rows(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def feed_in_pieces(spark, df, start_stream, pieces=PIECES):
    """Lands `df` as `pieces` files in random order, restarting the stream after each."""
    source = tempfile.mkdtemp(prefix="cloudspend-src-")
    shuffled = df.withColumn("_piece", (F.abs(F.xxhash64(*df.columns)) % pieces).cast("int"))
    for p in range(pieces):
        part = shuffled.filter(F.col("_piece") == p).drop("_piece").orderBy(F.rand(p))
        part.coalesce(1).write.parquet(os.path.join(source, f"piece-{p}"))
        for name in os.listdir(os.path.join(source, f"piece-{p}")):
            if name.endswith(".parquet"):
                os.rename(os.path.join(source, f"piece-{p}", name), os.path.join(source, f"landed-{p}.parquet"))
        ingest.await_all(start_stream(source))
    return source


def test_azure_usage_stream_with_late_price_sheets(spark, small_root):
    landing = Landing(spark, small_root)
    out = tempfile.mkdtemp(prefix="cloudspend-out-")

    def landed_sheets(source):
        """Some months' sheets land only with the last lines."""
        last = os.path.exists(os.path.join(source, f"landed-{PIECES - 1}.parquet"))
        return landing.azure_price_sheets.filter(F.lit(last) | (F.col("sheet_id") % 3 > 0))

    feed_in_pieces(
        spark,
        landing.azure_usage_lines,
        lambda src: ingest.ingest_azure_usage(
            ingest.read_landed_stream(spark, src, "azure_usage_lines", "landed-*.parquet"),
            lambda: landed_sheets(src), f"{out}/history", f"{out}/state", f"{out}/rejects", f"{out}/ck",
        ),
    )
    got = spark.read.schema(AZURE_USAGE_DDL).parquet(f"{out}/history").select(*AZURE_USAGE_COLUMNS)
    want = azure_usage.load_azure_usage(landing.azure_usage_lines, landing.azure_price_sheets, "2024-12-18", None)
    assert same_rows(got, want)


def test_cost_page_stream_ignores_pages_landing_again(spark, small_root):
    landing = Landing(spark, small_root)
    out = tempfile.mkdtemp(prefix="cloudspend-out-")
    pages = landing.aws_cost_pages
    again = pages.unionByName(pages.limit(5))  # some pages land once more, in a later piece

    def known_accounts(source):
        """Half of the accounts are listed only when the last pages land."""
        last = os.path.exists(os.path.join(source, f"landed-{PIECES - 1}.parquet"))
        return landing.cost_accounts.filter(F.lit(last) | (F.crc32("account_id") % 2 == 0))

    feed_in_pieces(
        spark,
        again,
        lambda src: ingest.ingest_cost_pages(
            ingest.read_landed_stream(spark, src, "aws_cost_pages", "landed-*.parquet"),
            lambda: known_accounts(src), f"{out}/history", f"{out}/state", f"{out}/ck",
        ),
    )
    got = spark.read.schema(AWS_DAILY_COST_DDL).parquet(f"{out}/history").select(*AWS_DAILY_COST_COLUMNS)
    assert same_rows(got, aws_daily_cost.load_aws_daily_cost(pages, landing.cost_accounts, "2024-12-18", None))
