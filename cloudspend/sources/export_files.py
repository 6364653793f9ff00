"""Raw CSV export files read as numbered lines.

Files lie below `feed=<aws or azure>/month=<month as the feed writes it>/object_key=<key>/`.
Spark reads a large file in several splits, and no split knows how many lines come before
it. So the lines are first written with their split and their place in it; a short list of
line counts per split then gives every split its first line number. The numbers don't
depend on how files are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloudspend.functions.joins import bounded_broadcast
from cloudspend.session import stored

FILE_SCHEMA = "value string, feed string, month string, object_key string"
SPLIT = ["feed", "month", "object_key", "file", "split_start"]


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """feed, month, object_key, line_no, line_id and line of every physical line.

    Only a line feed ends a line; everything else, carriage returns included, stays in it.
    line_no counts from 1 within an object, over all its files in order of their names.
    line_id counts on over all lines in order of feed, month, object and line, so the same
    files always get the same ids.
    """
    lines = spark.read.schema(FILE_SCHEMA).option("lineSep", "\n").text(folder)
    placed = stored(
        lines.select(
            "feed", "month", "object_key", F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
        ),
        "export-lines", ("feed", "month"),
    )
    splits = placed.groupBy(*SPLIT).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = lambda window: F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    # The window over all splits sorts one short row per split. Every reader of the lines joins
    # the starts, so they are stored and not summed up again for each.
    starts = stored(
        splits.select(
            *SPLIT, "first",
            earlier(Window.partitionBy(*SPLIT[:3]).orderBy("file", "split_start")).alias("lines_before"),
            earlier(Window.orderBy(*SPLIT)).alias("ids_before"),
        ),
        "export-splits",
    )
    position = F.col("place") - F.col("first") + 1
    return placed.join(bounded_broadcast(starts, starts.count()), SPLIT).select(
        "feed", "month", "object_key", (F.col("lines_before") + position).cast("int").alias("line_no"),
        (F.col("ids_before") + position).alias("line_id"), "line",
    )


def _account(digits: int) -> F.Column:
    """The account number that an object key has as one of its folders."""
    return F.regexp_extract("object_key", rf"(?:^|/)([0-9]{{{digits}}})/", 1)


def bill_lines(lines: DataFrame) -> DataFrame:
    """The AWS lines in the form of the landed table of bill lines."""
    aws = lines.filter(F.col("feed") == "aws")
    return aws.select("line_id", _account(12).alias("payer_account_id"), F.col("month").alias("bill_month"), "object_key", "line_no", "line")


def usage_lines(lines: DataFrame) -> DataFrame:
    """The Azure lines in the form of the landed table of usage lines; the enrollment is in the object key."""
    azure = lines.filter(F.col("feed") == "azure")
    return azure.select("line_id", _account(8).alias("enrollment"), F.col("month").alias("usage_month"), "object_key", "line_no", "line")
