"""Physical lines of the CSV export feeds, classified and split into fields.

Both CSV feeds land one row per physical line with the object (file) it came from and
its 1-based line number. Every line is judged on its own, so the work is a narrow,
map-only projection that splits across any number of tasks; no step needs a whole
file in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.csv_lines import is_well_formed, parsed_fields, raw_fields

AWS_WIDTH = 29
AZURE_WIDTH = 31
AWS_HEADER_LINE = 1
AZURE_HEADER_LINE = 3


def aws_lines(bill_lines: DataFrame) -> DataFrame:
    """AWS export lines in the common shape: feed, line_id, object_key, line_no, month_key, line."""
    return bill_lines.select(
        F.lit("aws").alias("feed"),
        "line_id",
        "object_key",
        "line_no",
        F.col("bill_month").alias("month_key"),
        "line",
    )


def azure_lines(usage_lines: DataFrame, skip_leading: int = 1) -> DataFrame:
    """Azure export lines in the common shape, each file's title line(s) left out."""
    return usage_lines.filter(F.col("line_no") > skip_leading).select(
        F.lit("azure").alias("feed"),
        "line_id",
        "object_key",
        "line_no",
        F.col("usage_month").alias("month_key"),
        "line",
    )


def export_lines(bill_lines: DataFrame, usage_lines: DataFrame) -> DataFrame:
    """Both feeds stacked: every AWS line and every Azure line after each file's line 1."""
    return aws_lines(bill_lines).unionByName(azure_lines(usage_lines))


def with_well_formed(lines: DataFrame) -> DataFrame:
    """Adds `well_formed` (boolean) from the strict line grammar."""
    return lines.withColumn("well_formed", is_well_formed(F.col("line")))


def with_fields(lines: DataFrame) -> DataFrame:
    """Adds `fields`: unquoted values of a well-formed line, NULL for a malformed one."""
    return lines.withColumn("fields", F.when(is_well_formed(F.col("line")), parsed_fields(F.col("line"))))


def with_raw_width(lines: DataFrame) -> DataFrame:
    """Adds `width`: the number of fields of a well-formed line before padding or cutting."""
    return lines.withColumn("width", F.when(is_well_formed(F.col("line")), F.size(raw_fields(F.col("line")))))


def well_formed_records(lines: DataFrame) -> DataFrame:
    """Only the well-formed lines, with their `fields`."""
    return lines.filter(is_well_formed(F.col("line"))).withColumn("fields", parsed_fields(F.col("line")))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Only the malformed lines, text unchanged."""
    return lines.filter(~is_well_formed(F.col("line")))
