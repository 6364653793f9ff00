"""AWS line items: monthly billing CSV exports to typed linked-account rows.

Only lines whose field 3 is exactly 'LinkedLineItem' become rows; headers, account
and invoice totals and footers drop out by that test. `report_date` is the first day
of the export's billing month, never a date from inside the row, so late usage rows
stay with the month that billed them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.csv_lines import field
from cloudspend.functions.records import filter_record_type
from cloudspend.functions.periods import in_open_months, month_key_to_date, month_keys, open_months
from cloudspend.functions.values import slashed_timestamp, to_money
from cloudspend.schemas import AWS_LINE_ITEM_FIELDS, AWS_MONEY_FIELDS, AWS_TIMESTAMP_FIELDS
from cloudspend.sources.export_lines import aws_lines, malformed_lines, well_formed_records

LINKED_LINE_ITEM = "LinkedLineItem"

# DuckDB SQL that splits a well-formed line into unquoted fields: with a comma put in
# front, every field is one non-empty match of a comma followed by the field.
DUCKDB_WELL_FORMED = r"""'^(?:"[^"]*(?:""[^"]*)*"|[^",]*)(?:,(?:"[^"]*(?:""[^"]*)*"|[^",]*))*$'"""
DUCKDB_FIELDS = (
    """list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1), """
    """lambda f: CASE WHEN starts_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"') """
    """WHEN f = '' THEN NULL ELSE f END)"""
)


def aws_line_items_sql(bill_months: list[str] | None) -> str:
    """The line-item load in DuckDB SQL for the given bill months (None: every month)."""
    where = "" if bill_months is None else "AND bill_month IN (" + ", ".join(f"'{m}'" for m in bill_months) + ")"
    cols = []
    for i, name in enumerate(AWS_LINE_ITEM_FIELDS):
        f = f"f[{i + 1}]"
        if name in AWS_TIMESTAMP_FIELDS:
            f = (
                f"CASE WHEN regexp_full_match({f}, '\\d{{4}}/\\d{{2}}/\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
                f"THEN try_strptime({f}, '%Y/%m/%d %H:%M:%S') END"
            )
        elif name in AWS_MONEY_FIELDS:
            f = f"TRY_CAST({f} AS DECIMAL(28,10))"
        cols.append(f"{f} AS {name}")
    return f"""
SELECT line_id, CAST(strptime(bill_month || '-01', '%Y-%m-%d') AS DATE) AS report_date,
       {", ".join(cols)}, '' AS availability_zone
FROM (
  SELECT line_id, bill_month, {DUCKDB_FIELDS} AS f
  FROM aws_bill_lines
  WHERE regexp_full_match(line, {DUCKDB_WELL_FORMED}) {where}
) WHERE f[4] = '{LINKED_LINE_ITEM}'
"""


# The open-month load of the default window (2024-11 and 2024-12) in DuckDB SQL.
LOAD_AWS_LINE_ITEMS_SQL = aws_line_items_sql(["2024-11", "2024-12"])


def open_bill_lines(bill_lines: DataFrame, as_of: str | dt.date, months: int | None) -> DataFrame:
    """Landed export lines of the open months only (all months when `months` is None).

    The filter is on the raw `bill_month` column, so it reaches the Parquet scan.
    """
    keys = month_keys(open_months(as_of, months), "yyyy-MM")
    return bill_lines if keys is None else bill_lines.filter(F.col("bill_month").isin(*keys))


def project_aws_line_items(records: DataFrame, *more: str) -> DataFrame:
    """Names and types the 29 positional fields of parsed records (`fields` array); `more` columns follow."""
    typed = []
    for i, name in enumerate(AWS_LINE_ITEM_FIELDS):
        value = field(F.col("fields"), i)
        if name in AWS_TIMESTAMP_FIELDS:
            value = slashed_timestamp(value)
        elif name in AWS_MONEY_FIELDS:
            value = to_money(value)
        typed.append(value.alias(name))
    return records.select(
        "line_id",
        month_key_to_date(F.col("month_key"), "yyyy-MM").alias("report_date"),
        *typed,
        F.lit("").alias("availability_zone"),
        *more,
    )


def load_aws_line_items(bill_lines: DataFrame, as_of: str | dt.date, months: int | None = 2) -> DataFrame:
    """Typed linked-account line items of the open months; repeated lines stay separate rows."""
    records = well_formed_records(aws_lines(open_bill_lines(bill_lines, as_of, months)))
    linked = filter_record_type(records, LINKED_LINE_ITEM)
    return project_aws_line_items(linked)


def aws_line_rejects(bill_lines: DataFrame, as_of: str | dt.date, months: int | None = 2) -> DataFrame:
    """Malformed lines of the open months, set aside with file, line number, text and month."""
    lines = aws_lines(open_bill_lines(bill_lines, as_of, months))
    return malformed_lines(lines).select("feed", "line_id", "object_key", "line_no", F.col("line").alias("raw_line"), month_key_to_date(F.col("month_key"), "yyyy-MM").alias("report_date"))


def filter_open(df: DataFrame, as_of: str | dt.date, months: int | None) -> DataFrame:
    """Rows of typed output whose report_date is open."""
    return df.filter(in_open_months(F.col("report_date"), open_months(as_of, months)))
