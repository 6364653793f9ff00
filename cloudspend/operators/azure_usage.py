"""Azure usage: monthly usage CSV exports to typed rows carrying price-sheet part numbers.

Per file the loader drops the title line, keeps well-formed records whose first field
is present, and then drops the file's first two remaining records (the blank line
and the column header in the usual layout). Each row gets the part numbers that the
same enrollment's price sheet of that month lists for its meter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.csv_lines import field
from cloudspend.functions.joins import bounded_broadcast
from cloudspend.functions.records import filter_first_field_present, tag_provenance
from cloudspend.functions.paths import last_path_segment
from cloudspend.functions.periods import month_key_to_date, month_keys, open_months
from cloudspend.functions.values import to_money, us_date
from cloudspend.schemas import AZURE_MONEY_FIELDS, AZURE_USAGE_FIELDS
from cloudspend.sources.export_lines import azure_lines, malformed_lines, well_formed_records
from cloudspend.operators.aws_line_items import DUCKDB_FIELDS, DUCKDB_WELL_FORMED
from cloudspend.sources.price_sheets import PART_NUMBER_INDEX_SQL, part_number_index, price_sheet_entries

SOURCE = "AZURE"


def azure_usage_sql(usage_months: list[str] | None) -> str:
    """The Azure usage load in DuckDB SQL for the given usage months ('MM-yyyy'; None: all)."""
    where = "" if usage_months is None else "AND usage_month IN (" + ", ".join(f"'{m}'" for m in usage_months) + ")"
    cols = []
    for pos, name in AZURE_USAGE_FIELDS:
        f = f"f[{pos + 1}]"
        if name == "billing_date":
            f = f"CAST(try_strptime({f}, '%m/%d/%Y') AS DATE)"
        elif name in AZURE_MONEY_FIELDS:
            f = f"TRY_CAST({f} AS DECIMAL(28,10))"
        elif name == "instance_id":
            f = f"CASE WHEN {f} = '' THEN '' ELSE nullif(regexp_extract(rtrim({f}, '/'), '[^/]*$'), '') END"
        cols.append(f"{f} AS {name}")
    return f"""
WITH recs AS (
  SELECT line_id, enrollment, usage_month, object_key, line_no, {DUCKDB_FIELDS} AS f
  FROM azure_usage_lines
  WHERE line_no > 1 AND regexp_full_match(line, {DUCKDB_WELL_FORMED}) {where}
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY line_no, line_id) AS rn
    FROM recs WHERE f[1] IS NOT NULL
  ) WHERE rn > 2
), idx AS ({PART_NUMBER_INDEX_SQL})
SELECT k.line_id, CAST(strptime('01-' || k.usage_month, '%d-%m-%Y') AS DATE) AS report_date,
       {", ".join(cols)}, coalesce(idx.part_number, '') AS part_number,
       '{SOURCE}' AS source, '{SOURCE}' AS data_source, 1 AS auto_generated
FROM kept k LEFT JOIN idx
  ON idx.enrollment = k.enrollment
 AND idx.billing_period = substr(k.usage_month, 4, 4) || substr(k.usage_month, 1, 2)
 AND idx.meter_id IS NOT DISTINCT FROM k.f[12]
 AND idx.meter_name IS NOT DISTINCT FROM k.f[11]
"""


def open_usage_lines(usage_lines: DataFrame, as_of: str | dt.date, months: int | None) -> DataFrame:
    """Landed usage lines of the open months (all when `months` is None), filtered at the scan."""
    keys = month_keys(open_months(as_of, months), "MM-yyyy")
    return usage_lines if keys is None else usage_lines.filter(F.col("usage_month").isin(*keys))


def open_price_sheets(sheets: DataFrame, as_of: str | dt.date, months: int | None) -> DataFrame:
    """Price sheets of the open months (all when `months` is None)."""
    keys = month_keys(open_months(as_of, months), "yyyyMM")
    return sheets if keys is None else sheets.filter(F.col("billing_period").isin(*keys))


def surviving_records(usage_lines: DataFrame, skip_lines: int = 1) -> DataFrame:
    """Well-formed records after each file's title line whose field 0 is present ('' counts)."""
    records = well_formed_records(
        usage_lines.filter(F.col("line_no") > skip_lines).select(
            F.lit("azure").alias("feed"),
            "line_id",
            "enrollment",
            "object_key",
            "line_no",
            F.col("usage_month").alias("month_key"),
            "line",
        )
    )
    return filter_first_field_present(records)


def first_records_per_file(records: DataFrame, n: int = 2) -> DataFrame:
    """(object_key, line_id, line_no) of the `n` lowest-numbered records of each file.

    Spark plans the rank filter as a per-task top-n (WindowGroupLimit) before the
    shuffle, so at most n rows per file and task move, however large the file is.
    """
    rank = F.row_number().over(Window.partitionBy("object_key").orderBy("line_no", "line_id"))
    return (
        records.select("object_key", "line_id", "line_no")
        .withColumn("_rank", rank)
        .filter(F.col("_rank") <= n)
        .drop("_rank")
    )


def skip_leading_records(records: DataFrame, n: int = 2, files: int | None = None) -> DataFrame:
    """Drops each file's first `n` records.

    The skipped set holds at most n rows per file. With `files`, an upper bound on
    the number of files, it is broadcast when n * files is within the broadcast
    limit: the anti join then runs map-side and the records never shuffle by file.
    Beyond it (or with no bound given) the planner uses a shuffle join.
    """
    if n <= 0:
        return records
    skipped = first_records_per_file(records, n).select("line_id")
    side = bounded_broadcast(skipped, n * files) if files is not None else skipped
    return records.join(side, "line_id", "left_anti")


def count_files(lines: DataFrame) -> int:
    """Distinct files among landed lines; reads only the object_key column."""
    return lines.select("object_key").distinct().count()


def project_azure_usage(records: DataFrame) -> DataFrame:
    """Names and types the kept positional fields of parsed usage records."""
    cols = []
    for pos, name in AZURE_USAGE_FIELDS:
        value = field(F.col("fields"), pos)
        if name == "billing_date":
            value = us_date(value)
        elif name in AZURE_MONEY_FIELDS:
            value = to_money(value)
        elif name == "instance_id":
            value = last_path_segment(value)
        cols.append(value.alias(name))
    return records.select(
        "line_id",
        "enrollment",
        month_key_to_date(F.col("month_key"), "MM-yyyy").alias("report_date"),
        *cols,
    )


def lookup_part_number(usage: DataFrame, index: DataFrame) -> DataFrame:
    """Adds `part_number` from the same enrollment's sheet of the same month.

    Matches on meterId = meter (field 11) and meterName = product (field 10), exact
    and case-sensitive, NULL matching NULL. The index holds one row per key, so the
    left join never adds or drops usage rows; no match gives ''.
    """
    idx = index.select(
        F.col("enrollment").alias("_enrollment"),
        month_key_to_date(F.col("billing_period"), "yyyyMM").alias("_period"),
        F.col("meter_id").alias("_meter_id"),
        F.col("meter_name").alias("_meter_name"),
        F.col("part_number").alias("_part_number"),
    )
    cond = (
        (usage["enrollment"] == idx["_enrollment"])
        & (usage["report_date"] == idx["_period"])
        & usage["meter"].eqNullSafe(idx["_meter_id"])
        & usage["product"].eqNullSafe(idx["_meter_name"])
    )
    joined = usage.join(idx, cond, "left")
    return joined.withColumn("part_number", F.coalesce(F.col("_part_number"), F.lit(""))).drop(
        "_enrollment", "_period", "_meter_id", "_meter_name", "_part_number"
    )


def kept_usage_records(
    usage_lines: DataFrame,
    as_of: str | dt.date,
    months: int | None = 2,
    skip_lines: int = 1,
    skip_records: int = 2,
) -> DataFrame:
    """The parsed records of the open months that the loader turns into rows."""
    lines = open_usage_lines(usage_lines, as_of, months)
    records = surviving_records(lines, skip_lines)
    return skip_leading_records(records, skip_records, count_files(lines))


def load_azure_usage(
    usage_lines: DataFrame,
    price_sheets: DataFrame,
    as_of: str | dt.date,
    months: int | None = 2,
    skip_lines: int = 1,
    skip_records: int = 2,
) -> DataFrame:
    """Typed Azure usage rows of the open months with part numbers."""
    usage = project_azure_usage(kept_usage_records(usage_lines, as_of, months, skip_lines, skip_records))
    index = part_number_index(price_sheet_entries(open_price_sheets(price_sheets, as_of, months)))
    priced = lookup_part_number(usage, index)
    tagged = tag_provenance(priced, source=SOURCE, data_source=SOURCE, auto_generated=1)
    return tagged.select(
        "line_id", "report_date", *[name for _, name in AZURE_USAGE_FIELDS], "part_number",
        "source", "data_source", "auto_generated",
    )


# The open-month load of the default window (2024-11 and 2024-12) in DuckDB SQL.
LOAD_AZURE_USAGE_SQL = azure_usage_sql(["11-2024", "12-2024"])


def azure_line_rejects(usage_lines: DataFrame, as_of: str | dt.date, months: int | None = 2) -> DataFrame:
    """Malformed lines of the open months (title lines excluded), text unchanged."""
    lines = azure_lines(open_usage_lines(usage_lines, as_of, months))
    return malformed_lines(lines).select("feed", "line_id", "object_key", "line_no", F.col("line").alias("raw_line"), month_key_to_date(F.col("month_key"), "MM-yyyy").alias("report_date"))
