"""Monthly Azure price sheets: JSON array bodies flattened into a price dimension.

A sheet whose body is not a JSON array of objects fails the job rather than
silently matching nothing: an error object would otherwise parse as one all-NULL
entry and blank every part number of the month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.values import to_money

# The same flattening in DuckDB SQL, one row per array element with its position.
PRICE_SHEET_ENTRIES_SQL = """
WITH positions AS (
  SELECT sheet_id, enrollment, billing_period, body,
         unnest(range(0, CAST(json_array_length(body) AS BIGINT))) AS pos
  FROM azure_price_sheets
)
SELECT sheet_id, enrollment, billing_period, CAST(pos AS INTEGER) AS pos,
       json_extract_string(body, '$[' || pos || '].meterId') AS meter_id,
       json_extract_string(body, '$[' || pos || '].meterName') AS meter_name,
       json_extract_string(body, '$[' || pos || '].partNumber') AS part_number,
       TRY_CAST(json_extract_string(body, '$[' || pos || '].unitPrice') AS DECIMAL(28,10)) AS unit_price,
       json_extract_string(body, '$[' || pos || '].unitOfMeasure') AS unit_of_measure
FROM positions
"""

# Part numbers per sheet and meter key, joined in sheet order, in DuckDB SQL.
PART_NUMBER_INDEX_SQL = f"""
SELECT enrollment, billing_period, meter_id, meter_name,
       coalesce(string_agg(part_number, '' ORDER BY pos), '') AS part_number,
       count(*) AS entries
FROM ({PRICE_SHEET_ENTRIES_SQL}) e
GROUP BY enrollment, billing_period, meter_id, meter_name
"""

_ENTRY = (
    "array<struct<meterId: string, meterName: string, partNumber: string, "
    "unitPrice: string, unitOfMeasure: string>>"
)


def parsed_sheets(sheets: DataFrame) -> DataFrame:
    """Adds `entries`, the parsed body; raises at run time on a body that is not an array of objects.

    The body is parsed once into a column and the check reads that column, so a
    large sheet is not parsed again for each test.
    """
    parsed = sheets.withColumn("entries", F.from_json(F.col("body"), _ENTRY))
    entries = F.col("entries")
    bad = ~F.ltrim(F.col("body")).startswith("[") | entries.isNull() | F.exists(entries, lambda e: e.isNull())
    message = F.concat(F.lit("price sheet is not a JSON array of objects: sheet_id="), F.col("sheet_id").cast("string"))
    return parsed.withColumn("entries", F.when(bad, F.raise_error(message)).otherwise(entries))


def price_sheet_entries(sheets: DataFrame) -> DataFrame:
    """One row per entry of every sheet, with its 0-based position in the array.

    The outer explode adds no inferred filter on the array, which would parse the
    body again; an empty sheet yields no entries.
    """
    exploded = parsed_sheets(sheets).select(
        "sheet_id",
        "enrollment",
        "billing_period",
        F.posexplode_outer("entries").alias("pos", "e"),
    )
    return exploded.filter(F.col("pos").isNotNull()).select(
        "sheet_id",
        "enrollment",
        "billing_period",
        F.col("pos").cast("int").alias("pos"),
        F.col("e.meterId").alias("meter_id"),
        F.col("e.meterName").alias("meter_name"),
        F.col("e.partNumber").alias("part_number"),
        to_money(F.col("e.unitPrice")).alias("unit_price"),
        F.col("e.unitOfMeasure").alias("unit_of_measure"),
    )


def part_number_index(entries: DataFrame) -> DataFrame:
    """Per sheet and (meter_id, meter_name): the part numbers joined in sheet order.

    Non-null part numbers are concatenated with no separator in ascending position,
    repeats kept; '' when all are NULL. NULL keys form groups of their own. The
    aggregation is partial per task before the shuffle, and one key only ever holds
    the few entries a sheet repeats for one meter.
    """
    return entries.groupBy("enrollment", "billing_period", "meter_id", "meter_name").agg(
        F.coalesce(F.expr("listagg(part_number, '') WITHIN GROUP (ORDER BY pos)"), F.lit("")).alias("part_number"),
        F.count(F.lit(1)).alias("entries"),
    )
