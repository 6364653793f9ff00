"""Row-level helpers shared by the feed loaders: filters, flags, tags, keys and ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.csv_lines import leading_field


def filter_record_type(records: DataFrame, value: str = "LinkedLineItem", position: int = 3) -> DataFrame:
    """Keeps lines whose record-type field is exactly `value` (case and spaces count).

    This exact test is also what removes header, total and footer lines.
    """
    return records.filter(leading_field(F.col("line"), position) == value)


def filter_first_field_present(records: DataFrame) -> DataFrame:
    """Drops lines whose first field is NULL (unquoted empty); a quoted '' is kept."""
    return records.filter(leading_field(F.col("line"), 0).isNotNull())


def flag_blank_records(fields: Column) -> Column:
    """True when every field of a parsed record is NULL or ''."""
    return F.forall(fields, lambda f: F.coalesce(f, F.lit("")) == "")


def tag_provenance(df: DataFrame, **constants) -> DataFrame:
    """Adds one literal column per keyword, e.g. source='AZURE', auto_generated=1."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def first_last_key(keys: Column) -> tuple[Column, Column]:
    """First and last element of a key array; a single key fills both, none gives NULLs."""
    return F.try_element_at(keys, F.lit(1)), F.try_element_at(keys, F.lit(-1))


def union_batches(*dfs: DataFrame) -> DataFrame:
    """UNION ALL of batches with the same columns, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def with_row_id(df: DataFrame, origin_cols: list[str], name: str = "id") -> DataFrame:
    """Adds a surrogate key: SHA-256 of the row's origin (file, position) as JSON.

    The origin columns identify where a row came from, so identical rows landed at
    different places get different ids, and a reload of the same file yields the
    same ids again.
    """
    return df.withColumn(name, F.sha2(F.to_json(F.struct(*[F.col(c) for c in origin_cols])), 256))
