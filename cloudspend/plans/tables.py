"""Partitioned history tables, recent tables and their maintenance.

Each feed keeps a history table of every month and a recent table of only the
open months, both Parquet tables partitioned by `report_date`. Restating the open
months touches only their partitions: closed months are never rewritten, so a
refresh costs the size of two months whatever the size of the history.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.functions.periods import open_months, refresh_cutoff

PARTITION = "report_date"


@dataclass(frozen=True)
class FeedTables:
    """Names of one feed's tables: history, recent and the staging copy of a fresh load."""

    history: str
    recent: str
    stage: str
    ddl: str


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """A database whose managed tables live below `location` (a shared folder)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def ensure_table(spark: SparkSession, table: str, ddl: str, partitioned: bool = True) -> None:
    """Creates a Parquet table (partitioned by report_date) unless it exists."""
    part = f" PARTITIONED BY ({PARTITION})" if partitioned else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet{part}")


def ensure_feed_tables(spark: SparkSession, tables: FeedTables) -> None:
    for t in (tables.history, tables.recent, tables.stage):
        ensure_table(spark, t, tables.ddl)


def _in_table_order(df: DataFrame, table: str) -> DataFrame:
    """Rows ready for `insertInto` into `table`.

    `insertInto` matches by position, so columns are put in the table's order. Rows
    of a partitioned table are rebalanced on report_date first: adaptive execution
    then writes right-sized files per month and splits a month that is too large
    for one task, instead of every task writing a small file into every month.
    """
    columns = df.sparkSession.table(table).columns
    out = df.select(*columns)
    return out.hint("rebalance", PARTITION) if PARTITION in columns else out


@contextmanager
def partition_overwrite(spark: SparkSession, mode: str):
    """Sets `spark.sql.sources.partitionOverwriteMode` for a block and restores it.

    The session setting is what `insertInto(overwrite=True)` honours; with 'dynamic'
    only the partitions present in the written rows are replaced.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    old = spark.conf.get(key, "static")
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, old)


def append_batch(df: DataFrame, table: str) -> None:
    """Bulk append with no upsert or dedup: rerunning stores the rows again."""
    _in_table_order(df, table).write.insertInto(table)


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replaces the whole content of `table` with `df`."""
    with partition_overwrite(df.sparkSession, "static"):
        _in_table_order(df, table).write.insertInto(table, overwrite=True)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replaces only the report_date partitions present in `df`."""
    with partition_overwrite(df.sparkSession, "dynamic"):
        _in_table_order(df, table).write.insertInto(table, overwrite=True)


def write_history_and_recent(df: DataFrame, history: str, recent: str) -> None:
    """Appends the same rows to the history and the recent table.

    The batch is persisted so both writes read one computation of it.
    """
    batch = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_batch(batch, history)
        append_batch(batch, recent)
    finally:
        batch.unpersist()


def partition_dates(spark: SparkSession, table: str) -> list[dt.date]:
    """The report_date values that have a partition (the NULL partition excluded).

    One value per month of the table, a short list read from the catalog.
    """
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        value = row[0].split("=", 1)[1]
        if value != "__HIVE_DEFAULT_PARTITION__":
            out.append(dt.date.fromisoformat(value))
    return out


def drop_partitions(spark: SparkSession, table: str, dates: list[dt.date]) -> None:
    for d in dates:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({PARTITION} = '{d.isoformat()}')")


def delete_open_periods(spark: SparkSession, table: str, as_of: str | dt.date, months: int = 2) -> None:
    """Deletes history with report_date after the refresh cutoff.

    Rows at the cutoff, before it, or with a NULL report_date remain; months after
    as_of are deleted as well.
    """
    cutoff = refresh_cutoff(as_of, months)
    drop_partitions(spark, table, [d for d in partition_dates(spark, table) if d > cutoff])


def truncate_tables(spark: SparkSession, tables: list[str]) -> None:
    """Empties each table, keeping its definition."""
    for t in tables:
        spark.sql(f"TRUNCATE TABLE {t}")


def refresh_window(df: DataFrame, tables: FeedTables, as_of: str | dt.date, months: int = 2) -> None:
    """Restates the open months of the history from a fresh load, keeping closed months.

    Steps, each safe to repeat: (1) the fresh load is written to the stage table,
    which also cuts its lineage; (2) the stage's partitions overwrite the same
    partitions of the history; (3) history partitions from the first open month on
    that the stage lacks are dropped; (4) the recent table is replaced by the stage.
    A run stopped anywhere and rerun ends in the same tables, and running twice
    equals running once. A row dated before the window, or not at all, fails the
    refresh before the history is touched.
    """
    spark = df.sparkSession
    first = open_months(as_of, months)[0]
    outside = F.raise_error(F.concat(F.lit("row outside the refresh window: report_date "), F.coalesce(F.col(PARTITION).cast("string"), F.lit("null"))))
    checked = F.when(F.col(PARTITION) >= F.lit(first), F.col(PARTITION)).otherwise(outside.cast("date"))
    overwrite_table(df.withColumn(PARTITION, checked), tables.stage)
    fresh = spark.table(tables.stage)
    overwrite_partitions(fresh, tables.history)
    keep = set(partition_dates(spark, tables.stage))
    stale = [d for d in partition_dates(spark, tables.history) if d >= first and d not in keep]
    drop_partitions(spark, tables.history, stale)
    overwrite_table(spark.table(tables.stage), tables.recent)


def replace_month(spark: SparkSession, stage: str, table: str, month: dt.date) -> None:
    """Puts the stage table's rows of one month in the place of the table's; none empties the month."""
    if month in partition_dates(spark, stage):
        overwrite_partitions(spark.table(stage).filter(F.col(PARTITION) == F.lit(month)), table)
    else:
        drop_partitions(spark, table, [month])


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000, properties: dict | None = None) -> None:
    """Appends rows to a relational database table in batches of `batch_size`.

    Every row is appended once; nothing is updated or deduplicated. Each task writes
    its partition over its own connection.
    """
    options = dict(properties or {})
    options["batchsize"] = str(batch_size)
    df.write.jdbc(url, table, mode="append", properties=options)
