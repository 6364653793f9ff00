"""Continuous loads of the landed feeds, surviving stops and restarts.

Every stream keeps its progress in a checkpoint folder. Row outputs go to file
sinks, whose commit log makes each micro-batch land exactly once; running totals are
kept as streaming state and rewritten whole per batch, which is idempotent when a
batch is replayed after a restart. Results never depend on arrival order or batch
sizes: each line is parsed on its own, and what can't be decided yet waits. Every batch
writes all that waits after it as a snapshot of its own, and the next one starts from there,
so a batch that is replayed starts from the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloudspend.functions.csv_lines import leading_field
from cloudspend.functions.records import tag_provenance
from cloudspend.operators.aws_daily_cost import project_aws_daily_cost
from cloudspend.operators.aws_line_items import LINKED_LINE_ITEM, project_aws_line_items
from cloudspend.operators.azure_usage import (
    SOURCE,
    count_files,
    first_records_per_file,
    lookup_part_number,
    project_azure_usage,
    skip_leading_records,
    surviving_records,
)
from cloudspend.operators.line_audit import count_lines
from cloudspend.schemas import AWS_DAILY_COST_COLUMNS
from cloudspend.sources.cost_pages import flatten_cost_groups
from cloudspend.sources.export_lines import aws_lines, azure_lines, malformed_lines, well_formed_records
from cloudspend.sources.landed import SCHEMAS
from cloudspend.sources.price_sheets import part_number_index, price_sheet_entries


PAGE_STATE = SCHEMAS["aws_cost_pages"]
# `follows` is true for records that are past their file's first ones.
RECORD_STATE = "line_id bigint, enrollment string, object_key string, line_no int, month_key string, line string, follows boolean"


def _waiting(spark: SparkSession, state: str, batch_id: int, schema: str) -> DataFrame:
    """What the batch before left waiting."""
    return spark.read.schema(schema).parquet(f"{state}/batch-{batch_id - 1}") if batch_id else spark.createDataFrame([], schema)


def _append_once(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Appends a batch's rows in partitions of its own, which a replay of the batch replaces."""
    writer = rows.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partitions, "_batch").parquet(path)


def read_landed_stream(spark: SparkSession, source_dir: str, table: str, glob: str | None = None) -> DataFrame:
    """A landed table read as a stream of new files below `source_dir`.

    `glob` selects the table's files when several tables land in one folder.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source_dir)


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition: str | None = None):
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition:
        writer = writer.partitionBy(partition)
    return writer.outputMode("append")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def ingest_aws_bill_lines(
    lines: DataFrame, history: str, rejects: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Parses AWS export lines as they land into line items partitioned by report_date.

    Malformed lines stream to `rejects`. Two queries share the source, each with its
    own progress under `checkpoint`.
    """
    shaped = aws_lines(lines)
    records = well_formed_records(shaped).filter(leading_field(F.col("line"), 3) == LINKED_LINE_ITEM)
    items = project_aws_line_items(records)
    bad = malformed_lines(shaped).select("feed", "line_id", "object_key", "line_no", F.col("line").alias("raw_line"))
    return [
        _trigger(_file_sink(items, history, f"{checkpoint}/items", "report_date"), available_now).start(),
        _trigger(_file_sink(bad, rejects, f"{checkpoint}/rejects"), available_now).start(),
    ]


def ingest_cost_pages(
    pages: DataFrame, accounts: Callable[[], DataFrame], history: str, state: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Flattens cost response pages as they land; a page seen before is ignored.

    Page identity (account, period, page number) is kept as streaming state, so a page
    landing again after a restart is still recognised. `accounts` reads the account list anew
    for each batch. Pages of accounts that it lacks wait until a later batch finds them there.
    """
    spark = pages.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        known = accounts().select("account_id", F.col("name").alias("linked_account_name"))
        open_pages = _waiting(spark, state, batch_id, PAGE_STATE).unionByName(batch)
        rows = project_aws_daily_cost(flatten_cost_groups(open_pages.join(known, "account_id"))).select(*AWS_DAILY_COST_COLUMNS)
        _append_once(rows, history, batch_id, "report_date")
        open_pages.join(known, "account_id", "left_anti").write.mode("overwrite").parquet(f"{state}/batch-{batch_id}")

    fresh = pages.dropDuplicates(["account_id", "period_start", "page_no"])
    return _trigger(fresh.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process), available_now).start()


def _overwrite_whole(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def stream_daily_spend(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per-account daily AWS line-item spend, kept current as lines stream in.

    Totals are streaming state with no watermark, so a row arriving late for any
    earlier day still counts. Each trigger rewrites the whole result at `output`,
    which makes a replayed batch harmless.
    """
    records = well_formed_records(aws_lines(lines)).filter(leading_field(F.col("line"), 3) == LINKED_LINE_ITEM)
    items = project_aws_line_items(records).filter(F.col("usage_start_date").isNotNull())
    totals = items.groupBy(
        "linked_account_id", F.to_date("usage_start_date").alias("usage_date"), "currency_code"
    ).agg(F.sum("total_cost").cast("decimal(38,10)").alias("cost"), F.count(F.lit(1)).alias("rows"))
    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(
        _overwrite_whole(output)
    )
    return _trigger(writer, available_now).start()


def stream_reject_monitor(
    bill_lines: DataFrame,
    usage_lines: DataFrame,
    counts: str,
    rejects: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Lines and malformed lines per landed file, kept current as lines stream in.

    Azure title lines are not counted. Malformed lines also stream to `rejects`.
    """
    per_file = count_lines(bill_lines, usage_lines)
    lines = aws_lines(bill_lines).unionByName(azure_lines(usage_lines))
    counter = per_file.writeStream.outputMode("complete").option("checkpointLocation", f"{checkpoint}/counts")
    bad = malformed_lines(lines).select("feed", "line_id", "object_key", "line_no", F.col("line").alias("raw_line"))
    return [
        _trigger(counter.foreachBatch(_overwrite_whole(counts)), available_now).start(),
        _trigger(_file_sink(bad, rejects, f"{checkpoint}/rejects"), available_now).start(),
    ]


def ingest_azure_usage(
    lines: DataFrame,
    price_sheets: Callable[[], DataFrame],
    history: str,
    state: str,
    rejects: str,
    checkpoint: str,
    available_now: bool = True,
    skip_records: int = 2,
) -> StreamingQuery:
    """Appends Azure usage rows as their lines land, with each file's preamble rule kept exact.

    A file's first records are not known until all its lines are there, so the lowest
    numbered ones so far wait; a record above them is never among the first again. Records
    also wait for their enrollment's price sheet of the month. `price_sheets` reads the
    sheets anew for each batch, so a batch after a late sheet prices all rows that wait for
    it. Malformed lines are set aside.
    """
    spark = lines.sparkSession
    columns = [c.split()[0] for c in RECORD_STATE.split(", ")]

    def process(batch: DataFrame, batch_id: int) -> None:
        malformed = malformed_lines(azure_lines(batch)).select("feed", "line_id", "object_key", "line_no", F.col("line").alias("raw_line"))
        _append_once(malformed, rejects, batch_id)
        landed = surviving_records(batch).withColumn("follows", F.lit(False)).select(*columns)
        waiting = _waiting(spark, state, batch_id, RECORD_STATE)
        unplaced = landed.unionByName(waiting.filter("not follows"))
        first = unplaced.join(first_records_per_file(unplaced, skip_records).select("line_id"), "line_id", "left_semi")
        placed = skip_leading_records(unplaced, skip_records, count_files(unplaced)).withColumn("follows", F.lit(True))
        ready = placed.unionByName(waiting.filter("follows"))
        period = F.concat(F.substring("billing_period", 5, 2), F.lit("-"), F.substring("billing_period", 1, 4))
        needed = ready.select("enrollment", "month_key").distinct()
        sheets = price_sheets().withColumn("month_key", period).join(needed, ["enrollment", "month_key"], "left_semi")
        priced = sheets.select("enrollment", "month_key").distinct()
        usage = project_azure_usage(well_formed_records(ready.join(priced, ["enrollment", "month_key"], "left_semi")))
        rows = lookup_part_number(usage, part_number_index(price_sheet_entries(sheets)))
        tagged = tag_provenance(rows, source=SOURCE, data_source=SOURCE, auto_generated=1)
        _append_once(tagged.drop("enrollment"), history, batch_id, "report_date")
        unpriced = ready.join(priced, ["enrollment", "month_key"], "left_anti")
        first.unionByName(unpriced).select(*columns).write.mode("overwrite").parquet(f"{state}/batch-{batch_id}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return _trigger(writer, available_now).start()


def await_all(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Waits for available-now queries to finish, raising the first failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

