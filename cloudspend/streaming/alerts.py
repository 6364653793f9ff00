"""Budget alerts while AWS billing lines stream in."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloudspend.functions.records import filter_record_type
from cloudspend.operators.aws_line_items import project_aws_line_items
from cloudspend.operators.budgets import budget_alerts
from cloudspend.operators.report import assign_engagement
from cloudspend.sources.export_lines import aws_lines, well_formed_records


def stream_budget_alerts(
    lines: DataFrame,
    engagement_map: Callable[[], DataFrame],
    budgets: Callable[[], DataFrame],
    alerts: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps the table at `alerts` equal to the budgets exceeded by all lines so far.

    The stream's state is the exact spend per month, account name and currency, so neither
    the order of lines nor the size of batches matters. Map and budgets are read anew for
    each batch. The alerts are written whole each time: credits and new budgets take an alert
    back, and a batch that is repeated after a stop changes nothing. Conflicting keys in the
    map stop the stream.
    """
    items = project_aws_line_items(filter_record_type(well_formed_records(aws_lines(lines))))
    spend = items.groupBy("report_date", F.col("linked_account_name").alias("account_key"), F.col("currency_code").alias("currency"))

    def write(totals: DataFrame, batch: int) -> None:
        owned = assign_engagement(totals.withColumn("provider", F.lit("AWS")), engagement_map())
        budget_alerts(owned, budgets()).write.mode("overwrite").parquet(alerts)

    writer = spend.agg(F.sum("total_cost").alias("cost")).writeStream.outputMode("complete")
    writer = writer.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
