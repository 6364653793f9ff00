"""AWS line items that a line break inside a quoted field split over several lines.

Line by line, such an item is lost: its first line ends inside an open quote and is
malformed. Going down a file, that quote stays open over lines that don't close it, until
a line closes it and ends well (a record) or breaks the grammar (nothing is recovered).

What a line does to an open quote doesn't depend on other lines, so each is classified on
its own. Files are then cut into blocks of lines. A block's lines together either set
whether a quote is open after it, or switch it, or leave it; that is enough to carry it from
block to block, and no task ever needs a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.csv_lines import FIELD, field, is_well_formed, parsed_fields
from cloudspend.operators.aws_line_items import LINKED_LINE_ITEM, project_aws_line_items
from cloudspend.session import stored
from cloudspend.sources.export_lines import aws_lines

# Lines per block, and per group in which the inner lines of long records are looked up.
BLOCK_LINES = 50_000
GROUP_LINES = 64

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_OPEN_AT_END = rf'"{_QUOTED_TEXT}\z'

# A line that starts a record and ends inside a quoted field.
OPENS = rf"\A(?:{FIELD},)*+{_OPEN_AT_END}"
# Lines read with a quote open before them: it stays open (or another one is open at the
# end), or the record is complete.
STAYS_OPEN = rf'\A{_QUOTED_TEXT}\z|\A{_QUOTED_TEXT}"(?:,{FIELD}(?=,))*+,{_OPEN_AT_END}'
COMPLETES = rf'\A{_QUOTED_TEXT}"(?:,{FIELD})*+\z'

PLACE = ["line_no", "line_id"]


def _classified(lines: DataFrame) -> DataFrame:
    """Adds what each line does to a quote that is open before it, and keeps only malformed text.

    `value` is 1 or 0 where the line leaves a quote open or closed in any case, `switch` is 1
    where it turns one into the other, and a line with neither leaves things as they are.
    """
    line, quoted = F.col("line"), F.col("line").contains('"')
    marked = lines.withColumns(
        {
            "opens": quoted & line.rlike(OPENS),
            "completes": quoted & line.rlike(COMPLETES),
            "fails": quoted & ~line.rlike(STAYS_OPEN),
            "text": F.when(~is_well_formed(line), line),
            "block": F.floor(F.col("line_no") / BLOCK_LINES),
        }
    ).withColumn("fails", F.col("fails") & ~F.col("completes"))
    opens, completes = F.col("opens"), F.col("completes")
    return marked.select(
        "object_key", "month_key", *PLACE, "block", "opens", "completes", "fails", "text",
        F.when(opens & ~completes, 1).when(~opens & (completes | F.col("fails")), 0).alias("value"),
        (opens & completes).cast("int").alias("switch"),
    )


def _carried(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Adds running sums that tell, with what held before the first row, what holds at each row.

    switched counts the switches so far. set_before and set_after are the last value set
    before and up to the row, as if it had been set before all switches.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    upto, before = window.rowsBetween(Window.unboundedPreceding, 0), window.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("switched", F.sum("switch").over(upto))
    value = F.col("value") + F.col("switched")
    return rows.withColumns({"set_before": F.last(value, ignorenulls=True).over(before), "set_after": F.last(value, ignorenulls=True).over(upto)})


def _open_before(at_start: Column) -> Column:
    return (F.coalesce("set_before", at_start) + F.col("switched") - F.col("switch")) % 2 == 1


def _records(lines: DataFrame) -> DataFrame:
    """First and last line of every record that spans several lines."""
    in_block = Window.partitionBy("object_key", "block").orderBy(*PLACE)
    numbered = _carried(_classified(lines), ["object_key", "block"], PLACE).withColumns(
        {"number": F.row_number().over(in_block), "ends_block": F.lead("line_id").over(in_block).isNull()}
    )
    # Few lines start or end a split record; each block's last line stands for the block.
    kept = stored(numbered.filter("opens or completes or ends_block"), "open-quotes")
    blocks = kept.filter("ends_block").select(
        "object_key", "block", F.col("number").alias("n"),
        ((F.col("set_after") + F.col("switched")) % 2).alias("value"),
        F.when(F.col("set_after").isNull(), F.col("switched")).otherwise(0).alias("switch"),
    )
    in_file = Window.partitionBy("object_key").orderBy("block")
    entries = _carried(blocks, ["object_key"], ["block"]).select(
        "object_key", "block", _open_before(F.lit(0)).cast("int").alias("entry"),
        (F.sum("n").over(in_file) - F.col("n")).alias("lines_before"),
    )
    marks = kept.filter("opens or completes").join(entries, ["object_key", "block"]).withColumn("open_before", _open_before(F.col("entry")))
    marks = marks.withColumns({"starts": F.expr("opens and (not open_before or fails)"), "ends": F.expr("open_before and completes")})
    place = F.struct(*PLACE, "month_key", "text", "starts", (F.col("lines_before") + F.col("number")).alias("number"))
    marks = marks.filter("starts or ends").select("object_key", "ends", *PLACE, place.alias("last"))
    # Starts and ends are rare, and the mark before an end is its start.
    paired = marks.withColumn("first", F.lag("last").over(Window.partitionBy("object_key").orderBy(*PLACE)))
    return paired.filter("ends").select("object_key", "first", "last", (F.col("last.number") - F.col("first.number") + 1).cast("int").alias("lines"))


def recover_split_records(bill_lines: DataFrame) -> DataFrame:
    """Typed line items that were split over several lines, with `lines`, the number of lines.

    Ids and months are those of the first line. Lines count in order of line_no, then
    line_id, within their object. Of several ways to complete a record the shortest counts,
    and its lines can't start another.
    """
    lines = aws_lines(bill_lines)
    records = stored(_records(lines), "split-records")
    group = lambda place: F.floor(place / GROUP_LINES)
    long = records.filter("lines > 2").select("object_key", "first", "last", F.explode(F.sequence(group(F.col("first.line_no")), group(F.col("last.line_no")))).alias("group"))
    at = F.struct(*PLACE)
    inner = (
        lines.withColumn("group", group(F.col("line_no")))
        .join(long, ["object_key", "group"])
        .filter((at > F.struct("first.line_no", "first.line_id")) & (at < F.struct("last.line_no", "last.line_id")))
        .groupBy(F.col("first.line_id").alias("line_id"))
        .agg(F.array_join(F.sort_array(F.collect_list(F.struct(*PLACE, "line")))["line"], "\n").alias("inner"))
    )
    whole = records.withColumn("line_id", F.col("first.line_id")).join(inner, "line_id", "left").select(
        "line_id", "lines", F.col("first.month_key").alias("month_key"),
        parsed_fields(F.concat_ws("\n", "first.text", "inner", "last.text")).alias("fields"),
    )
    return project_aws_line_items(whole.filter(field(F.col("fields"), 3) == LINKED_LINE_ITEM), "lines")
