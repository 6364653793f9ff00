"""Split records against a reader that goes down each file line by line. All lines are made up."""

from __future__ import annotations

import random
import re

import pytest

from cloudspend import jobs
from cloudspend.operators import split_records
from cloudspend.sources.landed import SCHEMAS

FIELD = r'(?:"(?:[^"]|"")*"|[^",\n]*)'


def well_formed(text: str) -> bool:
    return re.fullmatch(rf"{FIELD}(?:,{FIELD})*", text) is not None


def expected(files: dict[str, list[tuple[int, int, str]]]) -> dict[int, tuple[int, str]]:
    """line_id to (lines, text) of every record found by trying longer and longer joins."""
    found = {}
    for lines in files.values():
        lines, at = sorted(lines), 0
        while at < len(lines):
            text, end = lines[at][2], at + 1
            if not well_formed(text):
                while end < len(lines):
                    text += "\n" + lines[end][2]
                    end += 1
                    if well_formed(text):
                        found[lines[at][1]] = (end - at, text)
                        at = end - 1
                        break
            at += 1
    return found


def landed(spark, files):
    rows = [(line_id, "p", "2024-05", key, line_no, line) for key, lines in files.items() for line_no, line_id, line in lines]
    return spark.createDataFrame(rows, SCHEMAS["aws_bill_lines"])


@pytest.mark.parametrize("block_lines, group_lines", [(50_000, 64), (3, 2), (7, 5)])
def test_equal_to_a_sequential_reader(spark, monkeypatch, block_lines, group_lines):
    monkeypatch.setattr(split_records, "BLOCK_LINES", block_lines)
    monkeypatch.setattr(split_records, "GROUP_LINES", group_lines)
    rng = random.Random(block_lines)
    head = "i,p,l,LinkedLineItem,r"
    pieces = [head + ',"open', 'close",1', '"', '","', "plain,line", '"all","quoted"', 'a"b,c', "", 'x "" y', head, 'close","open again', head + ',"a ""b', 'other,p,l,Total,r,"open', 'tail"', '",LinkedLineItem,"']
    files = {f"f{k}": [(no - no % 5 // 4, 1000 * k + no, rng.choice(pieces)) for no in range(1, rng.randint(2, 60))] for k in range(60)}
    wanted = expected(files)
    records = split_records.stored(split_records._records(split_records.aws_lines(landed(spark, files))), "records").collect()
    assert {row["first"]["line_id"]: row["lines"] for row in records} == {line_id: lines for line_id, (lines, _) in wanted.items()}
    items = {row["line_id"]: row for row in split_records.recover_split_records(landed(spark, files)).collect()}
    linked = {}
    for line_id, (lines, text) in wanted.items():
        fields = [value[1:-1].replace('""', '"') if value.startswith('"') else value or None for value in re.findall(f",({FIELD})", "," + text)]
        if len(fields) > 3 and fields[3] == "LinkedLineItem":
            linked[line_id] = (lines, (fields + [None] * 3)[5:7])
    assert len(linked) > 20
    assert {line_id: row["lines"] for line_id, row in items.items()} == {line_id: lines for line_id, (lines, _) in linked.items()}


def test_text_of_a_record_over_three_lines(spark):
    fields = ["a"] * 29
    fields[3], fields[18], fields[28] = "LinkedLineItem", '"first\n\nthird, ""x"""', "12.5"
    lines = ",".join(fields).split("\n")
    row = split_records.recover_split_records(landed(spark, {"f": [(no, no, line) for no, line in enumerate(["h,e,a,d", *lines, "t"])]})).collect()
    assert [(r["line_id"], r["item_description"], str(r["total_cost"]), r["lines"], str(r["report_date"])) for r in row] == [(1, 'first\n\nthird, "x"', "12.5000000000", 3, "2024-05-01")]


def test_recovered_items_are_not_loaded_ones(spark, mid_root):
    recovered = jobs.recover_split_records(spark, mid_root)
    assert recovered.count() > 0
    assert recovered.join(jobs._aws(spark, mid_root, None), "line_id", "left_semi").isEmpty()


def test_no_lines(spark):
    assert split_records.recover_split_records(spark.createDataFrame([], SCHEMAS["aws_bill_lines"])).count() == 0
