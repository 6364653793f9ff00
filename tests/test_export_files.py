"""Raw export files read as numbered lines, whatever the size of splits."""

from __future__ import annotations

import random

import pytest

from cloudspend.sources import export_files


@pytest.mark.parametrize("split_bytes", ["16", "700", "134217728"])
def test_lines_are_numbered_within_their_object(spark, tmp_path, split_bytes):
    rng, wanted = random.Random(2), {}
    pieces = ["", "a,b", '"open', 'close",x', " padded\t", "line\r", "Łódź \U0001f600", "x" * 90]
    for feed, month, key, parts in [("aws", "2024-01", "dbr%2F000000000012%2Fa b.csv", 1), ("aws", "2024-02", "dbr%2F000000000012%2Fa b.csv", 2), ("azure", "02-2024", "ea%2F00000034%2Fu.csv", 1), ("azure", "03-2024", "empty.csv", 0)]:
        lines = []
        for part in range(max(parts, 1)):
            texts = rng.choices(pieces, k=rng.randint(20, 60)) if parts else []
            folder = tmp_path / f"feed={feed}" / f"month={month}" / f"object_key={key}"
            folder.mkdir(parents=True, exist_ok=True)
            (folder / f"part-{part}.csv").write_bytes("".join(f"{text}\n" for text in texts).encode())
            lines += texts
        wanted |= {(feed, month, key.replace("%2F", "/"), number): text for number, text in enumerate(lines, 1)}
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        rows = export_files.read_export_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == len(wanted)
    assert {(r["feed"], r["month"], r["object_key"], r["line_no"]): r["line"] for r in rows} == wanted
    assert [r["line_id"] for r in sorted(rows)] == list(range(1, len(rows) + 1))


def test_readers_of_the_lines_share_the_splits_line_counts(spark, tmp_path):
    (folder := tmp_path / "feed=aws" / "month=2024-01" / "object_key=a.csv").mkdir(parents=True)
    (folder / "part-0.csv").write_text("x\ny\n")
    plan = export_files.read_export_files(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "Window" not in plan and "Aggregate" not in plan


def test_accounts_come_from_object_keys(spark):
    rows = [("aws", "2024-01", "dbr/000000000012/x.csv", 1, 5, "l"), ("azure", "01-2024", "ea/00000034/x.csv", 1, 6, "m")]
    lines = spark.createDataFrame(rows, "feed string, month string, object_key string, line_no int, line_id bigint, line string")
    assert [tuple(r) for r in export_files.bill_lines(lines).collect()] == [(5, "000000000012", "2024-01", "dbr/000000000012/x.csv", 1, "l")]
    assert [tuple(r) for r in export_files.usage_lines(lines).collect()] == [(6, "00000034", "01-2024", "ea/00000034/x.csv", 1, "m")]
