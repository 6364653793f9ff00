"""The strict line grammar and field splitting on hand-made lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from cloudspend.functions.csv_lines import fixed_width, is_well_formed, leading_field, parsed_fields, raw_fields
from cloudspend.functions.paths import last_path_segment


def test_well_formed_and_fields(spark):
    rows = [
        ("a,,b", True, ["a", None, "b"]),
        ("", True, [None]),
        ('"x""y",,"",z,', True, ['x"y', None, "", "z", None]),
        ('a,b"x,c', False, None),
        ('"open,', False, None),
        ('a,"b"c', False, None),
        ('" lead space",ü,"a,b"', True, [" lead space", "ü", "a,b"]),
        ('"broken', False, None),
        ("tail", True, ["tail"]),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "line string")
    got = df.select(
        "line",
        is_well_formed(F.col("line")).alias("ok"),
        F.when(is_well_formed(F.col("line")), parsed_fields(F.col("line"))).alias("f"),
    ).collect()
    by_line = {r["line"]: (r["ok"], r["f"]) for r in got}
    for line, ok, fields in rows:
        assert by_line[line][0] is ok, line
        assert by_line[line][1] == fields, line


def test_fixed_width_pads_and_cuts(spark):
    df = spark.createDataFrame([("a,b",), ("a,b,c,d",), ("",)], "line string")
    got = df.select(fixed_width(parsed_fields(F.col("line")), 3).alias("f")).collect()
    assert [r["f"] for r in got] == [["a", "b", None], ["a", "b", "c"], [None, None, None]]


def test_width_counts_raw_fields(spark):
    df = spark.createDataFrame([('a,"b,c",',)], "line string")
    assert df.select(F.size(raw_fields(F.col("line")))).first()[0] == 3


def test_last_path_segment(spark):
    cases = [("/a/b/vm1", "vm1"), ("a/b/", "b"), ("a//b", "b"), ("vm", "vm"), ("/", None), ("", ""), (None, None),
             ("///", None)]
    df = spark.createDataFrame(cases, "p string, want string")
    for r in df.select("want", last_path_segment(F.col("p")).alias("got")).collect():
        assert r["got"] == r["want"]


def test_leading_field_agrees_with_full_split(spark):
    lines = ['a,"b,""c""",,d', '"x"', "", 'p,q', '"",second', 'one,two,"three",four,five']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    for pos in range(5):
        got = df.select(
            leading_field(F.col("line"), pos).alias("lead"), F.get(parsed_fields(F.col("line")), pos).alias("full")
        ).collect()
        for r in got:
            assert r["lead"] == r["full"], (pos, r)


def test_record_helpers(spark):
    from cloudspend.functions.records import first_last_key, flag_blank_records, with_row_id

    df = spark.createDataFrame([([None, ""], ["a"]), (["", "x"], ["a", "b", "c"]), ([], [])], "f array<string>, k array<string>")
    first, last = first_last_key(F.col("k"))
    got = df.select(flag_blank_records(F.col("f")).alias("blank"), first.alias("first"), last.alias("last")).collect()
    assert [tuple(r) for r in got] == [(True, "a", "a"), (False, "a", "c"), (True, None, None)]
    ids = with_row_id(spark.createDataFrame([("f", 1), ("f", 2), ("f", 1)], "file string, pos int"), ["file", "pos"])
    values = [r["id"] for r in ids.collect()]
    assert values[0] == values[2] and values[0] != values[1] and len(values[0]) == 64
