"""Properties: the line grammar against an independent reader, and line accounting laws."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cloudspend import jobs
from cloudspend.functions.csv_lines import is_well_formed, leading_field, parsed_fields


def reference_fields(line: str):
    """Fields of a strict CSV line read by a small state machine; None when malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            fields.append(line[i:j] if j > i else None)
            i = j
        if i == n:
            return fields
        if line[i] != ",":
            return None
        i += 1


lines_strategy = st.lists(st.text(alphabet=['a', 'b', ',', '"', ' ', 'ü', '\t'], max_size=14), min_size=50, max_size=200)


@settings(max_examples=6, deadline=None)
@given(lines_strategy)
def test_grammar_matches_reference_reader(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = df.select(
        "i",
        is_well_formed(F.col("line")).alias("ok"),
        F.when(is_well_formed(F.col("line")), parsed_fields(F.col("line"))).alias("fields"),
        leading_field(F.col("line"), 1).alias("second"),
    ).collect()
    for r in got:
        want = reference_fields(lines[r["i"]])
        assert r["ok"] == (want is not None), lines[r["i"]]
        if want is not None:
            assert r["fields"] == want, lines[r["i"]]
            assert r["second"] == (want[1] if len(want) > 1 else None), lines[r["i"]]


def test_parsed_plus_rejected_equals_lines_read(spark, mid_root):
    parsed = jobs.parse_export_lines(spark, mid_root).groupBy("feed").count()
    rejected = jobs.csv_rejects(spark, mid_root).groupBy("feed").count()
    counted = jobs.count_lines(spark, mid_root).groupBy("feed").agg(F.sum("lines"), F.sum("malformed"))
    p = dict(parsed.collect())
    r = dict(rejected.collect())
    for feed, lines, malformed in counted.collect():
        assert p.get(feed, 0) + r.get(feed, 0) == lines
        assert r.get(feed, 0) == malformed
