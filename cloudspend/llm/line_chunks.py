"""Removal of passages that many documents share, by content-defined chunks of lines.

A text is cut into chunks of whole lines. A rolling hash over the hashes of two adjacent
lines decides where, so a passage is cut in the same places wherever it stands, except
for up to EDGE lines at its ends. A line of LONG characters is always a chunk of its own.
Chunks whose digest occurs earlier are compared with the earlier chunk byte by byte and
extended over equal short lines around both. Adjacent repeated chunks form a run, and
runs of MIN_PASSAGE characters are removed.

Every repeated passage of MIN_PASSAGE characters with a line of LONG characters is found,
and so is every one of seven or more shorter lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.text import numbered, once

# In characters, line breaks between the lines included.
MIN_PASSAGE = 80
LONG = 40
# Lines at either end of a passage whose chunks may depend on the text around it.
EDGE = 3


def _joined(lines: Column, first: Column, last: Column) -> Column:
    return F.array_join(F.slice(lines, first + 1, last - first + 1), "\n")


def _rolling(lines: Column) -> Column:
    """A hash of each line and the one after it."""
    hashed = F.transform(lines, lambda line: F.xxhash64(line))
    return once(hashed, lambda each: F.zip_with(each, F.slice(each, F.lit(2), F.size(each)), lambda a, b: F.xxhash64(a, b)))


def _starts(lines: Column, rolling: Column) -> Column:
    """Numbers of the lines at which chunks start.

    Two short lines stay together where their rolling hash exceeds both neighbours', so
    chunks of short lines have one or two lines.
    """
    short = lambda i: F.length(F.get(lines, i)) < LONG
    peak = lambda i: (F.get(rolling, i - 1) > F.get(rolling, i - 2)) & (F.get(rolling, i - 1) > F.get(rolling, i))
    together = lambda i: short(i - 1) & short(i) & peak(i)
    return F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: ~F.coalesce(together(i), F.lit(False)))


def _around(lines: Column, line: Column, step: int) -> Column:
    """The EDGE lines before (step -1) or after (step 1) a line, nearest first; long and missing ones are null."""
    near = [F.get(lines, line + step * k) for k in range(1, EDGE + 1)]
    return F.array(*(F.when(F.length(text) < LONG, text) for text in near))


def line_chunks(documents: DataFrame) -> DataFrame:
    """document, first and last line number, text, digest and surrounding short lines of every chunk.

    `document` holds doc_id and the text's hash. Blank chunks are left out.
    """

    def chunks(lines: Column, starts: Column) -> Column:
        last = lambda k: F.coalesce(F.get(starts, k + 1), F.size(lines)) - 1
        return F.transform(
            starts,
            lambda first, k: F.struct(
                first.alias("first"),
                last(k).alias("last"),
                _joined(lines, first, last(k)).alias("chunk"),
                _around(lines, first, -1).alias("before"),
                _around(lines, last(k), 1).alias("after"),
            ),
        )

    found = once(F.split("text", "\n"), lambda lines: once(_rolling(lines), lambda rolling: once(_starts(lines, rolling), lambda starts: chunks(lines, starts))))
    rows = documents.filter("text IS NOT NULL").select(_document(), numbered(found, "_number", "_chunk"))
    return rows.select("document", "_chunk.*").filter(F.btrim("chunk") != "").withColumn("digest", F.xxhash64("chunk"))


def _document() -> Column:
    # Structs of equal fields are equal even where doc_id is null.
    return F.struct("doc_id", F.xxhash64("text").alias("version")).alias("document")


def repeated_chunks(documents: DataFrame) -> DataFrame:
    """document and the set of its chunks whose digest an earlier place has, with that place's text.

    Earlier means a smaller doc_id, then a smaller line number. `room` is the number of
    lines between both places where they are in one document.
    """
    chunks = line_chunks(documents)
    earliest = F.min(F.struct("document", "first", "last", "chunk", "before", "after")).alias("earliest")
    originals = chunks.groupBy("digest").agg(earliest, F.max(F.struct("document", "first")).alias("latest"))
    originals = originals.filter(F.col("latest") > F.struct("earliest.document", "earliest.first")).select("digest", "earliest")
    # Joined by sorting at every size: originals grow with the documents.
    places = chunks.select("digest", "document", "first", "last").join(originals.hint("merge"), "digest")
    later = places.filter(F.struct("document", "first") > F.struct("earliest.document", "earliest.first"))
    room = F.when(F.col("document") == F.col("earliest.document"), F.col("first") - F.col("earliest.last") - 1).otherwise(EDGE)
    copy = F.struct("first", "last", room.alias("room"), "earliest.chunk", "earliest.before", "earliest.after")
    return later.groupBy("document").agg(F.collect_set(copy).alias("copies"))


def _repeated_lines(lines: Column, copies: Column) -> Column:
    """Sorted numbers of the lines that are byte for byte those of an earlier place."""

    def equal(original: Column, line: Column, step: int) -> Column:
        same = F.transform(original, lambda text, k: F.coalesce(text == F.get(lines, line + (k + 1) * step), F.lit(False)))
        return (F.array_position(F.array_append(same, F.lit(False)), False) - 1).cast("int")

    def covered(copy: Column) -> Column:
        first = copy["first"] - F.least(equal(copy["before"], copy["first"], -1), copy["room"])
        last = copy["last"] + equal(copy["after"], copy["last"], 1)
        return F.when(_joined(lines, copy["first"], copy["last"]) == copy["chunk"], F.sequence(first, last)).otherwise(F.array().cast("array<int>"))

    return F.sort_array(F.array_distinct(F.flatten(F.transform(copies, covered))))


def _passages(lines: Column, repeated: Column) -> Column:
    """First and last line of each run of adjacent repeated lines that has MIN_PASSAGE characters."""
    ends = lambda step: F.filter(repeated, lambda line, k: ~F.coalesce(F.get(repeated, k + step) == line + step, F.lit(False)))
    runs = F.zip_with(ends(-1), ends(1), lambda first, last: F.struct(first.alias("first"), last.alias("last")))
    return F.filter(runs, lambda run: F.length(_joined(lines, run["first"], run["last"])) >= MIN_PASSAGE)


def _without(lines: Column, passages: Column) -> Column:
    after = lambda k: F.coalesce(F.get(passages, k - 1)["last"] + 1, F.lit(0))
    between = F.transform(passages, lambda run, k: F.slice(lines, after(k) + 1, run["first"] - after(k)))
    return F.concat(F.flatten(between), F.slice(lines, after(F.size(passages)) + 1, F.size(lines)))


def remove_repeated_chunks(documents: DataFrame) -> DataFrame:
    """doc_id, text without repeated passages, n_chunks and n_removed; one row per document.

    n_chunks counts the lines of the text and n_removed those of them that were removed.
    A null text stays null with no lines. Rows repeated under one doc_id with one text
    are the same document and keep the same lines, also where doc_id is null. The first
    place of every line stays. Other columns are ignored.
    """
    kept = once(
        F.split("text", "\n"),
        lambda lines: once(_repeated_lines(lines, F.col("copies")), lambda repeated: once(_passages(lines, repeated), lambda passages: _without(lines, passages))),
    )
    n_lines = F.size(F.split("text", "\n"))
    return (
        documents.select("doc_id", "text", _document())
        .join(repeated_chunks(documents).hint("merge"), "document", "left")
        .withColumn("_kept", F.when(F.col("copies").isNotNull(), kept))
        .select(
            "doc_id",
            F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")).alias("text"),
            F.when(F.col("text").isNull(), 0).otherwise(n_lines).alias("n_chunks"),
            F.when(F.col("_kept").isNull(), 0).otherwise(n_lines - F.size("_kept")).alias("n_removed"),
        )
    )
