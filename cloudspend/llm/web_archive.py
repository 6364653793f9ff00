"""WARC archives written by Spark, with an index for reading chosen records.

The index is a table beside the archives: archive, offset, length, URL and payload digest
of every record. Reading needs nothing but the folder that holds both. Every record is
compressed on its own, as archives usually are, so one can be read without the others.

Archives are text outputs whose records are gzip members and whose line separator is an
empty gzip member, so they are committed as any other Spark output, survive lost tasks and
can be read by any tool for compressed WARC files. Reading sorts the wanted records by place
and fetches neighbouring ones in one byte range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import sys
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloudspend.llm.text import stored

# Tasks carry this module's functions along, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INDEX = "index"
RECORD_END = "\r\n\r\n"
# An empty gzip member, which stands between records.
SEPARATOR = gzip.compress(b"", mtime=0)
# About how many bytes of pages, before compression, go into an archive.
ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 4 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: five hex digits are four base32 digits."""
    hex_digest = F.sha1(F.encode(payload, "UTF-8"))
    parts = [F.lpad(F.conv(F.substring(hex_digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(date: str) -> Column:
    """The record as text; revisits keep the HTTP head and leave the payload out."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.octet_length("payload").cast("string")), F.lit("\r\n"))
    block = F.when(F.col("refers_to").isNull(), F.concat(http, "payload")).otherwise(http)
    refers = F.concat(line("WARC-Profile", F.lit(IDENTICAL)), line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        F.when(F.col("url").isNull(), "").otherwise(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " "))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.coalesce(refers, F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
        F.lit(RECORD_END),
    )


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data = [gzip.compress(record.as_py().encode(), 6, mtime=0) for record in batch["record"]]
        yield batch.set_column(batch.schema.get_field_index("record"), "record", pa.array(data, pa.binary()))


def write_archives(pages: DataFrame, folder: str, date: str, revisit_bytes: int = 0) -> DataFrame:
    """Writes one record per page and the index below `folder`, and returns the index as written.

    Of pages with equal payloads of at least `revisit_bytes` bytes, the one with the
    smallest page_id is a response and the others revisit it. A null html is an empty
    payload. Rows repeated under one page_id get a record each. Other columns are ignored.
    The index has page_id, url, digest, archive (a folder below `folder`), offset and
    length.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), payload_digest(payload).alias("digest"))
    narrow = rows.select("page_id", "digest", F.octet_length("payload").cast("bigint").alias("bytes"))
    repeated = narrow.filter(F.col("bytes") >= revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = stored(repeated.filter("n > 1").select("digest", "first"), "repeated-payloads")
    total = narrow.agg(F.sum(F.col("bytes") + 600)).first()[0] or 0
    archives = total // ARCHIVE_BYTES + 1
    place = ["archive", "page_id", "digest", "url"]
    kinds = dict(rows.dtypes) | {"archive": "bigint"}
    texts = (
        rows.join(firsts, "digest", "left")
        .withColumn("refers_to", F.when(F.col("page_id") > F.col("first"), F.col("first")))
        .withColumn("archive", F.pmod(F.xxhash64("page_id", "url"), F.lit(archives)))
        .select(*place, _record(date).alias("record"))
    )
    layout = ", ".join(f"{name} {kinds[name]}" for name in place)
    records = stored(texts.mapInArrow(_compressed, f"{layout}, record binary"), "compressed-records")
    written = records.repartition(archives, "archive").sortWithinPartitions(*place).select("archive", F.col("record").cast("string").alias("record"))
    separated = {"lineSep": SEPARATOR.decode("latin-1"), "encoding": "ISO-8859-1"}
    written.write.partitionBy("archive").options(**separated).text(folder)
    length = F.octet_length("record").cast("bigint")
    end = F.sum(F.col("length") + len(SEPARATOR)).over(Window.partitionBy("archive").orderBy(*place[1:]).rowsBetween(Window.unboundedPreceding, 0))
    index = records.select(*place, length.alias("length")).withColumn("offset", end - F.col("length") - len(SEPARATOR))
    index.select("page_id", "url", "digest", "archive", "offset", "length").write.parquet(f"{folder}/{INDEX}")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index that `write_archives` wrote below `folder`."""
    return spark.read.parquet(f"{folder}/{INDEX}")


def parse_record(record: bytes) -> dict[str, object]:
    """page_id, url, record_type, refers_to, payload_bytes, payload_digest and payload of a record.

    The digest of a response is computed from its payload and must equal the stored one.
    """
    head, block = record.removesuffix(RECORD_END.encode()).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block.split(b"\r\n\r\n", 1)
    page = lambda name: re.fullmatch(r"<urn:page:(.*)>", fields[name])[1] or None if name in fields else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of record {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def opened(path: str) -> pa.NativeFile:
    """The file at a path as Spark names it, whose schemes for S3 and DBFS PyArrow doesn't know."""
    path = re.sub(r"^dbfs:/+", "/dbfs/", re.sub(r"^s3[an]://", "s3://", path))
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def _fetch(columns: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, end, records in zip(batch["path"], batch["start"], batch["end"], batch["records"]):
                with opened(path) as file:
                    file.seek(start)
                    data = file.read(end - start)
                found = [parse_record(gzip.decompress(data[r["offset"] - start : r["offset"] - start + r["length"]])) for r in records]
                yield pd.DataFrame(found, columns=columns)

    return run


def read_records(spark: SparkSession, folder: str, index: DataFrame | None = None, with_payload: bool = True) -> DataFrame:
    """The records that `index` names, as `parse_record` gives them.

    `index` is some of the rows of `read_index`; without it, all records are read.

    Records that start in the same RANGE_BYTES of an archive are read together. The
    folder must be in a store that PyArrow can open.
    """
    index = read_index(spark, folder) if index is None else index
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.txt").load(folder).select("path")
    files = files.select("path", F.regexp_extract("path", r"archive=(\d+)/", 1).cast("bigint").alias("archive"))
    ranges = (
        index.groupBy("archive", F.floor(F.col("offset") / RANGE_BYTES).alias("range"))
        .agg(
            F.min("offset").alias("start"),
            F.max(F.col("offset") + F.col("length")).alias("end"),
            F.collect_list(F.struct("offset", "length")).alias("records"),
        )
        .join(files, "archive")
    )
    kinds = {"page_id": "string", "url": "string", "record_type": "string", "refers_to": "string", "payload_bytes": "bigint", "payload_digest": "string"}
    kinds |= {"payload": "binary"} if with_payload else {}
    ids = index.schema["page_id"].dataType
    read = ranges.repartition("archive", "range").mapInPandas(_fetch(list(kinds)), ", ".join(map(" ".join, kinds.items())))
    return read.withColumns({"page_id": F.col("page_id").cast(ids), "refers_to": F.col("refers_to").cast(ids)})
