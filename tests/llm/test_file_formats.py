"""What the token files and archives look like to other readers. All contents are made up."""

from __future__ import annotations

import glob
import gzip
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cloudspend.llm import jobs, token_files, web_archive


def test_token_files_have_delta_and_dictionary_encodings_and_page_indexes(spark, tmp_path):
    texts = spark.range(400).selectExpr("id AS doc_id", "repeat(concat('word ', id % 7, ' '), 50) AS text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    token_files.write_tokens(texts, tokenizer, str(tmp_path / "tokens"))
    for path in glob.glob(str(tmp_path / "tokens" / "*.parquet")):
        group = pq.ParquetFile(path).metadata.row_group(0)
        columns = {group.column(k).path_in_schema.split(".")[0]: group.column(k) for k in range(group.num_columns)}
        assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and "DELTA_BINARY_PACKED" in columns["n_tokens"].encodings
        assert "RLE_DICTIONARY" in columns["tokens"].encodings
        assert all(column.has_offset_index and column.has_column_index for column in (columns["doc_id"], columns["n_tokens"]))


def test_starts_follow_part_numbers_of_any_length(spark, tmp_path):
    for number, part in enumerate(["part-00002", "part-99999", "part-100000", "part-100001"]):
        rows = pa.table({"doc_id": [number], "n_tokens": pa.array([number + 1], pa.int64()), "tokens": pa.array([[5] * (number + 1)], pa.list_(pa.int32()))})
        pq.write_table(rows, tmp_path / f"{part}-x.c000.parquet")
    found = {row["doc_id"]: row["start"] for row in token_files.token_index(spark, str(tmp_path)).collect()}
    assert found == {0: 0, 1: 1, 2: 3, 3: 6}


def test_the_encoder_agrees_with_whole_texts(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    monkeypatch.setattr(token_files, "CACHED_WORDS", 50)
    encoder, tokenizer, rng = token_files.WordEncoder(path), Tokenizer.from_file(path), random.Random(1)
    tokenizer.encode_special_tokens = True
    pieces = ["a", "é", "ab", "1", "²", "٣", "_", "-", "'s", "'", "s", "t", "ll", ".", ",", "  ", " ", "\n", "\t", "\u00a0", "\u0301", "漢", "<|endoftext|>", "😀", "\x1c", "\u0085"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 9))) for _ in range(5000)]
    for start in range(0, 5000, 100):
        part = texts[start : start + 100]
        assert encoder(part) == [b"".join(i.to_bytes(4, "little") for i in tokenizer.encode(text, add_special_tokens=False).ids) for text in part]


def test_archives_are_compressed_files_of_many_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "ARCHIVE_BYTES", 20_000)
    monkeypatch.setattr(web_archive, "RANGE_BYTES", 500)
    pages = spark.range(300).selectExpr("id AS page_id", "concat('http://x/', id) AS url", "concat('é\r\n\r\n', repeat('page ', int(id % 40))) AS html")
    index = web_archive.write_archives(pages, str(tmp_path / "archives"), jobs.ARCHIVE_DATE)
    files = glob.glob(str(tmp_path / "archives" / "archive=*" / "*.txt"))
    assert len(files) > 5
    whole = b"".join(gzip.open(path).read() for path in files)
    assert whole.count(b"WARC/1.1\r\n") == 300 and whole.endswith(b"\r\n\r\n")
    found = web_archive.read_records(spark, str(tmp_path / "archives"), index.filter("page_id % 3 = 0 AND page_id < 40")).collect()
    assert {row["page_id"]: bytes(row["payload"]).decode() for row in found} == {k: "é\r\n\r\n" + "page " * k for k in range(0, 40, 3)}


@pytest.mark.parametrize("path, uri", [("s3a://b/k", "s3://b/k"), ("dbfs:/a/b", "/dbfs/a/b"), ("hdfs://n/a", "hdfs://n/a"), ("file:/a", "file:/a")])
def test_storage_schemes(monkeypatch, path, uri):
    class Store:
        @staticmethod
        def from_uri(name):
            return type("Files", (), {"open_input_file": staticmethod(lambda found: found)}), name

    monkeypatch.setattr(web_archive.fs, "FileSystem", Store)
    assert web_archive.opened(path) == uri


def test_new_words_are_encoded_together_and_known_ones_not_again():
    from tokenizers import Tokenizer

    class Counting:
        """The tokenizer, counting the texts that it is given."""

        def __init__(self, tokenizer):
            self.tokenizer, self.texts = tokenizer, 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER), random.Random(2)
    encoder, tokenizer = token_files.WordEncoder(path), Tokenizer.from_file(path)
    encoder.tokenizer = Counting(encoder.tokenizer)
    words = ["".join(rng.choices("abcdeéßз×\u3000", k=12)) for _ in range(5000)]
    text = " ".join(words)
    expected = b"".join(i.to_bytes(4, "little") for i in tokenizer.encode(text, add_special_tokens=False).ids)
    assert encoder([text, "", text]) == [expected, b"", expected]
    assert encoder.tokenizer.texts < len(words) / 2
    given = encoder.tokenizer.texts
    assert encoder([text]) == [expected] and encoder.tokenizer.texts == given
