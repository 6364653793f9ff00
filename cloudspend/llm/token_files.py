"""Token ids in Parquet files made for selective reads.

Documents lie in ascending doc_id order over the files, one row each: doc_id and token
count, delta-encoded, and the ids as a dictionary-encoded list column. Row groups are
small and pages are indexed, so a reader can fetch the ids of a doc_id range, or the
counts of all documents without any ids.
"""

from __future__ import annotations

import os
import sys
import types
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Tasks carry this module's functions along, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

END_ID = 0
# Words whose ids a Python worker remembers, beside as many that it may soon forget.
CACHED_WORDS = 400_000
# Characters whose words are looked up together.
PART_LETTERS = 4_000_000

WRITE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "compression": "zstd",
}


SPACE, LETTER, SIGN, NO_LETTER = 1, 2, 4, 8
# What a byte of UTF-8 says of the character that ends with it, one byte later or two bytes later.
# Characters that begin with C2 or E1 to E3 may be white space. Those that begin with C3 to C9, D0
# or D1 are letters but for two signs, which end with 97 and B7.
ENDS, ENDS_NEXT, ENDS_SECOND = np.zeros((3, 256), np.uint8)
ENDS[:128] = [SPACE if c in b" \t\n\v\f\r" else LETTER if chr(c).isalnum() else SIGN for c in range(128)]
ENDS[[0x97, 0xB7]] = NO_LETTER
ENDS_NEXT[0xC2], ENDS_NEXT[[*range(0xC3, 0xCA), 0xD0, 0xD1]] = SPACE, LETTER
ENDS_SECOND[0xE1:0xE4] = SPACE
SPACES = tuple(chr(c).encode() for c in range(0x3001) if chr(c).isspace())
# Words that are encoded as one text.
JOINED_WORDS = 100


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Whether a word starts at each byte of UTF-8 text."""
    kind = ENDS[data]
    kind[1:] |= ENDS_NEXT[data[:-1]]
    kind[2:] |= ENDS_SECOND[data[:-2]]
    before, here = kind[:-1], np.where(data[1:] < 128, kind[1:], 0)
    starts = np.ones(len(data), bool)
    starts[1:] = (here == SPACE) & (before & SPACE == 0) | (here == SIGN) & (before == LETTER)
    return starts


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words.

    The tokenizer never merges across the start of white space that follows another
    character, nor across the end of a run of letters and digits before another sign. So a
    text's ids are those of its words, each with the white space before it and without the
    signs after it. New words are joined to longer texts for the tokenizer, and the ids are
    dealt back to the words by the number of bytes that each id stands for.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.id_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        if len(self.known) > CACHED_WORDS:
            # Words that aren't used again until the cache is full once more are forgotten.
            self.known, self.older = {}, self.known
        joined, alone = [], []
        for word in words:
            if word in self.older:
                self.known[word] = self.older[word]
            elif word not in self.known:
                (joined if ENDS[word[0]] == SPACE and not word.endswith(SPACES) else alone).append(word)
        groups = [joined[k : k + JOINED_WORDS] for k in range(0, len(joined), JOINED_WORDS)] + [[word] for word in alone]
        texts = [b"".join(group).decode() for group in groups]
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoded.ids, "<u4")
            ends = np.searchsorted(np.cumsum(self.id_bytes[ids]), np.cumsum([len(word) for word in group])) + 1
            found, start = ids.tobytes(), 0
            for word, end in zip(group, (4 * ends).tolist()):
                self.known[word] = found[start:end]
                start = end

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        encoded = [text.encode() for text in texts]
        data = b"".join(encoded)
        if not data:
            return encoded
        text_ends = np.cumsum([len(text) for text in encoded])
        starts = _word_starts(np.frombuffer(data, np.uint8))
        starts[text_ends[text_ends < len(data)]] = True
        bounds = np.append(np.flatnonzero(starts), len(data))
        words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        different, place = words.dictionary.to_pylist(), words.indices.to_numpy()
        if not self.known.keys() >= set(different):
            self._learn(different)
        found = [self.known[word] for word in different]
        sizes = np.array([len(ids) // 4 for ids in found])
        counts = sizes[place]
        ends = np.cumsum(counts)
        # Each word's ids are copied from where they stand among those of the different words.
        shift = (np.cumsum(sizes) - sizes)[place] - (ends - counts)
        ids = np.frombuffer(b"".join(found), "<u4")[np.arange(ends[-1]) + np.repeat(shift, counts)].tobytes()
        cuts = 4 * np.append(0, ends)[np.searchsorted(bounds, [0, *text_ends])]
        return [ids[start:end] for start, end in zip(cuts[:-1], cuts[1:])]


def worker_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps the words of its earlier tasks.

    Functions and globals of this module are sent anew with each task, so the encoder is
    kept among the worker's loaded modules.
    """
    kept = sys.modules.setdefault("cloudspend_word_encoders", types.ModuleType("cloudspend_word_encoders"))
    if path not in kept.__dict__:
        kept.__dict__[path] = WordEncoder(path)
    return kept.__dict__[path]


def _parts(texts: list[str]) -> Iterator[list[str]]:
    """The texts in runs of about PART_LETTERS characters."""
    ends = np.cumsum([len(text) for text in texts]) // PART_LETTERS
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
        yield [texts[k] for k in part]


def _encode(tokenizer_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = worker_encoder(tokenizer_path), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            ids = [found + end for part in _parts(texts) for found in encode(part)]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(ends), pa.int64()), tokens], ["doc_id", "n_tokens", "tokens"])

    return run


def write_tokens(documents: DataFrame, tokenizer_path: str, folder: str) -> None:
    """Writes the ids of every text, each followed by END_ID, in ascending doc_id order.

    Null texts are empty, and a null doc_id comes first. Rows repeated under one doc_id
    are all written, side by side. `tokenizer_path` must exist on every executor.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    # The text's hash splits a doc_id that many rows share over several files.
    order = ["doc_id", F.xxhash64("text")]
    texts = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    encoded = texts.mapInArrow(_encode(tokenizer_path), f"doc_id {kind}, n_tokens bigint, tokens array<int>")
    encoded.write.options(**WRITE_OPTIONS).parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_tokens and tokens of the documents in a folder of token files."""
    return spark.read.parquet(folder)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch["tokens"]
        ends, ids = tokens.offsets.to_numpy(), tokens.values.to_numpy(zero_copy_only=False).astype("<i4")
        sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
        kept = [batch[name] for name in ("doc_id", "n_tokens", "file", "row")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "n_tokens", "file", "row", "n_read", "ids_crc32"])


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, from the files.

    The sums run within a file, then over the files' totals, so no task sees the rows of
    more than one file.
    """
    stored = read_tokens(spark, folder)
    rows = stored.select("doc_id", "n_tokens", "tokens", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    kind = stored.schema["doc_id"].dataType.simpleString()
    checked = rows.mapInArrow(_checksums, f"doc_id {kind}, n_tokens bigint, file string, row bigint, n_read bigint, ids_crc32 bigint")
    totals = stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.sum("n_tokens").alias("total"))
    # Part numbers have five digits or more, so they are compared as numbers.
    place = Window.orderBy(F.regexp_extract("file", r"part-(\d+)", 1).cast("bigint"), "file")
    before = totals.select("file", (F.sum("total").over(place) - F.col("total")).alias("before"))
    within = F.sum("n_read").over(Window.partitionBy("file").orderBy("row")) - F.col("n_read")
    return (
        checked.withColumn("within", within)
        .join(before, "file")
        .select("doc_id", (F.col("before") + F.col("within")).alias("start"), F.col("n_read").alias("n_tokens"), "ids_crc32")
    )
