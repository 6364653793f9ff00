"""Joins documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Documents with the same set are one text. Texts get a MinHash signature cut into bands;
texts that agree in a band are candidates and meet in that band's bucket, where their
full shingle sets are compared. Linked texts form classes.

A bucket returns one row per text (how many documents it is linked to, and which text
stands for the linked ones), never its pairs. Large buckets are cut into blocks, and each
pair of blocks is a task's work of its own.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.text import stored

# Tasks carry this module's functions along, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
# Shingles and texts that a block of a large bucket holds on average, at most.
BLOCK_SHINGLES = 1_000_000
BLOCK_TEXTS = 2_000


def banding(similarity: float, recall: float, hashes: int) -> tuple[int, int]:
    """(bands, rows): the most selective banding that finds pairs at `similarity` with `recall`."""
    for rows in range(hashes, 1, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= hashes:
            return bands, rows
    return hashes, 1


BANDS, ROWS = banding(SIMILARITY, RECALL, 100)
_seeds = np.random.default_rng(7).integers(1, 2**63, (2, BANDS * ROWS), dtype=np.uint64)
MULTIPLIERS, MASKS = _seeds[0] * np.uint64(2) + np.uint64(1), _seeds[1]
STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * MIX
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None, hashes: dict[str, int]) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of five words, in any case.

    A text of one to four words is a single run; one without words has none.
    """
    words = (text or "").lower().split()
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE, len(ids))
    runs = np.zeros(len(ids) - width + 1 if width else 0, np.uint64)
    for k in range(width):
        runs = runs * STEP + ids[k : k + len(runs)]
    return np.unique(_mixed(runs))


def signature(values: np.ndarray) -> np.ndarray:
    """One minimum per hash function over a non-empty shingle set."""
    lowest = np.full(len(MASKS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(values), 4096):
        block = (values[start : start + 4096] ^ MASKS[:, None]) * MULTIPLIERS[:, None]
        lowest = np.minimum(lowest, block.min(axis=1))
    return lowest


def _bands(minima: np.ndarray) -> np.ndarray:
    rows = minima.reshape(BANDS, ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        keys = _mixed(keys * STEP + rows[:, k])
    return keys.view(np.int64)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = _WordHashes()
    for batch in batches:
        hashes.clear()
        rows = []
        for doc_id, version, text in zip(batch["doc_id"], batch["version"], batch["text"]):
            values = shingles(text, hashes)
            text_id, bands = (xxhash.xxh3_128_digest(values.tobytes()), _bands(signature(values))) if len(values) else (None, None)
            rows.append((doc_id, version, text_id, len(values), bands))
        yield pd.DataFrame(rows, columns=["doc_id", "version", "text_id", "size", "bands"])


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = _WordHashes()
    for batch in batches:
        hashes.clear()
        sets = [shingles(text, hashes) for text in batch["text"]]
        # Half of each hash is enough to tell the shingles of two texts apart.
        short = [np.unique(values.astype(np.uint32)).view(np.int32) for values in sets]
        yield pd.DataFrame({"text_id": [xxhash.xxh3_128_digest(values.tobytes()) for values in sets], "shingles": short})


def similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which of the sets are similar to which, as a square of booleans; none to itself."""
    sizes = np.array([len(values) for values in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        first, last = np.searchsorted(column, (start, start + width))
        present = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), np.float32)
        present[row[first:last], column[first:last] - start] = 1
        common += present @ present.T
    linked = common >= SIMILARITY * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, False)
    return linked


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row the smallest row that links lead to."""
    roots = np.arange(len(linked))
    while True:
        near = np.minimum(roots, np.where(linked, roots, len(roots)).min(axis=1))
        near = near[near]
        if (near == roots).all():
            return roots
        roots = near


def _link_bucket(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    """text_id, a text that stands for those it is linked to, and the number of their documents."""
    _, place, low, high = key
    linked = similar(list(group["shingles"]))
    if low != high:
        block = group["block"].to_numpy()
        linked &= block[:, None] != block
    # Texts that agree in an earlier band too were compared there.
    for band in np.stack(group["bands"])[:, :place].T:
        linked &= band[:, None] != band
    ids = group["text_id"].to_numpy()
    found = pd.DataFrame({"a": ids, "b": ids[_roots(linked)], "linked": linked @ group["copies"].to_numpy()})
    return found[found["linked"] > 0]


def _buckets(texts: DataFrame) -> DataFrame:
    """band, place, text_id and blocks of every text in a bucket that has others too.

    Of buckets with the same texts, the one of the first band is enough.
    """
    banded = texts.select("text_id", "size", F.posexplode("bands").alias("place", "band"))
    members = F.sum(F.xxhash64("text_id").cast("decimal(38,0)")).alias("members")
    buckets = banded.groupBy("band", "place").agg(F.count(F.lit(1)).alias("n"), members, F.sum("size").alias("shingles")).filter("n > 1")
    first = F.min(F.struct("place", "band", "shingles", "n")).alias("first")
    buckets = stored(buckets.groupBy("members", "n").agg(first).select("first.*"), "buckets")
    blocks = F.ceil(F.greatest(F.col("shingles") / BLOCK_SHINGLES, F.col("n") / BLOCK_TEXTS)).cast("int").alias("blocks")
    return banded.select("text_id", "place", "band").join(buckets.select("place", "band", blocks), ["place", "band"])


def linked_texts(texts: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (a, b) that join all similar texts, with the number of documents that a is linked to."""
    members = stored(_buckets(texts), "bucket-members")
    wanted = members.select("text_id").distinct().join(texts, "text_id").select(F.col("first.doc_id").alias("_id"), F.col("first.version").alias("_version"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_version"))
    chosen = documents.select("doc_id", "text").join(wanted, same, "left_semi").select("text")
    sets = stored(chosen.mapInPandas(_sets, "text_id binary, shingles array<int>"), "shingle-sets").dropDuplicates(["text_id"])
    block = F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = (
        members.withColumn("block", block)
        .select("*", others)
        .select("band", "place", "text_id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .join(texts.select("text_id", "bands", "copies"), "text_id")
        .join(sets, "text_id")
    )
    return placed.groupBy("band", "place", "low", "high").applyInPandas(_link_bucket, "a binary, b binary, linked bigint")


def components(links: DataFrame) -> DataFrame:
    """(text_id, label) with the smallest text_id that links lead to.

    Each round takes the smallest label around a text, then that label's own label, so
    the rounds grow with the logarithm of the longest chain.
    """
    ends = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    ends = stored(ends, "link-ends")
    labels = stored(ends.groupBy(F.col("a").alias("text_id")).agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        around = ends.join(labels, ends["b"] == labels["text_id"]).groupBy("a").agg(F.min("label").alias("near"))
        stepped = labels.join(around, labels["text_id"] == around["a"]).select("text_id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        parents = labels.select(F.col("text_id").alias("label"), F.col("label").alias("parent"))
        moved = stepped.join(parents, "label", "left").select("text_id", "old", F.least("label", F.coalesce("parent", "label")).alias("label"))
        moved = stored(moved, "labels")
        if moved.filter("label != old").isEmpty():
            return moved.select("text_id", "label")
        labels = moved.select("text_id", "label")


def similarity_classes(documents: DataFrame) -> DataFrame:
    """doc_id, class_id, n_links, kept and version; one row per document.

    class_id is the smallest doc_id of the documents that links lead to, n_links the
    number of other documents with the same text or a linked one, and `kept` marks the
    row that stands for its class. `version` is the text's xxhash64. Texts without words
    are similar to nothing and stay in classes of their own. Rows repeated under one
    doc_id are copies of each other. Other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
    signed = stored(rows.mapInPandas(_sign, f"doc_id {kind}, version bigint, text_id binary, size bigint, bands array<bigint>"), "signatures")
    first = F.min(F.struct("doc_id", "version")).alias("first")
    texts = signed.filter("text_id is not null").groupBy("text_id").agg(first, F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    texts = stored(texts, "texts")
    links = stored(linked_texts(texts, documents), "links")
    partners = links.groupBy(F.col("a").alias("text_id")).agg(F.sum("linked").alias("linked"))
    labelled = texts.join(components(links), "text_id", "left").join(partners, "text_id", "left").withColumn("label", F.coalesce("label", "text_id"))
    heads = labelled.groupBy("label").agg(F.min("first").alias("head"))
    classes = labelled.join(heads, "label").select("text_id", "head", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    own = F.struct("doc_id", "version")
    return (
        signed.select("doc_id", "version", "text_id")
        .join(stored(classes, "classes"), "text_id", "left")
        .withColumn("head", F.coalesce("head", own))
        .select("doc_id", F.col("head.doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), own.eqNullSafe(F.col("head")).alias("kept"), "version")
    )


def one_per_class(documents: DataFrame) -> DataFrame:
    """The documents that stand for their class, each once, with all their columns."""
    kept = stored(similarity_classes(documents), "similar").filter("kept").select(F.col("doc_id").alias("kept_id"), "version").distinct()
    # The columns stay in a struct until the end, so none can clash with those added here.
    rows = documents.select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("hash"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("hash") == F.col("version"))
    return rows.join(kept.hint("merge"), same, "left_semi").dropDuplicates(["doc_id", "hash"]).select("document.*")
