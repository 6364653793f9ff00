"""Grouping of words that are spelled almost alike, by bit-sliced letter positions.

A block of words is turned into one bit set per position and letter: the words that have
the letter there. All words of the block are then compared with a word at once. Four sets
are carried along its letters: words equal so far, and words with one letter replaced,
one missing or one added; the last two read the positions shifted by one.

Words that differ by one letter are equal in their first or in their last half, so words
are dealt into blocks by those halves, and no pair is missed.
"""

from __future__ import annotations

import sys
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.text import stored

# Tasks carry this module's functions along, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Letters of Latin-1 as they are, A to Z in lower case, and a space for anything else.
LOWERED = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
# Different words that a task counts before it hands them on.
COUNTED_WORDS = 500_000
# About how many words are compared at a time.
BLOCK_WORDS = 1024
# Words sharing a half beyond which they are split into parts, each compared with each.
HALF_WORDS = 2048


def _count(typo_every: int, min_letters: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()

        def table() -> Iterator[pd.DataFrame]:
            words = [word for word in counts if len(word) >= min_letters]
            if words:
                yield pd.DataFrame({"word": [word.decode("latin-1") for word in words], "n": [counts[word] for word in words]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = Counter(text.encode("latin-1", "replace").translate(LOWERED).split())
                if typo_every:
                    start = zlib.crc32(f"{doc_id}:".encode())
                    drawn = []
                    for word in words:
                        hashed = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
                        if hashed % typo_every == 0:
                            drawn.append((word, hashed % len(word)))
                    # All drawn words are taken out first, as one may be another's misspelling.
                    for word, at, n in [(word, at, words.pop(word)) for word, at in drawn]:
                        words[word[:at] + word[at + 1 :]] += n
                counts.update(words)
                if len(counts) > COUNTED_WORDS:
                    yield from table()
                    counts.clear()
        yield from table()

    return run


def count_words(documents: DataFrame, min_letters: int = 5, min_count: int = 3, typo_every: int = 0) -> DataFrame:
    """word and n of the runs of Latin-1 letters in all texts, A to Z in lower case.

    Shorter and rarer words are left out; null texts have no words. With `typo_every`, a
    letter is dropped from about one in so many words, drawn by the hash of doc_id and word.
    """
    texts = documents.filter("text is not null").select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), "text")
    counts = texts.mapInPandas(_count(typo_every, min_letters), "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def near_in_block(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all ordered pairs of words that differ by one replaced, missing or added letter."""
    lengths = np.array([len(word) for word in words])
    letters = np.zeros((len(words), lengths.max(initial=0) + 2), np.uint8)
    letters[np.arange(letters.shape[1]) < lengths[:, None]] = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    width = -(-len(words) // 64) * 8

    def bits(flags: np.ndarray) -> np.ndarray:
        packed = np.packbits(flags, axis=-1, bitorder="little")
        return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, width - packed.shape[-1])]).view(np.uint64)

    def having(position: int) -> tuple[np.ndarray, np.ndarray]:
        """For each letter at `position`, the words that have it there; row 0 is for no word."""
        found = np.unique(letters[:, position])
        sets = bits(letters[:, position] == found[:, None])
        index = np.zeros(256, np.intp)
        index[found] = np.arange(1, len(found) + 1)
        return index, np.concatenate([np.zeros_like(sets[:1]), sets])

    everyone = bits(np.ones(len(words), bool))
    active = np.argsort(-lengths, kind="stable")
    equal = np.tile(everyone, (len(words), 1))
    replaced, missing, added = np.zeros_like(equal), np.zeros_like(equal), equal.copy()
    pairs = []
    before, here, after = None, having(0), having(1)
    for position in range(letters.shape[1] - 1):
        # Words that ended at the last position: the sets of their length decide.
        ended = int((lengths[active] > position).sum())
        if ended < len(active):
            size = lambda length: bits(lengths == length)
            near = replaced[ended:] & size(position) | missing[ended:] & size(position - 1) | added[ended:] & size(position + 1)
            row, column = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, bitorder="little"))
            pairs.append((active[ended:][row], column))
            active = active[:ended]
            equal, replaced, missing, added = equal[:ended], replaced[:ended], missing[:ended], added[:ended]
        if not len(active):
            break
        letter = letters[active, position]
        read = lambda place: place[1][place[0][letter]]
        same = read(here)
        missing = (missing & read(before) if before else missing) | equal
        added = added & read(after)
        replaced = replaced & same | equal & ~same
        equal = equal & same
        added = added | equal
        before, here, after = here, after, having(min(position + 2, letters.shape[1] - 1))
    first, second = (np.concatenate(side) for side in zip(*pairs)) if pairs else (np.zeros(0, int), np.zeros(0, int))
    return first, second


def _near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of near words in a sorted partition, compared in blocks that never cut a half in two."""

    def compared(block: pd.DataFrame) -> Iterator[pd.DataFrame]:
        block = block.drop_duplicates("word")
        word, n = block["word"].to_numpy(), block["n"].to_numpy()
        first, second = near_in_block(list(word))
        if len(first):
            yield pd.DataFrame({"word": word[first], "near": word[second], "near_n": n[second]})

    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch])
        half = rest[["half", "low", "high"]].to_numpy()
        starts = np.flatnonzero((half[1:] != half[:-1]).any(axis=1)) + 1
        if len(starts):
            ends = np.append(starts, starts[-1])[np.searchsorted(starts, np.arange(BLOCK_WORDS, starts[-1] + BLOCK_WORDS, BLOCK_WORDS))]
            for start, end in zip([0, *ends], ends):
                if end > start:
                    yield from compared(rest.iloc[start:end])
            rest = rest.iloc[starts[-1] :]
    if rest is not None:
        yield from compared(rest)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, near and near_n of all pairs of words with one letter replaced, missing or added.

    A pair may come more than once. `vocabulary` has each word once, with its count n.
    """
    piece = lambda side, size, text: F.struct(size.alias("size"), F.xxhash64(F.lit(side), size, text).alias("half"))
    length = F.length("word")
    sizes = F.array_distinct(F.array(F.floor(length / 2), F.floor((length - 1) / 2)).cast("array<int>"))
    pieces = F.flatten(F.transform(sizes, lambda size: F.array(piece(0, size, F.left("word", size)), piece(1, size, F.right("word", size)))))
    halves = vocabulary.select("word", "n", F.explode(pieces).alias("piece")).select("word", "n", "piece.*")
    crowded = halves.groupBy("half").agg(F.ceil(F.count(F.lit(1)) / HALF_WORDS).cast("int").alias("parts")).filter("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("word"), parts).cast("int")
    dealt = halves.join(crowded, "half", "left").select("word", "n", "size", "half", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    dealt = dealt.select("word", "n", "size", "half", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    place = ["half", "low", "high"]
    return dealt.repartition(*place).sortWithinPartitions("size", *place).mapInPandas(_near, "word string, near string, near_n bigint")


def with_roots(forms: DataFrame) -> DataFrame:
    """Adds `root`: the last word reached by following `form` from `word`, or the word itself.

    Every round doubles the steps that are followed, so a chain of k forms takes log2(k)
    rounds. Forms must not lead back to a word.
    """
    steps = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        steps = stored(steps, "word-roots")
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(further, "root", "left_semi").isEmpty():
            break
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(vocabulary: DataFrame, ratio: int = 2) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word.

    form is the most frequent near word, of equally frequent ones the first in code-point
    order, and is null unless it is at least `ratio` times as frequent as the word. root is
    the word that forms lead to in the end. n_near counts the near words. A word has few
    near words whatever the size of the vocabulary, as few letters can be put in its places.
    """
    if ratio < 2:
        raise ValueError("forms must be at least twice as frequent, or they may lead back to a word")
    vocabulary = stored(vocabulary, "vocabulary")
    ranked = F.collect_set(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(ranked.alias("near"))
    best = F.array_min("near")
    chosen = -best["rank"] >= ratio * F.col("n")
    forms = vocabulary.join(near, "word", "left").select(
        "word",
        F.when(chosen, best["near"]).alias("form"),
        "n",
        F.coalesce(F.size("near"), F.lit(0)).cast("bigint").alias("n_near"),
        F.when(chosen, -best["rank"]).alias("form_n"),
    )
    return with_roots(stored(forms, "word-forms")).select("word", "form", "root", "n", "n_near", "form_n")
