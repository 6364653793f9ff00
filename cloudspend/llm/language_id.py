"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. Three neighbouring letters are bound into
one vector by permuting (rotating) the first twice and the second once and multiplying
all three. A text is the sum of its trigram vectors, a language the sum of its texts, and
a text's language is the one with the largest cosine.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.text import uniform

# Tasks carry this module's functions along, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DIMENSIONS = 1024
UNKNOWN = "und"
# About how many texts per language the prototypes are learned from, chosen by hash.
SAMPLE = 2000
# Texts that are turned into vectors at a time.
BLOCK = 128


def letters(text: Column) -> Column:
    """Lower-case letters of the text, with one space for each run of anything else."""
    return F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{M}]+", " "))


class Profiles:
    """Turns texts into vectors; remembers the vectors of letters."""

    def __init__(self) -> None:
        self.known: dict[int, np.ndarray] = {}

    def _letter(self, code: int) -> np.ndarray:
        if code not in self.known:
            self.known[code] = np.random.default_rng(code).choice(np.array([-1, 1], np.int8), DIMENSIONS)
        return self.known[code]

    def _bound(self, codes: np.ndarray, turns: int) -> np.ndarray:
        found, at = np.unique(codes, return_inverse=True)
        return np.roll(np.stack([self._letter(int(code)) for code in found]), turns, axis=1)[at]

    def __call__(self, texts: list[str]) -> np.ndarray:
        """One row of DIMENSIONS numbers per text, of length 1, or 0 where there is no trigram."""
        keys, counts = [], []
        for text in texts:
            codes = np.frombuffer(f" {text.strip()} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
            grams, n = np.unique(codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:], return_counts=True)
            keys.append(grams)
            counts.append(n)
        grams, column = np.unique(np.concatenate(keys), return_inverse=True)
        row = np.repeat(np.arange(len(texts)), [len(n) for n in counts])
        vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
        table = np.zeros((len(texts), len(grams)), np.float32)
        table[row, column] = np.concatenate(counts)
        low = np.uint64((1 << 21) - 1)
        for start in range(0, len(grams), 4096):
            part = grams[start : start + 4096]
            bound = self._bound(part >> np.uint64(42), 2) * self._bound(part >> np.uint64(21) & low, 1) * self._bound(part & low, 0)
            vectors += table[:, start : start + 4096] @ bound.astype(np.float32)
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    profiles, sums = Profiles(), {}
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            part = batch.iloc[start : start + BLOCK]
            for lang, vector in zip(part["lang"], profiles(list(part["letters"]))):
                sums[lang] = sums.get(lang, 0) + vector
    if sums:
        yield pd.DataFrame({"lang": list(sums), "vector": [v.astype(float) for v in sums.values()]})


def learn_languages(documents: DataFrame) -> dict[str, np.ndarray]:
    """A unit vector per language, learned from about SAMPLE texts of each.

    Rows without a language or a letter teach nothing. What all languages share is taken
    off the vectors, so that they point to what tells the languages apart.
    """
    taught = documents.filter("lang is not null and text is not null")
    sizes = {row["lang"]: row["count"] for row in taught.groupBy("lang").count().collect()}
    share = reduce(lambda rest, lang: F.when(F.col("lang") == lang, SAMPLE / sizes[lang]).otherwise(rest), sizes, F.lit(1.0))
    drawn = taught.filter(uniform(F.lit(3), F.col("text")) < share)
    sample = drawn.select("lang", letters(F.col("text")).alias("letters")).filter("trim(letters) != ''")
    sums: dict[str, np.ndarray] = {}
    for row in sample.mapInPandas(_bundle, "lang string, vector array<double>").toLocalIterator():
        sums[row["lang"]] = sums.get(row["lang"], 0) + np.array(row["vector"])
    unit = {lang: vector / np.linalg.norm(vector) for lang, vector in sorted(sums.items())}
    shared = np.mean(list(unit.values()), axis=0) if len(unit) > 1 else 0
    # Nothing is left of languages that were taught by the same texts; they score alike.
    return {lang: (vector - shared) / max(np.linalg.norm(vector - shared), 1e-9) for lang, vector in unit.items()}


def _classify(languages: dict[str, np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiles, names = Profiles(), np.array([*languages, UNKNOWN], object)
        prototypes = np.array(list(languages.values()), np.float32).reshape(-1, DIMENSIONS).T
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.iloc[start : start + BLOCK]
                cosines = profiles(list(part["letters"])) @ prototypes
                known = part["has_letter"].to_numpy(bool) & bool(languages)
                best = np.where(known, cosines.argmax(axis=1) if languages else 0, len(languages))
                score = np.where(known, (1 + cosines.max(axis=1, initial=-1)) / 2, 0.0)
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": names[best], "score": np.clip(score, 0, 1).astype(float)})

    return run


def identify_languages(documents: DataFrame, languages: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document, from its text alone.

    Texts without a letter, and all texts where no language is known, are `und` with
    score 0. Repeated rows are classified one by one; other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = documents.select("doc_id", letters(F.col("text")).alias("letters"), has_letter.alias("has_letter"))
    return rows.mapInPandas(_classify(languages), f"doc_id {kind}, lang_pred string, score double")
