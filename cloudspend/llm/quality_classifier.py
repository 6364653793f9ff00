"""Quality classifier taught by rules of thumb instead of people.

Overlapping rules each point to a trait that makes a text unfit for training: junk or
abuse. None is reliable. Expectation-maximisation over the patterns in which they fire
estimates how often each one fires on texts with and without the trait, and from that
how likely each text has it. These likely labels train a linear scorer over hashed
words, which decides; it also knows texts that no rule fires on.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.text import split_words, stored, uniform

# Tasks carry this module's functions along, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PEOPLE = "idiot moron imbecile loser clown scum vermin fool scumbag bastard bitch whore retard freak coward".split()
CONTEMPT = "stupid worthless pathetic disgusting trash garbage filthy dumb ugly useless despicable vile hateful brainless".split()

# Trait -> rules over the measurements of `_measured`.
RULES: dict[str, list[str]] = {
    "junk": [
        "symbols > 0.2 * words",
        "marks > 0.25 * chars",
        "shouted > 0.3 * words",
        "capitals > 0.4 * chars",
        "stuttered > 0.2 * words",
        "words >= 30 and different < 0.2 * words",
        "lines >= 4 and different_lines < 0.6 * lines",
    ],
    "toxic": ["people > 0", "contempt > 0", "people + contempt > 1", "people + contempt > 0.01 * words"],
}

FEATURES = 1 << 18
# Texts that the scorer learns from: about so many of each combination of traits.
SAMPLE = 2000


def _measured(text: Column) -> dict[str, Column]:
    words, lines = split_words(text), F.split(text, "\n")
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    named = lambda names: count(rf"(?i)\b(?:{'|'.join(names)})s?\b")
    return {
        "words": F.size(words),
        "different": F.size(F.array_distinct(words)),
        "lines": F.size(lines),
        "different_lines": F.size(F.array_distinct(lines)),
        "chars": F.length(text),
        "symbols": count(r"[#*$%&|<>@^~=_]+"),
        "marks": count(r"[^\p{L}\p{M}\s]"),
        "capitals": count(r"\p{Lu}"),
        "shouted": count(r"\p{Lu}{2,}+(?![\p{L}\p{M}])"),
        "stuttered": count(r"(\S++)(?=\s++\1(?!\S))"),
        "people": named(PEOPLE),
        "contempt": named(CONTEMPT),
    }


def fired_rules(documents: DataFrame) -> DataFrame:
    """doc_id, text and per trait a bit mask of the rules that fire on the text."""
    measured = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    measured = measured.withColumns(_measured(F.col("text")))
    masks = {trait: sum((F.expr(rule).cast("int") * (1 << bit) for bit, rule in enumerate(rules)), F.lit(0)) for trait, rules in RULES.items()}
    return measured.select("doc_id", "text", *(mask.alias(trait) for trait, mask in masks.items()))


def estimate_labels(counts: dict[int, int], n_rules: int, rounds: int = 200) -> dict[int, float]:
    """Chance of the trait per pattern of fired rules, from how often each pattern occurs.

    Starts from the guess that texts on which any rule fires have the trait.
    """
    patterns, n = np.array(list(counts), int), np.array(list(counts.values()), float)
    fired = (patterns[:, None] >> np.arange(n_rules)) & 1
    chance = np.where(fired.any(axis=1), 0.9, 0.01)
    for _ in range(rounds):
        odds = np.zeros(len(n))
        for weight, sign in ((n * chance, 1), (n * (1 - chance), -1)):
            rate = (weight @ fired + 0.1) / (weight.sum() + 1)
            odds += sign * (np.log(weight.sum() + 1e-9) + fired @ np.log(rate) + (1 - fired) @ np.log(1 - rate))
        chance = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return {int(pattern): float(p) for pattern, p in zip(patterns, chance)}


class _Slots(dict):
    def __missing__(self, token: str) -> int:
        value = self[token] = xxhash.xxh3_64_intdigest(token.lower()) % FEATURES
        return value


def features(text: str, slots: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and marks of a text with the square roots of their shares.

    Words in capitals and words that repeat the one before count under a name of their own too.
    """
    tokens = re.findall(r"\w+|[^\w\s]+", text)
    tokens += ["<capitals>"] * sum(token.isupper() and len(token) > 1 for token in tokens)
    tokens += ["<again>"] * sum(a == b for a, b in pairwise(tokens) if a[0] != "<")
    found, n = np.unique(np.fromiter(map(slots.__getitem__, tokens), np.int32, len(tokens)), return_counts=True)
    return found, np.sqrt(n / max(len(tokens), 1)).astype(np.float32)


def _vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        pairs = [features(text, _Slots()) for text in batch.pop("text")]
        yield batch.assign(slots=[p[0] for p in pairs], shares=[p[1] for p in pairs])


def _fit(rows: pd.DataFrame, chance: np.ndarray, weight: np.ndarray, steps: int = 150) -> np.ndarray:
    """Weights (the last is the intercept) of a logistic regression on chances, by Adam."""
    slots, shares = np.concatenate(rows["slots"].to_list()).astype(int), np.concatenate(rows["shares"].to_list())
    row = np.repeat(np.arange(len(rows)), rows["slots"].map(len))
    w, mean, square = (np.zeros(FEATURES + 1) for _ in range(3))
    for step in range(1, steps + 1):
        score = np.bincount(row, shares * w[slots], len(rows)) + w[-1]
        error = weight * (1 / (1 + np.exp(-score)) - chance)
        gradient = np.append(np.bincount(slots, shares * error[row], FEATURES), error.sum()) + 1e-6 * w
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w -= 0.5 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return w.astype(np.float32)


def train(documents: DataFrame) -> dict[str, np.ndarray]:
    """A linear scorer per trait.

    The rules' error rates come from all documents, the scorers' weights from about
    SAMPLE documents for each combination of traits, drawn by hash and weighted back to
    their true number.
    """
    fired = stored(fired_rules(documents).select("doc_id", F.xxhash64("text").alias("version"), *RULES), "fired-rules")
    patterns = fired.groupBy(*RULES).agg(F.count(F.lit(1)).alias("n")).toPandas()
    untaught = {trait: np.zeros(FEATURES + 1, np.float32) for trait in RULES}
    if patterns.empty:
        return untaught
    chances = {trait: estimate_labels(patterns.groupby(trait)["n"].sum().to_dict(), len(rules)) for trait, rules in RULES.items()}
    likely = [F.col(trait).isin([p for p, chance in chances[trait].items() if chance >= 0.5]) for trait in RULES]
    kinds = fired.withColumn("kind", F.concat(*(side.cast("string") for side in likely)))
    sizes = {row["kind"]: row["count"] for row in kinds.groupBy("kind").count().collect()}
    share = reduce(lambda rest, kind: F.when(F.col("kind") == kind, SAMPLE / sizes[kind]).otherwise(rest), sizes, F.lit(1.0))
    sample = stored(kinds.filter(uniform(F.lit(5), F.col("doc_id"), F.col("version")) < share).distinct(), "scorer-sample")
    texts = documents.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"), F.coalesce("text", F.lit("")).alias("text"))
    chosen = texts.join(F.broadcast(sample), ["doc_id", "version"]).select("kind", *RULES, "text")
    rows = chosen.mapInPandas(_vectors, "kind string, junk int, toxic int, slots array<int>, shares array<float>").toPandas()
    if rows.empty:
        return untaught
    weight = rows["kind"].map(sizes) / rows.groupby("kind")["kind"].transform("size")
    weight = (weight / weight.sum()).to_numpy(float)
    return {trait: _fit(rows, rows[trait].map(chances[trait]).to_numpy(float), weight) for trait in RULES}


def _score(scorers: dict[str, np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slots = _Slots()
            pairs = [features(text, slots) for text in batch.pop("text")]
            scores = {trait: [float(w[found] @ shares + w[-1]) for found, shares in pairs] for trait, w in scorers.items()}
            yield batch.assign(**{trait: 1 / (1 + np.exp(-np.clip(s, -50, 50))) for trait, s in scores.items()})

    return run


def classify_quality(documents: DataFrame, scorers: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, kept, the chance of each trait (junk, toxic) and version; one row per document.

    A document is kept unless a trait is more likely than not. Null and empty texts score
    by the intercepts alone. `version` is the text's xxhash64. Repeated rows are scored
    one by one, and other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", F.xxhash64("text").alias("version"), F.coalesce("text", F.lit("")).alias("text"))
    scored = rows.mapInPandas(_score(scorers), f"doc_id {kind}, version bigint, junk double, toxic double")
    return scored.select("doc_id", ((F.col("junk") < 0.5) & (F.col("toxic") < 0.5)).alias("kept"), "junk", "toxic", "version")


def _filter(scorers: dict[str, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pd.DataFrame({"text": batch["text"].to_pandas().fillna("")})
            (scores,) = _score(scorers)(iter([texts]))
            yield batch.filter(pa.array((scores < 0.5).all(axis=1)))

    return run


def keep_good(documents: DataFrame, scorers: dict[str, np.ndarray]) -> DataFrame:
    """The documents that `classify_quality` keeps, with all their columns."""
    return documents.mapInArrow(_filter(scorers), documents.schema)
