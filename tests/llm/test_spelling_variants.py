"""Spelling variants against a comparison of every word with every other. All texts are made up."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from cloudspend.llm import jobs, spelling_variants

DOCUMENTS = "doc_id bigint, text string, word string, n string"


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts: dict[int, str | None]) -> dict[str, tuple]:
    counts = Counter()
    for doc_id, text in texts.items():
        for run in re.findall("[A-Za-z\u00C0-\u00FF]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            hashed = zlib.crc32(f"{doc_id}:{word}".encode())
            counts[word[: hashed % len(word)] + word[hashed % len(word) + 1 :] if hashed % 97 == 0 else word] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    others = {word: [other for other in counts if near(word, other)] for word in counts}
    forms = {}
    for word, n in counts.items():
        best = min(others[word], key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
    rows = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (forms[word], root, n, len(others[word]), counts.get(forms[word]))
    return rows


def corpus() -> dict[int, str | None]:
    rng = random.Random(2)
    stems = ["".join(rng.choices("abcdeé", k=rng.randint(4, 9))) for _ in range(40)]
    texts: dict[int, str | None] = {}
    for i in range(200):
        words = []
        for stem in rng.choices(stems, weights=range(1, 41), k=80):
            at = rng.randrange(len(stem))
            words.append(rng.choice([stem] * 6 + [stem[:at] + stem[at + 1 :], stem[:at] + rng.choice("abc") + stem[at:], stem[:at] + "x" + stem[at + 1 :], stem.upper()]))
        texts[i] = rng.choice([" ", ", ", "_", "\u0141"]).join(words)
    long = "ab" * 3000
    return texts | {900: None, 901: "", 902: "1 2 3", 903: f"{long} {long} {long} {long[1:]} {long[1:]} {long[1:]}", 904: "\u00D7\u00F7\u00FF\u00C0\u00E0 " * 4}


@pytest.mark.parametrize("half_words, block_words", [(2048, 1024), (5, 7)])
def test_all_variants_are_found(spark, tmp_path, monkeypatch, half_words, block_words):
    monkeypatch.setattr(spelling_variants, "HALF_WORDS", half_words)
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block_words)
    texts = corpus()
    spark.createDataFrame([(i, text, "a", "b") for i, text in texts.items()], DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.word_variants(spark, str(tmp_path)).collect()
    found = {row["word"]: (row["form"], row["root"], row["n"], row["n_near"], row["form_n"]) for row in rows}
    assert len(found) == len(rows) and found == expected(texts)
    assert any(row["root"] not in (row["word"], row["form"]) for row in rows)


def test_a_misspelling_is_not_misspelled_again(spark, tmp_path):
    # In this made-up document both words lose a letter, and "letterrs" becomes "letters".
    texts = {11393: "letterrs letters " * 3}
    spark.createDataFrame([(i, text, "a", "b") for i, text in texts.items()], DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.word_variants(spark, str(tmp_path)).collect()
    assert {row["word"]: (row["form"], row["root"], row["n"], row["n_near"], row["form_n"]) for row in rows} == expected(texts)
    assert {row["word"]: row["n"] for row in rows}["letters"] == 3


def test_repeated_rows_and_missing_ids(spark):
    rows = [(None, "Hello hello"), (None, "Hello hello"), (3, None)]
    words = spelling_variants.count_words(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert [tuple(row) for row in spelling_variants.spelling_variants(words).select("word", "form", "root", "n").collect()] == [("hello", None, "hello", 4)]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.word_variants(spark, str(tmp_path)).count() == 0


def test_a_low_ratio_is_refused(spark):
    with pytest.raises(ValueError, match="twice"):
        spelling_variants.spelling_variants(spark.createDataFrame([("hello", 3)], "word string, n bigint"), ratio=1)
