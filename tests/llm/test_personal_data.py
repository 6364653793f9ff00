"""Personal data: pattern spans against plain patterns, the tagger on texts it was not taught on.

All names, numbers and addresses are invented for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from cloudspend.llm import jobs, personal_data
from cloudspend.llm.tagger import Tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match[0] if c in "0123456789"]
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])]
            good = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match[0].split(".")) if kind == "ip" else None,
                "card": 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((match.start(), rank, match.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8))) + rng.choice(["", "", "", ".", ","]) for _ in range(n))


def test_pattern_spans_equal_plain_patterns():
    rng = random.Random(4)
    for _ in range(4000):
        text = "".join(rng.choices(["a", "b.c", "@", "_", ".", "1", "12", "4111 1111 1111 1111", "255", "+1", " ", "-", "(", ")", "10.0.0.1", "x@y.de", "\u0661"], k=rng.randint(0, 14)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "a@" * 150_000, "1." * 150_000, "+1" * 150_000):
        personal_data.pattern_spans(text)
        personal_data.window_starts(text)


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    tagger = Tagger(7, 4, 5)
    tagger.weights = {name: rng.normal(0, 0.5, weight.shape) for name, weight in tagger.weights.items()}
    codes, tags = rng.integers(0, 7, (6, 3)), rng.integers(0, 4, (6, 3))
    _, gradients = tagger.learn(codes, tags)
    for name, weight in tagger.weights.items():
        for place in zip(*(rng.integers(0, size, 5) for size in weight.shape)):
            middle, losses = weight[place], []
            for step in (1e-4, -1e-4):
                weight[place] = middle + step
                losses.append(tagger.learn(codes, tags)[0])
            weight[place] = middle
            assert gradients[name][place] == pytest.approx((losses[0] - losses[1]) / 2e-4, abs=1e-6)


def test_every_sign_lies_in_windows_with_its_surroundings():
    rng = random.Random(8)
    for _ in range(300):
        text = "".join(rng.choice("aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa  1@") * rng.randint(1, 9) for _ in range(rng.randint(1, 200)))
        windows = [(start, start + personal_data.WINDOW) for start in personal_data.window_starts(text)]
        for match in re.finditer("[0-9@]+", text):
            for at in {match.start(), match.end() - 1}:
                low, high = max(0, at - 16), min(len(text), at + 16)
                assert any(start <= low and high <= end for start, end in windows)


def test_chosen_spans_have_the_largest_weight():
    rng = random.Random(6)
    for _ in range(200):
        items = [(rng.random(), ("ip", start, start + rng.randint(1, 6))) for start in rng.choices(range(12), k=7)]
        apart = lambda part: all(a[1][2] <= b[1][1] for a, b in zip(part, part[1:]))
        subsets = [sorted((items[i] for i in range(7) if mask >> i & 1), key=lambda item: item[1][1:]) for mask in range(128)]
        best = max(sum(weight for weight, _ in part) for part in subsets if apart(part))
        chosen = personal_data.chosen_spans(items)
        weight = {span: max(w for w, other in items if other == span) for span in chosen}
        assert sum(weight.values()) == pytest.approx(best)


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    return personal_data.train_tagger(spark.createDataFrame([(i, prose(rng, 80)) for i in range(300)], "doc_id bigint, text string"))


def test_tagger_on_texts_it_was_not_taught_on(tagger):
    rng, found, wanted, right = random.Random(99), 0, 0, 0
    for _ in range(300):
        kind = rng.choice(personal_data.KINDS)
        value = personal_data.invented(kind, rng)
        before = prose(rng, rng.randint(0, 60)) + " "
        text = f"{before}{value} {prose(rng, rng.randint(0, 60))}"
        spans = sum(personal_data.find_spans(tagger, [text])[0], [])
        valid = personal_data.is_valid(kind, value)
        wanted += valid
        found += len(spans)
        right += valid and (kind, len(before), len(before) + len(value)) in spans
    assert right >= 0.85 * wanted and right >= 0.9 * found
    clean = [prose(rng, 200) + " " + personal_data.invented("other", rng) for _ in range(200)]
    assert sum(bool(base or more) for base, more in personal_data.find_spans(tagger, clean)) <= 4


def test_spans_of_odd_documents(spark, tagger):
    texts = ["mail a.b@c.de, 10.0.0.1", None, "", "no data", "\U0001F600 +49 30 1234 5678 " + "z" * 100_000, "mail a.b@c.de, 10.0.0.1"]
    rows = [(i if i else None, text, "x", "y") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, spans string, kind string")
    found = personal_data.find_personal_data(documents, tagger)
    assert [span["value"] for span in found.filter("doc_id = 5").first()["spans"]][:2] == ["a.b@c.de", "10.0.0.1"]
    digests = {row["doc_id"]: row for row in jobs.span_digest(found).collect()}
    places = {doc_id: ",".join(f"{kind}:{start}:{end}" for kind, start, end in plain_spans(text or "")) for (doc_id, text, *_) in rows}
    assert places[4] == "phone:2:18"
    for doc_id, row in digests.items():
        assert row["base_sha256"] == hashlib.sha256(places[doc_id].encode()).hexdigest()
        assert set(filter(None, places[doc_id].split(","))) <= set(row["spans"].split(","))
    assert tuple(digests[5])[1:5] == (1, 1, 0, 0)


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id bigint, text string")
    assert personal_data.find_personal_data(documents, personal_data.train_tagger(documents, steps=2)).count() == 0
