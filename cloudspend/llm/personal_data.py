"""Personal data in texts: e-mail and IP addresses, card numbers and phone numbers.

Strict patterns find the usual spellings. A character tagger finds unusual ones, such as
phone numbers without a country code or addresses written with "(at)" and "dot". It is
trained on passages of the corpus in which every span is labelled: those that the patterns
find and invented ones that are put in. Overlapping windows around digits, @ and "at" signs
are tagged, and the document's spans are chosen from all windows together.
"""

from __future__ import annotations

import random
import re
import string
import sys
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.tagger import Tagger, train
from cloudspend.llm.text import uniform

# Tasks carry this module's functions along, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ["email", "ip", "card", "phone"]
# Tag 0 is outside, then a first and a further character for each kind.
TAGS = 1 + 2 * len(KINDS)

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# Places that the tagger looks at: no span is without one of these.
SIGNS = re.compile(r"[0-9@]|[\[({]\s?at\s?[\])}]")
AT = re.compile(r"\s*(?:[\[({]\s?at\s?[\])}]|@)\s*")
DOT = re.compile(r"\s*[\[({]\s?dot\s?[\])}]\s*|\s+dot\s+")

# Windows overlap by half, so every span of up to half a window lies whole in one.
WINDOW, MARGIN = 128, 32
# Windows that are tagged at a time.
BATCH = 256
# Passages of the corpus that the tagger is trained on, and their length.
PASSAGES, PASSAGE = 2000, 200
# Length of the windows that the tagger is trained on.
LESSON = 80
# Codes: 0 beyond the text, printable ASCII, then white space, letters, digits and the rest.
CODES = 100
# A span must be this probable on average.
SURE = 0.8

Span = tuple[str, int, int]


def _digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """True where every second digit from the right, doubled and cast out by nine, completes a multiple of ten."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def is_valid(kind: str, value: str) -> bool:
    """Whether a value of the right form can be what it seems to be."""
    if kind == "ip":
        parts = re.findall("[0-9]+", value)
        return len(parts) == 4 and all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in parts)
    if kind == "card":
        return 14 <= len(_digits(value)) <= 19 and passes_luhn(_digits(value))
    if kind == "phone":
        return 10 <= len(_digits(value)) <= 15
    plain = DOT.sub(".", AT.sub("@", value))
    return [span[1:] for span in _emails(plain)] == [(0, len(plain))]


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def shaped(text: str) -> Iterator[Span]:
    """What has the form of personal data, kind by kind; values are not checked."""
    yield from _emails(text)
    for kind, pattern in PATTERNS.items():
        for match in pattern.finditer(text):
            yield kind, match.start(), match.end()


def pattern_spans(text: str) -> list[Span]:
    """kind, start and end of what the strict patterns find, in order of start, then kind."""
    found = [span for span in shaped(text) if is_valid(span[0], text[span[1] : span[2]])]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def codes(text: str) -> np.ndarray:
    """One small number per character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = np.where((points > 32) & (points < 127), points - 31, 99).astype(np.intp)
    for place in np.flatnonzero(found == 99):
        character = text[place]
        found[place] = 1 if character.isspace() else 97 if character.isalpha() else 98 if character.isdigit() else 99
    return found


def invented(kind: str, rng: random.Random) -> str:
    """An invented value of a kind in one of its spellings; other kinds give numbers that are no personal data."""
    number = lambda n: f"{rng.randrange(10**n):0{n}d}"
    word = lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randrange(2, 9)))
    pick = lambda *options: rng.choice(options)
    if kind == "email":
        name = pick(word(), word().title()) + pick("", f".{word()}", f"_{word()}", number(2), f".{number(2)}", f"-{number(1)}")
        at = pick("@", "@", "@", " @ ", " (at) ", "(at)", " [at] ", "[at]", " {at} ")
        dot = pick(".", " dot ", " (dot) ", "[dot]") if at != "@" else "."
        return name + at + dot.join([word() + pick("", number(1)), *pick([], [word()]), pick("com", "org", "net", "de", "fr", "example")])
    if kind == "ip":
        return pick(".", ".", ".", " . ", "[.]").join(str(rng.randrange(256)) for _ in range(4))
    if kind == "card":
        return pick("", "", " ", "-", ".", "  ", "/").join(number(4) for _ in range(4))
    if kind == "phone":
        area = pick("({}) {}-{}", "({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "0{} {} {}", "{} {}-{}").format(number(3), number(3), number(4))
        return pick("", "", "+1 ", "+49 ", "0033 ", "1-") + area
    return pick(
        number(rng.randrange(1, 11)), f"{number(2)}.{number(2)}.20{number(2)}", f"20{number(2)}-{number(2)}-{number(2)}", f"{number(1)}.{number(1)}.{number(2)}",
        f"{number(2)}:{number(2)}", f"20{number(2)}-{number(2)}-{number(2)} {number(2)}:{number(2)}", f"{number(2)},{number(3)}.{number(2)}", f"978-{number(1)}-{number(4)}-{number(4)}-{number(1)}", f"@{word()}", number(2) + "%",
        f"{word()} = \"{rng.getrandbits(160):040x}\"", f"{number(4)}-{number(4)}", f"{number(3)}, {number(3)}, {number(4)}",
    )


def labelled_window(passage: str, rng: random.Random) -> tuple[np.ndarray, np.ndarray]:
    """Codes and tags of a window of the passage, or of its start, with invented values put between words."""
    text = passage[: rng.randrange(len(passage) + 1)] if rng.random() < 0.4 else passage
    spans, middle = list(shaped(text)), 0
    for _ in range(rng.randrange(1, 4)):
        gaps = [m.end() for m in re.finditer(r"\A|\s", text) if not any(start < m.end() <= end for _, start, end in spans)]
        at, kind = rng.choice(gaps or [0]), rng.choice([*KINDS, "email", "other", "other"])
        value = invented(kind, rng)
        piece = value + rng.choice([" ", " ", " ", ". ", ", ", "\n"])
        spans = [(k, *(place + len(piece) * (start >= at) for place in (start, end))) for k, start, end in spans]
        spans += [(kind, at, at + len(value))] * (kind in KINDS)
        text, middle = text[:at] + piece + text[at:], at + len(value) // 2
    tags = np.zeros(len(text), np.intp)
    for kind, start, end in spans:
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start] = 1 + 2 * KINDS.index(kind)
    start = max(0, middle - rng.randrange(LESSON))
    part = slice(start, start + LESSON)
    padding = (0, max(0, start + LESSON - len(text)))
    return np.pad(codes(text[part]), padding), np.pad(tags[part], padding)


def train_tagger(documents: DataFrame, steps: int = 600, batch: int = 64) -> Tagger:
    """A tagger taught on about PASSAGES passages, drawn by hash from all texts and places in them.

    The same table always gives the same tagger. An empty one gives a tagger that knows
    only invented values without words around them.
    """
    share = PASSAGES / max(documents.count(), PASSAGES)
    start = 1 + F.pmod(F.xxhash64(F.lit("place"), "text"), F.greatest(F.length("text") - PASSAGE, F.lit(1)))
    drawn = documents.filter("text is not null").filter(uniform(F.lit(12), F.col("doc_id"), F.col("text")) < share)
    passages = sorted({row[0] for row in drawn.select(F.substring("text", start, F.lit(PASSAGE))).limit(2 * PASSAGES).collect()}) or [""]
    rng = random.Random(0)
    tagger = Tagger(CODES, TAGS, hidden=32)
    windows = lambda: [labelled_window(rng.choice(passages), rng) for _ in range(batch)]
    train(tagger, [tuple(np.stack(side, axis=1) for side in zip(*windows())) for _ in range(steps)], rate=0.02)
    return tagger


def window_starts(text: str) -> list[int]:
    """Starts of the overlapping windows that cover every sign with a margin around it."""
    starts: list[int] = []
    covered = 0
    for match in SIGNS.finditer(text):
        if match.end() + MARGIN > covered and covered < len(text):
            near = bool(starts) and match.start() - MARGIN < covered
            starts.append(starts[-1] + WINDOW // 2 if near else max(0, match.start() - WINDOW // 2))
            covered = starts[-1] + WINDOW
    return starts


def chosen_spans(candidates: list[tuple[float, Span]]) -> list[Span]:
    """The spans without overlap that have the largest total weight."""
    ordered = sorted(candidates, key=lambda item: item[1][2])
    ends = [span[2] for _, span in ordered]
    best: list[tuple[float, list[Span]]] = [(0.0, [])]
    for k, (weight, span) in enumerate(ordered):
        total, chain = best[bisect_right(ends, span[1], 0, k)]
        best.append(max(best[-1], (total + weight, [*chain, span]), key=lambda item: item[0]))
    return best[-1][1]


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[float, Span]]]:
    """Valid spans that the tagger sees in any window of each text, with their weights."""
    windows = [(number, start) for number, text in enumerate(texts) for start in window_starts(text)]
    found: list[list[tuple[float, Span]]] = [[] for _ in texts]
    for first in range(0, len(windows), BATCH):
        part = windows[first : first + BATCH]
        pieces = [texts[number][start : start + WINDOW] for number, start in part]
        tags, likely = tagger.decode(np.stack([np.pad(codes(piece), (0, WINDOW - len(piece))) for piece in pieces], axis=1))
        for column in np.flatnonzero((tags > 0).any(axis=0)):
            (number, start), path, piece = part[column], tags[:, column], pieces[column]
            for begin in np.flatnonzero(path % 2 == 1):
                end = begin + 1
                while end < len(piece) and path[end] == path[begin] + 1:
                    end += 1
                cut = begin == 0 and start > 0 or end == WINDOW and start + end < len(texts[number])
                kind, sure = KINDS[path[begin] // 2], float(likely[begin:end, column].mean())
                if not cut and sure >= SURE and is_valid(kind, piece[begin:end]):
                    found[number].append((sure * (end - begin), (kind, int(start + begin), int(start + end))))
    return found


def find_spans(tagger: Tagger, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the spans of the patterns, and the tagger's that overlap none of them."""
    results = []
    for text, candidates in zip(texts, tagged_spans(tagger, texts)):
        base = pattern_spans(text) if SIGNS.search(text) else []
        free = [item for item in set(candidates) if all(item[1][2] <= start or item[1][1] >= end for _, start, end in base)]
        results.append((base, chosen_spans(free)))
    return results


def _find(tagger: Tagger) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            spans = [
                [{"kind": kind, "start": start, "end": end, "value": text[start:end], "by_pattern": by_pattern} for by_pattern, part in ((True, base), (False, more)) for kind, start, end in part]
                for text, (base, more) in zip(texts, find_spans(tagger, texts))
            ]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    return run


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """doc_id and spans of every document.

    A span has kind, start and end (in code points, end exclusive), value, and whether a
    pattern found it. Null texts are empty. Repeated rows are searched one by one; other
    columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    span = "struct<kind: string, start: int, end: int, value: string, by_pattern: boolean>"
    return documents.select("doc_id", "text").mapInPandas(_find(tagger), f"doc_id {kind}, spans array<{span}>")
