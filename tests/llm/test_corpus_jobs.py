"""Corpus jobs against brute-force versions, and over odd and empty tables. All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from cloudspend.llm import benchmark_leaks, jobs, language_id, licenses, line_chunks, mixing, near_copies, quality_rules, web_archive

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Names that the operators use for columns of their own.
CLASHES = ", version string, hash string, _copy string, _id string, _hash string, kept string, _version string"
JOBS = [
    jobs.source_mixture, jobs.leaked_benchmark_items, jobs.near_copy_classes, jobs.token_checksums, jobs.texts_without_shared_passages,
    jobs.quality_verdicts, jobs.quality_rule_verdicts, jobs.license_labels, jobs.archived_pages, jobs.document_languages, corpus_pipeline.run,
]


def prose(rng: random.Random, n: int) -> str:
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8))) for _ in range(n)]
    return " ".join(word + rng.choice(["", "", "", ".\n"]) for word in words)


def corpus() -> dict[int, str | None]:
    rng = random.Random(11)
    texts: dict[int, str | None] = {i: prose(rng, rng.randint(3, 120)) for i in range(60)}
    for i in range(60, 110):
        words = texts[i % 7].split(" ")
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(["new", "other", "#", ""])
        texts[i] = " ".join(words)
    shared = prose(rng, 60).replace("\n", " ")
    odd = ["", " \n\t", None, "one", "ünï  çødé\x1c", "| # " * 30, "again and again " * 40, "The MIT License, mit-license. Apache\nLicense 2.0", "x" * 50_000, "word " * 20_000]
    return texts | dict(enumerate([*odd, f"Head.\n{shared}\nfoot.", f"Other head.\n{shared}"], 200))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "ab"[i % 2], f"s{i % 3}", len(text or "")) for i, text in corpus().items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, text) for i, text in corpus().items() if i < 3], "item_id bigint, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    pages = [(i, f"http://x/{i}", text) for i, text in corpus().items()] + [(500 + i, None, text) for i, text in corpus().items() if i % 3 == 0]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(os.path.join(folder, "pages.parquet"))
    return folder


@pytest.mark.parametrize("rows", [0, 1])
def test_odd_and_empty_tables(spark, tmp_path, rows):
    odd = [(None,) * 12, (None,) * 12, (1, "same text twice", None, None, None, *"abcdefg"), (1, "same text twice", None, None, None, *"abcdefg"), (2, None, "a", "s", 0, *"abcdefg"), (2, "", "a", "s", 0, *"abcdefg")]
    spark.createDataFrame(odd * rows, DOCUMENTS + CLASHES).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(None, None, None), (1, "", "x"), (1, "", "x")] * rows, "item_id bigint, text string, hash string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(None, None, None, None), (1, "u\n", "", "x"), (1, "u\n", "", "x")] * rows, "page_id bigint, url string, html string, digest string").write.parquet(str(tmp_path / "pages.parquet"))
    per_row = {jobs.near_copy_classes, jobs.token_checksums, jobs.texts_without_shared_passages, jobs.quality_verdicts, jobs.quality_rule_verdicts, jobs.license_labels, jobs.document_languages}
    failed = {}
    for job in JOBS:
        try:
            found = job(spark, str(tmp_path)).collect()
            if job in per_row and len(found) != len(odd) * rows:
                failed[job.__name__] = len(found)
        except Exception as error:
            failed[job.__name__] = str(error)[:600]
    assert failed == {}


def test_near_copies_are_those_of_a_full_comparison(spark, root):
    sets = {}
    for i, text in corpus().items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    label, links = {i: i for i in sets}, Counter()
    for a in sets:
        for b in sets:
            if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                low, high = sorted((label[a], label[b]))
                label = {i: low if old == high else old for i, old in label.items()}
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in jobs.near_copy_classes(spark, root).collect()}
    assert found == {i: (label[i], links[i]) for i in sets}


def test_buckets_cut_into_blocks_give_the_same_classes(spark, root, monkeypatch):
    documents = spark.read.parquet(os.path.join(root, "documents.parquet"))
    whole = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_copies.similarity_classes(documents).collect()}
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 50)
    assert whole == {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_copies.similarity_classes(documents).collect()}


def test_blocks_are_bounded_by_texts_too(spark):
    texts = spark.range(5000).selectExpr("cast(cast(id AS string) AS binary) AS text_id", "26L AS size", "array(7L) AS bands")
    assert [r["blocks"] for r in near_copies._buckets(texts).select("blocks").distinct().collect()] == [3]


def test_token_files_hold_every_text(spark, root):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    start, expected = 0, {}
    for i, text in sorted(corpus().items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected[i] = (start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)))
        start += len(ids)
    assert {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in jobs.token_checksums(spark, root).collect()} == expected


def test_quality_measurements(spark, root):
    for row in jobs.quality_rule_verdicts(spark, root).collect():
        text = corpus()[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = defaultdict(list)
        for k in range(len(words) - 7):
            places[tuple(words[k : k + 8])].append(k)
        repeated = {k + j for starts in places.values() if len(starts) > 1 for k in starts for j in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        n = len(words)
        failed = n < 20 or 100 * len(repeated) > 30 * n
        assert row[1:6] == (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == failed and not (failed and row["kept"])


def test_ablation_counts_what_one_rule_removes(spark):
    entries = spark.createDataFrame([(1,), (1,), (3,), (0,)], "failures bigint")
    found = {r["rule"]: (r["n_failed"], r["n_only_this"], r["also_fails"]) for r in quality_rules.ablation(entries).collect()}
    assert found == {"too_few_words": (3, 2, 2), "repeated_passages": (1, 0, 1)}


def test_license_phrases(spark, root):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for row in jobs.license_labels(spark, root).collect():
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), corpus()[row["doc_id"]] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        at = [(k, label) for phrase, label in phrases.items() for k in range(len(words)) if tuple(words[k : k + len(phrase)]) == phrase]
        places = [k for k, _ in at]
        assert row[1:6] == (len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in at})))


def test_licenses_named_without_the_word_license(spark):
    texts = {
        "Released under Apache-2.0": "apache-2.0", "Distributed under the BSD-3-Clause terms": "bsd-3-clause", "Creative\nCommons Attribution 4.0": "cc-by",
        "SPDX identifier: MIT": "mit", "(GPLv2)": "gpl-2.0", "He committed a general error": "",
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {list(texts)[r["doc_id"]]: r["labels"] for r in found} == texts
    assert all(bool(r["labels"]) == (r["score"] > 0) for r in found)


def test_licenses_known_by_their_texts_and_short_names(spark):
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal": "mit",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:": "bsd",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products": "bsd-3-clause",
        "SIL Open Font License 1.1": "ofl", "CC BY-SA 4.0": "cc-by-sa", "CC-BY-4.0": "cc-by", "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "SPDX-License-Identifier: (Apache-2.0 OR MIT)": "apache-2.0,mit", "under the EUPL-1.2 and the\nMozilla\tPublic License, v. 2.0": "eupl,mpl",
        "This program is free software; redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3": "gpl,gpl-3.0",
        "Er kommt mit dem Bus. He was given permission to use the library in general.": "", "": "",
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {list(texts)[r["doc_id"]]: r["labels"] for r in found} == texts


def test_archives_hold_every_page(spark, root):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(os.path.join(root, "pages.parquet")).collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    expected = {}
    for i, payload in pages.items():
        revisit = first[payload] != i
        expected[i] = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if revisit else "response", first[payload] if revisit else None)
    assert {r["page_id"]: tuple(r[1:5]) for r in jobs.archived_pages(spark, root).collect()} == expected


@pytest.mark.parametrize("n", [0, 20])
def test_archives_are_read_without_the_pages(spark, tmp_path, n):
    pages = spark.range(n).selectExpr("id AS page_id", "concat('http://x/', id) AS url", "repeat('page ', int(id)) AS html")
    web_archive.write_archives(pages, str(tmp_path / "archives"), jobs.ARCHIVE_DATE)
    chosen = web_archive.read_index(spark, str(tmp_path / "archives")).filter("url = 'http://x/3'")
    found = web_archive.read_records(spark, str(tmp_path / "archives"), chosen).collect()
    assert [(r["page_id"], bytes(r["payload"])) for r in found] == [(3, b"page page page ")] * (n > 3)


def test_shared_passage_stays_in_its_first_document_only(spark, root):
    found = {r["doc_id"]: r["text"] for r in jobs.texts_without_shared_passages(spark, root).collect()}
    assert found[210] == corpus()[210] and found[211] == "Other head."


def test_shared_passages_of_short_lines_go_whole(spark):
    rng = random.Random(5)
    line = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passages = [[line(30) for _ in range(60)], [line(100) for _ in range(4)], [line(50), line(10), "", line(50)], [line(75), line(4)]]
    texts = {}
    for i, passage in enumerate(passages):
        texts[2 * i], texts[2 * i + 1] = ("\n".join([line(20), *passage, line(20)]) for _ in range(2))
    short = [line(30), line(30)]
    texts |= {10: "\n".join([line(9), *short, line(9)]), 11: "\n".join([line(9), *short, line(9)]), 12: "\n".join(["again and"] * 60)}
    found = line_chunks.remove_repeated_chunks(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"))
    expected = {i: text if i % 2 == 0 or i > 7 else "\n".join(text.split("\n")[:: text.count("\n")]) for i, text in texts.items()}
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected | {12: "again and"}


def test_shared_passages_go_wherever_they_stand(spark):
    rng = random.Random(8)
    line = lambda low, high: "".join(rng.choices("abcdefgh ", k=rng.randint(low, high)))
    # Runs of short lines, and long lines with short and blank ones around them.
    passages = [[line(9, 39) for _ in range(rng.randint(9, 20))] for _ in range(8)]
    passages += [[*(line(5, 39) for _ in range(rng.randint(0, 3))), line(80, 300), "", line(5, 39)] for _ in range(8)]
    texts, expected, seen = [], [], set()
    for i in range(60):
        lines, kept = [line(15, 120)], []
        kept += lines
        for k in rng.sample(range(len(passages)), rng.randint(0, 3)):
            own = [line(15, 120) for _ in range(rng.randint(1, 4))]
            lines += [*passages[k], *own]
            kept += own if k in seen else [*passages[k], *own]
            seen.add(k)
        texts.append("\n".join(lines))
        expected.append("\n".join(kept))
    # A document without an id that is there twice is one document.
    rows = [*enumerate(texts), (None, None), (None, "x" * 90), (None, "x" * 90), (100, "x" * 90), (101, ""), (101, "\n\n")]
    found = line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found if r["doc_id"] is not None and r["doc_id"] < 100} == dict(enumerate(expected))
    others = Counter(r["text"] for r in found if r["doc_id"] is None or r["doc_id"] >= 100)
    assert others == {None: 1, "x" * 90: 2, "": 2, "\n\n": 1}


def test_changed_names_and_numbers_are_a_leak(spark):
    item = "A farmer named Anna sells 12 apples to Peter and then Anna buys 5 km of rope for the fence around the old barn"
    texts = [item, item.replace("Anna", "Maria").replace("12", "77"), item.replace("Anna", "Maria", 1), prose(random.Random(1), 80)]
    documents = spark.createDataFrame([(i, f"Once upon a time. {text}. The end.") for i, text in enumerate(texts)], "doc_id bigint, text string")
    found = benchmark_leaks.find_leaks(documents, spark.createDataFrame([(7, item)], "item_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["changed"]) for r in found) == [(0, 7, False), (1, 7, True), (2, 7, True)]


def leaking(spark, item: str, texts: list[str]) -> dict[int, bool]:
    """Which of the texts leak the item, and whether names or numbers were changed."""
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = benchmark_leaks.find_leaks(documents, spark.createDataFrame([(7, item)], "item_id bigint, text string"))
    return {r["doc_id"]: r["changed"] for r in found.collect()}


ITEM = "A farmer named Anna sells 12 apples to Peter and then Anna buys 5 km of rope for the fence around the old barn"


def test_items_in_another_case_are_a_leak(spark):
    texts = [ITEM.lower(), ITEM.upper(), ITEM.lower().replace("12", "77"), ITEM.lower().replace("rope for the fence", "wire to mend a wall")]
    assert leaking(spark, ITEM, texts) == {0: False, 1: False, 2: True}


def test_every_place_of_an_item_is_checked(spark):
    mixed_up = ITEM.replace("Anna", "Maria", 1).replace("Peter", "Paul").replace("12", "13")
    renamed = ITEM.replace("Anna", "Eva").replace("12", "13")
    assert leaking(spark, ITEM, [f"{ITEM}. So. {mixed_up}", f"{renamed}. So. {mixed_up}", f"So. {mixed_up}"]) == {0: False, 1: True}


def test_a_misspelt_name_does_not_hide_a_copy(spark):
    mixed_up = ITEM.replace("Anna", "Maria", 1).replace("Peter", "Paul")
    assert leaking(spark, ITEM, [ITEM.replace("Anna", "Ana", 1), mixed_up]) == {0: True}


def test_mixture_follows_the_weights(spark):
    documents = spark.range(6000).selectExpr("id AS doc_id", "'text' AS text", "if(id < 4000, 'large', 'small') AS source")
    mixed = mixing.mix_sources(documents, mixing.source_rates(documents, {"large": 1, "small": 3}))
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["large"] - 1500) < 200 and abs(counts["small"] - 4500) < 350


def test_held_out_accuracy(spark, mid_root):
    documents = spark.read.parquet(os.path.join(mid_root, "documents.parquet")).select("doc_id", "lang")
    languages = jobs.document_languages(spark, mid_root).filter("held_out").join(documents, "doc_id")
    assert languages.filter("lang_pred = lang").count() > 0.95 * languages.count()
    labels = spark.read.parquet(os.path.join(mid_root, "labels.parquet")).select("doc_id", "quality", "toxic")
    verdicts = jobs.quality_verdicts(spark, mid_root).select("doc_id", "kept").join(labels, "doc_id")
    rate = lambda condition: verdicts.filter(condition).selectExpr("avg(int(kept))").first()[0]
    assert rate("quality = 1 AND toxic = 0") > 0.95 and rate("quality = 0 OR toxic = 1") < 0.4


def test_stages_keep_columns_that_share_names_with_their_own(spark):
    names = ["copy", "_copy", "_id", "_hash", "_version", "document", "hash", "version", "kept_id", "leaking_id"]
    rows = [(i, "one two three four five six seven" if i < 2 else f"text {i}", "a", *[f"{name}{i}" for name in names]) for i in range(4)]
    documents = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    benchmark = spark.createDataFrame([(1, "one two three four five six seven")], "item_id bigint, text string")
    stages = {
        (0, 2, 3): near_copies.one_per_class(documents),
        (2, 3): benchmark_leaks.remove_leaks(documents, benchmark),
        (0, 1, 2, 3): mixing.mix_sources(documents, spark.createDataFrame([("a", 9.0)], "source string, rate double"), copy=None).distinct(),
    }
    for kept, found in stages.items():
        assert found.columns == documents.columns
        assert sorted(tuple(row) for row in found.collect()) == [rows[i] for i in kept]


def test_languages_taught_by_the_same_texts_have_a_score(spark):
    rows = [(i, "the same words for both", "ab"[i % 2]) for i in range(8)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language_id.identify_languages(documents, language_id.learn_languages(documents)).collect()
    assert {(row["lang_pred"], row["score"]) for row in found} == {("a", 0.5)}
