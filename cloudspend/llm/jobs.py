"""Corpus jobs over the tables below a root folder, with their production settings.

Each function takes a SparkSession and the root, reads whole tables and returns one
DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.llm import (
    benchmark_leaks,
    language_id,
    licenses,
    line_chunks,
    mixing,
    near_copies,
    personal_data,
    quality_classifier,
    quality_rules,
    spelling_variants,
    token_files,
    web_archive,
    whitening,
)
from cloudspend.llm.text import read_table
from cloudspend.session import run_folder

TOKENIZER = "byte_bpe_50k.json"
ARCHIVE_DATE = "2025-01-01T00:00:00Z"
# One in so many words of a document loses a letter before words are grouped, which adds
# misspellings whose right form is known.
TYPO_EVERY = 97


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents repeated so that small sources weigh more, in random order."""
    documents = read_table(spark, root, "documents")
    return mixing.mix_sources(documents, mixing.source_rates(documents))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, as it stands or with other names and numbers."""
    leaks = benchmark_leaks.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return leaks.select("doc_id", "item_id", "share", "changed")


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each document belongs to, and its number of links."""
    return near_copies.similarity_classes(read_table(spark, root, "documents")).select("doc_id", "class_id", "n_links", "kept")


def token_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Writes the documents' token ids to files and returns what the files hold per document."""
    folder = run_folder(spark, "tokens")
    token_files.write_tokens(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), folder)
    return token_files.token_index(spark, folder)


def texts_without_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    return line_chunks.remove_repeated_chunks(read_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the quality classifier, trained on the documents, keeps each of them."""
    documents = read_table(spark, root, "documents")
    return quality_classifier.classify_quality(documents, quality_classifier.train(documents)).drop("version")


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failure bits and the current policy's verdict of every document."""
    verdicts = quality_rules.apply_policy(quality_rules.ledger(read_table(spark, root, "documents")))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return verdicts.select(*first, "failures")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and references found in every document."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes the pages to WARC archives and returns the records read back from them."""
    folder = run_folder(spark, "archives")
    web_archive.write_archives(read_table(spark, root, "pages"), folder, ARCHIVE_DATE)
    records = web_archive.read_records(spark, folder, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    languages = language_id.learn_languages(documents.filter(~held_out))
    return language_id.identify_languages(documents, languages).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def word_variants(spark: SparkSession, root: str) -> DataFrame:
    """The words of all documents, each with the more frequent word that it is a variant of."""
    words = spelling_variants.count_words(read_table(spark, root, "documents"), typo_every=TYPO_EVERY)
    return spelling_variants.spelling_variants(words)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings whitened along their four leading components."""
    embeddings = read_table(spark, root, "embeddings")
    return whitening.whiten(embeddings, whitening.fit_whitening(embeddings))


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data: counts per kind and all spans as text."""
    documents = read_table(spark, root, "documents")
    found = personal_data.find_personal_data(documents, personal_data.train_tagger(documents))
    return span_digest(found)


def span_digest(found: DataFrame) -> DataFrame:
    """doc_id, counts of pattern spans per kind, the hash of their places, and all places.

    Places are written kind:start:end, in order of start, then kind.
    """
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    place = lambda span: F.struct(span["start"].alias("at"), F.array_position(kinds, span["kind"]).alias("rank"), F.concat_ws(":", span["kind"], span["start"], span["end"]).alias("place"))
    joined = lambda spans: F.array_join(F.transform(F.array_sort(F.transform(spans, place)), lambda item: item["place"]), ",")
    by_pattern = F.filter("spans", lambda span: span["by_pattern"])
    count = lambda kind: F.size(F.filter(by_pattern, lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined(by_pattern), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
