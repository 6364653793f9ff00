"""Turns the documents of a corpus into token files for training.

The stages run in order, each on all that the one before it kept: poor documents go, one
document of each class of near copies stays, documents that leak benchmark items go,
sources are mixed to their target weights, and the rest is written as token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cloudspend.llm import benchmark_leaks, mixing, near_copies, quality_classifier, token_files
from cloudspend.llm.jobs import TOKENIZER
from cloudspend.llm.text import read_table, stored
from cloudspend.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return quality_classifier.keep_good(docs, quality_classifier.train(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each class of near copies."""
    return near_copies.one_per_class(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that hold an item of the benchmark table."""
    return benchmark_leaks.remove_leaks(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats documents so that each source has its target weight, in random order."""
    return mixing.mix_sources(docs, mixing.source_rates(docs), copy=None)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Writes token files and returns the token ids they hold, one row per document."""
    folder = run_folder(spark, "training-tokens")
    token_files.write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), folder)
    return token_files.read_tokens(spark, folder)


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents below `root`; each stage's rows are stored."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
