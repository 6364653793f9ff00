"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.session import run_folder
from cloudspend.sources.landed import table_path

WHITE_SPACE = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A corpus table below `root`, in any storage that Spark can read."""
    return spark.read.parquet(table_path(root, name))


def split_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; no words for blank text, null for null."""
    return F.array_remove(F.split(F.btrim(text, F.lit(" \t\n\x0b\f\r")), f"[{WHITE_SPACE}]+"), "")


def _joined_runs(runs: Column, step: int) -> Column:
    later = F.slice(runs, F.lit(step + 1), F.greatest(F.size(runs) - step, F.lit(0)))
    return F.zip_with(runs, later, lambda run, following: F.xxhash64(run, following))


def with_window_hashes(df: DataFrame, tokens: str, name: str, doublings: int = 3) -> DataFrame:
    """Adds `name`: the 64-bit hash of every run of 2**doublings consecutive tokens, in order.

    Runs of two are hashed first, then pairs of adjacent runs, so a run costs one hash
    per doubling instead of one per token. Fewer tokens than a run give an empty array.
    """
    df = df.withColumn(name, F.transform(tokens, lambda token: F.xxhash64(token)))
    for k in range(doublings):
        df = df.withColumn(name, _joined_runs(F.col(name), 2**k))
    return df.withColumn(name, F.slice(name, F.lit(1), F.greatest(F.size(name) - (2**doublings - 1), F.lit(0))))


def uniform(*key: Column) -> Column:
    """A number in [0, 1) hashed from the key columns."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53))


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written to the cluster's shared folder and read back.

    This cuts the lineage in a way that survives lost executors, and gives the planner the
    true size of the rows, so that it broadcasts them only where they are small.
    """
    folder = run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_shingles(df: DataFrame, words: str, name: str) -> DataFrame:
    """Adds `name`: the 64-bit hash of every run of five consecutive words, in order."""
    df = with_window_hashes(df, words, name, doublings=2)
    fifth = F.slice(words, F.lit(5), F.greatest(F.size(words) - 4, F.lit(0)))
    following = lambda run, word: F.when(run.isNotNull() & word.isNotNull(), F.xxhash64(run, word))
    return df.withColumn(name, F.filter(F.zip_with(name, fifth, following), lambda run: run.isNotNull()))


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, also where `body` uses it for each element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def numbered(items: str, number: str, item: str) -> Column:
    """One row per element of the array column `items`, which must not be empty.

    The outer form keeps the planner from testing `items` in a filter at the scan, where
    everything that `items` is made of would be computed once more for each element.
    """
    return F.posexplode_outer(items).alias(number, item)
