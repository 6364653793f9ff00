"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that turns its share of the corpus into its
target share. A document's number of copies is a Poisson draw with that mean: the
distribution function is inverted at a uniform number hashed from the seed and doc_id,
so a rerun, or a retried task, draws the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.llm.text import stored, uniform


def source_rates(documents: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.7, epochs: float = 1.0) -> DataFrame:
    """source, share, target and rate: characters now, characters wanted, copies per document.

    Without `weights` a source's weight is its size raised to `exponent`, which lifts
    small sources and curbs large ones. With `weights`, sources that are not named get
    none. The mixture is `epochs` times as large as the corpus. Texts count one
    character at least, and a null source is a source of its own.
    """
    size = F.greatest(F.length(F.coalesce("text", F.lit(""))), F.lit(1)).cast("double")
    sizes = documents.select("source", size.alias("size")).groupBy("source").agg(F.sum("size").alias("size"))
    weight = F.pow("size", F.lit(exponent))
    if weights is not None:
        named = [F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(w))) for name, w in weights.items()]
        weight = F.coalesce(*named, F.lit(0.0))
    sizes = stored(sizes.withColumn("weight", weight), "source-sizes")
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    if total["size"] is not None and not total["weight"]:
        raise ValueError("no source of the corpus has a positive weight")
    target = F.col("weight") / F.lit(total["weight"])
    share = F.col("size") / F.lit(total["size"])
    return sizes.select("source", share.alias("share"), target.alias("target"), (target / share * epochs).alias("rate"))


def poisson_thresholds(rates: DataFrame) -> DataFrame:
    """source with `thresholds`: the chance of at most 0, 1, 2, ... copies, in order.

    Probabilities are summed from their logarithms, so large rates do not underflow; the
    tail left out is below one in 10^15.
    """
    rate, k = F.col("rate"), F.col("k")
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    upto = Window.partitionBy("source").orderBy("k")
    log_factorial = F.sum(F.when(k > 0, F.log(k)).otherwise(0.0)).over(upto)
    return (
        rates.filter(rate > 0)
        .select("source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
        .withColumn("p", F.exp(k * F.log(rate) - rate - log_factorial))
        .withColumn("upto", F.sum("p").over(upto))
        .groupBy("source")
        .agg(F.array_sort(F.collect_list("upto")).alias("thresholds"))
    )


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 17, copy: str | None = "copy") -> DataFrame:
    """The documents repeated by their source's rate, in random order.

    Columns of `documents` stay as they are. The copies are numbered from 1 in a column named
    by `copy`, which replaces one of that name; None adds no column.
    Rows repeated under one doc_id draw the same number of copies. Null texts are
    documents like any other; an empty table gives an empty mixture.
    """
    thresholds = stored(poisson_thresholds(rates), "source-rates").withColumnRenamed("source", "_source")
    copies = F.size(F.filter("thresholds", lambda upto: upto <= F.col("_draw")))
    drawn = (
        documents.select(F.struct("*").alias("_doc"), F.col("source").alias("_key"), uniform(F.lit(seed), F.col("doc_id")).alias("_draw"))
        .join(thresholds, F.col("_key").eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies)
        .filter("_copies > 0")
        .select("_doc", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    )
    place = F.xxhash64(F.lit(seed + 1), F.col("_doc.doc_id"), F.col("_copy"))
    return (
        drawn.withColumn("_place", place)
        .repartition("_place")
        .sortWithinPartitions("_place")
        .select(*[F.col("_doc").getField(name).alias(name) for name in documents.columns if name != copy], *([F.col("_copy").alias(copy)] if copy else []))
    )
