"""Account identity groups: AWS account ids linked through shared display names.

The consolidated report keys AWS spend by account name, so two ids that share a
name (directly or through a chain of names) are one identity there. The ids and
names form a bipartite graph; its connected components are found by min-label
propagation, each round a pair of joins and aggregations over the edge list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.session import shared_dir


def identity_pairs(items: DataFrame, accounts: DataFrame) -> DataFrame:
    """(account_id, name) edges from line items and the cost account list, both non-null."""
    a = items.select(F.col("linked_account_id").alias("account_id"), F.col("linked_account_name").alias("name"))
    b = accounts.select("account_id", "name")
    return a.unionByName(b).filter(F.col("account_id").isNotNull() & F.col("name").isNotNull()).distinct()


def account_identity_groups(pairs: DataFrame) -> DataFrame:
    """One row per id: the smallest id of its component and the component's id and name counts.

    Labels only ever decrease, so the loop ends when a round changes none. Each round
    moves labels one id along the names, then lets every id take its label's label, so
    the number of rounds grows with the logarithm of the longest id-name chain rather
    than its length. Each round's labels are written to the shared checkpoint folder,
    which keeps the plan short and survives executor loss.
    """
    spark = pairs.sparkSession
    shared_dir(spark)
    edges = pairs.select("account_id", "name").distinct().checkpoint()
    labels = edges.select("account_id").distinct().withColumn("label", F.col("account_id")).checkpoint()
    while True:
        by_name = edges.join(labels, "account_id").groupBy("name").agg(F.min("label").alias("label"))
        stepped = edges.join(by_name, "name").groupBy("account_id").agg(F.min("label").alias("label"))
        # Pointer jumping: a label is an id of the same component, so taking its own label
        # as well keeps it in the component and halves the chains left to walk.
        parents = stepped.select(F.col("account_id").alias("label"), F.col("label").alias("_parent"))
        updated = (
            stepped.join(parents, "label", "left")
            .select("account_id", F.least("label", F.coalesce("_parent", "label")).alias("label"))
            .checkpoint()
        )
        changed = (
            updated.join(labels.withColumnRenamed("label", "_old"), "account_id")
            .filter(F.col("label") < F.col("_old"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            break
    name_labels = edges.join(labels, "account_id").select("name", "label").distinct()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_ids"))
    names = name_labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_names"))
    return (
        labels.join(sizes, "label")
        .join(names, "label")
        .select("account_id", F.col("label").alias("group_id"), "group_ids", "group_names")
    )
