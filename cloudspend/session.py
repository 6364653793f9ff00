"""The shared folder that jobs keep tables and intermediate results in."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    Jobs that write tables or cut lineage keep their data below it. It must be set
    on the session; the jobs never fall back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/cloudspend/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, partitions: tuple[str, ...] = ()) -> DataFrame:
    """`df` written to a new folder below the shared folder and read back.

    This cuts the lineage in a way that survives lost executors, and gives the planner the
    true size of the rows.
    """
    folder = run_folder(df.sparkSession, label)
    df.write.partitionBy(*partitions).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
