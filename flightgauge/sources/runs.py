"""Folders that grow run by run, where the newest run of a batch counts.

A run first writes its rows to a folder of its own, ``rows/run=<n>``, and then, as one
small file, the list of its batches, ``batches/run=<n>``. Readers take every batch from
the newest run that lists it. So a batch given again replaces all its earlier rows,
also where it now has none; a run that breaks off has no list and is as good as
none; and no reader ever finds a batch half written. Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightgauge.sources.tables import path_exists


def newest_runs(spark: SparkSession, root: str) -> DataFrame:
    """The newest run that lists each batch: ``batch_id`` and ``run``."""
    if not path_exists(spark, f"{root}/batches"):
        return spark.createDataFrame([], "batch_id string, run bigint")
    listed = spark.read.schema("batch_id string, run bigint").parquet(f"{root}/batches")
    return listed.groupBy("batch_id").agg(F.max("run").alias("run"))


def start_run(spark: SparkSession, root: str) -> int:
    """The number of a new run in ``root``."""
    run = (newest_runs(spark, root).agg(F.max("run")).first()[0] or 0) + 1
    # A run that broke off may have left rows under this number, without a list of batches.
    while path_exists(spark, f"{root}/rows/run={run}"):
        run += 1
    return run


def end_run(batches: DataFrame, root: str, run: int) -> None:
    """Make the rows of a run count for its ``batches`` (``batch_id``)."""
    batches.select("batch_id").distinct().coalesce(1).write.mode("errorifexists").parquet(f"{root}/batches/run={run}")


def rows_that_count(rows: DataFrame, root: str) -> DataFrame:
    """The ``rows`` (with ``batch_id`` and ``run``) whose run is the newest of their batch."""
    return rows.join(newest_runs(rows.sparkSession, root), ["batch_id", "run"], "left_semi").drop("run")
