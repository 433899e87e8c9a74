"""Landed rows compacted: one dataset per source, divided by day, in few files.

Each run adds the rows of the batches it was given (see ``runs``), after checking
them against the landed rows. So a batch landed again replaces its earlier rows, and
the cost of a run follows its own batches. The landing folders are only read, and may
go once a run has ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightgauge.functions import utc_date
from flightgauge.sources.runs import end_run, rows_that_count, start_run


def _digest(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per batch the number of rows and the sum of their hashes: equal for equal rows in any order."""
    return rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("hashes"))


def compact_batches(landed: DataFrame, batches: DataFrame, root: str, time: str) -> None:
    """Add the ``landed`` rows of ``batches`` (``batch_id``) to the dataset in ``root``; ``time`` gives a row's day."""
    spark = landed.sparkSession
    run = start_run(spark, root)
    path = f"{root}/rows/run={run}"
    (landed.withColumn("day", utc_date(time)).hint("rebalance", "day")
     .write.mode("errorifexists").partitionBy("day").parquet(path))
    copy = spark.read.schema(landed.schema).parquet(path)
    if not _digest(landed, landed.columns).exceptAll(_digest(copy, landed.columns)).isEmpty():
        raise RuntimeError(f"the compacted rows in {path} differ from the landed ones")
    end_run(batches, root, run)


def read_compacted(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All compacted rows with the landed columns of ``schema`` and their ``day``."""
    rows = spark.read.schema(f"{schema}, day date, run bigint").parquet(f"{root}/rows")
    return rows_that_count(rows, root)
