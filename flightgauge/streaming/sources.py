"""Stream sources and the change-log sink shared by the streaming jobs.

Sources read parquet or JSON files as they appear, oldest first, optionally a
bounded number of files per micro-batch.

Running aggregates are written in update mode through :func:`changelog_sink`:
each micro-batch's changed rows land in a folder named after the batch's
epoch, overwritten if the epoch is replayed after a failure, so a restart
never counts twice. :func:`latest_state` reads the current value of every key
back as the newest epoch's row for that key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_files(folder: str, name: str) -> str:
    """A file-stream path that matches exactly the table file ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def parquet_stream(spark: SparkSession, path: str, schema: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of rows from parquet files under ``path``, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def changelog_sink(path: str):
    """foreachBatch writer: the batch's changed rows go to ``<path>/epoch=<id>``.

    Only a replayed epoch's own folder is ever replaced, which is what makes
    a replay after a failure idempotent.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}"))

    return write


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def _newest_snapshot(spark: SparkSession, path: str) -> int | None:
    """Epoch of the newest snapshot of a change log, if one was taken."""
    root = _snapshots(path)
    try:
        return spark.read.parquet(root).agg(F.max("epoch")).first()[0]
    except AnalysisException:
        return None


def _log_since_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest snapshot plus the epochs written after it (older epochs are pruned)."""
    log = spark.read.parquet(path)
    taken = _newest_snapshot(spark, path)
    if taken is None:
        return log
    snapshot = spark.read.parquet(_snapshots(path)).where(F.col("epoch") == taken)
    return snapshot.unionByName(log.where(F.col("epoch") > taken))


def compact_changelog(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> int | None:
    """Write the current state as a snapshot at the newest epoch; returns that epoch.

    Nothing is deleted: later reads start from the newest snapshot and prune
    the epochs before it by their folder, so read cost follows the state and
    the recent changes rather than the whole history.
    """
    newest = spark.read.parquet(path).agg(F.max("epoch")).first()[0]
    if newest is None or newest == _newest_snapshot(spark, path):
        return newest
    state = latest_state(spark, path, keys, values).withColumn("epoch", F.lit(newest).cast("long"))
    state.write.mode("errorifexists").parquet(f"{_snapshots(path)}/epoch={newest}")
    return newest


def latest_state(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current rows of a change log: per key, the values written by the newest epoch."""
    log = _log_since_snapshot(spark, path)
    if not keys:
        newest = log.agg(F.max_by(F.struct(*values), "epoch").alias("v"))
        return newest.where(F.col("v").isNotNull()).select("v.*")
    return (log.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), "epoch").alias("v"))
            .select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]))


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to drain its input, surfacing failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
