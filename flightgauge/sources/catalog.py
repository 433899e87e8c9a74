"""Catalog publication: stored tables that are swapped atomically, and views.

A stored model is written in full to a new folder, then the catalog entry is
pointed at it in one metadata operation. A reader that resolves the table
name sees either the previous folder or the new one, never a half-written
mix, and a failed build leaves the previous table in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a lazy model to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def _table_exists(spark: SparkSession, name: str) -> bool:
    """Whether a catalog table (not a temporary view) called ``name`` exists."""
    current = spark.catalog.currentDatabase()
    return any(t.name == name and not t.isTemporary for t in spark.catalog.listTables(current))


def _full_name(spark: SparkSession, name: str) -> str:
    """The name with catalog and database, since the short one may be a temporary view's."""
    return f"`{spark.catalog.currentCatalog()}`.`{spark.catalog.currentDatabase()}`.`{name}`"


def store_table(df: DataFrame, name: str, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` under ``root`` and swap it in.

    Returns the stored version, read from its own folder (a temporary view
    of the same name, if the caller has one, is left alone).
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{name}/v_{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    if _table_exists(spark, name):
        full = _full_name(spark, name)
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {full}")
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.read.format("parquet").load(path)
