"""Parquet tables of one data folder.

A folder holds one ``<name>.parquet`` per table. Reads are lazy, so the
columns and filters a job uses are what reaches the parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from flightgauge import session


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the storage that Spark reads it from."""
    try:
        spark.read.text(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Named access to the tables of one folder: ``Tables(spark, path).flights_raw``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = session.configure(spark)
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
