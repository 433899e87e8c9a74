"""Tables of one warehouse as unchanging day folders, and a log of which folders count.

A change writes the days it touches to new folders. Then one small file lists, for every
table and day, the folder that holds it: the next version. Until that file is there,
readers see all tables as they were, afterwards all as they are now, and never a mix.
A change that breaks off leaves the last version as it was and can be made again.

Earlier versions stay readable by number. Nothing is deleted; ``unused`` names the
folders that the newest versions no longer need. One change is made at a time: a
change that finds a newer version than it started from is refused.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightgauge.sources.tables import path_exists

_LOG = "table string, day string, path string, rows bigint, version bigint"


class Warehouse:
    """The tables in the folder ``root``, as the newest version (or ``version``) lists them."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.version = self._newest() if version is None else version
        #: For each table, the folder and the number of rows of each day.
        self.tables: dict[str, dict[str, tuple[str, int]]] = {}
        if self.version:
            # One line for each table and day.
            for line in self._log().where(F.col("version") == self.version).collect():
                if line["table"]:
                    self.tables.setdefault(line["table"], {})[line["day"]] = (line["path"], line["rows"])
            if version and not self.tables and self._log().where(F.col("version") == version).isEmpty():
                raise ValueError(f"{root} has no version {version}")

    def _log(self) -> DataFrame:
        return self.spark.read.schema(_LOG).parquet(f"{self.root}/versions")

    def _newest(self) -> int:
        if not path_exists(self.spark, f"{self.root}/versions"):
            return 0
        return self._log().agg(F.max("version")).first()[0] or 0

    def days(self, table: str) -> set[str]:
        """The days of a table that have rows."""
        return set(self.tables.get(table, {}))

    def rows(self, table: str, days: Iterable[str] | None = None) -> int:
        """The number of rows of a table, or of some of its days."""
        found = self.tables.get(table, {})
        return sum(rows for day, (_, rows) in found.items() if days is None or day in days)

    def read(self, table: str, schema: str, days: Iterable[str] | None = None) -> DataFrame:
        """A table, or some of its days; other days' files are not even listed."""
        found = self.tables.get(table, {})
        paths = [f"{self.root}/{path}" for day, (path, _) in sorted(found.items()) if days is None or day in days]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace(self, table: str, rows: DataFrame, day: Column, days: Iterable[str]) -> None:
        """Write ``rows`` in place of the given ``days`` of a table, as the next version will show them.

        ``day`` gives the day of a row, and no row may lie on another day. Rows may be
        computed from this warehouse.
        """
        path = f"data/{uuid.uuid4().hex}/{table}"
        (rows.withColumn("__day", day_name(day)).hint("rebalance", "__day")
         .write.mode("errorifexists").partitionBy("__day").parquet(f"{self.root}/{path}"))
        written = self.spark.read.schema("__day string").parquet(f"{self.root}/{path}")
        counts = {r["__day"]: r["count"] for r in written.groupBy("__day").count().collect()}
        if not counts.keys() <= set(days):
            raise ValueError(f"rows of {table} lie on days that the change does not name")
        kept = {d: entry for d, entry in self.tables.get(table, {}).items() if d not in set(days)}
        self.tables[table] = kept | {d: (f"{path}/__day={d}", n) for d, n in counts.items()}

    def commit(self) -> None:
        """Make what was replaced the next version, for all tables in one step."""
        if self._newest() != self.version:
            raise RuntimeError(f"{self.root} was changed by another run; start again from its newest version")
        version = self.version + 1
        # A commit that broke off may have left a folder without a list.
        while path_exists(self.spark, f"{self.root}/versions/version={version}"):
            version += 1
        lines = [(table, day, *entry) for table, days in self.tables.items() for day, entry in days.items()]
        log = self.spark.createDataFrame([("", "", "", 0), *lines], _LOG.removesuffix(", version bigint"))
        log.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/versions/version={version}")
        self.version = version

    def unused(self, keep: int = 1) -> list[str]:
        """Data folders that earlier versions list but none of the newest ``keep``: safe to remove by hand."""
        kept = self._log().where(F.col("version") > self.version - keep).select("path")
        old = self._log().select("path").distinct().join(kept, "path", "left_anti")
        return sorted(f"{self.root}/{r['path']}" for r in old.collect())


def day_name(day: Column) -> Column:
    """A day as the warehouse names it: the date, or ``none`` for null."""
    return F.coalesce(day.cast("string"), F.lit("none"))


def days_of(rows: DataFrame, day: Column) -> set[str]:
    """The distinct days of ``rows``, a set bounded by the calendar."""
    return {r[0] for r in rows.select(day_name(day)).distinct().collect()}
