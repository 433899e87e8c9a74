"""Rows written as JSON lines to very many small folders of a disk.

Spark's writer makes such folders through Hadoop, which on a disk without Hadoop's native
library starts several programs for each file, only to set its permissions. Here Spark
clusters and formats the rows, and its tasks write the lines with plain file calls. The
folders are named as Spark's writer names them, so Spark reads them as partitions.

Each task also reads its files back, so whoever needs the written rows at once need not
have one process list all the folders first.
"""

from __future__ import annotations

import os
import re
import uuid

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What Spark escapes in the names of partition folders.
_ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as file calls take it, or None if it is not a full path on a disk."""
    if path.startswith("/"):
        try:
            default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
        except Exception:  # a Spark Connect session can't tell
            return None
        return path if default.startswith("file:") else None
    found = re.match(r"file:(?://)?(/[^/].*)", path)
    return found and found[1]


def write_folders(rows: DataFrame, path: str, partition_by: list[str], options: dict[str, str]) -> DataFrame:
    """Write ``rows``, clustered by ``partition_by``, as JSON lines to a folder for each of its values in the new folder ``path``.

    Returns ``partition_by`` and each ``line`` as it stands in the files. These are written
    when, and each time, the returned rows are computed. A file gets its name when it is
    whole, so a task that is tried again replaces what it left.
    """
    os.makedirs(path)
    line = F.to_json(F.struct(*[c for c in rows.columns if c not in partition_by]), options).cast("binary")

    # All this needs comes with it, so the tasks need not have this library.
    def write(batches):
        name = f"part-{TaskContext.get().partitionId():05d}.json"
        last, file, started = None, None, ""

        def folder_name(column, value):
            return f"{column}={_ESCAPED.sub(lambda c: f'%{ord(c[0]):02X}', value) if value else '__HIVE_DEFAULT_PARTITION__'}"

        def finish():
            file.close()
            whole = os.path.join(os.path.dirname(started), name)
            os.replace(started, whole)
            with open(whole, "rb") as written:
                for line in written:
                    back.append((*[value or None for value in last], line[:-1].decode()))

        def written_rows():
            columns = list(zip(*back, strict=True)) or [()] * (len(partition_by) + 1)
            back.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names=[*partition_by, "line"])

        back = []
        for batch in batches:
            for *values, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if values != last:
                    if file:
                        finish()
                    folder = os.path.join(path, *map(folder_name, partition_by, values))
                    os.makedirs(folder, exist_ok=True)
                    last, started = values, f"{folder}/.{uuid.uuid4().hex}"
                    file = open(started, "wb")
                file.write(text + b"\n")
            yield written_rows()
        if file:
            finish()
            yield written_rows()

    return (rows.sortWithinPartitions(*partition_by)
            .select(*[F.col(c).cast("string") for c in partition_by], line.alias("line"))
            .mapInArrow(write, ", ".join(f"`{c}` string" for c in [*partition_by, "line"])))
