"""Landing folders: JSON lines written per batch and read back with a schema.

Each batch of accepted rows lands in its own ``batch_id=<id>`` folder (airport
folders below it for weather), within the folder of its run. A rerun of a batch
replaces its rows in one step, when all are written (see ``runs``); until then, and if
the rerun fails, readers find the earlier ones. No other batch is touched. Null fields
are written as ``null`` and times keep their microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightgauge import schemas, session
from flightgauge.functions import ISO_MICROS
from flightgauge.sources.folders import local_path, write_folders
from flightgauge.sources.runs import end_run, rows_that_count, start_run

_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": ISO_MICROS}
_READ_OPTIONS = {"timestampFormat": ISO_MICROS, "mode": "FAILFAST"}


def land(rows: DataFrame, batches: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Land the ``rows`` of ``batches`` (``batch_id``) in ``path``; returns them, read from their files."""
    spark = rows.sparkSession
    run = start_run(spark, path)
    # Cluster rows by folder first: each folder (one poll, or one airport's
    # reading of one run, so always small) is written by one task as one file,
    # and the tasks write their folders in parallel.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clustered, folder = rows.repartition(parts, *partition_by), f"{path}/rows/run={run}"
    schema = {f.name: f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema}
    session.checkpoint_root(spark)
    if local := local_path(spark, folder):
        lines = write_folders(clustered, local, partition_by, _JSON_OPTIONS)
        fields = ", ".join(field for name, field in schema.items() if name not in partition_by)
        landed = lines.select(*partition_by, F.from_json("line", fields, _READ_OPTIONS).alias("row")).select(
            *[F.col(c) if c in partition_by else F.col("row")[c].alias(c) for c in rows.columns]).checkpoint()
    else:
        clustered.write.mode("errorifexists").options(**_JSON_OPTIONS).partitionBy(*partition_by).json(folder)
        # Kept together, as small files are slow to open again for each use.
        landed = read_json_lines(spark, folder, ", ".join(schema.values())).select(*rows.columns).coalesce(parts).checkpoint()
    end_run(batches, path, run)
    return landed


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON lines under ``path`` with a declared schema; malformed lines fail the read."""
    return (spark.read.schema(schema)
            .options(**_READ_OPTIONS)
            .json(path))


def read_landed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that count of all batches landed in ``path``, with the columns of ``schema``."""
    rows = read_json_lines(spark, f"{path}/rows", f"{schema}, run bigint")
    return rows_that_count(rows, path).select(*StructType.fromDDL(schema).names)


def write_landed_flights(rows: DataFrame, batches: DataFrame, path: str) -> DataFrame:
    """Land kept flight rows, one folder per ``batch_id``."""
    return land(rows.select(*StructType.fromDDL(schemas.LANDED_FLIGHTS).names), batches, path, ["batch_id"])


def write_landed_weather(rows: DataFrame, batches: DataFrame, path: str) -> DataFrame:
    """Land accepted weather rows, one folder per ``batch_id`` and airport."""
    return land(rows, batches, path, ["batch_id", "airport_iata"])


def write_rejects(rows: DataFrame, batches: DataFrame, path: str) -> DataFrame:
    """Land set-aside responses (with their reason or status), one folder per batch."""
    return land(rows, batches, path, ["batch_id"])


def read_landed_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read landed flight rows with the declared schema (batch folders included)."""
    return read_landed(spark, path, schemas.LANDED_FLIGHTS)


def read_landed_weather(spark: SparkSession, path: str) -> DataFrame:
    """Read landed weather rows with the declared schema."""
    return read_landed(spark, path, schemas.LANDED_WEATHER)


def read_flight_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed flight-API responses (one row per call) with the declared schema."""
    return _read_responses(spark, path, schemas.FLIGHT_RESPONSES, fmt)


def read_weather_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed weather-API responses (one row per call) with the declared schema."""
    return _read_responses(spark, path, schemas.WEATHER_RESPONSES, fmt)


def _read_responses(spark: SparkSession, path: str, schema: str, fmt: str) -> DataFrame:
    if fmt == "json":
        return read_json_lines(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)
