"""Incremental ingestion of landed responses with restartable streams.

Flight responses and weather responses are read as file streams, and each
micro-batch goes through the same transforms as the batch ingestion. A response
that is landed again, in whatever file, is skipped: the names of all responses seen
are kept in a stored ledger, divided by the day of the call, of which a micro-batch
reads only its own days. So the streams themselves keep no state that could grow.

A micro-batch writes its rows, and then its part of the ledger, to folders named
after its epoch. Readers take the rows of epochs in the ledger, so they see a
micro-batch as a whole or not at all, and one that is replayed after a failure replaces
what it left. The sinks are separate from the batch landing folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightgauge import schemas, session
from flightgauge.functions import ISO_MICROS
from flightgauge.operators import ingest
from flightgauge.sources import read_table
from flightgauge.sources.tables import path_exists
from flightgauge.streaming.sources import parquet_stream, run_to_end, table_files

_JSON = {"ignoreNullFields": "false", "timestampFormat": ISO_MICROS}


def _day() -> Column:
    """The day of a call, as the ledger names it."""
    return F.to_date("fetched_at").cast("string").alias("day")


def unseen(responses: DataFrame, ledger: str, epoch: int) -> DataFrame:
    """The responses, one of each name, that no epoch before ``epoch`` has in the ``ledger``."""
    spark = responses.sparkSession
    once = responses.dropDuplicates(["object_name"])
    if not path_exists(spark, ledger):
        return once
    days = [r[0] for r in responses.select(_day()).distinct().collect()]
    seen = spark.read.schema("object_name string, epoch bigint, day string").parquet(ledger)
    return once.join(seen.where(F.col("day").isin(days) & (F.col("epoch") < epoch)), "object_name", "left_anti")


def _land(responses: DataFrame, source: str, work: str, parse: Callable[[DataFrame], DataFrame],
          transform: Callable[[DataFrame], dict[str, DataFrame]]) -> None:
    """Run the stream of ``responses`` to its end, landing the frames that ``transform`` names for each micro-batch.

    ``transform`` gets the new ones of the responses that ``parse`` gave.
    """
    ledger = f"{work}/ledger/{source}"
    parts = int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batch: DataFrame, epoch: int) -> None:
        # Every use of a micro-batch reads its files again, whole, so it is read and parsed once. What
        # parsing leaves is less than the bodies, which are neither shuffled nor kept.
        parsed = parse(batch).persist()
        new = unseen(parsed, ledger, epoch).persist()
        for name, rows in transform(new).items():
            # One file for each batch: its responses are spread over all tasks by now.
            (rows.repartition(parts, "batch_id").write.mode("overwrite").options(**_JSON).partitionBy("batch_id")
             .json(f"{work}/{name}/epoch={epoch}"))
        (new.select("object_name", _day()).repartition("day")
         .write.mode("overwrite").partitionBy("day").parquet(f"{ledger}/epoch={epoch}"))
        new.unpersist()
        parsed.unpersist()

    run_to_end(responses.writeStream.foreachBatch(write).trigger(availableNow=True)
               .option("checkpointLocation", f"{work}/checkpoints/{source}").start())


def run_ingest_stream(spark: SparkSession, flight_source: str, weather_source: str,
                      tracked: DataFrame, work: str, max_files_per_trigger: int | None = None) -> None:
    """Land flight rows, weather readings and weather rejects from new response files."""
    flights = parquet_stream(spark, flight_source, schemas.FLIGHT_RESPONSES, max_files_per_trigger)
    weather = parquet_stream(spark, weather_source, schemas.WEATHER_RESPONSES, max_files_per_trigger)

    def weather_parts(responses: DataFrame) -> dict[str, DataFrame]:
        readings, rejects = ingest.ingest_weather(responses, parsed=True)
        return {"weather": readings, "weather_rejects": rejects}

    def flight_parts(pages: DataFrame) -> dict[str, DataFrame]:
        return {"flights": ingest.ingest_flights(pages, tracked, parsed=True)}

    _land(weather, "weather", work, ingest.classify_weather, weather_parts)
    _land(flights, "flight", work, ingest.flight_page, flight_parts)


def read_streamed(spark: SparkSession, work: str, name: str, source: str, schema: str) -> DataFrame:
    """The rows landed under ``name`` by all micro-batches of a ``source`` that have ended."""
    ended = spark.read.schema("epoch bigint").parquet(f"{work}/ledger/{source}").distinct()
    rows = spark.read.options(timestampFormat=ISO_MICROS).schema(f"{schema}, epoch bigint").json(f"{work}/{name}")
    return rows.join(ended, "epoch", "left_semi").drop("epoch")


def landed_counts(spark: SparkSession, work: str) -> DataFrame:
    """Rows landed per source and batch."""
    flights = read_streamed(spark, work, "flights", "flight", schemas.LANDED_FLIGHTS)
    weather = read_streamed(spark, work, "weather", "weather", schemas.LANDED_WEATHER)
    return (flights.select(F.lit("flight").alias("source"), "batch_id")
            .unionByName(weather.select(F.lit("weather").alias("source"), "batch_id"))
            .groupBy("source", "batch_id").agg(F.count(F.lit(1)).alias("rows")))


def ingest_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                  work: str | None = None) -> DataFrame:
    """Ingest both response tables as streams; rows landed per source and batch."""
    work = work or session.work_area(spark, "ingest_stream")
    tracked = read_table(spark, folder, "tracked_airports")
    run_ingest_stream(spark, table_files(folder, "flight_responses"), table_files(folder, "weather_responses"),
                      tracked, work, max_files_per_trigger)
    return landed_counts(spark, work)


# Reference SQL (DuckDB): rows the batch ingestion lands per source and batch.
def _ingest_stream_sql() -> str:
    return (f"WITH f AS ({ingest.INGEST_FLIGHTS_SQL}), w AS ({ingest.INGEST_WEATHER_SQL})\n"
            "SELECT 'flight' AS source, batch_id, count(*) AS rows FROM f GROUP BY 2\n"
            "UNION ALL SELECT 'weather', batch_id, count(*) FROM w GROUP BY 2")


INGEST_STREAM_SQL = _ingest_stream_sql()
