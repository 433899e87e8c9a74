"""Running aggregates kept current from streams of raw rows.

No watermark is set: the jobs promise that no row is dropped for lateness,
so a late reading or flight still corrects the day, hour or KPI it belongs
to. The state is one row per key (airport-day, airport-hour, or one row for
the KPIs), and its size grows with the calendar, not with the row volume.
A deployment that accepts a lateness bound can pass ``watermark`` to let
Spark drop state for closed periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightgauge import schemas, session
from flightgauge.functions import delayed_flag, percentage, strict_double, utc_date
from flightgauge.operators.staging import exact_mean
from flightgauge.streaming.sources import (
    changelog_sink,
    latest_state,
    parquet_stream,
    run_to_end,
    table_files,
)

DAILY_KEYS = ["airport_iata", "weather_date"]
DAILY_VALUES = ["precipitation", "wind_speed", "temperature"]
KPI_VALUES = ["arrival_delayed_flights", "departure_delayed_flights", "total_flights",
              "arrival_delay_percentage", "departure_delay_percentage", "total_delay_percentage"]
HOURLY_KEYS = ["arrival_iata", "window_start"]
HOURLY_VALUES = ["flights", "avg_arrival_delay"]


def weather_daily_updates(readings: DataFrame, watermark: str | None = None) -> DataFrame:
    """Streaming daily means per airport and UTC date."""
    if watermark:
        readings = readings.withWatermark("timestamp", watermark)
    return (readings.groupBy("airport_iata", utc_date("timestamp").alias("weather_date"))
            .agg(*map(exact_mean, DAILY_VALUES)))


def delay_kpi_updates(flights: DataFrame) -> DataFrame:
    """Streaming headline KPIs over every flight row seen so far."""
    arr, dep = strict_double("arrival_delay"), strict_double("departure_delay")
    counts = flights.agg(F.count(delayed_flag(arr)).alias("arrival_delayed_flights"),
                         F.count(delayed_flag(dep)).alias("departure_delayed_flights"),
                         F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "arrival_delayed_flights", "departure_delayed_flights",
        F.col("rows").cast("double").alias("total_flights"),
        percentage("arrival_delayed_flights", "rows").alias("arrival_delay_percentage"),
        percentage("departure_delayed_flights", "rows").alias("departure_delay_percentage"),
        percentage(F.col("arrival_delayed_flights") + F.col("departure_delayed_flights"), "rows")
        .alias("total_delay_percentage"))


def hourly_arrival_updates(flights: DataFrame, watermark: str | None = None) -> DataFrame:
    """Streaming rows and mean arrival delay per arrival code and UTC hour window."""
    rows = flights.where(F.col("arrival_scheduled").isNotNull())
    if watermark:
        rows = rows.withWatermark("arrival_scheduled", watermark)
    return (rows.groupBy("arrival_iata", F.window("arrival_scheduled", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.avg(strict_double("arrival_delay")).alias("avg_arrival_delay"))
            .select("arrival_iata", F.col("w.start").alias("window_start"), *HOURLY_VALUES))


def run_updates(updates: DataFrame, sink: str, checkpoint: str) -> None:
    """Run an update-mode aggregate until its input is drained, logging changes to ``sink``."""
    query = (updates.writeStream.outputMode("update")
             .foreachBatch(changelog_sink(sink))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    run_to_end(query)


def maintain(spark: SparkSession, source: str, schema: str, build, work: str,
             max_files_per_trigger: int | None = None) -> str:
    """Process every file under ``source`` not yet seen by ``work``'s checkpoint.

    Re-running with the same ``work`` after more files land resumes where the
    previous run stopped; re-running with nothing new changes nothing.
    """
    stream = parquet_stream(spark, source, schema, max_files_per_trigger)
    run_updates(build(stream), f"{work}/changes", f"{work}/checkpoint")
    return work


def weather_daily_state(spark: SparkSession, work: str) -> DataFrame:
    """Current daily weather per airport from the stream's change log."""
    return latest_state(spark, f"{work}/changes", DAILY_KEYS, DAILY_VALUES)


def delay_kpi_state(spark: SparkSession, work: str) -> DataFrame:
    """Current headline KPIs from the stream's change log."""
    return latest_state(spark, f"{work}/changes", [], KPI_VALUES)


def hourly_arrival_state(spark: SparkSession, work: str) -> DataFrame:
    """Current hourly arrival delay per airport from the stream's change log."""
    return latest_state(spark, f"{work}/changes", HOURLY_KEYS, HOURLY_VALUES)


def stream_weather_daily(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                         work: str | None = None) -> DataFrame:
    """Daily weather per airport maintained from a stream of readings."""
    work = work or session.work_area(spark, "stream_weather_daily")
    maintain(spark, table_files(folder, "weather_raw"), schemas.WEATHER_RAW, weather_daily_updates,
             work, max_files_per_trigger)
    return weather_daily_state(spark, work)


def stream_delay_kpis(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                      work: str | None = None) -> DataFrame:
    """Headline delay KPIs maintained from a stream of flight rows."""
    work = work or session.work_area(spark, "stream_delay_kpis")
    maintain(spark, table_files(folder, "flights_raw"), schemas.FLIGHTS_RAW, delay_kpi_updates,
             work, max_files_per_trigger)
    return delay_kpi_state(spark, work)


def stream_hourly_arrival_delay(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                                work: str | None = None) -> DataFrame:
    """Hourly arrival delay per arrival airport maintained from a stream of flight rows."""
    work = work or session.work_area(spark, "stream_hourly_arrival_delay")
    maintain(spark, table_files(folder, "flights_raw"), schemas.FLIGHTS_RAW, hourly_arrival_updates,
             work, max_files_per_trigger)
    return hourly_arrival_state(spark, work)


# Reference SQL (DuckDB): the hourly result over the whole table.
STREAM_HOURLY_ARRIVAL_DELAY_SQL = """
SELECT arrival_iata, date_trunc('hour', timezone('UTC', arrival_scheduled)) AT TIME ZONE 'UTC' AS window_start,
       count(*) AS flights, avg(CAST(arrival_delay AS DOUBLE)) AS avg_arrival_delay
FROM flights_raw WHERE arrival_scheduled IS NOT NULL GROUP BY 1, 2
"""
