"""Flights with the forecast for their scheduled hour at both airports.

Daily means hide the weather that a flight met. Each accepted weather response lists a
forecast by hour; of all responses for an airport and hour, the latest one counts. The
forecasts are packed as one row per airport and day, so that years of them fit a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightgauge.functions import utc_date
from flightgauge.operators.enrich import bounded_broadcast
from flightgauge.operators.ingest import INGEST_WEATHER_SQL, classify_weather
from flightgauge.operators.staging import STG_FLIGHTS_SQL

HOURLY = ("struct<time: array<string>, temperature_2m: array<double>, precipitation: array<double>, "
          "weathercode: array<bigint>>")
_FLIGHT = ["airline_icao", "flight_number", "flight_date", "ingestion_timestamp"]
_MEASURES = ["temperature", "precipitation", "weathercode"]
#: Airport days up to which forecasts are broadcast: three values an hour, so at most about 70 MB.
BROADCAST_LIMIT_DAYS = 100_000


def hourly_forecasts(responses: DataFrame) -> DataFrame:
    """The latest forecast per airport and hour, from the accepted responses.

    Missing entries are NULL. If a response lists an hour twice, its first entry counts.
    """
    accepted = classify_weather(responses, hourly=F.try_variant_get("document", "$.hourly", HOURLY)).where("reason is null")
    # Of responses of the same time, the one with the greatest name is the latest.
    named = Window.partitionBy("airport_iata", "fetched_at").orderBy("object_name")
    hours = accepted.select("airport_iata", "fetched_at", "hourly", F.row_number().over(named).alias("turn")).select(
        "airport_iata", "fetched_at", "turn", "hourly", F.posexplode("hourly.time").alias("place", "time"))
    # The order as one number, since rows are only aggregated without sorting them if all that is kept has a fixed size.
    big = F.lit(10**9).cast("decimal(10,0)")
    order = (F.unix_micros("fetched_at").cast("decimal(18,0)") * F.lit(10**18).cast("decimal(19,0)")
             + F.col("turn").cast("decimal(10,0)") * big - F.col("place").cast("decimal(10,0)")).cast("decimal(38,0)")
    entry = [F.get(f"hourly.{name}", F.col("place")).alias(measure) for name, measure in
             zip(["temperature_2m", "precipitation", "weathercode"], _MEASURES, strict=True)]
    return (hours.select("airport_iata", F.col("time").try_cast("timestamp").alias("hour"), order.alias("order"), *entry)
            .where("hour is not null").groupBy("airport_iata", "hour")
            .agg(*[F.max_by(m, "order").alias(m) for m in _MEASURES]))


def forecast_days(forecasts: DataFrame) -> DataFrame:
    """One row per airport and day, with an array of 24 values for each measure."""
    entry = F.struct(F.hour("hour").alias("at"), F.struct(*_MEASURES).alias("entry"))
    days = (forecasts.where(F.col("hour") == F.date_trunc("hour", "hour")).groupBy("airport_iata", utc_date("hour").alias("day"))
            .agg(F.map_from_entries(F.collect_list(entry)).alias("hours")))
    whole = days.withColumn("hours", F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.try_element_at("hours", h)))
    return whole.select("airport_iata", "day", *[F.col(f"hours.{m}") for m in _MEASURES])


def flights_hourly_weather(stg_flights: DataFrame, days: DataFrame, day_rows: int | None = None,
                           broadcast_limit: int = BROADCAST_LIMIT_DAYS) -> DataFrame:
    """Every typed flight row with the forecast for the hour of its departure and its arrival.

    ``days`` are the forecasts as ``forecast_days`` packs them; ``day_rows`` is their counted
    size, which decides whether they are broadcast.
    """
    side = bounded_broadcast(days, day_rows, broadcast_limit)
    out, columns = stg_flights, list(_FLIGHT)
    for end in ("departure", "arrival"):
        there = side.select(F.col("airport_iata").alias(f"_{end}"), F.col("day").alias(f"_{end}_day"),
                            *[F.col(m).alias(f"_{end}_{m}") for m in _MEASURES])
        out = out.join(there, (F.col(f"{end}_iata") == F.col(f"_{end}"))
                       & (utc_date(f"{end}_scheduled") == F.col(f"_{end}_day")), "left")
        columns += [f"{end}_{c}" for c in ("iata", "scheduled", "delay")]
    return out.select(*columns, *[F.get(f"_{end}_{m}", F.hour(f"{end}_scheduled")).alias(f"{end}_{m}")
                                  for end in ("departure", "arrival") for m in _MEASURES])


# Reference SQL (DuckDB). The forecasts by hour of all accepted responses:
FORECAST_HOURS_SQL = f"""
ok AS (SELECT DISTINCT object_name, batch_id FROM ({INGEST_WEATHER_SQL})),
n AS (SELECT *, row_number() OVER () AS response FROM weather_responses SEMI JOIN ok USING (object_name, batch_id)),
r AS (SELECT response, airport_iata, fetched_at, object_name, body,
             unnest(range(json_array_length(body, '$.hourly.time')::BIGINT)) AS i FROM n),
h AS (SELECT response, airport_iata, fetched_at, object_name, i,
             CAST((body ->> ('$.hourly.time[' || i || ']')) || ':00+00' AS TIMESTAMPTZ) AS hour,
             CAST(body ->> ('$.hourly.temperature_2m[' || i || ']') AS DOUBLE) AS temperature,
             CAST(body ->> ('$.hourly.precipitation[' || i || ']') AS DOUBLE) AS precipitation,
             CAST(body ->> ('$.hourly.weathercode[' || i || ']') AS BIGINT) AS weathercode FROM r)
"""

FLIGHTS_HOURLY_WEATHER_SQL = f"""
WITH {FORECAST_HOURS_SQL},
w AS (SELECT * FROM h QUALIFY row_number() OVER (
        PARTITION BY airport_iata, hour ORDER BY fetched_at DESC, object_name DESC, i) = 1)
SELECT {", ".join("f." + c for c in _FLIGHT)}, f.departure_iata, f.departure_scheduled, f.departure_delay,
       f.arrival_iata, f.arrival_scheduled, f.arrival_delay,
       {", ".join(f"{t}.{m} AS {end}_{m}" for t, end in (("d", "departure"), ("a", "arrival")) for m in _MEASURES)}
FROM ({STG_FLIGHTS_SQL}) f
LEFT JOIN w d ON d.airport_iata = f.departure_iata AND d.hour = date_trunc('hour', f.departure_scheduled)
LEFT JOIN w a ON a.airport_iata = f.arrival_iata AND a.hour = date_trunc('hour', f.arrival_scheduled)
"""
