"""How well landed forecasts met the temperatures observed later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightgauge.operators.enrich import BROADCAST_LIMIT_ROWS, bounded_broadcast
from flightgauge.operators.hourly_weather import FORECAST_HOURS_SQL
from flightgauge.operators.ingest import classify_weather

_HOURLY = "struct<time: array<string>, temperature_2m: array<double>>"


def observed_hours(readings: DataFrame) -> DataFrame:
    """Mean ``observed`` temperature per airport and hour that has any."""
    return (readings.where("temperature is not null and airport_iata is not null")
            .groupBy("airport_iata", F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.avg("temperature").alias("observed")))


def temperature_forecasts(responses: DataFrame) -> DataFrame:
    """``airport_iata``, ``fetched_at``, ``hour`` and ``forecast`` for every later hour of every accepted response.

    If a response lists an hour twice, its first entry counts.
    """
    accepted = classify_weather(responses, hourly=F.try_variant_get("document", "$.hourly", _HOURLY)).where("reason is null")
    hours = accepted.withColumn("hours", F.transform("hourly.time", lambda t: t.try_cast("timestamp")))
    entries = F.transform("hours", lambda hour, i: F.struct(
        hour.alias("hour"), F.get("hourly.temperature_2m", i).alias("forecast"),
        (F.array_position("hours", hour) == i + 1).alias("first")))
    wanted = F.filter(entries, lambda e: e["first"] & (e["hour"] > F.col("fetched_at")) & e["forecast"].isNotNull())
    return hours.select("airport_iata", "fetched_at", F.inline(wanted)).drop("first")


def forecast_accuracy(forecasts: DataFrame, observed: DataFrame, observed_rows: int | None = None,
                      broadcast_limit: int = BROADCAST_LIMIT_ROWS) -> DataFrame:
    """Forecast and observed temperature per airport and whole days between forecast and hour.

    ``observed_rows`` is the counted size of ``observed``, which decides whether it is broadcast.
    """
    pairs = forecasts.join(bounded_broadcast(observed, observed_rows, broadcast_limit), ["airport_iata", "hour"])
    ahead = F.unix_micros("hour") - F.unix_micros("fetched_at")
    return pairs.groupBy("airport_iata", F.floor(ahead / 86_400_000_000).cast("int").alias("lead_days")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("forecast").alias("mean_forecast"), F.avg("observed").alias("mean_observed"),
        F.avg(F.abs(F.col("forecast") - F.col("observed"))).alias("mean_absolute_error"))


# Reference SQL (DuckDB).
FORECAST_ACCURACY_SQL = f"""
WITH {FORECAST_HOURS_SQL},
f AS (SELECT * FROM h WHERE true QUALIFY row_number() OVER (PARTITION BY response, hour ORDER BY i) = 1),
o AS (SELECT airport_iata, date_trunc('hour', "timestamp") AS hour, avg(temperature) AS observed
      FROM weather_raw WHERE temperature IS NOT NULL GROUP BY 1, 2)
SELECT airport_iata, CAST(floor((epoch_us(hour) - epoch_us(fetched_at)) / 86400000000) AS INTEGER) AS lead_days,
       count(*) AS pairs, avg(temperature) AS mean_forecast, avg(observed) AS mean_observed,
       avg(abs(temperature - observed)) AS mean_absolute_error
FROM f JOIN o USING (airport_iata, hour) WHERE hour > fetched_at AND temperature IS NOT NULL GROUP BY 1, 2
"""
