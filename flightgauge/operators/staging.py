"""Staging models: typed flights, raw weather, and daily weather per airport.

``stg_flights`` keeps every raw row and column and types the four text
columns the landing keeps as text. ``stg_weather_daily`` reduces readings to
one row per airport and UTC date; it is the only weather the flight models
join, which bounds the weather side of that join by airports x days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightgauge.functions import strict_double, strict_timestamp, utc_date

STG_FLIGHTS_COLUMNS = [
    "flight_number", "airline_icao", "flight_status", "arrival_actual", "arrival_scheduled",
    "departure_airport", "arrival_iata", "airline_name", "flight_date", "departure_delay",
    "departure_actual", "arrival_airport", "departure_scheduled", "arrival_delay",
    "departure_iata", "ingestion_timestamp",
]

STG_WEATHER_COLUMNS = [
    "precipitation", "weathercode", "airport_iata", "wind_speed", "temperature", "timestamp",
]

DAILY_WEATHER_COLUMNS = ["airport_iata", "weather_date", "precipitation", "wind_speed", "temperature"]

_TYPED = {
    "arrival_actual": strict_timestamp,
    "departure_actual": strict_timestamp,
    "arrival_delay": strict_double,
    "departure_delay": strict_double,
}


def stg_flights(flights_raw: DataFrame) -> DataFrame:
    """Raw flights with actual times as TIMESTAMP and delays as DOUBLE.

    Text that is neither NULL nor a valid value fails the job instead of
    silently becoming NULL.
    """
    return flights_raw.select(*[
        _TYPED[c](F.col(c)).alias(c) if c in _TYPED else F.col(c) for c in STG_FLIGHTS_COLUMNS
    ])


def stg_weather(weather_raw: DataFrame) -> DataFrame:
    """Raw weather readings passed through unchanged."""
    return weather_raw.select(*STG_WEATHER_COLUMNS)


def exact_mean(measure: str) -> Column:
    """Mean of a measure, summed exactly and rounded to 12 decimals.

    So neither row order nor the number of readings can tell equal means apart
    in their last bits, and weather with the same mean forms one group.
    """
    total = F.sum(F.col(measure).cast("decimal(30,18)")).cast("double")
    return F.round(total / F.nullif(F.count(measure), F.lit(0)), 12).alias(measure)


def stg_weather_daily(weather: DataFrame) -> DataFrame:
    """Mean precipitation, wind speed and temperature per airport and UTC date.

    Means ignore NULLs; repeated readings count each time. The aggregate is
    partial per task before the shuffle, so a busy airport sends one partial
    row per task and date rather than all its readings.
    """
    return (weather
            .groupBy("airport_iata", utc_date("timestamp").alias("weather_date"))
            .agg(*[exact_mean(c) for c in ("precipitation", "wind_speed", "temperature")])
            .select(*DAILY_WEATHER_COLUMNS))


# Reference SQL (DuckDB) for the staging models over the raw tables.
STG_FLIGHTS_SQL = """
SELECT flight_number, airline_icao, flight_status,
       CAST(arrival_actual AS TIMESTAMPTZ) AS arrival_actual, arrival_scheduled,
       departure_airport, arrival_iata, airline_name, flight_date,
       CAST(departure_delay AS DOUBLE) AS departure_delay,
       CAST(departure_actual AS TIMESTAMPTZ) AS departure_actual,
       arrival_airport, departure_scheduled,
       CAST(arrival_delay AS DOUBLE) AS arrival_delay,
       departure_iata, ingestion_timestamp
FROM flights_raw
"""

STG_WEATHER_SQL = """
SELECT precipitation, weathercode, airport_iata, wind_speed, temperature, "timestamp"
FROM weather_raw
"""

STG_WEATHER_DAILY_SQL = """
SELECT airport_iata,
       CAST(timezone('UTC', "timestamp") AS DATE) AS weather_date,
       round(CAST(SUM(CAST(precipitation AS DECIMAL(30, 18))) AS DOUBLE) / NULLIF(COUNT(precipitation), 0), 12) AS precipitation,
       round(CAST(SUM(CAST(wind_speed AS DECIMAL(30, 18))) AS DOUBLE) / NULLIF(COUNT(wind_speed), 0), 12) AS wind_speed,
       round(CAST(SUM(CAST(temperature AS DECIMAL(30, 18))) AS DOUBLE) / NULLIF(COUNT(temperature), 0), 12) AS temperature
FROM weather_raw
GROUP BY 1, 2
"""
