"""The enriched flight table: each flight row with daily weather at both ends.

Departure weather matches the departure code and the flight date; arrival
weather matches the arrival code and the UTC date of the scheduled arrival.
Both are left joins against daily weather, which is unique on its key, so the
row count of the flights never changes.

Scale: daily weather has one row per airport and day, a size that grows with
the calendar and the airport list, not with flight volume. When its row count
is known to be under ``broadcast_limit`` it is broadcast, and both joins reuse
the same broadcast; otherwise the join is left to Spark, which shuffles and
sort-merges, and adaptive execution splits a hub airport's skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightgauge.functions import delayed_flag, utc_date, zero_if_null
from flightgauge.operators.staging import STG_WEATHER_DAILY_SQL, STG_FLIGHTS_SQL

# Daily-weather rows up to which the weather side is broadcast: about 50 bytes a
# row, so at most about 25 MB per executor (decades of days for thousands of airports).
BROADCAST_LIMIT_ROWS = 500_000

FLIGHTS_INTER_COLUMNS = [
    "flight_number", "flight_status", "flight_date", "airline_icao", "airline_name",
    "departure_scheduled", "departure_actual", "departure_delay", "departure_iata",
    "departure_airport",
    "arrival_scheduled", "arrival_actual", "arrival_delay", "arrival_iata", "arrival_airport",
    "departure_precipitation", "departure_airport_iata", "departure_wind_speed",
    "departure_temperature",
    "arrival_precipitation", "arrival_airport_iata", "arrival_wind_speed", "arrival_temperature",
]


def bounded_broadcast(df: DataFrame, rows: int | None, limit: int) -> DataFrame:
    """Mark ``df`` for broadcast only when its counted size is within ``limit`` rows."""
    if rows is not None and rows <= limit:
        return F.broadcast(df)
    return df


def _weather_side(daily: DataFrame, prefix: str) -> DataFrame:
    return daily.select(
        F.col("airport_iata").alias(f"{prefix}_airport_iata"),
        F.col("weather_date").alias(f"{prefix}_weather_date"),
        F.col("precipitation").alias(f"{prefix}_precipitation"),
        F.col("wind_speed").alias(f"{prefix}_wind_speed"),
        F.col("temperature").alias(f"{prefix}_temperature"),
    )


def join_departure_weather(flights: DataFrame, daily: DataFrame) -> DataFrame:
    """Left join on departure code = airport and flight date = weather date."""
    dep = _weather_side(daily, "departure")
    return flights.join(
        dep,
        (flights["departure_iata"] == dep["departure_airport_iata"])
        & (flights["flight_date"] == dep["departure_weather_date"]),
        "left",
    )


def join_arrival_weather(flights: DataFrame, daily: DataFrame) -> DataFrame:
    """Left join on arrival code = airport and UTC date of scheduled arrival = weather date."""
    arr = _weather_side(daily, "arrival")
    return flights.join(
        arr,
        (flights["arrival_iata"] == arr["arrival_airport_iata"])
        & (utc_date(flights["arrival_scheduled"]) == arr["arrival_weather_date"]),
        "left",
    )


def flights_inter(stg_flights: DataFrame, daily: DataFrame, daily_rows: int | None = None,
                  broadcast_limit: int = BROADCAST_LIMIT_ROWS, keep: list[str] | None = None) -> DataFrame:
    """Typed flights with departure and arrival daily weather; one row per flight row.

    ``daily_rows`` is the counted size of ``daily`` when the caller knows it
    (for instance after storing it); it decides whether to broadcast. ``keep``
    names further columns of the flights to pass on.
    """
    side = bounded_broadcast(daily, daily_rows, broadcast_limit)
    joined = join_arrival_weather(join_departure_weather(stg_flights, side), side)
    return joined.select(*FLIGHTS_INTER_COLUMNS, *(keep or []))


def delays_by_day(stg_flights: DataFrame, daily: DataFrame, side: str) -> DataFrame:
    """Flights summed per airport and day of one end, with the daily weather there.

    ``side`` is ``departure`` or ``arrival``; days are those of the weather joins
    above. ``flights`` counts rows, ``arrival_delay`` and ``departure_delay`` add up
    minutes (NULL as 0), ``arrival_delayed`` counts late arrivals. Flights are
    summed before the join, so single flight rows are never shuffled.
    """
    day = F.col("flight_date") if side == "departure" else utc_date("arrival_scheduled")
    sums = stg_flights.groupBy(f"{side}_iata", day.alias(f"{side}_date")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(zero_if_null("arrival_delay")).alias("arrival_delay"),
        F.sum(zero_if_null("departure_delay")).alias("departure_delay"),
        F.count(delayed_flag("arrival_delay")).alias("arrival_delayed"),
    )
    return weather_of_days(sums, daily, side)


def weather_of_days(sums: DataFrame, daily: DataFrame, side: str) -> DataFrame:
    """Flights summed by airport and day of one end, with the daily weather there."""
    weather = _weather_side(daily, side)
    return sums.join(weather, (sums[f"{side}_iata"] == weather[f"{side}_airport_iata"])
                     & (sums[f"{side}_date"] == weather[f"{side}_weather_date"]), "left")


# Reference SQL (DuckDB): the enriched flight table over the raw tables.
FLIGHTS_INTER_SQL = f"""
WITH stg_flights AS ({STG_FLIGHTS_SQL}),
daily AS ({STG_WEATHER_DAILY_SQL})
SELECT f.flight_number, f.flight_status, f.flight_date, f.airline_icao, f.airline_name,
       f.departure_scheduled, f.departure_actual, f.departure_delay, f.departure_iata,
       f.departure_airport,
       f.arrival_scheduled, f.arrival_actual, f.arrival_delay, f.arrival_iata, f.arrival_airport,
       d.precipitation AS departure_precipitation, d.airport_iata AS departure_airport_iata,
       d.wind_speed AS departure_wind_speed, d.temperature AS departure_temperature,
       a.precipitation AS arrival_precipitation, a.airport_iata AS arrival_airport_iata,
       a.wind_speed AS arrival_wind_speed, a.temperature AS arrival_temperature
FROM stg_flights f
LEFT JOIN daily d ON f.departure_iata = d.airport_iata AND f.flight_date = d.weather_date
LEFT JOIN daily a ON f.arrival_iata = a.airport_iata
     AND CAST(timezone('UTC', f.arrival_scheduled) AS DATE) = a.weather_date
"""
