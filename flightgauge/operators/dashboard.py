"""Dashboard series and charts, read from the marts.

The weather page regroups the arrival weather mart by one measure at a time,
taking the unweighted mean of the mart rows' averages. The overview page
shows the top of the airline and airport marts and the peak hour.

Charts rank by the average rounded to ``TIE_DIGITS`` decimals, so averages
that differ only by floating-point noise tie and fall back to the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightgauge.operators.marts import (
    MART_ARRIVAL_DELAY_DATE_SQL,
    MART_ARRIVAL_WEATHER_IMPACT_SQL,
    MART_DELAY_BY_AIRLINE_SQL,
    MART_DELAY_BY_AIRPORT_SQL,
)

TIE_DIGITS = 9


def regroup_by(impact: DataFrame, measure: str) -> DataFrame:
    """Unweighted mean of the mart's ``avg_arrival_delay`` per value of ``measure``."""
    return impact.groupBy(measure).agg(F.avg("avg_arrival_delay").alias("avg_arrival_delay"))


def delay_by_precipitation(impact: DataFrame) -> DataFrame:
    """Dashboard series: arrival delay per daily arrival precipitation, from the weather mart."""
    return regroup_by(impact, "arrival_precipitation")


def delay_by_temperature(impact: DataFrame) -> DataFrame:
    """Dashboard series: arrival delay per daily arrival temperature, from the weather mart."""
    return regroup_by(impact, "arrival_temperature")


def delay_by_wind_speed(impact: DataFrame) -> DataFrame:
    """Dashboard series: arrival delay per daily arrival wind speed, from the weather mart."""
    return regroup_by(impact, "arrival_wind_speed")


def _ranking(metric: str, keys: list[str]):
    return [F.desc_nulls_last(F.round(metric, TIE_DIGITS))] + [F.asc_nulls_last(k) for k in keys]


def top_n(mart: DataFrame, metric: str, keys: list[str], n: int) -> DataFrame:
    """The first ``n`` rows by ``metric`` descending, with their 1-based rank.

    The limit runs first (a bounded top-k per task, then a merge of at most
    ``n`` rows per task), so the ranking window only ever sees ``n`` rows.
    """
    order = _ranking(metric, keys)
    top = mart.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *keys, *[c for c in mart.columns if c not in keys])


def top_delayed_airlines(mart: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` airlines with the highest average arrival delay."""
    return top_n(mart, "avg_arrival_delay", ["airline_icao", "airline_name"], n)


def top_delayed_airports(mart: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` arrival airports with the highest average arrival delay."""
    return top_n(mart, "avg_arrival_delay", ["iata", "airport"], n)


def most_delayed_hour(hourly: DataFrame) -> DataFrame:
    """The hour with the greatest average arrival delay; hours without one never win."""
    return (hourly.where(F.col("avg_arrival_delay").isNotNull())
            .orderBy(*_ranking("avg_arrival_delay", ["arrival_hour"]))
            .limit(1))


# Reference SQL (DuckDB).
def _regroup_sql(measure: str) -> str:
    return (f"WITH impact AS ({MART_ARRIVAL_WEATHER_IMPACT_SQL})\n"
            f"SELECT {measure}, avg(avg_arrival_delay) AS avg_arrival_delay "
            f"FROM impact GROUP BY 1")


DELAY_BY_PRECIPITATION_SQL = _regroup_sql("arrival_precipitation")
DELAY_BY_TEMPERATURE_SQL = _regroup_sql("arrival_temperature")
DELAY_BY_WIND_SPEED_SQL = _regroup_sql("arrival_wind_speed")

TOP_DELAYED_AIRLINES_SQL = f"""
WITH mart AS ({MART_DELAY_BY_AIRLINE_SQL})
SELECT CAST(row_number() OVER (ORDER BY round(avg_arrival_delay, {TIE_DIGITS}) DESC NULLS LAST,
              airline_icao ASC NULLS LAST, airline_name ASC NULLS LAST) AS INTEGER) AS rank,
       airline_icao, airline_name, avg_arrival_delay, avg_departure_delay
FROM mart ORDER BY rank LIMIT 20
"""

TOP_DELAYED_AIRPORTS_SQL = f"""
WITH mart AS ({MART_DELAY_BY_AIRPORT_SQL})
SELECT CAST(row_number() OVER (ORDER BY round(avg_arrival_delay, {TIE_DIGITS}) DESC NULLS LAST,
              iata ASC NULLS LAST, airport ASC NULLS LAST) AS INTEGER) AS rank,
       iata, airport, avg_arrival_delay, avg_departure_delay
FROM mart ORDER BY rank LIMIT 20
"""

MOST_DELAYED_HOUR_SQL = f"""
WITH hourly AS ({MART_ARRIVAL_DELAY_DATE_SQL})
SELECT arrival_hour, avg_arrival_delay FROM hourly
WHERE avg_arrival_delay IS NOT NULL
ORDER BY round(avg_arrival_delay, {TIE_DIGITS}) DESC, arrival_hour ASC NULLS LAST
LIMIT 1
"""
