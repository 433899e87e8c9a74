"""Delay marts over the enriched flight table.

Every observation counts: a flight seen in three polls weighs three times,
whatever its status. Four marts count a missing delay as 0 minutes; the
hourly mart ignores missing delays. All are single-shuffle aggregates whose
partial step runs before the shuffle, so a dominant airline or airport is
pre-aggregated per task and does not concentrate rows in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightgauge.functions import delayed_flag, hour_of_day, percentage, zero_if_null
from flightgauge.operators.enrich import FLIGHTS_INTER_SQL


def worst_first(df: DataFrame, metric: str, keys: list[str]) -> DataFrame:
    """Sort by ``metric`` descending; ties fall back to the keys, ascending, nulls last."""
    return df.orderBy(F.desc_nulls_last(metric), *[F.asc_nulls_last(k) for k in keys])


def _both_averages() -> list[Column]:
    return [F.avg(zero_if_null("arrival_delay")).alias("avg_arrival_delay"),
            F.avg(zero_if_null("departure_delay")).alias("avg_departure_delay")]


def delay_kpis(df: DataFrame, *group: str) -> DataFrame:
    """Late counts and shares over ``df`` (optionally per group).

    Delayed means a delay above 0; NULL and non-positive delays stay in the
    row count. The total share adds both counts, so it can exceed 100.
    """
    counts = (df.groupBy(*group) if group else df).agg(
        F.count(delayed_flag("arrival_delay")).alias("arrival_delayed_flights"),
        F.count(delayed_flag("departure_delay")).alias("departure_delayed_flights"),
        F.count(F.lit(1)).alias("rows"),
    )
    return delay_shares(counts, *group)


def delay_shares(counts: DataFrame, *group: str) -> DataFrame:
    """The KPIs of counted flights: ``rows``, ``arrival_delayed_flights`` and ``departure_delayed_flights``."""
    return counts.select(
        *group,
        "arrival_delayed_flights",
        "departure_delayed_flights",
        F.col("rows").cast("double").alias("total_flights"),
        percentage("arrival_delayed_flights", "rows").alias("arrival_delay_percentage"),
        percentage("departure_delayed_flights", "rows").alias("departure_delay_percentage"),
        percentage(F.col("arrival_delayed_flights") + F.col("departure_delayed_flights"),
                   "rows").alias("total_delay_percentage"),
    )


def mart_delay_percentage(inter: DataFrame) -> DataFrame:
    """One row of headline KPIs over all flight rows."""
    return delay_kpis(inter)


def mart_delay_by_airline(inter: DataFrame) -> DataFrame:
    """Both averages per (airline code, airline name), worst arrival delay first."""
    keys = ["airline_icao", "airline_name"]
    return worst_first(inter.groupBy(*keys).agg(*_both_averages()), "avg_arrival_delay", keys)


def mart_delay_by_airport(inter: DataFrame) -> DataFrame:
    """Both averages per arrival airport (code and name), worst arrival delay first."""
    grouped = (inter.groupBy(F.col("arrival_iata").alias("iata"),
                             F.col("arrival_airport").alias("airport"))
               .agg(*_both_averages()))
    return worst_first(grouped, "avg_arrival_delay", ["iata", "airport"])


def mart_arrival_delay_date(inter: DataFrame) -> DataFrame:
    """Mean arrival delay per UTC hour of scheduled arrival; NULL delays ignored."""
    return (inter.groupBy(hour_of_day("arrival_scheduled").alias("arrival_hour"))
            .agg(F.avg("arrival_delay").alias("avg_arrival_delay")))


def _weather_impact(inter: DataFrame, side: str, metric: str) -> DataFrame:
    keys = [f"{side}_precipitation", f"{side}_wind_speed", f"{side}_temperature"]
    return worst_first(inter.groupBy(*keys).agg(*_both_averages()), metric, keys)


def mart_departure_weather_impact(inter: DataFrame) -> DataFrame:
    """Both averages per exact departure daily weather, worst departure delay first."""
    return _weather_impact(inter, "departure", "avg_departure_delay")


def mart_arrival_weather_impact(inter: DataFrame) -> DataFrame:
    """Both averages per exact arrival daily weather, worst arrival delay first."""
    return _weather_impact(inter, "arrival", "avg_arrival_delay")


def weather_impact_of_days(days: DataFrame, side: str) -> DataFrame:
    """The weather impact mart of one end, from flights summed by day (``enrich.delays_by_day``)."""
    keys = [f"{side}_precipitation", f"{side}_wind_speed", f"{side}_temperature"]
    means = [(F.sum(delay) / F.sum("flights")).alias(f"avg_{delay}") for delay in ("arrival_delay", "departure_delay")]
    return worst_first(days.groupBy(*keys).agg(*means), f"avg_{side}_delay", keys)


# Reference SQL (DuckDB) for the marts, over the raw tables.
_WITH_INTER = f"WITH flights_inter AS ({FLIGHTS_INTER_SQL})\n"

MART_DELAY_PERCENTAGE_SQL = _WITH_INTER + """
SELECT count(*) FILTER (WHERE arrival_delay > 0) AS arrival_delayed_flights,
       count(*) FILTER (WHERE departure_delay > 0) AS departure_delayed_flights,
       CAST(count(*) AS DOUBLE) AS total_flights,
       count(*) FILTER (WHERE arrival_delay > 0) / nullif(CAST(count(*) AS DOUBLE), 0) * 100
           AS arrival_delay_percentage,
       count(*) FILTER (WHERE departure_delay > 0) / nullif(CAST(count(*) AS DOUBLE), 0) * 100
           AS departure_delay_percentage,
       (count(*) FILTER (WHERE arrival_delay > 0) + count(*) FILTER (WHERE departure_delay > 0))
           / nullif(CAST(count(*) AS DOUBLE), 0) * 100 AS total_delay_percentage
FROM flights_inter
"""

MART_DELAY_BY_AIRLINE_SQL = _WITH_INTER + """
SELECT airline_icao, airline_name,
       avg(coalesce(arrival_delay, 0)) AS avg_arrival_delay,
       avg(coalesce(departure_delay, 0)) AS avg_departure_delay
FROM flights_inter GROUP BY 1, 2 ORDER BY avg_arrival_delay DESC
"""

MART_DELAY_BY_AIRPORT_SQL = _WITH_INTER + """
SELECT arrival_iata AS iata, arrival_airport AS airport,
       avg(coalesce(arrival_delay, 0)) AS avg_arrival_delay,
       avg(coalesce(departure_delay, 0)) AS avg_departure_delay
FROM flights_inter GROUP BY 1, 2 ORDER BY avg_arrival_delay DESC
"""

MART_ARRIVAL_DELAY_DATE_SQL = _WITH_INTER + """
SELECT CAST(hour(timezone('UTC', arrival_scheduled)) AS BIGINT) AS arrival_hour,
       avg(arrival_delay) AS avg_arrival_delay
FROM flights_inter GROUP BY 1
"""

MART_DEPARTURE_WEATHER_IMPACT_SQL = _WITH_INTER + """
SELECT departure_precipitation, departure_wind_speed, departure_temperature,
       avg(coalesce(arrival_delay, 0)) AS avg_arrival_delay,
       avg(coalesce(departure_delay, 0)) AS avg_departure_delay
FROM flights_inter GROUP BY 1, 2, 3 ORDER BY avg_departure_delay DESC
"""

MART_ARRIVAL_WEATHER_IMPACT_SQL = _WITH_INTER + """
SELECT arrival_precipitation, arrival_wind_speed, arrival_temperature,
       avg(coalesce(arrival_delay, 0)) AS avg_arrival_delay,
       avg(coalesce(departure_delay, 0)) AS avg_departure_delay
FROM flights_inter GROUP BY 1, 2, 3 ORDER BY avg_arrival_delay DESC
"""
