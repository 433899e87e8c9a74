"""Sums of delays from which all six marts can be read, however many flights there are.

The flights of each day of polls are summed once by the keys of every mart. When polls of
a day come or are replaced, only that day's sums change; the marts add up the sums of all
days. Delays are whole minutes, so sums and means equal those over single flights exactly.
Weather is joined to the sums, not to the flights, so corrected weather changes no sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightgauge.functions import delayed_flag, hour_of_day, utc_date, zero_if_null
from flightgauge.operators import enrich, marts

#: The keys by which flights are summed: one set for each mart's grouping.
KEYS = {
    "airline": ["airline_icao", "airline_name"],
    "airport": ["arrival_iata", "arrival_airport"],
    "hour": ["arrival_hour"],
    "departure": ["departure_iata", "departure_date"],
    "arrival": ["arrival_iata", "arrival_date"],
}
SUMS = ["flights", "arrival_delay", "departure_delay", "arrival_known", "arrival_delayed", "departure_delayed"]
SCHEMA = ("poll_day date, grouping string, airline_icao string, airline_name string, arrival_iata string, arrival_airport string, "
          "arrival_hour bigint, departure_iata string, departure_date date, arrival_date date, flights bigint, "
          "arrival_delay double, departure_delay double, arrival_known bigint, arrival_delayed bigint, departure_delayed bigint")


def delay_sums(stg_flights: DataFrame) -> DataFrame:
    """Typed flights summed per day of polls by each of ``KEYS``, in one scan and one shuffle."""
    rows = stg_flights.select(
        utc_date("ingestion_timestamp").alias("poll_day"), "airline_icao", "airline_name", "arrival_iata", "arrival_airport",
        hour_of_day("arrival_scheduled").alias("arrival_hour"), "departure_iata", F.col("flight_date").alias("departure_date"),
        utc_date("arrival_scheduled").alias("arrival_date"),
        F.col("arrival_delay").alias("late_in"), F.col("departure_delay").alias("late_out"))
    columns = list(dict.fromkeys(["poll_day", *(c for keys in KEYS.values() for c in keys)]))
    sets = [[F.col("poll_day"), *map(F.col, keys)] for keys in KEYS.values()]
    # A column outside a row's set has grouping 1; each set has a column of its own.
    own = {"airline": "airline_icao", "airport": "arrival_airport", "hour": "arrival_hour",
           "departure": "departure_date", "arrival": "arrival_date"}
    name = F.coalesce(*[F.when(F.grouping(column) == 0, F.lit(key)) for key, column in own.items()])
    found = rows.groupingSets(sets, *columns).agg(
        name.alias("grouping"), F.count(F.lit(1)).alias("flights"),
        F.sum(zero_if_null("late_in")).alias("arrival_delay"), F.sum(zero_if_null("late_out")).alias("departure_delay"),
        F.count("late_in").alias("arrival_known"), F.count(delayed_flag("late_in")).alias("arrival_delayed"),
        F.count(delayed_flag("late_out")).alias("departure_delayed"))
    return found.select(*[F.col(c.split(" ")[0]).cast(c.split(" ")[1]) for c in SCHEMA.split(", ")])


def _total(sums: DataFrame, grouping: str) -> DataFrame:
    """The sums of one grouping over all days of polls."""
    return sums.where(F.col("grouping") == grouping).groupBy(*KEYS[grouping]).agg(*[F.sum(c).alias(c) for c in SUMS])


def _averages(total: DataFrame) -> list:
    return [(F.col(f"{side}_delay") / F.col("flights")).alias(f"avg_{side}_delay") for side in ("arrival", "departure")]


def matched_arrivals(sums: DataFrame, daily: DataFrame) -> DataFrame:
    """The number of flights with daily weather at their arrival, as ``arrival_matched``."""
    days = enrich.weather_of_days(_total(sums, "arrival"), daily, "arrival").where("arrival_airport_iata is not null")
    return days.agg(F.coalesce(F.sum("flights"), F.lit(0)).alias("arrival_matched"))


def delay_percentage(sums: DataFrame) -> DataFrame:
    """The headline KPIs over all flights, as one row."""
    counts = sums.where("grouping = 'hour'").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (
        ("arrival_delayed", "arrival_delayed_flights"), ("departure_delayed", "departure_delayed_flights"), ("flights", "rows"))])
    return marts.delay_shares(counts)


def marts_of_sums(sums: DataFrame, daily: DataFrame) -> dict[str, DataFrame]:
    """The six marts by name, equal to those over the enriched flight table."""
    airline, airport, hour = (_total(sums, g) for g in ("airline", "airport", "hour"))
    # The hourly mart ignores missing delays, which add nothing to the sum.
    known = F.when(F.col("arrival_known") > 0, F.col("arrival_delay") / F.col("arrival_known"))
    found = {
        "mart_delay_percentage": delay_percentage(sums),
        "mart_delay_by_airline": marts.worst_first(
            airline.select(*KEYS["airline"], *_averages(airline)), "avg_arrival_delay", KEYS["airline"]),
        "mart_delay_by_airport": marts.worst_first(
            airport.select(F.col("arrival_iata").alias("iata"), F.col("arrival_airport").alias("airport"), *_averages(airport)),
            "avg_arrival_delay", ["iata", "airport"]),
        "mart_arrival_delay_date": hour.select("arrival_hour", known.alias("avg_arrival_delay")),
    }
    for side in ("departure", "arrival"):
        found[f"mart_{side}_weather_impact"] = marts.weather_impact_of_days(
            enrich.weather_of_days(_total(sums, side), daily, side), side)
    return found
