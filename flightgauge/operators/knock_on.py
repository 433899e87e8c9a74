"""Delay that airlines carry over: late departures after late arrivals of the same airline.

Flights are first summed per airline, airport and minute of schedule. Arrivals shortly
before a departure are then found by a window over time instead of a join, so no
pairs of flights are made. Time is cut into blocks as long as the window, and each
arrival also counts in the next block, so that a busy hub's history is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightgauge.operators.observations import LATEST_FLIGHT_OBSERVATION_SQL

#: Hours before a departure in which an airline's arrivals count as its inbound flights.
INBOUND_HOURS = 3


def _sums(flights: DataFrame, end: str) -> DataFrame:
    """Number and summed delay of the flights per airline, airport and scheduled time of one end."""
    delay, time = f"{end}_delay", f"{end}_scheduled"
    known = F.col("airline_icao").isNotNull() & F.col(delay).isNotNull() & F.col(time).isNotNull()
    return flights.where(known).groupBy(
        "airline_icao", F.col(f"{end}_iata").alias("airport"), F.unix_micros(time).alias("at")).agg(
        F.count(F.lit(1)).alias("flights"), F.sum(delay).alias("delay"))


def knock_on_delay(flights: DataFrame, hours: int = INBOUND_HOURS) -> DataFrame:
    """Average departure delay per airport after late and after punctual inbound flights.

    ``flights`` are typed flight rows. A departure's inbound flights are the same
    airline's arrivals there in the ``hours`` before it, both ends included; they are
    late if their mean delay is above 0. Departures without any are left out.
    """
    size = hours * 3_600_000_000
    block = F.floor(F.col("at") / size)
    arrivals = _sums(flights, "arrival").select(
        "airline_icao", "airport", "at", F.explode(F.array(block, block + 1)).alias("block"),
        F.col("delay").alias("inbound"), F.lit(0).cast("bigint").alias("flights"), F.lit(0.0).alias("delay"))
    departures = _sums(flights, "departure").select(
        "airline_icao", "airport", "at", block.alias("block"), F.lit(None).cast("double").alias("inbound"),
        "flights", "delay")
    before = Window.partitionBy("airline_icao", "airport", "block").orderBy("at").rangeBetween(-size, 0)
    found = (arrivals.union(departures).withColumn("inbound", F.sum("inbound").over(before))
             .where((F.col("flights") > 0) & F.col("inbound").isNotNull()))
    late = F.col("inbound") > 0

    def mean(which) -> F.Column:
        return F.sum(F.when(which, F.col("delay"))) / F.sum(F.when(which, F.col("flights")))

    return found.groupBy(F.col("airport").alias("departure_iata")).agg(
        F.sum("flights").alias("departures"),
        F.sum(F.when(late, F.col("flights")).otherwise(0)).alias("after_late_inbound"),
        mean(late).alias("avg_delay_after_late"), mean(~late).alias("avg_delay_after_on_time"))


# Reference SQL (DuckDB), as a join of departures with their inbound flights.
KNOCK_ON_DELAY_SQL = f"""
WITH f AS (SELECT *, row_number() OVER () AS id, CAST(departure_delay AS DOUBLE) AS late_out,
                  CAST(arrival_delay AS DOUBLE) AS late_in FROM ({LATEST_FLIGHT_OBSERVATION_SQL})),
o AS (SELECT d.id, any_value(d.departure_iata) AS departure_iata, any_value(d.late_out) AS late_out,
             avg(a.late_in) > 0 AS late
      FROM f d JOIN f a ON a.airline_icao = d.airline_icao AND a.arrival_iata = d.departure_iata
        AND a.late_in IS NOT NULL
        AND a.arrival_scheduled BETWEEN d.departure_scheduled - INTERVAL {INBOUND_HOURS} HOUR AND d.departure_scheduled
      WHERE d.late_out IS NOT NULL GROUP BY d.id)
SELECT departure_iata, count(*) AS departures, count(*) FILTER (WHERE late) AS after_late_inbound,
       avg(late_out) FILTER (WHERE late) AS avg_delay_after_late,
       avg(late_out) FILTER (WHERE NOT late) AS avg_delay_after_on_time
FROM o GROUP BY 1
"""
