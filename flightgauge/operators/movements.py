"""Aircraft movements: flights as an airport sees them, each aircraft once.

Airlines sell seats on each other's aircraft, so one departure is listed under several
flight numbers, and polls repeat each of them. Rows between the same airports at the
same scheduled minute are one aircraft.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightgauge.functions import days_touched, strict_double
from flightgauge.operators.conform import CONFORM_CODES_SQL

MOVEMENT = ["departure_iata", "arrival_iata", "departure_scheduled"]
_LATEST = ["arrival_scheduled", "departure_delay", "arrival_delay"]
#: Minutes before and after a departure in which other movements crowd the airport.
CROWD_MINUTES = 30


def aircraft_movements(flights: DataFrame) -> DataFrame:
    """One row per aircraft movement of raw flights with conformed codes.

    ``flights`` and ``airlines`` count the flight numbers and airlines that list it. Times and
    delays are the greatest known at its latest poll. Rows without both airports and a
    scheduled departure cannot be placed and are left out.
    """
    rows = flights.dropna(subset=MOVEMENT).withColumns(
        {c: strict_double(c) for c in ("departure_delay", "arrival_delay")})
    newest = [F.max(F.struct("ingestion_timestamp", c)).alias(c) for c in _LATEST]
    # One row per listing first, so that repeated polls are merged before the shuffle by movement.
    listed = rows.groupBy(*MOVEMENT, "airline_icao", "flight_number").agg(*newest)
    number = F.when(F.col("airline_icao").isNotNull(), F.col("flight_number"))
    merged = listed.groupBy(*MOVEMENT).agg(
        F.count(number).alias("flights"), F.countDistinct("airline_icao").alias("airlines"),
        *[F.max(c).alias(c) for c in _LATEST])
    return merged.select("departure_iata", "arrival_iata", "departure_scheduled",
                         F.col("arrival_scheduled.arrival_scheduled"), "flights", "airlines",
                         F.col("departure_delay.departure_delay"), F.col("arrival_delay.arrival_delay"))


def congestion_delay(movements: DataFrame, minutes: int = CROWD_MINUTES) -> DataFrame:
    """Departure delay per airport and number of movements around the scheduled time.

    A departure's ``movements`` are all departures and arrivals scheduled at its airport from
    ``minutes`` before to ``minutes`` after it, itself included. They are summed per airport and
    time, then counted by a window over each day, so no pairs of flights are made.
    """
    size, delay = minutes * 60_000_000, F.col("departure_delay")
    known = delay.isNotNull().cast("bigint")
    none = F.lit(0).cast("bigint")
    ends = movements.select(F.inline(F.array(
        F.struct(F.col("departure_iata").alias("airport"), F.unix_micros("departure_scheduled").alias("at"),
                 known.alias("departures"), F.coalesce((delay > 0).cast("bigint"), none).alias("delayed"),
                 F.coalesce(delay, F.lit(0.0)).alias("delay")),
        F.struct(F.col("arrival_iata").alias("airport"), F.unix_micros("arrival_scheduled").alias("at"),
                 none.alias("departures"), none.alias("delayed"), F.lit(0.0).alias("delay"))))).where("at is not null")
    sums = ends.groupBy("airport", "at").agg(
        F.count(F.lit(1)).alias("here"), *[F.sum(c).alias(c) for c in ("departures", "delayed", "delay")])
    around = Window.partitionBy("airport", "day").orderBy("at").rangeBetween(-size, size)
    return (sums.withColumn("day", F.explode(days_touched("at", size, size)))
            .withColumn("movements", F.sum("here").over(around))
            .where((F.col("departures") > 0) & F.array_contains(days_touched("at"), F.col("day")))
            .groupBy(F.col("airport").alias("departure_iata"), "movements")
            .agg(F.sum("departures").alias("departures"), F.sum("delayed").alias("delayed"),
                 (F.sum("delay") / F.sum("departures")).alias("avg_departure_delay")))


# Reference SQL (DuckDB).
AIRCRAFT_MOVEMENTS_SQL = f"""
WITH c AS ({CONFORM_CODES_SQL}),
f AS (SELECT *, ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY {", ".join(MOVEMENT)}) AS newest
      FROM c WHERE departure_iata IS NOT NULL AND arrival_iata IS NOT NULL AND departure_scheduled IS NOT NULL)
SELECT {", ".join(MOVEMENT)}, max(arrival_scheduled) FILTER (WHERE newest) AS arrival_scheduled,
       count(DISTINCT (airline_icao, flight_number)) FILTER (
         WHERE airline_icao IS NOT NULL AND flight_number IS NOT NULL) AS flights,
       count(DISTINCT airline_icao) AS airlines,
       max(CAST(departure_delay AS DOUBLE)) FILTER (WHERE newest) AS departure_delay,
       max(CAST(arrival_delay AS DOUBLE)) FILTER (WHERE newest) AS arrival_delay
FROM f GROUP BY {", ".join(MOVEMENT)}
"""

# As a join of departures with the movements around them.
CONGESTION_DELAY_SQL = f"""
WITH a AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ({AIRCRAFT_MOVEMENTS_SQL})),
e AS (SELECT departure_iata AS airport, departure_scheduled AS due FROM a
      UNION ALL SELECT arrival_iata, arrival_scheduled FROM a),
n AS (SELECT id, any_value(departure_iata) AS departure_iata, any_value(departure_delay) AS delay, count(*) AS movements
      FROM a JOIN e ON airport = departure_iata
        AND due BETWEEN departure_scheduled - INTERVAL {CROWD_MINUTES} MINUTE AND departure_scheduled + INTERVAL {CROWD_MINUTES} MINUTE
      WHERE departure_delay IS NOT NULL GROUP BY id)
SELECT departure_iata, movements, count(*) AS departures, count(*) FILTER (WHERE delay > 0) AS delayed,
       avg(delay) AS avg_departure_delay
FROM n GROUP BY 1, 2
"""
