"""Delays by kind of weather, such as fog or thunderstorms.

Daily means lose the weather code, so each flight takes the last reading before its
scheduled time. Flights are summed by airport and time, and readings are carried forward
to them by a window over each day instead of a join by range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightgauge.functions import days_touched
from flightgauge.operators.observations import LATEST_FLIGHT_OBSERVATION_SQL

#: Hours after which a reading no longer tells the weather of a flight.
MAX_AGE_HOURS = 6


def delay_by_weather_condition(flights: DataFrame, readings: DataFrame, hours: int = MAX_AGE_HOURS) -> DataFrame:
    """Flights and delays per side (departure, arrival) and weather code there.

    ``flights`` are typed flight rows. Those without a scheduled time or delay at a side do not
    count there; those without a reading in the ``hours`` before have a NULL code. Of different
    codes read at the same moment, the greatest counts.
    """
    size = hours * 3_600_000_000
    cases = flights.select(F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(f"{side}_iata").alias("airport"),
                 F.unix_micros(f"{side}_scheduled").alias("at"), F.col(f"{side}_delay").alias("delay"))
        for side in ("departure", "arrival")]))).where("at is not null and delay is not null")
    sums = cases.groupBy("side", "airport", "at").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("delay") > 0).alias("delayed"), F.sum("delay").alias("delay"))
    read = (readings.where("weathercode is not null and airport_iata is not null")
            .groupBy(F.col("airport_iata").alias("airport"), F.unix_micros("timestamp").alias("at"))
            .agg(F.max("weathercode").alias("weathercode")))
    events = sums.withColumn("day", F.explode(days_touched("at"))).unionByName(
        read.withColumn("day", F.explode(days_touched("at", after=size))), allowMissingColumns=True)
    before = Window.partitionBy("airport", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    reading = F.max(F.when(F.col("weathercode").isNotNull(), F.struct("at", "weathercode"))).over(before)
    return (events.withColumn("reading", reading).where("side is not null")
            .groupBy("side", F.when(F.col("at") - F.col("reading.at") <= size, F.col("reading.weathercode")).alias("weathercode"))
            .agg(F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"),
                 (F.sum("delay") / F.sum("flights")).alias("avg_delay")))


# Reference SQL (DuckDB), as an as-of join.
DELAY_BY_WEATHER_CONDITION_SQL = f"""
WITH f AS MATERIALIZED ({LATEST_FLIGHT_OBSERVATION_SQL}),
c AS (SELECT 'departure' AS side, departure_iata AS airport, departure_scheduled AS due, CAST(departure_delay AS DOUBLE) AS delay FROM f
      UNION ALL SELECT 'arrival', arrival_iata, arrival_scheduled, CAST(arrival_delay AS DOUBLE) FROM f),
w AS (SELECT airport_iata, "timestamp" AS due, max(weathercode) AS weathercode FROM weather_raw
      WHERE weathercode IS NOT NULL GROUP BY 1, 2)
SELECT side, CASE WHEN c.due - w.due <= INTERVAL {MAX_AGE_HOURS} HOUR THEN weathercode END AS weathercode, count(*) AS flights,
       count(*) FILTER (WHERE delay > 0) AS delayed, avg(delay) AS avg_delay
FROM (SELECT * FROM c WHERE due IS NOT NULL AND delay IS NOT NULL) c
ASOF LEFT JOIN w ON c.airport = w.airport_iata AND c.due >= w.due GROUP BY 1, 2
"""
