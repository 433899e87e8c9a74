"""The history of every flight: one row per period without a change of status or delays.

A version keeps the times of the polls that showed it (``polls``). A stored history
can therefore be taken apart into polls again and rebuilt with others, so polls may
be loaded late, twice or in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightgauge.functions import strict_double
from flightgauge.schemas import FLIGHT_KEY

STATE = ["flight_status", "departure_delay", "arrival_delay"]
HISTORY_COLUMNS = [*FLIGHT_KEY, "valid_from", "valid_to", *STATE]
HISTORY = ("airline_icao string, flight_number string, flight_date date, departure_iata string, "
           "valid_from timestamp, valid_to timestamp, flight_status string, departure_delay double, "
           "arrival_delay double, polls array<timestamp>")


def polled_states(raw: DataFrame) -> DataFrame:
    """The state that each raw flight row shows, with the time of its poll."""
    return raw.select(*FLIGHT_KEY, "ingestion_timestamp", "flight_status",
                      *[strict_double(c).alias(c) for c in STATE[1:]])


def stored_states(history: DataFrame) -> DataFrame:
    """The polled states that a history was made from."""
    return history.select(*FLIGHT_KEY, F.explode("polls").alias("ingestion_timestamp"), *STATE)


def flight_history(states: DataFrame) -> DataFrame:
    """Versions of every flight from polled states in any order.

    If the rows of one poll disagree, the greatest state counts (NULL is lowest).
    They are reduced within each task first, so the windows see one row per flight and poll.
    """
    polls = states.groupBy(*FLIGHT_KEY, "ingestion_timestamp").agg(F.max(F.struct(*STATE)).alias("state"))
    in_time = Window.partitionBy(*FLIGHT_KEY).orderBy("ingestion_timestamp")
    change = ~F.col("state").eqNullSafe(F.lag("state").over(in_time))
    versions = (polls.withColumn("change", change.cast("int"))
                .withColumn("version", F.sum("change").over(in_time))
                .groupBy(*FLIGHT_KEY, "version")
                .agg(F.min("ingestion_timestamp").alias("valid_from"), F.first("state").alias("state"),
                     F.collect_list("ingestion_timestamp").alias("polls")))
    following = F.lead("valid_from").over(Window.partitionBy(*FLIGHT_KEY).orderBy("version"))
    return versions.withColumn("valid_to", following).select(
        *FLIGHT_KEY, "valid_from", "valid_to", "state.*", "polls")


# Reference SQL (DuckDB), over all polls at once.
_KEY = ", ".join(FLIGHT_KEY)
_STATE = ", ".join(STATE)
FLIGHT_HISTORY_SQL = f"""
WITH s AS (SELECT {_KEY}, ingestion_timestamp AS t, flight_status,
                  CAST(departure_delay AS DOUBLE) AS departure_delay, CAST(arrival_delay AS DOUBLE) AS arrival_delay
           FROM flights_raw),
p AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY {_KEY}, t ORDER BY flight_status DESC NULLS LAST,
        departure_delay DESC NULLS LAST, arrival_delay DESC NULLS LAST) = 1),
c AS (SELECT * FROM p WINDOW w AS (PARTITION BY {_KEY} ORDER BY t)
      QUALIFY row_number() OVER w = 1 OR flight_status IS DISTINCT FROM lag(flight_status) OVER w
        OR departure_delay IS DISTINCT FROM lag(departure_delay) OVER w
        OR arrival_delay IS DISTINCT FROM lag(arrival_delay) OVER w)
SELECT {_KEY}, t AS valid_from, lead(t) OVER (PARTITION BY {_KEY} ORDER BY t) AS valid_to, {_STATE} FROM c
"""
