"""Repeated observations of one flight across polls.

A flight is (airline code, flight number, flight date, departure code), with
NULL equal to NULL; Spark's grouping and window partitioning already treat
NULL keys as one group, and joins on the key use null-safe equality. Raw rows
are only ever reduced by map-side combined aggregates or joined; windows run
only over de-duplicated polls of a flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightgauge.schemas import FLIGHT_KEY, FLIGHTS_RAW_COLUMNS
from flightgauge.operators.marts import delay_kpis


def latest_flight_observation(raw: DataFrame) -> DataFrame:
    """Each distinct row whose ingestion time is the latest of its flight.

    The latest time per flight is an aggregate, combined per task before the shuffle,
    and rows are joined with it on the key and the time. So a flight key holding a large
    share of rows (for instance one with NULL airline and number) is spread by its polls and
    never gathers in one task. Repeats collapse last: as equal rows share key and time,
    the join has brought them together, and they need no shuffle of their own.
    """
    # As one struct the key is compared with NULL equal to NULL, and by the column that rows are spread by.
    others = [c for c in FLIGHTS_RAW_COLUMNS if c not in FLIGHT_KEY]
    rows = raw.select(F.struct(*FLIGHT_KEY).alias("flight"), *others)
    latest = rows.groupBy("flight").agg(F.max("ingestion_timestamp").alias("ingestion_timestamp"))
    # A flight has one latest time, so no key can make the hashed side large, and rows need no sort.
    return (rows.join(latest.hint("shuffle_hash"), ["flight", "ingestion_timestamp"]).dropDuplicates()
            .select(*[F.col(f"flight.{c}") if c in FLIGHT_KEY else c for c in FLIGHTS_RAW_COLUMNS]))


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Current-state merge: per flight keep the rows of the latest ingestion time.

    A stored entry is replaced only by later rows, rows of the same time are
    kept beside it, and older rows are ignored. The merge is idempotent and
    order-independent, so replayed or late batches cannot regress the state.
    """
    return latest_flight_observation(current.select(*FLIGHTS_RAW_COLUMNS)
                                     .unionByName(batch.select(*FLIGHTS_RAW_COLUMNS)))


def dedup_delay_percentage(latest_typed: DataFrame) -> DataFrame:
    """Headline KPIs over the latest observation of each flight (delays as numbers)."""
    return delay_kpis(latest_typed)


def repeat_observation_report(raw: DataFrame) -> DataFrame:
    """Flights seen more than once: observations, polls, exact repeats and statuses.

    Exact repeats collapse first (a partial aggregate per task), so the
    per-flight step sees one row per distinct observation with its count.
    """
    distinct_rows = raw.groupBy(*FLIGHTS_RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_flight = distinct_rows.groupBy(*FLIGHT_KEY).agg(
        F.sum("copies").alias("observations"),
        F.countDistinct("ingestion_timestamp").alias("polls"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("flight_status").alias("statuses"),
    )
    return (per_flight.where(F.col("observations") > 1)
            .select(*FLIGHT_KEY, "observations", "polls",
                    (F.col("observations") - F.col("distinct_rows")).alias("exact_repeats"),
                    "statuses"))


def status_transitions(raw: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive polls of the same flight.

    Flights with two different statuses (NULL included) at one poll are
    ambiguous and skipped. Exact repeats add nothing.
    """
    # De-duplicate before clustering by flight: the partial aggregate collapses
    # a busy flight's repeated polls inside each task, so the key shuffle that
    # the windows need carries distinct polls, not raw rows.
    polls = raw.select(*FLIGHT_KEY, "ingestion_timestamp", "flight_status").dropDuplicates()
    per_poll = Window.partitionBy(*FLIGHT_KEY, "ingestion_timestamp")
    per_flight = Window.partitionBy(*FLIGHT_KEY)
    ordered = per_flight.orderBy("ingestion_timestamp")
    with_flags = (polls
                  .withColumn("_n", F.count(F.lit(1)).over(per_poll))
                  .withColumn("_ambiguous", F.max("_n").over(per_flight) > 1)
                  .where(~F.col("_ambiguous"))
                  .withColumn("from_status", F.lag("flight_status").over(ordered))
                  .withColumn("_first", F.row_number().over(ordered) == 1))
    steps = with_flags.where(~F.col("_first") & ~F.col("from_status").eqNullSafe(F.col("flight_status")))
    per_flight_pair = steps.groupBy(*FLIGHT_KEY, "from_status",
                                    F.col("flight_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("n"))
    return per_flight_pair.groupBy("from_status", "to_status").agg(
        F.sum("n").cast("long").alias("transitions"), F.count(F.lit(1)).alias("flights"))


# Reference SQL (DuckDB).
_KEY = ", ".join(FLIGHT_KEY)
_ALL = ", ".join(FLIGHTS_RAW_COLUMNS)

LATEST_FLIGHT_OBSERVATION_SQL = f"""
SELECT DISTINCT {_ALL} FROM (
  SELECT *, max(ingestion_timestamp) OVER (PARTITION BY {_KEY}) AS latest FROM flights_raw)
WHERE ingestion_timestamp = latest
"""

DEDUP_DELAY_PERCENTAGE_SQL = f"""
WITH l AS ({LATEST_FLIGHT_OBSERVATION_SQL}),
f AS (SELECT CAST(arrival_delay AS DOUBLE) AS a, CAST(departure_delay AS DOUBLE) AS d FROM l)
SELECT count(*) FILTER (WHERE a > 0) AS arrival_delayed_flights,
       count(*) FILTER (WHERE d > 0) AS departure_delayed_flights,
       CAST(count(*) AS DOUBLE) AS total_flights,
       count(*) FILTER (WHERE a > 0) / nullif(CAST(count(*) AS DOUBLE), 0) * 100 AS arrival_delay_percentage,
       count(*) FILTER (WHERE d > 0) / nullif(CAST(count(*) AS DOUBLE), 0) * 100 AS departure_delay_percentage,
       (count(*) FILTER (WHERE a > 0) + count(*) FILTER (WHERE d > 0))
         / nullif(CAST(count(*) AS DOUBLE), 0) * 100 AS total_delay_percentage
FROM f
"""

REPEAT_OBSERVATION_REPORT_SQL = f"""
WITH d AS (SELECT {_ALL}, count(*) AS copies FROM flights_raw GROUP BY ALL)
SELECT {_KEY}, sum(copies)::BIGINT AS observations, count(DISTINCT ingestion_timestamp) AS polls,
       sum(copies)::BIGINT - count(*) AS exact_repeats, count(DISTINCT flight_status) AS statuses
FROM d GROUP BY {_KEY} HAVING sum(copies) > 1
"""

STATUS_TRANSITIONS_SQL = f"""
WITH p AS (SELECT DISTINCT {_KEY}, ingestion_timestamp, flight_status FROM flights_raw),
amb AS (SELECT {_KEY} FROM p GROUP BY {_KEY}, ingestion_timestamp HAVING count(*) > 1),
ok AS (SELECT * FROM p WHERE NOT EXISTS (
         SELECT 1 FROM amb WHERE amb.airline_icao IS NOT DISTINCT FROM p.airline_icao
           AND amb.flight_number IS NOT DISTINCT FROM p.flight_number
           AND amb.flight_date IS NOT DISTINCT FROM p.flight_date
           AND amb.departure_iata IS NOT DISTINCT FROM p.departure_iata)),
s AS (SELECT {_KEY}, flight_status AS to_status,
             lag(flight_status) OVER w AS from_status, row_number() OVER w AS rn
      FROM ok WINDOW w AS (PARTITION BY {_KEY} ORDER BY ingestion_timestamp)),
t AS (SELECT * FROM s WHERE rn > 1 AND from_status IS DISTINCT FROM to_status)
SELECT from_status, to_status, count(*) AS transitions,
       count(DISTINCT ({_KEY})) AS flights
FROM t GROUP BY 1, 2
"""
