"""Data-quality reports on the raw tables and the enriched table.

They explain what the marts count: name spellings that split a mart's rows,
observations that land after a model build, delays that disagree with their
times, and weather that is missing for tracked airport days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightgauge.functions import strict_timestamp, utc_date
from flightgauge.operators.enrich import FLIGHTS_INTER_SQL
from flightgauge.operators.ingest import tracked_codes as counted_codes


def _name_variants(mentions: DataFrame, code: str, total_name: str) -> DataFrame:
    """Codes with at least two distinct non-null names, their count and commonest name."""
    per_name = mentions.groupBy(code, "name").agg(F.count(F.lit(1)).alias("n"))
    named = F.col("name").isNotNull()
    return (per_name.groupBy(code).agg(
                F.count(F.when(named, 1)).alias("names"),
                F.sum("n").cast("long").alias(total_name),
                # Most mentions first, then the smallest name in code-point order.
                F.min_by(F.when(named, F.col("name")),
                         F.when(named, F.struct(-F.col("n"), F.col("name")))).alias("most_common_name"))
            .where(F.col("names") >= 2))


def airport_name_variants(raw: DataFrame) -> DataFrame:
    """Airport codes reported under more than one name, at either end."""
    mentions = raw.select(F.explode(F.array(
        F.struct(F.col("departure_iata").alias("iata"), F.col("departure_airport").alias("name")),
        F.struct(F.col("arrival_iata").alias("iata"), F.col("arrival_airport").alias("name")),
    )).alias("m")).select("m.*")
    return _name_variants(mentions, "iata", "mentions")


def airline_name_variants(raw: DataFrame) -> DataFrame:
    """Airline codes reported under more than one name."""
    mentions = raw.where(F.col("airline_icao").isNotNull()).select(
        "airline_icao", F.col("airline_name").alias("name"))
    return _name_variants(mentions, "airline_icao", "rows")


def late_observation_report(raw: DataFrame, lag_hours: float = 48.0) -> DataFrame:
    """Per flight date: rows, rows ingested more than ``lag_hours`` after the flight, max lag."""
    ref = F.coalesce(F.col("arrival_scheduled"), F.col("departure_scheduled"))
    lag = (F.unix_micros(F.col("ingestion_timestamp")) - F.unix_micros(ref)) / F.lit(3_600_000_000.0)
    return (raw.select("flight_date", lag.alias("lag"))
            .groupBy("flight_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("lag") > lag_hours, 1)).alias("late_rows"),
                 F.max("lag").alias("max_lag_hours")))


def delay_consistency_check(raw: DataFrame) -> DataFrame:
    """Per side: rows whose delay agrees (within a minute) with actual minus scheduled."""
    aggs = []
    for side in ("departure", "arrival"):
        actual = strict_timestamp(F.col(f"{side}_actual"))
        delay = F.col(f"{side}_delay").cast("double")
        gap = ((F.unix_micros(actual) - F.unix_micros(F.col(f"{side}_scheduled"))) / F.lit(60_000_000.0)
               - delay)
        aggs += [F.count(gap).alias(f"{side}_checked"),
                 F.count(F.when(F.abs(gap) < 1, 1)).alias(f"{side}_consistent"),
                 F.avg(gap).alias(f"{side}_gap")]
    one = raw.agg(*aggs)
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(f"{side}_checked").alias("checked"),
                 F.col(f"{side}_consistent").alias("consistent"),
                 F.col(f"{side}_gap").alias("mean_gap_minutes"))
        for side in ("departure", "arrival")])).alias("r")).select("r.*")


def weather_match_coverage(inter: DataFrame, tracked_codes: DataFrame) -> DataFrame:
    """Per flight date: rows, rows touching a tracked code at each end, rows with weather there.

    The tracked list joins twice as a broadcast when its counted size is small.
    """
    codes = counted_codes(tracked_codes)
    dep = codes.select(F.col("code").alias("_dep_code"))
    arr = codes.select(F.col("code").alias("_arr_code"))
    flagged = (inter.join(dep, inter["departure_iata"] == dep["_dep_code"], "left")
               .join(arr, inter["arrival_iata"] == arr["_arr_code"], "left"))
    return flagged.groupBy("flight_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_dep_code").alias("departure_tracked"),
        F.count("departure_airport_iata").alias("departure_matched"),
        F.count("_arr_code").alias("arrival_tracked"),
        F.count("arrival_airport_iata").alias("arrival_matched"),
    )


def weather_coverage_gaps(weather_raw: DataFrame, tracked: DataFrame) -> DataFrame:
    """Tracked airport days, within the span of the readings, that have no reading.

    The span's two ends are scalar subqueries; each tracked code expands to
    its calendar, and days with readings are removed by an anti join against
    the distinct (airport, date) pairs.
    """
    day = utc_date("timestamp")
    first = weather_raw.select(F.min(day)).scalar()
    last = weather_raw.select(F.max(day)).scalar()
    calendar = tracked.select(F.col("iata_code").alias("iata"),
                              F.explode(F.sequence(first, last)).alias("gap_date"))
    seen = weather_raw.select(F.col("airport_iata").alias("iata"), day.alias("gap_date")).distinct()
    return calendar.join(seen, ["iata", "gap_date"], "left_anti")


# Reference SQL (DuckDB).
AIRPORT_NAME_VARIANTS_SQL = """
WITH m AS (SELECT departure_iata AS iata, departure_airport AS name FROM flights_raw
           UNION ALL SELECT arrival_iata, arrival_airport FROM flights_raw),
c AS (SELECT iata, name, count(*) AS n FROM m GROUP BY 1, 2)
SELECT iata, count(name) AS names, sum(n)::BIGINT AS mentions,
       arg_min(name, (-n, name)) FILTER (WHERE name IS NOT NULL) AS most_common_name
FROM c GROUP BY 1 HAVING count(name) >= 2
"""

AIRLINE_NAME_VARIANTS_SQL = """
WITH c AS (SELECT airline_icao, airline_name AS name, count(*) AS n FROM flights_raw
           WHERE airline_icao IS NOT NULL GROUP BY 1, 2)
SELECT airline_icao, count(name) AS names, sum(n)::BIGINT AS rows,
       arg_min(name, (-n, name)) FILTER (WHERE name IS NOT NULL) AS most_common_name
FROM c GROUP BY 1 HAVING count(name) >= 2
"""

LATE_OBSERVATION_REPORT_SQL = """
WITH r AS (SELECT flight_date,
                  (epoch_us(ingestion_timestamp) - epoch_us(coalesce(arrival_scheduled, departure_scheduled)))
                    / 3600000000.0 AS lag
           FROM flights_raw)
SELECT flight_date, count(*) AS rows, count(*) FILTER (WHERE lag > 48) AS late_rows,
       max(lag) AS max_lag_hours
FROM r GROUP BY 1
"""

DELAY_CONSISTENCY_CHECK_SQL = """
WITH g AS (
  SELECT 'departure' AS side,
         (epoch_us(CAST(departure_actual AS TIMESTAMPTZ)) - epoch_us(departure_scheduled)) / 60000000.0
           - CAST(departure_delay AS DOUBLE) AS gap FROM flights_raw
  UNION ALL
  SELECT 'arrival',
         (epoch_us(CAST(arrival_actual AS TIMESTAMPTZ)) - epoch_us(arrival_scheduled)) / 60000000.0
           - CAST(arrival_delay AS DOUBLE) FROM flights_raw)
SELECT side, count(gap) AS checked, count(*) FILTER (WHERE abs(gap) < 1) AS consistent,
       avg(gap) AS mean_gap_minutes
FROM g GROUP BY 1
"""

WEATHER_MATCH_COVERAGE_SQL = f"""
WITH i AS ({FLIGHTS_INTER_SQL}),
t AS (SELECT DISTINCT iata_code FROM tracked_airports)
SELECT flight_date, count(*) AS rows,
       count(*) FILTER (WHERE departure_iata IN (SELECT iata_code FROM t)) AS departure_tracked,
       count(departure_airport_iata) AS departure_matched,
       count(*) FILTER (WHERE arrival_iata IN (SELECT iata_code FROM t)) AS arrival_tracked,
       count(arrival_airport_iata) AS arrival_matched
FROM i GROUP BY 1
"""

WEATHER_COVERAGE_GAPS_SQL = """
WITH d AS (SELECT airport_iata, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM weather_raw),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
cal AS (SELECT t.iata_code AS iata, CAST(g.gap_date AS DATE) AS gap_date
        FROM tracked_airports t, span,
             LATERAL (SELECT unnest(generate_series(span.lo, span.hi, INTERVAL 1 DAY)) AS gap_date) g)
SELECT iata, gap_date FROM cal
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.airport_iata = cal.iata AND d.day = cal.gap_date)
"""
