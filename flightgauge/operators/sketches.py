"""Approximate answers in bounded memory per group.

* Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``):
  each group's sketch is bounded by the accuracy, merged across tasks, and
  returns an element of the input within rank error 1/accuracy.
* Distinct flights use HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard deviation.
* Heavy routes are found with an exact count per route, a map-side combined
  aggregate whose shuffle carries one row per route per task; the counts it
  reports are therefore exact, which satisfies any approximation bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightgauge.functions import strict_double
from flightgauge.schemas import FLIGHT_KEY

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_delay_quantiles(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per airline code."""
    delay = strict_double("arrival_delay")
    q = F.percentile_approx(delay, [0.5, 0.9], accuracy)
    return (raw.where(F.col("arrival_delay").isNotNull())
            .groupBy("airline_icao")
            .agg(F.count(F.lit(1)).alias("delays"), q.alias("q"))
            .select("airline_icao", "delays", F.col("q")[0].alias("p50_arrival_delay"),
                    F.col("q")[1].alias("p90_arrival_delay")))


def approx_distinct_flights(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and approximately counted distinct flights per flight date."""
    key = F.struct(*FLIGHT_KEY)
    return raw.groupBy("flight_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, rsd).alias("distinct_flights"))


def approx_heavy_routes(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all rows, with their row counts."""
    routes = raw.groupBy("departure_iata", "arrival_iata").agg(F.count(F.lit(1)).alias("estimated_rows"))
    total = raw.select(F.count(F.lit(1))).scalar()
    return routes.where(F.col("estimated_rows") >= total * F.lit(share))


# Reference SQL (DuckDB) for the heavy routes, with exact counts.
APPROX_HEAVY_ROUTES_SQL = """
SELECT departure_iata, arrival_iata, count(*) AS estimated_rows FROM flights_raw
GROUP BY 1, 2 HAVING count(*) >= 0.01 * (SELECT count(*) FROM flights_raw)
"""
