"""Network, modelling and approximate-answer jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightgauge import session
from flightgauge.operators import drivers, modeling, network, sketches, staging
from flightgauge.plans.models import daily_weather, inter_counted
from flightgauge.sources import Tables


def airport_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted PageRank of airports over the route network."""
    session.checkpoint_root(spark)
    return network.airport_rank(Tables(spark, folder).flights_raw)


def route_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of airports in the undirected route network."""
    session.checkpoint_root(spark)
    return network.route_components(Tables(spark, folder).flights_raw)


def arrival_delay_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fit of arrival delay on daily arrival-airport weather."""
    return modeling.arrival_delay_regression(inter_counted(Tables(spark, folder)))


def delay_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the arrival delay airline, airports, hour and weather explain, alone and beside each other."""
    t = Tables(spark, folder)
    return drivers.delay_drivers(staging.stg_flights(t.flights_raw), daily_weather(t))


def delay_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arrival classifier trained on airline, hour, route and weather; held-out quality."""
    return modeling.delay_classifier(inter_counted(Tables(spark, folder)))


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per airline code."""
    return sketches.approx_delay_quantiles(Tables(spark, folder).flights_raw)


def approx_distinct_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct flights per flight date beside the exact row count."""
    return sketches.approx_distinct_flights(Tables(spark, folder).flights_raw)


def approx_heavy_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Routes carrying at least 1% of all flight rows."""
    return sketches.approx_heavy_routes(Tables(spark, folder).flights_raw)
