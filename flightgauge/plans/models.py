"""Model jobs: staging views, daily weather, the enriched flight table and marts.

The read-only jobs build their model lazily from the raw tables, so Catalyst
sees the whole plan: a mart that uses no weather column drops both weather
joins (daily weather is unique on its key). Jobs on delay by weather sum the
flights by airport and day before they join the weather (``days_lazy``); those that
need single flights with weather broadcast it if its counted size allows (``inter_counted``).

``build_models`` is the warehouse build: it stores daily weather first, then
the enriched table from that fresh copy, both swapped in atomically, and
publishes the staging and mart models as views over the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightgauge import session
from flightgauge.operators import conform, enrich, marts, staging
from flightgauge.sources import Tables, publish_view, store_table


def stg_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging view of ``flights_raw``."""
    return publish_view(staging.stg_flights(Tables(spark, folder).flights_raw), "stg_flights")


def stg_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Staging view of ``weather_raw``, unchanged."""
    return publish_view(staging.stg_weather(Tables(spark, folder).weather_raw), "stg_weather")


def stg_weather_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weather per airport and UTC date, stored as a table."""
    t = Tables(spark, folder)
    daily = staging.stg_weather_daily(staging.stg_weather(t.weather_raw))
    return store_table(daily, "stg_weather_daily", session.work_area(spark, "models"))


def daily_weather(t: Tables) -> DataFrame:
    """Lazy daily weather from ``weather_raw``."""
    return staging.stg_weather_daily(staging.stg_weather(t.weather_raw))


def inter_lazy(t: Tables) -> DataFrame:
    """Lazy enriched flight table from the raw tables of ``t``."""
    return enrich.flights_inter(staging.stg_flights(t.flights_raw), daily_weather(t))


def inter_counted(t: Tables) -> DataFrame:
    """Enriched flight table whose weather is broadcast if it is counted to be small."""
    daily = daily_weather(t)
    return enrich.flights_inter(staging.stg_flights(t.flights_raw), daily, daily_rows=daily.count())


def days_lazy(t: Tables, side: str) -> DataFrame:
    """Flights summed by airport and day of one end, with the weather there."""
    return enrich.delays_by_day(staging.stg_flights(t.flights_raw), daily_weather(t), side)


def flights_inter(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched flight table, stored from a freshly stored daily weather table."""
    t = Tables(spark, folder)
    root = session.work_area(spark, "models")
    daily = store_table(daily_weather(t), "stg_weather_daily", root)
    inter = enrich.flights_inter(staging.stg_flights(t.flights_raw), daily, daily_rows=daily.count())
    return store_table(inter, "flights_inter", root)


def conform_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Raw flights with one spelling per airport, airline and number, stored as a table to build the models from."""
    session.checkpoint_root(spark)
    flights = conform.conform_codes(Tables(spark, folder).flights_raw)
    names = conform.code_names(flights).checkpoint()
    return store_table(conform.conform_names(flights, names, names.count()), "flights_conformed",
                       session.work_area(spark, "models"))


def mart_delay_percentage(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs: late rows at each end and their share of all flight rows."""
    return marts.mart_delay_percentage(inter_lazy(Tables(spark, folder)))


def mart_delay_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Average arrival and departure delay per airline (code and name), worst first."""
    return marts.mart_delay_by_airline(inter_lazy(Tables(spark, folder)))


def mart_delay_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Average delays per arrival airport (code and name), worst arrival delay first."""
    return marts.mart_delay_by_airport(inter_lazy(Tables(spark, folder)))


def mart_arrival_delay_date(spark: SparkSession, folder: str) -> DataFrame:
    """Average arrival delay per UTC hour of scheduled arrival."""
    return marts.mart_arrival_delay_date(inter_lazy(Tables(spark, folder)))


def mart_departure_weather_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Average delays per exact daily weather at the departure airport."""
    return marts.weather_impact_of_days(days_lazy(Tables(spark, folder), "departure"), "departure")


def mart_arrival_weather_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Average delays per exact daily weather at the arrival airport."""
    return marts.weather_impact_of_days(days_lazy(Tables(spark, folder), "arrival"), "arrival")


MART_BUILDERS = {
    "mart_delay_percentage": marts.mart_delay_percentage,
    "mart_delay_by_airline": marts.mart_delay_by_airline,
    "mart_delay_by_airport": marts.mart_delay_by_airport,
    "mart_arrival_delay_date": marts.mart_arrival_delay_date,
    "mart_departure_weather_impact": marts.mart_departure_weather_impact,
    "mart_arrival_weather_impact": marts.mart_arrival_weather_impact,
}


def build_all(flights_raw: DataFrame, weather_raw: DataFrame, root: str) -> dict[str, DataFrame]:
    """Build all ten models from the raw tables; returns them by name.

    Daily weather is stored before the enriched table is built, and the
    enriched table always joins that fresh copy. Both stored tables replace
    their previous version in full, atomically.
    """
    models: dict[str, DataFrame] = {}
    models["stg_flights"] = publish_view(staging.stg_flights(flights_raw), "stg_flights")
    models["stg_weather"] = publish_view(staging.stg_weather(weather_raw), "stg_weather")
    daily = store_table(staging.stg_weather_daily(models["stg_weather"]), "stg_weather_daily", root)
    models["stg_weather_daily"] = daily
    inter = store_table(
        enrich.flights_inter(models["stg_flights"], daily, daily_rows=daily.count()),
        "flights_inter", root)
    models["flights_inter"] = inter
    for name, build in MART_BUILDERS.items():
        models[name] = publish_view(build(inter), name)
    return models


def build_models(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every model and report each one's row count."""
    t = Tables(spark, folder)
    models = build_all(t.flights_raw, t.weather_raw, session.work_area(spark, "models"))
    counts = [(name, df.count()) for name, df in models.items()]
    return spark.createDataFrame(counts, "model string, rows bigint")
