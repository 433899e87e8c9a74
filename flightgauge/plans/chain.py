"""The scheduled chain over stored tables: land responses, merge the new rows, update the models.

All tables live in one warehouse folder and change together, one version for each run. A
run rewrites only the days it touches: days of polls that came or were replaced, days
whose weather changed, and days with flights that meet such weather. The marts are
read from sums by day, so they follow without another look at older flights.

Pass the same ``warehouse`` folder to later runs and they go on from what is stored
there. Without one, a run starts a new warehouse from the raw tables of its folder.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightgauge import schemas, session
from flightgauge.functions import utc_date
from flightgauge.operators import delay_sums, enrich, merges, staging
from flightgauge.plans.ingestion import Landing, land_flights, land_weather
from flightgauge.sources import Tables, publish_view
from flightgauge.sources.versions import Warehouse, days_of

#: The raw tables: their columns, the time whose day holds a row, and how new rows are merged.
RAW = {
    "flights_raw": (schemas.FLIGHTS_RAW, "ingestion_timestamp", merges.merge_polls),
    "weather_raw": (schemas.WEATHER_RAW, "timestamp", merges.merge_readings),
}


def merge_rows(store: Warehouse, table: str, new: DataFrame | None, start: DataFrame | None = None) -> set[str]:
    """Merge ``new`` rows into a stored raw table; returns the days written.

    A table that is not stored yet begins with the rows of ``start``.
    """
    schema, time, merge = RAW[table]
    day = utc_date(time)
    days = days_of(new, day) if new is not None else set()
    current = store.read(table, schema, days)
    if table not in store.tables and start is not None:
        current, days = start, days | days_of(start, day)
    if days:
        columns = [c.split(" ")[0] for c in schema.split(", ")]
        store.replace(table, merge(current, new) if new is not None else current.select(*columns), day, days)
    return days


def _changed(before: DataFrame, after: DataFrame) -> DataFrame:
    """The airports and dates whose daily weather differs."""
    both = before.exceptAll(after).union(after.exceptAll(before))
    return both.select(F.col("airport_iata").alias("_airport"), F.col("weather_date").alias("_date")).distinct()


def update_models(store: Warehouse, poll_days: set[str], weather_days: set[str]) -> None:
    """Bring daily weather, delay sums and enriched flights up to date after the given days of raw rows changed.

    Days of raw rows that no model has seen yet are taken up too.
    """
    poll_days = poll_days | store.days("flights_raw") - store.days("delay_sums")
    weather_days = weather_days | store.days("weather_raw") - store.days("stg_weather_daily")
    inter_days = set(poll_days)
    if poll_days:
        flights = staging.stg_flights(store.read("flights_raw", schemas.FLIGHTS_RAW, poll_days))
        store.replace("delay_sums", delay_sums.delay_sums(flights), F.col("poll_day"), poll_days)
    if weather_days:
        before = store.read("stg_weather_daily", schemas.DAILY_WEATHER, weather_days)
        readings = store.read("weather_raw", schemas.WEATHER_RAW, weather_days)
        store.replace("stg_weather_daily", staging.stg_weather_daily(readings), F.col("weather_date"), weather_days)
        if store.days("delay_sums") - inter_days:
            changed = _changed(before, store.read("stg_weather_daily", schemas.DAILY_WEATHER, weather_days))
            older = store.read("delay_sums", delay_sums.SCHEMA, store.days("delay_sums") - inter_days)
            met = reduce(DataFrame.union, [
                older.where(F.col("grouping") == side).join(
                    changed, (F.col(f"{side}_iata") == F.col("_airport")) & (F.col(f"{side}_date") == F.col("_date")), "left_semi")
                for side in ("departure", "arrival")])
            inter_days |= days_of(met, F.col("poll_day"))
    if inter_days:
        flights = staging.stg_flights(store.read("flights_raw", schemas.FLIGHTS_RAW, inter_days))
        daily = store.read("stg_weather_daily", schemas.DAILY_WEATHER)
        inter = enrich.flights_inter(flights, daily, store.rows("stg_weather_daily"), keep=["ingestion_timestamp"])
        store.replace("flights_inter", inter, utc_date("ingestion_timestamp"), inter_days)


def marts(store: Warehouse) -> dict[str, DataFrame]:
    """The six marts over the stored tables."""
    return delay_sums.marts_of_sums(store.read("delay_sums", delay_sums.SCHEMA),
                                    store.read("stg_weather_daily", schemas.DAILY_WEATHER))


def publish(store: Warehouse) -> None:
    """Name the stored tables, the staging models and the marts as views, for SQL."""
    raw = {name: publish_view(store.read(name, schema), name) for name, (schema, _, _) in RAW.items()}
    publish_view(staging.stg_flights(raw["flights_raw"]), "stg_flights")
    publish_view(staging.stg_weather(raw["weather_raw"]), "stg_weather")
    publish_view(store.read("stg_weather_daily", schemas.DAILY_WEATHER), "stg_weather_daily")
    publish_view(store.read("flights_inter", schemas.FLIGHTS_INTER), "flights_inter")
    for name, mart in marts(store).items():
        publish_view(mart, name)


def _open(spark: SparkSession, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or session.work_area(spark, "warehouse"))


def run_chain(store: Warehouse, flights: DataFrame, weather: DataFrame, tables: Tables) -> dict[str, int]:
    """One run over flight and weather responses: land, merge, update, and commit all as one version.

    Weather lands first. Returns the rows landed, and the flight rows stored before
    that the run replaced. A run that changes nothing makes no version.
    """
    landing = Landing(f"{store.root}/landing")
    readings, _ = land_weather(weather, landing)
    polls = land_flights(flights, tables.tracked_airports, landing)
    new = "flights_raw" not in store.tables
    stored = tables.flights_raw.count() if new else store.rows("flights_raw")
    weather_days = merge_rows(store, "weather_raw", readings, tables.weather_raw)
    poll_days = merge_rows(store, "flights_raw", polls, tables.flights_raw)
    if weather_days or poll_days:
        update_models(store, poll_days, weather_days)
        store.commit()
    landed = {"flights_landed": polls.count(), "weather_landed": readings.count()}
    return landed | {"flights_replaced": stored + landed["flights_landed"] - store.rows("flights_raw")}


def upsert_raw_flights(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Land the flight responses of ``folder`` and merge their rows into the stored ``flights_raw``."""
    t, store = Tables(spark, folder), _open(spark, warehouse)
    landed = land_flights(t.flight_responses, t.tracked_airports, Landing(f"{store.root}/landing"))
    if days := merge_rows(store, "flights_raw", landed, t.flights_raw):
        if store.days("flights_inter"):
            update_models(store, days, set())
        store.commit()
    return store.read("flights_raw", schemas.FLIGHTS_RAW)


def upsert_raw_weather(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Land the weather responses of ``folder`` and merge their readings into the stored ``weather_raw``."""
    t, store = Tables(spark, folder), _open(spark, warehouse)
    landed, _ = land_weather(t.weather_responses, Landing(f"{store.root}/landing"))
    if days := merge_rows(store, "weather_raw", landed, t.weather_raw):
        if store.days("flights_inter"):
            update_models(store, set(), days)
        store.commit()
    return store.read("weather_raw", schemas.WEATHER_RAW)


def landing_to_marts(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Land all responses of ``folder``, merge them, bring all models up to date, and name them as views.

    Returns the enriched flight table.
    """
    t, store = Tables(spark, folder), _open(spark, warehouse)
    run_chain(store, t.flight_responses, t.weather_responses, t)
    publish(store)
    return store.read("flights_inter", schemas.FLIGHTS_INTER)


def _week(time: str) -> Column:
    """The Monday of a time's UTC week."""
    return F.date_trunc("week", time).cast("date")


def run_history(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """The chain run week by week, oldest first: what each run loaded, and the headline KPIs after it."""
    t, store = Tables(spark, folder), _open(spark, warehouse)
    weeks = t.flight_responses.select(_week("fetched_at")).union(t.weather_responses.select(_week("fetched_at"))).distinct()
    lines = []
    for monday in sorted(r[0] for r in weeks.collect()):
        within = F.col("fetched_at").between(
            F.lit(monday.isoformat()).cast("timestamp"),
            F.lit((monday + dt.timedelta(days=7)).isoformat()).cast("timestamp") - F.expr("INTERVAL 0.000001 SECOND"))
        loaded = run_chain(store, t.flight_responses.where(within), t.weather_responses.where(within), t)
        sums = store.read("delay_sums", delay_sums.SCHEMA)
        after = delay_sums.delay_percentage(sums).first()
        matched = delay_sums.matched_arrivals(sums, store.read("stg_weather_daily", schemas.DAILY_WEATHER)).first()[0]
        lines.append((monday, loaded["flights_landed"], loaded["flights_replaced"], store.rows("flights_raw"),
                      loaded["weather_landed"], store.rows("weather_raw"), matched,
                      *[after[f"{side}_delay_percentage"] for side in ("arrival", "departure", "total")]))
    return spark.createDataFrame(lines, (
        "run_week date, flights_landed bigint, flights_replaced bigint, flights_stored bigint, weather_landed bigint, "
        "weather_stored bigint, arrival_matched bigint, arrival_delay_percentage double, "
        "departure_delay_percentage double, total_delay_percentage double"))


# Reference SQL (DuckDB): what each merged table must hold.
def _raw_flights_sql() -> str:
    from flightgauge.operators.ingest import INGEST_FLIGHTS_SQL
    cols = ", ".join(schemas.FLIGHTS_RAW_COLUMNS)
    return (f"WITH n AS ({INGEST_FLIGHTS_SQL})\n"
            f"SELECT {cols} FROM flights_raw WHERE ingestion_timestamp NOT IN "
            f"(SELECT ingestion_timestamp FROM n)\nUNION ALL SELECT {cols} FROM n")


def _raw_weather_sql() -> str:
    from flightgauge.operators.ingest import INGEST_WEATHER_SQL
    cols = ", ".join(f'"{c}"' for c in schemas.WEATHER_RAW_COLUMNS)
    return (f"WITH n AS ({INGEST_WEATHER_SQL})\n"
            f"SELECT {cols} FROM weather_raw w WHERE NOT EXISTS (SELECT 1 FROM n "
            f"WHERE n.airport_iata = w.airport_iata AND n.\"timestamp\" = w.\"timestamp\")\n"
            f"UNION ALL SELECT {cols} FROM n")


UPSERT_RAW_FLIGHTS_SQL = _raw_flights_sql()
UPSERT_RAW_WEATHER_SQL = _raw_weather_sql()
LANDING_TO_MARTS_SQL = f"""
WITH merged_flights AS ({UPSERT_RAW_FLIGHTS_SQL}), merged_weather AS ({UPSERT_RAW_WEATHER_SQL})
SELECT * FROM ({enrich.FLIGHTS_INTER_SQL.replace("flights_raw", "merged_flights").replace("weather_raw", "merged_weather")})
"""
