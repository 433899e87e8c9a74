"""Merges into stored tables: the current flight state, flight history, and models by date.

* The current flight state keeps, per flight, the rows of its latest poll.
  It is stored partitioned by flight date, and a batch rewrites only the
  dates it touches (dynamic partition overwrite), so the cost of a merge
  follows the batch, not the table's history.
* The flight history keeps one row per period without a change. It is stored and
  merged in the same way, and a late poll corrects the versions stored before.
* The model refresh recomputes daily weather and the enriched table only for
  the dates touched by rows that arrived after the previous build.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightgauge import schemas, session
from flightgauge.functions import utc_date
from flightgauge.operators import enrich, history, observations, staging
from flightgauge.sources import Tables
from flightgauge.sources.tables import path_exists


class PartitionedTable:
    """A parquet table partitioned by one date column, rewritten one date at a time.

    All its state is in the folder ``path``, so a later run continues where an earlier one ended.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, date_column: str):
        self.spark, self.path, self.schema = spark, path, schema
        self.date_column = date_column

    def read(self) -> DataFrame:
        """The whole table (empty before the first write)."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def dates_of(self, df: DataFrame) -> list:
        """The distinct dates a change touches (bounded by the change's date span)."""
        return [r[0] for r in df.select(self.date_column).distinct().collect()]

    def read_dates(self, dates: list) -> DataFrame:
        """Rows of the given dates only; the filter prunes partitions at the scan."""
        c = F.col(self.date_column)
        known = [d for d in dates if d is not None]
        cond = c.isin(known) if known else F.lit(False)
        if any(d is None for d in dates):
            cond = cond | c.isNull()
        return self.read().where(cond)

    def overwrite_dates(self, rows: DataFrame) -> None:
        """Replace the partitions of the dates present in ``rows`` with ``rows``.

        ``rows`` may be computed from this table: Spark writes them beside it and
        swaps the partitions only when all tasks are done. Rows are spread by date,
        and adaptive execution splits a large date over several tasks.
        """
        (rows.hint("rebalance", self.date_column)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.date_column).parquet(self.path))


def merge_flight_batch(state: PartitionedTable, batch: DataFrame) -> None:
    """Merge one batch of polls into the current flight state, touching only its dates."""
    dates = state.dates_of(batch)
    if not dates:
        return
    merged = observations.merge_latest(state.read_dates(dates), batch)
    state.overwrite_dates(merged)


def _in_month(ts: str, first_day: dt.date):
    """``ts`` in the UTC month starting on ``first_day``, as a range the scan can use."""
    nxt = (first_day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return ((F.col(ts) >= F.lit(first_day.isoformat()).cast("timestamp"))
            & (F.col(ts) < F.lit(nxt.isoformat()).cast("timestamp")))


def monthly_batches(raw: DataFrame) -> Iterator[DataFrame]:
    """Raw flights as monthly batches of polls, newest first, so that older polls come late; the last comes twice."""
    month = F.trunc(F.to_date("ingestion_timestamp"), "month")
    months = sorted((r[0] for r in raw.select(month).distinct().collect()), reverse=True)
    for first_day in months + months[-1:]:
        yield raw.where(_in_month("ingestion_timestamp", first_day))


def extend_history(stored: PartitionedTable, batch: DataFrame) -> None:
    """Merge one batch of polls into the stored flight history, touching only its dates."""
    dates = stored.dates_of(batch)
    if dates:
        states = history.stored_states(stored.read_dates(dates)).unionByName(history.polled_states(batch))
        stored.overwrite_dates(history.flight_history(states))


def flight_status_history(spark: SparkSession, folder: str, history_folder: str | None = None) -> DataFrame:
    """Every flight's periods of unchanged status and delays, stored and extended batch by batch.

    ``flights_raw`` is loaded as monthly batches of polls. ``history_folder`` keeps
    the history between runs; without it, a new one is started.
    """
    raw = Tables(spark, folder).flights_raw
    stored = PartitionedTable(spark, history_folder or session.work_area(spark, "flight_history"),
                              history.HISTORY, "flight_date")
    for batch in monthly_batches(raw):
        extend_history(stored, batch)
    return stored.read().select(*history.HISTORY_COLUMNS)


def upsert_flight_status(spark: SparkSession, folder: str, state_folder: str | None = None) -> DataFrame:
    """Replay ``flights_raw`` as batches of polls into the current flight state.

    Polls are grouped into monthly batches by ingestion time and merged newest
    month first, so older batches arrive late, and the last batch is merged a
    second time; the state must come out the same as the latest observation of
    every flight. ``state_folder`` keeps the state between runs; without it, a new
    one is started.
    """
    raw = Tables(spark, folder).flights_raw.select(*schemas.FLIGHTS_RAW_COLUMNS)
    state = PartitionedTable(spark, state_folder or session.work_area(spark, "flight_state"),
                             schemas.FLIGHTS_RAW, "flight_date")
    for batch in monthly_batches(raw):
        merge_flight_batch(state, batch)
    return state.read().select(*schemas.FLIGHTS_RAW_COLUMNS)


def day_spans(dates: list) -> list[tuple]:
    """Sorted non-null dates merged into contiguous (first, last) spans."""
    spans: list[list] = []
    for d in sorted(d for d in dates if d is not None):
        if spans and (d - spans[-1][1]).days <= 1:
            spans[-1][1] = d
        else:
            spans.append([d, d])
    return [tuple(s) for s in spans]


def within_days(ts: str, dates: list):
    """``ts`` falls on one of ``dates`` (UTC), written as timestamp ranges.

    Range comparisons on the raw timestamp reach the parquet scan, where row
    groups outside every range are skipped by their min/max statistics; a
    test on ``to_date(ts)`` could not be pushed down.
    """
    cond = F.lit(False)
    for first, last in day_spans(dates):
        start = F.lit(first.isoformat()).cast("timestamp")
        end = F.lit((last + dt.timedelta(days=1)).isoformat()).cast("timestamp")
        cond = cond | ((F.col(ts) >= start) & (F.col(ts) < end))
    return cond


class ModelStore:
    """Daily weather (by weather date) and the enriched table (by flight date), stored."""

    def __init__(self, spark: SparkSession, root: str):
        self.daily = PartitionedTable(spark, f"{root}/stg_weather_daily", schemas.DAILY_WEATHER, "weather_date")
        self.inter = PartitionedTable(spark, f"{root}/flights_inter", schemas.FLIGHTS_INTER, "flight_date")

    def build(self, flights_raw: DataFrame, weather_raw: DataFrame) -> None:
        """Full build: daily weather first, then the enriched table from it."""
        self.daily.overwrite_dates(staging.stg_weather_daily(weather_raw))
        daily = self.daily.read()
        self.inter.overwrite_dates(enrich.flights_inter(staging.stg_flights(flights_raw), daily))

    def refresh(self, flights_raw: DataFrame, weather_raw: DataFrame,
                new_flights: DataFrame, new_weather: DataFrame) -> None:
        """Recompute only the dates that rows added since the last build touch.

        Weather dates touched by new readings are re-aggregated from all
        readings of those dates. Flight dates to rewrite are those of new
        flight rows, plus those of any flight whose departure or arrival
        weather date is a touched weather date.
        """
        weather_dates = self.daily.dates_of(new_weather.select(utc_date("timestamp").alias("weather_date")))
        if weather_dates:
            touched = weather_raw.where(within_days("timestamp", weather_dates))
            self.daily.overwrite_dates(staging.stg_weather_daily(touched))
        flight_dates = set(self.inter.dates_of(new_flights))
        if weather_dates:
            affected = flights_raw.where(F.col("flight_date").isin(weather_dates)
                                         | within_days("arrival_scheduled", weather_dates))
            flight_dates |= set(self.inter.dates_of(affected))
        if not flight_dates:
            return
        flight_dates = sorted(flight_dates, key=lambda d: (d is None, d))
        known = [d for d in flight_dates if d is not None]
        cond = F.col("flight_date").isin(known) if known else F.lit(False)
        if None in flight_dates:
            cond = cond | F.col("flight_date").isNull()
        rows = enrich.flights_inter(staging.stg_flights(flights_raw.where(cond)), self.daily.read())
        self.inter.overwrite_dates(rows)


def refresh_models_by_date(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Build the models from rows before ``cutoff``, then refresh them with the rest.

    Without a cutoff, the last seven days of polls before the newest one are
    treated as the rows added since the previous build.
    """
    t = Tables(spark, folder)
    flights_raw, weather_raw = t.flights_raw, t.weather_raw
    if cutoff is None:
        cutoff = flights_raw.agg(F.max("ingestion_timestamp") - F.expr("INTERVAL 7 DAYS")).first()[0]
    cut = F.lit(cutoff).cast("timestamp")
    store = ModelStore(spark, session.work_area(spark, "model_refresh"))
    store.build(flights_raw.where(F.col("ingestion_timestamp") < cut),
                weather_raw.where(F.col("timestamp") < cut))
    store.refresh(flights_raw, weather_raw,
                  flights_raw.where(F.col("ingestion_timestamp") >= cut),
                  weather_raw.where(F.col("timestamp") >= cut))
    return store.inter.read().select(*enrich.FLIGHTS_INTER_COLUMNS)
