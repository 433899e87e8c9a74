"""Merges of new raw rows, which replace what came from the same source before."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightgauge import schemas


def merge_polls(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Current raw flights minus every poll present in ``new_rows``, plus ``new_rows``.

    A poll is identified by its ingestion time; the anti join runs against the
    distinct new poll times, a set bounded by the number of polls.
    """
    polls = new_rows.select("ingestion_timestamp").distinct()
    kept = (current.join(polls, "ingestion_timestamp", "left_anti")
            .select(*schemas.FLIGHTS_RAW_COLUMNS))
    return kept.unionByName(new_rows.select(*schemas.FLIGHTS_RAW_COLUMNS))


def merge_readings(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Current readings minus those whose (airport, timestamp) reappears, plus ``new_rows``."""
    ids = new_rows.select("airport_iata", "timestamp").distinct()
    kept = (current.join(ids, ["airport_iata", "timestamp"], "left_anti")
            .select(*schemas.WEATHER_RAW_COLUMNS))
    return kept.unionByName(new_rows.select(*schemas.WEATHER_RAW_COLUMNS))
