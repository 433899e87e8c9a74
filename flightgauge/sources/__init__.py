"""Readers and writers: parquet tables, landed JSON lines, catalog tables."""

from flightgauge.sources.tables import read_table, Tables
from flightgauge.sources.catalog import publish_view, store_table
from flightgauge.sources.landing import (
    read_flight_responses,
    read_weather_responses,
    read_landed_flights,
    read_landed_weather,
    write_landed_flights,
    write_landed_weather,
)

__all__ = [
    "read_table",
    "Tables",
    "publish_view",
    "store_table",
    "read_flight_responses",
    "read_weather_responses",
    "read_landed_flights",
    "read_landed_weather",
    "write_landed_flights",
    "write_landed_weather",
]
