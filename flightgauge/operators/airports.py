"""Tracked airports: coordinates from the airport directory, checks, request plan.

The directory's row order matters: a code can appear several times (closed
predecessors first), and the first row in file order wins even when its
coordinates are missing. File order is restored from the scan's own metadata
(file path, then row index within the file), so no ordering is assumed from
partitioning. The first row per code is a ``min_by`` aggregate, which is
partial per task, instead of a sort of the whole directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightgauge.operators.ingest import tracked_codes

# Query string of a weather request: hourly variables and the current snapshot.
WEATHER_QUERY = "&hourly=temperature_2m,precipitation,weathercode&current_weather=true"

# Fractional digits up to which a coordinate is tried for a shorter text than its own.
SHORT_DECIMALS = 15


def with_file_order(directory: DataFrame) -> DataFrame:
    """Adds ``file_order``: (file path, row index), the row's place in the parquet files.

    A directory read from CSV already carries its own ``file_order``.
    """
    if "file_order" in directory.columns:
        return directory
    return directory.withColumn(
        "file_order", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))


def first_match(directory: DataFrame, key: str, order: str, *values: str) -> DataFrame:
    """Per ``key``, the ``values`` of the row that comes first by ``order``, even if NULL."""
    return directory.groupBy(key).agg(
        F.min_by(F.struct(*values), F.col(order)).alias("first"),
        F.count(F.lit(1)).alias("rows"),
    )


def airport_coordinates(tracked: DataFrame, directory: DataFrame) -> DataFrame:
    """One row per tracked code with the first exact directory match's coordinates."""
    codes = tracked_codes(tracked)
    candidates = with_file_order(directory).join(codes, F.col("iata_code") == F.col("code"), "left_semi")
    firsts = first_match(candidates, "iata_code", "file_order", "latitude_deg", "longitude_deg")
    return (tracked.select(F.col("iata_code").alias("iata")).distinct()
            .join(firsts, F.col("iata") == F.col("iata_code"), "left")
            .select("iata",
                    F.col("first.latitude_deg").alias("latitude"),
                    F.col("first.longitude_deg").alias("longitude")))


def lookup_object(coords: DataFrame) -> DataFrame:
    """The lookup as one JSON object text ``{code: [latitude, longitude]}``, NULLs kept.

    This gathers one entry per tracked airport into one row, which the file
    format demands; the tracked list is the bound.
    """
    entries = F.sort_array(F.collect_list(F.struct("iata", F.array("latitude", "longitude"))))
    return coords.agg(F.to_json(F.map_from_entries(entries)).alias("value"))


def parse_lookup_object(text: DataFrame) -> DataFrame:
    """Lookup rows ``(iata, latitude, longitude)`` from the JSON object text."""
    parsed = F.from_json(F.col("value"), "map<string, array<double>>")
    return (text.select(F.explode(parsed).alias("iata", "coords"))
            .select("iata", F.col("coords")[0].alias("latitude"), F.col("coords")[1].alias("longitude")))


def plain_decimal(x: Column) -> Column:
    """Shortest fixed-point text that reads back as the same double, one decimal at least."""
    out = None
    for d in range(1, SHORT_DECIMALS + 1):
        cond = F.round(x, d) == x
        text = F.format_string(f"%.{d}f", x)
        out = F.when(cond, text) if out is None else out.when(cond, text)
    digits = x.cast("string").cast("decimal(38,34)").cast("string")
    return F.when(x.isNotNull(), out.otherwise(F.regexp_replace(digits, "0+$", "")))


def weather_request_plan(coords: DataFrame, base_url: str) -> DataFrame:
    """One weather request per tracked code; NULL url when a coordinate is missing."""
    lat, lon = F.col("latitude"), F.col("longitude")
    url = F.when(lat.isNotNull() & lon.isNotNull(), F.concat(
        F.lit(base_url + "?latitude="), plain_decimal(lat),
        F.lit("&longitude="), plain_decimal(lon), F.lit(WEATHER_QUERY)))
    return coords.select("iata", url.alias("url"))


def _normalised(c: Column) -> Column:
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def airport_lookup_issues(tracked: DataFrame, directory: DataFrame) -> DataFrame:
    """Per tracked code: exact and near-miss directory rows, and the first exact match."""
    codes = tracked_codes(tracked)
    rows = (with_file_order(directory)
            .withColumn("_key", F.explode(F.array_distinct(F.array("iata_code", _normalised(F.col("iata_code"))))))
            .join(codes, F.col("_key") == F.col("code")))
    exact = F.col("iata_code") == F.col("code")
    per_code = rows.groupBy("code").agg(
        F.count(F.when(exact, 1)).alias("exact_rows"),
        F.count(F.when(~exact, 1)).alias("near_rows"),
        F.min_by(F.when(exact, F.struct(
            F.col("airport_id"), F.col("latitude_deg").isNull().alias("lat_null"),
            F.col("longitude_deg").isNull().alias("lon_null"))),
            F.when(exact, F.col("file_order"))).alias("first"),
    )
    return (tracked.select(F.col("iata_code").alias("iata")).distinct()
            .join(per_code, F.col("iata") == F.col("code"), "left")
            .select("iata",
                    F.coalesce("exact_rows", F.lit(0)).alias("exact_rows"),
                    F.coalesce("near_rows", F.lit(0)).alias("near_rows"),
                    F.col("first.airport_id").alias("first_airport_id"),
                    F.col("first.lat_null").alias("first_latitude_null"),
                    F.col("first.lon_null").alias("first_longitude_null")))
