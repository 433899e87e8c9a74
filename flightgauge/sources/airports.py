"""The airport directory as CSV, and the tracked-airport lookup object.

The directory CSV has a header; fields may hold commas, doubled quotes, line
breaks and non-Latin text, and an empty field is NULL. Columns are selected by header name (never by position) and
cast, and each row keeps its place in the files, because the first row for a
code is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Directory columns and their types.
DIRECTORY_COLUMNS = {
    "airport_id": "bigint", "ident": "string", "kind": "string", "name": "string",
    "latitude_deg": "double", "longitude_deg": "double", "elevation_ft": "bigint",
    "country_name": "string", "municipality": "string", "iata_code": "string",
}


def read_airport_directory_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the directory CSV with a ``file_order`` column (file, row).

    Records may span lines, so each file is read by one task, from its start to its end.
    """
    raw = (spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
           .option("mode", "FAILFAST").csv(path))
    order = F.struct(F.col("_metadata.file_path"), F.monotonically_increasing_id().alias("row"))
    present = [c for c in DIRECTORY_COLUMNS if c in raw.columns]
    return raw.select(*[_typed(c) for c in present], order.alias("file_order"))


def _typed(name: str):
    kind = DIRECTORY_COLUMNS[name]
    text = F.when(F.col(name) != "", F.col(name))
    if kind == "bigint":
        # Whole numbers may be written as "280" or "280.0"; other text fails the read.
        return F.coalesce(text.try_cast("bigint"), text.cast("double").cast("bigint")).alias(name)
    return text.cast(kind).alias(name)


def load_airport_directory(spark: SparkSession, path: str) -> DataFrame:
    """The directory CSV as a typed table; ``position`` (from 1) is a record's place in its files.

    Rows are numbered within each file, and the files by name; only one count for each
    file is brought together.
    """
    rows = read_airport_directory_csv(spark, path).withColumn("file", F.col("file_order.file_path"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.count(F.lit(1)).alias("rows")).select(
        "file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("file").orderBy("file_order"))
    return rows.withColumn("place", place).join(files, "file").select(
        (F.col("before") + F.col("place")).alias("position"), *DIRECTORY_COLUMNS)


def read_airport_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved lookup object back as ``(iata, latitude, longitude)`` rows."""
    from flightgauge.operators.airports import parse_lookup_object
    return parse_lookup_object(spark.read.text(path, wholetext=True))


def write_airport_lookup(coords: DataFrame, path: str) -> None:
    """Save the lookup rows as one JSON object ``{code: [latitude, longitude]}`` in one file.

    ``path`` must not exist yet; an existing lookup is never replaced.
    """
    from flightgauge.operators.airports import lookup_object
    lookup_object(coords).coalesce(1).write.mode("errorifexists").text(path)
