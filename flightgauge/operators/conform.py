"""One spelling for every airport, airline and flight number.

Feeds write one airport's code in either case and its name in several ways, which
splits it over several rows of a mart. Codes and numbers are conformed by themselves;
names are then taken from one small table with the commonest name of each code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightgauge.operators.enrich import BROADCAST_LIMIT_ROWS, bounded_broadcast
from flightgauge.schemas import FLIGHTS_RAW_COLUMNS

_SPACE = " \t\r\n"
_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Code columns, with the kind of thing they name and the column of its name.
_NAMED = {"departure_iata": ("airport", "departure_airport"), "arrival_iata": ("airport", "arrival_airport"),
          "airline_icao": ("airline", "airline_name")}


def _trimmed(name: str) -> Column:
    return F.btrim(F.col(name), F.lit(_SPACE))


def conform_codes(raw: DataFrame) -> DataFrame:
    """Raw flights with trimmed upper-case codes and flight numbers without leading zeros; empty ones are NULL."""
    codes = {c: F.nullif(F.translate(_trimmed(c), _LOWER, _UPPER), F.lit("")) for c in _NAMED}
    number = F.regexp_replace(_trimmed("flight_number"), r"(?s)^[0 \t\r\n]+(.)", "$1")
    return raw.select(*FLIGHTS_RAW_COLUMNS).withColumns(codes | {"flight_number": F.nullif(number, F.lit(""))})


def code_names(flights: DataFrame) -> DataFrame:
    """``kind`` (airport or airline), ``code`` and its commonest ``name``; of equally common ones, the smallest."""
    mentions = flights.select(F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(code).alias("code"), F.col(name).alias("name"))
        for code, (kind, name) in _NAMED.items()]))).where("code is not null and name is not null")
    counted = mentions.groupBy("kind", "code", "name").agg(F.count(F.lit(1)).alias("mentions"))
    return counted.groupBy("kind", "code").agg(F.min_by("name", F.struct(-F.col("mentions"), "name")).alias("name"))


def conform_names(flights: DataFrame, names: DataFrame, name_rows: int | None = None,
                  broadcast_limit: int = BROADCAST_LIMIT_ROWS) -> DataFrame:
    """Flights whose coded airports and airlines have the names of ``code_names``; others keep theirs.

    ``name_rows`` is the counted size of ``names``, which decides whether they are broadcast.
    """
    names, out = bounded_broadcast(names, name_rows, broadcast_limit), flights
    for code, (kind, name) in _NAMED.items():
        known = names.where(F.col("kind") == kind).select(F.col("code").alias("_code"), F.col("name").alias("_name"))
        out = (out.join(known, F.col(code) == F.col("_code"), "left")
               .withColumn(name, F.when(F.col(code).isNull(), F.col(name)).otherwise(F.col("_name"))).drop("_code", "_name"))
    return out.select(*FLIGHTS_RAW_COLUMNS)


# Reference SQL (DuckDB).
def _code_sql(column: str) -> str:
    return f"nullif(translate(trim({column}, e' \\t\\r\\n'), '{_LOWER}', '{_UPPER}'), '') AS {column}"


CONFORM_CODES_SQL = f"""
SELECT * REPLACE ({", ".join(map(_code_sql, _NAMED))},
  nullif(regexp_replace(trim(flight_number, e' \\t\\r\\n'), '^[0 \\t\\r\\n]+(.)', '\\1', 's'), '') AS flight_number)
FROM (SELECT {", ".join(FLIGHTS_RAW_COLUMNS)} FROM flights_raw)
"""

CONFORM_FLIGHTS_SQL = f"""
WITH c AS ({CONFORM_CODES_SQL}),
m AS (SELECT 'airport' AS kind, departure_iata AS code, departure_airport AS name FROM c
      UNION ALL SELECT 'airport', arrival_iata, arrival_airport FROM c
      UNION ALL SELECT 'airline', airline_icao, airline_name FROM c),
n AS (SELECT kind, code, name FROM m WHERE code IS NOT NULL AND name IS NOT NULL GROUP BY kind, code, name
      QUALIFY row_number() OVER (PARTITION BY kind, code ORDER BY count(*) DESC, name) = 1)
SELECT c.* REPLACE (
  CASE WHEN departure_iata IS NULL THEN departure_airport ELSE d.name END AS departure_airport,
  CASE WHEN arrival_iata IS NULL THEN arrival_airport ELSE a.name END AS arrival_airport,
  CASE WHEN airline_icao IS NULL THEN airline_name ELSE l.name END AS airline_name)
FROM c LEFT JOIN n d ON d.kind = 'airport' AND d.code = departure_iata
LEFT JOIN n a ON a.kind = 'airport' AND a.code = arrival_iata
LEFT JOIN n l ON l.kind = 'airline' AND l.code = airline_icao
"""
