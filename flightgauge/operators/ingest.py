"""Ingestion: landed API responses to raw flight rows and raw weather readings.

Bodies are parsed once each into Spark's VARIANT (``with_document``), then read
with the declared payload schema; that tells a body that is not a JSON object (NULL
payload) apart from one whose sections are JSON null (``is_variant_null``)
or simply missing. Everything is a narrow, per-row expression: ingestion never
shuffles except to count, and the only join is against the tracked-airport
list, broadcast once its counted size is known to be small.

Flights: the first ``cap`` elements of each page are exploded with their
position; an element is dropped when either end or either code is missing
(NULL or ''); it is kept when either code exactly equals a tracked code.

Weather: a response is rejected with the first matching reason
(``no_answer``, ``http_error``, ``bad_json``, ``null_section``,
``null_precipitation``); every other response gives one reading, with
precipitation the mean of the hourly forecast (0 when there is none).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightgauge.functions import array_mean
from flightgauge.schemas import FLIGHT_PAYLOAD, WEATHER_PAYLOAD

# Flights read from each page, in array order, like the API request limit.
DEFAULT_CAP = 100

# Tracked lists up to this many codes are broadcast to the element filter.
TRACKED_BROADCAST_LIMIT = 100_000

# Reasons a weather response is set aside, in the order they are tested.
WEATHER_REJECT_REASONS = ["no_answer", "http_error", "bad_json", "null_section", "null_precipitation"]

# Outcomes of a flight response.
FLIGHT_OUTCOMES = ["no_answer", "http_error", "bad_json", "ok"]


def with_document(responses: DataFrame) -> DataFrame:
    """Adds ``document``: the body as VARIANT, NULL unless the whole text is one JSON value.

    The parser stops after the first value and ignores what follows, so the body
    is parsed as the first element of an array whose second is the body's hash:
    that is only found there if nothing but the value came before it. Of a
    repeated key the last value counts.

    The array's element comes from ``explode_outer``, which later filters cannot
    be pushed below; otherwise they would parse every body again.
    """
    mark = F.xxhash64("body")
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("\n,"), mark.cast("string"), F.lit("]")))
    parsed = responses.select("*", F.explode_outer(F.array(F.struct(pair.alias("pair"), mark.alias("mark"))))
                              .alias("parsed"))
    whole = F.try_variant_get("parsed.pair", "$[1]", "bigint") == F.col("parsed.mark")
    return parsed.withColumn(
        "document", F.when(whole, F.try_variant_get("parsed.pair", "$[0]", "variant"))).drop("parsed", "body")


def flight_page(responses: DataFrame) -> DataFrame:
    """Adds ``outcome`` and the parsed ``page`` (NULL unless the body is a JSON object)."""
    status = F.col("status")
    parsed = with_document(responses).withColumn(
        "page", F.when(status == 200, F.try_variant_get("document", "$", FLIGHT_PAYLOAD))).drop("document")
    outcome = (F.when(status.isNull(), "no_answer")
               .when(status != 200, "http_error")
               .when(F.col("page").isNull(), "bad_json")
               .otherwise("ok"))
    return parsed.withColumn("outcome", outcome)


def tracked_codes(tracked: DataFrame, column: str = "iata_code") -> DataFrame:
    """Distinct tracked codes, broadcast when their count is within the limit."""
    codes = tracked.select(F.col(column).alias("code")).where(F.col("code").isNotNull()).distinct()
    if codes.count() <= TRACKED_BROADCAST_LIMIT:
        codes = F.broadcast(codes)
    return codes


def explode_flights(pages: DataFrame, cap: int | None = DEFAULT_CAP, keep_empty: bool = False) -> DataFrame:
    """One row per element of each page's ``data`` array, with its ``position`` from 0.

    Only the first ``cap`` elements are taken (the request limit), cut before
    exploding so the rest never become rows. A missing, null or empty array
    gives no rows, or with ``keep_empty`` one row with NULL ``position``.
    (The outer form is used for both: Spark adds a filter on the array below the
    plain one, which would read each page twice.)
    """
    data = F.col("page.data")
    first = data if cap is None else F.slice(data, 1, cap)
    elements = pages.select("*", F.posexplode_outer(first).alias("position", "f")).drop("page")
    return elements if keep_empty else elements.where(F.col("position").isNotNull())


def endpoints_present(f: Column | None = None) -> Column:
    """Both ends present with non-empty codes (a blank ' ' code counts as present)."""
    f = F.col("f") if f is None else f
    dep, arr = f.getField("departure"), f.getField("arrival")
    dep_code, arr_code = dep.getField("iata"), arr.getField("iata")
    ok = (f.isNotNull() & dep.isNotNull() & arr.isNotNull()
          & dep_code.isNotNull() & arr_code.isNotNull() & (dep_code != "") & (arr_code != ""))
    return F.coalesce(ok, F.lit(False))


def require_endpoints(elements: DataFrame) -> DataFrame:
    """Drops elements missing either end or either code."""
    return elements.where(endpoints_present())


def flag_region(elements: DataFrame, tracked: DataFrame) -> DataFrame:
    """Adds ``in_region``: either code exactly equals a tracked code (case and spaces count).

    Two left joins against the distinct tracked codes, broadcast after they
    are counted; an OR of two equalities never becomes a nested-loop join.
    """
    codes = tracked_codes(tracked)
    dep_codes = codes.select(F.col("code").alias("_dep_tracked"))
    arr_codes = codes.select(F.col("code").alias("_arr_tracked"))
    flagged = (elements
               .join(dep_codes, F.col("f.departure.iata") == F.col("_dep_tracked"), "left")
               .join(arr_codes, F.col("f.arrival.iata") == F.col("_arr_tracked"), "left"))
    return (flagged
            .withColumn("in_region", F.col("_dep_tracked").isNotNull() | F.col("_arr_tracked").isNotNull())
            .drop("_dep_tracked", "_arr_tracked"))


def filter_region(elements: DataFrame, tracked: DataFrame) -> DataFrame:
    """Keeps elements touching a tracked airport at either end."""
    return flag_region(elements, tracked).where(F.col("in_region")).drop("in_region")


def flight_elements(responses: DataFrame, tracked: DataFrame, cap: int = DEFAULT_CAP,
                    keep_empty: bool = False) -> DataFrame:
    """Every element within the cap, flagged ``endpoints_ok`` and ``in_region``, with ``entries``.

    With ``keep_empty`` a response with no elements still gives one row whose
    ``position`` is NULL (used to account for every response).
    """
    data = F.col("page.data")
    pages = flight_page(responses).withColumn(
        "entries", F.when(F.col("outcome") == "ok", F.when(data.isNull(), F.lit(0)).otherwise(F.size(data))))
    elements = explode_flights(pages, cap, keep_empty).withColumn("endpoints_ok", endpoints_present())
    return flag_region(elements, tracked)


def flatten_flights(elements: DataFrame) -> DataFrame:
    """The raw flight columns of each element (with ``batch_id`` and ``position``).

    Dates and scheduled times are typed (offsets honoured); actual times and
    delays keep their JSON text; fields of a missing airline or flight are NULL.
    """
    f = F.col("f")

    def end(side: str, field: str) -> Column:
        return f.getField(side).getField(field)

    return elements.select(
        "batch_id",
        F.col("position").cast("int").alias("position"),
        f.getField("flight_date").try_cast("date").alias("flight_date"),
        f.getField("flight_status").alias("flight_status"),
        end("departure", "airport").alias("departure_airport"),
        end("departure", "iata").alias("departure_iata"),
        end("departure", "scheduled").try_cast("timestamp").alias("departure_scheduled"),
        end("departure", "actual").alias("departure_actual"),
        end("departure", "delay").alias("departure_delay"),
        end("arrival", "airport").alias("arrival_airport"),
        end("arrival", "iata").alias("arrival_iata"),
        end("arrival", "scheduled").try_cast("timestamp").alias("arrival_scheduled"),
        end("arrival", "actual").alias("arrival_actual"),
        end("arrival", "delay").alias("arrival_delay"),
        f.getField("airline").getField("name").alias("airline_name"),
        f.getField("airline").getField("icao").alias("airline_icao"),
        f.getField("flight").getField("number").alias("flight_number"),
        "fetched_at",
    )


def stamp_ingestion(flights: DataFrame, poll_time: str = "fetched_at") -> DataFrame:
    """Adds ``ingestion_timestamp``: the time of the poll every row of a page shares."""
    return flights.withColumn("ingestion_timestamp", F.col(poll_time)).drop(poll_time)


def ingest_flights(responses: DataFrame, tracked: DataFrame, cap: int = DEFAULT_CAP, parsed: bool = False) -> DataFrame:
    """Raw flight rows (with ``batch_id`` and ``position``) for flights touching a tracked code.

    ``parsed`` says that the responses are those ``flight_page`` gave.
    """
    pages = responses if parsed else flight_page(responses)
    elements = filter_region(require_endpoints(explode_flights(pages, cap)), tracked)
    return stamp_ingestion(flatten_flights(elements))


def flight_response_audit(responses: DataFrame, tracked: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Per response: outcome and where every element of the page went.

    Elements of one response are exploded inside the task that read it, so
    the partial aggregate per response happens before the shuffle.
    """
    elements = flight_elements(responses, tracked, cap, keep_empty=True)
    is_elem = F.col("position").isNotNull()
    counted = elements.groupBy("object_name", "batch_id", "fetched_at", "outcome", "entries").agg(
        F.count(F.when(is_elem & ~F.col("endpoints_ok"), 1)).alias("missing_endpoint"),
        F.count(F.when(is_elem & F.col("endpoints_ok") & ~F.col("in_region"), 1)).alias("outside_region"),
        F.count(F.when(is_elem & F.col("endpoints_ok") & F.col("in_region"), 1)).alias("kept"),
    )
    ok = F.col("outcome") == "ok"

    def when_ok(c: Column) -> Column:
        return F.when(ok, c.cast("int"))

    return counted.select(
        "object_name", "batch_id", "fetched_at", "outcome",
        when_ok(F.col("entries")).alias("entries"),
        when_ok(F.greatest(F.col("entries") - F.lit(cap), F.lit(0))).alias("over_cap"),
        when_ok(F.col("missing_endpoint")).alias("missing_endpoint"),
        when_ok(F.col("outside_region")).alias("outside_region"),
        when_ok(F.col("kept")).alias("kept"),
    )


def classify_weather(responses: DataFrame, **more: Column) -> DataFrame:
    """Each response with its ``reason`` (NULL when accepted) and its reading's fields.

    The output is compact (no body, no arrays), so it can be kept in memory
    between the writes of the readings and of the rejects. ``more`` names further
    columns to take from the ``document``.
    """
    v = F.col("document")
    doc = F.try_variant_get(v, "$", WEATHER_PAYLOAD)
    status = F.col("status")
    null_section = (F.is_variant_null(F.try_variant_get(v, "$.current_weather", "variant"))
                    | F.is_variant_null(F.try_variant_get(v, "$.hourly", "variant")))
    parsed = with_document(responses).select("object_name", "batch_id", "fetched_at", "airport_iata", "status",
                              doc.alias("doc"), null_section.alias("null_section"),
                              *[c.alias(name) for name, c in more.items()])
    precipitation = F.col("doc.hourly.precipitation")
    reason = (F.when(status.isNull(), "no_answer")
              .when(status >= 400, "http_error")
              .when(F.col("doc").isNull(), "bad_json")
              .when(F.col("null_section"), "null_section")
              .when(F.coalesce(F.exists(precipitation, lambda x: x.isNull()), F.lit(False)),
                    "null_precipitation"))
    cw = F.col("doc.current_weather")
    return parsed.select(
        "object_name", "batch_id", "fetched_at", "airport_iata", "status",
        reason.alias("reason"),
        cw.getField("temperature").alias("temperature"),
        cw.getField("windspeed").alias("wind_speed"),
        array_mean(precipitation).alias("precipitation"),
        cw.getField("weathercode").alias("weathercode"),
        *more,
    )


def weather_readings(classified: DataFrame) -> DataFrame:
    """Accepted responses as readings: landed columns plus the response name and batch."""
    return classified.where(F.col("reason").isNull()).select(
        "object_name", "batch_id", F.col("fetched_at").alias("timestamp"), "airport_iata",
        "temperature", "wind_speed", "precipitation", "weathercode")


def weather_rejects(classified: DataFrame) -> DataFrame:
    """Rejected responses with their reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "object_name", "batch_id", "airport_iata", "fetched_at", "status", "reason")


def ingest_weather(responses: DataFrame, parsed: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split weather responses into (readings, rejects); together they cover every response.

    ``parsed`` says that the responses are those ``classify_weather`` gave.
    """
    classified = responses if parsed else classify_weather(responses)
    return weather_readings(classified), weather_rejects(classified)


def weather_reject_report(rejects: DataFrame) -> DataFrame:
    """Rejected responses per airport and reason, with first and last fetch time."""
    return rejects.groupBy("airport_iata", "reason").agg(
        F.count(F.lit(1)).alias("responses"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


# Reference SQL (DuckDB, parsing bodies with its own JSON functions).
_FLIGHT_OK = "status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'"

FLIGHT_ELEMENTS_SQL = f"""
WITH r AS (SELECT object_name, batch_id, fetched_at, status, body,
                  CASE WHEN status IS NULL THEN 'no_answer' WHEN status <> 200 THEN 'http_error'
                       WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'bad_json'
                       ELSE 'ok' END AS outcome
           FROM flight_responses),
p AS (SELECT *, CASE WHEN outcome = 'ok' AND json_type(body, '$.data') = 'ARRAY'
                     THEN json_array_length(body, '$.data') ELSE 0 END AS entries FROM r),
e AS (SELECT object_name, batch_id, fetched_at, unnest(range(0, CAST(least(entries, {DEFAULT_CAP}) AS BIGINT))) AS position,
             body FROM p WHERE outcome = 'ok'),
x AS (SELECT object_name, batch_id, fetched_at, CAST(position AS INTEGER) AS position,
             json_extract(body, '$.data[' || position || ']') AS f FROM e),
flags AS (SELECT *,
     coalesce(json_type(f, '$.departure'), 'NULL') <> 'NULL'
       AND coalesce(json_type(f, '$.arrival'), 'NULL') <> 'NULL'
       AND coalesce(f ->> '$.departure.iata', '') <> '' AND coalesce(f ->> '$.arrival.iata', '') <> ''
       AS endpoints_ok,
     (f ->> '$.departure.iata') IN (SELECT iata_code FROM tracked_airports)
       OR (f ->> '$.arrival.iata') IN (SELECT iata_code FROM tracked_airports) AS in_region
   FROM x)
"""

INGEST_FLIGHTS_SQL = FLIGHT_ELEMENTS_SQL + """
SELECT batch_id, position,
       TRY_CAST(f ->> '$.flight_date' AS DATE) AS flight_date, f ->> '$.flight_status' AS flight_status,
       f ->> '$.departure.airport' AS departure_airport, f ->> '$.departure.iata' AS departure_iata,
       TRY_CAST(f ->> '$.departure.scheduled' AS TIMESTAMPTZ) AS departure_scheduled,
       f ->> '$.departure.actual' AS departure_actual, f ->> '$.departure.delay' AS departure_delay,
       f ->> '$.arrival.airport' AS arrival_airport, f ->> '$.arrival.iata' AS arrival_iata,
       TRY_CAST(f ->> '$.arrival.scheduled' AS TIMESTAMPTZ) AS arrival_scheduled,
       f ->> '$.arrival.actual' AS arrival_actual, f ->> '$.arrival.delay' AS arrival_delay,
       f ->> '$.airline.name' AS airline_name, f ->> '$.airline.icao' AS airline_icao,
       f ->> '$.flight.number' AS flight_number, fetched_at AS ingestion_timestamp
FROM flags WHERE endpoints_ok AND in_region
"""

FLIGHT_RESPONSE_AUDIT_SQL = f"""
WITH el AS ({FLIGHT_ELEMENTS_SQL} SELECT * FROM flags),
c AS (SELECT object_name, count(*) FILTER (WHERE NOT endpoints_ok) AS missing_endpoint,
             count(*) FILTER (WHERE endpoints_ok AND NOT in_region) AS outside_region,
             count(*) FILTER (WHERE endpoints_ok AND in_region) AS kept
      FROM el GROUP BY 1),
r AS (SELECT object_name, batch_id, fetched_at,
             CASE WHEN status IS NULL THEN 'no_answer' WHEN status <> 200 THEN 'http_error'
                  WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'bad_json'
                  ELSE 'ok' END AS outcome, body
      FROM flight_responses)
SELECT r.object_name, r.batch_id, r.fetched_at, r.outcome,
       CASE WHEN outcome = 'ok' THEN CAST(CASE WHEN json_type(body, '$.data') = 'ARRAY'
            THEN json_array_length(body, '$.data') ELSE 0 END AS INTEGER) END AS entries,
       CASE WHEN outcome = 'ok' THEN CAST(greatest(CASE WHEN json_type(body, '$.data') = 'ARRAY'
            THEN CAST(json_array_length(body, '$.data') AS BIGINT) ELSE 0 END - {DEFAULT_CAP}, 0) AS INTEGER) END AS over_cap,
       CASE WHEN outcome = 'ok' THEN CAST(coalesce(c.missing_endpoint, 0) AS INTEGER) END AS missing_endpoint,
       CASE WHEN outcome = 'ok' THEN CAST(coalesce(c.outside_region, 0) AS INTEGER) END AS outside_region,
       CASE WHEN outcome = 'ok' THEN CAST(coalesce(c.kept, 0) AS INTEGER) END AS kept
FROM r LEFT JOIN c USING (object_name)
"""

WEATHER_CLASSIFIED_SQL = """
WITH w AS (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                          THEN body END AS doc
           FROM weather_responses),
c AS (SELECT *,
        CASE WHEN status IS NULL THEN 'no_answer'
             WHEN status >= 400 THEN 'http_error'
             WHEN doc IS NULL THEN 'bad_json'
             WHEN json_type(doc, '$.current_weather') = 'NULL' OR json_type(doc, '$.hourly') = 'NULL'
               THEN 'null_section'
             WHEN json_type(doc, '$.hourly.precipitation') = 'ARRAY'
                  AND list_contains(json_extract_string(doc, '$.hourly.precipitation[*]'), NULL) IS NOT DISTINCT FROM TRUE
               THEN 'null_precipitation'
             WHEN json_type(doc, '$.hourly.precipitation') = 'ARRAY'
                  AND EXISTS (SELECT 1 FROM (SELECT unnest(json_extract(doc, '$.hourly.precipitation[*]')) AS v)
                              WHERE json_type(v) = 'NULL')
               THEN 'null_precipitation'
        END AS reason
      FROM w)
"""

INGEST_WEATHER_SQL = WEATHER_CLASSIFIED_SQL + """
, p AS (SELECT *, CASE WHEN json_type(doc, '$.hourly.precipitation') = 'ARRAY'
                       THEN CAST(json_extract(doc, '$.hourly.precipitation') AS DOUBLE[]) END AS pr
        FROM c WHERE reason IS NULL)
SELECT object_name, batch_id, fetched_at AS "timestamp", airport_iata,
       CAST(doc ->> '$.current_weather.temperature' AS DOUBLE) AS temperature,
       CAST(doc ->> '$.current_weather.windspeed' AS DOUBLE) AS wind_speed,
       CASE WHEN len(pr) > 0 THEN list_reduce(pr, lambda a, x: a + x) / len(pr) ELSE 0.0 END AS precipitation,
       CAST(doc ->> '$.current_weather.weathercode' AS BIGINT) AS weathercode
FROM p
"""

WEATHER_REJECT_REPORT_SQL = WEATHER_CLASSIFIED_SQL + """
SELECT airport_iata, reason, count(*) AS responses, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM c WHERE reason IS NOT NULL GROUP BY 1, 2
"""

INGEST_RUN_SQL = f"""
WITH wc AS ({WEATHER_CLASSIFIED_SQL} SELECT reason FROM c),
fl AS ({INGEST_FLIGHTS_SQL})
SELECT (SELECT count(*) FROM wc WHERE reason IS NULL) AS weather_saved,
       (SELECT count(*) FROM wc WHERE reason IS NOT NULL) AS weather_rejected,
       (SELECT count(*) FROM flight_responses) AS flight_polls,
       (SELECT count(*) FROM flight_responses WHERE status IS NULL OR status <> 200 OR body IS NULL
          OR NOT json_valid(body) OR json_type(body) <> 'OBJECT') AS flight_polls_failed,
       (SELECT count(*) FROM fl) AS flights_saved
"""

COMPACT_LANDING_SQL = f"""
WITH r AS (SELECT 'flight' AS source, batch_id, ingestion_timestamp AS t FROM ({INGEST_FLIGHTS_SQL})
           UNION ALL SELECT 'weather', batch_id, "timestamp" FROM ({INGEST_WEATHER_SQL}))
SELECT source, CAST(timezone('UTC', t) AS DATE) AS day, count(DISTINCT batch_id) AS batches, count(*) AS rows,
       min(t) AS first_time, max(t) AS last_time FROM r GROUP BY 1, 2
"""
