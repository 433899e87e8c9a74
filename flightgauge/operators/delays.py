"""Delay analytics over typed flight rows (``stg_flights``) or the enriched table.

Every observation counts, as in the marts. All aggregates are algebraic
(counts, sums, means, correlations) or built on value->count maps, so each
runs as a partial aggregate per task before its one shuffle; windows run only
over already-aggregated rows (days per airport, routes per date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightgauge import session
from flightgauge.functions import delayed_flag, utc_date, zero_if_null
from flightgauge.operators.enrich import FLIGHTS_INTER_SQL
from flightgauge.operators.staging import STG_FLIGHTS_SQL

# Bucket widths of the weather page, per measure.
WEATHER_BUCKET_WIDTHS = {"temperature": 5.0, "wind_speed": 10.0, "precipitation": 0.5}


def delay_by_route(flights: DataFrame) -> DataFrame:
    """Rows, both averages (NULL delay as 0) and late arrivals per (departure, arrival) code."""
    return flights.groupBy("departure_iata", "arrival_iata").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(zero_if_null("arrival_delay")).alias("avg_arrival_delay"),
        F.avg(zero_if_null("departure_delay")).alias("avg_departure_delay"),
        F.count(delayed_flag("arrival_delay")).alias("arrival_delayed"),
    )


def daily_delay_by_airport(flights: DataFrame) -> DataFrame:
    """Daily arrival delay per arrival code, by UTC date of the scheduled arrival."""
    return flights.groupBy("arrival_iata", utc_date("arrival_scheduled").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(zero_if_null("arrival_delay")).alias("avg_arrival_delay"),
        F.count(delayed_flag("arrival_delay")).alias("arrival_delayed"),
    )


def monthly_delay_by_airline(flights: DataFrame) -> DataFrame:
    """Both averages per airline code and month of the flight date."""
    return flights.groupBy("airline_icao", F.trunc("flight_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(zero_if_null("arrival_delay")).alias("avg_arrival_delay"),
        F.avg(zero_if_null("departure_delay")).alias("avg_departure_delay"),
    )


def airline_delay_share(flights: DataFrame) -> DataFrame:
    """Per airline code and name: rows, late rows at each end, and their shares in percent."""
    counts = flights.groupBy("airline_icao", "airline_name").agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count(delayed_flag("arrival_delay")).alias("arrival_delayed_flights"),
        F.count(delayed_flag("departure_delay")).alias("departure_delayed_flights"),
    )
    return counts.select(
        "*",
        (F.col("arrival_delayed_flights") / F.col("total_flights") * 100.0).alias("arrival_delay_percentage"),
        (F.col("departure_delayed_flights") / F.col("total_flights") * 100.0).alias("departure_delay_percentage"),
    )


def status_mix_by_airline(flights: DataFrame) -> DataFrame:
    """Rows per airline code and status, and each status's share of the airline's rows."""
    counts = flights.groupBy("airline_icao", "flight_status").agg(F.count(F.lit(1)).alias("rows"))
    airline_total = F.sum("rows").over(Window.partitionBy("airline_icao"))
    return counts.withColumn("share", F.col("rows") / airline_total)


def delay_by_weekday_hour(flights: DataFrame) -> DataFrame:
    """Heat map: rows and mean departure delay per weekday (1 = Monday) and UTC hour."""
    ts = F.col("departure_scheduled")
    return (flights.where(ts.isNotNull())
            .groupBy((F.weekday(ts) + 1).cast("int").alias("weekday"), F.hour(ts).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.avg("departure_delay").alias("avg_departure_delay")))


def rolling_airport_delay(flights: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day rows and mean departure delay per departure code and flight date.

    Rows are first reduced to one per airport and date (sum and count of
    delays), so the range window runs over days, not over flights. Rows with
    no flight date have no trailing window and are left out.
    """
    daily = flights.where(F.col("flight_date").isNotNull()).groupBy("departure_iata", "flight_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("departure_delay").alias("delay_sum"),
        F.count("departure_delay").alias("delay_count"),
    )
    w = (Window.partitionBy("departure_iata")
         .orderBy(F.unix_date("flight_date"))
         .rangeBetween(-(days - 1), 0))
    return daily.select(
        "departure_iata", "flight_date",
        F.sum("rows").over(w).alias("flights_7d"),
        (F.sum("delay_sum").over(w) / F.sum("delay_count").over(w)).alias("avg_departure_delay_7d"),
    )


def delay_by_weather_bucket(days: DataFrame, widths: dict[str, float] | None = None) -> DataFrame:
    """Rows and mean arrival delay (NULL as 0) per arrival-weather bucket, for each measure.

    ``days`` holds flights summed by arrival airport and day (``enrich.delays_by_day``).
    Each is expanded into one (measure, value) pair per measure, then a single
    aggregate groups all measures together.
    """
    widths = widths or WEATHER_BUCKET_WIDTHS
    pairs = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"arrival_{m}").alias("value"), F.lit(float(w)).alias("width"))
        for m, w in widths.items()
    ])).alias("p")
    expanded = days.select(pairs, "flights", "arrival_delay")
    return (expanded.where(F.col("p.value").isNotNull())
            .groupBy(F.col("p.measure").alias("measure"),
                     (F.floor(F.col("p.value") / F.col("p.width")) * F.col("p.width")).alias("bucket_start"))
            .agg(F.sum("flights").alias("flights"),
                 (F.sum("arrival_delay") / F.sum("flights")).alias("avg_arrival_delay")))


def airport_delay_trend_by_weather(days: DataFrame, tracked_codes: DataFrame) -> DataFrame:
    """Daily arrival delay of each tracked airport beside that day's weather there.

    ``days`` holds flights summed by arrival airport and day (``enrich.delays_by_day``).
    """
    tracked = days.join(tracked_codes, days["arrival_iata"] == tracked_codes["iata_code"], "left_semi")
    return tracked.select(
        "arrival_iata", "arrival_date", "flights",
        (F.col("arrival_delay") / F.col("flights")).alias("avg_arrival_delay"), "arrival_delayed",
        *[F.col(f"arrival_{m}").alias(m) for m in ("precipitation", "wind_speed", "temperature")])


def _correlation(x: Column, y: Column) -> Column:
    """Pearson correlation; NULL without variance, also where division by zero is an error."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def weather_delay_correlation(inter: DataFrame) -> DataFrame:
    """Pearson correlation of each daily weather measure with the delay at the same end.

    All six pairs are computed in one aggregate pass; pairs with a NULL on
    either side are skipped, and fewer than two pairs or zero variance give NULL.
    """
    aggs = []
    specs = []
    for side in ("departure", "arrival"):
        for measure in ("precipitation", "wind_speed", "temperature"):
            x, y = F.col(f"{side}_{measure}"), F.col(f"{side}_delay")
            both = x.isNotNull() & y.isNotNull()
            name = f"{side}_{measure}"
            aggs += [F.count(F.when(both, 1)).alias(f"n_{name}"), _correlation(F.when(both, x), F.when(both, y)).alias(f"r_{name}")]
            specs.append((side, measure, name))
    one = inter.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(side).alias("side"), F.lit(m).alias("measure"),
                 F.col(f"n_{name}").alias("pairs"),
                 F.when(F.col(f"n_{name}") >= 2, F.nanvl(F.col(f"r_{name}"), F.lit(None)))
                 .alias("correlation"))
        for side, m, name in specs
    ])).alias("r")
    return one.select(rows).select("r.*")


def busiest_routes_daily(flights: DataFrame, top: int = 3) -> DataFrame:
    """Per flight date, the routes ranked at most ``top`` by rows, ties included."""
    routes = flights.groupBy("flight_date", "departure_iata", "arrival_iata").agg(
        F.count(F.lit(1)).alias("flights"))
    rank = F.rank().over(Window.partitionBy("flight_date").orderBy(F.desc("flights")))
    return routes.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)


def delay_percentiles_by_airline(flights: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile, and the maximum, of arrival delay.

    ``percentile_disc`` keeps a value->count map per group that is merged
    across tasks, so memory follows the distinct delay values, not the rows.
    """
    return (flights.where(F.col("arrival_delay").isNotNull())
            .groupBy("airline_icao")
            .agg(F.count(F.lit(1)).alias("delays"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY arrival_delay)").alias("median_arrival_delay"),
                 F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY arrival_delay)").alias("p90_arrival_delay"),
                 F.max("arrival_delay").alias("max_arrival_delay")))


def rank_descending(df: DataFrame, metric: str, partitions: int | None = None) -> DataFrame:
    """Adds ``rank`` = 1 + the number of rows with a larger ``metric`` (ties share a rank).

    Distributed: rows are range-partitioned by the metric (equal values land
    in one partition), ranked inside their partition, and shifted by the
    number of rows in the partitions before it, which is a table of one row
    per partition. No task ever holds more than its own range. The ranged rows
    are checkpointed, since a second pass would draw other range bounds.
    """
    session.checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.desc(metric)).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.rank().over(Window.partitionBy("_part").orderBy(F.desc(metric))))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn("rank", (F.col("_before") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_before"))


def airport_traffic_rank(flights: DataFrame) -> DataFrame:
    """Departures, arrivals and their total per code, ranked by total (ties share a rank)."""
    ends = flights.select(F.explode(F.array(
        F.struct(F.col("departure_iata").alias("iata"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("arrival_iata").alias("iata"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )).alias("e"))
    counts = ends.groupBy(F.col("e.iata").alias("iata")).agg(
        F.sum("e.dep").cast("long").alias("departures"),
        F.sum("e.arr").cast("long").alias("arrivals"),
    ).withColumn("total", F.col("departures") + F.col("arrivals"))
    return rank_descending(counts, "total").select("iata", "departures", "arrivals", "total", "rank")


# Reference SQL (DuckDB) over the raw tables.
_WITH_FLIGHTS = f"WITH f AS ({STG_FLIGHTS_SQL})\n"
_WITH_INTER = f"WITH i AS ({FLIGHTS_INTER_SQL})\n"

DELAY_BY_ROUTE_SQL = _WITH_FLIGHTS + """
SELECT departure_iata, arrival_iata, count(*) AS flights,
       avg(coalesce(arrival_delay, 0)) AS avg_arrival_delay,
       avg(coalesce(departure_delay, 0)) AS avg_departure_delay,
       count(*) FILTER (WHERE arrival_delay > 0) AS arrival_delayed
FROM f GROUP BY 1, 2
"""

DAILY_DELAY_BY_AIRPORT_SQL = _WITH_FLIGHTS + """
SELECT arrival_iata, CAST(timezone('UTC', arrival_scheduled) AS DATE) AS arrival_date,
       count(*) AS flights, avg(coalesce(arrival_delay, 0)) AS avg_arrival_delay,
       count(*) FILTER (WHERE arrival_delay > 0) AS arrival_delayed
FROM f GROUP BY 1, 2
"""

MONTHLY_DELAY_BY_AIRLINE_SQL = _WITH_FLIGHTS + """
SELECT airline_icao, CAST(date_trunc('month', flight_date) AS DATE) AS month, count(*) AS flights,
       avg(coalesce(arrival_delay, 0)) AS avg_arrival_delay,
       avg(coalesce(departure_delay, 0)) AS avg_departure_delay
FROM f GROUP BY 1, 2
"""

AIRLINE_DELAY_SHARE_SQL = _WITH_FLIGHTS + """
SELECT airline_icao, airline_name, count(*) AS total_flights,
       count(*) FILTER (WHERE arrival_delay > 0) AS arrival_delayed_flights,
       count(*) FILTER (WHERE departure_delay > 0) AS departure_delayed_flights,
       count(*) FILTER (WHERE arrival_delay > 0) / count(*) * 100.0 AS arrival_delay_percentage,
       count(*) FILTER (WHERE departure_delay > 0) / count(*) * 100.0 AS departure_delay_percentage
FROM f GROUP BY 1, 2
"""

STATUS_MIX_BY_AIRLINE_SQL = """
SELECT airline_icao, flight_status, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY airline_icao) AS share
FROM flights_raw GROUP BY 1, 2
"""

DELAY_BY_WEEKDAY_HOUR_SQL = _WITH_FLIGHTS + """
SELECT CAST(isodow(timezone('UTC', departure_scheduled)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', departure_scheduled)) AS INTEGER) AS hour,
       count(*) AS flights, avg(departure_delay) AS avg_departure_delay
FROM f WHERE departure_scheduled IS NOT NULL GROUP BY 1, 2
"""

ROLLING_AIRPORT_DELAY_SQL = _WITH_FLIGHTS + """
, days AS (SELECT DISTINCT departure_iata, flight_date FROM f)
SELECT d.departure_iata, d.flight_date, count(*) AS flights_7d,
       avg(f.departure_delay) AS avg_departure_delay_7d
FROM days d JOIN f ON f.departure_iata = d.departure_iata
 AND f.flight_date BETWEEN d.flight_date - INTERVAL 6 DAY AND d.flight_date
GROUP BY 1, 2
"""

DELAY_BY_WEATHER_BUCKET_SQL = _WITH_INTER + """
SELECT 'temperature' AS measure, floor(arrival_temperature / 5.0) * 5.0 AS bucket_start,
       count(*) AS flights, avg(coalesce(arrival_delay, 0)) AS avg_arrival_delay
FROM i WHERE arrival_temperature IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'wind_speed', floor(arrival_wind_speed / 10.0) * 10.0, count(*),
       avg(coalesce(arrival_delay, 0))
FROM i WHERE arrival_wind_speed IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'precipitation', floor(arrival_precipitation / 0.5) * 0.5, count(*),
       avg(coalesce(arrival_delay, 0))
FROM i WHERE arrival_precipitation IS NOT NULL GROUP BY 1, 2
"""


def _corr_sql(side: str, measure: str) -> str:
    x, y = f"{side}_{measure}", f"{side}_delay"
    return (f"SELECT '{side}' AS side, '{measure}' AS measure, "
            f"count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS pairs, "
            f"CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2 "
            f"AND var_pop({x}) FILTER (WHERE {y} IS NOT NULL) > 0 "
            f"AND var_pop({y}) FILTER (WHERE {x} IS NOT NULL) > 0 "
            f"THEN corr({x}, {y}) END AS correlation FROM i")


WEATHER_DELAY_CORRELATION_SQL = _WITH_INTER + "\nUNION ALL\n".join(
    _corr_sql(s, m) for s in ("departure", "arrival") for m in ("precipitation", "wind_speed", "temperature"))

BUSIEST_ROUTES_DAILY_SQL = """
WITH r AS (SELECT flight_date, departure_iata, arrival_iata, count(*) AS flights
           FROM flights_raw GROUP BY 1, 2, 3),
ranked AS (SELECT *, rank() OVER (PARTITION BY flight_date ORDER BY flights DESC) AS rank FROM r)
SELECT flight_date, departure_iata, arrival_iata, flights, CAST(rank AS BIGINT) AS rank
FROM ranked WHERE rank <= 3
"""

DELAY_PERCENTILES_BY_AIRLINE_SQL = _WITH_FLIGHTS + """
, v AS (SELECT airline_icao, arrival_delay,
               row_number() OVER (PARTITION BY airline_icao ORDER BY arrival_delay) AS rn,
               count(*) OVER (PARTITION BY airline_icao) AS n
        FROM f WHERE arrival_delay IS NOT NULL)
SELECT airline_icao, max(n) AS delays,
       min(arrival_delay) FILTER (WHERE rn >= ceil(0.5 * n)) AS median_arrival_delay,
       min(arrival_delay) FILTER (WHERE rn >= ceil(0.9 * n - 1e-9)) AS p90_arrival_delay,
       max(arrival_delay) AS max_arrival_delay
FROM v GROUP BY 1
"""

AIRPORT_TRAFFIC_RANK_SQL = """
WITH e AS (SELECT departure_iata AS iata, 1 AS dep, 0 AS arr FROM flights_raw
           UNION ALL SELECT arrival_iata, 0, 1 FROM flights_raw),
c AS (SELECT iata, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
      FROM e GROUP BY 1)
SELECT iata, departures, arrivals, departures + arrivals AS total,
       CAST(rank() OVER (ORDER BY departures + arrivals DESC) AS BIGINT) AS rank
FROM c
"""


def route_delay_trend(flights: DataFrame) -> DataFrame:
    """Weekly arrival delay per route and its change from the route's previous week.

    Weeks start on Monday (of the flight date). Rows are reduced to one per
    route and week before the per-route window, which therefore runs over
    weeks, not flights. Weeks without rows are skipped, not filled.
    """
    weekly = (flights.where(F.col("flight_date").isNotNull())
              .groupBy("departure_iata", "arrival_iata",
                       F.to_date(F.date_trunc("week", F.col("flight_date"))).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("flights"),
                   F.avg(zero_if_null("arrival_delay")).alias("avg_arrival_delay"),
                   F.count(delayed_flag("arrival_delay")).alias("arrival_delayed")))
    w = Window.partitionBy("departure_iata", "arrival_iata").orderBy("week_start")
    return weekly.withColumn("previous_week_start", F.lag("week_start").over(w)).withColumn(
        "delay_change", F.col("avg_arrival_delay") - F.lag("avg_arrival_delay").over(w))


def airline_punctuality_by_airport(flights: DataFrame) -> DataFrame:
    """Per airline code and departure code: rows, late departures and the on-time share.

    Late means a departure delay above 0, as in the marts; a missing delay is
    not late. Comparing one airline across airports, and airlines at one
    airport, separates airline effects from airport effects.
    """
    counts = flights.groupBy("airline_icao", "departure_iata").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(delayed_flag("departure_delay")).alias("departure_delayed"),
        F.avg(zero_if_null("departure_delay")).alias("avg_departure_delay"))
    return counts.withColumn("on_time_share",
                             1.0 - F.col("departure_delayed") / F.col("flights"))


ROUTE_DELAY_TREND_SQL = _WITH_FLIGHTS + """
, w AS (SELECT departure_iata, arrival_iata, CAST(date_trunc('week', flight_date) AS DATE) AS week_start,
               count(*) AS flights, avg(coalesce(arrival_delay, 0)) AS avg_arrival_delay,
               count(*) FILTER (WHERE arrival_delay > 0) AS arrival_delayed
        FROM f WHERE flight_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, lag(week_start) OVER r AS previous_week_start,
       avg_arrival_delay - lag(avg_arrival_delay) OVER r AS delay_change
FROM w WINDOW r AS (PARTITION BY departure_iata, arrival_iata ORDER BY week_start)
"""

AIRLINE_PUNCTUALITY_BY_AIRPORT_SQL = _WITH_FLIGHTS + """
SELECT airline_icao, departure_iata, count(*) AS flights,
       count(*) FILTER (WHERE departure_delay > 0) AS departure_delayed,
       avg(coalesce(departure_delay, 0)) AS avg_departure_delay,
       1.0 - count(*) FILTER (WHERE departure_delay > 0) / count(*) AS on_time_share
FROM f GROUP BY 1, 2
"""


def delay_by_flight_status(flights: DataFrame) -> DataFrame:
    """Rows, share of all rows, both averages (NULL delay as 0) and late arrivals per status.

    The marts count every status, cancelled and diverted flights included;
    this shows how much each status weighs in them. The share divides by a
    scalar subquery (the total row count), so no join is needed.
    """
    total = flights.select(F.count(F.lit(1))).scalar()
    counts = flights.groupBy("flight_status").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(zero_if_null("arrival_delay")).alias("avg_arrival_delay"),
        F.avg(zero_if_null("departure_delay")).alias("avg_departure_delay"),
        F.count(delayed_flag("arrival_delay")).alias("arrival_delayed"))
    return counts.select("flight_status", "flights", (F.col("flights") / total).alias("share"),
                         "avg_arrival_delay", "avg_departure_delay", "arrival_delayed")


DELAY_BY_FLIGHT_STATUS_SQL = _WITH_FLIGHTS + """
SELECT flight_status, count(*) AS flights, count(*) / (SELECT count(*) FROM f) AS share,
       avg(coalesce(arrival_delay, 0)) AS avg_arrival_delay,
       avg(coalesce(departure_delay, 0)) AS avg_departure_delay,
       count(*) FILTER (WHERE arrival_delay > 0) AS arrival_delayed
FROM f GROUP BY 1
"""

AIRPORT_DELAY_TREND_BY_WEATHER_SQL = f"""
WITH inter AS ({FLIGHTS_INTER_SQL})
SELECT arrival_iata, CAST(timezone('UTC', arrival_scheduled) AS DATE) AS arrival_date, count(*) AS flights,
       avg(coalesce(arrival_delay, 0)) AS avg_arrival_delay,
       count(*) FILTER (WHERE arrival_delay > 0) AS arrival_delayed,
       any_value(arrival_precipitation) AS precipitation, any_value(arrival_wind_speed) AS wind_speed,
       any_value(arrival_temperature) AS temperature
FROM inter WHERE arrival_iata IN (SELECT iata_code FROM tracked_airports) GROUP BY 1, 2
"""
