"""Weather trends from the readings and the daily weather table.

Both reports first reduce readings to one row per airport and day, so the
per-airport windows and monthly groups work on days, whatever the reading
frequency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightgauge.functions import utc_date
from flightgauge.operators.staging import STG_WEATHER_DAILY_SQL


def weather_day_change(daily: DataFrame) -> DataFrame:
    """Day-over-day change of mean temperature per airport; gaps are skipped, not filled."""
    w = Window.partitionBy("airport_iata").orderBy("weather_date")
    prev_date = F.lag("weather_date").over(w)
    prev_temp = F.lag("temperature").over(w)
    return daily.select(
        "airport_iata", "weather_date", "temperature",
        prev_date.alias("previous_date"),
        (F.col("temperature") - prev_temp).alias("temperature_change"),
    )


def airport_weather_profile(weather_raw: DataFrame) -> DataFrame:
    """Monthly profile per airport: readings, days, temperature and wind means, wet days.

    A wet day is a date whose mean precipitation is above 0.
    """
    per_day = weather_raw.groupBy("airport_iata", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("temperature").alias("t_sum"), F.count("temperature").alias("t_n"),
        F.max("temperature").alias("t_max"),
        F.sum("wind_speed").alias("w_sum"), F.count("wind_speed").alias("w_n"),
        F.avg("precipitation").alias("precipitation"),
    )
    return per_day.groupBy("airport_iata", F.trunc("day", "month").alias("month")).agg(
        F.sum("readings").cast("long").alias("readings"),
        F.count(F.lit(1)).alias("days"),
        (F.sum("t_sum") / F.sum("t_n")).alias("mean_temperature"),
        F.max("t_max").alias("max_temperature"),
        (F.sum("w_sum") / F.sum("w_n")).alias("mean_wind_speed"),
        F.count(F.when(F.col("precipitation") > 0, 1)).alias("wet_days"),
    )


# Reference SQL (DuckDB).
WEATHER_DAY_CHANGE_SQL = f"""
WITH d AS ({STG_WEATHER_DAILY_SQL})
SELECT airport_iata, weather_date, temperature,
       lag(weather_date) OVER w AS previous_date,
       temperature - lag(temperature) OVER w AS temperature_change
FROM d WINDOW w AS (PARTITION BY airport_iata ORDER BY weather_date)
"""

AIRPORT_WEATHER_PROFILE_SQL = f"""
WITH r AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM weather_raw),
d AS ({STG_WEATHER_DAILY_SQL}),
wet AS (SELECT airport_iata, CAST(date_trunc('month', weather_date) AS DATE) AS month,
               count(*) FILTER (WHERE precipitation > 0) AS wet_days
        FROM d GROUP BY 1, 2),
m AS (SELECT airport_iata, CAST(date_trunc('month', day) AS DATE) AS month,
             count(*) AS readings, count(DISTINCT day) AS days,
             avg(temperature) AS mean_temperature, max(temperature) AS max_temperature,
             avg(wind_speed) AS mean_wind_speed
      FROM r GROUP BY 1, 2)
SELECT m.*, wet.wet_days FROM m JOIN wet USING (airport_iata, month)
"""
