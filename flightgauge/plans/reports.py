"""Report jobs: dashboards, delay analytics, weather trends and quality checks.

Each job reads the raw tables of a folder and returns a lazy DataFrame.
Flight reports read typed flight rows (``stg_flights``), so delays are numbers
and malformed text fails loudly; weather reports read ``weather_raw``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightgauge import session
from flightgauge.operators import (
    conditions, conform, dashboard, delays, forecasts, hourly_weather, knock_on, marts, movements, observations, quality,
    staging, weather,
)
from flightgauge.plans.models import daily_weather, days_lazy, inter_counted, inter_lazy, mart_arrival_weather_impact
from flightgauge.sources import Tables


def _flights(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_flights(Tables(spark, folder).flights_raw)


# Dashboard series and charts.
def delay_by_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard series: arrival delay per daily arrival precipitation, from the weather mart."""
    return dashboard.delay_by_precipitation(mart_arrival_weather_impact(spark, folder))


def delay_by_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard series: arrival delay per daily arrival temperature, from the weather mart."""
    return dashboard.delay_by_temperature(mart_arrival_weather_impact(spark, folder))


def delay_by_wind_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard series: arrival delay per daily arrival wind speed, from the weather mart."""
    return dashboard.delay_by_wind_speed(mart_arrival_weather_impact(spark, folder))


def top_delayed_airlines(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard chart: the 20 airlines with the highest average arrival delay."""
    return dashboard.top_delayed_airlines(marts.mart_delay_by_airline(inter_lazy(Tables(spark, folder))))


def top_delayed_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard chart: the 20 arrival airports with the highest average arrival delay."""
    return dashboard.top_delayed_airports(marts.mart_delay_by_airport(inter_lazy(Tables(spark, folder))))


def most_delayed_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard chart: the hour of day with the highest average arrival delay."""
    return dashboard.most_delayed_hour(marts.mart_arrival_delay_date(inter_lazy(Tables(spark, folder))))


# Delay analytics.
def delay_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, average delays and late arrivals per route (departure code, arrival code)."""
    return delays.delay_by_route(_flights(spark, folder))


def daily_delay_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Daily arrival delay trend per arrival airport."""
    return delays.daily_delay_by_airport(_flights(spark, folder))


def monthly_delay_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly average delays per airline code."""
    return delays.monthly_delay_by_airline(_flights(spark, folder))


def airline_delay_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each airline's rows that are late at each end."""
    return delays.airline_delay_share(_flights(spark, folder))


def status_mix_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Status distribution (cancellations and diversions included) per airline code."""
    return delays.status_mix_by_airline(Tables(spark, folder).flights_raw)


def delay_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Departure delay heat map by weekday and UTC hour of scheduled departure."""
    return delays.delay_by_weekday_hour(_flights(spark, folder))


def rolling_airport_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day departure delay per departure airport."""
    return delays.rolling_airport_delay(_flights(spark, folder))


def delay_by_weather_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delay by binned arrival-airport weather, one series per measure."""
    return delays.delay_by_weather_bucket(days_lazy(Tables(spark, folder), "arrival"))


def airport_delay_trend_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Daily arrival delay per tracked airport beside that day's weather."""
    t = Tables(spark, folder)
    return delays.airport_delay_trend_by_weather(days_lazy(t, "arrival"), t.tracked_airports)


def weather_delay_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of each daily weather measure with the delay at the same end."""
    return delays.weather_delay_correlation(inter_counted(Tables(spark, folder)))


def busiest_routes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Top three routes by rows on each flight date, ties included."""
    return delays.busiest_routes_daily(Tables(spark, folder).flights_raw)


def delay_percentiles_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median, 90th percentile and maximum arrival delay per airline code."""
    return delays.delay_percentiles_by_airline(_flights(spark, folder))


def airport_traffic_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Airports ranked by departures plus arrivals."""
    return delays.airport_traffic_rank(Tables(spark, folder).flights_raw)


# Weather trends.
def weather_day_change(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day change of daily mean temperature per airport."""
    return weather.weather_day_change(daily_weather(Tables(spark, folder)))


def airport_weather_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly weather profile per airport from the raw readings."""
    return weather.airport_weather_profile(Tables(spark, folder).weather_raw)


# Observations and quality.
def latest_flight_observation(spark: SparkSession, folder: str) -> DataFrame:
    """The latest observation of every flight (exact repeats once)."""
    return observations.latest_flight_observation(Tables(spark, folder).flights_raw)


def dedup_delay_percentage(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs counted once per flight, on its latest observation."""
    latest = observations.latest_flight_observation(Tables(spark, folder).flights_raw)
    return observations.dedup_delay_percentage(staging.stg_flights(latest))


def repeat_observation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flights seen more than once: observations, polls, exact repeats, statuses."""
    return observations.repeat_observation_report(Tables(spark, folder).flights_raw)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of status changes between consecutive polls of a flight."""
    return observations.status_transitions(Tables(spark, folder).flights_raw)


def airport_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Airport codes reported under more than one name."""
    return quality.airport_name_variants(Tables(spark, folder).flights_raw)


def airline_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Airline codes reported under more than one name."""
    return quality.airline_name_variants(Tables(spark, folder).flights_raw)


def late_observation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight date, rows ingested more than 48 hours after the flight."""
    return quality.late_observation_report(Tables(spark, folder).flights_raw)


def delay_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per side, how many delays agree with actual minus scheduled times."""
    return quality.delay_consistency_check(Tables(spark, folder).flights_raw)


def weather_match_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight date, rows touching a tracked airport and rows that found weather."""
    t = Tables(spark, folder)
    return quality.weather_match_coverage(inter_counted(t), t.tracked_airports)


def weather_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked airport days without any weather reading."""
    t = Tables(spark, folder)
    return quality.weather_coverage_gaps(t.weather_raw, t.tracked_airports)


def route_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly arrival delay per route and its change from the previous week."""
    return delays.route_delay_trend(_flights(spark, folder))


def airline_punctuality_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """On-time share per airline code and departure airport."""
    return delays.airline_punctuality_by_airport(_flights(spark, folder))


def delay_by_flight_status(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, share and delays per flight status."""
    return delays.delay_by_flight_status(_flights(spark, folder))


# Causes of delay.
def knock_on_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Departure delay per airport after late and after punctual arrivals of the same airline."""
    latest = observations.latest_flight_observation(Tables(spark, folder).flights_raw)
    return knock_on.knock_on_delay(staging.stg_flights(latest))


def flights_hourly_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight row with the forecast for its scheduled hour at both airports."""
    session.checkpoint_root(spark)
    t = Tables(spark, folder)
    days = hourly_weather.forecast_days(hourly_weather.hourly_forecasts(t.weather_responses)).checkpoint()
    return hourly_weather.flights_hourly_weather(staging.stg_flights(t.flights_raw), days, days.count())


def delay_by_weather_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Delays by the last weather code read before each flight, such as fog or thunderstorms."""
    t = Tables(spark, folder)
    latest = staging.stg_flights(observations.latest_flight_observation(t.flights_raw))
    return conditions.delay_by_weather_condition(latest, t.weather_raw)


def aircraft_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Each aircraft once, however many flight numbers and polls list it."""
    return movements.aircraft_movements(conform.conform_codes(Tables(spark, folder).flights_raw))


def congestion_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Departure delay by the number of aircraft scheduled at the airport around the same time."""
    return movements.congestion_delay(aircraft_movements(spark, folder))


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How far landed temperature forecasts were off, by airport and days ahead."""
    session.checkpoint_root(spark)
    t = Tables(spark, folder)
    observed = forecasts.observed_hours(t.weather_raw).checkpoint()
    return forecasts.forecast_accuracy(forecasts.temperature_forecasts(t.weather_responses), observed, observed.count())
