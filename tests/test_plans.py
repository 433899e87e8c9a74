"""Physical plans of the read-only jobs stay JVM-side and free of pairwise joins."""

import os

import pytest

from flightgauge.plans import models, reports

READ_ONLY = [
    models.stg_flights, models.stg_weather, models.mart_delay_percentage, models.mart_delay_by_airline,
    models.mart_delay_by_airport, models.mart_arrival_delay_date, models.mart_departure_weather_impact,
    models.mart_arrival_weather_impact,
    reports.delay_by_precipitation, reports.delay_by_temperature, reports.delay_by_wind_speed,
    reports.top_delayed_airlines, reports.top_delayed_airports, reports.most_delayed_hour,
    reports.delay_by_route, reports.daily_delay_by_airport, reports.monthly_delay_by_airline,
    reports.airline_delay_share, reports.status_mix_by_airline, reports.delay_by_weekday_hour,
    reports.rolling_airport_delay, reports.delay_by_weather_bucket, reports.weather_delay_correlation,
    reports.busiest_routes_daily, reports.delay_percentiles_by_airline, reports.airport_traffic_rank,
    reports.weather_day_change, reports.airport_weather_profile, reports.latest_flight_observation,
    reports.dedup_delay_percentage, reports.repeat_observation_report, reports.status_transitions,
    reports.airport_name_variants, reports.airline_name_variants, reports.late_observation_report,
    reports.delay_consistency_check, reports.weather_match_coverage, reports.weather_coverage_gaps,
    reports.airport_delay_trend_by_weather, reports.route_delay_trend, reports.airline_punctuality_by_airport, reports.delay_by_flight_status,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY, ids=[j.__name__ for j in READ_ONLY])
def test_plan_is_jvm_side_without_pairwise_joins(spark, data_root, job):
    plan = plan_of(job(spark, os.path.join(data_root, "sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{job.__name__} plans {node}"


def test_latest_observation_has_no_window_over_raw_rows(spark, data_root):
    plan = plan_of(reports.latest_flight_observation(spark, os.path.join(data_root, "sf0.001")))
    assert "Window" not in plan
    assert "partial_max" in plan


def test_latest_observation_shuffles_rows_once(spark, data_root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(reports.latest_flight_observation(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The rows, and the latest times by flight and then by flight and time.
    assert plan.count("Exchange hashpartitioning") == 3
    assert "Sort" not in plan


def test_marts_read_only_needed_columns(spark, data_root):
    df = models.mart_delay_by_airline(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_of(df)
    assert "weather_raw" not in plan
    assert "ReadSchema: struct<departure_delay:string,arrival_delay:string,airline_name:string,airline_icao:string>" in plan


@pytest.mark.parametrize("job", [
    models.mart_departure_weather_impact, models.mart_arrival_weather_impact, reports.delay_by_temperature,
    reports.delay_by_weather_bucket, reports.airport_delay_trend_by_weather, reports.weather_delay_correlation,
    reports.weather_match_coverage], ids=lambda j: j.__name__)
def test_weather_jobs_do_not_shuffle_single_flights(spark, data_root, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = plan_of(job(spark, os.path.join(data_root, "sf0.001"))).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "flights_raw" in line)
    steps = [line for line in lines[:scan] if "Exchange hashpartitioning" in line or "HashAggregate" in line]
    assert "HashAggregate" in steps[-1]  # the step next to the scan
