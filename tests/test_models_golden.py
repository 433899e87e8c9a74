"""The models on a small hand-worked fixture (all rows invented for the test)."""

import datetime as dt

import pytest

from frames import assert_same_rows
from flightgauge import schemas
from flightgauge.operators import enrich, marts, staging


def ts(text):
    return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None)


def d(text):
    return dt.date.fromisoformat(text)


FLIGHTS = [
    # flight_number, airline_icao, airline_name, flight_date, dep, arr, arrival_airport,
    # arrival_scheduled, departure_delay, arrival_delay
    ("101", "AAA", "Alpha", "2024-01-01", "CAI", "DXB", "Dubai", "2024-01-01T17:00:00+00:00", "10", "30"),
    ("101", "AAA", "Alpha", "2024-01-01", "CAI", "DXB", "Dubai", "2024-01-01T17:00:00+00:00", "10", "30"),
    ("102", "AAA", "Alpha", "2024-01-01", "CAI", "DXB", "Dubai", "2024-01-02T02:00:00+00:00", None, None),
    ("103", "AAA", "Alpha", "2024-01-01", "DXB", "CAI", "Cairo", "2024-01-01T09:45:00+00:00", None, "6"),
    ("201", "BBB", "Beta", "2024-01-01", "DXB", "FRA", "Frankfurt", "2024-01-01T17:30:00+00:00", "0", "-6"),
    ("202", "BBB", "Beta", "2024-01-01", "FRA", "CAI", "Cairo", "2024-01-01T09:00:00+00:00", "20", None),
    ("203", "BBB", "Beta", "2024-01-02", "DXB", "CAI", "Cairo Intl", None, "16", "9"),
    ("301", None, None, "2024-01-01", "GZA", "CAI", "Cairo", "2024-01-02T01:00:00+03:00", "-5", "12"),
]

WEATHER = [
    ("2024-01-01T06:00:00+00:00", "CAI", 10.0, 4.0, 0.0, 0),
    ("2024-01-01T18:00:00+00:00", "CAI", 20.0, None, 0.5, 61),
    ("2024-01-01T23:59:59.999999+00:00", "DXB", 24.0, 10.0, 0.0, 1),
    ("2024-01-02T00:00:00+00:00", "DXB", 22.0, 12.0, 1.5, 63),
    ("2024-01-01T06:00:00+00:00", "DOH", None, None, 0.0, None),
]


@pytest.fixture
def raw(spark):
    rows = []
    for (num, icao, name, fdate, dep, arr, arr_airport, arr_sched, dep_delay, arr_delay) in FLIGHTS:
        rows.append((d(fdate), None, None, dep, None, None, dep_delay, arr_airport, arr,
                     ts(arr_sched) if arr_sched else None, None, arr_delay, name, icao, num,
                     dt.datetime(2024, 1, 3)))
    flights = spark.createDataFrame(rows, schemas.FLIGHTS_RAW)
    weather = spark.createDataFrame(
        [(ts(t), a, tp, w, p, c) for t, a, tp, w, p, c in WEATHER], schemas.WEATHER_RAW)
    return flights, weather


@pytest.fixture
def inter(raw):
    flights, weather = raw
    return enrich.flights_inter(staging.stg_flights(flights),
                                staging.stg_weather_daily(staging.stg_weather(weather)))


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_daily_weather(raw):
    _, weather = raw
    got = collect(staging.stg_weather_daily(staging.stg_weather(weather)))
    assert_same_rows(got, [
        ("CAI", d("2024-01-01"), 0.25, 4.0, 15.0),
        ("DOH", d("2024-01-01"), 0.0, None, None),
        ("DXB", d("2024-01-01"), 0.0, 10.0, 24.0),
        ("DXB", d("2024-01-02"), 1.5, 12.0, 22.0),
    ])


def test_row_count_kept(raw, inter):
    assert inter.count() == raw[0].count()
    assert inter.columns == enrich.FLIGHTS_INTER_COLUMNS


def test_delay_percentage(inter):
    assert collect(marts.mart_delay_percentage(inter)) == [(5, 4, 8.0, 62.5, 50.0, 112.5)]


def test_delay_by_airline_in_order(inter):
    got = collect(marts.mart_delay_by_airline(inter))
    assert_same_rows(got, [("AAA", "Alpha", 16.5, 5.0), (None, None, 12.0, -5.0), ("BBB", "Beta", 1.0, 12.0)],
                     ordered=True)


def test_delay_by_airport_in_order(inter):
    got = collect(marts.mart_delay_by_airport(inter))
    assert_same_rows(got, [("DXB", "Dubai", 20.0, 6.666666666666667), ("CAI", "Cairo Intl", 9.0, 16.0),
                           ("CAI", "Cairo", 6.0, 5.0), ("FRA", "Frankfurt", -6.0, 0.0)], ordered=True)


def test_arrival_delay_by_hour(inter):
    got = collect(marts.mart_arrival_delay_date(inter))
    assert_same_rows(got, [(None, 9.0), (2, None), (9, 6.0), (17, 18.0), (22, 12.0)])


def test_departure_weather_impact_in_order(inter):
    got = collect(marts.mart_departure_weather_impact(inter))
    assert_same_rows(got, [(1.5, 12.0, 22.0, 9.0, 16.0), (None, None, None, 6.0, 7.5),
                           (0.25, 4.0, 15.0, 20.0, 6.666666666666667), (0.0, 10.0, 24.0, 0.0, 0.0)],
                     ordered=True)


def test_arrival_weather_impact_in_order(inter):
    got = collect(marts.mart_arrival_weather_impact(inter))
    assert_same_rows(got, [(0.0, 10.0, 24.0, 30.0, 10.0), (0.25, 4.0, 15.0, 6.0, 5.0),
                           (None, None, None, 1.5, 8.0), (1.5, 12.0, 22.0, 0.0, 0.0)], ordered=True)


def test_empty_input_gives_null_percentages(spark):
    empty = spark.createDataFrame([], schemas.FLIGHTS_RAW)
    daily = spark.createDataFrame([], "airport_iata string, weather_date date, precipitation double, "
                                      "wind_speed double, temperature double")
    got = collect(marts.mart_delay_percentage(enrich.flights_inter(staging.stg_flights(empty), daily)))
    assert got == [(0, 0, 0.0, None, None, None)]


def test_bad_delay_text_fails(spark):
    from pyspark.errors import PySparkException
    bad = spark.createDataFrame(
        [(d("2024-01-01"), None, None, "CAI", None, None, "ten", None, "DXB", None, None, None,
          None, None, "1", dt.datetime(2024, 1, 1))], schemas.FLIGHTS_RAW)
    with pytest.raises(PySparkException):
        staging.stg_flights(bad).collect()


def test_daily_weather_join_is_not_python(inter):
    plan = inter._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoopJoin" not in plan
