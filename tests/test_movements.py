"""Spelling, aircraft movements, crowded airports and weather conditions, on small flights made up for the tests."""

import datetime as dt

from flightgauge.operators import conditions, conform, forecasts, movements, staging
from flightgauge.schemas import FLIGHTS_RAW, FLIGHTS_RAW_COLUMNS, WEATHER_RAW, WEATHER_RESPONSES

UTC = dt.timezone.utc


def at(hour, minute=0, day=1):
    return dt.datetime(2025, 3, day, hour, minute, tzinfo=UTC)


def flights(spark, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in FLIGHTS_RAW_COLUMNS) for r in rows], FLIGHTS_RAW)


def test_codes_numbers_and_names_get_one_spelling(spark):
    raw = flights(
        spark,
        {"departure_iata": " cai\t", "departure_airport": "Cairo Intl", "arrival_iata": " ", "arrival_airport": "Field",
         "airline_icao": "msr", "airline_name": "B Air", "flight_number": " 0 07\n"},
        {"departure_iata": "CAI", "departure_airport": "Cairo", "arrival_iata": "cai", "arrival_airport": "Cairo",
         "airline_icao": "MSR", "airline_name": "A Air", "flight_number": "000"},
        {"departure_iata": "DXB", "arrival_iata": "CAI", "flight_number": " "})

    def conformed(df):
        codes = conform.conform_codes(df)
        return conform.conform_names(codes, conform.code_names(codes))

    once = conformed(raw)
    found = {tuple(r) for r in once.select("departure_iata", "departure_airport", "arrival_iata", "arrival_airport",
                                           "airline_icao", "airline_name", "flight_number").collect()}
    assert found == {("CAI", "Cairo", None, "Field", "MSR", "A Air", "7"), ("CAI", "Cairo", "CAI", "Cairo", "MSR", "A Air", "0"),
                     ("DXB", None, "CAI", "Cairo", None, None, None)}
    assert sorted(map(str, conformed(once).collect())) == sorted(map(str, once.collect()))


def test_a_codeshare_is_one_movement_with_its_latest_delay(spark):
    same = {"departure_iata": "CAI", "arrival_iata": "DXB", "departure_scheduled": at(8)}
    raw = flights(
        spark,
        same | {"airline_icao": "AAA", "flight_number": "1", "departure_delay": "50", "ingestion_timestamp": at(7)},
        same | {"airline_icao": "AAA", "flight_number": "1", "departure_delay": "9", "ingestion_timestamp": at(9)},
        same | {"airline_icao": "BBB", "flight_number": "01", "departure_delay": None, "ingestion_timestamp": at(9)},
        same | {"airline_icao": None, "flight_number": "5", "departure_delay": "10", "ingestion_timestamp": at(9)},
        {"departure_iata": "CAI", "arrival_iata": "DXB"})
    (row,) = movements.aircraft_movements(conform.conform_codes(raw)).collect()
    assert (row.flights, row.airlines, row.departure_delay, row.arrival_delay) == (2, 2, 10.0, None)


def test_movements_around_midnight_crowd_an_airport(spark):
    rows = [("CAI", "DXB", at(23, 50), None, -4.0), ("DXB", "CAI", at(20), at(0, 20, day=2), None),
            ("CAI", "RUH", at(0, 21, day=2), at(3, day=2), 6.0)]
    table = spark.createDataFrame(rows, "departure_iata string, arrival_iata string, departure_scheduled timestamp, "
                                        "arrival_scheduled timestamp, departure_delay double")
    found = {tuple(r) for r in movements.congestion_delay(table).collect()}
    # The arrival at 00:20 is within half an hour of both departures, which are 31 minutes apart.
    assert found == {("CAI", 2, 2, 1, 1.0)}


def test_the_last_reading_of_six_hours_counts(spark):
    raw = flights(
        spark,
        *[{"departure_iata": "CAI", "departure_scheduled": time, "departure_delay": "5"}
          for time in (at(4, day=2), at(4, 1, day=2), at(21, 59))],
        {"departure_iata": "DXB", "departure_scheduled": at(22), "departure_delay": "0"},
        {"departure_iata": None, "departure_scheduled": at(22), "departure_delay": "-2"})
    readings = spark.createDataFrame([(at(22), "CAI", None, None, 0.0, 45), (at(23), "CAI", None, None, 0.0, None)], WEATHER_RAW)
    found = {tuple(r) for r in conditions.delay_by_weather_condition(staging.stg_flights(raw), readings).collect()}
    assert found == {("departure", 45, 1, 1, 5.0), ("departure", None, 4, 2, 2.0)}


def test_only_the_first_entry_of_a_later_hour_is_a_forecast(spark):
    body = ('{"current_weather": {"temperature": 1.0}, "hourly": {"time": ["2025-03-01T08:00", "2025-03-01T09:00", '
            '"2025-03-01T09:00", "2025-03-02T09:00"], "temperature_2m": [1, 10, 99, 20], "precipitation": []}}')
    responses = spark.createDataFrame([("w", "b", at(8), "CAI", 200, body)], WEATHER_RESPONSES)
    readings = spark.createDataFrame([(at(9, 59), "CAI", 12.0, None, 0.0, 1), (at(9, day=2), "CAI", 19.0, None, 0.0, 1),
                                      (at(9), "CAI", 14.0, None, 0.0, 1), (at(8), "CAI", 5.0, None, 0.0, 1)], WEATHER_RAW)
    found = forecasts.forecast_accuracy(forecasts.temperature_forecasts(responses), forecasts.observed_hours(readings))
    assert {tuple(r) for r in found.collect()} == {("CAI", 0, 1, 10.0, 13.0, 3.0), ("CAI", 1, 1, 20.0, 19.0, 1.0)}
