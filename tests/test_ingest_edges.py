"""Ingestion edge cases on hand-built responses (all invented for the test)."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from flightgauge import schemas
from flightgauge.operators import airports, ingest
from flightgauge.operators.hourly_weather import hourly_forecasts
from flightgauge.sources.landing import (
    read_json_lines, write_landed_weather,
)

T0 = dt.datetime(2024, 2, 1)


def end(code, **kw):
    base = {"airport": f"Airport {code}", "iata": code, "scheduled": "2024-01-01T10:00:00+02:00",
            "actual": None, "delay": None}
    base.update(kw)
    return base


def flight(dep, arr, **kw):
    f = {"flight_date": "2024-01-01", "flight_status": "landed", "departure": dep, "arrival": arr,
         "airline": {"name": "Alpha", "icao": "AAA"}, "flight": {"number": "7"}}
    f.update(kw)
    return f


@pytest.fixture
def tracked(spark):
    return spark.createDataFrame([("CAI", "Egypt", dt.date(2024, 1, 1)), ("DXB", "UAE", dt.date(2024, 1, 1))],
                                 "iata_code string, country_name string, added_on date")


def responses(spark, pages):
    rows = [(f"raw/flights_{i}.jsonl", f"flights_{i}", T0 + dt.timedelta(minutes=i), status, body)
            for i, (status, body) in enumerate(pages)]
    return spark.createDataFrame(rows, schemas.FLIGHT_RESPONSES)


def test_flight_filters(spark, tracked):
    data = [
        flight(end("CAI"), end("DXB")),                       # 0 kept
        flight(end("CAI"), end("FRA")),                       # 1 kept
        flight(end("FRA"), end("CAI", delay=-12)),            # 2 kept, delay as text
        flight(end("FRA"), end("LHR")),                       # 3 outside the region
        flight(end("cai"), end("FRA")),                       # 4 lower case is not tracked
        flight(end(None), end("CAI")),                        # 5 missing code
        flight(end(""), end("CAI")),                          # 6 empty code
        flight(end(" "), end("CAI")),                         # 7 a blank code is kept
        flight(None, end("CAI")),                             # 8 null departure
        flight(end("CAI"), end("DXB"), airline=None),         # 9 null airline: kept, null fields
        {k: v for k, v in flight(end("CAI"), end("DXB")).items() if k != "flight"},  # 10 no flight key
    ]
    pages = [(200, json.dumps({"data": data})), (200, json.dumps({"data": []})), (200, json.dumps({})),
             (200, json.dumps({"data": None})), (200, '{"data": [{"flight_date": '), (500, '{"error": 1}'),
             (None, None)]
    resp = responses(spark, pages)
    kept = ingest.ingest_flights(resp, tracked).orderBy("position").collect()
    assert [r.position for r in kept] == [0, 1, 2, 7, 9, 10]
    assert kept[2].arrival_delay == "-12"
    assert kept[2].arrival_scheduled == dt.datetime(2024, 1, 1, 8, 0)
    assert kept[4].airline_name is None and kept[4].airline_icao is None
    assert kept[5].flight_number is None
    audit = {r.object_name: r for r in ingest.flight_response_audit(resp, tracked).collect()}
    first = audit["raw/flights_0.jsonl"]
    assert (first.outcome, first.entries, first.over_cap, first.missing_endpoint,
            first.outside_region, first.kept) == ("ok", 11, 0, 3, 2, 6)
    assert audit["raw/flights_1.jsonl"].entries == 0 and audit["raw/flights_2.jsonl"].kept == 0
    assert audit["raw/flights_4.jsonl"].outcome == "bad_json"
    assert audit["raw/flights_5.jsonl"].outcome == "http_error" and audit["raw/flights_5.jsonl"].kept is None
    assert audit["raw/flights_6.jsonl"].outcome == "no_answer"


def test_cap_applies_before_filters(spark, tracked):
    data = [flight(end("FRA"), end("LHR"))] * 3 + [flight(end("CAI"), end("DXB"))] * 3
    resp = responses(spark, [(200, json.dumps({"data": data}))])
    kept = ingest.ingest_flights(resp, tracked, cap=4).collect()
    assert [r.position for r in kept] == [3]
    audit = ingest.flight_response_audit(resp, tracked, cap=4).first()
    assert (audit.entries, audit.over_cap, audit.outside_region, audit.kept) == (6, 2, 3, 1)


def weather_rows(spark, bodies):
    rows = [(f"raw/weather_{i}.jsonl", "weather_b", T0 + dt.timedelta(seconds=i), "CAI", status, body)
            for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.WEATHER_RESPONSES)


def test_weather_reasons_and_means(spark):
    cw = {"temperature": 20.5, "windspeed": 3.0, "weathercode": 61}
    bodies = [
        (200, json.dumps({"current_weather": cw, "hourly": {"precipitation": [0, 0.5, 1]}})),
        (200, json.dumps({"current_weather": cw, "hourly": {"precipitation": []}})),
        (200, json.dumps({"current_weather": cw, "hourly": {}})),
        (200, json.dumps({"current_weather": cw})),
        (200, json.dumps({"hourly": {"precipitation": [2]}})),
        (200, json.dumps({"current_weather": cw, "hourly": {"precipitation": [1, None]}})),
        (200, json.dumps({"current_weather": None, "hourly": {"precipitation": [1]}})),
        (200, json.dumps({"current_weather": cw, "hourly": None})),
        (200, "<html>busy</html>"),
        (200, "[1, 2]"),
        (200, None),
        (429, json.dumps({"error": True})),
        (None, None),
    ]
    readings, rejects = ingest.ingest_weather(weather_rows(spark, bodies))
    got = {r.object_name: r for r in readings.collect()}
    assert got["raw/weather_0.jsonl"].precipitation == 0.5
    assert got["raw/weather_0.jsonl"].wind_speed == 3.0 and got["raw/weather_0.jsonl"].weathercode == 61
    for i in (1, 2, 3):
        assert got[f"raw/weather_{i}.jsonl"].precipitation == 0.0
    assert got["raw/weather_4.jsonl"].temperature is None and got["raw/weather_4.jsonl"].precipitation == 2.0
    reasons = {r.object_name: r.reason for r in rejects.collect()}
    assert reasons == {
        "raw/weather_5.jsonl": "null_precipitation", "raw/weather_6.jsonl": "null_section",
        "raw/weather_7.jsonl": "null_section", "raw/weather_8.jsonl": "bad_json",
        "raw/weather_9.jsonl": "bad_json", "raw/weather_10.jsonl": "bad_json",
        "raw/weather_11.jsonl": "http_error", "raw/weather_12.jsonl": "no_answer"}
    assert len(got) + len(reasons) == len(bodies)


def test_a_landed_folder_holds_one_file(spark, scratch):
    # Made-up names with characters that may not stand in a folder's name as they are.
    names = ["CAI", "a/b", "x=1%", "é {z}", None, "a b:c", "[q]'*?"]
    rows = spark.createDataFrame([(f"r{i}", f"b{i % 2}", name, dt.datetime(2025, 1, 1, 0, 0, 0, i), None)
                                  for i, name in enumerate(names * 2)],
                                 "object_name string, batch_id string, airport_iata string, timestamp timestamp, temperature double")
    landed = write_landed_weather(rows, rows, f"{scratch}/landed")
    assert sorted(map(str, landed.collect())) == sorted(map(str, rows.select(*landed.columns).collect()))
    rows.write.partitionBy("batch_id", "airport_iata").json(f"{scratch}/plain")
    folders = {os.path.relpath(at, f"{scratch}/landed/rows/run=1"): files
               for at, _, files in os.walk(f"{scratch}/landed/rows/run=1") if files and "airport_iata" in at}
    assert set(folders) == {os.path.relpath(at, f"{scratch}/plain") for at, _, files in os.walk(f"{scratch}/plain")
                            if "airport_iata" in at}
    # No checksum files or others beside it, each of which would take as long to make.
    assert all(len(files) == 1 for files in folders.values())


def test_landed_rows_are_at_hand_without_listing_their_folders(spark, scratch):
    rows = spark.createDataFrame(
        [(f"o{i}", b, dt.datetime(2025, 3, 1, 0, 0, 0, i), a, v, None, 1.5, None)
         for i, (b, a, v) in enumerate([("a=b/c", "X:1", 0.1), ("a=b/c", "", None), ("é %", "Y", float("nan")), ("", "Y", -0.0)])],
        schemas.LANDED_WEATHER)
    landed = write_landed_weather(rows, rows, f"{scratch}/landed")
    assert landed.inputFiles() == []
    assert sorted(map(repr, landed.collect())) == sorted(map(repr, read_json_lines(
        spark, f"{scratch}/landed/rows/run=1", schemas.LANDED_WEATHER).select(*landed.columns).collect()))


def test_body_must_be_one_json_value_and_may_repeat_keys(spark):
    reading = '{"current_weather": {"temperature": 1.0}}'
    bodies = {reading + "\n": None, reading + " x": "bad_json", reading + "]": "bad_json", reading + "}": "bad_json",
              reading + "," + reading: "bad_json", '{"a": 1, ' + reading[1:-1] + ', "a": 2}': None, "": "bad_json"}
    got = ingest.classify_weather(weather_rows(spark, [(200, b) for b in bodies]))
    ordered = sorted(got.collect(), key=lambda r: int(r.object_name.split("_")[1].split(".")[0]))
    assert [r.reason for r in ordered] == list(bodies.values())


def test_bodies_are_parsed_once(spark, tracked, capsys):
    page = responses(spark, [(200, "{}")])
    for df in (ingest.ingest_flights(page, tracked), ingest.flight_response_audit(page, tracked),
               ingest.weather_reject_report(ingest.ingest_weather(weather_rows(spark, [(200, "{}")]))[1])):
        df.explain()
        assert capsys.readouterr().out.count("parseJson") == 1


def test_first_directory_row_wins(spark, tracked, scratch):
    # A closed predecessor listed first with no latitude, then the open airport.
    rows = [(1, "X1", "closed", "Old Cairo", None, 31.0, 0, "Egypt", "Cairo", "CAI"),
            (2, "X2", "large_airport", "Cairo", 30.1, 31.4, 0, "Egypt", "Cairo", "CAI"),
            (3, "X3", "large_airport", "Dubai", 25.25, 55.36, 0, "UAE", "Dubai", " dxb")]
    path = f"{scratch}/directory"
    spark.createDataFrame(rows, "airport_id bigint, ident string, kind string, name string, latitude_deg double, "
                                "longitude_deg double, elevation_ft bigint, country_name string, "
                                "municipality string, iata_code string").coalesce(1).write.parquet(path)
    directory = spark.read.parquet(path)
    coords = {r.iata: (r.latitude, r.longitude) for r in airports.airport_coordinates(tracked, directory).collect()}
    assert coords == {"CAI": (None, 31.0), "DXB": (None, None)}
    text = airports.lookup_object(airports.airport_coordinates(tracked, directory))
    back = {r.iata: (r.latitude, r.longitude) for r in airports.parse_lookup_object(text).collect()}
    assert back == coords
    issues = {r.iata: r for r in airports.airport_lookup_issues(tracked, directory).collect()}
    assert (issues["CAI"].exact_rows, issues["CAI"].near_rows, issues["CAI"].first_airport_id,
            issues["CAI"].first_latitude_null, issues["CAI"].first_longitude_null) == (2, 0, 1, True, False)
    assert (issues["DXB"].exact_rows, issues["DXB"].near_rows, issues["DXB"].first_airport_id) == (0, 1, None)


@pytest.mark.parametrize("value", [31.991116, 0.0001, -0.5, 44.0, 1e-7, 123.456789012345, -179.99999999])
def test_plain_decimal_round_trips(spark, value):
    text = spark.createDataFrame([(value,)], "x double").select(airports.plain_decimal(airports.F.col("x"))).first()[0]
    assert "e" not in text.lower() and "." in text
    assert float(text) == value
    digits = len(text.split(".")[1])
    if digits > 1:
        assert float(f"{value:.{digits - 1}f}") != value


def test_request_plan_urls(spark):
    coords = spark.createDataFrame([("CAI", 30.1, 31.4), ("GZA", None, None)],
                                   "iata string, latitude double, longitude double")
    urls = {r.iata: r.url for r in airports.weather_request_plan(coords, "https://example.test/v1").collect()}
    assert urls["GZA"] is None
    assert urls["CAI"] == ("https://example.test/v1?latitude=30.1&longitude=31.4"
                           "&hourly=temperature_2m,precipitation,weathercode&current_weather=true")


def test_directory_csv_round_trip(spark, data_root, scratch):
    from flightgauge.sources.airports import DIRECTORY_COLUMNS, read_airport_directory_csv
    directory = spark.read.parquet(os.path.join(data_root, "odd", "airport_directory.parquet"))
    tracked = spark.read.parquet(os.path.join(data_root, "odd", "tracked_airports.parquet"))
    path = os.path.join(scratch, "airports.csv")
    pdf = directory.toPandas()
    pdf.to_csv(path, index=False)
    back = read_airport_directory_csv(spark, path)
    cols = list(DIRECTORY_COLUMNS)
    want = sorted(map(tuple, directory.select(*cols).fillna("").collect()), key=repr)
    got = sorted(map(tuple, back.select(*cols).fillna("").collect()), key=repr)
    assert len(got) == len(want)
    assert got == want
    from_csv = sorted(tuple(r) for r in airports.airport_coordinates(tracked, back).collect())
    from_parquet = sorted(tuple(r) for r in airports.airport_coordinates(tracked, directory).collect())
    assert from_csv == from_parquet


def test_directory_positions_and_odd_text(spark, scratch):
    from flightgauge.sources.airports import DIRECTORY_COLUMNS, load_airport_directory
    # Made-up airports, in two files.
    names = ["a, b", 'say ""hi""', "two\r\nlines\nmore", " padded ", "back\\slash", "中文", "null", "\\N"]
    order = list(DIRECTORY_COLUMNS)[::-1]
    for number in (0, 1):
        lines = [",".join(order)]
        for i, name in enumerate(names):
            row = dict.fromkeys(order, "") | {"airport_id": str(9007199254740993 + i), "name": f'"{name}"', "latitude_deg": "0.1"}
            lines.append(",".join(row[c] for c in order))
        with open(os.path.join(scratch, f"part-{number}.csv"), "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(lines) + "\n")
    rows = sorted(load_airport_directory(spark, scratch).collect())
    assert [r.position for r in rows] == list(range(1, 17))
    assert [r.name for r in rows] == [n.replace('""', '"') for n in names] * 2
    assert rows[3].airport_id == 9007199254740996 and rows[3].iata_code is None and rows[3].latitude_deg == 0.1


def test_plain_decimal_is_shortest_for_many_coordinates(spark):
    import random
    rnd = random.Random(5)
    values = [rnd.uniform(-180, 180) for _ in range(1500)]
    values += [round(rnd.uniform(-90, 90), rnd.randint(0, 8)) for _ in range(1500)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(airports.plain_decimal(airports.F.col("x"))).collect()]
    for v, text in zip(values, got):
        shortest = repr(v)
        if "e" in shortest:
            continue
        if "." not in shortest:
            shortest += ".0"
        assert text == shortest, (v, text, shortest)


def test_responses_landed_as_json_lines_read_back(spark, data_root, scratch):
    from flightgauge.sources import read_flight_responses
    from flightgauge.functions import ISO_MICROS
    responses = spark.read.parquet(os.path.join(data_root, "odd", "flight_responses.parquet"))
    path = os.path.join(scratch, "responses")
    responses.write.options(ignoreNullFields="false", timestampFormat=ISO_MICROS).json(path)
    back = read_flight_responses(spark, path, fmt="json")
    cols = ["object_name", "batch_id", "fetched_at", "status", "body"]
    assert sorted(map(tuple, back.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, responses.select(*cols).collect()), key=repr)


def test_forecasts_are_aggregated_without_sorting_hours(spark):
    # Made-up forecasts of one airport: two calls at the same time, an earlier one, and an hour listed twice.
    def call(name, minute, hours, warm):
        body = {"hourly": {"time": hours, "temperature_2m": warm, "precipitation": [0.0] * len(hours)}}
        return name, "b", T0 + dt.timedelta(minutes=minute), "CAI", 200, json.dumps(body)

    one, two, three = (f"2024-02-01T0{h}:00" for h in (1, 2, 3))
    found = hourly_forecasts(spark.createDataFrame([
        call("a", 5, [one, two], [1.0, 2.0]), call("b", 5, [one, one], [None, 4.0]), call("z", 0, [two, three], [5.0, 6.0]),
    ], schemas.WEATHER_RESPONSES))
    assert {r.hour.hour: r.temperature for r in found.collect()} == {1: None, 2: 2.0, 3: 6.0}
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
