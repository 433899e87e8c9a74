"""Runs on the same stored tables add up, touch only their days, and equal a full rebuild."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from flightgauge import schemas
from flightgauge.operators import enrich, marts, staging
from flightgauge.plans import chain, models
from flightgauge.sources import Tables
from flightgauge.sources.versions import Warehouse
from frames import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def assert_equals_full_build(store):
    """Every stored model and mart against one computed anew from the stored raw tables."""
    flights = staging.stg_flights(store.read("flights_raw", schemas.FLIGHTS_RAW))
    daily = staging.stg_weather_daily(store.read("weather_raw", schemas.WEATHER_RAW))
    inter = enrich.flights_inter(flights, daily).persist()
    assert_same_rows(rows(store.read("stg_weather_daily", schemas.DAILY_WEATHER)), rows(daily))
    assert_same_rows(rows(store.read("flights_inter", schemas.FLIGHTS_INTER)), rows(inter))
    found = chain.marts(store)
    assert set(found) == set(models.MART_BUILDERS)
    for name, build in models.MART_BUILDERS.items():
        want = build(inter)
        assert found[name].columns == want.columns
        assert_same_rows(rows(found[name]), rows(want))
    inter.unpersist()


def polls(spark, tracked, *times):
    """Made-up polls of one flight each, with a delay that tells them apart."""
    end = {"airport": "A", "iata": tracked, "scheduled": "2025-03-02T10:00:00+00:00"}
    return spark.createDataFrame([(f"raw/{t}", f"flights_{t}", t, 200, json.dumps({"data": [{
        "flight_date": "2025-03-02", "departure": end, "arrival": end | {"delay": delay}}]})) for t, delay in times],
        schemas.FLIGHT_RESPONSES)


def readings(spark, tracked, *times):
    return spark.createDataFrame([(f"raw/w{t}", f"weather_{t}", t, tracked, 200, json.dumps(
        {"current_weather": {"temperature": warm, "windspeed": 1.0, "weathercode": 1}})) for t, warm in times],
        schemas.WEATHER_RESPONSES)


def test_runs_accumulate_and_equal_a_full_build(spark, data_root, scratch):
    t = Tables(spark, f"{data_root}/sf0.001")
    code = t.tracked_airports.first()["iata_code"]
    nothing = polls(spark, code, (dt.datetime(2025, 3, 2), 0)).limit(0), readings(spark, code, (dt.datetime(2025, 3, 2), 0.0)).limit(0)
    first, second = dt.datetime(2031, 1, 1, 5), dt.datetime(2031, 1, 2, 5)
    start = t.flights_raw.count()

    def run(flights=nothing[0], weather=nothing[1]):
        # Each run opens the warehouse anew, as a later session would.
        return chain.run_chain(Warehouse(spark, scratch), flights, weather, t), Warehouse(spark, scratch)

    loaded, store = run(polls(spark, code, (first, 5)))
    assert loaded == {"flights_landed": 1, "weather_landed": 0, "flights_replaced": 0}
    assert store.rows("flights_raw") == start + 1
    before = store.tables
    loaded, store = run(polls(spark, code, (second, 9)))
    assert store.rows("flights_raw") == start + 2 and store.version == 2
    # Only the new day was written.
    assert {d for d, e in store.tables["flights_inter"].items() if before["flights_inter"].get(d) != e} == {"2031-01-02"}
    assert_equals_full_build(store)
    # The first poll again with another delay, and weather for the flights' day.
    loaded, store = run(polls(spark, code, (first, 7)), readings(spark, code, (dt.datetime(2025, 3, 2, 1), 44.0)))
    assert loaded["flights_replaced"] == 1 and store.rows("flights_raw") == start + 2
    assert_equals_full_build(store)
    # A run without rows changes nothing, and earlier versions stay readable.
    tables = store.tables
    loaded, store = run()
    assert store.tables == tables and store.version == 3
    assert Warehouse(spark, scratch, version=1).rows("flights_raw") == start + 1
    assert store.unused(keep=3) == [] and len(store.unused(keep=1)) > 0
    chain.publish(store)
    assert spark.sql("SELECT count(*) FROM flights_raw").first()[0] == start + 2
    assert spark.sql("SELECT total_flights FROM mart_delay_percentage").first()[0] == start + 2


def test_a_change_that_breaks_off_leaves_the_version_before(spark, scratch):
    day = F.col("d")
    make = lambda *values: spark.createDataFrame([(v, dt.date(2025, 1, v)) for v in values], "n int, d date")
    store = Warehouse(spark, scratch)
    store.replace("numbers", make(1, 2), day, {"2025-01-01", "2025-01-02"})
    store.commit()
    broken, late = Warehouse(spark, scratch), Warehouse(spark, scratch)
    broken.replace("numbers", make(), day, {"2025-01-01"})  # never committed
    assert rows(Warehouse(spark, scratch).read("numbers", "n int").orderBy("n")) == [(1,), (2,)]
    broken.commit()
    assert rows(Warehouse(spark, scratch).read("numbers", "n int")) == [(2,)]
    late.replace("numbers", make(3), day, {"2025-01-03"})
    with pytest.raises(RuntimeError, match="another run"):
        late.commit()
    with pytest.raises(ValueError, match="does not name"):
        late.replace("numbers", make(4), day, {"2025-01-03"})
    with pytest.raises(ValueError, match="no version"):
        Warehouse(spark, scratch, version=9)


def test_weekly_runs_end_where_one_run_does(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    history = chain.run_history(spark, folder, f"{scratch}/weekly").orderBy("run_week").collect()
    chain.landing_to_marts(spark, folder, f"{scratch}/once")
    weekly, once = Warehouse(spark, f"{scratch}/weekly"), Warehouse(spark, f"{scratch}/once")
    for table, schema in (("flights_raw", schemas.FLIGHTS_RAW), ("weather_raw", schemas.WEATHER_RAW)):
        assert_same_rows(rows(weekly.read(table, schema)), rows(once.read(table, schema)))
    assert_equals_full_build(weekly)
    last = history[-1]
    inter = once.read("flights_inter", schemas.FLIGHTS_INTER)
    assert last["arrival_matched"] == inter.where("arrival_airport_iata is not null").count()
    assert (last["flights_stored"], last["weather_stored"]) == (once.rows("flights_raw"), once.rows("weather_raw"))
    want = marts.mart_delay_percentage(inter).first()
    assert last["total_delay_percentage"] == pytest.approx(want["total_delay_percentage"])
