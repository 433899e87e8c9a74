"""Merges are idempotent and independent of batch order (rows invented for the test)."""

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows
from flightgauge import schemas
from flightgauge.operators import merges, observations
from flightgauge.plans import upserts


def raw(spark, rows):
    full = []
    for key, status, poll in rows:
        icao, number, day, dep = key
        full.append((day, status, None, dep, None, None, None, None, "DXB", None, None, None,
                     None, icao, number, dt.datetime(2024, 1, 1, poll)))
    return spark.createDataFrame(full, schemas.FLIGHTS_RAW)


def table(df):
    return [tuple(r) for r in df.select(*schemas.FLIGHTS_RAW_COLUMNS).collect()]


K1 = ("AAA", "1", dt.date(2024, 1, 1), "CAI")
K2 = (None, "2", dt.date(2024, 1, 1), "CAI")
K3 = ("AAA", "1", None, "CAI")

BATCHES = [
    [(K1, "scheduled", 1), (K2, "scheduled", 1), (K3, None, 1)],
    [(K1, "active", 2), (K1, "active", 2), (K2, "diverted", 2)],
    [(K1, "landed", 3), (K1, "cancelled", 3)],
]


def test_latest_observation_of_odd_rows(spark):
    none, late = (None, None, None, None), (None, "2", None, "CAI")
    rows = raw(spark, [(none, "active", 1), (none, "landed", 2), (none, "landed", 2), (none, None, 2), (late, "active", 1)])
    untimed = raw(spark, [(none, "active", 3), (K1, "active", 3)]).withColumn("ingestion_timestamp", F.lit(None).cast("timestamp"))
    got = observations.latest_flight_observation(rows.unionByName(untimed))
    assert got.columns == schemas.FLIGHTS_RAW_COLUMNS
    assert_same_rows([(r.flight_number, r.flight_status, r.ingestion_timestamp.hour) for r in got.collect()],
                     [(None, "landed", 2), (None, None, 2), ("2", "active", 1)])
    assert observations.latest_flight_observation(rows.limit(0)).count() == 0


def test_flight_state_any_order(spark, scratch):
    want = table(observations.latest_flight_observation(raw(spark, [r for b in BATCHES for r in b])))
    assert len(want) == 4
    for n, order in enumerate(itertools.permutations(range(3))):
        state = upserts.PartitionedTable(spark, os.path.join(scratch, f"s{n}"), schemas.FLIGHTS_RAW,
                                         "flight_date")
        for i in list(order) + [order[0]]:
            upserts.merge_flight_batch(state, raw(spark, BATCHES[i]))
        assert_same_rows(table(state.read()), want)


def test_flight_state_continues_in_a_later_run(spark, scratch):
    want = table(observations.latest_flight_observation(raw(spark, [r for b in BATCHES for r in b])))
    for batch in BATCHES:
        state = upserts.PartitionedTable(spark, os.path.join(scratch, "state"), schemas.FLIGHTS_RAW, "flight_date")
        upserts.merge_flight_batch(state, raw(spark, batch))
    assert_same_rows(table(state.read()), want)


def test_raw_flight_merge_idempotent(spark):
    current = raw(spark, BATCHES[0] + BATCHES[1] + BATCHES[1][:1])
    new = raw(spark, [(K1, "landed", 2), (K2, "landed", 4)])
    once = merges.merge_polls(current, new)
    twice = merges.merge_polls(once, new)
    assert_same_rows(table(once), table(twice))
    polls = sorted(r.ingestion_timestamp.hour for r in once.collect())
    assert polls == [1, 1, 1, 2, 4]


def test_raw_weather_merge_keeps_repeats(spark):
    t = dt.datetime(2024, 1, 1, 6)
    current = spark.createDataFrame(
        [(t, "CAI", 1.0, 2.0, 0.0, 0), (t, "CAI", 1.0, 2.0, 0.0, 0), (t, "DXB", 5.0, 1.0, 0.5, 1)],
        schemas.WEATHER_RAW)
    new = spark.createDataFrame([(t, "DXB", 6.0, 1.5, 0.25, 2)], schemas.WEATHER_RAW)
    once = merges.merge_readings(current, new)
    twice = merges.merge_readings(once, new)
    got = [tuple(r) for r in once.collect()]
    assert_same_rows(got, [(t, "CAI", 1.0, 2.0, 0.0, 0), (t, "CAI", 1.0, 2.0, 0.0, 0), (t, "DXB", 6.0, 1.5, 0.25, 2)])
    assert_same_rows([tuple(r) for r in twice.collect()], got)


def test_store_table_swaps_atomically(spark, scratch):
    from flightgauge.sources import store_table
    first = store_table(spark.createDataFrame([(1,)], "a int"), "swap_check", scratch)
    assert [r.a for r in first.collect()] == [1]
    second = store_table(spark.createDataFrame([(2,), (3,)], "a int"), "swap_check", scratch)
    assert sorted(r.a for r in spark.table("swap_check").collect()) == [2, 3]
    assert second.count() == 2


def test_store_table_leaves_caller_views_alone(spark, scratch):
    from flightgauge.sources import store_table
    spark.createDataFrame([("mine",)], "v string").createOrReplaceTempView("view_check")
    stored = store_table(spark.createDataFrame([(7,)], "a int"), "view_check", scratch)
    assert [r.a for r in stored.collect()] == [7]
    assert [r.v for r in spark.table("view_check").collect()] == ["mine"]
    spark.catalog.dropTempView("view_check")
    assert [r.a for r in spark.table("view_check").collect()] == [7]


def test_flight_state_merge_property(spark, scratch):
    from hypothesis import HealthCheck, given, settings, strategies as st

    keys = st.sampled_from([K1, K2, K3, ("BBB", "9", dt.date(2024, 1, 2), None)])
    statuses = st.sampled_from(["scheduled", "active", "landed", None])
    row = st.tuples(keys, statuses, st.integers(min_value=1, max_value=4))
    batches = st.lists(st.lists(row, min_size=1, max_size=5), min_size=1, max_size=4)
    runs = iter(range(10_000))

    @settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
    @given(batches, st.randoms(use_true_random=False))
    def check(bs, rnd):
        n = next(runs)
        state = upserts.PartitionedTable(spark, os.path.join(scratch, f"p{n}"), schemas.FLIGHTS_RAW,
                                         "flight_date")
        order = list(range(len(bs))) + [rnd.randrange(len(bs))]
        rnd.shuffle(order)
        for i in order:
            upserts.merge_flight_batch(state, raw(spark, bs[i]))
        want = table(observations.latest_flight_observation(raw(spark, [r for b in bs for r in b])))
        assert_same_rows(table(state.read()), want)

    check()


@pytest.mark.parametrize("cutoff", ["2025-03-03 00:00:00", "2025-03-06 12:00:00", "2030-01-01 00:00:00"])
def test_refresh_by_date_equals_full_build(spark, data_root, cutoff):
    from flightgauge.operators import enrich
    from flightgauge.plans import models
    folder = os.path.join(data_root, "sf0.001")
    refreshed = upserts.refresh_models_by_date(spark, folder, cutoff=cutoff)
    full = models.flights_inter(spark, folder)
    cols = enrich.FLIGHTS_INTER_COLUMNS
    assert refreshed.select(*cols).exceptAll(full.select(*cols)).count() == 0
    assert full.select(*cols).exceptAll(refreshed.select(*cols)).count() == 0


def test_day_spans_and_range_filter(spark):
    days = [dt.date(2024, 3, 5), dt.date(2024, 3, 3), dt.date(2024, 3, 4), None, dt.date(2024, 3, 9)]
    assert upserts.day_spans(days) == [(dt.date(2024, 3, 3), dt.date(2024, 3, 5)),
                                       (dt.date(2024, 3, 9), dt.date(2024, 3, 9))]
    rows = [(dt.datetime(2024, 3, 2, 23, 59, 59, 999999),), (dt.datetime(2024, 3, 3),),
            (dt.datetime(2024, 3, 5, 23, 59, 59),), (dt.datetime(2024, 3, 6),), (dt.datetime(2024, 3, 9, 12),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp")
    kept = [r.t for r in df.where(upserts.within_days("t", days)).collect()]
    assert kept == [dt.datetime(2024, 3, 3), dt.datetime(2024, 3, 5, 23, 59, 59), dt.datetime(2024, 3, 9, 12)]


def test_compacted_batches_are_replaced(spark, scratch):
    from flightgauge.sources.compaction import compact_batches, read_compacted
    schema, root = "batch_id string, n int, at timestamp", f"{scratch}/compacted"

    def land(rows, batches):  # made-up rows: batch, number, day of January
        landed = spark.createDataFrame([(b, n, dt.datetime(2024, 1, d)) for b, n, d in rows], schema)
        compact_batches(landed, spark.createDataFrame([(b,) for b in batches], "batch_id string"), root, "at")
        return sorted((r.batch_id, r.n, r.day.day) for r in read_compacted(spark, root, schema).collect())

    first = [("a", 1, 1), ("a", 1, 1), ("b", 2, 1), ("c", None, 2)]
    assert land(first, "abc") == land(first, "abc") == first
    # Batch b now gives a row of another day, and c none.
    assert land([("b", 3, 4)], "bc") == [("a", 1, 1), ("a", 1, 1), ("b", 3, 4)]
    # A run that broke off left rows but no list of batches.
    spark.createDataFrame([("a", 9, dt.datetime(2024, 1, 1))], schema).write.parquet(f"{root}/rows/run=3/day=2024-01-01")
    assert land([], []) == [("a", 1, 1), ("a", 1, 1), ("b", 3, 4)]
