"""Results that must not depend on sizes, units, row order or partitioning."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightgauge import schemas
from flightgauge.operators import airports, delays, modeling, network, staging
from flightgauge.sources.catalog import store_table


def test_ranks_hold_for_many_rows_and_partitions(spark):
    df = spark.range(12_000).select("id", (F.col("id") * 7919 % 4001).alias("total"))
    rows = delays.rank_descending(df, "total", partitions=50).collect()
    totals = np.sort([-r["total"] for r in rows])
    assert all(r["rank"] == 1 + np.searchsorted(totals, -r["total"]) for r in rows)


def test_long_chain_is_one_component(spark):
    chain = spark.range(1500).select(F.format_string("%05d", "id").alias("departure_iata"),
                                     F.format_string("%05d", F.col("id") + 1).alias("arrival_iata"))
    found = network.route_components(chain).select("component", "component_size").distinct().collect()
    assert [tuple(r) for r in found] == [("00000", 1501)]


def test_coordinates_read_back(spark):
    values = [0.0033333333333333335, 1e-5, -1.23456789012345e-7, 52.3, -0.1, 100.0]
    df = spark.createDataFrame([(v,) for v in values], "x double").select("x", airports.plain_decimal(F.col("x")))
    assert all(float(text) == x and "e" not in text.lower() for x, text in df.collect())
    assert df.where("x = 52.3").first()[1] == "52.3"


def test_regression_finds_a_measure_in_small_units(spark):
    df = spark.range(500).select(
        (F.rand(1) * 1e-5).alias("arrival_precipitation"), (F.rand(2) * 40).alias("arrival_wind_speed"),
        (F.rand(3) * 30).alias("arrival_temperature")).withColumn(
        "arrival_delay", F.col("arrival_precipitation") * 200_000 + F.col("arrival_wind_speed") + 3).cache()
    found = {r["term"]: r["coefficient"] for r in modeling.arrival_delay_regression(df).collect()}
    assert abs(found["precipitation"] / 200_000 - 1) < 1e-6 and abs(found["intercept"] - 3) < 1e-6


def test_constant_weather_has_no_correlation(spark):
    columns = [f"{s}_{m}" for s in ("departure", "arrival") for m in ("precipitation", "wind_speed", "temperature")]
    df = spark.range(20).select(*[F.lit(1.5).alias(c) for c in columns], F.col("id").cast("double").alias(
        "departure_delay"), F.col("id").cast("double").alias("arrival_delay"))
    assert {r["correlation"] for r in delays.weather_delay_correlation(df).collect()} == {None}


def test_daily_means_do_not_depend_on_partitioning(spark):
    rows = spark.range(3000).select(
        F.concat(F.lit("A"), F.col("id") % 9).alias("airport_iata"), F.lit("2025-03-01").cast("timestamp").alias(
            "timestamp"), *[F.round(F.rand(i) * 30, 1).alias(c) for i, c in enumerate(
                ("precipitation", "wind_speed", "temperature"))]).cache()
    means = [sorted(map(tuple, staging.stg_weather_daily(rows.repartition(n)).collect())) for n in (1, 3, 7, 16)]
    assert all(m == means[0] for m in means)


def test_a_table_is_replaced_beside_a_view_of_its_name(spark, scratch):
    spark.range(3).createOrReplaceTempView("twice_built")
    for n in (1, 2):
        store_table(spark.range(n), "twice_built", scratch)
    spark.catalog.dropTempView("twice_built")
    assert spark.table("twice_built").count() == 2


def test_equal_daily_means_form_one_group(spark):
    from flightgauge.operators.staging import stg_weather_daily
    readings = {1: [20.4] * 3, 2: [20.3, 20.4, 20.5, 20.4], 3: [20.4], 4: [1 / 1680, 3 / 1680], 5: [2 / 1680] * 3}
    rows = [(dt.datetime(2025, 3, day), "CAI", v, v, v, 1) for day, values in readings.items() for v in values]
    found = stg_weather_daily(spark.createDataFrame(rows, schemas.WEATHER_RAW)).select("temperature").distinct().collect()
    assert sorted(r[0] for r in found) == [pytest.approx(2 / 1680, rel=1e-8), 20.4]
