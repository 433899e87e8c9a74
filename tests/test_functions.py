"""Scalar column functions on hand-built values."""

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException

from flightgauge import functions as fn


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr.alias("v")).collect()]


def test_strict_timestamp_honours_offsets_and_fractions(spark):
    got = one(spark, fn.strict_timestamp("t"), [("2024-01-02T01:00:00+03:00",), ("2024-01-01T10:00:00.5+00:00",),
                                                (None,)], "t string")
    assert got == [dt.datetime(2024, 1, 1, 22, 0), dt.datetime(2024, 1, 1, 10, 0, 0, 500000), None]


@pytest.mark.parametrize("bad", ["soon", "2024-13-45T00:00:00"])
def test_strict_timestamp_fails_on_bad_text(spark, bad):
    with pytest.raises(PySparkException):
        one(spark, fn.strict_timestamp("t"), [(bad,)], "t string")


def test_strict_double(spark):
    assert one(spark, fn.strict_double("d"), [("-12",), ("3.5",), (None,)], "d string") == [-12.0, 3.5, None]
    with pytest.raises(PySparkException):
        one(spark, fn.strict_double("d"), [("12 min",)], "d string")


def test_utc_date_and_hour(spark):
    rows = [(dt.datetime(2024, 1, 1, 23, 59, 59, 999999),), (None,)]
    assert one(spark, fn.utc_date("t"), rows, "t timestamp") == [dt.date(2024, 1, 1), None]
    assert one(spark, fn.hour_of_day("t"), rows, "t timestamp") == [23, None]


def test_zero_if_null_and_delayed_flag(spark):
    rows = [(5.0,), (0.0,), (-3.0,), (None,)]
    assert one(spark, fn.zero_if_null("d"), rows, "d double") == [5.0, 0.0, -3.0, 0.0]
    assert one(spark, fn.delayed_flag("d"), rows, "d double") == [1, None, None, None]


def test_percentage_divides_first_and_tolerates_zero(spark):
    got = one(spark, fn.percentage("a", "b"), [(1, 3), (0, 0), (9, 8)], "a long, b long")
    assert got[0] == 1 / 3 * 100 and got[1] is None and got[2] == 112.5


def test_array_mean(spark):
    rows = [([0.0, 0.5, 1.0],), ([],), (None,), ([0.1, 0.2, 0.3],)]
    got = one(spark, fn.array_mean("a"), rows, "a array<double>")
    assert got[:3] == [0.5, 0.0, 0.0]
    assert got[3] == ((0.1 + 0.2) + 0.3) / 3


def test_iso_timestamp_batch_name_and_json_record(spark):
    rows = [(dt.datetime(2025, 3, 1, 6, 0, 0, 425420), None, 3)]
    schema = "t timestamp, s string, n int"
    assert one(spark, fn.iso_timestamp("t"), rows, schema) == ["2025-03-01T06:00:00.425420+00:00"]
    assert one(spark, fn.batch_name("flights", "t"), rows, schema) == ["flights_2025-03-01T06-00-00.425420+00-00"]
    record = json.loads(one(spark, fn.json_record("t", "s", "n"), rows, schema)[0])
    assert record == {"t": "2025-03-01T06:00:00.425420+00:00", "s": None, "n": 3}


def test_command_line_finds_jobs():
    from flightgauge.__main__ import find_job
    from flightgauge.plans import models
    assert find_job("build_models") is models.build_models
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_array_mean_is_a_left_fold_and_accurate(spark):
    import functools
    import math
    import operator
    import random
    rnd = random.Random(3)
    arrays = [[round(rnd.uniform(0, 5), 1) for _ in range(rnd.randint(0, 168))] for _ in range(400)]
    got = one(spark, fn.array_mean("a"), [(a,) for a in arrays], "a array<double>")
    for a, g in zip(arrays, got):
        if not a:
            assert g == 0.0
            continue
        assert g == functools.reduce(operator.add, a, 0.0) / len(a)
        assert math.isclose(g, math.fsum(a) / len(a), rel_tol=1e-12)
