"""Jobs without reference SQL, run on the odd tables (NULLs, repeats, dirty keys)."""

import math
import os

import pytest

from flightgauge.plans import analytics, models


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_build_models_counts(spark, odd):
    counts = {r.model: r.rows for r in models.build_models(spark, odd).collect()}
    raw = spark.read.parquet(os.path.join(odd, "flights_raw.parquet")).count()
    assert len(counts) == 10
    assert counts["stg_flights"] == counts["flights_inter"] == raw
    assert counts["mart_delay_percentage"] == 1
    again = {r.model: r.rows for r in models.build_models(spark, odd).collect()}
    assert again == counts


def test_network_jobs(spark, odd):
    ranks = [r.pagerank for r in analytics.airport_rank(spark, odd).collect()]
    assert math.isclose(sum(ranks), 1.0, rel_tol=1e-9) and min(ranks) > 0
    comps = analytics.route_components(spark, odd).collect()
    assert len(comps) == len(ranks)
    assert all(c.component <= c.iata for c in comps)


def test_models_and_sketches(spark, odd):
    terms = {r.term: r for r in analytics.arrival_delay_regression(spark, odd).collect()}
    assert set(terms) == {"intercept", "precipitation", "wind_speed", "temperature"}
    assert len({r.rows_used for r in terms.values()}) == 1
    quantiles = analytics.approx_delay_quantiles(spark, odd).collect()
    assert all(q.p50_arrival_delay <= q.p90_arrival_delay for q in quantiles)
    distinct = analytics.approx_distinct_flights(spark, odd).collect()
    assert all(0 < d.distinct_flights <= d.rows * 1.1 for d in distinct)
    classifier = {r.split: r for r in analytics.delay_classifier(spark, odd).collect()}
    assert set(classifier) == {"train", "test"}
