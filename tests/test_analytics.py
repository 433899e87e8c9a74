"""Network, regression and sketch jobs against brute-force versions."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from flightgauge import schemas
from flightgauge.operators import modeling, network, sketches


def routes_frame(spark, pairs):
    rows = [(None, None, None, a, None, None, None, None, b, None, None, None, None, None, None, None)
            for a, b in pairs]
    return spark.createDataFrame(rows, schemas.FLIGHTS_RAW)


def pagerank_numpy(pairs, d=0.85):
    nodes = sorted({x for p in pairs for x in p})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in pairs:
        if a != b:
            w[ix[a], ix[b]] += 1
    out = w.sum(axis=1)
    p = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = p[out == 0].sum()
        share = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        p = (1 - d) / n + d * (p @ share + dangling / n)
    return dict(zip(nodes, p))


def test_pagerank_small_graph(spark):
    # Invented routes: a hub, a chain, a self-route, a dangling end and a separate pair.
    pairs = [("A", "B"), ("A", "B"), ("B", "C"), ("C", "A"), ("A", "D"), ("D", "D"), ("E", "F"),
             ("C", "B"), ("G", "A")]
    got = {r.iata: r.pagerank for r in network.airport_rank(routes_frame(spark, pairs)).collect()}
    want = pagerank_numpy(pairs)
    assert set(got) == set(want)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-8, abs_tol=1e-12), k


def test_pagerank_on_table(spark, data_root):
    flights = spark.read.parquet(os.path.join(data_root, "sf0.001", "flights_raw.parquet"))
    pdf = flights.select("departure_iata", "arrival_iata").toPandas()
    want = pagerank_numpy(list(zip(pdf.departure_iata, pdf.arrival_iata)))
    got = {r.iata: r.pagerank for r in network.airport_rank(flights).collect()}
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def components_brute(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components(spark, data_root):
    pairs = [("B", "C"), ("C", "D"), ("D", "B"), ("Z", "A"), ("A", "A"), ("Q", "Q"), (" ", "x")]
    got = {r.iata: (r.component, r.component_size) for r in network.route_components(routes_frame(spark, pairs)).collect()}
    assert got == components_brute(pairs)
    flights = spark.read.parquet(os.path.join(data_root, "odd", "flights_raw.parquet"))
    pdf = flights.select("departure_iata", "arrival_iata").toPandas()
    got = {r.iata: (r.component, r.component_size) for r in network.route_components(flights).collect()}
    assert got == components_brute(list(zip(pdf.departure_iata, pdf.arrival_iata)))


def inter_frame(spark, rows):
    return spark.createDataFrame(rows, "arrival_delay double, arrival_precipitation double, "
                                       "arrival_wind_speed double, arrival_temperature double")


def test_regression_matches_lstsq(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3)) * [1.0, 10.0, 5.0] + [0.5, 15.0, 20.0]
    y = 3 + x @ [2.0, -0.5, 0.25] + rng.normal(size=400)
    rows = [(float(a), float(b), float(c), float(d)) for a, (b, c, d) in zip(y, x)]
    rows += [(None, 1.0, 1.0, 1.0), (5.0, None, 1.0, 1.0)]
    got = {r.term: r for r in modeling.arrival_delay_regression(inter_frame(spark, rows)).collect()}
    design = np.column_stack([np.ones(400), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    for term, c in zip(modeling.REGRESSION_TERMS, coef):
        assert math.isclose(got[term].coefficient, c, rel_tol=1e-9, abs_tol=1e-9)
    resid = y - design @ coef
    assert math.isclose(got["intercept"].r2, 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())), rel_tol=1e-9)
    assert got["intercept"].rows_used == 400


def test_regression_minimum_norm_when_collinear(spark):
    # Wind speed is constant, so it is collinear with the intercept.
    rows = [(float(2 * t + 1), float(t), 4.0, float(t * t)) for t in range(10)]
    got = {r.term: r.coefficient for r in modeling.arrival_delay_regression(inter_frame(spark, rows)).collect()}
    design = np.array([[1.0, t, 4.0, t * t] for t in range(10)])
    want = np.linalg.pinv(design) @ np.array([2.0 * t + 1 for t in range(10)])
    for term, c in zip(modeling.REGRESSION_TERMS, want):
        assert math.isclose(got[term], c, rel_tol=1e-7, abs_tol=1e-9)


def test_quantile_ranks_within_bound(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "flights_raw.parquet"))
    got = sketches.approx_delay_quantiles(raw).toPandas()
    pdf = raw.select("airline_icao", "arrival_delay").toPandas().dropna(subset=["arrival_delay"])
    pdf["v"] = pdf.arrival_delay.astype(float)
    for _, row in got.iterrows():
        key = row.airline_icao
        vals = pdf[pdf.airline_icao.isna()].v if key is None or (isinstance(key, float) and math.isnan(key)) \
            else pdf[pdf.airline_icao == key].v
        n = len(vals)
        assert row.delays == n
        for q, v in ((0.5, row.p50_arrival_delay), (0.9, row.p90_arrival_delay)):
            assert v in set(vals)
            assert (vals < v).sum() <= q * n + 0.01 * n
            assert (vals <= v).sum() >= q * n - 0.01 * n


def test_distinct_flights_within_bound(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "flights_raw.parquet"))
    got = sketches.approx_distinct_flights(raw).toPandas().set_index("flight_date")
    pdf = raw.select("airline_icao", "flight_number", "flight_date", "departure_iata").toPandas()
    exact = pdf.fillna("\0").drop_duplicates().groupby("flight_date").size()
    errors = [abs(got.loc[d, "distinct_flights"] - exact[d]) / exact[d] for d in exact.index]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert got["rows"].sum() == len(pdf)


def test_heavy_routes(spark):
    pairs = [("A", "B")] * 50 + [("B", "C")] * 9 + [(f"X{i}", "Y") for i in range(941)]
    got = {(r.departure_iata, r.arrival_iata): r.estimated_rows
           for r in sketches.approx_heavy_routes(routes_frame(spark, pairs)).collect()}
    assert got == {("A", "B"): 50}


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_distributed_rank_matches_brute_force(spark, parts):
    from flightgauge.operators.delays import rank_descending
    rng = np.random.default_rng(parts)
    values = [int(v) for v in rng.integers(0, 12, size=300)] + [None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, total long")
    got = {r.id: r.rank for r in rank_descending(df, "total", parts).collect()}
    known = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is not None:
            assert got[i] == 1 + sum(1 for w in known if w > v)
        else:
            assert got[i] == 1 + len(known)


def test_classifier_learns_held_out_signal(spark):
    # Invented flights: one airline is late 85% of the time, another 15%, and rain adds lateness.
    rng = np.random.default_rng(11)
    rows = []
    for i in range(4000):
        airline = ["LAT", "OKK", "MID"][i % 3]
        rain = float(rng.choice([0.0, 0.0, 2.5]))
        p = {"LAT": 0.85, "OKK": 0.15, "MID": 0.5}[airline] + (0.1 if rain > 0 else -0.05)
        late = rng.random() < min(max(p, 0.0), 1.0)
        rows.append((airline, "CAI", ["DXB", "JED"][i % 2],
                     pd.Timestamp("2024-01-01 00:00") + pd.Timedelta(minutes=37 * i),
                     float(rng.integers(5, 60)) if late else float(-rng.integers(0, 20)),
                     rain, 10.0, 20.0, rain, 12.0, 18.0))
    inter = spark.createDataFrame(pd.DataFrame(rows, columns=[
        "airline_icao", "departure_iata", "arrival_iata", "departure_scheduled", "arrival_delay",
        "departure_precipitation", "departure_wind_speed", "departure_temperature",
        "arrival_precipitation", "arrival_wind_speed", "arrival_temperature"]))
    result = {r.split: r for r in modeling.delay_classifier(inter).collect()}
    test = result["test"]
    assert result["train"].rows + test.rows == 4000
    assert test.area_under_roc > 0.75
    assert test.accuracy > test.majority_accuracy + 0.1


def test_classifier_never_worse_than_majority_without_signal(spark, data_root):
    from flightgauge.plans.models import inter_lazy
    from flightgauge.sources import Tables
    result = {r.split: r for r in modeling.delay_classifier(inter_lazy(Tables(spark, os.path.join(data_root, "sf0.01")))).collect()}
    assert result["test"].accuracy >= result["test"].majority_accuracy - 0.01
