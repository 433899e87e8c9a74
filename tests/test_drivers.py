"""Shares of explained delay against a dense least-squares fit over single flights."""

import datetime as dt

import numpy as np
import pytest

from flightgauge.operators import drivers

FLIGHTS = "airline_icao string, departure_iata string, arrival_iata string, arrival_scheduled timestamp, arrival_delay double"
DAILY = "airport_iata string, weather_date date, precipitation double, wind_speed double, temperature double"


def dense_r2(rows, factors):
    columns = [np.ones(len(rows))]
    for f in factors:
        values = [r[f] for r in rows]
        columns += (list(np.array(values, float).T) if f == "weather"
                    else [np.array([v == level for v in values], float) for level in set(values)])
    x, y = np.array(columns).T, np.array([r["y"] for r in rows])
    left = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    return 1 - (left @ left) / ((y - y.mean()) @ (y - y.mean()))


@pytest.mark.parametrize("still", [False, True])
def test_shares_match_a_dense_fit(spark, still):
    random = np.random.default_rng(3)
    start = dt.datetime(2025, 3, 1)
    ports = [f"P{i}" for i in range(12)]
    daily = {(p, d): (float(i % 3), 7.0 if still else random.normal() * 9, random.normal() * 5 + 20)
             for i, p in enumerate(ports) for d in range(9)}
    flights, used = [], []
    for _ in range(900):
        a, b, airline = random.choice(ports), random.choice([*ports, "none"]), random.choice(["AA", "BB", "CC", None, ""])
        day, hour = int(random.integers(9)), int(random.integers(24))
        delay = None if random.random() < 0.1 else float(round(random.normal() * 9 + hour + 3 * ports.index(a) + 5 * (airline == "BB")))
        flights.append((airline, str(a), str(b), start + dt.timedelta(days=day, hours=hour, minutes=9), delay))
        if delay is not None and b != "none":
            used.append({"airline": airline, "departure_airport": a, "arrival_airport": b, "hour": hour,
                         "weather": daily[b, day], "y": delay})
    weather = [(p, start.date() + dt.timedelta(days=d), *v) for (p, d), v in daily.items()]
    flights += [("AA", "P1", "none", None, 5.0), ("AA", "P1", "P2", None, 5.0)]
    found = drivers.delay_drivers(spark.createDataFrame(flights + [flights[0]], FLIGHTS),
                                  spark.createDataFrame([*weather, ("none", start.date(), 1.0, None, 2.0)], DAILY)).collect()
    used += [used[0]] if flights[0][4] is not None and flights[0][2] != "none" else []
    factors = ["airline", "departure_airport", "arrival_airport", "hour", "weather"]
    assert [r["factor"] for r in found] == factors
    for r in found:
        f = r["factor"]
        assert r["rows_used"] == len(used) and r["levels"] == (3 if f == "weather" else len({u[f] for u in used}))
        assert r["r2_alone"] == pytest.approx(dense_r2(used, [f]), abs=1e-10)
        assert r["r2_without"] == pytest.approx(dense_r2(used, [g for g in factors if g != f]), abs=1e-10)
        assert r["r2_all"] == pytest.approx(dense_r2(used, factors), abs=1e-10)
        assert max(r["r2_alone"], r["r2_without"]) <= r["r2_all"]


def test_nothing_to_explain(spark):
    day = dt.datetime(2025, 3, 1, 5)
    weather = spark.createDataFrame([("P1", day.date(), 1.0, 2.0, 3.0)], DAILY)
    same = drivers.delay_drivers(spark.createDataFrame([("AA", "P2", "P1", day, 4.0)] * 3, FLIGHTS), weather).collect()
    assert {tuple(r)[1:] for r in same} == {(1, None, None, None, 3), (3, None, None, None, 3)}
    none = drivers.delay_drivers(spark.createDataFrame([], FLIGHTS), weather).collect()
    assert {tuple(r)[1:] for r in none} == {(0, None, None, None, 0), (3, None, None, None, 0)}
