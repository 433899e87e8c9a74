"""How much of the arrival delay each factor explains, alone and beside the others.

Arrival delay is fitted by least squares on airline, both airports, hour of arrival and
daily weather there. A factor may have thousands of levels, so the fit is never
written out as a matrix of rows: flights are summed into cells of equal levels, and
the cells into the products of the levels that meet (the normal equations). These are
solved by conjugate gradients. Levels and products stay in distributed tables, each
step is one join of the two, and the driver sees a few sums for each step.

All models (with every factor, and without each in turn) are solved side by side.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightgauge import session
from flightgauge.functions import hour_of_day, utc_date

#: Factors with one effect for each distinct value, and the columns of a cell that hold them.
FACTORS = {"airline": "airline_icao", "departure_airport": "departure_iata", "arrival_airport": "arrival_iata",
           "hour": "arrival_hour"}
MEASURES = ["precipitation", "wind_speed", "temperature"]
#: A model is solved when its squared residual has shrunk by this factor.
SOLVED, MAX_STEPS = 1e-18, 2000


def delay_cells(stg_flights: DataFrame, daily: DataFrame) -> DataFrame:
    """Flights with a delay and complete weather at arrival, summed by levels and day: ``n``, ``delay`` and ``squares``."""
    flights = stg_flights.where("arrival_delay is not null").groupBy(
        "airline_icao", "departure_iata", "arrival_iata", hour_of_day("arrival_scheduled").alias("arrival_hour"),
        utc_date("arrival_scheduled").alias("day")).agg(
            F.count("*").alias("n"), F.sum("arrival_delay").alias("delay"),
            F.sum(F.col("arrival_delay") * F.col("arrival_delay")).alias("squares"))
    weather = daily.dropna(subset=MEASURES).select(F.col("airport_iata").alias("arrival_iata"),
                                                   F.col("weather_date").alias("day"), *MEASURES)
    return flights.join(weather, ["arrival_iata", "day"]).drop("day")


def _sums(cells: DataFrame) -> dict:
    """Rows, mean delay, and mean and deviation of each measure over the single flights."""
    total = lambda c: F.sum(F.col("n") * F.col(c))
    first = cells.agg(F.sum("n").alias("n"), F.sum("delay").alias("delay"), *[total(m).alias(m) for m in MEASURES]).first()
    if not first["n"]:
        return {"n": 0}
    means = {c: first[c] / first["n"] for c in ("delay", *MEASURES)}
    # Squares are summed about the means, so that no digits are lost.
    spread = cells.agg(
        F.sum(F.col("squares") - 2 * means["delay"] * F.col("delay") + F.col("n") * means["delay"] ** 2).alias("delay"),
        *[F.sum(F.col("n") * (F.col(m) - means[m]) ** 2).alias(m) for m in MEASURES]).first()
    return {"n": first["n"], "means": means, "total": spread["delay"],
            "deviations": {m: (spread[m] / first["n"]) ** 0.5 for m in MEASURES}}


def _levels(cells: DataFrame, sums: dict) -> DataFrame:
    """Cells with ``levels``, an array of {factor, level, x}, and ``y``, the sum of delays about their mean."""
    def level(factor: str, name: Column, x: Column) -> Column:
        # A null level has no colon, so no text can equal it.
        return F.struct(F.lit(factor).alias("factor"), F.concat(F.lit(factor), name).alias("level"), x.alias("x"))

    named = [level(f, F.coalesce(F.concat(F.lit(":"), F.col(c).cast("string")), F.lit("")), F.lit(1.0)) for f, c in FACTORS.items()]
    measured = [level("weather", F.lit(f":{m}"), (F.col(m) - sums["means"][m]) / sums["deviations"][m])
                for m in MEASURES if sums["deviations"][m] > 0]
    return cells.select("n", (F.col("delay") - F.col("n") * sums["means"]["delay"]).alias("y"),
                        F.array(*named, *measured).alias("levels"))


def _normal_equations(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``products`` (level, other, g) and ``levels`` (factor, level, b), scaled to products of 1 of a level with itself."""
    pairs = (cells.select("n", "levels", F.explode("levels").alias("a"))
             .select("n", "a", F.explode(F.filter("levels", lambda b: b["level"] >= F.col("a.level"))).alias("b"))
             .groupBy(F.col("a.level").alias("level"), F.col("b.level").alias("other"))
             .agg(F.sum(F.col("n") * F.col("a.x") * F.col("b.x")).alias("g")).checkpoint())
    scale = pairs.where("level = other").select("level", F.sqrt("g").alias("scale"))
    levels = (cells.select("y", F.inline("levels")).groupBy("factor", "level").agg(F.sum(F.col("x") * F.col("y")).alias("b"))
              .join(scale, "level").select("factor", "level", (F.col("b") / F.col("scale")).alias("b")).checkpoint())
    scaled = (pairs.join(scale, "level").join(scale.select(F.col("level").alias("other"), F.col("scale").alias("other_scale")), "other")
              .select("level", "other", (F.col("g") / F.col("scale") / F.col("other_scale")).alias("g")))
    mirrored = scaled.where("level <> other").select(F.col("other").alias("level"), F.col("level").alias("other"), "g")
    return scaled.union(mirrored).checkpoint(), levels


def explained(products: DataFrame, levels: DataFrame, left_out: list[str | None]) -> list[float]:
    """The sum of squares that each model explains; a model has all factors but its entry in ``left_out``.

    Raises an error if the models are not solved within ``MAX_STEPS`` steps.
    """
    models = range(len(left_out))
    used = [F.lit(1.0) if out is None else F.when(F.col("factor") == out, 0.0).otherwise(1.0) for out in left_out]
    state = levels.select("factor", "level", *[(F.col("b") * used[m]).alias(f"r{m}") for m in models])
    state = state.select("*", *[F.col(f"r{m}").alias(f"p{m}") for m in models])
    found, first = np.zeros(len(left_out)), None
    for _ in range(MAX_STEPS):
        moved = (products.join(state.select(F.col("level").alias("other"), *[f"p{m}" for m in models]), "other")
                 .groupBy("level").agg(*[F.sum(F.col("g") * F.col(f"p{m}")).alias(f"q{m}") for m in models]))
        state = state.join(moved, "level").select("factor", "level", *[c for m in models for c in (
            f"r{m}", f"p{m}", (F.col(f"q{m}") * used[m]).alias(f"q{m}"))]).checkpoint()
        dots = np.array(state.agg(*[F.coalesce(F.sum(F.col(f"{a}{m}") * F.col(f"{b}{m}")), F.lit(0.0))
                                    for a, b in ("rr", "pq", "rq", "qq") for m in models]).first(), float)
        rr, pq, rq, qq = dots.reshape(4, -1)
        first = rr if first is None else first
        open_ = rr > SOLVED * first
        if not open_.any():
            return found.tolist()
        step = np.where(open_, rr / np.where(open_, pq, 1), 0)
        found += step * rr
        turn = np.where(open_, np.maximum(rr - 2 * step * rq + step**2 * qq, 0) / np.where(open_, rr, 1), 0)
        left = [F.col(f"r{m}") - float(step[m]) * F.col(f"q{m}") for m in models]
        state = state.select("factor", "level", *[left[m].alias(f"r{m}") for m in models],
                             *[(left[m] + float(turn[m]) * F.col(f"p{m}")).alias(f"p{m}") for m in models])
    raise RuntimeError(f"the fit of arrival delays did not converge in {MAX_STEPS} steps")


def delay_drivers(stg_flights: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per factor: ``levels``, and the share of variance explained alone, by the others, and by all.

    Flights without a delay or with incomplete weather at arrival take no part. Shares are
    null if all delays are equal or no flight is left.
    """
    spark = stg_flights.sparkSession
    session.checkpoint_root(spark)
    cells = delay_cells(stg_flights, daily).checkpoint()
    sums = _sums(cells)
    factors = [*FACTORS, "weather"]
    schema = "factor string, levels bigint, r2_alone double, r2_without double, r2_all double, rows_used bigint"
    if not sums["n"]:
        return spark.createDataFrame([(f, 3 if f == "weather" else 0, None, None, None, 0) for f in factors], schema)
    products, levels = _normal_equations(_levels(cells, sums))
    count = {r["factor"]: r for r in levels.groupBy("factor").agg(
        F.count("*").alias("levels"), F.sum(F.col("b") * F.col("b")).alias("alone")).collect()}
    count_of = {f: 3 if f == "weather" else count[f]["levels"] for f in factors}
    if not sums["total"] > 0:
        return spark.createDataFrame([(f, count_of[f], None, None, None, sums["n"]) for f in factors], schema)
    # Levels of one factor never meet, so each explains its own part; the three measures need a small fit.
    alone = {f: count[f]["alone"] for f in FACTORS} | {"weather": _weather_alone(products, levels)}
    *without, everything = explained(products, levels, [*factors, None])
    # A further factor can't explain less; the last digits may say so.
    everything = max(everything, *without, *alone.values())
    share = lambda part: float(part / sums["total"])
    return spark.createDataFrame([(f, count_of[f], share(alone[f]), share(rest), share(everything), sums["n"])
                                  for f, rest in zip(factors, without, strict=True)], schema)


def _weather_alone(products: DataFrame, levels: DataFrame) -> float:
    b = {r["level"]: r["b"] for r in levels.where("factor = 'weather'").collect()}
    found = products.where("level like 'weather:%' and other like 'weather:%'").collect()
    names = sorted(b)
    g = np.zeros((len(names), len(names)))
    for r in found:
        g[names.index(r["level"]), names.index(r["other"])] = r["g"]
    right = np.array([b[n] for n in names])
    return float(right @ np.linalg.lstsq(g, right, rcond=1e-12)[0]) if names else 0.0
