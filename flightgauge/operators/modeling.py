"""Models of delay: least squares on weather, and a late-arrival classifier.

The regression reduces the training rows to their 4 x 4 Gram matrix and
moment vector in one distributed aggregate; only those 20 numbers reach the
driver, which solves the normal equations. Measures are centred and scaled
first, so their units don't matter; where they are collinear, the minimum-norm
solution is taken. A second aggregate computes the residual sum of squares.

The classifier is a Spark ML pipeline (index, encode, assemble, logistic
regression) trained on a seeded random split and scored on the held-out part.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGRESSION_TERMS = ["intercept", "precipitation", "wind_speed", "temperature"]


def _standardised_fit(rows: DataFrame, xs: list, y) -> np.ndarray | None:
    """Coefficients from centred and scaled measures; None if these are collinear."""
    spread = rows.agg(*[F.avg(x) for x in xs[1:]], *[F.stddev_pop(x) for x in xs[1:]]).first()
    means, scales = np.array(spread[:3], float), np.array(spread[3:], float)
    if not (scales > 1e-12 * np.abs(means)).all():
        return None
    zs = [F.lit(1.0)] + [(x - F.lit(float(m))) / F.lit(float(s)) for x, m, s in zip(xs[1:], means, scales)]
    sums = rows.agg(*[F.sum(a * b) for a in zs for b in zs], *[F.sum(a * y) for a in zs]).first()
    gram, moments = np.array(sums[:16], float).reshape(4, 4), np.array(sums[16:], float)
    if np.linalg.matrix_rank(gram, rtol=1e-10, hermitian=True) < 4:
        return None
    slopes = np.linalg.solve(gram, moments)
    slopes[1:] /= scales
    slopes[0] -= slopes[1:] @ means
    return slopes


def arrival_delay_regression(inter: DataFrame) -> DataFrame:
    """Least-squares fit of arrival delay on arrival-airport daily weather."""
    xs = [F.lit(1.0), F.col("arrival_precipitation"), F.col("arrival_wind_speed"), F.col("arrival_temperature")]
    y = F.col("arrival_delay")
    rows = inter.where(y.isNotNull() & xs[1].isNotNull() & xs[2].isNotNull() & xs[3].isNotNull())
    gram = [F.sum(xs[i] * xs[j]).alias(f"g{i}{j}") for i in range(4) for j in range(i, 4)]
    moments = [F.sum(xs[i] * y).alias(f"b{i}") for i in range(4)]
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("ybar"), *gram, *moments).first()
    n = stats["n"]
    spark = inter.sparkSession
    if not n:
        return spark.createDataFrame([(t, None, 0, None) for t in REGRESSION_TERMS],
                                     "term string, coefficient double, rows_used bigint, r2 double")
    g = np.zeros((4, 4))
    for i in range(4):
        for j in range(i, 4):
            g[i, j] = g[j, i] = stats[f"g{i}{j}"]
    b = np.array([stats[f"b{i}"] for i in range(4)])
    coef = _standardised_fit(rows, xs, y)
    if coef is None:
        # The pseudo-inverse gives the minimum-norm solution when the system is singular.
        coef = np.linalg.pinv(g, rcond=1e-12, hermitian=True) @ b
    fitted = sum(F.lit(float(c)) * x for c, x in zip(coef, xs))
    sse_sst = rows.agg(F.sum((y - fitted) ** 2).alias("sse"),
                       F.sum((y - F.lit(float(stats["ybar"]))) ** 2).alias("sst")).first()
    r2 = None if not sse_sst["sst"] else 1.0 - sse_sst["sse"] / sse_sst["sst"]
    return spark.createDataFrame(
        [(t, float(c), int(n), r2) for t, c in zip(REGRESSION_TERMS, coef)],
        "term string, coefficient double, rows_used bigint, r2 double")


CLASSIFIER_CATEGORIES = ["airline_icao", "departure_iata", "arrival_iata"]
CLASSIFIER_NUMBERS = ["departure_precipitation", "departure_wind_speed", "departure_temperature",
                      "arrival_precipitation", "arrival_wind_speed", "arrival_temperature"]


def classifier_features(inter: DataFrame) -> DataFrame:
    """Label (arrival delay above 0) and raw features of every row with a known arrival delay.

    Categories: airline code, both airport codes and the route (the ordered
    pair); the UTC hour of scheduled departure; daily weather at both ends,
    each with a flag for a missing value.
    """
    cats = [F.coalesce(F.col(c), F.lit("?")).alias(c) for c in CLASSIFIER_CATEGORIES]
    weather = []
    for c in CLASSIFIER_NUMBERS:
        weather += [F.coalesce(F.col(c), F.lit(0.0)).alias(c),
                    F.col(c).isNull().cast("double").alias(f"{c}_missing")]
    route = F.concat_ws(">", *[F.coalesce(F.col(c), F.lit("?")) for c in ("departure_iata", "arrival_iata")])
    return inter.where(F.col("arrival_delay").isNotNull()).select(
        (F.col("arrival_delay") > 0).cast("double").alias("label"),
        *cats,
        route.alias("route"),
        F.coalesce(F.hour("departure_scheduled"), F.lit(-1)).cast("string").alias("departure_hour"),
        *weather)


def delay_classifier(inter: DataFrame, seed: int = 7, train_fraction: float = 0.8,
                     reg_param: float = 0.1, max_iter: int = 1000) -> DataFrame:
    """Train a late-arrival classifier and report its quality on both splits.

    Returns one row per split with rows, accuracy, area under ROC and the
    accuracy of always predicting the majority class, as a baseline. The
    ridge penalty ``reg_param``, applied to unstandardised coefficients so
    that rare airlines and airports are not magnified, keeps the many one-hot
    columns from fitting noise, so held-out accuracy stays at or above the
    baseline when the features carry little signal. A fit that has not
    converged after ``max_iter`` steps is an error.
    """
    # The features feed several passes (indexing, every optimiser step, scoring):
    # keep them, spilling to disk when memory is short, instead of recomputing
    # the weather join each time.
    data = classifier_features(inter).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = data.randomSplit([train_fraction, 1 - train_fraction], seed=seed)
    cats = CLASSIFIER_CATEGORIES + ["route", "departure_hour"]
    indexers = [StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep")]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                            handleInvalid="keep")
    numbers = [c for n in CLASSIFIER_NUMBERS for c in (n, f"{n}_missing")]
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + numbers, outputCol="features")
    model = Pipeline(stages=[*indexers, encoder, assembler,
                             LogisticRegression(maxIter=max_iter, regParam=reg_param,
                                                standardization=False)]).fit(train)
    if model.stages[-1].summary.totalIterations >= max_iter:
        raise RuntimeError(f"the delay classifier did not converge in {max_iter} steps")
    evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC")
    rows = []
    for name, part in (("train", train), ("test", test)):
        scored = model.transform(part)
        quality = scored.agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg("label").alias("late_share")).first()
        auc = evaluator.evaluate(scored) if quality["rows"] else None
        share = quality["late_share"]
        rows.append((name, int(quality["rows"]), quality["accuracy"], auc,
                     None if share is None else max(share, 1 - share)))
    data.unpersist()
    return inter.sparkSession.createDataFrame(
        rows, "split string, rows bigint, accuracy double, area_under_roc double, majority_accuracy double")
