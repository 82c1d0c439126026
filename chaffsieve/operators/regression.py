"""Linear regression without intercept: gradient descent, exact least squares, scoring.

The weights are model parameters (one per feature) and are the only values that travel
to the driver: each descent iteration is one distributed aggregation that sums the
gradient over all points (partial sums per partition, combined on the way up), and the
least-squares fit is one aggregation of ``X'X`` and ``X'y``. Points are cached for the
iterations and released afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dot(features: Column, weights: list[float]) -> Column:
    """``w · x`` for an ``array<double>`` column and a fixed weight vector."""
    w = F.array(*[F.lit(float(v)) for v in weights])
    return F.aggregate(F.zip_with(features, w, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)


@dataclass
class DescentResult:
    weights: list[float]
    iterations: int


def descend(gradient: Callable[[np.ndarray, int], np.ndarray | None], n_features: int,
            iterations: int = 100, step: float = 1.0, tolerance: float = 0.001) -> DescentResult:
    """Follow ``gradient(weights, iteration)`` from zero; None leaves the weights as they are.

    From the second iteration on, stops once the change in the weights has a norm below
    ``tolerance * max(norm of the weights, 1)``.
    """
    w, done = np.zeros(n_features), 0
    for t in range(1, iterations + 1):
        done = t
        slope = gradient(w, t)
        if slope is None:
            continue
        change = step / math.sqrt(t) * slope
        w = w - change
        if t > 1 and np.linalg.norm(change) < tolerance * max(np.linalg.norm(w), 1.0):
            break
    return DescentResult([float(v) for v in w], done)


def gradient_descent(
    points: DataFrame,
    n_features: int,
    iterations: int = 100,
    step: float = 1.0,
    tolerance: float = 0.001,
    label: str = "label",
    features: str = "features",
    fraction: float = 1.0,
    row_id: str | None = None,
) -> DescentResult:
    """Descent on mean squared error: ``w -= (step/sqrt(t)) * mean((w·x-y)x)``.

    Starts at zero; from the second iteration on, stops once the change in ``w`` has a
    norm below ``tolerance * max(|w|, 1)``.

    With a ``fraction`` below 1 each iteration averages over a fresh part of the points: each
    is drawn with that probability by a hash of its ``row_id`` and the iteration, so a task
    that runs again draws the same points. An iteration without points changes nothing.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    if fraction < 1 and row_id is None:
        raise ValueError("a fraction below 1 needs a row_id")
    keys = [row_id] if fraction < 1 else []
    data = points.select(label, features, *keys).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def gradient(w: np.ndarray, t: int) -> np.ndarray | None:
            err = dot(F.col(features), list(w)) - F.col(label)
            drawn = data
            if fraction < 1:
                draw = F.pmod(F.xxhash64(row_id, F.lit(t)), F.lit(1 << 32))
                drawn = data.where(draw < F.lit(round(fraction * (1 << 32))))
            sums = drawn.agg(
                F.count(F.lit(1)).alias("n"),
                *[F.sum(err * F.col(features)[j]).alias(f"g{j}") for j in range(n_features)],
            ).first()
            return np.array([sums[f"g{j}"] for j in range(n_features)]) / sums["n"] if sums["n"] else None

        return descend(gradient, n_features, iterations, step, tolerance)
    finally:
        data.unpersist()


@dataclass
class Moments:
    """Sums over points that stand for them in every fit: count, ``X'X`` and ``X'y``."""

    n: int
    xtx: np.ndarray
    xty: np.ndarray

    def __sub__(self, other: Moments) -> Moments:
        return Moments(self.n - other.n, self.xtx - other.xtx, self.xty - other.xty)


def moments(points: DataFrame, n_features: int, by: Column | None = None,
            label: str = "label", features: str = "features") -> dict:
    """The moments of all points for each value of ``by``, from one aggregation."""
    x = F.col(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(n_features):
        aggs += [F.sum(x[i] * x[j]).alias(f"a{i}_{j}") for j in range(i, n_features)]
        aggs.append(F.sum(x[i] * F.col(label)).alias(f"b{i}"))
    found = {}
    for row in points.groupBy((F.lit(0) if by is None else by).alias("of")).agg(*aggs).collect():
        xtx = np.array([[row[f"a{min(i, j)}_{max(i, j)}"] for j in range(n_features)] for i in range(n_features)])
        found[row["of"]] = Moments(row["n"], xtx, np.array([row[f"b{i}"] for i in range(n_features)]))
    return found


def least_squares(
    points: DataFrame, n_features: int, label: str = "label", features: str = "features"
) -> list[float]:
    """Exact weights minimizing ``sum((w·x - y)^2)``, from one ``X'X``/``X'y`` aggregation."""
    m = moments(points, n_features, label=label, features=features)[0]
    return [float(v) for v in np.linalg.solve(m.xtx, m.xty)]


def cross_validated(points: DataFrame, n_features: int, fold: Column, folds: int,
                    label: str = "label", features: str = "features") -> DataFrame:
    """Per fold the error of weights fitted by full-batch descent on all other folds.

    The gradient of the squared error is a function of the moments, and those of the other
    folds are the total less the fold's own. So one pass over the points serves the descents
    of all folds, and a second one measures the errors.
    """
    own = moments(points, n_features, fold, label, features)
    zero = Moments(0, np.zeros((n_features, n_features)), np.zeros(n_features))
    total = Moments(sum(m.n for m in own.values()), sum((m.xtx for m in own.values()), zero.xtx),
                    sum((m.xty for m in own.values()), zero.xty))
    others = [total - own.get(k, zero) for k in range(folds)]
    weights = [descend(lambda w, _, m=m: (m.xtx @ w - m.xty) / m.n if m.n else None, n_features).weights for m in others]
    by_fold = F.array(*[F.array(*[F.lit(float(v)) for v in w]) for w in weights])
    products = F.zip_with(features, F.get(by_fold, F.col("fold")), lambda a, b: a * b)
    predicted = F.aggregate(products, F.lit(0.0), lambda s, v: s + v)
    return points.withColumn("fold", fold.cast("int")).groupBy("fold").agg(
        F.count(F.lit(1)).alias("test_points"), F.sqrt(F.avg(F.pow(predicted - F.col(label), 2))).alias("rmse")
    ).select("fold", F.get(F.array(*[F.lit(m.n).cast("bigint") for m in others]), F.col("fold")).alias("train_points"), "test_points", "rmse")


def predict(points: DataFrame, weights: list[float], features: str = "features") -> DataFrame:
    """Add ``prediction = w · x`` to every row; each row keeps its own label."""
    return points.withColumn("prediction", dot(F.col(features), weights))


def rmse(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``rmse`` over all rows and ``examples``, the row count."""
    return scored.agg(
        F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2))).alias("rmse"),
        F.count(F.lit(1)).alias("examples"),
    )


def weights_table(spark, weights: list[float]) -> DataFrame:
    """The fitted weights as rows (feature, weight)."""
    return spark.createDataFrame(
        [(i, float(w)) for i, w in enumerate(weights)], "feature int, weight double"
    )
