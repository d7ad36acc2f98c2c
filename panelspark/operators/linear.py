"""One linear model pooled over all entities, fitted by full-batch gradient descent.

The descent uses only XᵀX and Xᵀy (see `gram`), so every iteration costs
O(k²) on the driver instead of a pass over the data:

    w_t = w_(t-1) - (step / sqrt(t)) * (XᵀX w_(t-1) - Xᵀy) / n

stopping after step t when t = iterations, or when t >= 2 and
||w_t - w_(t-1)|| < tol * max(||w_t||, 1). The early stop shapes the
answer, so the result is not a least-squares solution.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.functions.numeric import dot
from panelspark.operators.gram import Gram, gram_stats
from panelspark.operators.panel import ENTITY, FIRST_YEAR

MODEL_SCHEMA = T.StructType([
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("iterations_run", T.IntegerType()),
    T.StructField("n", T.LongType()),
])


class DivergedError(ValueError):
    """Raised when descent produces a non-finite weight."""


@dataclass(frozen=True)
class LinearModel:
    weights: tuple[float, ...]
    iterations_run: int
    n: int
    intercept: float = 0.0

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(list(self.weights), self.intercept, self.iterations_run, self.n)], MODEL_SCHEMA)

    @staticmethod
    def from_frame(df: DataFrame) -> "LinearModel":
        rows = df.limit(2).collect()
        if len(rows) != 1:
            raise ValueError("a model table holds exactly one row")
        r = rows[0]
        return LinearModel(tuple(r["weights"]), int(r["iterations_run"]), int(r["n"]),
                           float(r["intercept"]))


def descend(g: Gram, iterations: int, step: float, tol: float = 1e-3) -> tuple[np.ndarray, int]:
    """Full-batch gradient descent from zero weights; raises DivergedError."""
    if g.n == 0:
        raise ValueError("no training examples")
    w = np.zeros(g.k)
    t = 0
    for t in range(1, iterations + 1):
        grad = (g.xtx @ w - g.xty) / g.n
        w_new = w - (step / np.sqrt(t)) * grad
        if not np.all(np.isfinite(w_new)):
            raise DivergedError(f"weights became non-finite at step {t}")
        done = t >= 2 and np.linalg.norm(w_new - w) < tol * max(np.linalg.norm(w_new), 1.0)
        w = w_new
        if done:
            break
    return w, t


def fit(examples: DataFrame, k: int, iterations: int, step: float, tol: float = 1e-3) -> LinearModel:
    """Pooled linear model of label on features (no intercept, no penalty)."""
    g = gram_stats(examples, k)
    w, t = descend(g, iterations, step, tol)
    return LinearModel(tuple(float(v) for v in w), t, g.n)


def training_mse(g: Gram, w: np.ndarray) -> float | None:
    """Mean of (y - Xw)² from the normal-equation statistics."""
    if g.n == 0:
        return None
    sse = g.yty - 2.0 * float(w @ g.xty) + float(w @ g.xtx @ w)
    return max(sse, 0.0) / g.n


def predict(examples: DataFrame, model: LinearModel, features: str = "features",
            out: str = "predicted") -> DataFrame:
    """Adds w · features (plus the intercept) as `out`."""
    score = dot(features, model.weights) + F.lit(model.intercept)
    return examples.withColumn(out, score)


def mse(df: DataFrame, actual: str, predicted: str, by: list[str] | None = None) -> DataFrame:
    """Row count and mean squared error, overall or per group."""
    e = F.col(actual) - F.col(predicted)
    aggs = [F.count(e).alias("n"), F.avg(e * e).alias("mse")]
    return df.groupBy(*(by or [])).agg(*aggs)


def forecast_change(complete: DataFrame, model: LinearModel, first: int = FIRST_YEAR) -> DataFrame:
    """Distance of each series' last value from the model's next forecast."""
    k = len(model.weights)
    last = F.element_at("values", -1)
    predicted = dot(F.slice("values", -k, k), model.weights)
    return complete.select(ENTITY, last.alias("last_value"), predicted.alias("predicted")) \
                   .withColumn("change", F.abs(F.col("last_value") - F.col("predicted")))


def _extend(values, weights, horizon: int):
    k = len(weights)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)), values,
        lambda acc, _i: F.concat(acc, F.array(dot(F.slice(acc, F.size(acc) - k + 1, F.lit(k)),
                                                  weights))))


def append_forecast(complete: DataFrame, model: LinearModel, horizon: int = 1) -> DataFrame:
    """Each series extended by `horizon` fed-back forecasts, kept as doubles."""
    return complete.select(ENTITY, _extend(F.col("values"), model.weights, horizon).alias("series"))


def forecast_rows(complete: DataFrame, model: LinearModel, horizon: int,
                  first: int = FIRST_YEAR) -> DataFrame:
    """Long rows (entity, year, value, is_forecast) of each extended series."""
    rows = append_forecast(complete, model, horizon).withColumn("_n", F.size("series") - horizon)
    exploded = rows.select(ENTITY, "_n", F.posexplode("series").alias("pos", "value"))
    return exploded.select(ENTITY, (F.col("pos") + first).cast("int").alias("year"), "value",
                           (F.col("pos") >= F.col("_n")).alias("is_forecast"))
