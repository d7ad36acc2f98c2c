"""One penalised linear model per cause, fitted for all causes in one aggregation.

A model predicts a year's rate from the k years before it, without an intercept:
its weights minimise Σ (y - w·x)² + penalty · ‖w‖² over the cause's complete
series at one label year. Each cause needs only the products of a window's values
with each other, one small matrix. That matrix also holds the ones for fewer
lags, so models with 1 to k lags are compared without reading the series again.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.numeric import dot_columns
from panelspark.operators.gram import gram_by_key
from panelspark.operators.panel import ENTITY, FIRST_YEAR, LAST_YEAR, panel, series

CAUSE = "cause_id"
LABEL_YEAR = 2005


def complete_series(current: DataFrame, causes: Sequence[int] | None = None) -> DataFrame:
    """(cause_id, location_id, values) of every series without a missing year; all causes when None."""
    chosen = current if causes is None else current.filter(F.col(CAUSE).isin(*causes))
    return series(panel(chosen, None), keys=(CAUSE, ENTITY)).filter("complete").select(CAUSE, ENTITY, "values")


def _windows(complete: DataFrame, lags: int, first_label: int, last_label: int) -> DataFrame:
    """One vector per series and label year: `lags` values and the label; `is_test` after LABEL_YEAR."""
    rows = F.transform(F.sequence(F.lit(first_label), F.lit(last_label)), lambda y: F.struct(
        (y > LABEL_YEAR).alias("is_test"),
        F.slice(F.col("values"), y - FIRST_YEAR - lags + 1, lags + 1).alias("vector")))
    return complete.select(CAUSE, F.inline(rows))


def _solve(gram: np.ndarray, lags: int, penalty: float) -> np.ndarray:
    """Weights for the last `lags` features of a matrix whose last row and column belong to the label."""
    x = gram[-1 - lags:-1, -1 - lags:-1]
    return np.linalg.solve(x + penalty * np.eye(lags), gram[-1 - lags:-1, -1])


def fit(complete: DataFrame, lags: int = 25, penalty: float = 1.0) -> DataFrame:
    """(cause_id, weights, n): each cause's weights, oldest lag first, solved on the executors."""
    @F.pandas_udf("array<double>")
    def weights(grams: pd.Series) -> pd.Series:
        return pd.Series([_solve(np.asarray(g).reshape(lags + 1, -1), lags, penalty) for g in grams])

    grams = gram_by_key(_windows(complete, lags, LABEL_YEAR, LABEL_YEAR), [CAUSE])
    return grams.select(CAUSE, weights("gram").alias("weights"), "n")


def extended(values: Column, weights: Column, steps: int | Column) -> Column:
    """`values` followed by `steps` forecasts, each of which is a lag of the next."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps) if isinstance(steps, int) else steps), values, lambda held, _: F.concat(
        held, F.array(dot_columns(F.slice(held, F.size(held) - F.size(weights) + 1, F.size(weights)), weights))))


def forecast(complete: DataFrame, models: DataFrame, horizon: int = 4) -> DataFrame:
    """Each series from the year after LABEL_YEAR: one-step forecasts next to actual rates, then fed-back ones."""
    joined = complete.join(models.select(CAUSE, "weights"), CAUSE)
    values, weights = F.col("values"), F.col("weights")
    place = lambda y: y - FIRST_YEAR
    known = F.transform(F.sequence(F.lit(LABEL_YEAR + 1), F.lit(LAST_YEAR)), lambda y: F.struct(
        y.alias("year"), F.get(values, place(y)).alias("actual"),
        dot_columns(F.slice(values, place(y) - F.size(weights) + 1, F.size(weights)), weights).alias("predicted")))
    ahead = F.transform(F.slice(extended(values, weights, horizon), -horizon, horizon), lambda v, i: F.struct(
        (i + LAST_YEAR + 1).alias("year"), F.lit(None).cast("double").alias("actual"), v.alias("predicted")))
    return joined.select(CAUSE, ENTITY, F.inline(F.concat(known, ahead)))


def compare_lags(complete: DataFrame, lags: Sequence[int] = range(1, 26), penalty: float = 1.0) -> DataFrame:
    """(cause_id, lags, n, mse, best): one-step errors after LABEL_YEAR of the models with each number of lags.

    Both the fits and their errors come from two matrices per cause, one of the
    label year and one of the years after it. The fewest lags win a tie.
    """
    lags, most = sorted(set(lags)), max(lags)

    @F.pandas_udf("array<double>")
    def errors(train: pd.Series, test: pd.Series, n: pd.Series) -> pd.Series:
        def one(a, b, count):
            a, b = (np.asarray(g).reshape(most + 1, -1) for g in (a, b))
            found = []
            for k in lags:
                v = np.append(-_solve(a, k, penalty), 1.0)  # label less prediction, as a product with the vector
                found.append(max(float(v @ b[-1 - k:, -1 - k:] @ v), 0.0) / count)
            return found
        return pd.Series([one(*row) for row in zip(train, test, n)])

    grams = gram_by_key(_windows(complete, most, LABEL_YEAR, LAST_YEAR), [CAUSE, "is_test"])
    test = F.col("is_test")
    pairs = grams.groupBy(CAUSE).agg(F.first(F.when(~test, F.col("gram")), True).alias("train"),
                                     F.first(F.when(test, F.col("gram")), True).alias("test"), F.max(F.when(test, F.col("n"))).alias("n"))
    scored = pairs.select(CAUSE, "n", errors("train", "test", "n").alias("errors"))
    rows = F.arrays_zip(F.lit(list(lags)).cast("array<int>").alias("lags"), F.col("errors").alias("mse"))
    first = F.array_position("errors", F.array_min("errors"))
    return (scored.select(CAUSE, "n", first.alias("first"), F.posexplode(rows).alias("place", "row"))
                  .select(CAUSE, "row.lags", "n", "row.mse", (F.col("place") + 1 == F.col("first")).alias("best")))
