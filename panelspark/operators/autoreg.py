"""Per-entity autoregressions, fitted by least squares on each series.

Each entity's training slice is one fixed-length array, so the fits run as a
scalar pandas UDF over Arrow batches: a batch of B series is stacked into a
B x n matrix and all B least-squares problems are solved together with one
batched SVD. Nothing is grouped beyond one row per entity.

Model: x_t = c + φ_1 x_(t-1) + ... + φ_p x_(t-p), fitted on t = p+1..n, with
the default order p = round(12 (n / 100)^(1/4)). Coefficients are stored
oldest lag first, [φ_p, ..., φ_1]. Forecasts are dynamic: after the training
slice each forecast becomes a lag of the next.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIT_TYPE = ("n int, p int, intercept double, coefficients array<double>, status string, "
            "forecast array<double>")


def default_order(n: int) -> int:
    """round(12 * (n / 100) ** 0.25), halves rounded up."""
    return int(np.floor(12.0 * (n / 100.0) ** 0.25 + 0.5))


def fit_batch(x: np.ndarray, p: int, horizon: int):
    """Least-squares AR(p) with a constant for every row of `x` (B x n).

    Returns intercepts (B), coefficients (B x p, oldest lag first), status
    strings and dynamic forecasts (B x horizon). Rank-deficient designs get
    status 'singular' and NaN results.
    """
    b, n = x.shape
    m = n - p
    if m < p + 1:
        nan = np.full(b, np.nan)
        return nan, np.full((b, p), np.nan), np.array(["too_short"] * b, dtype=object), \
            np.full((b, horizon), np.nan)
    win = np.lib.stride_tricks.sliding_window_view(x, p + 1, axis=1)
    lags, target = win[..., :p], win[..., p]
    design = np.concatenate([np.ones((b, m, 1)), lags], axis=2)
    u, s, vt = np.linalg.svd(design, full_matrices=False)
    tol = s[:, :1] * max(m, p + 1) * np.finfo(float).eps
    full = np.all(s > tol, axis=1)
    s_safe = np.where(s > tol, s, 1.0)
    uty = np.einsum("bmq,bm->bq", u, target) / s_safe
    beta = np.einsum("bqr,bq->br", vt, uty)
    beta[~full] = np.nan
    intercept, coefs = beta[:, 0], beta[:, 1:]
    hist = x[:, n - p:].copy()
    fc = np.empty((b, horizon))
    for h in range(horizon):
        nxt = intercept + np.einsum("bp,bp->b", coefs, hist)
        fc[:, h] = nxt
        hist = np.concatenate([hist[:, 1:], nxt[:, None]], axis=1)
    status = np.where(full, "ok", "singular").astype(object)
    return intercept, coefs, status, fc


def _ar_udf(order: int | None, horizon: int):
    @F.pandas_udf(FIT_TYPE)
    def fit_and_forecast(values: pd.Series) -> pd.DataFrame:
        out = {"n": [], "p": [], "intercept": [], "coefficients": [], "status": [],
               "forecast": []}
        arrays = [np.asarray(v, dtype=float) for v in values]
        lengths = np.array([len(a) for a in arrays])
        result = [None] * len(arrays)
        for n in np.unique(lengths):
            idx = np.flatnonzero(lengths == n)
            p = order if order is not None else default_order(int(n))
            x = np.stack([arrays[i] for i in idx]) if len(idx) else np.empty((0, n))
            missing = np.isnan(x).any(axis=1)
            c, phi, st, fc = fit_batch(np.nan_to_num(x), p, horizon)
            st = np.where(missing, "missing", st).astype(object)
            for j, i in enumerate(idx):
                okj = st[j] == "ok"
                result[i] = (int(n), p, float(c[j]) if okj else None,
                             phi[j].tolist() if okj else None, st[j],
                             fc[j].tolist() if okj else None)
        for r in result:
            for key, v in zip(out, r):
                out[key].append(v)
        return pd.DataFrame(out)
    return fit_and_forecast.asNondeterministic()  # so that a filter on the result does not fit twice


def fit_forecast(values: Column | str, horizon: int, order: int | None = None) -> Column:
    """Struct column: n, p, intercept, coefficients, status and `horizon` forecasts."""
    v = F.col(values) if isinstance(values, str) else values
    return _ar_udf(order, horizon)(v)


def fit_series(train: DataFrame, entity: str, values: str, horizon: int,
               order: int | None = None) -> DataFrame:
    """One row per entity with its fitted AR model and dynamic forecasts."""
    fitted = train.select(entity, fit_forecast(values, horizon, order).alias("_fit"))
    return fitted.select(entity, "_fit.*")
