"""Ridge regression on standardised features, by descent and exactly.

Both solvers need only XᵀX, Xᵀy and yᵀy (see `gram`). The cost is a sum,
not a mean, and the constant column is penalised like the others:

    cost(β) = ||y - Xβ||² + λ||β||²
    descent : β <- β - rate * 2 * ((XᵀX + λI) β - Xᵀy)
    exact   : β = (XᵀX + λI)⁻¹ Xᵀy

Descent is stable only when rate * (largest eigenvalue of XᵀX + λ) < 1.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.gram import Gram, gram_by_key
from panelspark.operators.ranking import global_rank


def standardize(df: DataFrame, raw: Sequence[str], label: str, keep: Sequence[str]) -> DataFrame:
    """Features [1, z_1, ..., z_k] from z-scores with population deviation; label kept.

    Means and deviations are one aggregate row; a zero deviation gives z 0.
    """
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(raw)],
                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(raw)]).collect()[0]
    zs = []
    for i, c in enumerate(raw):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        if m is None or s is None or s == 0:
            zs.append(F.lit(0.0))
        else:
            zs.append((F.col(c) - F.lit(float(m))) / F.lit(float(s)))
    return df.select(*keep, F.array(F.lit(1.0), *zs).alias("features"),
                     F.col(label).alias("label"))


def split_shuffled(df: DataFrame, key: str, seed: int = 42, fraction: float = 0.9) -> DataFrame:
    """Exactly floor(fraction * n) rows marked for training, chosen by a seeded hash.

    Rows are ordered by xxhash64(seed, key), so the split depends on the seed
    and the key alone, not on row order or partitioning.
    """
    n = df.count()
    n_train = int(np.floor(fraction * n))
    order = [F.xxhash64(F.lit(seed), F.col(key)).asc(), F.col(key).asc()]
    ranked = global_rank(df.select(key), order, "_r")
    return ranked.select(key, (F.col("_r") <= n_train).alias("is_train"))


def descent_path(g: Gram, lam: float, rate: float, epochs: int, every: int = 10):
    """Weights and cost at epochs 0, every, 2*every, ... and after the last epoch."""
    k = g.k
    beta = np.zeros(k)
    a = g.xtx + lam * np.eye(k)
    trace = []
    for e in range(epochs + 1):
        if e % every == 0 or e == epochs:
            trace.append((e, beta.copy(), cost(g, beta, lam)))
        if e == epochs:
            break
        beta = beta - rate * 2.0 * (a @ beta - g.xty)
    return beta, trace


def cost(g: Gram, beta: np.ndarray, lam: float) -> float:
    """||y - Xβ||² + λ||β||² from the normal-equation statistics."""
    sse = g.yty - 2.0 * float(beta @ g.xty) + float(beta @ g.xtx @ beta)
    return sse + lam * float(beta @ beta)


def is_stable(g: Gram, lam: float, rate: float) -> bool:
    top = float(np.max(np.linalg.eigvalsh(g.xtx))) if g.k else 0.0
    return rate * (top + lam) < 1.0


def stable_rate(g: Gram, lam: float, margin: float = 0.9) -> float:
    """A descent rate inside the stability bound: margin / (largest eigenvalue of XᵀX + λ).

    The fixed default rate diverges once XᵀX grows with the row count (the
    summed cost scales with n), so large inputs should use this rate instead.
    """
    top = float(np.max(np.linalg.eigvalsh(g.xtx))) if g.k else 0.0
    return margin / (top + lam)


def exact(g: Gram, lam: float) -> np.ndarray:
    return np.linalg.solve(g.xtx + lam * np.eye(g.k), g.xty)


def exact_by_key(df: DataFrame, key: str, features: Sequence[str], label: str, lam: float) -> DataFrame:
    """(key, term, beta, n): the exact solution within each key, features z-scored there, with a 'constant' first.

    A feature with one value only has z 0. The key's matrices are solved on the executors.
    """
    size = len(features) + 1

    @F.pandas_udf("array<double>")
    def solve(grams: pd.Series) -> pd.Series:
        def one(gram):
            g = np.asarray(gram).reshape(size + 1, -1)
            return np.linalg.solve(g[:size, :size] + lam * np.eye(size), g[:size, size])
        return pd.Series([one(g) for g in grams])

    stats = df.groupBy(key).agg(*[s for i, c in enumerate(features) for s in (
        F.avg(c).alias(f"m{i}"), F.when(F.min(c) < F.max(c), F.stddev_pop(c)).alias(f"s{i}"))])
    zs = [F.coalesce((F.col(c) - F.col(f"m{i}")) / F.col(f"s{i}"), F.lit(0.0)) for i, c in enumerate(features)]
    vectors = df.join(stats, key).select(key, F.array(F.lit(1.0), *zs, F.col(label)).alias("vector"))
    solved = gram_by_key(vectors, [key]).select(key, "n", solve("gram").alias("betas"))
    terms = F.array(*[F.lit(t) for t in ("constant", *features)])
    return solved.select(key, "n", F.posexplode("betas").alias("i", "beta")).select(key, F.get(terms, F.col("i")).alias("term"), "beta", "n")
