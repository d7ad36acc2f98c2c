"""Distributed normal-equation statistics for linear models.

`gram_stats` sums XᵀX, Xᵀy, yᵀy and n over a DataFrame of examples in one
pass: each Arrow batch is reduced with NumPy on the executor to one small
partial row, and the partials are summed by position in Spark. Only the
k x k result reaches the driver, so any solver that needs just these
sufficient statistics (gradient descent, ridge, exact least squares) runs in
time independent of the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Gram:
    xtx: np.ndarray
    xty: np.ndarray
    yty: float
    n: int

    @property
    def k(self) -> int:
        return self.xty.shape[0]


def _partial_gram(k: int):
    def reduce_batches(batches):
        import pyarrow as pa

        xtx = np.zeros((k, k))
        xty = np.zeros(k)
        yty = 0.0
        n = 0
        for rb in batches:
            if rb.num_rows == 0:
                continue
            feats = rb.column(0)
            lengths = np.diff(feats.offsets.to_numpy())
            if np.any(lengths != k):
                raise ValueError(f"every feature list must hold {k} values")
            x = feats.flatten().to_numpy(zero_copy_only=False).reshape(-1, k)
            y = rb.column(1).to_numpy(zero_copy_only=False).astype(float)
            xtx += x.T @ x
            xty += x.T @ y
            yty += float(y @ y)
            n += rb.num_rows
        stats = np.concatenate([xtx.ravel(), xty, [yty]])
        yield pa.RecordBatch.from_pydict(
            {"stats": pa.array([stats.tolist()], pa.list_(pa.float64())),
             "n": pa.array([n], pa.int64())})
    return reduce_batches


def gram_stats(examples: DataFrame, k: int, features: str = "features",
               label: str = "label") -> Gram:
    """Sufficient statistics of the least-squares problem label ~ features."""
    rows = (examples.select(F.col(features).cast("array<double>").alias("f"),
                            F.col(label).cast("double").alias("y"))
                    .filter(F.col("f").isNotNull() & F.col("y").isNotNull()))
    partial = rows.mapInArrow(_partial_gram(k), "stats array<double>, n bigint")
    summed = (partial.select("n", F.posexplode("stats").alias("pos", "v"))
                     .groupBy("pos").agg(F.sum("v").alias("v"), F.sum("n").alias("n"))
                     .collect())
    width = k * k + k + 1
    vec = np.zeros(width)
    n = 0
    for r in summed:
        vec[r["pos"]] = r["v"]
        n = int(r["n"])
    return Gram(xtx=vec[:k * k].reshape(k, k), xty=vec[k * k:k * k + k],
                yty=float(vec[-1]), n=n)


def gram_by_key(examples: DataFrame, keys: Sequence[str], vector: str = "vector") -> DataFrame:
    """One row per key: `n`, and `gram`, the row-wise elements of ZᵀZ over the key's vectors.

    With the label as last element of each vector, one matrix holds XᵀX, Xᵀy and
    yᵀy, for the last features alone too. Each task sends one matrix per key it
    holds, so this is for keys that are few, such as causes.
    """
    def reduce_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, list] = {}
        for batch in batches:
            for key, rows in batch.groupby(list(keys)):
                z = np.stack(rows[vector].to_numpy())
                held = sums.setdefault(key, [0.0, 0])
                held[0], held[1] = held[0] + z.T @ z, held[1] + len(z)
        rows = [(*key, gram.ravel(), n) for key, (gram, n) in sums.items()]
        yield pd.DataFrame(rows, columns=[*keys, "gram", "n"])

    types = dict(examples.dtypes)
    schema = ", ".join([*(f"{k} {types[k]}" for k in keys), "gram array<double>", "n long"])
    partial = examples.select(*keys, vector).mapInPandas(reduce_batches, schema)
    summed = (partial.select(*keys, "n", F.posexplode("gram").alias("pos", "v"))
                     .groupBy(*keys, "pos").agg(F.sum("v").alias("v"), F.sum("n").alias("n")))
    cells = F.sort_array(F.collect_list(F.struct("pos", "v")))
    return summed.groupBy(*keys).agg(F.transform(cells, lambda c: c["v"]).alias("gram"), F.max("n").alias("n"))
