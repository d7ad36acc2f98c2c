"""Correlation screening of features against a target.

Each feature is correlated over its own complete pairs (both values finite),
so different features may use different rows. A wide feature list is turned
into long (feature, x, y) rows with `posexplode` and reduced with one grouped
aggregate: partial sums per partition, one small shuffle of at most one row
per feature and partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.keys import code_text
from panelspark.functions.numeric import is_finite, pearson_aggs, pearson_from_aggs
from panelspark.operators.ranking import ends


def correlate_pair(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n complete finite pairs and their Pearson r (NULL when undefined)."""
    pairs = df.select(F.col(x).alias("x"), F.col(y).alias("y")) \
              .filter(is_finite("x") & is_finite("y"))
    return pairs.agg(*pearson_aggs("x", "y")).select(
        F.col("n").cast("bigint").alias("n"), pearson_from_aggs().alias("r"))


def correlate_array(df: DataFrame, features: Column | str, y: Column | str, n_features: int,
                    feature_col: str = "topic_id", first_index: int = 1) -> DataFrame:
    """Pearson r of every element of an array column with a target column.

    Element i (0-based) is feature `first_index + i`. Every feature
    1..n_features gets a row; features with no pairs have n 0 and NULL r.
    """
    f = F.col(features) if isinstance(features, str) else features
    t = F.col(y) if isinstance(y, str) else y
    base = df.select(f.alias("_f"), t.alias("y")).filter(is_finite("y") & F.col("_f").isNotNull())
    long = (base.select("y", F.posexplode("_f").alias("_pos", "x"))
                .filter((F.col("_pos") < n_features) & is_finite("x")))
    sums = long.groupBy("_pos").agg(*pearson_aggs("x", "y"))
    spark = df.sparkSession
    every = spark.range(n_features).select(F.col("id").cast("int").alias("_pos"))
    out = every.join(sums, "_pos", "left")
    return out.select((F.col("_pos") + first_index).cast("int").alias(feature_col),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                      pearson_from_aggs().alias("r"))


_ROWS = 256  # rows whose features are multiplied at a time
_SUMS = ("n", "sx", "sy", "sxx", "syy", "sxy", "x_low", "x_high", "y_low", "y_high")


def sums_by_key(batches: Iterator[pa.RecordBatch], n_features: int) -> dict[int, np.ndarray]:
    """Each key's `_SUMS` (rows) over all features (columns), from batches of a features and a pairs column.

    A row's values of one key are summed before they meet its features, and `_ROWS` rows are
    multiplied at a time. So neither a key's number of values nor a batch's length needs more memory.
    """
    held: dict[int, np.ndarray] = {}
    for part in (batch.slice(first, _ROWS) for batch in batches for first in range(0, batch.num_rows, _ROWS)):
        x = part.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features)
        known = ~np.isnan(x)
        zeroed, weight = np.where(known, x, 0.0), known.astype(float)
        squared = zeroed ** 2
        rows = np.repeat(np.arange(len(x)), np.diff(part.column(1).offsets.to_numpy()))
        keys, values = (f.to_numpy(zero_copy_only=False) for f in part.column(1).flatten().flatten())
        for k in np.unique(keys):
            row, y = rows[keys == k], values[keys == k]
            count, total, squares = (np.bincount(row, w, len(x)) for w in (None, y, y ** 2))
            low, high = np.full(len(x), np.nan), np.full(len(x), np.nan)
            np.fmin.at(low, row, y)
            np.fmax.at(high, row, y)
            paired = known & (count > 0)[:, None]
            found = np.stack([count @ weight, count @ zeroed, total @ weight, count @ squared, squares @ weight, total @ zeroed,
                              *(f.reduce(np.where(paired, v, np.nan)) for f, v in (
                                  (np.fmin, x), (np.fmax, x), (np.fmin, low[:, None]), (np.fmax, high[:, None])))])
            old = held.get(k)
            held[k] = found if old is None else np.concatenate([old[:6] + found[:6], [
                (np.fmin, np.fmax)[i % 2](old[6 + i], found[6 + i]) for i in range(4)]])
    return held


def correlate_array_by_key(df: DataFrame, features: str, pairs: str, n_features: int, key: str = "cause_id",
                           feature_col: str = "topic_id") -> DataFrame:
    """Pearson r of every array element with the values of every key, by matrix products.

    `features` holds exactly `n_features` finite or NULL elements, and `pairs` an
    array of (key, value) that the row's features are paired with. A task adds up
    each key's sums over all features at once and skips missing elements; so the
    pairs are never spelled out one feature at a time. Smallest and largest values
    tell exactly when one side does not vary.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, found in sums_by_key(batches, n_features).items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n_features, k)), pa.array(np.arange(1, n_features + 1, dtype=np.int32)),
                                              *(pa.array(row, from_pandas=True) for row in found)], names=[key, feature_col, *_SUMS])

    columns = ", ".join(f"{c} double" for c in _SUMS)
    partial = df.select(features, pairs).mapInArrow(sums, f"{key} long, {feature_col} int, {columns}")
    added = partial.groupBy(key, feature_col).agg(*[
        (F.min if c.endswith("low") else F.max if c.endswith("high") else F.sum)(c).alias(c) for c in _SUMS])
    n, spread = F.col("n"), lambda a, b: F.col(f"s{a}{b}") - F.col(f"s{a}") * F.col(f"s{b}") / F.col("n")
    r = spread("x", "y") / F.sqrt(spread("x", "x") * spread("y", "y"))
    varies = (n >= 2) & (F.col("x_low") < F.col("x_high")) & (F.col("y_low") < F.col("y_high"))
    return added.select(key, feature_col, n.cast("bigint").alias("n"), F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"))


def top_correlations(corr: DataFrame, k: int = 11, feature_col: str = "topic_id") -> DataFrame:
    """The k lowest and k highest r ('negative' and 'positive'), ranked in ascending r."""
    rows = corr.filter(F.col("r").isNotNull())
    asc = [F.col("r").asc(), F.col(feature_col).asc()]
    desc = [F.col("r").desc(), F.col(feature_col).desc()]
    picked = ends(rows, asc, desc, k, "negative", "positive", high_rank_ascending=True)
    return picked.select("side", "rank", feature_col, "r")


def topic_rows(terms: DataFrame, topic: int) -> DataFrame:
    """The n-gram rows of one topic, however its number was written."""
    return (terms.filter(code_text("value") == F.lit(str(topic)))
                 .select("term_id", F.lit(topic).cast("int").alias("topic_id"), "ngram", "weight"))


def terms_of_topics(picked: DataFrame, terms: DataFrame, feature_col: str = "topic_id") -> DataFrame:
    """Every term row of each picked topic row (a topic on both sides appears on both).

    The picks are a top-k list, so they are broadcast.
    """
    keyed = terms.withColumn("_topic", code_text("value").try_cast("int")) \
                 .filter(F.col("_topic").isNotNull())
    j = keyed.join(F.broadcast(picked), keyed["_topic"] == picked[feature_col])
    return j.select("side", "rank", feature_col, "r", "term_id", "ngram", "weight")


def complete_pairs(df: DataFrame, x: str, y: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows where both values are finite (neither NULL, NaN nor infinite)."""
    return df.filter(is_finite(x) & is_finite(y)).select(*keep, x, y)


def select_features(matrix: DataFrame, first: int, count: int, target: int,
                    id_col: str = "profile_id") -> DataFrame:
    """Feature cells first..first+count-1 (1-based) as one array, and the target cell."""
    cells = F.col("cells")
    return matrix.select(id_col, F.slice(cells, first, count).alias("features"),
                         F.get(cells, target - 1).alias("target"))
