"""Numeric column expressions: finiteness, dot products and Pearson r."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True when the value is neither NULL, NaN nor an infinity."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or_null(c: Column | str) -> Column:
    """The value when finite, else NULL (NaN and infinities become NULL)."""
    x = _col(c)
    return F.when(is_finite(x), x)


def finite_elements(c: Column | str) -> Column:
    """Array with every non-finite element replaced by NULL."""
    return F.transform(_col(c), lambda x: F.when(is_finite(x), x))


def dot(features: Column | str, weights: Sequence[float]) -> Column:
    """Dot product of an array column with a fixed weight vector.

    The weights are a handful of doubles held as a literal array, so the
    expression runs inside the scan's generated code with no join.
    """
    w = F.array(*[F.lit(float(v)) for v in weights])
    return F.aggregate(F.zip_with(_col(features), w, lambda a, b: a * b),
                       F.lit(0.0), lambda acc, v: acc + v)


def dot_columns(features: Column | str, weights: Column | str) -> Column:
    """Dot product of two array columns of equal length."""
    return F.aggregate(F.zip_with(_col(features), _col(weights), lambda a, b: a * b),
                       F.lit(0.0), lambda acc, v: acc + v)


def pearson_aggs(x: Column | str, y: Column | str, prefix: str = "") -> list[Column]:
    """Aggregates for a NULL-safe Pearson correlation of x and y.

    Uses Spark's numerically stable centred sums (`regr_sxx` and friends skip
    rows where either side is NULL). Pair them with `pearson_from_aggs`.
    Callers filter non-finite values first.
    """
    xx, yy = _col(x), _col(y)
    return [
        F.regr_count(yy, xx).alias(prefix + "n"),
        F.regr_sxy(yy, xx).alias(prefix + "sxy"),
        F.regr_sxx(yy, xx).alias(prefix + "sxx"),
        F.regr_syy(yy, xx).alias(prefix + "syy"),
    ]


def pearson_from_aggs(prefix: str = "") -> Column:
    """Pearson r from `pearson_aggs` columns; NULL when n < 2 or a variance is 0."""
    n, sxy, sxx, syy = (F.col(prefix + s) for s in ("n", "sxy", "sxx", "syy"))
    r = sxy / F.sqrt(sxx * syy)
    ok = (n >= 2) & (sxx > 0) & (syy > 0)
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))
