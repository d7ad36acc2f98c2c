"""Descriptive summaries of current rates: per cause and year, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.feed import is_valid_rate

NATIONAL_LOCATION = 1


def cause_year_summary(current: DataFrame, national_location: int = NATIONAL_LOCATION) -> DataFrame:
    """Per (cause, sex, year): county count, mean/min/max county rate and the national rate."""
    rows = current.filter(is_valid_rate("mx"))
    county = F.col("location_id") != national_location
    mx = F.col("mx")
    return rows.groupBy("cause_id", "sex_id", "year_id").agg(
        F.count(F.when(county, 1)).alias("counties"),
        F.avg(F.when(county, mx)).alias("mean_mx"),
        F.min(F.when(county, mx)).alias("min_mx"),
        F.max(F.when(county, mx)).alias("max_mx"),
        F.max(F.when(~county, mx)).alias("national_mx"))


def rate_quantiles(pnl_all: DataFrame, quantiles=(0.25, 0.5, 0.75), accuracy: int = 10_000,
                   national_location: int = NATIONAL_LOCATION) -> DataFrame:
    """Approximate quartiles of county rates per (cause, year).

    `percentile_approx` keeps a bounded sketch per group (rank error at most
    1/accuracy of n) and returns values that occur in the data.
    """
    rows = pnl_all.filter(F.col("location_id") != national_location)
    q = F.percentile_approx("value", list(quantiles), accuracy)
    return (rows.groupBy("cause_id", F.col("year").alias("year_id"))
                .agg(F.count("value").alias("n"), q.alias("_q"))
                .select("cause_id", "year_id", "n",
                        *[F.col("_q")[i].alias(f"q{int(round(p * 100))}")
                          for i, p in enumerate(quantiles)]))


def distinct_locations(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per cause: exact row count and a HyperLogLog++ estimate of distinct locations."""
    return feed.groupBy("cause_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("location_id", rsd).cast("double").alias("approx_locations"))


def extent(df, key: str, x: str, values: list[str], date_format: str | None = None):
    """Per key: smallest and largest x, and the largest of the value columns (chart axes).

    With `date_format`, x is text parsed as a date first (unparseable text is NULL).
    """
    xs = F.try_to_date(F.col(x), date_format) if date_format else F.col(x)
    top = F.greatest(*[F.col(v) for v in values]) if len(values) > 1 else F.col(values[0])
    return df.groupBy(key).agg(F.min(xs).alias("first"), F.max(xs).alias("last"),
                               F.max(top).alias("top_value"))
