"""Operators on the raw mortality feed: validation, revisions and arrivals.

The feed holds one row per (location, cause, sex, year) per load; a key may
arrive again in a later load with a revised rate, repeat exactly, or arrive
late. These operators pick the current or first revision of every key and
audit revisions and late arrivals, each with a single hash-partitioned
aggregation so the work spreads over the key space (a hot location such as
the national total is split over its many keys).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ("location_id", "cause_id", "sex_id", "year_id")
FEED_COLUMNS = ("location_id", "location_name", "fips", "cause_id", "cause_name", "sex_id",
                "sex", "year_id", "mx", "lower", "upper", "loaded_at")
FIRST_YEAR, LAST_YEAR = 1980, 2014
VALID_SEX_IDS = (1, 2, 3)

# Validation rules in the order they are checked; the first broken one is the reason.
RULES = ("null_rate", "negative_rate", "unknown_cause", "bad_year", "bad_sex", "bounds_swapped")


def _pick(df: DataFrame, key: Sequence[str], order: Sequence[Column | str], use_max: bool) -> DataFrame:
    """One row per key: the row whose `order` tuple is largest (or smallest).

    The remaining columns ride along inside the same struct, so exact ties on
    `order` are broken by the other values and the choice never depends on
    row order or partitioning. Partial aggregation runs before the shuffle.
    A column that `order` gives by name is shuffled once.
    """
    rest = [c for c in df.columns if c not in key]
    first = [F.col(o) if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*first, *[F.col(c) for c in rest if c not in [o for o in order if isinstance(o, str)]])
    agg = F.max(packed) if use_max else F.min(packed)
    return (df.groupBy(*key).agg(agg.alias("_best"))
              .select(*key, *[F.col("_best")[c].alias(c) for c in rest]))


def current_rows(feed: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Latest revision per key: latest loaded_at, then largest mx (NULL lowest).

    A latest revision with NULL mx stays current; older values are not used.
    """
    order = ["loaded_at", F.col("mx").isNotNull(), "mx"]
    return _pick(feed, key, order, use_max=True)


def first_rows(feed: DataFrame, key: Sequence[str] = KEY,
               order: Sequence[Column | str] | None = None) -> DataFrame:
    """First revision per key: earliest loaded_at, then smallest mx (NULL highest).

    `order` replaces the default ordering (smallest tuple wins).
    """
    if order is None:
        order = ["loaded_at", F.col("mx").isNull(), "mx"]
    return _pick(feed, key, order, use_max=False)


def with_reason(feed: DataFrame, causes: DataFrame) -> DataFrame:
    """Adds `reason`: the first validation rule a row breaks, NULL when valid.

    The known causes are a small dimension; the planner broadcasts them from
    their size statistics, or falls back to a shuffle join when they are large.
    """
    known = causes.select("cause_id").distinct().withColumn("_known", F.lit(True))
    joined = feed.join(known, "cause_id", "left")
    mx, lo, up = F.col("mx"), F.col("lower"), F.col("upper")
    reason = (F.when(mx.isNull(), "null_rate")
               .when(mx < 0, "negative_rate")
               .when(F.col("_known").isNull(), "unknown_cause")
               .when(~F.col("year_id").between(FIRST_YEAR, LAST_YEAR), "bad_year")
               .when(~F.col("sex_id").isin(*VALID_SEX_IDS), "bad_sex")
               .when(lo.isNotNull() & up.isNotNull() & (lo > up), "bounds_swapped"))
    return joined.select(*feed.columns, reason.alias("reason"))


def valid_rows(feed: DataFrame, causes: DataFrame) -> DataFrame:
    """Rows passing every validation rule, repeats and revisions kept."""
    return with_reason(feed, causes).filter(F.col("reason").isNull()).drop("reason")


def rejected_rows(feed: DataFrame, causes: DataFrame) -> DataFrame:
    """Rows failing validation, each with the first rule it breaks."""
    return with_reason(feed, causes).filter(F.col("reason").isNotNull())


def is_valid_rate(mx: Column | str = "mx") -> Column:
    c = F.col(mx) if isinstance(mx, str) else mx
    return c.isNotNull() & (c >= 0)


def revision_audit(feed: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Keys received in at least two distinct loads, with first and current rate."""
    first = F.min(F.struct(F.col("loaded_at"), F.col("mx").isNull(), F.col("mx").alias("v")))
    last = F.max(F.struct(F.col("loaded_at"), F.col("mx").isNotNull(), F.col("mx").alias("v")))
    return (feed.groupBy(*key)
                .agg(F.countDistinct("loaded_at").alias("loads"),
                     first["v"].alias("first_mx"), last["v"].alias("current_mx"),
                     F.min("loaded_at").alias("first_loaded"),
                     F.max("loaded_at").alias("last_loaded"))
                .filter(F.col("loads") >= 2))


def late_arrivals(feed: DataFrame, min_delay_hours: int = 720) -> DataFrame:
    """Per location, keys whose first arrival came `min_delay_hours` after its first load.

    First arrivals are aggregated per key (spreading a hot location over its
    keys); only the per-key rows are then grouped by location.
    """
    arrivals = feed.groupBy(*KEY).agg(F.min("loaded_at").alias("arrived"))
    first_load = arrivals.groupBy("location_id").agg(F.min("arrived").alias("first_load"))
    late = (arrivals.join(first_load, "location_id")
                    .filter(F.col("arrived") >= F.col("first_load") + F.make_dt_interval(
                        F.lit(0), F.lit(min_delay_hours)))
                    .groupBy("location_id", "first_load")
                    .agg(F.count(F.lit(1)).alias("late_keys"), F.max("arrived").alias("last_late")))
    return late.select("location_id", "first_load", "late_keys", "last_late")
