"""Panels and series: one value per entity and period, and the shapes cut from it.

`panel` is long (entity, year, value); `series` packs each entity's values
into one dense array indexed by year (NULL where a year is missing), which is
the natural unit for per-entity windows, lags and forecasts. Both are built
with one shuffle on the entity; no group is larger than the number of periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.feed import FIRST_YEAR, LAST_YEAR, is_valid_rate

ENTITY = "location_id"


def panel(current: DataFrame, cause_id: int | None, sex_id: int = 3,
          first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Valid current rates of one cause (all causes when None) as (location_id, year, value).

    Filters on key columns run below the revision aggregate, so the scan
    reads only the cause and sex asked for.
    """
    cond = (F.col("sex_id") == sex_id) & F.col("year_id").between(first, last)
    if cause_id is not None:
        cond = cond & (F.col("cause_id") == cause_id)
    cols = [ENTITY, F.col("year_id").alias("year"), F.col("mx").alias("value")]
    if cause_id is None:
        cols.insert(1, "cause_id")
    return current.filter(cond).filter(is_valid_rate("mx")).select(*cols)


def series(pnl: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR,
           keys: Sequence[str] = (ENTITY,)) -> DataFrame:
    """One row per entity: `values`, a dense array for years first..last, plus coverage.

    Element i (0-based) holds year first + i, NULL when the panel has none.
    `n_obs` counts the values, `complete` says every year is present.
    """
    width = last - first + 1
    inside = pnl.filter(F.col("year").between(first, last))
    agg = inside.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("year", "value"))).alias("_m"),
        F.count("value").alias("n_obs"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    values = F.transform(F.sequence(F.lit(first), F.lit(last)),
                         lambda y: F.try_element_at(F.col("_m"), y))
    return agg.select(*keys, values.alias("values"), "n_obs", "first_year", "last_year",
                      (F.col("n_obs") == width).alias("complete"))


def complete_series(pnl: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Series of the entities observed in every year first..last."""
    return series(pnl, first, last).filter("complete").select(ENTITY, "values")


def fill_gaps(pnl: DataFrame, keys: Sequence[str] = (ENTITY,)) -> DataFrame:
    """The panel with its missing inner years on straight lines between the years around them.

    `filled` marks added rows. Nothing is added before a series' first or after its last year.
    """
    in_time = Window.partitionBy(*keys).orderBy("year")
    after, rate_after = F.lead("year").over(in_time), F.lead("value").over(in_time)
    spans = pnl.select(*keys, F.col("year").alias("from"), "value", after.alias("to"), rate_after.alias("next"))
    years = spans.withColumn("year", F.explode(F.sequence(F.col("from"), F.coalesce(F.col("to") - 1, F.col("from")))))
    line = F.col("value") + (F.col("next") - F.col("value")) * (F.col("year") - F.col("from")) / (F.col("to") - F.col("from"))
    filled = F.col("year") > F.col("from")
    return years.select(*keys, "year", F.when(filled, line).otherwise(F.col("value")).alias("value"), filled.alias("filled"))


def year_value(values: Column | str, year: int, first: int = FIRST_YEAR) -> Column:
    """Element of a dense series array for one year."""
    v = F.col(values) if isinstance(values, str) else values
    return F.get(v, F.lit(year - first))


def year_slice(values: Column | str, start_year: int, length: int,
               first: int = FIRST_YEAR) -> Column:
    """`length` consecutive elements starting at `start_year`, oldest first."""
    v = F.col(values) if isinstance(values, str) else values
    return F.slice(v, start_year - first + 1, length)


def lag_examples(pnl: DataFrame, k: int) -> DataFrame:
    """Labelled examples: the value at year y with the k values of y-k..y-1 as features.

    A range frame over the year keeps gaps from shifting the window: a window
    that holds fewer than k values covers a gap and yields no example.
    """
    w = Window.partitionBy(ENTITY).orderBy("year").rangeBetween(-k, -1)
    return (pnl.withColumn("features", F.collect_list("value").over(w))
               .filter(F.size("features") == k)
               .select(ENTITY, "year", F.col("value").alias("label"), "features"))


def examples_at(complete: DataFrame, label_year: int, k: int,
                first: int = FIRST_YEAR, start_year: int | None = None) -> DataFrame:
    """One example per complete series: label at `label_year`, k features before it.

    `start_year` moves the window start (for a feature span that is not the
    k years directly before the label).
    """
    start = label_year - k if start_year is None else start_year
    return complete.select(ENTITY, F.lit(label_year).alias("year"),
                           year_value("values", label_year, first).alias("label"),
                           year_slice("values", start, k, first).alias("features"))


def rolling_examples(complete: DataFrame, first_label: int, last_label: int, k: int,
                     first: int = FIRST_YEAR) -> DataFrame:
    """For each complete series, the k-year window before every label year in a range."""
    years = F.sequence(F.lit(first_label), F.lit(last_label))
    rows = F.transform(years, lambda y: F.struct(
        y.alias("year"),
        F.get(F.col("values"), y - first).alias("label"),
        F.slice(F.col("values"), y - first - k + 1, k).alias("features")))
    return complete.select(ENTITY, F.inline(rows))


def trailing_values(pnl: DataFrame, k: int, last: int = LAST_YEAR) -> DataFrame:
    """The k values of years last-k+1..last for entities that have all of them."""
    start = last - k + 1
    s = series(pnl, start, last)
    return (s.filter("complete")
             .select(ENTITY, F.col("values").alias("series"),
                     F.get(F.col("values"), F.lit(k - 1)).alias("last_value")))


def split_by_time(complete: DataFrame, cutoff: int, first: int = FIRST_YEAR) -> DataFrame:
    """Every year of each complete series tagged 'train' (year <= cutoff) or 'test'."""
    exploded = complete.select(ENTITY, F.posexplode("values").alias("pos", "value"))
    year = (F.col("pos") + first).cast("int")
    return exploded.select(ENTITY, year.alias("year"), "value",
                           F.when(year <= cutoff, "train").otherwise("test").alias("part"))


def pivot_periods(pnl: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Wide panel: one row per entity, one column per year named by the year.

    A cell holds the mean of the entity's values for that year (the value
    itself on a panel with one value per entity and year); NULL values are
    dropped first, so entities or years with none get no row or stay NULL.
    The year list is given, so the pivot needs no extra pass to find it.
    """
    years = list(range(first, last + 1))
    rows = pnl.filter(F.col("value").isNotNull())
    return rows.groupBy(ENTITY).pivot("year", years).agg(F.avg("value"))


def unpivot_periods(wide: DataFrame, id_col: str = ENTITY) -> DataFrame:
    """Long rows (id, year, value) from a wide panel; NULL cells give no row."""
    year_cols = [c for c in wide.columns if c != id_col]
    long = wide.unpivot(id_col, year_cols, "year", "value")
    return (long.filter(F.col("value").isNotNull())
                .select(id_col, F.col("year").cast("int").alias("year"), "value"))


def quality_report(current: DataFrame, sex_id: int = 3, first: int = FIRST_YEAR,
                   last: int = LAST_YEAR) -> DataFrame:
    """Per cause: unusable current rates and complete, gapped, late and constant series."""
    width = last - first + 1
    rows = current.filter(F.col("sex_id") == sex_id)
    studied = F.col("year_id").between(first, last)
    ok = is_valid_rate("mx") & studied
    per_loc = rows.groupBy("cause_id", ENTITY).agg(
        F.count(F.when(studied & F.coalesce(~is_valid_rate("mx"), F.lit(True)), 1)).alias("invalid"),
        F.count(F.when(ok, 1)).alias("n"),
        F.min(F.when(ok, F.col("year_id"))).alias("y0"),
        F.max(F.when(ok, F.col("year_id"))).alias("y1"),
        F.min(F.when(ok, F.col("mx"))).alias("v0"),
        F.max(F.when(ok, F.col("mx"))).alias("v1"))
    has = F.col("n") > 0
    complete = F.col("n") == width
    return per_loc.groupBy("cause_id").agg(
        F.sum("invalid").alias("invalid"),
        F.count(F.when(has, 1)).alias("counties"),
        F.count(F.when(complete, 1)).alias("complete"),
        F.count(F.when(has & (F.col("y1") - F.col("y0") + 1 > F.col("n")), 1)).alias("with_gap"),
        F.count(F.when(has & (F.col("y0") > first), 1)).alias("late_start"),
        F.count(F.when(complete & (F.col("v0") == F.col("v1")), 1)).alias("constant"))


def county_trend(pnl_all: DataFrame) -> DataFrame:
    """Least-squares yearly slope and mean of each (location, cause) series."""
    return (pnl_all.groupBy(ENTITY, "cause_id")
                   .agg(F.count("value").cast("int").alias("n_years"),
                        F.avg("value").alias("mean_mx"),
                        F.regr_slope("value", "year").alias("slope"))
                   .filter(F.col("n_years") >= 2))


def prefix_columns(df: DataFrame, label: str, columns: Sequence[str]) -> DataFrame:
    """Rename `columns` to '<label>_<column>', as when one cause's table joins others."""
    return df.withColumnsRenamed({c: f"{label}_{c}" for c in columns})
