"""Shared building blocks of the jobs: current rates, panels and the pooled model.

Cause codes of the study (level-2 causes of the taxonomy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import feed, linear, panel
from panelspark.sources import tables

NEOPLASMS = 1101
CARDIOVASCULAR = 1102
CHRONIC_RESPIRATORY = 1103
SELF_HARM = 1303

# Pooled-model presets: label year, number of lags, iterations, step.
POOLED_25_LAGS = dict(label_year=2005, k=25, iterations=200, step=1.85e-4)
POOLED_5_LAGS = dict(label_year=2011, k=5, iterations=300, step=8.1e-6)
POOLED_FULL_HISTORY = dict(label_year=2014, k=33, iterations=100, step=10.0)


def current(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current revision of every key; with `columns`, only those beside key, loaded_at and mx.

    Naming the columns a job needs keeps the others out of the revision
    aggregate, so the scan reads only them (the text columns are most of the
    feed's bytes). The chosen mx is the same either way.
    """
    raw = tables.mortality(spark, data_dir)
    if columns is not None:
        keep = list(feed.KEY) + [c for c in ["loaded_at", "mx", *columns] if c not in feed.KEY]
        raw = raw.select(*keep)
    return feed.current_rows(raw)


def rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current (key, loaded_at, mx) only: the input of panels and rate summaries."""
    return current(spark, data_dir, [])


def cause_panel(spark: SparkSession, data_dir: str, cause_id: int) -> DataFrame:
    return panel.panel(rates(spark, data_dir), cause_id)


def county_rates(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """(cause_id, fips, value): every valid current rate of `year`, both sexes together; the code may be NULL."""
    rows = current(spark, data_dir, ["fips"]).filter((F.col("sex_id") == 3) & (F.col("year_id") == year))
    return rows.filter(feed.is_valid_rate("mx")).select("cause_id", "fips", F.col("mx").alias("value"))


def complete(spark: SparkSession, data_dir: str, cause_id: int) -> DataFrame:
    return panel.complete_series(cause_panel(spark, data_dir, cause_id))


def training_examples(complete_df: DataFrame, label_year: int, k: int) -> DataFrame:
    return panel.examples_at(complete_df, label_year, k)


def fit_pooled(complete_df: DataFrame, label_year: int = 2005, k: int = 25,
               iterations: int = 200, step: float = 1.85e-4) -> linear.LinearModel:
    return linear.fit(training_examples(complete_df, label_year, k), k, iterations, step)
