"""Jobs that fit, compare and store models for all causes of death at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import cause_models, linear
from panelspark.operators.cause_models import CAUSE
from panelspark.plans import common
from panelspark.session import job_path, source_tag
from panelspark.sources import files


def _series(spark: SparkSession, data_dir: str, causes: Sequence[int] | None) -> DataFrame:
    """The complete series, stored once: fits and forecasts both read them."""
    return files.stored(cause_models.complete_series(common.rates(spark, data_dir), causes))


def forecast_every_cause(spark: SparkSession, data_dir: str, causes: Sequence[int] | None = None, lags: int = 25,
                         penalty: float = 1.0, save_mode: str = "replace", path: str | None = None) -> DataFrame:
    """One-step forecasts for 2006-2014 and fed-back ones to 2018 for every complete county and cause.

    Stores the tables `weights`, `errors` (mean squared error per cause and year) and
    `forecasts` (one folder per cause) under `path`. `save_mode` says what happens to
    earlier results there: 'replace' them, 'append' to them, or 'fail'.
    """
    root = path or job_path(spark, "forecast_every_cause", source_tag(data_dir))
    complete = _series(spark, data_dir, causes)
    models = files.stored(cause_models.fit(complete, lags, penalty))
    files.save_table(models, f"{root}/weights", save_mode)
    forecasts = files.stored(cause_models.forecast(complete, models))
    files.save_table(forecasts, f"{root}/forecasts", save_mode, [CAUSE])
    errors = linear.mse(forecasts.where(F.col("actual").isNotNull()), "actual", "predicted", [CAUSE, "year"])
    files.save_table(errors, f"{root}/errors", save_mode)
    return forecasts


def choose_lags(spark: SparkSession, data_dir: str, lags: Sequence[int] = range(1, 26)) -> DataFrame:
    """How well each number of lagged years forecasts each cause's 2006-2014 rates, and which is best."""
    return cause_models.compare_lags(cause_models.complete_series(common.rates(spark, data_dir)), lags)
