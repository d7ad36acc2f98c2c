"""Jobs of the pooled linear study on chronic respiratory mortality.

One linear model is fitted over all complete county series (25 lagged
years predicting the next), backtested on 2006-2014 from actual lags,
extended to 2018 by feeding forecasts back, and used to rank counties by
the change it predicts from 2014 to 2015.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.operators import changes, linear, panel
from panelspark.operators.gram import gram_stats
from panelspark.operators.panel import ENTITY
from panelspark.plans import common
from panelspark.plans.reference_sql import CURRENT_CTE, complete_cte, panel_cte, pooled_model_ctes
from panelspark.session import job_path, source_tag
from panelspark.sources import files

CAUSE = common.CHRONIC_RESPIRATORY
BACKTEST_FIRST, BACKTEST_LAST = 2006, 2014
HORIZON = 4
LAGS = common.POOLED_25_LAGS["k"]


def _setup(spark: SparkSession, data_dir: str):
    """Complete series (one row per county, stored once) and the pooled model fitted on them.

    Storing the series in the checkpoint folder means the fit and the job's
    output read them back instead of each re-aggregating the whole feed.
    """
    comp = files.stored(common.complete(spark, data_dir, CAUSE))
    model = common.fit_pooled(comp, **common.POOLED_25_LAGS)
    return comp, model


def lag_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 25-year window of the panel with the next year's rate as label."""
    return panel.lag_examples(common.cause_panel(spark, data_dir, CAUSE), LAGS)


def rolling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest windows: the 25 years before each label year 2006-2014."""
    comp = common.complete(spark, data_dir, CAUSE)
    return panel.rolling_examples(comp, BACKTEST_FIRST, BACKTEST_LAST, LAGS)


def trailing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 25 yearly rates of every county that has all of them."""
    return panel.trailing_values(common.cause_panel(spark, data_dir, CAUSE), LAGS)


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted pooled model as a one-row table, stored and read back."""
    _, model = _setup(spark, data_dir)
    path = job_path(spark, "linear_fit", source_tag(data_dir), "model")
    files.save_table(model.to_frame(spark), path)
    return files.load_table(spark, path, linear.MODEL_SCHEMA)


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the pooled model and load it back in a separate read."""
    _, model = _setup(spark, data_dir)
    path = job_path(spark, "model_save_load", source_tag(data_dir), "model")
    files.save_table(model.to_frame(spark), path)
    loaded = linear.LinearModel.from_frame(files.load_table(spark, path, linear.MODEL_SCHEMA))
    if loaded != model:
        raise AssertionError("the stored model differs from the fitted one")
    return loaded.to_frame(spark)


def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every 25-lag example of the panel."""
    _, model = _setup(spark, data_dir)
    ex = lag_examples(spark, data_dir)
    return linear.predict(ex, model).select(ENTITY, "year", "label", "predicted")


def _backtest(comp: DataFrame, model: linear.LinearModel) -> DataFrame:
    ex = panel.rolling_examples(comp, BACKTEST_FIRST, BACKTEST_LAST, LAGS)
    return linear.predict(ex, model).select(ENTITY, "year", F.col("label").alias("actual"),
                                            "predicted")


def linear_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step forecasts for 2006-2014 from actual lags, never refitted."""
    comp, model = _setup(spark, data_dir)
    return _backtest(comp, model)


def mse_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training MSE of the pooled model over its training examples; NULL when there are none."""
    comp = files.stored(common.complete(spark, data_dir, CAUSE))
    examples = common.training_examples(comp, 2005, LAGS)
    if examples.isEmpty():
        return linear.mse(examples.withColumn("predicted", F.lit(None).cast("double")), "label", "predicted")
    model = common.fit_pooled(comp, **common.POOLED_25_LAGS)
    return linear.mse(linear.predict(examples, model), "label", "predicted")


def mse_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest MSE per year 2006-2014."""
    comp, model = _setup(spark, data_dir)
    return linear.mse(_backtest(comp, model), "actual", "predicted", ["year"])


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete series extended to 2018, forecasts fed back as lags."""
    comp, model = _setup(spark, data_dir)
    return linear.forecast_rows(comp, model, HORIZON)


def append_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete series with its 2015 forecast appended."""
    comp, model = _setup(spark, data_dir)
    return linear.append_forecast(comp, model, 1)


def forecast_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete county: last actual, next-year forecast and their distance."""
    comp, model = _setup(spark, data_dir)
    return linear.forecast_change(comp, model)


def sort_by_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete counties ordered by predicted change, ranked 1..n."""
    return changes.sort_by_change(forecast_change(spark, data_dir))


def extreme_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two counties expected to change least and the two expected to change most."""
    return changes.extreme_entities(forecast_change(spark, data_dir), k=2)


def nth_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second smallest and second largest predicted change."""
    return changes.nth_extremes(extreme_entities(spark, data_dir), 2)


def select_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extended 1980-2018 series of the counties at either end of the change ranking."""
    comp, model = _setup(spark, data_dir)
    picks = changes.extreme_entities(linear.forecast_change(comp, model), k=2)
    return changes.keep_entities(linear.forecast_rows(comp, model, HORIZON), picks)


REPORT_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField(ENTITY, T.LongType()),
])


def write_entity_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One `year,value` report per selected county, read back."""
    rows = select_ranked(spark, data_dir)
    path = job_path(spark, "write_entity_reports", source_tag(data_dir), "reports")
    files.write_entity_reports(rows, path, ENTITY, "year", ["year", "value"], header=False)
    back = files.read_entity_reports(spark, path, REPORT_SCHEMA, header=False)
    return back.select(ENTITY, "year", "value")


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest predictions stored as one headerless folder per year, read back."""
    comp, model = _setup(spark, data_dir)
    path = job_path(spark, "write_predictions", source_tag(data_dir), "predictions")
    files.write_predictions(_backtest(comp, model), path)
    return files.union_periods(spark, path)


def union_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """All yearly prediction folders read back as one table tagged by year."""
    comp, model = _setup(spark, data_dir)
    path = job_path(spark, "union_periods", source_tag(data_dir), "predictions")
    files.write_predictions(_backtest(comp, model), path)
    return files.union_periods(spark, path)


def _fit_with_mse(spark: SparkSession, data_dir: str, cause: int, preset: dict,
                  start_year: int | None = None):
    comp = common.complete(spark, data_dir, cause)
    k = preset["k"]
    ex = panel.examples_at(comp, preset["label_year"], k, start_year=start_year)
    g = gram_stats(ex, k)
    w, t = linear.descend(g, preset["iterations"], preset["step"])
    return w, t, g


FIT_SCHEMA = T.StructType([
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("iterations_run", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("mse", T.DoubleType()),
])


def pooled_five_lag_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancer rates 2006-2010 predicting 2011; the model is stored, with its training MSE."""
    w, t, g = _fit_with_mse(spark, data_dir, common.NEOPLASMS, common.POOLED_5_LAGS)
    row = ([float(v) for v in w], t, g.n, linear.training_mse(g, w))
    df = spark.createDataFrame([row], FIT_SCHEMA)
    path = job_path(spark, "pooled_five_lag_fit", source_tag(data_dir), "model")
    files.save_table(df, path)
    return files.load_table(spark, path, FIT_SCHEMA)


STATUS_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("n", T.LongType()),
    T.StructField("mse", T.DoubleType()),
])


def pooled_full_history_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancer rates 1981-2013 predicting 2014 with step 10; divergence is reported."""
    preset = common.POOLED_FULL_HISTORY
    comp = common.complete(spark, data_dir, common.NEOPLASMS)
    ex = panel.examples_at(comp, preset["label_year"], preset["k"], start_year=1981)
    g = gram_stats(ex, preset["k"])
    try:
        w, _ = linear.descend(g, preset["iterations"], preset["step"])
        row = ("ok", [float(v) for v in w], g.n, linear.training_mse(g, w))
    except linear.DivergedError:
        row = ("diverged", None, g.n, None)
    return spark.createDataFrame([row], STATUS_SCHEMA)


JOB_REPORT_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("is_forecast", T.BooleanType()),
    T.StructField("backtest", T.DoubleType()),
    T.StructField(ENTITY, T.LongType()),
])


def pooled_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole pooled study in one job.

    Fits and stores the model, writes yearly backtest folders and the backtest
    error per year, forecasts to 2018, ranks the predicted changes and writes
    one report per county at rank 2 from either end. Returns the reports.
    """
    root = job_path(spark, "pooled_forecast_job", source_tag(data_dir))
    comp, model = _setup(spark, data_dir)
    files.save_table(model.to_frame(spark), f"{root}/model")

    backtest = _backtest(comp, model)
    files.write_predictions(backtest, f"{root}/predictions")
    files.save_table(linear.mse(backtest, "actual", "predicted", ["year"]), f"{root}/mse_by_year")

    fc = linear.forecast_rows(comp, model, HORIZON)
    ranked = changes.extreme_entities(linear.forecast_change(comp, model), k=2)
    picks = changes.nth_extremes(ranked, 2)
    chosen = changes.keep_entities(fc, picks)
    report = chosen.join(backtest.select(ENTITY, "year", F.col("predicted").alias("backtest")),
                         [ENTITY, "year"], "left")
    files.write_entity_reports(report, f"{root}/reports", ENTITY, "year",
                               ["year", "value", "is_forecast", "backtest"], header=False)
    back = files.read_entity_reports(spark, f"{root}/reports", JOB_REPORT_SCHEMA, header=False)
    return back.select(ENTITY, "year", "value", "is_forecast", "backtest")




# Reference SQL (DuckDB) of the panel-shaping jobs; see panelspark.plans.reference_sql.
LAG_EXAMPLES_SQL = f"""WITH {CURRENT_CTE}, {panel_cte(1103)},
w AS (SELECT location_id, year, value AS label,
             list(value) OVER (PARTITION BY location_id ORDER BY year
                               RANGE BETWEEN 25 PRECEDING AND 1 PRECEDING) AS features
      FROM p)
SELECT location_id, year, label, features FROM w WHERE len(features) = 25"""

ROLLING_EXAMPLES_SQL = f"""WITH {CURRENT_CTE}, {panel_cte(1103)}, {complete_cte()},
w AS (SELECT location_id, year, value AS label,
             list(value) OVER (PARTITION BY location_id ORDER BY year
                               RANGE BETWEEN 25 PRECEDING AND 1 PRECEDING) AS features
      FROM p WHERE location_id IN (SELECT location_id FROM c))
SELECT location_id, year, label, features FROM w WHERE year BETWEEN 2006 AND 2014"""

TRAILING_VALUES_SQL = f"""WITH {CURRENT_CTE}, {panel_cte(1103)}
SELECT location_id, list(value ORDER BY year) AS series,
       max(value) FILTER (WHERE year = 2014) AS last_value
FROM p WHERE year BETWEEN 1990 AND 2014
GROUP BY location_id HAVING count(*) = 25"""


# Reference SQL (DuckDB) of the pooled model: the descent as a recursive CTE.
MODEL_CTES = pooled_model_ctes(1103, 2005, 25, 1980, 200, 1.85e-4)

LINEAR_FIT_SQL = f"""WITH RECURSIVE {MODEL_CTES}
SELECT w AS weights, 0.0::DOUBLE AS intercept, t::INTEGER AS iterations_run, n FROM model"""

MODEL_SAVE_LOAD_SQL = LINEAR_FIT_SQL

CHANGES_CTE = """changes AS (
  SELECT location_id, last_value, predicted, abs(last_value - predicted) AS change
  FROM (SELECT ex.location_id, ex.v[35] AS last_value,
               list_inner_product(ex.v[11:35], model.w) AS predicted FROM ex, model))"""

FORECAST_CHANGE_SQL = f"""WITH RECURSIVE {MODEL_CTES}, {CHANGES_CTE}
SELECT location_id, last_value, predicted, change FROM changes"""

SORT_BY_CHANGE_SQL = f"""WITH RECURSIVE {MODEL_CTES}, {CHANGES_CTE}
SELECT row_number() OVER (ORDER BY change, location_id) AS change_rank, location_id, last_value,
       predicted, change
FROM changes ORDER BY change_rank"""

EXTREMES_CTE = """extremes AS (
  SELECT 'smallest' AS side, rank, location_id, last_value, predicted, change
  FROM (SELECT *, row_number() OVER (ORDER BY change, location_id)::INTEGER AS rank FROM changes)
  WHERE rank <= 2
  UNION ALL
  SELECT 'largest' AS side, rank, location_id, last_value, predicted, change
  FROM (SELECT *, row_number() OVER (ORDER BY change DESC, location_id DESC)::INTEGER AS rank
        FROM changes)
  WHERE rank <= 2)"""

EXTREME_ENTITIES_SQL = f"""WITH RECURSIVE {MODEL_CTES}, {CHANGES_CTE}, {EXTREMES_CTE}
SELECT * FROM extremes"""

NTH_EXTREMES_SQL = f"""WITH RECURSIVE {MODEL_CTES}, {CHANGES_CTE}, {EXTREMES_CTE}
SELECT side, location_id, last_value, predicted, change FROM extremes WHERE rank = 2"""

APPEND_FORECAST_SQL = f"""WITH RECURSIVE {MODEL_CTES}
SELECT ex.location_id, list_append(ex.v, list_inner_product(ex.v[11:35], model.w)) AS series
FROM ex, model"""

FORECAST_CTE = """ext AS (
  SELECT location_id, v, 0 AS h FROM ex
  UNION ALL
  SELECT ext.location_id, list_append(ext.v, list_inner_product(ext.v[len(ext.v) - 24:len(ext.v)],
                                                                model.w)), ext.h + 1
  FROM ext, model WHERE ext.h < 4),
fc AS (SELECT e.location_id, (i + 1979)::INTEGER AS year, e.v[i] AS value, i > 35 AS is_forecast
       FROM (SELECT location_id, v FROM ext WHERE h = 4) e, range(1, 40) r(i))"""

LINEAR_FORECAST_SQL = f"""WITH RECURSIVE {MODEL_CTES}, {FORECAST_CTE}
SELECT location_id, year, value, is_forecast FROM fc"""

SELECT_RANKED_SQL = f"""WITH RECURSIVE {MODEL_CTES}, {CHANGES_CTE}, {EXTREMES_CTE}, {FORECAST_CTE}
SELECT location_id, year, value, is_forecast FROM fc
WHERE location_id IN (SELECT location_id FROM extremes)"""

WRITE_ENTITY_REPORTS_SQL = f"""WITH RECURSIVE {MODEL_CTES}, {CHANGES_CTE}, {EXTREMES_CTE}, {FORECAST_CTE}
SELECT location_id, year, value FROM fc WHERE location_id IN (SELECT location_id FROM extremes)"""

BACKTEST_CTE = """bt AS (
  SELECT ex.location_id, y::INTEGER AS year, ex.v[y - 1979] AS actual,
         list_inner_product(ex.v[y - 2004:y - 1980], model.w) AS predicted
  FROM ex, model, range(2006, 2015) r(y))"""

LINEAR_BACKTEST_SQL = f"""WITH RECURSIVE {MODEL_CTES}, {BACKTEST_CTE}
SELECT location_id, year, actual, predicted FROM bt"""

WRITE_PREDICTIONS_SQL = f"""WITH RECURSIVE {MODEL_CTES}, {BACKTEST_CTE}
SELECT year, location_id, actual, predicted FROM bt"""

UNION_PERIODS_SQL = WRITE_PREDICTIONS_SQL

MSE_BY_PERIOD_SQL = f"""WITH RECURSIVE {MODEL_CTES}, {BACKTEST_CTE}
SELECT year, count(*) AS n, avg((actual - predicted) * (actual - predicted)) AS mse
FROM bt GROUP BY year"""

MSE_OVERALL_SQL = f"""WITH RECURSIVE {MODEL_CTES}
SELECT count(*) AS n, avg((y - list_inner_product(x, model.w)) * (y - list_inner_product(x, model.w)))
       AS mse
FROM tr, model"""

LINEAR_PREDICT_SQL = f"""WITH RECURSIVE {MODEL_CTES},
w AS (SELECT location_id, year, value AS label,
             list(value) OVER (PARTITION BY location_id ORDER BY year
                               RANGE BETWEEN 25 PRECEDING AND 1 PRECEDING) AS features
      FROM p)
SELECT w.location_id, w.year, w.label, list_inner_product(w.features, model.w) AS predicted
FROM w, model WHERE len(w.features) = 25"""

POOLED_FORECAST_JOB_SQL = f"""WITH RECURSIVE {MODEL_CTES}, {CHANGES_CTE}, {EXTREMES_CTE},
{FORECAST_CTE}, {BACKTEST_CTE}
SELECT fc.location_id, fc.year, fc.value, fc.is_forecast, bt.predicted AS backtest
FROM fc LEFT JOIN bt ON fc.location_id = bt.location_id AND fc.year = bt.year
WHERE fc.location_id IN (SELECT location_id FROM extremes WHERE rank = 2)"""

POOLED_FIVE_LAG_FIT_SQL = f"""WITH RECURSIVE {pooled_model_ctes(1101, 2011, 5, 2006, 300, 8.1e-6)}
SELECT model.w AS weights, model.t::INTEGER AS iterations_run, model.n,
       avg((y - list_inner_product(x, model.w)) * (y - list_inner_product(x, model.w))) AS mse
FROM tr, model GROUP BY model.w, model.t, model.n"""

POOLED_FULL_HISTORY_FIT_SQL = f"""WITH RECURSIVE {pooled_model_ctes(1101, 2014, 33, 1981, 100, 10.0)}
SELECT CASE WHEN model.bad THEN 'diverged' ELSE 'ok' END AS status,
       CASE WHEN NOT model.bad THEN model.w END AS weights, model.n,
       CASE WHEN NOT model.bad THEN avg((y - list_inner_product(x, model.w)) ^ 2) END AS mse
FROM tr, model GROUP BY model.w, model.n, model.bad"""
