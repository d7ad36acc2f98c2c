"""Jobs of the ridge study: the 2014 cancer rate on standardised 2011-2013 rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.functions.numeric import dot
from panelspark.operators import ridge
from panelspark.operators.gram import gram_stats
from panelspark.operators.panel import ENTITY, year_value
from panelspark.plans import common
from panelspark.plans.reference_sql import CURRENT_CTE, complete_cte, panel_cte
from panelspark.session import job_path, source_tag
from panelspark.sources import files

FEATURE_YEARS = (2011, 2012, 2013)
LABEL_YEAR = 2014
PENALTY, RATE, EPOCHS, SEED, TRAIN_FRACTION = 1.0, 1e-4, 100, 42, 0.9
K = len(FEATURE_YEARS) + 1


def _standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    comp = common.complete(spark, data_dir, common.NEOPLASMS)
    # One small row per county, stored because means, split and fits each read it.
    raw = files.stored(comp.select(ENTITY, *[year_value("values", y).alias(f"a{y}") for y in FEATURE_YEARS],
                                   year_value("values", LABEL_YEAR).alias("y")))
    return ridge.standardize(raw, [f"a{y}" for y in FEATURE_YEARS], "y", [ENTITY])


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete county: [1, z_2011, z_2012, z_2013] and the 2014 rate."""
    return _standardized(spark, data_dir)


def _split(std: DataFrame) -> DataFrame:
    return ridge.split_shuffled(std, ENTITY, SEED, TRAIN_FRACTION)


def split_shuffled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded split with exactly floor(0.9 n) training rows."""
    return _split(_standardized(spark, data_dir))


def _parts(spark: SparkSession, data_dir: str):
    std = _standardized(spark, data_dir)
    flagged = std.join(_split(std), ENTITY)
    train = flagged.filter("is_train")
    test = flagged.filter(~F.col("is_train"))
    return train, test, gram_stats(train, K)


def ridge_fit_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge weights after 100 epochs of fixed-rate descent, with the stability check."""
    _, _, g = _parts(spark, data_dir)
    beta, _ = ridge.descent_path(g, PENALTY, RATE, EPOCHS)
    schema = "beta array<double>, epochs int, n bigint, stable boolean"
    return spark.createDataFrame([([float(v) for v in beta], EPOCHS, g.n,
                                   ridge.is_stable(g, PENALTY, RATE))], schema)


def ridge_cost_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised cost at epochs 0, 10, ..., 90, read before each update."""
    _, _, g = _parts(spark, data_dir)
    _, trace = ridge.descent_path(g, PENALTY, RATE, EPOCHS)
    rows = [(e, c) for e, _, c in trace if e < EPOCHS]
    return spark.createDataFrame(rows, "epoch int, cost double")


def ridge_fit_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge weights from the normal equations, constant penalised."""
    _, _, g = _parts(spark, data_dir)
    beta = ridge.exact(g, PENALTY)
    return spark.createDataFrame([([float(v) for v in beta], g.n)], "beta array<double>, n bigint")


def ridge_test_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row MSE of the descent and exact ridge fits."""
    _, test, g = _parts(spark, data_dir)
    betas = {"descent": ridge.descent_path(g, PENALTY, RATE, EPOCHS)[0],
             "exact": ridge.exact(g, PENALTY)}
    out = None
    for method, beta in betas.items():
        e = F.col("label") - dot("features", beta)
        one = test.agg(F.count(e).alias("n"), F.avg(e * e).alias("mse")) \
                  .select(F.lit(method).alias("method"), "n", "mse")
        out = one if out is None else out.unionByName(one)
    return out


TRACE_SCHEMA = T.StructType([
    T.StructField("epoch", T.IntegerType()),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("cost", T.DoubleType()),
])


def ridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise, split, fit by descent; weights and cost every tenth epoch, final stored."""
    root = job_path(spark, "ridge_job", source_tag(data_dir))
    _, _, g = _parts(spark, data_dir)
    beta, trace = ridge.descent_path(g, PENALTY, RATE, EPOCHS)
    files.save_table(spark.createDataFrame([([float(v) for v in beta],)], "beta array<double>"),
                     f"{root}/weights")
    rows = [(e, [float(v) for v in b], c) for e, b, c in trace]
    return spark.createDataFrame(rows, TRACE_SCHEMA)


# Reference SQL (DuckDB): z-scores with the population deviation over complete cancer series.
STANDARDIZE_SQL = f"""WITH {CURRENT_CTE}, {panel_cte(1101)}, {complete_cte()},
raw AS (SELECT location_id,
               max(value) FILTER (WHERE year = 2011) AS a1,
               max(value) FILTER (WHERE year = 2012) AS a2,
               max(value) FILTER (WHERE year = 2013) AS a3,
               max(value) FILTER (WHERE year = 2014) AS label
        FROM p WHERE location_id IN (SELECT location_id FROM c) GROUP BY location_id),
st AS (SELECT avg(a1) m1, stddev_pop(a1) s1, avg(a2) m2, stddev_pop(a2) s2,
              avg(a3) m3, stddev_pop(a3) s3 FROM raw)
SELECT location_id,
       [1.0, CASE WHEN s1 > 0 THEN (a1 - m1) / s1 ELSE 0.0 END,
        CASE WHEN s2 > 0 THEN (a2 - m2) / s2 ELSE 0.0 END,
        CASE WHEN s3 > 0 THEN (a3 - m3) / s3 ELSE 0.0 END] AS features,
       label
FROM raw, st"""
