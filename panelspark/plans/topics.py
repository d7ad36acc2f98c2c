"""Jobs of the correlation studies on county profiles.

Topic shares (2,000 per county) and plan covariates are correlated with
county mortality rates; the most negative and most positive topics are
listed with their top n-grams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import correlation
from panelspark.operators.covariates import clean_profiles
from panelspark.plans import common
from panelspark.plans.reference_sql import CURRENT_CTE, code_text_sql, finite_sql, pearson_select
from panelspark.session import job_path, source_tag
from panelspark.sources import files, tables
from panelspark.sources.text import read_numeric_matrix

N_TOPICS = 2000
TOP_K = 11
DEFAULT_TOPIC = 535


def correlate_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of the uninsured share with the self-harm rate."""
    return correlation.correlate_pair(tables.county_profiles(spark, data_dir),
                                      "pct_uninsured", "self_harm_mx")


def correlate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each of the 2,000 topic shares with the cardiovascular rate."""
    prof = tables.county_profiles(spark, data_dir)
    return correlation.correlate_array(prof, "topic_weights", "cardio_mx", N_TOPICS)


def topic_cause_correlations(spark: SparkSession, data_dir: str, year: int = 2014) -> DataFrame:
    """Pearson r of each of the 2,000 topic shares with the county rate of every cause; the table is stored."""
    rates = files.stored(common.county_rates(spark, data_dir, year))
    # One row per code with its rates, so that a profile's long topic list is sent once for all causes.
    by_code = (rates.where(F.col("fips").isNotNull()).groupBy("fips")
                    .agg(F.collect_list(F.struct("cause_id", "value")).alias("rates")))
    profiles = clean_profiles(tables.county_profiles(spark, data_dir)).where(F.col("topic_weights").isNotNull())
    found = correlation.correlate_array_by_key(profiles.join(by_code, "fips"), "topic_weights", "rates", N_TOPICS)
    every = rates.select("cause_id").distinct().withColumn("topic_id", F.explode(F.sequence(F.lit(1), F.lit(N_TOPICS))))
    table = every.join(found, ["cause_id", "topic_id"], "left").na.fill(0, ["n"]).select("cause_id", "topic_id", "n", "r")
    return files.written(table, job_path(spark, "topic_cause_correlations", source_tag(data_dir), "correlations"))


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11 most negatively and 11 most positively correlated topics.

    The 2,000-row correlation list is stored once, so both ends read it
    instead of each re-screening the profiles.
    """
    return correlation.top_correlations(files.stored(correlate_features(spark, data_dir)), TOP_K)


def complete_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles whose uninsured share and self-harm rate are both finite."""
    return correlation.complete_pairs(tables.county_profiles(spark, data_dir), "pct_uninsured",
                                      "self_harm_mx", keep=("profile_id",))


def topic_terms(spark: SparkSession, data_dir: str, topic: int = DEFAULT_TOPIC) -> DataFrame:
    """The n-gram rows of one topic."""
    return correlation.topic_rows(tables.topic_terms(spark, data_dir), topic)


def topic_terms_for_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The n-grams of the most negatively and most positively correlated topics."""
    top = top_correlations(spark, data_dir)
    return correlation.terms_of_topics(top, tables.topic_terms(spark, data_dir))


# Cell positions (1-based, after the id) of the profile matrix layout:
# fips, n_posts, the 2,000 topics, pct_uninsured, cardio_mx, self_harm_mx.
FIRST_TOPIC_CELL = 3
UNINSURED_CELL = FIRST_TOPIC_CELL + N_TOPICS
CARDIO_CELL = UNINSURED_CELL + 1
SELF_HARM_CELL = UNINSURED_CELL + 2


def _cell(i: int):
    return F.get(F.col("cells"), i - 1)


def topic_screen(spark: SparkSession, matrix_path: str, work_path: str,
                 skip_lines: int = 1) -> DataFrame:
    """Read the profile matrix text, correlate every topic with cardio_mx, list extremes.

    The correlation list is stored under `work_path` before ranking.
    """
    m = read_numeric_matrix(spark, matrix_path, skip_lines)
    topics = F.slice(F.col("cells"), FIRST_TOPIC_CELL, N_TOPICS)
    corr = correlation.correlate_array(m, topics, _cell(CARDIO_CELL), N_TOPICS)
    stored = files.written(corr, f"{work_path}/correlations")
    return correlation.top_correlations(stored, TOP_K)


def plan_correlation(spark: SparkSession, matrix_path: str, skip_lines: int = 3) -> DataFrame:
    """Read the profile matrix text and correlate uninsured share with self-harm mortality."""
    m = read_numeric_matrix(spark, matrix_path, skip_lines)
    pairs = m.select(_cell(UNINSURED_CELL).alias("x"), _cell(SELF_HARM_CELL).alias("y"))
    return correlation.correlate_pair(pairs, "x", "y")


def select_features(spark: SparkSession, matrix_path: str, skip_lines: int = 1) -> DataFrame:
    """From the profile matrix text: the 2,000 topic cells as features, cardio_mx as target."""
    m = read_numeric_matrix(spark, matrix_path, skip_lines)
    return correlation.select_features(m, FIRST_TOPIC_CELL, N_TOPICS, CARDIO_CELL)


def scan_numeric(spark: SparkSession, matrix_path: str, skip_lines: int = 3) -> DataFrame:
    """The profile matrix text as (profile_id, cells)."""
    return read_numeric_matrix(spark, matrix_path, skip_lines)


def work_path(spark: SparkSession, name: str) -> str:
    return job_path(spark, name)


# Reference SQL (DuckDB) of the correlation jobs; see panelspark.plans.reference_sql.
CORRELATE_PAIR_SQL = f"""SELECT {pearson_select('pct_uninsured', 'self_harm_mx')}
FROM county_profiles
WHERE {finite_sql('pct_uninsured')} AND {finite_sql('self_harm_mx')}"""

CORRELATE_FEATURES_SQL = f"""WITH cells AS (
  SELECT cardio_mx AS y, unnest(topic_weights) AS x,
         unnest(generate_series(1, len(topic_weights))) AS topic_id
  FROM county_profiles WHERE topic_weights IS NOT NULL),
s AS (SELECT topic_id, {pearson_select('x', 'y')} FROM cells
      WHERE {finite_sql('x')} AND {finite_sql('y')} AND topic_id <= 2000 GROUP BY topic_id)
SELECT t.topic_id::INTEGER AS topic_id, coalesce(s.n, 0) AS n, s.r
FROM range(1, 2001) t(topic_id) LEFT JOIN s ON s.topic_id = t.topic_id"""

TOP_CORRELATIONS_SQL = f"""WITH corr AS ({CORRELATE_FEATURES_SQL}),
o AS (SELECT topic_id, r, row_number() OVER (ORDER BY r, topic_id) AS pos,
             count(*) OVER () AS total
      FROM corr WHERE r IS NOT NULL)
SELECT 'negative' AS side, pos::INTEGER AS rank, topic_id, r FROM o WHERE pos <= 11
UNION ALL
SELECT 'positive' AS side, (pos - greatest(total - 11, 0))::INTEGER AS rank, topic_id, r
FROM o WHERE pos > total - 11"""

TOPIC_TERMS_SQL = f"""SELECT term_id, 535 AS topic_id, ngram, weight FROM topic_terms
WHERE {code_text_sql('value')} = '535'"""

TOPIC_TERMS_FOR_TOP_SQL = f"""WITH top AS ({TOP_CORRELATIONS_SQL})
SELECT top.side, top.rank, top.topic_id, top.r, t.term_id, t.ngram, t.weight
FROM top JOIN topic_terms t ON TRY_CAST({code_text_sql('t.value')} AS INTEGER) = top.topic_id"""

PLAN_CORRELATION_JOB_SQL = CORRELATE_PAIR_SQL
TOPIC_SCREEN_JOB_SQL = TOP_CORRELATIONS_SQL

COMPLETE_PAIRS_SQL = f"""SELECT profile_id, pct_uninsured, self_harm_mx FROM county_profiles
WHERE {finite_sql('pct_uninsured')} AND {finite_sql('self_harm_mx')}"""

TOPIC_CAUSE_CORRELATIONS_SQL = f"""WITH {CURRENT_CTE},
y AS (SELECT cause_id, fips, mx AS y FROM cur WHERE sex_id = 3 AND year_id = 2014 AND mx >= 0),
cells AS (SELECT fips, unnest(topic_weights) AS x, unnest(generate_series(1, len(topic_weights))) AS topic_id
          FROM county_profiles WHERE topic_weights IS NOT NULL),
s AS (SELECT cause_id, topic_id, count(x) AS n,
             CASE WHEN count(x) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN greatest(-1.0, least(1.0, corr(x, y))) END AS r
      FROM y JOIN cells USING (fips) WHERE isfinite(x) AND topic_id <= 2000 GROUP BY ALL)
SELECT c.cause_id, t.topic_id::INTEGER AS topic_id, coalesce(n, 0) AS n, r
FROM (SELECT DISTINCT cause_id FROM y) c CROSS JOIN range(1, 2001) t(topic_id) LEFT JOIN s USING (cause_id, topic_id)"""
