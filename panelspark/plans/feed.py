"""Jobs over the raw mortality feed: ingestion, revisions, arrivals and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import feed, panel, summaries
from panelspark.plans import common
from panelspark.session import job_path, source_tag
from panelspark.plans.reference_sql import CURRENT_CTE, complete_cte, panel_cte
from panelspark.sources import files, tables

CURRENT_COLUMNS = ["location_id", "cause_id", "sex_id", "year_id", "location_name", "fips",
                   "cause_name", "sex", "mx", "lower", "upper", "loaded_at"]


def mortality_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest revision of every (location, cause, sex, year)."""
    return common.current(spark, data_dir).select(*CURRENT_COLUMNS)


def dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-loaded row of every key; repeats and later revisions dropped."""
    return feed.first_rows(tables.mortality(spark, data_dir)).select(*CURRENT_COLUMNS)


def ingest_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed rows stored as a table partitioned by cause; rejects to quarantine.

    One pass over the feed writes both tables: rows are partitioned by
    (valid, cause_id), so `valid=true` is the cause-partitioned table of valid
    rows and `valid=false` the quarantine with each row's reason. Rows are brought
    together by partition first, in portions of limited size, because a writing task
    sorts all its rows by partition.
    """
    raw = tables.mortality(spark, data_dir)
    known = tables.causes(spark, data_dir)
    root = job_path(spark, "ingest_mortality", source_tag(data_dir))
    flagged = feed.with_reason(raw, known).withColumn("valid", F.col("reason").isNull())
    (flagged.hint("rebalance", "valid", "cause_id").write.mode("overwrite")
            .partitionBy("valid", "cause_id").parquet(f"{root}/feed"))
    stored = spark.read.schema(tables.MORTALITY_SCHEMA).parquet(f"{root}/feed/valid=true")
    return stored.select(*feed.FEED_COLUMNS)


def quarantine_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows failing validation with the first rule broken, stored and read back."""
    raw = tables.mortality(spark, data_dir)
    rejected = feed.rejected_rows(raw, tables.causes(spark, data_dir))
    return files.written(rejected, job_path(spark, "quarantine_mortality", source_tag(data_dir), "quarantine"))


def revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys received in more than one load, with first and current rate."""
    return feed.revision_audit(tables.mortality(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, keys first received 30 days or more after its first load."""
    return feed.late_arrivals(tables.mortality(spark, data_dir), 720)


def cause_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """County counts and rate range per cause, sex and year, with the national rate."""
    return summaries.cause_year_summary(common.rates(spark, data_dir))


def distinct_locations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct locations per cause over the whole feed."""
    return summaries.distinct_locations(tables.mortality(spark, data_dir))


def rate_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of county rates per cause and year."""
    return summaries.rate_quantiles(panel.panel(common.rates(spark, data_dir), None))


def panel_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cause: complete, gapped, late-starting and constant series, and unusable rates."""
    return panel.quality_report(common.rates(spark, data_dir))


def county_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares yearly slope of every county series of every cause."""
    return panel.county_trend(panel.panel(common.rates(spark, data_dir), None))


def pivot_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide chronic-respiratory panel, written as headed CSV and read back."""
    wide = panel.pivot_periods(common.cause_panel(spark, data_dir, common.CHRONIC_RESPIRATORY))
    path = job_path(spark, "pivot_periods", source_tag(data_dir), "wide")
    wide.write.mode("overwrite").options(**files.CSV_OPTIONS).option("header", True).csv(path)
    return spark.read.schema(wide.schema).options(**files.CSV_OPTIONS) \
                .option("header", True).csv(path)


def unpivot_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide panel turned back into one row per county and year."""
    wide = panel.pivot_periods(common.cause_panel(spark, data_dir, common.CHRONIC_RESPIRATORY))
    return panel.unpivot_periods(wide)


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every county series of every cause without gaps, so that gapped counties can be forecast too."""
    every = panel.panel(common.rates(spark, data_dir), None).select("cause_id", panel.ENTITY, "year", "value")
    return panel.fill_gaps(every, ("cause_id", panel.ENTITY))


def filter_entities(spark: SparkSession, data_dir: str,
                    names: tuple[str, ...] = ("Cañada County",)) -> DataFrame:
    """Chronic-respiratory panel rows of the locations carrying one of the names."""
    raw = tables.mortality(spark, data_dir)
    named = raw.filter(F.col("location_name").isin(*names)).select("location_id").distinct()
    pnl = common.cause_panel(spark, data_dir, common.CHRONIC_RESPIRATORY)
    return pnl.join(named, "location_id", "left_semi") \
              .select("location_id", F.col("year").alias("year_id"), "value")


def split_by_time(spark: SparkSession, data_dir: str, cutoff: int = 2005) -> DataFrame:
    """Each complete self-harm series split into training years and test years."""
    comp = common.complete(spark, data_dir, common.SELF_HARM)
    return panel.split_by_time(comp, cutoff)


def prefix_columns(spark: SparkSession, data_dir: str,
                   cause_id: int = common.NEOPLASMS) -> DataFrame:
    """Current rows of one cause with its measure columns prefixed by the cause's name.

    The name comes from the cause taxonomy (the feed's own spellings vary);
    the job fails when the taxonomy holds no name or several for the cause.
    """
    names = (tables.causes(spark, data_dir).filter(F.col("cause_id") == cause_id)
             .select("cause_name").distinct().limit(2).collect())
    if len(names) != 1:
        raise ValueError(f"cause {cause_id} has {len(names)} names in the taxonomy")
    label = names[0][0]
    rows = common.current(spark, data_dir).filter(F.col("cause_id") == cause_id) \
                 .select(*CURRENT_COLUMNS)
    return panel.prefix_columns(rows, label, ["cause_id", "cause_name", "mx", "lower", "upper"])


def split_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed written as one folder per cause and read back whole."""
    path = job_path(spark, "split_by_key", source_tag(data_dir), "by_cause")
    tables.mortality(spark, data_dir).write.mode("overwrite").partitionBy("cause_id").parquet(path)
    return spark.read.schema(tables.MORTALITY_SCHEMA).parquet(path).select(*feed.FEED_COLUMNS)


# Reference SQL (DuckDB) of the feed jobs; see panelspark.plans.reference_sql.
MORTALITY_CURRENT_SQL = f"""WITH {CURRENT_CTE}
SELECT * FROM cur"""

DEDUPE_FIRST_SQL = """SELECT location_id, cause_id, sex_id, year_id, location_name, fips, cause_name,
       sex, mx, lower, upper, timezone('UTC', loaded_at) AS loaded_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY location_id, cause_id, sex_id, year_id
        ORDER BY loaded_at, mx NULLS LAST, location_name NULLS FIRST, fips NULLS FIRST,
                 cause_name NULLS FIRST, sex NULLS FIRST, lower NULLS FIRST,
                 upper NULLS FIRST) AS rn
      FROM mortality)
WHERE rn = 1"""

REASON_SQL = """CASE WHEN mx IS NULL THEN 'null_rate'
     WHEN mx < 0 THEN 'negative_rate'
     WHEN cause_id NOT IN (SELECT cause_id FROM causes) THEN 'unknown_cause'
     WHEN year_id NOT BETWEEN 1980 AND 2014 THEN 'bad_year'
     WHEN sex_id NOT IN (1, 2, 3) THEN 'bad_sex'
     WHEN lower IS NOT NULL AND upper IS NOT NULL AND lower > upper THEN 'bounds_swapped'
END"""

FEED_SELECT_SQL = """location_id, location_name, fips, cause_id, cause_name, sex_id, sex, year_id,
       mx, lower, upper, timezone('UTC', loaded_at) AS loaded_at"""

INGEST_MORTALITY_SQL = f"""SELECT {FEED_SELECT_SQL}
FROM (SELECT *, {REASON_SQL} AS reason FROM mortality) WHERE reason IS NULL"""

QUARANTINE_MORTALITY_SQL = f"""SELECT {FEED_SELECT_SQL}, reason
FROM (SELECT *, {REASON_SQL} AS reason FROM mortality) WHERE reason IS NOT NULL"""

SPLIT_BY_KEY_SQL = f"SELECT {FEED_SELECT_SQL} FROM mortality"

REVISION_AUDIT_SQL = f"""WITH {CURRENT_CTE},
first AS ({DEDUPE_FIRST_SQL}),
g AS (SELECT location_id, cause_id, sex_id, year_id, count(DISTINCT loaded_at) AS loads,
             timezone('UTC', min(loaded_at)) AS first_loaded,
             timezone('UTC', max(loaded_at)) AS last_loaded
      FROM mortality GROUP BY ALL HAVING count(DISTINCT loaded_at) >= 2)
SELECT g.location_id, g.cause_id, g.sex_id, g.year_id, g.loads, f.mx AS first_mx,
       c.mx AS current_mx, g.first_loaded, g.last_loaded
FROM g JOIN first f USING (location_id, cause_id, sex_id, year_id)
       JOIN cur c USING (location_id, cause_id, sex_id, year_id)"""

LATE_ARRIVALS_SQL = """WITH k AS (SELECT location_id, cause_id, sex_id, year_id,
                  timezone('UTC', min(loaded_at)) AS arrived FROM mortality GROUP BY ALL),
l AS (SELECT location_id, min(arrived) AS first_load FROM k GROUP BY ALL)
SELECT k.location_id, l.first_load, count(*) AS late_keys, max(k.arrived) AS last_late
FROM k JOIN l USING (location_id)
WHERE k.arrived >= l.first_load + INTERVAL 720 HOUR
GROUP BY k.location_id, l.first_load"""

CAUSE_YEAR_SUMMARY_SQL = f"""WITH {CURRENT_CTE},
v AS (SELECT * FROM cur WHERE mx IS NOT NULL AND mx >= 0)
SELECT cause_id, sex_id, year_id,
       count(*) FILTER (WHERE location_id <> 1) AS counties,
       avg(mx) FILTER (WHERE location_id <> 1) AS mean_mx,
       min(mx) FILTER (WHERE location_id <> 1) AS min_mx,
       max(mx) FILTER (WHERE location_id <> 1) AS max_mx,
       max(mx) FILTER (WHERE location_id = 1) AS national_mx
FROM v GROUP BY cause_id, sex_id, year_id"""

PANEL_QUALITY_REPORT_SQL = f"""WITH {CURRENT_CTE},
r AS (SELECT * FROM cur WHERE sex_id = 3 AND year_id BETWEEN 1980 AND 2014),
pl AS (SELECT cause_id, location_id,
              count(*) FILTER (WHERE mx IS NULL OR mx < 0) AS invalid,
              count(*) FILTER (WHERE mx >= 0) AS n,
              min(year_id) FILTER (WHERE mx >= 0) AS y0, max(year_id) FILTER (WHERE mx >= 0) AS y1,
              min(mx) FILTER (WHERE mx >= 0) AS v0, max(mx) FILTER (WHERE mx >= 0) AS v1
       FROM r GROUP BY ALL)
SELECT cause_id, sum(invalid)::BIGINT AS invalid,
       count(*) FILTER (WHERE n > 0) AS counties,
       count(*) FILTER (WHERE n = 35) AS complete,
       count(*) FILTER (WHERE n > 0 AND y1 - y0 + 1 > n) AS with_gap,
       count(*) FILTER (WHERE n > 0 AND y0 > 1980) AS late_start,
       count(*) FILTER (WHERE n = 35 AND v0 = v1) AS constant
FROM pl GROUP BY cause_id"""

COUNTY_TREND_SQL = f"""WITH {CURRENT_CTE}
SELECT location_id, cause_id, count(*)::INTEGER AS n_years, avg(mx) AS mean_mx,
       regr_slope(mx, year_id) AS slope
FROM cur WHERE sex_id = 3 AND year_id BETWEEN 1980 AND 2014 AND mx IS NOT NULL AND mx >= 0
GROUP BY location_id, cause_id HAVING count(*) >= 2"""

PIVOT_PERIODS_SQL = f"""WITH {CURRENT_CTE}, {panel_cte(1103)}
SELECT location_id, """ + ", ".join(
    f'max(value) FILTER (WHERE year = {y}) AS "{y}"' for y in range(1980, 2015)) + """
FROM p GROUP BY location_id"""

UNPIVOT_PERIODS_SQL = f"""WITH {CURRENT_CTE}, {panel_cte(1103)}
SELECT location_id, year, value FROM p"""

FILTER_ENTITIES_SQL = f"""WITH {CURRENT_CTE}, {panel_cte(1103)}
SELECT location_id, year AS year_id, value FROM p
WHERE location_id IN (SELECT location_id FROM mortality WHERE location_name = 'Cañada County')"""

SPLIT_BY_TIME_SQL = f"""WITH {CURRENT_CTE}, {panel_cte(1303)}, {complete_cte()}
SELECT location_id, year, value, CASE WHEN year <= 2005 THEN 'train' ELSE 'test' END AS part
FROM p WHERE location_id IN (SELECT location_id FROM c)"""

PREFIX_COLUMNS_SQL = f"""WITH {CURRENT_CTE}
SELECT location_id, cause_id AS "Neoplasms_cause_id", sex_id, year_id, location_name, fips,
       cause_name AS "Neoplasms_cause_name", sex, mx AS "Neoplasms_mx",
       lower AS "Neoplasms_lower", upper AS "Neoplasms_upper", loaded_at
FROM cur WHERE cause_id = 1101"""

FILL_GAPS_SQL = f"""WITH {CURRENT_CTE},
p AS (SELECT cause_id, location_id, year_id AS year, mx AS value,
             lead(year_id) OVER k AS next_year, lead(mx) OVER k AS next_value
      FROM cur WHERE sex_id = 3 AND year_id BETWEEN 1980 AND 2014 AND mx >= 0
      WINDOW k AS (PARTITION BY cause_id, location_id ORDER BY year_id))
SELECT cause_id, location_id, y.year::INTEGER AS year,
       CASE WHEN y.year = p.year THEN value
            ELSE value + (next_value - value) * (y.year - p.year) / (next_year - p.year) END AS value,
       y.year > p.year AS filled
FROM p, LATERAL (SELECT unnest(range(p.year, coalesce(p.next_year, p.year + 1))) AS year) y"""
