"""Jobs that maintain the current mortality table incrementally or from a stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numeric import utc_day
from panelspark.plans.feed import REASON_SQL
from panelspark.session import job_path, source_tag
from panelspark.sources import tables
from panelspark.streaming import current_table, feed_stream, versions

DEFAULT_CUTOFF = dt.datetime(2016, 7, 1, tzinfo=dt.timezone.utc)
HISTORY_CUTOFF = dt.datetime(2017, 10, 1, tzinfo=dt.timezone.utc)


def upsert_mortality_revisions(spark: SparkSession, data_dir: str,
                               cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Build the table from loads before `cutoff`, then merge each later UTC day in turn.

    Loads without a time count as the oldest and belong to the first table.
    """
    table = job_path(spark, "upsert_mortality_revisions", source_tag(data_dir), "table")
    first, later = split_loads(tables.mortality(spark, data_dir), cutoff)
    current_table.create(first, table)
    current_table.merge(spark, table, later, utc_day("loaded_at"))
    return current_table.read(spark, table)


def split_loads(feed: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The rows loaded before `cutoff` or without a time, and those loaded later.

    Both conditions compare the bare column, so that Parquet skips files and row groups
    whose loads all belong to the other part.
    """
    loaded, start = F.col("loaded_at"), F.lit(cutoff).cast("timestamp")
    return feed.filter(loaded.isNull() | (loaded < start)), feed.filter(loaded >= start)


def _stream(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, str]:
    """The feed as a stream, and the folder for the job's state."""
    source = tables.table_path(data_dir, "mortality")
    root = feed_stream.state_folder(spark, source, job_path(spark, job, source_tag(data_dir)))
    only = f"{source[:-1]}[{source[-1]}]"  # streams take a single file only as a pattern; this matches no other
    return feed_stream.feed_stream(spark, only, base_path=data_dir), root


def stream_mortality_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed read as a stream and upserted into a stored current table."""
    stream, root = _stream(spark, data_dir, "stream_mortality_current")
    feed_stream.stream_current(spark, stream, f"{root}/current", f"{root}/checkpoint")
    return current_table.read(spark, f"{root}/current")


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received and rejected rows per UTC day of arrival and cause, counted by a stream."""
    stream, root = _stream(spark, data_dir, "stream_load_monitor")
    feed_stream.stream_load_counts(spark, stream, tables.causes(spark, data_dir),
                                   f"{root}/counts", f"{root}/checkpoint")
    return feed_stream.load_monitor(spark, f"{root}/counts")


def mortality_history(spark: SparkSession, data_dir: str, cutoff: dt.datetime = HISTORY_CUTOFF) -> DataFrame:
    """Every value a rate has had and when it was current, so that past results can be reproduced.

    The table is started from the loads before `cutoff`; the later ones are added as a load of their own.
    """
    table = job_path(spark, "mortality_history", source_tag(data_dir), "history")
    feed = tables.mortality(spark, data_dir)
    late = F.col("loaded_at") >= F.lit(cutoff).cast("timestamp")
    versions.add(spark, table, feed.where(~late), 1)
    versions.add(spark, table, feed.where(late), 2)
    return versions.history(spark, table)


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions that move a rate outside the bounds of the value they replace, found by a stream."""
    stream, root = _stream(spark, data_dir, "stream_revision_alerts")
    versions.follow(stream, f"{root}/versions", f"{root}/checkpoint")
    return versions.alerts(spark, f"{root}/versions")


_VERSIONS_CTE = """v AS (
  SELECT location_id, cause_id, sex_id, year_id, timezone('UTC', loaded_at) AS loaded_at, mx, lower, upper
  FROM mortality QUALIFY row_number() OVER (PARTITION BY location_id, cause_id, sex_id, year_id, loaded_at
    ORDER BY mx DESC NULLS LAST, lower DESC NULLS LAST, upper DESC NULLS LAST) = 1)"""

# Reference SQL (DuckDB): the spans, and the alerts, of all loads at once.
MORTALITY_HISTORY_SQL = f"""WITH {_VERSIONS_CTE},
opened AS (SELECT * FROM v WINDOW k AS (PARTITION BY location_id, cause_id, sex_id, year_id ORDER BY loaded_at)
           QUALIFY row_number() OVER k = 1 OR mx IS DISTINCT FROM lag(mx) OVER k)
SELECT location_id, cause_id, sex_id, year_id, mx, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY location_id, cause_id, sex_id, year_id ORDER BY loaded_at) AS valid_to
FROM opened"""

STREAM_REVISION_ALERTS_SQL = f"""WITH {_VERSIONS_CTE},
paired AS (SELECT location_id, cause_id, sex_id, year_id, loaded_at, mx, lag(mx) OVER k AS old_mx,
                  lag(lower) OVER k AS old_lower, lag(upper) OVER k AS old_upper
           FROM v WINDOW k AS (PARTITION BY location_id, cause_id, sex_id, year_id ORDER BY loaded_at))
SELECT * FROM paired WHERE mx < old_lower OR mx > old_upper"""

# Reference SQL (DuckDB): the stream's final counts equal the same counts taken in batch.
STREAM_LOAD_MONITOR_SQL = f"""SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, cause_id,
       count(*) AS row_count,
       count(*) FILTER (WHERE ({REASON_SQL}) IS NOT NULL) AS rejected,
       count(DISTINCT location_id) AS distinct_locations
FROM mortality GROUP BY 1, 2"""
