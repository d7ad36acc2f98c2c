"""Incremental merges and streaming jobs on small invented feeds."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from panelspark.operators import feed
from panelspark.plans import revisions
from panelspark.streaming import current_table, feed_stream

DDL = ("location_id bigint, location_name string, fips bigint, cause_id bigint, "
       "cause_name string, sex_id int, sex string, year_id int, mx double, lower double, "
       "upper double, loaded_at timestamp")
T0 = dt.datetime(2016, 1, 1)


def invented_feed(spark, n=300):
    # Made-up feed rows: revisions, exact repeats, NULL rates and late loads on few keys.
    rows = []
    for i in range(n):
        loc, year = i % 7, 1980 + (i * 3) % 6
        mx = None if i % 17 == 0 else float((i * 37) % 50)
        day = (i * 11) % 90
        rows.append((loc, f"Loc {loc}", 1000 + loc, 1101 + i % 2, "Cause", 3, "Both", year, mx,
                     1.0, 2.0, T0 + dt.timedelta(days=day, hours=i % 3)))
    rows += rows[:20]
    return spark.createDataFrame(rows, DDL)


def as_set(df):
    return sorted(tuple(r) for r in df.select(*current_table.COLUMNS).collect())


def test_merges_match_current_in_any_order_and_repeated(spark):
    rows = invented_feed(spark)
    want = as_set(feed.current_rows(rows))
    root = tempfile.mkdtemp(prefix="merge-")
    parts = [rows.filter(F.dayofyear("loaded_at") % 3 == k) for k in range(3)]
    for order in ([0, 1, 2], [2, 0, 1]):
        path = os.path.join(root, f"t{order[0]}")
        for k in order:
            current_table.merge(spark, path, parts[k], F.lit(k))
        current_table.merge(spark, path, parts[order[-1]], F.lit(order[-1]))
        assert as_set(current_table.read(spark, path)) == want


def test_merge_adds_only_rows_that_win_and_changes_no_file(spark, tmp_path):
    rows, path = invented_feed(spark), str(tmp_path / "table")
    early = rows.where("loaded_at < '2016-02-01'")
    current_table.create(early, path)
    files = lambda: {str(f): f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    before = files()
    current_table.merge(spark, path, early, F.to_date("loaded_at"))
    assert before and before.items() <= files().items()
    assert spark.read.parquet(path).where("batch != 'base'").isEmpty()
    late = rows.where("loaded_at >= '2016-02-01'")
    current_table.merge(spark, path, late, F.to_date("loaded_at"))
    assert before.items() < files().items()
    # Day by day in plain Python: a row is stored if it is the best of its key so far.
    order = lambda r: (r.loaded_at, r.mx is not None, r.mx or 0.0)
    key = lambda r: (r.location_id, r.cause_id, r.sex_id, r.year_id)
    best, stored = {key(r): order(r) for r in feed.current_rows(early).collect()}, 0
    days = sorted(feed.current_rows(late.withColumn("day", F.to_date("loaded_at")), (*feed.KEY, "day")).collect(), key=lambda r: r.day)
    for r in days:
        if key(r) not in best or order(r) > best[key(r)]:
            best[key(r)], stored = order(r), stored + 1
    for _ in range(2):
        assert spark.read.parquet(path).where("batch != 'base'").count() == stored
        current_table.merge(spark, path, late, F.to_date("loaded_at"))


def test_merge_shuffles_each_row_once_and_no_stored_text(spark, tmp_path):
    rows, path = invented_feed(spark), str(tmp_path / "table")
    current_table.create(rows, path)
    won = current_table.winners(rows, F.to_date("loaded_at"), spark.read.parquet(path))
    plan = won._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    # Made-up rows that tie with stored ones in time and rate, but have another name: readers choose, and only one copy is added.
    renamed = rows.withColumn("location_name", F.lit("Zoo"))
    for _ in range(2):
        current_table.merge(spark, path, renamed, F.lit("renamed"))
        assert spark.read.parquet(path).where("batch = 'renamed'").count() == len(as_set(feed.current_rows(rows)))
    assert as_set(current_table.read(spark, path)) == as_set(feed.current_rows(renamed))


def test_parts_of_the_feed_are_split_while_scanning(spark, tmp_path):
    rows = invented_feed(spark)
    untimed = rows.limit(3).withColumn("loaded_at", F.lit(None).cast("timestamp"))
    rows.union(untimed).write.parquet(str(tmp_path / "feed"))
    stored = spark.read.schema(DDL).parquet(str(tmp_path / "feed"))
    cutoff = dt.datetime(2016, 2, 1, tzinfo=dt.timezone.utc)
    first, later = revisions.split_loads(stored, cutoff)
    assert Counter(later.collect()) == Counter(rows.where("loaded_at >= '2016-02-01'").collect())
    assert first.count() + later.count() == stored.count() and first.where("loaded_at IS NULL").count() == 3
    for part, pushed in ((first, "Or(IsNull(loaded_at),LessThan(loaded_at,"), (later, "GreaterThanOrEqual(loaded_at,")):
        plan = part._jdf.queryExecution().executedPlan().toString()
        assert pushed in plan.partition("PushedFilters:")[2]


def test_second_load_of_a_day_adds_to_the_first(spark, tmp_path):
    rows, path = invented_feed(spark), str(tmp_path / "table")
    for half in (F.hour("loaded_at") < 1, F.hour("loaded_at") >= 1):
        current_table.merge(spark, path, rows.where(half), F.when(F.col("location_id") > 0, F.to_date("loaded_at")))
    assert as_set(current_table.read(spark, path)) == as_set(feed.current_rows(rows))


def test_replaced_feed_file_is_noticed(spark, tmp_path):
    rows, folder = invented_feed(spark), str(tmp_path)
    for part in (rows.where("location_id < 3"), rows):
        part.toPandas().to_parquet(f"{folder}/mortality.parquet", coerce_timestamps="us", index=False)
        want = as_set(feed.current_rows(spark.read.schema(DDL).parquet(f"{folder}/mortality.parquet")))
        for _ in range(2):
            assert as_set(revisions.stream_mortality_current(spark, folder)) == want


def test_stream_restart_resumes_without_loss(spark):
    rows = invented_feed(spark).withColumn("_f", F.pmod(F.col("location_id"), F.lit(4)))
    root = tempfile.mkdtemp(prefix="stream-")
    src, table, ckpt = (os.path.join(root, x) for x in ("src", "table", "ckpt"))
    for k in range(4):
        rows.filter(F.col("_f") == k).drop("_f").coalesce(1).write.parquet(f"{src}/part{k}")
        stream = feed_stream.feed_stream(spark, f"{src}/*", max_files_per_trigger=1)
        feed_stream.stream_current(spark, stream, table, ckpt)
    want = as_set(feed.current_rows(rows.drop("_f")))
    assert as_set(current_table.read(spark, table)) == want
    stream = feed_stream.feed_stream(spark, f"{src}/*", max_files_per_trigger=1)
    feed_stream.stream_current(spark, stream, table, ckpt)
    assert as_set(current_table.read(spark, table)) == want


def test_load_monitor_equals_batch_counts(spark):
    rows = invented_feed(spark)
    causes = spark.createDataFrame([(1101, "Cause", 1002, 2)],
                                   "cause_id bigint, cause_name string, parent_id bigint, level int")
    root = tempfile.mkdtemp(prefix="monitor-")
    src = os.path.join(root, "src")
    rows.filter(F.col("location_id") < 4).write.parquet(f"{src}/a")
    stream = feed_stream.feed_stream(spark, f"{src}/*", max_files_per_trigger=1)
    feed_stream.stream_load_counts(spark, stream, causes, f"{root}/sink", f"{root}/ckpt")
    rows.filter(F.col("location_id") >= 4).write.parquet(f"{src}/b")
    stream = feed_stream.feed_stream(spark, f"{src}/*", max_files_per_trigger=1)
    feed_stream.stream_load_counts(spark, stream, causes, f"{root}/sink", f"{root}/ckpt")
    got = sorted(tuple(r) for r in feed_stream.load_monitor(spark, f"{root}/sink").collect())
    flagged = feed.with_reason(rows, causes).withColumn("day", F.to_date("loaded_at"))
    want = sorted(tuple(r) for r in flagged.groupBy("day", "cause_id").agg(
        F.count(F.lit(1)), F.count("reason"), F.countDistinct("location_id")).collect())
    assert got == want
