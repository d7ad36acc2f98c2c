"""Operators on small invented inputs, with hand-worked expected values."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.operators import autoreg, changes, correlation, feed, linear, panel, ridge
from panelspark.operators.gram import Gram, gram_stats
from panelspark.operators.ranking import global_rank

T0 = dt.datetime(2016, 1, 1)
FEED_DDL = ("location_id bigint, location_name string, fips bigint, cause_id bigint, "
            "cause_name string, sex_id int, sex string, year_id int, mx double, lower double, "
            "upper double, loaded_at timestamp")


def feed_rows(spark, rows):
    return spark.createDataFrame(rows, FEED_DDL)


def row(loc, year, mx, loaded, cause=1103, sex=3, name="A County", lower=1.0, upper=2.0):
    return (loc, name, 1001, cause, "Chronic", sex, "Both", year, mx, lower, upper,
            T0 + dt.timedelta(days=loaded))


def test_current_and_first_pick_by_load_then_rate(spark):
    df = feed_rows(spark, [row(1, 1980, 10.0, 0), row(1, 1980, 30.0, 0), row(1, 1980, 5.0, 5),
                           row(1, 1981, None, 9), row(1, 1981, 7.0, 2), row(2, 1980, None, 0),
                           row(2, 1980, 4.0, 0)])
    cur = {(r.location_id, r.year_id): r.mx for r in feed.current_rows(df).collect()}
    first = {(r.location_id, r.year_id): r.mx for r in feed.first_rows(df).collect()}
    assert cur == {(1, 1980): 5.0, (1, 1981): None, (2, 1980): 4.0}
    assert first == {(1, 1980): 10.0, (1, 1981): 7.0, (2, 1980): 4.0}


def test_current_ignores_row_order_and_partitioning(spark):
    rows = [row(i % 3, 1980 + i % 5, float(i), i % 4) for i in range(40)]
    a = feed.current_rows(feed_rows(spark, rows)).orderBy(*feed.KEY).collect()
    b = feed.current_rows(feed_rows(spark, rows[::-1]).repartition(7)).orderBy(*feed.KEY).collect()
    assert a == b


def test_validation_reason_order(spark):
    causes = spark.createDataFrame([(1103, "Chronic", 1002, 2)],
                                   "cause_id bigint, cause_name string, parent_id bigint, level int")
    df = feed_rows(spark, [row(1, 1980, None, 0), row(1, 1980, -1.0, 0),
                           row(1, 1980, 1.0, 0, cause=1999), row(1, 1979, 1.0, 0),
                           row(1, 1980, 1.0, 0, sex=4), row(1, 1980, 1.0, 0, lower=3.0, upper=2.0),
                           row(1, 1980, 1.0, 0, lower=None), row(1, 1980, 1.0, 0)])
    reasons = [r.reason for r in feed.with_reason(df, causes).collect()]
    assert sorted(reasons, key=str) == sorted(
        ["null_rate", "negative_rate", "unknown_cause", "bad_year", "bad_sex",
         "bounds_swapped", None, None], key=str)


def long_panel(spark, rows):
    return spark.createDataFrame(rows, "location_id bigint, year int, value double")


def test_lag_examples_skip_windows_with_gaps(spark):
    p = long_panel(spark, [(1, y, float(y)) for y in (1, 2, 3, 5, 6, 7)])
    got = sorted((r.year, r.label, tuple(r.features)) for r in panel.lag_examples(p, 2).collect())
    assert got == [(3, 3.0, (1.0, 2.0)), (7, 7.0, (5.0, 6.0))]


def test_pivot_then_unpivot_round_trips(spark):
    p = long_panel(spark, [(1, 1980, 10.0), (1, 1982, 5.0), (2, 1981, 3.0)])
    wide = panel.pivot_periods(p, 1980, 1982)
    assert wide.columns == ["location_id", "1980", "1981", "1982"]
    back = sorted(tuple(r) for r in panel.unpivot_periods(wide).collect())
    assert back == [(1, 1980, 10.0), (1, 1982, 5.0), (2, 1981, 3.0)]


def test_series_marks_complete_and_trailing_requires_every_year(spark):
    rows = [(1, y, float(y)) for y in range(2010, 2015)] + [(2, y, 1.0) for y in (2010, 2012, 2013, 2014)]
    p = long_panel(spark, rows)
    s = {r.location_id: r for r in panel.series(p, 2010, 2014).collect()}
    assert s[1].complete and not s[2].complete
    assert s[2].values == [1.0, None, 1.0, 1.0, 1.0]
    tv = {r.location_id: r for r in panel.trailing_values(p, 3, 2014).collect()}
    assert tv[1].series == [2012.0, 2013.0, 2014.0] and tv[1].last_value == 2014.0
    assert tv[2].series == [1.0, 1.0, 1.0]
    assert set(tv) == {1, 2}
    assert set(r.location_id for r in panel.trailing_values(p, 4, 2014).collect()) == {1}


def test_mse_worked_case(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 2.0)], "a double, p double")
    r = linear.mse(df, "a", "p").collect()[0]
    assert r.n == 3 and math.isclose(r.mse, 10 / 3)


def test_pearson_complete_pairs_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (None, 9.0), (4.0, 4.0), (7.0, None),
                                (float("nan"), 1.0), (float("inf"), 2.0)], "x double, y double")
    r = correlation.correlate_pair(df, "x", "y").collect()[0]
    assert r.n == 3 and math.isclose(r.r, 13 / 14)
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "x double, y double")
    r = correlation.correlate_pair(const, "x", "y").collect()[0]
    assert r.n == 3 and r.r is None


def test_correlate_array_per_feature_rows(spark):
    df = spark.createDataFrame([([1.0, 5.0, None], 1.0), ([2.0, 5.0, 1.0], 2.0),
                                ([3.0, 5.0], 3.0), (None, 4.0)], "w array<double>, y double")
    got = {r.topic_id: r for r in correlation.correlate_array(df, "w", "y", 4).collect()}
    assert got[1].n == 3 and math.isclose(got[1].r, 1.0)
    assert got[2].n == 3 and got[2].r is None
    assert got[3].n == 1 and got[3].r is None
    assert got[4].n == 0 and got[4].r is None


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id"))
    ranked = global_rank(df, [F.col("v").asc(), F.col("id").asc()], "rk", num_partitions=5)
    rows = sorted(ranked.collect(), key=lambda r: r.rk)
    assert [r.rk for r in rows] == list(range(1, 501))
    assert [(r.v, r.id) for r in rows] == sorted((r.v, r.id) for r in rows)


def test_extremes_ties_and_nth(spark):
    ch = spark.createDataFrame([(i, 0.0, 0.0, c) for i, c in
                                [(5, 1.0), (3, 1.0), (4, 9.0), (1, 9.0), (2, 4.0)]],
                               "location_id bigint, last_value double, predicted double, change double")
    ex = {(r.side, r.rank): r.location_id for r in changes.extreme_entities(ch, 2).collect()}
    assert ex == {("smallest", 1): 3, ("smallest", 2): 5, ("largest", 1): 4, ("largest", 2): 1}
    nth = {r.side: r.location_id for r in changes.nth_extremes(changes.extreme_entities(ch, 2)).collect()}
    assert nth == {"smallest": 5, "largest": 1}
    srt = [r.location_id for r in changes.sort_by_change(ch).collect()]
    assert srt == [3, 5, 2, 1, 4]


def test_top_correlations_sides(spark):
    corr = spark.createDataFrame([(t, r) for t, r in [(1, -0.5), (2, 0.1), (3, 0.9), (4, None)]],
                                 "topic_id int, r double")
    got = {(r.side, r.rank): r.topic_id for r in correlation.top_correlations(corr, 2).collect()}
    assert got == {("negative", 1): 1, ("negative", 2): 2, ("positive", 1): 2, ("positive", 2): 3}


def test_gradient_descent_worked_case(spark):
    ex = spark.createDataFrame([([1.0], 2.0), ([2.0], 4.0)], "features array<double>, label double")
    g = gram_stats(ex, 1)
    assert g.n == 2 and np.allclose(g.xtx, [[5.0]]) and np.allclose(g.xty, [10.0])
    w1, t1 = linear.descend(g, 1, 0.1)
    w2, t2 = linear.descend(g, 2, 0.1)
    assert math.isclose(w1[0], 0.5) and t1 == 1
    assert math.isclose(w2[0], 0.765165, rel_tol=1e-6) and t2 == 2


def test_descent_raises_on_divergence():
    g = Gram(np.array([[1e6]]), np.array([1e6]), 1e6, 1)
    with pytest.raises(linear.DivergedError):
        linear.descend(g, 100, 10.0)


def test_forecast_feeds_back(spark):
    comp = spark.createDataFrame([(1, [1.0, 2.0])], "location_id bigint, values array<double>")
    model = linear.LinearModel((0.5, 0.5), 1, 1)
    s = linear.append_forecast(comp, model, 3).collect()[0].series
    assert np.allclose(s, [1.0, 2.0, 1.5, 1.75, 1.625])
    rows = linear.forecast_rows(comp, model, 3, first=2000).orderBy("year").collect()
    assert [r.is_forecast for r in rows] == [False, False, True, True, True]


def test_ridge_worked_cases():
    g = Gram(np.array([[2.0, 0.0], [0.0, 2.0]]), np.array([4.0, 2.0]), 10.0, 2)
    assert np.allclose(ridge.exact(g, 1.0), [4 / 3, 2 / 3])
    beta, trace = ridge.descent_path(g, 1.0, 0.1, 1, every=1)
    assert math.isclose(trace[0][2], 10.0)
    assert np.allclose(beta, [0.8, 0.4]) and math.isclose(trace[1][2], 4.4)


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0, 0.0), (2, 2.0, 0.0), (3, 3.0, 0.0)],
                               "location_id bigint, a double, y double")
    got = sorted((r.location_id, r.features) for r in
                 ridge.standardize(df, ["a"], "y", ["location_id"]).collect())
    assert np.allclose([f for _, f in got], [[1, -1.224745], [1, 0], [1, 1.224745]], atol=1e-6)


def test_split_shuffled_exact_size_and_stable(spark):
    df = spark.range(25).withColumnRenamed("id", "location_id")
    a = {r.location_id: r.is_train for r in ridge.split_shuffled(df, "location_id", 42).collect()}
    b = {r.location_id: r.is_train for r in
         ridge.split_shuffled(df.repartition(5).orderBy(F.rand()), "location_id", 42).collect()}
    c = {r.location_id: r.is_train for r in ridge.split_shuffled(df, "location_id", 7).collect()}
    assert sum(a.values()) == 22 and len(a) == 25
    assert a == b and a != c


def test_ar_worked_case_and_default_order():
    x = np.array([[0.0, 8.0, 12.0, 14.0, 15.0]])
    c, phi, status, fc = autoreg.fit_batch(x, 1, 1)
    assert status[0] == "ok"
    assert np.allclose([c[0], phi[0, 0]], [8.0, 0.5]) and np.isclose(fc[0, 0], 15.5)
    assert [autoreg.default_order(n) for n in (26, 34, 35)] == [9, 9, 9]
    _, _, status, _ = autoreg.fit_batch(np.full((1, 26), 3.0), 9, 1)
    assert status[0] == "singular"


def test_ar_matches_lstsq_on_random_series():
    rng = np.random.default_rng(0)
    x = np.cumsum(rng.normal(size=(6, 35)), axis=1) + 50
    c, phi, status, _ = autoreg.fit_batch(x, 9, 1)
    for i in range(6):
        rows = [np.r_[1.0, x[i, t - 9:t]] for t in range(9, 35)]
        beta = np.linalg.lstsq(np.array(rows), x[i, 9:], rcond=None)[0]
        assert np.allclose(np.r_[c[i], phi[i]], beta, atol=1e-7)


def test_ar_recovers_known_coefficients():
    rng = np.random.default_rng(5)
    x = np.zeros((1, 3000))
    for t in range(2, 3000):
        x[0, t] = 2.0 + 0.6 * x[0, t - 1] - 0.3 * x[0, t - 2] + rng.normal()
    c, phi, status, _ = autoreg.fit_batch(x, 2, 1)
    assert status[0] == "ok"
    assert abs(c[0] - 2.0) < 0.15 and abs(phi[0, 1] - 0.6) < 0.05 and abs(phi[0, 0] + 0.3) < 0.05


def test_dedupe_then_pivot_versus_pivot_of_means(spark):
    rows = [("a", 1, 10.0, 0), ("a", 1, 30.0, 1), ("a", 2, 5.0, 2), ("b", 1, None, 3)]
    df = spark.createDataFrame(rows, "location_id string, year int, value double, pos int")
    wide = panel.pivot_periods(df.drop("pos"), 1, 2).collect()
    assert [tuple(r) for r in wide] == [("a", 20.0, 5.0)]
    first = feed.first_rows(df, key=("location_id", "year"), order=[F.col("pos")])
    wide = panel.pivot_periods(first.select("location_id", "year", "value"), 1, 2).collect()
    assert [tuple(r) for r in wide] == [("a", 10.0, 5.0)]


def test_extent_parses_dates_and_skips_nulls(spark):
    from panelspark.operators.summaries import extent
    df = spark.createDataFrame([("k", "1-May-12", 3.0, None), ("k", "9-Jun-12", 1.0, 7.0),
                                ("k", "bad", None, 2.0)], "k string, d string, a double, b double")
    r = extent(df, "k", "d", ["a", "b"], "d-MMM-yy").collect()[0]
    assert (str(r["first"]), str(r["last"]), r.top_value) == ("2012-05-01", "2012-06-09", 7.0)


def test_stable_rate_converges_where_fixed_rate_diverges():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(20000, 1))
    x = np.hstack([np.ones((20000, 1)), base, base + 1e-3 * rng.normal(size=(20000, 1))])
    y = x @ np.array([3.0, 1.0, 1.0]) + rng.normal(size=20000)
    g = Gram(x.T @ x, x.T @ y, float(y @ y), 20000)
    assert not ridge.is_stable(g, 1.0, 1e-4)
    rate = ridge.stable_rate(g, 1.0)
    assert ridge.is_stable(g, 1.0, rate)
    beta, _ = ridge.descent_path(g, 1.0, rate, 2000)
    assert np.all(np.isfinite(beta)) and abs(beta[0] - ridge.exact(g, 1.0)[0]) < 1e-3


def test_first_in_file_order_across_splits(spark):
    import os
    import tempfile

    from panelspark.sources.text import read_csv_in_file_order

    folder = tempfile.mkdtemp(prefix="file-order-")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("name,year,value\n")
        for i in range(4000):
            f.write(f"n{i % 50},{1980 + i % 3},{i}\n")
    schema = "name string, year int, value int"
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        df = read_csv_in_file_order(spark, folder, spark.createDataFrame([], schema).schema)
        assert df.rdd.getNumPartitions() > 1
        first = feed.first_rows(df, key=("name", "year"), order=[F.col("file_order")])
        got = {(r.name, r.year): r.value for r in first.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {}
    for i in range(4000):
        want.setdefault((f"n{i % 50}", 1980 + i % 3), i)
    assert got == want


def test_csv_round_trip_with_pipe_quotes_and_latin1(spark):
    import glob
    import tempfile

    from panelspark.sources.text import read_csv, write_csv

    # Made-up rows with a comma, a pipe, double quotes, an accent and edge spaces.
    rows = [(1, "Cañada County", 'Acme, "Best" Health'), (2, " 01001 ", "a|b"), (3, None, "")]
    df = spark.createDataFrame(rows, "id int, name string, issuer string")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, path, encoding="ISO-8859-1", quote="|")
    back = read_csv(spark, path, df.schema, encoding="ISO-8859-1", quote="|")
    got = sorted(tuple(r) for r in back.collect())
    assert got == rows
    files = [open(f, encoding="ISO-8859-1").read().splitlines() for f in glob.glob(f"{path}/*.csv")]
    assert all(lines[0] == "id,name,issuer" for lines in files)
    assert sorted(line for lines in files for line in lines[1:]) == [
        '1,Cañada County,|Acme, "Best" Health|', "2,| 01001 |,|a||b|", "3,,||"]


def test_current_rows_shuffles_the_order_once(spark):
    plan = feed.current_rows(spark.range(2).selectExpr("id location_id", "id cause_id", "1 sex_id", "2000 year_id", "1D mx", "current_timestamp() loaded_at"))._jdf.queryExecution().optimizedPlan().toString()
    assert "_o0" not in plan  # the load time stands there under its own name only
