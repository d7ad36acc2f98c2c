"""Jobs on the sf0.01 tables checked against brute-force NumPy and round-trip laws."""

from __future__ import annotations

import glob
import math
import os

import numpy as np

from compare import assert_same_rows
from panelspark.plans import  feed, pooled, ridge, topics
from panelspark.plans.reference_sql import CURRENT_CTE, complete_cte, panel_cte
from panelspark.session import job_path, source_tag


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def complete_matrix(duck, cause: int) -> tuple[np.ndarray, np.ndarray]:
    sql = f"""WITH {CURRENT_CTE}, {panel_cte(cause)}, {complete_cte()}
    SELECT location_id, list(value ORDER BY year) FROM p
    WHERE location_id IN (SELECT location_id FROM c) GROUP BY location_id ORDER BY location_id"""
    rows = duck.execute(sql).fetchall()
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=float)


def numpy_descent(x, y, iterations, step):
    w = np.zeros(x.shape[1])
    for t in range(1, iterations + 1):
        new = w - step / np.sqrt(t) * (x.T @ (x @ w - y)) / len(y)
        done = t >= 2 and np.linalg.norm(new - w) < 1e-3 * max(np.linalg.norm(new), 1.0)
        w = new
        if done:
            break
    return w, t


def test_linear_fit_matches_numpy_descent(spark, sf001, duck):
    ids, vals = complete_matrix(duck, 1103)
    w, t = numpy_descent(vals[:, :25], vals[:, 25], 200, 1.85e-4)
    got = pooled.linear_fit(spark, sf001).collect()[0]
    assert got.n == len(ids) and got.iterations_run == t and got.intercept == 0.0
    assert np.allclose(got.weights, w, rtol=1e-9)
    fc = {r.location_id: r for r in pooled.forecast_change(spark, sf001).collect()}
    for i, loc in enumerate(ids):
        assert math.isclose(fc[loc].predicted, float(vals[i, 10:] @ w), rel_tol=1e-9)


def test_backtest_written_folders_read_back_equal(spark, sf001):
    back = pooled.linear_backtest(spark, sf001).select("year", "location_id", "actual", "predicted")
    written = pooled.write_predictions(spark, sf001)
    assert sorted(written.collect()) == sorted(back.collect())
    path = local(job_path(spark, "write_predictions", source_tag(sf001), "predictions"))
    years = sorted(d for d in os.listdir(path) if d.startswith("year="))
    assert years == [f"year={y}" for y in range(2006, 2015)]
    rerun = pooled.write_predictions(spark, sf001)
    assert rerun.count() == back.count()


def test_entity_reports_one_ordered_file_each(spark, sf001):
    got = pooled.write_entity_reports(spark, sf001)
    want = pooled.select_ranked(spark, sf001).drop("is_forecast")
    assert sorted(got.collect()) == sorted(want.select("location_id", "year", "value").collect())
    path = local(job_path(spark, "write_entity_reports", source_tag(sf001), "reports"))
    for d in glob.glob(os.path.join(path, "location_id=*")):
        files = glob.glob(os.path.join(d, "*.csv"))
        assert len(files) == 1
        years = [int(line.split(",")[0]) for line in open(files[0])]
        assert years == list(range(1980, 2019))


def test_model_save_load_is_exact(spark, sf001):
    saved = pooled.linear_fit(spark, sf001).collect()[0]
    loaded = pooled.model_save_load(spark, sf001).collect()[0]
    assert saved == loaded


def test_full_history_fit_diverges(spark, sf001):
    r = pooled.pooled_full_history_fit(spark, sf001).collect()[0]
    assert r.status == "diverged" and r.weights is None


def test_ridge_exact_and_descent(spark, sf001):
    ex = ridge.ridge_fit_exact(spark, sf001).collect()[0]
    gd = ridge.ridge_fit_gd(spark, sf001).collect()[0]
    std = ridge.standardize(spark, sf001)
    split = ridge.split_shuffled(spark, sf001)
    train = std.join(split.filter("is_train"), "location_id").collect()
    x = np.array([r.features for r in train])
    y = np.array([r.label for r in train])
    assert ex.n == len(y) == gd.n == math.floor(0.9 * std.count())
    assert np.allclose(ex.beta, np.linalg.solve(x.T @ x + np.eye(4), x.T @ y))
    beta = np.zeros(4)
    for _ in range(100):
        beta = beta - 1e-4 * 2 * ((x.T @ x + np.eye(4)) @ beta - x.T @ y)
    assert np.allclose(gd.beta, beta)
    trace = {r.epoch: r for r in ridge.ridge_job(spark, sf001).collect()}
    assert math.isclose(trace[0].cost, float(y @ y)) and np.allclose(trace[100].beta, gd.beta)


def test_split_by_key_and_ingest_partition_folders(spark, sf001, duck):
    feed.split_by_key(spark, sf001).count()
    path = local(job_path(spark, "split_by_key", source_tag(sf001), "by_cause"))
    n_causes = duck.execute("SELECT count(DISTINCT cause_id) FROM mortality").fetchone()[0]
    assert len([d for d in os.listdir(path) if d.startswith("cause_id=")]) == n_causes
    valid = feed.ingest_mortality(spark, sf001).count()
    rejected = feed.quarantine_mortality(spark, sf001).count()
    assert valid + rejected == duck.execute("SELECT count(*) FROM mortality").fetchone()[0]


def test_pivot_written_with_header_and_unpivot_law(spark, sf001, duck):
    wide = feed.pivot_periods(spark, sf001)
    assert wide.columns[0] == "location_id" and wide.columns[-1] == "2014"
    assert_same_rows(feed.unpivot_periods(spark, sf001), duck, feed.UNPIVOT_PERIODS_SQL)


def test_approximate_summaries_within_bounds(spark, sf001, duck):
    exact = dict(duck.execute("SELECT cause_id, count(DISTINCT location_id) FROM mortality "
                              "GROUP BY 1").fetchall())
    for r in feed.distinct_locations_approx(spark, sf001).collect():
        assert abs(r.approx_locations - exact[r.cause_id]) <= 0.05 * exact[r.cause_id]
        assert r.approx_locations <= 1.05 * r.row_count
    for r in feed.rate_quantiles_approx(spark, sf001).collect():
        assert r.q25 <= r.q50 <= r.q75


def test_topic_screen_reads_text(spark, sf001):
    a = sorted(tuple(r) for r in topics.top_correlations(spark, sf001).collect())
    assert len(a) == 22
