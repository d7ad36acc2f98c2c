"""Properties: results ignore row order and partitioning; reshaping round-trips; splits partition."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelspark.operators import feed, panel, ridge

T0 = dt.datetime(2016, 1, 1)
DDL = ("location_id bigint, location_name string, fips bigint, cause_id bigint, "
       "cause_name string, sex_id int, sex string, year_id int, mx double, lower double, "
       "upper double, loaded_at timestamp")

feed_rows = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1980, 1983), st.one_of(st.none(), st.floats(0, 50)),
              st.integers(0, 5)),
    min_size=1, max_size=40)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def to_feed(spark, rows):
    data = [(loc, "L", 1000 + loc, 1103, "C", 3, "Both", year, mx, 1.0, 2.0,
             T0 + dt.timedelta(days=day)) for loc, year, mx, day in rows]
    return spark.createDataFrame(data, DDL)


@SETTINGS
@given(rows=feed_rows, parts=st.integers(1, 6))
def test_current_rows_ignore_order_and_partitions(spark, rows, parts):
    a = feed.current_rows(to_feed(spark, rows))
    b = feed.current_rows(to_feed(spark, list(reversed(rows))).repartition(parts))
    cols = ["location_id", "year_id", "mx", "loaded_at"]
    assert sorted(a.select(*cols).collect()) == sorted(b.select(*cols).collect())
    older = [(loc, year, mx, day - 10) for loc, year, mx, day in rows]
    c = feed.current_rows(to_feed(spark, rows + older))
    assert sorted(c.select(*cols).collect()) == sorted(a.select(*cols).collect())


@SETTINGS
@given(cells=st.dictionaries(st.tuples(st.integers(1, 5), st.integers(1980, 1984)),
                             st.floats(0, 100), min_size=1, max_size=25))
def test_unpivot_undoes_pivot(spark, cells):
    rows = [(loc, year, v) for (loc, year), v in cells.items()]
    p = spark.createDataFrame(rows, "location_id bigint, year int, value double")
    back = panel.unpivot_periods(panel.pivot_periods(p, 1980, 1984))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


@SETTINGS
@given(n=st.integers(1, 60), seed=st.integers(0, 1000))
def test_split_is_exact_disjoint_and_complete(spark, n, seed):
    df = spark.range(n).withColumnRenamed("id", "location_id")
    split = ridge.split_shuffled(df, "location_id", seed).collect()
    assert sorted(r.location_id for r in split) == list(range(n))
    assert sum(r.is_train for r in split) == int(0.9 * n)


def test_hot_location_keeps_every_key(spark):
    # Made-up feed where one location holds a third of the rows, re-sent in many loads.
    hot = [(1, 1980 + y, float(d), d) for y in range(35) for d in range(30)]
    cold = [(loc, 1980 + y, float(loc), 0) for loc in range(2, 62) for y in range(35)]
    df = to_feed(spark, hot + cold)
    cur = feed.current_rows(df)
    assert cur.count() == 35 * 61
    hot_values = {r.mx for r in cur.filter("location_id = 1").collect()}
    assert hot_values == {29.0}
    plan = cur._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(location_id" in plan and "year_id" in plan.split("hashpartitioning")[1]


def test_pooled_fit_ignores_partitioning(spark):
    import numpy as np

    from panelspark.operators import linear

    rng = np.random.default_rng(4)
    x = rng.normal(20, 3, size=(300, 5))
    y = x @ np.array([0.1, 0.2, 0.3, 0.2, 0.1]) + rng.normal(size=300)
    rows = [(x[i].tolist(), float(y[i])) for i in range(300)]
    df = spark.createDataFrame(rows, "features array<double>, label double")
    a = linear.fit(df.coalesce(1), 5, 50, 1e-3)
    b = linear.fit(df.repartition(7), 5, 50, 1e-3)
    assert a.iterations_run == b.iterations_run and a.n == b.n == 300
    assert np.allclose(a.weights, b.weights, rtol=1e-12, atol=0)
