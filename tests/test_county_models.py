"""Regressions on county covariates, gap filling and topic screening against plain Python."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pyarrow as pa

from panelspark.operators import correlation, panel


def test_filled_gaps_stay_between_their_neighbours(spark):
    # A made-up series with gaps of one and three years, and one with a single year.
    rows = [(1, 1990, 2.0), (1, 1991, 4.0), (1, 1993, 1.0), (1, 1997, 3.0), (2, 2000, 7.0)]
    filled = panel.fill_gaps(spark.createDataFrame(rows, "location_id long, year int, value double"))
    got = {(r.location_id, r.year): (r.value, r.filled) for r in filled.collect()}
    assert {k: v for k, (v, f) in got.items() if not f} == {(a, y): v for a, y, v in rows}
    assert {k: v for k, (v, f) in got.items() if f} == {(1, 1992): 2.5, (1, 1994): 1.5, (1, 1995): 2.0, (1, 1996): 2.5}
    again = panel.fill_gaps(filled.select("location_id", "year", "value")).collect()
    assert {(r.location_id, r.year): r.value for r in again} == {k: v for k, (v, _) in got.items()} and not any(r.filled for r in again)


def test_topics_by_cause_without_variation(spark):
    # Made-up shares: one topic constant, one missing but once, one with the same value wherever it is known.
    rows = [([0.1, None, 0.3, 1.0], [(1, 5.0), (2, 1.0)]), ([0.1, 0.7, None, 2.0], [(1, 6.0), (1, 8.0), (2, 1.0)]), ([0.1, None, 0.3, 4.0], [(1, 9.0)])]
    df = spark.createDataFrame(rows, "x array<double>, pairs array<struct<cause_id:long,value:double>>").repartition(3)
    got = {(r.cause_id, r.topic_id): (r.n, r.r) for r in correlation.correlate_array_by_key(df, "x", "pairs", 4).collect()}
    x, y = [1, 2, 2, 4], [5, 6, 8, 9]
    n, r = got.pop((1, 4))
    assert n == 4 and math.isclose(r, float(np.corrcoef(x, y)[0, 1]))
    assert got == {(1, 1): (4, None), (1, 2): (2, None), (1, 3): (2, None), (2, 1): (2, None), (2, 2): (1, None), (2, 3): (1, None), (2, 4): (2, None)}


def test_many_values_of_a_key_need_no_more_memory():
    # A made-up row with 20,000 values of one cause: its features must not be copied for each of them.
    y = np.arange(20_000.0)
    pairs = pa.array([[{"cause_id": 1, "value": v} for v in y]], pa.list_(pa.struct([("cause_id", pa.int64()), ("value", pa.float64())])))
    batch = pa.RecordBatch.from_arrays([pa.array([[0.5] * 499 + [None]], pa.list_(pa.float64())), pairs], names=["x", "pairs"])
    tracemalloc.start()
    sums = correlation.sums_by_key(iter([batch]), 500)[1]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 10_000_000
    assert np.allclose(sums[:, 0], [len(y), len(y) / 2, y.sum(), len(y) / 4, (y ** 2).sum(), y.sum() / 2, 0.5, 0.5, 0, len(y) - 1])
    assert not sums[:6, -1].any() and np.isnan(sums[6:, -1]).all()
