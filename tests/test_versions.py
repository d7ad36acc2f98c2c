"""Histories and alerts do not depend on how and how often the loads arrive."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from panelspark.sources.tables import MORTALITY_SCHEMA
from panelspark.streaming import feed_stream, versions


def feed_row(location: int, year: int, day: int, mx: float | None, lower: float | None = None, upper: float | None = None) -> tuple:
    at = dt.datetime(2016, 1, 1) + dt.timedelta(days=day)
    return (location, "L", 1001, 1101, "c", 3, "Both", year, mx, lower, upper, at)


@pytest.fixture(scope="module")
def rows():
    """Made-up loads with repeats, returning values, NULLs, equal times and values on a bound."""
    rng = random.Random(8)
    value = lambda: rng.choice([None, 1.0, 2.0, 2.0, 3.0, 5.0])
    return [feed_row(rng.randint(1, 9), 2000 + rng.randint(0, 2), rng.randint(0, 9), value(), rng.choice([None, 1.0, 2.0]), rng.choice([None, 2.0, 3.0]))
            for _ in range(400)]


def expected(rows: list[tuple]) -> tuple[set, set]:
    rank = lambda v: tuple((x is not None, x or 0) for x in v)
    keys: dict[tuple, dict] = {}
    for r in rows:
        held, version = keys.setdefault((r[0], r[3], r[5], r[7]), {}), (r[8], r[9], r[10])
        held[r[11]] = max(held.get(r[11], version), version, key=rank)
    spans, found = set(), set()
    for key, held in keys.items():
        opened, old = [], None
        for at in sorted(held):
            mx, *_ = held[at]
            if not opened or opened[-1][0] != mx:
                opened.append((mx, at))
            if old and mx is not None and ((old[1] is not None and mx < old[1]) or (old[2] is not None and mx > old[2])):
                found.add((*key, at, mx, *old))
            old = held[at]
        spans |= {(*key, mx, at, after[1]) for (mx, at), after in zip(opened, [*opened[1:], (None, None)])}
    return spans, found


@pytest.mark.parametrize("order", ["in one load", "by time", "backwards", "shuffled, each load twice"])
def test_loads_in_any_order_give_the_same_history(spark, rows, tmp_path, order):
    path, days = str(tmp_path / "history"), sorted({r[11] for r in rows})
    if order == "backwards":
        days = days[::-1]
    loads = [rows] if order == "in one load" else [[r for r in rows if r[11] in days[i:i + 3]] for i in range(0, len(days), 3)]
    if order.startswith("shuffled"):
        loads = [rows[i::3] for i in range(3)] * 2
    for load in loads:
        versions.add(spark, path, spark.createDataFrame(load, MORTALITY_SCHEMA))
    spans, found = expected(rows)
    got = versions.history(spark, path).collect()
    assert set(map(tuple, got)) == spans and len(got) == len(spans)
    assert set(map(tuple, versions.alerts(spark, path).collect())) == found and len(found) > 20


def test_a_repeated_load_writes_nothing(spark, rows, tmp_path):
    path = str(tmp_path / "history")
    for _ in range(2):
        versions.add(spark, path, spark.createDataFrame(rows, MORTALITY_SCHEMA))
    assert spark.read.parquet(f"{path}/batch=2").count() == 0


def test_a_stream_continues_after_a_stop(spark, rows, tmp_path):
    source, path, checkpoint = (str(tmp_path / name) for name in ("feed", "versions", "checkpoint"))
    for part in (rows[200:], rows[:200]):  # later rows first
        spark.createDataFrame(part, MORTALITY_SCHEMA).coalesce(2).write.mode("append").parquet(source)
        versions.follow(feed_stream.feed_stream(spark, source, max_files_per_trigger=1), path, checkpoint)
    assert set(map(tuple, versions.alerts(spark, path).collect())) == expected(rows)[1]
