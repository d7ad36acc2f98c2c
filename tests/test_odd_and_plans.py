"""Jobs on the small odd tables (nulls, repeated rows and keys) and the shape of their plans."""

from __future__ import annotations

import os
import re

import duckdb
import pytest
from panelspark.plans import  feed, topics
from table_data import TABLES, data_root


@pytest.fixture(scope="module")
def odd():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def test_panel_scan_reads_only_needed_columns(spark, sf0001):
    from panelspark.plans import common
    plan = common.cause_panel(spark, sf0001, 1103)._jdf.queryExecution().executedPlan().toString()
    assert "location_name" not in plan and "cause_name" not in plan
    scan_side = plan.split("SortAggregate")[-1]
    assert re.search(r"cause_id#\d+L = 1103", scan_side), "cause filter is not below the aggregate"


def test_topic_screen_scans_profiles_once(spark, sf0001):
    plan = topics.correlate_features(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1
