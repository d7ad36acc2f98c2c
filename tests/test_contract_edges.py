"""Edges of single jobs: nothing to train on, causes outside the study years, early cutoffs, one fit per series."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from panelspark.operators import panel
from panelspark.plans import  feed, pooled, revisions
from panelspark.session import job_path, source_tag
from panelspark.sources import files


@pytest.fixture(scope="module")
def few_rates(spark, sf0001, tmp_path_factory):
    """One location's rates of one cause, from two years only."""
    folder = str(tmp_path_factory.mktemp("few"))
    rates = spark.read.parquet(os.path.join(sf0001, "mortality.parquet"))
    rates.where("cause_id = 1103 and year_id in (1990, 1991)").write.parquet(f"{folder}/mortality.parquet")
    return folder


def test_mse_without_training_examples(spark, few_rates):
    row = pooled.mse_overall(spark, few_rates).first()
    assert (row["n"], row["mse"]) == (0, None)


def test_quality_report_lists_causes_outside_the_study_years(spark):
    rows = [(1, 7, 3, 1970, 5.0), (1, 8, 3, 1990, 5.0), (1, 9, 1, 1990, 5.0)]
    current = spark.createDataFrame(rows, "location_id long, cause_id long, sex_id int, year_id int, mx double")
    got = {r["cause_id"]: (r["invalid"], r["counties"]) for r in panel.quality_report(current).collect()}
    assert got == {7: (0, 0), 8: (0, 1)}


@pytest.mark.parametrize("year", [2015, 2017, 2019])
def test_upsert_works_for_cutoffs_outside_the_loads(spark, few_rates, year):
    cutoff = dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)
    table = revisions.upsert_mortality_revisions(spark, few_rates, cutoff)
    current = feed.mortality_current(spark, few_rates)
    assert table.select(*current.columns).exceptAll(current).isEmpty() and table.count() == current.count()


def test_reports_are_named_by_their_entity(spark, tmp_path):
    rows = spark.createDataFrame([(7, 1981, 2.0), (7, 1980, 1.0), (9, 1980, 3.0)], "id long, year int, value double")
    for _ in range(2):
        files.write_entity_reports(rows, str(tmp_path / "reports"), "id", "year", ["year", "value"], header=False)
        reports = {p.name: p.read_text() for p in tmp_path.rglob("*.csv")}
        assert reports == {"7.csv": "1980,1.0\n1981,2.0\n", "9.csv": "1980,3.0\n"}


def test_small_reports_are_written_by_many_tasks(spark, tmp_path):
    rows = spark.range(60).selectExpr("id div 2 as id", "cast(id as int) as year")
    files.write_partitioned_csv(rows, str(tmp_path / "reports"), "id", header=True, order=["year"])
    parts = [p.name for p in tmp_path.rglob("part-*.csv")]
    assert len(parts) == 30 and len(set(parts)) > 1


def test_ingest_brings_a_cause_together_before_writing(spark, tmp_path):
    # Made-up feed in four files that all hold both causes.
    row = "0L location_id, '' location_name, 1L fips, 1101 + id % 2 cause_id, '' cause_name, 3 sex_id, '' sex, 2000 year_id, 1D mx, 1D lower, 1D upper, timestamp'2016-01-01' loaded_at"
    spark.range(0, 40, 1, 4).selectExpr(*row.split(", ")).write.parquet(str(tmp_path / "mortality.parquet"))
    spark.sql("SELECT 1101L cause_id, '' cause_name, 1L parent_id, 2 level").write.parquet(str(tmp_path / "causes.parquet"))
    assert feed.ingest_mortality(spark, str(tmp_path)).count() == 20
    stored = spark.read.parquet(job_path(spark, "ingest_mortality", source_tag(str(tmp_path)), "feed"))
    assert stored.count() == 40 and len(stored.inputFiles()) == 2
