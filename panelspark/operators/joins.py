"""Joins of the mortality feed with its covariates and with itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.keys import code_text, float_code_text
from panelspark.operators.covariates import normalize_plans

PLAN_COLUMNS = ["plan_id", "state_code", "county_name", "issuer_name", "metal_level",
                "year_id", "premium_adult", "deductible", "max_out_of_pocket", "enrollees",
                "star_rating"]


def join_covariates(current: DataFrame, plans: DataFrame) -> DataFrame:
    """Every plan of a county attached to each current row of that county (left join).

    Rows fan out by the number of plans with the same code; rows without one
    keep NULL plan columns. NULL codes never match. The shared name year_id
    becomes year_id_x (mortality) and year_id_y (plan).
    """
    left = current.drop("loaded_at").withColumnRenamed("year_id", "year_id_x")
    right = (normalize_plans(plans).filter(F.col("fips_code").isNotNull())
             .select("fips_code", *[F.col(c).alias("year_id_y") if c == "year_id" else F.col(c)
                                    for c in PLAN_COLUMNS]))
    joined = left.join(right, left["fips"] == right["fips_code"], "left")
    cols = ["location_id", "cause_id", "sex_id", "year_id_x", "location_name", "fips",
            "cause_name", "sex", "mx", "lower", "upper"] + \
        ["year_id_y" if c == "year_id" else c for c in PLAN_COLUMNS]
    return joined.select(*cols)


def join_ordered(education: DataFrame, current: DataFrame) -> DataFrame:
    """Education left-joined to current rows on the county code as text, sorted by it.

    The text order is by characters ('10' < '2' < '9'), NULL keys last.
    """
    left = education.withColumn("norm_key", code_text(float_code_text("fips")))
    right = current.select(F.col("fips").cast("string").alias("_rkey"), "location_id",
                           "cause_id", "sex_id", "year_id", "mx")
    joined = left.join(right, left["norm_key"] == right["_rkey"], "left")
    return joined.select("norm_key", "fips", "state_code", "area_name", "pct_no_diploma",
                         "pct_diploma_only", "pct_some_college", "pct_degree", "period",
                         "location_id", "cause_id", "sex_id", "year_id", "mx")


def sort_by_text_key(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("norm_key").asc_nulls_last())


def join_ignore_case(feed: DataFrame, plans: DataFrame) -> DataFrame:
    """Distinct (location_id, location_name) pairs matched to plans by lower-cased name.

    Only letter case is folded: white space and accents must agree.
    """
    left = feed.select("location_id", "location_name").distinct() \
               .withColumn("_k", F.lower("location_name"))
    right = plans.select("plan_id", "county_name", "fips", "state_code", "issuer_name") \
                 .withColumn("_k", F.lower("county_name"))
    return left.join(right, "_k").select("location_id", "location_name", "plan_id",
                                         "county_name", "fips", "state_code", "issuer_name")


MEASURE_KEYS = ["location_id", "location_name", "fips", "sex_id", "sex", "year_id"]


def join_measures(current: DataFrame, left_cause: int, right_cause: int) -> DataFrame:
    """Current rows of one cause left-joined to another's on six keys, compared exactly."""
    def side(cause: int, prefix: str) -> DataFrame:
        return current.filter(F.col("cause_id") == cause).select(
            *MEASURE_KEYS, *[F.col(c).alias(f"{prefix}_{c}") for c in ("mx", "lower", "upper")])
    return side(left_cause, "left").join(side(right_cause, "right"), MEASURE_KEYS, "left")
