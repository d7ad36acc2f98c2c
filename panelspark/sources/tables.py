"""Declared schemas of the input tables and loaders that apply them.

Reading with a declared schema (rather than an inferred one) keeps the column
types stable across files and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MORTALITY_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("fips", T.LongType()),
    T.StructField("cause_id", T.LongType()),
    T.StructField("cause_name", T.StringType()),
    T.StructField("sex_id", T.IntegerType()),
    T.StructField("sex", T.StringType()),
    T.StructField("year_id", T.IntegerType()),
    T.StructField("mx", T.DoubleType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CAUSES_SCHEMA = T.StructType([
    T.StructField("cause_id", T.LongType()),
    T.StructField("cause_name", T.StringType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("level", T.IntegerType()),
])

HEALTH_PLANS_SCHEMA = T.StructType([
    T.StructField("plan_id", T.LongType()),
    T.StructField("fips", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("county_name", T.StringType()),
    T.StructField("issuer_name", T.StringType()),
    T.StructField("metal_level", T.StringType()),
    T.StructField("year_id", T.IntegerType()),
    T.StructField("premium_adult", T.DoubleType()),
    T.StructField("deductible", T.DoubleType()),
    T.StructField("max_out_of_pocket", T.DoubleType()),
    T.StructField("enrollees", T.LongType()),
    T.StructField("star_rating", T.DoubleType()),
])

EDUCATION_SCHEMA = T.StructType([
    T.StructField("fips", T.DoubleType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("pct_no_diploma", T.DoubleType()),
    T.StructField("pct_diploma_only", T.DoubleType()),
    T.StructField("pct_some_college", T.DoubleType()),
    T.StructField("pct_degree", T.DoubleType()),
    T.StructField("period", T.StringType()),
])

PROFILE_MEASURES = ["plan_choices", "avg_premium", "pct_uninsured", "pct_smokers",
                    "pct_obese", "median_income", "cardio_mx", "self_harm_mx"]

COUNTY_PROFILES_SCHEMA = T.StructType([
    T.StructField("profile_id", T.LongType()),
    T.StructField("fips", T.LongType()),
    T.StructField("county_name", T.StringType()),
    T.StructField("n_posts", T.LongType()),
    T.StructField("topic_weights", T.ArrayType(T.DoubleType())),
] + [T.StructField(m, T.DoubleType()) for m in PROFILE_MEASURES])

TOPIC_TERMS_SCHEMA = T.StructType([
    T.StructField("term_id", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("ngram", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

SCHEMAS = {
    "mortality": MORTALITY_SCHEMA,
    "causes": CAUSES_SCHEMA,
    "health_plans": HEALTH_PLANS_SCHEMA,
    "education": EDUCATION_SCHEMA,
    "county_profiles": COUNTY_PROFILES_SCHEMA,
    "topic_terms": TOPIC_TERMS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of one table stored as `<name>.parquet` under `data_dir`."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mortality")


def causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "causes")


def health_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "health_plans")


def education(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "education")


def county_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "county_profiles")


def topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_terms")
