"""A stored table of current values, maintained by adding batches to it.

A merge compares the new rows with the stored ones of the same keys and adds those
that replace a value or bring a new key, marked with their batch. Stored files are
never changed, so a stop in the middle loses nothing, and merging a batch again adds
no row. Readers take the latest row per key by the rule of
`feed.current_rows`, so batches may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.operators.feed import KEY, current_rows
from panelspark.sources.tables import MORTALITY_SCHEMA

BASE = "base"
# Declared, so that a table without any row yet can be read like any other.
STORED_SCHEMA = T.StructType([*MORTALITY_SCHEMA.fields, T.StructField("batch", T.StringType())])
VALUES = [c for c in MORTALITY_SCHEMA.fieldNames() if c not in KEY]
COLUMNS = [*KEY, *VALUES]


def exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def _write(rows: DataFrame, path: str, mode: str) -> None:
    rows.select(*STORED_SCHEMA.fieldNames()).write.mode(mode).parquet(path)


def create(rows: DataFrame, path: str) -> None:
    """Write the current rows of `rows` as a new table, replacing any at `path`."""
    _write(current_rows(rows.select(*COLUMNS)).withColumn("batch", F.lit(BASE)), path, "overwrite")


def winners(rows: DataFrame, batch: Column, held: DataFrame | None) -> DataFrame:
    """The rows that beat the stored rows of their key and those of the batches before, with their batch.

    Of stored rows only the time, the rate and a hash of all values are compared, so that their
    texts stay where they are. A row that ties with one of other values wins too; readers choose.
    """
    name = F.coalesce(F.nullif(batch.cast("string"), F.lit("")), F.lit("unnamed"))
    ranked = [*KEY, F.struct("loaded_at", F.col("mx").isNotNull().alias("has_rate"), "mx").alias("rank"), F.xxhash64(*VALUES).alias("digest")]
    rest = F.struct(*[c for c in VALUES if c not in ("loaded_at", "mx")])
    compared = rows.select(*ranked, F.lit(True).alias("is_new"), name.alias("batch"), rest.alias("rest"))
    if held is not None:
        compared = compared.unionByName(held.select(*ranked, F.lit(False).alias("is_new")), allowMissingColumns=True)
    earlier = Window.partitionBy(*KEY).orderBy("is_new", "batch", F.desc("rank")).rowsBetween(Window.unboundedPreceding, -1)
    beside = compared.withColumn("best", F.max("rank").over(earlier)).withColumn("seen", F.collect_set("digest").over(earlier))
    wins = F.col("best").isNull() | ((F.col("rank") >= F.col("best")) & ~F.array_contains("seen", F.col("digest")))
    return beside.where(F.col("is_new") & wins).select(*KEY, "batch", "rank.loaded_at", "rank.mx", "rest.*")


def merge(spark: SparkSession, path: str, rows: DataFrame, batch: Column) -> None:
    """Merge rows into the table in the batches that the expression `batch` names, in the order of the names.

    All batches are compared in one job, as if they were merged one by one.
    """
    held = spark.read.schema(STORED_SCHEMA).parquet(path) if exists(spark, path) else None
    _write(winners(rows, batch, held), path, "append")


def read(spark: SparkSession, path: str) -> DataFrame:
    """The current rows over all batches."""
    return current_rows(spark.read.schema(STORED_SCHEMA).parquet(path).select(*COLUMNS))
