"""All values that a rate has had, in a stored table that loads are added to in any order.

A key has one version for each time at which it was loaded: the row with the
largest rate of that time. Next to each version stands what follows from its
neighbours in time: whether its value is new, until when the value held, and
whether it left the bounds of the version before it.

Adding rows works out the versions of their keys anew from the stored and the new
rows, and writes them to a folder of its own, `batch=<number>`. Other keys stay
where they are, and readers take each key from its latest batch. Keys that the
rows change nothing about are not written, so a load can be added twice. All rows
of a key lie in one file: if a write is cut short, the keys that made it are whole,
and repeating the load completes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.operators.feed import KEY
from panelspark.sources.tables import MORTALITY_SCHEMA

VERSION = ["loaded_at", "mx", "lower", "upper"]
_STORED = T.StructType([
    *[MORTALITY_SCHEMA[c] for c in (*KEY, *VERSION)],
    T.StructField("is_new_value", T.BooleanType()), T.StructField("valid_to", T.TimestampType()),
    T.StructField("is_alert", T.BooleanType()), T.StructField("old_mx", T.DoubleType()),
    T.StructField("old_lower", T.DoubleType()), T.StructField("old_upper", T.DoubleType()),
    T.StructField("batch", T.LongType())])


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def _stored(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Every stored row, of batches below `before` if given; no rows while there is no table."""
    if not _exists(spark, path):
        return spark.createDataFrame([], _STORED)
    rows = spark.read.schema(_STORED).parquet(path)
    return rows if before is None else rows.where(F.col("batch") < before)


def _latest(rows: DataFrame) -> DataFrame:
    """Each key's rows of its latest batch."""
    newest = F.max("batch").over(Window.partitionBy(*KEY))
    return rows.withColumn("_newest", newest).where(F.col("batch") == F.col("_newest")).drop("_newest")


def with_neighbours(versions: DataFrame) -> DataFrame:
    """Versions with what follows from the ones before and after them."""
    in_time = Window.partitionBy(*KEY).orderBy("loaded_at")
    old = lambda c: F.lag(c).over(in_time)
    compared = versions.select(
        *KEY, *VERSION, old("mx").alias("old_mx"), old("lower").alias("old_lower"), old("upper").alias("old_upper"),
        ((F.row_number().over(in_time) == 1) | ~F.col("mx").eqNullSafe(old("mx"))).alias("is_new_value"))
    later = in_time.rowsBetween(1, Window.unboundedFollowing)
    outside = (F.col("mx") < F.col("old_lower")), (F.col("mx") > F.col("old_upper"))
    return compared.select(
        *KEY, *VERSION, "is_new_value", F.min(F.when(F.col("is_new_value"), F.col("loaded_at"))).over(later).alias("valid_to"),
        (F.coalesce(outside[0], F.lit(False)) | F.coalesce(outside[1], F.lit(False))).alias("is_alert"), "old_mx", "old_lower", "old_upper")


def add(spark: SparkSession, path: str, rows: DataFrame, batch: int | None = None) -> None:
    """Place the rows among the stored versions of their keys.

    A stream gives its own batch number, and repeating that batch replaces what it
    wrote. Without one, the rows follow all batches so far. Only stored rows of the
    keys at hand are shuffled.
    """
    if batch is None:
        batch = (_stored(spark, path).agg(F.max("batch")).first()[0] or 0) + 1
    affected = _stored(spark, path, batch).join(rows.select(*KEY).distinct(), list(KEY), "left_semi")
    known = _latest(affected).select(*KEY, *VERSION, F.lit(True).alias("known"))
    both = known.unionByName(rows.select(*KEY, *VERSION, F.lit(False).alias("known")))
    order = F.struct(F.col("mx").isNotNull().alias("has"), "mx", "lower", "upper")
    best = both.groupBy(*KEY, "loaded_at").agg(F.max(order).alias("best"), F.max(F.when(F.col("known"), order)).alias("held"))
    changed = F.max(~F.col("best").eqNullSafe(F.col("held"))).over(Window.partitionBy(*KEY))
    versions = best.withColumn("changed", changed).where("changed").select(*KEY, "loaded_at", "best.mx", "best.lower", "best.upper")
    with_neighbours(versions).write.mode("overwrite").parquet(f"{path}/batch={batch}")


def history(spark: SparkSession, path: str) -> DataFrame:
    """Every value of every key with the span of time in which it was current."""
    values = _latest(_stored(spark, path)).where("is_new_value")
    return values.select(*KEY, "mx", F.col("loaded_at").alias("valid_from"), "valid_to")


def alerts(spark: SparkSession, path: str) -> DataFrame:
    """Every version outside the bounds of the one it replaced."""
    return _latest(_stored(spark, path)).where("is_alert").select(*KEY, "loaded_at", "mx", "old_mx", "old_lower", "old_upper")


def follow(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Add a stream of feed rows, one batch after the other, until the input is drained."""
    def store(rows: DataFrame, batch_id: int) -> None:
        add(rows.sparkSession, path, rows, batch_id)

    (stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
           .trigger(availableNow=True).start().awaitTermination())
