"""Writers and readers for the folders the jobs exchange.

Every writer overwrites its target, so a rerun replaces earlier output
instead of appending to it. Partitioned folders carry their key in the path
(`year=2006`, `location_id=1001`), and readers take it back from there.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
TASKS_PER_CORE = 3
RENAMES = 16  # at a time


def write_partitioned_csv(df: DataFrame, path: str, key: str, header: bool,
                          order: Sequence[str] = ()) -> None:
    """One folder per key value holding headed or headerless CSV.

    Rows are hash-partitioned on the key first, so each folder is written by
    one task as one file, sorted by `order` within it. Small files cost time by
    their number, not their size. So the number of tasks follows the cores, and each
    task moves its own files into place, instead of the driver at the end.
    """
    tasks = TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    placed = df.repartition(tasks, key).sortWithinPartitions(key, *order)
    (placed.write.mode("overwrite").partitionBy(key).options(**CSV_OPTIONS)
           .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
           .option("header", header).csv(path))


def read_partitioned_csv(spark: SparkSession, path: str, schema: T.StructType,
                         header: bool) -> DataFrame:
    """Read a folder of key=value subfolders; the key column comes from the paths."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("header", header).csv(path)


PREDICTION_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("predicted", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])


def write_predictions(backtest: DataFrame, path: str) -> None:
    """Headerless `location_id,actual,predicted` lines, one folder per year.

    Every task writes its own part file into each year folder it holds, so a
    large year is spread over many tasks rather than gathered into one.
    """
    (backtest.select("location_id", "actual", "predicted", "year")
             .write.mode("overwrite").partitionBy("year").options(**CSV_OPTIONS)
             .option("header", False).csv(path))


def union_periods(spark: SparkSession, path: str) -> DataFrame:
    """All yearly prediction folders and all their parts in one read (UNION ALL)."""
    df = read_partitioned_csv(spark, path, PREDICTION_SCHEMA, header=False)
    return df.select("year", "location_id", "actual", "predicted")


def write_entity_reports(rows: DataFrame, path: str, entity: str, order: str,
                         columns: Sequence[str], header: bool) -> None:
    """One report per entity, rows in `order`: the file `<entity>=<id>/<id>.csv`."""
    write_partitioned_csv(rows.select(entity, *columns), path, entity, header, order=[order])
    jvm, conf = rows.sparkSession._jvm, rows.sparkSession._jsc.hadoopConfiguration()
    to_path = jvm.org.apache.hadoop.fs.Path
    fs = to_path(path).getFileSystem(conf)

    def rename(part) -> None:
        home, _, _ = part.toString().rpartition("/")
        name = home.rpartition("/")[2].removeprefix(f"{entity}=")
        if not fs.rename(part, to_path(f"{home}/{name}.csv")):
            raise OSError(f"could not name the report of {name}")

    parts = fs.globStatus(to_path(to_path(path), f"{entity}=*/part-*.csv"))
    with ThreadPoolExecutor(RENAMES) as pool:
        list(pool.map(rename, jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(parts) or []))


def read_entity_reports(spark: SparkSession, path: str, schema: T.StructType,
                        header: bool) -> DataFrame:
    return read_partitioned_csv(spark, path, schema, header)


SAVE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


def save_table(df: DataFrame, path: str, mode: str = "replace", partition_by: Sequence[str] = ()) -> None:
    """Write Parquet: `replace` what is there, `append` to it, or `fail` if there is something."""
    df.write.mode(SAVE_MODES[mode]).partitionBy(*partition_by).parquet(path)


def load_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def written(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as Parquet (overwriting) and return the stored table read back.

    Reading back cuts the lineage: later steps start from the stored files.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*[F.col(c) for c in df.columns])


def stored(df: DataFrame) -> DataFrame:
    """`df` written once as Parquet under the session's work folder and read back.

    Cuts the lineage like a checkpoint, but computes `df` only once (an RDD
    checkpoint recomputes its input when writing unless it is cached), and the
    stored copy survives the loss of any executor.
    """
    import uuid

    from panelspark.session import job_path

    path = job_path(df.sparkSession, "stored", uuid.uuid4().hex)
    return written(df, path)
