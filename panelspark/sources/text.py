"""Readers for text exports: headed CSV, globbed files, wide series and numeric matrices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.functions.numeric import finite_or_null
from panelspark.sources.files import CSV_OPTIONS

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8",
             header: bool = True, quote: str = '"') -> DataFrame:
    """Headed CSV with a declared schema; empty fields are NULL, quoted empty ones empty texts; spaces are kept.

    `quote` is the quote character (also doubled to escape itself), for files
    that quote with, say, '|'.
    """
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("header", header)
                 .option("encoding", encoding).option("timestampFormat", TIMESTAMP_FORMAT)
                 .option("quote", quote).option("escape", quote)
                 .option("nullValue", "\uffff")  # stands for unquoted empty fields while Spark reads; no text uses it
                 .option("mode", "FAILFAST").csv(path))


def csv_line(df: DataFrame, quote: str = '"') -> Column:
    """One CSV line per row. NULL is an empty field; empty texts, and fields with a separator, quote, line end or
    edge space, are quoted."""
    def quoted(text: Column) -> Column:
        return F.concat(F.lit(quote), F.replace(text, F.lit(quote), F.lit(quote * 2)), F.lit(quote))

    def field(of: T.StructField) -> Column:
        value = df[f"`{of.name}`"]
        if isinstance(of.dataType, T.TimestampType):
            value = F.date_format(value, TIMESTAMP_FORMAT)
        if isinstance(of.dataType, T.StringType):
            value = F.when(value.rlike(rf"\A\z|\A\s|\s\z|[,\r\n\{quote}]"), quoted(value)).otherwise(value)
        return F.coalesce(value.cast("string"), F.lit(""))

    return F.concat_ws(",", *[field(f) for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8", header: bool = True,
              quote: str = '"') -> None:
    """Headed CSV with no index column; fields needing it are quoted, also for an edge space, and NULL is empty.

    Spark's writer never quotes for an edge space alone, so it is given whole lines as its only column. Its own
    separator and quote are then code points that no text uses.
    """
    lines = df.select(csv_line(df, quote).alias(",".join(df.columns)))
    (lines.write.mode("overwrite").options(**CSV_OPTIONS | {"escape": "\ufffe"}).option("header", header)
          .option("encoding", encoding).option("sep", "\uffff").option("quote", "\ufffe")
          .option("escapeQuotes", False).option("lineSep", "\n").csv(path))


def read_glob(spark: SparkSession, pattern: str, schema: T.StructType,
              name_regex: str = r"^(\d+)\.csv$", tag: str = "source_cause") -> DataFrame:
    """Every headed CSV file matching `pattern` in one read, tagged from its file name."""
    df = read_csv(spark, pattern, schema)
    name = F.col("_metadata.file_name")
    return df.select(*schema.fieldNames(),
                     F.regexp_extract(name, name_regex, 1).try_cast("bigint").alias(tag))


def drop_header_lines(lines: DataFrame, header: str) -> DataFrame:
    """Text lines with every line equal to `header` removed, wherever it occurs."""
    return lines.filter(F.col("value") != F.lit(header))


def read_series(spark: SparkSession, path: str, id_col: str, first: int, last: int) -> DataFrame:
    """Wide yearly series text into (id, series): one list of doubles per line.

    Lines equal to the header are dropped wherever they occur; the rest are
    parsed with CSV rules, empty fields becoming NULL.
    """
    years = [str(y) for y in range(first, last + 1)]
    header = ",".join([id_col] + years)
    ddl = ", ".join([f"`{id_col}` BIGINT"] + [f"`{y}` DOUBLE" for y in years])
    lines = drop_header_lines(spark.read.text(path), header)
    parsed = lines.select(F.from_csv("value", ddl, {"escape": '"', "mode": "FAILFAST"}).alias("r"))
    return parsed.select(F.col("r")[id_col].alias(id_col),
                         F.array(*[F.col("r")[y] for y in years]).alias("series"))


def skip_leading_lines(spark: SparkSession, path: str, n: int) -> DataFrame:
    """Text lines of every file under `path` except its first `n` lines.

    A file's leading lines sit in the split that starts at offset 0, in read
    order. Line positions there come from `monotonically_increasing_id`, and
    only the first n per file are kept by a grouped limit before being
    removed with a broadcast anti join (n rows per file).
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"))
    if n <= 0:
        return lines.select("value")
    w = Window.partitionBy("_file").orderBy("_pos")
    leading = (lines.filter(F.col("_start") == 0)
                    .withColumn("_rn", F.row_number().over(w))
                    .filter(F.col("_rn") <= n).select("_file", "_pos"))
    return lines.join(F.broadcast(leading), ["_file", "_pos"], "left_anti").select("value")


def read_numeric_matrix(spark: SparkSession, path: str, skip_lines: int,
                        id_col: str = "profile_id") -> DataFrame:
    """Comma-separated numeric matrix: first cell an id, the rest `cells` as doubles.

    Every cell is read as a double; empty, text and non-finite cells are NULL.
    """
    lines = skip_leading_lines(spark, path, skip_lines)
    cells = F.split(F.col("value"), ",")
    as_double = F.transform(cells, lambda c: finite_or_null(F.trim(c).try_cast("double")))
    parsed = lines.select(as_double.alias("_c"))
    return parsed.select(F.get(F.col("_c"), 0).cast("bigint").alias(id_col),
                         F.slice(F.col("_c"), 2, F.size("_c") - 1).alias("cells"))


# Column names of the per-cause split files, in file order.
SPLIT_FILE_NAMES = ("location_id", "location_name", "FIPS", "cause_id", "cause_name", "sex_id",
                    "sex", "year_id", "mx", "lower", "upper")
SPLIT_FILE_TYPES = ("bigint", "string", "bigint", "bigint", "string", "int", "string", "int",
                    "double", "double", "double")


def read_headerless(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV files under `path` (any depth) as string columns _c0, _c1, ..."""
    return (spark.read.options(**CSV_OPTIONS).option("header", False)
                 .option("recursiveFileLookup", True).csv(path))


def assign_columns(df: DataFrame, names=SPLIT_FILE_NAMES, types=SPLIT_FILE_TYPES,
                   drop_positions=()) -> DataFrame:
    """Drop columns by position, then name (and type) the rest in order."""
    kept = [c for i, c in enumerate(df.columns) if i not in set(drop_positions)]
    if len(kept) != len(names):
        raise ValueError(f"{len(kept)} columns remain for {len(names)} names")
    return df.select(*[F.col(c).try_cast(t).alias(n) for c, n, t in zip(kept, names, types)])


def read_csv_in_file_order(spark: SparkSession, path: str, schema: T.StructType,
                           header: bool = True) -> DataFrame:
    """Headed CSV with `file_order`, a struct that sorts rows in file order.

    The order is (file path, start of the split, position within the split),
    taken at the scan, so `first_rows(df, key, order=[F.col("file_order")])`
    keeps the first row of each key as it appears in the files, even when a
    file is read as several splits.
    """
    df = read_csv(spark, path, schema, header=header)
    order = F.struct(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("pos"))
    return df.select(*schema.fieldNames(), order.alias("file_order"))
