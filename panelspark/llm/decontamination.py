"""Finding benchmark items inside documents.

A document leaks an item when it holds at least 80 % of the item's five-word
shingles, wherever they stand. Words are runs of letters and digits in lower
case, so punctuation and line breaks do not hide a leak.

The search works on MinHash sketches cut to the item's size: an item of n
shingles is found by its n - ceil(0.8 n) + 1 smallest shingle hashes. A
document with 80 % of the item cannot miss all of them, so the sketch loses
nothing, and every hit is verified against all of the item's shingles. Items
are taken in order of size and searched in partitions whose sketches are small
enough to broadcast (`SKETCH_LIMIT` shingles); a larger benchmark takes more
passes over the documents, not a larger broadcast.

An item with fewer than five words is one shingle, its whole word sequence. Such
a sequence stands in many innocent sentences, so it counts only where it fills a
line of a document. Items without words and NULL texts match nothing; rows with
a NULL id are searched like others. Repeated items and documents give one row
for each pair of ids. Without documents or without items, nothing is found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.text import add_columns, read_table, runs
from panelspark.sources.files import stored

SHINGLE = 5
PERCENT = 80
SKETCH_LIMIT = 4_000_000


def plain_words(text: Column) -> Column:
    """Lower-case words without ASCII punctuation; none for NULL."""
    spaced = F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " "))


def no_hashes() -> Column:
    return F.array().cast("array<bigint>")


def short_sequence(text: Column) -> Column:
    """One hash of all words of a text that has one to four of them, in an array; else an empty array."""
    hashed = F.transform(plain_words(text), lambda w: F.xxhash64(w))
    return F.when(F.size(hashed).between(1, SHINGLE - 1), F.array(F.xxhash64(hashed))).otherwise(no_hashes())


def with_shingles(texts: DataFrame, *keep: Column, short: Column | None = None) -> DataFrame:
    """`keep`, and the distinct hashed word shingles of the text, with those in `short` if given."""
    hashed = F.transform(plain_words(F.col("text")), lambda w: F.xxhash64(w))
    shingles = runs(hashed, SHINGLE)
    return texts.select(*keep, F.array_distinct(shingles if short is None else F.concat(shingles, short)).alias("shingles"))


def short_lines(text: Column) -> Column:
    """The sequence hashes of all lines with one to four words."""
    lines = F.array_distinct(F.split(F.coalesce(text, F.lit("")), "[\n\r]+", -1))
    return F.flatten(F.transform(lines, short_sequence))


def needed(size: Column, percent: int = PERCENT) -> Column:
    return F.ceil(size * percent / 100).cast("int")


def sketches(items: DataFrame, percent: int = PERCENT, limit: int = SKETCH_LIMIT) -> DataFrame:
    """One row per item and sketch hash, with the item's shingles and its size partition."""
    sized = (with_shingles(items, F.col("item_id"), short=short_sequence(F.col("text"))).where(F.size("shingles") > 0)
             .withColumn("item_shingles", F.size("shingles")))
    length = F.col("item_shingles") - needed(F.col("item_shingles"), percent) + 1
    # Running volume in order of size: by item size first, so that no task sorts all items.
    by_size = sized.groupBy("item_shingles").agg(F.sum(length * F.col("item_shingles")).alias("volume"))
    upto = F.sum("volume").over(Window.orderBy("item_shingles").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    parts = by_size.select(F.col("item_shingles"), "volume", (upto - F.col("volume")).alias("before"))
    spread = F.pmod(F.xxhash64("shingles"), F.ceil(F.col("volume") / limit))
    return (sized.join(parts, "item_shingles")
                 .withColumn("partition", F.floor(F.col("before") / limit) + spread)
                 .select("item_id", "item_shingles", "partition", F.col("shingles").alias("item"),
                         F.explode(F.slice(F.sort_array("shingles"), F.lit(1), length)).alias("hash")))


def find_leaks(docs: DataFrame, items: DataFrame, percent: int = PERCENT, limit: int = SKETCH_LIMIT) -> DataFrame:
    """(key, doc_id, item_id, shared, item_shingles) for each item that a document holds.

    `key` identifies the row of `docs` by id and text.
    """
    index = stored(sketches(items, percent, limit))
    # Lines are looked at on their own only if an item is that short.
    lines = None if items.where(F.size(short_sequence(F.col("text"))) > 0).isEmpty() else short_lines(F.col("text"))
    hashed = with_shingles(docs, F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id"), short=lines)
    probes = hashed.select("key", "doc_id", "shingles", F.explode_outer("shingles").alias("hash"))
    partitions = [r["partition"] for r in index.select("partition").distinct().collect()]
    found = [probes.join(F.broadcast(index.where(F.col("partition") == p).drop("partition")), "hash")
                   .select("key", "doc_id", "item_id", "item_shingles",
                           F.size(F.array_intersect("item", "shingles")).alias("shared"))
                   .where(F.col("shared") >= needed(F.col("item_shingles"), percent))
             for p in partitions or [0]]
    return reduce(DataFrame.union, found).distinct()


def drop_leaks(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    leaks = find_leaks(docs, items, **options).select("key").distinct()
    packed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    return packed.join(leaks, "key", "left_anti").select(*add_columns(packed, "row"))


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and the share found."""
    found = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return (found.groupBy("doc_id", "item_id")
                 .agg(F.max(F.col("shared") / F.col("item_shingles")).alias("containment")))
