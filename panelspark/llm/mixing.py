"""Mixing sources to target weights by systematic sampling.

Within a source every document is expected the same number of times, its
source's target over its source's size. The expected copies are summed along
a fixed order that starts with one random offset per source, and a document is
taken once for every whole number its stretch of the sum crosses. Documents
are ordered by size class, so the words taken land close to the target.

The running sum is never computed over a whole source: documents are counted
in blocks (source, size class, hash), the few thousand blocks of a source are
summed, and rows are numbered within their block only.

NULL sources form a source of their own, last in order. A document without
words has size 0. Repeated rows count as rows of their own. Empty input gives
an empty mix. Reruns give the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.text import add_columns, read_table, split_words
from panelspark.sources.files import stored

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0
SEED = 17
_CLASSES_PER_DOUBLING, _HASH_BLOCKS, _OFFSETS = 8, 64, 1024
_BLOCK = ("source", "size_class", "part")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Each source's target: `share` of all sizes by weight, none above `most` times its size.

    What a source cannot take is shared again among the others by weight. The
    final level (target per unit of weight) follows from one pass over the
    sources in the order in which they fill up. One row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes.withColumn("weight", F.get(cycle, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
                   .withColumn("cap", F.col("source_size") * F.lit(most))
                   .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(share))
                   .withColumn("full_at", F.col("cap") / F.col("weight")))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levelled = (ranked.withColumn("level", (F.col("wanted") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                                  / F.sum("weight").over(after))
                      .withColumn("fits", F.when(F.col("level") <= F.col("full_at"), F.col("full_at"))))
    level = F.min_by("level", "fits").over(everything)
    target = F.least(F.col("cap"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return levelled.select("source", "source_size", target.alias("target"))


def copies(docs: DataFrame, keep: Sequence[str] = ("*",), seed: int = SEED, **shares) -> DataFrame:
    """The columns `keep` of `docs` packed in `row`, with source, size, source_size, target and the number of `copies` to take."""
    size = F.size(split_words(F.col("text"))).cast("long")
    key = F.xxhash64("doc_id", "text")
    packed = (docs.select(F.struct(*keep).alias("row"), "source", size.alias("size"), key.alias("key"))
                  .withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * _CLASSES_PER_DOUBLING).cast("int"))
                  .withColumn("part", F.pmod("key", F.lit(_HASH_BLOCKS)).cast("int")))
    blocks = stored(packed.groupBy(*_BLOCK).agg(F.count("*").alias("rows"), F.sum("size").alias("size")))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("size").alias("source_size")), **shares)
    earlier = (Window.partitionBy("source").orderBy("size_class", "part")
                     .rowsBetween(Window.unboundedPreceding, -1))
    numbered = blocks.select(*_BLOCK, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    starts = (numbered.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
                      .select("b.*", "source_size", "target"))
    nth = F.row_number().over(Window.partitionBy(*_BLOCK).orderBy("size", "key"))
    placed = packed.withColumn("nth", nth).alias("d").join(
        starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))
        & (F.col("d.size_class") == F.col("s.size_class")) & (F.col("d.part") == F.col("s.part")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("d.source")), F.lit(_OFFSETS)) / F.lit(float(_OFFSETS))
    rank = F.col("before") + F.col("nth")

    def crossed(n: Column) -> Column:
        return F.floor(offset + n * expected)

    return placed.select("row", "d.source", "d.size", "source_size", "target",
                         (crossed(rank) - crossed(rank - 1)).cast("long").alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it, with its own columns."""
    taken = copies(docs, **options).where("copies > 0")
    repeated = taken.select("row", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int"))).alias("copy"))
    return repeated.select(*add_columns(repeated, "row"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    counted = copies(docs, keep=["doc_id"])
    return counted.select("row.doc_id", "size", "source_size", "target",
                          (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
