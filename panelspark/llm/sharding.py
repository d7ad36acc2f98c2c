"""Balanced shards through fixed virtual slots.

Every record is hashed into one of a few thousand slots, and the slots' bytes
are summed. A stored, versioned map then deals whole slots to shards so that
shard sizes are near equal. Every slot has a shard, empty ones too, so a map
places records that came after it. Adding a shard or mending an imbalance edits
the map into a new version: it moves a few slots and leaves all other records
where they are.

Nulls: a record with a NULL id or text is hashed and sized like any other (a
NULL text has size 1). Equal records share a slot. An empty table gives an
empty result. Columns named like a result column are replaced by it.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.text import add_columns, literal_table, read_table
from panelspark.session import job_path, source_tag

SLOTS = 4096
MAP_SCHEMA = "virtual_slot int, shard int, first_row long"


def record_size() -> Column:
    """UTF-8 bytes of the text, plus one for its separator."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def virtual_slot(slots: int = SLOTS) -> Column:
    """The text takes part in the hash, so rows that share one id (or lack it) still spread."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int")


def slot_sizes(docs: DataFrame, slots: int = SLOTS) -> dict[int, tuple[int, int]]:
    """Bytes and rows by slot: at most `slots` sums come to the driver."""
    sums = (docs.select(virtual_slot(slots).alias("virtual_slot"), record_size().alias("size"))
                .groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")))
    return {r["virtual_slot"]: (r["bytes"], r["rows"]) for r in sums.collect()}


def edit_map(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """A slot-to-shard map with near-equal shard sizes that moves few slots of `current`.

    Slots without a shard go, largest first, to the smallest shard, empty ones
    to the shard with the fewest slots. Then, while it narrows the gap, a slot
    moves from the largest shard to the smallest.
    """
    placed = {s: k for s, k in (current or {}).items() if k < shards and s in sizes}
    members: list[dict[int, int]] = [{} for _ in range(shards)]
    for slot, shard in placed.items():
        members[shard][slot] = sizes[slot]
    heap = [(sum(m.values()), k) for k, m in enumerate(members)]
    heapq.heapify(heap)
    fresh = sizes.keys() - placed.keys()
    for slot in sorted((s for s in fresh if sizes[s]), key=lambda s: (-sizes[s], s)):
        load, shard = heapq.heappop(heap)
        members[shard][slot] = sizes[slot]
        heapq.heappush(heap, (load + sizes[slot], shard))
    counts = [(len(m), k) for k, m in enumerate(members)]
    heapq.heapify(counts)
    for slot in sorted(s for s in fresh if not sizes[s]):
        count, shard = heapq.heappop(counts)
        members[shard][slot] = 0
        heapq.heappush(counts, (count + 1, shard))
    loads = {k: load for load, k in heap}
    while True:
        low, high = min(loads, key=lambda k: (loads[k], k)), max(loads, key=lambda k: (loads[k], -k))
        gap = loads[high] - loads[low]
        movable = [s for s, n in members[high].items() if 0 < n < gap]
        if not movable:
            return {s: k for k, m in enumerate(members) for s in m}
        slot = min(movable, key=lambda s: (abs(2 * sizes[s] - gap), s))
        members[low][slot] = members[high].pop(slot)
        loads[low] += sizes[slot]
        loads[high] -= sizes[slot]


def save_map(spark: SparkSession, path: str, version: int, shard_of: dict[int, int],
             rows: dict[int, int]) -> DataFrame:
    """Stores one version of the map, with the first row number of each slot in its shard."""
    filled: dict[int, int] = {}
    table = []
    for slot in sorted(shard_of):
        shard = shard_of[slot]
        table.append((slot, shard, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + rows.get(slot, 0)
    target = f"{path}/version={version}"
    literal_table(spark, table, "virtual_slot:int,shard:int,first_row:bigint").coalesce(1).write.mode("overwrite").parquet(target)
    return load_map(spark, path, version)


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version={version}")


def build_map(docs: DataFrame, path: str, shards: int, version: int = 1,
              previous: DataFrame | None = None, slots: int = SLOTS) -> DataFrame:
    """Sums the slots of `docs` and stores a map of all slots, edited from `previous` if given."""
    sizes = slot_sizes(docs, slots)
    current = {r["virtual_slot"]: r["shard"] for r in previous.collect()} if previous is not None else None
    shard_of = edit_map({s: sizes.get(s, (0, 0))[0] for s in range(slots)}, shards, current)
    return save_map(docs.sparkSession, path, version, shard_of, {s: n for s, (_, n) in sizes.items()})


def assign(docs: DataFrame, slot_map: DataFrame, slots: int = SLOTS) -> DataFrame:
    """`docs` with each record's `shard`; the map has at most `slots` rows, so no record is shuffled."""
    packed = docs.select(F.struct("*").alias("row"), virtual_slot(slots).alias("virtual_slot"))
    placed = packed.join(F.broadcast(slot_map), "virtual_slot")
    return placed.select(*add_columns(packed, "row", "shard"))


def layout(docs: DataFrame, slot_map: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Each record's id, size, checksum, shard and row number in its shard (`slot`, gapless from 0).

    Rows are numbered within their virtual slot and shifted by the rows of the
    slots before it, so no task has to hold a shard.
    """
    keyed = docs.select("doc_id", record_size().alias("size"),
                        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
                        virtual_slot(slots).alias("virtual_slot"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (keyed.withColumn("nth", F.row_number().over(within))
                 .join(F.broadcast(slot_map), "virtual_slot")
                 .withColumn("slot", F.col("first_row") + F.col("nth") - 1)
                 .drop("nth", "first_row"))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """All documents dealt to shards of near-equal bytes."""
    docs = read_table(spark, data_dir, "documents")
    path = job_path(spark, "slot_map", source_tag(data_dir))
    placed = layout(docs, build_map(docs, path, shards))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
                         F.lit(1).alias("map_version"))
