"""Exact similarity join of documents on word shingles (Jaccard, 80 % or more).

Documents are sets of distinct five-word shingles; equal texts are joined as
one. The join treats sets by size. Small sets list every subset of the size
that a partner must share with them: two sets link exactly if they list the
same subset. Large sets scan inverted lists, from their rarest shingle on and
only as far as a partner cannot avoid. The size at which one method takes over
is the one with the least estimated work.

Three things keep the lists short. First, two fifths of each text's shingles,
the smallest by hash, are held against those of all others. A text that meets
too few of its own there can have no partner, so most texts leave the join
after one pass. Lists are used only to gather
families of texts that may link; the links inside a family are then verified
exactly, in blocks of bounded size, and each block reports a spanning forest
of its links, never all pairs. Components of these links are those of all links.

Texts with fewer than five words are one shingle. NULL and blank texts are
empty sets and link with nothing. Rows with a NULL id count like others but
cannot name a component. Repeated rows are in one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.components import components
from panelspark.llm.text import add_columns, read_table
from panelspark.sources.files import stored

SHINGLE = 5
BUCKET_SHINGLES = 1_000_000
PORTION_CHARACTERS = 4_000_000
BLOCK = 1_500
LARGEST_SMALL = 12
BROADCAST_ROWS = 1_000_000
_SHARED = np.iinfo(np.int64).min


def shingles(text: str) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; A-Z count as a-z."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.int64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(SHINGLE, len(words))
    mixed = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        mixed = (mixed ^ hashed[k:k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def must_share(n: int | Column, m: int | Column) -> int | Column:
    """Least common shingles of linked sets of sizes n and m: 100 i >= 80 (n + m - i)."""
    return -(-4 * (n + m) // 9)


def portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, so that the shingles of one frame fit in little memory."""
    for batch in batches:
        ends = batch["text"].str.len().cumsum()
        for _, part in batch.groupby(ends // PORTION_CHARACTERS):
            yield part


def set_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, text `key` (NULL without words) and number of shingles of every document."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "key": batch["key"],
                                "n_shingles": [len(shingles(t)) for t in batch["text"]]})

    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")) \
                .select("doc_id", F.xxhash64("text").alias("key"), "text")
    return (keyed.mapInPandas(run, "doc_id long, key long, n_shingles long")
                 .withColumn("key", F.when(F.col("n_shingles") > 0, F.col("key"))))


def least_common(n: int) -> int:
    """How many of its common shingles a set of size n shows within its prefix."""
    return max(1, n // 5)


def prefix(ordered: np.ndarray) -> np.ndarray:
    """The first shingles of a set, by hash.

    Linked sets share four fifths of each, so the prefixes of both hold the
    first `least_common` of the shared ones (of the smaller set's count).
    """
    n = len(ordered)
    return ordered[:n - -(-4 * n // 5) + least_common(n)]


def dealt(by: np.ndarray, buckets: int, **columns: np.ndarray) -> pd.DataFrame:
    """The columns packed as bytes, one row for each remainder of `by`."""
    order = np.argsort(by % buckets, kind="stable")
    used, starts = np.unique((by % buckets)[order], return_index=True)
    return pd.DataFrame({"bucket": used} | {
        name: [part.tobytes() for part in np.split(c[order], starts[1:])][:len(used)] for name, c in columns.items()})


def unpacked(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.int64)


def summed(keys: np.ndarray, times: np.ndarray) -> dict[str, np.ndarray]:
    keys, at = np.unique(keys, return_inverse=True)
    return {"keys": keys, "times": np.bincount(at, times, len(keys)).astype(np.int64)}


def shared_shingles(texts: DataFrame, total: int) -> DataFrame:
    """(key, shared): at least how many shingles of each text's prefix are in the prefix of another text.

    Shingles travel packed by hash bucket. What several texts of a batch share
    is counted there and travels once, marked as shared, so common passages
    stay cheap. Copies of a text in several batches can raise its count.
    """
    buckets = max(1, -(-2 * total // (5 * BUCKET_SHINGLES)))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            batch = batch.drop_duplicates("key")
            sets = [prefix(shingles(t)) for t in batch["text"]]
            owner = np.repeat(batch["key"].to_numpy(np.int64), [len(s) for s in sets])
            token, first, at, times = np.unique(np.concatenate(sets), return_index=True, return_inverse=True,
                                                return_counts=True)
            here = summed(owner[times[at] > 1], np.ones(np.count_nonzero(times[at] > 1)))
            owner = np.where(times > 1, _SHARED, owner[first])
            near = np.argsort(first)  # shingles of a text stay together, which packs well
            yield dealt(token[near], buckets, tokens=token[near], owners=owner[near]).assign(keys=b"", times=b"")
            yield dealt(here["keys"], buckets, **here).assign(tokens=b"", owners=b"")

    def count(group: pd.DataFrame) -> pd.DataFrame:
        token, owner = unpacked(group["tokens"]), unpacked(group["owners"])
        order = np.lexsort((owner, token))
        token, owner = token[order], owner[order]
        at = np.cumsum(np.r_[0, token[1:] != token[:-1]])[:len(token)]
        several = np.zeros(len(token), bool)
        several[at[1:][(token[1:] == token[:-1]) & (owner[1:] != owner[:-1])]] = True
        met = owner[several[at] & (owner != _SHARED)]
        found = summed(np.r_[met, unpacked(group["keys"])], np.r_[np.ones(len(met)), unpacked(group["times"])])
        return dealt(found["keys"], buckets, **found)

    def add(group: pd.DataFrame) -> pd.DataFrame:
        found = summed(unpacked(group["keys"]), unpacked(group["times"]))
        return pd.DataFrame({"key": found["keys"], "shared": found["times"]})

    packed = texts.select("key", "text").mapInPandas(
        pack, "bucket long, tokens binary, owners binary, keys binary, times binary")
    counted = packed.groupBy("bucket").applyInPandas(count, "bucket long, keys binary, times binary")
    return counted.groupBy("bucket").applyInPandas(add, "key long, shared long")


def candidate_sets(texts: DataFrame, sizes: DataFrame) -> DataFrame:
    """(key, n, tokens) of the texts that may have a partner: enough of their prefix is in other prefixes."""
    distinct = sizes.where("key is not null").groupBy("key").agg(F.first("n_shingles").alias("n"))
    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    smallest_partner = F.ceil(4 * F.col("n") / 5)
    may = stored(distinct.join(shared_shingles(texts, total), "key")
                         .where(F.col("shared") >= F.greatest(F.lit(1), F.floor(smallest_partner / 5))).select("key", "n"))
    few = may.count() <= BROADCAST_ROWS
    picked = texts.join(F.broadcast(may) if few else may, "key").dropDuplicates(["key"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            yield pd.DataFrame({"key": batch["key"], "n": batch["n"], "tokens": [shingles(t) for t in batch["text"]]})

    return stored(picked.select("key", "n", "text").mapInPandas(run, "key long, n long, tokens array<long>"))


def prefixes(sets: DataFrame) -> DataFrame:
    """(key, n, token, times): the rarest shingles of each set, one of which any partner shares."""
    tokens = sets.select("key", "n", F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("times")).where("times > 1")
    held = (tokens.join(common, "token").groupBy("key", "n")
                  .agg(F.sort_array(F.collect_list(F.struct("times", "token"))).alias("held")))
    length = F.floor(F.col("n") / 5) + 1 - (F.col("n") - F.size("held"))
    cut = held.withColumn("length", length.cast("int")).where("length > 0")
    return stored(cut.select("key", "n", F.explode(F.slice("held", F.lit(1), F.col("length"))).alias("h"))
                     .select("key", "n", "h.token", "h.times"))


def partner_sizes(n: int, limit: int) -> list[int]:
    return [m for m in range(1, limit + 1) if 5 * min(n, m) >= 4 * max(n, m)]


def choose_boundary(lists: DataFrame) -> int:
    """The largest size treated as small, by least estimated work: subsets listed plus list entries scanned."""
    work = {r["n"]: (r["sets"], r["scanned"]) for r in lists.where(F.col("n") <= 2 * LARGEST_SMALL).groupBy("n").agg(
        F.count_distinct("key").alias("sets"), F.sum("times").alias("scanned")).collect()}

    def cost(limit: int) -> int:
        subsets = sum(s * comb(n, must_share(n, m)) for n, (s, _) in work.items() if n <= limit
                      for m in partner_sizes(n, limit))
        return subsets + sum(c for n, (_, c) in work.items() if 5 * n > 4 * limit)

    return min(range(LARGEST_SMALL + 1), key=cost)


def small_links(sets: DataFrame, limit: int) -> DataFrame:
    """Links between sets of at most `limit` shingles that list the same subset."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, n == min(n, m), n == max(n, m), xxhash.xxh3_64_intdigest(
                        np.array([min(n, m), max(n, m), *subset], np.int64).tobytes()) >> 1)
                    for key, n, tokens in zip(batch["key"], batch["n"], batch["tokens"])
                    for m in partner_sizes(n, limit) for subset in combinations(sorted(tokens), must_share(n, m))]
            yield pd.DataFrame(rows, columns=["key", "low", "high", "subset"])

    listed = sets.where(F.col("n") <= limit).mapInPandas(run, "key long, low boolean, high boolean, subset long")
    listed = stored(listed)
    # Sets of the two sizes that a subset stands for link across; one of each size reaches all.
    ends = listed.groupBy("subset").agg(F.min(F.when(F.col("low"), F.col("key"))).alias("small"),
                                        F.min(F.when(F.col("high"), F.col("key"))).alias("large"))
    met = listed.join(ends.where("small is not null and large is not null"), "subset")
    return (met.where("low").select(F.col("key").alias("a"), F.col("large").alias("b"))
               .union(met.where("high").select(F.col("key").alias("a"), F.col("small").alias("b"))).where("a <> b").distinct())


def forest(group: pd.DataFrame) -> pd.DataFrame:
    """A spanning forest of the links among the sets of one block, or between two blocks."""
    left = np.flatnonzero(group["block"] == group["low"])
    right = np.flatnonzero(group["block"] == group["high"])
    sizes, keys = group["n"].to_numpy(np.int64), group["key"].to_numpy(np.int64)
    _, column, times = np.unique(np.concatenate(group["tokens"].to_list()), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(group)), [len(t) for t in group["tokens"]])
    shared = times[column] > 1
    row, column = row[shared], np.cumsum(times > 1)[column[shared]] - 1
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    width = 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(group), width), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        common += held[left] @ held[right].T
    common = common.astype(np.int64)
    linked = 180 * common >= 80 * (sizes[left][:, None] + sizes[right][None, :])
    reach = np.zeros((len(group), len(group)), bool)
    reach[np.ix_(left, right)] = linked
    reach |= reach.T
    open_, edges = np.ones(len(group), bool), []
    for seed in range(len(group)):
        queue = [seed] if open_[seed] else []
        open_[seed] = False
        while queue:
            node = queue.pop()
            found = np.flatnonzero(reach[node] & open_)
            open_[found] = False
            edges += [(keys[node], keys[x]) for x in found]
            queue += found.tolist()
    return pd.DataFrame(edges, columns=["a", "b"], dtype=np.int64)


def large_links(sets: DataFrame, lists: DataFrame) -> DataFrame:
    """Verified links among sets that share a list, as spanning forests of blocks."""
    first = lists.groupBy("token").agg(F.min("key").alias("b"))
    near = lists.join(first, "token").where("key <> b").select(F.col("key").alias("a"), "b").distinct()
    families = components(near)
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = (sets.join(families.join(sizes, "component"), sets["key"] == families["node"])
                  .withColumn("block", F.pmod(F.xxhash64("key", F.lit(1)), F.col("blocks")).cast("int"))
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                  .select("component", "key", "n", "tokens", "block", F.least("block", "other").alias("low"),
                          F.greatest("block", "other").alias("high")))
    return placed.groupBy("component", "low", "high").applyInPandas(
        forest, "a long, b long")


def join_documents(docs: DataFrame) -> DataFrame:
    """doc_id, text `key`, n_shingles and component_id, the smallest id that links reach, of every document."""
    sizes = stored(set_sizes(docs))
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("key"), "text")
    sets = candidate_sets(texts, sizes)
    lists = prefixes(sets)
    limit = choose_boundary(lists)
    links = large_links(sets, lists.where(5 * F.col("n") > 4 * limit))
    if limit:
        links = links.union(small_links(sets, limit))
    grouped = components(stored(links))
    labelled = (sizes.join(grouped, sizes["key"] == grouped["node"], "left")
                     .select("doc_id", "key", "n_shingles", F.coalesce("component", "key").alias("component")))
    names = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("name"))
    return (labelled.join(names, "component", "left")
                    .select("doc_id", "key", "n_shingles", F.coalesce("name", "doc_id").alias("component_id"), "component"))


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each component, the one with the smallest id; texts without words all stay."""
    joined = stored(join_documents(docs))
    chosen = (joined.where("component is not null").groupBy("component")
                    .agg(F.min(F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), "key")).alias("c")).select("c.*"))
    packed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"),
                         F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"),
                         F.regexp_like(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]")).alias("worded"))
    kept = packed.where("worded").join(chosen, ["id", "key"], "left_semi").dropDuplicates(["id", "key"])
    return kept.select(*add_columns(packed, "row")).union(packed.where("not worded").select(*add_columns(packed, "row")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and component of every document."""
    return join_documents(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")
