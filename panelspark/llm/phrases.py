"""Frequent phrases of each language and how firmly their words hold together.

Texts are cut into pieces at punctuation and line ends, and a phrase is a run of
two to four words inside a piece. Which phrases are frequent is found as in
Toivonen's method. A sample of the documents proposes word runs. A full pass then
counts their negative border: all runs that are not proposed, but whose two longest
parts are. Border runs that turn out frequent are proposed too, and another pass
counts the new border, until nothing new is frequent. Since no run is more frequent
than its parts, no frequent one is missed, however poor the sample.

Most border runs are rare, so they are counted by hash and their texts never built.
A last pass counts the proposed runs by text, and the runs of `LONGEST` words made
of them. There are at most `LONGEST` passes after the sample.

The proposed runs are kept as bits of a table of fixed size (`TABLE_BITS`), placed
by hash, so what the workers receive does not grow with the corpus. Runs that share
a bit or a hash are counted needlessly, never wrongly: the last counts are sums by
the run's text.

NULL texts are empty, and a NULL language counts as `und`. Repeated rows count
each. Empty tables and texts without frequent phrases give an empty result. Other
columns of the input are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.text import read_table
from panelspark.sources.files import stored

LONGEST = 4
FREQUENT = 30
TOP = 2000
SAMPLED = 16            # one document in so many proposes runs
TABLE_BITS = 1 << 26    # 8 MB
HASH_BITS = 40          # a longer hash costs more shuffle, a shorter one lets more rare runs share a count
PORTION = 1_500_000     # bytes of text counted at a time
ROWS = 10_000
COUNTS = "lang string, phrase string, n long"
HASH_COUNTS = "run long, n long"
_SEEN_IN_SAMPLE = 2
_BUCKET_BITS = 1 << 15  # bits in one bucket of Spark's bitmap functions
_STOP = b"\xff"         # stands in no UTF-8 text
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _STOP * 10)


def numbered_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The distinct words, and the numbers of all words in order, with a stop (0) before each piece and at the end."""
    joined = _STOP.join([b"", *texts, b""]).translate(_LETTERS).replace(_STOP, b" " + _STOP + b" ")
    words = pc.split_pattern(pa.array([joined[1:]], pa.large_binary()), b" ").flatten().dictionary_encode()
    numbers = words.indices.to_numpy()
    return words.dictionary, numbers[numbers != words.dictionary.index(b"").as_py()]


class Runs:
    """All word runs of some texts in one language, by the place of their first word."""

    def __init__(self, lang: str, texts: list[bytes]):
        self.names, numbers = numbered_words(texts)
        self.ids = numbers.astype(np.int64)
        self.hashes = np.fromiter(map(zlib.crc32, self.names.to_numpy(zero_copy_only=False)), dtype=np.uint64, count=len(self.names))[self.ids]
        self.seed = np.uint64(zlib.crc32(lang.encode()) + 1)

    def hashed(self, places: np.ndarray, length: int) -> np.ndarray:
        """The hash of the run of `length` words at each place."""
        mixed = np.full(len(places), self.seed)
        for k in range(length):
            mixed = (mixed ^ self.hashes[places + k]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed & np.uint64((1 << HASH_BITS) - 1)

    def distinct(self, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """One place of each distinct run among those at `places`, and how often it stands there."""
        code = self.ids[places]
        for k in range(1, length):
            if k > 1:  # numbered anew, so that it fits into 32 bits again
                code = np.unique(code, return_inverse=True)[1]
            code = code << 32 | self.ids[places + k]
        _, first, counts = np.unique(code, return_index=True, return_counts=True)
        return places[first], counts

    def texts(self, places: np.ndarray, length: int) -> pa.Array:
        words = [self.names.take(pa.array(self.ids[places + k])) for k in range(length)]
        return pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary())).cast(pa.binary()).cast(pa.string())


def marked(table: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    bits = (hashed & np.uint64(TABLE_BITS - 1)).astype(np.int64)
    return (table[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1


def border_runs(runs: Runs, proposed: np.ndarray, counted: np.ndarray | None) -> Iterator[np.ndarray]:
    """Hashes of the runs below the longest that are not proposed, but whose two longest parts are, without those already counted.

    `counted` is the table of the pass before, None in the first pass. Single words have no parts.
    """
    places = np.flatnonzero(runs.ids)
    old = np.full(len(places), counted is not None)
    for length in range(1, LONGEST):
        hashed = runs.hashed(places, length)
        known = marked(proposed, hashed)
        yield hashed[~(known | old)]
        before = marked(counted, hashed) & old if counted is not None else np.zeros(len(places), dtype=bool)
        # A run is one word longer than the two that begin at its first and at its second word.
        following = (places[1:] == places[:-1] + 1) & known[1:] & known[:-1]
        places, old = places[:-1][following], (before[1:] & before[:-1])[following]


def proposed_places(runs: Runs, proposed: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Places of the proposed runs of each length, and of the longest runs whose two longest parts are proposed."""
    places = np.flatnonzero(runs.ids)
    for length in range(1, LONGEST + 1):
        if length < LONGEST:
            places = places[marked(proposed, runs.hashed(places, length))]
        yield length, places
        places = places[:-1][places[1:] == places[:-1] + 1]


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Lines by language, a few at a time."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        step = 1 + batch.num_rows * PORTION // max(batch.nbytes, 1)
        for low in range(0, batch.num_rows, step):
            langs, lines = batch.slice(low, step).columns
            for lang in langs.unique():
                joined = _STOP.join(lines.filter(pc.equal(langs, lang)).to_pylist())
                held.setdefault(lang.as_py(), []).append(joined)
                size += len(joined)
            if size >= PORTION:
                yield from held.items()
                held, size = {}, 0
    yield from held.items()


def hash_counts(hashed: np.ndarray, least: int = 1) -> pa.RecordBatch:
    """Each distinct hash with its count."""
    run, counts = np.unique(hashed, return_counts=True)
    often = counts >= least
    return pa.RecordBatch.from_arrays([pa.array(run[often].view(np.int64)), pa.array(counts[often])], names=["run", "n"])


def rows_of(lang: str, runs: Runs, length: int, places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each distinct run with its count, in small batches: their texts are the largest thing that a worker holds."""
    first, counts = runs.distinct(places, length)
    for low in range(0, len(first), ROWS):
        some = first[low:low + ROWS]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(some), pa.string()), runs.texts(some, length),
             pa.array(counts[low:low + ROWS])], names=["lang", "phrase", "n"])


def language_lines(docs: DataFrame) -> DataFrame:
    """The lines of all texts. No phrase crosses a line end, and rows of this size keep what a worker is sent small."""
    line = F.explode(F.split(F.coalesce("text", F.lit("")), "\n"))
    return (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), line.alias("line"))
                .select("lang", F.encode("line", "UTF-8")))


def summed(rows: DataFrame, least: int) -> DataFrame:
    return (rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
                .withColumn("words", F.size(F.split("phrase", " "))))


def proposals(docs: DataFrame) -> DataFrame:
    """Runs of the sampled documents that were seen twice within one portion, by hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in portions(batches):
            runs = Runs(lang, texts)
            places = np.flatnonzero(runs.ids)
            for length in range(1, LONGEST):
                yield hash_counts(runs.hashed(places, length), _SEEN_IN_SAMPLE)
                places = places[:-1][places[1:] == places[:-1] + 1]

    sampled = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(SAMPLED)) == 0)
    return language_lines(sampled).mapInArrow(run, HASH_COUNTS)


def count_runs(docs: DataFrame, proposed: np.ndarray, counted: np.ndarray | None) -> DataFrame:
    """Counts by hash of the border of the proposed runs, without those that `counted` led to before."""
    shared = docs.sparkSession.sparkContext.broadcast((proposed, counted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in portions(batches):
            for hashed in border_runs(Runs(lang, texts), *shared.value):
                yield hash_counts(hashed)

    return language_lines(docs).mapInArrow(run, HASH_COUNTS).groupBy("run").agg(F.sum("n").alias("n"))


def count_texts(docs: DataFrame, proposed: np.ndarray) -> DataFrame:
    """Exact counts of the proposed runs and of the longest runs made of them; the empty phrase has the number of all words."""
    shared = docs.sparkSession.sparkContext.broadcast(proposed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in portions(batches):
            runs = Runs(lang, texts)
            yield pa.RecordBatch.from_pydict({"lang": [lang], "phrase": [""], "n": [int(np.count_nonzero(runs.ids))]})
            for length, places in proposed_places(runs, shared.value):
                yield from rows_of(lang, runs, length, places)

    return language_lines(docs).mapInArrow(run, COUNTS)


def bit_table(runs: DataFrame) -> np.ndarray:
    """The bits of all runs in a table of fixed size; they are gathered in buckets of four kilobytes."""
    place = F.col("run").bitwiseAND(TABLE_BITS - 1) + 1  # Spark's buckets count from 1
    table = np.zeros(TABLE_BITS // 8, dtype=np.uint8)
    buckets = (runs.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
                   .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow())
    for bucket, bits in zip(buckets.column("bucket").to_pylist(), buckets.column("bits").to_pylist()):
        start = (bucket - 1) * _BUCKET_BITS // 8
        table[start:start + len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return table


def frequent_runs(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """lang, phrase, words and n of every run of one to four words that occurs at least `frequent` times.

    The empty phrase has the number of all words of its language, if there are so many.
    """
    proposed, counted = bit_table(proposals(docs)), None
    for _ in range(1, LONGEST):  # each pass completes the runs of one more word
        new = bit_table(count_runs(docs, proposed, counted).where(F.col("n") >= frequent))
        proposed, counted = proposed | new, proposed
        if (proposed == counted).all():
            break
    return summed(count_texts(docs, proposed), frequent)


def part(first: Column | int, length: Column | int) -> Column:
    """`length` words of the phrase from the word number `first` on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def score_phrases(runs: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` phrases of each language by how often their words stand together, at their weakest cut.

    Products pass 64 bits on a large corpus, so they are decimals of 38 digits.
    """
    phrases = runs.where("words > 1").withColumnRenamed("n", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    sides = cuts.select("lang", F.col("phrase").alias("whole"), "a", "k", F.explode(F.array(
        F.struct(F.lit(True).alias("left"), part(1, F.col("k")).alias("phrase")),
        F.struct(F.lit(False).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("phrase")))).alias("side"))
    looked_up = (sides.select("lang", "whole", "a", "k", "side.left", "side.phrase").join(runs.select("lang", "phrase", "n"), ["lang", "phrase"])
                      .groupBy("lang", "whole", "a", "k").agg(F.max(F.when(F.col("left"), F.col("n"))).alias("l"),
                                                              F.max(F.when(~F.col("left"), F.col("n"))).alias("r")))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    weakest = (looked_up.withColumn("score", score).groupBy("lang", F.col("whole").alias("phrase"), "a")
                        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = (phrases.where("words > 2")
                    .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
                    .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
                    .select("lang", part(F.col("first"), F.col("length")).alias("phrase"), "a")
                    .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    covered = F.expr("coalesce(cast(longer as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * 80, false)")
    kept = (weakest.join(inner, ["lang", "phrase"], "left").where(~covered)
                   .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    # The best of each part of a language first, so that no task ranks a whole one.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    within = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    best = kept.withColumn("place", F.row_number().over(within)).where(F.col("place") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
                .where(F.col("rank") <= top).drop("place"))


def mine(docs: DataFrame, frequent: int = FREQUENT, top: int = TOP) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's firmest phrases."""
    runs = stored(frequent_runs(docs, frequent))
    totals = runs.where("phrase = ''").select("lang", "n")
    return (score_phrases(runs, top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def mine_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of each language of the documents."""
    return mine(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
