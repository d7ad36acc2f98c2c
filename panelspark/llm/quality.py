"""Quality selection by likelihood under a trusted and a raw word model.

Texts are turned into hashed n-grams: each word, and the three characters that
end it, which also tell prose from debris in words never seen before. Two multinomials over the hash buckets are counted: one over the
trusted documents, one over the whole corpus. A document's score is its mean
log-likelihood ratio per feature; documents at or above a fixed threshold are
kept, so the decision is the same on every run. Simple rules come first: very
short and very repetitive texts are rejected whatever their score.

Trusted documents are a bounded, repeatable pick of labelled rows
(`TRUSTED_LIMIT`); the corpus model counts every document. A NULL text counts
as empty and is rejected. With no trusted documents at all, only the simple
rules decide. Empty input gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text import ASCII_SPACE, add_columns, let, read_table, runs, split_words, without
from panelspark.sources.files import stored

BUCKETS = 1 << 16
TRUSTED_LIMIT = 20_000
THRESHOLD = -0.75
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
_POSITION_BITS = 30  # a text has fewer words than this holds


def ngrams(words: Column) -> Column:
    """Hashes of all words and of their last three characters."""
    return let(words, "array<bigint>", lambda ws: F.concat(F.transform(ws, lambda w: F.xxhash64(w)),
                                          F.transform(ws, lambda w: F.xxhash64(F.right(w, F.lit(3)), F.lit(3)))))


def bucket_of(ngram: Column, buckets: int) -> Column:
    return F.pmod(ngram, F.lit(buckets)).cast("int")


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_LIMIT) -> DataFrame:
    """At most `limit` ids labelled as good, always the same ones."""
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def fit(docs: DataFrame, labels: DataFrame, buckets: int = BUCKETS, limit: int = TRUSTED_LIMIT) -> DataFrame:
    """One row: `weights`, the log ratio of trusted to raw probability of each bucket.

    Counts are smoothed with the corpus share of the bucket, so a bucket that
    the trusted texts lack gets a low but finite weight.
    """
    marked = (docs.select("doc_id", "text")
                  .join(F.broadcast(trusted_ids(labels, limit).withColumn("trusted", F.lit(1))), "doc_id", "left")
                  .select("trusted", F.explode_outer(ngrams(split_words(F.col("text")))).alias("ngram")))
    counts = (marked.where("ngram is not null").groupBy(bucket_of(F.col("ngram"), buckets).alias("bucket"))
                    .agg(F.count("*").alias("raw"), F.count("trusted").alias("good")))
    dense = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")) \
                .join(counts, "bucket", "left").na.fill(0)
    totals = dense.agg(F.sort_array(F.collect_list(F.struct("bucket", "raw", "good"))).alias("cells"),
                       F.sum("raw").alias("raw_all"), F.sum("good").alias("good_all"))
    share = lambda c: (c["raw"] + 1) / (F.col("raw_all") + F.lit(buckets))
    weight = lambda c: F.log((c["good"] + share(c) * F.lit(buckets) * 0.1)
                             / (F.col("good_all") + F.lit(buckets) * 0.1) / share(c))
    return totals.select(F.when(F.col("good_all") > 0, F.transform("cells", weight))
                          .otherwise(F.transform("cells", lambda c: F.lit(0.0))).alias("weights"))


def repeated_words(windows: Column) -> Column:
    """How many words lie in three-word windows (given by hash, in order) that occur more than once.

    Equal windows are found side by side after sorting, first by part of the
    hash packed with the position into one number, then exactly among the few
    that remain. A text that repeats itself all over stays near linear work.
    """
    def twins(ordered: Column, same) -> Column:
        return F.filter(ordered, lambda x, i: F.coalesce(same(x, F.get(ordered, i + 1)), F.lit(False)) | (
            (i > 0) & same(x, F.get(ordered, F.greatest(i - 1, F.lit(0))))))

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(3)), F.lit(3)))
        return F.aggregate(new, F.lit(0), lambda a, b: a + b)

    packed = F.sort_array(F.transform(windows, lambda h, i: F.shiftleft(h, _POSITION_BITS).bitwiseOR(i.cast("long"))))
    likely = let(packed, "array<bigint>", lambda p: twins(p, lambda x, y: F.shiftright(x.bitwiseXOR(y), _POSITION_BITS) == 0))
    place = lambda x: x.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).cast("int")
    placed = F.sort_array(F.transform(likely, lambda x: F.struct(F.get(windows, place(x)).alias("h"), place(x).alias("i"))))
    exact = let(placed, "array<struct<h:bigint,i:int>>", lambda p: twins(p, lambda x, y: x["h"] == y["h"]))
    repeated = let(F.sort_array(F.transform(exact, lambda x: x["i"])), "int", covered)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(repeated)


def rule_measures(docs: DataFrame) -> DataFrame:
    """`docs` packed in `row`, with its n-gram hashes (words first) and the measures that the simple rules use."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(ASCII_SPACE)) != "")
    size = lambda c: F.length(c).cast("long")
    return docs.select(
        F.struct("*").alias("row"), ngrams(split_words(text)).alias("hashes"),
        size(without(text, ASCII_SPACE)).alias("word_chars"),
        (size(text) - size(without(text, SYMBOLS))).alias("n_symbols"),
        let(lines, "bigint", lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
    ).select("*", (F.size("hashes") / 2).cast("long").alias("n_words"),
             let(runs(F.slice("hashes", F.lit(1), (F.size("hashes") / 2).cast("int")), 3), "bigint", repeated_words)
             .alias("n_repeat_words"))


def judge(docs: DataFrame, model: DataFrame, threshold: float = THRESHOLD, buckets: int = BUCKETS) -> DataFrame:
    """Every document, packed in `row`, with its measures, `score`, `base_failed` and `kept`."""
    measured = rule_measures(docs).withColumn("weights", model.select("weights").scalar())
    total = let(F.col("weights"), "double", lambda w: F.aggregate(
        "hashes", F.lit(0.0), lambda a, b: a + F.get(w, bucket_of(b, buckets))))
    score = F.when(F.col("n_words") > 0, total / (2 * F.col("n_words"))).otherwise(F.lit(0.0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.withColumn("score", score).withColumn("base_failed", failed)
                    .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
                    .drop("hashes", "weights"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    Verdicts are stored before filtering: a filter on `kept` would otherwise
    move below the projections and work out every measure several times.
    """
    judged = stored(judge(docs, stored(fit(docs, labels))).select("row", "kept"))
    return judged.where("kept").select(*add_columns(judged, "row"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = judge(docs, stored(fit(docs, read_table(spark, data_dir, "labels"))))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")
