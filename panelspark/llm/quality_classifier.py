"""Text quality learned from labelled documents by a factorisation machine.

A text is described by its hashed words (counts scaled to length one), by numbers
on its structure, such as the share of capitals, symbols and repeated words, and
by numeric columns beside the text, if any are named. The machine weighs each of
these and, through short factor vectors, every pair of them:

    score = w0 + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j

The sum over pairs equals half of (sum_i v_i x_i)^2 - sum_i (v_i x_i)^2 in each
factor, so a text costs time in proportion to its distinct words.

The model is fitted in one task on at most `SAMPLE` labelled documents, the same
ones on every run, and has a fixed size; it then scores every document. NULL texts
count as empty, and an empty text has a score like any other. Documents labelled
twice count with the higher label, NULL labels not at all. Without any label every
score is 0.5. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text import read_table

BUCKETS = 1 << 14
FACTORS = 8
SAMPLE = 12_000
THRESHOLD = 0.3
EPOCHS, BATCH, RATE, SHRINK = 8, 128, 0.02, 1e-5
PORTION = 4_000_000  # bytes of text scored at a time
_UPPER, _DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
_LOWER = bytes.maketrans(_UPPER, b"abcdefghijklmnopqrstuvwxyz")
_SYMBOLS, _MARKS, _STOPS = b"#*$%&|<>=~^_{}[]\\/@+", b"!?", b".,;:"
STRUCTURE = 11


def structure(text: bytes, words: list[bytes]) -> list[float]:
    """Shares of kinds of characters, of repeated words and lines, and sizes on a log scale."""
    size, count = max(len(text), 1), max(len(words), 1)
    share = lambda letters: (len(text) - len(text.translate(None, letters))) / size
    lines = [line for line in text.split(b"\n") if line]
    return [share(_UPPER), share(_DIGITS), share(_SYMBOLS), share(_MARKS), share(_STOPS),
            1 - len(set(words)) / count, sum(a == b for a, b in zip(words, words[1:])) / count,
            1 - len(set(lines)) / max(len(lines), 1), np.log1p(len(words)), np.log1p(size / count), np.log1p(size / max(len(lines), 1))]


@dataclass
class Features:
    """The numbers that describe some texts: places in the model, values, and where each text's begin and the last one's end."""

    places: np.ndarray
    values: np.ndarray
    starts: np.ndarray

    @staticmethod
    def of(texts: list[bytes], extra: np.ndarray) -> Features:
        words = [t.translate(_LOWER).split() for t in texts]
        every = [w for ws in words for w in ws]
        bucket = {w: zlib.crc32(w) % BUCKETS for w in set(every)}
        owner = np.repeat(np.arange(len(texts)), [len(w) for w in words])
        found, counts = np.unique(owner * BUCKETS + np.fromiter(map(bucket.__getitem__, every), np.int64, len(every)), return_counts=True)
        owner = found // BUCKETS
        length = np.sqrt(np.bincount(owner, counts.astype(float) ** 2, minlength=len(texts)))
        dense = np.concatenate([np.array([structure(t, w) for t, w in zip(texts, words)]).reshape(-1, STRUCTURE), extra], axis=1)
        # Every text has its structure's numbers, so none is without an entry.
        order = np.argsort(np.concatenate([owner, np.repeat(np.arange(len(texts)), dense.shape[1])]), kind="stable")
        places = np.concatenate([found % BUCKETS, BUCKETS + np.tile(np.arange(dense.shape[1]), len(texts))])[order]
        values = np.concatenate([counts / length[owner], dense.ravel()])[order]
        starts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)) + dense.shape[1])])
        return Features(places, values, starts)

    def pick(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.diff(self.starts)[rows]
        starts = np.cumsum(lengths) - lengths
        inside = np.repeat(self.starts[rows] - starts, lengths) + np.arange(lengths.sum())
        return self.places[inside], self.values[inside], starts


class Machine:
    """A factorisation machine; its parameters are the bias, and one row of weight and factors for each place."""

    def __init__(self, bias: float, rows: np.ndarray, mean: np.ndarray, spread: np.ndarray):
        self.bias, self.rows, self.mean, self.spread = bias, rows, mean, spread

    def scaled(self, places: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Structure numbers in units of their spread, within bounds that one odd text cannot pass."""
        dense = places >= BUCKETS
        at = places[dense] - BUCKETS
        values = values.copy()
        values[dense] = np.clip((values[dense] - self.mean[at]) / self.spread[at], -4, 4) / 2
        return values

    def sums(self, places: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores on the log-odds scale, each entry's products, and their sums by text."""
        products = self.rows[places] * values[:, None]
        summed = np.add.reduceat(products, starts, axis=0)
        squares = np.add.reduceat(products[:, 1:] ** 2, starts, axis=0)
        return self.bias + summed[:, 0] + 0.5 * (summed[:, 1:] ** 2 - squares).sum(axis=1), products, summed

    def score(self, features: Features) -> np.ndarray:
        logit = self.sums(features.places, self.scaled(features.places, features.values), features.starts[:-1])[0]
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def train(features: Features, labels: np.ndarray) -> Machine:
    """Logistic loss, reduced by Adam steps over small batches in a fixed random order."""
    rng = np.random.default_rng(7)
    dense = features.values[features.places >= BUCKETS].reshape(len(labels), -1)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    rows = np.concatenate([np.zeros((BUCKETS + dense.shape[1], 1)), rng.normal(0, 0.05, (BUCKETS + dense.shape[1], FACTORS))], axis=1)
    machine = Machine(float(np.log(share / (1 - share))), rows, dense.mean(axis=0), dense.std(axis=0) + 1e-6)
    features = Features(features.places, machine.scaled(features.places, features.values), features.starts)
    first, second = np.zeros_like(rows), np.zeros_like(rows)
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for low in range(0, len(order), BATCH):
            batch = order[low:low + BATCH]
            places, values, starts = features.pick(batch)
            logit, products, summed = machine.sums(places, values, starts)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[batch]) / len(batch)
            lengths = np.diff([*starts, len(places)])
            slope = np.repeat(summed, lengths, axis=0) - products
            slope[:, 0] = 1
            slope *= (np.repeat(error, lengths) * values)[:, None]
            gradient = np.stack([np.bincount(places, column, minlength=len(rows)) for column in slope.T], axis=1) + SHRINK * machine.rows
            step += 1
            first = 0.9 * first + 0.1 * gradient
            second = 0.999 * second + 0.001 * gradient ** 2
            machine.rows -= RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
            machine.bias -= RATE * float(error.sum())
    return machine


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Every fifth document by checksum of its id is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def described(docs: DataFrame, beside: Sequence[str]) -> list[Column]:
    """The text as bytes, and the columns beside it on a log scale; a NULL there counts as 0."""
    logs = [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))) for c in beside]
    return [F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"), F.array(*logs).cast("array<double>").alias("beside")]


def features_of(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Features]]:
    """The rows of a batch in slices of about `PORTION` bytes of text, with their features."""
    start = size = 0
    for i, text in enumerate(batch.column("text")):
        size += len(text.as_buffer())
        if size >= PORTION or i == batch.num_rows - 1:
            part = batch.slice(start, i + 1 - start)
            extra = np.array(part.column("beside").to_pylist(), dtype=float).reshape(part.num_rows, -1)
            yield part, Features.of(part.column("text").to_pylist(), extra)
            start, size = i + 1, 0


def fit(docs: DataFrame, labels: DataFrame, beside: Sequence[str] = (), sample: int = SAMPLE) -> Machine | None:
    """The machine fitted on the labelled documents that are not held out; None without any."""
    known = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
                   .groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, features in features_of(batch):
                cut = lambda values: [values[a:b].tobytes() for a, b in zip(features.starts, features.starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("label"), pa.array(cut(features.places.astype(np.int32)), pa.binary()),
                     pa.array(cut(features.values), pa.binary())], names=["doc_id", "label", "places", "values"])

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filled = [batch for batch in batches if len(batch)]
        if filled:
            rows = pd.concat(filled).sort_values("doc_id")
            places, values = np.frombuffer(b"".join(rows["places"]), np.int32), np.frombuffer(b"".join(rows["values"]))
            starts = np.concatenate([[0], np.cumsum(rows["places"].str.len() // 4)])
            m = train(Features(places, values, starts), rows["label"].to_numpy())
            yield pd.DataFrame({"bias": [m.bias], "rows": [m.rows.tobytes()], "mean": [m.mean.tobytes()], "spread": [m.spread.tobytes()]})

    # One row for each labelled id, whatever the documents repeat, keeps the sample within its bound.
    chosen = (docs.select("doc_id", *described(docs, beside)).join(F.broadcast(known), "doc_id")
                  .groupBy("doc_id").agg(F.min(F.struct("text", "beside", "label")).alias("row")).select("doc_id", "row.*"))
    gathered = chosen.mapInArrow(describe, "doc_id long, label double, places binary, values binary").repartition(1)
    fitted = gathered.mapInPandas(learn, "bias double, rows binary, mean binary, spread binary").collect()
    if not fitted:
        return None
    read = lambda column: np.frombuffer(fitted[0][column])
    return Machine(fitted[0]["bias"], read("rows").reshape(-1, 1 + FACTORS), read("mean"), read("spread"))


def score(docs: DataFrame, machine: Machine | None, beside: Sequence[str] = ()) -> DataFrame:
    """doc_id, held_out and score of every document."""
    wanted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), *described(docs, beside))
    if machine is None:
        return wanted.select("doc_id", "held_out", F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, features in features_of(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(shared.value.score(features))], names=["doc_id", "held_out", "score"])

    return wanted.mapInArrow(run, "doc_id long, held_out boolean, score double")


def classify(docs: DataFrame, labels: DataFrame, beside: Sequence[str] = (), threshold: float = THRESHOLD) -> DataFrame:
    """Fits on the labelled documents and scores all; `predicted` is 1 from `threshold` on."""
    scored = score(docs, fit(docs, labels, beside), beside)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    return classify(docs, read_table(spark, data_dir, "labels"), beside=("n_chars",))
