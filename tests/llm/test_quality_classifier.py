"""The factorisation machine: its identity, and its accuracy on held-out invented documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
from invented_text import prose

from panelspark.llm import quality_classifier


def test_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(5)
    features = quality_classifier.Features.of([b"", b"One two two.\nthree!", "é ".encode() * 40], np.array([[0.0], [3.0], [4.0]]))
    width = quality_classifier.BUCKETS + quality_classifier.STRUCTURE + 1
    machine = quality_classifier.Machine(0.3, rng.normal(size=(width, 1 + quality_classifier.FACTORS)), np.full(12, 0.1), np.full(12, 2.0))
    values = machine.scaled(features.places, features.values)
    for i, got in enumerate(machine.score(features)):
        entries = range(features.starts[i], features.starts[i + 1])
        rows = [machine.rows[features.places[e]] * values[e] for e in entries]
        want = 0.3 + sum(r[0] for r in rows) + sum(a[1:] @ b[1:] for k, a in enumerate(rows) for b in rows[:k])
        assert np.isclose(got, 1 / (1 + np.exp(-want)))


def test_held_out_documents_are_told_apart(spark, tmp_path):
    # Made-up documents: prose, and the same with shouting, symbols or one word over and over.
    rng = random.Random(2)
    spoil = [str.upper, lambda t: t.replace(" ", "$$ "), lambda t: " ".join(w for w in t.split()[:9] for _ in range(12))]
    rows = []
    for i in range(900):
        text, good = prose(i, rng.randint(20, 120)), rng.random() < 0.7
        rows.append((i, text if good else rng.choice(spoil)(text), "en", "s", len(text), int(good)))
    odd = [(1000, None, None, None, None, None), (1001, "", "en", "s", 0, 0), (None, "lost id", "en", "s", 7, 1), (1002, "word " * 50_000, "en", "s", 9, None),
           (5, rows[5][1], "en", "s", 3, 1 - rows[5][5])]
    schema = "doc_id long, text string, lang string, source string, n_chars long, quality int"
    table = spark.createDataFrame(rows + odd, schema)
    table.drop("quality").write.parquet(str(tmp_path / "documents.parquet"))
    table.select("doc_id", "quality").write.parquet(str(tmp_path / "labels.parquet"))
    got = quality_classifier.classify_documents(spark, str(tmp_path)).collect()
    assert len(got) == len(rows + odd) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in got)
    assert all(r["held_out"] == (r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in got)
    label = {r[0]: r[5] for r in rows}
    checked = [r for r in got if r["held_out"] and r["doc_id"] in label and r["doc_id"] != 5]
    assert len(checked) > 100 and np.mean([r["predicted"] == label[r["doc_id"]] for r in checked]) > 0.95
    again = {(r["doc_id"], r["score"]) for r in quality_classifier.classify_documents(spark, str(tmp_path)).collect()}
    assert again == {(r["doc_id"], r["score"]) for r in got}


def test_without_labels_or_documents(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in quality_classifier.classify(odd_docs, none).collect()} == {0.5}
    assert quality_classifier.classify(no_docs, none).count() == 0
