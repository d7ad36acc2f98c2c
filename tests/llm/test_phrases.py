"""Phrase mining against a plain count of every word run."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from panelspark.llm import phrases


def plain_phrases(rows: list[tuple], frequent: int, top: int) -> list[tuple]:
    counts, total = {}, Counter()
    for lang, text in rows:
        mine = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            mine.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= frequent}
        covered = {p[i:i + k] for p, n in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if 100 * n >= 80 * f[p[i:i + k]]}
        scored = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up sentences with common phrases, odd characters, NULLs and one long text."""
    rng = random.Random(4)
    words = ["the", "Old", "town", "of", "river\tbank", "é", "naïve", "\x1c", "a-b", "ÀB", "mill", "x" * 50]
    said = ["as a matter of fact", "New  York", "once upon a time", "  end", "of the"]
    sentence = lambda: " ".join(rng.choice(said if rng.random() < 0.3 else words) for _ in range(rng.randint(1, 9))) + rng.choice(".,;:!?\n\r\x0b\x0c ")
    made = [(rng.choice(["en", "en", "fr", "und", None]), "".join(sentence() for _ in range(rng.randint(0, 30)))) for _ in range(120)]
    return made + [("en", None), (None, None), ("en", ""), ("de", "..!"), ("en", "".join(sentence() for _ in range(4000)))] + made[:7]


@pytest.mark.parametrize(("sampled", "frequent", "top"), [(1, 30, 2000), (1_000_000_000, 8, 25)])
def test_phrases_match_a_plain_count(spark, rows, monkeypatch, sampled, frequent, top):
    """The second case samples nothing, so every phrase is found through the border."""
    monkeypatch.setattr(phrases, "SAMPLED", sampled)
    docs = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "doc_id long, lang string, text string, phrase string")
    got = phrases.mine(docs.repartition(3), frequent, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = plain_phrases(rows, frequent, top)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 50


def test_rare_runs_are_counted_by_hash_and_texts_exactly(spark, rows):
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string").repartition(3)
    none, every = (np.full(phrases.TABLE_BITS // 8, bits, dtype=np.uint8) for bits in (0, 255))
    assert phrases.count_runs(docs, none, None).dtypes == [("run", "bigint"), ("n", "bigint")]
    # A full table is the worst case of runs that share a bit: all are counted, and only the frequent ones stay.
    counted = phrases.summed(phrases.count_texts(docs, every), 30).collect()
    assert len(counted) > 50 and set(counted) == set(phrases.frequent_runs(docs, 30).collect())


def test_word_totals_do_not_read_the_documents_again(spark, rows, tmp_path):
    path = str(tmp_path / "docs")
    spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string").write.parquet(path)
    docs = spark.read.parquet(path)
    mined = phrases.mine(docs)
    assert mined.inputFiles() and not set(mined.inputFiles()) & set(docs.inputFiles())


def test_phrases_of_an_empty_table(no_docs):
    assert phrases.mine(no_docs).count() == 0


def test_products_beyond_64_bits(spark):
    big = 6 * 10**18
    runs = spark.createDataFrame([("en", "a", 1, big + 1), ("en", "b", 1, big), ("en", "a b", 2, big - 1), ("en", "b b", 2, 7)],
                                 "lang string, phrase string, words int, n long")
    got = {r["phrase"]: r["score"] for r in phrases.score_phrases(runs).collect()}
    assert got == {"a b": 2_000_000 * (big - 1) // (2 * big + 1), "b b": 0}


def test_words_are_numbered_without_a_python_object_each():
    # Made-up texts with odd white space, an empty one and a control character inside a word.
    names, numbers = phrases.numbered_words([b"\tA  b,a\x1cb\t", b"", b"B a."])
    assert [names[i].as_py() for i in numbers.tolist()] == [b"\xff", b"a", b"b", b"\xff", b"a\x1cb", b"\xff", b"\xff", b"b", b"a", b"\xff", b"\xff"]
    runs = phrases.Runs("en", [b"One two  three"])
    assert runs.texts(np.array([1, 2]), 2).to_pylist() == ["one two", "two three"] and runs.texts(np.array([3]), 1).to_pylist() == ["three"]
