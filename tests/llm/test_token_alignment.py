"""Token alignment against a plain search over the libraries' own tokens."""

from __future__ import annotations

import hashlib
import json
import os
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest

from panelspark.llm import token_alignment
from panelspark.llm.token_counts import byte_letters

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links"]
# Made-up texts: white space of all kinds, special strings, scripts without spaces, marks that a tokenizer may change.
ODD_TEXTS = [None, "", " ", "   ", "a<|endoftext|>b <s> </s> <0x41>", "\x1c\x1d a\x85b   c", "a" * 3000, "  \n\n  x  \t", "é́ १२३ ½ ﬁ",
             "😀😀👩‍👩‍👧 河边小城以磨坊闻名", "don't DON'T we'll", "x \n y\n \nz ", "one two  three\n\nfour ", " lead", "trail ", "a▁b c", "b　c\xa0d",
             "one two", "one two", "\x00 \x01"]


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def plain_alignment(texts: list, folder: str) -> list[tuple]:
    """The expected columns of each text, from whole texts and byte offsets."""
    import sentencepiece
    import tokenizers

    path = os.path.join(folder, "byte_bpe_50k.json")
    a_model = tokenizers.Tokenizer.from_file(path)
    a_model.encode_special_tokens = True
    letters = {c: b for b, c in byte_letters().items()}
    a_bytes = {i: bytes(letters[c] for c in t) for t, i in json.load(open(path))["model"]["vocab"].items() if set(t) <= set(letters)}
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    piece = lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        whole = (" " + text).encode() if text else b""
        if b"".join(a_bytes[i] for i in a) != whole or b"".join(map(piece, b)) != whole:
            a, b = [], []
        ends = []
        for ids, read in ((a, a_bytes.get), (b, piece)):
            at, mine = 0, {}
            for i in ids:
                at += len(read(i))
                mine[at] = i
            ends.append(mine)
        common = sorted(ends[0].keys() & ends[1].keys())
        groups = {high: [[], []] for high in common}
        for side, mine in enumerate(ends):
            for at, i in mine.items():
                groups[common[bisect_left(common, at)]][side].append(i)
        groups = list(groups.values())
        found.append((a, b, groups, [(ends[0][e], ends[1][e]) for e in common]))
    counts = Counter(link for *_, links in found for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    digest = lambda groups: hashlib.sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups).encode()).hexdigest()
    return [(len(a), len(b), len(groups), len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links),
             digest(groups) if groups else "", sum(len(x) * len(y) for x, y in groups)) for a, b, groups, links in found]


def test_alignment_matches_a_plain_search(spark, odd_docs, folder, tmp_path):
    texts = ODD_TEXTS + [r["text"] for r in odd_docs.collect()]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(2)
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    result = token_alignment.align_documents(spark, str(tmp_path), folder)
    assert result.columns == ["doc_id", *COLUMNS]
    got = {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in result.collect()}
    assert got == dict(enumerate(plain_alignment(texts, folder)))


def test_forgotten_words_are_aligned_again(folder, monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 5)
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        table = token_alignment.WordTable(token_alignment.ByteLevel(a.read()), token_alignment.Pieces(b.read()))
    texts = [t or "" for t in ODD_TEXTS]
    rows = [table.rows([i], [t]).to_pylist()[0] for i, t in enumerate(texts)]
    want = plain_alignment(texts, folder)
    assert [(r["n_a"], r["n_b"], r["n_groups"], len(r["links"]), r["groups_sha256"]) for r in rows] == [(*w[:4], w[6]) for w in want]


def test_alignment_of_an_empty_table(spark, no_docs, folder, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert token_alignment.align_documents(spark, str(tmp_path), folder).count() == 0


def test_incidence_products_match_dense_ones(monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK", 7)
    rng = np.random.default_rng(3)
    for _ in range(20):
        total = int(rng.integers(1, 60))
        cuts = [np.diff([0, *sorted({*rng.integers(1, total + 1, size=8).tolist(), total})]) for _ in range(2)]
        dense = [np.repeat(np.eye(len(c), dtype=int), c, axis=1) for c in cuts]
        aligned = token_alignment.align_tokens(*cuts)
        product = np.zeros((len(cuts[0]), len(cuts[1])), dtype=int)
        product[aligned.overlaps[0], aligned.overlaps[1]] = aligned.overlaps[2]
        assert (product == dense[0] @ dense[1].T).all()
        pairs = {(i, j) for i, a in enumerate(aligned.groups_a.columns) for j, b in enumerate(aligned.groups_b.columns) if a == b}
        assert set(zip(*(x.tolist() for x in aligned.group_links()))) == pairs and aligned.group_link_counts().sum() == len(pairs)
