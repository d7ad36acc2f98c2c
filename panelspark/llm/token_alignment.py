"""Which tokens of two tokenizers cover the same bytes, over a whole corpus.

Vocabulary A is byte-level, vocabulary B made of pieces. Both cut the same bytes,
a space and the text, into tokens. A token-byte incidence matrix holds a row for
each token and a one for each byte of it; the row products A·Bᵀ then give every
pair of overlapping tokens with the number of bytes they share. Pairs that also
end together are links. Their ends cut both token lists into groups, and products
of the token-group incidence matrices give the pairs that share a group.

Neither tokenizer joins bytes across a single space between two other
characters, so texts are cut there and each distinct word is encoded and aligned
once; a worker remembers a bounded number of them (`REMEMBERED`).

Of two tokens that end together, the shorter one ends the longer one. So the
vocabularies alone bound the id pairs that can ever be linked (some 300,000 for
common ones), whatever the size of the corpus. These are numbered, counted in
Spark, and sent to the workers to score each document's links.

NULL and empty texts have no tokens, nor have texts that a tokenizer does not give
back byte for byte. Repeated rows are counted each. An empty table gives an empty
result. Other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text import read_table
from panelspark.llm.token_counts import CROWDED, byte_letters
from panelspark.sources.files import stored

REMEMBERED = 450_000
PORTION = 1_000_000  # characters of text handled at a time
BLOCK = 1_000_000    # matrix entries multiplied at a time
INNER_SPACE = regex.compile(r"(?<=\S) (?=\S)")
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_group_links long, groups_sha256 string, links array<int>"
SCORED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, n_group_links long"


class ByteLevel:
    """A byte-level vocabulary, given as the JSON text of its tokenizer file; texts get a space in front."""

    def __init__(self, file_text: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(file_text)
        self.tokenizer.encode_special_tokens = True
        letters = {c: b for b, c in byte_letters().items()}
        self.tokens = [b""] * self.tokenizer.get_vocab_size()
        for token, number in json.loads(file_text)["model"]["vocab"].items():
            self.tokens[number] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()

    def encode(self, words: list[str]) -> list[list[int]]:
        return [self.tokenizer.encode(" " + w, add_special_tokens=False).ids for w in words]


class Pieces:
    """A vocabulary of pieces with byte fallback, given as the bytes of its model file; it puts a space in front itself."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        read = lambda i, piece: bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else piece.replace("▁", " ").encode()
        self.tokens = [read(i, self.processor.id_to_piece(i)) for i in range(self.processor.vocab_size())]

    def encode(self, words: list[str]) -> list[list[int]]:
        return self.processor.encode(words, num_threads=1)


def possible_links(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All pairs of ids whose tokens can end together, as sorted numbers a << 32 | b."""
    def by_token(tokens: list[bytes]) -> dict[bytes, list[int]]:
        found: dict[bytes, list[int]] = {}
        for i, token in enumerate(tokens):
            if token:
                found.setdefault(token, []).append(i)
        return found

    ids_a, ids_b = by_token(a), by_token(b)
    pairs = [i << 32 | j for t, ids in ids_a.items() for k in range(len(t)) for j in ids_b.get(t[k:], ()) for i in ids]
    pairs += [i << 32 | j for t, ids in ids_b.items() for k in range(1, len(t)) for i in ids_a.get(t[k:], ()) for j in ids]
    return np.unique(np.array(pairs, dtype=np.int64))


def stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The whole numbers start, start + 1, ... of each stretch, one stretch after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


@dataclass(frozen=True)
class Incidence:
    """A matrix of zeros and ones in compressed rows: the ones of row r stand in columns[starts[r]:starts[r + 1]]."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @staticmethod
    def from_lengths(lengths: np.ndarray) -> Incidence:
        """Each row holds the next `length` columns, as tokens hold bytes."""
        starts = np.concatenate([[0], np.cumsum(lengths)])
        return Incidence(starts, np.arange(starts[-1]), int(starts[-1]))

    @staticmethod
    def from_columns(columns: np.ndarray, width: int) -> Incidence:
        """Each row holds one column, as tokens belong to groups."""
        return Incidence(np.arange(len(columns) + 1), columns, width)

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Incidence(starts, rows[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of every entry of the product, by Gustavson's rule.

        A row of the product is the sum of the rows of `other` that the row's ones
        name. Rows are independent, so they are taken in blocks of bounded size.
        """
        sizes, out = np.diff(other.starts), []
        cuts = np.searchsorted(self.starts, np.arange(0, self.starts[-1], BLOCK))
        for low, high in zip(cuts, [*cuts[1:], len(self.starts) - 1]):
            named = self.columns[self.starts[low]:self.starts[high]]
            rows = np.repeat(np.arange(low, high), np.diff(self.starts[low:high + 1]))
            entries = np.repeat(rows, sizes[named]) * other.width + other.columns[stretches(other.starts[named], sizes[named])]
            out.append(np.unique(entries, return_counts=True))
        if not out:
            return (np.zeros(0, dtype=np.int64),) * 3
        entries, values = (np.concatenate(parts) for parts in zip(*out))
        return entries // other.width, entries % other.width, values


@dataclass(frozen=True)
class Alignment:
    """Two token lists over the same bytes: overlaps, links, and the group of each token."""

    overlaps: tuple[np.ndarray, np.ndarray, np.ndarray]
    links: tuple[np.ndarray, np.ndarray]
    groups_a: Incidence
    groups_b: Incidence

    def group_links(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens that share a group."""
        return self.groups_a.times(self.groups_b.transposed())[:2]

    def group_link_counts(self) -> np.ndarray:
        """How many tokens of B share a group with each token of A: the same product, summed without its entries."""
        return np.bincount(self.groups_b.columns, minlength=self.groups_b.width)[self.groups_a.columns]


def align_tokens(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Aligns two lists of tokens, given by their numbers of bytes, that cover the same bytes."""
    overlaps = Incidence.from_lengths(sizes_a).times(Incidence.from_lengths(sizes_b).transposed())
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    together = ends_a[overlaps[0]] == ends_b[overlaps[1]]
    links = overlaps[0][together], overlaps[1][together]
    ends = ends_a[links[0]]
    groups = [Incidence.from_columns(np.searchsorted(ends, e), len(ends)) for e in (ends_a, ends_b)]
    return Alignment(overlaps, links, *groups)


class WordTable:
    """Aligned words by number, with their counts, links and the text of their groups."""

    def __init__(self, a: ByteLevel, b: Pieces):
        self.a, self.b, self.pairs = a, b, possible_links(a.tokens, b.tokens)
        self.sizes = [np.array([len(t) for t in v.tokens]) for v in (a, b)]
        # Each id followed by each mark that can stand after it.
        self.marked = [f"{i}{mark}" for marks, v in ((",|", a), (",;", b)) for mark in marks for i in range(len(v.tokens))]
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 5), dtype=np.int64)  # tokens of A and B, groups, pairs in a group, 1 if not given back
        self.starts, self.links = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int32)

    def add(self, words: Iterable[str]) -> None:
        new = list(dict.fromkeys(w for w in words if w not in self.number))
        if not new:
            return
        ids = [self.a.encode(new), self.b.encode(new)]
        lost = np.zeros(len(new), dtype=np.int64)
        whole = " ".join(["", *new]).encode()
        if any(b"".join([v.tokens[t] for w in v_ids for t in w]) != whole for v, v_ids in zip((self.a, self.b), ids)):
            for i, word in enumerate(new):
                if any(b"".join([v.tokens[t] for t in v_ids[i]]) != b" " + word.encode() for v, v_ids in zip((self.a, self.b), ids)):
                    ids[0][i], ids[1][i], lost[i] = [], [], 1
        flat = [np.fromiter(chain.from_iterable(v_ids), dtype=np.int64) for v_ids in ids]
        lengths = [np.array([len(w) for w in v_ids]) for v_ids in ids]
        aligned = align_tokens(*(size[f] for size, f in zip(self.sizes, flat)))
        words_a = np.repeat(np.arange(len(new)), lengths[0])
        of_word = words_a[aligned.links[0]]
        n_groups = np.bincount(of_word, minlength=len(new))
        shared = np.bincount(words_a, aligned.group_link_counts(), minlength=len(new)).astype(np.int64)
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        self.groups += self.group_texts(aligned, flat, lengths)
        self.counts = np.concatenate([self.counts, np.stack([*lengths, n_groups, shared, lost], axis=1)])
        linked = np.searchsorted(self.pairs, flat[0][aligned.links[0]] << 32 | flat[1][aligned.links[1]])
        self.links = np.concatenate([self.links, linked.astype(np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(n_groups)])

    def group_texts(self, aligned: Alignment, ids: list[np.ndarray], lengths: list[np.ndarray]) -> list[str]:
        """Each word's groups as `a1,a2|b1;a3|b2;`."""
        parts, n_a, n_b = [], len(self.a.tokens), len(self.b.tokens)
        for side, groups in enumerate((aligned.groups_a.columns, aligned.groups_b.columns)):
            last = np.append(groups[1:] != groups[:-1], [True] * bool(len(groups)))
            parts.append(ids[side] + last * (n_b if side else n_a) + side * 2 * n_a)
        order = np.argsort(np.concatenate([aligned.groups_a.columns * 2, aligned.groups_b.columns * 2 + 1]), kind="stable")
        marked = [self.marked[i] for i in np.concatenate(parts)[order].tolist()]
        ends = np.cumsum(lengths[0] + lengths[1]).tolist()
        return ["".join(marked[low:high]) for low, high in zip([0, *ends], ends)]

    def rows(self, doc_ids: list, texts: list[str]) -> pa.RecordBatch:
        """The aligned documents, in the columns of `ALIGNED`."""
        words = [(INNER_SPACE.split(t) if CROWDED.search(" " + t) else t.split(" ")) if t else [] for t in texts]
        every = [w for ws in words for w in ws]
        if self.number and len(self.number) + len(set(every)) > REMEMBERED:
            self.clear()
        self.add(every)
        places = np.fromiter(map(self.number.__getitem__, every), dtype=np.int64, count=len(every))
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        sums = np.concatenate([np.zeros((1, 5), dtype=np.int64), np.cumsum(self.counts[places], axis=0)])
        counts = sums[ends] - sums[starts]
        kept = counts[:, 4] == 0
        counts[~kept] = 0
        digests = []
        for low, high, whole in zip(starts.tolist(), ends.tolist(), kept.tolist()):
            text = "".join([self.groups[i] for i in places[low:high].tolist()]) if whole else ""
            digests.append(hashlib.sha256(text[:-1].encode()).hexdigest() if text else "")
        places = places[np.repeat(kept, ends - starts)]
        linked = self.links[stretches(self.starts[places], self.counts[places, 2])]
        offsets = np.concatenate([[0], np.cumsum(counts[:, 2])]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), *(pa.array(counts[:, i]) for i in range(4)), pa.array(digests, pa.string()),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(linked))],
            names=["doc_id", "n_a", "n_b", "n_groups", "n_group_links", "groups_sha256", "links"])


@lru_cache(maxsize=1)
def word_table(byte_level: str, pieces: bytes) -> WordTable:
    """One table per Python worker, kept from task to task."""
    return WordTable(ByteLevel(byte_level), Pieces(pieces))


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of a few documents at a time, so that memory does not follow the batch size."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= PORTION:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def align(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Every document's token counts, groups and links (places in `possible_links`), as `ALIGNED`."""
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(*shared.value)
        for ids, texts in portions(batches):
            yield table.rows(ids, texts)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, ALIGNED)


def count_links(aligned: DataFrame, size: int) -> np.ndarray:
    """How often each of the `size` possible pairs is linked; each task sends one row per pair at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, dtype=np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten(), minlength=size)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["link", "n"])

    summed = aligned.select("links").mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, dtype=np.int64)
    counts[summed.column("link").to_numpy()] = summed.column("n").to_numpy()
    return counts


def score_links(aligned: DataFrame, pairs: np.ndarray, counts: np.ndarray) -> DataFrame:
    """The documents with the sum of their links' counts, and how many links are the most frequent one of their B id."""
    most = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(most, pairs & 0xFFFFFFFF, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == most[pairs & 0xFFFFFFFF]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, best = shared.value
        for batch in batches:
            linked = batch.column("links")
            flat, offsets = linked.flatten().to_numpy(), linked.offsets.to_numpy()
            sums = [np.diff(np.concatenate([[0], np.cumsum(v[flat])])[offsets - offsets[0]]) for v in (best, count)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_a"), batch.column("n_b"), batch.column("n_groups"),
                 pa.array(np.diff(offsets).astype(np.int64)), *(pa.array(s.astype(np.int64)) for s in sums),
                 batch.column("groups_sha256"), batch.column("n_group_links")],
                names=[c.split()[0] for c in SCORED.split(", ")])

    return aligned.mapInArrow(run, SCORED)


def align_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document aligned under the 50k byte-level and the 32k piece vocabulary in `tokenizer_dir` (default TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    pairs = possible_links(ByteLevel(byte_level).tokens, Pieces(pieces).tokens)
    aligned = stored(align(read_table(spark, data_dir, "documents"), byte_level, pieces))
    return score_links(aligned, pairs, count_links(aligned, len(pairs)))
