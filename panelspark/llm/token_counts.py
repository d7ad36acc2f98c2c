"""Counting byte-pair-encoding tokens without producing them.

A text is cut into chunks by the vocabulary's split pattern, and each chunk
into bytes. Neighbouring pairs wait in a heap by merge rank; the lowest is
popped, its two symbols in a linked list become one, and the pairs around it
are queued again. Every merge removes one symbol, so the count is the number
of bytes less the number of merges, and no token ids are ever built.

A special token inside a text counts as one token. NULL and empty texts have
no tokens. Chunks repeat a lot, so each Python worker remembers their counts
in a bounded table.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text import read_table

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CROWDED = regex.compile(r"\s \s|  | $")
REMEMBERED = 1_000_000


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in plain)}


class Counter:
    """Counts tokens under a byte-level vocabulary, given as the JSON text of its tokenizer file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        number: dict[str, int] = {c: b for b, c in byte_letters().items()}
        self.ranks: dict[int, int] = {}  # pair of symbols -> rank, and with it the symbol they make
        self.made: list[int] = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[number[left] << 32 | number[right]] = rank
            self.made.append(number.setdefault(left + right, len(number)))
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.chunks: dict[str, int] = {}
        self.words: dict[str, int] = {}

    def merged(self, chunk: str) -> int:
        """Tokens of one chunk: its bytes less the merges made."""
        symbols = list(chunk.encode("utf-8", "surrogatepass"))
        count = size = len(symbols)
        rank_of, made = self.ranks.get, self.made
        heap = [r << 32 | i for i in range(size - 1) if (r := rank_of(symbols[i] << 32 | symbols[i + 1])) is not None]
        if not heap:
            return count
        heapq.heapify(heap)
        left, right = list(range(-1, size - 1)), list(range(1, size + 1))
        while heap:
            entry = heapq.heappop(heap)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = right[i]
            if symbols[i] < 0 or j >= size or rank_of(symbols[i] << 32 | symbols[j]) != rank:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = made[rank], -1
            after = right[i] = right[j]
            count -= 1
            if after < size:
                left[after] = i
                if (r := rank_of(symbols[i] << 32 | symbols[after])) is not None:
                    heapq.heappush(heap, r << 32 | i)
            before = left[i]
            if before >= 0 and (r := rank_of(symbols[before] << 32 | symbols[i])) is not None:
                heapq.heappush(heap, r << 32 | before)
        return count

    def remember(self, table: dict[str, int], key: str, count: int) -> int:
        if len(table) >= REMEMBERED:
            table.clear()
        if len(key) < 100:
            table[key] = count
        return count

    def by_chunk(self, text: str) -> int:
        known = self.chunks.get
        return sum(n if (n := known(c)) is not None else self.remember(self.chunks, c, self.merged(c))
                   for c in SPLIT.findall(text))

    def count(self, text: str | None) -> int:
        """A lone space always begins a chunk, so texts are looked up word by word where spaces stand alone."""
        if not text:
            return 0
        parts = self.special.split(text) if self.special else [text]
        total, known = len(parts) - 1, self.words.get
        for part in parts:
            if CROWDED.search(part):
                total += self.by_chunk(part)
                continue
            first, *words = part.split(" ")
            total += self.by_chunk(first)
            for word in words:
                n = known(word)
                total += n if n is not None else self.remember(self.words, word, self.by_chunk(" " + word))
        return total


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit for every text; `vocabulary` as for `Counter`."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = Counter(shared.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                "n_tokens": [counter.count(t) for t in batch["text"]]})

    sized = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        F.coalesce("text", F.lit("")).alias("text"))
    counted = sized.mapInPandas(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def count_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document under the 50k byte-level vocabulary in `tokenizer_dir` (default TOKENIZER_DIR)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return count_tokens(read_table(spark, data_dir, "documents"), file.read())
