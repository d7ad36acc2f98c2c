"""Sharding, mixing, quality selection, decontamination and the similarity join on invented rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from invented_text import prose
from pyspark.sql import functions as F

from panelspark.llm import decontamination, jaccard_join, mixing, quality, sharding


def test_edit_map_balances_and_moves_few_slots():
    sizes = {i: 100 + i % 7 for i in range(400)}
    first = sharding.edit_map(sizes, 4)
    grown = sharding.edit_map(sizes, 5, first)
    for shard_of, n in ((first, 4), (grown, 5)):
        loads = Counter()
        for slot, shard in shard_of.items():
            loads[shard] += sizes[slot]
        assert len(loads) == n and max(loads.values()) - min(loads.values()) <= max(sizes.values())
    moved = [s for s in sizes if first[s] != grown[s]]
    # A fifth of the slots fill the new shard; evening out may move a few more between the others.
    assert len(moved) <= 90 and sum(grown[s] != 4 for s in moved) <= 5


def test_shards_hold_every_row_once(odd_docs, tmp_path):
    slot_map = sharding.build_map(odd_docs, str(tmp_path), 4)
    rows = sharding.layout(odd_docs, slot_map).collect()
    assert len(rows) == odd_docs.count()
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r["shard"]].append(r["slot"])
    assert all(sorted(v) == list(range(len(v))) for v in by_shard.values())
    placed = sharding.assign(odd_docs, slot_map)
    assert placed.columns.count("shard") == 1 and placed.count() == len(rows)
    assert {r["shard"] for r in placed.collect()} <= set(range(4))


def test_a_map_places_later_documents_and_grows_by_versions(odd_docs, spark, tmp_path):
    path = str(tmp_path)
    first = sharding.build_map(odd_docs, path, 4)
    later = spark.range(3000).selectExpr("id + 1000 doc_id", "concat('Later text ', id) text", "'s' source")
    assert first.count() == sharding.SLOTS
    before = {r["doc_id"]: r["shard"] for r in sharding.assign(later, first).collect()}
    assert len(before) == 3000 and min(Counter(before.values()).values()) > 600
    second = sharding.build_map(later, path, 5, version=2, previous=first)
    after = {r["doc_id"]: r["shard"] for r in sharding.assign(later, second).collect()}
    assert len(after) == 3000 and set(after.values()) == set(range(5))
    assert sum(before[d] != after[d] for d in after) < 900  # a fifth fills the new shard, evening out moves a few more
    # The first version stays as it was.
    again = sharding.assign(later, sharding.load_map(spark, path, 1)).collect()
    assert {r["doc_id"]: r["shard"] for r in again} == before


def test_sharding_an_empty_table(no_docs, tmp_path):
    slot_map = sharding.build_map(no_docs, str(tmp_path), 4)
    assert sharding.layout(no_docs, slot_map).count() == 0


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 500)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    size, weight = {"a": 10, "b": 1000, "c": 1000, None: 500}, {"a": 5, "b": 2, "c": 1, None: 5}
    target, full = {}, set()
    while True:  # share again what is above twice a source's size, until nothing is
        left = 1.5 * sum(size.values()) - sum(2 * size[s] for s in full)
        open_ = [s for s in size if s not in full]
        target = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if target[s] > 2 * size[s]}
        if not above:
            break
        full |= above
    assert got == pytest.approx(target | {s: 2 * size[s] for s in full})


def test_mix_meets_targets_and_repeats(odd_docs):
    rows = mixing.copies(odd_docs).select("row.doc_id", "source", "size", "source_size", "target", "copies").collect()
    assert len(rows) == odd_docs.count() and all(0 <= r["copies"] <= 2 for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r["source"]].append(r)
    for group in by_source.values():
        assert sum(r["size"] for r in group) == group[0]["source_size"]
        taken = sum(r["size"] * r["copies"] for r in group)
        assert abs(taken - group[0]["target"]) <= 2 * max(r["size"] for r in group)
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() == sum(r["copies"] for r in rows)


def test_mixing_an_empty_table(no_docs):
    assert mixing.mix(no_docs).count() == 0


def test_quality_measures_match_brute_force(odd_docs, spark):
    more = spark.createDataFrame([(100, "a b c a b c d\nx\n\nx\n \n#$ a b c"), (101, "z " * 60)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(more)
    for r in quality.rule_measures(docs).collect():
        text = r["row"]["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i:i + 3])].append(i)
        covered = {i + k for v in places.values() if len(v) > 1 for i in v for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_keeps_held_out_prose_and_drops_debris(spark):
    vocabulary, rng = prose(1, 300).split(), random.Random(1)
    text = lambda end: " ".join(rng.choice(vocabulary) + end for _ in range(200))
    good, debris = [(i, text("")) for i in range(60)], [(100 + i, text("%%%")) for i in range(20)]
    docs = spark.createDataFrame(good + debris, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(30)] + [(None, 1)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.keep_good(docs, labels).collect()}
    assert kept == {i for i, _ in good}


def test_quality_without_labels_uses_the_rules_only(odd_docs, no_docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality.keep_good(odd_docs, labels)
    assert kept.columns == odd_docs.columns and kept.where("text is null or text = ''").count() == 0 and kept.count() > 10
    assert quality.keep_good(no_docs, labels).count() == 0


def shingle_sets(text: str | None) -> set:
    """Five-word shingles, and each line (or item) of one to four words as a whole."""
    split = lambda t: [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower()) if w]
    words = split(text or "")
    short = {tuple(split(line)) for line in re.split(r"[\n\r]+", text or "")}
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} | {line for line in short if 0 < len(line) < 5}


@pytest.mark.parametrize("limit", [decontamination.SKETCH_LIMIT, 60])
def test_leaks_match_brute_force(odd_docs, spark, limit):
    """A small limit searches the items in several partitions."""
    items = [(1, prose(3, 20).title()), (2, ", ".join(prose(7, 30).split())), (3, prose(900, 30)), (4, "two words"),
             (5, None), (6, " ".join(prose(8, 30).split()[:27]) + " x y z"), (7, " ".join(prose(9, 20).split()[:10]) + " q w e r t y"),
             (1, prose(3, 20).title())]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(odd_docs, bench, limit=limit).collect()}
    want = {(d["doc_id"], i) for d in odd_docs.collect() for i, t in items
            if (s := shingle_sets(t)) and 5 * len(s & shingle_sets(d["text"])) >= 4 * len(s)}
    assert got == want and len(want) >= 3
    kept = decontamination.drop_leaks(odd_docs, bench, limit=limit)
    assert kept.columns == odd_docs.columns
    assert kept.count() == sum(d["doc_id"] not in {i for i, _ in want} for d in odd_docs.collect())


def brute_components(rows: list[tuple]) -> dict:
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}

    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    first = {}
    for (i, _), k in zip(rows, label):
        first[k] = min(first.get(k, i), i)
    return {i: first[k] for (i, _), k in zip(rows, label)}


@pytest.mark.parametrize("block", [jaccard_join.BLOCK, 3])
def test_similarity_join_matches_brute_force(spark, monkeypatch, block):
    """Short and long texts around the threshold, in one block and in many."""
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rows = []
    for n in (4, 5, 6, 8, 9, 10, 12, 14, 16, 20, 40, 80):
        words = prose(n, n).split()
        for cut in range(4):
            rows.append((len(rows), " ".join(words[cut:])))
            rows.append((len(rows), " ".join(words + prose(n + cut, cut).split())))
        if n >= 40:
            for at in range(0, n, 7):
                rows.append((len(rows), " ".join([*words[:at], "changed", *words[at + 1:]])))
    rows += [(1000, None), (1001, ""), (1002, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.join_documents(docs).collect()}
    assert got == brute_components(rows)


def test_keep_one_of_each_component(odd_docs, no_docs):
    kept = jaccard_join.keep_one(odd_docs)
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert kept.columns == odd_docs.columns and max(ids.values()) == 1
    assert not {30, 31, 36} & set(ids) and {3, 4, 5, 32, 33, 34, 35, None} <= set(ids)
    assert jaccard_join.keep_one(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    from panelspark.llm.components import components

    links = spark.range(300).select((F.col("id") + 1).alias("a"), F.col("id").alias("b")).union(
        spark.createDataFrame([(1000, 2000)], "a long, b long"))
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 2000: 1000}


def test_prefix_counts_miss_no_linked_text(spark, monkeypatch):
    """Linked texts meet the needed count over many buckets and batches; texts alone report nothing."""
    monkeypatch.setattr(jaccard_join, "BUCKET_SHINGLES", 50)
    rows = [(k, " ".join([*prose(120, k % 10).split()[k // 10:], f"end{k}"])) for k in range(40)]
    rows += [(100, prose(90, 77)), (101, "two words"), (102, "")]
    texts = spark.createDataFrame(rows, "key long, text string").repartition(5)
    sets = {k: set(jaccard_join.shingles(t).tolist()) for k, t in rows}
    shared = {r["key"]: r["shared"] for r in jaccard_join.shared_shingles(texts, sum(map(len, sets.values()))).collect()}
    for k, own in sets.items():
        partners = [o for j, o in sets.items() if j != k and own and 100 * len(own & o) >= 80 * len(own | o)]
        assert not partners or shared[k] >= jaccard_join.least_common(-(-4 * len(own) // 5))
    assert len([k for k in shared if k >= 100]) == 0
