"""Scanning texts for credentials through a trigram index.

Each rule is a regular expression. From its parse tree comes a Boolean query
of trigrams that every match must contain: all trigrams of a literal, and one
of the branches of an alternative. An inverted index lists, for each trigram
that some query asks for, the documents that hold it; intersecting the lists
leaves few documents in which a rule has to be tried. Rules without a
mandatory trigram, such as long hexadecimal runs, scan every document.

A span is (kind, start, end) in code points, the end exclusive. Spans of one
kind never overlap; those of different kinds may. A NULL or empty text has no
spans. Rows that share id and text share their index entries, so repeated rows
each get their spans.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text import let, literal_array, literal_table, lower_ascii, read_table, spans
from panelspark.sources.files import stored


@dataclass(frozen=True)
class Rule:
    """`pattern` finds candidates; those whose `group` is shorter than `least` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# The first three rules are the base set; the others name common token formats.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("hosting_token", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment_key", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("login_url", r"[a-z][a-z0-9+.-]{0,30}://[^\s:/@]+:[^\s:/@]+@"),
)
FOUND = "array<struct<start:int,rank:int,end:int,kind:string>>"
BASE_KINDS = ("assign", "access", "hex")


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives, each a set of lower-case trigrams; a match contains all of at least one set.

    An empty set among them means that nothing is mandatory.
    """
    def strings(node) -> list[str]:
        """What the nodes can match, with a line break standing for anything unknown."""
        found = [""]
        for op, arg in node:
            name = str(op)
            if name == "LITERAL":
                parts = [chr(arg).lower()]
            elif name == "SUBPATTERN":
                parts = strings(arg[3])
            elif name == "BRANCH":
                parts = [s for branch in arg[1] for s in strings(branch)]
            elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg) and len(arg) <= 6:
                parts = [chr(c).lower() for _, c in arg]
            elif name == "MAX_REPEAT" and tuple(arg[:2]) == (0, 1) and len(strings(arg[2])) == 1:
                parts = ["", *strings(arg[2])]
            elif name == "MAX_REPEAT" and arg[0] == arg[1] == 1:
                parts = strings(arg[2])
            else:
                parts = ["\n"]
            found = [a + b for a, b in product(found, parts)]
        return found

    def trigrams(text: str) -> frozenset[str]:
        return frozenset(run[i:i + 3] for run in text.split("\n") for i in range(len(run) - 2))

    sets = {trigrams(s) for s in strings(re._parser.parse(pattern))}
    return sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(key, rules): for each document with an indexed rule to try, the positions of those rules."""
    queries = [(i, q) for i, rule in enumerate(rules) if all(q := trigram_query(rule.pattern))]
    asked = sorted({t for _, q in queries for s in q for t in s})
    held = let(lower_ascii(F.col("text")), "array<string>", lambda text: F.filter(
        F.transform(literal_array("t", [(t,) for t in asked]), lambda x: x["t"]), lambda t: F.contains(text, t)))
    index = stored(docs.select("key", F.explode_outer(held).alias("trigram")).where("trigram is not null").distinct())
    sets = [(i, j, t, len(s)) for i, q in queries for j, s in enumerate(q) for t in sorted(s)]
    wanted = literal_table(docs.sparkSession, sets, "rule:int,branch:int,trigram:string,size:int")
    # Intersection of the lists: a document is in all of them if it meets as many as the set has trigrams.
    met = (index.join(F.broadcast(wanted), "trigram").groupBy("key", "rule", "branch", "size")
                .count().where("count = size"))
    return met.groupBy("key").agg(F.collect_set("rule").alias("rules"))


def rule_table(rules: tuple[Rule, ...]) -> Column:
    """The rules as an array of structs, so that one expression serves them all."""
    return literal_array("rank,kind,pattern,group,least,indexed", [
        (i, r.kind, r.pattern, r.group, r.least, all(trigram_query(r.pattern))) for i, r in enumerate(rules)])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`doc_id` and its `spans` (start, rank, end, kind), by start and then by the order of the rules."""
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    text = F.coalesce(F.col("text"), F.lit(""))
    to_try = F.filter(rule_table(rules), lambda r: ~r["indexed"] | F.array_contains("rules", r["rank"]))
    tried = (keyed.join(candidates(keyed, rules), "key", "left")
                  .withColumn("rules", F.coalesce("rules", F.array().cast("array<int>"))))
    found = F.flatten(F.transform(to_try, lambda r: F.transform(
        F.filter(spans(text, r["pattern"], r["group"]), lambda s: F.length(s["value"]) >= r["least"]),
        lambda s: F.struct(s["start"].alias("start"), r["rank"].alias("rank"), s["end"].alias("end"),
                           r["kind"].alias("kind")))))
    return tried.select("doc_id", F.sort_array(found).cast(FOUND).alias("spans"))


def listing(found: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    of_kind = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[of_kind(k).alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(listing(base), 256).alias("base_sha256"), listing(F.col("spans")).alias("spans"))
