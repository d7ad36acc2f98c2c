"""Formatting reply trees as training conversations.

Messages form trees: each replies to a parent, and a message can have several
replies. Self-joins that double their reach (a message's parent, then the
parent's parent, then four up, ...) give every message its depth and the total
score of its path in few rounds, however deep the tree. Leaves are ranked by
the mean score of their path; the same jump tables then walk the chosen leaves
back to their roots, and each path becomes one conversation.

Template: every turn is `<turn>role`, a line break, the text, a line break and
`</turn>`. A turn mark inside a text gets a backslash in front (one more if it
has some already), which `unescape` takes away again. The loss mask is a list
of stretches that cover exactly the assistant's texts.

NULL roles and texts count as empty. Turns are ordered by number, then role
and text; turns without a number come last. Repeated turns all stay. Empty
input gives an empty result. Messages that answer each other in a circle have
no root and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.sources.files import stored

START, END = "<turn>", "\n</turn>\n"
LEARNED = "assistant"
_TURN = "struct<role:string,text:string>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\*</?turn>)", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\*</?turn>)", "$1")


def escape_role(role: Column) -> Column:
    """A role stands on one line."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def reply_chains(turns: DataFrame) -> DataFrame:
    """Numbered turns as trees in which every turn answers the one before it."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    node = F.row_number().over(order)
    return turns.select(F.col("conv_id").alias("tree"), node.alias("node"), "role", "text") \
                .withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))


def jump_tables(links: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Jumps of 1, 2, 4, ... replies up, and every message's path to its root.

    A jump table holds only the messages that have an ancestor that far up, with
    the scores on the way. A path is complete once it reaches a root, so the long
    paths of a few deep trees cost nothing for the messages of shallow ones.
    """
    columns = ["tree", "node", "up", "total", "steps"]
    first = stored(links.select("tree", "node", F.col("parent").alias("up"), F.col("score").alias("total"),
                                F.lit(1).alias("steps")))
    deepest = first.count()
    open_, complete, jumps = first.where("up is not null"), first.where("up is null"), []
    while 1 << len(jumps) <= deepest and open_.limit(1).count():
        jumps.append(open_)
        low, high = open_.alias("low"), open_.union(complete).alias("high")
        met = F.col("low.tree").eqNullSafe(F.col("high.tree")) & (F.col("low.up") == F.col("high.node"))
        longer = stored(low.join(high, met, "left").select(
            "low.tree", "low.node", F.col("high.up").alias("up"),
            (F.col("low.total") + F.coalesce("high.total", F.lit(0.0))).alias("total"),
            (F.col("low.steps") + F.coalesce("high.steps", F.lit(0))).alias("steps")))
        complete = complete.union(longer.where("up is null").select(*columns))
        open_ = longer.where("up is not null")
    return jumps, complete


def best_paths(links: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, leaf, node, back): the messages of the `branches` best paths of each tree, `back` steps from the leaf."""
    jumps, complete = jump_tables(links)
    parents = links.where("parent is not null").select("tree", F.col("parent").alias("node")).distinct()
    same = lambda a, b, up: F.col(f"{a}.tree").eqNullSafe(F.col(f"{b}.tree")) & (F.col(f"{a}.node") == F.col(f"{b}.{up}"))
    leaves = complete.alias("a").join(parents.alias("b"), same("a", "b", "node"), "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy((F.col("total") / F.col("steps")).desc(), "node"))
    paths = leaves.withColumn("rank", rank).where(F.col("rank") <= branches).select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("back"))
    for k, jump in enumerate(jumps):
        paths = stored(paths)
        higher = (paths.alias("a").join(jump.alias("b"), same("a", "b", "node"))
                       .select("a.tree", "a.leaf", F.col("b.up").alias("node"), (F.col("a.back") + (1 << k)).alias("back")))
        paths = paths.union(higher)
    return paths


def write_turns(turns: Column) -> Column:
    """The conversation as one string."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(START), escape_role(t["role"]), F.lit("\n"), escape(t["text"]), F.lit(END))), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as (role, text)."""
    pieces = F.filter(F.split(formatted, "\n</turn>\n", -1), lambda p: p != "")
    head = lambda p: F.substring_index(p, "\n", 1)
    return F.transform(pieces, lambda p: F.struct(
        unescape_role(F.substring(head(p), F.lit(len(START) + 1), F.length(p))).alias("role"),
        unescape(F.substring(p, F.length(head(p)) + 2, F.length(p))).alias("text"))).cast(f"array<{_TURN}>")


def loss_mask(turns: Column) -> Column:
    """Stretches (start, length) of the formatted conversation that hold the assistant's texts."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("mask"))

    def add(acc: Column, turn: Column) -> Column:
        start = acc["at"] + len(START) + F.length(escape_role(turn["role"])) + 1
        size = F.length(escape(turn["text"]))
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size + len(END)).alias("at"),
                        F.when(turn["role"] == LEARNED, F.concat(acc["mask"], span)).otherwise(acc["mask"]).alias("mask"))

    return F.aggregate(turns, begin, add, lambda acc: acc["mask"])


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """tree, leaf, `formatted` and `mask` for the best paths of (tree, node, parent, score, role, text)."""
    paths = best_paths(stored(messages.select("tree", "node", "parent", "score")), branches)
    texts = messages.select("tree", "node", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    met = F.col("p.tree").eqNullSafe(F.col("m.tree")) & (F.col("p.node") == F.col("m.node"))
    turns = (paths.alias("p").join(texts.alias("m"), met)
                  .groupBy("p.tree", "leaf").agg(F.collect_list(F.struct(-F.col("back"), "role", "text")).alias("t")))
    ordered = turns.select("tree", "leaf", F.transform(F.sort_array("t"), lambda t: F.struct(
        t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    return ordered.select("tree", "leaf", write_turns(F.col("turns")).alias("formatted"), loss_mask(F.col("turns")).alias("mask"))


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Formats every conversation and reads the output back: turns, checksums and what the loss covers."""
    made = format_trees(stored(reply_chains(conversations)))
    back = made.select("tree", "formatted", "mask", read_turns(F.col("formatted")).alias("turns"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("mask", lambda m: unescape(
        F.substring(F.col("formatted"), m["start"] + 1, m["length"]))), "")
    return back.withColumn("learned", learned).select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(whole, "UTF-8"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.encode("learned", "UTF-8"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
