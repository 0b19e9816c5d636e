"""The prefix trie of all conversations, with totals over every subtree.

Conversations that begin with the same turns share trie nodes, and a training run that
reuses shared prefixes saves their tokens. A node is named by the exclusive or of one 128-bit
number for each turn and its place, so prefixes get their names from a running total and a parent's
name follows from its child's.

Subtree totals are rolled up in depth bands. Every node adds its values to its ancestors within a
band of fixed height only. The tops of the bands form a smaller trie, whose totals are found the same way
and are then handed to the band above. Neither the rows that a node sends nor the number of rounds grows with the
length of a conversation, other than by its logarithm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freqmoments.operators.running import running_totals
from freqmoments.sources.store import cut_lineage

BAND = 16
VALUES = ("n_leaves", "saved")


def _name(high: str, low: str):
    return F.struct(F.col(high).alias("high"), F.col(low).alias("low"))


def _members(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """`(conv_id, depth, node, parent, chars)`: each node that each conversation passes, the root included."""
    placed = running_totals(turns.withColumn("one", F.lit(1)), ["conv_id"], ["place"], {"depth": "one"})
    digest = F.md5(F.concat_ws(":", "depth", F.length("role"), "role", "text"))
    lane = {n: F.conv(F.substring(digest, at, 15), 16, 10).cast("bigint") for n, at in (("h", 1), ("l", 17))}
    keyed = placed.select("conv_id", "depth", F.length("text").alias("chars"), *[c.alias(n) for n, c in lane.items()])
    named = running_totals(keyed, ["conv_id"], ["depth"], {"high": "h", "low": "l"}, how="bit_xor")
    parent = F.struct(F.col("high").bitwiseXOR(F.col("h")).alias("high"), F.col("low").bitwiseXOR(F.col("l")).alias("low"))
    root = F.struct(F.lit(0).cast("bigint").alias("high"), F.lit(0).cast("bigint").alias("low"))
    tops = conversations.select("conv_id", F.lit(0).cast("bigint").alias("depth"), root.alias("node"),
                                F.lit(None).cast("struct<high:bigint,low:bigint>").alias("parent"), F.lit(0).alias("chars"))
    return tops.unionByName(named.select("conv_id", "depth", _name("high", "low").alias("node"), parent.alias("parent"), "chars"))


def _subtree_totals(members: DataFrame, values: DataFrame, band: int) -> DataFrame:
    """`(node, *VALUES)`: the values of each node and all nodes below it, from `members` with conv_id, depth, node and parent."""
    upward = Window.partitionBy("conv_id", F.floor(F.col("depth") / band)).orderBy("depth").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # All conversations that pass a node came the same way.
    paths = cut_lineage(members.withColumn("path", F.collect_list("node").over(upward)).groupBy("node")
                        .agg(F.first("path").alias("path"), F.first("parent").alias("parent"), F.max("depth").alias("depth")), "paths")

    def to_ancestors(rows: DataFrame) -> DataFrame:
        return (rows.select(F.explode("path").alias("node"), *VALUES)
                .groupBy("node").agg(*[F.sum(v).alias(v) for v in VALUES]))

    within = cut_lineage(to_ancestors(paths.join(values, "node")), "band-totals")
    if not paths.where(F.col("depth") >= band).take(1):
        return within
    tops = paths.where(F.col("depth") % band == 0).select("node", F.col("parent").alias("above"))
    # The parent of a band's top in the smaller trie is the top of the band above.
    smaller = members.where(F.col("depth") % band == 0).withColumn("depth", F.floor(F.col("depth") / band))
    up = Window.partitionBy("conv_id").orderBy("depth")
    done = _subtree_totals(smaller.withColumn("parent", F.lag("node").over(up)), within.join(tops.select("node"), "node"), band)
    entering = tops.where(F.col("above").isNotNull()).join(done, "node").select("above", *VALUES)
    below = to_ancestors(entering.join(paths.select(F.col("node").alias("above"), "path"), "above"))
    return cut_lineage(within.unionByName(below).groupBy("node").agg(*[F.sum(v).alias(v) for v in VALUES]), "subtree-totals")


def _end_digests(ends: DataFrame) -> DataFrame:
    """`(node, ends_sha256)`: the digest of the ids, ascending, of the conversations that end at a node.

    Ids are hashed as they stream by in order, so a node where very many conversations end needs no memory for them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def row():
            return pa.RecordBatch.from_pylist([{"high": node[0], "low": node[1], "ends_sha256": digest.hexdigest()}])

        for batch in batches:
            for *now, conv in zip(*[batch.column(c).to_pylist() for c in ("high", "low", "conv_id")]):
                if now == node:
                    digest.update(b",%d" % conv)
                    continue
                if node is not None:
                    yield row()
                node, digest = now, hashlib.sha256(b"%d" % conv)
        if node is not None:
            yield row()

    flat = ends.select("node.high", "node.low", "conv_id").repartition("high", "low").sortWithinPartitions("high", "low", "conv_id")
    return flat.mapInArrow(run, "high long, low long, ends_sha256 string").select(_name("high", "low").alias("node"), "ends_sha256")


def conversation_trie(turns: DataFrame, conversations: DataFrame, band: int = BAND) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    `turns` has conv_id (a long), place (unique within a conversation, in its order), role and text.
    `conversations` has every conv_id once, also of those without turns. Null roles and texts count as empty.
    Turns without a conv_id belong to no conversation. No conversations give no rows.

    Columns: conv_id, the smallest id of the conversations that begin so; depth, the number of turns;
    parent_conv_id, the conv_id of the node one turn shorter; n_convs; n_children; n_leaves, the nodes
    below it, itself included, where the trie ends; saved_tokens, the characters of repeated turns in its subtree, each counted as
    often as it need not be stored again; ends_sha256, over the ids of the conversations with no further turn.
    """
    turns = turns.where("conv_id is not null").select(
        "conv_id", "place", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    members = cut_lineage(_members(turns, conversations.where("conv_id is not null")), "members")
    nodes = cut_lineage(members.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.max("chars").alias("chars")), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = cut_lineage(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "counted-nodes")
    values = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    totals = _subtree_totals(members, values, band)
    ends = _end_digests(members.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left").join(totals, "node").join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def with_shared_openings(conversations: DataFrame, every: int = 100, longest: int = 6) -> tuple[DataFrame, DataFrame]:
    """Conversations that start with the opening of a neighbour, as sampled continuations of one prompt do.

    Conversation c takes the first h turns of conversation c - c % every, or all if there are fewer, and keeps its own turns
    from number h on, where h is a checksum of c below `longest`. Turns are taken in the order of `turn`, null first;
    repeated places are ordered by role and text. Returns the turns and the list of all conversations, as `conversation_trie` takes them.
    """
    turns = conversations.where("conv_id is not null").select(
        "conv_id", F.coalesce(F.col("turn"), F.lit(-(1 << 63))).alias("turn"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")], F.lit(1).alias("one"))
    placed = cut_lineage(running_totals(turns, ["conv_id"], ["turn", "role", "text"], {"place": "one"}), "placed-turns")
    ids = placed.select("conv_id").distinct()
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % longest
    own = placed.where(F.col("place") > taken).select("conv_id", (F.col("place") + longest).alias("place"), "role", "text")
    openings = placed.where((F.col("place") < longest) & (F.col("conv_id") % every == 0)).withColumnRenamed("conv_id", "head")
    borrowed = (ids.withColumn("head", F.col("conv_id") - F.col("conv_id") % every).join(openings, "head")
                .where(F.col("place") <= taken).select("conv_id", "place", "role", "text"))
    return own.unionByName(borrowed), ids
