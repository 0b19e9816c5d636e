"""Near-duplicate join on five-word shingles with MinHash banding and exact verification.

Each distinct text gets a MinHash signature, dealt out over several tries. Texts that share a
prefix in a trie are neighbours. All prefixes have one length, the longest with which a pair
at the threshold shares one in some trie with the target recall.

Texts under one prefix whose signatures agree well enough are joined into families,
and within a family every pair is compared by its exact shingle sets. Copies of a text
take part once. A very large family is cut into blocks, and every pair of blocks is
compared in a task of its own, so memory stays bounded and no link is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqmoments.llm.arrow_text import mixed, slices, span_hashes, utf8, window_hashes, word_spans
from freqmoments.llm.columns import fresh
from freqmoments.llm.components import connected_components
from freqmoments.llm.key_filter import key_filter, with_possible_keys
from freqmoments.sources.store import cut_lineage

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.995
TRIES, DEPTH = 12, 8
GROUP = 4096
BATCH_ROWS = 1024
BLOCK_SHINGLES = 1 << 19


def prefix_length(threshold: float, recall: float, tries: int = TRIES, depth: int = DEPTH) -> int:
    """The longest prefix with which a pair at the threshold meets in some trie with the target probability."""
    length = depth
    while length > 1 and 1 - (1 - threshold ** length) ** tries < recall:
        length -= 1
    return length


def _shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a batch of texts, and where each text's begin (one more at the end).

    A text of fewer than WORDS words has one shingle of all its words, an empty one none.
    """
    data, offsets = utf8(batch.column("text"))
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    n = np.diff(first)
    count = np.where(n >= WORDS, n - WORDS + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(n)), count)
    at = first[text] + np.arange(bounds[-1]) - bounds[text]
    windows = window_hashes(np.concatenate([words, np.zeros(WORDS, np.uint64)]), WORDS)
    out = windows[at]
    for i in np.flatnonzero((n > 0) & (n < WORDS)):
        out[bounds[i]] = mixed(np.array([int(np.bitwise_xor.reduce(words[first[i]:first[i + 1]] * (2 * np.arange(n[i], dtype=np.uint64) + np.uint64(1))))], np.uint64))[0]
    return out, bounds


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signature of each text: TRIES * DEPTH minima, 4 bytes each."""
    seeds = mixed(np.arange(1, TRIES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in (part for whole in batches for part in slices(whole)):
        shingles, bounds = _shingles(batch)
        some = np.flatnonzero(np.diff(bounds))
        out = np.zeros((batch.num_rows, len(seeds)), np.uint32)
        if len(some):
            for k, seed in enumerate(seeds):
                # The upper half of a product with an odd number is a fresh order of already mixed values.
                ranks = ((shingles ^ (seed >> np.uint64(7))) * seed >> np.uint64(32)).astype(np.uint32)
                out[some, k] = np.minimum.reduceat(ranks, bounds[some])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("digest"), pa.array(np.diff(bounds)),
             pa.array([row.tobytes() for row in out], pa.binary())], names=["doc_id", "digest", "n", "signature"])


def _linked(batch: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between texts of one prefix whose signatures agree on a share of `least`: a forest for each prefix, not all pairs."""
    batch = batch.sort_values("prefix")
    nodes, prefixes = batch["node"].to_numpy(), batch["prefix"].to_numpy()
    marks = np.frombuffer(b"".join(batch["signature"]), np.uint32).reshape(len(nodes), -1).astype(np.uint8)
    a, b = [], []
    for open_ in np.split(np.arange(len(nodes)), np.flatnonzero(np.diff(prefixes)) + 1):
        while len(open_) > 1:
            queue, open_ = [open_[0]], open_[1:]
            while queue and len(open_):  # takes in all that are reached from the first
                j = queue.pop()
                near = (marks[open_] == marks[j]).sum(axis=1) / marks.shape[1] >= least
                found, open_ = open_[near].tolist(), open_[~near]
                queue += found
                a += [j] * len(found)
                b += found
    return pd.DataFrame({"a": nodes[np.array(a, np.int64)], "b": nodes[np.array(b, np.int64)]})


def _families(texts: DataFrame, threshold: float, recall: float) -> DataFrame:
    """(node, root) for all texts that may have a near duplicate, which then has the same root."""
    length = prefix_length(threshold, recall)
    # Signatures of a pair at the threshold differ more than this in one of some 5,000 cases.
    least = threshold - 3.5 * math.sqrt(threshold * (1 - threshold) / (TRIES * DEPTH))
    prefixes = texts.select("node", F.explode(F.expr(f"""
        transform(sequence(0, {TRIES - 1}), t -> xxhash64(t, substring(signature, t * {4 * DEPTH} + 1, {4 * length})))""")).alias("prefix"))
    prefixes = cut_lineage(prefixes, "prefixes")
    shared = cut_lineage(prefixes.groupBy("prefix").agg(F.count("*").alias("members"), F.min("node").alias("leader"))
                         .where("members > 1"), "shared-prefixes")
    # Most prefixes and texts stand alone. They are left out before the joins, which then shuffle little at any size.
    members = cut_lineage(with_possible_keys(prefixes, "prefix", key_filter(shared.select("prefix"))).join(shared, "prefix"), "prefix-members")
    large = members.where(F.col("members") > GROUP).select(F.col("leader").alias("a"), F.col("node").alias("b"))
    small = members.where(F.col("members") <= GROUP).select("prefix", "node")
    signatures = with_possible_keys(texts.select("node", "signature"), "node", key_filter(small.select("node")))
    # Most prefixes have a few texts only, so a call takes many prefixes.
    batches = small.count() // BATCH_ROWS + 1
    small = (small.join(signatures, "node").groupBy(F.pmod("prefix", F.lit(batches)))
             .applyInPandas(lambda g: _linked(g, least), "a long, b long"))
    return connected_components(small.unionByName(large))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text, once for every pair of its family's blocks that it takes part in."""
    for batch in (part for whole in batches for part in slices(whole)):
        shingles, bounds = _shingles(batch)
        blocks, nodes = (batch.column(c).to_numpy() for c in ("blocks", "node"))
        own = (mixed(nodes.astype(np.uint64)) % blocks.astype(np.uint64)).astype(np.int64)
        row = np.repeat(np.arange(len(nodes)), blocks)
        other = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        sets = pa.array([np.unique(shingles[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
        taken = batch.select(["node", "copies", "family"]).take(pa.array(row))
        yield pa.RecordBatch.from_arrays(
            [*taken.columns, pa.array(own[row]), pa.array(np.minimum(own[row], other)),
             pa.array(np.maximum(own[row], other)), sets.take(pa.array(row))],
            names=["node", "copies", "family", "block", "first", "second", "shingles"])


def _compared(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """All exact links within a pair of blocks: per text, the smallest one it is connected to and the linked documents."""
    group = group.drop_duplicates("node")
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    order = np.argsort([len(s) for s in sets], kind="stable")
    nodes, copies, block = (group[c].to_numpy()[order] for c in ("node", "copies", "block"))
    across = group["first"].iloc[0] != group["second"].iloc[0]
    sizes = np.array([len(sets[i]) for i in order])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    ids = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    mark = np.zeros(ids.max() + 1, np.int32)
    links, root = np.zeros(len(nodes), np.int64), nodes.copy()
    for i in range(len(nodes) - 1):
        # Sets that differ more in size than the threshold allows cannot reach it.
        end = np.searchsorted(sizes, sizes[i] / threshold + 1e-9, side="right")
        if end <= i + 1:
            continue
        mark[ids[offsets[i]:offsets[i + 1]]] = 1
        both = np.add.reduceat(mark[ids[offsets[i + 1]:offsets[end]]], offsets[i + 1:end] - offsets[i + 1])
        mark[ids[offsets[i]:offsets[i + 1]]] = 0
        hit = both >= threshold * (sizes[i] + sizes[i + 1:end] - both) - 1e-9
        if across:
            hit &= block[i + 1:end] != block[i]
        found = i + 1 + np.flatnonzero(hit)
        if len(found):
            links[i] += copies[found].sum()
            links[found] += copies[i]
            joined = np.unique(root[np.append(found, i)])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
    return pd.DataFrame({"node": nodes, "root": root, "links": links})


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per input row: doc_id, class_id, n_links.

    Two documents are linked if their texts are equal or the Jaccard similarity of their
    sets of five-word shingles is `threshold` or more. class_id is the same for all
    documents that links connect, directly or not: the smallest id among the largest
    ids of each distinct text. n_links counts the documents that this one is linked to.

    A null text counts as empty. Texts of fewer than five words have one shingle.
    Rows that share an id are taken as one document; a row without an id gets the class of its text.
    """
    digest = F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))
    docs = df.select(F.col(id_col).cast("long").alias("doc_id"), digest.alias("digest"), F.col(text_col).alias("text"))
    rows = cut_lineage(docs.mapInArrow(_signatures, "doc_id long, digest binary, n long, signature binary"), "signatures")
    texts = cut_lineage(rows.groupBy("digest").agg(
        F.coalesce(F.max("doc_id"), F.xxhash64("digest")).alias("node"), F.count("*").alias("copies"),
        F.max("n").alias("n"), F.max("signature").alias("signature")), "texts")
    families = _families(texts.where("n > 0"), threshold, recall)
    families = cut_lineage(families.join(texts.drop("signature"), "node"), "families")
    blocks = families.groupBy("root").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("long").alias("blocks"))
    members = families.join(blocks, "root").select(F.col("digest").alias("d"), "node", "copies", F.col("root").alias("family"), "blocks")
    members = cut_lineage(members, "members")
    # Only texts that may be in a family are sent anywhere.
    involved = with_possible_keys(docs.select(F.coalesce("doc_id", F.xxhash64("digest")).alias("key"), "digest", "text"),
                                  "key", key_filter(members.select("node")))
    found = (involved.join(members, (F.col("digest") == F.col("d")) & (F.col("key") == F.col("node")))
             .select("node", "copies", "family", "blocks", "text")
             .mapInArrow(_blocks, "node long, copies long, family long, block long, first long, second long, shingles binary")
             .groupBy("family", "first", "second")
             .applyInPandas(lambda g: _compared(g, threshold), "node long, root long, links long"))
    found = cut_lineage(found, "links")
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    texts = (texts.select("digest", "node", "copies").join(links, "node", "left")
             .join(classes, "node", "left")
             .select("digest", F.coalesce("root", "node").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return rows.select("doc_id", "digest").join(texts, "digest").select("doc_id", "class_id", "n_links")


def drop_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of `df` without near duplicates: of each class the document that names it stays, with all its columns."""
    goes = cut_lineage(near_duplicates(df, id_col, text_col, **options).where("doc_id != class_id").select(F.col("doc_id").alias("i")).distinct(), "goes")
    key = fresh(df, "key")
    rows, bits = df.withColumn(key, F.coalesce(F.col(id_col).cast("long"), F.lit(0))), key_filter(goes)
    kept = with_possible_keys(rows, key, bits, wanted=False).unionByName(
        with_possible_keys(rows, key, bits).join(goes, F.col(id_col) == F.col("i"), "left_anti")).drop(key)
    repeated = cut_lineage(df.groupBy(F.col(id_col).alias("i")).count().where("count > 1 and i is not null"), "repeated").take(1)
    if not repeated:
        return kept
    return kept.where(F.col(id_col).isNotNull()).dropDuplicates([id_col]).unionByName(kept.where(F.col(id_col).isNull()))
