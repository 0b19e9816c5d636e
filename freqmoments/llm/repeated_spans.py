"""Removing long byte strings that occur more than once in a corpus, found by suffix arrays.

A string of SPAN bytes always holds the GRAM-byte string with the smallest hash in it, its
anchor, and every copy has the same anchor. The context of an anchor is all the text that
such strings can reach. Anchors that occur only once are of no interest and are dropped first. A context that
stands at two places is repeated as a whole. What is left to find are strings that different contexts of one
anchor share. Each of these contexts is sorted at one place only, however often it occurs: the stretches around such
places are joined by families of anchors, and a string that occurs twice has a neighbour among the sorted suffixes with the
same first SPAN bytes. What is found goes to all places of the context.

The anchors whose first context is in the same text are a family, because most of their
stretches overlap. A large family is taken apart by anchor. If one anchor still has too many contexts, they are
cut into blocks, and every pair of blocks is sorted by itself, so
that memory stays bounded and no repeat is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqmoments.llm.arrow_text import gram_hashes, slices, span_hashes, utf8
from freqmoments.llm.key_filter import key_filter, passes, with_possible_keys
from freqmoments.llm.suffix_array import shares_with_neighbour, suffix_array
from freqmoments.sources.store import cut_lineage

SPAN = 200
GRAM = 100
PIECE = 1 << 17
BLOCK = 1 << 20
RESULT = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the anchors of all SPAN-byte strings within the texts, in order, and their hashes."""
    windows = np.zeros(len(data) + 1, np.int32)  # 1 where a string of SPAN bytes fits into its text
    long = np.flatnonzero(np.diff(offsets) >= SPAN)
    if not len(long):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    windows[offsets[long]] += 1
    windows[offsets[long + 1] - SPAN + 1] -= 1
    fits = np.flatnonzero(np.cumsum(windows[:-1]))
    grams = gram_hashes(data, GRAM)
    low = np.uint64((1 << 28) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)  # of equal grams the first counts
    reach, width = 1, SPAN - GRAM + 1
    while reach < width:  # minima over ever wider windows
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    found = np.zeros(len(data), bool)
    found[(least[fits] & low).astype(np.int64)] = True
    at = np.flatnonzero(found)
    return at, grams[at]


def _node(text: str | None) -> int:
    return int.from_bytes(hashlib.blake2b((text or "").encode(), digest_size=8).digest(), "little", signed=True)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every anchor's place, with hashes of its gram and of its context: all that strings with this anchor can hold.

    last is where the last such string starts, counted from the anchor.
    """
    for batch in (part for whole in batches for part in slices(whole)):
        data, offsets = utf8(batch.column("text"))
        at, grams = anchors(data, offsets)
        text = np.searchsorted(offsets, at, side="right") - 1
        low, high = np.maximum(at + GRAM - SPAN, offsets[text]), np.minimum(at + SPAN, offsets[text + 1])
        context = span_hashes(data, low, high) ^ (at - low).astype(np.uint64)
        nodes = np.array([_node(t) for t in batch.column("text").to_pylist()], np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(grams.view(np.int64)), pa.array(context.view(np.int64)),
             pa.array(nodes[text]), pa.array((at - offsets[text]).astype(np.int32)), pa.array((high - SPAN - at).astype(np.int32))],
            names=["gram", "context", "node", "at", "last"])


def _wanted(batches: Iterator[pa.RecordBatch], marked: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The texts that may be in the filter, as bytes."""
    for batch in (part for whole in batches for part in slices(whole)):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        nodes = np.array([_node(t) for t in texts], np.int64)
        hit = np.flatnonzero(passes(marked, nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[hit]), pa.array([texts[i].encode() for i in hit], pa.binary())],
                                         names=["node", "bytes"])


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        yield pa.RecordBatch.from_arrays([pa.array([_node(t) for t in batch.column("text").to_pylist()], pa.int64())], names=["node"])


def _scan(batches: Iterator[pa.RecordBatch], marked: np.ndarray, wanted: bool) -> Iterator[pa.RecordBatch]:
    """The texts that may hold repeats, or with wanted=False those that hold none, as bytes."""
    for batch in (part for whole in batches for part in slices(whole)):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        nodes = np.array([_node(t) for t in texts], np.int64)
        hit = np.flatnonzero(passes(marked, nodes) == wanted)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(hit)), pa.array(nodes[hit]),
                                          pa.array([texts[i].encode() for i in hit], pa.binary())], names=["doc_id", "node", "bytes"])


def _stretches(rows: pd.DataFrame) -> pd.DataFrame:
    """The stretches around a text's chosen anchors by family, in pieces that overlap by SPAN - 1 bytes."""
    out = []
    for node, text, families, blocks, places in rows[["node", "bytes", "families", "blocks", "places"]].itertuples(index=False):
        order = np.lexsort((places, families))
        families, blocks, places = families[order], blocks[order], places[order]
        begins, ends = np.maximum(places + GRAM - SPAN, 0), np.minimum(places + SPAN, len(text))
        new = np.flatnonzero(np.append(True, (begins[1:] > ends[:-1]) | (families[1:] != families[:-1])))
        for i, a, b in zip(new, begins[new], ends[np.append(new[1:], len(ends)) - 1]):
            for start in range(a, max(b - SPAN + 1, a + 1), PIECE - SPAN + 1):
                n = int(blocks[i])
                own = hash((node, int(start))) % n
                for other in range(n):
                    if other != own or n == 1:
                        out.append((families[i], min(own, other), max(own, other), node, start, text[start:min(start + PIECE, b)]))
    return pd.DataFrame(out, columns=["family", "first", "second", "node", "start", "piece"])


def _repeats(bucket: pd.DataFrame) -> pd.DataFrame:
    """The runs of all families, or pairs of a family's blocks, in a bucket."""
    return pd.concat([_family_repeats(group) for _, group in bucket.groupby(["family", "first", "second"])])


def _family_repeats(group: pd.DataFrame) -> pd.DataFrame:
    """Runs (node, first, last) of places in the group's pieces where a string starts that is found twice in it."""
    pieces, starts, nodes = group["piece"].tolist(), group["start"].to_numpy(), group["node"].to_numpy()
    text = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)  # no UTF-8 text holds this byte
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes + 1) - sizes - 1
    order = suffix_array(text)
    at = np.sort(order[shares_with_neighbour(text, order, SPAN)])
    piece = np.searchsorted(begins, at, side="right") - 1
    inside = at + SPAN <= begins[piece] + sizes[piece]
    at, piece = at[inside], piece[inside]
    new = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    last = np.append(new[1:], len(at))[:len(new)] - 1
    shift = (starts - begins)[piece]
    return pd.DataFrame({"node": nodes[piece[new]], "first": (at + shift)[new], "last": (at + shift)[last]})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Final rows; texts lose the strings that start at the places of their runs."""
    for batch in (part for whole in batches for part in slices(whole, "bytes")):
        out = []
        for i, text, copies, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "bytes", "copies", "runs"))):
            n = len(text)
            spans: list[list[int]] = []
            if (copies or 1) > 1 and n >= SPAN:  # the whole text occurs elsewhere
                spans = [[0, n]]
            else:
                for first, last in sorted((r["first"], r["last"]) for r in runs or ()):
                    if spans and first <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], last + SPAN)
                    else:
                        spans.append([first, last + SPAN])
            ends = [0, *(e for _, e in spans)]
            kept = b"".join(text[a:b] for a, b in zip(ends, [*(a for a, _ in spans), n]))
            out.append((i, n, [{"start": a, "end": b} for a, b in spans], kept))
        columns = list(zip(*out)) or [()] * 4
        types = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "n_bytes", "spans", "kept"])


def _chosen(contexts: DataFrame) -> DataFrame:
    """Places to sort, (family, blocks, node, at): one of every context that may share a string with another one.

    In a family too large for one block each gram is a family of its own, so the work stays in
    proportion to the input. Tables of large families are short, as each stands for a block of text at least.
    """
    def large(family: str) -> DataFrame:
        counts = places.groupBy(family).agg(F.ceil(F.count("*") * (SPAN - GRAM) / BLOCK).cast("int").alias("n"))
        return cut_lineage(counts.where("n > 1"), "large-families")

    places = contexts.where("n > 1").select("gram", "leader", "one.node", "one.at")
    places = places.join(large("leader"), "leader", "left").select(
        "node", "at", F.when(F.col("n").isNull(), F.col("leader")).otherwise(F.xxhash64("gram")).alias("family"))
    places = cut_lineage(places, "chosen")
    return places.join(large("family"), "family", "left").select("family", F.coalesce("n", F.lit(1)).alias("blocks"), "node", "at")


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_bytes, spans, kept.

    Removed is each byte of the UTF-8 text that lies in a string of SPAN bytes which
    also starts anywhere else, in the same text or another. Overlapping copies count, and strings
    are judged on the input. spans are the runs removed (start, end in bytes, the end is not part of
    it), kept the remaining bytes end to end, which may start or end within a character. A null text
    counts as empty; repeated rows are copies of each other.
    """
    docs = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = cut_lineage(docs.mapInArrow(_anchor_rows, "gram long, context long, node long, at int, last int"), "anchors")
    recurring = cut_lineage(found.groupBy("gram").count().where("count > 1").select("gram"), "recurring")
    found = with_possible_keys(found, "gram", key_filter(recurring, recurring.count()))
    place = F.struct("node", "at")
    contexts = cut_lineage(found.groupBy("gram", "context").agg(F.min(place).alias("one"), F.max(place).alias("other"), F.min("last").alias("last")), "contexts")
    repeated = (contexts.groupBy("gram").agg(F.count("*").alias("n"), F.bool_or(F.col("one") != F.col("other")).alias("twice"),
                                             F.min("one.node").alias("leader")).where("n > 1 or twice").select("gram", "n", "leader"))
    contexts = cut_lineage(contexts.join(repeated, "gram"), "repeated-contexts")

    chosen = cut_lineage(_chosen(contexts), "places")
    n_places = chosen.count()
    by_text = chosen.groupBy("node").agg(F.collect_list(F.struct("family", "blocks", "at")).alias("p")).select(
        "node", F.col("p.family").alias("families"), F.col("p.blocks").alias("blocks"), F.col("p.at").alias("places"))
    marked = key_filter(chosen.select("node").distinct())
    texts = docs.mapInArrow(lambda batches: _wanted(batches, marked), "node long, bytes binary").groupBy("node").agg(F.max("bytes").alias("bytes"))
    pieces = (texts.join(by_text, "node").select("node", "bytes", "families", "blocks", "places")
              .mapInPandas(lambda frames: (_stretches(f.iloc[i:i + 16]) for f in frames for i in range(0, len(f), 16)),
                           "family long, first int, second int, node long, start long, piece binary"))
    # Families are small, so many share a task.
    buckets = 1 + n_places * 2 * (SPAN - GRAM) // BLOCK
    bucket = F.pmod(F.xxhash64("family", "first", "second"), F.lit(buckets))
    runs = (pieces.withColumn("bucket", bucket).repartition(buckets, "bucket").groupBy("bucket")
            .applyInPandas(_repeats, "node long, first long, last long"))
    runs = cut_lineage(runs.groupBy("node").agg(F.collect_set(F.struct("first", "last")).alias("runs")), "runs")

    # What holds for one place of a context holds for all of them.
    at = F.col("one.at")
    first = -F.least(at, F.lit(SPAN - GRAM))
    inside = F.transform("runs", lambda r: F.struct(F.greatest(r["first"] - at, first).alias("first"), F.least(r["last"] - at, "last").alias("last")))
    shared = (contexts.where("n > 1 and one = other").join(runs, F.col("one.node") == runs["node"])
              .select("gram", "context", F.filter(inside, lambda r: r["first"] <= r["last"]).alias("inside")).where("size(inside) > 0"))
    twice = contexts.where("one != other").select(
        "gram", "context", F.array(F.struct(first.cast("long").alias("first"), F.col("last").cast("long").alias("last"))).alias("inside"))
    known = shared.unionByName(twice)
    spans = (found.join(cut_lineage(known, "known"), ["gram", "context"]).select("node", "at", F.explode("inside").alias("r"))
             .groupBy("node").agg(F.collect_set(F.struct((F.col("at") + F.col("r.first")).alias("first"), (F.col("at") + F.col("r.last")).alias("last"))).alias("runs")))
    spans = cut_lineage(spans, "spans")
    copies = cut_lineage(docs.mapInArrow(_nodes, "node long").groupBy("node").agg(F.count("*").alias("copies")).where("copies > 1"), "copies")
    held = key_filter(spans.select("node").union(copies.select("node")))
    scanned = "doc_id long, node long, bytes binary"
    cut = (docs.mapInArrow(lambda batches: _scan(batches, held, True), scanned).join(copies, "node", "left").join(spans, "node", "left")
           .select("doc_id", "bytes", "copies", "runs").mapInArrow(_cut, RESULT))
    none = F.array().cast("array<struct<start: long, end: long>>")
    whole = docs.mapInArrow(lambda batches: _scan(batches, held, False), scanned)
    return cut.unionByName(whole.select("doc_id", F.length("bytes").cast("long").alias("n_bytes"), none.alias("spans"), F.col("bytes").alias("kept")))
