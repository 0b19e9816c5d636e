"""Scoring documents by cross-entropy difference between two matched n-gram models.

A target model, counted over documents of the wanted kind, and a background model, counted over all,
share one vocabulary: every word of either. Both mix pair and word frequencies in the same way, and the
background's counts are scaled to as many words as the target has, so that smoothing weighs
alike in both. A document's score is the mean over its words of the target's loss less the
background's, so a low score means that it reads like the target.

Texts are taken in chunks of some megabytes. A chunk asks once for every distinct word and word
pair in it, however often they occur there. The questions are dealt out by ranges of a 64-bit hash; each range
is counted over the whole corpus in one task, which answers every chunk with the counts. Even the
most frequent word is thus one entry a chunk, and what is shuffled is far less than a row per word.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqmoments.llm.arrow_text import mixed, slices, span_hashes, utf8, word_spans
from freqmoments.sources.store import cut_lineage

SMOOTHING = 20.0
CHUNK_BYTES = 1 << 22
RANGE_BYTES = 1 << 22  # text per range of hashes; its words and pairs fit easily into a task
KEY_BYTES = 5  # within a range of a million keys, one in a million shares these with another
_ONE = np.uint64(1)


def _packed(values: np.ndarray) -> bytes:
    """Small whole numbers, compressed: first the lowest byte of each, then the next."""
    return zlib.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch of texts, and how many each text has."""
    words, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in slices(batch):
        data, offsets = utf8(part.column("text"))
        starts, ends, first = word_spans(data, offsets)
        words.append(span_hashes(data, starts, ends))
        sizes.append(np.diff(first))
    return np.concatenate(words), np.concatenate(sizes)


def _keys(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Three keys for each word: its pair with the one before, itself, and the one before; and which words are the first of a text.

    Only keys of single words are odd. The first word of a text comes after the word 0.
    """
    before, first = np.concatenate([np.zeros(1, np.uint64), words])[:len(words)], np.zeros(len(words), bool)
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    before[first] = 0
    return np.concatenate([mixed(before * np.uint64(0xD6E8FEB86659FD93) + words) & ~_ONE, words | _ONE, before | _ONE]), first


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each chunk of texts: its distinct words, and the numbers of the words in their order."""
    for batch in (part for whole in batches for part in slices(whole, most=CHUNK_BYTES)):
        words, sizes = _words(batch)
        distinct, at, counts = np.unique(words, return_inverse=True, return_counts=True)
        order = np.argsort(-counts)  # frequent words get low numbers, which take less space
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        yield pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().int >> 65]), pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
             pa.array([sizes], pa.list_(pa.int64())), pa.array([distinct[order].tobytes()], pa.binary()),
             pa.array([_packed(number[at])], pa.binary())],
            names=["chunk", "doc_ids", "sizes", "words", "at"])


def _chunk_keys(sizes: list[int], words: bytes, at: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sizes of a chunk's texts, the keys of all its words, and which are the first of a text."""
    sizes = np.array(sizes, np.int64)
    return sizes, *_keys(np.frombuffer(words, np.uint64)[_unpacked(at)], sizes)


def _questions(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """For each range that a chunk has keys in, a row with these keys in order and how often all texts and the wanted ones hold them."""
    for batch in batches:
        for i in range(batch.num_rows):
            chunk, wanted, *rest = (batch.column(c)[i].as_py() for c in ("chunk", "wanted", "sizes", "words", "at"))
            sizes, keys, first = _chunk_keys(*rest)
            keys, at = np.unique(keys, return_inverse=True)
            chosen = np.isin(np.repeat(np.arange(len(sizes)), sizes), wanted or [])
            once = np.ones(len(first), bool)  # a word counts where it stands, the word 0 at the start of a text
            every = np.bincount(at, np.concatenate([once, once, first]), len(keys))
            target = np.bincount(at, np.concatenate([chosen, chosen, first & chosen]), len(keys))
            part = ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(part, prepend=-1, append=ranges))
            spans, keys = list(zip(cuts[:-1], cuts[1:])), keys.astype("<u8").view(np.uint8).reshape(-1, 8)
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk] * len(spans), pa.int64()), pa.array(part[cuts[:-1]]),
                 pa.array([keys[a:b, :KEY_BYTES].tobytes() for a, b in spans], pa.binary()),
                 *(pa.array([_packed(counts[a:b]) for a, b in spans], pa.binary()) for counts in (target, every))],
                names=["chunk", "part", "keys", "target", "background"])


def _counted(rows: pa.Table) -> pa.Table:
    """Both models' counts for all keys of one range, as each chunk asked for them, and a row with the range's totals."""
    chunks, parts, asked, *counts = (rows.column(c).to_pylist() for c in ("chunk", "part", "keys", "target", "background"))
    sizes = np.array([len(k) // KEY_BYTES for k in asked])
    keys = np.zeros((sizes.sum(), 8), np.uint8)
    keys[:, :KEY_BYTES] = np.frombuffer(b"".join(asked), np.uint8).reshape(-1, KEY_BYTES)
    keys, at = np.unique(keys.view("<u8").ravel(), return_inverse=True)
    found = np.stack([np.bincount(at, np.concatenate([_unpacked(c) for c in model]), len(keys)) for model in counts])
    words = ((keys & _ONE) == 1) & (keys != 1)
    totals = [int(n) for n in (words.sum(), *found[:, words].sum(axis=1))]
    found, ends = found.astype(np.float32), np.cumsum(sizes)
    answers = [(c, p, zlib.compress(found[:, at[end - n:end]].tobytes(), 1), 0, 0, 0) for c, p, n, end in zip(chunks, parts, sizes, ends)]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*answers, (None, None, None, *totals)), types)],
                    names=["chunk", "part", "answer", "vocabulary", "target", "background"])


def _scored(rows: pa.Table, totals: tuple[int, int], vocabulary: int) -> pa.Table:
    """The losses of all texts of a chunk from its words and the counts that it was given."""
    rows = rows.sort_by("part")
    doc_ids, *texts, answers = (rows.column(c).to_pylist() for c in ("doc_ids", "sizes", "words", "at", "answer"))
    sizes, keys, _ = _chunk_keys(*(t[0] for t in texts))
    at = np.unique(keys, return_inverse=True)[1].reshape(3, -1)
    counts = np.concatenate([np.zeros((2, 0), np.float32), *(np.frombuffer(zlib.decompress(a), np.float32).reshape(2, -1) for a in answers[1:])], axis=1)
    text, means = np.repeat(np.arange(len(sizes)), sizes), []
    for model, total in enumerate(totals):
        scale = totals[0] / max(total, 1)
        pair, seen, context = counts[model].astype(float)[at] * scale
        chance = (seen + 1) / (total * scale + vocabulary)
        loss = -np.log((pair + SMOOTHING * chance) / (context + SMOOTHING))
        means.append(np.bincount(text, loss, len(sizes)) / np.maximum(sizes, 1))
    return pa.table({"doc_id": pa.array(doc_ids[0], pa.int64()), "n_words": sizes, "target_loss": means[0], "background_loss": means[1],
                     "score": means[0] - means[1]})


def cross_entropy_difference(df: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_words, target_loss, background_loss, score.

    target: a table whose `id_col` names the rows of `df` that the wanted documents should read like. Repeated ids
    count once there, and null names none. Losses are means per word in nats, and score is target_loss -
    background_loss. That a text ends counts as something that may follow a word. A text without words, or
    null, has 0 in all columns. Without any words in the target both models know nothing, and every score is 0.
    """
    size = df.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    ranges = max(math.ceil(size / RANGE_BYTES), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    texts = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    chunks = cut_lineage(texts.mapInArrow(_chunks, "chunk long, doc_ids array<long>, sizes array<long>, words binary, at binary"), "chunks")
    # Only ids are compared with the target; texts stay in their chunks.
    wanted = (chunks.select("chunk", F.posexplode("doc_ids").alias("text", "doc_id"))
              .join(target.select(F.col(id_col).cast("long").alias("doc_id")), "doc_id", "left_semi")
              .groupBy("chunk").agg(F.collect_list("text").alias("wanted")))
    questions = (chunks.drop("doc_ids").join(cut_lineage(wanted, "wanted"), "chunk", "left")
                 .mapInArrow(lambda batches: _questions(batches, ranges), "chunk long, part long, keys binary, target binary, background binary"))
    answers = cut_lineage(questions.groupBy("part").applyInArrow(
        _counted, "chunk long, part long, answer binary, vocabulary long, target long, background long"), "answers")
    vocabulary, *totals = (n or 0 for n in answers.agg(*(F.sum(c) for c in ("vocabulary", "target", "background"))).first())
    rows = chunks.withColumn("part", F.lit(-1).cast("long")).unionByName(
        answers.where("chunk is not null").select("chunk", "part", "answer"), allowMissingColumns=True)
    return rows.groupBy("chunk").applyInArrow(lambda rows: _scored(rows, totals, vocabulary),
                                              "doc_id long, n_words long, target_loss double, background_loss double, score double")
