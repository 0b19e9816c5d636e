"""Which tokens of two tokenizers cover the same text.

The bytes where tokens of both tokenizers end cut a text into groups. Tokens of a group are linked, and
how many documents hold a linked pair of ids tells which id of one vocabulary stands for which of the other.

A text is encoded in fragments. A fragment holds the tokens of a byte range with their ends, and the common ends
found so far: tokens before the first are an open prefix, those after the last an open suffix, and what lies between is closed
groups. Two neighbouring fragments combine by closing groups between the suffix of one and the prefix of the other,
and the order of combining does not matter. So the parts of a very long document are encoded in different tasks and
combined as a tree. Each tokenizer is cut where its own tokens surely end, which need not be the same place.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freqmoments.llm.arrow_text import slices
from freqmoments.sources.store import cut_lineage

PART_CHARS = 1 << 16
FAN_IN = 8
HOT_PAIRS = 1 << 18
WIDE_GROUP = 1 << 12
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A space between two letters or digits starts a token in both vocabularies. In a byte-level one so does a mark after a letter.
WORD_START = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
MARK = re.compile(r"(?<=[^\W\d_])[.,]|(?<=[^\W_]) (?=[^\W_])")


class Tokenizer:
    """Ids of a text, the bytes of every id, and where a long text may be cut."""

    cut: re.Pattern
    pieces: list[bytes]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(p) for p in self.pieces], np.int64)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of texts that each start with a space."""
        raise NotImplementedError


class ByteTokenizer(Tokenizer):
    """A byte-level BPE vocabulary from a JSON file; its special tokens are plain text."""

    cut = MARK

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {t["content"] for t in model["added_tokens"]}
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        ranks = {bytes(byte[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(t) for t in texts]


class PieceTokenizer(Tokenizer):
    """A sentence-piece vocabulary, which puts a space before each text by itself."""

    cut = WORD_START

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        self.pieces = [bytes([int(n[3:5], 16)]) if self._model.is_byte(i) else n.replace("▁", " ").encode()
                       for i, n in enumerate(names)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode([t[1:] for t in texts], num_threads=1)


@cache
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, read once by each worker."""
    return PieceTokenizer(path) if path.endswith(".model") else ByteTokenizer(path)


@dataclass
class Fragment:
    """Tokens of a byte range of a text: ids and ends for each tokenizer, and the ends known to be common."""

    ids: tuple[np.ndarray, np.ndarray]
    ends: tuple[np.ndarray, np.ndarray]
    common: np.ndarray
    exact: bool = True  # whether the tokens of both spell the text

    @classmethod
    def of(cls, ids, starts, lengths, exact: bool = True) -> Fragment:
        ids = tuple(np.asarray(i, np.int32) for i in ids)
        ends = tuple(np.cumsum(n[i]) + s for i, n, s in zip(ids, lengths, starts))
        return cls(ids, ends, np.intersect1d(*ends, assume_unique=True), exact)

    def __add__(self, after: Fragment) -> Fragment:
        closed = self.common[-1] if len(self.common) else -1
        opened = after.common[0] if len(after.common) else np.iinfo(np.int64).max
        middle = [np.concatenate([a[np.searchsorted(a, closed, "right"):], b[:np.searchsorted(b, opened)]])
                  for a, b in zip(self.ends, after.ends)]
        common = np.concatenate([self.common, np.intersect1d(*middle, assume_unique=True), after.common])
        return Fragment(*[tuple(map(np.concatenate, zip(*f))) for f in ((self.ids, after.ids), (self.ends, after.ends))],
                        common, self.exact and after.exact)

    def group_sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each tokenizer in every group of a whole text."""
        return tuple(np.diff(np.searchsorted(e, self.common, "right"), prepend=0) for e in self.ends)

    def digest(self) -> str:
        """SHA-256 of all groups as decimal ids: a1,a2|b1;a3|b2,b3."""
        na, nb = self.group_sizes()
        a, b = self.ids
        group = [np.repeat(np.arange(len(na)), n) for n in (na, nb)]
        ends = np.cumsum(na + nb)
        codes, marks = np.zeros((2, len(a) + len(b)), np.int64)
        codes[np.arange(len(a)) + (np.cumsum(nb) - nb)[group[0]]] = a
        codes[np.arange(len(b)) + np.cumsum(na)[group[1]]] = b
        marks[ends - nb - 1], marks[ends - 1] = 1, 2
        text = "".join(map(_marked().__getitem__, (codes * 3 + marks).tolist()))
        return hashlib.sha256(text[:-1].encode()).hexdigest()

    def pairs(self, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct linked pairs as a * vocabulary + b, and how many links each has."""
        na, nb = self.group_sizes()
        a, b = (i.astype(np.int64) for i in self.ids)
        start_a, start_b = np.cumsum(na) - na, np.cumsum(nb) - nb
        wide = na * nb > WIDE_GROUP
        of_a = np.repeat(np.arange(len(na)), na)
        partners = np.where(wide, 0, nb)[of_a]
        offset = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
        keys = [np.repeat(a, partners) * vocabulary + b[np.repeat(start_b[of_a], partners) + offset]]
        times = [np.ones(len(keys[0]), np.int64)]
        for g in np.flatnonzero(wide):  # such a group repeats its ids, so only distinct ones are paired
            (ua, ca), (ub, cb) = (np.unique(i[s[g]:s[g] + n[g]], return_counts=True) for i, s, n in ((a, start_a, na), (b, start_b, nb)))
            keys.append((ua[:, None] * vocabulary + ub).ravel())
            times.append((ca[:, None] * cb).ravel())
        if len(keys) == 1:
            return np.unique(keys[0], return_counts=True)
        found, where = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(found), np.int64)
        np.add.at(total, where, np.concatenate(times))
        return found, total


@cache
def _marked() -> list[str]:
    """Every id with each mark that may follow it."""
    return [f"{i}{m}" for i in range(1 << 17) for m in ",|;"]


KEYS = "doc_id long, text_no long, part long"
PART = f"{KEYS}, first string, second string, starts array<long>"
FRAGMENT = f"{KEYS}, first_ids binary, second_ids binary, first_ends binary, second_ends binary, common binary, exact boolean"
SUMMARY = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"


def _pair_type(paths: tuple[str, str]) -> type:
    """The smallest type that holds a pair of ids as one number."""
    return np.uint32 if np.prod([len(tokenizer(p).pieces) for p in paths]) <= 1 << 32 else np.int64


def _encoded(paths: tuple[str, str], texts: tuple[list[str], list[str]], starts: list[tuple[int, int]]) -> Iterator[Fragment]:
    """The fragment of each text range, given for each tokenizer with the byte where it starts."""
    tokenizers = [tokenizer(p) for p in paths]
    lengths = [t.lengths for t in tokenizers]
    for ids, own, start in zip(zip(*[t.encode(x) for t, x in zip(tokenizers, texts)]), zip(*texts), starts):
        # A lone space is an empty text.
        exact = own[0] != " " and all(b"".join(map(t.pieces.__getitem__, i)) == x.encode() for t, i, x in zip(tokenizers, ids, own))
        yield Fragment.of(ids if exact else ([], []), start, lengths, exact)


def _summary(paths: tuple[str, str], doc_id: int | None, whole: Fragment) -> tuple:
    """A row of SUMMARY; an empty text, and one that its tokens do not spell, has no tokens."""
    if not whole.exact or not len(whole.common):
        return doc_id, 0, 0, 0, 0, "", b"", b""
    pairs, times = whole.pairs(len(tokenizer(paths[1]).pieces))
    return (doc_id, *map(len, whole.ids), len(whole.common), int(times.sum()), whole.digest(),
            pairs.astype(_pair_type(paths)).tobytes(), times.astype(np.int32).tobytes())


def _batch(rows: Iterator[tuple], like: str) -> pa.RecordBatch:
    """A record batch of row tuples with the columns of a schema text."""
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}
    fields = [f.split() for f in like.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], names=[n for n, _ in fields])


def _short_texts(docs: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """Summaries of texts that are encoded at once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            texts = [f" {t}" for t in batch.column("text").to_pylist()]
            found = _encoded(paths, (texts, texts), [(0, 0)] * len(texts))
            yield _batch((_summary(paths, i, f) for i, f in zip(batch.column("doc_id").to_pylist(), found)), SUMMARY)

    return docs.mapInArrow(run, SUMMARY)


def _ranges(text: str, paths: tuple[str, str], size: int) -> Iterator[tuple]:
    """Ranges of about `size` characters, for each tokenizer cut at the next place where a token surely starts."""
    cuts = []
    for path in paths:
        found = (tokenizer(path).cut.search(text, at) for at in range(size, len(text), size))
        cuts.append([0, *[m.start() if m else len(text) for m in found], len(text)])
    starts = [0, 0]
    for part, bounds in enumerate(zip(*[zip(c, c[1:]) for c in cuts])):
        own = [text[a:b] for a, b in bounds]
        yield part, *own, list(starts)
        starts = [s + len(t.encode()) for s, t in zip(starts, own)]


def _combined(group: pd.DataFrame) -> pd.DataFrame:
    """Neighbouring fragments of one text as one."""
    group = group.sort_values("part")
    arrays = {c: [np.frombuffer(b, np.int32 if c.endswith("ids") else np.int64) for b in group[c]]
              for c in ("first_ids", "second_ids", "first_ends", "second_ends", "common")}
    whole = reduce(Fragment.__add__, (Fragment((a, b), (c, d), e, x) for a, b, c, d, e, x in zip(*arrays.values(), group["exact"])))
    return pd.DataFrame([(group["doc_id"].iloc[0], group["text_no"].iloc[0], group["part"].iloc[0] // FAN_IN, *_stored(whole))],
                        columns=[f.split()[0] for f in FRAGMENT.split(", ")])


def _stored(f: Fragment) -> tuple:
    return *[a.tobytes() for a in (*f.ids, *f.ends, f.common)], bool(f.exact)


def _long_texts(docs: DataFrame, paths: tuple[str, str], size: int) -> DataFrame:
    """Summaries of texts whose parts are encoded in different tasks and combined as a tree."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, n, text in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "text_no", "text")]):
                yield _batch(((i, n, *r) for r in _ranges(f" {text}", paths, size)), PART)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "first")):
            i, n, part, first, second, starts = (c.to_pylist() for c in batch.columns)
            yield _batch(((*k, *_stored(f)) for *k, f in zip(i, n, part, _encoded(paths, (first, second), starts))), FRAGMENT)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a, b, c, d, e = (np.frombuffer(row[k], np.int32 if k.endswith("ids") else np.int64)
                                 for k in ("first_ids", "second_ids", "first_ends", "second_ends", "common"))
                yield _batch([_summary(paths, row["doc_id"], Fragment((a, b), (c, d), e, row["exact"]))], SUMMARY)

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = docs.withColumn("text_no", F.monotonically_increasing_id()).mapInArrow(split, PART)
    fragments = cut_lineage(parts.repartition(tasks, "text_no", "part").mapInArrow(encode, FRAGMENT), "fragments")
    while fragments.where("part > 0").take(1):
        fragments = cut_lineage(fragments.groupBy("text_no", F.floor(F.col("part") / FAN_IN)).applyInPandas(_combined, FRAGMENT), "fragments")
    return fragments.mapInArrow(finish, SUMMARY)


def align_tokenizers(df: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text",
                     part_chars: int = PART_CHARS, hot_pairs: int = HOT_PAIRS) -> tuple[DataFrame, DataFrame]:
    """How the tokens of two tokenizer files cover the same text: one table of texts, one of linked id pairs.

    Every text is encoded after a space, without special tokens, by the byte-level vocabulary `first` (.json) and the sentence-piece
    vocabulary `second` (.model). Texts: doc_id; n_a and n_b, tokens; n_groups; n_links, pairs of tokens that share a group; n_best,
    links whose id pair is in as many documents as any with the same first id; count_sum, the number of documents for each link's pair,
    added up; groups_sha256. Pairs: a, b, docs, best.

    Null and empty texts, and those that their tokens do not spell byte by byte, have no tokens: zeros and an empty
    string. Rows that share an id are separate texts. Without a space between letters a long text cannot be cut and is encoded by one task.

    The most frequent pairs, `hot_pairs` at most, travel to all tasks; the others meet their counts in a shuffle.
    """
    paths = (first, second)
    docs = df.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = F.length("text")
    texts = cut_lineage(_short_texts(docs.where(size <= part_chars), paths).unionByName(
        _long_texts(docs.where(size > part_chars), paths, part_chars)).withColumn("text_no", F.monotonically_increasing_id()), "aligned-texts")
    vocabulary, packed = len(tokenizer(second).pieces), _pair_type(paths)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "pairs", 1 << 22)):
            pairs, docs = np.unique(np.frombuffer(b"".join(batch.column("pairs").to_pylist()), packed), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(docs)], names=["pair", "docs"])

    totals = texts.select("pairs").mapInArrow(held, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    a = F.floor(F.col("pair") / vocabulary)
    # No first id has more partners than the second vocabulary has ids.
    most = F.max("docs").over(Window.partitionBy(a))
    counts = cut_lineage(totals.withColumn("best", F.col("docs") == most), "pair-counts")
    ranked = counts.orderBy(F.desc("docs"), "pair").limit(hot_pairs).toArrow().sort_by("pair")
    hot, known, best = (ranked[c].to_numpy() for c in ("pair", "docs", "best"))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "pairs", 1 << 22)):
            numbers = batch.column("text_no").to_numpy()
            pairs = np.frombuffer(b"".join(batch.column("pairs").to_pylist()), packed).astype(np.int64)
            times = np.frombuffer(b"".join(batch.column("times").to_pylist()), np.int32).astype(np.int64)
            row = np.repeat(np.arange(len(numbers)), np.asarray(pc.binary_length(batch.column("pairs"))) // np.dtype(packed).itemsize)
            at = np.minimum(np.searchsorted(hot, pairs), max(len(hot) - 1, 0))
            found = hot[at] == pairs if len(hot) else np.zeros(len(pairs), bool)
            sums = [np.bincount(row[found], times[found] * w[at[found]], len(numbers)).astype(np.int64) for w in (best, known)]
            rare = np.flatnonzero(~found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([numbers, numbers[row[rare]]])), pa.array(np.concatenate([np.full(len(numbers), -1), pairs[rare]])),
                 *[pa.array(np.concatenate([s, times[rare]])) for s in sums]], names=["text_no", "pair", "n_best", "count_sum"])

    sums = cut_lineage(texts.select("text_no", "pairs", "times").mapInArrow(
        looked_up, "text_no long, pair long, n_best long, count_sum long"), "link-sums")
    rare = sums.where("pair >= 0").join(counts, "pair").select(
        "text_no", (F.col("n_best") * F.col("best").cast("long")).alias("n_best"), (F.col("count_sum") * F.col("docs")).alias("count_sum"))
    sums = (sums.where("pair < 0").drop("pair").unionByName(rare)
            .groupBy("text_no").agg(*[F.sum(c).alias(c) for c in ("n_best", "count_sum")]))
    return (texts.join(sums, "text_no").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"),
            counts.select(a.alias("a"), (F.col("pair") % vocabulary).alias("b"), "docs", "best"))
