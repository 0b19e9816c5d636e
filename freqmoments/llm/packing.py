"""Packing tokenized documents into sequences by linear grouping.

The plan needs only how many pieces there are of each length, a table no longer than a
sequence, so it is the same work for any corpus. Long pieces are put into groups of
equal numbers by length, and each group counts as long as its longest
member. With so few sizes left, the fullest combinations are found exactly and
used as often as they can be. The real pieces then take the places of their
group, and short pieces fill what remains by best fit.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freqmoments.llm.arrow_text import slices
from freqmoments.sources.store import cut_lineage

CAPACITY = 2048
END = 0
GROUPS = 2048
SHORT = 128
CACHED_WORDS = 1_000_000

Place = tuple[int, int, int, int, int, int]  # length, first rank, how many, per sequence, first sequence, offset


def fullest(capacity: int, sizes: list[int], left: list[int]) -> Counter:
    """Group numbers of the combination that fills `capacity` best and uses the largest size left."""
    first = next(g for g in range(len(sizes)) if left[g])
    room = capacity - sizes[first]
    mask = (1 << (room + 1)) - 1
    steps, sums = [], 1  # bit s of sums: some choice adds up to s
    for g in range(first, len(sizes)):
        for _ in range(min(left[g] - (g == first), room // sizes[g])):
            steps.append((g, sums))
            grown = (sums | sums << sizes[g]) & mask
            if grown == sums:
                steps.pop()
                break
            sums = grown
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, Counter([first])
    for g, before in reversed(steps):
        if not before >> total & 1:
            chosen[g] += 1
            total -= sizes[g]
    return chosen


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS, short: int = SHORT) -> list[Place]:
    """Where the pieces of each length go, given how many there are; ranks number the pieces of one length from 0."""
    places: list[Place] = []
    rank = Counter()
    long = sorted((n for n in counts if n > short), reverse=True)
    total = sum(counts[n] for n in long)
    per_group = max(1, -(-total // groups))
    sizes, left, runs, room = [], [], [], 0
    for n in long:  # groups of equal numbers, longest first; a length may belong to several
        rest = counts[n]
        while rest:
            if not room:
                sizes.append(n)
                left.append(0)
                runs.append([])
                room = per_group
            taken = min(rest, room)
            runs[-1].append([n, taken])
            left[-1] += taken
            room -= taken
            rest -= taken
    sequence = 0
    bins: dict[int, list[tuple[int, int]]] = {}  # free room: (first sequence, how many)
    keys: list[int] = []

    def free(room: int, first: int, many: int) -> None:
        if many and room:
            if room not in bins:
                bins[room] = []
                insort(keys, room)
            bins[room].append((first, many))

    while any(left):
        chosen = fullest(capacity, sizes, left)
        times = min(left[g] // k for g, k in chosen.items())
        open_ = [(sequence, times, 0)]
        for g in chosen.elements():
            after = []
            for first, many, used in open_:
                while many:
                    n, have = runs[g][0]
                    m = min(many, have)
                    places.append((n, rank[n], m, 1, first, used))
                    rank[n] += m
                    runs[g][0][1] -= m
                    if not runs[g][0][1]:
                        runs[g].pop(0)
                    after.append((first, m, used + n))
                    first, many = first + m, many - m
            left[g] -= times
            open_ = after
        for first, many, used in open_:
            free(capacity - used, first, many)
        sequence += times
    for n in sorted((n for n in counts if 0 < n <= short), reverse=True):
        rest = counts[n]
        while rest:
            at = bisect_left(keys, n)
            if at == len(keys):
                more = -(-rest // (capacity // n))
                free(capacity, sequence, more)
                sequence += more
                continue
            room = keys[at]
            first, many = bins[room].pop()
            if not bins[room]:
                del bins[room]
                keys.pop(at)
            each = min(room // n, rest)
            m = min(many, rest // each)
            places.append((n, rank[n], m * each, each, first, capacity - room))
            rank[n] += m * each
            rest -= m * each
            free(room - each * n, first, m)
            free(room, first + m, many - m)
    return places


class Letters(dict):
    """By code point: how a tokenizer spells a letter for its model, or a space if it changes it or takes it for no letter."""

    def __init__(self, tokenizer):
        super().__init__()
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer

    def __missing__(self, code: int) -> str:
        word = f"a{chr(code)}a"
        same = self.normalizer is None or self.normalizer.normalize_str(word) == word
        units = [unit for unit, _ in self.splitter.pre_tokenize_str(word)] if same and self.splitter else []
        self[code] = units[0][1:-1] if len(units) == 1 and units[0][0] == units[0][-1] == "a" else " "
        return self[code]


class WordTokens(dict):
    """Token ids of words between white space, as little-endian bytes, each distinct word encoded when it is first met."""

    def __init__(self, path: str, most: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        super().__init__()
        self.most = most
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = Letters(self.tokenizer)

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(punctuation)
        if not stem.isalpha() or "Σ" in stem or "İ" in stem or not is_normalized("NFC", stem):
            ids = self.whole(word)
        elif (lower := stem.lower()) != word:  # the letters are one unit and the signs after them another
            ids = self[lower] + self[word[len(stem):]]
        else:
            ids = self.lower_case(word)
        self[word] = ids
        return ids

    def whole(self, word: str) -> bytes:
        """A word's ids by all steps of the tokenizer."""
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def lower_case(self, word: str) -> bytes:
        """The same ids for lower-case letters. They are one unit as they stand, so the model does alone, in a third of the time."""
        spelled = word.translate(self.letters)
        if " " in spelled:
            return self.whole(word)
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(spelled)])

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self) > self.most:  # the words met first are the common ones
            kept = dict(islice(self.items(), self.most // 2))
            self.clear()
            self.update(kept)
        return [b"".join(map(self.__getitem__, t.replace("\n", " ").split(" "))) for t in texts]


_TOKENS: dict[tuple[str, int], WordTokens] = {}


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int, with_ids: bool, cached: int) -> Iterator[pa.RecordBatch]:
    if (path, cached) not in _TOKENS:
        _TOKENS[path, cached] = WordTokens(path, cached)
    tokens = _TOKENS[path, cached]
    task, ranks, wide = TaskContext.get().partitionId(), Counter(), 4 * capacity
    for batch in (part for whole in batches for part in slices(whole, most=1 << 20)):
        out = []
        encoded = tokens.encode([t or "" for t in batch.column("text").to_pylist()])
        for i, ids in zip(batch.column("doc_id").to_pylist(), encoded):
            ids += END.to_bytes(4, "little")
            for k, a in enumerate(range(0, len(ids), wide)):
                part = ids[a:a + wide]
                n = len(part) // 4
                out.append((i, k, a // 4, n, zlib.crc32(part), task, ranks[n], part if with_ids else None))
                ranks[n] += 1
        columns = list(zip(*out))
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank", "ids"])


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack(df: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_ids: bool = False,
         id_col: str = "doc_id", text_col: str = "text", cached_words: int = CACHED_WORDS) -> DataFrame:
    """Pack the tokens of all rows into sequences of at most `capacity`.

    Each text's ids are followed by id 0. Only longer ones are cut, into pieces of
    `capacity` and a rest. One row per piece: doc_id, piece (from 0), start (ids of
    the document before it), length, ids_crc32 (of its little-endian 32-bit ids), sequence_id,
    offset (its place in the sequence) and, `with_ids`, the ids as bytes. A null text counts as
    empty and is packed as a single id 0; repeated rows are packed each.

    tokenizer: path of a tokenizer file that every executor can open. cached_words: distinct words whose ids each
    Python worker keeps, some 200 bytes each; fewer save memory and take more time.
    """
    path = tokenizer or tokenizer_file()
    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = cut_lineage(rows.mapInArrow(
        lambda batches: _pieces(batches, path, capacity, with_ids, cached_words),
        "doc_id long, piece int, start long, length long, ids_crc32 long, task long, rank long, ids binary"), "pieces")
    by_task = cut_lineage(pieces.groupBy("task", "length").count(), "lengths")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = np.array(sorted(plan_packing(counts, capacity)), np.int64).reshape(-1, 6)
    starts = by_task.select("task", "length", (F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] << 48 | places[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = places[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
            nth = rank - at[:, 1]
            found = {"sequence_id": pa.array(at[:, 4] + nth // at[:, 3]), "offset": pa.array(at[:, 5] + nth % at[:, 3] * length)}
            names = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *found.values()], names=[*names, *found])

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    ranked = pieces.join(starts, ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids, (F.col("rank") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(place, columns + ", ids binary" * with_ids + ", sequence_id long, offset long")
