"""The seeded key hash of `hashing`, taken of many keys at once inside a task.

Sketches hash every key several times, and studies of them hundreds of times. Here each step of MD5 is one numpy operation for a whole
batch of keys, which is some twenty times faster than one digest after another and gives the same hashes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SINES = [int(2**32 * abs(math.sin(i + 1))) for i in range(64)]
_TURNS = [turns[i % 4] for turns in ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)) for i in range(16)]
_PLACES = [(i, 5 * i + 1, 3 * i + 5, 7 * i)[i // 16] % 16 for i in range(64)]
_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
BLOCK = 64
# Bytes that a message of one block has room for, beside the end mark and its length.
ROOM = BLOCK - 9


def _one_block_md5(words: list[np.ndarray | int], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first two words of the digests of n messages; words that are the same in all messages are plain numbers."""
    a, b, c, d = (np.full(n, s, np.uint32) for s in _START)
    f = np.empty(n, np.uint32)
    for i, (sine, turn, place) in enumerate(zip(_SINES, _TURNS, _PLACES)):
        if i < 16:
            np.bitwise_xor(c, d, out=f)
            f &= b
            f ^= d
        elif i < 32:
            np.bitwise_xor(b, c, out=f)
            f &= d
            f ^= c
        elif i < 48:
            np.bitwise_xor(b, c, out=f)
            f ^= d
        else:
            np.invert(d, out=f)
            f |= b
            f ^= c
        f += a
        word = words[place]
        if isinstance(word, int):
            f += np.uint32((sine + word) % 2**32)
        else:
            f += word
            f += np.uint32(sine)
        np.right_shift(f, np.uint32(32 - turn), out=a)
        f <<= np.uint32(turn)
        f |= a
        f += b
        a, b, c, d, f = d, f, b, c, a
    return a + np.uint32(_START[0]), b + np.uint32(_START[1])


class TaggedKeys:
    """A batch of key tags (see `hashing.key_tag`), ready to be hashed with any seed and lane."""

    def __init__(self, tags: pa.Array):
        tags = tags.cast(pa.large_binary())
        self._tags, self._lengths = tags, pc.binary_length(tags).to_numpy(zero_copy_only=False)
        self._messages: dict[int, tuple] = {}

    def _prepared(self, before: int) -> tuple:
        """Rows of one block and their words, with `before` free bytes in front of each tag, and the longer rows."""
        if before not in self._messages:
            rows = np.flatnonzero(self._lengths + before <= ROOM)
            lengths = self._lengths[rows]
            tags = self._tags.take(pa.array(rows))
            block = np.zeros((len(rows), BLOCK), np.uint8)
            padded = np.array(tags.to_pylist(), f"S{ROOM}").view(np.uint8)  # filled up with zeros
            block[:, before:ROOM] = padded.reshape(len(rows), ROOM)[:, :ROOM - before]
            block[np.arange(len(rows)), before + lengths] = 0x80
            words = block.view("<u4").T.astype(np.uint32, order="C")
            words[14] = 8 * (before + lengths)
            same = [int(w[0]) if len(w) and (w == w[0]).all() else w for w in words]
            longer = np.flatnonzero(self._lengths + before > ROOM)
            self._messages[before] = rows, same, longer, self._tags.take(pa.array(longer)).to_pylist()
        return self._messages[before]

    def hashes(self, seed: int, lane: int | str) -> np.ndarray:
        """h(lane, key) of every key, as `hashing.lane_hash` gives it."""
        prefix = f"{seed}:{lane}:".encode()
        rows, words, longer, tags = self._prepared(len(prefix))
        first = np.frombuffer(prefix.ljust(BLOCK, b"\0"), "<u4").tolist()
        a, b = _one_block_md5([w | (p if isinstance(w, int) else np.uint32(p)) if p else w for w, p in zip(words, first)], len(rows))
        out = np.empty(len(self._lengths), np.int64)
        out[rows] = (a.byteswap().astype(np.uint64) << np.uint64(28)) | (b.byteswap() >> np.uint32(4))
        if tags:
            started = hashlib.md5(prefix)
            for row, tag in zip(longer.tolist(), tags):
                digest = started.copy()
                digest.update(tag)
                out[row] = int.from_bytes(digest.digest()[:8], "big") >> 4
        return out


def larger_batches(batches: Iterator[pa.RecordBatch], rows: int = 1 << 15) -> Iterator[list[pa.Array]]:
    """The columns of some batches put together, at least `rows` rows but for the last: long arrays are hashed faster."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield [pa.concat_arrays(columns) for columns in zip(*held)]
            held = []
    if held:
        yield [pa.concat_arrays(columns) for columns in zip(*held)]


def levels(h: np.ndarray) -> np.ndarray:
    """Trailing zero bits of each hash, 60 for 0, as `hashing.hash_level` gives them."""
    return np.minimum(np.bitwise_count(~h & (h - 1)), 60)


def by_group(columns: list[pa.Array], rows: int) -> tuple[pa.Array, np.ndarray]:
    """An order of a batch's rows that puts equal values of `columns` together, and where each group starts in it."""
    code = np.zeros(rows, np.int64)
    for column in columns:
        found = column.dictionary_encode(null_encoding="encode")
        code = np.unique(code * len(found.dictionary) + found.indices.to_numpy(), return_inverse=True)[1]
    order = np.argsort(code, kind="stable")
    return pa.array(order), np.flatnonzero(np.diff(code[order], prepend=-1))
