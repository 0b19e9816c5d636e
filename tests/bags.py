"""Small key bags built by the tests, and plain-Python twins of the hash and sketches.

The twins follow the definitions directly (hashlib MD5, sorting, counting)
with no Spark, so a Spark result that matches them was computed right.
"""

from __future__ import annotations

import hashlib
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

SEED = 42


def bag(spark: SparkSession, keys, column: str = "key") -> DataFrame:
    return spark.createDataFrame([(k,) for k in keys], f"{column} STRING")


def h(key, lane, seed: int = SEED) -> int:
    tag = "n" if key is None else "v" + key
    digest = hashlib.md5(f"{seed}:{lane}:{tag}".encode("utf-8")).hexdigest()
    return int(digest[:15], 16)


def level(key, trial, seed: int = SEED) -> int:
    v = h(key, trial, seed)
    if v == 0:
        return 60
    return min((v & -v).bit_length() - 1, 60)


def upper_median(values):
    values = sorted(values)
    return values[len(values) // 2]


def tidemark_z(keys, trials: int, seed: int = SEED) -> list[int]:
    distinct = set(keys)
    return [max((level(k, t, seed) for k in distinct), default=0) for t in range(trials)]


def bjkst_trial(keys, width: int, trial: int, seed: int = SEED) -> tuple[int, dict]:
    """(z, {key: level}) of one trial, by raising z until the sample fits."""
    levels = {k: level(k, trial, seed) for k in set(keys)}
    z = 0
    while sum(1 for v in levels.values() if v >= z) > width:
        z += 1
    return z, {k: v for k, v in levels.items() if v >= z}


def bjkst_estimate(keys, width: int, trials: int, seed: int = SEED) -> float:
    values = []
    for t in range(trials):
        z, entries = bjkst_trial(keys, width, t, seed)
        values.append(len(entries) * 2.0 ** z)
    return upper_median(values)


def tow_counters(keys, width: int, depth: int, seed: int = SEED) -> dict[tuple[int, int], int]:
    freq = Counter(keys)
    out = {}
    for d in range(depth):
        for w in range(width):
            total = 0
            for k, f in freq.items():
                bit = (h(k, f"{d}.{w // 60}", seed) >> (w % 60)) & 1
                total += (1 - 2 * bit) * f
            out[(d, w)] = total
    return out


def tow_estimate(counters: dict[tuple[int, int], int], width: int, depth: int) -> int:
    means = []
    for d in range(depth):
        s = sum(counters[(d, w)] ** 2 for w in range(width))
        means.append(s // width)
    return upper_median(means)


def odd_keys() -> list:
    """Keys with the dirt real plates carry: repeats, null, '', case and space
    variants, look-alike letters, non-ASCII, emoji and a very long key."""
    keys = ["ABC1234"] * 40 + ["abc1234", " ABC1234", "ABC1234 ", "ABC-1234", "0ABC1234"]
    keys += [None] * 7 + [""] * 3 + ["N/A", "UNKNOWN", "BLANKPLATE"] * 5
    keys += ["АВС1234", "é😀", "x" * 6000, "007", "7", "CAAAM", "AAABA"]
    keys += [f"P{i:05d}" for i in range(300)] + [f"P{i:05d}" for i in range(0, 300, 3)]
    return keys
