"""Sketches of keys that are already distinct, such as those of a frequency vector.

Nothing has to be deduplicated any more, so each task hashes whole batches of keys at once and passes on
only what they add up to: how many keys have which level, and signed counters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from freqmoments.functions.hashing import HASH_BITS, key_tag, sign_lane, spread
from freqmoments.functions.md5 import TaggedKeys, by_group, larger_batches, levels
from freqmoments.sources.tables import KEY


def _summed(df: DataFrame, by: Sequence[str], names: tuple[str, str, str], add, zeros: bool) -> DataFrame:
    """`(*by, *names)`: the last of `names` summed over what `add(keys, weights, starts)` gives for each batch.

    `starts` are the first rows of the groups of `by`; `add` yields a number and an array with one row per group, of
    which places with 0 are left out unless `zeros`.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *groups, tags, weights in larger_batches(batches):
            order, starts = by_group(groups, len(tags))
            heads = [g.take(order.take(pa.array(starts))) for g in groups]
            for i, found in add(TaggedKeys(tags.take(order)), weights.take(order).to_numpy(), starts):
                group, j = np.indices(found.shape).reshape(2, -1) if zeros else found.nonzero()
                yield pa.RecordBatch.from_arrays(
                    [*(h.take(pa.array(group)) for h in heads), pa.array(np.full(len(j), i, np.int32)), pa.array(j.astype(np.int32)),
                     pa.array(found[group, j])], names=[*by, *names])

    schema = StructType(list(df.select(*by).schema.fields))
    for name, kind in zip(names, (IntegerType(), IntegerType(), LongType())):
        schema = schema.add(name, kind)
    return df.mapInArrow(run, schema).groupBy(*by, *names[:2]).agg(F.sum(names[2]).alias(names[2]))


def level_counts(df: DataFrame, trials: int, seed: int, by: Sequence[str], key: str = KEY) -> DataFrame:
    """`(*by, trial, level, keys)`: how many keys have each hash level."""
    def add(keys: TaggedKeys, weights: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(weights))) * (HASH_BITS + 1)
        for trial in range(trials):
            found = np.bincount(group + levels(keys.hashes(seed, trial)), minlength=len(starts) * (HASH_BITS + 1))
            yield trial, found.reshape(len(starts), -1)

    return _summed(spread(df.select(*by, key_tag(F.col(key)).alias(KEY), F.lit(1).alias("n"))), by, ("trial", "level", "keys"), add, zeros=False)


def signed_counters(df: DataFrame, width: int, depth: int, seed: int, by: Sequence[str], weight: str, key: str = KEY) -> DataFrame:
    """`(*by, d, w, counter)`: the sum of signed weights in each counter."""
    def add(keys: TaggedKeys, weights: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        total = np.add.reduceat(weights, starts)
        for d in range(depth):
            out = np.empty((len(starts), width), np.int64)
            for w in range(width):
                if w % HASH_BITS == 0:
                    h = keys.hashes(seed, sign_lane(d, w))
                out[:, w] = total - 2 * np.add.reduceat(weights * (h >> w % HASH_BITS & 1), starts)
            yield d, out

    return _summed(spread(df.select(*by, key_tag(F.col(key)).alias(KEY), F.col(weight).cast("bigint").alias("n"))), by, ("d", "w", "counter"), add, zeros=True)
