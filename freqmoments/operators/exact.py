"""Exact frequency moments.

All of them start from the frequency vector `(key, freq)`, one hash
aggregate keyed on the key: Spark counts within each map task first (so a
key holding a third of all rows leaves each task as a single row), shuffles
the partial counts by key and adds them. Null is one key; '' is another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqmoments.functions.numeric import checked_long, wide_square
from freqmoments.sources.tables import KEY


def key_frequencies(df: DataFrame, key: str = KEY, by: Sequence[str] = ()) -> DataFrame:
    """`(*by, key, freq)`: the rows holding each key, repeats counted."""
    return (df.groupBy(*by, F.col(key).cast("string").alias(KEY))
            .agg(F.count(F.lit(1)).alias("freq")))


def moments_of_frequencies(freq: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """`(*by, f1, f0, f2)` from a frequency vector.

    F2 is summed exactly past 64 bits and raises if the total does not fit a
    BIGINT. With no `by`, an empty input gives one row of zeros.
    """
    out = freq.groupBy(*by).agg(
        F.sum("freq").alias("f1"),
        F.count(F.lit(1)).alias("f0"),
        F.sum(wide_square(F.col("freq"))).alias("_f2"))
    return out.select(
        *by,
        F.coalesce(F.col("f1"), F.lit(0)).cast("bigint").alias("f1"),
        F.col("f0").cast("bigint").alias("f0"),
        F.coalesce(checked_long(F.col("_f2"), "F2"), F.lit(0).cast("bigint")).alias("f2"))


def exact_moments(df: DataFrame, key: str = KEY, by: Sequence[str] = ()) -> DataFrame:
    """`(*by, f1, f0, f2)`: rows, distinct keys and sum of squared frequencies."""
    return moments_of_frequencies(key_frequencies(df, key, by), by)


def exact_f0(df: DataFrame, key: str = KEY, by: Sequence[str] = ()) -> DataFrame:
    """`(*by, f0)`: the number of distinct keys; null counts as one key."""
    distinct = df.select(*by, F.col(key)).distinct()
    out = distinct.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("f0"))
    return out


def exact_f2(df: DataFrame, key: str = KEY, by: Sequence[str] = ()) -> DataFrame:
    """`(*by, f2)`: the self-join size; overflow past 64 bits raises."""
    return exact_moments(df, key, by).select(*by, "f2")


def frequency_histogram(df: DataFrame, key: str = KEY) -> DataFrame:
    """`(freq, keys)`: how many keys occur exactly `freq` times."""
    return (key_frequencies(df, key).groupBy("freq")
            .agg(F.count(F.lit(1)).alias("keys")))


def union_distinct(left: DataFrame, right: DataFrame, key: str = KEY) -> DataFrame:
    """Exact distinct keys in each of two bags, in either and in both.

    One shuffle: both bags are tagged with their side, reduced to distinct
    (key, side) pairs map-side, then grouped by key. No join is needed.
    """
    sides = (left.select(F.col(key).alias(KEY), F.lit(1).alias("side"))
             .unionByName(right.select(F.col(key).alias(KEY), F.lit(2).alias("side"))))
    per_key = sides.groupBy(KEY).agg(F.bit_or("side").alias("mask"))
    return per_key.agg(
        F.count(F.when(F.col("mask").bitwiseAND(1) == 1, 1)).cast("bigint").alias("in_first"),
        F.count(F.when(F.col("mask").bitwiseAND(2) == 2, 1)).cast("bigint").alias("in_second"),
        F.count(F.lit(1)).cast("bigint").alias("in_either"),
        F.count(F.when(F.col("mask") == 3, 1)).cast("bigint").alias("in_both"))


__all__ = [
    "exact_f0", "exact_f2", "exact_moments", "frequency_histogram",
    "key_frequencies", "moments_of_frequencies", "union_distinct",
]
