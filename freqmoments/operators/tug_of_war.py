"""Tug-of-War (AMS) estimate of F2.

Counter (d, w), for groups d < depth and positions w < width, gives every
key a seeded sign s(k) = +1 or -1 and holds sum over rows of s(key). Its
square is an unbiased estimate of F2. The squares of each group are averaged
(truncated toward zero) and the answer is the upper median of the group
means.

One lane hash supplies 60 signs: the sign of (d, w) is bit (w mod 60) of
h('d.q', key) with q = w div 60, so 10 x 3 counters cost 3 MD5s per row.

Plan: counters are linear, so no key shuffle is needed. Each row is hashed
once per lane and the sign bits are summed per lane in a map-side partial
aggregate, so each map task emits one small row per lane; a key holding a
third of all rows costs no more than any other. Counters are BIGINT sums,
which raise on overflow under ANSI mode; squares and means are computed
exactly past 64 bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqmoments.functions.hashing import (
    DEFAULT_SEED, HASH_BITS, LANES_PER_ROW, hash_bit, lane_hash, spread)
from freqmoments.functions.numeric import (
    WIDE, require_positive, truncated_mean, upper_median_of_array, wide_square)
from freqmoments.operators.distinct_keys import signed_counters
from freqmoments.operators.sketch_tables import sketch_params, union_all
from freqmoments.sources.store import cut_lineage
from freqmoments.sources.tables import KEY

PARAMS = ("seed", "width", "depth")


def tow_sketch(df: DataFrame, key: str = KEY, width: int = 10, depth: int = 3,
               seed: int = DEFAULT_SEED, by: Sequence[str] = (),
               weight: str | None = None, distinct: bool = False) -> DataFrame:
    """`(*by, seed, width, depth, d, w, counter)`: all signed counters in one scan.

    Each row becomes one row per hash lane (d, q), carrying that lane's hash;
    an aggregate keyed on the lane then sums up to 60 sign bits side by side.
    A lane costs one MD5 per row and serves 60 counters, and the aggregate
    keeps one small row per lane and map task, whatever the key skew.

    `weight`, if given, names a BIGINT column counting how many rows each input
    row stands for (for example a frequency vector's `freq`); by default every
    row counts once. `distinct` says that no key stands twice in a group of `by`; such weighted keys are hashed in batches.
    """
    require_positive("width", width)
    require_positive("depth", depth)
    by = list(by)
    lanes_per_group = (width + HASH_BITS - 1) // HASH_BITS
    if distinct and weight and by and depth * lanes_per_group <= LANES_PER_ROW:
        counters = signed_counters(df, width, depth, seed, by, weight, key)
        return counters.select(*by, F.lit(seed).cast("bigint").alias("seed"), F.lit(width).alias("width"),
                               F.lit(depth).alias("depth"), "d", "w", "counter")
    wcol = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    src = spread(df.select(*by, F.col(key).cast("string").alias(KEY), wcol.alias("_wt")))
    if depth * lanes_per_group <= LANES_PER_ROW:
        lanes = F.array(*[
            F.struct(F.lit(d).alias("d"), F.lit(q).alias("q"),
                     lane_hash(F.col(KEY), seed, f"{d}.{q}").alias("h"))
            for d in range(depth) for q in range(lanes_per_group)])
        per_lane = src.select(*by, "_wt", F.inline(lanes))
    else:
        # Many lanes become rows of each distinct key, weighted by its rows.
        counted = src.groupBy(*by, KEY).agg(F.sum("_wt").alias("_wt"))
        numbers = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(depth * lanes_per_group - 1)))
        d, q = (F.floor(F.col("_lane") / lanes_per_group), F.col("_lane") % lanes_per_group)
        per_lane = (spread(cut_lineage(counted, "key-weights")).select(*by, KEY, "_wt", numbers.alias("_lane"))
                    .select(*by, "_wt", d.alias("d"), q.alias("q"),
                            lane_hash(F.col(KEY), seed, F.concat(d.cast("string"), F.lit("."), q.cast("string"))).alias("h")))
        weight = "_wt"
    bits = min(width, HASH_BITS)
    weighted = (lambda b: b) if weight is None else (lambda b: b * F.col("_wt"))
    sums = per_lane.groupBy(*by, "d", "q").agg(
        F.sum("_wt").alias("_total"),
        *[F.sum(weighted(hash_bit(F.col("h"), b))).alias(f"_b{b}") for b in range(bits)])
    # sum of signs = (rows with bit 0) - (rows with bit 1) = total - 2 * ones
    counters = F.array(*[
        F.struct((F.col("q") * HASH_BITS + b).alias("w"),
                 (F.col("_total") - F.lit(2) * F.col(f"_b{b}")).alias("counter"))
        for b in range(bits)])
    out = sums.select(*by, "d", F.inline(counters)).where(F.col("w") < width)
    return out.select(*by, F.lit(seed).cast("bigint").alias("seed"),
                      F.lit(width).alias("width"), F.lit(depth).alias("depth"),
                      F.col("d").cast("int").alias("d"), F.col("w").cast("int").alias("w"),
                      F.col("counter").cast("bigint").alias("counter"))


def tow_zero_counters(spark, width: int, depth: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """The counters of no rows: every (d, w) holds 0."""
    return spark.range(depth * width).select(
        F.lit(seed).cast("bigint").alias("seed"), F.lit(width).alias("width"),
        F.lit(depth).alias("depth"), (F.col("id") / width).cast("int").alias("d"),
        (F.col("id") % width).cast("int").alias("w"), F.lit(0).cast("bigint").alias("counter"))


def tow_f2_counters(df: DataFrame, key: str = KEY, width: int = 10, depth: int = 3,
                    seed: int = DEFAULT_SEED, weight: str | None = None) -> DataFrame:
    """Ungrouped counters, with every (d, w) present even for an empty input."""
    counters = tow_sketch(df, key, width, depth, seed, (), weight)
    zeros = tow_zero_counters(df.sparkSession, width, depth, seed)
    return (counters.unionByName(zeros)
            .groupBy("seed", "width", "depth", "d", "w")
            .agg(F.sum("counter").alias("counter")))


def tow_merge(*sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add counters of separate inputs; merging an input twice counts it twice."""
    params = sketch_params(sketches, PARAMS)
    by = list(by)
    merged = union_all(sketches).groupBy(*by, "d", "w").agg(F.sum("counter").alias("counter"))
    return merged.select(*by, F.lit(params["seed"]).cast("bigint").alias("seed"),
                         F.lit(params["width"]).alias("width"),
                         F.lit(params["depth"]).alias("depth"), "d", "w", "counter")


def group_means(counters: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """`(*by, d, mean)`: truncated mean of squared counters in each group d."""
    by = list(by)
    return (counters.groupBy(*by, "d")
            .agg(F.sum(wide_square(F.col("counter"))).alias("_s"),
                 F.count(F.lit(1)).alias("_k"))
            .select(*by, "d", truncated_mean(F.col("_s"), F.col("_k"), "group mean").alias("mean")))


def tow_estimate(counters: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """`(*by, estimate)`: upper median of the group means (BIGINT)."""
    by = list(by)
    means = group_means(counters, by)
    return (means.groupBy(*by)
            .agg(upper_median_of_array(F.collect_list("mean")).alias("estimate")))


def tow_f2(df: DataFrame, key: str = KEY, width: int = 10, depth: int = 3,
           seed: int = DEFAULT_SEED, by: Sequence[str] = (),
           weight: str | None = None) -> DataFrame:
    """`(*by, estimate)`: Tug-of-War's F2 estimate end to end; 0 on no rows."""
    if by:
        return tow_estimate(tow_sketch(df, key, width, depth, seed, by, weight), by)
    return tow_estimate(tow_f2_counters(df, key, width, depth, seed, weight))


def tow_shape(counters: DataFrame, width: int, depth: int) -> DataFrame:
    """The counters of a smaller shape, read from a larger sketch of the same seed.

    Counter (d, w) does not depend on the sketch's shape, so one scan at the
    largest shape answers every smaller one.
    """
    return (counters.where((F.col("d") < depth) & (F.col("w") < width))
            .withColumn("width", F.lit(width)).withColumn("depth", F.lit(depth)))


def tow_join_size(left: DataFrame, right: DataFrame) -> DataFrame:
    """`estimate`: the rows that an equi-join of two inputs would have, from their stored counters alone.

    The product of two tables' counters (d, w) has the join size as its expected value, because signs
    of different keys cancel. Products are averaged and combined like squares for F2. The
    estimate may be negative where the tables share few keys. Counters of different seeds or shapes are refused.
    """
    sketch_params([left, right], PARAMS)
    pairs = left.select("d", "w", "counter").join(right.select("d", "w", F.col("counter").alias("_other")), ["d", "w"])
    product = F.col("counter").cast(WIDE) * F.col("_other").cast(WIDE)
    means = pairs.groupBy("d").agg(truncated_mean(F.sum(product), F.count(F.lit(1)), "group mean").alias("mean"))
    return means.agg(upper_median_of_array(F.collect_list("mean")).alias("estimate"))
