"""Tidemark (Flajolet-Martin style) estimate of F0.

Per trial t, z(t) is the highest hash level of any key (0 when there are no
rows). The estimate is the upper median over trials of 2^(z + 1/2). It moves
in factors of two, so it gives an order of magnitude only; its value is a
tiny state that merges by `max`.

Plan: one projection computes every trial's level from the same row, then a
global aggregate takes one `max` per trial. Each map task emits one row, so
the only shuffle is `tasks` rows and row order, partitioning and repeats
cannot change the answer. Beyond LANES_PER_ROW trials each distinct key becomes a row
for every block of trials, so any number of trials runs in bounded expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqmoments.functions.hashing import DEFAULT_SEED, LANES_PER_ROW, key_level, lane_blocks, spread
from freqmoments.functions.numeric import require_positive, upper_median_of_array
from freqmoments.operators.distinct_keys import level_counts
from freqmoments.operators.sketch_tables import sketch_params, union_all
from freqmoments.sources.store import cut_lineage
from freqmoments.sources.tables import KEY

PARAMS = ("seed", "trials")


def tidemark_sketch(df: DataFrame, key: str = KEY, trials: int = 5,
                    seed: int = DEFAULT_SEED, by: Sequence[str] = (), distinct: bool = False) -> DataFrame:
    """`(*by, seed, trials, nonempty, trial, z)`: highest level per trial, in one scan.

    `nonempty` tells an input without rows apart from one whose keys all sit
    at level 0. `distinct` says that no key stands twice in a group of `by`; such keys are hashed in batches.
    """
    require_positive("trials", trials)
    by = list(by)
    if distinct and by and trials <= LANES_PER_ROW:
        tops = level_counts(df, trials, seed, by, key).groupBy(*by, "trial").agg(F.max("level").alias("z"))
        return tops.select(*by, F.lit(seed).cast("bigint").alias("seed"), F.lit(trials).alias("trials"),
                           F.lit(True).alias("nonempty"), "trial", "z")
    src = spread(df.select(*by, F.col(key).cast("string").alias(KEY)))
    if trials > LANES_PER_ROW:
        src = spread(cut_lineage(src.distinct(), "distinct-keys"))
    blocks, lanes = lane_blocks(src, trials)
    per_row = blocks.select(*by, "_block", *[key_level(F.col(KEY), seed, t).alias(f"_l{i}") for i, t in enumerate(lanes)])
    maxima = per_row.groupBy(*by, *(["_block"] if trials > LANES_PER_ROW else [])).agg(
        (F.count(F.lit(1)) > 0).alias("nonempty"),
        *[F.coalesce(F.max(f"_l{i}"), F.lit(0)).alias(f"_z{i}") for i in range(len(lanes))])
    block = F.col("_block") if trials > LANES_PER_ROW else F.lit(0)
    rows = maxima.select(*by, block.alias("_block"), "nonempty",
                         F.posexplode(F.array(*[F.col(f"_z{i}") for i in range(len(lanes))])).alias("trial", "z"))
    return (rows.select(*by, F.lit(seed).cast("bigint").alias("seed"), F.lit(trials).alias("trials"), "nonempty",
                        (F.col("_block") * LANES_PER_ROW + F.col("trial")).cast("int").alias("trial"), "z")
            .where(F.col("trial") < trials))


def tidemark_merge(*sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine sketches of separate inputs by the larger z per trial."""
    params = sketch_params(sketches, PARAMS)
    by = list(by)
    merged = union_all(sketches).groupBy(*by, "trial").agg(
        F.bool_or("nonempty").alias("nonempty"), F.max("z").alias("z"))
    return merged.select(*by, F.lit(params["seed"]).cast("bigint").alias("seed"),
                         F.lit(params["trials"]).alias("trials"), "nonempty", "trial", "z")


def tidemark_estimate(sketch: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """`(*by, estimate)`: upper median over trials of sqrt(2) * 2^z."""
    by = list(by)
    value = F.pow(F.lit(2.0), F.col("z") + F.lit(0.5))
    median = upper_median_of_array(F.collect_list(value))
    return (sketch.groupBy(*by)
            .agg(F.when(F.bool_or("nonempty"), median).otherwise(F.lit(0.0)).alias("estimate")))


def tidemark_f0(df: DataFrame, key: str = KEY, trials: int = 5,
                seed: int = DEFAULT_SEED, by: Sequence[str] = ()) -> DataFrame:
    """`(*by, estimate)`: Tidemark's F0 estimate end to end."""
    return tidemark_estimate(tidemark_sketch(df, key, trials, seed, by), by)
