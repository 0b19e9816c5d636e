"""Seeded key hashes as Spark column expressions.

All sketches share one hash definition, so their state is reproducible and can
be checked by any engine that has MD5:

    tag(key)      = 'n' for a null key, otherwise 'v' || key
    h(lane, key)  = first 15 hex digits of md5(seed || ':' || lane || ':' || tag(key)),
                    read as a 60-bit non-negative BIGINT
    level(h)      = number of trailing zero bits of h, or 60 when h = 0
    sign bit b    = bit b of h (bit 0 lowest); a sign is 1 - 2 * bit

The whole key is hashed, whatever its length, and null is a key of its own,
distinct from the empty string. Everything here is a built-in expression, so
hashing runs inside whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# Number of usable bits in one lane hash (15 hex digits).
HASH_BITS = 60

# Most lanes hashed side by side in one projection. Further lanes become further rows, so that
# no expression grows with the number of trials or counters.
LANES_PER_ROW = 32


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def key_tag(key: Column) -> Column:
    """Distinguish null from every string, including ''."""
    return F.when(key.isNull(), F.lit("n")).otherwise(F.concat(F.lit("v"), key))


def lane_hash(key: Column, seed, lane) -> Column:
    """h(lane, key) for a seed; seed and lane may be literals or columns."""
    if isinstance(seed, Column) or isinstance(lane, Column):
        prefix = F.concat(_as_column(seed).cast("string"), F.lit(":"),
                          _as_column(lane).cast("string"), F.lit(":"))
    else:
        prefix = F.lit(f"{seed}:{lane}:")
    digest = F.md5(F.concat(prefix, key_tag(key)))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def hash_level(h: Column) -> Column:
    """Trailing zero bits of h, capped at 60 (the value for h = 0)."""
    lowest_zeros = F.bitwise_not(h).bitwiseAND(h - F.lit(1))
    return F.least(F.bit_count(lowest_zeros), F.lit(HASH_BITS)).cast("int")


def key_level(key: Column, seed, trial) -> Column:
    """level(h(trial, key))."""
    return hash_level(lane_hash(key, seed, trial))


def lane_blocks(df: DataFrame, lanes: int, name: str = "_block") -> tuple[DataFrame, list]:
    """`df` with one row for each block of lanes, and the lane numbers hashed side by side in it.

    Up to LANES_PER_ROW lanes are plain numbers and add no rows. Beyond that the lanes are columns, some of
    them past the last lane in the last block.
    """
    if lanes <= LANES_PER_ROW:
        return df.withColumn(name, F.lit(0)), list(range(lanes))
    last = (lanes - 1) // LANES_PER_ROW
    blocks = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(last))).alias(name))
    return blocks, [F.col(name) * LANES_PER_ROW + i for i in range(LANES_PER_ROW)]


def trial_levels(df: DataFrame, key: str, seed, trials: int, keep=()) -> DataFrame:
    """`(*keep, trial, level)`: one row per input row and trial t < trials.

    Each trial's hash is computed once, in a projection, before the levels
    are exploded into rows: a level uses its hash twice, and inside the
    generator that would cost a second MD5 per row and trial.
    """
    keep = list(keep)
    blocks, lanes = lane_blocks(df, trials)
    hashed = blocks.select(*keep, "_block", *[lane_hash(F.col(key), seed, t).alias(f"_h{i}") for i, t in enumerate(lanes)])
    levels = F.array(*[hash_level(F.col(f"_h{i}")) for i in range(len(lanes))])
    rows = hashed.select(*keep, "_block", F.posexplode(levels).alias("trial", "level"))
    return (rows.withColumn("trial", F.col("_block") * LANES_PER_ROW + F.col("trial")).drop("_block")
            .where(F.col("trial") < trials))


def hash_bit(h: Column, bit: int) -> Column:
    """Bit number `bit` of h as 0 or 1 (BIGINT)."""
    return F.shiftright(h, bit).bitwiseAND(F.lit(1))


def sign_lane(d: int, w: int) -> str:
    """Lane name whose hash supplies the sign of Tug-of-War counter (d, w)."""
    return f"{d}.{w // HASH_BITS}"


def spread(df: DataFrame) -> DataFrame:
    """Give hash-heavy map work at least one partition per core.

    A small file is one task, however many cores there are, and hashing costs one MD5 per row
    and lane. So the rows of fewer files than cores are dealt out first. Tables of
    many files, the normal case on a cluster, pay no extra shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 0 < len(df.inputFiles()) < cores else df
