"""The seeded hash itself, reported as table-level jobs.

Both jobs first reduce the input to its distinct keys (a partial + final
hash aggregate on the key), so each MD5 is computed once per distinct key and
a hot key costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freqmoments.functions.hashing import DEFAULT_SEED, lane_hash, trial_levels
from freqmoments.functions.numeric import require_positive
from freqmoments.operators.exact import key_frequencies
from freqmoments.sources.tables import KEY


def hash_bucket_counts(df: DataFrame, key: str = KEY, buckets: int = 1024,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """`(bucket, rows, keys)`: rows and distinct keys per seeded bucket h(0, key) mod buckets."""
    require_positive("buckets", buckets)
    freq = key_frequencies(df, key)
    bucket = (lane_hash(F.col(KEY), seed, 0) % F.lit(buckets)).cast("int")
    return (freq.select(bucket.alias("bucket"), "freq")
            .groupBy("bucket")
            .agg(F.sum("freq").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).cast("bigint").alias("keys")))


def hash_level_histogram(df: DataFrame, key: str = KEY, trials: int = 5,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """`(trial, level, keys, at_least)`: distinct keys per level and at or above it.

    `at_least` at level j is N(j), the size of a 2^-j sample of the distinct
    keys. The running sum runs over at most 61 levels per trial.
    """
    require_positive("trials", trials)
    distinct = df.select(F.col(key).cast("string").alias(KEY)).distinct()
    per_key = trial_levels(distinct, KEY, seed, trials)
    counts = per_key.groupBy("trial", "level").agg(F.count(F.lit(1)).cast("bigint").alias("keys"))
    down = Window.partitionBy("trial").orderBy(F.desc("level")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("at_least", F.sum("keys").over(down).cast("bigint"))
