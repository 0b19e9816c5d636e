"""Aggregates that combine repeated trials into one answer.

The upper median takes the value at 0-based position n div 2 in ascending
order, without interpolating: for 1, 2, 3, 4 it is 3. (Spark's `median`
interpolates to 2.5 and `percentile_approx` gives 2, so neither is used.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freqmoments.functions.joins import null_safe_join
from freqmoments.functions.numeric import WIDE, truncated_mean
from freqmoments.sources.store import cut_lineage


def upper_median(df: DataFrame, value: str, by: Sequence[str] = (),
                 out: str = "median") -> DataFrame:
    """`(*by, n, median)`: the upper median of the non-null values per group.

    Exact, with no group gathered into one task however large it is:

    1. Values are counted per (group, value), a partial + final aggregate that
       collapses repeats map-side. The counts are stored, nulls included, so
       the input is read once.
    2. The counts are range-partitioned on (group, value) and stored, so a
       group with many distinct values is split across several slices, one
       per partition, and the slice of every row is fixed.
    3. Each slice's total (at most partitions + groups rows) gives, per group,
       the number of values before each slice, and so the one slice that holds
       position n div 2 and the position within it.
    4. Only that slice is ranked, with a running count bounded by one
       partition's rows.

    With no `by`, an empty input gives one row with n = 0 and a null median;
    a group whose values are all null gets n = 0 and a null median.
    """
    by = list(by)
    if not by:
        one = upper_median(df.withColumn("_all", F.lit(0)), value, ["_all"], out)
        return one.agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"), F.max(out).alias(out))
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = cut_lineage(df.groupBy(*by, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c")),
                          "value-counts")
    sliced = cut_lineage(counted.where(F.col("_v").isNotNull()).repartitionByRange(parts, *by, "_v")
                         .withColumn("_slice", F.spark_partition_id()), "median-slices")
    totals = sliced.groupBy(*by, "_slice").agg(F.sum("_c").alias("_s"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = (totals.withColumn("_before", F.sum("_s").over(before) - F.col("_s"))
              .withColumn("_n", F.sum("_s").over(Window.partitionBy(*by))))
    target = F.floor(F.col("_n") / 2)
    chosen = (totals.where((F.col("_before") <= target) & (target < F.col("_before") + F.col("_s")))
              .select(*by, "_slice", (target - F.col("_before")).alias("_pos")))
    in_slice = null_safe_join(sliced, chosen, [*by, "_slice"], "inner")
    ordered = Window.partitionBy(*by, "_slice").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = in_slice.withColumn("_cum", F.sum("_c").over(ordered))
    picked = (ranked.where((F.col("_cum") - F.col("_c") <= F.col("_pos")) & (F.col("_pos") < F.col("_cum")))
              .select(*by, F.col("_v").alias(out)))
    sizes = counted.groupBy(*by).agg(F.sum(F.when(F.col("_v").isNotNull(), F.col("_c")).otherwise(0)).alias("n"))
    return null_safe_join(sizes, picked, by, "left").select(*by, "n", out)


def median_of_means(df: DataFrame, value: str, block: str | Sequence[str],
                    by: Sequence[str] = ()) -> DataFrame:
    """`(*by, blocks, estimate)`: upper median of per-block truncated means.

    Each block mean is the exact sum of the block's non-null values divided by
    their count, truncated toward zero; a mean beyond 64 bits raises. Blocks
    without values are skipped.
    """
    by = list(by)
    blocks = [block] if isinstance(block, str) else list(block)
    means = (df.where(F.col(value).isNotNull())
             .groupBy(*by, *blocks)
             .agg(F.sum(F.col(value).cast(WIDE)).alias("_s"), F.count(F.lit(1)).alias("_k"))
             .select(*by, truncated_mean(F.col("_s"), F.col("_k"), "block mean").alias("_mean")))
    med = upper_median(means, "_mean", by, out="estimate")
    return med.where(F.col("n") > 0).select(*by, F.col("n").alias("blocks"), "estimate")
