"""Putting estimates beside exact values in small result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rel_error(estimate: Column, exact: Column) -> Column:
    """(estimate - exact) / exact as a double; null when exact is 0."""
    return F.when(exact != 0, (estimate.cast("double") - exact.cast("double")) / exact.cast("double"))


def beside_exact(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill `exact` on every row from the row of the same `keys` that has it.

    `rows` is a handful of result rows, some carrying the exact value and the
    rest null there; a window over them spreads the exact value and adds
    `rel_error`. No join is needed.
    """
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    filled = rows.withColumn("exact", F.max("exact").over(w).cast("bigint"))
    return filled.withColumn("rel_error", rel_error(F.col("estimate"), F.col("exact")))


def with_all_groups(moments: DataFrame, groups: Sequence[tuple], by: Sequence[str]) -> DataFrame:
    """Exact moments with a row of zeros for each listed group that has no rows."""
    spark = moments.sparkSession
    listed = spark.createDataFrame(list(groups), ", ".join(f"{c} STRING" for c in by))
    zeros = listed.select(*by, *[F.lit(0).cast("bigint").alias(c) for c in ("f1", "f0", "f2")])
    return moments.unionByName(zeros).groupBy(*by).agg(*[F.max(c).alias(c) for c in ("f1", "f0", "f2")])
