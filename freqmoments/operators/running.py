"""Running totals over groups of any size, with large groups split across tasks.

A plain window gathers each group in one task, and one key may hold a third of all rows. Here
the rows are range-partitioned on group and order, so that a large group is cut into consecutive
slices. Each slice is totalled alone, and what came before it is added afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freqmoments.functions.joins import null_safe_join
from freqmoments.sources.store import cut_lineage

# How each supported aggregate is taken and how two partial results are combined.
_AGGREGATES = {
    "sum": (F.sum, lambda a, b: a + b),
    "bit_xor": (F.bit_xor, lambda a, b: a.bitwiseXOR(b)),
}


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                   totals: Mapping[str, str], how: str = "sum") -> DataFrame:
    """`df` with a running total of a BIGINT column for each entry `new name: column`.

    The total of a row covers the rows of its group up to and including it. Rows that
    tie in `order` are taken in any order, so make it unique where that matters. Null is
    a group of its own. Null values count as 0.
    """
    aggregate, combine = _AGGREGATES[how]
    by, names = list(by), list(totals)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = cut_lineage(df.repartitionByRange(parts, *by, *order)
                         .withColumn("_slice", F.spark_partition_id()), "slices")
    value = {n: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for n, c in totals.items()}
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # Two neighbouring slices share one group at most, so there are fewer rows here than slices.
    carried = (sliced.groupBy(*by, "_slice").agg(*[aggregate(value[n]).alias(n) for n in names])
               .select(*by, "_slice", *[aggregate(n).over(earlier).alias(f"_before_{n}") for n in names])
               .where(F.col(f"_before_{names[0]}").isNotNull()))
    within = Window.partitionBy(*by, "_slice").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = sliced.select("*", *[aggregate(value[n]).over(within).alias(n) for n in names])
    joined = null_safe_join(counted, F.broadcast(carried), [*by, "_slice"])
    return joined.select(*df.columns, *[combine(F.col(n), F.coalesce(f"_before_{n}", F.lit(0))).alias(n) for n in names])
