"""Moments of key columns of the order, event and document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freqmoments.functions.numeric import upper_median_of_array
from freqmoments.operators import bjkst, exact
from freqmoments.plans import reference_sql as R
from freqmoments.plans.results import with_all_groups
from freqmoments.sources.store import store
from freqmoments.sources.tables import KEY, read_table

# The key columns profiled, as (table, column).
KEY_COLUMNS = (
    ("lineitem", "l_orderkey"),
    ("lineitem", "l_partkey"),
    ("orders", "o_custkey"),
    ("events", "user_id"),
    ("events", "event_type"),
    ("events", "event_id"),
    ("documents", "text"),
)


def key_column_moments(spark: SparkSession, folder: str) -> DataFrame:
    """F1, F0 and F2 of each listed key column, every value cast to its text.

    Each table is read once: its listed columns are unpivoted into
    (table_name, column_name, key) rows and all columns of all tables are
    counted in one aggregate. Keys of any length count whole.
    """
    tables: dict[str, list[str]] = {}
    for table, column in KEY_COLUMNS:
        tables.setdefault(table, []).append(column)
    long = None
    for table, columns in tables.items():
        df = read_table(spark, folder, table)
        pairs = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                   F.col(c).cast("string").alias(KEY)) for c in columns])
        part = df.select(F.inline(pairs))
        long = part if long is None else long.unionByName(part)
    by = ["table_name", "column_name"]
    return with_all_groups(exact.exact_moments(long, by=by), KEY_COLUMNS, by)


KEY_COLUMN_MOMENTS_SQL = """
with long as (
  select 'lineitem' as table_name, 'l_orderkey' as column_name, cast(l_orderkey as varchar) as key from lineitem
  union all select 'lineitem', 'l_partkey', cast(l_partkey as varchar) from lineitem
  union all select 'orders', 'o_custkey', cast(o_custkey as varchar) from orders
  union all select 'events', 'user_id', cast(user_id as varchar) from events
  union all select 'events', 'event_type', cast(event_type as varchar) from events
  union all select 'events', 'event_id', cast(event_id as varchar) from events
  union all select 'documents', 'text', cast(text as varchar) from documents),
k as (select table_name, column_name, key, count(*) as c from long group by all)
select table_name, column_name, cast(sum(c) as bigint) as f1, cast(count(*) as bigint) as f0,
       cast(sum(c * c) as bigint) as f2
from k group by all
"""


def lineitem_split_merge(spark: SparkSession, folder: str) -> DataFrame:
    """BJKST of the two halves of lineitem (return flag 'A' or not), merged.

    Each half is sketched alone at width 256 and stored; the merge reads only
    the stored sketches and equals the sketch of the whole table.
    """
    li = read_table(spark, folder, "lineitem")
    flag_a = F.coalesce(F.col("l_returnflag") == F.lit("A"), F.lit(False))
    halves = bjkst.bjkst_sketch(li.select(flag_a.alias("half"), "l_orderkey"), key="l_orderkey", width=256, trials=5, by=["half"])
    stored = store(halves, "bjkst-lineitem-halves").drop("half")
    merged = bjkst.bjkst_merge(stored, bjkst.empty_bjkst_sketch(spark, 256, 5))
    per = bjkst.bjkst_estimate(merged)
    # One row per trial: the window spreads the median of the trial values.
    every_trial = F.collect_list("estimate").over(Window.partitionBy())
    return per.select("trial", "z", "size", upper_median_of_array(every_trial).alias("estimate"))


LINEITEM_SPLIT_MERGE_SQL = f"""
with {R.bjkst_state("select cast(l_orderkey as varchar) as key from lineitem", 256, 5)}
select trial, z, size,
       (select {R.upper_median("list(size * pow(2, z))")} from zt) as estimate
from zt
"""
