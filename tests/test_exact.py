"""Exact moments on hand-worked bags, odd keys, laws and the driver tables."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from freqmoments.operators import exact
from freqmoments.sources.tables import key_projection, read_table
from tests.bags import bag, odd_keys

CASES = {
    "tiny": (["A", "A", "A", "B", "B", "C"], 6, 3, 14),
    "empty": ([], 0, 0, 0),
    "nulls": (["A", None, None, ""], 4, 3, 6),
    "unique": ([str(i) for i in range(10000)], 10000, 10000, 10000),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_hand_worked(spark, name):
    keys, f1, f0, f2 = CASES[name]
    df = bag(spark, keys)
    assert tuple(exact.exact_moments(df).first()) == (f1, f0, f2)
    assert exact.exact_f0(df).first()["f0"] == f0
    assert exact.exact_f2(df).first()["f2"] == f2


def test_one_hot_key(spark):
    df = spark.range(100000).select(F.lit("A").alias("key"))
    assert exact.exact_f2(df).first()["f2"] == 10_000_000_000


def test_odd_keys_match_python(spark):
    keys = odd_keys()
    freq = Counter(keys)
    m = exact.exact_moments(bag(spark, keys)).first()
    assert (m["f1"], m["f0"], m["f2"]) == (len(keys), len(freq), sum(v * v for v in freq.values()))
    got = {r["key"]: r["freq"] for r in exact.key_frequencies(bag(spark, keys)).collect()}
    assert got == dict(freq)


def test_grouped_moments_keep_null_group(spark):
    df = spark.createDataFrame([("g", "A"), ("g", "A"), (None, "B"), (None, None)], "grp STRING, key STRING")
    rows = {r["grp"]: tuple(r)[1:] for r in exact.exact_moments(df, by=["grp"]).collect()}
    assert rows == {"g": (2, 1, 4), None: (2, 2, 2)}


def test_f2_overflow_raises(spark):
    freq = spark.createDataFrame([("A", 3037000500), ("B", 3037000500)], "key STRING, freq BIGINT")
    with pytest.raises(Exception, match="64 bits"):
        exact.moments_of_frequencies(freq).collect()


def test_f2_past_64_bits_summed_exactly_before_check(spark):
    freq = spark.createDataFrame([("A", 3037000499)], "key STRING, freq BIGINT")
    assert exact.moments_of_frequencies(freq).first()["f2"] == 3037000499 ** 2


def test_frequency_histogram_laws(spark):
    keys = odd_keys()
    hist = exact.frequency_histogram(bag(spark, keys)).collect()
    freq = Counter(keys)
    assert sum(r["keys"] for r in hist) == len(freq)
    assert sum(r["freq"] * r["keys"] for r in hist) == len(keys)
    assert sum(r["freq"] ** 2 * r["keys"] for r in hist) == sum(v * v for v in freq.values())


def test_union_distinct(spark):
    a = bag(spark, ["A", "A", None, "", "B"])
    b = bag(spark, ["B", None, "C", "c"])
    r = exact.union_distinct(a, b).first()
    assert tuple(r) == (4, 4, 6, 2)
    assert r["in_either"] + r["in_both"] == r["in_first"] + r["in_second"]


def test_doubling_rows_multiplies_f2_by_four(spark):
    df = bag(spark, odd_keys())
    once = exact.exact_f2(df).first()["f2"]
    twice = exact.exact_f2(df.unionByName(df)).first()["f2"]
    assert twice == 4 * once


@pytest.mark.parametrize("column,f1,f0,f2", [
    ("l_orderkey", 60000, 14743, 298996),
    ("l_partkey", 60000, 2000, 1858320),
])
def test_lineitem_keys(spark, tables_root, column, f1, f0, f2):
    li = read_table(spark, os.path.join(tables_root, "sf0.01"), "lineitem")
    m = exact.exact_moments(key_projection(li, column)).first()
    assert (m["f1"], m["f0"], m["f2"]) == (f1, f0, f2)


def test_repartitioning_changes_nothing(spark):
    df = bag(spark, odd_keys())
    a = exact.exact_moments(df).first()
    b = exact.exact_moments(df.repartition(7)).first()
    assert a == b


def test_command_path_reads_only_the_key_column(spark, tables_root):
    from freqmoments.sources.tables import read_raw_records
    path = os.path.join(tables_root, "sf0.001", "citations.parquet")
    keys = key_projection(read_raw_records(spark, path, "parquet"))
    plan = exact.exact_f2(keys)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<plate_id:string>" in plan
    assert "EvalPython" not in plan


def test_callers_filter_reaches_the_scan(spark, tables_root):
    feed = read_table(spark, os.path.join(tables_root, "sf0.001"), "citation_feed")
    plan = exact.exact_moments(feed.where(F.col("violation_code") == "21"), key="plate_id") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(violation_code), EqualTo(violation_code,21)]" in plan
