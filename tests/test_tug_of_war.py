"""Tug-of-War counters against their plain-Python twin, and their laws."""

import pytest
from pyspark.sql import functions as F

from freqmoments.operators import exact, tug_of_war
from tests.bags import bag, odd_keys, tow_counters, tow_estimate


def _counters(df):
    return {(r["d"], r["w"]): r["counter"] for r in df.collect()}


@pytest.mark.parametrize("width,depth", [(10, 3), (61, 2)])
def test_matches_python(spark, width, depth):
    keys = odd_keys()
    want = tow_counters(keys, width, depth)
    got = _counters(tug_of_war.tow_f2_counters(bag(spark, keys), width=width, depth=depth))
    assert got == want
    est = tug_of_war.tow_f2(bag(spark, keys), width=width, depth=depth).first()["estimate"]
    assert est == tow_estimate(want, width, depth)


def test_weighted_frequency_vector_gives_same_counters(spark):
    df = bag(spark, odd_keys())
    direct = _counters(tug_of_war.tow_f2_counters(df))
    weighted = _counters(tug_of_war.tow_f2_counters(exact.key_frequencies(df), weight="freq"))
    assert direct == weighted


def test_one_key_is_exact(spark):
    df = spark.range(5000).select(F.lit("only").alias("key"))
    assert tug_of_war.tow_f2(df).first()["estimate"] == 5000 ** 2


def test_doubling_rows_doubles_counters(spark):
    df = bag(spark, odd_keys())
    once = _counters(tug_of_war.tow_f2_counters(df))
    twice = _counters(tug_of_war.tow_f2_counters(df.unionByName(df)))
    assert twice == {k: 2 * v for k, v in once.items()}


def test_empty_gives_zero_counters_and_estimate(spark):
    df = bag(spark, [])
    assert set(_counters(tug_of_war.tow_f2_counters(df)).values()) == {0}
    assert tug_of_war.tow_f2(df).first()["estimate"] == 0


def test_merge_adds_and_counts_twice(spark):
    keys = odd_keys()
    a = tug_of_war.tow_sketch(bag(spark, keys[:100]))
    b = tug_of_war.tow_sketch(bag(spark, keys[100:]))
    whole = _counters(tug_of_war.tow_f2_counters(bag(spark, keys)))
    assert _counters(tug_of_war.tow_merge(a, b).select("d", "w", "counter")) == whole
    twice = _counters(tug_of_war.tow_merge(a, a))
    assert twice == {k: 2 * v for k, v in _counters(a).items()}


def test_merge_rejects_other_shape(spark):
    df = bag(spark, ["A"])
    with pytest.raises(ValueError):
        tug_of_war.tow_merge(tug_of_war.tow_sketch(df, width=10), tug_of_war.tow_sketch(df, width=11))


def test_smaller_shape_read_from_larger_sketch(spark):
    df = bag(spark, odd_keys())
    big = tug_of_war.tow_f2_counters(df, width=60, depth=5)
    small = tug_of_war.tow_estimate(tug_of_war.tow_shape(big, 10, 3)).first()["estimate"]
    assert small == tug_of_war.tow_f2(df, width=10, depth=3).first()["estimate"]


def test_hot_key_is_not_shuffled_per_row(spark, tables_root):
    df = spark.read.parquet(f"{tables_root}/sf0.001/citations.parquet")
    plan = tug_of_war.tow_f2(df, key="plate_id")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashAggregate" in plan


def test_one_scan_whatever_the_shape(spark, tables_root):
    df = spark.read.parquet(f"{tables_root}/sf0.001/citations.parquet")
    for width, depth in ((10, 3), (100, 9)):
        plan = tug_of_war.tow_sketch(df, key="plate_id", width=width, depth=depth)._jdf \
            .queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1


@pytest.mark.parametrize("other", [dict(seed=7), dict(depth=4), dict(width=9)])
def test_merge_rejects_any_other_parameter(spark, other):
    df = bag(spark, ["A", "B", None])
    base = dict(width=8, depth=3, seed=42)
    with pytest.raises(ValueError):
        tug_of_war.tow_merge(tug_of_war.tow_sketch(df, **base), tug_of_war.tow_sketch(df, **{**base, **other}))
