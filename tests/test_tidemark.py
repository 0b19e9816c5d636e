"""Tidemark against its plain-Python twin, its merge laws and edge cases."""

import math

import pytest
from freqmoments.operators import tidemark
from tests.bags import bag, odd_keys, tidemark_z, upper_median


def _z(sketch):
    return [r["z"] for r in sketch.orderBy("trial").collect()]


def test_matches_python(spark):
    keys = odd_keys()
    assert _z(tidemark.tidemark_sketch(bag(spark, keys), trials=7)) == tidemark_z(keys, 7)
    est = tidemark.tidemark_f0(bag(spark, keys), trials=7).first()["estimate"]
    assert math.isclose(est, upper_median([2 ** (z + 0.5) for z in tidemark_z(keys, 7)]))


def test_empty_gives_zero(spark):
    sketch = tidemark.tidemark_sketch(bag(spark, []), trials=5)
    assert _z(sketch) == [0] * 5
    assert tidemark.tidemark_estimate(sketch).first()["estimate"] == 0.0


def test_merge_of_parts_equals_whole_and_is_idempotent(spark):
    keys = odd_keys()
    a, b = bag(spark, keys[:150]), bag(spark, keys[150:])
    sa, sb = tidemark.tidemark_sketch(a, trials=5), tidemark.tidemark_sketch(b, trials=5)
    whole = _z(tidemark.tidemark_sketch(bag(spark, keys), trials=5))
    assert _z(tidemark.tidemark_merge(sa, sb)) == whole
    assert _z(tidemark.tidemark_merge(sa, sa)) == _z(sa)


def test_merge_rejects_other_trials_or_seed(spark):
    df = bag(spark, ["A", "B"])
    with pytest.raises(ValueError):
        tidemark.tidemark_merge(tidemark.tidemark_sketch(df, trials=5), tidemark.tidemark_sketch(df, trials=4))
    with pytest.raises(ValueError):
        tidemark.tidemark_merge(tidemark.tidemark_sketch(df, seed=1), tidemark.tidemark_sketch(df, seed=2))


@pytest.mark.parametrize("trials", [0, -1, "5", 2.0])
def test_bad_trials_rejected_before_any_job(spark, trials):
    with pytest.raises(ValueError):
        tidemark.tidemark_sketch(bag(spark, ["A"]), trials=trials)


def test_grouped_sketch(spark):
    df = spark.createDataFrame([("a", "X"), ("a", "Y"), ("b", None)], "g STRING, key STRING")
    got = {(r["g"], r["trial"]): r["z"] for r in tidemark.tidemark_sketch(df, trials=3, by=["g"]).collect()}
    for g, keys in (("a", ["X", "Y"]), ("b", [None])):
        for t, z in enumerate(tidemark_z(keys, 3)):
            assert got[(g, t)] == z


def test_one_scan_whatever_the_trials(spark, tables_root):
    df = spark.read.parquet(f"{tables_root}/sf0.001/citations.parquet")
    plan = tidemark.tidemark_f0(df, key="plate_id", trials=9)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 or plan.count("Scan parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
