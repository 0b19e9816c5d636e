"""BJKST: injected levels, its plain-Python twin, merge, update and storage."""

import pytest
from freqmoments.operators import bjkst
from freqmoments.sources.store import store
from tests.bags import bag, bjkst_estimate, bjkst_trial, odd_keys

INJECTED = [("a", 0), ("b", 0), ("c", 1), ("d", 2), ("e", 3), ("f", 1)]


def _closed(spark, entries, width):
    cands = spark.createDataFrame([(0, k, lv) for k, lv in entries], "trial INT, key STRING, level INT")
    starts = spark.createDataFrame([(0, 0)], "trial INT, start INT")
    r = bjkst.closed_form(cands, starts, width, []).first()
    return r["z"], r["size"]


@pytest.mark.parametrize("width,z,size", [(6, 0, 6), (4, 1, 4), (3, 2, 2)])
def test_injected_levels(spark, width, z, size):
    assert _closed(spark, INJECTED, width) == (z, size)


def test_overflowing_top_level_empties_the_sample(spark):
    assert _closed(spark, [("c", 1), ("f", 1)], 1) == (2, 0)


def _sketch_table(spark, z, entries, width=1, trials=1):
    rows = [(42, width, trials, 0, z, k, lv) for k, lv in entries] or [(42, width, trials, 0, z, None, None)]
    return spark.createDataFrame(
        rows, "seed BIGINT, width INT, trials INT, trial INT, z INT, key STRING, level INT")


def test_merge_keeps_z_of_an_empty_sample(spark):
    empty = _sketch_table(spark, 2, [])
    other = _sketch_table(spark, 0, [("g", 1)])
    merged = bjkst.bjkst_merge(empty, other).collect()
    assert [(r["z"], r["key"], r["level"]) for r in merged] == [(2, None, None)]


def _state(sketch):
    out = {}
    for r in sketch.collect():
        z, entries = out.setdefault(r["trial"], (r["z"], {}))
        assert z == r["z"]
        if r["level"] is not None:
            entries[r["key"]] = r["level"]
    return out


@pytest.mark.parametrize("width", [1, 8, 64, 1000])
def test_sketch_matches_python(spark, width):
    keys = odd_keys()
    got = _state(bjkst.bjkst_sketch(bag(spark, keys), width=width, trials=3))
    assert got == {t: bjkst_trial(keys, width, t) for t in range(3)}


def test_level_floor_path_matches_python(spark):
    # Enough distinct keys that the pilot count sets a level floor above 0.
    keys = [f"K{i}" for i in range(6000)] + ["K1"] * 500 + [None, ""]
    got = _state(bjkst.bjkst_sketch(bag(spark, keys), width=8, trials=3))
    assert got == {t: bjkst_trial(keys, 8, t) for t in range(3)}
    est = bjkst.bjkst_f0(bag(spark, keys), width=8, trials=3).first()["estimate"]
    assert est == bjkst_estimate(keys, 8, 3)


def test_exact_when_f0_fits(spark):
    assert bjkst.bjkst_f0(bag(spark, ["A", "A", "A", "B", "B", "C"]), width=3).first()["estimate"] == 3
    assert bjkst.bjkst_f0(bag(spark, ["A", None, None, ""]), width=3).first()["estimate"] == 3


def test_empty_gives_zero_and_keeps_a_row_per_trial(spark):
    sketch = bjkst.bjkst_sketch(bag(spark, []), width=5, trials=4)
    assert sorted((r["trial"], r["z"], r["key"]) for r in sketch.collect()) == [(t, 0, None) for t in range(4)]
    assert bjkst.bjkst_f0(bag(spark, []), width=5).first()["estimate"] == 0.0


def test_unique_keys_do_not_collapse(spark):
    keys = [str(i) for i in range(10000)]
    est = bjkst.bjkst_f0(bag(spark, keys), width=50).first()["estimate"]
    assert est == bjkst_estimate(keys, 50, 5)
    assert 5000 < est < 20000


def test_merge_of_parts_equals_whole(spark):
    keys = odd_keys()
    a = store(bjkst.bjkst_sketch(bag(spark, keys[:200]), width=16, trials=3), "test-a")
    b = store(bjkst.bjkst_sketch(bag(spark, keys[150:]), width=16, trials=3), "test-b")
    whole = _state(bjkst.bjkst_sketch(bag(spark, keys), width=16, trials=3))
    assert _state(bjkst.bjkst_merge(a, b)) == whole
    assert _state(bjkst.bjkst_merge(a, a)) == _state(a)


def test_update_equals_sketch_of_both(spark):
    keys = odd_keys()
    stored = store(bjkst.bjkst_sketch(bag(spark, keys[:250]), width=16, trials=3), "test-stored")
    updated = bjkst.bjkst_update(stored, bag(spark, keys[250:] + keys[:10]))
    assert _state(updated) == _state(bjkst.bjkst_sketch(bag(spark, keys), width=16, trials=3))


def test_merge_rejects_other_width(spark):
    df = bag(spark, ["A", "B"])
    with pytest.raises(ValueError):
        bjkst.bjkst_merge(bjkst.bjkst_sketch(df, width=4), bjkst.bjkst_sketch(df, width=5))


def test_parquet_round_trip_keeps_empty_trials_and_null_key(spark, scratch):
    sketch = bjkst.bjkst_sketch(bag(spark, [None, "A"]), width=1, trials=4)
    sketch.write.parquet(f"{scratch}/sketch")
    back = spark.read.parquet(f"{scratch}/sketch")
    assert _state(back) == _state(sketch)
    assert bjkst.bjkst_sketch_estimate(back).first() == bjkst.bjkst_sketch_estimate(sketch).first()


def test_estimate_read_from_sketch_equals_f0(spark):
    df = bag(spark, odd_keys())
    from_sketch = bjkst.bjkst_sketch_estimate(bjkst.bjkst_sketch(df, width=32)).first()["estimate"]
    assert from_sketch == bjkst.bjkst_f0(df, width=32).first()["estimate"]


def test_grouped_with_null_group(spark):
    rows = [("a", f"k{i}") for i in range(40)] + [(None, "x"), (None, None), (None, "x")]
    df = spark.createDataFrame(rows, "g STRING, key STRING")
    got = {r["g"]: r["estimate"] for r in bjkst.bjkst_f0(df, width=8, trials=3, by=["g"]).collect()}
    assert got == {"a": bjkst_estimate([f"k{i}" for i in range(40)], 8, 3), None: 2.0}


def test_shapes_from_one_scan_equal_single_runs(spark):
    df = bag(spark, odd_keys())
    shapes = [(8, 3), (64, 5), (16, 1)]
    got = {(r["width"], r["trials"]): r["estimate"] for r in bjkst.bjkst_shape_values(df, shapes).collect()}
    for w, t in shapes:
        assert got[(w, t)] == bjkst_estimate(odd_keys(), w, t)


def test_plan_has_no_python(spark, tables_root):
    df = spark.read.parquet(f"{tables_root}/sf0.001/citations.parquet")
    plan = bjkst.bjkst_f0(df, key="plate_id", width=64)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan


@pytest.mark.parametrize("other", [dict(seed=7), dict(trials=4), dict(width=9)])
def test_merge_rejects_any_other_parameter(spark, other):
    df = bag(spark, ["A", "B", None])
    base = dict(width=8, trials=3, seed=42)
    with pytest.raises(ValueError):
        bjkst.bjkst_merge(bjkst.bjkst_sketch(df, **base), bjkst.bjkst_sketch(df, **{**base, **other}))


def test_update_with_nothing_new_changes_nothing(spark):
    keys = odd_keys()
    stored = store(bjkst.bjkst_sketch(bag(spark, keys), width=16, trials=3), "test-stored")
    assert _state(bjkst.bjkst_update(stored, bag(spark, []))) == _state(stored)
    assert _state(bjkst.bjkst_update(stored, bag(spark, keys[:50] * 2))) == _state(stored)
