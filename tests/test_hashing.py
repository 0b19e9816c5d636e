"""The seeded hash in Spark agrees with a plain-Python MD5 of the same text."""

import pytest
from pyspark.sql import functions as F

from freqmoments.functions.hashing import hash_level, key_level, lane_hash, sign_lane
from tests.bags import bag, h, level, odd_keys

GOLDEN = [
    ("A", 475268504581725763, 0),
    ("", 239441248539835640, 3),
    (None, 1011609659705920278, 1),
    ("é😀", 585418547629674225, 0),
    ("CAAAM", 852339007032932277, 0),
    ("AAABA", 996338815279471991, 0),
]


def test_golden_values(spark):
    df = bag(spark, [k for k, _, _ in GOLDEN])
    rows = df.select("key", lane_hash(F.col("key"), 42, 0).alias("h"),
                     key_level(F.col("key"), 42, 0).alias("level")).collect()
    got = {r["key"]: (r["h"], r["level"]) for r in rows}
    for key, want_h, want_level in GOLDEN:
        assert got[key] == (want_h, want_level)
        assert h(key, 0) == want_h and level(key, 0) == want_level


def test_spark_matches_python_on_odd_keys(spark):
    keys = sorted(set(odd_keys()), key=lambda k: (k is None, k or ""))
    df = bag(spark, keys)
    cols = [lane_hash(F.col("key"), 7, t).alias(f"h{t}") for t in range(3)]
    cols += [key_level(F.col("key"), 7, t).alias(f"l{t}") for t in range(3)]
    for r in df.select("key", *cols).collect():
        for t in range(3):
            assert r[f"h{t}"] == h(r["key"], t, 7)
            assert r[f"l{t}"] == level(r["key"], t, 7)


def test_level_of_zero_hash_is_60(spark):
    df = spark.createDataFrame([(0,), (1,), (8,), (2 ** 59,)], "h BIGINT")
    got = [r[0] for r in df.select(hash_level(F.col("h"))).collect()]
    assert got == [60, 0, 3, 59]


def test_null_and_empty_are_different_keys(spark):
    r = bag(spark, [None, ""]).select(lane_hash(F.col("key"), 42, 0).alias("h")).collect()
    assert r[0]["h"] != r[1]["h"]


def test_column_seed_equals_literal_seed(spark):
    df = bag(spark, ["A", None, "B"]).withColumn("seed", F.lit(42))
    r = df.select(lane_hash(F.col("key"), F.col("seed"), F.lit("1.0")).alias("a"),
                  lane_hash(F.col("key"), 42, "1.0").alias("b")).collect()
    assert all(x["a"] == x["b"] for x in r)


@pytest.mark.parametrize("d,w,lane", [(0, 0, "0.0"), (2, 59, "2.0"), (1, 60, "1.1"), (0, 125, "0.2")])
def test_sign_lane(d, w, lane):
    assert sign_lane(d, w) == lane
