"""Upper median and median of means, including overflow and odd groups."""

import math

import pytest
from pyspark.sql import functions as F

from freqmoments.operators import combine, tidemark, tug_of_war


def test_upper_median_takes_position_n_div_2(spark):
    df = spark.createDataFrame([(v,) for v in [4, 1, 3, 2]], "value BIGINT")
    r = combine.upper_median(df, "value").first()
    assert (r["n"], r["median"]) == (4, 3)


def test_upper_median_by_group_with_repeats_and_nulls(spark):
    rows = [("a", 5), ("a", 5), ("a", 1), ("a", None), ("b", None), (None, 7), (None, 2)]
    rows += [("hot", v % 10) for v in range(1001)]
    df = spark.createDataFrame(rows, "g STRING, value BIGINT")
    got = {r["g"]: (r["n"], r["median"]) for r in combine.upper_median(df, "value", ["g"]).collect()}
    hot = sorted(v % 10 for v in range(1001))
    assert got == {"a": (3, 5), "b": (0, None), None: (2, 7), "hot": (1001, hot[500])}


def test_median_of_means_truncates_toward_zero(spark):
    rows = [("x", 1, -3), ("x", 1, -4), ("x", 2, 7), ("x", 3, 1), ("x", 3, 2), ("y", 1, None)]
    df = spark.createDataFrame(rows, "g STRING, block INT, value BIGINT")
    got = {r["g"]: (r["blocks"], r["estimate"]) for r in
           combine.median_of_means(df, "value", "block", ["g"]).collect()}
    # block means -3 (from -3.5), 7 and 1; sorted -3, 1, 7; position 1
    assert got == {"x": (3, 1)}


def _counters(spark, groups):
    rows = [(d, w, c) for d, group in enumerate(groups) for w, c in enumerate(group)]
    return spark.createDataFrame(rows, "d INT, w INT, counter BIGINT")


def test_tow_group_means(spark):
    est = tug_of_war.tow_estimate(_counters(spark, [(1, 2), (3, 4), (-2, -3)])).first()
    assert est["estimate"] == 6


def test_tow_mean_past_64_bit_sum(spark):
    est = tug_of_war.tow_estimate(_counters(spark, [(3000000000, 3000000001)])).first()
    assert est["estimate"] == 9000000003000000000


def test_tow_mean_overflow_raises(spark):
    with pytest.raises(Exception, match="64 bits"):
        tug_of_war.tow_estimate(_counters(spark, [(4000000000,)])).collect()


def test_tidemark_estimate_from_injected_z(spark):
    sketch = spark.createDataFrame([(t, z, True) for t, z in enumerate([2, 5, 3, 4])],
                                   "trial INT, z INT, nonempty BOOLEAN")
    est = tidemark.tidemark_estimate(sketch).first()["estimate"]
    assert math.isclose(est, 16 * math.sqrt(2))


def test_upper_median_matches_python_on_many_values(spark):
    import random
    rnd = random.Random(5)
    values = [rnd.randint(-50, 50) for _ in range(5001)]
    df = spark.createDataFrame([(v,) for v in values], "value BIGINT").repartition(5)
    got = combine.upper_median(df, "value").first()
    assert got["median"] == sorted(values)[len(values) // 2]
    assert combine.upper_median(df.where(F.lit(False)), "value").first()["n"] == 0


def test_upper_median_of_a_group_spanning_many_slices(spark):
    import random
    rnd = random.Random(9)
    big = [rnd.randint(0, 10 ** 9) for _ in range(20001)]
    rows = [("big", v) for v in big] + [("small", 4), ("small", 9)]
    df = spark.createDataFrame(rows, "g STRING, value BIGINT").repartition(6)
    got = {r["g"]: (r["n"], r["median"]) for r in combine.upper_median(df, "value", ["g"]).collect()}
    assert got == {"big": (20001, sorted(big)[10000]), "small": (2, 9)}


def test_median_of_means_without_groups(spark):
    rows = [(1, 10), (1, 11), (2, 4), (3, None), (4, -7)]
    df = spark.createDataFrame(rows, "block INT, value BIGINT")
    r = combine.median_of_means(df, "value", "block").first()
    # block means 10 (from 10.5), 4 and -7; sorted -7, 4, 10; position 1
    assert (r["blocks"], r["estimate"]) == (3, 4)
    assert combine.median_of_means(df.where(F.lit(False)), "value", "block").count() == 0
