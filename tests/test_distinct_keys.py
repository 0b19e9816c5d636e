"""Sketches of distinct keys equal those of the rows behind them."""

from __future__ import annotations

from freqmoments.operators import bjkst, exact, tidemark, tug_of_war


def test_distinct_keys_give_the_sketches_of_all_rows(spark):
    rows = [(g, k) for g in ("a", "", None) for i in range(900) for k in (f"{g}{i % 331}", None if i % 7 else "")]
    rows += [("one", "x" * 90), ("two", "p"), ("two", "q")]
    df = spark.createDataFrame(rows, "g string, key string").repartition(5)
    freq = exact.key_frequencies(df, by=["g"])
    by = {"by": ["g"]}

    def same(left, right):
        assert left.schema.names == right.schema.names and left.dtypes == right.dtypes
        assert sorted(map(str, left.collect())) == sorted(map(str, right.collect()))

    same(tidemark.tidemark_sketch(freq, trials=7, distinct=True, **by), tidemark.tidemark_sketch(df, trials=7, **by))
    same(tug_of_war.tow_sketch(freq, width=70, depth=2, weight="freq", distinct=True, **by), tug_of_war.tow_sketch(df, width=70, depth=2, **by))
    shapes = [(8, 3), (64, 5), (5200, 2)]
    same(bjkst.bjkst_shape_values(freq, shapes, distinct=True, **by), bjkst.bjkst_shape_values(df, shapes, **by))
