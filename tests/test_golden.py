"""Recorded estimates for lineitem.l_orderkey at sf0.01 (F0 = 14743, F2 = 298996), seed 42.

These values were computed independently (NumPy and DuckDB) from the hash
definition; the Spark operators must reproduce them exactly.
"""

import math
import os

import pytest

from freqmoments.operators import bjkst, tidemark, tug_of_war
from freqmoments.sources.tables import key_projection, read_table


@pytest.fixture(scope="module")
def orderkeys(spark, tables_root):
    li = read_table(spark, os.path.join(tables_root, "sf0.01"), "lineitem")
    return key_projection(li, "l_orderkey")


def test_tidemark_five_trials(orderkeys):
    z = [r["z"] for r in tidemark.tidemark_sketch(orderkeys, trials=5).orderBy("trial").collect()]
    assert z == [15, 18, 12, 13, 16]
    est = tidemark.tidemark_f0(orderkeys, trials=5).first()["estimate"]
    assert math.isclose(est, 46340.95001184158)


def test_bjkst_width_256(orderkeys):
    rows = bjkst.bjkst_values(orderkeys, width=256, trials=5).orderBy("trial").collect()
    assert [(r["z"], r["size"]) for r in rows] == [(6, 216), (6, 228), (6, 242), (7, 132), (6, 223)]
    assert bjkst.bjkst_f0(orderkeys, width=256).first()["estimate"] == 14592


def test_bjkst_width_5200(orderkeys):
    assert bjkst.bjkst_f0(orderkeys, width=5200).first()["estimate"] == 14868


@pytest.mark.parametrize("width,depth,means,estimate", [
    (10, 3, [124397, 138552, 136441], 136441),
    (60, 5, [343939, 231074, 269064, 268042, 326345], 269064),
])
def test_tug_of_war(orderkeys, width, depth, means, estimate):
    counters = tug_of_war.tow_f2_counters(orderkeys, width=width, depth=depth)
    got = [r["mean"] for r in tug_of_war.group_means(counters).orderBy("d").collect()]
    assert got == means
    assert tug_of_war.tow_f2(orderkeys, width=width, depth=depth).first()["estimate"] == estimate
