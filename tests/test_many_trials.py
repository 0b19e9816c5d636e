"""Commands with more trials and counters than fit into one projection."""

from __future__ import annotations

import pytest

from freqmoments.functions.hashing import LANES_PER_ROW
from freqmoments.operators import bjkst, tidemark, tug_of_war
from freqmoments.plans.commands import run_requests
from tests.bags import bag


def _keys(spark):
    return bag(spark, [f"k{i % 61}" for i in range(300)] + [None, "", ""])


def test_first_trials_do_not_depend_on_the_number_of_trials(spark):
    many, few = 2 * LANES_PER_ROW + 3, 5
    keys = _keys(spark)
    for sketch, columns in ((tidemark.tidemark_sketch, ["trial", "z"]), (bjkst.bjkst_sketch, ["trial", "z", "key", "level"])):
        options = {"width": 16} if sketch is bjkst.bjkst_sketch else {}
        short, long = (sketch(keys, trials=n, **options).select(*columns).collect() for n in (few, many))
        assert {r["trial"] for r in long} == set(range(many))
        assert sorted(map(str, short)) == sorted(str(r) for r in long if r["trial"] < few)


def test_many_counters_equal_few(spark):
    keys = _keys(spark)
    few = {(r["d"], r["w"]): r["counter"] for r in tug_of_war.tow_sketch(keys, width=70, depth=2).collect()}
    many = {(r["d"], r["w"]): r["counter"] for r in tug_of_war.tow_sketch(keys, width=70, depth=LANES_PER_ROW).collect()}
    assert len(many) == 70 * LANES_PER_ROW and few == {k: many[k] for k in few}


@pytest.mark.parametrize("rows", [0, 400])
def test_long_requests_end_beside_short_ones(spark, rows):
    table = spark.createDataFrame([(f"k{i % 97}",) for i in range(rows)], "plate string")
    argvs = [["tidemark", "5000"], ["exactF0"], ["BJKST", "8", "200"], ["ToW", "3000", "40"], ["tidemark", "3"]]
    requests = spark.createDataFrame([(i, "t.plate", a) for i, a in enumerate(argvs)], "request_id long, input_name string, argv array<string>")
    got = {r["request_id"]: r["estimate"] for r in run_requests(requests, {"t": table}).collect()}
    if not rows:
        assert set(got.values()) == {0.0} and len(got) == 5
        return
    f2 = sum(n * n for n in [rows // 97 + (i < rows % 97) for i in range(97)])
    assert got[1] == 97 and got[2] == pytest.approx(97, rel=0.3) and got[3] == pytest.approx(f2, rel=0.1)
    assert 97 / 4 < got[0] < 97 * 4
