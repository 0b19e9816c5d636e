"""Random small bags: every operator agrees with its plain-Python twin, whatever the partitioning."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from freqmoments.operators import bjkst, exact, tidemark, tug_of_war
from tests.bags import bag, bjkst_estimate, tidemark_z, tow_counters, tow_estimate

# Short keys from a small alphabet make repeats likely; null and '' are keys too.
KEYS = st.one_of(st.none(), st.text(alphabet="aAb 0é😀", max_size=3))
BAGS = st.lists(KEYS, max_size=60)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(keys=BAGS, parts=st.integers(1, 5))
def test_exact_moments(spark, keys, parts):
    freq = Counter(keys)
    got = exact.exact_moments(bag(spark, keys).repartition(parts)).first()
    assert (got["f1"], got["f0"], got["f2"]) == (len(keys), len(freq), sum(v * v for v in freq.values()))


@SETTINGS
@given(keys=BAGS, width=st.integers(1, 12), parts=st.integers(1, 5))
def test_bjkst(spark, keys, width, parts):
    got = bjkst.bjkst_f0(bag(spark, keys).repartition(parts), width=width, trials=3).first()["estimate"]
    assert got == bjkst_estimate(keys, width, 3)


@SETTINGS
@given(keys=BAGS, parts=st.integers(1, 5))
def test_tidemark(spark, keys, parts):
    sketch = tidemark.tidemark_sketch(bag(spark, keys).repartition(parts), trials=3)
    assert [r["z"] for r in sketch.orderBy("trial").collect()] == tidemark_z(keys, 3)


@SETTINGS
@given(keys=BAGS, width=st.integers(1, 7), depth=st.integers(1, 3), parts=st.integers(1, 5))
def test_tug_of_war(spark, keys, width, depth, parts):
    got = tug_of_war.tow_f2(bag(spark, keys).repartition(parts), width=width, depth=depth).first()["estimate"]
    assert got == tow_estimate(tow_counters(keys, width, depth), width, depth)
