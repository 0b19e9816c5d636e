"""Hash bucket counts and level histograms against plain-Python twins, with their laws."""

from collections import Counter

import pytest

from freqmoments.operators import hash_jobs
from tests.bags import bag, h, level, odd_keys


@pytest.mark.parametrize("buckets", [1, 7, 1024])
def test_bucket_counts(spark, buckets):
    keys = odd_keys()
    freq = Counter(keys)
    want_rows, want_keys = Counter(), Counter()
    for k, f in freq.items():
        b = h(k, 0) % buckets
        want_rows[b] += f
        want_keys[b] += 1
    got = {r["bucket"]: (r["rows"], r["keys"]) for r in
           hash_jobs.hash_bucket_counts(bag(spark, keys), buckets=buckets).collect()}
    assert got == {b: (want_rows[b], want_keys[b]) for b in want_rows}
    assert sum(r for r, _ in got.values()) == len(keys)
    assert sum(k for _, k in got.values()) == len(freq)


def test_level_histogram(spark):
    keys = odd_keys()
    distinct = set(keys)
    rows = hash_jobs.hash_level_histogram(bag(spark, keys), trials=3).collect()
    for t in range(3):
        counts = Counter(level(k, t) for k in distinct)
        got = {r["level"]: (r["keys"], r["at_least"]) for r in rows if r["trial"] == t}
        want = {j: (n, sum(m for i, m in counts.items() if i >= j)) for j, n in counts.items()}
        assert got == want
        assert got[min(got)][1] == len(distinct)


def test_bad_bucket_count_rejected(spark):
    with pytest.raises(ValueError):
        hash_jobs.hash_bucket_counts(bag(spark, ["A"]), buckets=0)
