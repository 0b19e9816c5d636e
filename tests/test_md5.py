"""Hashing many keys at once gives the hashes of the column expressions."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from freqmoments.functions.hashing import hash_level, key_tag, lane_hash
from freqmoments.functions.md5 import ROOM, TaggedKeys, larger_batches, levels
from freqmoments.plans import reports
from tests.bags import bag


def test_batches_hash_like_columns(spark):
    keys = [None, "", "n", "naïve ☃", *["x" * n for n in (1, ROOM - 8, ROOM - 7, ROOM - 6, ROOM - 5, ROOM, 64, 500)], *map(str, range(300))]
    for seed, lane in ((0, 0), (42, "2.0"), (-7, 11), (99, "10.3")):
        h = lane_hash(F.col("key"), seed, lane)
        rows = bag(spark, keys).select(key_tag(F.col("key")).alias("tag"), h.alias("h"), hash_level(h).alias("level")).collect()
        found = TaggedKeys(pa.array([r["tag"] for r in rows])).hashes(seed, lane)
        assert found.tolist() == [r["h"] for r in rows]
        assert levels(found).tolist() == [r["level"] for r in rows]


def test_batches_are_put_together_without_loss():
    batches = [pa.RecordBatch.from_pydict({"a": list(range(i, i + 3))}) for i in range(0, 21, 3)]
    found = [columns[0].to_pylist() for columns in larger_batches(iter(batches), rows=5)]
    assert sum(found, []) == list(range(21)) and [len(x) for x in found] == [6, 6, 6, 3]


def test_seed_sweep_hashes_no_key_in_the_column_engine(spark, tmp_path):
    """A hundred seeds take some hundreds of hashes a key, so they are taken for whole batches."""
    freq = bag(spark, ["a", "b", None]).groupBy("key").count().withColumnRenamed("count", "freq")
    plan = reports._seed_sketches(freq, 2, 5, 10, 3)._jdf.queryExecution().toString()
    assert "MapInArrow" in plan and "md5" not in plan
    rows = reports._seed_sketches(freq, 2, 5, 10, 3).groupBy("sketch", "seed", "i").agg(F.sum("n").alias("n")).collect()
    assert [r["n"] for r in rows if r["sketch"] == "levels"] == [3] * 10
