"""Tables as one file or many, without rows, and groups with awkward names."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from freqmoments.operators import bjkst, exact
from freqmoments.plans import citations, feed_streaming, reports, shared_tables
from freqmoments.sources.store import write_sketches
from freqmoments.streaming import feed_streams as S

JOBS = [feed_streaming.streamed_exact_moments, feed_streaming.streamed_tidemark, feed_streaming.streamed_bjkst,
        feed_streaming.streamed_tow, feed_streaming.streamed_daily_distinct, feed_streaming.upserted_plate_frequencies]


def _events(n: int = 90):
    """Made-up feed events in three batches, the second delivered twice."""
    start = dt.datetime(2016, 5, 1)
    rows = [(i, i // 30, f"P{i % 11}" if i % 7 else None, "21", 100, start + dt.timedelta(days=9 * (i // 30) + i % 3), start)
            for i in range(n)]
    return rows + rows[30:60]


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("job", JOBS)
def test_streams_read_a_file_and_a_folder_alike(spark, scratch, job):
    table = spark.createDataFrame(_events(), S.FEED_SCHEMA)
    folder, single = os.path.join(scratch, "many"), os.path.join(scratch, "one")
    table.repartition(4).write.parquet(f"{folder}/citation_feed.parquet")
    os.makedirs(single)
    table.toPandas().to_parquet(f"{single}/citation_feed.parquet", coerce_timestamps="us")
    many = _sorted(job(spark, folder))
    assert many and many == _sorted(job(spark, single))


def test_batches_that_span_micro_batches_count_whole(spark, scratch):
    rows, folder = _events(), os.path.join(scratch, "feed")
    for k in range(0, len(rows), 20):  # six files; every batch lies in two or more
        spark.createDataFrame(rows[k:k + 20], S.FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{k:03}")
        if k in (40, 100):  # stops, and goes on from its checkpoint
            for start, root in ((S.stream_frequency_upsert, "upsert"), (S.stream_daily_distinct, "daily")):
                stream = (spark.readStream.schema(S.FEED_SCHEMA).option("maxFilesPerTrigger", 1)
                          .option("recursiveFileLookup", "true").parquet(folder))
                start(stream, os.path.join(scratch, root)).awaitTermination()
    events = spark.createDataFrame(rows[:90], S.FEED_SCHEMA)
    assert _sorted(S.frequency_upsert_result(spark, os.path.join(scratch, "upsert"))) == _sorted(exact.key_frequencies(events, "plate_id"))
    days = S.daily_distinct_result(spark, os.path.join(scratch, "daily")).collect()
    assert len(days) == 9 and {r["events"] for r in days} == {10}


def test_stored_groups_keep_their_names(spark, scratch):
    names = ["2014", "02014", "", None, "a/b=c %"]
    df = spark.createDataFrame([(n, f"k{i % 9}") for i, n in enumerate(names * 9)], "source_file string, key string")
    sketch = bjkst.bjkst_sketch(df, width=4, trials=2, by=["source_file"])
    stored = write_sketches(sketch, os.path.join(scratch, "sketches"), "source_file")
    assert stored.dtypes == sketch.dtypes and _sorted(stored) == _sorted(sketch)
    assert {r["source_file"] for r in bjkst.bjkst_estimate(stored, by=["source_file"]).collect()} == set(names)


@pytest.fixture
def no_rows(spark, tables_root, scratch):
    for name in ("citations", "citation_feed", "lineitem", "orders", "events", "documents"):
        table = spark.read.parquet(os.path.join(tables_root, "sf0.001", f"{name}.parquet"))
        table.limit(0).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_answers_on_tables_without_rows(spark, no_rows):
    rows = lambda job: _sorted(job(spark, no_rows))
    trials = [(t, 0) for t in range(5)]
    assert rows(citations.merged_file_tidemark_sketches) == trials
    assert rows(citations.merged_file_bjkst_sketches) == [(*t, None, None) for t in trials]
    assert rows(citations.merged_file_tow_sketches) == [(d, w, 0) for d in range(3) for w in range(10)]
    assert rows(citations.file_bjkst_estimates) == []
    assert rows(citations.citation_column_profile) == sorted((c, 0, 0, 0, None) for c in citations.CITATION_COLUMNS)
    assert rows(shared_tables.key_column_moments) == sorted((*c, 0, 0, 0) for c in shared_tables.KEY_COLUMNS)
    assert rows(shared_tables.lineitem_split_merge) == [(*t, 0, 0.0) for t in trials]
    assert rows(feed_streaming.streamed_tow) == [(d, w, 0) for d in range(3) for w in range(10)]
    assert rows(feed_streaming.streamed_tidemark) == [(*t, math.sqrt(2)) for t in trials]
    assert all(r[2] is None for r in rows(reports.estimator_seed_sweep))
