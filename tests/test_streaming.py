"""Streaming jobs agree with batch answers, with replays, and across a restart."""

import datetime as dt
import os
import uuid

import pytest
from freqmoments.operators import bjkst, exact, tidemark, tug_of_war
from freqmoments.streaming import feed_streams as S

SCHEMA = ("event_id BIGINT, batch_id BIGINT, plate_id STRING, violation_code STRING, "
          "fine_cents BIGINT, event_time TIMESTAMP, arrival_time TIMESTAMP")


def _feed_batches():
    """Made-up feed deliveries: batch 2 is delivered twice, some plates are
    null or empty, and some rows are many days older than their batch."""
    base = dt.datetime(2016, 3, 1)
    plates = ["ABC1234", "abc1234", None, "", "BLANKPLATE", "XYZ9", "é😀"]
    batches, eid = [], 0
    for b in range(5):
        rows = []
        for i in range(40):
            eid += 1
            late = 12 if i % 13 == 0 and b > 1 else 0
            t = base + dt.timedelta(days=2 * b - late, hours=i)
            rows.append((eid, b, plates[i % 7] if i % 5 else f"P{i}", "21", 6500 + i, t,
                         base + dt.timedelta(days=2 * b + 1)))
        batches.append(rows)
    return batches[:3] + [batches[2]] + batches[3:]


def _write_files(spark, folder, batches):
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(
            os.path.join(folder, f"part-{uuid.uuid4().hex}"))


def _stream(spark, folder):
    return (spark.readStream.schema(S.FEED_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def _batch(spark, batches):
    return spark.createDataFrame([r for rows in batches for r in rows], SCHEMA)


def _run(spark, folder, root, start, **kw):
    start(_stream(spark, folder), root, **kw).awaitTermination()


@pytest.fixture
def feed(spark, scratch):
    batches = _feed_batches()
    folder = os.path.join(scratch, "feed")
    _write_files(spark, folder, batches)
    return folder, batches


def test_exact_moments_count_each_event_once(spark, scratch, feed):
    folder, batches = feed
    root = os.path.join(scratch, "state")
    _run(spark, folder, root, S.stream_exact_moments)
    events = _batch(spark, batches).dropDuplicates(["event_id"])
    want = exact.exact_moments(events, key="plate_id").first()
    assert S.exact_moments_result(spark, root).first() == want


def test_restart_from_checkpoint_matches_one_run(spark, scratch):
    batches = _feed_batches()
    folder = os.path.join(scratch, "feed")
    _write_files(spark, folder, batches[:3])
    root = os.path.join(scratch, "state")
    tow_root = os.path.join(scratch, "tow-state")
    _run(spark, folder, root, S.stream_exact_moments)
    _run(spark, folder, tow_root, S.stream_tow)
    _write_files(spark, folder, batches[3:])
    _run(spark, folder, root, S.stream_exact_moments)
    _run(spark, folder, tow_root, S.stream_tow)
    events = _batch(spark, batches).dropDuplicates(["event_id"])
    assert S.exact_moments_result(spark, root).first() == exact.exact_moments(events, key="plate_id").first()
    want = {(r["d"], r["w"]): r["counter"] for r in
            tug_of_war.tow_f2_counters(events, key="plate_id").collect()}
    got = {(r["d"], r["w"]): r["counter"] for r in S.tow_result(spark, tow_root).collect()}
    assert got == want


def test_tidemark_stream(spark, scratch, feed):
    folder, batches = feed
    root = os.path.join(scratch, "state")
    _run(spark, folder, root, S.stream_tidemark)
    want = {r["trial"]: r["z"] for r in
            tidemark.tidemark_sketch(_batch(spark, batches), key="plate_id").collect()}
    rows = S.tidemark_result(spark, root).collect()
    assert {r["trial"]: r["z"] for r in rows} == want
    est = tidemark.tidemark_f0(_batch(spark, batches), key="plate_id").first()["estimate"]
    assert {r["estimate"] for r in rows} == {est}


def test_bjkst_stream_equals_batch_sketch(spark, scratch, feed):
    folder, batches = feed
    root = os.path.join(scratch, "state")
    _run(spark, folder, root, S.stream_bjkst, width=16, trials=3)
    want = bjkst.bjkst_sketch(_batch(spark, batches), key="plate_id", width=16, trials=3)
    cols = ["trial", "z", "key", "level"]
    assert sorted(map(tuple, S.bjkst_result(spark, root, 16, 3).select(*cols).collect()), key=repr) == \
        sorted(map(tuple, want.select(*cols).collect()), key=repr)


def test_frequency_upsert_skips_applied_batches(spark, scratch, feed):
    folder, batches = feed
    root = os.path.join(scratch, "state")
    _run(spark, folder, root, S.stream_frequency_upsert)
    events = _batch(spark, batches).dropDuplicates(["event_id"])
    want = {r["key"]: r["freq"] for r in exact.key_frequencies(events, "plate_id").collect()}
    got = {r["key"]: r["freq"] for r in S.frequency_upsert_result(spark, root).collect()}
    assert got == want


def test_daily_distinct_drops_rows_behind_the_watermark(spark, scratch, feed):
    folder, batches = feed
    root = os.path.join(scratch, "state")
    _run(spark, folder, root, S.stream_daily_distinct)
    rows = [r for rows in batches for r in rows]
    latest = {}
    for r in rows:
        latest[r[1]] = max(latest.get(r[1], r[5]), r[5])
    kept = {}
    for r in rows:
        lower = [t for b, t in latest.items() if b < r[1]]
        if lower and r[5] < max(lower) - dt.timedelta(days=7):
            continue
        kept[r[0]] = r
    want = {}
    for r in kept.values():
        day = r[5].date()
        e, p = want.setdefault(day, (set(), set()))
        e.add(r[0])
        p.add(r[2])
    got = {r["day"]: (r["events"], r["plates"]) for r in S.daily_distinct_result(spark, root).collect()}
    assert got == {d: (len(e), len(p)) for d, (e, p) in want.items()}
    assert len(kept) < len({r[0] for r in rows})


def test_frequency_upsert_with_compaction_across_a_restart(spark, scratch):
    batches = _feed_batches()
    folder = os.path.join(scratch, "feed")
    root = os.path.join(scratch, "state")
    _write_files(spark, folder, batches[:4])
    _run(spark, folder, root, S.stream_frequency_upsert, compact_every=3)
    _write_files(spark, folder, batches[4:])
    _run(spark, folder, root, S.stream_frequency_upsert, compact_every=3)
    assert os.path.isdir(os.path.join(root, "frequencies")) and os.path.isdir(os.path.join(root, "deltas"))
    events = _batch(spark, batches).dropDuplicates(["event_id"])
    want = {r["key"]: r["freq"] for r in exact.key_frequencies(events, "plate_id").collect()}
    got = {r["key"]: r["freq"] for r in S.frequency_upsert_result(spark, root).collect()}
    assert got == want


def test_sketch_streams_resume_from_checkpoint(spark, scratch):
    batches = _feed_batches()
    folder = os.path.join(scratch, "feed")
    tide_root = os.path.join(scratch, "tidemark-state")
    bj_root = os.path.join(scratch, "bjkst-state")
    _write_files(spark, folder, batches[:2])
    _run(spark, folder, tide_root, S.stream_tidemark)
    _run(spark, folder, bj_root, S.stream_bjkst, width=16, trials=3)
    _write_files(spark, folder, batches[2:])
    _run(spark, folder, tide_root, S.stream_tidemark)
    _run(spark, folder, bj_root, S.stream_bjkst, width=16, trials=3)
    whole = _batch(spark, batches)
    want_z = {r["trial"]: r["z"] for r in tidemark.tidemark_sketch(whole, key="plate_id").collect()}
    assert {r["trial"]: r["z"] for r in S.tidemark_result(spark, tide_root).collect()} == want_z
    cols = ["trial", "z", "key", "level"]
    want = bjkst.bjkst_sketch(whole, key="plate_id", width=16, trials=3).select(*cols)
    got = S.bjkst_result(spark, bj_root, 16, 3).select(*cols)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
