"""Streaming jobs over the citation feed, run until the delivered files are consumed.

Each job reads `citation_feed` from the tables folder as a file stream, runs
its streaming query with an available-now trigger into a fresh state folder
under the shared checkpoint folder, and stores the final answer as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqmoments.plans import reference_sql as R
from freqmoments.sources.store import new_table_path, store
from freqmoments.sources.tables import KEY
from freqmoments.streaming import feed_streams as S

# Matches the table whether it is one file or a folder of files.
FEED_PATTERN = "citation_feed.parque[t]"
# Files taken in one micro-batch, so that a backlog is worked off in steps.
FILES_PER_TRIGGER = 64


def _run(spark: SparkSession, folder: str, name: str, start) -> str:
    root = new_table_path(spark, name)
    query = start(S.read_feed_stream(spark, f"{folder}/{FEED_PATTERN}", files_per_trigger=FILES_PER_TRIGGER), root)
    query.awaitTermination()
    return root


def streamed_exact_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Exact events, distinct plates and plate F2 of the streamed feed."""
    root = _run(spark, folder, "stream-exact", S.stream_exact_moments)
    return store(S.exact_moments_result(spark, root), "stream-exact-result")


STREAMED_EXACT_MOMENTS_SQL = """
with e as (select distinct event_id, plate_id from citation_feed),
k as (select plate_id, count(*) as c from e group by plate_id)
select cast(sum(c) as bigint) as f1, cast(count(*) as bigint) as f0, cast(sum(c * c) as bigint) as f2
from k
"""


def streamed_tidemark(spark: SparkSession, folder: str) -> DataFrame:
    """Per-trial Tidemark state of the streamed feed plates, with the estimate."""
    root = _run(spark, folder, "stream-tidemark", S.stream_tidemark)
    return store(S.tidemark_result(spark, root), "stream-tidemark-result")


STREAMED_TIDEMARK_SQL = f"""
with tz as (select cast(t.range as integer) as trial,
                   coalesce(max({R.key_level('plate_id', 't.range')}), 0) as z
            from range(5) t left join citation_feed on true group by all)
select trial, z, (select {R.upper_median("list(pow(2, z + 0.5))")} from tz) as estimate from tz
"""


def streamed_tow(spark: SparkSession, folder: str) -> DataFrame:
    """Tug-of-War counters of the streamed feed's distinct events."""
    root = _run(spark, folder, "stream-tow", S.stream_tow)
    return store(S.tow_result(spark, root), "stream-tow-result")


STREAMED_TOW_SQL = f"""
with e as (select distinct event_id, plate_id from citation_feed)
select cast(d.range as integer) as d, cast(w.range as integer) as w,
       cast(sum({R.sign('plate_id', 'd.range', 'w.range')}) as bigint) as counter
from e, range(3) d, range(10) w group by all
"""


def streamed_bjkst(spark: SparkSession, folder: str) -> DataFrame:
    """The BJKST sketch of the streamed feed plates, updated per micro-batch."""
    root = _run(spark, folder, "stream-bjkst", S.stream_bjkst)
    return store(S.bjkst_result(spark, root), "stream-bjkst-result").select("trial", "z", KEY, "level")


STREAMED_BJKST_SQL = f"""
with {R.bjkst_state("select plate_id as key from citation_feed", 5200, 5)}
select zt.trial, zt.z, lv.key, lv.level
from zt left join lv on lv.trial = zt.trial and lv.level >= zt.z
"""


def streamed_daily_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events and plates per UTC day, rows behind a 7-day batch watermark dropped."""
    root = _run(spark, folder, "stream-daily", S.stream_daily_distinct)
    return store(S.daily_distinct_result(spark, root), "stream-daily-result").select(
        "day", "events", "plates")


STREAMED_DAILY_DISTINCT_SQL = """
with b as (select batch_id, max(event_time) as mx from citation_feed group by batch_id),
w as (select batch_id, max(mx) over (order by batch_id rows between unbounded preceding and 1 preceding)
                       - interval 7 days as wm from b),
kept as (select distinct f.event_id, f.plate_id, cast(timezone('UTC', f.event_time) as date) as day
         from citation_feed f join w using (batch_id)
         where w.wm is null or f.event_time >= w.wm),
k as (select day, plate_id, count(*) as c from kept group by all)
select day, cast(sum(c) as bigint) as events, cast(count(*) as bigint) as plates from k group by day
"""


def upserted_plate_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Plate frequencies of distinct events, upserted into a stored table batch by batch."""
    root = _run(spark, folder, "stream-upsert", S.stream_frequency_upsert)
    return store(S.frequency_upsert_result(spark, root), "stream-upsert-result").select(
        KEY, F.col("freq").cast("bigint").alias("freq"))


UPSERTED_PLATE_FREQUENCIES_SQL = """
with e as (select distinct event_id, plate_id from citation_feed)
select plate_id as key, cast(count(*) as bigint) as freq from e group by plate_id
"""
