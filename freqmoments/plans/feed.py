"""Batch jobs over the citation feed.

`citation_feed` holds citation events delivered in numbered batches. Some
batches were delivered twice, so an event can appear twice; copies share the
`event_id` and are identical. Days are UTC calendar days of `event_time`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqmoments.operators import bjkst, combine, exact, tug_of_war
from freqmoments.plans import reference_sql as R
from freqmoments.sources.store import new_table_path, write_sketches
from freqmoments.sources.tables import read_table

FEED = "citation_feed"


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED)


def distinct_events(feed: DataFrame) -> DataFrame:
    """One row per event_id. Copies are identical, so any copy serves.

    A hash shuffle on event_id: ids are near-unique, so no key is hot.
    """
    return feed.dropDuplicates(["event_id"])


def feed_without_replays(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with replayed deliveries removed: one row per citation event."""
    return distinct_events(read_feed(spark, folder)).select(
        "event_id", "batch_id", "plate_id", "violation_code", "fine_cents",
        "event_time", "arrival_time")


FEED_WITHOUT_REPLAYS_SQL = """
select distinct event_id, batch_id, plate_id, violation_code, fine_cents, event_time, arrival_time
from citation_feed
"""


def daily_plate_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Events, distinct plates and plate F2 per UTC day, replays removed."""
    events = distinct_events(read_feed(spark, folder)).withColumn("day", day_of("event_time"))
    m = exact.exact_moments(events, key="plate_id", by=["day"])
    return m.select("day", F.col("f1").alias("events"), "f0", "f2")


DAILY_PLATE_MOMENTS_SQL = """
with e as (select distinct event_id, plate_id, cast(timezone('UTC', event_time) as date) as day
           from citation_feed),
k as (select day, plate_id, count(*) as c from e group by all)
select day, cast(sum(c) as bigint) as events, cast(count(*) as bigint) as f0,
       cast(sum(c * c) as bigint) as f2
from k group by day
"""


def day_of(column: str) -> F.Column:
    """UTC calendar day of a timestamp column."""
    return F.to_date(F.to_utc_timestamp(F.col(column), F.current_timezone()))


def month_of_day(column: str) -> F.Column:
    return F.date_format(F.col(column), "yyyy-MM")


def monthly_bjkst_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily BJKST sketches of feed plates, stored, merged into monthly ones.

    Repeats do not change a distinct-count sketch, so replays need no
    deduplication here.
    """
    feed = read_feed(spark, folder).select(day_of("event_time").alias("day"), "plate_id")
    daily = bjkst.bjkst_sketch(feed, key="plate_id", width=256, trials=5, by=["day"])
    stored = write_sketches(daily, new_table_path(spark, "bjkst-daily"), "day")
    monthly = bjkst.bjkst_merge(
        stored.withColumn("month", month_of_day("day")).drop("day"), by=["month"])
    return bjkst.bjkst_estimate(monthly, by=["month"]).select(
        "month", "trial", "z", "size", "estimate")


MONTHLY_BJKST_ROLLUP_SQL = f"""
with {R.bjkst_state("select strftime(timezone('UTC', event_time), '%Y-%m') as g, plate_id as key from citation_feed", 256, 5, group="month")}
select g as month, trial, z, size, cast(size * pow(2, z) as double) as estimate from zt
"""


def monthly_tow_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily Tug-of-War counters of feed plates, stored, added into monthly ones."""
    events = distinct_events(read_feed(spark, folder)).select(
        day_of("event_time").alias("day"), "plate_id")
    daily = tug_of_war.tow_sketch(events, key="plate_id", width=10, depth=3, by=["day"])
    stored = write_sketches(daily, new_table_path(spark, "tow-daily"), "day")
    monthly = tug_of_war.tow_merge(
        stored.withColumn("month", month_of_day("day")).drop("day"), by=["month"])
    return monthly.select("month", "d", "w", "counter")


MONTHLY_TOW_ROLLUP_SQL = f"""
with e as (select distinct event_id, plate_id, strftime(timezone('UTC', event_time), '%Y-%m') as month
           from citation_feed)
select month, cast(d.range as integer) as d, cast(w.range as integer) as w,
       cast(sum({R.sign('plate_id', 'd.range', 'w.range')}) as bigint) as counter
from e, range(3) d, range(10) w group by all
"""


def fine_upper_median(spark: SparkSession, folder: str) -> DataFrame:
    """Upper median of the fine per violation code, all rows as delivered."""
    feed = read_feed(spark, folder)
    return combine.upper_median(feed, "fine_cents", by=["violation_code"]).select(
        "violation_code", F.col("n").cast("bigint").alias("n"),
        F.col("median").cast("bigint").alias("median"))


FINE_UPPER_MEDIAN_SQL = f"""
select violation_code, cast(count(fine_cents) as bigint) as n,
       cast(case when count(fine_cents) > 0
                 then {R.upper_median("list(fine_cents) filter (where fine_cents is not null)")} end as bigint) as median
from citation_feed group by violation_code
"""


def fine_median_of_batch_means(spark: SparkSession, folder: str) -> DataFrame:
    """Median over batches of the truncated mean fine, per violation code."""
    feed = read_feed(spark, folder)
    return combine.median_of_means(feed, "fine_cents", "batch_id", by=["violation_code"]).select(
        "violation_code", F.col("blocks").cast("bigint").alias("blocks"),
        F.col("estimate").cast("bigint").alias("estimate"))


FINE_MEDIAN_OF_BATCH_MEANS_SQL = f"""
with m as (select violation_code, batch_id,
                  cast(trunc(sum(cast(fine_cents as hugeint)) / count(fine_cents)) as bigint) as mean
           from citation_feed where fine_cents is not null group by all)
select violation_code, cast(count(*) as bigint) as blocks,
       {R.upper_median("list(mean)")} as estimate
from m group by violation_code
"""
