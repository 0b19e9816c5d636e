"""Structured Streaming jobs over a feed of citation events.

The feed arrives as Parquet files of `(event_id, batch_id, plate_id,
violation_code, fine_cents, event_time, arrival_time)`. A batch can be
delivered twice; copies of an event share its `event_id` and are identical.

Every job here takes a streaming DataFrame and a state folder and returns
the running `StreamingQuery`. Its checkpoint lives in the state folder, so a
query stopped and started again with the same folder resumes where it left
off: Spark replays an unfinished micro-batch with the same input, and every
sink below is idempotent per micro-batch (see `EpochLog`). The matching
`*_result` function reads the final answer from the state folder.

Where a built-in stateful operator expresses the job, it is used directly:
`dropDuplicates` on `event_id` keeps the ids already counted in the state
store, and streaming aggregations keep counts, maxima and counter sums.
`foreachBatch` is used where each micro-batch must merge into a stored table
(BJKST samples, frequency upserts) or where the watermark is defined on the
feed's own batch ids rather than on micro-batch boundaries.

Replays may come at any time, so deduplication on `event_id` keeps every id
seen; that state grows with the number of events (a few tens of bytes each).
For long-running streams, run the session with the RocksDB state store
(`spark.sql.streaming.stateStore.providerClass`), which keeps it on local
disk and checkpoints it incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freqmoments.functions.hashing import DEFAULT_SEED
from freqmoments.functions.numeric import upper_median_of_array
from freqmoments.operators import bjkst, exact, tidemark, tug_of_war
from freqmoments.sources.tables import KEY
from freqmoments.streaming.state import EpochLog

FEED_SCHEMA = ("event_id BIGINT, batch_id BIGINT, plate_id STRING, violation_code STRING, "
               "fine_cents BIGINT, event_time TIMESTAMP, arrival_time TIMESTAMP")


def read_feed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The feed files at `path`, a folder or a pattern of files and folders, read as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(path)


def _start(df: DataFrame, mode: str, sink, root: str, until_caught_up: bool = True) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if until_caught_up else writer
    return writer.start()


def _utc_day(column: str) -> F.Column:
    return F.to_date(F.to_utc_timestamp(F.col(column), F.current_timezone()))


# ---------------------------------------------------------------------------
# Exact moments with each event counted once

def stream_exact_moments(stream: DataFrame, root: str, until_caught_up: bool = True) -> StreamingQuery:
    """Keep the exact plate frequency vector of the distinct events.

    `dropDuplicates(event_id)` skips events already counted, replays included,
    and a keyed count in update mode emits the new total of every plate that
    changed; each micro-batch's totals are stored. Totals only grow, so the
    current frequency of a plate is its largest stored total.
    """
    counts = (stream.select("event_id", F.col("plate_id").alias(KEY))
              .dropDuplicates(["event_id"])
              .groupBy(KEY).agg(F.count(F.lit(1)).alias("freq")))
    log = EpochLog(f"{root}/frequencies")
    return _start(counts, "update", lambda df, epoch: log.write(df, epoch), root, until_caught_up)


def stream_frequencies(spark: SparkSession, root: str) -> DataFrame:
    rows = EpochLog(f"{root}/frequencies").read(spark)
    if rows is None:
        return spark.createDataFrame([], f"{KEY} STRING, freq BIGINT")
    return rows.groupBy(KEY).agg(F.max("freq").alias("freq"))


def exact_moments_result(spark: SparkSession, root: str) -> DataFrame:
    """`(f1, f0, f2)` over the whole stream so far."""
    return exact.moments_of_frequencies(stream_frequencies(spark, root))


# ---------------------------------------------------------------------------
# Tidemark: a streaming maximum

def stream_tidemark(stream: DataFrame, root: str, trials: int = 5, seed: int = DEFAULT_SEED,
                    until_caught_up: bool = True) -> StreamingQuery:
    """Keep the per-trial maximum level; each micro-batch stores the full state.

    Maxima ignore repeats, so replayed events need no deduplication.
    """
    state = tidemark.tidemark_sketch(stream.select(F.col("plate_id").alias(KEY)), trials=trials, seed=seed)
    log = EpochLog(f"{root}/tidemark")
    return _start(state, "complete", lambda df, epoch: log.write(df, epoch), root, until_caught_up)


def tidemark_result(spark: SparkSession, root: str, trials: int = 5) -> DataFrame:
    """`(trial, z, estimate)`: the latest state and its estimate on every row; z is 0 before any event."""
    state = spark.range(trials).select(F.col("id").cast("int").alias("trial"), F.lit(0).alias("z"))
    seen = EpochLog(f"{root}/tidemark").latest(spark)
    if seen is not None:
        state = state.unionByName(seen.select("trial", "z")).groupBy("trial").agg(F.max("z").alias("z"))
    # One row per trial: the window spreads the median of the trial values.
    value = F.pow(F.lit(2.0), F.col("z") + F.lit(0.5))
    estimate = upper_median_of_array(F.collect_list(value).over(Window.partitionBy()))
    return state.select("trial", "z", estimate.alias("estimate"))


# ---------------------------------------------------------------------------
# Tug-of-War: a streaming sum over distinct events

def stream_tow(stream: DataFrame, root: str, width: int = 10, depth: int = 3,
               seed: int = DEFAULT_SEED, until_caught_up: bool = True) -> StreamingQuery:
    """Keep all signed counters of the distinct events' plates."""
    events = stream.select("event_id", F.col("plate_id").alias(KEY)).dropDuplicates(["event_id"])
    counters = tug_of_war.tow_sketch(events, width=width, depth=depth, seed=seed)
    log = EpochLog(f"{root}/tow")
    return _start(counters, "complete", lambda df, epoch: log.write(df, epoch), root, until_caught_up)


def tow_result(spark: SparkSession, root: str, width: int = 10, depth: int = 3) -> DataFrame:
    """`(d, w, counter)`: the latest counters; all 0 before any event."""
    zeros = tug_of_war.tow_zero_counters(spark, width, depth).select("d", "w", "counter")
    state = EpochLog(f"{root}/tow").latest(spark)
    if state is None:
        return zeros
    return (state.select("d", "w", "counter").unionByName(zeros)
            .groupBy("d", "w").agg(F.sum("counter").alias("counter")))


# ---------------------------------------------------------------------------
# BJKST: a stored sample updated by every micro-batch

def stream_bjkst(stream: DataFrame, root: str, width: int = 5200, trials: int = 5,
                 seed: int = DEFAULT_SEED, until_caught_up: bool = True) -> StreamingQuery:
    """Update the stored sketch with each micro-batch's plates.

    A micro-batch reads the sketch stored by the previous one (an empty sketch
    at first) and stores the updated sketch under its own epoch, so a replayed
    micro-batch recomputes the same result from the same starting point.
    """
    log = EpochLog(f"{root}/bjkst")

    def update(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        previous = log.latest(spark, before=epoch)
        if previous is None:
            previous = bjkst.empty_bjkst_sketch(spark, width, trials, seed)
        log.write(bjkst.bjkst_update(previous, batch.select(F.col("plate_id").alias(KEY))), epoch)

    return _start(stream.select("plate_id"), "append", update, root, until_caught_up)


def bjkst_result(spark: SparkSession, root: str, width: int = 5200, trials: int = 5,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    state = EpochLog(f"{root}/bjkst").latest(spark)
    return state if state is not None else bjkst.empty_bjkst_sketch(spark, width, trials, seed)


# ---------------------------------------------------------------------------
# Distinct plates per day behind a batch-id watermark

def stream_daily_distinct(stream: DataFrame, root: str, delay: str = "7 days",
                          until_caught_up: bool = True) -> StreamingQuery:
    """Distinct events and plates per UTC day, dropping rows behind the watermark.

    The feed's batches arrive in increasing `batch_id`. The watermark of batch
    b is the latest event time of all lower batches minus `delay`; a row
    earlier than its batch's watermark is dropped. Because the watermark is
    defined on batch ids, it is computed from a stored table of each batch's
    latest event time, so the result does not depend on how batches fall into
    micro-batches. A day is final, and emitted once, when the watermark of any
    later batch has passed its end; days still open when the input ends are
    emitted by `daily_distinct_result`. The latest batch may go on in the next
    micro-batch, so its own times close no day yet.
    """
    batches = EpochLog(f"{root}/batches")
    events = EpochLog(f"{root}/events")
    emitted = EpochLog(f"{root}/emitted")
    gap = F.expr(f"INTERVAL {delay}")

    def cut_day(batch_times: DataFrame):
        """The first day that the latest batch, or a later one, can still add to."""
        latest = batch_times.agg(F.max("batch_id")).first()[0]
        day = F.to_date(F.to_utc_timestamp(F.max("max_time") - gap, F.current_timezone()))
        return batch_times.where(F.col("batch_id") < F.lit(latest)).agg(day).first()[0]

    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        current = batch.groupBy("batch_id").agg(F.max("event_time").alias("max_time"))
        prior = batches.before(spark, epoch)
        known = current if prior is None else prior.select("batch_id", "max_time").unionByName(current)
        known = known.groupBy("batch_id").agg(F.max("max_time").alias("max_time"))
        # One row per delivered batch id, so this ordered window stays small.
        lower = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        marks = known.select("batch_id", (F.max("max_time").over(lower) - gap).alias("watermark"))
        open_from = None if prior is None else cut_day(prior)
        cut = cut_day(known)
        batches.write(current, epoch)

        kept = (batch.join(marks, "batch_id")
                .where(F.col("watermark").isNull() | (F.col("event_time") >= F.col("watermark")))
                .select("event_id", _utc_day("event_time").alias("day"), "plate_id")
                .dropDuplicates(["event_id"]))
        seen = events.before(spark, epoch)
        if open_from is not None:
            # Days before the previous cut are final; only replays can reach them.
            kept = kept.where(F.col("day") >= F.lit(open_from))
            if seen is not None:
                seen = seen.where(F.col("day") >= F.lit(open_from))
        if seen is not None:
            kept = kept.join(seen.select("day", "event_id"), ["day", "event_id"], "left_anti")
        events.write(kept, epoch)

        if cut is not None and (open_from is None or cut > open_from):
            all_events = events.read(spark).where(F.col("epoch") <= epoch)
            closing = all_events.where(F.col("day") < F.lit(cut))
            if open_from is not None:
                closing = closing.where(F.col("day") >= F.lit(open_from))
            emitted.write(_day_counts(closing), epoch)

    return _start(stream.select("event_id", "batch_id", "plate_id", "event_time"),
                  "append", process, root, until_caught_up)


def _day_counts(events: DataFrame) -> DataFrame:
    """`(day, events, plates)`; the null plate counts as one plate."""
    per_plate = events.groupBy("day", "plate_id").agg(F.count(F.lit(1)).alias("n"))
    return per_plate.groupBy("day").agg(F.sum("n").cast("bigint").alias("events"),
                                        F.count(F.lit(1)).cast("bigint").alias("plates"))


def daily_distinct_result(spark: SparkSession, root: str) -> DataFrame:
    """Emitted days, plus the days still open at the end of the input."""
    done = EpochLog(f"{root}/emitted").read(spark)
    everything = EpochLog(f"{root}/events").read(spark)
    if everything is None:
        return spark.createDataFrame([], "day DATE, events BIGINT, plates BIGINT")
    if done is None:
        return _day_counts(everything)
    open_days = everything.join(done.select("day"), "day", "left_anti")
    return done.select("day", "events", "plates").unionByName(_day_counts(open_days))


# ---------------------------------------------------------------------------
# A stored frequency table upserted batch by batch

# Every this many micro-batches, the stored frequency table is rewritten whole.
COMPACT_EVERY = 8


def stream_frequency_upsert(stream: DataFrame, root: str, until_caught_up: bool = True,
                            compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Merge each micro-batch's plate counts into a stored frequency table.

    `dropDuplicates(event_id)` skips every event already counted, so a batch that is
    delivered again changes nothing, and one that spans micro-batches counts whole.

    The stored table is log-structured so that a micro-batch writes rows in
    proportion to its own size, not to the table's: each micro-batch stores
    its counts as a delta, and every `compact_every`-th one folds the latest
    full version, the deltas since and its own counts into a new full
    version (an aggregate keyed on the plate, so the null key merges like any
    other). The current table is the latest full version plus the deltas
    after it. Which of the two a micro-batch writes depends only on its
    epoch, and it reads only earlier epochs, so a replay writes the same rows.
    """
    bases = EpochLog(f"{root}/frequencies")
    deltas = EpochLog(f"{root}/deltas")

    def upsert(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        counts = (batch.groupBy(F.col("plate_id").alias(KEY))
                  .agg(F.count(F.lit(1)).cast("bigint").alias("freq")))
        if (epoch + 1) % compact_every == 0:
            current = _frequency_table(spark, root, before=epoch)
            merged = counts if current is None else current.unionByName(counts)
            bases.write(merged.groupBy(KEY).agg(F.sum("freq").cast("bigint").alias("freq")), epoch)
        else:
            deltas.write(counts, epoch)

    return _start(stream.select("event_id", "plate_id").dropDuplicates(["event_id"]), "append", upsert, root,
                  until_caught_up)


def _frequency_table(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The latest full version plus the deltas after it (epochs below `before`)."""
    def below(epochs):
        return [e for e in epochs if before is None or e < before]

    base_epochs = below(EpochLog(f"{root}/frequencies").committed(spark))
    start = max(base_epochs, default=-1)
    parts = []
    if base_epochs:
        parts.append(EpochLog(f"{root}/frequencies").rows(spark, [start]))
    later = [e for e in below(EpochLog(f"{root}/deltas").committed(spark)) if e > start]
    if later:
        parts.append(EpochLog(f"{root}/deltas").rows(spark, later))
    if not parts:
        return None
    rows = parts[0].select(KEY, "freq")
    for p in parts[1:]:
        rows = rows.unionByName(p.select(KEY, "freq"))
    return rows.groupBy(KEY).agg(F.sum("freq").cast("bigint").alias("freq"))


def frequency_upsert_result(spark: SparkSession, root: str) -> DataFrame:
    state = _frequency_table(spark, root)
    if state is None:
        return spark.createDataFrame([], f"{KEY} STRING, freq BIGINT")
    return state.select(KEY, "freq")
