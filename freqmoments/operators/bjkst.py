"""BJKST estimate of F0 with mergeable, storable sample tables.

In trial t every distinct key k has a level, the trailing zero bits of its
60-bit seeded hash. With N(j) the number of distinct keys of level >= j:

    z        = the smallest j >= 0 with N(j) <= width
    entries  = the distinct keys with level >= z       (a uniform sample)
    value    = N(z) * 2^z                               (exact when F0 <= width)

and the estimate is the upper median of the trial values. This closed form is
the state that inserting keys one at a time, raising z whenever the sample
holds more than `width` keys, ends in, whatever the row order. It is what is
built here, as joins and aggregates.

Plan for one table: a single scan computes every trial's level, and each task keeps a bounded
sample, inserting keys as the definition says. The samples are united at the largest z of any task,
which is never above the final one, and the closed form of their distinct keys is the answer.

Plan for many groups, or for samples too large for one task's memory:

1. A pilot `approx_count_distinct` per group gives n and a level floor
   max(0, floor(log2(n / max(width, 64))) - 2), so that about 4-8 times
   max(width, 64) keys per trial sit at or above it.
2. One scan computes every trial's level from the same row, keeps only
   rows at or above the floor and takes distinct (group, trial, key). Repeats
   of a hot key collapse in the map-side partial aggregate, so the shuffle
   carries a few thousand keys per trial, not the data.
3. A level histogram of those candidates (at most 61 rows per trial) gives z
   and N(z); the candidates at or above z are the entries.
4. If in some group the floor was too high (N(floor) <= width while floor >
   0), that group is recomputed from floor 0. Nothing is ever approximated:
   the pilot only decides how much is shuffled.

Sketch tables have the columns `(*by, seed, width, trials, trial, z, key,
level)`. A trial whose sample is empty keeps one row with null key and null
level so that its z survives a later merge; a null key is a real entry and
has a level.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freqmoments.functions.hashing import DEFAULT_SEED, HASH_BITS, LANES_PER_ROW, key_level, key_tag, spread, trial_levels
from freqmoments.functions.joins import null_safe_join
from freqmoments.functions.numeric import require_positive, upper_median_of_array
from freqmoments.operators.distinct_keys import level_counts
from freqmoments.operators.sketch_tables import sketch_params, union_all
from freqmoments.sources.store import cut_lineage
from freqmoments.sources.tables import KEY

PARAMS = ("seed", "width", "trials")

# Most keys that one task keeps in memory over all trials.
TASK_KEYS = 1 << 18


def _keys(df: DataFrame, key: str, by: Sequence[str]) -> DataFrame:
    return df.select(*by, F.col(key).cast("string").alias(KEY))


def _trial_levels(keys: DataFrame, trials: int, seed, by: Sequence[str]) -> DataFrame:
    """`(*by, key, trial, level)`: one row per input row and trial."""
    return trial_levels(keys, KEY, seed, trials, keep=[*by, KEY])


def level_floor(n: F.Column, width: int) -> F.Column:
    """A level that, for n distinct keys, leaves about 4-8 x max(width, 64) above it."""
    scale = float(max(width, 64))
    raw = F.floor(F.log2(n.cast("double") / F.lit(scale))) - F.lit(2)
    return F.when(n <= F.lit(0), F.lit(0)).otherwise(F.greatest(F.lit(0), raw)).cast("int")


def pilot_floors(keys: DataFrame, width: int, by: Sequence[str]) -> DataFrame:
    """`(*by, floor)`: a per-group level floor from an approximate distinct count."""
    n = F.approx_count_distinct(key_tag(F.col(KEY)), 0.05)
    return keys.groupBy(*by).agg(level_floor(n, width).alias("floor"))


def _candidates(keys: DataFrame, floors: DataFrame, trials: int, seed,
                by: Sequence[str]) -> DataFrame:
    """`(*by, trial, key, level)`: distinct keys at or above each group's floor."""
    by = list(by)
    levelled = _trial_levels(keys, trials, seed, by)
    if by:
        # `floors` is a stored table with one row per group, so the planner
        # knows its size and broadcasts it only below Spark's threshold.
        levelled = null_safe_join(levelled, floors, by, "inner").where(F.col("level") >= F.col("floor"))
    else:
        row = floors.first()
        floor = row["floor"] if row is not None else 0
        levelled = levelled.where(F.col("level") >= F.lit(int(floor)))
    return levelled.select(*by, "trial", KEY, "level").distinct()


def _trial_grid(groups: DataFrame, trials: int, by: Sequence[str], start: str) -> DataFrame:
    """`(*by, trial, start)` for every group and trial."""
    return groups.select(*by, F.col(start).alias("start"),
                         F.explode(F.sequence(F.lit(0), F.lit(trials - 1))).alias("trial"))


def closed_form(candidates: DataFrame, starts: DataFrame, width: int,
                by: Sequence[str]) -> DataFrame:
    """`(*by, trial, start, z, size)` from distinct candidates at or above `start`.

    N(j) for j >= start is exact on the candidates, so z is the smallest
    j >= start with N(j) <= width.
    """
    keys = ["trial", *by]
    hist = candidates.groupBy(*keys, "level").agg(F.count(F.lit(1)).alias("keys"))
    return histogram_closed_form(hist, starts, width, by)


def histogram_closed_form(hist: DataFrame, starts: DataFrame, width: int,
                          by: Sequence[str]) -> DataFrame:
    """`(*by, trial, start, z, size)` from a level histogram `(*by, trial, level, keys)`.

    `keys` counts the distinct keys at each level at or above `start`; a
    histogram holds at most 61 rows per group and trial, so the running count
    N(j) is a window over a handful of rows. N(j) changes only just above a
    level that occurs, which is why the candidates for z are `start` and
    `level + 1`.
    """
    by = list(by)
    keys = ["trial", *by]
    down = Window.partitionBy(*keys).orderBy(F.desc("level")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hist = hist.select(*keys, "level", "keys").withColumn("at_least", F.sum("keys").over(down))
    per = hist.groupBy(*keys).agg(
        F.sum("keys").alias("_total"),
        F.min(F.when(F.col("at_least") - F.col("keys") <= width, F.col("level") + 1)).alias("_zc"))
    grid = starts.join(per, keys, "left") if not by else null_safe_join(starts, per, keys)
    total = F.coalesce(F.col("_total"), F.lit(0))
    z = F.when(total <= width, F.col("start")).otherwise(F.col("_zc")).cast("int")
    zt = grid.select(*by, "trial", "start", z.alias("z"))
    sizes = (null_safe_join(zt, hist.select(*keys, "level", "keys"), keys)
             .groupBy(*by, "trial", "start", "z")
             .agg(F.sum(F.when(F.col("level") >= F.col("z"), F.col("keys"))).alias("size")))
    return sizes.select(*by, "trial", "start", "z",
                        F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"))


def _task_samples(keys: DataFrame, width: int, trials: int, seed) -> DataFrame:
    """`(trial, z, key, level)`: the sample that each task ends in, and one row without a key for its z."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples, floors = [{} for _ in range(trials)], [0] * trials
        for batch in batches:
            for t, kept in enumerate(samples):
                levels = batch.column(t + 1).to_numpy()
                rows = np.flatnonzero(levels >= floors[t])
                kept.update(zip(batch.column(0).take(pa.array(rows)).to_pylist(), levels[rows].tolist()))
                if len(kept) > width:
                    at_least = np.bincount(list(kept.values()), minlength=62)[::-1].cumsum()[::-1]
                    floors[t] = int(np.argmax(at_least <= width))
                    samples[t] = {k: v for k, v in kept.items() if v >= floors[t]}
        for t, kept in enumerate(samples):
            yield pa.RecordBatch.from_pydict({
                "trial": pa.array([t] * (len(kept) + 1), pa.int32()), "z": pa.array([floors[t]] * (len(kept) + 1), pa.int32()),
                KEY: pa.array([None, *kept], pa.string()), "level": pa.array([None, *kept.values()], pa.int32())})

    levels = keys.select(KEY, *[key_level(F.col(KEY), seed, t).alias(f"_l{t}") for t in range(trials)])
    return levels.mapInArrow(run, f"trial int, z int, {KEY} string, level int")


def _state(df: DataFrame, key: str, width: int, trials: int, seed,
           by: Sequence[str], entries: bool = True) -> tuple[DataFrame | None, DataFrame, DataFrame]:
    """Candidates (None without `entries`), their level histogram and the z table of a fresh sketch."""
    if by or trials > LANES_PER_ROW or width * trials > TASK_KEYS:
        return _piloted_state(df, key, width, trials, seed, by, entries)
    samples = cut_lineage(_task_samples(spread(_keys(df, key, ())), width, trials, seed), "bjkst-samples")
    # The driver sees one row per trial, then one per trial and level.
    found = dict(samples.groupBy("trial").agg(F.max("z")).collect())
    starts = [(t, found.get(t, 0)) for t in range(trials)]
    floor = F.get(F.array(*[F.lit(z) for _, z in starts]), F.col("trial"))
    cands = samples.where(F.col("level") >= floor).select("trial", KEY, "level").distinct()
    if entries:
        cands = cut_lineage(cands)
    hist = cands.groupBy("trial", "level").agg(F.count(F.lit(1)).alias("keys")).collect()
    states = []
    for t, start in starts:
        at_least = [sum(r["keys"] for r in hist if r["trial"] == t and r["level"] >= j) for j in range(HASH_BITS + 2)]
        z = next(j for j in range(start, HASH_BITS + 2) if at_least[j] <= width)
        states.append((t, start, z, at_least[z]))
    spark = df.sparkSession
    return (cands if entries else None, spark.createDataFrame(hist, "trial int, level int, keys long"),
            spark.createDataFrame(states, "trial int, start int, z int, size long"))


def _piloted_state(df: DataFrame, key: str, width: int, trials: int, seed,
                   by: Sequence[str], entries: bool) -> tuple[DataFrame | None, DataFrame, DataFrame]:
    """Candidates, level histogram and z table of a fresh sketch, floor guard applied.

    With `entries=False` only the histogram of the candidates is stored (at
    most 61 rows per group and trial): an estimate needs z and N(z), never
    the sampled keys, so the candidates are counted where they are produced
    and never written. The candidates are then returned as None.
    """
    by = list(by)
    keys = spread(_keys(df, key, by))
    floors = cut_lineage(pilot_floors(keys, width, by))
    for _ in range(2):
        cands = _candidates(keys, floors, trials, seed, by)
        if entries:
            cands = cut_lineage(cands)
        hist = cands.groupBy(*by, "trial", "level").agg(F.count(F.lit(1)).alias("keys"))
        if not entries:
            hist = cut_lineage(hist, "bjkst-histogram")
        starts = _trial_grid(floors, trials, by, "floor")
        zt = cut_lineage(histogram_closed_form(hist, starts, width, by))
        too_high = zt.where((F.col("start") > 0) & (F.col("z") == F.col("start")))
        bad = too_high.select(*by).distinct()
        if bad.limit(1).count() == 0:
            return (cands if entries else None), hist, zt
        if by:
            marked = null_safe_join(floors, bad.withColumn("_bad", F.lit(True)), by)
            floors = cut_lineage(marked.select(
                *by, F.when(F.col("_bad"), F.lit(0)).otherwise(F.col("floor")).alias("floor")))
        else:
            floors = cut_lineage(floors.select(F.lit(0).alias("floor")))
    raise AssertionError("a zero floor always satisfies the guard")


def _sketch_rows(cands: DataFrame, zt: DataFrame, width: int, trials: int, seed,
                 by: Sequence[str]) -> DataFrame:
    by = list(by)
    keys = ["trial", *by]
    entries = cands.select(*keys, F.col(KEY).alias("_key"), F.col("level").alias("_level"))
    r = entries.select(*[F.col(c).alias(f"_e_{c}") for c in keys], "_key", "_level")
    cond = F.col("_level") >= F.col("z")
    for c in keys:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_e_{c}"))
    joined = zt.join(r, cond, "left")
    return joined.select(
        *by, F.lit(seed).cast("bigint").alias("seed"), F.lit(width).alias("width"),
        F.lit(trials).alias("trials"), "trial", "z",
        F.col("_key").alias(KEY), F.col("_level").alias("level"))


def bjkst_sketch(df: DataFrame, key: str = KEY, width: int = 5200, trials: int = 5,
                 seed: int = DEFAULT_SEED, by: Sequence[str] = ()) -> DataFrame:
    """The sketch table of `df[key]`, per group of `by` if given."""
    require_positive("width", width)
    require_positive("trials", trials)
    cands, _, zt = _state(df, key, width, trials, seed, by)
    return _sketch_rows(cands, zt, width, trials, seed, by)


def bjkst_values(df: DataFrame, key: str = KEY, width: int = 5200, trials: int = 5,
                 seed: int = DEFAULT_SEED, by: Sequence[str] = ()) -> DataFrame:
    """`(*by, trial, z, size, value)` without materialising the entries."""
    require_positive("width", width)
    require_positive("trials", trials)
    _, _, zt = _state(df, key, width, trials, seed, by, entries=False)
    return zt.select(*by, "trial", "z", "size", _value().alias("value"))


def _value() -> F.Column:
    return F.col("size").cast("double") * F.pow(F.lit(2.0), F.col("z"))


def bjkst_f0(df: DataFrame, key: str = KEY, width: int = 5200, trials: int = 5,
             seed: int = DEFAULT_SEED, by: Sequence[str] = ()) -> DataFrame:
    """`(*by, estimate)`: the upper median of the trial values."""
    by = list(by)
    values = bjkst_values(df, key, width, trials, seed, by)
    return values.groupBy(*by).agg(upper_median_of_array(F.collect_list("value")).alias("estimate"))


def bjkst_shape_values(df: DataFrame, shapes: Sequence[tuple[int, int]], key: str = KEY,
                       seed: int = DEFAULT_SEED, by: Sequence[str] = (), distinct: bool = False) -> DataFrame:
    """`(*by, width, trials, estimate)` for several (width, trials) shapes from one scan.

    Trial t's levels do not depend on the shape, and z only rises as the width
    shrinks, so the candidates above the floor of the largest width, over the
    most trials, answer every smaller shape exactly. Their level histogram
    (at most 61 rows per group and trial) is built once and serves every shape.

    `distinct` says that no key stands twice in a group of `by`. Then the levels of all keys are
    counted directly, without candidates.
    """
    shapes = sorted({(require_positive("width", w), require_positive("trials", t))
                     for w, t in shapes})
    if not shapes:
        raise ValueError("no shapes given")
    by = list(by)
    big_w = max(w for w, _ in shapes)
    big_t = max(t for _, t in shapes)
    if distinct and by and big_t <= LANES_PER_ROW:
        hist = cut_lineage(level_counts(df, big_t, seed, by, key), "bjkst-histogram")
        starts = hist.select(*by, "trial", F.lit(0).alias("start")).distinct()
    else:
        _, hist, zt = _state(df, key, big_w, big_t, seed, by, entries=False)
        starts = zt.select(*by, "trial", "start")
    parts = []
    for width, trials in shapes:
        values = (histogram_closed_form(hist.where(F.col("trial") < trials),
                                        starts.where(F.col("trial") < trials), width, by)
                  .select(*by, _value().alias("value")))
        parts.append(values.groupBy(*by)
                     .agg(upper_median_of_array(F.collect_list("value")).alias("estimate"))
                     .select(*by, F.lit(width).alias("width"), F.lit(trials).alias("trials"),
                             "estimate"))
    return union_all(parts)


def bjkst_estimate(sketch: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """`(*by, trial, z, size, estimate)` read from a stored sketch, no rescan."""
    by = list(by)
    per = sketch.groupBy(*by, "trial").agg(
        F.max("z").alias("z"), F.count(F.col("level")).cast("bigint").alias("size"))
    return per.select(*by, "trial", "z", "size", _value().alias("estimate"))


def bjkst_sketch_estimate(sketch: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """`(*by, estimate)`: the upper median over the trials of a stored sketch."""
    by = list(by)
    per = bjkst_estimate(sketch, by)
    return per.groupBy(*by).agg(upper_median_of_array(F.collect_list("estimate")).alias("estimate"))


def bjkst_shared(left: DataFrame, right: DataFrame) -> DataFrame:
    """`(trial, z, shared, estimate)`: how many keys two inputs have in common, from their stored samples alone.

    At the larger z of the two, both samples hold all of their inputs' keys of that level, so `shared`, the keys found in both,
    is a 2^-z sample of the common keys. `estimate` is the upper median of shared * 2^z over the trials. It is exact while both
    inputs fit into their samples, and coarse where few keys are shared. Samples of different seeds, widths or trials are refused.
    """
    sketch_params([left, right], PARAMS)
    both = union_all([s.select("trial", "z", KEY, "level", F.lit(side).alias("side")) for side, s in enumerate((left, right))])
    tops = both.groupBy("trial").agg(F.max("z").alias("z"))
    found = (both.where(F.col("level").isNotNull()).groupBy("trial", KEY, "level").agg(F.count_distinct("side").alias("sides"))
             .where("sides = 2").select("trial", "level"))
    shared = (tops.join(found, "trial", "left").groupBy("trial", "z")
              .agg(F.count(F.when(F.col("level") >= F.col("z"), 1)).alias("shared")))
    values = shared.agg(upper_median_of_array(F.collect_list(F.col("shared") * F.pow(F.lit(2.0), "z"))).alias("estimate"))
    return shared.crossJoin(F.broadcast(values))  # one row


def _restart(union: DataFrame, width: int, by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Candidates and z table when starting from the largest stored z."""
    by = list(by)
    keys = ["trial", *by]
    starts = union.groupBy(*keys).agg(F.max("z").alias("start"))
    entries = (union.where(F.col("level").isNotNull())
               .select(*keys, KEY, "level").distinct())
    cands = (null_safe_join(entries, starts, keys, "inner")
             .where(F.col("level") >= F.col("start")).drop("start"))
    cands = cut_lineage(cands)
    zt = cut_lineage(closed_form(cands, starts, width, by))
    return cands, zt


def bjkst_merge(*sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Union sketches: start at the largest z, drop entries below it, raise it until the sample fits."""
    params = sketch_params(sketches, PARAMS)
    cands, zt = _restart(union_all(sketches), params["width"], by)
    return _sketch_rows(cands, zt, params["width"], params["trials"], params["seed"], by)


def bjkst_update(sketch: DataFrame, df: DataFrame, key: str = KEY) -> DataFrame:
    """Add a batch of rows to a stored (ungrouped) sketch without rescanning its input.

    Only batch keys at or above the stored z of their trial can enter, so the
    batch is filtered before it is deduplicated; repeated keys and keys below
    z change nothing.
    """
    params = sketch_params([sketch], PARAMS)
    trials, seed = params["trials"], params["seed"]
    starts = cut_lineage(sketch.groupBy("trial").agg(F.max("z").alias("start")))
    batch = _trial_levels(spread(_keys(df, key, ())), trials, seed, ())
    fresh = (batch.join(F.broadcast(starts), "trial")  # one row per trial
             .where(F.col("level") >= F.col("start"))
             .select("trial", KEY, "level").distinct())
    old = (sketch.where(F.col("level").isNotNull())
           .select("seed", "width", "trials", "trial", "z", KEY, "level"))
    new = fresh.select(F.lit(seed).cast("bigint").alias("seed"),
                       F.lit(params["width"]).alias("width"), F.lit(trials).alias("trials"),
                       "trial", F.lit(None).cast("int").alias("z"), KEY, "level")
    empty_rows = sketch.where(F.col("level").isNull()).select(
        "seed", "width", "trials", "trial", "z", KEY, "level")
    union = old.unionByName(new).unionByName(empty_rows)
    # New rows carry no z; the restart takes z from the stored rows.
    cands, zt = _restart(union.withColumn("z", F.coalesce(F.col("z"), F.lit(0))), params["width"], ())
    return _sketch_rows(cands, zt, params["width"], trials, seed, ())


def empty_bjkst_sketch(spark: SparkSession, width: int, trials: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """The sketch of no rows: z = 0 and no entries in every trial."""
    return spark.range(trials).select(
        F.lit(seed).cast("bigint").alias("seed"), F.lit(width).alias("width"),
        F.lit(trials).alias("trials"), F.col("id").cast("int").alias("trial"),
        F.lit(0).alias("z"), F.lit(None).cast("string").alias(KEY),
        F.lit(None).cast("int").alias("level"))
