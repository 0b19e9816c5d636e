"""Accuracy reports: estimates beside exact moments, across seeds and shapes.

These are the studies that justify the estimators' parameters. Each reads
the plate keys of the citation records and runs the estimators on the whole
table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqmoments.functions.hashing import DEFAULT_SEED, HASH_BITS, key_tag, sign_lane, spread
from freqmoments.functions.md5 import TaggedKeys, larger_batches, levels
from freqmoments.functions.numeric import require_positive, upper_median_of_array
from freqmoments.operators import bjkst, exact, tidemark, tug_of_war
from freqmoments.plans import reference_sql as R
from freqmoments.plans.citations import TIDEMARK_Z_OF_PLATES_CTE, TOW_COUNTERS_OF_PLATES_CTE
from freqmoments.plans.results import beside_exact, rel_error
from freqmoments.sources.store import cut_lineage
from freqmoments.sources.tables import KEY, as_strings, key_projection, read_table


def _plates(spark: SparkSession, folder: str) -> DataFrame:
    return key_projection(as_strings(read_table(spark, folder, "citations")))


def stored_frequencies(plates: DataFrame) -> DataFrame:
    """The frequency vector `(key, freq)` of a key bag, stored in the shared folder.

    A report needs the exact moments anyway, and those need this one key
    shuffle (with a map-side partial count, so hot keys collapse early). Every
    estimator can then run on it instead of on the rows: F0 sketches ignore
    repeats, so the distinct keys give the same sketch, and Tug-of-War
    counters are linear, so weighting each key by its frequency gives the same
    counters. The data is scanned once and each distinct key hashed once.
    """
    return cut_lineage(exact.key_frequencies(plates), "frequencies")


def estimator_report(df: DataFrame, key: str = KEY, seed: int = DEFAULT_SEED, trials: int = 5,
                     width: int = 5200, tow_width: int = 10, tow_depth: int = 3) -> DataFrame:
    """`(moment, algorithm, params, exact, estimate, rel_error)` for any key column.

    Five rows: exact F0 and F2, and Tidemark (`trials`), BJKST (`width`,
    `trials`) and Tug-of-War (`tow_width`, `tow_depth`), each beside the exact
    moment it estimates. All five come from one stored frequency vector of the
    keys (see `stored_frequencies`); rel_error is null when the exact value is 0.
    """
    for name, value in (("trials", trials), ("width", width), ("tow_width", tow_width),
                        ("tow_depth", tow_depth)):
        require_positive(name, value)
    freq = stored_frequencies(df.select(F.col(key).cast("string").alias(KEY)))
    keys = freq.select(KEY)
    m = exact.moments_of_frequencies(freq)
    none = F.lit(None).cast("bigint")
    rows = [
        m.select(F.lit("F0").alias("moment"), F.lit("exactF0").alias("algorithm"),
                 F.lit("").alias("params"), F.col("f0").alias("exact"),
                 F.col("f0").cast("double").alias("estimate")),
        m.select(F.lit("F2").alias("moment"), F.lit("exactF2").alias("algorithm"),
                 F.lit("").alias("params"), F.col("f2").alias("exact"),
                 F.col("f2").cast("double").alias("estimate")),
        tidemark.tidemark_f0(keys, trials=trials, seed=seed).select(
            F.lit("F0").alias("moment"), F.lit("tidemark").alias("algorithm"),
            F.lit(f"trials={trials}").alias("params"), none.alias("exact"), "estimate"),
        bjkst.bjkst_f0(keys, width=width, trials=trials, seed=seed).select(
            F.lit("F0").alias("moment"), F.lit("BJKST").alias("algorithm"),
            F.lit(f"width={width},trials={trials}").alias("params"), none.alias("exact"), "estimate"),
        tug_of_war.tow_f2(freq, width=tow_width, depth=tow_depth, seed=seed, weight="freq").select(
            F.lit("F2").alias("moment"), F.lit("ToW").alias("algorithm"),
            F.lit(f"width={tow_width},depth={tow_depth}").alias("params"), none.alias("exact"),
            F.col("estimate").cast("double").alias("estimate")),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return beside_exact(out, ["moment"]).select(
        "moment", "algorithm", "params", "exact", "estimate", "rel_error")


def accuracy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each estimator beside the exact moment of the plates, with relative error.

    Seed 42; Tidemark with 5 trials, BJKST at width 5200 with 5 trials and
    Tug-of-War at width 10 and depth 3.
    """
    return estimator_report(_plates(spark, folder))


ACCURACY_REPORT_SQL = f"""
with {R.bjkst_state("select plate_id as key from citations", 5200, 5)},
{TIDEMARK_Z_OF_PLATES_CTE},
{TOW_COUNTERS_OF_PLATES_CTE},
means as (select d, cast(floor(sum(cast(counter as hugeint) * counter) / count(*)) as bigint) as m
          from counters group by d),
ex as (select cast(count(*) as bigint) as f0, cast(coalesce(sum(c * c), 0) as bigint) as f2
       from (select plate_id, count(*) as c from citations group by plate_id)),
report as (
  select 'F0' as moment, 'exactF0' as algorithm, '' as params, f0 as exact, cast(f0 as double) as estimate from ex
  union all select 'F2', 'exactF2', '', f2, cast(f2 as double) from ex
  union all select 'F0', 'tidemark', 'trials=5', (select f0 from ex),
                   (select {R.upper_median("list(pow(2, z + 0.5))")} from tz)
  union all select 'F0', 'BJKST', 'width=5200,trials=5', (select f0 from ex),
                   (select cast({R.upper_median("list(size * pow(2, z))")} as double) from zt)
  union all select 'F2', 'ToW', 'width=10,depth=3', (select f2 from ex),
                   (select cast({R.upper_median("list(m)")} as double) from means))
select moment, algorithm, params, exact, estimate,
       case when exact <> 0 then (estimate - exact) / cast(exact as double) end as rel_error
from report
"""


# Widths compared by the width sweep, all with 5 trials.
BJKST_WIDTHS = (64, 256, 1024, 5200)

BJKST_WIDTH_SWEEP_SQL = f"""
with dk as (select distinct plate_id as key from citations),
lv as (select t.range as trial, {R.key_level('key', 't.range')} as level from dk, range(5) t),
hist as (select trial, level, count(*) as n from lv group by all),
cum as (select *, sum(n) over (partition by trial order by level desc) as at_least from hist),
widths as (select * from (values {", ".join(f"({w})" for w in BJKST_WIDTHS)}) w(width)),
per as (select width, trial, sum(n) as total,
               min(case when at_least - n <= width then level + 1 end) as zc
        from cum, widths group by all),
zt as (select width, trial, case when total <= width then 0 else zc end as z from per),
sz as (select zt.width, zt.trial, zt.z, coalesce(sum(h.n) filter (where h.level >= zt.z), 0) as size
       from zt left join hist h on h.trial = zt.trial group by all),
est as (select width, {R.upper_median("list(size * pow(2, z))")} as estimate from sz group by width),
ex as (select cast(count(*) as bigint) as f0 from dk)
select cast(width as integer) as width, cast(estimate as double) as estimate, ex.f0 as exact,
       case when ex.f0 <> 0 then (estimate - ex.f0) / cast(ex.f0 as double) end as rel_error
from est, ex
"""


def bjkst_width_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """BJKST at widths 64, 256, 1024 and 5200 (5 trials) beside the exact F0.

    The sketches are built once, at the largest width, from the distinct keys
    of the stored frequency vector, which also gives the exact count.
    """
    freq = stored_frequencies(_plates(spark, folder))
    values = bjkst.bjkst_shape_values(freq.select(KEY), [(w, 5) for w in BJKST_WIDTHS])
    ex = exact.moments_of_frequencies(freq).select(F.lit(None).cast("int").alias("width"),
                                       F.lit(None).cast("double").alias("estimate"),
                                       F.col("f0").alias("exact"))
    rows = values.select("width", "estimate", F.lit(None).cast("bigint").alias("exact")).unionByName(ex)
    return (beside_exact(rows, []).where(F.col("width").isNotNull())
            .select("width", "estimate", "exact", "rel_error"))


TOW_SHAPES = ((10, 3), (60, 5), (100, 9))


def tow_shape_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Tug-of-War at shapes (10, 3), (60, 5), (100, 9) beside the exact F2.

    Counter (d, w) is the same in every shape, so one sketch at the largest
    shape serves all three. It is built from the stored frequency vector,
    each key weighted by its frequency, which also gives the exact F2.
    """
    freq = stored_frequencies(_plates(spark, folder))
    big_w = max(w for w, _ in TOW_SHAPES)
    big_d = max(d for _, d in TOW_SHAPES)
    counters = cut_lineage(tug_of_war.tow_f2_counters(freq, width=big_w, depth=big_d, weight="freq"))
    rows = None
    for width, depth in TOW_SHAPES:
        est = tug_of_war.tow_estimate(tug_of_war.tow_shape(counters, width, depth)).select(
            F.lit(width).alias("width"), F.lit(depth).alias("depth"), "estimate",
            F.lit(None).cast("bigint").alias("exact"))
        rows = est if rows is None else rows.unionByName(est)
    ex = exact.moments_of_frequencies(freq).select(F.lit(None).cast("int").alias("width"),
                                       F.lit(None).cast("int").alias("depth"),
                                       F.lit(None).cast("bigint").alias("estimate"),
                                       F.col("f2").alias("exact"))
    return (beside_exact(rows.unionByName(ex), []).where(F.col("width").isNotNull())
            .select("width", "depth", "estimate", "exact", "rel_error"))


TOW_SHAPE_SWEEP_SQL = f"""
with counters as (
  select d.range as d, w.range as w, sum({R.sign('plate_id', 'd.range', 'w.range')}) as counter
  from citations, range({max(d for _, d in TOW_SHAPES)}) d, range({max(w for w, _ in TOW_SHAPES)}) w
  group by all),
shapes as (select * from (values {", ".join(f"({w}, {d})" for w, d in TOW_SHAPES)}) s(width, depth)),
means as (select s.width, s.depth, c.d,
                 cast(floor(sum(cast(c.counter as hugeint) * c.counter) / count(*)) as bigint) as m
          from counters c join shapes s on c.d < s.depth and c.w < s.width group by all),
est as (select width, depth, {R.upper_median("list(m)")} as estimate from means group by all),
ex as (select cast(sum(c * c) as bigint) as f2 from (select plate_id, count(*) as c from citations group by 1))
select cast(width as integer) as width, cast(depth as integer) as depth, estimate, ex.f2 as exact,
       case when ex.f2 <> 0 then (cast(estimate as double) - ex.f2) / cast(ex.f2 as double) end as rel_error
from est, ex
"""


def _seed_sketches(freq: DataFrame, seeds: int, trials: int, width: int, depth: int) -> DataFrame:
    """`(sketch, seed, i, j, n)`: what each task's keys add to the sketches of every seed.

    For 'levels', n keys have level j in trial i; for 'counters', n is what Tug-of-War counter (i, j) holds.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hist = np.zeros((seeds, trials, HASH_BITS + 1), np.int64)
        counters = np.zeros((seeds, depth, width), np.int64)
        rows = 0
        for tags, weight in larger_batches(batches):
            keys, weight = TaggedKeys(tags), weight.to_numpy()
            rows += len(weight)
            for seed in range(seeds):
                for t in range(trials):
                    hist[seed, t] += np.bincount(levels(keys.hashes(seed, t)), minlength=HASH_BITS + 1)
                for d in range(depth):
                    for w in range(width):
                        if w % HASH_BITS == 0:
                            h = keys.hashes(seed, sign_lane(d, w))
                        counters[seed, d, w] += weight @ (1 - 2 * (h >> w % HASH_BITS & 1))
        if rows:
            for name, found, at in (("levels", hist, hist.nonzero()), ("counters", counters, np.indices(counters.shape).reshape(3, -1))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(at[0])), *[pa.array(x, pa.int32()) for x in at], pa.array(found[tuple(at)])],
                    names=["sketch", "seed", "i", "j", "n"])

    return freq.select(key_tag(F.col(KEY)), "freq").mapInArrow(run, "sketch string, seed int, i int, j int, n long")


def estimator_seed_sweep(spark: SparkSession, folder: str, seeds: int = 100,
                         trials: int = 5, bjkst_width: int = 5200,
                         tow_width: int = 10, tow_depth: int = 3) -> DataFrame:
    """Estimate-to-exact ratios of all three estimators over seeds 0..seeds-1.

    A hundred runs would hash every row a hundred times. Instead the plates are
    reduced once to their frequency vector (one key shuffle), and each
    distinct key is hashed once per seed: Tug-of-War counters weight each key
    by its frequency, and the F0 sketches only ever look at distinct keys.
    Every task hashes its share of the keys with all seeds and passes on nothing but
    its level histograms and counters, which are added up.
    """
    require_positive("seeds", seeds)
    plates = _plates(spark, folder)
    freq = cut_lineage(exact.key_frequencies(plates))
    exact_row = cut_lineage(exact.moments_of_frequencies(freq))
    # The stored frequency vector may be a single file; spread it so the
    # per-seed hashing runs on every core.
    parts = cut_lineage(_seed_sketches(spread(freq), seeds, trials, tow_width, tow_depth), "seed-sketches")

    # Tidemark and BJKST: the keys are distinct, so each trial's level
    # histogram (at most 61 rows per seed and trial) holds both Tidemark's z,
    # its top level, and every N(j) that BJKST's closed form needs.
    hist = cut_lineage(parts.where("sketch = 'levels'").groupBy("seed", F.col("i").alias("trial"), F.col("j").alias("level"))
                       .agg(F.sum("n").alias("keys")))
    tide = (hist.groupBy("seed", "trial").agg(F.max("level").alias("z"))
            .groupBy("seed").agg(upper_median_of_array(F.collect_list(
                F.pow(F.lit(2.0), F.col("z") + F.lit(0.5)))).alias("estimate")))
    starts = (spark.range(seeds).select(F.col("id").cast("int").alias("seed"))
              .select("seed", F.lit(0).alias("start"),
                      F.explode(F.sequence(F.lit(0), F.lit(trials - 1))).alias("trial")))
    zt = bjkst.histogram_closed_form(hist, starts, bjkst_width, ["seed"])
    bj = (zt.groupBy("seed").agg(upper_median_of_array(F.collect_list(
        F.col("size").cast("double") * F.pow(F.lit(2.0), F.col("z")))).alias("estimate")))

    counters = (parts.where("sketch = 'counters'").groupBy("seed", F.col("i").alias("d"), F.col("j").alias("w"))
                .agg(F.sum("n").alias("counter")))
    tow = tug_of_war.tow_estimate(counters, by=["seed"]).select("seed", F.col("estimate").cast("double").alias("estimate"))

    n = exact_row.first()["f0"]
    f0 = F.lit(float(n))
    f2 = F.lit(float(exact_row.first()["f2"]))
    ratios = (tide.select(F.lit("tidemark").alias("algorithm"), F.try_divide("estimate", f0).alias("r"))
              .unionByName(bj.select(F.lit("BJKST").alias("algorithm"), F.try_divide("estimate", f0).alias("r")))
              .unionByName(tow.select(F.lit("ToW").alias("algorithm"), F.try_divide("estimate", f2).alias("r"))))
    return ratios.groupBy("algorithm").agg(
        F.count(F.lit(1)).cast("int").alias("seeds"),
        upper_median_of_array(F.collect_list("r")).alias("median_ratio"),
        F.min("r").alias("min_ratio"), F.max("r").alias("max_ratio"))


__all__ = ["accuracy_report", "bjkst_width_sweep", "estimator_report", "estimator_seed_sweep", "rel_error",
           "tow_shape_sweep", "DEFAULT_SEED"]
