"""Jobs over the parking-citation records.

`citations` holds one raw record per row, every column a string; the key
bag is its first column, `plate_id`, taken as exact strings (null is one
key, distinct from ''). Each job takes the Spark session and the folder that
holds the tables, and returns a DataFrame; jobs that keep sketches or result
rows write them to the shared folder first and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqmoments.functions.hashing import DEFAULT_SEED, key_tag
from freqmoments.operators import bjkst, exact, hash_jobs, tidemark, tug_of_war
from freqmoments.plans import reference_sql as R
from freqmoments.plans.commands import run_command
from freqmoments.plans.results import beside_exact, with_all_groups
from freqmoments.sources.store import cut_lineage, new_table_path, store, write_sketches
from freqmoments.sources.tables import KEY, as_strings, key_projection, read_table

CITATIONS = "citations"
FEED = "citation_feed"


def _citations(spark: SparkSession, folder: str) -> DataFrame:
    return as_strings(read_table(spark, folder, CITATIONS))


def _plates(spark: SparkSession, folder: str) -> DataFrame:
    return key_projection(_citations(spark, folder))


def _feed_plates(spark: SparkSession, folder: str) -> DataFrame:
    return key_projection(read_table(spark, folder, FEED), "plate_id")


# ---------------------------------------------------------------------------
# The five commands on the citation records

def exact_f0_of_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct plates, as the exactF0 command prints it."""
    return run_command(spark, f"{folder}/{CITATIONS}.parquet", ["exactF0"], fmt="parquet")


EXACT_F0_OF_PLATES_SQL = """
select cast(count(*) as bigint) as f0 from (select distinct plate_id from citations)
"""


def exact_f2_of_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact sum of squared plate frequencies, as the exactF2 command prints it."""
    return run_command(spark, f"{folder}/{CITATIONS}.parquet", ["exactF2"], fmt="parquet")


EXACT_F2_OF_PLATES_SQL = """
select cast(coalesce(sum(c * c), 0) as bigint) as f2
from (select plate_id, count(*) as c from citations group by plate_id)
"""


def bjkst_f0_of_plates(spark: SparkSession, folder: str) -> DataFrame:
    """BJKST distinct-plate estimate, width 5200 and 5 trials."""
    return run_command(spark, f"{folder}/{CITATIONS}.parquet", ["BJKST", "5200", "5"], fmt="parquet")


BJKST_F0_OF_PLATES_SQL = f"""
with {R.bjkst_state("select plate_id as key from citations", 5200, 5)}
select cast({R.upper_median("list(size * pow(2, z))")} as double) as estimate from zt
"""


def tow_f2_of_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Tug-of-War F2 estimate of the plates, width 10 and depth 3."""
    return run_command(spark, f"{folder}/{CITATIONS}.parquet", ["ToW", "10", "3"], fmt="parquet")


TOW_COUNTERS_OF_PLATES_CTE = f"""
counters as (
  select cast(d.range as integer) as d, cast(w.range as integer) as w,
         cast(sum({R.sign('plate_id', 'd.range', 'w.range')}) as bigint) as counter
  from citations, range(3) d, range(10) w group by all)"""

TOW_F2_OF_PLATES_SQL = f"""
with {TOW_COUNTERS_OF_PLATES_CTE},
means as (select d, cast(floor(sum(cast(counter as hugeint) * counter) / count(*)) as bigint) as m
          from counters group by d)
select {R.upper_median("list(m)")} as estimate from means
"""


def tidemark_f0_of_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Tidemark distinct-plate estimate with 5 trials."""
    return run_command(spark, f"{folder}/{CITATIONS}.parquet", ["tidemark", "5"], fmt="parquet")


TIDEMARK_Z_OF_PLATES_CTE = f"""
tz as (select cast(t.range as integer) as trial,
              coalesce(max({R.key_level('plate_id', 't.range')}), 0) as z
       from range(5) t left join citations on true group by all)"""

TIDEMARK_F0_OF_PLATES_SQL = f"""
with {TIDEMARK_Z_OF_PLATES_CTE}
select {R.upper_median("list(pow(2, z + 0.5))")} as estimate from tz
"""


# ---------------------------------------------------------------------------
# Key bags and frequency vectors

def plate_key_bag(spark: SparkSession, folder: str) -> DataFrame:
    """The plate column as the string key bag, repeats and nulls kept."""
    return _plates(spark, folder)


PLATE_KEY_BAG_SQL = "select plate_id as key from citations"


def plate_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per plate key: the frequency vector behind every moment."""
    return exact.key_frequencies(_plates(spark, folder))


PLATE_FREQUENCIES_SQL = """
select plate_id as key, cast(count(*) as bigint) as freq from citations group by plate_id
"""


def plate_frequency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many plates occur exactly f times: the shape of the key skew."""
    return exact.frequency_histogram(_plates(spark, folder))


PLATE_FREQUENCY_HISTOGRAM_SQL = """
select cast(c as bigint) as freq, cast(count(*) as bigint) as keys
from (select plate_id, count(*) as c from citations group by plate_id) group by c
"""


def plate_hash_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct plates in each of 1024 seeded hash buckets."""
    return hash_jobs.hash_bucket_counts(_plates(spark, folder), buckets=1024, seed=DEFAULT_SEED)


PLATE_HASH_BUCKETS_SQL = f"""
with f as (select plate_id as key, count(*) as c from citations group by plate_id)
select cast({R.lane_hash('key', '0')} % 1024 as integer) as bucket,
       cast(sum(c) as bigint) as rows, cast(count(*) as bigint) as keys
from f group by all
"""


def plate_level_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct plates per hash level and trial, with the running count above."""
    return hash_jobs.hash_level_histogram(_plates(spark, folder), trials=5, seed=DEFAULT_SEED)


PLATE_LEVEL_HISTOGRAM_SQL = f"""
with dk as (select distinct plate_id as key from citations),
lv as (select cast(t.range as integer) as trial, {R.key_level('key', 't.range')} as level
       from dk, range(5) t),
h as (select trial, level, cast(count(*) as bigint) as keys from lv group by all)
select trial, level, keys,
       cast(sum(keys) over (partition by trial order by level desc) as bigint) as at_least
from h
"""


# ---------------------------------------------------------------------------
# Tidemark sketches

def plate_tidemark_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """Highest hash level per trial of the plates, stored as a table."""
    sketch = store(tidemark.tidemark_sketch(_plates(spark, folder), trials=5), "tidemark-plates")
    return sketch.select("trial", "z")


PLATE_TIDEMARK_SKETCH_SQL = f"with {TIDEMARK_Z_OF_PLATES_CTE} select trial, z from tz"


def merged_file_tidemark_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Tidemark sketch per delivered file, stored, then merged into the whole table's."""
    per_file = tidemark.tidemark_sketch(_citations(spark, folder), key="plate_id", trials=5,
                                        by=["source_file"])
    stored = write_sketches(per_file, new_table_path(spark, "tidemark-by-file"), "source_file")
    empty = tidemark.tidemark_sketch(_plates(spark, folder).limit(0), trials=5)
    return tidemark.tidemark_merge(stored.drop("source_file"), empty).select("trial", "z")


# ---------------------------------------------------------------------------
# BJKST sketches

BJKST_SKETCH_OF_PLATES_SQL = f"""
with {R.bjkst_state("select plate_id as key from citations", 5200, 5)}
select zt.trial, zt.z, lv.key, lv.level
from zt left join lv on lv.trial = zt.trial and lv.level >= zt.z
"""


def plate_bjkst_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """BJKST sketch of the plates, width 5200 and 5 trials, stored as a table."""
    sketch = store(bjkst.bjkst_sketch(_plates(spark, folder), width=5200, trials=5), "bjkst-plates")
    return sketch.select("trial", "z", KEY, "level")


def plate_sketch_updated_with_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Add the feed's plates to the stored citation sketch without rescanning citations."""
    stored = store(bjkst.bjkst_sketch(_plates(spark, folder), width=5200, trials=5), "bjkst-plates")
    updated = store(bjkst.bjkst_update(stored, _feed_plates(spark, folder)), "bjkst-plates-and-feed")
    return updated.select("trial", "z", KEY, "level")


BJKST_SKETCH_OF_PLATES_AND_FEED_SQL = f"""
with {R.bjkst_state("select plate_id as key from citations union all select plate_id from citation_feed", 5200, 5)}
select zt.trial, zt.z, lv.key, lv.level
from zt left join lv on lv.trial = zt.trial and lv.level >= zt.z
"""


def _file_sketches(spark: SparkSession, folder: str, width: int) -> DataFrame:
    per_file = bjkst.bjkst_sketch(_citations(spark, folder), key="plate_id", width=width,
                                  trials=5, by=["source_file"])
    return write_sketches(per_file, new_table_path(spark, f"bjkst-{width}-by-file"), "source_file")


def merged_file_bjkst_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """BJKST per delivered file at width 256, stored, merged without rescanning."""
    stored = _file_sketches(spark, folder, 256)
    return bjkst.bjkst_merge(stored.drop("source_file"), bjkst.empty_bjkst_sketch(spark, 256, 5)).select("trial", "z", KEY, "level")


BJKST_256_SKETCH_OF_PLATES_SQL = f"""
with {R.bjkst_state("select plate_id as key from citations", 256, 5)}
select zt.trial, zt.z, lv.key, lv.level
from zt left join lv on lv.trial = zt.trial and lv.level >= zt.z
"""


def file_bjkst_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file, per-trial estimates read from the stored per-file sketches."""
    stored = _file_sketches(spark, folder, 256)
    return bjkst.bjkst_estimate(stored, by=["source_file"]).select(
        "source_file", "trial", "z", "size", "estimate")


FILE_BJKST_ESTIMATES_SQL = f"""
with {R.bjkst_state("select source_file as g, plate_id as key from citations", 256, 5, group="source_file")}
select g as source_file, trial, z, size, cast(size * pow(2, z) as double) as estimate from zt
"""


def plates_bjkst_union_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct plates across citations and feed, from two stored sketches merged."""
    a = store(bjkst.bjkst_sketch(_plates(spark, folder), width=5200, trials=5), "bjkst-plates")
    b = store(bjkst.bjkst_sketch(_feed_plates(spark, folder), width=5200, trials=5), "bjkst-feed")
    merged = store(bjkst.bjkst_merge(a, b), "bjkst-plates-union-feed")
    return bjkst.bjkst_sketch_estimate(merged)


BJKST_UNION_ESTIMATE_SQL = f"""
with {R.bjkst_state("select plate_id as key from citations union all select plate_id from citation_feed", 5200, 5)}
select cast({R.upper_median("list(size * pow(2, z))")} as double) as estimate from zt
"""


def distinct_plate_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform sample of at most 1000 distinct plates, whatever their frequency."""
    sketch = bjkst.bjkst_sketch(_plates(spark, folder), width=1000, trials=1)
    return sketch.where(F.col("level").isNotNull()).select(KEY, "level")


DISTINCT_PLATE_SAMPLE_SQL = f"""
with {R.bjkst_state("select plate_id as key from citations", 1000, 1)}
select lv.key, lv.level from zt join lv on lv.trial = zt.trial and lv.level >= zt.z
"""


def bjkst_f0_by_violation(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct plates per violation code, BJKST width 256 and 5 trials, one pass."""
    return bjkst.bjkst_f0(_citations(spark, folder), key="plate_id", width=256, trials=5,
                          by=["violation_code"])


BJKST_F0_BY_VIOLATION_SQL = f"""
with {R.bjkst_state("select violation_code as g, plate_id as key from citations", 256, 5, group="violation_code")}
select g as violation_code, cast({R.upper_median("list(size * pow(2, z))")} as double) as estimate
from zt group by g
"""


# ---------------------------------------------------------------------------
# Tug-of-War counters

def plate_tow_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """All 10 x 3 signed counters of the plates in one pass, stored as a table."""
    counters = store(tug_of_war.tow_f2_counters(_plates(spark, folder), width=10, depth=3), "tow-plates")
    return counters.select("d", "w", "counter")


PLATE_TOW_SKETCH_SQL = f"with {TOW_COUNTERS_OF_PLATES_CTE} select d, w, counter from counters"


def merged_file_tow_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Counters per delivered file, stored, then added into the whole table's."""
    per_file = tug_of_war.tow_sketch(_citations(spark, folder), key="plate_id", width=10, depth=3,
                                     by=["source_file"])
    stored = write_sketches(per_file, new_table_path(spark, "tow-by-file"), "source_file")
    return tug_of_war.tow_merge(stored.drop("source_file"), tug_of_war.tow_zero_counters(spark, 10, 3)).select("d", "w", "counter")


def tow_f2_by_violation(spark: SparkSession, folder: str) -> DataFrame:
    """Plate skew per violation code: Tug-of-War F2, width 10 and depth 3, one pass.

    Counters are summed per (violation code, hash lane) in one aggregate, so a
    hot code or a hot plate costs one partial row per map task; the group
    means and their upper median are taken per code from the small counter
    table.
    """
    counters = tug_of_war.tow_sketch(_citations(spark, folder), key="plate_id", width=10, depth=3,
                                     by=["violation_code"])
    return tug_of_war.tow_estimate(counters, by=["violation_code"]).select("violation_code", "estimate")


TOW_F2_BY_VIOLATION_SQL = f"""
with counters as (
  select violation_code, d.range as d, w.range as w,
         sum({R.sign('plate_id', 'd.range', 'w.range')}) as counter
  from citations, range(3) d, range(10) w group by all),
means as (select violation_code, d,
                 cast(floor(sum(cast(counter as hugeint) * counter) / count(*)) as bigint) as m
          from counters group by all)
select violation_code, {R.upper_median("list(m)")} as estimate from means group by violation_code
"""


# ---------------------------------------------------------------------------
# Exact profiles

def citation_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """F1, F0, F2 and skew of every citation column, from one scan.

    The columns are unpivoted into (column_name, key) pairs and counted in a
    single aggregate keyed on both, so the table is read once however many
    columns it has.
    """
    records = _citations(spark, folder)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias(KEY))
                      for c in records.columns])
    long = records.select(F.inline(pairs))
    m = with_all_groups(exact.exact_moments(long, by=["column_name"]), [(c,) for c in records.columns], ["column_name"])
    skew = F.when(F.col("f1") > 0, F.col("f2").cast("double") / (F.col("f1").cast("double") ** 2))
    return m.select("column_name", "f1", "f0", "f2", skew.alias("skew"))


# The citation record's columns, in file order.
CITATION_COLUMNS = ("plate_id", "summons_number", "registration_state", "plate_type", "issue_date",
                    "violation_code", "vehicle_body_type", "vehicle_make", "issuing_agency",
                    "street_name", "violation_time", "fine_amount", "source_file")

CITATION_COLUMN_PROFILE_SQL = f"""
with long as ({" union all ".join(f"select '{c}' as column_name, {c} as key from citations" for c in CITATION_COLUMNS)}),
k as (select column_name, key, count(*) as c from long group by all)
select column_name, cast(sum(c) as bigint) as f1, cast(count(*) as bigint) as f0,
       cast(sum(c * c) as bigint) as f2,
       case when sum(c) > 0 then cast(sum(c * c) as double) / (cast(sum(c) as double) * cast(sum(c) as double)) end as skew
from k group by column_name
"""


def plate_moments_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """F1, F0 and F2 of the plates of each delivered file."""
    return exact.exact_moments(_citations(spark, folder), key="plate_id", by=["source_file"])


PLATE_MOMENTS_BY_FILE_SQL = """
select source_file, cast(sum(c) as bigint) as f1, cast(count(*) as bigint) as f0,
       cast(sum(c * c) as bigint) as f2
from (select source_file, plate_id, count(*) as c from citations group by all) group by source_file
"""


def plates_in_citations_and_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct plates in the citations, the feed, either and both."""
    u = exact.union_distinct(_plates(spark, folder), _feed_plates(spark, folder))
    return u.select(F.col("in_first").alias("in_citations"), F.col("in_second").alias("in_feed"),
                    "in_either", "in_both")


PLATES_IN_CITATIONS_AND_FEED_SQL = """
with a as (select distinct plate_id as k from citations),
b as (select distinct plate_id as k from citation_feed)
select (select count(*) from a) as in_citations, (select count(*) from b) as in_feed,
       (select count(*) from (select k from a union select k from b)) as in_either,
       (select count(*) from a where exists (select 1 from b where b.k is not distinct from a.k)) as in_both
"""


def f0_yardsticks(spark: SparkSession, folder: str) -> DataFrame:
    """BJKST and Spark's own approximate distinct count beside the exact F0.

    The built-in estimate is a HyperLogLog++ at 1% relative standard error
    over the tagged key, so that null counts as one key. HyperLogLog ignores
    repeats, so it shares one pass over the stored frequency vector with the
    exact count, and BJKST reads that vector's distinct keys.
    """
    freq = cut_lineage(exact.key_frequencies(_plates(spark, folder)), "frequencies")
    counted = freq.agg(F.count(F.lit(1)).alias("exact"),
                       F.approx_count_distinct(key_tag(F.col(KEY)), 0.01).alias("builtin"))
    bj = bjkst.bjkst_f0(freq.select(KEY), width=5200, trials=5).select(
        F.lit("BJKST").alias("algorithm"), "estimate", F.lit(None).cast("bigint").alias("exact"))
    builtin = counted.select(F.lit("builtin").alias("algorithm"),
                             F.col("builtin").cast("double").alias("estimate"), "exact")
    return beside_exact(bj.unionByName(builtin), keys=[]).select(
        "algorithm", "estimate", "exact", "rel_error")
