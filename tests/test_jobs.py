"""Each job over the tables equals its reference SQL, run in DuckDB on the same files.

The jobs run on the small copy of the tables that carries nulls, repeated
rows and repeated keys; the estimators use a hash DuckDB computes the same
way, so even approximate answers are compared exactly.
"""

import os

import pytest

from freqmoments.plans import citations as C
from freqmoments.plans import feed as FD
from freqmoments.plans import feed_streaming as FS
from freqmoments.plans import plates as PL
from freqmoments.plans import reports as RP
from freqmoments.plans import shared_tables as ST
from tests.duck import duck_rows, same_rows

JOBS = {
    "exact_f0": (C.exact_f0_of_plates, C.EXACT_F0_OF_PLATES_SQL),
    "exact_f2": (C.exact_f2_of_plates, C.EXACT_F2_OF_PLATES_SQL),
    "bjkst_f0": (C.bjkst_f0_of_plates, C.BJKST_F0_OF_PLATES_SQL),
    "tow_f2": (C.tow_f2_of_plates, C.TOW_F2_OF_PLATES_SQL),
    "tidemark_f0": (C.tidemark_f0_of_plates, C.TIDEMARK_F0_OF_PLATES_SQL),
    "key_projection": (C.plate_key_bag, C.PLATE_KEY_BAG_SQL),
    "key_frequencies": (C.plate_frequencies, C.PLATE_FREQUENCIES_SQL),
    "frequency_histogram": (C.plate_frequency_histogram, C.PLATE_FREQUENCY_HISTOGRAM_SQL),
    "hash_bucket_counts": (C.plate_hash_buckets, C.PLATE_HASH_BUCKETS_SQL),
    "hash_level_histogram": (C.plate_level_histogram, C.PLATE_LEVEL_HISTOGRAM_SQL),
    "tidemark_sketch": (C.plate_tidemark_sketch, C.PLATE_TIDEMARK_SKETCH_SQL),
    "tidemark_merge": (C.merged_file_tidemark_sketches, C.PLATE_TIDEMARK_SKETCH_SQL),
    "bjkst_sketch": (C.plate_bjkst_sketch, C.BJKST_SKETCH_OF_PLATES_SQL),
    "bjkst_update": (C.plate_sketch_updated_with_feed, C.BJKST_SKETCH_OF_PLATES_AND_FEED_SQL),
    "bjkst_merge": (C.merged_file_bjkst_sketches, C.BJKST_256_SKETCH_OF_PLATES_SQL),
    "bjkst_estimate": (C.file_bjkst_estimates, C.FILE_BJKST_ESTIMATES_SQL),
    "bjkst_union_estimate": (C.plates_bjkst_union_estimate, C.BJKST_UNION_ESTIMATE_SQL),
    "distinct_key_sample": (C.distinct_plate_sample, C.DISTINCT_PLATE_SAMPLE_SQL),
    "grouped_bjkst_f0": (C.bjkst_f0_by_violation, C.BJKST_F0_BY_VIOLATION_SQL),
    "grouped_tow_f2": (C.tow_f2_by_violation, C.TOW_F2_BY_VIOLATION_SQL),
    "tow_sketch": (C.plate_tow_sketch, C.PLATE_TOW_SKETCH_SQL),
    "tow_merge": (C.merged_file_tow_sketches, C.PLATE_TOW_SKETCH_SQL),
    "column_moment_profile": (C.citation_column_profile, C.CITATION_COLUMN_PROFILE_SQL),
    "moments_by_source_file": (C.plate_moments_by_file, C.PLATE_MOMENTS_BY_FILE_SQL),
    "tow_shape_sweep": (RP.tow_shape_sweep, RP.TOW_SHAPE_SWEEP_SQL),
    "bjkst_width_sweep": (RP.bjkst_width_sweep, RP.BJKST_WIDTH_SWEEP_SQL),
    "accuracy_report": (RP.accuracy_report, RP.ACCURACY_REPORT_SQL),
    "union_distinct_plates": (C.plates_in_citations_and_feed, C.PLATES_IN_CITATIONS_AND_FEED_SQL),
    "feed_replay_dedupe": (FD.feed_without_replays, FD.FEED_WITHOUT_REPLAYS_SQL),
    "feed_daily_moments": (FD.daily_plate_moments, FD.DAILY_PLATE_MOMENTS_SQL),
    "feed_monthly_bjkst_rollup": (FD.monthly_bjkst_rollup, FD.MONTHLY_BJKST_ROLLUP_SQL),
    "feed_monthly_tow_rollup": (FD.monthly_tow_rollup, FD.MONTHLY_TOW_ROLLUP_SQL),
    "upper_median": (FD.fine_upper_median, FD.FINE_UPPER_MEDIAN_SQL),
    "median_of_means": (FD.fine_median_of_batch_means, FD.FINE_MEDIAN_OF_BATCH_MEANS_SQL),
    "feed_stream_exact_moments": (FS.streamed_exact_moments, FS.STREAMED_EXACT_MOMENTS_SQL),
    "feed_stream_tidemark": (FS.streamed_tidemark, FS.STREAMED_TIDEMARK_SQL),
    "feed_stream_tow": (FS.streamed_tow, FS.STREAMED_TOW_SQL),
    "feed_stream_bjkst": (FS.streamed_bjkst, FS.STREAMED_BJKST_SQL),
    "feed_daily_distinct_watermark": (FS.streamed_daily_distinct, FS.STREAMED_DAILY_DISTINCT_SQL),
    "feed_keyfreq_upsert": (FS.upserted_plate_frequencies, FS.UPSERTED_PLATE_FREQUENCIES_SQL),
    "plate_join_size": (PL.plate_join_size, PL.PLATE_JOIN_SIZE_SQL),
    "shared_plates": (PL.shared_plates_estimate, PL.SHARED_PLATES_ESTIMATE_SQL),
    "feed_plate_history": (PL.feed_plate_history, PL.FEED_PLATE_HISTORY_SQL),
    "monthly_plate_growth": (PL.monthly_plate_growth, PL.MONTHLY_PLATE_GROWTH_SQL),
    "plate_spellings": (PL.plate_spellings, PL.PLATE_SPELLINGS_SQL),
    "active_plates": (PL.active_plates_by_day, PL.ACTIVE_PLATES_BY_DAY_SQL),
    "driver_column_moments": (ST.key_column_moments, ST.KEY_COLUMN_MOMENTS_SQL),
    "lineitem_split_merge": (ST.lineitem_split_merge, ST.LINEITEM_SPLIT_MERGE_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, tables_root, name):
    folder = os.path.join(tables_root, "odd")
    job, sql = JOBS[name]
    df = job(spark, folder)
    cols, want = duck_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    ok, why = same_rows([tuple(r) for r in df.collect()], want)
    assert ok, why
