"""Jobs over uploaded comma-separated files and submitted estimator requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqmoments.operators import exact
from freqmoments.plans.commands import run_requests
from freqmoments.sources.csv_files import FILE, csv_key_bag, write_csv_files
from freqmoments.sources.store import new_table_path, store
from freqmoments.sources.tables import KEY, as_strings, read_table

LINES = "csv_lines"


def _uploads_key_bag(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, LINES)
    path = write_csv_files(lines, new_table_path(spark, "uploads"))
    return csv_key_bag(spark, path)


def upload_key_bags(spark: SparkSession, folder: str) -> DataFrame:
    """Write each upload as a CSV file, read it back, store its first-field keys.

    Header lines count as data; every field is a nullable string.
    """
    return store(_uploads_key_bag(spark, folder), "upload-keys").select(FILE, KEY)


def upload_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Records, distinct first-field keys and F2 of each uploaded file."""
    keys = _uploads_key_bag(spark, folder)
    return exact.exact_moments(keys, by=[FILE]).select(FILE, "f1", "f0", "f2")


REQUEST_SOURCES = ("citations", "citation_feed", "csv_lines")


def estimator_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every submitted command line, run the valid ones, report each.

    A request names `table.column` of the citation records, the feed or the
    upload lines. Invalid requests get status 'usage' and run nothing.
    """
    requests = read_table(spark, folder, "run_requests")
    sources = {name: as_strings(read_table(spark, folder, name)) for name in REQUEST_SOURCES}
    report = run_requests(requests, sources)
    return store(report, "request-report").select(
        "request_id", "algorithm", "status", F.col("estimate").cast("double").alias("estimate"))
