"""Comma-separated uploads: materialise them as files and read their key bags.

Uploaded files arrive as a table of text lines `(file_name, line_no, line)`.
They are written back as real comma-separated files, one folder per upload,
and read with Spark's CSV reader exactly as a user's file would be: no
header, every field a nullable string, the first field the key. A blank line
gives no record, an empty first field (quoted or not) is null, and records
with fewer or more fields than others are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqmoments.sources.store import write_table
from freqmoments.sources.tables import KEY

FILE = "file_name"


def write_csv_files(lines: DataFrame, path: str) -> str:
    """Write each upload's lines, in line order, as text files under `path`.

    Lines are range-partitioned on (file_name, line_no) and sorted within each
    task, so a large upload is split across several tasks, each writing a
    contiguous run of its lines, and no upload has to fit in one task. The CSV
    reader parses line by line, so splitting a file this way changes nothing.

    Folders are named by the file, or by a checksum where a folder's name could not hold the text: an empty one would
    come back as null. Which folder holds which file is kept in a table beside them.
    """
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plain = F.coalesce(F.col(FILE).rlike(r"^[A-Za-z0-9][A-Za-z0-9._-]{0,99}\z"), F.lit(False))
    folder = F.when(plain, F.col(FILE)).otherwise(F.concat(F.lit("~"), F.md5(F.concat_ws(":", F.col(FILE).isNull(), FILE))))
    write_table(lines.select(FILE).distinct().withColumn("folder", folder), f"{path}-names")
    (lines.select(FILE, "line_no", "line")
     .repartitionByRange(parts, FILE, "line_no")
     .sortWithinPartitions(FILE, "line_no")
     .select(folder.alias(FILE), "line")
     .write.mode("append")  # nothing that is there already is removed
     .partitionBy(FILE)
     .text(path))
    return path


def csv_key_bag(spark: SparkSession, path: str) -> DataFrame:
    """`(file_name, key)` for every record of the uploads written under `path`.

    Only the first field is read; the explicit one-column schema keeps rows of
    any width and does not depend on the first line's field count.
    """
    records = spark.read.schema(f"{KEY} STRING, {FILE} STRING").csv(path).withColumnRenamed(FILE, "folder")
    return records.join(spark.read.parquet(f"{path}-names"), "folder").select(FILE, KEY)


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, folder or glob as the key bag of its first column."""
    return spark.read.schema(f"{KEY} STRING").csv(path)
