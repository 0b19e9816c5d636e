"""Reading inputs as key bags.

A key bag is a one-column DataFrame `key STRING`: one row per input row,
repeats and nulls kept, values exactly as stored (no trimming, case folding or
Unicode normalisation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = "key"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def as_strings(df: DataFrame) -> DataFrame:
    """Every column as a nullable string, in the same order; no type inference."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def key_projection(df: DataFrame, column: str | None = None) -> DataFrame:
    """Keep one column, by default the first, as the string key bag.

    Integers become their plain decimal text; null stays null and '' stays ''.
    Catalyst prunes the scan to that one column.
    """
    name = column if column is not None else df.columns[0]
    if name not in df.columns:
        raise ValueError(f"no column {name!r}; columns are {df.columns}")
    return df.select(F.col(name).cast("string").alias(KEY))


def read_raw_records(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Raw records with every column a nullable string.

    CSV is read with Spark's defaults: no header (a header line is data),
    comma separator, double-quote quoting and no type inference. Parquet and
    other typed sources are cast column by column to string.
    """
    if fmt == "csv":
        records = spark.read.csv(path)
        if not records.columns:
            # Zero-byte input has no first line to count columns from: it is
            # a table of no rows with one string column.
            return spark.read.schema("_c0 STRING").csv(path)
        return records
    return as_strings(spark.read.format(fmt).load(path))
