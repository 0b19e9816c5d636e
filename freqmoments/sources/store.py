"""Where jobs keep the tables they write.

Sketches, result rows and streaming state are written as Parquet under the
shared folder that the cluster names in `spark.checkpoint.dir`, the same
folder `DataFrame.checkpoint()` uses, so every executor can read what another
wrote and a lost executor costs a recomputation, never a lost table. Only a
local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up if a local session lacks one."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares")
    local = tempfile.mkdtemp(prefix="freqmoments-")
    sc.setCheckpointDir(local)
    return local


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path for a table called `name`."""
    return f"{shared_root(spark)}/tables/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `df` as Parquet at `path` and return the stored table, with the same columns and types."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_sketches(df: DataFrame, path: str, group: str) -> DataFrame:
    """Write a sketch table with one folder, and one file, per value of `group`.

    A sketch holds a bounded number of rows per group, fixed by its
    parameters (trials, width, depth), so sending each group to one task is
    safe whatever the skew of the data behind it, and it keeps the number of
    files at one per group instead of one per group and task. The number of
    write tasks is given explicitly, so adaptive execution does not coalesce
    a small sketch into one task that would write every group's file alone.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The folder names come from a column of their own: the group column stays in the
    # files, because names read back lose their type ('02014') or value ('').
    df.repartition(tasks, group).withColumn("folder", F.col(group)).write.partitionBy("folder").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh table in the shared folder and read it back."""
    return write_table(df, new_table_path(df.sparkSession, name))


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise an intermediate as a Parquet table in the shared folder.

    One job writes it (an eager `checkpoint()` would compute its input twice),
    any executor can read it back after a loss, and the planner sees the real
    file size, so a small stage is broadcast by Spark's own size threshold and
    a large one is not.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/stages/{name}-{uuid.uuid4().hex[:12]}"
    return write_table(df, path)
