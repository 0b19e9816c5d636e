"""Per-micro-batch state tables written from `foreachBatch`.

Each micro-batch (epoch) writes its rows under `root/epoch=E/attempt=A`, a
path never written before. A micro-batch that Spark replays after a failure
writes a second attempt of the same epoch; readers take one committed
attempt per epoch, and since a replayed epoch carries the same input, any
attempt gives the same rows. Nothing is overwritten or deleted, so a crash mid-write can
never damage state that is already committed, and the stream's checkpoint
decides which epochs exist.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class EpochLog:
    """An append-only table of per-epoch results under one folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, epoch: int, partition_by: tuple[str, ...] = ()) -> None:
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/epoch={int(epoch)}/attempt=a{uuid.uuid4().hex}")

    def committed(self, spark: SparkSession) -> dict[int, str]:
        """`{epoch: folder}`: one committed attempt per epoch, found by listing folders.

        An attempt counts once its write has committed (it holds a `_SUCCESS`
        marker); of several, the first by name is taken. Only folder names are
        listed, so choosing costs no data read however long the log grows.
        """
        jvm = spark.sparkContext._jvm
        path_of = jvm.org.apache.hadoop.fs.Path
        root = path_of(self.root)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return {}
        out: dict[int, str] = {}
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith("epoch=")):
                continue
            done = sorted(a.getPath().getName() for a in fs.listStatus(status.getPath())
                          if a.isDirectory() and fs.exists(path_of(a.getPath(), "_SUCCESS")))
            if done:
                out[int(name.split("=", 1)[1])] = f"{self.root}/{name}/{done[0]}"
        return out

    def _load(self, spark: SparkSession, folders: list[str]) -> DataFrame | None:
        if not folders:
            return None
        rows = spark.read.option("basePath", self.root).parquet(*folders)
        return rows.drop("attempt")

    def rows(self, spark: SparkSession, epochs) -> DataFrame | None:
        """The rows of the given committed epochs, with an `epoch` column."""
        found = self.committed(spark)
        return self._load(spark, [found[e] for e in sorted(set(epochs)) if e in found])

    def read(self, spark: SparkSession) -> DataFrame | None:
        """Every epoch's rows (one attempt each), with an `epoch` column."""
        return self._load(spark, list(self.committed(spark).values()))

    def before(self, spark: SparkSession, epoch: int) -> DataFrame | None:
        """The rows of every epoch below `epoch`, with an `epoch` column."""
        return self._load(spark, [f for e, f in self.committed(spark).items() if e < epoch])

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The rows of the highest epoch (below `before`, if given)."""
        epochs = {e: f for e, f in self.committed(spark).items() if before is None or e < before}
        if not epochs:
            return None
        return self._load(spark, [epochs[max(epochs)]]).drop("epoch")
