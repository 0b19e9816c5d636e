"""From raw documents to packed training sequences, in five stored stages.

Toxic documents go, then exact copies, then near copies. What is left is mixed by source and
packed into sequences. Every stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freqmoments.llm.exact_dedup import drop_exact_duplicates
from freqmoments.llm.jobs import held_out
from freqmoments.llm.mixing import take_mix
from freqmoments.llm.near_dedup import drop_near_duplicates
from freqmoments.llm.packing import pack
from freqmoments.llm.toxicity import drop_toxic, learn_grammar
from freqmoments.sources.store import new_table_path, write_table
from freqmoments.sources.tables import read_table


BATCH_BYTES = 1 << 20
CACHED_WORDS = 200_000  # workers of earlier stages still hold memory when packing begins


def limit_batches(spark: SparkSession) -> None:
    """Send Python workers a megabyte of rows at once; a fixed number of rows can hold far more."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the grammar scores below one half."""
    limit_batches(spark)
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return drop_toxic(docs, learn_grammar(docs, labels))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every distinct text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate class."""
    limit_batches(spark)
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return take_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids and their place in training sequences."""
    limit_batches(spark)
    return pack(docs, with_ids=True, cached_words=CACHED_WORDS)


STAGES = [("toxicity", without_toxic), ("exact dedup", without_copies), ("near dedup", without_near_copies),
          ("source mix", mixed), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_table_path(spark, name.replace(" ", "-")))
    return docs
