"""Exact deduplication with a separate path for texts that repeat very often.

A text that makes up a large share of the corpus would send all its rows to
one task of an ordinary shuffle. A Misra-Gries summary (Spark's frequent-items
sketch) names every digest that may be that frequent. An exact aggregate,
combined on the map side, then counts the named ones and finds the row of each that stays.
These few winners are broadcast and settle their rows where they are read.
All other digests have a bounded share of the rows and go through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freqmoments.llm.columns import fresh
from freqmoments.sources.store import cut_lineage

TRACKED = 4096
HEAVY = 1024


def _digest(text: str):
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     tracked: int = TRACKED, heavy: int = HEAVY) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their characters are; null counts as empty. Of equal
    texts the row with the largest id stays, null ids last; of repeated rows
    with the same id, exactly one. An empty table gives no rows.

    tracked: digests that the frequent-items summary holds; one with more than
    about 1/tracked of all rows is sure to be in it. heavy: how many of them
    are settled by broadcast, which bounds the broadcast to as many rows.
    """
    rows = cut_lineage(df.select(F.col(id_col).alias("doc_id"), F.unhex(_digest(text_col)).alias("digest"),
                                 F.monotonically_increasing_id().alias("row")), "digests")
    order = F.struct("doc_id", "row")
    named = (rows.agg(F.expr(f"approx_top_k(xxhash64(digest), {heavy}, {tracked})").alias("top"))
             .select(F.explode("top.item").alias("code")))
    winners = F.broadcast(cut_lineage(
        rows.join(F.broadcast(named), F.xxhash64("digest") == F.col("code"), "left_semi")
        .groupBy("digest").agg(F.count("*").alias("group_size"), F.max(order).alias("best"))
        .orderBy(F.desc("group_size"), "digest").limit(heavy), "heavy"))
    frequent = rows.join(winners, "digest")
    group = Window.partitionBy("digest")
    others = (rows.join(winners, "digest", "left_anti")
              .select("*", F.count("*").over(group).alias("group_size"), F.max(order).over(group).alias("best")))
    return frequent.unionByName(others).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `df` that stay, with all their columns; see `exact_duplicates`."""
    digest = fresh(df, "digest")
    decisions = cut_lineage(exact_duplicates(df, id_col, text_col).where("kept")
                            .select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_digest")), "kept")
    repeated = cut_lineage(df.groupBy(F.col(id_col).alias("i")).count().where("count > 1"), "repeated").take(1)
    rows = df.withColumn(digest, _digest(text_col))
    out = rows.join(decisions, rows[id_col].eqNullSafe(F.col("kept_id")) & (rows[digest] == F.col("kept_digest")), "left_semi")
    return (out.dropDuplicates([id_col, digest]) if repeated else out).drop(digest)
