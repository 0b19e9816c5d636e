"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Every source is one endless stream: its documents in a keyed random order, over
and over. The mix takes an exact number of words from the start of each stream, so
a source's share is right to the word and no document is taken more than once
before all others of its source were. The stream is cut into blocks, and the blocks
are a source's quota. A binary tree over the output shards splits all quotas at once: each
node draws how many blocks of each source go left, without replacement. A
shard then owns its own blocks of every source, permuted and disjoint from those of other
shards, and orders their documents at random.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freqmoments.llm.columns import fresh
from freqmoments.sources.store import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
MOST_REPEATS = 2.0
SHARDS = 64
BLOCKS_PER_SHARD = 256
DOCS_PER_RUN = 100_000


def word_count(text: str) -> Column:
    """Number of words, runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], budget: float, most: float) -> list[float]:
    """Words to take from each source: shares of `budget` times all words by weight.

    No source gives more than `most` times its own words; what is over goes to the others by weight.
    """
    left, targets = budget * sum(sizes), [0.0] * len(sizes)
    open_ = [i for i in range(len(sizes)) if sizes[i] > 0]
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """How many blocks of each source every shard gets: one row per shard, columns sum to the quotas exactly."""
    out = np.zeros((shards, len(quotas)), np.int64)

    def share(first: int, count: int, mine: np.ndarray) -> None:
        if count == 1:
            out[first] = mine
            return
        left = count // 2
        rng = np.random.default_rng([seed, first, count])
        drawn = rng.multivariate_hypergeometric(mine, int(mine.sum()) * left // count, method="marginals")
        share(first, left, drawn)
        share(first + left, count - left, mine - drawn)

    share(0, shards, np.asarray(quotas, np.int64))
    return out


def row_key(df: DataFrame, id_col: str, text_col: str, source_col: str) -> Column:
    """A hash of a row's id, source and text."""
    return F.xxhash64(df[id_col], df[source_col].cast("string"), df[text_col])


def _measured(df: DataFrame, text_col: str, source_col: str, id_col: str) -> tuple[DataFrame, list]:
    """`df` with each row's size and place in its source's stream, and (source, size) of each source by code point, null last."""
    # The order within a source depends on nothing but the rows: `row` only tells rows apart that are equal in all three columns.
    rows = df.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size"),
                     row_key(df, id_col, text_col, source_col).alias("key"))
    # A source is ordered in runs of about DOCS_PER_RUN documents, so that none meets whole in one task.
    rows = cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()), "sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = sorted(totals.collect(), key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    return rows, sources


def mix(df: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, most: float = MOST_REPEATS,
        shards: int = SHARDS, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source") -> DataFrame:
    """Plan a mix: one row per input row, with what the mix takes of it.

    weights: repeated over the sources by code point, null (a source of its own) last.
    budget: words of the mix as a multiple of all words. most: the largest multiple
    of a source's words to take.

    doc_id, source, size (words), source_size, target (words that the source is
    to give), taken (words that the mix takes, repeats counted) and parts: an array with shard,
    place (a random order within the shard) and words for every time the
    document is taken. Only the last document of a source's share can be taken in part.
    Texts without words are never taken. The driver holds one row per source.
    """
    rows, sources = _measured(df, text_col, source_col, id_col)
    spark = df.sparkSession
    sizes = [r["source_size"] for r in sources]
    targets = source_targets(sizes, [w for w, _ in zip(cycle(weights), sizes)], budget, most)
    whole = [round(t) for t in targets]
    block = max(1, math.ceil(sum(whole) / (shards * BLOCKS_PER_SHARD)))
    quotas = np.array([-(-t // block) for t in whole], np.int64)
    ends = np.cumsum(split_quotas(quotas, shards, seed), axis=0)
    plan = spark.createDataFrame(
        [(r["source"], size, target, words, max(1, r["n"] // DOCS_PER_RUN), int(quota), _step(int(quota), seed + k), ends[:, k].tolist())
         for k, (r, size, target, words, quota) in enumerate(zip(sources, sizes, targets, whole, quotas))],
        "plan_source string, source_size long, target double, words long, runs long, quota long, step long, ends array<long>")
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
    rows = (rows.withColumn("run", F.pmod(F.xxhash64(F.lit(seed), "key"), F.col("runs")))
            .withColumn("order", F.xxhash64(F.lit(seed + 1), "key")))
    run = Window.partitionBy("plan_source", "run")
    before = (rows.groupBy("plan_source", "run").agg(F.sum("size").alias("run_size"))
              .select(F.col("plan_source").alias("s"), F.col("run").alias("r"),
                      (F.sum("run_size").over(Window.partitionBy("plan_source").orderBy("run")) - F.col("run_size")).alias("run_start")))
    rows = rows.join(before, F.col("plan_source").eqNullSafe(F.col("s")) & (F.col("run") == F.col("r")))
    rows = rows.withColumn("start", F.col("run_start") + F.sum("size").over(run.orderBy("order", "doc_id", "key", "row")) - F.col("size"))
    parts = F.expr(f"""
        filter(transform(sequence(0, {math.ceil(most)}), pass -> struct(
            start + pass * source_size as at,
            least(size, words - start - pass * source_size) as words)), p -> size > 0 and p.words > 0)""")
    placed = F.expr(f"""
        transform(parts, p -> struct(
            cast(size(filter(ends, e -> e <= pmod((p.at div {block}) * step, quota))) as int) as shard,
            xxhash64({seed}, p.at, source) as place, p.words as words))""")
    return (rows.withColumn("parts", parts).withColumn("parts", placed)
            .select("doc_id", "source", "size", "source_size", "target",
                    F.expr("aggregate(parts, 0L, (a, p) -> a + p.words)").alias("taken"), "parts", "key", "row"))


def _step(quota: int, seed: int) -> int:
    """A number without a common factor with `quota`: multiples of it visit all blocks once, in another order."""
    step = max(1, int(np.random.default_rng(seed).random() * quota))
    while math.gcd(step, max(quota, 1)) > 1:
        step += 1
    return step


def take_mix(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mixed documents themselves: the rows of `df` as often as the mix takes them, in shards of random order.

    A document taken in part keeps its first words, joined by single spaces. Columns stay as they are. Rows that share an id are
    separate documents; of rows with the same id, source and text each is taken as often as the plan says for one of them.
    """
    parts, size, key, copy, plan_id, plan_key, plan_copy = (
        fresh(df, c) for c in ("mix_parts", "mix_size", "mix_key", "mix_copy", "plan_id", "plan_key", "plan_copy"))
    plan = mix(df, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    same = Window.partitionBy("doc_id", "key")
    plan = cut_lineage(plan.select(F.col("doc_id").alias(plan_id), F.col("key").alias(plan_key), F.row_number().over(same.orderBy("row")).alias(plan_copy),
                                   F.col("size").alias(size), F.col("parts").alias(parts)), "mix")
    keyed = df.withColumn(key, row_key(df, id_col, text_col, source_col))
    taken, repeated = plan.where(F.size(parts) > 0), cut_lineage(plan.where(F.col(plan_copy) == 2).select(plan_id, plan_key), "repeated")

    def planned(other: DataFrame) -> Column:
        return keyed[id_col].eqNullSafe(other[plan_id]) & (keyed[key] == other[plan_key])

    if repeated.take(1):  # only rows that are repeated are numbered, which needs a shuffle
        number = F.row_number().over(Window.partitionBy(id_col, key).orderBy(key))
        numbered = (keyed.join(repeated, planned(repeated), "left_semi").withColumn(copy, number)
                    .unionByName(keyed.join(repeated, planned(repeated), "left_anti").withColumn(copy, F.lit(1))))
        rows = numbered.join(taken, numbered[id_col].eqNullSafe(taken[plan_id]) & (numbered[key] == taken[plan_key])
                             & (numbered[copy] == taken[plan_copy]))
    else:
        rows = keyed.join(taken, planned(taken))
    rows = rows.withColumn(parts, F.explode(parts))
    cut = F.when(F.col(f"{parts}.words") < F.col(size), F.array_join(F.slice(
        F.regexp_extract_all(text_col, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)), 1, F.col(f"{parts}.words").cast("int")), " ")
    ).otherwise(F.col(text_col))
    out = rows.withColumn(text_col, cut)
    return out.repartition(F.col(f"{parts}.shard")).sortWithinPartitions(f"{parts}.shard", f"{parts}.place").select(*df.columns)
