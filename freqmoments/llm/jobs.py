"""The corpus jobs: each applies one operator to the whole `documents` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqmoments.llm.conversation_trie import conversation_trie, with_shared_openings
from freqmoments.llm.exact_dedup import exact_duplicates
from freqmoments.llm.fingerprints import compare_with_edits
from freqmoments.llm.language_model import cross_entropy_difference
from freqmoments.llm.license_scan import scan_licenses
from freqmoments.llm.mixing import mix
from freqmoments.llm.near_dedup import near_duplicates
from freqmoments.llm.packing import pack
from freqmoments.llm.quality import assess_quality
from freqmoments.llm.repeated_spans import remove_repeats
from freqmoments.llm.surrogates import replace_personal_data
from freqmoments.llm.token_alignment import align_tokenizers
from freqmoments.llm.toxicity import learn_grammar, score_toxicity
from freqmoments.sources.tables import read_table

FOLDS = 5


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training: one in FOLDS, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a grammar that never saw the held-out ones."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    grammar = learn_grammar(docs, labels.where(~held_out()))
    scores = score_toxicity(docs, grammar)
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), *scores.columns[2:])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    plan = mix(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(read_table(spark, folder, "documents")).drop("blocks")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Line and document quality of every document."""
    return assess_quality(read_table(spark, folder, "documents"), with_text=False).drop("clean_text")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every group of equal texts."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack(read_table(spark, folder, "documents"))


def quality_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document reads like the ones labelled as good than like all of them."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    return cross_entropy_difference(docs, labels.where((F.col("quality") == 1) & ~held_out()))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return replace_personal_data(read_table(spark, folder, "documents"), key="corpus")


def repeat_counts(cleaned: DataFrame) -> DataFrame:
    """How much every text lost, in how many spans, and the checksum of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice in the corpus."""
    return repeat_counts(remove_repeats(read_table(spark, folder, "documents")))


def shared_conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all conversations, each continued from the opening of a neighbour."""
    return conversation_trie(*with_shared_openings(read_table(spark, folder, "conversations")))


def fingerprint_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how near each is to an edited copy and to its neighbour."""
    return compare_with_edits(read_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a sentence-piece vocabulary cover every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokenizers(read_table(spark, folder, "documents"), *files)[0]
