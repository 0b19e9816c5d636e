"""Document fingerprints that can be merged, and compared between texts of very different length.

A text is taken as the set of its five-word shingles, one ending at each word; four blank words stand
before the first, so that short texts have shingles too. The fingerprint keeps every shingle
hash below a fixed fraction of the range. So the fingerprint of a long text holds what a short text inside it would
keep, and the share of shared hashes estimates containment. A text with few hashes
below the fraction keeps its LEAST smallest ones, which makes short texts exact.

A fingerprint is a string: in base 64, the bound below which all hashes are kept, then those hashes, ascending.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqmoments.llm.arrow_text import slices, span_hashes, utf8, window_hashes, word_spans

WORDS = 5
FRACTION = 1 / 8
LEAST = 32
ALL = np.uint64((1 << 64) - 1)


def _trimmed(hashes: np.ndarray, bound: np.uint64 = ALL) -> np.ndarray:
    """The bound and the hashes that a fingerprint keeps of all `hashes` below `bound`."""
    limit = np.uint64(FRACTION * 2 ** 64)
    kept = np.unique(hashes[hashes < min(limit, bound)])
    if len(kept) < LEAST:
        kept = np.unique(hashes[hashes < bound])
        limit = bound if len(kept) <= LEAST else max(limit, kept[LEAST - 1] + np.uint64(1))
        kept = kept[kept < limit]
    return np.concatenate([[min(limit, bound)], kept]).astype(np.uint64)


def sketches(texts: pa.Array) -> list[np.ndarray]:
    """Bound and kept hashes of every text; null is empty, and an empty text has no hashes."""
    data, offsets = utf8(texts)
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    count = np.diff(first)
    # Blank words before each text, so that no shingle reaches into the text before it.
    spaced = np.zeros(len(words) + (WORDS - 1) * (len(count) + 1), np.uint64)
    text = np.repeat(np.arange(len(count)), count)
    spaced[np.arange(len(words)) + (WORDS - 1) * (text + 1)] = words
    shingles = window_hashes(spaced, WORDS)
    at = first[:-1] + (WORDS - 1) * np.arange(len(count))
    return [_trimmed(shingles[a:a + n]) for a, n in zip(at, count)]


def encode(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u8").astype(np.uint64)


def merge(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The sketch of both texts' shingles together, the same as if they had been taken at once."""
    bound = min(one[0], other[0])
    return _trimmed(np.concatenate([one[1:], other[1:]]), bound)


def containment(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the other one has: 0 to 1.

    Two texts without words are alike (1). Where one has no hash in the range that both cover, nothing speaks for a likeness (0).
    """
    bound = min(one[0], other[0])
    a, b = (s[1:][s[1:] < bound] for s in (one, other))
    if len(one) == len(other) == 1:
        return 1.0
    fewer = min(len(a), len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / fewer if fewer else 0.0


def fingerprint_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`(doc_id, fingerprint)` of every row; equal texts have equal fingerprints."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            prints = pa.array(map(encode, sketches(batch.column("text"))), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), prints], names=["doc_id", "fingerprint"])

    return df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, fingerprint string")


def _in_descending_order(docs: DataFrame) -> DataFrame:
    """`(part, guest, doc_id, text)` by falling id, in parts of neighbours that each end with a copy of the next part's first row.

    Only one row for each part reaches the driver, and texts are shuffled once. After the last document comes the first again.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.array(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) or [], np.float64)

    @F.pandas_udf("int")
    def part(ids: pd.Series) -> pd.Series:
        # Null comes last in falling order.
        return pd.Series(np.where(ids.isna(), len(cuts) + 1, len(cuts) - np.searchsorted(cuts, ids.fillna(0))).astype(np.int32))

    tops = sorted(docs.select("doc_id", part("doc_id").alias("part")).groupBy("part").agg(F.max("doc_id").alias("top")).collect())
    guests = docs.sparkSession.createDataFrame(
        [(top, before[0]) for (_, top), before in zip(tops, [tops[-1], *tops[:-1]])] if tops else [], "top long, host int")
    own = docs.select("*", part("doc_id").alias("part"))
    both = own.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("top")), "left")
    places = F.array(F.struct("part", F.lit(0).alias("guest")), F.struct(F.col("host").alias("part"), F.lit(1).alias("guest")))
    return (both.select(F.inline(places), "doc_id", "text").where("part is not null").repartition(parts, "part")
            .sortWithinPartitions("part", "guest", F.desc("doc_id"), "text"))


def compare_with_edits(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints tell an edited text from another one, for every row.

    The last third of each text (in code points, rounded down) gives way to as much of the beginning of the document with the next
    smaller id; after the last comes the first. Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next: the containment estimates for the edited text and for that next document.

    A null text counts as empty. Rows that share an id are ordered by text; rows without an id come last.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in (part for whole in batches for part in slices(whole)):
            rows = batch if held is None else pa.concat_batches([held, batch])
            held = rows.slice(rows.num_rows - 1)
            texts = rows.column("text").to_pylist()
            edited = [t[:len(t) - len(t) // 3] + after[:len(t) // 3] for t, after in zip(texts, texts[1:])]
            plain, changed = sketches(rows.column("text")), sketches(pa.array(edited, pa.large_string()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id").slice(0, len(edited)), "n_chars": pa.array(map(len, texts[:-1]), pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                "fingerprint": pa.array(map(encode, plain[:-1]), pa.string()), "edited_fingerprint": pa.array(map(encode, changed), pa.string()),
                "near_edited": pa.array(map(containment, plain, changed), pa.float64()),
                "near_next": pa.array(map(containment, plain, plain[1:]), pa.float64()),
            }).filter(pa.array(np.asarray(rows.column("guest"))[:-1] == 0))

    docs = df.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return _in_descending_order(docs).mapInArrow(run, """doc_id long, n_chars long, edited_sha256 string, fingerprint string,
        edited_fingerprint string, near_edited double, near_next double""")
