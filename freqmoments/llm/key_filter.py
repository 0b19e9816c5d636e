"""A small filter that spares most rows the way to a join.

Rows whose key is not in the filter have no partner for sure. The others go on to an exact join,
so keys that pass by chance change nothing but the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqmoments.llm.arrow_text import mixed

BITS = 1 << 24
MOST_BITS = 1 << 30
CHUNK = 1 << 16


def _bit(keys: np.ndarray, bits: int) -> np.ndarray:
    return (mixed(keys.view(np.uint64)) % np.uint64(bits)).astype(np.int64)


def key_filter(keys: DataFrame, n_keys: int = 0) -> np.ndarray:
    """Packed bits that say which keys may be in a table with one long column.

    There are BITS of them, or more for a known larger number of keys: 8 to 16 a key, up to MOST_BITS. Tasks pack them, so
    the driver gets nothing but the filter.
    """
    name = keys.columns[0]
    size = min(max(BITS, 1 << (8 * n_keys).bit_length()), MOST_BITS)
    bits = keys.mapInArrow(lambda batches: (pa.RecordBatch.from_arrays([pa.array(_bit(b.column(name).to_numpy(), size))], names=["bit"])
                                            for b in batches), "bit long")
    found = (bits.groupBy(F.floor(F.col("bit") / 8).alias("byte"))
             .agg(F.bit_or(F.expr("shiftleft(1, cast(bit % 8 as int))")).alias("set")))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        chunk = np.zeros(CHUNK, np.uint8)
        chunk[group["byte"].to_numpy() % CHUNK] = group["set"].to_numpy()
        return pd.DataFrame({"chunk": [int(group["byte"].iloc[0]) // CHUNK], "packed": [chunk.tobytes()]})

    out = np.zeros(size // 8, np.uint8)
    for row in found.groupBy(F.floor(F.col("byte") / CHUNK)).applyInPandas(pack, "chunk long, packed binary").collect():
        out[row["chunk"] * CHUNK:(row["chunk"] + 1) * CHUNK] = np.frombuffer(row["packed"], np.uint8)
    return out


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter."""
    at = _bit(keys, 8 * len(bits))
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def with_possible_keys(df: DataFrame, key: str, bits: np.ndarray, wanted: bool = True) -> DataFrame:
    """The rows whose key, a long without nulls, may be in the filter, or with wanted=False those where it is not."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(bits, batch.column(key).to_numpy()) == wanted))

    return df.mapInArrow(run, df.schema)
