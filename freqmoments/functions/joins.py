"""Joins on group columns where null is a group of its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Join on `on` with null equal to null; the result keeps `left`'s copy of `on`.

    Group columns such as a source file or a violation code may be null, and a
    null group must meet its own rows, which a plain equi-join never does.
    """
    on = list(on)
    if not on:
        raise ValueError("a join needs at least one column")
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in on],
                           *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in on])
