"""Shared handling of stored sketch tables.

A sketch table carries its own parameters as columns (for example `seed`,
`width`, `trials`), so a stored sketch describes itself and sketches built
with different hashes or shapes are refused before they are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def sketch_params(sketches: Sequence[DataFrame], names: Sequence[str]) -> dict[str, int]:
    """The one parameter set shared by all sketches; raise on any mismatch.

    Reads at most two distinct parameter rows per sketch, so the check costs a
    small aggregate over each (small) sketch table, never a data scan.
    """
    if not sketches:
        raise ValueError("at least one sketch is needed")
    seen: set[tuple] = set()
    for sketch in sketches:
        missing = [n for n in names if n not in sketch.columns]
        if missing:
            raise ValueError(f"not a sketch table: columns {missing} are missing")
        rows = sketch.select(*names).distinct().limit(2).collect()
        seen.update(tuple(r) for r in rows)
    if len(seen) > 1:
        raise ValueError(f"sketches differ in {', '.join(names)}: {sorted(seen)}")
    if not seen:
        raise ValueError("an empty table is not a sketch: it has no parameter row")
    return dict(zip(names, next(iter(seen))))


def union_all(sketches: Sequence[DataFrame]) -> DataFrame:
    out = sketches[0]
    for s in sketches[1:]:
        out = out.unionByName(s)
    return out
