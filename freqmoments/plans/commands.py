"""The estimator command line, for one input or for a table of requests.

A command is an algorithm name followed by its integer parameters:

    exactF0 | exactF2 | tidemark TRIALS | BJKST WIDTH TRIALS | ToW WIDTH DEPTH

Names are exact and case-sensitive; each parameter is a plain decimal integer
from 1 to 2147483647 with no sign, space or separator. A malformed command
is rejected before anything is read.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freqmoments.functions.hashing import DEFAULT_SEED, HASH_BITS, LANES_PER_ROW
from freqmoments.functions.numeric import INT_MAX
from freqmoments.operators import bjkst, exact, tidemark, tug_of_war
from freqmoments.operators.sketch_tables import union_all
from freqmoments.sources.store import cut_lineage, new_table_path, store
from freqmoments.sources.tables import KEY, key_projection, read_raw_records

# Algorithm names and the parameters each one takes, in command-line order.
ALGORITHMS: dict[str, tuple[str, ...]] = {
    "BJKST": ("width", "trials"),
    "tidemark": ("trials",),
    "ToW": ("width", "depth"),
    "exactF2": (),
    "exactF0": (),
}

_DIGITS = re.compile(r"[0-9]+")


class UsageError(ValueError):
    """A command line that names no algorithm or has the wrong parameters."""


@dataclass(frozen=True)
class Command:
    algorithm: str
    params: tuple[int, ...]

    @property
    def named(self) -> dict[str, int]:
        return dict(zip(ALGORITHMS[self.algorithm], self.params))

    @property
    def params_text(self) -> str:
        return ",".join(f"{k}={v}" for k, v in self.named.items())


def parse_int(text: str) -> int | None:
    if not isinstance(text, str) or not _DIGITS.fullmatch(text):
        return None
    value = int(text)
    return value if 1 <= value <= INT_MAX else None


def parse_command(argv: Sequence[str]) -> Command:
    """Validate an argument list; raise UsageError for any malformed form."""
    argv = list(argv)
    if not argv:
        raise UsageError(f"usage: ALGORITHM [PARAMS...], one of {sorted(ALGORITHMS)}")
    name, rest = argv[0], argv[1:]
    if name not in ALGORITHMS:
        raise UsageError(f"unknown algorithm {name!r}; expected one of {sorted(ALGORITHMS)}")
    wanted = ALGORITHMS[name]
    if len(rest) != len(wanted):
        raise UsageError(f"usage: {name} {' '.join(w.upper() for w in wanted)}".rstrip())
    values = [parse_int(x) for x in rest]
    if any(v is None for v in values):
        raise UsageError(f"{name}: parameters must be integers from 1 to {INT_MAX}, got {rest}")
    return Command(name, tuple(values))


def evaluate(command: Command, keys: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The command's one-row result on a key bag `(key)`.

    exactF0 gives `f0 BIGINT`, exactF2 `f2 BIGINT`, tidemark and BJKST
    `estimate DOUBLE`, ToW `estimate BIGINT`.
    """
    p = command.named
    if command.algorithm == "exactF0":
        return exact.exact_f0(keys)
    if command.algorithm == "exactF2":
        return exact.exact_f2(keys)
    if command.algorithm == "tidemark":
        return tidemark.tidemark_f0(keys, trials=p["trials"], seed=seed)
    if command.algorithm == "BJKST":
        return bjkst.bjkst_f0(keys, width=p["width"], trials=p["trials"], seed=seed)
    return tug_of_war.tow_f2(keys, width=p["width"], depth=p["depth"], seed=seed)


def run_command(spark: SparkSession, path: str, argv: Sequence[str], fmt: str = "csv",
                seed: int = DEFAULT_SEED) -> DataFrame:
    """Run one command on the first column of the records at `path`.

    The arguments are checked before the input is touched. The records are
    read with every column a nullable string; the result row is written to a
    table in the shared folder and returned from there.
    """
    command = parse_command(argv)
    keys = key_projection(read_raw_records(spark, path, fmt))
    return store(evaluate(command, keys, seed), f"result-{command.algorithm}")


# ---------------------------------------------------------------------------
# A table of requests


def _param_ok(x: Column) -> Column:
    digits = x.rlike(r"^[0-9]+\z")
    stripped = F.regexp_replace(x, r"^0+", "")
    small = (F.length(stripped) >= 1) & (F.length(stripped) <= 10)
    value = F.when(digits & small, stripped.cast("bigint"))
    return F.coalesce(digits & small & (value >= 1) & (value <= F.lit(INT_MAX)), F.lit(False))


def _param(x: Column) -> Column:
    return F.when(_param_ok(x), F.regexp_replace(x, r"^0+", "").cast("int"))


def validate_requests(requests: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Requests with `algorithm`, `p1`, `p2` and `status` ('ok' or 'usage').

    The same rules as `parse_command`, written as column expressions so every
    request is checked in one pass before any job runs.
    """
    argv = F.col("argv")
    n = F.size(argv)
    alg = F.get(argv, 0)
    a1, a2 = F.get(argv, 1), F.get(argv, 2)
    form = ((alg.isin("exactF0", "exactF2") & (n == 1))
            | ((alg == "tidemark") & (n == 2) & _param_ok(a1))
            | (alg.isin("BJKST", "ToW") & (n == 3) & _param_ok(a1) & _param_ok(a2)))
    known = F.col("input_name").isin(list(inputs))
    ok = F.coalesce(form & known, F.lit(False))
    return requests.select(
        "request_id", "input_name", alg.alias("algorithm"),
        F.when(ok, _param(a1)).alias("p1"), F.when(ok, _param(a2)).alias("p2"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("usage")).alias("status"))


def _frequencies(sources: dict[str, DataFrame], inputs: Iterable[str]) -> DataFrame:
    """`(input_name, key, freq)` for every requested `table.column`; each reads and groups its own column only."""
    found = []
    for name in sorted(set(inputs)):
        table, column = name.split(".", 1)
        found.append(exact.key_frequencies(sources[table], column).select(F.lit(name).alias("input_name"), KEY, "freq"))
    return union_all(found)


def _lanes(command: tuple) -> int:
    """How many hashes a command takes of each key."""
    _, algorithm, p1, p2 = command
    return {"tidemark": p1, "BJKST": p2}.get(algorithm) or (p2 * ((p1 + HASH_BITS - 1) // HASH_BITS) if algorithm == "ToW" else 0)


def _results(sources: dict[str, DataFrame], commands: list[tuple], seed: int) -> DataFrame:
    """`(input_name, algorithm, p1, p2, estimate)` for every distinct command, stored.

    Commands that hash a key a few times run together. Each longer one runs after them by itself, the
    shortest first, so that neither the other inputs nor the other requests pay for its trials. Finished results are
    stored at once. All of them read one stored frequency vector, so a key is hashed once however many rows hold it:
    distinct keys give the same F0 sketches, and Tug-of-War counters weight each key by its rows.
    """
    freq = cut_lineage(_frequencies(sources, {c[0] for c in commands}), "request-keys")
    path = new_table_path(next(iter(sources.values())).sparkSession, "request-results")
    short = [c for c in commands if _lanes(c) <= LANES_PER_ROW]
    longer = sorted((c for c in commands if _lanes(c) > LANES_PER_ROW), key=_lanes)
    for some in [short] * bool(short) + [[c] for c in longer]:
        _family_results(freq, some, seed).write.mode("append").parquet(path)
    return next(iter(sources.values())).sparkSession.read.parquet(path)


def _family_results(freq: DataFrame, commands: list[tuple], seed: int) -> DataFrame:
    """The results of some commands from the frequency vector `(input_name, key, freq)` of their inputs.

    Each algorithm family runs once over all inputs that ask for it, grouped
    by input: the exact moments share one aggregate, and each sketch is built
    at the largest shape asked of it (trials, counters and candidate samples
    do not depend on the shape), then read at every smaller shape.
    """
    fam = defaultdict(list)
    for name, alg, p1, p2 in commands:
        fam[alg].append((name, p1, p2))

    def _only(names) -> DataFrame:
        # Each family hashes only the keys of the inputs it is asked about.
        return freq.where(F.col("input_name").isin(list(names)))

    by = ["input_name"]
    none = F.lit(None).cast("int")
    parts = []
    exact_inputs = {n for a in ("exactF0", "exactF2") for n, _, _ in fam[a]}
    if exact_inputs:
        m = exact.moments_of_frequencies(_only(exact_inputs), by=by)
        for alg, col in (("exactF0", "f0"), ("exactF2", "f2")):
            if fam[alg]:
                parts.append(m.select("input_name", F.lit(alg).alias("algorithm"), none.alias("p1"),
                                      none.alias("p2"), F.col(col).cast("double").alias("estimate")))
    if fam["tidemark"]:
        most = max(p for _, p, _ in fam["tidemark"])
        sketch = cut_lineage(tidemark.tidemark_sketch(
            _only({n for n, _, _ in fam["tidemark"]}), trials=most, seed=seed, by=by, distinct=True))
        for trials in sorted({p for _, p, _ in fam["tidemark"]}):
            est = tidemark.tidemark_estimate(sketch.where(F.col("trial") < trials), by=by)
            parts.append(est.select("input_name", F.lit("tidemark").alias("algorithm"),
                                    F.lit(trials).alias("p1"), none.alias("p2"), "estimate"))
    if fam["BJKST"]:
        values = bjkst.bjkst_shape_values(_only({n for n, _, _ in fam["BJKST"]}),
                                          sorted({(p1, p2) for _, p1, p2 in fam["BJKST"]}),
                                          seed=seed, by=by, distinct=True)
        parts.append(values.select("input_name", F.lit("BJKST").alias("algorithm"),
                                   F.col("width").alias("p1"), F.col("trials").alias("p2"), "estimate"))
    if fam["ToW"]:
        shapes = sorted({(p1, p2) for _, p1, p2 in fam["ToW"]})
        counters = cut_lineage(tug_of_war.tow_sketch(
            _only({n for n, _, _ in fam["ToW"]}), width=max(w for w, _ in shapes),
            depth=max(d for _, d in shapes), seed=seed, by=by, weight="freq", distinct=True))
        for width, depth in shapes:
            est = tug_of_war.tow_estimate(tug_of_war.tow_shape(counters, width, depth), by=by)
            parts.append(est.select("input_name", F.lit("ToW").alias("algorithm"), F.lit(width).alias("p1"),
                                    F.lit(depth).alias("p2"), F.col("estimate").cast("double")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_requests(requests: DataFrame, sources: dict[str, DataFrame],
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """`(request_id, algorithm, status, estimate)`, one row per request.

    `sources` maps a table name to its DataFrame; a request's `input_name` is
    `table.column`. Every request is validated first, and invalid requests run
    nothing. Then each distinct valid command runs once, however many
    requests share it, with every family computed in one pass over all its
    inputs. The request table is a small control table: only its distinct
    valid commands reach the driver.

    Every estimator, like the exact moments, gives 0 on an input without
    rows, where a grouped sketch has no row at all; such results are filled
    with 0.
    """
    inputs = [f"{t}.{c}" for t, df in sources.items() for c in df.columns]
    checked = cut_lineage(validate_requests(requests, inputs))
    todo = (checked.where(F.col("status") == "ok")
            .select("input_name", "algorithm", "p1", "p2").distinct().collect())
    out_cols = ["request_id", "algorithm", "status"]
    if not todo:
        return checked.select(*out_cols, F.lit(None).cast("double").alias("estimate"))
    commands = [(r["input_name"], r["algorithm"], r["p1"], r["p2"]) for r in todo]
    found = _results(sources, commands, seed)
    cond = ((F.col("status") == "ok") & (checked["input_name"] == found["input_name"])
            & (checked["algorithm"] == found["algorithm"])
            & checked["p1"].eqNullSafe(found["p1"]) & checked["p2"].eqNullSafe(found["p2"]))
    joined = checked.join(found, cond, "left")
    estimate = F.when(F.col("status") == "ok", F.coalesce(found["estimate"], F.lit(0.0)))
    return joined.select(checked["request_id"], checked["algorithm"], checked["status"],
                         estimate.alias("estimate"))
