"""Command line: `python -m freqmoments PATH ALGORITHM [PARAMS...] [--format F] [--seed S]`.

Runs one estimator command on the first column of the records at PATH (a
CSV file, folder or glob by default) and prints its one-row result. A
malformed command prints the usage and exits with status 1 before anything
is read.
"""

from __future__ import annotations

import argparse
import sys

from freqmoments.functions.hashing import DEFAULT_SEED
from freqmoments.plans.commands import ALGORITHMS, UsageError, parse_command, run_command


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m freqmoments", description=__doc__.splitlines()[0])
    parser.add_argument("path", help="input records; the key is the first column")
    parser.add_argument("command", nargs="*", help=f"one of {', '.join(ALGORITHMS)}, then its parameters")
    parser.add_argument("--format", default="csv", help="input format (default csv)")
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED, help="hash seed (default 42)")
    args = parser.parse_args(argv)
    try:
        parse_command(args.command)
    except UsageError as err:
        print(err, file=sys.stderr)
        return 1

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("freqmoments").getOrCreate()
    row = run_command(spark, args.path, args.command, fmt=args.format, seed=args.seed).first()
    for name, value in row.asDict().items():
        print(f"{name}: {value}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
