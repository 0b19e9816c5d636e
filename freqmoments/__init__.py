"""Frequency-moment analytics on Spark.

For a column treated as a bag of string keys, with f(k) the number of rows
holding key k:

* F0 is the number of distinct keys,
* F1 is the number of rows,
* F2 is the sum of f(k)^2, the self-join size and a measure of key skew.

The package computes them exactly and estimates them with three streaming
sketches from the literature: Tidemark and BJKST for F0, Tug-of-War for F2.
Every operator is a DataFrame transformation; every sketch is an ordinary
table that can be stored, merged and updated without rescanning its input.
"""

from freqmoments.functions.hashing import DEFAULT_SEED

__all__ = ["DEFAULT_SEED"]
