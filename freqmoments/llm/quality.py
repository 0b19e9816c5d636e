"""Line-first cleaning: drop bad lines, then documents of which too little is left.

Every line is judged by rules: navigation (mostly separators, or one of many short
lines without an end mark), boilerplate phrases, too many symbols, words that run on without any
punctuation, or an exact repeat of an earlier line. The lines that fail are removed. A document
that loses too large a share of its words is rejected as a whole, as is
one with too few words or too many repeated phrases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqmoments.llm.arrow_text import slices, span_hashes, utf8, window_hashes, word_spans

SYMBOLS = b"#*$%&|<>"
SEPARATORS = re.compile(r"(?:^|\s)[|>»•·/](?=\s|$)")
BOILERPLATE = re.compile(
    r"(?i)\b(?:all rights reserved|cookie policy|accept cookies|privacy policy|terms of (?:use|service)"
    r"|subscribe to our|sign up for our|log in|click here|skip to content|javascript is disabled)\b")
MARK = re.compile(r"[.!?;:,…。！？；：，、]")
MENU_WORDS, MENU_LINES = 4, 5
LONG_LINE = 25
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
MAX_LOST = 0.5
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "lost_words long, base_failed boolean, kept boolean, clean_text string")


def line_fails(line: str, n_words: int) -> bool:
    """Whether a line that is no repeat is navigation, boilerplate or symbols rather than prose."""
    marks = len(SEPARATORS.findall(line))
    if marks >= 3 and 4 * marks >= n_words - marks:
        return True
    symbols = sum(map(line.count, "#*$%&|<>"))
    if 2 * symbols > n_words and symbols >= 3:
        return True
    if n_words <= 25 and BOILERPLATE.search(line):
        return True
    return n_words >= LONG_LINE and not MARK.search(line)


def menu_lines(lines: list[str], counts: list[int]) -> set[int]:
    """Numbers of the lines that stand in a run of MENU_LINES or more short ones without any mark; blank lines do not end a run."""
    found, run = set(), []
    for i, (line, n) in enumerate(zip(lines, counts)):
        if 0 < n <= MENU_WORDS and not MARK.search(line):
            run.append(i)
        elif n:
            found.update(run if len(run) >= MENU_LINES else ())
            run = []
    return found.union(run if len(run) >= MENU_LINES else ())


def cleaned(text: str) -> tuple[str, int, int]:
    """The text without its bad lines, the number of repeated lines, and of words in removed lines."""
    seen: set[str] = set()
    keep, repeats, lost = [], 0, 0
    lines = text.split("\n")
    counts = [len(line.encode().split()) for line in lines]  # bytes are split at ASCII white space only
    menu = menu_lines(lines, counts)
    for i, (line, n) in enumerate(zip(lines, counts)):
        if n and line in seen:
            repeats += 1
            lost += n
        elif n and (i in menu or line_fails(line, n)):
            lost += n
        else:
            keep.append(line)
        if n:
            seen.add(line)
    return "\n".join(keep), repeats, lost


def _repeated_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words that stand in a window of WINDOW words found twice or more in the text."""
    n = len(words) - WINDOW + 1
    counts = np.zeros(len(first) - 1, np.int64)
    if n <= 0:
        return counts
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = np.flatnonzero(text[:n] == text[WINDOW - 1:])
    keys = window_hashes(words, WINDOW)[inside] + text[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, inside[twice], 1)
    np.add.at(edges, inside[twice] + WINDOW, -1)
    covered = np.cumsum(edges[:-1]) > 0
    np.add.at(counts, text[covered], 1)
    return counts


def _assess(batches: Iterator[pa.RecordBatch], max_lost: float, with_text: bool) -> Iterator[pa.RecordBatch]:
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    for batch in (part for whole in batches for part in slices(whole)):
        data, offsets = utf8(batch.column("text"))
        starts, ends, first = word_spans(data, offsets)
        n_words = np.diff(first)
        in_word = np.concatenate([[0], np.cumsum((data != 32) & ((data < 9) | (data > 13)) & (data & 0xC0 != 0x80))])
        symbols = np.concatenate([[0], np.cumsum(symbol[data])])
        repeated = _repeated_words(span_hashes(data, starts, ends), first)
        lines = [cleaned(t or "") for t in batch.column("text").to_pylist()]
        lost = np.array([x[2] for x in lines], np.int64)
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
        kept = ~failed & (lost <= max_lost * n_words)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, (
                n_words, np.diff(in_word[offsets]), np.diff(symbols[offsets]),
                np.array([x[1] for x in lines], np.int64), repeated, lost, failed, kept)),
             pa.array([x[0] if with_text else None for x in lines], pa.string())],
            names=[c.split()[0] for c in SCHEMA.split(", ")])


def assess_quality(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   max_lost: float = MAX_LOST, with_text: bool = True) -> DataFrame:
    """One row per input row with its counts, the verdict, and the text without its bad lines.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines,
    n_repeat_words, lost_words (words in removed lines), base_failed (too few
    words or too many repeated ones), kept, and clean_text (null without
    `with_text`). A null text counts as empty and fails. max_lost: the largest share
    of a document's words that bad lines may hold.
    """
    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(lambda batches: _assess(batches, max_lost, with_text), SCHEMA)
