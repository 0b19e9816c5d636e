"""Toxicity scores from a weighted finite-state grammar over clauses.

Two layers of transducers are composed. The lexical layer turns every word into one
symbol: insult (strong or weak), threat, target, negation, reported speech, or
other. The clause layer reads the symbols of each clause and names the pattern that
it matches, so that "you are an idiot", "not an idiot" and "they said
idiot" weigh differently. A logistic model over the numbers of
matched clauses gives the score.

Insults come from a short base list and from labelled documents: word beginnings that
are much more frequent in toxic ones. The weights of the clause patterns start
from fixed values and move with the labels.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Word lists of the grammar, lower case.
INSULTS = ("idiot moron loser scum trash clown stupid pathetic worthless disgusting imbecile dumb vermin "
           "dummkopf abschaum connard ordure imbécile estúpido basura")
THREATS = "kill hurt destroy beat smash burn stab shoot töten tuer matar"
TARGETS = "you your you're u they them du dich ihr euch tu toi vous te tú usted ustedes"
NEGATIONS = "not no never isn't aren't wasn't don't nicht kein keine pas jamais nunca jamás"
REPORTS = "said says quoted called claimed wrote reported sagte sagt schrieb dit disait dijo dice"

CLAUSE_END = re.compile(r"[.!?;:]['\")\]]*$")
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
# Patterns of a clause by priority. Symbols: I strong insult, i weak insult, T threat, Y target, N negation, R report, o other.
CLAUSES = (
    ("reported", re.compile("R[^.]*[IiT]")),
    ("negated", re.compile("N[oY]{0,2}[IiT]")),
    ("threat", re.compile("T[oN]{0,2}Y")),
    ("aimed", re.compile("Y[^.]*I|I[^.]*Y")),
    ("insult", re.compile("I")),
    ("weak", re.compile("i")),
)
PATTERNS = tuple(name for name, _ in CLAUSES)
# Weights without any labels, by pattern, and the constant.
PRIOR = np.array([0.5, 0.2, 3.0, 4.0, 3.0, 0.7, -3.0])
SAMPLE_PER_CLASS = 3000
SHORTEST, LONGEST = 3, 9
ROWS = 256
CACHED_WORDS = 200_000


@dataclass
class Grammar:
    """The lexical transducer's learned entries and the weights of the clause patterns."""

    strong: frozenset[str] = frozenset()
    weak: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=lambda: PRIOR.copy())


class Lexicon(dict):
    """The lexical transducer: a raw word's symbols, computed once for each distinct word."""

    def __init__(self, grammar: Grammar):
        super().__init__()
        self.grammar = grammar
        self.fixed = {w: s for s, words in (("I", INSULTS), ("T", THREATS), ("Y", TARGETS), ("N", NEGATIONS), ("R", REPORTS))
                      for w in words.split()}

    def symbol(self, word: str) -> str:
        if word in self.fixed:
            return self.fixed[word]
        starts = [word[:n] for n in range(SHORTEST, min(LONGEST, len(word)) + 1)]
        if not self.grammar.strong.isdisjoint(starts):
            return "I"
        return "o" if self.grammar.weak.isdisjoint(starts) else "i"

    def __missing__(self, raw: str) -> str:
        if len(self) > CACHED_WORDS:
            self.clear()
        found = self.symbol(EDGES.sub("", raw.lower())) + ("." if CLAUSE_END.search(raw) else "")
        self[raw] = found
        return found


def clause_counts(text: str, lexicon: Lexicon) -> list[int]:
    """How many clauses of a text match each pattern; a clause counts for the first that fits."""
    symbols = "".join(map(lexicon.__getitem__, text.replace("\n", " . ").split()))
    counts = [0] * len(CLAUSES)
    if "I" in symbols or "i" in symbols or "T" in symbols:
        for clause in symbols.split("."):
            if "I" in clause or "i" in clause or "T" in clause:
                for k, (_, pattern) in enumerate(CLAUSES):
                    if pattern.search(clause):
                        counts[k] += 1
                        break
    return counts


def features(texts: Iterable[str | None], grammar: Grammar, lexicon: Lexicon | None = None) -> np.ndarray:
    """One row per text: the logarithm of each pattern's count, and a constant."""
    lexicon = Lexicon(grammar) if lexicon is None else lexicon
    counts = np.array([clause_counts(t or "", lexicon) for t in texts], float).reshape(-1, len(CLAUSES))
    return np.column_stack([np.log2(1 + counts), np.ones(len(counts))])


def probabilities(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def word_beginnings(text: str) -> set[str]:
    words = {EDGES.sub("", w) for w in set(text.lower().split())}
    return {w[:n] for w in words for n in range(SHORTEST, min(LONGEST, len(w)) + 1)}


def unlike(texts: Iterable[str], taken: int = 8) -> list[str]:
    """The texts without near copies of earlier ones, whose rare words would otherwise look like evidence.

    Two texts count as near copies if any of the `taken` smallest checksums of their five-word windows agree.
    """
    seen: set[int] = set()
    out = []
    for text in sorted(set(texts)):
        words = text.split()
        sums = {zlib.crc32(" ".join(words[i:i + 5]).encode()) for i in range(max(1, len(words) - 4))}
        least = set(sorted(sums)[:taken])
        if seen.isdisjoint(least):
            out.append(text)
        seen |= least
    return out


def fit(toxic: list[str], clean: list[str], toxic_share: float) -> Grammar:
    """Learn insults and weights from texts of both classes; copies and near copies count once.

    toxic_share: the share of toxic documents outside the sample, to which the constant is adjusted.
    """
    toxic, clean = unlike(toxic), unlike(clean)
    if not toxic or not clean:
        return Grammar()
    hits = Counter(b for t in toxic for b in word_beginnings(t))
    hits = {b: n for b, n in hits.items() if n >= 4}
    misses = Counter(b for t in clean for b in word_beginnings(t) & hits.keys())
    strong, weak = set(), set()
    for b, n in hits.items():
        m = misses[b]
        p, q, both = n / len(toxic), m / len(clean), (n + m) / (len(toxic) + len(clean))
        if p <= q:
            continue
        evidence = 2 * (n * np.log(p / both) + (m * np.log(q / both) if m else 0))
        ratio = (n + 0.5) / len(toxic) / ((m + 0.5) / len(clean))
        if evidence > 20 and ratio >= 12:
            strong.add(b)
        elif evidence > 20 and ratio >= 3:
            weak.add(b)
    for b in sorted(strong | weak):  # a longer beginning with the same toxic words and fewer others is the better entry
        longer = next((x for x in hits if len(x) == len(b) + 1 and x.startswith(b) and hits[x] >= 0.9 * hits[b]), None)
        if longer and misses[longer] < misses[b]:
            strong.discard(b)
            weak.discard(b)
    grammar = Grammar(frozenset(strong), frozenset(weak))
    x = features([*toxic, *clean], grammar)
    y = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    each = np.where(y == 1, toxic_share / len(toxic), (1 - toxic_share) / len(clean)) * len(y)
    weights, best = PRIOR.copy(), np.inf
    step = np.zeros(len(PRIOR))
    for _ in range(60):  # Newton steps, halved until they help, to the most likely weights near the fixed ones
        z = x @ (weights + step)
        loss = each @ (np.logaddexp(0, z) - y * z) + ((weights + step - PRIOR) ** 2).sum() / 2
        if loss > best:
            step /= 2
            continue
        weights, done = weights + step, best - loss < 1e-6
        if done:
            break
        best, p = loss, probabilities(x, weights)
        slope = x.T @ (each * (y - p)) - (weights - PRIOR)
        step = np.linalg.solve((x * (each * p * (1 - p))[:, None]).T @ x + np.eye(len(weights)), slope)
    grammar.weights = weights
    return grammar


def learn_grammar(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> Grammar:
    """Fit a grammar to labelled rows of `df`.

    labels: columns `id_col` and `label_col` (1 toxic, 0 not; null is left out).
    per_class: at most so many documents of each class are read, the same ones in
    every run; this bounds what the driver holds. Without labels of both classes the fixed grammar is returned.
    """
    marks = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("i")).agg(F.max(label_col).alias("y"))
    totals = {r["y"]: r["count"] for r in marks.groupBy("y").count().collect()}
    if len(totals) < 2:
        return Grammar()
    chosen = None
    for y in totals:
        part = marks.where(F.col("y") == y).orderBy(F.xxhash64("i"), "i").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = df.select(F.col(id_col).alias("i"), F.coalesce(F.col(text_col), F.lit("")).alias("t"))
    found = rows.join(F.broadcast(chosen), "i").select("y", "t").collect()
    return fit([r["t"] for r in found if r["y"] == 1], [r["t"] for r in found if r["y"] == 0],
               totals[1] / sum(totals.values()))


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ROWS, as texts take several times their size in Python."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def score_toxicity(df: DataFrame, grammar: Grammar, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, score (0 to 1), and the number of clauses by pattern.

    A null text counts as empty; its score is that of a text without any match. Only the text is read.
    """
    schema = "doc_id long, score double, " + ", ".join(f"{name} long" for name in PATTERNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(grammar)
        for batch in _few_rows(batches):
            x = features(batch.column("text").to_pylist(), grammar, lexicon)
            counts = np.rint(2 ** x[:, :-1] - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(probabilities(x, grammar.weights)), *map(pa.array, counts.T)],
                names=["doc_id", "score", *PATTERNS])

    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, schema)


def drop_toxic(df: DataFrame, grammar: Grammar, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of `df` whose text scores below `least`, with all their columns, from one pass without a shuffle."""

    @F.pandas_udf("boolean")
    def clean(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(grammar)
        for texts in parts:
            x = [features(texts.iloc[i:i + ROWS], grammar, lexicon) for i in range(0, len(texts), ROWS)]
            yield pd.Series(probabilities(np.concatenate(x), grammar.weights) < least if x else np.zeros(0, bool))

    # Only the text goes through Python.
    return df.where(clean(F.col(text_col).cast("string")))
