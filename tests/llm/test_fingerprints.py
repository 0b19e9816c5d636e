"""Fingerprints against exact shingle sets, and the order of neighbours against a plain sort."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from freqmoments.llm import fingerprints as fp
from tests.llm.rows import documents, frame, prose


def shingles(text):
    words = [""] * 4 + re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def neighbours(rows):
    """Each row's id and text with the text of the next row by falling id, null last."""
    rows = sorted(((r[0] is None, -(r[0] or 0), r[1] or "", r[0]) for r in rows), key=lambda r: (r[0], r[1], r[2].encode()))
    return [(r[3], r[2], n[2]) for r, n in zip(rows, [*rows[1:], rows[0]])]


def test_every_row_is_compared_with_its_neighbour(spark):
    want = []
    for i, text, after in neighbours(documents()):
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        plain, changed, other = fp.sketches(pa.array([text, edited, after]))
        want.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest(), fp.encode(plain), fp.encode(changed),
                     fp.containment(plain, changed), fp.containment(plain, other)))
    got = [tuple(r) for r in fp.compare_with_edits(frame(spark)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    prints = {r["doc_id"]: r["fingerprint"] for r in fp.fingerprint_documents(frame(spark)).collect()}
    assert prints == {r[0]: r[3] for r in want}


@pytest.mark.parametrize("rows", [[], [(5, "one document only", "en", "a", 1, None, 1)]])
def test_tables_with_no_neighbours(spark, rows):
    got = fp.compare_with_edits(frame(spark, rows)).collect()
    assert [r["near_next"] for r in got] == [1.0] * len(rows)


def test_containment_estimates_the_exact_share():
    rng = random.Random(5)
    for n, inside in ((10, 4), (30, 30), (3000, 2000), (6000, 500)):
        long = prose(rng, n)
        part = " ".join(long.split(" ")[:inside]) + " " + prose(rng, inside // 2)
        a, b = shingles(long), shingles(part)
        one, other = fp.sketches(pa.array([long, part]))
        assert fp.containment(one, other) == pytest.approx(len(a & b) / min(len(a), len(b)), abs=0.0 if n < 32 else 0.12)


def test_merged_sketches_equal_the_sketch_of_both():
    rng = random.Random(6)
    for sizes in ((3, 5), (20, 40), (40, 900), (2000, 3000)):
        sets = [np.array([rng.getrandbits(64) for _ in range(n)], np.uint64) for n in sizes]
        both = fp._trimmed(np.concatenate(sets))
        assert fp.merge(*map(fp._trimmed, sets)).tolist() == both.tolist()
        assert fp.decode(fp.encode(both)).tolist() == both.tolist()
