"""Token alignment against the plain definition, with the libraries' own encoders."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import reduce

import pytest
import sentencepiece
import tokenizers

from freqmoments.llm import token_alignment as ta
from tests.llm.rows import documents, frame, prose

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_of(text):
    """Groups of token ids of one text, by stepping through both token lists."""
    byte, piece = tokenizers.Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    byte.encode_special_tokens = True
    ids = byte.encode(f" {text}", add_special_tokens=False).ids, piece.encode(text)
    spelled = [[ta.tokenizer(f).pieces[i] for i in x] for f, x in zip(FILES, ids)]
    if not text or any(b"".join(s) != f" {text}".encode() for s in spelled):
        return []
    out, at, i, j = [([], [])], [0, 0], 0, 0
    while i < len(ids[0]) or j < len(ids[1]):
        if at[0] == at[1] and at[0]:
            out.append(([], []))
        if at[0] <= at[1]:
            out[-1][0].append(ids[0][i])
            at[0] += len(spelled[0][i])
            i += 1
        else:
            out[-1][1].append(ids[1][j])
            at[1] += len(spelled[1][j])
            j += 1
    return out


def expected(rows):
    found = [(r[0], groups_of(r[1] or "")) for r in rows]
    links = [Counter((a, b) for g in gs for a in g[0] for b in g[1]) for _, gs in found]
    docs, best = Counter(p for c in links for p in c), defaultdict(int)
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    text = (";".join("|".join(",".join(map(str, s)) for s in g) for g in gs) for _, gs in found)
    return [(i, *[sum(len(g[k]) for g in gs) for k in (0, 1)], len(gs), sum(c.values()), sum(n for p, n in c.items() if docs[p] == best[p[0]]),
             sum(n * docs[p] for p, n in c.items()), hashlib.sha256(t.encode()).hexdigest() if t else "")
            for (i, gs), c, t in zip(found, links, text)]


@pytest.mark.parametrize("limits", [{}, {"part_chars": 150, "hot_pairs": 20}, {"hot_pairs": 0}])
def test_alignment_equals_its_definition(spark, limits):
    # Made-up odd texts: a literal space mark, a special token's string, runs that the vocabularies cut differently.
    odd = ["a▁b", "<|endoftext|> <s> plain", "   three  spaces ", "x" * 7000, "🙂🙂 ñ\r\n\tend", "don't,can't 1234567.89"]
    rows = documents() + [(1000 + i, t, None, None, 0, None, 0) for i, t in enumerate(odd)]
    got = ta.align_tokenizers(frame(spark, rows), *FILES, **limits)[0].collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(rows), key=str)


def test_fragments_combine_in_any_order():
    rng = random.Random(3)
    text = " " + prose(rng, 900)
    parts = list(ta._ranges(text, tuple(FILES), 300))
    fragments = list(ta._encoded(tuple(FILES), tuple(zip(*[p[1:3] for p in parts])), [p[3] for p in parts]))
    whole, = ta._encoded(tuple(FILES), ([text], [text]), [(0, 0)])
    assert any(p[1] != p[2] for p in parts)  # the tokenizers are cut at different places
    for _ in range(5):
        left = list(fragments)
        while len(left) > 1:
            i = rng.randrange(len(left) - 1)
            left[i:i + 2] = [left[i] + left[i + 1]]
        assert left[0].digest() == whole.digest() == reduce(ta.Fragment.__add__, fragments).digest()


def test_empty_table_gives_no_rows(spark):
    assert [t.collect() for t in ta.align_tokenizers(frame(spark, []), *FILES)] == [[], []]
