"""The trie against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest

from freqmoments.llm.conversation_trie import conversation_trie, with_shared_openings

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def expected(rows):
    """The same trie, built prefix by prefix."""
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members = defaultdict(set)
    ends = defaultdict(list)
    for c in sorted(turns):
        h = zlib.crc32(str(c).encode()) % 6
        path = tuple(turns.get(c - c % 100, [])[:h] + turns[c][h:])
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
        ends[path].append(c)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for p in members:
        if p:
            children[p[:-1]] += 1
    for p, who in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(who) - 1) * len(p[-1][1]) if p else 0
    return sorted((min(who), len(p), min(members[p[:-1]]) if p else None, len(who), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, who in members.items())


def chats():
    """Made-up chat turns: shared openings, repeated and missing turns, null roles and texts, one long conversation."""
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"turn {t} {'é水' * (c % 3)}", "clash", 1)
            for c in [*range(0, 12), *range(100, 130), 250, 399] for t in range(c % 9 + 1)]
    rows += [(5, 3, "user", "again", None, None)] * 2 + [(7, None, None, None, None, None), (None, 1, "user", "of nobody", None, None)]
    return rows + [(300, t, "user", "go on", None, None) for t in range(70)] + [(301, t, "user", "go on", None, None) for t in range(60)]


@pytest.mark.parametrize("band", [2, 16])
def test_trie_equals_plain_prefixes(spark, band):
    df = spark.createDataFrame(chats(), SCHEMA).repartition(3)
    got = conversation_trie(*with_shared_openings(df), band=band).collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[1])) == expected(chats())


def test_no_conversations_give_no_rows(spark):
    assert conversation_trie(*with_shared_openings(spark.createDataFrame([], SCHEMA))).collect() == []
