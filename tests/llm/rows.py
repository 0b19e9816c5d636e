"""Small tables of made-up documents: copies, near copies, nulls, empty, very long and repeated rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, row long"


def prose(rng: random.Random, n: int) -> str:
    words = "the of and river stone garden light paper window quiet ñandú größe 水 market".split()
    out = [rng.choice(words) + str(rng.randrange(400)) * (rng.random() < 0.7) + rng.choice(["", "", "", ",", ".", ".\n"]) for _ in range(n)]
    return " ".join(out)


def documents(seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    texts: list[str | None] = [prose(rng, rng.choice([3, 12, 60, 200])) for _ in range(40)]
    texts += [texts[5]] * 6 + [texts[9], texts[9]]
    for _ in range(6):  # near copies
        words = texts[3 if len(texts[3]) > 900 else 0].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", " \t\n", None, "a", "Σίσυφος ΟΔΟΣ, <|endoftext|> ok", "x" * 900, "na " * 500, prose(rng, 4000)]
    texts += [f"{prose(rng, 40)} {'shared passage of some length ' * 3}{i} {prose(random.Random(7), 45)} {prose(rng, 30)}" for i in range(4)]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["b", "a", "a", "a", "Ω", None]), len(t or ""), "clash", i) for i, t in enumerate(texts)]
    return rows + [(None, "no id here at all", "en", "a", 1, None, 1), rows[5], rows[5]]


def frame(spark, rows: list[tuple] | None = None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA).repartition(3)
