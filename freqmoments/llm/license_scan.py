"""Finding licence notices with an exact set-similarity join, in DataFrame functions only.

A notice is found when a block of text holds at least a given share of a
template's distinct words. The words of all templates are ordered by how many documents
hold them. By the prefix principle, a block that meets the threshold must hold one of the
template's rarest words, so only the places of those words are
looked at. A block reaches no further from such a place than the template is long
(length and position filter), and an exact count of shared words decides. Short notices, which a single word
tells apart, have to stand there word for word.

Few texts hold enough of these words at all. One pass over the texts notes which of the words each
one holds, and keeps a text only if it may have a phrase or notice. All further steps read what this pass has stored.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqmoments.sources.store import cut_lineage

# Phrases that count wherever their words stand consecutively, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Notices that count wherever their words stand consecutively. They differ by a name or a version, so no share of their words would do.
NOTICES = {
    "mit license": "mit", "apache license 2 0": "apache-2.0", "apache license version 2 0": "apache-2.0",
    "apache 2 0 license": "apache-2.0", "identifier apache 2 0": "apache-2.0", "identifier mit": "mit", "bsd license": "bsd",
    "3 clause bsd": "bsd", "2 clause bsd": "bsd", "bsd 3 clause": "bsd", "bsd 2 clause": "bsd", "isc license": "isc",
    "mozilla public license version 2 0": "mpl-2.0", "mozilla public license 2 0": "mpl-2.0", "mozilla public license v 2 0": "mpl-2.0",
    "gnu general public license version 3": "gpl-3.0", "gnu general public license v3": "gpl-3.0", "gplv3": "gpl-3.0",
    "gnu gpl": "gpl", "cc by nc 4 0": "cc-by-nc-4.0", "cc by sa 4 0": "cc-by-sa-4.0", "cc by 4 0": "cc-by-4.0",
    "creative commons attribution 4 0 international": "cc-by-4.0",
}
# What a text must also say to get a label from a template, where texts of other licences or versions are nearly the same.
NAMES = {"apache-2.0": "apache license version 2 0", "gpl-3.0": "gnu general public license version 3", "mpl-2.0": "mozilla public license"}
# Longer notices and licence texts with their labels. Of texts of many pages it is the title and opening.
TEMPLATES = {
    "apache-2.0": (
        "licensed under the apache license version 2 0 the license you may not use this file except in "
        "compliance with the license you may obtain a copy of the license at http www apache org licenses "
        "license 2 0 unless required by applicable law or agreed to in writing software distributed under the "
        "license is distributed on an as is basis without warranties or conditions of any kind either express "
        "or implied",
        "apache license version 2 0 january 2004 http www apache org licenses terms and conditions for use "
        "reproduction and distribution 1 definitions license shall mean the terms and conditions for use "
        "reproduction and distribution as defined by sections 1 through 9 of this document",
    ),
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files the software to deal in the software without restriction including "
        "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
        "copies of the software and to permit persons to whom the software is furnished to do so subject to "
        "the following conditions the above copyright notice and this permission notice shall be included in "
        "all copies or substantial portions of the software the software is provided as is without warranty "
        "of any kind express or implied including but not limited to the warranties of merchantability "
        "fitness for a particular purpose and noninfringement in no event shall the authors or copyright "
        "holders be liable for any claim damages or other liability whether in an action of contract tort or "
        "otherwise arising from out of or in connection with the software or the use or other dealings in the "
        "software",
    ),
    "gpl-3.0": (
        "gnu general public license version 3 29 june 2007 copyright c 2007 free software foundation inc "
        "everyone is permitted to copy and distribute verbatim copies of this license document but changing "
        "it is not allowed",
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistribution and use in source and binary forms with or without modification are permitted "
        "provided that the following conditions are met redistributions of source code must retain the above "
        "copyright notice this list of conditions and the following disclaimer redistributions in binary form "
        "must reproduce the above copyright notice this list of conditions and the following disclaimer in "
        "the documentation and or other materials provided with the distribution this software is provided by "
        "the copyright holders and contributors as is and any express or implied warranties including but not "
        "limited to the implied warranties of merchantability and fitness for a particular purpose are "
        "disclaimed in no event shall the copyright holder or contributors be liable for any direct indirect "
        "incidental special exemplary or consequential damages including but not limited to procurement of "
        "substitute goods or services loss of use data or profits or business interruption however caused and "
        "on any theory of liability whether in contract strict liability or tort including negligence or "
        "otherwise arising in any way out of the use of this software even if advised of the possibility of "
        "such damage",
    ),
    "mpl-2.0": (
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the "
        "mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0",
    ),
    "gpl": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "general public license as published by the free software foundation either version 3 of the license "
        "or at your option any later version",
    ),
    "isc": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is "
        "hereby granted provided that the above copyright notice and this permission notice appear in all "
        "copies the software is provided as is and the author disclaims all warranties with regard to this "
        "software including all implied warranties of merchantability and fitness in no event shall the "
        "author be liable for any special direct indirect or consequential damages or any damages whatsoever "
        "resulting from loss of use data or profits whether in an action of contract negligence or other "
        "tortious action arising out of or in connection with the use or performance of this software",
    ),
}
THRESHOLD = 0.87
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def spaced_words(text: str) -> Column:
    """The words of a text in lower case (A-Z only) with one space before, between and after them (one space if none)."""
    lower = F.translate(F.concat(F.lit(" "), F.coalesce(F.col(text), F.lit("")), F.lit(" ")), _UPPER, _LOWER)
    return F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _least_words(template: list[str], threshold: float) -> int:
    """How many distinct words of a template a block must hold."""
    return math.ceil(threshold * len(set(template)) - 1e-9)


def _prefix(template: list[str], frequency: dict[str, int], threshold: float) -> list[str]:
    """The rarest words of a template, of which any block that meets the threshold holds at least one."""
    rarest = sorted(set(template), key=lambda w: (frequency.get(w, 0), w))
    return rarest[:len(rarest) - _least_words(template, threshold) + 1]


def _known_words(df: DataFrame, id_col: str, text_col: str, exact: list[list[str]], templates: list[list[str]], threshold: float) -> DataFrame:
    """Per text its id, its number of words, which words of the notices it holds, and its spaced words `t`.

    A text without all words of one of `exact`, or enough of one of `templates`, can have no notice: its `t` is one space.
    """
    known = F.lit(sorted({w for words in exact + templates for w in words}))
    texts = (df.select(F.col(id_col).alias("doc_id"), spaced_words(text_col).alias("t"))
             .withColumn("words", F.split(F.trim("t"), " ")).withColumn("known", F.array_intersect("words", known)))
    whole = [reduce(Column.__and__, [F.array_contains("known", w) for w in words]) for words in exact]
    enough = [(F.lit(sorted(set(words))), _least_words(words, threshold)) for words in templates]
    parts = [(F.size("known") >= least) & (F.size(F.array_intersect("known", words)) >= least) for words, least in enough]
    return texts.select("doc_id", F.when(F.col("t") == " ", 0).otherwise(F.size("words")).cast("long").alias("n_words"),
                        F.array_join("known", " ").alias("known"), F.when(reduce(Column.__or__, whole + parts), F.col("t")).otherwise(" ").alias("t"))


def word_frequencies(df: DataFrame, words: list[str], text_col: str = "text") -> dict[str, int]:
    """In how many texts each of the given words stands."""
    held = F.array_intersect(F.split(spaced_words(text_col), " "), F.lit(words))
    found = df.select(F.explode(held).alias("w")).groupBy("w").count().collect()
    return {r["w"]: r["count"] for r in found}


def _template_blocks(label: str, template: list[str], frequency: dict[str, int], threshold: float) -> Column:
    """The blocks around a template's rarest words that hold enough of its words, else null.

    From a rare word on, every other word is looked for first on the side where the template has it.
    """
    words, reach = list(dict.fromkeys(template)), len(template)
    rare = _prefix(template, frequency, threshold)
    need = _least_words(template, threshold)
    quoted, seeds = (", ".join(f"'{w}'" for w in ws) for ws in (words, rare))
    blocks = F.expr(f"""
        filter(transform(transform(filter(sequence(1, size(words)), i -> words[i - 1] in ({seeds})), i -> struct(
            i as at, reverse(slice(words, greatest(1, i - {reach - 1}), least(i, {reach}))) as back, slice(words, i, {reach}) as ahead)),
            x -> struct(x.at as at, array_compact(transform(array({quoted}), (w, q) ->
                if(q < array_position(array({quoted}), x.back[0]),
                   coalesce(1 - nullif(array_position(x.back, w), 0), nullif(array_position(x.ahead, w), 0) - 1),
                   coalesce(nullif(array_position(x.ahead, w), 0) - 1, 1 - nullif(array_position(x.back, w), 0))))) as steps)),
            x -> size(x.steps) >= {need})""")
    near = F.greatest(*[F.col("t").contains(f" {w} ") for w in rare], F.lit(False)) & F.col("t").contains(f" {NAMES[label]} " if label in NAMES else " ")
    enough = F.size(F.array_intersect("words", F.lit(words))) >= need
    return F.when(near & enough, F.transform(blocks, lambda x: F.struct(
        F.lit(label).alias("label"), (x["at"] - 1 + F.array_min(x["steps"])).cast("long").alias("start"),
        (x["at"] + F.array_max(x["steps"])).cast("long").alias("end"), (F.size(x["steps"]) / F.lit(float(len(words)))).alias("share"))))


def _notice_blocks(label: str, notice: str) -> Column:
    """The places of a notice whose words stand consecutively, else null."""
    words = notice.split()
    quoted = ", ".join(f"'{w}'" for w in words)
    return F.when(F.col("t").contains(f" {notice} "), F.expr(f"""
        transform(filter(sequence(1, size(words)), i -> words[i - 1] = '{words[0]}' and slice(words, i, {len(words)}) = array({quoted})),
            i -> struct('{label}' as label, cast(i - 1 as long) as start, cast(i - 1 + {len(words)} as long) as end, 1D as share))"""))


# Blocks in order, those of one label that overlap as one.
_MERGED = """aggregate(array_sort(found), cast(array() as array<struct<label: string, start: bigint, end: bigint, share: double>>), (done, x) ->
    if(try_element_at(done, -1).label = x.label and x.start < try_element_at(done, -1).end,
       concat(slice(done, 1, size(done) - 1), array(struct(x.label as label, try_element_at(done, -1).start as start,
              greatest(x.end, try_element_at(done, -1).end) as end, greatest(x.share, try_element_at(done, -1).share) as share))),
       concat(done, array(x))))"""


def scan_licenses(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES, templates: dict[str, tuple[str, ...]] = TEMPLATES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """One row per input row with its licence phrases and notices.

    doc_id; n_words; n_base (places of `phrases`), first_word and last_word (the
    smallest and largest start of one, words from 0, else null); base_labels and labels, sorted and joined
    with commas, the latter with the labels of all blocks; score, the best share of a block or 1 for a
    phrase, else 0; blocks, the places of `notices` and all blocks that hold at least `threshold` of the
    distinct words of one of the `templates`: label, start, end (words from 0, the end is not
    part of it) and share. A null text counts as empty.
    """
    split = [(label, t.split()) for label, texts in templates.items() for t in texts]
    rows = cut_lineage(_known_words(df, id_col, text_col, [p.split() for p in [*phrases, *notices]], [t for _, t in split], threshold), "known-words")
    frequency = word_frequencies(rows, sorted({w for _, t in split for w in t}), "known")
    any_phrase = "|".join(phrases)
    before_first = F.regexp_extract("t", f"(?s)^(.*?) (?:{any_phrase}) ", 1)
    before_last = F.regexp_extract("t", f"(?s)^(.*) (?:{any_phrase}) ", 1)
    has = F.greatest(*[F.col("t").contains(f" {p} ") for p in phrases])
    found = F.flatten(F.array_compact(F.array(*[_template_blocks(label, t, frequency, threshold) for label, t in split],
                                              *[_notice_blocks(label, n) for n, label in notices.items()])))
    base = F.array_compact(F.array(*[F.when(F.col("t").contains(f" {p} "), F.lit(label)) for p, label in phrases.items()]))
    rows = rows.withColumn("words", F.split(F.trim("t"), " ")).withColumn("found", found).withColumn("base", base)
    return rows.withColumn("blocks", F.expr(_MERGED)).select(
        "doc_id", "n_words",
        F.when(has, F.regexp_count("t", F.lit(f"(?<= )(?:{any_phrase})(?= )"))).otherwise(0).cast("long").alias("n_base"),
        F.when(has, _spaces(before_first)).alias("first_word"), F.when(has, _spaces(before_last)).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.transform("blocks", lambda x: x["label"]))), ",").alias("labels"),
        F.when(has, F.lit(1.0)).otherwise(F.coalesce(F.array_max(F.transform("blocks", lambda x: x["share"])), F.lit(0.0))).alias("score"),
        "blocks")
