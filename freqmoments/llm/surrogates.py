"""Replacing personal data with surrogates of the same kind, in DataFrame functions only.

Every entity has an identity: a phone number its last ten digits (nine outside North America, where
a zero may stand for the country code), a person the surname, anything else its own characters. A keyed hash turns the identity into a core of
the same kind, and the core is written in the form of each mention, so one person or number
keeps one surrogate however it is written. The cores of the whole corpus are checked against
each other and against all real identities, and drawn again until they are distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freqmoments.llm.columns import fresh
from freqmoments.sources.store import cut_lineage

_FEMALE, _MALE = "Mrs|Ms|Miss|Frau|Señora|Madame|госпожа", "Mr|Herr|Señor|Monsieur|господин"
# Pattern of each kind; an earlier one wins where two match.
KINDS = {
    "secret": r"\bAKIA[0-9A-Z]{16}\b|(?<=(?i:token|password|secret|api_key) {0,2}[=:] {0,2}\"?)(?=[_/+-]*+[0-9A-Za-z])[0-9A-Za-z_/+-]{8,}",
    # Starts at the beginning of a word only and never gives letters back, so that long words take no more than one look.
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[A-Za-z0-9-]+\.){1,30}[A-Za-z]{2,}",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
             r"|(?<![\w.+])(?:\+[1-9]|00[1-9]\d{0,2}[ .-]\d)(?:(?:[ ./-]| ?\(|\) ?)?\d){7,13}(?!\w)"
             r"|(?<![\w.+-])0[1-9](?:[ .-]\d\d){4}(?![\w-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w)",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "woman": rf"(?<!\p{{L}})(?:{_FEMALE})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?",
    "man": rf"(?<!\p{{L}})(?:{_MALE})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?",
}
ANY = "|".join(f"(?:{p})" for p in KINDS.values())
# A cheap test that every text with an entity passes.
HINT = rf"\d{{3}}|\+\d|\b0\d[ .-]\d\d|@|AKIA|[=:]|\b\d{{1,3}}\.\d|(?:{_FEMALE}|{_MALE})\.? \p{{Lu}}"
# How phone numbers outside North America begin.
ABROAD = r"^(?:\+[2-9]|00|0\d[ .-]\d\d[ .-])"
# Syllables that names are built from, by script.
_LATIN = "ba be bo da de do fa ga go ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te to va".split()
_CYRILLIC = "ба бе бо да де до фа га го ка ке ко ла ле ло ма ме мо на не но ра ре ро са се со та те то ва".split()


def _kind(entity: Column) -> Column:
    out = F.lit(None).cast("string")
    for name, pattern in reversed(KINDS.items()):
        # What stands around a mention is gone here, so conditions on it are left out.
        inner = pattern if name != "secret" else r"AKIA[0-9A-Z]{16}"
        out = F.when(entity.rlike(f"^(?:{inner})$"), name).otherwise(out)
    return F.coalesce(out, F.lit("secret"))


def _identity(kind: Column, entity: Column) -> Column:
    digits = F.regexp_replace(entity, r"\D", "")
    return (F.when(kind == "phone", F.right(digits, F.when(entity.rlike(ABROAD), 9).otherwise(10))).when(kind.isin("card", "ssn"), digits)
            .when(kind.isin("woman", "man"), F.lower(F.regexp_extract(entity, r"(\p{L}+)$", 1)))
            .when(kind == "email", F.lower(entity)).otherwise(entity))


def _name(seed: str, like: str, more: str = "0") -> str:
    """SQL for a name of three syllables, or `more`, drawn by the hexadecimal digits of `seed`, in the script of `like`."""
    n = f"cast(conv(substring({seed}, 2 * i + 1, 2), 16, 10) as int) % 32 + 1"
    cyrillic, latin = (", ".join(f"'{s}'" for s in syllables) for syllables in (_CYRILLIC, _LATIN))
    return f"""initcap(array_join(transform(sequence(0, least(2 + {more}, 31)), i ->
        if({like} rlike '[\\\\u0400-\\\\u04FF]', element_at(array({cyrillic}), {n}), element_at(array({latin}), {n}))), ''))"""


def _shaped(text: str, seed: str) -> str:
    """SQL for `text` with each letter and digit replaced by one of its class, drawn by position."""
    at = f"substring({seed}, 1 + i % 64, 1)"
    return f"""array_join(transform(split({text}, ''), (c, i) -> case
        when c rlike '[0-9]' then translate({at}, 'abcdef', '258036')
        when c rlike '[a-z]' then translate({at}, '0123456789', 'ghijklmnop')
        when c rlike '[A-Z]' then upper(translate({at}, '0123456789', 'GHIJKLMNOP'))
        when c rlike '\\\\p{{L}}' then translate({at}, '0123456789', 'ghijklmnop')
        else c end), '')"""


# A number's check digit by the Luhn rule, for the digits before it.
_LUHN = """cast((10 - aggregate(sequence(1, length({d})), 0L, (a, i) ->
    a + cast(substring({d}, -i, 1) as int) * (1 + i % 2) div 10 + cast(substring({d}, -i, 1) as int) * (1 + i % 2) % 10) % 10) % 10 as string)"""


def _draw(entities: DataFrame, key: str) -> DataFrame:
    """Adds the core that the current draw gives each identity.

    Forms that are short, or leave little to draw, run out of surrogates. So from the second draw on, words and names grow
    with every draw, and addresses leave the private network.
    """
    rows = entities.withColumn("seed", F.sha2(F.concat_ws("|", F.lit(key), "kind", "identity", "draw"), 256))
    digits = "substring(translate(seed, 'abcdef', '258036'), 1, length(identity))"
    body = "concat(substring(identity, 1, 1), substring(translate(seed, 'abcdef', '258036'), 1, length(identity) - 2))"
    grown = "right(seed, least(2 * draw, 32))"
    octet = [f"cast(conv(substring(seed, {i}, 2), 16, 10) as string)" for i in (1, 3, 5)]
    core = F.expr(f"""case
        when kind in ('phone', 'ssn') then {digits}
        when kind = 'card' then concat({body}, {_LUHN.format(d=body)})
        when kind = 'ip' then concat_ws('.', if(draw < 3, '10', cast(11 + cast(conv(substring(seed, 7, 2), 16, 10) as int) % 213 as string)), {', '.join(octet)})
        when kind = 'person' then {_name('seed', 'identity', 'draw')}
        when kind = 'email' then concat({_shaped("substring_index(identity, '@', 1)", 'seed')}, {grown}, '@example.net')
        when identity rlike '^[0-9a-f]+$' then substring(repeat(seed, 1 + length(identity) div 64), 1, length(identity) + draw)
        else concat({_shaped('identity', 'seed')}, {grown}) end""")
    return rows.withColumn("core", core).drop("seed")


def distinct_cores(entities: DataFrame, key: str) -> DataFrame:
    """(kind, identity, core) for all identities, no core being another's or any real identity."""
    people = F.when(F.col("kind").isin("woman", "man"), "person").otherwise(F.col("kind"))
    known = cut_lineage(_draw(entities.withColumn("kind", people).distinct().withColumn("draw", F.lit(0)), key), "cores")
    while True:
        order = Window.partitionBy("kind", "core").orderBy("draw", "identity")
        real = known.select(F.col("kind").alias("k"), F.lower("identity").alias("r")).distinct()
        checked = (known.withColumn("again", F.row_number().over(order) > 1)
                   .join(real, (F.col("kind") == F.col("k")) & (F.lower("core") == F.col("r")), "left")
                   .withColumn("again", F.col("again") | F.col("r").isNotNull()).drop("k", "r"))
        checked = cut_lineage(checked, "checked")
        if not checked.where("again").take(1):
            return known.select("kind", "identity", "core")
        redrawn = _draw(checked.where("again").withColumn("draw", F.col("draw") + 1).drop("core"), key)
        known = cut_lineage(checked.where(~F.col("again")).unionByName(redrawn).drop("again"), "cores")


# How a core is written in the form of a mention.
_WRITTEN = f"""case
    when kind in ('phone', 'ssn', 'card') then array_join(transform(sequence(1, length(entity)), i ->
        with_digit(entity, core, i)), '')
    when kind in ('woman', 'man') then concat(
        regexp_extract(entity, '^(\\\\S+ )', 1),
        if(entity rlike '^\\\\S+ \\\\S+ ', concat({_name("sha2(concat(core, split(entity, ' ')[1]), 256)", "entity")},
            case when kind = 'woman' then if(entity rlike '[\\\\u0400-\\\\u04FF]', 'на ', 'na ')
                 else if(entity rlike '[\\\\u0400-\\\\u04FF]', 'н ', 'n ') end), ''), core)
    else core end"""
# The character at i: a digit becomes the core's digit at the same place from the right, others stay.
_DIGIT = """if(substring(entity, i, 1) rlike '[0-9]' and length(regexp_replace(substring(entity, i), '[^0-9]', '')) <= length(core),
    substring(core, -length(regexp_replace(substring(entity, i), '[^0-9]', '')), 1), substring(entity, i, 1))"""


def replace_personal_data(df: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The rows of `df` with surrogates in place of personal data, and a column `n_replaced`.

    key: secret of the replacement; the same key and corpus give the same surrogates.
    Found are e-mail addresses, phone, card and social security numbers, IP addresses,
    access keys and passwords, and names after a form of address, whose gender and script the
    surrogate keeps. Such a surname is also replaced where it stands alone in the same text. Everything else stays as it is. A null text stays null. A column
    named n_replaced in `df` is kept, and the new one gets an underscore in front.
    """
    digest, number, surrogates, surnames = (fresh(df, c) for c in ("digest", "n_replaced", "surrogates", "surnames"))
    text = F.col(text_col)
    has = F.coalesce(text.rlike(HINT) & text.rlike(ANY), F.lit(False))
    marked = df.where(has).withColumn(digest, F.sha2(text.cast("binary"), 256))
    mentions = (marked.select(F.col(digest).alias("d"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)).alias("found"))
                .dropDuplicates(["d"]).select("d", F.posexplode("found").alias("place", "entity"))
                .withColumn("kind", _kind(F.col("entity"))).withColumn("identity", _identity(F.col("kind"), F.col("entity"))))
    mentions = cut_lineage(mentions, "mentions")
    cores = distinct_cores(mentions.select("kind", "identity"), key).withColumnsRenamed({"kind": "k", "identity": "i"})
    group = F.when(F.col("kind").isin("woman", "man"), "person").otherwise(F.col("kind"))
    written = F.expr(_WRITTEN.replace("with_digit(entity, core, i)", _DIGIT))
    surname = F.when(F.col("k") == "person", F.struct(F.regexp_extract("entity", r"(\p{L}+)$", 1).alias("real"), "core"))
    new = (mentions.join(cores, (group == F.col("k")) & (F.col("identity") == F.col("i")))
           .select("d", F.struct("place", written.alias("new")).alias("new"), surname.alias("surname"))
           .groupBy("d").agg(F.transform(F.array_sort(F.collect_list("new")), lambda x: x["new"]).alias(surrogates),
                             F.collect_set("surname").alias(surnames)))
    new = cut_lineage(new, "surrogates")

    def alone(name: Column) -> Column:
        return F.concat(F.lit(r"(?<!\p{L})"), name["real"], F.lit(r"(?!\p{L})"))

    between = F.split(text, ANY, -1)
    bare = F.aggregate(between, F.lit(0), lambda n, part: n + F.aggregate(
        F.col(surnames), F.lit(0), lambda m, name: m + F.regexp_count(part, alone(name))))
    renamed = F.transform(between, lambda part: F.aggregate(
        F.col(surnames), part, lambda t, name: F.regexp_replace(t, alone(name), name["core"])))
    rebuilt = F.array_join(F.zip_with(renamed, F.col(surrogates), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = (marked.join(new, F.col(digest) == F.col("d")).withColumn(number, (F.size(surrogates) + bare).cast("long"))
               .withColumn(text_col, rebuilt))
    return changed.select(*df.columns, number).unionByName(df.where(~has).select(*df.columns, F.lit(0).cast("long").alias(number)))
