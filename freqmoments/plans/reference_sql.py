"""Building blocks for reference SQL that restates a job's result in DuckDB.

The hash definition uses only MD5, hex parsing and bit counting, so DuckDB
computes exactly the same levels, signs and sketches. Each job module keeps
its reference query as a top-level constant built from these pieces; the
tests run it over the same Parquet tables and compare.
"""

from __future__ import annotations


def tag(key: str) -> str:
    return f"(case when {key} is null then 'n' else 'v' || {key} end)"


def lane_hash(key: str, lane: str, seed: str = "42") -> str:
    """h(lane, key); `lane` and `seed` are SQL expressions."""
    text = f"concat({seed}, ':', {lane}, ':', {tag(key)})"
    return f"cast(concat('0x', substr(md5({text}), 1, 15)) as bigint)"


def level(h: str) -> str:
    return f"cast(least(bit_count((~({h})) & (({h}) - 1)), 60) as integer)"


def key_level(key: str, trial: str, seed: str = "42") -> str:
    return level(lane_hash(key, trial, seed))


def sign(key: str, d: str, w: str, seed: str = "42") -> str:
    """+1 or -1 for counter (d, w)."""
    lane = f"concat({d}, '.', ({w}) // 60)"
    h = lane_hash(key, lane, seed)
    return f"(1 - 2 * ((({h}) >> cast(({w}) % 60 as integer)) & 1))"


def bjkst_state(keys_sql: str, width: int, trials: int, group: str | None = None,
                seed: str = "42") -> str:
    """CTEs `lv`, `hist`, `zt` (trial, z, size) for the sketch of `keys_sql`.

    `keys_sql` selects a column `key` (and `g` when `group` is given).
    """
    g_sel = "g, " if group else ""
    g_part = "partition by g, trial" if group else "partition by trial"
    g_key = "g, trial" if group else "trial"
    groups = "(select distinct g from src)" if group else "(select 1 as one)"
    return f"""
src as ({keys_sql}),
dk as (select distinct {g_sel}key from src),
lv as (select {g_sel}cast(t.range as integer) as trial, key, {key_level('key', 't.range', seed)} as level
       from dk, range({trials}) t),
hist as (select {g_key}, level, count(*) as n from lv group by all),
cum as (select *, sum(n) over ({g_part} order by level desc) as at_least from hist),
per as (select {g_key}, sum(n) as total,
               min(case when at_least - n <= {width} then level + 1 end) as zc
        from cum group by all),
grid as (select {"gr.g, " if group else ""}cast(t.range as integer) as trial from {groups} gr, range({trials}) t),
zt0 as (select grid.*, case when coalesce(per.total, 0) <= {width} then 0 else per.zc end as z
        from grid left join per using ({g_key})),
zt as (select zt0.*, cast(coalesce((select sum(n) from hist h where h.trial = zt0.trial
                                      {"and h.g is not distinct from zt0.g" if group else ""}
                                      and h.level >= zt0.z), 0) as bigint) as size
       from zt0)"""


def upper_median(values: str) -> str:
    """Upper median of a list expression (0-based position n div 2)."""
    return f"list_sort({values})[len({values}) // 2 + 1]"
