"""Suffix arrays in linear time by grouping, without recursion or renaming."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a sequence of small non-negative integers, in order.

    Suffixes start in groups by first symbol. Groups are taken from the highest to the
    lowest. Each member points to the nearest earlier suffix of a lower group; the
    suffixes pointed at now begin with one more known stretch, so they move up into new groups
    right after their own, further up the more members point at them. In the end a
    group holds the suffixes with the same longest Lyndon prefix. A second pass goes up
    the order: once a suffix has its place, the one before it in the text and those that it points back to
    take the next free places of their groups.
    """
    n = len(text) + 1
    symbols = np.append(np.asarray(text, np.int64) + 1, 0)  # an end below all symbols
    order = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols)
    first = np.cumsum(counts) - counts
    group = first[symbols].tolist()  # where each suffix's group starts in `order`
    size = np.zeros(n + 1, np.int64)
    size[first[counts > 0]] = counts[counts > 0]
    size = size.tolist()
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    place, order = place.tolist(), order.tolist()
    lower = [-1] * n  # nearest earlier suffix of a lower group
    end = n
    while end > 1:
        start = group[order[end - 1]]
        members = order[start:end]
        if end - start == 1:
            s = members[0]
            p = s - 1
            while p >= 0 and group[p] >= start:
                p = lower[p]
            lower[s] = p
            if p >= 0:
                g = group[p]
                last = size[g] - 1
                if last:
                    at, i = g + last, place[p]
                    q = order[at]
                    order[i], place[q] = q, i
                    order[at], place[p] = p, at
                    size[g], size[at], group[p] = last, 1, at
            end = start
            continue
        members.sort()
        seen: dict[int, int] = {}
        for s in members:
            p = s - 1
            while p >= 0 and group[p] >= start:
                p = lower[p]
            lower[s] = p
            if p >= 0:
                seen[p] = seen.get(p, 0) + 1
        by_count: dict[int, list[int]] = {}
        for p, k in seen.items():
            if k in by_count:
                by_count[k].append(p)
            else:
                by_count[k] = [p]
        for k in sorted(by_count, reverse=True) if len(by_count) > 1 else by_count:
            moved: dict[int, int] = {}
            for p in by_count[k]:
                g = group[p]
                m = moved.get(g, 0) + 1
                moved[g] = m
                at, i = g + size[g] - m, place[p]
                q = order[at]
                order[i], place[q] = q, i
                order[at], place[p] = p, at
            for g, m in moved.items():
                left = size[g] - m
                if left:
                    new = g + left
                    size[g], size[new] = left, m
                    for p in order[new:new + m]:
                        group[p] = new
        end = start
    out = [-1] * n
    out[0] = n - 1
    done = bytearray(n)
    done[n - 1] = 1
    free = list(range(n))
    for i in range(n):
        s = out[i] - 1
        while s >= 0 and not done[s]:
            g = group[s]
            out[free[g]] = s
            free[g] += 1
            done[s] = 1
            s = lower[s]
    return np.array(out[1:], np.int64)


def shares_with_neighbour(text: np.ndarray, suffixes: np.ndarray, most: int) -> np.ndarray:
    """For each place of a suffix array, whether its suffix shares its first `most` symbols with a neighbour."""
    a, b = suffixes[:-1], suffixes[1:]
    live = np.flatnonzero((a + most <= len(text)) & (b + most <= len(text)))
    for k in range(most - 1, -1, -1):
        live = live[text[a[live] + k] == text[b[live] + k]]
    out = np.zeros(len(suffixes), bool)
    out[live] = out[live + 1] = True
    return out
