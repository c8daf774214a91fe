"""Passages that repeat themselves: all maximal runs of a text's words, and the text without the repeats.

A run is a stretch whose words all equal the ones a period further on.  Every run
contains, under one of two opposite word orders, a Lyndon word as long as its
period that is the longest one starting there.  The first phase of Baier's suffix
sorting yields these longest Lyndon words directly: suffixes are grouped by first
word, groups are visited from the highest to the lowest, and the group of a suffix
becomes part of the Lyndon word of the nearest earlier suffix below it.  Each word
found is then extended both ways as far as its period holds.

Texts without repeats cost little: each word of a run of ``least`` words lies in a
sequence of half that length that occurs twice, so only such places are searched.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.session import ship_package

LEAST = 12


def lyndon_lengths(words: np.ndarray) -> list[int]:
    """Length of the longest Lyndon word that starts at each place of ``words``, compared as numbers."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    first = np.flatnonzero(np.diff(words[order], prepend=words[order[0]] - 1)) if n else order
    sizes = np.diff(first, append=n)
    heads = np.empty(n, np.int64)
    heads[order] = np.repeat(first, sizes)
    places = np.empty(n, np.int64)
    places[order] = np.arange(n)
    # A group is a stretch of `suffixes`, named by where it starts; later groups are higher.
    suffixes, place, group = order.tolist(), places.tolist(), heads.tolist()
    size = dict(zip(first.tolist(), sizes.tolist()))
    length, lower = [1] * n, [-1] * n
    end = n
    while end:
        start = group[suffixes[end - 1]]
        members = sorted(suffixes[start:end])
        unit, end = length[members[0]], start
        repeats: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = lower[j]
            lower[i] = j
            if j >= 0:
                repeats[j] = repeats.get(j, 0) + 1
        # The more often the group's word follows, the higher a suffix stands within its own group.
        by_repeats = defaultdict(list)
        for i, times in repeats.items():
            by_repeats[times].append(i)
        for times in sorted(by_repeats, reverse=True):
            moved: dict[int, int] = defaultdict(int)
            for i in by_repeats[times]:
                old = group[i]
                size[old] -= 1
                last, at = old + size[old], place[i]
                other = suffixes[last]
                suffixes[at], suffixes[last], place[other], place[i] = other, i, at, last
                length[i] += times * unit
                moved[old] += 1
            new = {old: old + size[old] for old in moved}
            for i in by_repeats[times]:
                group[i] = new[group[i]]
            for old, count in moved.items():
                size[new[old]] = count
    return length


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two sequences have in common from their start."""
    n, step, done = min(len(left), len(right)), 16, 0
    while done < n:
        other = left[done : min(done + step, n)] != right[done : min(done + step, n)]
        if other.any():
            return done + int(other.argmax())
        done, step = done + step, 2 * step
    return n


def _runs_within(words: np.ndarray, least: int) -> set[tuple[int, int, int]]:
    n, found = len(words), set()
    for ordered in (words, -words):
        periods = np.array(lyndon_lengths(ordered))
        at = np.arange(n)
        right = words[np.minimum(at + periods, n - 1)] == words
        right &= at + periods < n
        left = (words[at - 1] == words[at + periods - 1]) & (at > 0)
        known: dict[int, int] = {}  # where the last run of a period ends
        for i in np.flatnonzero(left | right).tolist():
            q = int(periods[i])
            if i + q <= known.get(q, 0):
                continue
            end = i + q + _agreement(words[i + q :], words[i:])
            start = i - _agreement(words[:i][::-1], words[: i + q][::-1])
            if end - start >= 2 * q:
                known[q] = end
                if end - start >= least:
                    found.add((start, end - start, q))
    return found


def find_runs(words: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every maximal run of at least ``least`` words and two periods, in order.

    ``words`` are numbers, equal for equal words.
    """
    n, half = len(words), max((least + 1) // 2, 1)
    if n < max(least, 2):
        return []
    sequences = np.zeros(n - half + 1, np.uint64)
    for k in range(half):
        sequences = sequences * np.uint64(0x9E3779B97F4A7C15) + words[k : n - half + 1 + k].astype(np.uint64)
    order = np.argsort(sequences, kind="stable")
    same = np.diff(sequences[order]) == 0
    if not same.any():
        return []
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = twice.copy()
    for k in range(1, half):
        covered[k:] |= twice[:-k]
    edges = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(-1, 2)
    runs = []
    for a, b in edges[edges[:, 1] - edges[:, 0] >= least].tolist():
        runs += [(a + start, length, q) for start, length, q in _runs_within(words[a:b], least)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that any run holds after its first period."""
    if not runs:
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]


def collapse_repeats(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``(doc_id, runs array<struct<start, length, period>>, text)`` for every row of ``docs``.

    ``runs`` are all maximal runs of at least ``least`` words between white space,
    by start and then period, counted in words from 0.  ``text`` has one copy of
    what each run repeats, its words joined by single spaces.  A null, empty or
    blank text has no words: no runs and an empty text.  Texts are read whole, one
    at a time; repeated rows are answered one by one.
    """
    ship_package()

    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, text string")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        numbers: dict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        rows = []
        for text in texts:
            words = (text or "").encode().split()  # bytes: only the white space of ASCII
            runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), least)
            columns = [list(c) for c in zip(*runs)] or [[], [], []]
            rows.append((*columns, b" ".join(without_repeats(words, runs)).decode()))
        return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "text"])

    found = docs.select("doc_id", collapse("text").alias("found"))
    runs = F.arrays_zip(
        F.col("found.starts").alias("start"), F.col("found.lengths").alias("length"), F.col("found.periods").alias("period")
    )
    return found.select("doc_id", runs.alias("runs"), "found.text")
