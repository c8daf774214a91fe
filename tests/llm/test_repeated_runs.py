"""Runs and Lyndon words against brute force on random and odd word sequences."""

from __future__ import annotations

import numpy as np
import pytest

from hexloom.llm import jobs, repeated_runs


def plain_lyndon_lengths(words):
    """The longest Lyndon word at a place ends before the next smaller suffix."""
    found = []
    for i in range(len(words)):
        j = i + 1
        while j < len(words) and words[j:] > words[i:]:
            j += 1
        found.append(j - i)
    return found


def plain_runs(words, least):
    found = set()
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            stretch = words[i : j + q]
            smaller = any(stretch[d:] == stretch[:-d] for d in range(1, q))
            if j > i and len(stretch) >= max(least, 2 * q) and not smaller:
                found.add((i, len(stretch), q))
            i = max(j, i) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_random_sequences(letters):
    random = np.random.default_rng(letters)
    for _ in range(400):
        words = random.integers(0, letters, random.integers(0, 45))
        assert repeated_runs.lyndon_lengths(words) == plain_lyndon_lengths(words.tolist())
        for least in (2, 7, 12):
            assert repeated_runs.find_runs(words, least) == plain_runs(words.tolist(), least)


def test_long_periodic_texts():
    assert repeated_runs.find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]
    once = np.arange(30_000)
    assert repeated_runs.find_runs(np.concatenate([once, once, once[:5]])) == [(0, 60_005, 30_000)]


def test_texts(spark):
    song = "la le lu " * 5 + "end"
    rows = [(1, song, "x"), (1, song, "x"), (2, None, None), (None, " \t\n", "x"), (3, "a b", "x"), (4, "é " * 12, "x"), (5, "é " * 11, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {r.doc_id: (list(map(tuple, r.runs)), r.text) for r in repeated_runs.collapse_repeats(docs).collect()}
    assert found == {
        1: ([(0, 15, 3)], "la le lu end"),
        2: ([], ""),
        None: ([], ""),
        3: ([], "a b"),
        4: ([(0, 12, 1)], "é"),
        5: ([], " ".join("é" * 11)),
    }
    assert repeated_runs.collapse_repeats(docs).count() == len(rows)
    assert repeated_runs.collapse_repeats(docs.limit(0)).count() == 0


def test_report_of_the_longest_run(spark):
    ab, xyz = "a b " * 8, "x y z " * 6
    docs = spark.createDataFrame([(1, ab + "- " + xyz), (2, ab + "- " + ab), (3, "-")], "doc_id long, text string")
    found = {r.doc_id: r for r in jobs.repeated_passages(docs).collect()}
    assert found[1][1:6] == (2, 17, 18, 3, 6000)
    assert found[2][1:6] == (2, 0, 16, 2, 8000)
    assert found[3][1:6] == (0, None, None, None, None)
    digest = spark.sql("SELECT sha2('0,16,2\n17,18,3\n', 256) AS a, sha2('a b - x y z', 256) AS b, sha2('', 256) AS c").first()
    assert found[1][6:] == (digest.a, digest.b) and found[3].runs_sha256 == digest.c
