"""Exact duplicates against a plain grouping in Python and against SQL."""

from __future__ import annotations

import hashlib
import re

import duckdb
import pytest

from hexloom.llm import exact_dedup, jobs

ROWS = [
    (1, "one two", "x"),
    (2, "one  two", "x"),
    (3, "onetwo", None),
    (4, None, "x"),
    (5, "", "x"),
    (6, " \t\n\v\f\r", "x"),
    (7, "one two", "x"),  # a no-break space is a character like others
    (8, "ONE two", "x"),
    (9, "one two ", "y"),
    (9, "one two ", "y"),
    (None, "one two ", "y"),
    (None, "alone", None),
    (20, "a twin", "y"),
    (20, "a twin", "y"),
] + [(100 + i, "very common" + " " * (i % 3), "hot") for i in range(60)]


def expected(rows):
    groups = {}
    for place, (doc_id, text, _) in enumerate(rows):
        key = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(key, []).append((-len(text or ""), doc_id is None, doc_id or 0, place, doc_id))
    out = []
    for key, members in groups.items():
        best = min(members)
        digest = hashlib.sha256(key.encode()).hexdigest()
        out += [(m[4], best[4], len(members), m == best, digest) for m in members]
    return sorted(out, key=str)


@pytest.mark.parametrize("most", [1, 5, 10_000])  # almost none, one or all groups count as frequent
def test_groups_match_a_plain_grouping(spark, most):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, digest string").repartition(3)
    found = [tuple(r) for r in exact_dedup.duplicate_groups(docs, most).collect()]
    want = expected(ROWS)
    # Which of several equal rows is the kept one depends on storage, not the numbers of kept rows.
    assert sorted(found, key=str) == want


@pytest.mark.parametrize("most", [1, 5, 10_000])
def test_one_whole_row_of_each_group_stays(spark, most):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, best string")
    left = exact_dedup.drop_duplicates(docs, most)
    assert left.columns == docs.columns
    kept = sorted([r[0] for r in expected(ROWS) if r[3]], key=str)
    assert sorted([r.doc_id for r in left.collect()], key=str) == kept
    assert sum(r.doc_id == 20 for r in left.collect()) == 1


def test_frequent_digests_are_found(spark):
    rows = spark.range(20_000).selectExpr("IF(id % 4 = 0, 'hot', CAST(id AS STRING)) AS digest")
    keys = {r.key for r in exact_dedup.frequent_digests(rows, 1000).collect()}
    assert keys == {rows.where("digest = 'hot'").selectExpr("xxhash64(digest) AS k").first().k}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.duplicate_groups(docs).count() == 0
    assert exact_dedup.drop_duplicates(docs).count() == 0


def test_job_matches_its_sql(spark, medium):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{medium}/documents.parquet')")
    found = jobs.exact_duplicates(spark, medium).collect()
    assert sorted(map(tuple, found)) == sorted(con.execute(jobs.EXACT_DUPLICATES_SQL).fetchall())
