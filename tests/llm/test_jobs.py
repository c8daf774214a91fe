"""The ready-made jobs over folders of tables against plain Python, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from hexloom.llm import jobs
from tests.llm.test_duplicates import plain_fingerprint
from tests.llm.test_text_scans import expected_report, plain_spans

PASSAGE = " ".join(f"w{i}" for i in range(30))
TEXTS = [
    None, "", "Write to a.b@c.de or 1.2.3.4", PASSAGE, PASSAGE + " more" * 700, f"so {PASSAGE} it is", "you zarkmol",
    *("la mo ri ten sol du ga " * 3 + str(i) + (" zarkmol" if i % 4 == 0 else "") for i in range(80)),
]
DOCS = [(i, text, "en", "web") for i, text in enumerate(TEXTS)]
LABELS = [(i, 1, int("zarkmol" in (text or ""))) for i, text in enumerate(TEXTS)]
ITEMS = [(5, PASSAGE), (11, PASSAGE[5:]), (7, "not there")]
PAGES = [(1, "http://A.example.net/x?y"), (2, None), (3, "https://b.org/z"), (4, "http://shop.com/de/a"), (5, "ftp://")]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=[True, False], ids=["rows", "no rows"])
def folder(request, spark, tmp_path_factory):
    """A folder of tables, once with rows and once without any."""
    path = str(tmp_path_factory.mktemp("tables"))
    for name, rows, schema in (
        ("documents", DOCS, "doc_id long, text string, lang string, source string"),
        ("labels", LABELS, "doc_id long, quality int, toxic int"),
        ("benchmark", ITEMS, "item_id long, text string"),
        ("pages", [(i, url, "<p>text</p>") for i, url in PAGES], "page_id long, url string, html string"),
    ):
        spark.createDataFrame(rows if request.param else [], schema).write.parquet(f"{path}/{name}.parquet")
    return path, request.param


def test_contaminated_documents(spark, folder):
    path, filled = folder
    got = sorted(tuple(r) for r in jobs.contaminated_documents(spark, path).collect())
    plain = expected_report([d[:2] for d in DOCS], ITEMS) if filled else []
    assert got == sorted((i, n, hit, len(ids), sha256(",".join(ids)), hit > 0 and 20 * hit >= n) for i, n, hit, ids in plain)


def test_personal_data_spans(spark, folder):
    path, filled = folder
    got = {r.doc_id: (r.n_email, r.n_ip, r.base_sha256) for r in jobs.personal_data_spans(spark, path).collect()}
    plain = {i: plain_spans(text) for i, text, *_ in DOCS if filled}
    assert got == {i: (s.count("email:"), s.count("ip:"), sha256(s)) for i, s in plain.items()}


def test_document_duplicates(spark, folder):
    path, filled = folder
    got = {r.doc_id: r.fingerprint for r in jobs.document_duplicates(spark, path).collect()}
    assert got == {i: format(plain_fingerprint(text), "016x") for i, text, *_ in DOCS if filled}


def test_toxicity_scores(spark, folder):
    path, filled = folder
    got = jobs.toxicity_scores(spark, path).collect()
    assert len(got) == (len(DOCS) if filled else 0)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and r.predicted == (r.score >= 0.3) for r in got)
    assert all(r.predicted == LABELS[r.doc_id][2] for r in got)


def test_page_verdicts(spark, folder):
    path, filled = folder
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in jobs.page_verdicts(spark, path).collect()}
    want = {1: ("a.example.net", "/x", None, "allow"), 2: ("", "", None, "allow"), 3: ("b.org", "/z", "org/", "allow"),
            4: ("shop.com", "/de/a", "com/de/", "block"), 5: ("", "", None, "allow")}
    assert got == (want if filled else {})


def test_mix_and_shards_hold_every_document(spark, folder):
    path, filled = folder
    ids = [d[0] for d in DOCS if filled]
    assert sorted(r.doc_id for r in jobs.source_mix(spark, path).collect()) == ids
    assert sorted(r.doc_id for r in jobs.document_shards(spark, path).collect()) == ids
