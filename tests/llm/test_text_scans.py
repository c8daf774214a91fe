"""Decontamination and personal data against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from hexloom.llm import decontaminate as D
from hexloom.llm import personal_data as P

DOCS = "doc_id long, text string, source string, n_words string, words int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected_report(docs, items):
    windows = {}
    for item, text in items:
        w = plain_words(text)
        for k in range(max(len(w) - 12, 1) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(item)
    out = []
    for doc_id, text in docs:
        w, hit, found = plain_words(text), set(), set()
        for k in range(len(w)):
            for span in {len(x) for x in windows}:
                if k + span <= len(w) and tuple(w[k : k + span]) in windows:
                    hit |= set(range(k, k + span))
                    found |= windows[tuple(w[k : k + span])]
        out.append((doc_id, len(w), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(out, key=repr)


def test_contamination_equals_a_plain_scan(spark):
    rng = random.Random(1)
    vocabulary = ["Ä", "b2", "ce", "D", "élan", "f", "ghi"]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([13, 14, 30, 40, 5, 12, 2])]
    items += [(7, None), (8, " .,- "), (None, " ".join(rng.choices(vocabulary, k=20))), (1, items[1][1])]
    docs = [(0, None), (1, ""), (2, "  --- "), (None, items[2][1])]
    for i in range(3, 60):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 40)))]
        if i % 3:
            w = items[rng.randrange(4)][1].split()
            start = rng.randrange(len(w))
            parts += [", ".join(w[start : start + rng.randint(5, 40)]), "Zz " * rng.randint(0, 3)]
        docs.append((i, " ".join(parts)))
    docs += [docs[8], docs[8], (9, "another text under an id that is there")]
    rows = spark.createDataFrame([(*d, "s", "clash", 1) for d in docs], DOCS)
    report = D.contamination_report(rows, spark.createDataFrame(items, "item_id long, text string"))
    got = sorted(((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in report.collect()), key=repr)
    assert got == expected_report(docs, items)


def test_contaminated_documents_go_and_others_keep_their_columns(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = [(1, passage, "a", "x", 1), (2, "clean " * 30, "a", "x", 1), (3, None, None, None, None), (4, passage + " filler" * 500, "a", "x", 1)]
    rows = spark.createDataFrame(docs, DOCS)
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = D.drop_contaminated(rows, items)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    assert D.drop_contaminated(rows, items.limit(0)).count() == 4
    assert D.drop_contaminated(rows.limit(0), items).count() == 0


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        v = int(d) * (1 + i % 2)
        total += v - 9 * (v > 9)
    return total % 10 == 0


def plain_spans(text):
    out = []

    def only(match):
        return re.sub("[^0-9]", "", match)

    for kind, pattern, good in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(only(m)) <= 19 and luhn(only(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(only(m)) <= 15),
    ):
        out += [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if good(m.group())]
    return ",".join(out)


# Invented addresses and numbers: none belongs to anyone.
PIECES = [
    "a.b@c.de", "x@y", "é@ü.com", "a@b.c_d@e.f", "1.2.3.4", "001.2.3.255", "256.1.1.1", "1.2.3.4.5.6.7.8", "..", "@",
    "4111 1111 1111 1111", "4111-1111-1111-1111", "4111  1111 1111 1111", "4111111111111112", "+1 (234) 555-7890",
    "+49.30", "+", "😀", " ", "\n", "12", "-", "+4917612345678", "a@b-.c-", "%+@x.y.z.",
]


def test_base_spans_equal_plain_patterns(spark):
    rng = random.Random(2)
    texts = [None, "", *("".join(rng.choices(PIECES, k=rng.randint(1, 12))) for _ in range(400))]
    texts += ["1 2" * 4000, "a." * 20_000 + "@", "7" * 30_000, "a@b.cd " * 3000, "x@" + "y." * 20_000 + "z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("email", F.lit(3))
    rows = P.find_personal_data(docs).select("doc_id", P.spans_as_text(P.BASE_KINDS).alias("spans")).collect()
    assert {r.doc_id: r.spans for r in rows} == {i: plain_spans(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize(
    "text, kind, found",
    [
        ("pay to DE89 3704 0044 0532 0130 00 today", "iban", 1),
        ("pay to DE89370400440532013000", "iban", 1),
        ("pay to DE89370400440532013001", "iban", 0),
        ("his social security number is 123-45-6789", "ssn", 1),
        ("part 123-45-6789 of the series", "ssn", 0),
    ],
)
def test_checksums_and_context_decide_on_further_kinds(spark, text, kind, found):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert P.find_personal_data(docs).select(F.size(kind)).first()[0] == found


def test_a_text_full_of_addresses(spark):
    n = 200_000
    docs = spark.range(1).select(F.lit(1).alias("doc_id"), F.repeat(F.lit("a@b.cd "), n).alias("text"))
    spans = P.find_personal_data(docs, P.BASE_KINDS[:1]).select("email").first()[0]
    assert [s[:2] for s in (spans[0], spans[401], spans[-1])] == [(0, 6), (401 * 7, 401 * 7 + 6), (7 * n - 7, 7 * n - 1)]
    assert len(spans) == n
    assert P.find_personal_data(docs.limit(0)).count() == 0
