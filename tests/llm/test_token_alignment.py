"""Token alignment against whole texts encoded by the tokenizers and compared end by end."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hexloom.llm import jobs, token_alignment

ODD = [
    None,
    "",
    " ",
    "a ",
    " a",
    "two  spaces   and\ttabs \n\n new lines \n",
    "it's 12,345.67 <|endoftext|> </s> <unk> <0x41> end",
    "▁ stands for a space",
    "naïve café 東京は大きい 🙂🙂 𝔘𝔫𝔦 é ﬁ   　x \x1c y   z \x85 w",
    "x" * 5000,
    "word " * 3000,
    " " * 150_000 + "far" + "\n" * 150_000,
    "don't  stop 'til\r\nyou're\x0bthere ​ ﻿",
]


def ends(pieces):
    out, at = [], 0
    for piece in pieces:
        at += len(piece)
        out.append(at)
    return out


def expected(texts):
    """Every text's (n_a, n_b, groups, links), from the tokenizers' own view of whole texts."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = token_alignment.byte_level_letters()
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        names = [b.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes([int(n[3:5], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids_b, names)]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            yield 0, 0, "", []
            continue
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        after_a, after_b = {e: i + 1 for i, e in enumerate(ends_a)}, {e: i + 1 for i, e in enumerate(ends_b)}
        groups, links, i, j = [], [], 0, 0
        for end in [e for e in ends_a if e in after_b]:
            group_a, group_b = ids_a[i : after_a[end]], ids_b[j : after_b[end]]
            groups.append(",".join(map(str, group_a)) + "|" + ",".join(map(str, group_b)))
            links.append((group_a[-1], group_b[-1]))
            i, j = after_a[end], after_b[end]
        yield len(ids_a), len(ids_b), ";".join(groups), links


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(f"{folder}/{name}", "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_alignment_of_single_texts(files, medium):
    texts = ODD + [r[0] for r in duckdb.sql(f"SELECT text FROM '{medium}/documents.parquet' WHERE length(text) < 3000 LIMIT 300").fetchall()]
    aligner = token_alignment.Aligner(*map(token_alignment.open_tokenizer, files))
    found = list(map(aligner.align, texts))
    for text, got, want in zip(texts, found, expected(texts)):
        assert (got.n_first, got.n_second, got.groups) == want[:3], text
        assert got.links.tolist() == [(x << 32) + y for x, y in want[3]]


def test_job_rates_links_by_all_documents(spark, files, tmp_path):
    texts = ODD + ["the cat and the dog", "the cat and the dog", "The dog; the cat."]
    rows = [(i if i else None, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    want = dict(zip([r[0] for r in rows], expected(texts)))
    times = Counter(link for _, _, _, links in want.values() for link in links)
    best = Counter()
    for (_, b), n in times.items():
        best[b] = max(best[b], n)
    found = jobs.token_alignment_report(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        n_a, n_b, groups, links = want[r.doc_id]
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == (n_a, n_b, len(links), len(links), digest)
        assert (r.n_best, r.count_sum) == (sum(times[x] == best[x[1]] for x in links), sum(times[x] for x in links))


def test_empty_table_and_large_tables_of_links(spark, files, monkeypatch):
    monkeypatch.setattr(token_alignment, "MOST_BROADCAST_PAIRS", 0)  # joined by shuffling
    docs = spark.createDataFrame([("x", "a b a", 1), ("y", None, 2)], "doc_id string, text string, links int")
    rated = token_alignment.rate_links(token_alignment.align_tokens(docs, *files))
    assert {r.doc_id: (r.n_links, r.times_sum) for r in rated.collect()} == {"x": (3, 5), "y": (0, 0)}
    assert token_alignment.rate_links(token_alignment.align_tokens(docs.limit(0), *files)).count() == 0
