"""SimHash, vector duplicates and components against brute force, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from hexloom.llm import simhash, vector_dedup
from hexloom.llm.components import connected_components


def roots(nodes, links):
    up = {n: n for n in nodes}

    def top(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        up[b] = a
    return {n: top(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(201, 200), (200, 201), (5, 5), (300, 299)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = roots({n for e in links for n in e}, links)
    assert len(got) == len(want) and {r.node: r.component for r in got} == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    grams = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    h = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_fingerprints_and_groups_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in rng.integers(0, 999, 400)]
    texts = {0: None, 1: "", 2: " \n", 3: "One", 4: "one", 5: "ÉTÉ Two", 6: "été two", 7: "a b c d"}
    for i in range(8, 70):
        words = list(base)
        for k in rng.integers(0, 400, i % 5):
            words[k] = "new"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(9, texts[9], 1)], "doc_id long, text string, fingerprint int")
    got = simhash.near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    links = [(a, b) for a in texts for b in texts if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    want = roots(texts, links)
    assert len(got) == len(texts) + 1 and {r.doc_id: r.component_id for r in got} == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_one_row_of_each_group_stays_when_ids_repeat_or_lack(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(50)) for x in "abcd")
    rows = [(5, a), (7, a), (5, b), (3, b), (3, b), (None, c), (None, c), (None, d), (9, d)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 4 and {tuple(r) for r in kept} == {(5, a), (3, b), (None, c), (9, d)}


@pytest.mark.parametrize("groups", [None, 7])
def test_grid_finds_every_pair_of_close_fingerprints(spark, groups):
    rng = np.random.default_rng(6)
    prints = {int(x) for x in rng.integers(-(2**63), 2**63, 40)}
    for x in list(prints):
        for _ in range(12):
            a, b, c = (1 << int(k) for k in rng.integers(0, 64, 3))
            prints |= {((x ^ m) + 2**63) % 2**64 - 2**63 for m in (a, a ^ b, a ^ b ^ c)}
    rows = list(enumerate(sorted(prints)))
    table = spark.createDataFrame(rows, "node long, fingerprint long")
    got = simhash.similar_fingerprints(table, groups=groups).distinct().collect()
    close = {(i, j) for i, x in rows for j, y in rows if i < j and ((x ^ y) % 2**64).bit_count() <= 2}
    assert {tuple(sorted(r)) for r in got} == close


def test_keys_grow_with_the_number_of_fingerprints():
    assert [simhash._groups_for(n, 2) for n in (0, 10**7, 10**9, 10**10)] == [4, 4, 5, 7]


@pytest.mark.parametrize("per_label", [5e3, 1e6, 6e6, 6e7])
def test_tables_find_links_at_the_limit_in_labels_of_any_size(per_label):
    rng = np.random.default_rng(8)
    a, b = rng.standard_normal((2, 10_000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    differ = (a >= 0) != (0.93 * a + np.sqrt(1 - 0.93**2) * b >= 0)
    tables = vector_dedup.plan_tables(per_label, 62)
    assert np.mean(np.any([~differ[:, t].any(axis=1) for t in tables], axis=0)) >= 0.96


@pytest.mark.parametrize("block", [1024, 16])
def test_vector_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rng = np.random.default_rng(7)
    rows = []
    for _ in range(40):
        centre = rng.standard_normal(32)
        for _ in range(rng.integers(1, 12)):
            rows.append((centre + rng.standard_normal(32) * 0.1, int(rng.integers(0, 2))))
    rows += [(rows[0][0], rows[0][1])] * 3 + [(np.zeros(32), 1), (np.r_[np.nan, np.ones(31)], 1), (np.r_[np.inf, np.ones(31)], 1)]
    data = [(i, [float(x) for x in v], label, 0) for i, (v, label) in enumerate(rows)]
    data += [(900, None, 1, 0), (901, data[0][1], None, 0), (902, [None] + [1.0] * 31, 1, 0), (903, [1.0, 2.0], 1, 0), (904, [2.0, 4.0], 1, 0)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int, n_links int")
    got = {r.vec_id: r for r in vector_dedup.near_duplicates(table).collect()}
    links = [(903, 904)]
    for i, v, a, _ in data[: len(rows)]:
        for j, w, b, _ in data[i + 1 : len(rows)]:
            with np.errstate(all="ignore"):
                if a == b and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                    links.append((i, j))
    assert len(got) == len(data)
    found = sum(r.n_links for r in got.values()) / 2
    assert 0.95 * len(links) <= found <= len(links)
    want = roots([d[0] for d in data], links)
    assert sum(got[i].component_id == c for i, c in want.items()) >= 0.98 * len(want)
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, len(rows) - 1, len(rows) - 2, len(rows) - 3))
    assert vector_dedup.near_duplicates(table.limit(0)).count() == 0


def test_vectors_that_lean_one_way_are_spread_over_groups():
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((20_000, 64)) + 1.5 * np.ones(64)  # mean cosine 0.69
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    coder = vector_dedup.learn_codes(vectors[:10_000])
    near = rng.standard_normal(vectors.shape)
    near -= (vectors * near).sum(1, keepdims=True) * vectors
    near = 0.93 * vectors + np.sqrt(1 - 0.93**2) * near / np.linalg.norm(near, axis=1, keepdims=True)
    tables = vector_dedup.plan_tables(len(vectors), 62, coder=coder, around=vectors[:10_000])
    codes, others = coder.bits(vectors), coder.bits(near)
    found = np.any([(codes[:, t] == others[:, t]).all(axis=1) for t in tables], axis=0)
    assert found.mean() >= 0.95
    compared = 0
    for t in tables:
        _, sizes = np.unique(codes[:, t] @ (1 << np.arange(len(t))), return_counts=True)
        assert sizes.max() <= 0.1 * len(vectors)
        compared += (sizes.astype(float) ** 2).sum()
    assert compared <= 0.5 * len(vectors) ** 2
