"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Vectors are centred on the mean of a bounded sample, as those of many models
lean one way, and a rotation learned on it turns them into balanced binary codes.  Each table groups the vectors of one label by some bits of their code,
and vectors that share a group are compared by the cosine of the originals.
The number of bits per table grows with the logarithm of the data, and tables
are added until they find the wanted share of simulated pairs.

Equal vectors are compared once.  Groups are cut into blocks, and a task
compares two blocks at a time.  It returns a count of links per vector and one
link to the first vector of each cluster, never the pairs themselves.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.llm.components import connected_components
from hexloom.llm.text import hashed_sample
from hexloom.session import checkpointed, ship_package

LEAST_COSINE = 0.93
RECALL = 0.97
"""Wanted share of the links of exactly ``LEAST_COSINE`` that some table finds; closer ones are found more often."""

SAMPLE = 20_000
"""Vectors that the rotation is learned on, at most."""

BLOCK = 1024
"""Vectors per block of a group, about."""

PAIRS = 20_000
"""Simulated pairs that the number of tables is chosen by."""

ROW_WORK = 128
"""Comparisons that take as long as bringing a vector to its group, about."""

MOST_TABLES = 1000
"""Keys that need more tables than this are too long."""

ROUNDS = 30


def learn_rotation(sample: np.ndarray, seed: int = 0, rounds: int = ROUNDS) -> np.ndarray:
    """The orthogonal matrix that brings unit vectors closest to their own signs.

    Alternates between the best codes for a rotation and the best rotation for
    the codes, the solution of an orthogonal Procrustes problem.
    """
    rng = np.random.default_rng(seed)
    turn, _ = np.linalg.qr(rng.standard_normal((sample.shape[1], sample.shape[1])))
    for _ in range(rounds):
        codes = np.where(sample @ turn >= 0, 1.0, -1.0)
        u, _, v = np.linalg.svd(sample.T @ codes)
        turn = u @ v
    return turn


class Coder(NamedTuple):
    """Turns unit vectors into code bits."""

    centre: np.ndarray
    turn: np.ndarray

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) @ self.turn >= 0


def learn_codes(sample: np.ndarray, seed: int = 0) -> Coder:
    """Codes of at most 62 bits for vectors like the unit vectors of ``sample``."""
    centre = sample.mean(axis=0) if len(sample) > 1 else np.zeros(sample.shape[1])
    return Coder(centre, learn_rotation(sample - centre, seed)[:, :62])


def _differing_bits(coder: Coder, around: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    """Which code bits differ in ``PAIRS`` pairs of a vector of ``around`` and a random one at exactly ``cosine`` to it."""
    a = around[rng.integers(0, len(around), PAIRS)]
    b = rng.standard_normal(a.shape)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    return coder.bits(a) != coder.bits(cosine * a + math.sqrt(1 - cosine**2) * b)


def _unit_vectors(n: int, width: int, rng: np.random.Generator) -> np.ndarray:
    vectors = rng.standard_normal((n, width))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def plan_tables(
    per_label: float,
    width: int,
    cosine: float = LEAST_COSINE,
    recall: float = RECALL,
    seed: int = 0,
    coder: Coder | None = None,
    around: np.ndarray | None = None,
) -> list[list[int]]:
    """The code bits that each table groups by.

    A table takes at most ``log2`` of the vectors of a label, less seven, so
    that its groups hold some hundred each.  All tables share the bits of one
    code, so a pair that one table misses is likely missed by others too.
    Tables are therefore added until they find the wanted share of simulated
    pairs.  Longer keys need more tables; the length with the least work is
    taken.  Where no length suffices, one table holds each label as a whole.
    Pairs are made ``around`` sample vectors and coded by ``coder``; without
    them vectors count as spread evenly.
    """
    if width < 2:
        return [[]]
    longest = min(max(math.ceil(math.log2(max(per_label, 2))) - 7, 4), width)
    rng = np.random.default_rng(seed)
    if coder is None or around is None:
        coder, around = Coder(np.zeros(width), np.eye(width)), _unit_vectors(PAIRS, width, rng)
    differ = _differing_bits(coder, around, cosine, rng)
    best, least_work = [[]], math.inf
    for bits in range(min(4, longest), longest + 1):
        work = ROW_WORK + per_label / 2**bits  # of one vector in one table
        tables, missed, deck = [], differ, np.empty(0, int)
        while len(missed) > (1 - recall) * PAIRS and (len(tables) + 1) * work < least_work and len(tables) < MOST_TABLES:
            if len(deck) < bits:
                deck = np.concatenate([deck, rng.permutation(width)])
            tables.append(sorted({int(b) for b in deck[:bits]}))
            deck = deck[bits:]
            missed = missed[missed[:, tables[-1]].any(axis=1)]
        if len(missed) <= (1 - recall) * PAIRS:
            best, least_work = tables, len(tables) * work
    return best


def _usable() -> Column:
    """Whether a vector can link at all: with id and label, not null, finite, not zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))


def _clusters(near: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix of links, the first row that it can reach."""
    first = np.arange(len(near))
    while True:
        least = np.where(near, first[None, :], len(near)).min(axis=1)
        least = np.minimum(first, least)
        least = least[least]
        if (least == first).all():
            return first
        first = least


def compare_blocks(group: pd.DataFrame, cosine: float, masks: list[int]) -> pd.DataFrame:
    """Links between two blocks of one group: ``(node, n, first)``.

    ``n`` counts the vectors behind the linked nodes and ``first`` is a node of
    the same cluster.  Pairs that an earlier table groups too are counted
    there; they still hold clusters together here.
    """
    vectors = np.stack(group["embedding"].to_numpy()).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    codes, copies, node = group["code"].to_numpy(), group["copies"].to_numpy(), group["node"].to_numpy()
    near = vectors @ vectors.T >= cosine
    np.fill_diagonal(near, False)
    first = _clusters(near)
    # Rows of one block meet in the task of that block with itself.
    block, one = group["block"].to_numpy(), group["b1"].iloc[0] == group["b2"].iloc[0]
    counted = near if one else near & (block[:, None] != block[None, :])
    for mask in masks[: int(group["t"].iloc[0])]:
        part = codes & mask
        counted &= part[:, None] != part[None, :]
    out = pd.DataFrame({"node": node, "n": counted @ copies, "first": node[first]})
    return out[(out["n"] > 0) | (out["node"] != out["first"])]


def _classes(vectors: DataFrame) -> DataFrame:
    """``(label, width, hash, embedding, node, copies)``: one row per distinct usable vector of a label."""
    keys = ["label", F.size("embedding").alias("width"), F.xxhash64("embedding").alias("hash"), "embedding"]
    return vectors.where(_usable()).groupBy(*keys).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))


def _in_blocks(members: DataFrame) -> DataFrame:
    """Gives every row its block in its group, and one copy for each block that its own is compared with."""
    group = ["label", "width", "t", "part"]
    large = members.groupBy(*group).count().where(F.col("count") > BLOCK)
    large = large.select(*group, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    return (
        members.join(large, group, "left")
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("b1", F.least("block", "other"))
        .withColumn("b2", F.greatest("block", "other"))
        .drop("other", "blocks")
    )


def near_duplicates(vectors: DataFrame, cosine: float = LEAST_COSINE, recall: float = RECALL, seed: int = 0) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row ``(vec_id, embedding, label)``.

    Vectors of one label with a cosine of at least ``cosine`` are linked.
    ``component_id`` is the smallest ``vec_id`` that links reach.  Vectors that
    are null, zero or hold null or non-finite parts, and those without a label
    or an id, link with nothing.  Vectors of different lengths never link.
    Rows that repeat an id are answered each.
    """
    classes = checkpointed(_classes(vectors))
    sample = hashed_sample(classes.select("node", "width", "embedding"), "node", SAMPLE, seed).toPandas()
    width = int(sample["width"].mode()[0]) if len(sample) else 1
    learned = np.array([v / np.linalg.norm(v) for v in map(np.float64, sample.loc[sample["width"] == width, "embedding"])] or [[1.0]])
    coder = learn_codes(learned, seed)
    n_bits = coder.turn.shape[1]
    per_label = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    tables = plan_tables(per_label, n_bits, cosine, recall, seed, coder, learned)
    masks = [sum(1 << b for b in bits) for bits in tables]

    ship_package()

    @F.pandas_udf("long")
    def code(embeddings: pd.Series) -> pd.Series:
        out = np.zeros(len(embeddings), np.int64)  # vectors of a rarer length all share code 0
        usual = np.flatnonzero(embeddings.map(len).to_numpy() == width)
        if len(usual):
            whole = np.stack(embeddings.iloc[usual].to_numpy()).astype(np.float64)
            bits = coder.bits(whole / np.linalg.norm(whole, axis=1, keepdims=True))
            out[usual] = bits @ (1 << np.arange(n_bits, dtype=np.int64))
        return pd.Series(out)

    parts = [F.struct(F.lit(t).alias("t"), F.col("code").bitwiseAND(F.lit(m)).alias("part")) for t, m in enumerate(masks)]
    members = classes.drop("hash").withColumn("code", code("embedding")).select("*", F.inline(F.array(*parts)))
    links = checkpointed(
        _in_blocks(members)
        .groupBy("label", "width", "t", "part", "b1", "b2")
        .applyInPandas(lambda group: compare_blocks(group, cosine, masks), "node long, n long, first long")
    )
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("first").alias("b")))
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    found = (
        classes.drop("embedding")
        .join(counts, "node", "left")
        .join(groups, "node", "left")
        .select(
            "label",
            "width",
            "hash",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    rows = vectors.select(
        "vec_id",
        F.when(_usable(), F.col("label")).alias("label"),
        F.size("embedding").alias("width"),
        F.xxhash64("embedding").alias("hash"),
    )
    return rows.join(found, ["label", "width", "hash"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
