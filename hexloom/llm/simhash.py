"""SimHash near-duplicates: fingerprints that differ in few bits link documents.

Fingerprints are embedded as the bit counts of their 32 segments of two bits.
The Manhattan distance of two such vectors is never more than their number of
differing bits.  Vectors within distance ``d`` agree fully in all but ``d`` of
``g`` groups of segments, so the range join over the grid becomes an equi-join
on the counts of each choice of ``g - d`` groups.  Candidates then pass the
Manhattan bound and the exact bit distance.  Only distinct fingerprints are
joined; one of them has at most 2,080 others within two bits, so the links grow
in proportion to the data.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.llm.components import connected_components
from hexloom.llm.text import without_rows
from hexloom.session import checkpointed, ship_package

SHINGLE = 3
MOST_BITS = 2
MOST_BROADCAST_PLACES = 4_000_000
"""Places of dropped rows (8 bytes each) are broadcast up to this number."""

BITS_OF_COUNTS = 45
"""What the counts of all segments tell apart: two random ones are equal once in two to this power."""

MOST_BY_CHANCE = 8
"""Unrelated fingerprints that a key may meet on average before keys are made longer."""

AT_ONCE = 1 << 16
"""Shingles hashed at once, which bounds memory for texts of any length."""


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64 bits, each set when more than half of the shingles' XXH64 hashes (seed 42) have it set."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    n = max(len(words) - shingle + 1, 1)
    form = b" ".join([b"%b"] * min(shingle, len(words)))
    shingles = map(form.__mod__, zip(*[words[k:] for k in range(min(shingle, len(words)))]))
    hashes = map(xxh64_intdigest, shingles, repeat(42))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, AT_ONCE):
        part = np.fromiter(hashes, np.uint64, min(AT_ONCE, n - start))
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``(doc_id, fingerprint long)`` for every row; a text without words has fingerprint 0."""

    ship_package()

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(t, shingle) for t in texts), np.int64, len(texts)))

    return docs.select("doc_id", of("text").alias("fingerprint"))


def _segment_counts(bits: Column) -> Column:
    """The bit counts of all two-bit segments, each written in its two bits as 00, 01 or 11.

    Written so, the Manhattan distance of two vectors is the bit count of their XOR.
    """
    low, high = F.lit(0x5555555555555555), F.lit(-0x5555555555555556)
    any_set = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(low)
    both_set = bits.bitwiseAND(F.shiftleft(bits, 1)).bitwiseAND(high)
    return any_set.bitwiseOR(both_set)


def _groups_for(rows: int, most_bits: int) -> int:
    """Groups of segments that leave a key few unrelated fingerprints: more groups make longer keys, but more of them."""
    groups = most_bits + 2
    while groups < 32 and rows > MOST_BY_CHANCE * 2 ** (BITS_OF_COUNTS * (groups - most_bits) / groups):
        groups += 1
    return groups


def _grid_masks(most_bits: int, groups: int) -> list[int]:
    """Masks of all choices of groups of segments that leave out ``most_bits`` of them, as signed longs."""
    edges = np.linspace(0, 32, groups + 1).astype(int) * 2
    parts = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in map(sum, combinations(parts, groups - most_bits))]


def similar_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS, groups: int | None = None) -> DataFrame:
    """All links ``(a, b)`` between rows ``(node, fingerprint)`` of distinct fingerprints.

    ``groups`` only changes how they are found; by default it follows from their number.
    """
    masks = _grid_masks(most_bits, groups or _groups_for(prints.count(), most_bits))
    counted = prints.select("node", "fingerprint", _segment_counts(F.col("fingerprint")).alias("counts"))
    cells = [F.struct(F.lit(i).alias("choice"), F.col("counts").bitwiseAND(F.lit(m)).alias("cell")) for i, m in enumerate(masks)]
    left = counted.select("*", F.inline(F.array(*cells)))
    right = left.select("choice", "cell", F.col("node").alias("node2"), F.col("fingerprint").alias("fingerprint2"), F.col("counts").alias("counts2"))
    bound = F.bit_count(F.col("counts").bitwiseXOR(F.col("counts2"))) <= most_bits
    exact = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("fingerprint2"))) <= most_bits
    near = left.join(right, ["choice", "cell"]).where((F.col("fingerprint") < F.col("fingerprint2")) & bound & exact)
    return near.select(F.col("node").alias("a"), F.col("node2").alias("b"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """``(doc_id, fingerprint long, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``most_bits`` differing bits reach, the document included.  Null, empty and
    blank texts have fingerprint 0 and are linked like any other.  Rows that
    repeat an id count as one document.  A null id is answered, but never names
    a component unless all its documents lack one.
    """
    prints = checkpointed(fingerprints(docs, shingle))
    classes = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = connected_components(similar_fingerprints(classes, most_bits))
    classes = classes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with exactly one row of each group: the first stored one of the smallest id, or of no id if all lack one.

    Every row counts as a document of its own, also if it repeats an id.
    """
    # Stored with their places, rows can be told apart even if all their columns are equal.
    rows = checkpointed(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("place")))
    order = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("id"), "place")
    groups = near_duplicates(rows.select(order.alias("doc_id"), "doc.text"), shingle, most_bits)
    dropped = checkpointed(groups.where("doc_id.place <> component_id.place").select(F.col("doc_id.place").alias("dropped")))
    return without_rows(rows, dropped, F.col("place") == F.col("dropped"), MOST_BROADCAST_PLACES).select("doc.*")
