"""Cut a dataset into shards of bounded size by extendible hashing.

A shard is a prefix of the bits of a document's hash, written as text such as
``0110``.  Bytes are summed per prefix at a depth that suits the total size.
Every prefix that fits the limit is as short as it can be, and only those that
are still too large are looked at again, some bits deeper.  Behind the bits of
the document's id come bits of its place in the table, so even rows that all
repeat one id are split.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.llm.text import broadcast_if_small
from hexloom.session import checkpointed

SHARD_BYTES = 128 * 2**20
ID_BITS, PLACE_BITS = 32, 31
SPARE_BITS = 3
"""The first look is this many bits deeper than even shards would need."""

STEP = 8
"""Bits by which each further look goes deeper."""

MOST_BROADCAST_ENTRIES = 500_000
"""A directory of at most this many entries (under 200 bytes each) is broadcast to the rows."""


def with_bits(docs: DataFrame) -> DataFrame:
    """``(doc, bits, bytes)``: all columns as one struct, the hash bits as text, and the UTF-8 size of the text.

    The place of a row in the table is part of its bits, so ``docs`` should be
    read from storage, where each reading gives the same places.
    """
    by_id = F.lpad(F.bin(F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ID_BITS)), ID_BITS, "0")
    row = F.xxhash64("doc_id", F.monotonically_increasing_id())
    by_row = F.lpad(F.bin(F.shiftrightunsigned(row, 64 - PLACE_BITS)), PLACE_BITS, "0")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select(F.struct("*").alias("doc"), F.concat(by_id, by_row).alias("bits"), size.alias("bytes"))


def _shortest_fitting(entries: DataFrame, above: int, depth: int, limit: int) -> DataFrame:
    """Adds ``shard`` to each entry: its shortest prefix over ``above`` bits that fits, null if none does."""
    prefixes = entries.select("*", F.explode(F.sequence(F.lit(above), F.lit(depth))).alias("d"))
    prefixes = prefixes.select("entry", "bytes", "n", F.left("entry", F.col("d")).alias("prefix"))
    fitting = prefixes.groupBy("prefix").agg(F.sum("bytes").alias("total"), F.sum("n").alias("rows"))
    fitting = fitting.where((F.col("total") <= limit) | (F.col("rows") == 1)).select("prefix")
    shards = prefixes.join(fitting, "prefix").groupBy("entry").agg(F.min_by("prefix", F.length("prefix")).alias("shard"))
    return entries.join(shards, "entry", "left").select("entry", "shard")


def build_directory(sizes: DataFrame, limit: int = SHARD_BYTES) -> list[tuple[int, DataFrame]]:
    """Directory pages ``(depth, entries)`` for rows ``(bits, bytes)``.

    ``entries`` maps prefixes of ``depth`` bits to their ``shard``; it is null
    for those that the next page splits.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    above, depth = 0, min(max(math.ceil(math.log2(max(total / limit, 1))), 0) + SPARE_BITS, ID_BITS)
    pages: list[tuple[int, DataFrame]] = []
    while True:
        entries = sizes.groupBy(F.left("bits", F.lit(depth)).alias("entry")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("n")
        )
        page = checkpointed(_shortest_fitting(entries, above, depth, limit))
        pages.append((depth, page))
        too_large = page.where("shard IS NULL").select("entry")
        if depth == ID_BITS + PLACE_BITS or too_large.isEmpty():
            return pages
        sizes = sizes.join(too_large, F.left(sizes["bits"], F.lit(depth)) == too_large["entry"], "left_semi")
        above, depth = depth + 1, min(depth + STEP, ID_BITS + PLACE_BITS)


def assign_shards(rows: DataFrame, limit: int = SHARD_BYTES, sizes: DataFrame | None = None) -> DataFrame:
    """``(doc, bytes, shard)`` for rows made by ``with_bits``.

    No shard holds more than ``limit`` bytes of text, except that a document
    larger than the limit has one of its own.  A null text has 0 bytes; a null
    id is an id like others; repeated rows are kept and may be split.
    """
    pages = build_directory(rows.select("bits", "bytes") if sizes is None else sizes, limit)
    for i, (depth, page) in enumerate(pages):
        page = page.where("shard IS NOT NULL").select(F.col("entry").alias(f"entry{i}"), F.col("shard").alias(f"shard{i}"))
        page = broadcast_if_small(page, page.count(), MOST_BROADCAST_ENTRIES)
        rows = rows.join(page, F.left("bits", F.lit(depth)) == F.col(f"entry{i}"), "left")
    return rows.select("doc", "bytes", F.coalesce(*[f"shard{i}" for i in range(len(pages))]).alias("shard"))
