"""Exact duplicates: of all texts that are equal but for white space, one row stays.

Texts are compared by the SHA-256 of their characters without white space.  A
text copied very often would send all its rows to one task, so frequent digests
are settled first: Misra-Gries summaries of every part of the table, merged in
two steps, name the digests that may be frequent; their rows are counted exactly
and the row that stays, one small record per digest, is broadcast.  All copies
of frequent texts then leave where they are read.  Only the rest is shuffled by
digest, where no group can be large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexloom.session import checkpointed

WHITE_SPACE = " \t\n\v\f\r"
MOST_FREQUENT = 10_000
"""A digest is frequent from this part of all rows on, so there are never more of them."""
COUNTERS = 1 << 16
"""Size of a summary, whose counts are off by at most 3.5 rows in so many."""
MERGED_AT_ONCE = 256


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` as one struct per row with the digest of its text and its rank among copies, least first."""
    text = F.coalesce("doc.text", F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("place"))
    rank = F.struct(
        (-F.length(text)).alias("shortness"), F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("doc_id"), "place"
    )
    return rows.select("doc", F.sha2(F.translate(text, WHITE_SPACE, ""), 256).alias("digest"), rank.alias("rank"))


def frequent_digests(rows: DataFrame, most: int = MOST_FREQUENT) -> DataFrame:
    """``key``: hashes of all digests that at least one in ``most`` rows has, and perhaps of some rarer ones.

    Summaries of single partitions are merged by groups before they meet in one
    task, so that task reads a bounded number of them for any table that fits
    into a few hundred thousand partitions.
    """
    parts = rows.select(F.xxhash64("digest").alias("key"), F.spark_partition_id().alias("part"))
    parts = parts.groupBy(F.floor(F.col("part") / MERGED_AT_ONCE).alias("group"))
    merged = parts.agg(F.expr(f"approx_top_k_accumulate(key, {COUNTERS})").alias("summary"), F.count("*").alias("n"))
    whole = merged.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(summary, {COUNTERS})").alias("summary"), F.sum("n").alias("n"))
    found = whole.select("n", F.expr(f"inline(approx_top_k_estimate(summary, {most}))"))
    return found.where((F.col("count") > 1) & (F.col("count") * most >= F.col("n"))).select(F.col("item").alias("key"))


def frequent_winners(rows: DataFrame, most: int = MOST_FREQUENT) -> DataFrame:
    """``(digest, best, size)`` of the frequent digests, counted exactly; at most ``most`` small rows."""
    digests = rows.select("digest", "rank", F.xxhash64("digest").alias("key"))
    copies = digests.join(F.broadcast(frequent_digests(rows, most)), "key", "left_semi")
    return checkpointed(copies.groupBy("digest").agg(F.min("rank").alias("best"), F.count("*").alias("size")))


def _settled(rows: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` of frequent digests with ``best`` and ``size``, and all others without."""
    marked = rows.join(F.broadcast(frequent_winners(rows, most)), "digest", "left")
    return marked.where("best IS NOT NULL"), marked.where("best IS NULL").drop("best", "size")


def _by_digest(rows: DataFrame) -> DataFrame:
    same = Window.partitionBy("digest")
    return rows.withColumn("best", F.min("rank").over(same)).withColumn("size", F.count("*").over(same))


def duplicate_groups(docs: DataFrame, most: int = MOST_FREQUENT) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, digest)`` for every row of ``docs``.

    ``keep_id`` is the document that stays of all with an equal text: the one
    with the most characters, then the smallest id.  Null texts count as empty;
    empty and blank texts are equal.  Rows that repeat an id, even whole rows,
    count as documents of their own, of which the first stored one is kept; a
    null id is kept only if no copy has an id.
    """
    rows = checkpointed(_keyed(docs.select("doc_id", "text")).drop("doc"))
    frequent, others = _settled(rows, most)
    return frequent.unionByName(_by_digest(others)).select(
        F.col("rank.doc_id").alias("doc_id"),
        F.col("best.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("rank.place") == F.col("best.place")).alias("kept"),
        "digest",
    )


def drop_duplicates(docs: DataFrame, most: int = MOST_FREQUENT) -> DataFrame:
    """``docs`` with exactly one row of each group of :func:`duplicate_groups`, columns unchanged."""
    rows = checkpointed(_keyed(docs))
    frequent, others = _settled(rows, most)
    dropped = _by_digest(others.select("digest", "rank")).where("rank.place <> best.place").select("digest", "rank")
    stay = frequent.where("rank.place = best.place").select("doc.*")
    return stay.unionByName(others.join(dropped, ["digest", "rank"], "left_anti").select("doc.*"))
