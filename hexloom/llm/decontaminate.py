"""Benchmark decontamination: find test passages inside training documents.

Test items become windows of thirteen consecutive normalised words.  Any
window inside a document covers exactly one or more blocks of seven words that
start at a multiple of seven, so the scan hashes only those blocks, looks them
up in a broadcast set of all seven-word grams of the windows, and carries the
words around a hit along.  Hits are then verified word by word against the
windows themselves.  The text is read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.llm.text import ascii_lower, broadcast_if_small, without_rows
from hexloom.session import checkpointed

WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
"""Letters, digits and everything beyond ASCII; the text is in lower case by then."""
WINDOW = 13
MOST_BROADCAST_GRAMS = 2_000_000
"""Grams of at most this many rows (16 bytes each) are broadcast; a larger test set is joined by shuffle."""
MOST_BROADCAST_WINDOWS = MOST_BROADCAST_GRAMS // 16
"""The same for whole windows with their words, some 300 bytes each."""


def normalised_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, A-Z in lower case; null has none."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def test_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every window of every item: ``(item, words, span)``.  An item with fewer words is one window."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), normalised_words(F.col("text")).alias("all"))
    last = F.greatest(F.size("all") - window, F.lit(0))
    return (
        items.where(F.size("all") > 0)
        .select("item", "all", F.explode(F.sequence(F.lit(0), last)).alias("at"))
        .select("item", F.slice("all", F.col("at") + 1, window).alias("words"))
        .distinct()
        .withColumn("span", F.size("words"))
    )


def _block(span: int) -> int:
    """The longest block length of which every window of ``span`` words holds a whole aligned one."""
    return (span + 1) // 2


def _gram_of(n: int):
    """The hash of the ``n`` words that start at a place of ``words``."""
    return lambda at: F.xxhash64(*[F.get("words", at + k) for k in range(n)])


def _grams(windows: DataFrame, spans: list[int]) -> DataFrame:
    """Hashes of all blocks inside the windows, and one row that lets every document's head row pass."""
    out = windows.sparkSession.range(1).select(F.lit(0).alias("span"), F.lit(0).cast("long").alias("gram"))
    for span in spans:
        starts = F.sequence(F.lit(0), F.lit(span - _block(span)))
        grams = F.transform(starts, _gram_of(_block(span)))
        out = out.union(windows.where(F.col("span") == span).select("span", F.explode(grams).alias("gram")).distinct())
    return out


def _probes(span: int) -> Column:
    """Aligned blocks of a document's ``words`` with the words that any window around them can hold."""
    n = _block(span)
    side = span - n

    def probe(s: Column) -> Column:
        return F.struct(
            F.lit(span).alias("span"),
            _gram_of(n)(s).alias("gram"),
            F.greatest(s - side, F.lit(0)).alias("from"),
            F.array_compact(F.array(*[F.get("words", s + k) for k in range(-side, span)])).alias("near"),
        )

    starts = F.when(F.col("n_words") >= span, F.sequence(F.lit(0), F.col("n_words") - n, F.lit(n)))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), probe)


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: how many of its words lie inside passages of ``benchmark``.

    Returns ``doc_id, text_hash, n_words, n_hit, items``: ``text_hash`` is
    ``xxhash64(text)`` and ``items`` the sorted ids of the items found.

    * A null text has no words; a null ``doc_id`` is a document like others.
    * Repeated rows give as many equal rows; rows that share an id but not the text are judged apart.
    * Items without words match nothing; items with a null id mark words but are not listed.
    * Other columns of either table are ignored, whatever their names.
    """
    windows = test_windows(benchmark, window)
    spans = sorted(r[0] for r in windows.select("span").distinct().collect())  # at most `window` numbers
    grams = _grams(windows, spans)
    n = grams.count()

    head = F.array(
        F.struct(
            F.lit(0).alias("span"),
            F.lit(0).cast("long").alias("gram"),
            F.lit(0).alias("from"),
            F.array().cast("array<string>").alias("near"),
        )
    )
    probes = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), normalised_words(F.col("text")).alias("words"))
        .withColumn("n_words", F.size("words"))
        .select("doc_id", "text_hash", "n_words", F.inline(F.concat(head, *map(_probes, spans))))
    )
    found = probes.join(broadcast_if_small(grams, n, MOST_BROADCAST_GRAMS), ["span", "gram"])

    around = F.transform(
        F.sequence(F.lit(0), F.size("near") - F.col("span")),
        lambda i: F.struct((F.col("from") + i).alias("start"), F.slice("near", i + 1, F.col("span")).alias("words")),
    )
    seen = found.select("doc_id", "text_hash", "n_words", "span", F.inline(around))
    seen = seen.join(broadcast_if_small(windows.select("item", "words", F.lit(True).alias("hit")), n, MOST_BROADCAST_WINDOWS), "words", "left")
    place = F.struct("start", (F.col("start") + F.col("span")).alias("end"))
    per_doc = (
        seen.where((F.col("span") == 0) | F.col("hit"))
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            F.sum((F.col("span") == 0).cast("int")).alias("copies"),
            F.sort_array(F.collect_set(F.when(F.col("hit"), place))).alias("places"),
            F.sort_array(F.collect_set("item")).alias("items"),
        )
    )
    covered = F.aggregate(
        "places",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("until")),
        lambda a, p: F.struct(
            (a["n"] + F.greatest(p["end"] - F.greatest(p["start"], a["until"]), F.lit(0))).alias("n"),
            F.greatest(a["until"], p["end"]).alias("until"),
        ),
        lambda a: a["n"],
    )
    return per_doc.select(
        "doc_id",
        "text_hash",
        F.col("n_words").cast("long").alias("n_words"),
        covered.alias("n_hit"),
        "items",
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
    ).drop("copy")


def is_contaminated(share: int = 20) -> Column:
    """Whether at least one in ``share`` words of a reported document lies inside test passages."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the contaminated ones, all columns kept."""
    bad = checkpointed(
        contamination_report(docs, benchmark, window)
        .where(is_contaminated())
        .select(F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_hash"))
        .distinct()
    )
    same = docs["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs["text"]) == bad["bad_hash"])
    return without_rows(docs, bad, same, MOST_BROADCAST_GRAMS)
