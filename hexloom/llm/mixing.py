"""Mix sources to target weights by systematic sampling.

Every source gets a share of all words; each of its documents is then expected
``target / size of the source`` times.  The expected copies are summed up along
the source and a document is emitted once for every whole number its stretch
crosses after one random offset.  Documents are lined up by size, so the words
taken stay within about one long document of the target.

The running sum is spread over many tasks: rows are cut into blocks by size and
hash, the blocks of a source are summed once, and only rows of one block are
sorted together.  A source of any size is therefore worked on in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexloom.llm.text import WHITE_SPACE_WORD

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
SLICES = 64
"""Parts that documents of about one size in one source are cut into."""


def word_count(text: Column) -> Column:
    """Number of words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WHITE_SPACE_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to one row ``(key, source, source_size)`` per source.

    Sources in order of code points, null last, get the weights in turn.  They
    share the total size by weight, but none gets over ``most`` times its own
    size; what is over goes to the others by weight.  In order of size per
    weight, the sources at that limit come first, so running sums find the
    common level of the rest.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(rest)
    return (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("room", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", level)
        .withColumn("common", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(everything))
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("common") * F.col("weight")))
        .select("key", "source", "source_size", "target")
    )


def sized(docs: DataFrame) -> DataFrame:
    """``(doc, source, size)`` for every row: all its columns as one struct, and its words."""
    return docs.select(F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"))


def plan_mix(
    rows: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES
) -> DataFrame:
    """``(doc, size, source_size, target, copies)``: how often the mix takes each of the ``sized`` rows.

    Runs with one ``seed`` agree.  Empty texts have size 0 and are taken at the
    rate of their source; a source of empty texts only has target 0 and is not
    taken.  Repeated rows count as rows of their own.
    """
    rows = rows.select(
        "doc",
        "size",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),  # null is a source like others
        F.floor(4 * F.log2(F.col("size") + 1.0)).cast("int").alias("about"),
        F.xxhash64("doc.doc_id", F.lit(seed)).alias("draw"),
    ).withColumn("slice", F.pmod("draw", F.lit(SLICES)).cast("int"))
    blocks = rows.groupBy("key", "about", "slice").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    source = F.when(F.col("key") != "", F.substring("key", 2, 2**31 - 1))
    sizes = blocks.groupBy("key").agg(F.sum("words").alias("source_size")).withColumn("source", source)
    before = Window.partitionBy("key").orderBy("about", "slice").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("key", "about", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    blocks = blocks.join(source_targets(sizes, weights, most).drop("source"), "key")

    in_block = Window.partitionBy("key", "about", "slice").orderBy("size", "draw")
    nth = F.col("ahead") + F.col("place")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1_000_003)) / 1_000_003

    def upto(n: Column) -> Column:
        return F.floor(F.col("rate") * n + F.col("offset"))

    return (
        rows.withColumn("place", F.row_number().over(in_block))
        .join(blocks, ["key", "about", "slice"])
        .withColumn("rate", rate)
        .withColumn("offset", offset)
        .select("doc", "size", "source_size", "target", (upto(nth) - upto(nth - 1)).alias("copies"))
    )


def mix(docs: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as the plan takes them, columns unchanged."""
    taken = plan_mix(sized(docs), seed, weights, most).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
