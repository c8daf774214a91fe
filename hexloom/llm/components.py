"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.session import checkpointed


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).select("col.*")


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Links the neighbours of every node to the smallest of them (the node included).

    ``larger`` looks at the neighbours above the node, otherwise at those below.
    Only the smallest neighbour is gathered per node, never their list.
    """
    if larger:
        ways = _both_ways(edges)
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        return ways.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").where("a < b").distinct()
    # An edge (a, b) has a < b: the neighbours below b are its a's.
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    joined = edges.join(least, "b").select("least", F.explode(F.array("a", "b")).alias("b"))
    return joined.select(F.col("least").alias("a"), "b").where("a < b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; ``component`` is the smallest node it can reach.

    ``edges`` has two columns of one ordered type, ``a`` and ``b``.  Alternating
    between stars of larger and smaller neighbours flattens each component into
    one star in a number of rounds that grows with the logarithm of its size.
    Every round is stored, so a lost executor costs at most one round.
    """
    ordered = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    edges, before = checkpointed(ordered), None
    while True:
        sign = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sign == before or not sign[0]:
            break
        edges, before = checkpointed(_star(_star(edges, larger=True), larger=False)), sign
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(roots)
