"""Comparing, merging, overlaying and profiling cell layers.

All jobs key their shuffles by cell id or by ``(dataset, cell)``, which are
spread evenly; per-dataset or per-level summaries come last, as partial
aggregates that move one row per task and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.functions import cells as C
from hexloom.operators.skew import spread_rows
from hexloom.operators.tiles import value_columns
from hexloom.session import checkpointed
from hexloom.sources import changes

LINES_PER_TASK = 400_000
CELLS_PER_TASK = 400_000


def layer_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells added, removed or changed between two ``(h3index, value)`` sets.

    Returns ``(h3index, status, old_value, new_value)``; cells equal on both
    sides are left out.
    """
    o = old.select("h3index", F.col("value").alias("old_value"))
    n = new.select("h3index", F.col("value").alias("new_value"))
    j = o.join(n, "h3index", "full_outer")
    status = (
        F.when(F.col("old_value").isNull(), "added")
        .when(F.col("new_value").isNull(), "removed")
        .when(F.col("old_value") != F.col("new_value"), "changed")
    )
    return j.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "h3index", "status", "old_value", "new_value"
    )


def overlay(a: DataFrame, b: DataFrame, res: int, agg: str = "sum") -> DataFrame:
    """Pair two cell sets on their common ancestors at ``res``.

    Each side's cells at ``res`` or finer are aggregated per ancestor (``sum``
    or ``mean``) and counted; ancestors present on both sides are returned as
    ``(h3index, value_a, value_b, n_a, n_b)``.
    """
    if agg not in ("sum", "mean"):
        raise ValueError("agg must be 'sum' or 'mean'")
    f = F.sum if agg == "sum" else F.avg

    def side(df: DataFrame, tag: str) -> DataFrame:
        p = C.parent(F.col("h3index"), res)
        return (
            df.withColumn("__p", p)
            .filter(F.col("__p").isNotNull())
            .groupBy(F.col("__p").alias("h3index"))
            .agg(f("value").cast("double").alias(f"value_{tag}"), F.count(F.lit(1)).alias(f"n_{tag}"))
        )

    return side(a, "a").join(side(b, "b"), "h3index").select("h3index", "value_a", "value_b", "n_a", "n_b")


def meeting_levels(clean: DataFrame, top: int = 5) -> DataFrame:
    """Where each pair of datasets meets: ``(dataset_a, dataset_b, level, n_cells, n_same)``.

    Two datasets meet in a cell at ``top`` or finer that is, for each, a clean
    cell or an ancestor of one.  ``level`` is the finest level where they meet,
    ``n_cells`` the cells they meet in there, and ``n_same`` the clean cells both
    hold.  A pair has ``dataset_a <= dataset_b``; a dataset also pairs with itself.

    Cells are first counted by the set of datasets they belong to.  Pairs are
    made from those few sets, never from the cells themselves.  The cells are moved
    once, by their ancestor at ``top``, over as many tasks as their number needs:
    grouping by that ancestor and one below it needs no further exchange.
    """
    fine = checkpointed(clean.filter(F.col("res") >= top).select("dataset", "h3index", "res", C.parent("h3index", top).alias("root")))
    up = spread_rows(fine, fine.count(), CELLS_PER_TASK, "root").select(
        "dataset", "root", F.explode(F.sequence(F.lit(top), F.col("res"))).alias("level"), "h3index", "res"
    )
    held = up.groupBy("root", "dataset", "level", C.parent(F.col("h3index"), F.col("level")).alias("cell")).agg(
        F.max((F.col("res") == F.col("level")).cast("int")).alias("own")
    )
    per_cell = held.groupBy("root", "level", "cell").agg(F.sort_array(F.collect_list(F.struct("dataset", "own"))).alias("sets"))
    counted = per_cell.groupBy("level", "sets").agg(F.count(F.lit(1)).alias("n"))
    pairs = counted.select("level", "n", "sets", F.explode("sets").alias("a")).select(
        "level", "n", "a", F.explode("sets").alias("b")
    ).filter(F.col("a.dataset") <= F.col("b.dataset"))
    per_level = pairs.groupBy(F.col("a.dataset").alias("dataset_a"), F.col("b.dataset").alias("dataset_b"), "level").agg(
        F.sum("n").alias("n_cells"), F.sum(F.col("n") * F.col("a.own") * F.col("b.own")).alias("n_same")
    )
    out = per_level.groupBy("dataset_a", "dataset_b").agg(
        F.max(F.struct("level", "n_cells")).alias("m"), F.sum("n_same").alias("n_same")
    )
    return out.select("dataset_a", "dataset_b", F.col("m.level").cast("int").alias("level"), F.col("m.n_cells").alias("n_cells"), "n_same")


def wide_layer(clean: DataFrame) -> DataFrame:
    """One row per cell with the value of every dataset that has it: ``(h3index, res, layers)``.

    ``layers`` is sorted by dataset name and holds one entry per dataset at most.
    """
    out = clean.groupBy("h3index").agg(F.sort_array(F.collect_list(F.struct("dataset", "value"))).alias("layers"))
    return out.select("h3index", C.resolution(F.col("h3index")).alias("res"), "layers")


def quality_report(lines: DataFrame) -> DataFrame:
    """Per dataset: bad ids, bad values, repeated lines, conflicting cells and level range.

    Lines are moved once, by dataset and cell, over as many tasks as their number
    needs.  There they are collapsed to distinct lines, then to cells; each task
    hands on one row per dataset.
    """
    # Lines without a valid cell are spread by their own text and value.
    parsed = C.with_cell(lines, "h3index", "__cell")
    keyed = parsed.withColumn("__key", F.coalesce("__cell", F.xxhash64("h3index", "value")))
    dealt = spread_rows(keyed, lines.count(), LINES_PER_TASK, "dataset", "__key")
    cell = ["dataset", "__key", "__cell"]
    n, v, c = F.col("__n"), F.col("value"), F.col("__cell")
    distinct = dealt.groupBy(*cell, "h3index", "value").agg(F.count(F.lit(1)).alias("__n"))
    per_cell = distinct.groupBy(*cell).agg(
        F.sum(n).alias("n_lines"),
        F.sum(F.when(F.col("h3index").isNull(), n).otherwise(0)).alias("n_null_id"),
        F.sum(F.when(F.col("h3index").isNotNull() & c.isNull(), n).otherwise(0)).alias("n_invalid_id"),
        F.sum(F.when(v.isNull(), n).otherwise(0)).alias("n_null_value"),
        F.sum(F.when(F.isnan(v), n).otherwise(0)).alias("n_nan"),
        F.sum(F.when(v <= 0, n).otherwise(0)).alias("n_nonpositive"),
        (F.sum(n) - F.count(F.lit(1))).alias("n_repeated"),
        (F.min(v) < F.max(v)).alias("__conflict"),
    )
    counts = ("n_lines", "n_null_id", "n_invalid_id", "n_null_value", "n_nan", "n_nonpositive", "n_repeated")
    out = per_cell.groupBy("dataset").agg(
        *[F.sum(x).alias(x) for x in counts],
        F.count(c).alias("n_cells"),
        F.count(F.when(c.isNotNull() & F.col("__conflict"), 1)).alias("n_conflicts"),
        F.min(C.resolution(c)).alias("min_res"),
        F.max(C.resolution(c)).alias("max_res"),
    )
    return out.select(
        "dataset",
        *[F.col(x).cast("long").alias(x) for x in (*counts, "n_cells", "n_conflicts")],
        F.col("min_res").cast("int"),
        F.col("max_res").cast("int"),
    )


def level_profile(layer: DataFrame) -> DataFrame:
    """Per level and value column: rows, distinct cells, filled values, repeated cells, value range.

    One aggregation by ``(res, h3index)`` collapses repeats, a second by ``res``
    sums up; ``stack`` then turns the per-column accumulators into rows.
    """
    cols = value_columns(layer)
    per_cell_aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        ok = v.isNotNull() & ~F.isnan(v)
        per_cell_aggs += [
            F.count(F.col(c)).alias(f"f{i}"),
            F.min(F.when(ok, v)).alias(f"lo{i}"),
            F.max(F.when(ok, v)).alias(f"hi{i}"),
        ]
    per_cell = layer.groupBy("res", "h3index").agg(*per_cell_aggs)
    level_aggs = [
        F.sum("__rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_cells"),
        F.sum((F.col("__rows") > 1).cast("long")).alias("n_repeated_cells"),
    ]
    for i in range(len(cols)):
        level_aggs += [F.sum(f"f{i}").alias(f"f{i}"), F.min(f"lo{i}").alias(f"lo{i}"), F.max(f"hi{i}").alias(f"hi{i}")]
    per_level = per_cell.groupBy("res").agg(*level_aggs)
    parts = ", ".join(f"'{c}', f{i}, lo{i}, hi{i}" for i, c in enumerate(cols))
    return per_level.selectExpr(
        "res", "n_rows", "n_cells", "n_repeated_cells",
        f"stack({len(cols)}, {parts}) as (column_name, n_filled, min_value, max_value)",
    ).select(
        F.col("res").cast("int"),
        "column_name",
        F.col("n_rows").cast("long"),
        F.col("n_cells").cast("long"),
        F.col("n_filled").cast("long"),
        F.col("n_repeated_cells").cast("long"),
        F.col("min_value").cast("double"),
        F.col("max_value").cast("double"),
    )


CELL_TABLE = "h3index long, value double, source string, res int"


def merge_cells(cells: DataFrame, path: str, source: str) -> None:
    """Upsert clean ``(h3index, res, value)`` cells into the stored table at ``path``, marked with ``source``.

    The cells are one more change of the table, partitioned by level: stored
    cells are never rewritten, and :func:`read_cell_table` lets the last change
    win.  Applying the same cells twice gives the same table.
    """
    rows = cells.select("h3index", "res", F.col("value").cast("double").alias("value"), F.lit(source).alias("source"))
    spread = rows.repartitionByRange("res", "h3index").sortWithinPartitions("res", "h3index")
    changes.write_change(spread, path, partition_by=("res",))


def read_cell_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored table's newest cells: ``(h3index, res, value, source)``."""
    return changes.newest_rows(spark, path, CELL_TABLE, ["h3index", "res"]).select("h3index", "res", "value", "source")
