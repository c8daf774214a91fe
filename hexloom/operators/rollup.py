"""Roll-ups of cell values to coarser levels, and overview pyramids.

A roll-up groups cells by their ancestor at a target level.  A pyramid stacks
the base level with every coarser level down to a last level, each computed
from the level just below it: ``mean`` is then a mean of means and ``count``
counts children (at most 7).  ``sum`` and ``relative_area`` telescope, so a
cascaded level equals a direct roll-up of the base.

A pyramid moves its cells once for every five levels: brought together by their
ancestor five levels up, of which each has at most 16,807 cells below it, they
are aggregated level after level where they are.  The resumable variant stores
every level by itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.functions import cells as C

LEVELS_AT_ONCE = 5
AGGREGATIONS = ("sum", "mean", "count", "relative_area")


def _check_agg(agg: str) -> None:
    if agg not in AGGREGATIONS:
        raise ValueError(f"agg must be one of {AGGREGATIONS}, got {agg!r}")


def rollup(cells: DataFrame, res: int, agg: str, keys=("dataset",)) -> DataFrame:
    """Aggregate ``(keys, h3index, value)`` rows into their parents at ``res``.

    Cells coarser than ``res`` have no parent there and are ignored.  Returns
    ``(*keys, h3index, value)`` with ``value`` a double.
    """
    _check_agg(agg)
    keyed = cells.withColumn("__parent", C.parent("h3index", res)).filter(F.col("__parent").isNotNull())
    if agg == "relative_area":
        from hexloom.functions.geo import cell_area_km2

        weighted = keyed.withColumn("__w", cell_area_km2(F.col("h3index")) * F.col("value"))
        summed = weighted.groupBy(*keys, "__parent").agg(F.sum("__w").alias("__ws"))
        # Parent areas are computed once per parent, after the shuffle shrank the rows.
        out = summed.withColumn("value", F.col("__ws") / cell_area_km2(F.col("__parent")))
        return out.select(*keys, F.col("__parent").alias("h3index"), "value")
    measure = {
        "sum": F.sum("value"),
        "mean": F.avg("value"),
        "count": F.count(F.lit(1)),
    }[agg]
    out = keyed.groupBy(*keys, "__parent").agg(measure.cast("double").alias("value"))
    return out.select(*keys, F.col("__parent").alias("h3index"), "value")


def rollup_finest(clean: DataFrame, res: int, agg: str, keys=("dataset",)) -> DataFrame:
    """Roll each key's finest-level clean cells up to ``res``.

    Keys whose finest level is coarser than ``res`` give no rows.  All levels
    are rolled up in one pass and stored; the finest is then picked from those
    few rows, so the cells are read and cleaned once.
    """
    from hexloom.operators.clean import at_finest_level
    from hexloom.session import checkpointed

    levels = rollup(clean.withColumnRenamed("res", "from_res"), res, agg, (*keys, "from_res"))
    stored = checkpointed(levels.withColumnRenamed("from_res", "res"))
    return at_finest_level(stored, keys).select(*keys, "h3index", "value")


def pyramid(clean: DataFrame, last_res: int | None, agg: str = "mean", keys=("dataset",)) -> DataFrame:
    """Base cells at each key's finest level plus overview levels down to ``last_res``.

    ``clean`` holds ``(*keys, h3index, res, value)``.  Level ``r`` holds one row
    per parent of a level ``r + 1`` row, aggregated from those rows only.
    ``last_res=None`` adds no overviews; a ``last_res`` at or above a key's
    finest level adds nothing for that key.  Returns ``(*keys, h3index, res, value)``.

    Every five levels are built by one exchange (see :func:`next_levels`) and
    stored below the session's shared checkpoint folder, so a lost executor
    recomputes those only.
    """
    _check_agg(agg)
    from hexloom.operators.clean import at_finest_level
    from hexloom.session import checkpointed

    base = at_finest_level(clean, keys).select(*keys, "h3index", "res", "value")
    if last_res is None:
        return base
    built = base = checkpointed(base)
    finest = base.agg(F.max("res")).first()[0]
    bottoms = range(last_res, finest or 0, LEVELS_AT_ONCE)
    levels = [base]
    for bottom in reversed(bottoms):
        # What the step before has not aggregated yet: its last level, and the cells of coarser keys.
        start = base if not levels[1:] else built.where(F.col("res") == bottom + LEVELS_AT_ONCE).unionByName(
            base.where(F.col("res") <= bottom + LEVELS_AT_ONCE)
        )
        built = checkpointed(next_levels(start, bottom, agg, keys))
        levels.append(built)
    return reduce(DataFrame.unionByName, levels)


def next_levels(cells: DataFrame, bottom: int, agg: str, keys=("dataset",)) -> DataFrame:
    """All overviews of ``(*keys, h3index, res, value)`` cells from the level above them to ``bottom``.

    Cells lie at most five levels below ``bottom`` and, for each key, on one
    level.  They are moved once, by their ancestor at ``bottom``: grouping by an
    ancestor in between needs no further exchange.  Each group hands the
    overviews below it on as a list, of 2,801 at most.
    """
    _check_agg(agg)
    from hexloom.functions.geo import cell_area_km2

    by_area = agg == "relative_area"  # sums of value times area, divided by the overview's own area at the end
    value = F.col("value") * cell_area_km2(F.col("h3index")) if by_area else F.col("value").cast("double")
    merged = {"mean": F.avg("value"), "count": F.count(F.lit(1)).cast("double")}.get(agg, F.sum("value"))
    row = "array<struct<h3index:bigint,res:int,value:double>>"
    tree = cells.where(F.col("res") > bottom).select(
        *keys, C.parent("h3index", bottom).alias("root"), "h3index", F.col("res").cast("int").alias("res"),
        value.alias("value"), F.array().cast(row).alias("below"),
    ).repartition(*keys, "root")
    for r in range(bottom + LEVELS_AT_ONCE - 1, bottom - 1, -1):
        finer = F.max("res") > r  # otherwise the key's cells are met at a later level
        up = F.when(F.col("res") > r, C.parent("h3index", r)).otherwise(F.col("h3index"))
        tree = (
            tree.withColumn("h3index", up)
            .groupBy(*keys, "root", "h3index")
            .agg(
                F.when(finer, merged).otherwise(F.max("value")).alias("value"),
                F.when(finer, F.lit(r)).otherwise(F.max("res")).alias("res"),
                F.flatten(F.collect_list("below")).alias("below"),
                finer.alias("finer"),
            )
            .withColumn("below", F.when(F.col("finer"), F.array_append("below", F.struct("h3index", "res", "value"))).otherwise(F.col("below")))
            .drop("finer")
        )
    found = tree.select(*keys, F.inline("below"))
    return found.withColumn("value", F.col("value") / cell_area_km2(F.col("h3index"))) if by_area else found


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _stored_levels(spark: SparkSession, path: str) -> list[int]:
    """Levels present in a table partitioned by ``res``, from its folder listing (no data is read)."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("res=") and name[4:].isdigit():
            out.append(int(name[4:]))
    return out


def start_levels(like: DataFrame, out_path: str) -> None:
    """Begin a new table of levels: an empty one takes the place of an earlier run's."""
    like.limit(0).write.mode("overwrite").partitionBy("res").parquet(out_path)


def pyramid_materialized(
    spark: SparkSession,
    clean: DataFrame,
    last_res: int | None,
    agg: str,
    out_path: str,
    keys=("dataset",),
) -> DataFrame:
    """The pyramid with every level stored as partition ``res=r`` of ``out_path``.

    The clean cells are staged once, partitioned by level, in a hidden folder of
    ``out_path``.  Level ``r`` is then built from the staged base rows of level
    ``r`` and the stored level ``r + 1`` only, so memory holds one level at a
    time and each level's lineage starts at storage.  A level whose folder
    holds a completed write is not recomputed, so a stopped run resumes at the
    first missing level.  The staging folder is emptied at the end, which tells
    the next run to replace the table.  Returns the stored table read back.
    """
    _check_agg(agg)
    from hexloom.session import checkpointed

    stage = f"{out_path}/_base"
    cols = [*keys, "h3index", "value"]
    if not (_stored_levels(spark, stage) and _exists(spark, f"{stage}/_SUCCESS")):
        start_levels(clean.select(*cols, "res"), out_path)
        # Sampled ranges would part siblings differently in each run, and their means would differ in the last digit.
        siblings = C.parent(F.col("h3index"), F.greatest(F.col("res") - 1, F.lit(0)))
        clean.select(*cols, "res").repartition("res", siblings).write.mode("overwrite").partitionBy("res").parquet(stage)
    if not _stored_levels(spark, stage):
        return clean.select(*keys, "h3index", F.col("res").cast("int"), "value").limit(0)
    staged = spark.read.parquet(stage)
    finest = checkpointed(staged.groupBy(*keys).agg(F.max("res").alias("res")))  # one row per key
    lo, hi = finest.agg(F.min("res"), F.max("res")).first()
    bottom = lo if last_res is None else min(lo, last_res)
    for r in range(hi, bottom - 1, -1):
        if _exists(spark, f"{out_path}/res={r}/_SUCCESS"):
            continue
        here = staged.filter(F.col("res") == r).join(finest, [*keys, "res"]).select(*cols)
        if last_res is not None and last_res <= r < hi:
            prev = spark.read.parquet(f"{out_path}/res={r + 1}").select(*cols)
            here = here.unionByName(rollup(prev, r, agg, keys))
        here.write.mode("overwrite").parquet(f"{out_path}/res={r}")
    start_levels(clean.select(*cols, "res"), stage)
    return spark.read.parquet(out_path).select(*keys, "h3index", F.col("res").cast("int"), "value")
