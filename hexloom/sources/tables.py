"""Stored layouts of cell and layer tables, for fast level and tile reads.

* By level: ``partitionBy("res")`` so a query of one level reads one folder.
* By tile: rows keyed by their tile (ancestor a fixed number of levels up),
  range-partitioned and sorted by ``(res, tile, h3index)`` within each level,
  so Parquet row-group statistics on ``tile`` let a tile query skip almost
  every file of its level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.functions import cells as C


def write_by_resolution(df: DataFrame, path: str) -> None:
    """Store a table partitioned by ``res``, replacing what was there."""
    df.repartitionByRange("res", "h3index").write.mode("overwrite").partitionBy("res").parquet(path)


def read_level(spark: SparkSession, path: str, res: int) -> DataFrame:
    """One level of a table stored by level; only that partition is listed and read."""
    return spark.read.parquet(path).filter(F.col("res") == res)


def with_tile_key(df: DataFrame, step: int = 5, top: int | None = None, bottom: int | None = None) -> DataFrame:
    """Add ``tile``: the ancestor ``step`` levels up for rows with ``top <= res <= bottom``, else null."""
    res = F.col("res")
    in_range = F.lit(True)
    if top is not None:
        in_range = in_range & (res >= top)
    if bottom is not None:
        in_range = in_range & (res <= bottom)
    return df.withColumn("tile", F.when(in_range, C.parent(F.col("h3index"), res - step)))


def write_by_tile(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Store a table with a ``tile`` column partitioned by level and sorted by tile within it."""
    ordered = (
        df.repartitionByRange(partitions, "res", "tile", "h3index")
        if partitions
        else df.repartitionByRange("res", "tile", "h3index")
    )
    ordered.sortWithinPartitions("res", "tile", "h3index").write.mode("overwrite").partitionBy("res").parquet(path)


def read_tile(spark: SparkSession, path: str, tile_id: int, step: int = 5) -> DataFrame:
    """Rows of one tile from a table stored by tile: a partition filter plus a pushed ``tile`` filter."""
    res = ((tile_id >> 52) & 15) + step
    return spark.read.parquet(path).filter((F.col("res") == res) & (F.col("tile") == F.lit(tile_id)))


def load_cell_file(lines: DataFrame, path: str, quarantine_path: str, step: int = 5) -> None:
    """Load one cell file into a layer table stored by level and tile.

    Lines with a null or invalid id go to ``quarantine_path`` with their
    original text; every other line becomes one row ``(h3index, value, res)``
    with its value as read.  The table's previous contents are replaced.
    """
    parsed = C.with_cell(lines, "h3index", "__cell")
    bad = parsed.filter(F.col("__cell").isNull()).drop("__cell")
    bad.write.mode("overwrite").parquet(quarantine_path)
    good = parsed.filter(F.col("__cell").isNotNull()).select(
        F.col("__cell").alias("h3index"), F.col("value").cast("double").alias("value"), C.resolution(F.col("__cell")).alias("res")
    )
    write_by_tile(with_tile_key(good, step), path)
