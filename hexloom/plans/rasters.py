"""Jobs over rasters: windows, pixels, masks, profiles, block checks and conversion to cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.functions import cells as C
from hexloom.operators import catalog as cat
from hexloom.operators import compact as cp
from hexloom.operators import mosaics, overviews
from hexloom.operators import raster as rs
from hexloom.operators import rollup as ru
from hexloom.operators.clean import positive_value
from hexloom.plans.io import read_table
from hexloom.session import checkpointed, work_dir
from hexloom.sources import geotiff, versions
from hexloom.sources import tables as tbl

RASTER_CELLS = "h3index long, value double, raster_id string, res int"
SERVED_CELLS = "h3index long, value double, tile long, h3_table_name string, res int"


def _headers(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "raster_headers")


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "raster_blocks")


def raster_windows(spark: SparkSession, path: str, splits: int = 4) -> DataFrame:
    """Each raster cut into ``splits x splits`` windows with their transforms."""
    return rs.windows(_headers(spark, path), splits)


def raster_nodata_mask(spark: SparkSession, path: str, override: float | None = None) -> DataFrame:
    """Band-1 pixels without nodata pixels."""
    px = rs.pixels(rs.band_blocks(_blocks(spark, path)))
    return rs.mask_nodata(px, _headers(spark, path), override)


def raster_summary(spark: SparkSession, path: str) -> DataFrame:
    """Band-1 pixel profile of every raster."""
    px = rs.pixels(rs.band_blocks(_blocks(spark, path)))
    return rs.summary(px, _headers(spark, path))


def raster_block_validation(spark: SparkSession, path: str) -> DataFrame:
    """Faulty blocks and their problems; blocks with a problem other than a repeat are quarantined."""
    blocks = _blocks(spark, path)
    bad = rs.block_problems(blocks, _headers(spark, path))
    serious = bad.filter(F.exists("problems", lambda p: p != "repeated"))
    blocks.join(serious.select(*rs.BLOCK_KEY), rs.BLOCK_KEY, "left_semi").write.mode("overwrite").parquet(
        work_dir(spark, "block-quarantine")
    )
    return bad


def _band1(spark: SparkSession, path: str) -> DataFrame:
    return rs.band_blocks(_blocks(spark, path))


def raster_resolution(spark: SparkSession, path: str) -> DataFrame:
    """Each raster's level: cell area nearest the pixel area at the raster centre."""
    return rs.raster_levels(_headers(spark, path))


def raster_to_cells(spark: SparkSession, path: str, res: int = 8) -> DataFrame:
    """Cells at ``res`` sampled from every raster's band 1 at their centres."""
    return rs.sample_to_cells(_band1(spark, path), _headers(spark, path), res)


def _levelled(headers: DataFrame) -> DataFrame:
    """Headers with each raster's own cell level as ``res``.

    They are stored, as Spark then knows how small they are and joins them to blocks and cells without moving those.
    """
    return checkpointed(headers.join(rs.raster_levels(headers).select("raster_id", "res"), "raster_id"))


def _base_cells(blocks: DataFrame, headers: DataFrame, windows: DataFrame | None = None) -> DataFrame:
    """Clean cells of band-1 ``blocks`` at the level in ``headers`` (optionally only those of ``windows``)."""
    cells = rs.sample_to_cells(blocks, headers, None, windows)
    return cells.filter(positive_value()).withColumn("res", C.resolution(F.col("h3index")))


def _store(cells: DataFrame, out: str, rasters: DataFrame) -> DataFrame:
    """Store the cells of ``rasters`` by raster and level in place of all that was stored of them. Returns the table."""
    spread = cells.select("h3index", "value", "raster_id", "res").repartitionByRange("raster_id", "res", "h3index")
    versions.replace(spread, out, ["raster_id"], rasters, ["res"])
    return versions.read(cells.sparkSession, out, RASTER_CELLS).select("raster_id", "h3index", "res", "value")


def raster_ingest(
    spark: SparkSession, path: str, last_res: int | None = None, agg: str = "mean", out: str | None = None
) -> DataFrame:
    """Rasters to cleaned cells at their own levels plus overviews, stored at ``out`` by raster and level."""
    headers = _headers(spark, path)
    base = checkpointed(_base_cells(_band1(spark, path), _levelled(headers)))
    return _store(ru.pyramid(base, last_res, agg, keys=("raster_id",)), out or work_dir(spark, "raster-cells"), headers)


def ingest_files(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    nodata: float | None = None,
    last_res: int | None = 0,
    agg: str = "mean",
) -> DataFrame:
    """GeoTIFF files of ``folder`` to map-ready cells: ``(raster_id, kind, h3index, res, value)``.

    ``nodata`` (0 and NaN included) replaces every file's own.  The cells at each
    raster's level and their overviews are stored at ``<out>/cells``, a compact
    copy of the former at ``<out>/compact``; ``kind`` tells ``base``, ``overview``
    and ``compact`` rows apart.
    """
    out = out or work_dir(spark, "raster-files")
    headers = _levelled(checkpointed(geotiff.read_headers(spark, folder)))
    if nodata is not None:
        headers = headers.withColumn("nodata", F.lit(float(nodata)))
    base = checkpointed(_base_cells(geotiff.read_blocks(headers), headers))
    cells = _store(ru.pyramid(base, last_res, agg, keys=("raster_id",)), f"{out}/cells", headers)
    compact = _store(cp.compact(base, keys=("raster_id",)), f"{out}/compact", headers)
    own = headers.select("raster_id", F.col("res").alias("own_res"))
    kind = F.when(F.col("res") == F.col("own_res"), "base").otherwise("overview")
    both = cells.join(own, "raster_id").withColumn("kind", kind).drop("own_res").unionByName(
        compact.withColumn("kind", F.lit("compact"))
    )
    return both.select("raster_id", "kind", "h3index", "res", "value")


def raster_mosaic(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """All rasters merged into one seamless layer with overviews, stored at ``out`` by level."""
    base = checkpointed(_base_cells(_band1(spark, path), _levelled(_headers(spark, path))))
    merged = overviews.mosaic(base.select("h3index", "value"), out or work_dir(spark, "mosaic"))
    return merged.select("h3index", "res", "value", "source")


def raster_ingest_windowed(
    spark: SparkSession,
    path: str,
    splits: int = 2,
    last_res: int | None = None,
    agg: str = "mean",
    work: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """The raster ingest window by window with stored windows and levels; resumable.

    Each window's cells are those whose centre pixel lies in the window, so no
    cell is produced twice and the result does not depend on ``splits``.
    Passing the ``work`` folder of a stopped run resumes it: finished windows
    and levels are skipped.
    """
    raw = _headers(spark, path)
    wins = rs.windows(raw, splits)
    stage = work or work_dir(spark, "raster-windows")
    # Levels and de-duplicated band-1 blocks are stored once; each window then
    # reads only the blocks that overlap it.
    headers = _levelled(raw)
    blocks = checkpointed(_band1(spark, path))
    grid = max(int(splits), 1)
    for i in range(grid):
        for j in range(grid):
            target = f"{stage}/_win_{i}_{j}"
            if ru._exists(spark, f"{target}/_SUCCESS"):
                continue
            w = wins.filter((F.col("i") == i) & (F.col("j") == j))
            _base_cells(blocks, headers, w).write.mode("overwrite").parquet(target)
    base = spark.read.parquet(*[f"{stage}/_win_{i}_{j}" for i in range(grid) for j in range(grid)])
    cells = ru.pyramid_materialized(spark, base, last_res, agg, f"{stage}/levels", keys=("raster_id",))
    return _store(cells, out or work_dir(spark, "raster-cells"), raw)


def raster_publish(
    spark: SparkSession,
    path: str,
    last_res: int | None = None,
    agg: str = "mean",
    out: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Each raster ingested, stored as a served table laid out by level and tile, and catalogued.

    Served tables lie at ``out``, one folder per raster that :func:`served_table`
    reads, and replace earlier ones of the same raster; one without cells has
    neither table nor entry.  The catalog stored at ``catalog`` starts from ``layer_meta``.
    """
    headers = _headers(spark, path)
    out, catalog = out or work_dir(spark, "served"), catalog or work_dir(spark, "catalog")
    base = checkpointed(_base_cells(_band1(spark, path), _levelled(headers)))
    cells = ru.pyramid(base, last_res, agg, keys=("raster_id",))
    table = F.regexp_replace("raster_id", "-", "_").alias("h3_table_name")
    served = tbl.with_tile_key(cells.select("h3index", "value", table, "res"), 5)
    order = ["h3_table_name", "res", "tile", "h3index"]
    tables = headers.select(table).distinct()
    versions.replace(served.repartitionByRange(*order).sortWithinPartitions(*order), out, ["h3_table_name"], tables, ["res"])
    names = headers.select(table, F.regexp_extract(F.col("path"), r"([^/\\]+?)(\.[^./\\]*)?$", 1).alias("name"))
    stored = versions.read(spark, out, SERVED_CELLS).join(names, "h3_table_name", "left_semi")
    entries = stored.groupBy("h3_table_name").agg(
        F.min("res").alias("min_res"), F.max("res").alias("max_res"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )
    none = F.lit(None).cast("string")
    fresh = checkpointed(
        entries.join(names, "h3_table_name").select(
            "h3_table_name", F.lit("value").alias("column_name"), "min_res", "max_res", "min_value", "max_value", "name",
            none.alias("description"), none.alias("unit"),
        )
    )
    meta = cat.stored_catalog(spark, catalog, read_table(spark, path, "layer_meta"))
    kept = meta.join(tables.withColumn("column_name", F.lit("value")), ["h3_table_name", "column_name"], "left_anti")
    cat.store_catalog(kept.select(*cat.CATALOG_FIELDS).unionByName(fresh.select(*cat.CATALOG_FIELDS)), catalog)
    return fresh


def served_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The served table ``(h3index, value, tile, res)`` of one raster published at ``out``, read from its own folder."""
    current = versions.entries(spark, out)
    run = None if current is None else current.where(F.col("h3_table_name") == name).first()
    if run is None:
        raise ValueError(f"no table {name} at {out}")
    return spark.read.parquet(f"{out}/run={run['run']}/h3_table_name={name}")


def mosaic_update(
    spark: SparkSession,
    path: str,
    arriving: list[str] | None = None,
    withdrawn: list[str] | None = None,
    out: str | None = None,
) -> DataFrame:
    """The mosaic at ``out`` after some rasters arrive and others are withdrawn: all cells that differ.

    By default the first raster arrives and the last one is withdrawn.  Where
    ``out`` has no mosaic yet, one of all rasters but the arriving is built first.
    """
    headers, out = _headers(spark, path), out or work_dir(spark, "mosaic")
    ends = headers.agg(F.min("raster_id"), F.max("raster_id"), F.count_distinct("raster_id")).first()
    arriving = ([ends[0]] if ends[2] > 1 else []) if arriving is None else arriving
    withdrawn = ([ends[1]] if ends[2] > 1 else []) if withdrawn is None else withdrawn
    is_new = F.col("raster_id").isin(arriving)
    if not mosaics.is_stored(spark, out):
        old = headers.where(~is_new)
        mosaics.update(_base_cells(_band1(spark, path), _levelled(old)), old, out)
    new = headers.where(is_new)
    gone = spark.createDataFrame([(r,) for r in withdrawn], "raster_id string")
    return mosaics.update(_base_cells(_band1(spark, path), _levelled(new)), new.select("raster_id").union(gone), out)


def raster_to_pyramid(spark: SparkSession, path: str, splits: int = 2) -> DataFrame:
    """The whole raster ingest with mean overviews down to level 0, window by window."""
    return raster_ingest_windowed(spark, path, splits, last_res=0, agg="mean")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.

_BAND1_PIXELS = """
px AS (SELECT raster_id, (row_off + (k - 1) // block_width)::INTEGER AS row,
              (col_off + (k - 1) % block_width)::INTEGER AS col, "values"[k] AS value
       FROM (SELECT DISTINCT ON (raster_id, band, col_off, row_off) * FROM raster_blocks WHERE band = 1),
            LATERAL (SELECT unnest(range(1, len("values") + 1)) AS k))
"""

RASTER_WINDOWS_4_SQL = """
WITH g AS (SELECT raster_id, height, width, transform, ceil(height / 4)::INTEGER AS hs, ceil(width / 4)::INTEGER AS ws,
                  i, j FROM raster_headers, range(4) a(i), range(4) b(j)),
w AS (SELECT *, (i * ws)::INTEGER AS col_off, (j * hs)::INTEGER AS row_off FROM g)
SELECT raster_id, i::INTEGER AS i, j::INTEGER AS j, col_off, row_off,
       least(ws, width - col_off)::INTEGER AS win_width, least(hs, height - row_off)::INTEGER AS win_height,
       {'a': transform.a, 'b': transform.b, 'c': transform.c + transform.a * col_off + transform.b * row_off,
        'd': transform.d, 'e': transform.e, 'f': transform.f + transform.d * col_off + transform.e * row_off} AS transform
FROM w WHERE col_off < width AND row_off < height
"""

UNMASKED_PIXELS_SQL = f"""
WITH {_BAND1_PIXELS}
SELECT px.raster_id, row, col, value FROM px JOIN raster_headers h ON px.raster_id = h.raster_id
WHERE NOT coalesce(CASE WHEN isnan(h.nodata) THEN isnan(value) ELSE value = h.nodata END, false)
"""

BAND1_PIXELS_SQL = f"WITH {_BAND1_PIXELS} SELECT raster_id, row, col, value FROM px"

RASTER_PROFILE_SQL = f"""
WITH {_BAND1_PIXELS},
k AS (SELECT px.raster_id, value,
             coalesce(CASE WHEN isnan(h.nodata) THEN isnan(value) ELSE value = h.nodata END, false) AS nd
      FROM px JOIN raster_headers h ON px.raster_id = h.raster_id),
a AS (SELECT raster_id, count(*) AS n_pixels, count(*) FILTER (WHERE nd) AS n_nodata,
             count(*) FILTER (WHERE isnan(value) AND NOT nd) AS n_nan,
             count(*) FILTER (WHERE NOT nd AND NOT isnan(value)) AS n_valid,
             min(value) FILTER (WHERE NOT nd AND NOT isnan(value)) AS min_value,
             max(value) FILTER (WHERE NOT nd AND NOT isnan(value)) AS max_value,
             avg(value) FILTER (WHERE NOT nd AND NOT isnan(value)) AS mean_value
      FROM k GROUP BY raster_id)
SELECT h.raster_id, coalesce(n_pixels, 0) AS n_pixels, coalesce(n_nodata, 0) AS n_nodata, coalesce(n_nan, 0) AS n_nan,
       coalesce(n_valid, 0) AS n_valid, min_value, max_value, mean_value,
       coalesce(n_pixels, 0) / (h.height::DOUBLE * h.width) AS coverage
FROM raster_headers h LEFT JOIN a ON h.raster_id = a.raster_id
"""

FAULTY_BLOCKS_SQL = """
WITH b AS (SELECT rb.*, h.height, h.width, h.band_count, h.raster_id IS NOT NULL AS known
           FROM raster_blocks rb LEFT JOIN raster_headers h ON rb.raster_id = h.raster_id),
g AS (SELECT b.raster_id, b.band, b.col_off, b.row_off, count(*) AS n,
             count(DISTINCT (b.block_width, b.block_height, b."values")) AS nd,
             bool_or(NOT known) AS unknown_raster,
             bool_or(known AND (band < 1 OR band > band_count)) AS bad_band,
             bool_or(col_off < 0 OR row_off < 0 OR (known AND (col_off + block_width > width OR row_off + block_height > height))) AS oob,
             bool_or(len("values") <> block_width * block_height) AS bad_length
      FROM b GROUP BY 1, 2, 3, 4),
p AS (SELECT raster_id, band, col_off, row_off, list_sort(list_filter([
        CASE WHEN unknown_raster THEN 'unknown_raster' END, CASE WHEN bad_band THEN 'bad_band' END,
        CASE WHEN oob THEN 'out_of_bounds' END, CASE WHEN bad_length THEN 'bad_length' END,
        CASE WHEN n > 1 THEN 'repeated' END, CASE WHEN nd > 1 THEN 'conflict' END], lambda x: x IS NOT NULL)) AS problems
      FROM g)
SELECT * FROM p WHERE len(problems) > 0
"""
