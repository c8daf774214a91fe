"""Rasters as tables: headers, decoded blocks and pixels.

A raster is a header row ``(raster_id, height, width, transform, nodata, ...)``
and blocks ``(raster_id, band, col_off, row_off, block_width, block_height,
values)`` holding row-major pixels.  Blocks are the unit of parallelism: one
block is one row, so a raster that holds a large share of all blocks is spread
over many tasks like any other.  Blocks delivered twice are exact copies and
are dropped by their identity ``(raster_id, band, col_off, row_off)``.
"""

from __future__ import annotations

import math

import numpy as _np
import pandas as _pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as _T

BLOCK_KEY = ["raster_id", "band", "col_off", "row_off"]


PIXELS_PER_TASK = 2_000_000
"""Pixels that one task gets at most, about: 16 MB, which its Python worker may receive in one piece."""


def tasks_for(pixels: float | None, spark: SparkSession) -> int:
    """Number of tasks over which so many pixels are spread, ``spark.sql.shuffle.partitions`` at least."""
    least = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return max(least, math.ceil((pixels or 0) / PIXELS_PER_TASK))


def _pixel_count(blocks: DataFrame) -> int | None:
    return blocks.agg(F.sum(F.col("block_width").cast("long") * F.col("block_height"))).first()[0]


def band_blocks(blocks: DataFrame, band: int = 1, partitions: int | None = None) -> DataFrame:
    """Blocks of one band, each identity once, hash-spread over ``partitions`` tasks.

    Blocks are few bytes compared with the work each one starts (every pixel
    or cell of the block), so the partition count is fixed explicitly (by
    default it follows the number of pixels) rather than left to adaptive
    coalescing, which sizes partitions by bytes and would pack all blocks into
    a handful of tasks.  The de-duplication reuses this partitioning.
    """
    own = blocks.filter(F.col("band") == band)
    n = partitions or tasks_for(_pixel_count(own), blocks.sparkSession)
    return own.repartition(n, *BLOCK_KEY).dropDuplicates(BLOCK_KEY)


def pixels(blocks: DataFrame) -> DataFrame:
    """Explode blocks into ``(raster_id, row, col, value)`` pixels (narrow, no shuffle)."""
    e = blocks.select(
        "raster_id", "col_off", "row_off", "block_width", F.posexplode("values").alias("__k", "value")
    )
    return e.select(
        "raster_id",
        (F.col("row_off") + F.floor(F.col("__k") / F.col("block_width"))).cast("int").alias("row"),
        (F.col("col_off") + F.col("__k") % F.col("block_width")).cast("int").alias("col"),
        "value",
    )


def is_nodata(value, nodata):
    """True when a pixel equals the nodata value, NaN matching NaN; false for null nodata."""
    return F.coalesce(
        F.when(F.isnan(nodata), F.isnan(value)).otherwise(value == nodata), F.lit(False)
    )


def windows(headers: DataFrame, splits: int) -> DataFrame:
    """Cut each raster into ``splits x splits`` windows with shifted transforms.

    Windows are ``ceil(h/s)`` rows by ``ceil(w/s)`` columns, clipped at the
    right and bottom edges; windows starting outside the raster are dropped.
    """
    s = max(int(splits), 1)
    hs = F.ceil(F.col("height") / s).cast("int")
    ws = F.ceil(F.col("width") / s).cast("int")
    grid = headers.select(
        "raster_id",
        "height",
        "width",
        "transform",
        hs.alias("__hs"),
        ws.alias("__ws"),
        F.explode(F.sequence(F.lit(0), F.lit(s - 1))).alias("i"),
    ).withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(s - 1))))
    grid = grid.withColumn("col_off", (F.col("i") * F.col("__ws")).cast("int")).withColumn(
        "row_off", (F.col("j") * F.col("__hs")).cast("int")
    )
    grid = grid.filter((F.col("col_off") < F.col("width")) & (F.col("row_off") < F.col("height")))
    t = F.col("transform")
    shifted = F.struct(
        t["a"].alias("a"),
        t["b"].alias("b"),
        (t["c"] + t["a"] * F.col("col_off") + t["b"] * F.col("row_off")).alias("c"),
        t["d"].alias("d"),
        t["e"].alias("e"),
        (t["f"] + t["d"] * F.col("col_off") + t["e"] * F.col("row_off")).alias("f"),
    )
    return grid.select(
        "raster_id",
        F.col("i").cast("int"),
        F.col("j").cast("int"),
        "col_off",
        "row_off",
        F.least(F.col("__ws"), F.col("width") - F.col("col_off")).cast("int").alias("win_width"),
        F.least(F.col("__hs"), F.col("height") - F.col("row_off")).cast("int").alias("win_height"),
        shifted.alias("transform"),
    )


def mask_nodata(px: DataFrame, headers: DataFrame, override: float | None = None) -> DataFrame:
    """Drop nodata pixels; ``override`` (NaN and 0 allowed) replaces the header's nodata.

    The header table has one row per raster file; the join is on the raster id
    and adaptive execution broadcasts it once measured.
    """
    nd = F.lit(override).cast("double") if override is not None else F.col("nodata")
    j = px.join(headers.select("raster_id", "nodata"), "raster_id")
    return j.filter(~is_nodata(F.col("value"), nd)).select("raster_id", "row", "col", "value")


def summary(px: DataFrame, headers: DataFrame) -> DataFrame:
    """Per raster header: pixel counts by kind, valid value range and mean, block coverage."""
    j = px.join(headers.select("raster_id", "nodata"), "raster_id")
    nd = is_nodata(F.col("value"), F.col("nodata"))
    nan = F.isnan(F.col("value")) & ~nd
    valid = ~nd & ~F.isnan(F.col("value"))
    agg = j.groupBy("raster_id").agg(
        F.count(F.lit(1)).alias("n_pixels"),
        F.count(F.when(nd, 1)).alias("n_nodata"),
        F.count(F.when(nan, 1)).alias("n_nan"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.min(F.when(valid, F.col("value"))).alias("min_value"),
        F.max(F.when(valid, F.col("value"))).alias("max_value"),
        F.avg(F.when(valid, F.col("value"))).alias("mean_value"),
    )
    out = headers.select("raster_id", "height", "width").join(agg, "raster_id", "left")
    return out.select(
        "raster_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_pixels", "n_nodata", "n_nan", "n_valid")],
        "min_value",
        "max_value",
        "mean_value",
        (F.coalesce(F.col("n_pixels"), F.lit(0)) / (F.col("height").cast("double") * F.col("width"))).alias("coverage"),
    )


def block_problems(blocks: DataFrame, headers: DataFrame) -> DataFrame:
    """Blocks with problems: ``(raster_id, band, col_off, row_off, problems)``.

    Problems: ``unknown_raster``, ``bad_band``, ``out_of_bounds``,
    ``bad_length``, ``repeated`` and ``conflict``.  Row-level checks run before
    the one aggregation by block identity, which also counts the distinct
    whole rows of each identity to tell copies from conflicts.
    """
    h = headers.select("raster_id", "height", "width", "band_count", F.lit(True).alias("__known"))
    j = blocks.join(h, "raster_id", "left")
    row_hash = F.struct(*[F.col(c) for c in blocks.columns])
    checks = j.select(
        *BLOCK_KEY,
        row_hash.alias("__h"),
        F.col("__known").isNull().alias("unknown_raster"),
        (F.col("__known").isNotNull() & ((F.col("band") < 1) | (F.col("band") > F.col("band_count")))).alias("bad_band"),
        (
            (F.col("col_off") < 0)
            | (F.col("row_off") < 0)
            | (F.col("__known").isNotNull()
               & ((F.col("col_off") + F.col("block_width") > F.col("width"))
                  | (F.col("row_off") + F.col("block_height") > F.col("height"))))
        ).alias("out_of_bounds"),
        (F.size("values") != F.col("block_width") * F.col("block_height")).alias("bad_length"),
    )
    agg = checks.groupBy(*BLOCK_KEY).agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_distinct("__h").alias("__nd"),
        *[F.max(F.col(c).cast("int")).alias(c) for c in ("unknown_raster", "bad_band", "out_of_bounds", "bad_length")],
    )
    codes = F.array(
        F.when(F.col("unknown_raster") == 1, F.lit("unknown_raster")),
        F.when(F.col("bad_band") == 1, F.lit("bad_band")),
        F.when(F.col("out_of_bounds") == 1, F.lit("out_of_bounds")),
        F.when(F.col("bad_length") == 1, F.lit("bad_length")),
        F.when(F.col("__n") > 1, F.lit("repeated")),
        F.when(F.col("__nd") > 1, F.lit("conflict")),
    )
    out = agg.select(*BLOCK_KEY, F.array_sort(F.filter(codes, lambda x: x.isNotNull())).alias("problems"))
    return out.filter(F.size("problems") > 0)


# ---------------------------------------------------------------------------
# Rasters to cells

CELL_SCHEMA = _T.StructType(
    [
        _T.StructField("raster_id", _T.StringType()),
        _T.StructField("h3index", _T.LongType()),
        _T.StructField("value", _T.DoubleType()),
    ]
)


CELLS_PER_PIECE = 200_000


def _pieces(t, res: int, c0: int, c1: int, r0: int, r1: int):
    """Halve a pixel window until each part holds about ``CELLS_PER_PIECE`` cells at most, or is one pixel.

    Yields ``(c0, c1, r0, r1, west, south, east, north)``.
    """
    cols, rows = _np.array([c0, c1, c1, c0], float), _np.array([r0, r0, r1, r1], float)
    lng = t["a"] * cols + t["b"] * rows + t["c"]
    lat = t["d"] * cols + t["e"] * rows + t["f"]
    west, east, south, north = lng.min(), lng.max(), lat.min(), lat.max()
    share = (east - west) / 360.0 * abs(_np.sin(_np.radians(north)) - _np.sin(_np.radians(south))) / 2.0
    if share * (2 + 120 * 7.0**res) <= CELLS_PER_PIECE or (c1 - c0 == 1 and r1 - r0 == 1):
        yield c0, c1, r0, r1, west, south, east, north
    elif c1 - c0 >= r1 - r0:
        half = (c0 + c1) // 2
        yield from _pieces(t, res, c0, half, r0, r1)
        yield from _pieces(t, res, half, c1, r0, r1)
    else:
        half = (r0 + r1) // 2
        yield from _pieces(t, res, c0, c1, r0, half)
        yield from _pieces(t, res, c0, c1, half, r1)


def _block_cells(pdf_iter):
    """Per block: cells at the block's level whose centre pixel lies in the block (and window).

    Pixel ownership is the floor of the whole raster's inverse affine at the
    cell centre, so a cell belongs to exactly one block, and to one piece of
    it, whatever the cuts.  Each piece's cells leave the task before the next.
    """
    from hexloom.functions import h3core

    for pdf in pdf_iter:
        for row in pdf.itertuples(index=False):
            t = row.transform
            a, b, c, d, e, f = (float(t[k]) for k in ("a", "b", "c", "d", "e", "f"))
            c0, r0, bw, bh = int(row.col_off), int(row.row_off), int(row.block_width), int(row.block_height)
            lo_c, hi_c = max(c0, int(row.win_c0), 0), min(c0 + bw, int(row.win_c1), int(row.width))
            lo_r, hi_r = max(r0, int(row.win_r0), 0), min(r0 + bh, int(row.win_r1), int(row.height))
            if hi_c <= lo_c or hi_r <= lo_r:
                continue
            vals = _np.asarray(row.values, float)
            det = a * e - b * d
            for p0, p1, q0, q1, *box in _pieces(t, int(row.res), lo_c, hi_c, lo_r, hi_r):
                cells, cl, cn = h3core.box_centres(*box, int(row.res))
                if len(cells) == 0:
                    continue
                ci = _np.floor((e * (cn - c) - b * (cl - f)) / det).astype(_np.int64)
                ri = _np.floor((-d * (cn - c) + a * (cl - f)) / det).astype(_np.int64)
                idx = (ri - r0) * bw + (ci - c0)
                ok = (ci >= p0) & (ci < p1) & (ri >= q0) & (ri < q1) & (idx < len(vals))
                if ok.any():
                    yield _pd.DataFrame({"raster_id": row.raster_id, "h3index": cells[ok], "value": vals[idx[ok]]})


def sample_to_cells(blocks: DataFrame, headers: DataFrame, res=None, windows: DataFrame | None = None) -> DataFrame:
    """Cells of each raster at its level, valued by the pixel under their centre.

    ``blocks`` are band-1 blocks (each identity once).  ``res`` is one level
    for all rasters or ``None`` to use a ``res`` column of ``headers``.
    ``windows`` (``raster_id, col_off, row_off, win_width, win_height``)
    restricts the cells to pixels inside those windows.  Returns
    ``(raster_id, h3index, value)`` with nodata and absent pixels left out
    (NaN nodata matches NaN); other values stay as stored.
    """
    from hexloom.functions.geo import ship_package

    ship_package()
    h = headers.select(
        "raster_id", "height", "width", "transform", "nodata", (F.lit(res) if res is not None else F.col("res")).alias("res")
    )
    j = blocks.join(h, "raster_id")
    if windows is not None:
        w = windows.select(
            "raster_id",
            F.col("col_off").alias("win_c0"),
            F.col("row_off").alias("win_r0"),
            (F.col("col_off") + F.col("win_width")).alias("win_c1"),
            (F.col("row_off") + F.col("win_height")).alias("win_r1"),
        )
        j = j.join(w, "raster_id").filter(
            (F.col("win_c0") < F.col("col_off") + F.col("block_width"))
            & (F.col("win_c1") > F.col("col_off"))
            & (F.col("win_r0") < F.col("row_off") + F.col("block_height"))
            & (F.col("win_r1") > F.col("row_off"))
        )
        # Stored blocks are read in few large parts, of which a window needs some blocks only.
        j = j.repartition(tasks_for(_pixel_count(j), j.sparkSession), "raster_id", "col_off", "row_off")
    else:
        j = j.withColumns({"win_c0": F.lit(0), "win_r0": F.lit(0), "win_c1": F.col("width"), "win_r1": F.col("height")})
    j = j.select(
        "raster_id", "col_off", "row_off", "block_width", "block_height", "values",
        "height", "width", "transform", "res", "win_c0", "win_r0", "win_c1", "win_r1",
    )
    cells = j.mapInPandas(_block_cells, CELL_SCHEMA)
    # A NaN pixel leaves pandas as null.
    cells = cells.withColumn("value", F.coalesce("value", F.lit(float("nan"))))
    nd = h.select("raster_id", "nodata")
    return cells.join(nd, "raster_id").filter(~is_nodata(F.col("value"), F.col("nodata"))).select(
        "raster_id", "h3index", "value"
    )


def raster_levels(headers: DataFrame) -> DataFrame:
    """Each raster's level: the one whose cell at the raster centre best matches the centre pixel's area.

    Returns ``(raster_id, res, pixel_km2, cell_km2)``; exact ties go to the finer level.
    """
    from hexloom.functions import geo

    t = F.col("transform")
    cx = F.col("width") / 2.0
    cy = F.col("height") / 2.0
    lng = t["a"] * cx + t["b"] * cy + t["c"]
    lat = t["d"] * cx + t["e"] * cy + t["f"]
    px, py = F.floor(cx), F.floor(cy)

    def corner(dc, dr):
        col, row = px + dc, py + dr
        return (t["d"] * col + t["e"] * row + t["f"], t["a"] * col + t["b"] * row + t["c"])

    quad = [corner(0, 0), corner(1, 0), corner(1, 1), corner(0, 1)]
    lv = headers.withColumn("res", F.explode(F.sequence(F.lit(0), F.lit(15))))
    # Both areas in one step, as every further step would keep a Python worker of its own for each task.
    lv = lv.select(
        "raster_id",
        "res",
        geo.quad_area_km2(*[x for p in quad for x in p]).alias("pixel_km2"),
        geo.cell_area_km2_at(lat, lng, "res").alias("cell_km2"),
    )
    lv = lv.withColumn("__diff", F.abs(F.col("cell_km2") - F.col("pixel_km2")))
    best = lv.groupBy("raster_id").agg(
        F.min_by(F.struct("res", "cell_km2", "pixel_km2"), F.struct(F.col("__diff"), -F.col("res"))).alias("b")
    )
    return best.select("raster_id", F.col("b.res").cast("int").alias("res"), F.col("b.pixel_km2").alias("pixel_km2"),
                       F.col("b.cell_km2").alias("cell_km2"))
