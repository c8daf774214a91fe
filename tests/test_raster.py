"""Raster windows, pixels, masks and conversion to cells."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from hexloom.functions import h3core as H
from hexloom.operators import raster as rs

HEADER = "raster_id string, height int, width int, transform struct<a:double,b:double,c:double,d:double,e:double,f:double>, nodata double"
BLOCK = "raster_id string, band int, col_off int, row_off int, block_width int, block_height int, values array<double>"


def _headers(spark, rows):
    return spark.createDataFrame(rows, HEADER)


def test_windows_cover_the_raster(spark):
    t = {"a": 1.0, "b": 0.0, "c": 0.0, "d": 0.0, "e": -1.0, "f": 0.0}
    h = _headers(spark, [("big", 512, 512, t, None), ("odd", 10, 7, t, None), ("small", 5, 5, t, None)])
    w2 = rs.windows(h.filter(F.col("raster_id") == "big"), 2).collect()
    assert sorted((r.col_off, r.row_off, r.win_width, r.win_height) for r in w2) == [
        (0, 0, 256, 256), (0, 256, 256, 256), (256, 0, 256, 256), (256, 256, 256, 256)]
    w3 = rs.windows(h.filter(F.col("raster_id") == "odd"), 3).collect()
    assert sorted({r.row_off for r in w3}) == [0, 4, 8] and sorted({r.col_off for r in w3}) == [0, 3, 6]
    last = [r for r in w3 if r.row_off == 8 and r.col_off == 6][0]
    assert (last.win_height, last.win_width) == (2, 1)
    w4 = rs.windows(h.filter(F.col("raster_id") == "small"), 4).collect()
    assert len(w4) == 9
    shifted = [r for r in w3 if r.col_off == 3 and r.row_off == 4][0].transform
    assert shifted.c == 3.0 and shifted.f == -4.0


def test_nodata_mask_honours_zero_and_nan(spark):
    t = {"a": 1.0, "b": 0.0, "c": 0.0, "d": 0.0, "e": -1.0, "f": 0.0}
    h = _headers(spark, [("r", 1, 4, t, float("nan"))])
    b = spark.createDataFrame([("r", 1, 0, 0, 4, 1, [0.0, float("nan"), 2.0, 0.0])], BLOCK)
    px = rs.pixels(rs.band_blocks(b))
    by_header = sorted(r.col for r in rs.mask_nodata(px, h).collect())
    by_zero = sorted(r.col for r in rs.mask_nodata(px, h, 0.0).collect())
    assert by_header == [0, 2, 3] and by_zero == [1, 2]


def test_cells_take_the_pixel_under_their_centre(spark):
    # a made-up 40 x 60 raster of 0.05 degree pixels with values row * 100 + col, in two blocks
    t = {"a": 0.05, "b": 0.0, "c": 10.0, "d": 0.0, "e": -0.05, "f": 50.0}
    h = _headers(spark, [("r", 40, 60, t, -1.0)])
    vals = np.arange(40)[:, None] * 100.0 + np.arange(60)[None, :]
    vals[5, 5] = -1.0
    blocks = [("r", 1, 0, 0, 32, 40, vals[:, :32].ravel().tolist()), ("r", 1, 32, 0, 28, 40, vals[:, 32:].ravel().tolist()),
              ("r", 1, 32, 0, 28, 40, vals[:, 32:].ravel().tolist())]
    b = rs.band_blocks(spark.createDataFrame(blocks, BLOCK))
    got = {r.h3index: r.value for r in rs.sample_to_cells(b, h, 6).collect()}
    # brute force: every level-6 cell near the raster, assigned by its centre
    cand = H.sample_cover(9.0, 47.0, 14.0, 51.0, 6)
    la, ln = H.cell_to_latlng(cand)
    col = np.floor((ln - 10.0) / 0.05).astype(int)
    row = np.floor((la - 50.0) / -0.05).astype(int)
    inside = (col >= 0) & (col < 60) & (row >= 0) & (row < 40)
    want = {int(c): float(vals[r, k]) for c, r, k in zip(cand[inside], row[inside], col[inside]) if vals[r, k] != -1.0}
    assert got == want


def test_raster_level_matches_pixel_area(spark):
    t = {"a": 0.001, "b": 0.0, "c": 10.0, "d": 0.0, "e": -0.001, "f": 55.0}
    row = rs.raster_levels(_headers(spark, [("r", 64, 320, t, None)])).collect()[0]
    areas = []
    for r in range(16):
        c = H.latlng_to_cell([55.0 - 0.032], [10.16], r)
        areas.append(H.cell_area_km2(c)[0])
    best = min(range(16), key=lambda r: (abs(areas[r] - row.pixel_km2), -r))
    assert row.res == best
    assert abs(row.cell_km2 - areas[best]) <= 1e-6 * areas[best]


def test_raster_levels_take_one_python_step(spark, capsys):
    t = {"a": 0.001, "b": 0.0, "c": 10.0, "d": 0.0, "e": -0.001, "f": 55.0}
    rs.raster_levels(_headers(spark, [("r", 64, 320, t, None)])).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_windowed_ingest_does_not_depend_on_splits(spark, small):
    from hexloom.plans import rasters

    one = rasters.raster_ingest(spark, small)
    for splits in (1, 3):
        win = rasters.raster_ingest_windowed(spark, small, splits)
        assert win.count() == one.count()
        assert win.exceptAll(one).count() == 0


def test_windowed_ingest_resumes_from_its_work_folder(spark, small):
    import tempfile

    from hexloom.plans import rasters

    work = tempfile.mkdtemp(prefix="run-") + "/w"
    first = rasters.raster_ingest_windowed(spark, small, 2, last_res=3, work=work)
    again = rasters.raster_ingest_windowed(spark, small, 2, last_res=3, work=work)
    assert first.count() == again.count() and again.exceptAll(first).count() == 0


def test_cells_of_a_block_are_located_once(monkeypatch):
    located, locate = [], H.cell_to_latlng
    monkeypatch.setattr(H, "cell_to_latlng", lambda cells: located.append(len(cells)) or locate(cells))
    transform = dict(a=0.1, b=0.0, c=10.0, d=0.0, e=-0.1, f=50.0)
    block = dict(raster_id="r", col_off=0, row_off=0, block_width=10, block_height=10, values=[1.0] * 100, height=10, width=10,
                 transform=transform, res=8, win_c0=0, win_r0=0, win_c1=10, win_r1=10)
    found = pd.concat(rs._block_cells([pd.DataFrame([block])]))
    assert found["h3index"].is_unique and len(found) > 5000
    assert sum(located) < 2 * len(found)


def test_more_pixels_are_spread_over_more_tasks(spark, monkeypatch):
    # a made-up raster of 40 blocks with four pixels each; one task would get many blocks in one piece
    monkeypatch.setattr(rs, "PIXELS_PER_TASK", 8)
    t = {"a": 1.0, "b": 0.0, "c": 0.0, "d": 0.0, "e": -1.0, "f": 0.0}
    h = _headers(spark, [("r", 40, 4, t, None)]).withColumn("res", F.lit(2))
    b = spark.createDataFrame([("r", 1, 0, row, 4, 1, [1.0, 2.0, 3.0, 4.0]) for row in range(40)], BLOCK)
    spread = rs.band_blocks(b)
    assert spread.rdd.getNumPartitions() == 20 and spread.count() == 40
    whole = rs.sample_to_cells(b.coalesce(1), h, None, rs.windows(h, 1))
    assert whole.rdd.getNumPartitions() == 20
    assert sorted(whole.collect()) == sorted(rs.sample_to_cells(spread, h).collect())
