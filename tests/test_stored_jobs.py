"""Jobs that store tables: a second run replaces the first, a stopped run loses nothing and resumes."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexloom.functions import h3core as H
from hexloom.operators import rollup as ru
from hexloom.plans import rasters, serving
from tests.test_io import write_tiff

CLEAN = "dataset string, h3index long, res int, value double"
PARENT = 0x85283473FFFFFFF


def _kids(cell):
    return H.children_of(np.array([cell])).tolist()


def test_a_stopped_pyramid_resumes_and_a_new_run_replaces_it(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "levels")
    cells = spark.createDataFrame([("d", c, 6, 2.0) for c in _kids(PARENT)], CLEAN)
    real, built = ru.rollup, []

    def stops_at_level_3(df, r, *rest):
        if r == 3:
            raise RuntimeError("stopped")
        return real(df, r, *rest)

    def counted(df, r, *rest):
        built.append(r)
        return real(df, r, *rest)

    monkeypatch.setattr(ru, "rollup", stops_at_level_3)
    with pytest.raises(RuntimeError):
        ru.pyramid_materialized(spark, cells, 2, "mean", out)
    monkeypatch.setattr(ru, "rollup", counted)
    assert ru.pyramid_materialized(spark, cells, 2, "mean", out).count() == 7 + 4
    assert built == [3, 2]
    again = ru.pyramid_materialized(spark, cells.withColumn("value", F.lit(5.0)), 4, "mean", out)
    assert sorted({(r.res, r.value) for r in again.collect()}) == [(4, 5.0), (5, 5.0), (6, 5.0)]


def test_an_export_replaces_the_column_and_keeps_others(spark, small, tmp_path):
    out = str(tmp_path / "tiles")
    serving.tile_export(spark, small, "built_up", out)
    first = serving.tile_export(spark, small, "population", out).count()
    assert serving.tile_export(spark, small, "population", out).count() == first
    assert sorted(os.listdir(out)) == ["built_up", "population"]


def test_raster_files_give_the_cells_of_the_same_raster_as_blocks(spark, tmp_path, monkeypatch):
    # a made-up raster of two flat halves with a strip of zeros, once as classic TIFF and once as BigTIFF
    arr = np.full((40, 40), 3.0, "f4")
    arr[:, 20:], arr[:5] = 4.0, 0.0
    t = (0.01, 0.0, -120.0, 0.0, -0.01, 38.0)
    folder, out = tmp_path / "files", str(tmp_path / "out")
    folder.mkdir()
    write_tiff(f"{folder}/0012.tif", arr, True, True, -1.0, t)
    write_tiff(f"{folder}/big.tif", arr, False, False, -1.0, t, big=True)
    headers = spark.createDataFrame(
        [("0012", 40, 40, dict(zip("abcdef", t)), -1.0)],
        "raster_id string, height int, width int, transform struct<a:double,b:double,c:double,d:double,e:double,f:double>, nodata double",
    )
    blocks = spark.createDataFrame(
        [("0012", 1, 0, 0, 40, 40, arr.astype(float).ravel().tolist())],
        "raster_id string, band int, col_off int, row_off int, block_width int, block_height int, values array<double>",
    )
    monkeypatch.setattr(rasters, "_headers", lambda *_: headers)
    monkeypatch.setattr(rasters, "_blocks", lambda *_: blocks)
    want = {(r.h3index, round(r.value, 9)) for r in rasters.raster_ingest(spark, "", last_res=0).collect()}
    got = rasters.ingest_files(spark, str(folder), out).collect()
    for name in ("0012", "big"):
        assert {(r.h3index, round(r.value, 9)) for r in got if r.raster_id == name and r.kind != "compact"} == want
    compact = [r for r in got if r.raster_id == "big" and r.kind == "compact"]
    base = {r.h3index: r.value for r in got if r.raster_id == "big" and r.kind == "base"}
    assert len(compact) < len(base)
    expanded = {}
    for r in compact:
        cells = [r.h3index]
        while (cells[0] >> 52) & 15 < (next(iter(base)) >> 52) & 15:
            cells = H.children_of(np.array(cells)).tolist()
        expanded |= dict.fromkeys(cells, r.value)
    assert expanded == base
    # another nodata value removes one half, and the second run replaces the first
    fewer = rasters.ingest_files(spark, str(folder), out, nodata=4.0, last_res=None)
    assert {r.value for r in fewer.collect()} == {3.0}
