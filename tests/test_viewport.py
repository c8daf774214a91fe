"""Tile level choice, buffering, splitting and covers of map views."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from hexloom.functions import geo
from hexloom.functions import h3core as H

VIEW_SCHEMA = "viewport_id long, zoom double, min_zoom double, max_zoom double, has_extent boolean"


def test_points_wrap_longitude_and_clamp_latitude(spark):
    from hexloom.functions import geo

    rows = [(1, 10.0, 190.0), (2, 10.0, -170.0), (3, 95.0, 0.0), (4, 90.0, 0.0), (5, None, 0.0)]
    df = spark.createDataFrame(rows, "id long, lat double, lng double")
    got = {r.id: r.c for r in df.select("id", geo.point_to_cell("lat", "lng", 5).alias("c")).collect()}
    assert got[1] == got[2] and got[3] == got[4] and got[5] is None
    assert got[2] == int(H.latlng_to_cell([10.0], [-170.0], 5)[0])


def test_a_batch_of_boxes_is_covered_in_slices(monkeypatch):
    sizes, seed = [], H.cover_seed
    monkeypatch.setattr(H, "cover_seed", lambda *cols: sizes.append(len(cols[0])) or seed(*cols))
    boxes = [pd.Series(np.full(2500, v)) for v in (3.0, 10.0, 10.0, 11.0, 11.0)]
    cells = geo._seed(*boxes)
    assert len(cells) == 2500 and all(np.array_equal(c, cells[0]) for c in cells)
    assert max(sizes) <= 1000
