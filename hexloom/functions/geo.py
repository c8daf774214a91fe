"""Grid geometry as Spark column functions.

Each function is an Arrow-batched ``pandas_udf`` over the vectorised kernel
in :mod:`hexloom.functions.h3core`: one NumPy call per batch of rows, never a
Python call per row.  The package is shipped to executors once per session
with ``addPyFile`` so the UDFs import on any cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexloom.session import ship_package

def _udf(fn, return_type):
    u = F.pandas_udf(fn, return_type)

    def call(*cols):
        ship_package()
        return u(*cols)

    return call


def _ids(s: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a batch; the Spark wrappers replace nulls by 0 first, so the column stays int64."""
    ids = s.to_numpy(dtype=np.int64)
    return ids, ids != 0


def _area(s: pd.Series) -> pd.Series:
    from hexloom.functions import h3core

    ids, ok = _ids(s)
    out = np.full(len(ids), np.nan)
    if ok.any():
        out[ok] = h3core.cell_area_km2(ids[ok])
    return pd.Series(np.where(ok, out, np.nan)).where(ok, None)


def _max_edge(s: pd.Series) -> pd.Series:
    from hexloom.functions import h3core

    ids, ok = _ids(s)
    out = np.full(len(ids), np.nan)
    if ok.any():
        out[ok] = h3core.max_edge_deg(ids[ok])
    return pd.Series(out).where(ok, None)


def _centroid(s: pd.Series) -> pd.DataFrame:
    from hexloom.functions import h3core

    ids, ok = _ids(s)
    lat = np.full(len(ids), np.nan)
    lng = np.full(len(ids), np.nan)
    if ok.any():
        lat[ok], lng[ok] = h3core.cell_to_latlng(ids[ok])
    return pd.DataFrame({"lng": pd.Series(lng).where(ok, None), "lat": pd.Series(lat).where(ok, None)})


def _boundary(s: pd.Series) -> pd.Series:
    from hexloom.functions import h3core

    ids, ok = _ids(s)
    out: list = [None] * len(ids)
    if ok.any():
        rings = h3core.cell_boundary(ids[ok])
        for pos, ring in zip(np.nonzero(ok)[0], rings):
            pts = [[float(p[1]), float(p[0])] for p in ring]
            out[pos] = pts + [pts[0]]
    return pd.Series(out, dtype=object)


def _point_cell(lat: pd.Series, lng: pd.Series, res: pd.Series) -> pd.Series:
    """Cell ids as plain int64, 0 where there is no cell (turned into null in Spark).

    Returning nulls from pandas would pass the ids through float64 and round them.
    """
    from hexloom.functions import h3core

    la = lat.to_numpy(dtype=float, na_value=np.nan)
    ln = lng.to_numpy(dtype=float, na_value=np.nan)
    r = res.to_numpy(dtype=float, na_value=np.nan)
    ok = np.isfinite(la) & np.isfinite(ln) & np.isfinite(r) & (r >= 0) & (r <= 15)
    out = np.zeros(len(la), np.int64)
    if ok.any():
        lng_w = ((ln[ok] + 180.0) % 360.0) - 180.0
        out[ok] = h3core.latlng_to_cell(la[ok], lng_w, r[ok].astype(np.int64))
    return pd.Series(out, dtype="int64")


def _quad_area(*cols: pd.Series) -> pd.Series:
    from hexloom.functions import h3core

    arr = np.stack([c.to_numpy(dtype=float, na_value=np.nan) for c in cols], axis=1)
    lat = arr[:, 0::2]
    lng = arr[:, 1::2]
    return pd.Series(h3core.spherical_polygon_area_km2(lat, lng))


_area_udf = _udf(_area, T.DoubleType())
_quad_udf = _udf(_quad_area, T.DoubleType())
_max_edge_udf = _udf(_max_edge, T.DoubleType())
_centroid_udf = _udf(_centroid, T.StructType([T.StructField("lng", T.DoubleType()), T.StructField("lat", T.DoubleType())]))
_boundary_udf = _udf(_boundary, T.ArrayType(T.ArrayType(T.DoubleType())))
_point_udf = _udf(_point_cell, T.LongType())


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _on_cell(udf, cell) -> Column:
    """Apply a per-cell UDF to a never-null int64 column (nulls as 0) and keep nulls null.

    pandas holds an int64 column with nulls as float64, which would round
    60-bit cell ids, so nulls never reach the UDF.
    """
    c = _c(cell).cast("long")
    return F.when(c.isNotNull(), udf(F.coalesce(c, F.lit(0).cast("long"))))


def cell_area_km2(cell) -> Column:
    """Spherical area of a cell in km^2 (sphere of radius 6371.007180918475 km)."""
    return _on_cell(_area_udf, cell)


def cell_max_edge_deg(cell) -> Column:
    """Longest edge of a cell as a great-circle angle in degrees."""
    return _on_cell(_max_edge_udf, cell)


def cell_centroid(cell) -> Column:
    """Cell centre as ``struct<lng, lat>`` in degrees."""
    return _on_cell(_centroid_udf, cell)


def cell_boundary(cell) -> Column:
    """Closed counter-clockwise boundary ring of ``[lng, lat]`` pairs in degrees."""
    return _on_cell(_boundary_udf, cell)


def point_to_cell(lat, lng, res) -> Column:
    """The cell at ``res`` containing a point; longitudes wrap modulo 360, latitudes clamp to the poles."""
    r = F.lit(res) if not isinstance(res, (Column, str)) else _c(res)
    out = _point_udf(_c(lat).cast("double"), _c(lng).cast("double"), r.cast("int"))
    return F.when(out != 0, out)


def _at_point(udf, lat, lng, res) -> Column:
    """Apply a per-cell UDF to the cell at ``res`` containing a point.

    Nothing stands between the two functions, so one Python worker runs both.
    """
    return udf(_point_udf(_c(lat).cast("double"), _c(lng).cast("double"), _c(res).cast("int")))


def cell_area_km2_at(lat, lng, res) -> Column:
    """:func:`cell_area_km2` of the cell at ``res`` containing a point; null without a cell."""
    return _at_point(_area_udf, lat, lng, res)


def cell_max_edge_deg_at(lat, lng, res) -> Column:
    """:func:`cell_max_edge_deg` of the cell at ``res`` containing a point; null without a cell."""
    return _at_point(_max_edge_udf, lat, lng, res)


def quad_area_km2(lat1, lng1, lat2, lng2, lat3, lng3, lat4, lng4) -> Column:
    """Spherical area in km^2 of a quadrilateral with great-circle edges (corners in order)."""
    return _quad_udf(*[_c(x).cast("double") for x in (lat1, lng1, lat2, lng2, lat3, lng3, lat4, lng4)])


def _pack_rows(n: int, row: np.ndarray, cells: np.ndarray) -> pd.Series:
    order = np.argsort(row, kind="stable")
    row, cells = row[order], cells[order]
    bounds = np.searchsorted(row, np.arange(1, n))
    return pd.Series(np.split(cells, bounds), dtype=object)


def _cover_slices(cover, rows: int, *cols: np.ndarray) -> pd.Series:
    """The cells that ``cover`` finds for every row, one list per row.

    A row leads to many cells, so only ``rows`` of a batch are covered at once,
    which bounds the working memory.
    """
    lists = []
    for at in range(0, len(cols[0]), rows):
        part = [c[at : at + rows] for c in cols]
        lists.append(_pack_rows(len(part[0]), *cover(*part)))
    return pd.concat(lists, ignore_index=True) if lists else pd.Series([], dtype=object)


def _box_arrays(*cols: pd.Series):
    return [c.to_numpy(dtype=float, na_value=np.nan) for c in cols]


def _seed(res: pd.Series, w: pd.Series, s: pd.Series, e: pd.Series, n: pd.Series) -> pd.Series:
    from hexloom.functions import h3core

    return _cover_slices(h3core.cover_seed, 1000, *_box_arrays(res, w, s, e, n))


def _step(cell: pd.Series, res: pd.Series, w: pd.Series, s: pd.Series, e: pd.Series, n: pd.Series) -> pd.Series:
    from hexloom.functions import h3core

    return _cover_slices(h3core.cover_step, 5000, cell.astype("int64").to_numpy(), *_box_arrays(res, w, s, e, n))


def _across(s: pd.Series) -> pd.Series:
    from hexloom.functions import h3core

    return _cover_slices(h3core.across_edges, 2000, s.astype("int64").to_numpy())


_across_udf = _udf(_across, T.ArrayType(T.LongType()))
_seed_udf = _udf(_seed, T.ArrayType(T.LongType()))
_step_udf = _udf(_step, T.ArrayType(T.LongType()))


def cells_across_edges(cell) -> Column:
    """The cells behind each part of a cell's edges, some of them twice.  The column holds no nulls."""
    return _across_udf(_c(cell))


def cover_seed_cells(res, west, south, east, north) -> Column:
    """Base cells that may have descendants at ``res`` whose centres lie in the box."""
    return _seed_udf(*[_c(x).cast("double") for x in (res, west, south, east, north)])


def cover_step_cells(cell, res, west, south, east, north) -> Column:
    """Descendants up to two levels below a cell that may lead to cells at ``res`` centred in the box (exact at ``res``)."""
    return _step_udf(_c(cell), *[_c(x).cast("double") for x in (res, west, south, east, north)])
