"""Updates of a stored layer against building it anew, and the cells around a cell."""

from __future__ import annotations

import json

import numpy as np
import pytest

from hexloom.functions import h3core as H
from hexloom.plans import cells

CLEAN = "h3index long, res int, value double"


def _below(cell: int, levels: int) -> list[int]:
    found = [cell]
    for _ in range(levels):
        found = H.children_of(np.array(found)).tolist()
    return found


def _tiles(rows) -> dict[str, dict[str, float]]:
    return {r.tile: {k: v for e in json.loads(r.payload) for k, v in e.items()} for r in rows}


def _parent(cell: int) -> int:
    res = (cell >> 52) & 15
    return (cell & ~(15 << 52)) | (res - 1) << 52 | 7 << (45 - 3 * res)


def _built_anew(values: dict[int, float]) -> dict[str, dict[str, float]]:
    """All tiles of a layer, level by level in plain Python."""
    tiles: dict[str, dict[str, float]] = {}
    while (next(iter(values)) >> 52) & 15 >= 5:
        groups: dict[int, list[float]] = {}
        for cell, value in values.items():
            tile = cell
            for _ in range(5):
                tile = _parent(tile)
            tiles.setdefault(f"{tile:x}", {})[f"{cell:x}"] = value
            groups.setdefault(_parent(cell), []).append(value)
        values = {p: sum(v) / len(v) for p, v in groups.items()}
    return tiles


def _same(a: dict, b: dict) -> bool:
    return a.keys() == b.keys() and all(a[t] == pytest.approx(b[t], rel=1e-9) for t in a)


def test_refresh_of_the_default_cell_files_settles(spark, small, tmp_path):
    out = str(tmp_path / "layer")
    assert cells.tile_refresh(spark, small, out=out).count() > 0
    assert cells.tile_refresh(spark, small, out=out).count() == 0
