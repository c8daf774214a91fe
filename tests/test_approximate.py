"""Approximate and sampled queries against exact answers computed independently in DuckDB."""

from __future__ import annotations

import math

import pytest
from hexloom.plans import cell_sql as Q
from hexloom.plans import serving
from tests.compare import duck

_TILE = "lower(printf('%015x', (h3index & ~(15::BIGINT << 52)) | ((res - 5)::BIGINT << 52) | ((1::BIGINT << (45 - 3 * (res - 5))) - 1)))"


def test_cells_per_tile_estimates_are_close(spark, medium):
    got = {r.tile: r.n_cells_est for r in serving.approx_cells_per_tile(spark, medium).collect()}
    exact = dict(duck(medium).sql(
        f"SELECT {_TILE} AS tile, count(DISTINCT h3index) FROM layer_cells WHERE res >= 5 GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    close = sum(abs(got[t] - exact[t]) <= 0.05 * exact[t] for t in exact)
    assert close >= 0.95 * len(exact)
    assert all(v <= 16807 * 1.05 for v in got.values())


def test_value_quantiles_are_values_of_near_rank(spark, medium):
    con = duck(medium)
    for r in serving.approx_value_quantiles(spark, medium).collect():
        c = r.column_name
        vals = sorted(v for (v,) in con.sql(f"SELECT {c} FROM layer_cells WHERE {c} IS NOT NULL AND NOT isnan({c})").fetchall())
        assert r.n == len(vals)
        for q, est in ((0.02, r.p02), (0.5, r.p50), (0.98, r.p98)):
            want = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - want) for k in ranks) <= 0.01 * len(vals)


def test_hot_tiles_hold_every_heavy_tile(spark, medium):
    share = 0.001
    got = {r.tile: r.n_est for r in serving.approx_hot_tiles(spark, medium, share).collect()}
    rows = duck(medium).sql(
        f"SELECT {Q.hex_text('t')}, count(DISTINCT request_id) FROM "
        f"(SELECT request_id, {Q.hex_cell_of('tile')} AS t FROM tile_requests) WHERE t IS NOT NULL GROUP BY 1"
    ).fetchall()
    exact = dict(rows)
    total = sum(exact.values())
    heavy = {t for t, n in exact.items() if n >= share * total}
    assert heavy <= set(got)
    for t, n in got.items():
        assert exact[t] >= 0.8 * share * total
        assert abs(n - exact[t]) <= 0.2 * share * total


def test_tile_sample_is_seeded_and_near_its_fraction(spark, medium):
    a = {r.tile for r in serving.tile_sample_preview(spark, medium, "population", 0.2, 11).collect()}
    b = {r.tile for r in serving.tile_sample_preview(spark, medium, "population", 0.2, 11).collect()}
    c = {r.tile for r in serving.tile_sample_preview(spark, medium, "population", 0.2, 12).collect()}
    assert a == b and a != c
    total = duck(medium).sql(f"SELECT count(DISTINCT {_TILE}) FROM layer_cells WHERE res >= 5 AND population IS NOT NULL").fetchall()[0][0]
    assert abs(len(a) - 0.2 * total) <= 4 * math.sqrt(total * 0.2 * 0.8) + 1
