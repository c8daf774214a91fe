"""Tile keys, payloads and request handling."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from hexloom.functions import cells as C
from hexloom.operators import tiles as tl

LAYER_SCHEMA = "h3index long, res int, population double, elevation_m double"


def _layer(spark):
    rows = [
        (0x872834700FFFFFF, 7, 1.0, None),
        (0x872834701FFFFFF, 7, 2.0, -3.5),
        (0x872834702FFFFFF, 7, 3.0, None),
        (0x872834708FFFFFF, 7, 10.0, 0.0),
        (0x872834708FFFFFF, 7, 10.0, 0.0),
        (0x862834707FFFFFF, 6, 6.0, None),
        (0x85283473FFFFFFF, 5, 16.0, None),
    ]
    return spark.createDataFrame(rows, LAYER_SCHEMA)


def _requests(spark, rows):
    # made-up request log rows for the test
    return spark.createDataFrame(
        [(i, "layer_cells", c, t) for i, (c, t) in enumerate(rows)],
        "request_id long, table_name string, column_name string, tile string",
    )


def test_tile_payloads_hold_rows_five_levels_down(spark):
    layer = _layer(spark)
    req = tl.normalize_requests(
        _requests(spark, [("population", "822837fffffffff"), ("population", "822807fffffffff"),
                          ("elevation_m", " 822837FFFFFFFFF"), ("Population", "822837fffffffff"), ("population", "zz")]),
        tl.queryable_columns(layer),
    )
    status = {r.request_id: r.status for r in req.collect()}
    assert status == {0: "ok", 1: "ok", 2: "ok", 3: "unknown_layer", 4: "invalid_tile"}
    wanted = req.filter(F.col("status") == "ok").select("tile_id", "column_name").distinct()
    out = {(format(r.tile_id, "x"), r.column_name): json.loads(r.payload) for r in tl.tile_json(wanted, layer).collect()}
    pop = out[("822837fffffffff", "population")]
    assert sorted((list(d)[0], list(d.values())[0]) for d in pop) == [
        ("872834700ffffff", 1.0), ("872834701ffffff", 2.0), ("872834702ffffff", 3.0),
        ("872834708ffffff", 10.0), ("872834708ffffff", 10.0),
    ]
    assert out[("822807fffffffff", "population")] == []
    assert sorted(list(d)[0] for d in out[("822837fffffffff", "elevation_m")]) == ["872834701ffffff", "872834708ffffff", "872834708ffffff"]


def test_decoding_payloads_restores_rows(spark):
    layer = _layer(spark)
    tiles = tl.column_tiles(layer, "population")
    decoded = tl.decode_payloads(tiles.select("tile_id", "payload"))
    got = sorted((r.h3index, r.value) for r in decoded.collect())
    want = sorted((r.h3index, r.population) for r in layer.collect())
    assert got == want


def test_coarse_rows_have_no_tile(spark):
    df = spark.createDataFrame([(0x8428347FFFFFFFF,), (0x85283473FFFFFFF,)], "h3index long")
    got = [r.t for r in df.select(C.tile_of(F.col("h3index")).alias("t")).collect()]
    assert got == [None, 0x8029FFFFFFFFFFF]
