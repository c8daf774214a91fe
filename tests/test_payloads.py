"""JSON payload queries checked by exact round trip: decoded payloads equal the rows SQL selects."""

from __future__ import annotations

from pyspark.sql import functions as F

from hexloom.operators import tiles as tl
from hexloom.plans import cells, serving
from hexloom.plans import cell_sql as Q
from tests.compare import duck, rows_of_duck, rows_of_spark, same_rows


def _decoded(df, keys):
    return tl.decode_payloads(df.select(*keys, "payload")).select(*keys, "h3index", "value")


def test_tile_json_decodes_to_the_requested_rows(spark, medium):
    out = serving.tile_json(spark, medium)
    got = rows_of_spark(_decoded(out, ["tile", "column_name"]))
    want = rows_of_duck(duck(medium), "SELECT tile, column_name, h3index, value FROM (" + serving.REQUESTED_TILE_ROWS_SQL + ")")
    ok, why = same_rows(got, want)
    assert ok, why
    empty = out.filter(F.col("payload") == "[]").count()
    pairs = duck(medium).sql("SELECT count(*) FROM (SELECT DISTINCT tile, column_name FROM (" + serving.REQUESTED_TILE_ROWS_SQL + "))").fetchall()[0][0]
    assert out.count() == pairs + empty


def test_tile_batch_answers_every_request(spark, medium):
    out = serving.tile_batch(spark, medium)
    con = duck(medium)
    n = con.sql("SELECT count(DISTINCT request_id) FROM tile_requests").fetchall()[0][0]
    assert out.count() == n and out.select("request_id").distinct().count() == n
    cols = ", ".join(f"'{c}'" for c in Q.LAYER_COLUMNS)
    want_status = rows_of_duck(con, f"""
        SELECT request_id, CASE WHEN t IS NULL THEN 'invalid_tile'
               WHEN table_name = 'layer_cells' AND column_name IN ({cols}) THEN 'ok' ELSE 'unknown_layer' END
        FROM (SELECT DISTINCT request_id, table_name, column_name, {Q.hex_cell_of('tile')} AS t FROM tile_requests)""")
    ok, why = same_rows(rows_of_spark(out.select("request_id", "status")), want_status)
    assert ok, why
    assert out.filter((F.col("status") == "ok") != F.col("payload").isNotNull()).count() == 0


def test_tile_export_decodes_to_the_column_rows(spark, medium):
    out = serving.tile_export(spark, medium, "population")
    got = rows_of_spark(_decoded(out, ["tile"]))
    want = rows_of_duck(duck(medium), f"""
        SELECT {Q.hex_text(Q.parent('h3index', 'res - 5'))} AS tile, h3index, population
        FROM layer_cells WHERE res >= 5 AND population IS NOT NULL""")
    ok, why = same_rows(got, want)
    assert ok, why
    sizes = out.select(F.sum("n_entries")).first()[0]
    assert sizes == len(want)


def test_all_zoom_tiles_decode_to_the_pyramid(spark, medium):
    out = cells.dataset_tiles_all_zooms(spark, medium, "population_count_r10", "mean")
    got = rows_of_spark(_decoded(out, ["tile"]).select("h3index", "value"))
    want = rows_of_duck(duck(medium), f"""
        SELECT h3index, value FROM ({cells.MEAN_PYRAMID_TO_0_SQL})
        WHERE dataset = 'population_count_r10' AND res >= 5""")
    ok, why = same_rows(got, want)
    assert ok, why
