"""Jobs over the served layer table, its catalog and the tile request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.functions import cells as C
from hexloom.operators import catalog as cat
from hexloom.operators import layers as ly
from hexloom.operators import overviews
from hexloom.operators import requests as rq
from hexloom.operators.skew import salted_join
from hexloom.operators import tiles as tl
from hexloom.plans import cell_sql as Q
from hexloom.plans.io import read_table
from hexloom.session import work_dir
from hexloom.sources import archive
from hexloom.sources import tables as tbl

LAYER = "layer_cells"


def _layer(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, LAYER)


def _requests(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "tile_requests")


def _meta(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "layer_meta")


def _wanted(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    layer = _layer(spark, path)
    req = tl.normalize_requests(_requests(spark, path), tl.queryable_columns(layer), LAYER)
    wanted = req.filter(F.col("status") == "ok").select("tile_id", "column_name").distinct()
    return wanted, layer


def tile_cells(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every requested tile and column, five levels below the tile, with a value."""
    wanted, layer = _wanted(spark, path)
    out = tl.tile_cells(wanted, layer)
    return out.select(C.to_hex(F.col("tile_id")).alias("tile"), "column_name", "h3index", "value")


def tile_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON payload of every distinct requested tile and column; empty tiles give ``[]``."""
    wanted, layer = _wanted(spark, path)
    out = tl.tile_json(wanted, layer)
    return out.select(C.to_hex(F.col("tile_id")).alias("tile"), "column_name", "payload")


def tile_batch(spark: SparkSession, path: str) -> DataFrame:
    """Every logged request answered with its status and payload.

    Payloads are built once per distinct ``(tile, column)`` and joined back to
    the requests with a salted join, so a tile drawing many requests is split
    over many tasks.
    """
    layer = _layer(spark, path)
    log = _requests(spark, path).select("request_id", "table_name", "column_name", "tile")
    req = tl.normalize_requests(rq.unique_requests(log), tl.queryable_columns(layer), LAYER)
    wanted, _ = _wanted(spark, path)
    payloads = tl.tile_json(wanted, layer)
    # A tile drawing a large share of requests is spread over many tasks.
    answered = salted_join(req, payloads, ["tile_id", "column_name"], "left", "request_id")
    return answered.select(
        "request_id",
        "tile",
        "status",
        F.when(F.col("status") == "ok", F.col("payload")).alias("payload"),
    )


def tile_export(spark: SparkSession, path: str, column: str = "population", out: str | None = None) -> DataFrame:
    """Every non-empty tile of one column as a gzip JSON document of its own, in the archive ``<out>/<column>`` by tile level.

    An earlier export of the column is replaced; those of other columns stay.
    """
    out = f"{out or work_dir(spark, 'tiles')}/{column}"
    tiles = tl.column_tiles(_layer(spark, path), column)
    tiles = tiles.withColumn("column_name", F.lit(column)).withColumn("tile", C.to_hex(F.col("tile_id")))
    archive.write_archive(tiles, out)
    return archive.with_payloads(archive.read_directory(spark, out)).select("tile", "tile_res", "n_entries", "payload")


def tile_archive(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """The tiles of all layers packed into the archive at ``out``, read back by their byte ranges."""
    out = out or work_dir(spark, "tile-archive")
    tiles = tl.all_column_tiles(_layer(spark, path)).withColumn("tile", C.to_hex(F.col("tile_id")))
    archive.write_archive(tiles, out)
    return archive.with_payloads(archive.read_directory(spark, out))


def tile_decode(spark: SparkSession, path: str) -> DataFrame:
    """Payloads of every value column's tiles decoded back into cell rows."""
    payloads = tl.all_column_tiles(_layer(spark, path)).select(
        "column_name", C.to_hex(F.col("tile_id")).alias("tile"), "payload"
    )
    return tl.decode_payloads(payloads).select("column_name", "tile", "h3index", "value")


def tile_hierarchy(spark: SparkSession, path: str) -> DataFrame:
    """Each distinct valid requested tile with its level and parent tile."""
    valid = rq.valid_tile_requests(_requests(spark, path), ()).select("tile_id").distinct()
    res = C.resolution(F.col("tile_id"))
    return valid.select(
        C.to_hex(F.col("tile_id")).alias("tile"),
        res.alias("zoom"),
        C.to_hex(C.parent(F.col("tile_id"), res - 1)).alias("parent_tile"),
    )


def tile_payload_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Per value column and tile level: tiles, entries, largest and mean tile."""
    layer = tl.with_tile(_layer(spark, path).filter(F.col("res") >= tl.TILE_STEP), tl.TILE_STEP, "tile_id")
    cols = tl.value_columns(layer.drop("tile_id"))
    aggs = [F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)]
    per_tile = layer.groupBy("tile_id").agg(*aggs)
    parts = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    long = per_tile.selectExpr("tile_id", f"stack({len(cols)}, {parts}) as (column_name, n)").filter("n > 0")
    out = long.groupBy("column_name", C.resolution(F.col("tile_id")).alias("tile_res")).agg(
        F.count(F.lit(1)).alias("n_tiles"),
        F.sum("n").alias("n_entries"),
        F.max("n").alias("max_entries"),
    )
    return out.select(
        "column_name",
        "tile_res",
        "n_tiles",
        F.col("n_entries").cast("long"),
        F.col("max_entries").cast("long"),
        (F.col("n_entries") / F.col("n_tiles")).alias("mean_entries"),
    )


def empty_tile_requests(spark: SparkSession, path: str) -> DataFrame:
    """Valid requests to the served layer that found no data, per tile and column."""
    return rq.empty_tile_requests(_requests(spark, path), _layer(spark, path), LAYER)


def hot_tiles_top_k(spark: SparkSession, path: str, k: int = 100) -> DataFrame:
    """The ``k`` most requested tiles."""
    return rq.hot_tiles_top_k(_requests(spark, path), k)


def tile_request_dedup(spark: SparkSession, path: str) -> DataFrame:
    """The request log with one row per request; invalid requests also go to a quarantine folder."""
    log = rq.clean_request_log(_requests(spark, path))
    log.filter(F.col("tile").isNull()).write.mode("overwrite").parquet(work_dir(spark, "request-quarantine"))
    return log


def tile_demand_by_level(spark: SparkSession, path: str) -> DataFrame:
    """Requests per hour of request time and tile level."""
    return rq.tile_demand_by_level(_requests(spark, path))


def approx_hot_tiles(spark: SparkSession, path: str, share: float = 0.001) -> DataFrame:
    """Tiles drawing at least ``share`` of all valid requests."""
    return rq.approx_hot_tiles(_requests(spark, path), share)


def approx_cells_per_tile(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct cells of every non-empty tile, from HyperLogLog sketches merged per tile."""
    rows = tl.with_tile(_layer(spark, path).filter(F.col("res") >= tl.TILE_STEP), tl.TILE_STEP, "tile_id")
    est = rows.groupBy("tile_id").agg(F.approx_count_distinct("h3index", 0.02).alias("n"))
    return est.select(
        C.to_hex(F.col("tile_id")).alias("tile"),
        C.resolution(F.col("tile_id")).alias("tile_res"),
        F.col("n").cast("long").alias("n_cells_est"),
    )


def approx_value_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Low, median and high percentiles of each value column, in one scan."""
    layer = _layer(spark, path)
    cols = tl.value_columns(layer)
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        ok = v.isNotNull() & ~F.isnan(v)
        aggs += [
            F.count(F.when(ok, F.lit(1))).alias(f"n{i}"),
            F.percentile_approx(F.when(ok, v), [0.02, 0.5, 0.98], 10000).alias(f"q{i}"),
        ]
    wide = layer.agg(*aggs)
    parts = ", ".join(f"'{c}', n{i}, q{i}" for i, c in enumerate(cols))
    long = wide.selectExpr(f"stack({len(cols)}, {parts}) as (column_name, n, q)")
    return long.select(
        "column_name",
        F.col("n").cast("long"),
        F.col("q")[0].alias("p02"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p98"),
    )


def tile_sample_preview(
    spark: SparkSession, path: str, column: str = "population", fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """A seeded random sample of one column's non-empty tiles with exact payloads.

    Whether a tile is kept is a hash of the tile and the seed, decided per row
    before any shuffle, so only rows of sampled tiles are aggregated.
    """
    layer = _layer(spark, path).filter((F.col("res") >= tl.TILE_STEP) & F.col(column).isNotNull())
    rows = tl.with_tile(layer, tl.TILE_STEP, "tile_id")
    u = (F.xxhash64(F.col("tile_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")) / float(1 << 53)
    kept = rows.filter(u < fraction).select("tile_id", "h3index", F.col(column).cast("double").alias("value"))
    out = tl.tile_payloads(kept, keys=("tile_id",))
    return out.select(
        C.to_hex(F.col("tile_id")).alias("tile"), C.resolution(F.col("tile_id")).alias("tile_res"), "payload"
    )


def colorize_cells(spark: SparkSession, path: str, column: str = "population") -> DataFrame:
    """Palette entry of every value of one column over the catalog's colour domain."""
    return cat.colorize(_layer(spark, path), _meta(spark, path), column, LAYER)


def layer_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The catalog with its nine fields."""
    return cat.layer_catalog(_meta(spark, path))


def layer_stats(spark: SparkSession, path: str) -> DataFrame:
    """Level and value ranges of every value column."""
    return cat.layer_stats(_layer(spark, path))


def layer_columns(spark: SparkSession, path: str) -> DataFrame:
    """Queryable columns of each catalogued table that exists."""
    return cat.layer_columns(spark, _meta(spark, path), {LAYER: _layer(spark, path)})


def layer_tile_config(spark: SparkSession, path: str) -> DataFrame:
    """Tile level range and path template of each catalog entry."""
    return cat.layer_tile_config(_meta(spark, path))


def catalog_refresh(spark: SparkSession, path: str, catalog: str | None = None) -> DataFrame:
    """Recomputed catalog entries, merged into the catalog stored at ``catalog``.

    The first run starts that catalog from the ``layer_meta`` table.
    """
    catalog = catalog or work_dir(spark, "catalog")
    fresh, merged = cat.catalog_refresh(_layer(spark, path), cat.stored_catalog(spark, catalog, _meta(spark, path)), LAYER)
    cat.store_catalog(merged, catalog)
    return fresh


def layer_fill_overviews(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """The served table with missing coarser values filled from finer ones, stored at ``out`` by level."""
    layer = _layer(spark, path)
    cols = tl.value_columns(layer)
    full = overviews.fill_overviews(layer, cols, out or work_dir(spark, "filled-layer"))
    return full.select("h3index", "res", *cols, "filled")


def catalog_consistency_check(spark: SparkSession, path: str) -> DataFrame:
    """What is wrong with each catalog entry."""
    return cat.catalog_consistency(_meta(spark, path), {LAYER: _layer(spark, path)})


def layer_level_profile(spark: SparkSession, path: str) -> DataFrame:
    """Per level and value column profile of the served table."""
    return ly.level_profile(_layer(spark, path))


def layout_by_resolution(spark: SparkSession, path: str) -> DataFrame:
    """The served table stored partitioned by level, read back."""
    layer = _layer(spark, path)
    out = work_dir(spark, "by-res")
    tbl.write_by_resolution(layer, out)
    return spark.read.parquet(out).select(*[F.col(c).cast(layer.schema[c].dataType) for c in layer.columns])


def layout_by_tile(spark: SparkSession, path: str, step: int = 5, top: int | None = None, bottom: int | None = None) -> DataFrame:
    """The served table keyed by tile and stored by level, sorted by tile, read back."""
    layer = _layer(spark, path)
    keyed = tbl.with_tile_key(layer, step, top, bottom)
    out = work_dir(spark, "by-tile")
    tbl.write_by_tile(keyed, out)
    cols = ["h3index", "res", "tile"] + tl.value_columns(layer)
    back = spark.read.parquet(out)
    return back.select(*[F.col(c).cast(keyed.schema[c].dataType) for c in cols])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.

_COLS = ", ".join(f"'{c}'" for c in Q.LAYER_COLUMNS)
_OK_REQUESTS = f"""
ok AS (SELECT DISTINCT t AS tile_id, column_name FROM (
  SELECT {Q.hex_cell_of('tile')} AS t, table_name, column_name FROM tile_requests)
  WHERE t IS NOT NULL AND table_name = 'layer_cells' AND column_name IN ({_COLS}))
"""
_LAYER_TILES = f"lt AS (SELECT *, {Q.parent('h3index', 'res - 5')} AS tile_id FROM layer_cells WHERE res >= 5)"

REQUESTED_TILE_ROWS_SQL = f"""
WITH {_OK_REQUESTS}, {_LAYER_TILES}
SELECT {Q.hex_text('ok.tile_id')} AS tile, ok.column_name, lt.h3index,
       {Q.pick_layer_column('ok.column_name', Q.LAYER_COLUMNS)} AS value
FROM ok JOIN lt ON ok.tile_id = lt.tile_id
WHERE {Q.pick_layer_column('ok.column_name', Q.LAYER_COLUMNS)} IS NOT NULL
"""

_VALID_REQUESTS = f"""
vr AS (SELECT DISTINCT ON (request_id) request_id, session_id, requested_at, t AS tile_id FROM (
  SELECT *, {Q.hex_cell_of('tile')} AS t FROM tile_requests) WHERE t IS NOT NULL)
"""

REQUESTED_TILE_HIERARCHY_SQL = f"""
WITH {_VALID_REQUESTS}
SELECT DISTINCT {Q.hex_text('tile_id')} AS tile, {Q.res_of('tile_id')}::INTEGER AS zoom,
       CASE WHEN {Q.res_of('tile_id')} > 0 THEN {Q.hex_text(Q.parent('tile_id', Q.res_of('tile_id') + ' - 1'))} END AS parent_tile
FROM vr
"""

_UNPIVOT = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, tile_id, h3index, {c}::DOUBLE AS value FROM lt WHERE {c} IS NOT NULL"
    for c in Q.LAYER_VALUE_COLUMNS
)

TILE_SIZES_PER_LEVEL_SQL = f"""
WITH {_LAYER_TILES}, u AS ({_UNPIVOT}),
per_tile AS (SELECT column_name, tile_id, count(*) AS n FROM u GROUP BY 1, 2)
SELECT column_name, {Q.res_of('tile_id')}::INTEGER AS tile_res, count(*) AS n_tiles, sum(n)::BIGINT AS n_entries,
       max(n)::BIGINT AS max_entries, sum(n) / count(*) AS mean_entries
FROM per_tile GROUP BY 1, 2
"""

DECODED_TILE_ROWS_SQL = f"""
WITH {_LAYER_TILES}, u AS ({_UNPIVOT})
SELECT column_name, {Q.hex_text('tile_id')} AS tile, h3index, value FROM u
"""

EMPTY_TILE_REQUESTS_SQL = f"""
WITH {_LAYER_TILES},
req AS (SELECT DISTINCT ON (request_id) request_id, session_id, column_name, t AS tile_id FROM (
  SELECT *, {Q.hex_cell_of('tile')} AS t FROM tile_requests)
  WHERE t IS NOT NULL AND table_name = 'layer_cells' AND column_name IN ({_COLS})),
filled AS (SELECT DISTINCT tile_id, c.column_name FROM lt, (SELECT unnest([{_COLS}]) AS column_name) c
           WHERE {Q.pick_layer_column('c.column_name', Q.LAYER_COLUMNS)} IS NOT NULL)
SELECT {Q.hex_text('r.tile_id')} AS tile, r.column_name, count(DISTINCT request_id) AS n_requests,
       count(DISTINCT session_id) AS n_sessions
FROM req r WHERE NOT EXISTS (SELECT 1 FROM filled f WHERE f.tile_id = r.tile_id AND f.column_name = r.column_name)
GROUP BY 1, 2
"""

TOP_100_TILES_SQL = f"""
WITH {_VALID_REQUESTS},
pop AS (SELECT {Q.hex_text('tile_id')} AS tile, count(*) AS n_requests, count(DISTINCT session_id) AS n_sessions
        FROM vr GROUP BY 1)
SELECT (row_number() OVER (ORDER BY n_requests DESC, tile ASC))::INTEGER AS rank, tile, n_requests, n_sessions
FROM pop ORDER BY rank LIMIT 100
"""

CLEAN_REQUEST_LOG_SQL = f"""
SELECT request_id, requested_at, logged_at, session_id, table_name, column_name, tile AS raw_tile,
       CASE WHEN t IS NOT NULL THEN {Q.hex_text('t')} END AS tile, {Q.res_of('t')}::INTEGER AS tile_res,
       (epoch_us(logged_at) - epoch_us(requested_at)) > 3600000000 AS late
FROM (SELECT DISTINCT ON (request_id) *, {Q.hex_cell_of('tile')} AS t FROM tile_requests)
"""

HOURLY_TILE_DEMAND_SQL = f"""
WITH {_VALID_REQUESTS}
SELECT make_timestamptz((epoch_us(requested_at) // 3600000000) * 3600000000) AS hour,
       {Q.res_of('tile_id')}::INTEGER AS tile_res, count(*) AS n_requests, count(DISTINCT session_id) AS n_sessions,
       count(DISTINCT tile_id) AS n_tiles
FROM vr GROUP BY 1, 2
"""

LAYER_CATALOG_SQL = (
    "SELECT h3_table_name, max_res, min_res, max_value, min_value, description, unit, name, column_name FROM layer_meta"
)

_STATS_PARTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min(res) FILTER (WHERE ok)::INTEGER AS min_res, max(res) FILTER (WHERE ok)::INTEGER AS max_res, "
    f"min(v) FILTER (WHERE ok) AS min_value, max(v) FILTER (WHERE ok) AS max_value, count(*) FILTER (WHERE ok) AS n_rows "
    f"FROM (SELECT res, {c}::DOUBLE AS v, {c} IS NOT NULL AND NOT isnan({c}) AS ok FROM layer_cells)"
    for c in Q.LAYER_VALUE_COLUMNS
)
LAYER_COLUMN_STATS_SQL = _STATS_PARTS

LAYER_TABLE_COLUMNS_SQL = """
SELECT c.table_name, c.column_name FROM information_schema.columns c
WHERE c.table_name IN (SELECT DISTINCT h3_table_name FROM layer_meta) AND c.column_name <> 'h3index'
"""

LAYER_TILE_CONFIG_SQL = """
SELECT h3_table_name, column_name, 0 AS min_tile_res, (max_res - 5)::INTEGER AS max_tile_res, max_res - 5 >= 0 AS servable,
       '/' || h3_table_name || '/' || column_name || '/{h3index}' AS path_template
FROM layer_meta
"""

REFRESHED_CATALOG_ENTRIES_SQL = f"""
WITH s AS ({_STATS_PARTS}),
e AS (SELECT column_name, count(*) AS n, any_value(description) AS description, any_value(unit) AS unit, any_value(name) AS name
      FROM (SELECT DISTINCT column_name, description, unit, name FROM layer_meta WHERE h3_table_name = 'layer_cells')
      GROUP BY column_name)
SELECT 'layer_cells' AS h3_table_name, s.column_name, min_res, max_res, min_value, max_value,
       CASE WHEN e.n = 1 THEN e.description END AS description, CASE WHEN e.n = 1 THEN e.unit END AS unit,
       CASE WHEN e.n = 1 THEN e.name END AS name
FROM s LEFT JOIN e ON s.column_name = e.column_name
"""

LEVEL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT res, '{c}' AS column_name, sum(n)::BIGINT AS n_rows, count(*) AS n_cells, sum(f)::BIGINT AS n_filled,
       count(*) FILTER (WHERE n > 1) AS n_repeated_cells, min(lo) AS min_value, max(hi) AS max_value
FROM (SELECT res, h3index, count(*) AS n, count({c}) AS f,
             min({c}::DOUBLE) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) AS lo,
             max({c}::DOUBLE) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) AS hi
      FROM layer_cells GROUP BY res, h3index) GROUP BY res"""
    for c in Q.LAYER_VALUE_COLUMNS
)

LAYER_BY_LEVEL_SQL = "SELECT h3index, res, population, elevation_m, rainfall_mm, tree_cover, night_lights, built_up FROM layer_cells"

LAYER_BY_TILE_SQL = f"""
SELECT h3index, res, {Q.parent('h3index', 'res - 5')} AS tile, population, elevation_m, rainfall_mm, tree_cover,
       night_lights, built_up FROM layer_cells
"""

POPULATION_COLOURS_SQL = """
WITH d AS (SELECT count(*) AS n, any_value(min_value) AS lo, any_value(max_value) AS hi
           FROM (SELECT DISTINCT min_value, max_value FROM layer_meta
                 WHERE h3_table_name = 'layer_cells' AND column_name = 'population'))
SELECT h3index, res, population AS value,
       CASE WHEN d.n = 1 AND d.lo IS NOT NULL AND d.hi IS NOT NULL AND NOT isnan(population) THEN
         least(greatest(floor(CASE WHEN d.hi = d.lo THEN 0.5 ELSE (population - d.lo) / (d.hi - d.lo) END * 256), 0), 255)::INTEGER
       END AS color_index
FROM layer_cells, d WHERE population IS NOT NULL
"""

_CATALOG_STATS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min(res) FILTER (WHERE ok) AS a_min_res, max(res) FILTER (WHERE ok) AS a_max_res, "
    f"min(v) FILTER (WHERE ok) AS a_min_value, max(v) FILTER (WHERE ok) AS a_max_value "
    f"FROM (SELECT res, {e}::DOUBLE AS v, {e} IS NOT NULL AND NOT isnan({e}::DOUBLE) AS ok FROM layer_cells)"
    for c, e in [("population", "population"), ("elevation_m", "elevation_m"), ("rainfall_mm", "rainfall_mm"),
                 ("tree_cover", "tree_cover"), ("night_lights", "night_lights"), ("built_up", "built_up"),
                 ("res", "res"), ("h3index", "h3index")]
)
CATALOG_PROBLEMS_SQL = f"""
WITH pairs AS (
  SELECT h3_table_name, column_name, count(*) AS n,
         count(DISTINCT (h3_table_name, max_res, min_res, max_value, min_value, description, unit, name, column_name)) AS nd
  FROM layer_meta GROUP BY 1, 2),
norm AS (SELECT lower(trim(h3_table_name)) AS t, lower(trim(column_name)) AS c, count(*) AS variants
         FROM (SELECT DISTINCT h3_table_name, column_name FROM layer_meta) GROUP BY 1, 2),
cols AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'layer_cells'),
stats AS ({_CATALOG_STATS}),
stale AS (
  SELECT m.h3_table_name, m.column_name,
         bool_or(NOT (m.min_res IS NOT DISTINCT FROM s.a_min_res AND m.max_res IS NOT DISTINCT FROM s.a_max_res)) AS levels,
         bool_or(NOT (m.min_value IS NOT DISTINCT FROM s.a_min_value AND m.max_value IS NOT DISTINCT FROM s.a_max_value)) AS range
  FROM layer_meta m JOIN stats s ON m.column_name = s.column_name
  WHERE m.h3_table_name = 'layer_cells' GROUP BY 1, 2)
SELECT p.h3_table_name, p.column_name, list_sort(list_filter([
    CASE WHEN p.h3_table_name <> 'layer_cells' THEN 'unknown_table' END,
    CASE WHEN p.h3_table_name = 'layer_cells' AND p.column_name NOT IN (SELECT column_name FROM cols) THEN 'unknown_column' END,
    CASE WHEN p.n > p.nd THEN 'duplicate' END,
    CASE WHEN p.nd > 1 THEN 'conflict' END,
    CASE WHEN nm.variants > 1 THEN 'case_clash' END,
    CASE WHEN st.levels THEN 'stale_levels' END,
    CASE WHEN st.range THEN 'stale_range' END], lambda x: x IS NOT NULL)) AS problems
FROM pairs p
JOIN norm nm ON lower(trim(p.h3_table_name)) = nm.t AND lower(trim(p.column_name)) = nm.c
LEFT JOIN stale st ON p.h3_table_name = st.h3_table_name AND p.column_name = st.column_name
"""
