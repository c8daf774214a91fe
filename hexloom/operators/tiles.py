"""Tiles of a served layer table.

A tile is one cell at level ``t``; its content is the layer rows at exactly
``t + 5`` under it.  Every layer row at level 5 or finer therefore belongs to
exactly one tile, its ancestor five levels up, which turns "rows of a tile"
into an equi-join or a group-by on a computed ``tile`` key instead of one
range query per tile.  A tile holds at most 7^5 = 16,807 distinct cells, so a
collected payload is bounded.

The layer table is wide: one ``h3index``, its ``res`` and any number of value
columns.  A request names one column; the value is picked with a ``CASE`` on
the column name rather than unpivoting every row into one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions import cells as C

TILE_STEP = C.TILE_DEPTH


def value_columns(layer: DataFrame) -> list[str]:
    """The value columns of a layer table: all columns but ``h3index`` and ``res``."""
    return [c for c in layer.columns if c not in ("h3index", "res")]


def queryable_columns(layer: DataFrame) -> list[str]:
    """Columns a tile request may name: all but ``h3index`` (``res`` included)."""
    return [c for c in layer.columns if c != "h3index"]


def pick_column(name_col, columns: list[str]):
    """``CASE name WHEN 'a' THEN a ... END`` as a double: the named column's value."""
    name = F.col(name_col) if isinstance(name_col, str) else name_col
    expr = None
    for c in columns:
        branch = F.col(c).cast("double")
        expr = F.when(name == c, branch) if expr is None else expr.when(name == c, branch)
    return expr if expr is not None else F.lit(None).cast("double")


def with_tile(layer: DataFrame, step: int = TILE_STEP, out_col: str = "tile") -> DataFrame:
    """Add the tile key: the ancestor ``step`` levels up, null for rows above level ``step``."""
    return layer.withColumn(out_col, C.tile_of(F.col("h3index"), step))


def column_rows(layer: DataFrame, columns: list[str], step: int = TILE_STEP) -> DataFrame:
    """The filled values of ``columns`` in tiles: ``(tile_id, column_name, h3index, value)``, one row per value."""
    rows = with_tile(layer.filter(F.col("res") >= step), step, "tile_id")
    named = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    long = rows.select("tile_id", "h3index", F.inline(F.array(*named)))
    return long.filter(F.col("value").isNotNull()).select("tile_id", "column_name", "h3index", "value")


def payload_json(entries_col: str = "entries"):
    """JSON array of one-key objects ``[{"<hex>": value}, ...]`` from an array of structs."""
    return F.to_json(
        F.transform(F.col(entries_col), lambda e: F.create_map(e["hex"], e["value"]))
    )


def collect_entries(hex_col, value_col):
    """Aggregate: the tile's ``(hex, value)`` entries, sorted by cell for stable output."""
    return F.sort_array(F.collect_list(F.struct(hex_col.alias("hex"), value_col.alias("value"))))


def normalize_requests(requests: DataFrame, layer_columns: list[str], table_name: str = "layer_cells") -> DataFrame:
    """Add ``tile_id`` (valid cell or null), ``tile`` (lower hex or null) and ``status``.

    ``status`` is ``invalid_tile`` for a tile text that is not a valid cell in
    15-digit hex, ``unknown_layer`` unless the table and column name the served
    layer exactly, else ``ok``.
    """
    out = C.with_cell(requests, "tile", "tile_id", hex_only=True).withColumnRenamed("tile", "raw_tile")
    known = (F.col("table_name") == table_name) & F.col("column_name").isin(layer_columns)
    return out.withColumn("tile", C.to_hex(F.col("tile_id"))).withColumn(
        "status",
        F.when(F.col("tile_id").isNull(), "invalid_tile").when(known, "ok").otherwise("unknown_layer"),
    )


def tile_cells(wanted: DataFrame, layer: DataFrame, step: int = TILE_STEP) -> DataFrame:
    """Layer rows of each wanted ``(tile_id, column_name)`` with a non-null value.

    ``wanted`` holds distinct ``(tile_id, column_name)`` pairs.  Rows at level
    ``tile level + step`` under the tile are joined on the tile key; repeated
    layer rows repeat.  Returns ``(tile_id, column_name, h3index, value)``.
    """
    cols = queryable_columns(layer)
    rows = with_tile(layer.filter(F.col("res") >= step), step, "tile_id")
    joined = rows.join(wanted, "tile_id")
    return (
        joined.withColumn("value", pick_column("column_name", cols))
        .filter(F.col("value").isNotNull())
        .select("tile_id", "column_name", "h3index", "value")
    )


def tile_payloads(cells: DataFrame, keys=("tile_id", "column_name")) -> DataFrame:
    """One payload per key from ``(keys, h3index, value)`` rows: ``(keys, n_entries, payload)``."""
    agg = cells.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_entries"),
        collect_entries(C.to_hex(F.col("h3index")), F.col("value")).alias("entries"),
    )
    return agg.select(*keys, "n_entries", payload_json("entries").alias("payload"))


def tile_json(wanted: DataFrame, layer: DataFrame, step: int = TILE_STEP) -> DataFrame:
    """Payload of every wanted ``(tile_id, column_name)``; tiles without rows give ``[]``."""
    payloads = tile_payloads(tile_cells(wanted, layer, step))
    return wanted.join(payloads, ["tile_id", "column_name"], "left").select(
        "tile_id", "column_name", F.coalesce("payload", F.lit("[]")).alias("payload")
    )


def column_tiles(layer: DataFrame, column: str, step: int = TILE_STEP) -> DataFrame:
    """Every non-empty tile of one value column: ``(tile_id, tile_res, n_entries, payload)``."""
    rows = with_tile(layer.filter((F.col("res") >= step) & F.col(column).isNotNull()), step, "tile_id")
    rows = rows.select("tile_id", "h3index", F.col(column).cast("double").alias("value"))
    out = tile_payloads(rows, keys=("tile_id",))
    return out.withColumn("tile_res", C.resolution(F.col("tile_id")))


def all_column_tiles(layer: DataFrame, step: int = TILE_STEP) -> DataFrame:
    """Every non-empty tile of every value column in one scan: ``(column_name, tile_id, tile_res, n_entries, payload)``.

    Rows are unpivoted with ``stack`` (null values dropped) and grouped once by
    ``(column, tile)``.
    """
    cols = value_columns(layer)
    rows = with_tile(layer.filter(F.col("res") >= step), step, "tile_id")
    parts = ", ".join(f"'{c}', CAST({c} AS DOUBLE)" for c in cols)
    long = rows.selectExpr("tile_id", "h3index", f"stack({len(cols)}, {parts}) as (column_name, value)")
    out = tile_payloads(long.filter(F.col("value").isNotNull()), keys=("column_name", "tile_id"))
    return out.withColumn("tile_res", C.resolution(F.col("tile_id")))


def decode_payloads(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Explode JSON payloads back into ``(h3index, value)`` rows, keeping other columns."""
    parsed = payloads.withColumn("__entries", F.from_json(F.col(payload_col), "array<map<string,double>>"))
    one = parsed.select(*[c for c in payloads.columns if c != payload_col], F.explode("__entries").alias("__m"))
    kv = one.select(*[c for c in one.columns if c != "__m"], F.explode("__m").alias("__k", "value"))
    return kv.withColumn("h3index", C.hex_to_cell(F.col("__k"))).drop("__k")
