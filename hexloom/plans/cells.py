"""Jobs over raw cell files: cleaning, ids, roll-ups, pyramids, compaction and comparisons.

Each job takes a session and the folder holding the input tables and returns
a DataFrame.  Jobs that store data take the path to store it at, replace what
an earlier run left there, and return what they stored, read back.  Without a
path they use a new folder below the session's shared checkpoint folder (see
:mod:`hexloom.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.functions import cells as C
from hexloom.operators import clean as cl
from hexloom.operators import compact as cp
from hexloom.operators import layers as ly
from hexloom.operators import refresh
from hexloom.operators import rollup as ru
from hexloom.operators import tiles as tl
from hexloom.plans import cell_sql as Q
from hexloom.plans.io import read_table
from hexloom.session import checkpointed, work_dir
from hexloom.sources import csv as csv_io
from hexloom.sources import jdbc as jdbc_io
from hexloom.sources import tables as tbl


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "cell_rows")


def _closest_pair(lines: DataFrame) -> tuple[str, str]:
    """The two cell files that share the most clean cells, by name; the first two files if none share any."""
    clean = cl.clean_cells(lines).filter(F.col("res") >= 5)
    # Cells are counted by the set of files that hold them; pairs come from those few sets.
    files = clean.groupBy("h3index").agg(F.sort_array(F.collect_list("dataset")).alias("files"))
    sets = files.filter(F.size("files") > 1).groupBy("files").agg(F.count(F.lit(1)).alias("n"))
    pairs = sets.select("n", "files", F.explode("files").alias("a")).select("n", "a", F.explode("files").alias("b"))
    shared = pairs.filter(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.sum("n").alias("n"))
    best = shared.orderBy(F.desc("n"), "a", "b").first()
    if best is not None:
        return best["a"], best["b"]
    names = [r[0] for r in lines.select("dataset").distinct().orderBy("dataset").limit(2).collect()]
    return names[0], names[-1]


def cells_drop_nulls(spark: SparkSession, path: str) -> DataFrame:
    """Cell lines with no null field."""
    return cl.drop_null_lines(_lines(spark, path))


def cells_canonical(spark: SparkSession, path: str) -> DataFrame:
    """Cell lines as ``(h3index long, value)``; invalid ids become null."""
    return cl.canonical_cells(_lines(spark, path))


def cells_positive(spark: SparkSession, path: str) -> DataFrame:
    """Cell lines with a positive value."""
    return cl.positive_lines(_lines(spark, path))


def cells_dedup(spark: SparkSession, path: str) -> DataFrame:
    """One row per dataset and valid cell with its largest value."""
    return cl.dedup_cells(_lines(spark, path))


def clean_cells(spark: SparkSession, path: str) -> DataFrame:
    """Clean cells of every cell file: valid ids, positive values, largest value per cell."""
    return cl.clean_cells(_lines(spark, path))


def normalize_cell_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every distinct id text with its validity, integer id and canonical hex."""
    raw = _lines(spark, path).select(F.col("h3index").alias("raw")).filter(F.col("raw").isNotNull()).distinct()
    out = C.with_cell(raw, "raw", "h3index")
    return out.select("raw", F.col("h3index").isNotNull().alias("valid"), "h3index", C.to_hex(F.col("h3index")).alias("hex"))


def with_resolution(spark: SparkSession, path: str) -> DataFrame:
    """Each distinct valid cell of the cell files with its resolution."""
    cells = C.with_cell(_lines(spark, path).select("h3index"), "h3index", "__c")
    ids = cells.select(F.col("__c").alias("h3index")).filter(F.col("h3index").isNotNull()).distinct()
    return ids.select("h3index", C.resolution(F.col("h3index")).alias("res"))


def with_parent(spark: SparkSession, path: str, res: int = 5) -> DataFrame:
    """Each distinct served cell with its ancestor at ``res``."""
    ids = read_table(spark, path, "layer_cells").select("h3index").distinct()
    return ids.select("h3index", C.parent(F.col("h3index"), res).alias("parent"))


def _clean(spark: SparkSession, path: str) -> DataFrame:
    return cl.clean_cells(_lines(spark, path))


def rollup_sum(spark: SparkSession, path: str, res: int = 5) -> DataFrame:
    """Sum of each dataset's finest clean cells per parent at ``res``."""
    return ru.rollup_finest(_clean(spark, path), res, "sum")


def rollup_mean(spark: SparkSession, path: str, res: int = 5) -> DataFrame:
    """Mean of each dataset's finest clean cells per parent at ``res``."""
    return ru.rollup_finest(_clean(spark, path), res, "mean")


def rollup_count(spark: SparkSession, path: str, res: int = 5) -> DataFrame:
    """Number of each dataset's finest clean cells per parent at ``res``."""
    return ru.rollup_finest(_clean(spark, path), res, "count")


def rollup_relative_area(spark: SparkSession, path: str, res: int = 5) -> DataFrame:
    """Area-weighted roll-up of each dataset's finest clean cells to ``res``."""
    return ru.rollup_finest(_clean(spark, path), res, "relative_area")


def pyramid(spark: SparkSession, path: str, last_res: int = 0, agg: str = "mean") -> DataFrame:
    """Each dataset's clean base cells plus cascaded overviews down to ``last_res``."""
    return ru.pyramid(_clean(spark, path), last_res, agg)


def pyramid_materialized(
    spark: SparkSession, path: str, last_res: int = 0, agg: str = "mean", out: str | None = None
) -> DataFrame:
    """The pyramid with each level stored at ``out`` and read back before the next; a stopped run resumes."""
    out = out or work_dir(spark, "pyramid")
    return ru.pyramid_materialized(spark, _clean(spark, path), last_res, agg, out)


def _finest_clean(spark: SparkSession, path: str) -> DataFrame:
    return cl.at_finest_level(checkpointed(_clean(spark, path))).select("dataset", "h3index", "value")


def compact_cells(spark: SparkSession, path: str) -> DataFrame:
    """Each dataset's finest clean cells, compacted."""
    return cp.compact(_finest_clean(spark, path))


def uncompact_cells(spark: SparkSession, path: str) -> DataFrame:
    """The compacted cells expanded back to each dataset's finest level."""
    clean = checkpointed(_clean(spark, path))
    finest = clean.groupBy("dataset").agg(F.max("res").alias("__finest"))
    compacted = cp.compact(cl.at_finest_level(clean).select("dataset", "h3index", "value"))
    keyed = compacted.join(finest, "dataset")
    return cp.uncompact(keyed, F.col("__finest"))


def dataset_quality_report(spark: SparkSession, path: str) -> DataFrame:
    """Profile of every cell file before loading."""
    return ly.quality_report(_lines(spark, path))


def _clean_of(lines: DataFrame, dataset: str) -> DataFrame:
    return cl.clean_cells(lines.filter(F.col("dataset") == dataset)).select("h3index", "res", "value")


def layer_diff(spark: SparkSession, path: str, old: str | None = None, new: str | None = None) -> DataFrame:
    """Cells added, removed or changed between two cell files (default: the two that share most cells)."""
    lines = _lines(spark, path)
    if old is None or new is None:
        old, new = _closest_pair(lines)
    return ly.layer_diff(_clean_of(lines, old), _clean_of(lines, new))


def dataset_overlay(
    spark: SparkSession, path: str, a: str | None = None, b: str | None = None, res: int = 5, agg: str = "sum"
) -> DataFrame:
    """Two cell files rolled up to ``res`` and paired cell by cell (default: the two that share most cells)."""
    lines = _lines(spark, path)
    if a is None or b is None:
        a, b = _closest_pair(lines)
    return ly.overlay(_clean_of(lines, a), _clean_of(lines, b), res, agg)


def cell_table_merge(
    spark: SparkSession, path: str, stored: str | None = None, incoming: str | None = None, table: str | None = None
) -> DataFrame:
    """Store one cell file in a cell table, upsert another into it, return the table."""
    lines = _lines(spark, path)
    if stored is None or incoming is None:
        stored, incoming = _closest_pair(lines)
    table = table or work_dir(spark, "cell-table")
    ly.merge_cells(_clean_of(lines, stored), table, "old")
    ly.merge_cells(_clean_of(lines, incoming), table, "new")
    return ly.read_cell_table(spark, table)


def tile_refresh(
    spark: SparkSession, path: str, stored: str | None = None, incoming: str | None = None, out: str | None = None
) -> DataFrame:
    """Update a stored layer with a new cell file and return the tiles this changes, at every zoom.

    The layer at ``out`` keeps its cells, overviews and tiles for the next
    update.  Where there is none yet, it starts with the cell file ``stored``.
    """
    lines = _lines(spark, path)
    if stored is None or incoming is None:
        stored, incoming = _closest_pair(lines)
    out = out or work_dir(spark, "layer")
    if not refresh.has_layer(spark, out):
        refresh.store_layer(_clean_of(lines, stored), out)
    return refresh.refresh(spark, _clean_of(lines, incoming), out)


def pyramid_parameters(spark: SparkSession, path: str) -> DataFrame:
    """At which level each pair of cell files meets, to choose levels and files for comparisons."""
    return ly.meeting_levels(_clean(spark, path))


def wide_layer_build(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """All cell files combined into one table of cells, stored by level and tile at ``out``."""
    out = out or work_dir(spark, "wide-layer")
    tbl.write_by_tile(tbl.with_tile_key(ly.wide_layer(_clean(spark, path))), out)
    return spark.read.parquet(out).select("h3index", F.col("res").cast("int"), "layers")


def dataset_tiles_all_zooms(
    spark: SparkSession, path: str, dataset: str = "population_count_r10", agg: str = "mean", out: str | None = None
) -> DataFrame:
    """Every tile of one cell file at every zoom as JSON, written partitioned by tile level."""
    lines = _lines(spark, path).filter(F.col("dataset") == dataset)
    pyr = ru.pyramid(cl.clean_cells(lines), 0, agg)
    tiles = tl.column_tiles(pyr.select("h3index", "res", "value"), "value")
    out = out or work_dir(spark, "dataset-tiles")
    tiles.select(C.to_hex(F.col("tile_id")).alias("tile"), "tile_res", "n_entries", "payload").write.mode(
        "overwrite"
    ).partitionBy("tile_res").json(out, compression="gzip")
    back = spark.read.schema("tile string, n_entries long, payload string, tile_res int").json(out)
    return back.select("tile", F.col("tile_res").cast("int"), "n_entries", "payload")


def cell_csv_sink(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write clean cells as decimal-id CSV per dataset: the finest level with a header, coarser levels appended."""
    clean = checkpointed(_clean(spark, path))
    finest = clean.groupBy("dataset").agg(F.max("res").alias("__finest"))
    keyed = clean.join(finest, "dataset")
    out = out or work_dir(spark, "cell-csv")
    csv_io.write_cell_csv(keyed.filter(F.col("res") == F.col("__finest")), out, "overwrite")
    csv_io.write_cell_csv(keyed.filter(F.col("res") < F.col("__finest")), out, "append")
    return csv_io.read_written_cell_csv(spark, out)


def cell_file_load(
    spark: SparkSession, path: str, dataset: str = "population_count_r10", table: str | None = None
) -> DataFrame:
    """Load one cell file into the layer table stored at ``table``, replacing its contents; return the table.

    Lines without a valid id go to ``<table>-quarantine``.
    """
    lines = _lines(spark, path).filter(F.col("dataset") == dataset).select("h3index", "value")
    table = table or work_dir(spark, "layer-table")
    tbl.load_cell_file(lines, table, f"{table}-quarantine")
    return spark.read.parquet(table).select("h3index", "value", F.col("res").cast("int"))


def cell_jdbc(spark: SparkSession, path: str, dataset: str = "population_count_r10", res: int = 10) -> DataFrame:
    """Write one loaded cell file to an in-process Derby database and read one level back.

    The embedded in-memory database lives in this process only; on a cluster
    pass a real database URL to :mod:`hexloom.sources.jdbc` instead.
    """
    lines = _lines(spark, path).filter(F.col("dataset") == dataset).select("h3index", "value")
    cells = C.with_cell(lines, "h3index", "__c").filter(F.col("__c").isNotNull())
    cells = cells.select(F.col("__c").alias("h3index"), F.col("value").cast("double"), C.resolution(F.col("__c")).alias("res"))
    import uuid

    url = f"jdbc:derby:memory:hexloom{uuid.uuid4().hex[:8]};create=true"
    driver = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    jdbc_io.write_cells_jdbc(cells, url, "CELLS", **driver)
    return jdbc_io.read_level_jdbc(spark, url, "CELLS", res, **driver)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.
CELL_LINES_WITHOUT_NULLS_SQL = (
    "SELECT dataset, h3index, value FROM cell_rows "
    "WHERE dataset IS NOT NULL AND h3index IS NOT NULL AND value IS NOT NULL"
)

CANONICAL_CELL_LINES_SQL = f"SELECT {Q.cell_of('h3index')} AS h3index, value FROM cell_rows"

POSITIVE_CELL_LINES_SQL = "SELECT dataset, h3index, value FROM cell_rows WHERE value > 0 AND NOT isnan(value)"

LARGEST_VALUE_PER_CELL_SQL = f"""
SELECT dataset, cell AS h3index,
       coalesce(max(value) FILTER (WHERE NOT isnan(value)), max(value) FILTER (WHERE isnan(value))) AS value
FROM (SELECT dataset, {Q.cell_of('h3index')} AS cell, value FROM cell_rows)
WHERE cell IS NOT NULL GROUP BY dataset, cell
"""

CLEAN_CELLS_SQL = f"WITH {Q.clean_cells_cte()} SELECT dataset, h3index, res, value FROM clean"

ID_TEXT_FORMS_SQL = f"""
SELECT raw, cell IS NOT NULL AS valid, cell AS h3index, CASE WHEN cell IS NOT NULL THEN {Q.hex_text('cell')} END AS hex
FROM (SELECT raw, {Q.cell_of('raw')} AS cell FROM (SELECT DISTINCT h3index AS raw FROM cell_rows WHERE h3index IS NOT NULL))
"""

CELL_RESOLUTIONS_SQL = f"""
SELECT DISTINCT cell AS h3index, {Q.res_of('cell')}::INTEGER AS res
FROM (SELECT {Q.cell_of('h3index')} AS cell FROM cell_rows) WHERE cell IS NOT NULL
"""

SERVED_CELL_PARENTS_SQL = f"SELECT h3index, {Q.parent('h3index', '5')} AS parent FROM (SELECT DISTINCT h3index FROM layer_cells)"


def _rollup_sql(measure: str, res: int = 5) -> str:
    return (
        f"WITH {Q.clean_cells_cte()}, {Q.finest_cte()} "
        f"SELECT dataset, {Q.parent('h3index', str(res))} AS h3index, {measure}::DOUBLE AS value "
        f"FROM finest WHERE res >= {res} GROUP BY 1, 2"
    )


ROLLUP_SUM_TO_5_SQL = _rollup_sql("sum(value)")
ROLLUP_MEAN_TO_5_SQL = _rollup_sql("avg(value)")
ROLLUP_COUNT_TO_5_SQL = _rollup_sql("count(*)")


def _pyramid_sql(measure: str, last: int = 0) -> str:
    ctes = [Q.clean_cells_cte(), Q.finest_cte()]
    for r in range(15, last - 1, -1):
        base = f"SELECT dataset, h3index, value FROM finest WHERE res = {r}"
        if r < 15:
            up = (
                f"SELECT dataset, {Q.parent('h3index', str(r))} AS h3index, {measure}::DOUBLE AS value "
                f"FROM l{r + 1} GROUP BY 1, 2"
            )
            base = f"{base} UNION ALL {up}"
        ctes.append(f"l{r} AS ({base})")
    union = " UNION ALL ".join(f"SELECT dataset, h3index, {r} AS res, value FROM l{r}" for r in range(15, last - 1, -1))
    return f"WITH {', '.join(ctes)} SELECT dataset, h3index, res::INTEGER AS res, value FROM ({union})"


MEAN_PYRAMID_TO_0_SQL = _pyramid_sql("avg(value)")

DATASET_QUALITY_SQL = f"""
WITH p AS (SELECT dataset, h3index, value, {Q.cell_of('h3index')} AS cell FROM cell_rows),
lines AS (
  SELECT dataset, count(*) AS n_lines,
         count(*) FILTER (WHERE h3index IS NULL) AS n_null_id,
         count(*) FILTER (WHERE h3index IS NOT NULL AND cell IS NULL) AS n_invalid_id,
         count(*) FILTER (WHERE value IS NULL) AS n_null_value,
         count(*) FILTER (WHERE isnan(value)) AS n_nan,
         count(*) FILTER (WHERE value <= 0) AS n_nonpositive,
         min({Q.res_of('cell')})::INTEGER AS min_res, max({Q.res_of('cell')})::INTEGER AS max_res
  FROM p GROUP BY dataset),
dist AS (SELECT dataset, count(*) AS n_distinct FROM (SELECT DISTINCT dataset, h3index, value FROM cell_rows) GROUP BY dataset),
cells AS (SELECT dataset, count(*) AS n_cells, count(*) FILTER (WHERE nv >= 2) AS n_conflicts
          FROM (SELECT dataset, cell, count(DISTINCT value) AS nv FROM p WHERE cell IS NOT NULL GROUP BY 1, 2) GROUP BY dataset)
SELECT l.dataset, n_lines, n_null_id, n_invalid_id, n_null_value, n_nan, n_nonpositive, n_lines - d.n_distinct AS n_repeated,
       coalesce(c.n_cells, 0) AS n_cells, coalesce(c.n_conflicts, 0) AS n_conflicts, min_res, max_res
FROM lines l JOIN dist d ON l.dataset = d.dataset LEFT JOIN cells c ON l.dataset = c.dataset
"""

# The two cell files that share the most clean cells at level 5 or finer.
_CLOSEST_PAIR = """
pair AS (SELECT a.dataset AS first, b.dataset AS second FROM clean a JOIN clean b ON a.h3index = b.h3index AND a.dataset < b.dataset
         WHERE a.res >= 5 GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1)
"""

CELL_FILE_MEETINGS_SQL = f"""
WITH {Q.clean_cells_cte()},
up AS (SELECT DISTINCT dataset, l AS level, {Q.parent('h3index', 'l')} AS cell, res = l AS own
       FROM clean, (SELECT unnest(range(5, 16)) AS l) WHERE l <= res),
held AS (SELECT dataset, level, cell, bool_or(own) AS own FROM up GROUP BY ALL),
met AS (SELECT a.dataset AS dataset_a, b.dataset AS dataset_b, a.level, count(*) AS n_cells,
               count(*) FILTER (WHERE a.own AND b.own) AS n_same
        FROM held a JOIN held b ON a.cell = b.cell AND a.dataset <= b.dataset GROUP BY 1, 2, 3)
SELECT dataset_a, dataset_b, max(level)::INTEGER AS level, max_by(n_cells, level) AS n_cells, sum(n_same)::BIGINT AS n_same
FROM met GROUP BY 1, 2
"""

WIDE_LAYER_SQL = f"""
WITH {Q.clean_cells_cte()}
SELECT h3index, res, list({{'dataset': dataset, 'value': value}} ORDER BY dataset) AS layers FROM clean GROUP BY 1, 2
"""

CELL_FILE_DIFF_SQL = f"""
WITH {Q.clean_cells_cte()}, {_CLOSEST_PAIR},
o AS (SELECT h3index, value FROM clean WHERE dataset = (SELECT first FROM pair)),
n AS (SELECT h3index, value FROM clean WHERE dataset = (SELECT second FROM pair))
SELECT coalesce(o.h3index, n.h3index) AS h3index,
       CASE WHEN o.h3index IS NULL THEN 'added' WHEN n.h3index IS NULL THEN 'removed' ELSE 'changed' END AS status,
       o.value AS old_value, n.value AS new_value
FROM o FULL OUTER JOIN n ON o.h3index = n.h3index
WHERE o.h3index IS NULL OR n.h3index IS NULL OR o.value <> n.value
"""

CELL_FILE_OVERLAY_SQL = f"""
WITH {Q.clean_cells_cte()}, {_CLOSEST_PAIR},
a AS (SELECT {Q.parent('h3index', '5')} AS p, sum(value) AS v, count(*) AS n FROM clean
      WHERE dataset = (SELECT first FROM pair) AND res >= 5 GROUP BY 1),
b AS (SELECT {Q.parent('h3index', '5')} AS p, sum(value) AS v, count(*) AS n FROM clean
      WHERE dataset = (SELECT second FROM pair) AND res >= 5 GROUP BY 1)
SELECT a.p AS h3index, a.v AS value_a, b.v AS value_b, a.n AS n_a, b.n AS n_b FROM a JOIN b ON a.p = b.p
"""

CELL_TABLE_AFTER_MERGE_SQL = f"""
WITH {Q.clean_cells_cte()}, {_CLOSEST_PAIR},
o AS (SELECT h3index, res, value FROM clean WHERE dataset = (SELECT first FROM pair)),
n AS (SELECT h3index, res, value FROM clean WHERE dataset = (SELECT second FROM pair))
SELECT h3index, res, value, 'new' AS source FROM n
UNION ALL SELECT h3index, res, value, 'old' AS source FROM o WHERE h3index NOT IN (SELECT h3index FROM n)
"""

CLEAN_CELLS_AS_CSV_SQL = f"WITH {Q.clean_cells_cte()} SELECT dataset, h3index, value FROM clean"

LOADED_CELL_FILE_SQL = f"""
SELECT cell AS h3index, value, {Q.res_of('cell')}::INTEGER AS res
FROM (SELECT {Q.cell_of('h3index')} AS cell, value FROM cell_rows WHERE dataset = 'population_count_r10')
WHERE cell IS NOT NULL
"""

LOADED_LEVEL_10_SQL = f"""
SELECT cell AS h3index, CASE WHEN NOT isnan(value) THEN value END AS value, {Q.res_of('cell')}::INTEGER AS res
FROM (SELECT {Q.cell_of('h3index')} AS cell, value FROM cell_rows WHERE dataset = 'population_count_r10')
WHERE cell IS NOT NULL AND {Q.res_of('cell')} = 10
"""

COMPACT_OR_EXPANDED_BASE_SQL = f"WITH {Q.clean_cells_cte()}, {Q.finest_cte()} SELECT dataset, h3index, value FROM finest"
