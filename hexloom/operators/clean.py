"""Cleaning of raw cell lines, in the order the converter applies it.

Raw cell files hold lines ``(dataset, h3index text, value)``.  Cleaning drops
lines with nulls, renames to the canonical ``(h3index, value)`` form, keeps
positive values and keeps one row per cell.  Each step is its own function so
jobs can use them apart; :func:`clean_cells` chains them.

All steps are narrow projections and filters except the de-duplication, which
is one aggregation keyed by ``(dataset, h3index)`` with map-side combining, so
a dataset holding a large share of all lines does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions import cells as C


def drop_null_lines(lines: DataFrame) -> DataFrame:
    """Lines with no null in any column; NaN and junk text stay.

    ``DataFrame.dropna`` would also drop NaN, so nulls are tested explicitly.
    """
    cond = F.lit(True)
    for c in lines.columns:
        cond = cond & F.col(c).isNotNull()
    return lines.filter(cond)


def canonical_cells(lines: DataFrame, id_col: str = "h3index", value_col: str = "value") -> DataFrame:
    """The two-column form ``(h3index long, value double)``, one row per line.

    Ids are parsed from hex or decimal text; text that is not a valid cell
    becomes a null id.
    """
    out = C.with_cell(lines, id_col, "__cell")
    return out.select(F.col("__cell").alias("h3index"), F.col(value_col).cast("double").alias("value"))


def positive_value(value_col: str = "value"):
    """Predicate: the value is not null, not NaN and strictly positive."""
    v = F.col(value_col)
    return v.isNotNull() & ~F.isnan(v) & (v > 0)


def positive_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines whose value is positive; zeros, negatives, NaN and nulls are dropped."""
    return lines.filter(positive_value(value_col))


def largest_value(value_col: str = "value"):
    """Aggregate: the largest non-NaN value; NaN if only NaN was seen; null if only nulls."""
    v = F.col(value_col)
    return F.coalesce(
        F.max(F.when(~F.isnan(v), v)),
        F.max(F.when(F.isnan(v), F.lit(float("nan")))),
    )


def dedup_cells(lines: DataFrame, keys=("dataset",), id_col: str = "h3index", value_col: str = "value") -> DataFrame:
    """One row per ``(keys, cell)``, deterministically the largest value.

    Lines whose id is null or not a valid cell are dropped; hex and decimal
    spellings of a cell are the same cell.
    """
    parsed = C.with_cell(lines, id_col, "__cell").filter(F.col("__cell").isNotNull())
    return parsed.groupBy(*keys, F.col("__cell").alias("h3index")).agg(largest_value(value_col).alias("value"))


def clean_cells(lines: DataFrame, keys=("dataset",), id_col: str = "h3index", value_col: str = "value") -> DataFrame:
    """Valid ids, positive values, one row per cell with its largest value, plus ``res``.

    Returns ``(*keys, h3index, res, value)``.  Cleaning twice changes nothing.
    """
    parsed = C.with_cell(lines, id_col, "__cell")
    kept = parsed.filter(F.col("__cell").isNotNull() & positive_value(value_col))
    out = kept.groupBy(*keys, F.col("__cell").alias("h3index")).agg(F.max(value_col).alias("value"))
    return out.select(*keys, "h3index", C.resolution("h3index").alias("res"), "value")


def at_finest_level(cells: DataFrame, keys=("dataset",)) -> DataFrame:
    """Rows at the finest level present for their key (``res`` column required).

    The per-key maximum is a tiny aggregate joined back on the key; adaptive
    execution broadcasts it after measuring it, so a key holding a large share
    of the rows is never gathered into one task.  Both sides of the join read
    ``cells``, so pass stored rows where computing them is dear.
    """
    if not keys:
        finest = cells.agg(F.max("res").alias("__finest"))
        return cells.join(finest, cells["res"] == finest["__finest"], "left_semi")
    finest = cells.groupBy(*keys).agg(F.max("res").alias("res"))
    return cells.join(finest, [*keys, "res"]).select(*cells.columns)
