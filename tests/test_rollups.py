"""Cleaning, roll-ups, pyramids and compaction on hand-computed cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexloom.operators import clean as cl
from hexloom.operators import rollup as ru

CASCADE = [("872834700ffffff", 1.0), ("872834701ffffff", 2.0), ("872834702ffffff", 3.0), ("872834708ffffff", 10.0)]


def _lines(spark, rows, dataset="d"):
    return spark.createDataFrame([(dataset, h, v) for h, v in rows], "dataset string, h3index string, value double")


def _as_dict(df, res=None):
    rows = df.collect()
    return {(format(r.h3index, "x")): r.value for r in rows if res is None or r.res == res}


def test_cleaning_drops_bad_lines_and_keeps_largest(spark):
    rows = [("85283473fffffff", 2.0), ("599686042433355775", 5.0), (None, 3.0), ("85283477fffffff", 0.0),
            ("85283477fffffff", -1.0), ("85283477fffffff", float("nan")), ("85283477fffffff", None), ("85zz", 4.0)]
    out = cl.clean_cells(_lines(spark, rows))
    assert _as_dict(out) == {"85283473fffffff": 5.0}
    again = cl.clean_cells(out.select("dataset", F.col("h3index").cast("string").alias("h3index"), "value"))
    assert _as_dict(again) == _as_dict(out)


def test_dedup_keeps_nan_only_when_nothing_else(spark):
    rows = [("85283473fffffff", float("nan")), ("85283477fffffff", float("nan")), ("85283477fffffff", 1.5),
            ("8528347bfffffff", None)]
    got = {format(r.h3index, "x"): r.value for r in cl.dedup_cells(_lines(spark, rows)).collect()}
    assert got["85283477fffffff"] == 1.5 and got["85283473fffffff"] != got["85283473fffffff"]
    assert got["8528347bfffffff"] is None


@pytest.mark.parametrize(
    "agg,level6,level5",
    [
        ("sum", {"862834707ffffff": 6.0, "86283470fffffff": 10.0}, {"85283473fffffff": 16.0}),
        ("mean", {"862834707ffffff": 2.0, "86283470fffffff": 10.0}, {"85283473fffffff": 6.0}),
        ("count", {"862834707ffffff": 3.0, "86283470fffffff": 1.0}, {"85283473fffffff": 2.0}),
    ],
)
def test_pyramid_cascades_level_by_level(spark, agg, level6, level5):
    clean = cl.clean_cells(_lines(spark, CASCADE))
    pyr = ru.pyramid(clean, 5, agg)
    assert _as_dict(pyr, 6) == level6
    assert _as_dict(pyr, 5) == level5
    assert len(_as_dict(pyr, 7)) == 4


def test_pyramid_without_overviews_is_the_base(spark):
    clean = cl.clean_cells(_lines(spark, CASCADE))
    assert len(ru.pyramid(clean, None, "sum").collect()) == 4


def test_sum_is_conserved_at_every_level(spark, small):
    lines = spark.read.parquet(f"{small}/cell_rows.parquet")
    pyr = ru.pyramid(cl.clean_cells(lines), 0, "sum")
    totals = pyr.groupBy("dataset", "res").agg(F.sum("value").alias("t")).collect()
    per = {}
    for r in totals:
        per.setdefault(r.dataset, []).append(r.t)
    for vals in per.values():
        assert max(vals) - min(vals) <= 1e-6 * max(vals)


def test_direct_rollup_ignores_coarser_datasets(spark):
    clean = cl.clean_cells(_lines(spark, CASCADE) .unionByName(_lines(spark, [("85283473fffffff", 1.0)], "coarse")))
    out = ru.rollup_finest(clean, 6, "sum").collect()
    assert {r.dataset for r in out} == {"d"}


def test_unknown_aggregation_is_rejected(spark):
    clean = cl.clean_cells(_lines(spark, CASCADE))
    with pytest.raises(ValueError):
        ru.rollup(clean, 5, "median")


def _kids(parent_hex):
    p = int(parent_hex, 16)
    res = ((p >> 52) & 15) + 1
    base = (p & ~(15 << 52)) | (res << 52)
    shift = 45 - 3 * res
    return [format((base & ~(7 << shift)) | (d << shift), "x") for d in range(7)]


def test_relative_area_of_a_full_set_of_ones_is_near_one(spark):
    from hexloom.functions import h3core as H

    ones = [(h, 1.0) for h in _kids("862834707ffffff")]
    clean = cl.clean_cells(_lines(spark, ones))
    got = ru.rollup(clean.select("dataset", "h3index", "value"), 6, "relative_area").collect()
    assert len(got) == 1 and abs(got[0].value - 1.0) < 0.02
    kids = np.array([int(h, 16) for h, _ in ones], np.int64)
    want = H.cell_area_km2(kids).sum() / H.cell_area_km2(np.array([0x862834707FFFFFF], np.int64))[0]
    assert abs(got[0].value - want) <= 1e-9 * want


def test_five_levels_take_one_exchange_and_equal_levels_stored_one_by_one(spark, small, tmp_path, capsys):
    cells = cl.clean_cells(spark.read.parquet(f"{small}/cell_rows.parquet"))
    rows = spark.createDataFrame([("d", 0x8A2A1072B59FFFF, 10, 1.0)], "dataset string, h3index long, res int, value double")
    ru.next_levels(rows, 5, "mean").explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    for agg in ru.AGGREGATIONS:
        want = ru.pyramid_materialized(spark, cells, 2, agg, str(tmp_path / agg))
        both = ru.pyramid(cells, 2, agg).withColumnRenamed("value", "v").join(want, ["dataset", "h3index", "res"], "full")
        assert both.where("v IS NULL OR value IS NULL OR abs(v - value) > 1e-9 * abs(value)").count() == 0
    assert ru.pyramid(cells.limit(0), 2).count() == 0
