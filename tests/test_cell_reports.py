"""Reports over many cell files, on small made-up lines."""

from __future__ import annotations

from hexloom.operators import layers

CELL = 0x85283473FFFFFFF


def _exchanges(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quality_report_spreads_lines_by_their_number(spark, monkeypatch):
    nan = float("nan")
    lines = [
        ("a", "85283473fffffff", 1.0), ("a", "85283473fffffff", 1.0), ("a", f" {CELL} ", 2.0), ("a", "junk", -1.0),
        ("a", None, None), ("a", None, None), ("b", "8009fffffffffff", nan), ("b", "8009FFFFFFFFFFF", nan),
        ("c", "85283473fffffff", 0.0), ("c", str(CELL), -0.0), ("c", str(CELL), None), ("d", None, 3.0),
    ]
    monkeypatch.setattr(layers, "LINES_PER_TASK", 2)
    report = layers.quality_report(spark.createDataFrame(lines, "dataset string, h3index string, value double"))
    assert {r.dataset: tuple(r)[1:] for r in report.collect()} == {
        "a": (6, 2, 1, 2, 0, 1, 2, 1, 1, 5, 5),
        "b": (2, 0, 0, 0, 2, 0, 0, 1, 0, 0, 0),
        "c": (3, 0, 0, 1, 0, 2, 0, 1, 0, 5, 5),
        "d": (1, 1, 0, 0, 0, 0, 0, 0, 0, None, None),
    }
    assert ", 6)" in _exchanges(report)  # 12 lines, two for each task


def test_meeting_levels_move_cells_once_by_their_number(spark, monkeypatch):
    six = [(CELL & ~(15 << 52) & ~(7 << 27)) | (6 << 52) | (d << 27) for d in (0, 1, 2)]  # children of the level-5 cell
    rows = [("a", six[0], 6, 1.0), ("a", six[1], 6, 1.0), ("b", six[1], 6, 5.0), ("b", six[2], 6, 5.0), ("c", CELL, 5, 1.0)]
    monkeypatch.setattr(layers, "CELLS_PER_TASK", 0.5)
    met = layers.meeting_levels(spark.createDataFrame(rows, "dataset string, h3index long, res int, value double"))
    assert {tuple(r) for r in met.collect()} == {
        ("a", "a", 6, 2, 2), ("b", "b", 6, 2, 2), ("c", "c", 5, 1, 1), ("a", "b", 6, 1, 1), ("a", "c", 5, 1, 0), ("b", "c", 5, 1, 0),
    }
    assert ", 10)" in _exchanges(met)  # 5 cells, two tasks for each
