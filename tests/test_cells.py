"""Cell id parsing, validation and hierarchy as Spark expressions."""

from __future__ import annotations

from pyspark.sql import functions as F

from hexloom.functions import cells as C


def _one(spark, rows, schema, *cols):
    return spark.createDataFrame(rows, schema).select(*cols).collect()


def test_spellings_of_one_cell_parse_alike(spark):
    texts = ["599686042433355775", "85283473fffffff", "85283473FFFFFFF", " 85283473fffffff\t", "000599686042433355775"]
    df = C.with_cell(spark.createDataFrame([(t,) for t in texts], "t string"), "t", "c")
    assert {r.c for r in df.collect()} == {599686042433355775}


def test_junk_and_out_of_range_ids_are_null(spark):
    junk = ["85zz", "0", "", None, "NULL", "nan", "-5", "99999999999999999999999", "85283473fffffff0", "{h3index}"]
    df = C.with_cell(spark.createDataFrame([(t,) for t in junk], "t string"), "t", "c")
    assert all(r.c is None for r in df.collect())


def test_pentagon_cells_never_start_with_digit_one(spark):
    # 0x8009fffffffffff is pentagon base cell 4; its child in direction 1 does not exist.
    rows = [(0x8009FFFFFFFFFFF,), (0x81083FFFFFFFFFF,), (0x81087FFFFFFFFFF,), (0x82906FFFFFFFFFF,)]
    got = _one(spark, rows, "c long", C.is_valid_cell(F.col("c")).alias("v"))
    assert [r.v for r in got] == [True, True, False, False]


def test_unused_digits_must_be_seven(spark):
    # level-5 cell with its sixth digit cleared to 0 instead of 7
    bad = 0x85283473FFFFFFF & ~(7 << (45 - 3 * 6))
    got = _one(spark, [(0x85283473FFFFFFF,), (bad,)], "c long", C.is_valid_cell(F.col("c")).alias("v"))
    assert [r.v for r in got] == [True, False]


def test_ancestors_follow_the_bit_layout(spark):
    got = _one(
        spark,
        [(0x87283472BFFFFFF,)],
        "c long",
        *[C.to_hex(C.parent(F.col("c"), r)).alias(f"p{r}") for r in range(8, -2, -1)],
    )[0]
    assert [got[f"p{r}"] for r in range(8, -2, -1)] == [
        None, "87283472bffffff", "86283472fffffff", "85283473fffffff", "8428347ffffffff",
        "832834fffffffff", "822837fffffffff", "81283ffffffffff", "8029fffffffffff", None,
    ]


def test_descendant_range_of_a_tile(spark):
    lo, hi = C.descendant_range(F.col("t"), 7)
    got = _one(spark, [(0x822837FFFFFFFFF,)], "t long", lo.alias("lo"), hi.alias("hi"))[0]
    assert (got.lo, got.hi) == (0x872830000000000, 0x872837FFFFFFFFF)


def test_children_of_pentagon_centre_skip_deleted_direction(spark):
    got = _one(spark, [(0x8009FFFFFFFFFFF,), (0x85283473FFFFFFF,)], "c long", F.size(C.children(F.col("c"))).alias("n"))
    assert [r.n for r in got] == [6, 7]
