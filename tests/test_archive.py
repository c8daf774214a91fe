"""Tile archives: single tiles by byte range, and archives that take each other's place."""

from __future__ import annotations

import gzip
import json
import os

from hexloom.plans import serving
from hexloom.sources import archive
from tests.compare import rows_of_spark, same_rows

TILE = "column_name string, tile string, tile_res int, n_entries long, payload string"


def test_archive_holds_every_tile_of_every_layer(spark, small, tmp_path):
    got = serving.tile_archive(spark, small, str(tmp_path)).cache()
    rows = serving.tile_decode(spark, small).groupBy("column_name", "tile").count()
    assert same_rows(rows_of_spark(got.select("column_name", "tile", "n_entries")), rows_of_spark(rows))[0]
    end = {}
    for r in got.orderBy("file", "byte_offset").collect():
        assert r.byte_offset == end.get(r.file, 0)  # no gap and no overlap
        end[r.file] = r.byte_offset + r.byte_length
        assert f"tile_res={r.tile_res}/" in r.file and len(json.loads(r.payload)) == r.n_entries
    assert all(os.path.getsize(name) == size for name, size in end.items())
    listed = [(r.column_name, r.tile) for r in archive.read_directory(spark, str(tmp_path)).collect()]
    assert len(listed) == got.count() and len(end) < len(listed)


def test_tiles_are_read_alone_and_replaced(spark, tmp_path):
    path = str(tmp_path)
    long = json.dumps([{"8a2a1072b59ffff": 1.5}] * 20_000)
    first = [("a", "852a1073fffffff", 5, 20_000, long), ("a", "8009fffffffffff", 0, 1, '[{"é":"NaN"}]'), ("b", "8009fffffffffff", 0, 0, "[]")]
    archive.write_archive(spark.createDataFrame(first, TILE), path, file_bytes=10)
    place = archive.read_directory(spark, path).where("tile_res = 5").first()
    with open(place.file, "rb") as f:
        f.seek(place.byte_offset)
        assert gzip.decompress(f.read(place.byte_length)).decode() == long
    assert archive.read_tile(spark, path, "a", "8009fffffffffff") == '[{"é":"NaN"}]'
    assert archive.read_tile(spark, path, "c", "8009fffffffffff") is None

    archive.write_archive(spark.createDataFrame([("c", "8009fffffffffff", 0, 0, "[]")], TILE), path)
    assert [r.column_name for r in archive.read_directory(spark, path).collect()] == ["c"]
    archive.write_archive(spark.createDataFrame([], TILE), path)
    assert archive.with_payloads(archive.read_directory(spark, path)).count() == 0
