"""Sources and sinks: cell CSV, GeoTIFF, stored layouts, JDBC."""

from __future__ import annotations

import os
import struct
import tempfile
import zlib

import numpy as np
from pyspark.sql import functions as F

from hexloom.sources import csv as csv_io
from hexloom.sources import tables as tbl


def test_csv_with_and_without_header_loses_no_line(spark):
    d = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{d}/a")
    os.makedirs(f"{d}/b")
    with open(f"{d}/a/part.csv", "w") as fh:
        fh.write("h3index,value\n85283473fffffff,1.5\n 599686042433355775\t,NaN\n,2\n\"\",3\n")
    with open(f"{d}/b/part.csv", "w") as fh:
        fh.write("85283473FFFFFFF,4\nh3index,5\n")
    df = csv_io.read_cell_csv_folders(spark, {"a": (f"{d}/a", True), "b": (f"{d}/b", False)})
    rows = sorted(
        ((r.dataset, r.h3index, "nan" if r.value != r.value else r.value) for r in df.collect()),
        key=repr,
    )
    want = [("a", None, 2.0), ("a", "", 3.0), ("a", " 599686042433355775\t", "nan"), ("a", "85283473fffffff", 1.5),
            ("b", "85283473FFFFFFF", 4.0), ("b", "h3index", 5.0)]
    assert rows == sorted(want, key=repr)


def test_many_csv_folders_take_one_scan_per_kind(spark):
    d = tempfile.mkdtemp(prefix="run-")
    folders = {}
    for k, name in enumerate(["plain", "with space", "a=b", "50%", "caf\u00e9", "0012", "same folder"]):
        path = folders["0012"][0] if name == "same folder" else f"{d}/{name}"
        header = k % 2 == 0 if name != "same folder" else folders["0012"][1]
        if name != "same folder":
            os.makedirs(path)
            for part in "xy":
                with open(f"{path}/part {part}.csv", "w") as fh:
                    fh.write(("h3index,value\n" if header else "") + f"{part}{k},{k}\n")
        folders[name] = (path, header)
    df = csv_io.read_cell_csv_folders(spark, folders)
    want = [(name, f"{p}{min(k, 5)}", float(min(k, 5))) for k, name in enumerate(folders) for p in "xy"]
    assert sorted(tuple(r) for r in df.collect()) == sorted(want)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(" csv") == 2


def test_csv_sink_header_only_on_overwrite(spark):
    d = tempfile.mkdtemp(prefix="run-") + "/cells"
    cells = spark.createDataFrame([("x", 599686042433355775, 1.0), ("x", 599686042433355775 + 1, 2.0)], "dataset string, h3index long, value double")
    csv_io.write_cell_csv(cells.limit(1), d, "overwrite")
    csv_io.write_cell_csv(cells.filter(F.col("value") == 2.0), d, "append")
    texts = []
    for root, _, files in os.walk(d):
        for f in files:
            if f.endswith(".csv"):
                texts.append(open(os.path.join(root, f)).read())
    assert sum(t.startswith("h3index,value") for t in texts) == 1
    back = csv_io.read_written_cell_csv(spark, d)
    assert sorted((r.h3index, r.value) for r in back.collect()) == [(599686042433355775, 1.0), (599686042433355776, 2.0)]


def write_tiff(path, arr, tiles, deflate, nodata, transform, big=False):
    """A minimal little-endian GeoTIFF (or BigTIFF) writer for made-up test rasters."""
    num, room, start = ("Q", 8, 16) if big else ("I", 4, 8)
    h, w = arr.shape
    cw, ch = (16, 16) if tiles else (w, 3)
    across, down = -(-w // cw), -(-h // ch)
    chunks = []
    for ty in range(down):
        for tx in range(across):
            full = np.zeros((ch, cw), "<f4")
            part = arr[ty * ch:(ty + 1) * ch, tx * cw:(tx + 1) * cw]
            full[: part.shape[0], : part.shape[1]] = part
            raw = full.tobytes() if tiles else full[: min(ch, h - ty * ch)].tobytes()
            chunks.append(zlib.compress(raw) if deflate else raw)
    pos = start
    body = b""
    offs = []
    for c in chunks:
        offs.append(pos + len(body))
        body += c
    a, b, c0, d, e, f = transform
    nd = (repr(nodata) + "\0").encode()
    entries = [(256, 4, [w]), (257, 4, [h]), (258, 3, [32]), (259, 3, [8 if deflate else 1]), (262, 3, [1]),
               (277, 3, [1]), (339, 3, [3])]
    if tiles:
        entries += [(322, 3, [cw]), (323, 3, [ch]), (324, 4, offs), (325, 4, [len(x) for x in chunks])]
    else:
        entries += [(273, 4, offs), (278, 4, [ch]), (279, 4, [len(x) for x in chunks])]
    entries += [(33550, 12, [a, -e, 0.0]), (33922, 12, [0.0, 0.0, 0.0, c0, f, 0.0]), (42113, 2, nd)]
    fmt = {3: "H", 4: "I", 12: "d", 2: "s"}
    ifd_pos = start + len(body)
    ifd = struct.pack("<Q" if big else "<H", len(entries))
    extra_pos = ifd_pos + len(ifd) + (4 + 2 * room) * len(entries) + room
    extra = b""
    for tag, typ, vals in entries:
        payload = vals if typ == 2 else struct.pack("<" + fmt[typ] * len(vals), *vals)
        if len(payload) <= room:
            ifd += struct.pack("<HH" + num, tag, typ, len(vals)) + payload.ljust(room, b"\0")
        else:
            ifd += struct.pack("<HH" + 2 * num, tag, typ, len(vals), extra_pos + len(extra))
            extra += payload
    ifd += struct.pack("<" + num, 0)
    with open(path, "wb") as fh:
        head = struct.pack("<HHHQ", 43, 8, 0, ifd_pos) if big else struct.pack("<HI", 42, ifd_pos)
        fh.write(b"II" + head + body + ifd + extra)


def test_layout_by_tile_reads_one_tile(spark, small):
    layer = spark.read.parquet(f"{small}/layer_cells.parquet")
    path = tempfile.mkdtemp(prefix="run-") + "/t"
    tbl.write_by_tile(tbl.with_tile_key(layer), path)
    some = spark.read.parquet(path).filter(F.col("tile").isNotNull()).first()
    rows = tbl.read_tile(spark, path, some.tile).collect()
    want = spark.read.parquet(path).filter(F.col("tile") == some.tile).count()
    assert len(rows) == want and all(r.tile == some.tile for r in rows)
    plan = tbl.read_tile(spark, path, some.tile)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "PushedFilters: [IsNotNull(tile), EqualTo(tile" in plan


def test_layout_by_level_reads_one_partition(spark, small):
    layer = spark.read.parquet(f"{small}/layer_cells.parquet")
    path = tempfile.mkdtemp(prefix="run-") + "/r"
    tbl.write_by_resolution(layer, path)
    got = tbl.read_level(spark, path, 7)
    assert got.count() == layer.filter(F.col("res") == 7).count()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(res" in plan and "(res" in plan
