"""Tile archives: many tiles in few files, each to be read by its byte range.

Every tile is a gzip document of its own, and documents lie end to end in large
files, in one folder per tile level.  A directory table, sorted by column and
tile, names the file, offset and length of each.  A plain file store can thus
serve single tiles, without one small file for each of millions.

Tiles stay in the task that built them, which writes its own files.  A task that
runs twice leaves a file that no directory names.  A new directory takes effect
in one step, and files of earlier ones are never touched.
"""

from __future__ import annotations

import gzip
import os
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import unquote, urlparse

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.session import checkpointed, ship_package
from hexloom.sources import versions
from hexloom.sources.geotiff import open_file

FILE_BYTES = 256 * 2**20
"""A file gets no further tile once it is this large."""

DIRECTORY = "column_name string, tile string, tile_res int, n_entries long, file string, byte_offset long, byte_length long"


def _create_file(path: str) -> BinaryIO:
    """Open a new file for writing at any place, by the scheme of its address."""
    scheme = urlparse(path).scheme
    if scheme in ("", "file"):
        path = unquote(urlparse(path).path) if scheme else path
        os.makedirs(os.path.dirname(path), exist_ok=True)
        return open(path, "xb")
    found, inside = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    found.create_dir(os.path.dirname(inside), recursive=True)
    return found.open_output_stream(inside)


def write_archive(tiles: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Store ``(column_name, tile, tile_res, n_entries, payload)`` as the archive at ``path``, in place of an earlier one."""
    ship_package()
    spark, folder = tiles.sparkSession, f"{path}/tiles/{uuid.uuid4().hex[:16]}"

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, name, level, end = None, "", None, 0
        try:
            for part in parts:
                places = []
                for res, payload in zip(part["tile_res"], part["payload"]):
                    if out is None or res != level or end >= file_bytes:
                        if out is not None:
                            out.close()
                        name, level, end = f"{folder}/tile_res={res}/{uuid.uuid4().hex}.json.gz", res, 0
                        out = _create_file(name)
                    document = gzip.compress(payload.encode(), mtime=0)
                    out.write(document)
                    places.append((name, end, len(document)))
                    end += len(document)
                found = pd.DataFrame(places, columns=["file", "byte_offset", "byte_length"], index=part.index)
                yield part.drop(columns="payload").join(found)
        finally:
            if out is not None:
                out.close()

    columns = ["column_name", "tile", "tile_res", "n_entries", "payload"]
    packed = checkpointed(tiles.select(*columns).sortWithinPartitions("tile_res", "column_name", "tile").mapInPandas(pack, DIRECTORY))
    listed = packed.repartitionByRange("column_name", "tile").sortWithinPartitions("column_name", "tile")
    versions.replace(listed, f"{path}/directory", ["column_name"], covered=versions.entries(spark, f"{path}/directory"))


def read_directory(spark: SparkSession, path: str) -> DataFrame:
    """Where each tile of the archive lies: one row per column and tile."""
    return versions.read(spark, f"{path}/directory", DIRECTORY)


def with_payloads(places: DataFrame) -> DataFrame:
    """Rows of a directory with the ``payload`` of each tile; only the byte ranges of these tiles are read."""
    ship_package()

    def fetch(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, name = None, None
        try:
            for part in parts:
                payloads = []
                for file, start, length in zip(part["file"], part["byte_offset"], part["byte_length"]):
                    if file != name:
                        if source is not None:
                            source.close()
                        source, name = open_file(file), file
                    source.seek(start)
                    payloads.append(gzip.decompress(source.read(length)).decode())
                yield part.assign(payload=payloads)
        finally:
            if source is not None:
                source.close()

    by_file = places.repartition("file").sortWithinPartitions("file", "byte_offset")
    return by_file.mapInPandas(fetch, f"{DIRECTORY}, payload string")


def read_tile(spark: SparkSession, path: str, column: str, tile: str) -> str | None:
    """The payload of one tile, or null if the archive doesn't hold it."""
    place = read_directory(spark, path).where((F.col("column_name") == column) & (F.col("tile") == tile)).first()
    if place is None:
        return None
    with open_file(place["file"]) as source:
        source.seek(place["byte_offset"])
        return gzip.decompress(source.read(place["byte_length"])).decode()
