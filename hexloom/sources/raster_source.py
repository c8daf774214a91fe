"""GeoTIFF files as a Spark data source: ``spark.read.format("geotiff")``.

    register(spark)
    blocks = spark.read.format("geotiff").option("window", "0,0,512,512").load("s3://bucket/rasters")
    blocks.where("raster_id = 'elevation'")

A row is one tile or strip of band 1.  Planning lists the files but opens none:
small files share a partition and large ones are cut into several by size.  Tasks
read a file's header and then only the tiles or strips that overlap the window
and pass the filters on raster and offsets.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession, datasource
from pyspark.sql.pandas.types import from_arrow_schema

from hexloom.session import ship_package
from hexloom.sources import geotiff

PARTITION_BYTES = 32 << 20
FILTERED = ("raster_id", "col_off", "row_off")
TESTS: dict[type, Callable] = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, among: value in among,
}


@dataclass
class Slices(datasource.InputPartition):
    """Parts of files that one task reads: path, number of the part, and how many parts the file has."""

    parts: list[tuple[str, int, int]]


class GeoTiffReader(datasource.DataSourceReader):
    """Plans and reads the blocks of all GeoTIFF files below a path."""

    def __init__(self, options: dict[str, str], filesystem: fs.FileSystem | None):
        self.path = options["path"]
        self.filesystem = filesystem
        self.partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self.window = [int(n) for n in options["window"].split(",")] if "window" in options else None
        self.filters: list[tuple[str, type, object]] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> Iterable[datasource.Filter]:
        """Takes comparisons of raster and offsets with constants; all others are left to Spark."""
        for f in filters:
            if type(f) in TESTS and f.attribute[0] in FILTERED:
                self.filters.append((f.attribute[0], type(f), f.value))
            else:
                yield f

    def _passes(self, **values: object) -> bool:
        return all(TESTS[kind](values[name], wanted) for name, kind, wanted in self.filters if name in values)

    def _files(self) -> list[tuple[str, int]]:
        filesystem, path, prefix = self.filesystem, self.path, ""
        if filesystem is None:
            url = urlparse(path.replace("s3a://", "s3://", 1))
            local = url.scheme in ("", "file")
            filesystem, path = (fs.LocalFileSystem(), url.path) if local else fs.FileSystem.from_uri(url.geturl())
            prefix = "" if local else f"{url.scheme}://"
        info = filesystem.get_file_info(path)
        found = [info] if info.is_file else filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        return sorted((prefix + f.path, f.size) for f in found if f.is_file and f.extension.lower() in ("tif", "tiff"))

    def partitions(self) -> list[Slices]:
        planned, parts, room = [], [], 0
        for path, size in self._files():
            if not self._passes(raster_id=geotiff.raster_id_of(path)):
                continue
            n = max(math.ceil(size / self.partition_bytes), 1)
            for k in range(n):
                if parts and size / n > room:
                    planned.append(Slices(parts))
                    parts = []
                room = (room if parts else self.partition_bytes) - size / n
                parts.append((path, k, n))
        return planned + [Slices(parts)] if parts else planned or [Slices([])]

    def _wanted(self, header: dict, index: int) -> bool:
        col, row, width, height = geotiff.chunk_window(header, index)
        if self.window:
            left, top, across, down = self.window
            if col >= left + across or row >= top + down or col + width <= left or row + height <= top:
                return False
        return self._passes(col_off=col, row_off=row)

    def read(self, partition: Slices) -> Iterator[pa.RecordBatch]:
        for path, k, n in partition.parts:
            header = geotiff.read_header(path, self.filesystem)
            chunks = header["across"] * header["down"]
            for index in range(chunks * k // n, chunks * (k + 1) // n):
                block = geotiff.read_block(header, index, self.filesystem) if self._wanted(header, index) else None
                if block is not None:
                    yield block


def register(spark: SparkSession, filesystem: fs.FileSystem | None = None) -> None:
    """Make the format ``geotiff`` known to a session, with files opened by ``filesystem`` if given.

    Options are ``window`` (column, row, width, height in pixels: only blocks that
    overlap it) and ``partitionBytes``, the size of files that one task reads.
    """
    ship_package()

    class GeoTiffSource(datasource.DataSource):
        @classmethod
        def name(cls) -> str:
            return "geotiff"

        def schema(self):
            return from_arrow_schema(geotiff.BLOCK_ARROW)

        def reader(self, schema) -> GeoTiffReader:
            return GeoTiffReader(self.options, filesystem)

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(GeoTiffSource)
