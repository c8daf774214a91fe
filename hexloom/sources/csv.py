"""Cell files as CSV: two columns named by position, decimal or hex ids.

Reading always uses an explicit schema (no type inference, which would need
an extra pass over the data and can guess wrongly); ids are read as text so
that hex, decimal and junk survive as written.  Writing replaces a folder with
a header line, or appends lines without one, as a converter does when it
writes a base level first and adds overview levels after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType([T.StructField("h3index", T.StringType()), T.StructField("value", T.DoubleType())])
HEADER = "h3index,value"
# Token the parser reports for an unquoted empty field; it cannot occur in text,
# so quoted empty strings stay distinct from nulls.
NULL_TOKEN = "\u0000"


def _scan(spark: SparkSession, paths: str | list[str], header: bool) -> DataFrame:
    return (
        spark.read.schema(RAW_SCHEMA)
        .option("header", str(bool(header)).lower())
        .option("mode", "PERMISSIVE")
        .option("nanValue", "NaN")
        .option("nullValue", NULL_TOKEN)
        .option("emptyValue", "")
        .csv(paths)
    )


def read_cell_csv(spark: SparkSession, path: str, header: bool, dataset: str | None = None) -> DataFrame:
    """Read one folder of two-column cell CSV as ``(dataset, h3index string, value double)``.

    ``header`` says whether the files start with a header line, which is then
    skipped; without one every line is data.  An unquoted empty field is
    null; a quoted empty field (``""``) is the empty string.
    """
    return _scan(spark, path, header).select(F.lit(dataset).cast("string").alias("dataset"), "h3index", "value")


def _full_path(spark: SparkSession, path: str) -> str:
    """A path with its file system, written as in the metadata of the files below it."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toUri().toString().replace(":///", ":/")


def read_cell_csv_folders(spark: SparkSession, folders: dict[str, tuple[str, bool]]) -> DataFrame:
    """Read many cell CSV folders, ``{dataset: (path, has_header)}``, into one DataFrame.

    However many folders there are, those with header lines are read by one scan
    and those without by another.  The folder that holds a line's file tells its dataset.
    """
    out = spark.createDataFrame([], "dataset string, h3index string, value double")
    file, name = F.col("_metadata.file_path"), F.col("_metadata.file_name")
    folder = F.replace(F.left(file, F.length(file) - F.length(name) - 1), F.lit(":///"), F.lit(":/")).alias("folder")
    for kind in (True, False):
        named = [(_full_path(spark, path), dataset) for dataset, (path, header) in folders.items() if bool(header) == kind]
        if named:
            names = spark.createDataFrame(named, "folder string, dataset string")
            lines = _scan(spark, sorted({path for path, header in folders.values() if bool(header) == kind}), kind)
            # The caller names every folder, so their names are few enough for each task to hold.
            found = lines.select("h3index", "value", folder).join(F.broadcast(names), "folder")
            out = out.unionByName(found.select("dataset", "h3index", "value"))
    return out


def write_cell_csv(cells: DataFrame, path: str, mode: str = "overwrite", by: str | None = "dataset") -> None:
    """Write ``(h3index long, value)`` cells as ``decimal id,value`` lines.

    ``overwrite`` replaces the folder and writes a header line; ``append`` adds
    files without one.  With ``by`` set, one sub-folder per value of that column.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    cols = [by] if by else []
    w = cells.select(*cols, F.col("h3index").cast("string").alias("h3index"), "value").write.mode(mode)
    if by:
        w = w.partitionBy(by)
    w.option("header", "true" if mode == "overwrite" else "false").csv(path)


def read_written_cell_csv(spark: SparkSession, path: str, by: str | None = "dataset") -> DataFrame:
    """Read back folders written by :func:`write_cell_csv`, whatever mix of modes wrote them.

    Header lines exist only in files written in overwrite mode; a header line
    can never be a data line (ids are numbers), so exactly those lines are
    dropped and every data line is kept.
    """
    # The folder names hold the keys; given as text, digits such as 0012 are not read as numbers.
    key = f", {by} string" if by else ""
    raw = spark.read.schema(f"h3index string, value string{key}").option("header", "false").csv(path)
    data = raw.filter(~((F.col("h3index") == "h3index") & (F.col("value") == "value")))
    cols = [by] if by else []
    return data.select(*cols, F.col("h3index").cast("long").alias("h3index"), F.col("value").cast("double").alias("value"))
