"""Readers for download folders: one JSON document or one price CSV per symbol.

Both accept the flat layout (``<code>.json``, ``<code>.csv``) and the
partitioned layout written by Spark (``symbol=<code>/part-*``).  Files are
read whole and never by inference: documents as text, prices with a
declared schema whose header is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuescope.functions import file_stem

# Header of a saved daily price file, in order.
PRICE_FILE_SCHEMA = T.StructType([
    T.StructField("Date", T.StringType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Adjusted_close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
])


def _decoded(text):
    """URL-decoded, with a plus sign left as it is."""
    return F.url_decode(F.regexp_replace(text, r"\+", "%2B"))


def _symbol_from_path(path_col, name_col):
    """The symbol of a partition folder, whose name is escaped as such and again as part of a path, or of a file."""
    folder = F.regexp_extract(path_col, r"/symbol=([^/]+)/[^/]*$", 1)
    return F.when(folder != "", _decoded(_decoded(folder))).otherwise(file_stem(_decoded(name_col)))


def read_document_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Fundamentals documents from files, shaped like the download table.

    ``file_name`` is ``<symbol>.json``, ``fetched_at`` the file's modification
    time and ``download_id`` a hash of the file path.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    df = reader.text(path, wholetext=True)
    meta = F.col("_metadata")
    symbol = _symbol_from_path(meta["file_path"], meta["file_name"])
    return df.select(F.xxhash64(meta["file_path"]).alias("download_id"),
                     F.concat(symbol, F.lit(".json")).alias("file_name"),
                     meta["file_modification_time"].alias("fetched_at"),
                     F.col("value").alias("body"))


def document_file_symbols(spark: SparkSession, path: str) -> DataFrame:
    """The symbols that have a document file, empty files included.

    Scans skip empty files, so the names come from the listing that Spark
    makes of the folder before it reads it.
    """
    listed = spark.read.option("recursiveFileLookup", True).text(path).inputFiles()
    files = spark.createDataFrame([(f,) for f in listed], "path string")
    return files.select(_symbol_from_path(F.col("path"), F.substring_index("path", "/", -1)).alias("symbol")).distinct()


def read_price_files(spark: SparkSession, path: str, pattern: str | None = "*.csv") -> DataFrame:
    """Daily price rows from saved price files, shaped like the price table.

    The header of every file must match the declared columns; the symbol
    comes from the file or folder name and ``fetched_at`` from the file time.
    """
    reader = (spark.read.schema(PRICE_FILE_SCHEMA).option("header", True).option("enforceSchema", False)
              .option("recursiveFileLookup", True).option("mode", "PERMISSIVE"))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    df = reader.csv(path)
    meta = F.col("_metadata")
    return df.select(
        _symbol_from_path(meta["file_path"], meta["file_name"]).alias("symbol"),
        F.col("Date").alias("trade_date"), F.col("Open").alias("open"), F.col("High").alias("high"),
        F.col("Low").alias("low"), F.col("Close").alias("close"), F.col("Adjusted_close").alias("adjusted_close"),
        F.col("Volume").alias("volume"), F.xxhash64(meta["file_path"]).alias("download_id"),
        meta["file_modification_time"].alias("fetched_at"))
