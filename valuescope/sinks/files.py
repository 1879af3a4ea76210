"""File sinks keyed by symbol, with partition-level replacement.

Per-symbol outputs are written as ``symbol=<code>/part-*`` folders with
dynamic partition overwrite, so rewriting some symbols leaves the others'
files untouched, and a retried write replaces exactly the partitions it
covers.  Price rows are range-partitioned on (symbol, date) before the
write, so a ticker holding a large share of the rows is written by several
tasks (several sorted part files in its folder) rather than by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuescope.sources.documents import latest_downloads

PRICE_CSV_COLUMNS = ("Date", "Adjusted_close", "Close", "Volume")
PRICE_CSV_SCHEMA = T.StructType([
    T.StructField("Date", T.DateType()),
    T.StructField("Adjusted_close", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
])


def _dynamic_overwrite(df: DataFrame):
    return (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic"))


def write_prices_csv_by_symbol(daily: DataFrame, path: str) -> None:
    """One CSV result with a header per symbol, replacing only the symbols written."""
    out = daily.select("symbol", F.col("date").alias("Date"), F.col("adjusted_close").alias("Adjusted_close"),
                       F.col("close").alias("Close"), F.col("volume").alias("Volume"))
    (_dynamic_overwrite(out.repartitionByRange("symbol", "Date").sortWithinPartitions("symbol", "Date"))
     .partitionBy("symbol").option("header", True).csv(path))


def read_prices_csv_by_symbol(spark: SparkSession, path: str) -> DataFrame:
    """Read per-symbol price results back, the symbol taken from each result's folder."""
    schema = T.StructType(PRICE_CSV_SCHEMA.fields + [T.StructField("symbol", T.StringType())])
    df = (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
          .option("dateFormat", "yyyy-MM-dd").csv(path))
    return df.select("symbol", F.col("Date").alias("date"), F.col("Adjusted_close").alias("adjusted_close"),
                     F.col("Close").alias("close"), F.col("Volume").alias("volume"))


# Text comes back as it was: with its outer blanks, and with empty text apart from null.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "\\N"}


def write_table_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header and no index column, replacing earlier output."""
    df.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd").options(**EXACT_TEXT).csv(path)


def read_table_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV table written by ``write_table_csv``; the header is checked against the schema."""
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
            .option("dateFormat", "yyyy-MM-dd").options(**EXACT_TEXT).csv(path))


def successful_payloads(docs: DataFrame) -> DataFrame:
    """Per symbol, the newest download whose body (after leading blanks) starts with '{'."""
    ok = docs.where(F.col("body").rlike(r"^\s*\{"))
    return latest_downloads(ok).select("symbol", "download_id", "body")


def write_raw_payloads(docs: DataFrame, path: str) -> None:
    """Store each symbol's newest successful body verbatim, one partition per symbol.

    Symbols without a successful download are not written, so a failed
    download never replaces a stored body.  Rewriting gives the same store.
    """
    out = successful_payloads(docs)
    _dynamic_overwrite(out.repartition("symbol")).partitionBy("symbol").parquet(path)


def read_raw_payloads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("download_id long, body string, symbol string").parquet(path) \
        .select("symbol", "download_id", "body")


def write_document_files(docs: DataFrame, path: str) -> None:
    """Land each symbol's newest successful body as a text file under ``symbol=<code>/``."""
    out = successful_payloads(docs).select("symbol", "body")
    _dynamic_overwrite(out.repartition("symbol")).partitionBy("symbol").text(path)


def write_price_files(daily: DataFrame, path: str) -> None:
    """Write one cleaned CSV per symbol in the saved-file layout (one row per day, newest first).

    Columns the daily history does not carry (open, high, low) are left empty.
    """
    def col(name):
        return F.col(name) if name in daily.columns else F.lit(None).cast("double")
    out = daily.select("symbol", F.date_format("date", "yyyy-MM-dd").alias("Date"), col("open").alias("Open"),
                       col("high").alias("High"), col("low").alias("Low"), F.col("close").alias("Close"),
                       F.col("adjusted_close").alias("Adjusted_close"), F.col("volume").alias("Volume"))
    (_dynamic_overwrite(out.repartitionByRange("symbol", "Date").sortWithinPartitions("symbol", F.col("Date").desc()))
     .partitionBy("symbol").option("header", True).csv(path))
