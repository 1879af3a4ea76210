"""Declared schemas of the raw input tables and a checked reader.

Inputs are never read by inference: each table has a declared schema, the
file's own schema is checked against it, and only the declared columns are
selected so that Parquet column pruning applies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTINGS = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("isin", T.StringType()),
])

FUNDAMENTAL_DOCS = T.StructType([
    T.StructField("download_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

EOD_PRICES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adjusted_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("download_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

PRICE_PAYLOADS = T.StructType([
    T.StructField("download_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

FILE_LISTING = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

SCHEMAS = {
    "listings": LISTINGS,
    "fundamental_docs": FUNDAMENTAL_DOCS,
    "eod_prices": EOD_PRICES,
    "price_payloads": PRICE_PAYLOADS,
    "file_listing": FILE_LISTING,
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail when a declared column is missing or typed differently (names are exact)."""
    found = {f.name: f.dataType for f in actual.fields}
    for field in declared.fields:
        if field.name not in found:
            raise SchemaMismatch(f"{what}: missing column {field.name!r}")
        have = found[field.name]
        if have != field.dataType and not (
                isinstance(have, (T.TimestampType, T.TimestampNTZType))
                and isinstance(field.dataType, T.TimestampType)):
            raise SchemaMismatch(f"{what}: column {field.name!r} is {have.simpleString()}, "
                                 f"declared {field.dataType.simpleString()}")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet") if "://" not in base_dir \
        else f"{base_dir.rstrip('/')}/{name}.parquet"


def table_pattern(base_dir: str, name: str) -> str:
    """A pattern that only the table's path matches.

    Streams read a folder of files by its path, but a single file only by a pattern.
    """
    return table_path(base_dir, f"{{{name}}}")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema, after checking the stored one."""
    declared = SCHEMAS[name]
    df = spark.read.parquet(table_path(base_dir, name))
    check_schema(df.schema, declared, name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])
