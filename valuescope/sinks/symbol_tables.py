"""Per-symbol result tables: write one CSV per symbol, read back chosen symbols by name.

Results of different versions may carry different columns.  Each write notes
its symbols' column lists in a small table beside the results, so the reader
knows every schema without opening a result: it reads the symbols of each
column list with that list's schema, and stacks them by column name.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuescope.sinks.files import EXACT_TEXT

# Spark's readers skip folders whose names start with an underscore.
COLUMN_LISTS = "_column_lists"
COLUMN_LIST_SCHEMA = "symbol string, columns array<string>, written_at long"


def write_symbol_tables(df: DataFrame, path: str) -> None:
    """One CSV result with a header per symbol; rewriting a symbol replaces only its result.

    The column lists follow the results.  A write that stops in between is
    repeated; until then, symbols that got other columns can't be read.
    """
    (df.repartition("symbol").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).option("dateFormat", "yyyy-MM-dd").options(**EXACT_TEXT).partitionBy("symbol").csv(path))
    columns = F.array(*[F.lit(c) for c in df.columns if c != "symbol"])
    (df.select("symbol").distinct().select("symbol", columns.alias("columns"), F.lit(time.time_ns()).alias("written_at"))
     .write.mode("append").parquet(f"{path.rstrip('/')}/{COLUMN_LISTS}"))


def stored_columns(spark: SparkSession, path: str) -> DataFrame:
    """symbol and the columns of its stored result, in order."""
    lists = spark.read.schema(COLUMN_LIST_SCHEMA).parquet(f"{path.rstrip('/')}/{COLUMN_LISTS}")
    return lists.groupBy("symbol").agg(F.max_by("columns", "written_at").alias("columns"))


def read_symbol_tables(spark: SparkSession, path: str, schema: T.StructType, symbols=None) -> DataFrame:
    """Stack the stored results of ``symbols`` (all stored ones by default) by column name.

    ``schema`` types the known columns; unknown columns are read as text.
    Symbols without a result contribute nothing.  ``symbol`` is a partition
    column, so each chosen symbol's files are opened once and no others.
    """
    chosen = stored_columns(spark, path)
    if symbols is not None:
        chosen = chosen.where(F.col("symbol").isin(list(symbols)))
    versions = [r["columns"] for r in chosen.select("columns").distinct().orderBy("columns").collect()]

    symbol = T.StructField("symbol", T.StringType())
    fields = {f.name: f for f in schema.fields if f.name != "symbol"}
    parts = [spark.createDataFrame([], T.StructType([symbol, *fields.values()]))]
    for version in versions:
        columns = [fields.get(n, T.StructField(n, T.StringType())) for n in version]
        stored = spark.read.schema(T.StructType([*columns, symbol])).option("header", True).option("enforceSchema", False) \
            .option("dateFormat", "yyyy-MM-dd").options(**EXACT_TEXT).csv(path)
        same = F.col("columns") == F.array(*map(F.lit, version))
        # The filter on the partition column reaches the file scan, at run time if it is not known before.
        parts.append(stored.join(chosen.where(same), "symbol", "left_semi"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
