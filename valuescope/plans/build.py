"""The batch build: wide table, line-item table and rejected symbols for a whole market.

Writes ``wide/`` as CSV with a header (replacing earlier output),
``line_items/`` as Parquet in its fixed column order and ``rejected/`` with
each skipped symbol and its reason.  Failing symbols are skipped; the others
are built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from valuescope.operators.fiscal import DEFAULT_AS_OF
from valuescope.plans.line_items import fundamentals_line_items
from valuescope.plans.quarantine import quarantine_bad_symbols, rejected_symbols
from valuescope.plans.staging import release, stage
from valuescope.plans.wide import fundamentals_wide
from valuescope.sinks.files import write_table_csv
from valuescope.sources.documents import document_rows, with_symbol
from valuescope.sources.files import document_file_symbols, read_document_files, read_price_files


def build_all(rows: DataFrame, prices: DataFrame, listings: DataFrame, out_dir: str,
              as_of: dt.date = DEFAULT_AS_OF) -> dict[str, str]:
    """Write the three outputs under ``out_dir`` and return their paths."""
    root = out_dir.rstrip("/")
    paths = {"wide": f"{root}/wide", "line_items": f"{root}/line_items", "rejected": f"{root}/rejected"}
    write_table_csv(fundamentals_wide(rows, prices), paths["wide"])
    fundamentals_line_items(rows, as_of).write.mode("overwrite").parquet(paths["line_items"])
    quarantine_bad_symbols(rows, prices, listings).write.mode("overwrite").parquet(paths["rejected"])
    return paths


def build_from_folders(spark: SparkSession, documents_dir: str, prices_dir: str, out_dir: str,
                       symbols: list[str] | None = None) -> dict[str, str]:
    """Build the wide table from one document file and one price file per symbol.

    Writes ``wide/`` and ``rejected/`` under ``out_dir`` as ``build_all`` does
    and returns their paths.  ``symbols`` defaults to every symbol with a
    document file; one whose file is missing or empty is 'no_document'.
    """
    docs, prices = read_document_files(spark, documents_dir), read_price_files(spark, prices_dir)
    if symbols is None:
        requested = document_file_symbols(spark, documents_dir)
    else:
        requested = spark.createDataFrame([(s,) for s in symbols], "symbol string").distinct()
        prices = prices.join(requested, "symbol", "left_semi")
        docs = with_symbol(docs).join(requested, "symbol", "left_semi").drop("symbol")
    rows = stage(spark, document_rows(docs.where("body <> ''")), "document-rows")
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("wide", "rejected")}
    write_table_csv(fundamentals_wide(rows, prices), paths["wide"])
    rejected_symbols(requested, rows, prices).write.mode("overwrite").parquet(paths["rejected"])
    release(rows)
    return paths
