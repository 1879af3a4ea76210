"""Which symbols the wide build must skip, and why; the others go on.

Each requested symbol is checked on its newest download, in this order:
no_document, empty_document, bad_json, empty_section, bad_fiscal_month,
no_prices.  The first failing check is the reason.  A field that is present
but NULL is not a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuescope.functions import month_number
from valuescope.operators.prices import valid_price_rows
from valuescope.operators.universe import common_stocks
from valuescope.sources.documents import envelopes

REASONS = ("no_document", "empty_document", "bad_json", "empty_section", "bad_fiscal_month", "no_prices")


def document_failure() -> Column:
    """First failing document check of an envelope row, NULL when all pass.

    ``sections_ok`` means all six statement sections and both earnings
    sections are JSON objects with entries.
    """
    return (F.when(F.col("blank"), "empty_document")
            .when(~F.col("parsed"), "bad_json")
            .when(~F.col("sections_ok"), "empty_section")
            .when(month_number("fiscal_year_end").isNull(), "bad_fiscal_month"))


def priced_symbols(prices: DataFrame) -> DataFrame:
    """Distinct symbols with at least one valid price row (a partial aggregation)."""
    return valid_price_rows(prices).select("symbol").distinct().withColumn("has_prices", F.lit(True))


def checked_documents(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Envelope of each document symbol with its failure ``reason`` (NULL if it builds)."""
    checked = envelopes(rows).join(priced_symbols(prices), "symbol", "left")
    reason = F.coalesce(document_failure(), F.when(F.col("has_prices").isNull(), "no_prices"))
    return checked.withColumn("reason", reason).drop("has_prices")


def rejected_symbols(requested: DataFrame, rows: DataFrame, prices: DataFrame) -> DataFrame:
    """(symbol, reason) for every symbol of ``requested`` that fails a check."""
    checked = checked_documents(rows, prices).select("symbol", "reason", F.lit(True).alias("has_doc"))
    out = requested.join(checked, "symbol", "left").select(
        "symbol", F.when(F.col("has_doc").isNull(), "no_document").otherwise(F.col("reason")).alias("reason"))
    return out.where(F.col("reason").isNotNull())


def quarantine_bad_symbols(rows: DataFrame, prices: DataFrame, listings: DataFrame) -> DataFrame:
    """The rejected ones among the common stocks and all symbols with a download."""
    requested = common_stocks(listings).unionByName(envelopes(rows).select("symbol")).distinct()
    return rejected_symbols(requested, rows, prices)
