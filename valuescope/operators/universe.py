"""The screener's universe: the ticker list and its common stocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMON_STOCK = "Common Stock"


def common_stocks(listings: DataFrame) -> DataFrame:
    """Distinct codes whose type is exactly 'Common Stock' (case and blanks matter)."""
    return listings.where(F.col("type") == COMMON_STOCK).select(F.col("code").alias("symbol")).distinct()


def symbol_list(listings: DataFrame) -> DataFrame:
    """The ticker list as stored, every row kept."""
    return listings.select("code", "name", "exchange", "type")
