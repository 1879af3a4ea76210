"""Download planning: the requests for missing fundamentals and prices under a call budget.

Only the data side of a downloader: which URL and parameters to request for
which symbol.  Credentials are added by the HTTP client at request time and
never appear in the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescope.operators.ranking import number_rows
from valuescope.sources.inventory import download_gaps

DEFAULT_BASE_URL = "https://data.example.invalid/api"
DEFAULT_BUDGET = 150000


def plan_fetch_requests(listings: DataFrame, listing: DataFrame, base_url: str = DEFAULT_BASE_URL,
                        budget: int = DEFAULT_BUDGET) -> DataFrame:
    """Numbered requests, fundamentals before prices, then by symbol; at most ``budget`` of them."""
    needs = download_gaps(listings, listing)
    url = F.when(F.col("dataset") == "fundamentals",
                 F.concat(F.lit(base_url + "/fundamentals/"), F.col("symbol"), F.lit(".US"))) \
        .otherwise(F.concat(F.lit(base_url + "/eod/"), F.col("symbol"), F.lit(".csv")))
    params = F.when(F.col("dataset") == "fundamentals", F.lit("")).otherwise(F.lit("order=d&fmt=csv"))
    planned = needs.select("dataset", "symbol", url.alias("url"), params.alias("params"))
    numbered = number_rows(planned, [F.col("dataset"), F.col("symbol")])
    return numbered.where(F.col("seq") <= budget).select("seq", "dataset", "symbol", "url", "params")
