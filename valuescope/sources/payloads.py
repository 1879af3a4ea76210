"""Raw price responses: CSV bodies with a header and a footer line holding a bare number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescope.functions import finite, parse_iso_date

PAYLOAD_FIELDS = ("Date", "Open", "High", "Low", "Close", "Adjusted_close", "Volume")


def _number(c):
    return finite(c.try_cast("double"))


def _whole(c):
    return F.coalesce(c.try_cast("bigint"), F.when(c.try_cast("double") == F.floor(c.try_cast("double")),
                                                    c.try_cast("double").try_cast("bigint")))


def parse_price_payloads(payloads: DataFrame) -> DataFrame:
    """One price row per data line of each successful response.

    The body is split at '\\n' and a trailing '\\r' is removed from each line;
    the first line (header) and the last line (footer) are dropped by
    position, so a footer is never mistaken for data however it looks.
    """
    ok = payloads.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    lines = F.transform(F.split(F.col("body"), "\n"), lambda x: F.regexp_replace(x, "\r$", ""))
    with_lines = ok.select("download_id", "symbol", "requested_at", lines.alias("lines"))
    data = with_lines.where(F.size("lines") >= 3).select(
        "download_id", "symbol", "requested_at",
        F.explode(F.slice("lines", 2, F.size("lines") - 2)).alias("line"))
    fields = F.split(F.col("line"), ",")

    def f(i):
        return F.try_element_at(fields, F.lit(i + 1))
    return data.select(
        "download_id", "symbol", "requested_at",
        parse_iso_date(f(0)).alias("date"),
        _number(f(1)).alias("open"), _number(f(2)).alias("high"), _number(f(3)).alias("low"),
        _number(f(4)).alias("close"), _number(f(5)).alias("adjusted_close"),
        _whole(f(6)).alias("volume"))


def payload_price_rows(payloads: DataFrame) -> DataFrame:
    """Parsed payload rows shaped as downloaded price rows (fetched_at = requested_at)."""
    parsed = parse_price_payloads(payloads).where(F.col("date").isNotNull())
    return parsed.select(
        "symbol", F.date_format("date", "yyyy-MM-dd").alias("trade_date"),
        "open", "high", "low", "close", "adjusted_close", "volume", "download_id",
        F.col("requested_at").alias("fetched_at"))
