"""Reports set against later prices: a valuation of every trading day, and a backtest of the screens."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuescope.functions import finite
from valuescope.operators.fiscal import DEFAULT_AS_OF
from valuescope.operators.metrics import peg_column, valuation_ratio_columns, with_eps_growth
from valuescope.operators.prices import DEFAULT_LOOKBACK_DAYS, join_price_asof, prices_on_days
from valuescope.operators.screens import resolve_screens
from valuescope.operators.universe import common_stocks


def filed_annual_reports(wide: DataFrame, listings: DataFrame) -> DataFrame:
    """Yearly rows of common stocks with both dates, and ``known_on``: the day from which both have passed."""
    dated = wide.where("period_type = 'yearly' AND date IS NOT NULL AND filing_date IS NOT NULL")
    return dated.join(common_stocks(listings), "symbol", "left_semi") \
        .withColumn("known_on", F.greatest("date", "filing_date"))


def daily_valuations(wide: DataFrame, daily: DataFrame, listings: DataFrame) -> DataFrame:
    """Every trading day's price over the newest annual report known on that day.

    Each report holds from the day it is known until a newer one is.  These
    spans, a few dozen per symbol, are joined to the days, so no window runs
    over the prices.
    """
    items = ("EPS", "EPS_growth", "F", "F_old", "commonStockSharesOutstanding", "commonStockTotalEquity",
             "totalStockholderEquity", "longTermDebtTotal", "shortLongTermDebtTotal", "totalCurrentAssets",
             "totalCurrentLiabilities", "netIncome", "dividendsPaid")
    # A struct compares field by field with nulls lowest: the greatest is the newest report.
    report = F.struct("date", "filing_date", *items)
    known = filed_annual_reports(with_eps_growth(wide), listings).groupBy("symbol", "known_on") \
        .agg(F.max(report).alias("report"))
    by_day = Window.partitionBy("symbol").orderBy("known_on")
    spans = known.select(
        F.col("symbol").alias("_symbol"), "known_on", F.lead("known_on").over(by_day).alias("until"),
        F.max("report").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("report"))
    valued = daily.select("symbol", F.col("date").alias("day"), F.col("adjusted_close").alias("Price")).join(
        spans, (F.col("symbol") == F.col("_symbol")) & (F.col("day") >= F.col("known_on"))
        & (F.col("until").isNull() | (F.col("day") < F.col("until"))))
    ratios = valued.select("symbol", "day", "Price", "report.*").withColumns(valuation_ratio_columns()) \
        .withColumn("PEG", peg_column())
    return ratios.select("symbol", F.col("day").alias("date"), F.col("date").alias("report_date"), *[
        finite(c).alias(c) for c in ("Price", "marketCapitalization", "PE", "PB", "dividendYield", "PEG")])


def prices_for_backtest(prices: DataFrame, wide: DataFrame, listings: DataFrame,
                        window_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """The raw price rows of days on which ``screen_backtest`` may buy or sell.

    These are about thirty days a report, so most days drop out before the
    price rows are merged.
    """
    first, last = F.date_add("known_on", 1), F.date_add("known_on", window_days)
    buy = F.sequence(first, last)
    sell = F.sequence(F.date_sub(F.add_months(first, 12), window_days), F.add_months(last, 12))
    known = filed_annual_reports(wide, listings).select("symbol", "known_on").distinct()
    return prices_on_days(prices, known.select("symbol", F.explode(F.array_union(buy, sell)).alias("date")))


def screen_backtest(wide: DataFrame, daily: DataFrame, listings: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                    filters=None, positive_only: bool = False, window_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """One-year returns after annual reports, by entry year and by whether the report passed the screens.

    A stock is bought on its first trading day after the report is known and
    sold twelve months later, or on the last trading day before that; both
    days must lie within ``window_days``.
    """
    newest = Window.partitionBy("symbol", "date").orderBy(F.col("filing_date").desc(), F.col("EPS").desc_nulls_last())
    passed = reduce(lambda a, b: a & b, [s.predicate(positive_only) for s in resolve_screens(filters)], F.lit(True))
    reports = filed_annual_reports(wide, listings).withColumn("_n", F.row_number().over(newest)).where("_n = 1") \
        .select("symbol", F.col("date").alias("report_date"), "known_on", passed.alias("passed"))
    traded = daily.where((F.col("date") <= F.lit(as_of)) & (F.col("adjusted_close") > 0)) \
        .select("symbol", "date", "adjusted_close")

    ahead = F.explode(F.sequence(F.lit(1), F.lit(window_days)))
    entries = reports.withColumn("ahead", ahead).withColumn("date", F.date_add("known_on", F.col("ahead"))) \
        .hint("merge").join(traded, ["symbol", "date"]).groupBy("symbol", "report_date", "passed") \
        .agg(F.min("date").alias("entry"), F.min_by("adjusted_close", "date").alias("entry_price"))
    due = entries.withColumn("date", F.add_months("entry", 12)).where(F.col("date") <= F.lit(as_of))
    exits = join_price_asof(due, traded, window_days)
    gain = F.col("Price") / F.col("entry_price") - 1
    return exits.groupBy(F.year("entry").alias("year"), "passed").agg(
        F.count("Price").alias("n_reports"), F.count_if(F.col("Price").isNull()).alias("n_no_exit"),
        F.avg(gain).alias("mean_return"), F.median(gain).alias("median_return"))
