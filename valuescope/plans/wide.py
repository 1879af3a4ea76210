"""The wide fundamentals table: one row per matched statement period and earnings record.

Documents and prices of all symbols flow through one lazy plan: statements
are matched, joined to earnings, labelled with the fiscal quarter, given the
period-end price by an as-of lookup, and extended with the valuation ratios,
EPS growth and PEG.  Symbols that fail a check are left out (see
``quarantine``); each symbol's rows depend only on its own inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescope.functions import finite, fiscal_quarter_label, month_number
from valuescope.operators.metrics import RATIO_COLUMNS, with_eps_growth, with_peg, with_valuation_ratios
from valuescope.operators.prices import (DEFAULT_LOOKBACK_DAYS, join_price_asof, merge_price_history,
                                         prices_near_periods)
from valuescope.operators.statements import (EARNINGS_VALUES, RECORD_COLUMNS, STATEMENT_ITEMS,
                                             join_earnings_records)
from valuescope.functions import parse_iso_date
from valuescope.plans.quarantine import document_failure, priced_symbols
from valuescope.sources.documents import statement_records

WIDE_COLUMNS = (
    ("symbol", "period_type", "date", "filing_date", "currency_symbol", "Fiscal_Quarter")
    + STATEMENT_ITEMS + ("EPS",) + EARNINGS_VALUES + ("Price",) + RATIO_COLUMNS
    + ("EPS_growth", "PEG"))
WIDE_DOUBLE_COLUMNS = tuple(c for c in WIDE_COLUMNS[6:])


def record_dates(doc_rows: DataFrame) -> DataFrame:
    """Every distinct (symbol, date) of the statement records.

    This is a superset of the matched periods read straight from the
    document rows, so the statement joins are not computed a second time.
    """
    return (statement_records(doc_rows)
            .select("symbol", parse_iso_date(F.col("record")["date"]).alias("date"))
            .where(F.col("date").isNotNull()).distinct())


def period_prices(doc_rows: DataFrame, prices: DataFrame,
                  lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """As-of price for every date of the statement records, merging only the price rows near them."""
    dates = record_dates(doc_rows)
    daily = merge_price_history(prices_near_periods(prices, dates, lookback_days))
    return join_price_asof(dates, daily, lookback_days).select("symbol", "date", "Price")


def wide_from_rows(doc_rows: DataFrame, prices: DataFrame,
                   lookback_days: int = DEFAULT_LOOKBACK_DAYS, keep_records: bool = False) -> DataFrame:
    """Build wide rows from the document rows of checked symbols and the raw price rows.

    With ``keep_records`` the three matched statement records are kept as map
    columns, for exports that expand every line item.
    """
    rows = join_earnings_records(doc_rows, keep_records).withColumn(
        "Fiscal_Quarter",
        F.when(F.col("period_type") == "yearly", F.lit("Yearly"))
        .otherwise(fiscal_quarter_label("date", month_number("fiscal_year_end"))))
    priced = rows.join(period_prices(doc_rows, prices, lookback_days), ["symbol", "date"], "left")
    out = with_peg(with_eps_growth(with_valuation_ratios(priced)))
    extra = RECORD_COLUMNS if keep_records else ()
    return out.select(*[finite(f"`{c}`").alias(c) if c in WIDE_DOUBLE_COLUMNS else F.col(c)
                        for c in WIDE_COLUMNS], *extra)


def period_metrics(rows: DataFrame, prices: DataFrame,
                   lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Wide-table columns for every matched period of every parsed document.

    Unlike ``fundamentals_wide`` no symbol is skipped: a company without
    prices or with an unknown fiscal month still gets its ratios (with a
    NULL price or quarter label), so per-period metrics cover every
    statement that matched.
    """
    return wide_from_rows(rows, prices, lookback_days)


def fundamentals_wide(rows: DataFrame, prices: DataFrame,
                      lookback_days: int = DEFAULT_LOOKBACK_DAYS, keep_records: bool = False) -> DataFrame:
    """The wide table over every buildable symbol.

    ``rows`` are the document rows of the fundamentals downloads
    (``valuescope.sources.documents.document_rows``) and ``prices`` the raw
    price rows.
    """
    good = rows.where(document_failure().isNull())
    out = wide_from_rows(good, prices, lookback_days, keep_records)
    return out.join(priced_symbols(prices), "symbol", "left_semi")
