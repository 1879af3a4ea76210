"""Valuation ratios, EPS growth, PEG and trailing-twelve-month PEG.

Ratios use ``safe_divide``: a zero divisor gives 0 and a NULL divisor NULL.
Growth compares a row with an older row of the same symbol and period type
by position, newest first, as the wide table defines it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuescope.functions import finite, safe_divide

RATIO_COLUMNS = ("marketCapitalization", "ROE", "PE", "dividends", "dividendYield", "DE",
                 "currentRatio", "BVPS", "PB")
# Growth offsets by period type: a quarter is compared with the same quarter a year earlier.
GROWTH_OFFSETS = {"quarterly": 4, "yearly": 1}


def valuation_ratio_columns(shares="commonStockSharesOutstanding", equity_for_roe="commonStockTotalEquity",
                            debt=("longTermDebtTotal", "shortLongTermDebtTotal"),
                            book_equity="totalStockholderEquity") -> dict[str, Column]:
    """The nine per-period ratios as named expressions; input columns are arguments."""
    sh = f"`{shares}`"
    bvps = f"CASE WHEN {sh} IS NULL THEN CAST(NULL AS DOUBLE) WHEN {sh} = 0 THEN CAST(0 AS DOUBLE) " \
           f"ELSE CAST(`{book_equity}` AS DOUBLE) / {sh} END"
    return {
        "marketCapitalization": F.expr(f"Price * {sh}"),
        "ROE": safe_divide("netIncome", f"`{equity_for_roe}`"),
        "PE": safe_divide("Price", "EPS"),
        "dividends": safe_divide("dividendsPaid", sh),
        "dividendYield": safe_divide("dividendsPaid", "Price"),
        "DE": safe_divide(f"`{debt[0]}` + `{debt[1]}`", f"`{book_equity}`"),
        "currentRatio": safe_divide("totalCurrentAssets", "totalCurrentLiabilities"),
        "BVPS": F.expr(bvps),
        "PB": safe_divide("Price", bvps),
    }


def with_valuation_ratios(df: DataFrame, **kwargs) -> DataFrame:
    return df.withColumns(valuation_ratio_columns(**kwargs))


def growth_window() -> Window:
    """Per symbol and period type, newest first; ties by filing date, then EPS (nulls last)."""
    return (Window.partitionBy("symbol", "period_type")
            .orderBy(F.col("date").desc_nulls_last(), F.col("filing_date").desc_nulls_last(),
                     F.col("EPS").desc_nulls_last()))


def with_eps_growth(df: DataFrame) -> DataFrame:
    """Add ``F`` (EPS filled from newer rows), ``F_old`` and ``EPS_growth``.

    F_old is F of the row 4 positions older for quarterly rows and 1 for
    yearly rows.  Growth is NULL when either is NULL or F_old is 0; a
    negative base is not corrected.
    """
    w = growth_window()
    filled = F.last("EPS", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    df = df.withColumn("F", filled)
    older = F.when(F.col("period_type") == "quarterly", F.lead("F", GROWTH_OFFSETS["quarterly"]).over(w)) \
        .otherwise(F.lead("F", GROWTH_OFFSETS["yearly"]).over(w))
    df = df.withColumn("F_old", older)
    growth = F.when(F.col("F_old") != 0, F.col("F") / F.col("F_old") - 1)
    return df.withColumn("EPS_growth", finite(growth))


def peg_column() -> Column:
    """PEG = PE / (growth in percent); 0 for zero growth or for growth from a zero base."""
    g, pe = F.col("EPS_growth"), F.col("PE")
    infinite_growth = (F.col("F_old") == 0) & (F.col("F") != 0) & pe.isNotNull()
    return (F.when(g.isNotNull(), F.when(g == 0, F.lit(0.0)).otherwise(pe / (g * 100)))
            .when(infinite_growth, F.lit(0.0)))


def with_peg(df: DataFrame) -> DataFrame:
    return df.withColumn("PEG", finite(peg_column()))


def peg_ttm(quarterly_rows: DataFrame) -> DataFrame:
    """PEG from trailing-twelve-month EPS over quarterly wide rows.

    ttm_eps sums the row and the three next older rows when all four exist
    and are non-null; its growth is against the ttm of the row 4 positions
    older; pe_ttm and peg_ttm use the zero-divisor rule.
    """
    w = growth_window()
    four = w.rowsBetween(0, 3)
    n_values = F.count("EPS").over(four)
    ttm = F.when(n_values == 4, F.sum("EPS").over(four))
    df = quarterly_rows.withColumn("ttm_eps", finite(ttm))
    old = F.lead("ttm_eps", 4).over(w)
    df = df.withColumn("ttm_growth", finite(F.when(old != 0, F.col("ttm_eps") / old - 1)))
    pe_ttm = F.when(F.col("Price").isNotNull() | (F.col("ttm_eps") == 0),
                    safe_divide("Price", "ttm_eps"))
    df = df.withColumn("pe_ttm", finite(pe_ttm))
    peg = F.when(F.col("ttm_growth").isNotNull(),
                 safe_divide(F.col("pe_ttm"), F.col("ttm_growth") * 100))
    return df.select("symbol", "date", "ttm_eps", "pe_ttm", "ttm_growth", finite(peg).alias("peg_ttm"))


def eps_growth(old, new, percent: bool = False) -> Column:
    """Growth from one given EPS to another: 0 from a zero base; a negative base is not corrected."""
    old, new = (F.col(c) if isinstance(c, str) else c for c in (old, new))
    growth = F.when(old == 0, F.lit(0.0)).otherwise(new / old - 1)
    return growth * 100 if percent else growth


def eps_growth_over_span(earnings: DataFrame, from_date: dt.date | None = None,
                         to_date: dt.date | None = None) -> DataFrame:
    """Growth from each company's first to its last annual EPS between two dates, both included."""
    rows = earnings.where("period_type = 'yearly' AND date IS NOT NULL AND EPS IS NOT NULL")
    if from_date:
        rows = rows.where(F.col("date") >= F.lit(from_date))
    if to_date:
        rows = rows.where(F.col("date") <= F.lit(to_date))
    per_date = rows.groupBy("symbol", "date").agg(F.max(F.struct("period_key", "EPS"))["EPS"].alias("EPS"))
    ends = per_date.groupBy("symbol").agg(
        F.min("date").alias("old_date"), F.min_by("EPS", "date").alias("old_EPS"),
        F.max("date").alias("new_date"), F.max_by("EPS", "date").alias("new_EPS")).where("old_date < new_date")
    return ends.withColumns({"EPS_growth": eps_growth("old_EPS", "new_EPS"),
                             "EPS_growth_percent": eps_growth("old_EPS", "new_EPS", percent=True)})
