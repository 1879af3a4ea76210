"""Fiscal calendar: first report year, annual report dates, quarter-end slots, labels, pivots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescope.functions import fiscal_quarter_label as quarter_label_col
from valuescope.functions import month_number, parse_amount, parse_iso_date
from valuescope.sources.documents import RECORD_META_FIELDS, envelopes, statement_records

DEFAULT_AS_OF = dt.date(2026, 12, 31)
QUARTERS = ("Q1", "Q2", "Q3", "Q4")


def _balance_keys(rows: DataFrame, period_type: str) -> DataFrame:
    return (statement_records(rows)
            .where((F.col("statement") == "Balance_Sheet") & (F.col("period_type") == period_type))
            .select("symbol", parse_iso_date("period_key").alias("key_date")))


def fiscal_months(rows: DataFrame) -> DataFrame:
    """(symbol, f): the fiscal year-end month number of documents naming an English month."""
    return (envelopes(rows).select("symbol", month_number("fiscal_year_end").alias("f"))
            .where(F.col("f").isNotNull()))


def first_report_year(rows: DataFrame) -> DataFrame:
    """Calendar year of the earliest valid quarterly balance-sheet key per symbol."""
    return (_balance_keys(rows, "quarterly").where(F.col("key_date").isNotNull())
            .groupBy("symbol").agg(F.year(F.min("key_date")).cast("int").alias("first_year")))


def fiscal_years(rows: DataFrame) -> DataFrame:
    """One annual report date per symbol and calendar year: the earliest yearly key of that year."""
    return (_balance_keys(rows, "yearly").where(F.col("key_date").isNotNull())
            .groupBy("symbol", F.year("key_date").cast("int").alias("Year"))
            .agg(F.min("key_date").alias("date")))


def fiscal_calendar(rows: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Quarter-end dates per symbol and fiscal year, from the first report year to year(as_of).

    Q4 is the last day of the year-end month of ``Year``; Q3, Q2 and Q1 are the
    last days of the months 3, 6 and 9 months earlier.  A fiscal year is named
    after the calendar year it ends in.
    """
    starts = first_report_year(rows).join(fiscal_months(rows), "symbol")
    last_year = F.lit(as_of.year)
    years = starts.where(F.col("first_year") <= last_year).select(
        "symbol", "f", F.explode(F.sequence(F.col("first_year"), last_year)).alias("Year"))
    year_end = F.make_date(F.col("Year"), F.col("f"), F.lit(1))
    offsets = F.array(*[F.struct(F.lit(q).alias("period"), F.lit(-3 * (3 - i)).alias("shift"))
                        for i, q in enumerate(QUARTERS)])
    return (years.select("symbol", "Year", "f", F.inline(offsets))
            .select("symbol", F.col("Year").cast("int").alias("Year"), "period",
                    F.last_day(F.add_months(year_end, F.col("shift"))).alias("date")))


def join_fiscal_calendar_records(rows: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Quarterly statement records whose period key is exactly a calendar slot date.

    The calendar comes from balance-sheet keys and serves all three statements.
    Returns the slot columns plus ``statement`` and the raw ``record``.
    """
    slots = fiscal_calendar(rows, as_of).withColumn(
        "period_key", F.date_format("date", "yyyy-MM-dd"))
    records = (statement_records(rows).where(F.col("period_type") == "quarterly")
               .select("symbol", "statement", "period_key", "record"))
    return slots.join(records, ["symbol", "period_key"], "inner")


def join_fiscal_calendar(rows: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Labelled quarterly statement records: (symbol, statement, Year, period, date)."""
    return join_fiscal_calendar_records(rows, as_of).select(
        "symbol", "statement", "Year", "period", "date")


def _items(df: DataFrame) -> DataFrame:
    meta = F.array(*[F.lit(m) for m in RECORD_META_FIELDS])
    return df.select("*", F.explode(F.map_filter("record", lambda k, v: ~F.array_contains(meta, k)))
                     .alias("item", "value_text")).withColumn("value", parse_amount("value_text"))


def _spread(df: DataFrame, keys: list[str], periods: tuple[str, ...]) -> DataFrame:
    return df.groupBy(*keys).agg(*[
        F.max(F.when(F.col("period") == p, F.col("value"))).alias(p) for p in periods])


def pivot_fiscal_periods(rows: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Quarterly line items as one row per (symbol, statement, Year, item) with Q1..Q4 columns."""
    items = _items(join_fiscal_calendar_records(rows, as_of))
    return _spread(items, ["symbol", "statement", "Year", "item"], QUARTERS)


def fiscal_quarter_labels(rows: DataFrame) -> DataFrame:
    """Fiscal quarter of every quarterly balance-sheet record with a valid date."""
    months = fiscal_months(rows)
    recs = (statement_records(rows)
            .where((F.col("statement") == "Balance_Sheet") & (F.col("period_type") == "quarterly"))
            .select("symbol", "period_key", parse_iso_date(F.col("record")["date"]).alias("date"))
            .where(F.col("date").isNotNull()))
    return recs.join(months, "symbol").select(
        "symbol", "period_key", "date", quarter_label_col("date", "f").alias("fiscal_quarter"))
