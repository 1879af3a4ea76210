"""Downloads that have gone out of date: a newer report or newer prices must exist by now."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuescope.functions import parse_iso_date
from valuescope.operators.fiscal import DEFAULT_AS_OF
from valuescope.operators.universe import common_stocks
from valuescope.sources.documents import parse_documents, with_symbol

MONTHS_BETWEEN_REPORTS = 3


def overdue_fundamentals(docs: DataFrame, as_of: dt.date) -> DataFrame:
    """Symbols whose next earnings report was due after their newest complete document was fetched.

    That report is the first one the document announces for a later day, or
    else follows three months after the last one it has.
    """
    complete = parse_documents(with_symbol(docs)).where("parsed")
    reports = F.transform(F.map_values("doc.Earnings.History"), lambda r: parse_iso_date(r["reportDate"]))
    newest = complete.select("symbol", "fetched_at", "download_id", F.filter(reports, lambda d: d.isNotNull()).alias("reports")) \
        .groupBy("symbol").agg(F.max_by(F.struct("fetched_at", "reports"), F.struct("fetched_at", "download_id")).alias("d")) \
        .select("symbol", "d.*")
    fetched = F.to_date("fetched_at")
    announced = F.array_min(F.filter("reports", lambda d: d > fetched))
    due = F.coalesce(announced, F.add_months(F.array_max("reports"), MONTHS_BETWEEN_REPORTS))
    return newest.select("symbol", F.lit("fundamentals").alias("dataset"), F.col("fetched_at").alias("last_fetched"),
                         due.alias("due_since")).where((F.col("due_since") > fetched) & (F.col("due_since") <= F.lit(as_of)))


def overdue_prices(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Symbols whose last price day is followed by a day on which some symbol has a price."""
    known = daily.where(F.col("date") <= F.lit(as_of))
    last = known.groupBy("symbol").agg(F.max("date").alias("date"), F.max_by("fetched_at", "date").alias("last_fetched"))
    # One row per trading day of the whole market, however many symbols there are.
    days = known.select("date").distinct().withColumn("due_since", F.lead("date").over(Window.orderBy("date")))
    return last.join(days.where("due_since is not null"), "date").select(
        "symbol", F.lit("prices").alias("dataset"), "last_fetched", "due_since")


def overdue_downloads(listings: DataFrame, docs: DataFrame, daily: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """(symbol, dataset, last_fetched, due_since) of each common stock's download that is out of date by ``as_of``."""
    overdue = overdue_fundamentals(docs, as_of).unionByName(overdue_prices(daily, as_of))
    return overdue.join(common_stocks(listings), "symbol", "left_semi")
