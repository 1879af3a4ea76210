"""Forecast the next annual EPS from what was known when a report was filed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEXT_WITHIN_DAYS = 400
RECENT_REPORTS = 3
SMALLEST_SCALE = 0.01  # one cent


def annual_reports(wide: DataFrame) -> DataFrame:
    """One yearly report per symbol and date: the last filed, then the one with the greatest EPS."""
    dated = wide.where("period_type = 'yearly' AND date IS NOT NULL AND filing_date IS NOT NULL AND EPS IS NOT NULL")
    return dated.groupBy("symbol", "date").agg(F.max(F.struct("filing_date", "EPS")).alias("last")) \
        .select("symbol", "date", "last.*")


def with_next_and_recent(reports: DataFrame) -> DataFrame:
    """Add the next report's EPS and filing date, and the mean and the size of the recent EPS filed by then."""
    by_date = Window.partitionBy("symbol").orderBy("date")
    soon = F.lead("date").over(by_date) <= F.date_add("date", NEXT_WITHIN_DAYS)
    recent = by_date.rowsBetween(1 - RECENT_REPORTS, 0)
    known = F.transform(F.filter(F.collect_list(F.struct("filing_date", "EPS")).over(recent),
                                 lambda r: r["filing_date"] <= F.col("filing_date")), lambda r: r["EPS"])

    def mean(values):
        return F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / F.size("known")

    return reports.select(
        "*", F.when(soon, F.lead("EPS").over(by_date)).alias("next_EPS"),
        F.when(soon, F.lead("filing_date").over(by_date)).alias("next_filing_date"), known.alias("known")) \
        .withColumns({"usual_EPS": mean(F.col("known")), "scale": mean(F.transform("known", F.abs)) + SMALLEST_SCALE}) \
        .drop("known")


def forecast_annual_eps(wide: DataFrame) -> DataFrame:
    """Each annual report's EPS, the next one's, and the forecast that could be made when it was filed.

    Earnings tend to fall back towards their usual level.  How far they do so
    within a year is learned from all companies: for a report filed in a
    calendar year, by least squares from the pairs of successive reports that
    were both filed in earlier years, each weighed by the inverse size of its
    company's EPS.  Without such pairs there is no forecast.
    """
    reports = with_next_and_recent(annual_reports(wide)).withColumn("filed", F.year("filing_date"))
    gap, change = F.col("usual_EPS") - F.col("EPS"), F.col("next_EPS") - F.col("EPS")
    # One row per calendar year, so that a year's examples are summed once and not for every later year.
    examples = reports.where("next_EPS IS NOT NULL").groupBy(
        F.year(F.greatest("filing_date", "next_filing_date")).alias("learned")).agg(
        F.sum(gap * change / F.col("scale")).alias("together"), F.sum(gap * gap / F.col("scale")).alias("alone"))
    pull = F.coalesce(F.try_divide(F.sum("together"), F.sum("alone")), F.lit(0.0))
    # Rounded, as sums of doubles depend on their order in the last digits.
    pulls = reports.select("filed").distinct().join(examples, F.col("learned") < F.col("filed")).groupBy("filed") \
        .agg(F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), pull)), 6).alias("pull"))
    return reports.join(pulls, "filed", "left").select(
        "symbol", "date", "filing_date", "EPS", "next_EPS", (F.col("EPS") + F.col("pull") * gap).alias("forecast_EPS"))
