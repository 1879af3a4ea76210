"""Where a stock's metrics stand within its own sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuescope.operators.screens import SCREEN_METRICS
from valuescope.sources.documents import latest_downloads


def company_sectors(docs: DataFrame) -> DataFrame:
    """symbol and sector of each newest download that names one, without white space at its ends."""
    sector = F.regexp_replace(F.get_json_object("body", "$.General.Sector"), r"^\s+|\s+$", "")
    return latest_downloads(docs).select("symbol", sector.alias("sector")).where(F.col("sector") != "")


def sector_standing(snapshot: DataFrame, sectors: DataFrame) -> DataFrame:
    """Each stock's screen metrics next to those of its sector.

    One row per stock and metric it has: the value, how many stocks of the
    sector have the metric (n), their exact median, and the share of the others
    that are smaller, equal ones counting half (null for a stock on its own).
    Stocks without a sector are left out.
    """
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in SCREEN_METRICS])
    values = snapshot.join(sectors, "symbol").select("symbol", "sector", F.inline(metrics)).where("value is not null")
    group = Window.partitionBy("sector", "metric")
    smaller = F.rank().over(group.orderBy("value")) - 1
    equal = F.count("*").over(Window.partitionBy("sector", "metric", "value")) - 1
    n = F.count("*").over(group)
    return values.select("symbol", "metric", "sector", "value", n.alias("n"), F.median("value").over(group).alias("sector_median"),
                         F.try_divide(smaller + equal / 2, n - 1).alias("standing"))
