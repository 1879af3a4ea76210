"""Value screens on each common stock's latest annual report.

A screen is a strict comparison of one metric with a threshold; a NULL
metric fails.  Screens combine with AND (``screen_all``) or OR
(``screen_any``).  Thresholds are literal, so a zero or negative PE, PB or
PEG passes unless ``positive_only`` also requires it to be above 0.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuescope.operators.fiscal import DEFAULT_AS_OF
from valuescope.operators.universe import common_stocks

SNAPSHOT_COLUMNS = ("symbol", "date", "EPS", "Price", "marketCapitalization", "PB", "dividendYield",
                    "PE", "ROE", "DE", "currentRatio", "EPS_growth", "PEG")
SCREEN_METRICS = ("marketCapitalization", "PB", "dividendYield", "PE", "ROE", "DE", "currentRatio",
                  "EPS_growth", "PEG")


@dataclass(frozen=True)
class Screen:
    """One value screen: ``metric op threshold`` with a strict comparison."""
    name: str
    flag: str
    metric: str
    op: str
    threshold: float
    sign_sensitive: bool = False

    def with_threshold(self, threshold: float) -> "Screen":
        return replace(self, threshold=threshold)

    def predicate(self, positive_only: bool = False) -> Column:
        m = F.col(self.metric)
        test = m > F.lit(self.threshold) if self.op == ">" else m < F.lit(self.threshold)
        if positive_only and self.sign_sensitive:
            test = test & (m > 0)
        return F.coalesce(test, F.lit(False))


# The nine value screens with their default thresholds.
SCREENS = {
    "screen_market_cap": Screen("screen_market_cap", "market_cap_ok", "marketCapitalization", ">", 50_000_000),
    "screen_price_to_book": Screen("screen_price_to_book", "price_to_book_ok", "PB", "<", 2, True),
    "screen_dividend_yield": Screen("screen_dividend_yield", "dividend_yield_ok", "dividendYield", ">", 0),
    "screen_price_to_earnings": Screen("screen_price_to_earnings", "price_to_earnings_ok", "PE", "<", 20, True),
    "screen_return_on_equity": Screen("screen_return_on_equity", "return_on_equity_ok", "ROE", ">", 0.05),
    "screen_debt_to_equity": Screen("screen_debt_to_equity", "debt_to_equity_ok", "DE", "<", 1),
    "screen_current_ratio": Screen("screen_current_ratio", "current_ratio_ok", "currentRatio", ">", 1.5),
    "screen_eps_growth": Screen("screen_eps_growth", "eps_growth_ok", "EPS_growth", ">", 0),
    "screen_peg": Screen("screen_peg", "peg_ok", "PEG", "<", 2, True),
}


def resolve_screens(filters=None) -> list[Screen]:
    """Screens by name or as ``Screen`` objects; all nine by default."""
    if filters is None:
        return list(SCREENS.values())
    return [f if isinstance(f, Screen) else SCREENS[f] for f in filters]


def _resolution_window(keys):
    return (Window.partitionBy(*keys)
            .orderBy(F.col("date").desc(), F.col("filing_date").desc_nulls_last(),
                     F.col("Price").desc_nulls_last()))


def annual_rows(wide: DataFrame, listings: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Yearly wide rows of common stocks dated on or before ``as_of``."""
    return (wide.where((F.col("period_type") == "yearly") & (F.col("date") <= F.lit(as_of)))
            .join(common_stocks(listings), "symbol", "left_semi"))


def latest_snapshot_rows(wide: DataFrame, listings: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Newest annual wide row per common stock (all wide columns)."""
    w = _resolution_window(["symbol"])
    return (annual_rows(wide, listings, as_of).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def latest_snapshot(wide: DataFrame, listings: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return latest_snapshot_rows(wide, listings, as_of).select(*SNAPSHOT_COLUMNS)


def screen_single(snapshot: DataFrame, screen: Screen, positive_only: bool = False) -> DataFrame:
    """Symbols whose snapshot passes one screen, with the tested metric."""
    return snapshot.where(screen.predicate(positive_only)).select("symbol", "date", screen.metric)


def screen_all(snapshot: DataFrame, filters=None, positive_only: bool = False) -> DataFrame:
    """Symbols passing every selected screen."""
    preds = [s.predicate(positive_only) for s in resolve_screens(filters)]
    return snapshot.where(reduce(lambda a, b: a & b, preds, F.lit(True))).select("symbol", "date")


def screen_any(snapshot: DataFrame, filters=None, positive_only: bool = False) -> DataFrame:
    """Symbols passing at least one selected screen."""
    preds = [s.predicate(positive_only) for s in resolve_screens(filters)]
    return snapshot.where(reduce(lambda a, b: a | b, preds, F.lit(False))).select("symbol", "date")


def _flags(positive_only: bool) -> list[Column]:
    return [s.predicate(positive_only).alias(s.flag) for s in SCREENS.values()]


def _n_passed(positive_only: bool) -> Column:
    return reduce(lambda a, b: a + b,
                  [s.predicate(positive_only).cast("int") for s in SCREENS.values()]).cast("int")


def screen_pass_flags(snapshot: DataFrame, positive_only: bool = False) -> DataFrame:
    """Every snapshot row with one flag per screen and the number passed."""
    return snapshot.select("symbol", "date", *_flags(positive_only),
                           _n_passed(positive_only).alias("n_passed"))


def screen_history(wide: DataFrame, listings: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                   positive_only: bool = False) -> DataFrame:
    """The nine screens on every annual report of every common stock (one row per date)."""
    w = _resolution_window(["symbol", "date"])
    rows = (annual_rows(wide, listings, as_of).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1))
    n = _n_passed(positive_only)
    return rows.select("symbol", "date", n.alias("n_passed"), (n == len(SCREENS)).alias("passes_all"))


PERCENTILES = (0.10, 0.25, 0.50, 0.75, 0.90)


def metric_percentiles(snapshot: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Market-wide percentiles of the nine screen metrics, from mergeable sketches.

    ``percentile_approx`` keeps a bounded sketch per metric and merges partial
    sketches, so no metric's values are ever gathered in one place; with the
    default accuracy the rank error is at most n / 10000.
    """
    stacked = snapshot.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in SCREEN_METRICS])).alias("kv")).select("kv.metric", "kv.value")
    agg = (stacked.where(F.col("value").isNotNull()).groupBy("metric")
           .agg(F.count("*").alias("n"),
                F.percentile_approx("value", list(PERCENTILES), accuracy).alias("p")))
    names = F.array(*[F.lit(m) for m in SCREEN_METRICS])
    every = snapshot.sparkSession.range(1).select(F.explode(names).alias("metric"))
    out = every.join(agg, "metric", "left")
    return out.select("metric", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                      *[F.col("p")[i].alias(f"p{int(round(q * 100))}") for i, q in enumerate(PERCENTILES)])


def scan_for_screen(spark, store_path: str, listings: DataFrame, chosen: list[Screen],
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Read from the fundamentals store only what the chosen screens need.

    The store is partitioned by ``quarter``, so ``quarter = 'Yearly'`` prunes
    whole folders and ``date <= as_of`` is pushed into the Parquet scan; only
    the key, ordering and chosen metric columns are read.
    """
    metrics = list(dict.fromkeys(s.metric for s in chosen))
    needed = ["symbol", "date", "filing_date", "Price", *[m for m in metrics if m != "Price"]]
    rows = (spark.read.parquet(store_path)
            .where((F.col("quarter") == "Yearly") & (F.col("date") <= F.lit(as_of)))
            .select(*needed)
            .join(common_stocks(listings), "symbol", "left_semi"))
    w = _resolution_window(["symbol"])
    latest = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return latest.select("symbol", "date", *metrics)
