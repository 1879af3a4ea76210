"""Daily prices: daily max, upserted history, quality report, exact and as-of lookups.

Price rows are the largest input, and one ticker may hold a large share of
them, so every shuffle here is keyed by (symbol, day) or pre-aggregated
before a per-symbol step; no task ever holds a whole symbol's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescope.functions import parse_iso_date

DEFAULT_LOOKBACK_DAYS = 10


def valid_price_rows(prices: DataFrame) -> DataFrame:
    """Price rows whose trade_date is a valid yyyy-MM-dd date, with a ``date`` column."""
    return prices.withColumn("date", parse_iso_date("trade_date")).where(F.col("date").isNotNull())


def daily_max_price(prices: DataFrame) -> DataFrame:
    """One row per symbol and day: the largest non-null adjusted close and the row count."""
    return (valid_price_rows(prices).groupBy("symbol", "date")
            .agg(F.max("adjusted_close").alias("adjusted_close"), F.count("*").alias("n_rows")))


def merge_price_history(prices: DataFrame) -> DataFrame:
    """Upsert semantics: per symbol and day, only the newest download's rows count.

    Among the rows with the greatest fetched_at of a day, each value is the
    largest non-null one.  The result does not depend on row order, repeats
    or how the rows were split into batches.
    """
    return reduce_price_versions(valid_price_rows(prices).repartition("symbol", "date"))


def reduce_price_versions(versions: DataFrame) -> DataFrame:
    """Keep, per symbol and day, the largest non-null values of the greatest fetched_at.

    Applying this to the union of an old result and new rows is the upsert
    step.  The greatest pair of a time and a value is the newest time's
    largest value, since nulls come first in the order.  Spark sorts the rows
    to find such pairs, which takes less memory than hash tables with an entry
    per day, and joins by symbol and day can go on in that order.
    """
    def newest(value):
        return F.max(F.struct("fetched_at", value))[value].alias(value)

    return versions.groupBy("symbol", "date").agg(
        newest("adjusted_close"), newest("close"), newest("volume"), F.max("fetched_at").alias("fetched_at"))


def traded_days(daily: DataFrame) -> DataFrame:
    """symbol, date and price of the days of a merged history whose adjusted close is a positive number."""
    return daily.where((F.col("adjusted_close") > 0) & (F.col("adjusted_close") < float("inf"))) \
        .select("symbol", "date", F.col("adjusted_close").alias("price"))


def price_history_quality(prices: DataFrame) -> DataFrame:
    """Per-symbol validation report of downloaded price rows.

    The rows are shuffled once on (symbol, trade_date); four aggregations then
    run inside that partitioning: exact rows with their multiplicity
    (repeats), distinct adjusted closes per download (two or more non-null
    values is a conflict), totals per download and totals per day.  A ticker
    holding a large share of the rows is spread over its days, and its totals
    are partial sums over one row a day.  Downloads, which span days, are
    counted by themselves from the two columns that this needs.
    """
    day = ["symbol", "trade_date"]
    exact = prices.repartition(*day).groupBy(*prices.columns).agg(F.count("*").alias("c"))
    per_value = exact.groupBy(*day, "download_id", "adjusted_close").agg(
        F.sum("c").alias("c"), F.sum(F.col("c") - 1).alias("repeats"))
    per_download = per_value.groupBy(*day, "download_id").agg(
        F.sum("c").alias("n"), F.sum("repeats").alias("repeats"), F.count("adjusted_close").alias("n_values"),
        F.sum(F.when(F.col("adjusted_close").isNull(), F.col("c")).otherwise(0)).alias("n_null"))
    # A valid day has one spelling, so the rows of a trade_date are those of a day.
    per_day = per_download.groupBy(*day).agg(
        F.sum("n").alias("n"), F.sum("repeats").alias("repeats"), F.max("n_values").alias("n_values"),
        F.sum("n_null").alias("n_null")).withColumn("date", parse_iso_date("trade_date"))
    totals = per_day.groupBy("symbol").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("date").isNull(), F.col("n")).otherwise(0)).alias("n_bad_dates"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count("date").alias("n_days"),
        F.sum("repeats").alias("n_repeated"),
        F.count_if(F.col("date").isNotNull() & (F.col("n_values") >= 2)).alias("n_conflict_days"),
        F.sum("n_null").alias("n_null_adjusted"))
    downloads = prices.groupBy(F.col("symbol").alias("of_symbol")).agg(F.count_distinct("download_id").alias("n_downloads"))
    return totals.join(downloads, F.col("symbol").eqNullSafe(F.col("of_symbol"))).select(
        "symbol", "n_rows", "n_bad_dates", "first_day", "last_day", "n_days", "n_downloads", "n_repeated",
        "n_conflict_days", "n_null_adjusted")


def join_price_exact(periods: DataFrame, daily: DataFrame) -> DataFrame:
    """Attach the adjusted close on the period date itself (NULL without a row that day)."""
    d = daily.select("symbol", "date", F.col("adjusted_close").alias("Price"))
    return periods.join(d, ["symbol", "date"], "left")


def _candidate_days(periods: DataFrame, lookback_days: int) -> DataFrame:
    """symbol, period_date and date: each day whose price may stand for a period."""
    dates = periods.select("symbol", "date").where(F.col("date").isNotNull()).distinct()
    back = F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
    return dates.select("symbol", F.col("date").alias("period_date"), back.alias("back")) \
        .select("symbol", "period_date", F.date_sub("period_date", F.col("back")).alias("date"))


def prices_on_days(prices: DataFrame, days: DataFrame) -> DataFrame:
    """The raw price rows of the symbols and dates in ``days``.

    Valid trade dates have one spelling, so the texts are compared and no date
    is parsed for a row that goes.  The wanted days are hashed, as they are far
    fewer than the price rows, which then needn't be sorted.
    """
    wanted = days.select("symbol", F.col("date").cast("string").alias("trade_date"))
    return prices.join(wanted.hint("shuffle_hash"), ["symbol", "trade_date"], "left_semi")


def prices_near_periods(prices: DataFrame, periods: DataFrame,
                        lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """The raw price rows of days that an as-of lookup of ``periods`` may use.

    A company closes four quarters a year, so most days drop out before the
    price rows are merged.
    """
    return prices_on_days(prices, _candidate_days(periods, lookback_days))


def join_price_asof(periods: DataFrame, daily: DataFrame,
                    lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Attach the price of the latest trading day in [date - lookback, date].

    The search stops at the latest day with a row even when its adjusted close
    is NULL.  Because the lookback is bounded, each period is expanded into its
    lookback + 1 candidate days and equi-joined to the daily table on
    (symbol, day); the daily table is already hash-partitioned on those keys,
    so only the small candidate side moves, and a hot ticker is spread across
    days instead of landing in one window partition.  Spark estimates the size
    of the candidate days before they are expanded and would send each task a
    copy that is many times larger, so a merge join is asked for.
    """
    keys = [c for c in periods.columns]
    hits = (_candidate_days(periods, lookback_days).hint("merge")
            .join(daily.select("symbol", "date", "adjusted_close"), ["symbol", "date"])
            .groupBy("symbol", "period_date")
            .agg(F.max("date").alias("price_date"),
                 F.max_by("adjusted_close", "date").alias("Price"))
            .withColumnRenamed("period_date", "date"))
    out = periods.join(hits, ["symbol", "date"], "left")
    match = (F.when(F.col("price_date").isNull(), "none")
             .when(F.col("price_date") == F.col("date"), "exact").otherwise("lookback"))
    return out.select(*keys, "price_date", "Price", match.alias("match"))
