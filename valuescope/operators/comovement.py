"""Find the stocks whose prices move most closely together.

Every two stocks must be compared over the days that both have, which is a
matrix product.  Stocks are therefore dealt into blocks, and each task gets two
blocks, multiplies their returns with numpy, a tile of stocks at a time, and
passes on only the closest stocks of each.  A task's memory depends on the
block size and not on the number of stocks.  Each series is sent once for every
block, so blocks are as few as keeps all cores busy and a task's memory small.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuescope.operators.prices import traded_days
from valuescope.operators.universe import common_stocks
from valuescope.plans.staging import stage

BLOCK_SIZE = 2048
TILE_SIZE = 256
BUSY_BLOCKS = 8  # 36 pairs of blocks
DAYS_AT_ONCE = 4096
SMALLEST_DEVIATION = 1e-12
DECIMALS = 9
FOUND = "symbol string, peer string, correlation double, n_days long"


def return_series(daily: DataFrame) -> DataFrame:
    """Each symbol's returns as two arrays: ``spans``, a number for the two days of each return, and ``returns``.

    The mean return is taken off, which changes no correlation and keeps the sums of squares exact.
    """
    by_day = Window.partitionBy("symbol").orderBy("date")
    day, before = F.unix_date("date").cast("long"), F.unix_date(F.lag("date").over(by_day)).cast("long")
    moves = traded_days(daily).select("symbol", (F.shiftleft(before, 32) + day).alias("span"),
                                      (F.col("price") / F.lag("price").over(by_day) - 1).alias("return")) \
        .where("span IS NOT NULL")
    series = moves.groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct("span", "return"))).alias("moves"),
                                         F.avg("return").alias("mean"))
    return series.select("symbol", F.col("moves.span").alias("spans"),
                         F.transform("moves.return", lambda r: r - F.col("mean")).alias("returns"))


def _grid(stocks: pd.DataFrame, spans: np.ndarray) -> np.ndarray:
    """One row per stock and one column per span, NaN where the stock has no return."""
    grid = np.full((len(stocks), len(spans)), np.nan)
    for row, (own, returns) in enumerate(zip(stocks["spans"], stocks["returns"])):
        _, at, source = np.intersect1d(spans, own, assume_unique=True, return_indices=True)
        grid[row, at] = np.asarray(returns)[source]
    return grid


def _correlation_of(left: pd.Series, right: pd.Series) -> float:
    """The correlation of two stocks by deviations from the mean; NaN if either hardly varies."""
    _, i, j = np.intersect1d(left["spans"], right["spans"], assume_unique=True, return_indices=True)
    x, y = np.asarray(left["returns"])[i], np.asarray(right["returns"])[j]
    x, y = x - x.mean(), y - y.mean()
    if min(np.sqrt(np.mean(x * x)), np.sqrt(np.mean(y * y))) < SMALLEST_DEVIATION:
        return np.nan
    return float(x @ y / np.sqrt((x @ x) * (y @ y)))


def correlations(left: pd.DataFrame, right: pd.DataFrame, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation (NaN if it doesn't count) and number of common returns of every two stocks of two blocks."""
    spans = np.intersect1d(np.concatenate(left["spans"].to_numpy()), np.concatenate(right["spans"].to_numpy()))
    n, sx, sy, sxx, syy, sxy = np.zeros((6, len(left), len(right)))
    for start in range(0, len(spans), DAYS_AT_ONCE):
        part = spans[start:start + DAYS_AT_ONCE]
        x, y = _grid(left, part), _grid(right, part).T
        in_x, in_y = (~np.isnan(x)).astype(float), (~np.isnan(y)).astype(float)
        x, y = np.nan_to_num(x), np.nan_to_num(y)
        n += in_x @ in_y
        sx, sy, sxy = sx + x @ in_y, sy + in_x @ y, sxy + x @ y
        sxx, syy = sxx + (x * x) @ in_y, syy + in_x @ (y * y)
    with np.errstate(divide="ignore", invalid="ignore"):
        vx, vy = sxx - sx * sx / n, syy - sy * sy / n
        found = (sxy - sx * sy / n) / np.sqrt(vx * vy)
        # Where nearly all of a sum of squares is the mean's, the difference has lost its digits.
        unsure = (vx <= 1e-6 * sxx) | (vy <= 1e-6 * syy) | (np.minimum(vx, vy) <= 4 * n * SMALLEST_DEVIATION ** 2)
    enough = n >= max(min_days, 1)
    for i, j in np.argwhere(unsure & enough):
        found[i, j] = _correlation_of(left.iloc[i], right.iloc[j])
    found[~enough] = np.nan
    return np.round(np.clip(found, -1, 1), DECIMALS) + 0.0, n.astype(np.int64)


def _closest(names: np.ndarray, peers: np.ndarray, found: np.ndarray, n: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` closest peers of each stock; peers are in name order, so a stable sort settles ties."""
    order = np.argsort(-found, axis=1, kind="stable")[:, :k]  # NaN goes last
    rows = np.repeat(np.arange(len(names)), order.shape[1])
    columns = order.ravel()
    best = pd.DataFrame({"symbol": names[rows], "peer": peers[columns], "correlation": found[rows, columns],
                         "n_days": n[rows, columns]})
    return best[best["correlation"].notna()]


def number_of_blocks(stocks: int, block_size: int = BLOCK_SIZE) -> int:
    """How many blocks to deal stocks into, which is also how often each one's returns are sent."""
    return max(-(-stocks // block_size), min(-(-stocks // TILE_SIZE), BUSY_BLOCKS), 1)


def _tiles(block: pd.DataFrame) -> list[pd.DataFrame]:
    return [block.iloc[start:start + TILE_SIZE] for start in range(0, len(block), TILE_SIZE)]


def _closest_of_tiles(left: pd.DataFrame, right: pd.DataFrame, k: int, min_days: int) -> pd.DataFrame:
    """The ``k`` closest stocks that each stock of two tiles has in the other, or in its own if both are the same."""
    found, n = correlations(left, right, min_days)
    a, b = left["symbol"].to_numpy(), right["symbol"].to_numpy()
    if left is right:  # each pair is there twice: keep one value for both directions, and no stock with itself
        above = np.triu(np.ones(found.shape, dtype=bool), 1)
        found = np.where(above, found, found.T)
        np.fill_diagonal(found, np.nan)
        return _closest(a, a, found, n, k)
    return pd.concat([_closest(a, b, found, n, k), _closest(b, a, found.T, n.T, k)])


def comoving_stocks(daily: DataFrame, listings: DataFrame, k: int = 5, min_days: int = 120,
                    block_size: int = BLOCK_SIZE) -> DataFrame:
    """The ``k`` other common stocks whose daily returns correlate most with each stock's own.

    Two stocks are compared over the returns that lie between the same two
    trading days for both, of which there must be ``min_days``.  Stocks whose
    price hardly changes over these are left out.  Equal correlations go by
    the peer's name.  The result is exact.
    """
    stocks = daily.join(common_stocks(listings), "symbol", "left_semi")
    series = stage(daily.sparkSession, return_series(stocks), "return-series")
    blocks = number_of_blocks(series.count(), block_size)
    block, other = F.pmod(F.xxhash64("symbol"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = series.withColumn("block", block.cast("int")).withColumn("other", other) \
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(key: tuple, both: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        both = both.sort_values("symbol")
        left, right = (_tiles(both[both["block"] == number]) for number in (low, high))
        pairs = combinations_with_replacement(left, 2) if low == high else product(left, right)
        found = [_closest_of_tiles(a, b, k, min_days) for a, b in pairs]
        return pd.concat(found) if found else pd.DataFrame(columns=["symbol", "peer", "correlation", "n_days"])

    found = dealt.select("low", "high", "block", "symbol", "spans", "returns").groupBy("low", "high") \
        .applyInPandas(compare, FOUND)
    closest = Window.partitionBy("symbol").orderBy(F.col("correlation").desc(), "peer")
    return found.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= k) \
        .select("symbol", "rank", "peer", "correlation", "n_days")
