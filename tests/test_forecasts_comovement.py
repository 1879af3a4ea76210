"""EPS forecasts, earnings reactions and comoving stocks on rows made up for the tests."""

import datetime as dt
import math
import os

import numpy as np
import pytest

from tests.builders import  listings_frame, prices_frame
from tests.conftest import data_root
from valuescope import jobs
from valuescope.operators.comovement import comoving_stocks, number_of_blocks
from valuescope.operators.forecasts import forecast_annual_eps
from valuescope.operators.prices import merge_price_history
from valuescope.sources.documents import document_rows

REPORT = "symbol string, period_type string, date date, filing_date date, EPS double"


def _report(symbol, year, eps, filed=None, period="yearly"):
    return symbol, period, dt.date(year, 12, 31), filed or dt.date(year + 1, 3, 1), eps


def _forecasts(spark, rows):
    return {(r.symbol, r.date.year): r for r in forecast_annual_eps(spark.createDataFrame(rows, REPORT)).collect()}


def test_forecast_learns_from_earlier_years_only(spark):
    # A's EPS swings around 2. Its first pair of reports is complete in 2012, so 2013 is the first year with a forecast.
    rows = [_report("A", 2010 + i, 1.0 if i % 2 else 3.0) for i in range(6)]
    got = _forecasts(spark, rows)
    assert [got["A", y].forecast_EPS is None for y in range(2010, 2016)] == [True, True, False, False, False, False]
    assert got["A", 2010].next_EPS == 1.0 and got["A", 2015].next_EPS is None
    # The only example known in 2013 had no history of its own, so nothing was learned yet.
    assert got["A", 2012].forecast_EPS == 3.0
    # From 2014 on: EPS 1 with a usual 2 was followed by 3, so the pull is at its greatest, 1.
    assert got["A", 2013].forecast_EPS == pytest.approx(5 / 3)

    later = rows[:4] + [_report("A", 2014, 70.0), _report("A", 2015, -9.0), _report("B", 2014, 5.0)]
    changed = _forecasts(spark, later)
    for year in range(2010, 2014):
        assert changed["A", year].forecast_EPS == got["A", year].forecast_EPS


def test_forecast_picks_one_report_a_date_and_needs_a_near_next_one(spark):
    got = _forecasts(spark, [
        _report("A", 2010, 1.0), _report("A", 2010, 2.0), _report("A", 2010, 9.0, dt.date(2011, 1, 1)), _report("A", 2012, 4.0),
        _report("A", 2011, 8.0, period="quarterly"), _report("A", 2013, None), ("B", "yearly", None, dt.date(2011, 1, 1), 1.0)])
    assert {k: (r.EPS, r.next_EPS, r.forecast_EPS) for k, r in got.items()} == {
        ("A", 2010): (2.0, None, None), ("A", 2012): (4.0, None, None)}


def test_forecast_beats_unchanged_earnings(spark):
    rows = jobs.forecast_annual_eps(spark, os.path.join(data_root(), "sf0.1")) \
        .where("next_EPS IS NOT NULL AND forecast_EPS IS NOT NULL").collect()
    assert len(rows) >= 300
    assert sum(abs(r.forecast_EPS - r.next_EPS) for r in rows) < 0.95 * sum(abs(r.EPS - r.next_EPS) for r in rows)


def _closest_by_hand(prices, k, min_days):
    """The same result from every pair of stocks, one by one."""
    moves = {}
    for symbol, series in prices.items():
        days = sorted(series)
        moves[symbol] = {(a, b): series[b] / series[a] - 1 for a, b in zip(days, days[1:])}
    out = {}
    for a in moves:
        found = []
        for b in moves:
            both = sorted(moves[a].keys() & moves[b].keys())
            x, y = np.array([moves[a][d] for d in both]), np.array([moves[b][d] for d in both])
            if a != b and len(both) >= min_days and min(x.std(), y.std()) >= 1e-12:
                found.append((-round(float(np.corrcoef(x, y)[0, 1]), 9), b, len(both)))
        out.update({(a, rank): (b, -c, n) for rank, (c, b, n) in enumerate(sorted(found)[:k], 1)})
    return out


@pytest.mark.parametrize("block_size", [3, 256])
def test_comoving_stocks_match_all_pairs(spark, block_size):
    rng = np.random.default_rng(5)
    start, market = dt.date(2020, 1, 1), rng.normal(0, 0.02, 60)
    prices = {}
    for i in range(11):
        path = 10 * np.cumprod(1 + market * rng.uniform(-1, 2) + rng.normal(0, 0.01, 60))
        prices[f"S{i:02}"] = {start + dt.timedelta(d): float(p) for d, p in enumerate(path) if rng.random() > 0.1}
    prices["COPY"] = {d: p * 4 for d, p in prices["S03"].items()}  # moves exactly as S03
    prices["FLAT"] = {start + dt.timedelta(d): 7.0 for d in range(60)}
    prices["DOUBLES"] = {start + dt.timedelta(d): 2.0 ** d for d in range(60)}
    # Varies only on days that no other stock has, and grows evenly on the others.
    prices["EVEN"] = {start + dt.timedelta(d): 1.5 ** d if d >= 0 else 3.0 + d % 3 for d in range(-20, 60)}
    prices["SHORT"] = {start + dt.timedelta(d): float(d + 1) for d in range(9)}
    daily = merge_price_history(prices_frame(spark, [(s, str(d), p) for s, series in prices.items() for d, p in series.items()]
                                             + [("FUND", str(start), 1.0), ("S00", "2021-01-01", -1.0)]))
    stocks = listings_frame(spark, [(s, "Common Stock") for s in prices] + [("FUND", "ETF"), ("UNPRICED", "Common Stock")])
    got = {(r.symbol, r["rank"]): (r.peer, r.correlation, r.n_days)
           for r in comoving_stocks(daily, stocks, 4, 20, block_size).collect()}
    expected = _closest_by_hand(prices, 4, 20)
    assert got.keys() == expected.keys() and got["S03", 1][0] == "COPY"
    for key, (peer, correlation, n) in expected.items():
        assert got[key][0] == peer and got[key][2] == n and math.isclose(got[key][1], correlation, abs_tol=2e-9)


def test_returns_of_more_stocks_are_not_sent_more_often():
    assert number_of_blocks(0) == number_of_blocks(200) == 1
    assert number_of_blocks(2_000) == number_of_blocks(16_000) == 8


def test_comoving_stocks_without_prices(spark):
    assert comoving_stocks(merge_price_history(prices_frame(spark, [])), listings_frame(spark, [("A", "Common Stock")])).count() == 0
