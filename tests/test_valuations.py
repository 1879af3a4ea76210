"""Valuations, backtest, restatements and growth over a span, against rows worked out by hand."""

import datetime as dt

import pytest

from tests.builders import T0, docs_frame, document, listings_frame, prices_frame, record
from valuescope.operators.metrics import eps_growth_over_span
from valuescope.operators.prices import merge_price_history
from valuescope.operators.restatements import restated_line_items
from valuescope.plans import valuations
from valuescope.plans.wide import WIDE_COLUMNS
from valuescope.sources.documents import download_rows, with_symbol


def wide_frame(spark, rows):
    kinds = {"date": "date", "filing_date": "date"}
    text = ("symbol", "period_type", "currency_symbol", "Fiscal_Quarter")
    schema = ", ".join(f"{c} {kinds.get(c, 'string' if c in text else 'double')}" for c in WIDE_COLUMNS)
    return spark.createDataFrame([tuple(r.get(c) for c in WIDE_COLUMNS) for r in rows], schema)


def report(symbol, date, filed, **values):
    return {"symbol": symbol, "period_type": "yearly", "date": dt.date.fromisoformat(date),
            "filing_date": filed and dt.date.fromisoformat(filed), **values}


def test_each_day_takes_the_newest_report_known_by_then(spark):
    wide = wide_frame(spark, [
        report("A", "2019-12-31", "2020-02-01", EPS=2.0, commonStockSharesOutstanding=10.0),
        report("A", "2020-12-31", "2021-02-01", EPS=4.0, commonStockSharesOutstanding=10.0),
        report("A", "2018-12-31", "2021-03-01", EPS=9.0, commonStockSharesOutstanding=10.0),  # filed late: never newest
        report("A", "2022-12-31", None, EPS=1.0),
        report("FUND", "2019-12-31", "2020-02-01", EPS=2.0)])
    daily = merge_price_history(prices_frame(spark, [
        ("A", "2020-01-31", 8.0), ("A", "2020-02-01", 8.0), ("A", "2020-02-01", 8.0), ("A", "2021-02-01", 8.0),
        ("A", "2021-03-02", None), ("FUND", "2021-01-01", 5.0)]))
    rows = valuations.daily_valuations(wide, daily, listings_frame(spark, [("A", "Common Stock"), ("FUND", "Fund")]))
    got = sorted((str(r["date"]), str(r["report_date"]), r["PE"], r["marketCapitalization"], r["PEG"])
                 for r in rows.collect())
    first_peg = 4.0 / ((2.0 / 9.0 - 1) * 100)
    assert got == [("2020-02-01", "2019-12-31", 4.0, 80.0, pytest.approx(first_peg)),
                   ("2021-02-01", "2020-12-31", 2.0, 80.0, pytest.approx(0.02)),
                   ("2021-03-02", "2020-12-31", None, None, None)]


def test_backtest_buys_after_filing_and_sells_a_year_later(spark):
    wide = wide_frame(spark, [
        report("A", "2019-12-31", "2020-02-28", PE=5.0), report("B", "2019-12-31", "2020-02-28", PE=5.0),
        report("C", "2019-12-31", "2020-02-28", PE=5.0), report("D", "2019-12-31", "2020-02-28", PE=50.0),
        report("E", "2019-12-31", "2020-02-28", PE=5.0)])
    daily = merge_price_history(prices_frame(spark, [
        ("A", "2020-02-28", 1.0), ("A", "2020-02-29", 10.0), ("A", "2021-02-28", 15.0), ("A", "2021-03-01", 99.0),
        ("B", "2020-03-09", 10.0), ("B", "2021-02-27", 11.0),
        ("C", "2020-03-02", 10.0), ("C", "2021-02-19", 11.0),
        ("D", "2020-03-02", 10.0), ("D", "2021-03-02", 5.0),
        ("E", "2020-03-10", 10.0), ("E", "2021-03-10", 11.0)]))
    stocks = listings_frame(spark, [(s, "Common Stock") for s in "ABCDE"])
    rows = valuations.screen_backtest(wide, daily, stocks, filters=["screen_price_to_earnings"]).collect()
    got = {(r["year"], r["passed"]): tuple(r)[2:] for r in rows}
    assert got[2020, True] == (2, 1, pytest.approx(0.3), pytest.approx(0.3))
    assert got[2020, False] == (1, 0, pytest.approx(-0.5), pytest.approx(-0.5))
    assert len(got) == 2
    early = valuations.screen_backtest(wide, daily, stocks, dt.date(2021, 1, 1), ["screen_price_to_earnings"])
    assert early.count() == 0


def test_backtest_merges_only_days_on_which_it_may_trade(spark):
    wide = wide_frame(spark, [report("A", "2019-12-31", "2020-02-28", PE=5.0)])
    stocks = listings_frame(spark, [("A", "Common Stock"), ("B", "Common Stock")])
    # Bought from 29 February to 9 March 2020, so sold from 18 February 2021 to 9 March.
    days = ["2020-02-28", "2020-02-29", "2020-03-09", "2020-03-10", "2021-02-17", "2021-02-18", "2021-03-09", "2021-03-10"]
    prices = prices_frame(spark, [(s, d, 1.0) for s in "AB" for d in days])
    near = valuations.prices_for_backtest(prices, wide, stocks)
    assert sorted((r["symbol"], r["trade_date"]) for r in near.collect()) == [
        ("A", "2020-02-29"), ("A", "2020-03-09"), ("A", "2021-02-18"), ("A", "2021-03-09")]


def test_restatements_compare_successive_complete_downloads(spark):
    def body(**items):
        return document(bs_q={"2020-03-31": record("2020-03-31", **items)})

    later = [T0 + dt.timedelta(days=i) for i in range(5)]
    added = document(bs_q={"2020-03-31": record("2020-03-31", cash="7"), "2020-06-30": record("2020-06-30", cash="1")})
    docs = docs_frame(spark, [
        (5, "A.json", later[0], body(cash="5.0", debt="1", goodwill=None)),
        (4, "A.json", later[1], "error: try again"),
        (3, "A.json", later[2], body(cash="5.00", debt="2", goodwill="n/a", stock="3")),
        (2, "A.json", later[3], body(cash="5.00", debt="2", goodwill="n/a", stock="3")),
        (1, "A.json", later[4], added),
        (9, "B.json", later[0], body(cash="8"))])
    rows = restated_line_items(download_rows(with_symbol(docs))).collect()
    assert sorted((r["old_download_id"], r["download_id"], r["item"], r["old_value"], r["new_value"]) for r in rows) == [
        (2, 1, "cash", 5.0, 7.0), (2, 1, "debt", 2.0, None), (2, 1, "stock", 3.0, None),
        (5, 3, "debt", 1.0, 2.0), (5, 3, "stock", None, 3.0)]


def test_growth_between_the_first_and_last_annual_eps(spark):
    def rows(symbol, *values):
        return [(symbol, "yearly", f"{2000 + i}", dt.date(2000 + i, 12, 31), v) for i, v in enumerate(values)]

    earnings = spark.createDataFrame(
        rows("A", 2.0, 7.0, 3.0) + rows("B", 0.0, 3.0) + rows("C", -1.0, -2.0) + rows("D", 1.0) + rows("E", None, 1.0),
        "symbol string, period_type string, period_key string, date date, EPS double")
    got = {r["symbol"]: (r["EPS_growth"], r["EPS_growth_percent"]) for r in eps_growth_over_span(earnings).collect()}
    assert got == {"A": (0.5, 50.0), "B": (0.0, 0.0), "C": (1.0, 100.0)}
    two = eps_growth_over_span(earnings, to_date=dt.date(2001, 12, 31)).where("symbol = 'A'").first()
    assert two["EPS_growth"] == 2.5
