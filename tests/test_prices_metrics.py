"""Price history, as-of lookup, growth, PEG and ratios on hand-made rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.builders import T0, prices_frame
from valuescope.operators import prices as px
from valuescope.operators.metrics import peg_ttm, with_eps_growth, with_peg, with_valuation_ratios


def _periods(spark, days):
    return spark.createDataFrame([("A", "quarterly", dt.date.fromisoformat(d)) for d in days],
                                 "symbol string, period_type string, date date")


def test_asof_window_is_ten_days_inclusive(spark):
    for price_day, expect in [("2020-03-31", "exact"), ("2020-03-21", "lookback"), ("2020-03-20", "none"),
                              ("2020-04-01", "none")]:
        daily = px.merge_price_history(prices_frame(spark, [("A", price_day, 7.0)]))
        got = px.join_price_asof(_periods(spark, ["2020-03-31"]), daily).collect()[0]
        assert got["match"] == expect
        assert got["Price"] == (7.0 if expect != "none" else None)


def test_asof_stops_at_a_null_price(spark):
    daily = px.merge_price_history(prices_frame(spark, [("A", "2020-03-30", None), ("A", "2020-03-27", 9.0)]))
    got = px.join_price_asof(_periods(spark, ["2020-03-31"]), daily).collect()[0]
    assert got["price_date"] == dt.date(2020, 3, 30) and got["Price"] is None and got["match"] == "lookback"


def test_duplicate_price_days_never_multiply_periods(spark):
    daily = px.merge_price_history(prices_frame(spark, [("A", "2020-03-31", 10.0), ("A", "2020-03-31", 12.0)]))
    got = px.join_price_exact(_periods(spark, ["2020-03-31"]), daily).collect()
    assert len(got) == 1 and got[0]["Price"] == 12.0


def test_newest_download_wins_per_day_in_any_order(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [("A", "2020-01-02", 1.0, T0, 1), ("A", "2020-01-02", 2.0, later, 2), ("A", "2020-01-02", None, later, 2),
            ("A", "2020-01-02", 1.5, later, 2), ("A", "2020-01-03", 5.0, T0, 1), ("A", "2020-01-03", 5.0, T0, 1),
            ("A", "2020-02-30", 9.0, later, 2), ("A", "N/A", 9.0, later, 2), ("B", "2020-01-02", None, T0, 3)]
    expected = {("A", dt.date(2020, 1, 2)): 2.0, ("A", dt.date(2020, 1, 3)): 5.0, ("B", dt.date(2020, 1, 2)): None}
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = prices_frame(spark, shuffled).repartition(seed + 1)
        got = {(r["symbol"], r["date"]): r["adjusted_close"] for r in px.merge_price_history(df).collect()}
        assert got == expected


def test_upsert_in_batches_equals_one_merge(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [("A", "2020-01-02", 1.0, later, 2), ("A", "2020-01-02", 3.0, T0, 1), ("A", "2020-01-03", 4.0, T0, 1)]
    whole = px.merge_price_history(prices_frame(spark, rows)).collect()
    first = px.merge_price_history(prices_frame(spark, rows[:1]))
    second = px.merge_price_history(prices_frame(spark, rows[1:]))
    merged = px.reduce_price_versions(first.unionByName(second)).collect()
    assert sorted(map(tuple, merged)) == sorted(map(tuple, whole))


def _wide_rows(spark, eps_newest_first, period_type="yearly", price=10.0):
    base = dt.date(2020, 12, 31)
    rows = [("A", period_type, base.replace(year=2020 - i), None, e, price, 100.0) for i, e in enumerate(eps_newest_first)]
    return spark.createDataFrame(rows, "symbol string, period_type string, date date, filing_date date, "
                                       "EPS double, Price double, commonStockSharesOutstanding double")


def _growth(spark, eps, period_type="yearly"):
    df = with_eps_growth(_wide_rows(spark, eps, period_type))
    return [r["EPS_growth"] for r in df.orderBy(F.col("date").desc()).collect()]


def test_growth_fills_from_newer_rows(spark):
    assert _growth(spark, [None, 3.0, None, 2.0, 0.0, 1.0]) == [None, 0.0, 0.5, None, -1.0, None]


def test_growth_keeps_negative_base(spark):
    assert _growth(spark, [-1.0, -2.0]) == [-0.5, None]


def test_quarterly_growth_compares_four_rows_back(spark):
    got = _growth(spark, [2.0, 1.0, 1.0, 1.0, 1.0, 1.0], "quarterly")
    assert got == [1.0, 0.0, None, None, None, None]


def test_peg_is_zero_for_growth_from_zero(spark):
    df = with_peg(with_eps_growth(with_valuation_ratios(
        _wide_rows(spark, [2.0, 0.0]).withColumns({c: F.lit(None).cast("double") for c in [
            "netIncome", "commonStockTotalEquity", "dividendsPaid", "longTermDebtTotal", "shortLongTermDebtTotal",
            "totalStockholderEquity", "totalCurrentAssets", "totalCurrentLiabilities"]}))))
    newest = df.orderBy(F.col("date").desc()).first()
    assert (newest["PE"], newest["EPS_growth"], newest["PEG"]) == (5.0, None, 0.0)


def test_dividend_yield_uses_total_dividends(spark):
    df = spark.createDataFrame([(10.0, 200.0, 100.0)], "Price double, dividendsPaid double, commonStockSharesOutstanding double")
    for c in ["netIncome", "commonStockTotalEquity", "EPS", "longTermDebtTotal", "shortLongTermDebtTotal",
              "totalStockholderEquity", "totalCurrentAssets", "totalCurrentLiabilities"]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    r = with_valuation_ratios(df).first()
    assert (r["dividends"], r["dividendYield"], r["PB"]) == (2.0, 20.0, None)


def test_peg_ttm_needs_four_complete_quarters(spark):
    eps = [1.0] * 4 + [0.5] * 4 + [None]
    df = _wide_rows(spark, eps, "quarterly")
    got = peg_ttm(df).orderBy(F.col("date").desc()).collect()
    assert got[0]["ttm_eps"] == 4.0 and got[0]["ttm_growth"] == 1.0
    assert got[0]["pe_ttm"] == 2.5 and got[0]["peg_ttm"] == 0.025
    assert got[5]["ttm_eps"] is None


def test_quality_report_counts(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [("A", "2020-01-02", 1.0, T0, 1), ("A", "2020-01-02", 1.0, T0, 1), ("A", "2020-01-02", 2.0, T0, 1),
            ("A", "2020-01-03", None, later, 2), ("A", "bad", 1.0, later, 2)]
    r = px.price_history_quality(prices_frame(spark, rows)).first()
    assert (r["n_rows"], r["n_bad_dates"], r["n_days"], r["n_downloads"], r["n_repeated"],
            r["n_conflict_days"], r["n_null_adjusted"]) == (5, 1, 2, 2, 1, 1, 1)
