"""Statement matching, earnings, fiscal calendar and document checks on hand-made documents."""

import datetime as dt

from tests.builders import T0, docs_frame, document, listings_frame, prices_frame, record
from valuescope.operators import fiscal, statements
from valuescope.plans import quarantine
from valuescope.sources.documents import document_rows, latest_fundamentals_docs


def rows_of(spark, docs):
    return document_rows(docs_frame(spark, docs))


def test_null_filing_dates_match_when_all_three_lack_them(spark):
    q = {"2020-03-31": record("2020-03-31", filing=None, netIncome="5", commonStockSharesOutstanding="10")}
    cf = {"2020-03-31": record("2020-03-31", filing=None, netIncome="5", dividendsPaid="1")}
    inc = {"2020-03-31": record("2020-03-31", filing=None, netIncome="5")}
    doc = document(bs_q=q, cf_q=cf, is_q=inc)
    got = statements.join_statements(rows_of(spark, [(1, "A.json", T0, doc)])).collect()
    assert len(got) == 1 and got[0]["filing_date"] is None and got[0]["netIncome"] == 5.0


def test_null_in_only_one_statement_drops_the_period(spark):
    q = {"2020-03-31": record("2020-03-31", filing=None)}
    cf = {"2020-03-31": record("2020-03-31", netIncome="5")}
    inc = {"2020-03-31": record("2020-03-31", netIncome="5")}
    doc = document(bs_q=q, cf_q=cf, is_q=inc)
    assert statements.join_statements(rows_of(spark, [(1, "A.json", T0, doc)])).count() == 0


def test_net_income_texts_must_match_exactly(spark):
    q = {"2020-03-31": record("2020-03-31")}
    cf = {"2020-03-31": record("2020-03-31", netIncome="5.0")}
    inc = {"2020-03-31": record("2020-03-31", netIncome="5.00")}
    doc = document(bs_q=q, cf_q=cf, is_q=inc)
    assert statements.join_statements(rows_of(spark, [(1, "A.json", T0, doc)])).count() == 0


def test_earnings_join_drops_periods_without_records_and_multiplies_duplicates(spark):
    dates = ["2020-03-31", "2020-06-30"]
    bs = {d: record(d) for d in dates}
    cf = {d: record(d, netIncome="1") for d in dates}
    inc = {d: record(d, netIncome="1") for d in dates}
    hist = {"2020-06-30": {"date": "2020-06-30", "epsActual": 0.5, "epsEstimate": 0.4},
            "2020-06-30b": {"date": "2020-06-30", "epsActual": "0.6", "epsEstimate": None}}
    doc = document(bs_q=bs, cf_q=cf, is_q=inc, history=hist)
    got = sorted(r["EPS"] for r in statements.join_earnings(rows_of(spark, [(1, "A.json", T0, doc)])).collect())
    assert got == [0.5, 0.6]


def test_newest_download_wins_and_broken_documents_stay_visible(spark):
    old = document(fiscal_year_end="June")
    docs = [(1, "ABC.B.json", T0, old),
            (2, "ABC.B.json", T0 + dt.timedelta(days=1), old | {"General": {"FiscalYearEnd": "March"}}),
            (3, "CUT.json", T0, '{"General": {"FiscalYearEnd": "June"}, "Financials": {"Bal'),
            (4, "ERR.json", T0, "Error: too many requests"),  # made-up error text
            (5, "EMPTY.json", T0, "   "),
            (6, "TIE.json", T0, old), (7, "TIE.json", T0, old | {"General": {"FiscalYearEnd": "May"}})]
    got = {r["symbol"]: r for r in latest_fundamentals_docs(docs_frame(spark, docs)).collect()}
    assert got["ABC.B"]["download_id"] == 2 and got["ABC.B"]["fiscal_year_end"] == "March"
    assert got["CUT"]["parsed"] is False and got["ERR"]["parsed"] is False and got["EMPTY"]["parsed"] is False
    assert got["TIE"]["download_id"] == 7 and got["TIE"]["fiscal_year_end"] == "May"


def test_quarantine_reasons_in_order(spark):
    good = document(bs_q={"2020-03-31": record("2020-03-31")}, cf_q={"2020-03-31": record("2020-03-31")},
                    is_q={"2020-03-31": record("2020-03-31")}, bs_y={"2020-12-31": record("2020-12-31")},
                    cf_y={"2020-12-31": record("2020-12-31")}, is_y={"2020-12-31": record("2020-12-31")},
                    history={"2020-03-31": {"date": "2020-03-31"}}, annual={"2020-12-31": {"date": "2020-12-31"}})
    array_section = good | {"Earnings": {"History": [], "Annual": {"2020-12-31": {}}}}
    docs = [(1, "OK.json", T0, good), (2, "ARR.json", T0, array_section),
            (3, "MON.json", T0, good | {"General": {"FiscalYearEnd": "Smarch"}}),
            (4, "CUT.json", T0, '{"General": {'), (5, "BLANK.json", T0, ""),
            (6, "NOPRICE.json", T0, good)]
    prices = prices_frame(spark, [("OK", "2020-03-31", 1.0), ("ARR", "2020-03-31", 1.0), ("MON", "2020-03-31", 1.0),
                                  ("NOPRICE", "N/A", 1.0)])
    listings = listings_frame(spark, [("OK", "Common Stock"), ("MISSING", "Common Stock"), ("FUND", "ETF")])
    rows = document_rows(docs_frame(spark, docs))
    got = dict(quarantine.quarantine_bad_symbols(rows, prices, listings).collect())
    assert got == {"ARR": "empty_section", "MON": "bad_fiscal_month", "CUT": "bad_json", "BLANK": "empty_document",
                   "NOPRICE": "no_prices", "MISSING": "no_document"}


def test_fiscal_calendar_names_years_by_their_end(spark):
    doc = document(fiscal_year_end="November", bs_q={"2020-02-29": record("2020-02-29")})
    rows = rows_of(spark, [(1, "A.json", T0, doc)])
    cal = fiscal.fiscal_calendar(rows, as_of=dt.date(2021, 6, 30))
    got = sorted((r["Year"], r["period"], r["date"]) for r in cal.collect())
    assert got[:4] == [(2020, "Q1", dt.date(2020, 2, 29)), (2020, "Q2", dt.date(2020, 5, 31)),
                       (2020, "Q3", dt.date(2020, 8, 31)), (2020, "Q4", dt.date(2020, 11, 30))]
    assert {r[0] for r in got} == {2020, 2021}


def test_calendar_slots_drop_saturday_closes_and_future_years(spark):
    keys = {"2020-12-31": record("2020-12-31"), "2021-03-27": record("2021-03-27"), "2021-12-31": record("2021-12-31")}
    doc = document(fiscal_year_end="September", bs_q=keys)
    rows = rows_of(spark, [(1, "A.json", T0, doc)])
    got = fiscal.join_fiscal_calendar(rows, as_of=dt.date(2021, 6, 30)).collect()
    assert [(r["Year"], r["period"]) for r in got] == [(2021, "Q1")]


def test_pivot_keeps_items_missing_from_some_quarters(spark):
    keys = {d: record(d, a="1") for d in ["2020-03-31", "2020-06-30", "2020-09-30"]}
    keys["2020-12-31"] = record("2020-12-31", a="4", only_q4="9")
    doc = document(fiscal_year_end="December", bs_q=keys)
    rows = rows_of(spark, [(1, "A.json", T0, doc)])
    got = {r["item"]: r for r in fiscal.pivot_fiscal_periods(rows, as_of=dt.date(2020, 12, 31)).collect()}
    assert (got["only_q4"]["Q1"], got["only_q4"]["Q4"]) == (None, 9.0)
    assert (got["a"]["Q1"], got["a"]["Q4"]) == (1.0, 4.0)


def test_periods_without_a_date_match_earnings_without_one(spark):
    q = {"2020-03-31": record(None, netIncome="5"), "2020-06-30": record("2020-06-30", netIncome="5")}
    doc = document(bs_q=q, cf_q=q, is_q=q, history={"a": {"epsActual": 1.5}, "b": {"date": "2020-06-30", "epsActual": 2}})
    got = statements.join_earnings(rows_of(spark, [(1, "A.json", T0, doc)])).collect()
    assert sorted((str(r["date"]), r["EPS"]) for r in got) == [("2020-06-30", 2.0), ("None", 1.5)]


def test_only_one_complete_json_object_counts_as_a_document(spark):
    # Made-up response bodies, with the reason each gives.
    bodies = {"{}": "empty_section", ' \n{"a": 1}\t': "empty_section", '{"a": 1}]': "bad_json", '{"a": 1}] junk': "bad_json",
              '{"a": 1}} junk': "bad_json", '{"a": 1}, "y": {"b": 2}': "bad_json", '{"a": 1}, {"b": 2}': "bad_json",
              '{"a": 1': "bad_json", "[1]": "bad_json", "\n": "empty_document", "\t \r\n": "empty_document", "": "empty_document"}
    docs = [(i, f"D{i}.json", T0, body) for i, body in enumerate(bodies)]
    rows = document_rows(docs_frame(spark, docs))
    got = dict(quarantine.quarantine_bad_symbols(rows, prices_frame(spark, []), listings_frame(spark, [])).collect())
    assert got == {f"D{i}": reason for i, reason in enumerate(bodies.values())}
