"""Small hand-made inputs for edge-case tests.

Every document, price row and listing built here is made up for the tests;
none of it is real company data.
"""

from __future__ import annotations

import datetime as dt
import json

from valuescope.sources.tables import EOD_PRICES, FUNDAMENTAL_DOCS, LISTINGS

T0 = dt.datetime(2025, 7, 1, 12, 0, 0)


def record(date, filing="2020-05-01", currency="USD", **items):
    out = {"date": date, "filing_date": filing, "currency_symbol": currency}
    out.update(items)
    return out


def document(fiscal_year_end="December", bs_q=None, cf_q=None, is_q=None, bs_y=None, cf_y=None, is_y=None,
             history=None, annual=None):
    def section(x):
        return {} if x is None else x
    return {
        "General": {"Code": "X", "Type": "Common Stock", "FiscalYearEnd": fiscal_year_end},
        "Financials": {
            "Balance_Sheet": {"currency_symbol": "USD", "quarterly": section(bs_q), "yearly": section(bs_y)},
            "Cash_Flow": {"currency_symbol": "USD", "quarterly": section(cf_q), "yearly": section(cf_y)},
            "Income_Statement": {"currency_symbol": "USD", "quarterly": section(is_q), "yearly": section(is_y)},
        },
        "Earnings": {"History": section(history), "Annual": section(annual)},
    }


def docs_frame(spark, docs):
    """docs: list of (download_id, file_name, fetched_at, body or dict)."""
    rows = [(i, f, t, b if isinstance(b, str) else json.dumps(b)) for i, f, t, b in docs]
    return spark.createDataFrame(rows, FUNDAMENTAL_DOCS)


def prices_frame(spark, rows):
    """rows: list of (symbol, trade_date, adjusted_close[, fetched_at[, download_id[, close, volume]]])."""
    out = []
    for r in rows:
        symbol, day, adj = r[0], r[1], r[2]
        fetched = r[3] if len(r) > 3 else T0
        download = r[4] if len(r) > 4 else 1
        close = r[5] if len(r) > 5 else adj
        volume = r[6] if len(r) > 6 else 100
        out.append((symbol, day, None, None, None, close, adj, volume, download, fetched))
    return spark.createDataFrame(out, EOD_PRICES)


def listings_frame(spark, rows):
    """rows: list of (code, type)."""
    return spark.createDataFrame([(c, None, "USA", None, "USD", t, None) for c, t in rows], LISTINGS)


def quarter_ends(year):
    return [f"{year}-03-31", f"{year}-06-30", f"{year}-09-30", f"{year}-12-31"]
