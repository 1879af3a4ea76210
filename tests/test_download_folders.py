"""Builds from folders, stores that keep any ticker, and appends that leave nothing half done."""

import datetime as dt
import json
import os
import tempfile

import pytest

from tests.builders import T0, docs_frame, document, prices_frame, record
from valuescope.plans import build
from valuescope.sinks import symbol_tables
from valuescope.sources.tables import FUNDAMENTAL_DOCS
from valuescope.streaming import refresh

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def buildable(eps="1.5"):
    day = "2020-12-31"
    period = {day: record(day, netIncome="10", commonStockSharesOutstanding="5")}
    earned = {day: {"date": day, "epsActual": eps}}
    return document(bs_q=period, cf_q=period, is_q=period, bs_y=period, cf_y=period, is_y=period, history=earned,
                    annual=earned)


def test_build_from_folders_skips_and_records_bad_symbols(spark):
    root = tempfile.mkdtemp(prefix="vs-test-")
    bodies = {"GOOD": json.dumps(buildable(), indent=1), "X^Y": json.dumps(buildable()), "EMPTY": "", "CUT": '{"General": {',
              "UNPRICED": json.dumps(buildable())}
    for folder in ("documents", "prices"):
        os.mkdir(f"{root}/{folder}")
    for name, body in bodies.items():
        with open(f"{root}/documents/{name}.json", "w") as f:
            f.write(body)
    for name in ("GOOD", "X^Y", "EMPTY", "CUT"):
        with open(f"{root}/prices/{name}.csv", "w") as f:
            f.write("Date,Open,High,Low,Close,Adjusted_close,Volume\n2020-12-30,1,1,1,1,3.0,10\n")
    open(f"{root}/prices/UNPRICED.csv", "w").close()

    def results(symbols=None):
        out = build.build_from_folders(spark, f"{root}/documents", f"{root}/prices", f"{root}/out", symbols)
        built = spark.read.option("header", True).csv(out["wide"])
        return ({(r["symbol"], r["Price"]) for r in built.collect()},
                {tuple(r) for r in spark.read.parquet(out["rejected"]).select("symbol", "reason").collect()})

    assert results() == ({("GOOD", "3.0"), ("X^Y", "3.0")},
                         {("EMPTY", "no_document"), ("CUT", "bad_json"), ("UNPRICED", "no_prices")})
    assert results(["GOOD", "NONE"]) == ({("GOOD", "3.0")}, {("NONE", "no_document")})


def test_symbol_tables_keep_any_ticker_and_text(spark):
    path = tempfile.mkdtemp(prefix="vs-test-") + "/tables"
    tickers = ["0700", "A B", "X^Y", "C:D", "Q%1"]
    stored = spark.createDataFrame([(t, " a ", "") for t in tickers] + [("0700", None, "b")],
                                   "symbol string, note string, other string")
    symbol_tables.write_symbol_tables(stored, path)
    back = symbol_tables.read_symbol_tables(spark, path, stored.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, stored.collect()))
    for ticker in tickers:
        assert {r["symbol"] for r in symbol_tables.read_symbol_tables(spark, path, stored.schema, [ticker]).collect()} \
            == {ticker}


def test_repaired_symbol_leaves_the_rejected_list(spark):
    root = tempfile.mkdtemp(prefix="vs-test-")
    prices = prices_frame(spark, [("A", "2020-12-30", 3.0), ("B", "2020-12-30", 3.0)])

    def arrive(*downloads):
        spark.createDataFrame(docs_frame(spark, downloads).collect(), FUNDAMENTAL_DOCS).write.mode("append") \
            .parquet(f"{root}/in")
        refresh.run_refresh(spark, f"{root}/in", prices, f"{root}/store", f"{root}/progress")
        return {tuple(r) for r in refresh.read_rejected(spark, f"{root}/store").collect()}

    assert arrive((1, "A.json", T0, "cut off"), (2, "B.json", T0, "cut off")) == {("A", "bad_json"), ("B", "bad_json")}
    assert arrive((3, "A.json", T0 + dt.timedelta(1), buildable())) == {("B", "bad_json")}
    assert {r["symbol"] for r in refresh.read_refreshed(spark, f"{root}/store").collect()} == {"A"}
