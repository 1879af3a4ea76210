"""Expanded item export, time-series stores and document folders, as round trips."""

import os
import tempfile

from pyspark.sql import functions as F

from valuescope import jobs
from valuescope.operators import prices
from valuescope.plans import export, wide
from valuescope.sinks import files, timeseries
from valuescope.sources.files import read_document_files
from valuescope.sources.documents import latest_fundamentals_docs


def test_expanded_items_equal_the_statement_values(spark, sf001):
    t = jobs.Tables(spark, sf001)
    names = export.item_names(t.rows)
    out = export.expand_item_columns(wide.fundamentals_wide(t.rows, t.eod_prices, keep_records=True), names)
    shared = set(names["Balance_Sheet"]) & set(names["Cash_Flow"])
    assert "netIncome_Cash_Flow" in out.columns and "netIncome_Income_Statement" in out.columns
    for item in shared:
        assert item not in out.columns or item in wide.WIDE_COLUMNS
    base = wide.fundamentals_wide(t.rows, t.eod_prices)
    assert out.count() == base.count()
    mismatch = out.where(~F.col("netIncome").eqNullSafe(F.col("netIncome_Cash_Flow"))).count()
    assert mismatch == 0
    assert len(out.columns) == len(base.columns) + sum(len(v) for v in names.values())


def test_time_series_stores_read_back_their_rows(spark, sf001):
    t = jobs.Tables(spark, sf001)
    root = tempfile.mkdtemp(prefix="vs-test-")
    w = wide.fundamentals_wide(t.rows, t.eod_prices)
    daily = prices.merge_price_history(t.eod_prices)
    timeseries.write_fundamentals_store(w, os.path.join(root, "f"))
    timeseries.write_prices_store(daily, os.path.join(root, "p"))
    back_f = timeseries.read_store(spark, os.path.join(root, "f")).drop("year", "quarter").select(*w.columns)
    back_p = timeseries.read_store(spark, os.path.join(root, "p")).drop("year").select(*daily.columns)
    assert back_f.exceptAll(w).count() == 0 and w.exceptAll(back_f).count() == 0
    assert back_p.exceptAll(daily).count() == 0 and daily.exceptAll(back_p).count() == 0
    years = {r["year"] for r in timeseries.read_store(spark, os.path.join(root, "p")).select("year").distinct().collect()}
    assert years == {r[0] for r in daily.select(F.year("date")).distinct().collect()}


def test_document_folder_scan_sees_the_landed_documents(spark, sf001):
    t = jobs.Tables(spark, sf001)
    root = os.path.join(tempfile.mkdtemp(prefix="vs-test-"), "docs")
    files.write_document_files(t.fundamental_docs, root)
    scanned = latest_fundamentals_docs(read_document_files(spark, root)).select(
        "symbol", "parsed", "fiscal_year_end", "n_quarterly", "n_yearly", "n_history")
    landed = files.successful_payloads(t.fundamental_docs).select("symbol")
    direct = latest_fundamentals_docs(t.fundamental_docs.where(F.col("body").rlike(r"^\s*\{"))).select(
        "symbol", "parsed", "fiscal_year_end", "n_quarterly", "n_yearly", "n_history")
    assert scanned.count() == landed.count()
    assert sorted(map(tuple, scanned.collect())) == sorted(map(tuple, direct.collect()))


def test_items_that_differ_only_in_case_get_columns_of_their_own(spark):
    record = F.create_map(*map(F.lit, ["EBIT", "1", "ebit", "2", "assets", "3", "price", "4"]))
    rows = spark.createDataFrame([("A", 5.0)], "symbol string, Price double").select(
        "*", *[record.alias(r) for r in export.RECORD_BY_STATEMENT.values()])
    names = {"Balance_Sheet": ["EBIT", "assets", "ebit", "price"], "Income_Statement": ["Ebit"]}
    out = export.expand_item_columns(rows, names)
    assert out.columns == ["symbol", "Price", "EBIT_Balance_Sheet", "assets", "ebit_Balance_Sheet_2", "price_Balance_Sheet",
                           "Ebit_Income_Statement"]
    path = os.path.join(tempfile.mkdtemp(prefix="vs-test-"), "items")
    out.write.parquet(path)
    assert tuple(spark.read.parquet(path).first()) == ("A", 5.0, 1.0, 3.0, 2.0, 4.0, None)
