"""Column helpers: safe division, parsing, month names, quarter labels, file stems."""

import datetime as dt

from pyspark.sql import functions as F

from valuescope.functions import (file_stem, fiscal_quarter_label, month_number, parse_amount,
                                  parse_iso_date, safe_divide)


def test_zero_divisor_gives_zero_and_null_divisor_null(spark):
    df = spark.createDataFrame([(5.0, 0.0), (None, 0.0), (5.0, None), (6.0, 3.0), (None, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(safe_divide("a", "b")).collect()]
    assert got == [0.0, 0.0, None, 2.0, None]


def test_amount_parsing_is_per_cell(spark):
    df = spark.createDataFrame([("1.50",), ("x",), ("NaN",), ("None",), ("",), ("Infinity",), ("-3",), (None,)], "t string")
    assert [r[0] for r in df.select(parse_amount("t")).collect()] == [1.5, None, None, None, None, None, -3.0, None]


def test_dates_are_strict(spark):
    texts = ["2020-03-31", "0000-00-00", "2019-02-30", "N/A", "", "20200331", "2020-3-31", " 2020-03-31", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_date("t")).collect()]
    assert got == [dt.date(2020, 3, 31)] + [None] * 8


def test_month_names_need_exact_case(spark):
    df = spark.createDataFrame([("November",), ("november",), ("Smarch",), (None,)], "m string")
    assert [r[0] for r in df.select(month_number("m")).collect()] == [11, None, None, None]


def test_fiscal_quarter_label_uses_month_only(spark):
    rows = [("2020-03-28", 12), ("2020-03-31", 12), ("2020-12-31", 12), ("2020-12-31", 9),
            ("2020-01-31", 9), ("2020-06-30", 6), ("2020-08-31", 11)]
    df = spark.createDataFrame(rows, "d string, f int").withColumn("d", F.to_date("d"))
    got = [r[0] for r in df.select(fiscal_quarter_label("d", "f")).collect()]
    assert got == ["Q1", "Q1", "Q4", "Q1", None, "Q4", "Q3"]


def test_file_stem(spark):
    names = ["ABC.B.json", "X.json", ".DS_Store", "notes", "a.", "download.log"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(file_stem("n")).collect()] == ["ABC.B", "X", ".DS_Store", "notes", "a", "download"]
