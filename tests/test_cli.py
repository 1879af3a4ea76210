"""The command line builds the outputs and prints screen results."""

import os
import tempfile

from valuescope.__main__ import main


def test_build_writes_all_outputs(spark, sf0001, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="vs-test-"), "built")
    main(["build", "--tables", sf0001, "--out", out])
    printed = capsys.readouterr().out
    for name in ("wide", "line_items", "rejected"):
        assert f"{name}: " in printed and os.path.isdir(os.path.join(out, name))
    wide = spark.read.option("header", True).csv(os.path.join(out, "wide"))
    assert "PEG" in wide.columns and wide.count() > 0


def test_screen_prints_a_table(spark, sf0001, capsys):
    main(["screen", "--tables", sf0001, "--any", "--filters", "screen_market_cap", "screen_peg"])
    assert "symbol" in capsys.readouterr().out


def test_build_from_download_folders(spark, capsys):
    root = tempfile.mkdtemp(prefix="vs-test-")
    os.mkdir(f"{root}/json")
    os.mkdir(f"{root}/csv")
    with open(f"{root}/json/A.json", "w") as f:
        f.write("cut off")
    with open(f"{root}/csv/A.csv", "w") as f:
        f.write("Date,Open,High,Low,Close,Adjusted_close,Volume\n2020-12-30,1,1,1,1,3.0,10\n")
    main(["build", "--documents", f"{root}/json", "--prices", f"{root}/csv", "--out", f"{root}/built"])
    assert "rejected: " in capsys.readouterr().out
    assert [tuple(r) for r in spark.read.parquet(f"{root}/built/rejected").collect()] == [("A", "bad_json")]
