"""Round trips of the sinks, batch-split streams and the incremental refresh."""

import datetime as dt
import os
import re
import tempfile

from pyspark.sql import functions as F

from tests.builders import T0, docs_frame, document, prices_frame, record
from valuescope import jobs
from valuescope.operators import prices as px
from valuescope.plans import refresh
from valuescope.sinks import files, symbol_tables
from valuescope.sources.documents import document_rows
from valuescope.sources.tables import EOD_PRICES, FILE_LISTING, FUNDAMENTAL_DOCS
from valuescope.streaming import price_merge
from valuescope.streaming import refresh as stream_refresh


def fresh_dir():
    return tempfile.mkdtemp(prefix="vs-test-")


def test_prices_csv_round_trip_and_partial_rewrite(spark):
    rows = [("A", "2020-01-02", 1.5), ("A", "2020-01-03", None), ("BRK.B", "2020-01-02", 2.25)]
    daily = px.merge_price_history(prices_frame(spark, rows))
    path = os.path.join(fresh_dir(), "out")
    files.write_prices_csv_by_symbol(daily, path)
    back = files.read_prices_csv_by_symbol(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, daily.drop("fetched_at").collect()))
    assert os.path.isdir(os.path.join(path, "symbol=BRK.B"))
    files.write_prices_csv_by_symbol(daily.where(F.col("symbol") == "A").withColumn("close", F.lit(9.0)), path)
    after = {r["symbol"]: r["close"] for r in files.read_prices_csv_by_symbol(spark, path).collect()}
    assert after == {"A": 9.0, "BRK.B": 2.25}


def test_raw_payloads_keep_the_newest_successful_body(spark):
    ok_old, ok_new = '{"v": 1}', ' {"v": 2, "x": "1.50"}'
    docs = docs_frame(spark, [(1, "A.json", T0, ok_old), (2, "A.json", T0 + dt.timedelta(days=1), ok_new),
                              (3, "A.json", T0 + dt.timedelta(days=2), "Error 500"),  # made-up failure text
                              (4, "B.json", T0, "")])
    path = os.path.join(fresh_dir(), "raw")
    files.write_raw_payloads(docs, path)
    files.write_raw_payloads(docs, path)
    got = files.read_raw_payloads(spark, path).collect()
    assert [(r["symbol"], r["download_id"], r["body"]) for r in got] == [("A", 2, ok_new)]


def test_symbol_tables_stack_differing_columns(spark):
    path = os.path.join(fresh_dir(), "tables")
    a = spark.createDataFrame([("A", 1.0, dt.date(2020, 1, 1))], "symbol string, EPS double, date date")
    b = spark.createDataFrame([("B", 2.0)], "symbol string, PE double")
    symbol_tables.write_symbol_tables(a, path)
    symbol_tables.write_symbol_tables(b, path)
    schema = spark.createDataFrame([], "symbol string, EPS double, PE double, date date").schema
    back = symbol_tables.read_symbol_tables(spark, path, schema, ["A", "B", "MISSING"])
    got = {r["symbol"]: (r["EPS"], r["PE"], r["date"]) for r in back.collect()}
    assert got == {"A": (1.0, None, dt.date(2020, 1, 1)), "B": (None, 2.0, None)}
    assert symbol_tables.read_symbol_tables(spark, path, schema, ["A"]).count() == 1
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert plan.count("dynamicpruning") >= 2  # each column list's scan opens only its own symbols' files
    symbol_tables.write_symbol_tables(spark.createDataFrame([("A", 3.0)], "symbol string, PE double"), path)
    got = {r["symbol"]: (r["EPS"], r["PE"]) for r in symbol_tables.read_symbol_tables(spark, path, schema).collect()}
    assert got == {"A": (None, 3.0), "B": (None, 2.0)}


def _write_batches(spark, rows, schema, folder, parts):
    for i in range(parts):
        chunk = [r for j, r in enumerate(rows) if j % parts == i]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_price_stream_equals_batch_merge_for_any_split(spark):
    later = T0 + dt.timedelta(days=5)
    rows = [("A", d, None, None, None, float(i), float(i), 10, 1, T0) for i, d in
            enumerate(["2020-01-02", "2020-01-03", "2020-01-06"])]
    rows += [("A", "2020-01-03", None, None, None, 9.0, 9.5, 11, 2, later),
             ("A", "2020-01-03", None, None, None, 9.0, 9.5, 11, 2, later), ("A", "bad", None, None, None, 1.0, 1.0, 1, 2, later)]
    expected = px.merge_price_history(spark.createDataFrame(rows, EOD_PRICES)).collect()
    for parts in (1, 2, 3):
        root = fresh_dir()
        src = os.path.join(root, "src")
        flat = os.path.join(root, "flat")
        _write_batches(spark, rows[::-1], EOD_PRICES, src, parts)
        os.makedirs(flat)
        for i in range(parts):
            part_dir = os.path.join(src, f"part{i}")
            for name in os.listdir(part_dir):
                if name.endswith(".parquet"):
                    os.link(os.path.join(part_dir, name), os.path.join(flat, f"{i}-{name}"))
        store, ckpt = os.path.join(root, "store"), os.path.join(root, "ckpt")
        price_merge.run_price_merge(spark, flat, store, ckpt, max_files_per_trigger=1)
        price_merge.run_price_merge(spark, flat, store, ckpt, max_files_per_trigger=1)
        got = price_merge.read_price_store(spark, store).collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_price_stream_reads_a_merged_copy_and_later_batches(spark):
    root = fresh_dir()
    src, store, ckpt = (os.path.join(root, name) for name in ("src", "store", "ckpt"))

    def add(day, value, hours):
        row = ("A", day, None, None, None, value, value, 10, hours, T0 + dt.timedelta(hours=hours))
        spark.createDataFrame([row], EOD_PRICES).coalesce(1).write.mode("append").parquet(src)

    for hours in range(3):
        add("2020-01-02", float(hours), hours)
    price_merge.run_price_merge(spark, src, store, ckpt, max_files_per_trigger=1, merge_after=3)
    assert len(os.listdir(os.path.join(store, "versions-merged"))) == 1
    add("2020-01-02", 99.0, -1)
    add("2020-01-03", 7.0, 1)
    price_merge.run_price_merge(spark, src, store, ckpt, max_files_per_trigger=1, merge_after=3)
    assert len(os.listdir(os.path.join(store, "versions-merged"))) == 1
    got = price_merge.read_price_store(spark, store)
    assert sorted((str(r["date"]), r["close"]) for r in got.collect()) == [("2020-01-02", 2.0), ("2020-01-03", 7.0)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*batch#\d+ > 2\)", plan)  # files of merged batches aren't read


def _good_doc(eps):
    dates = ["2020-03-31", "2020-06-30"]
    q = {d: record(d, netIncome="1", commonStockSharesOutstanding="10") for d in dates}
    y = {"2020-12-31": record("2020-12-31", netIncome="4", commonStockSharesOutstanding="10")}
    return document(bs_q=q, cf_q=q, is_q=q, bs_y=y, cf_y=y, is_y=y,
                    history={d: {"date": d, "epsActual": eps} for d in dates},
                    annual={"2020-12-31": {"date": "2020-12-31", "epsActual": eps * 4}})


def test_fundamentals_stream_keeps_only_the_newest_download(spark):
    prices = prices_frame(spark, [("A", "2020-03-31", 5.0), ("B", "2020-03-31", 6.0)])
    docs = [(1, "A.json", T0, _good_doc(1.0)), (2, "A.json", T0 + dt.timedelta(days=2), _good_doc(2.0)),
            (3, "B.json", T0 + dt.timedelta(days=1), _good_doc(3.0)), (4, "B.json", T0, _good_doc(9.0))]
    root = fresh_dir()
    src = os.path.join(root, "src")
    os.makedirs(src)
    for i, d in enumerate([docs[1], docs[2], docs[0], docs[3]]):
        spark.createDataFrame([d[:3] + (__import__("json").dumps(d[3]),)], FUNDAMENTAL_DOCS).coalesce(1) \
            .write.parquet(os.path.join(root, f"tmp{i}"))
        for name in os.listdir(os.path.join(root, f"tmp{i}")):
            if name.endswith(".parquet"):
                os.link(os.path.join(root, f"tmp{i}", name), os.path.join(src, f"{i}-{name}"))
    store, ckpt = os.path.join(root, "store"), os.path.join(root, "ckpt")
    stream_refresh.run_refresh(spark, src, prices, store, ckpt, max_files_per_trigger=1)
    got = stream_refresh.read_refreshed(spark, store)
    eps = {(r["symbol"], r["period_type"]): r["EPS"] for r in got.where(F.col("date") == dt.date(2020, 6, 30)).collect()}
    assert eps == {("A", "quarterly"): 2.0, ("B", "quarterly"): 3.0}
    assert got.count() == 6
    before = sorted(map(str, got.collect()))
    stream_refresh.run_refresh(spark, src, prices, store, ckpt, merge_after=1)
    merged = os.path.join(store, "wide-merged")
    assert spark.read.parquet(os.path.join(merged, os.listdir(merged)[0])).count() == 6
    assert sorted(map(str, stream_refresh.read_refreshed(spark, store).collect())) == before
    assert stream_refresh.read_rejected(spark, store).count() == 0


def _tables_in_folders(spark):
    """A folder of tables that are stored as several files each, beside a file that isn't part of them."""
    base = fresh_dir()
    days = [("A", "2020-03-31", 5.0), ("B", "2020-03-31", 6.0), ("B", "2020-04-01", 7.0)]
    prices_frame(spark, days).repartition(2).write.parquet(os.path.join(base, "eod_prices.parquet"))
    docs = docs_frame(spark, [(1, "A.json", T0, _good_doc(1.0)), (2, "B.json", T0, _good_doc(2.0))])
    docs.repartition(2).write.parquet(os.path.join(base, "fundamental_docs.parquet"))
    prices_frame(spark, [("C", "2020-03-31", 1.0)]).write.parquet(os.path.join(base, "old_eod_prices.parquet"))
    return base


def test_price_stream_reads_a_table_of_several_files(spark):
    base = _tables_in_folders(spark)
    got = jobs.streaming_price_merge(spark, base).collect()
    assert len(got) == 3
    assert sorted(map(tuple, got)) == sorted(map(tuple, jobs.merge_price_history(spark, base).collect()))


def test_fundamentals_stream_reads_a_table_of_several_files(spark):
    base = _tables_in_folders(spark)
    got = jobs.streaming_refresh(spark, base)
    assert got.count() == 6
    assert sorted(map(str, got.collect())) == sorted(map(str, jobs.fundamentals_wide(spark, base).select(got.columns).collect()))


def test_refresh_appends_once_and_reruns_add_nothing(spark):
    docs = docs_frame(spark, [(1, "A.json", T0, _good_doc(1.0)), (2, "B.json", T0, _good_doc(2.0)),
                              (3, "C.json", T0, "{broken")])
    prices = prices_frame(spark, [("A", "2020-03-31", 5.0), ("B", "2020-03-31", 6.0), ("C", "2020-03-31", 1.0)])
    listing = spark.createDataFrame([("data/A.json", 10, T0), ("data/B.json", 10, T0), ("db/B.csv", 10, T0),
                                     ("data/C.json", 10, T0)], FILE_LISTING)
    rows = document_rows(docs)
    store = os.path.join(fresh_dir(), "results")
    first = refresh.incremental_refresh(spark, rows, prices, listing, store)
    assert {r["symbol"] for r in first.collect()} == {"A"} and first.count() == 3
    second = refresh.incremental_refresh(spark, rows, prices, listing, store)
    assert second.count() == 0
    explicit = refresh.incremental_refresh(spark, rows, prices, listing, store, symbols=["B"])
    assert {r["symbol"] for r in explicit.collect()} == {"B"}
    total = spark.read.parquet(os.path.join(store, "data"))
    assert total.count() == 6
    rejected = spark.read.parquet(os.path.join(store, "_rejected")).collect()
    assert [(r["symbol"], r["reason"]) for r in rejected] == [("C", "bad_json")]
