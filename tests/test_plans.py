"""Plan shape: no Python evaluation, no cross products, no unpartitioned windows; pruning reaches scans."""

import re

import pytest

from valuescope import jobs
from valuescope.operators import prices
from valuescope.plans import wide

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "BatchEvalPython", "ArrowEvalPython",
          "FlatMapGroupsInPandas", "MapInPandas")


def physical_plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", ["fundamentals_wide", "fundamentals_line_items", "screen_all", "join_price_asof",
                                  "merge_price_history", "price_history_quality", "quarantine_bad_symbols",
                                  "screen_history", "metric_percentiles"])
def test_plan_has_no_python_or_cross_products(spark, sf001, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf001))
    for banned in BANNED:
        assert banned not in plan, f"{name} plan uses {banned}"
    for args in re.findall(r"\(\d+\) Window\n(?:[^\n]+\n)*?Arguments: ([^\n]*)", plan):
        partition = re.search(r"\], \[([^\]]*)\], \[[^\]]*\]$", args).group(1)
        assert partition.strip(), f"{name} has a window without partitioning"


def test_price_reads_only_needed_columns(spark, sf001):
    plan = physical_plan(jobs.merge_price_history(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "open" not in schema and "download_id" not in schema and "adjusted_close" in schema


@pytest.mark.parametrize("name", [
    "scan_prices_csv",
    "join_price_exact",
    "screen_backtest",
    "daily_valuations",
    "ingest_price_payloads",
    "merge_price_history",
])
def test_days_are_merged_without_hash_tables(spark, sf001, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf001))
    assert re.search(r"\) SortAggregate\nInput \[\d+\]: \[[^\n]*fetched_at", plan)
    assert not re.search(r"\) HashAggregate\nInput \[\d+\]: \[[^\n]*fetched_at", plan)


def test_candidate_days_are_not_sent_to_every_task(spark):
    some = spark.range(3)  # Spark knows how small this is
    periods = some.selectExpr("string(id) AS symbol", "date_add(DATE'2020-03-31', int(id)) AS date")
    daily = some.selectExpr("string(id) AS symbol", "date_add(DATE'2020-03-30', int(id)) AS date", "7.0D AS adjusted_close")
    plan = physical_plan(prices.join_price_asof(periods, daily))
    inner = re.findall(r"\) (\w+Join)\n(?:[^\n]+\n)*?Join type: Inner", plan)
    assert inner == ["SortMergeJoin"]


@pytest.mark.parametrize("name", ["fundamentals_wide", "screen_backtest"])
def test_price_rows_are_not_sorted_to_find_the_wanted_days(spark, sf001, name):
    t = jobs.Tables(spark, sf001)
    df = jobs.screen_backtest(spark, sf001) if name == "screen_backtest" else wide.fundamentals_wide(t.rows, t.eod_prices)
    semi_join_on_days = r"\) (\w+Join)\nLeft keys \[\d+\]: \[[^\]]*trade_date[^\n]*\n(?:[^\n]+\n)*?Join type: LeftSemi"
    joins = re.findall(semi_join_on_days, physical_plan(df))
    assert joins and set(joins) == {"ShuffledHashJoin"}


def test_screen_scan_prunes_partitions_and_pushes_filters(spark, sf001):
    plan = physical_plan(jobs.scan_for_screen(spark, sf001))
    assert "PartitionFilters: [isnotnull(quarter" in plan and "Yearly" in plan
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(date", plan)
    schema = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    store_schema = [s for s in schema if "marketCapitalization" in s][0]
    assert "ROE" not in store_schema and "dividends" not in store_schema


@pytest.mark.parametrize("name", ["join_price_asof", "fundamentals_wide"])
def test_price_rows_far_from_any_period_go_before_the_merge(spark, sf001, name):
    t = jobs.Tables(spark, sf001)
    df = jobs.join_price_asof(spark, sf001) if name == "join_price_asof" else wide.fundamentals_wide(t.rows, t.eod_prices)
    plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    merge = next(i for i, line in enumerate(plan) if "RepartitionByExpression [symbol" in line)
    depth = re.search(r"\w", plan[merge]).start()
    below = []
    for line in plan[merge + 1:]:
        if re.search(r"\w", line).start() <= depth:
            break
        below.append(line)
    assert any("Join LeftSemi" in line for line in below)
