"""Screens, similarity ranking, nearest peers and percentiles on hand-made snapshots."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from valuescope.operators import peers as nearest
from valuescope.operators import screens, similarity
from valuescope.operators.screens import SCREEN_METRICS, SCREENS


def _snapshot(spark, rows):
    cols = ", ".join(f"{m} double" for m in SCREEN_METRICS)
    return spark.createDataFrame(rows, f"symbol string, date date, {cols}")


def _row(symbol, **metrics):
    base = {"marketCapitalization": 1e9, "PB": 1.0, "dividendYield": 0.1, "PE": 10.0, "ROE": 0.1, "DE": 0.5,
            "currentRatio": 2.0, "EPS_growth": 0.1, "PEG": 1.0}
    base.update(metrics)
    return (symbol, dt.date(2020, 12, 31), *[base[m] for m in SCREEN_METRICS])


def test_price_to_earnings_thresholds_are_literal(spark):
    snap = _snapshot(spark, [_row(s, PE=pe) for s, pe in
                             [("A", 20.0), ("B", 19.9), ("C", 0.0), ("D", -3.0), ("E", None)]])
    pe = SCREENS["screen_price_to_earnings"]
    plain = {r["symbol"] for r in screens.screen_single(snap, pe).collect()}
    positive = {r["symbol"] for r in screens.screen_single(snap, pe, positive_only=True).collect()}
    assert plain == {"B", "C", "D"} and positive == {"B"}


def test_all_and_any_agree_with_flags(spark):
    rng = random.Random(7)
    rows = [_row(f"S{i}", PE=rng.choice([5.0, 25.0, None]), PB=rng.choice([1.0, 3.0]),
                 dividendYield=rng.choice([0.0, 0.2])) for i in range(30)]
    snap = _snapshot(spark, rows)
    flags = {r["symbol"]: r["n_passed"] for r in screens.screen_pass_flags(snap).collect()}
    all_ = {r["symbol"] for r in screens.screen_all(snap).collect()}
    any_ = {r["symbol"] for r in screens.screen_any(snap).collect()}
    assert all_ == {s for s, n in flags.items() if n == 9}
    assert any_ == {s for s, n in flags.items() if n >= 1}
    two = ["screen_price_to_earnings", "screen_price_to_book"]
    union = set()
    for name in two:
        union |= {r["symbol"] for r in screens.screen_single(snap, SCREENS[name]).collect()}
    assert {r["symbol"] for r in screens.screen_any(snap, two).collect()} == union
    assert {r["symbol"] for r in screens.screen_all(snap, two[:1]).collect()} == \
        {r["symbol"] for r in screens.screen_single(snap, SCREENS[two[0]]).collect()}


def _brute_knn(rows, k):
    pop = [r for r in rows if all(v is not None for v in r[2:])]
    cols = list(zip(*[r[2:] for r in pop]))
    means = [sum(c) / len(c) for c in cols]
    sds = [math.sqrt(sum((x - m) ** 2 for x in c) / len(c)) for c, m in zip(cols, means)]
    keep = [i for i, s in enumerate(sds) if s > 0]
    z = {r[0]: [(r[2 + i] - means[i]) / sds[i] for i in keep] for r in pop}
    out = {}
    for s, v in z.items():
        d = sorted((math.dist(v, w), t) for t, w in z.items() if t != s)
        out[s] = d[:k]
    return out


@pytest.mark.parametrize("block_size", [1, 9, 64])
def test_nearest_peers_match_brute_force(spark, block_size):
    rng = random.Random(3)
    rows = []
    for i in range(40):
        metrics = {m: rng.gauss(0, 1) for m in SCREEN_METRICS}
        metrics["DE"] = 0.5
        if i % 13 == 0:
            metrics["PE"] = None
        rows.append(_row(f"S{i:02d}", **metrics))
    rows.append(_row("DUP1", **{m: 0.25 for m in SCREEN_METRICS}))
    rows.append(_row("DUP2", **{m: 0.25 for m in SCREEN_METRICS}))
    snap = _snapshot(spark, rows)
    got = nearest.nearest_peers(snap, k=5, block_size=block_size).collect()
    want = _brute_knn(rows, 5)
    by_symbol = {}
    for r in got:
        by_symbol.setdefault(r["symbol"], []).append((r["rank"], r["peer"], r["distance"]))
    assert set(by_symbol) == set(want)
    for s, peers in by_symbol.items():
        peers.sort()
        assert [p for _, p, _ in peers] == [t for _, t in want[s]]
        assert all(abs(d - e) < 1e-9 for (_, _, d), (e, _) in zip(peers, want[s]))


def test_many_equal_stocks_are_peers_by_symbol(spark):
    rows = [_row(f"E{i:03d}") for i in range(300)] + [_row("FAR", PE=90.0), _row("NEAR", PE=11.0)]
    got = {}
    for r in nearest.nearest_peers(_snapshot(spark, rows), k=2).collect():
        got.setdefault(r["symbol"], {})[r["rank"]] = (r["peer"], r["distance"])
    assert len(got) == 302 and all(len(peers) == 2 for peers in got.values())
    assert got["E000"] == {1: ("E001", 0.0), 2: ("E002", 0.0)}
    assert got["E299"] == {1: ("E000", 0.0), 2: ("E001", 0.0)}
    assert [got["FAR"][i][0] for i in (1, 2)] == ["NEAR", "E000"]
    alike = nearest.nearest_peers(_snapshot(spark, rows[:3]), k=5).collect()
    assert sorted((r["symbol"], r["rank"], r["peer"]) for r in alike) == [
        ("E000", 1, "E001"), ("E000", 2, "E002"), ("E001", 1, "E000"), ("E001", 2, "E002"), ("E002", 1, "E000"),
        ("E002", 2, "E001")]
    assert nearest.nearest_peers(_snapshot(spark, rows[:1])).count() == 0
    assert nearest.nearest_peers(_snapshot(spark, [])).count() == 0


def test_stocks_are_compared_with_few_blocks_of_others(spark):
    def compared(n):
        rng = random.Random(5)
        centres = [[rng.gauss(0, 10) for _ in SCREEN_METRICS] for _ in range(40)]
        points = [(i, *[rng.gauss(c, 0.5) for c in centres[i % 40]]) for i in range(n)]
        z = spark.createDataFrame(points, "symbol long, " + ", ".join(f"{m} double" for m in SCREEN_METRICS))
        blocks = nearest._blocks_of_points(z, SCREEN_METRICS, 6, 16)
        return nearest.close_blocks(nearest._with_reach(blocks, SCREEN_METRICS, 6), SCREEN_METRICS).count()

    few, many = compared(1000), compared(8000)
    assert many < 20 * few  # all pairs of blocks would be 64 times as many
    assert many < 0.2 * (8000 / 16) ** 2


def test_rank_by_similarity_ties_by_symbol(spark):
    rows = [_row("T", PE=1.0), _row("B", PE=2.0), _row("A", PE=2.0), _row("C", PE=5.0), _row("N", PE=None)]
    snap = _snapshot(spark, rows)
    got = similarity.rank_by_similarity(snap, "T", k=2).collect()
    assert [(r["symbol"], r["rank"]) for r in got] == [("A", 1), ("B", 2)]
    assert got[0]["distance"] == got[1]["distance"]
    assert similarity.rank_by_similarity(snap, "N").count() == 0


def test_percentiles_are_within_one_percent_rank(spark):
    rng = random.Random(11)
    rows = [_row(f"S{i}", PE=rng.uniform(-50, 50), PB=None if i % 4 == 0 else float(i)) for i in range(500)]
    snap = _snapshot(spark, rows)
    got = {r["metric"]: r for r in screens.metric_percentiles(snap).collect()}
    for metric in ("PE", "PB", "DE"):
        values = sorted(r[2 + SCREEN_METRICS.index(metric)] for r in rows
                        if r[2 + SCREEN_METRICS.index(metric)] is not None)
        n = len(values)
        assert got[metric]["n"] == n
        previous = -math.inf
        for q in (0.10, 0.25, 0.50, 0.75, 0.90):
            value = got[metric][f"p{int(round(q * 100))}"]
            exact_rank = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            allowed = {values[i - 1] for i in range(max(1, exact_rank - slack), min(n, exact_rank + slack) + 1)}
            assert value in allowed
            assert value >= previous
            previous = value
