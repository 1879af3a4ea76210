"""Sector comparison and overdue downloads on hand-made rows, and tables replaced in place."""

import datetime as dt
import os
import tempfile

from tests.builders import T0, docs_frame, document, listings_frame, prices_frame
from valuescope import jobs
from valuescope.operators.prices import merge_price_history
from valuescope.operators.screens import SCREEN_METRICS
from valuescope.operators.sectors import company_sectors, sector_standing
from valuescope.plans.overdue import overdue_downloads


def test_standing_counts_equal_values_half(spark):
    pe = {"A": 1.0, "B": 2.0, "C": 2.0, "D": 4.0, "E": None, "F": 9.0, "G": 1.0}
    sectors = {"A": "Tech", "B": " Tech\n", "C": "Tech", "D": "Tech", "E": "Tech", "F": "tech", "G": " "}
    snapshot = spark.createDataFrame([(s, *[v if m == "PE" else None for m in SCREEN_METRICS]) for s, v in pe.items()],
                                     "symbol string, " + ", ".join(f"{m} double" for m in SCREEN_METRICS))
    docs = docs_frame(spark, [(i, f"{s}.json", T0, {"General": {"Sector": name}}) for i, (s, name) in enumerate(sectors.items())]
                      + [(90, "H.json", T0, "{}")])
    got = {r.symbol: (r.metric, r.sector, r.value, r.n, r.sector_median, r.standing)
           for r in sector_standing(snapshot, company_sectors(docs)).collect()}
    assert got == {"A": ("PE", "Tech", 1.0, 4, 2.0, 0.0), "B": ("PE", "Tech", 2.0, 4, 2.0, 0.5), "C": ("PE", "Tech", 2.0, 4, 2.0, 0.5),
                   "D": ("PE", "Tech", 4.0, 4, 2.0, 1.0), "F": ("PE", "tech", 9.0, 1, 9.0, None)}


def test_overdue_downloads(spark):
    def reports(*days):
        return document(history={str(i): {"reportDate": day} for i, day in enumerate(days)})

    docs = docs_frame(spark, [
        (1, "ANNOUNCED.json", T0, reports("2025-04-20", "2025-07-20", "2025-10-20")),
        (2, "FOLLOWS.json", T0, reports("2025-05-31", "2025-02-30", None)), (3, "LATER.json", T0, reports("2026-01-02")),
        (4, "OLD.json", T0, reports("2025-01-31")), (5, "NONE.json", T0, reports()), (6, "FUND.json", T0, reports("2025-07-20")),
        (7, "CUT.json", T0, reports("2025-11-30")), (8, "CUT.json", T0 + dt.timedelta(days=9), '{"Earnings": {')])
    names = ["ANNOUNCED", "FOLLOWS", "LATER", "OLD", "NONE", "CUT", "P1", "P2"]
    listings = listings_frame(spark, [(n, "Common Stock") for n in names] + [("FUND", "ETF")])
    daily = merge_price_history(prices_frame(spark, [
        ("P1", "2025-06-02", 1.0), ("P2", "2025-06-04", 1.0), ("FUND", "2025-06-03", 1.0), ("FUND", "2026-02-01", 1.0)]))
    got = {(r.symbol, r.dataset): str(r.due_since) for r in overdue_downloads(listings, docs, daily, dt.date(2025, 12, 31)).collect()}
    assert got == {("ANNOUNCED", "fundamentals"): "2025-07-20", ("FOLLOWS", "fundamentals"): "2025-08-31",
                   ("CUT", "fundamentals"): "2025-11-30", ("P1", "prices"): "2025-06-03"}


def test_a_table_replaced_in_place_is_read_anew(spark):
    folder = tempfile.mkdtemp(prefix="vs-test-")
    for symbol in ("A", "BB"):
        docs_frame(spark, [(1, f"{symbol}.json", T0, document())]).write.mode("overwrite").parquet(
            os.path.join(folder, "fundamental_docs.parquet"))
        assert [r.symbol for r in jobs.latest_fundamentals_docs(spark, folder).collect()] == [symbol]
