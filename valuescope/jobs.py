"""Ready-to-run jobs over a folder of raw tables.

Each job takes a session and the folder holding the raw Parquet tables
(``listings``, ``fundamental_docs``, ``eod_prices``, ``price_payloads``,
``file_listing``) and returns a lazy DataFrame.  Jobs that write (sinks,
refreshes) do so under a fresh folder of the session's checkpoint root and
return what they read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuescope.operators import fiscal, prices as px, screens, statements, universe
from valuescope.operators.fiscal import DEFAULT_AS_OF
from valuescope.plans import line_items, quarantine, wide
from valuescope.plans.staging import stage
from valuescope.session import apply_conf, new_work_dir
from valuescope.sources import documents
from valuescope.sources.tables import read_table, table_pattern


_STAGED: dict[tuple, DataFrame] = {}


class Tables:
    """The raw input tables of one folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, base_dir: str):
        apply_conf(spark)
        self.spark, self.base_dir = spark, base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def _key(self, what: str, *tables: str) -> tuple:
        """Changes when any input file is replaced: the files' paths, sizes and times, as a count and a sum of hashes.

        The files are only listed; no row is read.
        """
        files = tuple(tuple(self.spark.read.format("binaryFile").option("recursiveFileLookup", True)
                            .load(f"{self.base_dir}/{table}.parquet").agg(F.count("*"), F.sum(
                                F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first())
                      for table in tables)
        return (self.spark.sparkContext.applicationId, self.base_dir, what, files)

    @property
    def rows(self) -> DataFrame:
        """Document rows of the newest downloads, parsed once and staged as Parquet.

        A session reuses the staged rows while the input files are unchanged.
        """
        key = self._key("document-rows", "fundamental_docs")
        if key not in _STAGED:
            _STAGED[key] = stage(self.spark, documents.document_rows(self.fundamental_docs), "document-rows")
        return _STAGED[key]

    @property
    def wide(self) -> DataFrame:
        """The wide table, built once per session and input files and staged as Parquet.

        Snapshots, screens, exports and stores all start from it, so a session
        that runs several of them builds it once.
        """
        key = self._key("wide", "fundamental_docs", "eod_prices")
        if key not in _STAGED:
            _STAGED[key] = stage(self.spark, wide.fundamentals_wide(self.rows, self.eod_prices), "wide")
        return _STAGED[key]


def _parsed(t: Tables) -> DataFrame:
    return t.rows


# Sources and the universe ----------------------------------------------------

def scan_symbol_list(spark, base_dir):
    return universe.symbol_list(Tables(spark, base_dir).listings)


def filter_common_stock(spark, base_dir):
    return universe.common_stocks(Tables(spark, base_dir).listings)


def latest_fundamentals_docs(spark, base_dir):
    return documents.latest_fundamentals_docs(Tables(spark, base_dir).rows)


# Statements and earnings -----------------------------------------------------

def flatten_statements(spark, base_dir):
    return statements.flatten_statements(_parsed(Tables(spark, base_dir)))


def unpivot_line_items(spark, base_dir):
    return statements.unpivot_line_items(_parsed(Tables(spark, base_dir)))


def line_item_catalog(spark, base_dir):
    return statements.line_item_catalog(_parsed(Tables(spark, base_dir)))


def flatten_earnings(spark, base_dir):
    return statements.flatten_earnings(_parsed(Tables(spark, base_dir)))


def join_statements(spark, base_dir):
    return statements.join_statements(_parsed(Tables(spark, base_dir)))


def join_earnings(spark, base_dir):
    return statements.join_earnings(_parsed(Tables(spark, base_dir)))


def book_values(spark, base_dir):
    return statements.book_values(_parsed(Tables(spark, base_dir)))


def computed_eps(spark, base_dir):
    return statements.computed_eps(statements.join_statements(_parsed(Tables(spark, base_dir))))


def restated_line_items(spark, base_dir):
    """Amounts that changed between successive downloads of a symbol."""
    from valuescope.operators import restatements
    t = Tables(spark, base_dir)
    rows = stage(spark, documents.download_rows(documents.with_symbol(t.fundamental_docs)), "download-rows")
    return restatements.restated_line_items(rows)


def eps_growth_scalar(spark, base_dir, from_date: dt.date | None = None, to_date: dt.date | None = None):
    """Each company's growth from its first to its last annual EPS in a span of dates."""
    from valuescope.operators.metrics import eps_growth_over_span
    return eps_growth_over_span(flatten_earnings(spark, base_dir), from_date, to_date)


# Fiscal calendar -------------------------------------------------------------

def agg_first_report_year(spark, base_dir):
    return fiscal.first_report_year(_parsed(Tables(spark, base_dir)))


def agg_fiscal_years(spark, base_dir):
    return fiscal.fiscal_years(_parsed(Tables(spark, base_dir)))


def fiscal_calendar(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF):
    return fiscal.fiscal_calendar(_parsed(Tables(spark, base_dir)), as_of)


def join_fiscal_calendar(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF):
    return fiscal.join_fiscal_calendar(_parsed(Tables(spark, base_dir)), as_of)


def pivot_fiscal_periods(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF):
    return fiscal.pivot_fiscal_periods(_parsed(Tables(spark, base_dir)), as_of)


def fiscal_quarter_label(spark, base_dir):
    return fiscal.fiscal_quarter_labels(_parsed(Tables(spark, base_dir)))


# Prices ----------------------------------------------------------------------

def agg_daily_max_price(spark, base_dir):
    return px.daily_max_price(Tables(spark, base_dir).eod_prices)


def merge_price_history(spark, base_dir):
    return px.merge_price_history(Tables(spark, base_dir).eod_prices)


def price_history_quality(spark, base_dir):
    return px.price_history_quality(Tables(spark, base_dir).eod_prices)


def _periods(t: Tables) -> DataFrame:
    return (statements.join_statements(_parsed(t)).select("symbol", "period_type", "date")
            .where(F.col("date").isNotNull()).distinct())


def join_price_exact(spark, base_dir):
    t = Tables(spark, base_dir)
    return px.join_price_exact(_periods(t), px.merge_price_history(t.eod_prices))


def join_price_asof(spark, base_dir, lookback_days: int = px.DEFAULT_LOOKBACK_DAYS):
    t = Tables(spark, base_dir)
    # Every period has the date of some record, so the statements are matched only once, for the result.
    dates = wide.record_dates(t.rows)
    near = px.prices_near_periods(t.eod_prices, dates, lookback_days)
    found = px.join_price_asof(dates, px.merge_price_history(near), lookback_days)
    return _periods(t).join(found, ["symbol", "date"]).select("symbol", "period_type", "date", "price_date", "Price", "match")


# Wide table, line items, quarantine -------------------------------------------

def fundamentals_wide(spark, base_dir):
    return Tables(spark, base_dir).wide


def fundamentals_line_items(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF):
    return line_items.fundamentals_line_items(Tables(spark, base_dir).rows, as_of)


def quarantine_bad_symbols(spark, base_dir):
    t = Tables(spark, base_dir)
    return quarantine.quarantine_bad_symbols(t.rows, t.eod_prices, t.listings)


# Metrics -----------------------------------------------------------------------

def _wide(t: Tables) -> DataFrame:
    return t.wide


def _period_metrics(t: Tables) -> DataFrame:
    return wide.period_metrics(t.rows, t.eod_prices)


def valuation_ratios(spark, base_dir):
    return _period_metrics(Tables(spark, base_dir)).select(
        "symbol", "period_type", "date", "marketCapitalization", "ROE", "PE", "dividends",
        "dividendYield", "DE", "currentRatio", "BVPS", "PB")


def eps_growth_quarterly(spark, base_dir):
    return _period_metrics(Tables(spark, base_dir)).where(F.col("period_type") == "quarterly") \
        .select("symbol", "date", "EPS", "EPS_growth")


def eps_growth_annual(spark, base_dir):
    return _period_metrics(Tables(spark, base_dir)).where(F.col("period_type") == "yearly") \
        .select("symbol", "date", "EPS", "EPS_growth")


def peg_ratio(spark, base_dir):
    return _period_metrics(Tables(spark, base_dir)).select("symbol", "period_type", "date", "PE", "EPS_growth", "PEG")


def peg_ttm(spark, base_dir):
    from valuescope.operators.metrics import peg_ttm as ttm
    return ttm(_wide(Tables(spark, base_dir)).where(F.col("period_type") == "quarterly"))


# Snapshot and screens -------------------------------------------------------------

def _snapshot(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return screens.latest_snapshot(_wide(t), t.listings, as_of)


def latest_snapshot(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF):
    return _snapshot(Tables(spark, base_dir), as_of)


def screen_all(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF, filters=None, positive_only=False):
    return screens.screen_all(_snapshot(Tables(spark, base_dir), as_of), filters, positive_only)


def screen_any(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF, filters=None, positive_only=False):
    return screens.screen_any(_snapshot(Tables(spark, base_dir), as_of), filters, positive_only)


def screen_pass_flags(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF, positive_only=False):
    return screens.screen_pass_flags(_snapshot(Tables(spark, base_dir), as_of), positive_only)


def screen_history(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF, positive_only=False):
    t = Tables(spark, base_dir)
    return screens.screen_history(_wide(t), t.listings, as_of, positive_only)


def metric_percentiles(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF):
    return screens.metric_percentiles(_snapshot(Tables(spark, base_dir), as_of))


def _single(name):
    def job(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF, threshold=None, positive_only=False):
        screen = screens.SCREENS[name]
        if threshold is not None:
            screen = screen.with_threshold(threshold)
        return screens.screen_single(_snapshot(Tables(spark, base_dir), as_of), screen, positive_only)
    job.__name__ = name
    job.__doc__ = f"Common stocks whose latest annual report passes {name} ({screens.SCREENS[name].metric})."
    return job


screen_market_cap = _single("screen_market_cap")
screen_price_to_book = _single("screen_price_to_book")
screen_dividend_yield = _single("screen_dividend_yield")
screen_price_to_earnings = _single("screen_price_to_earnings")
screen_return_on_equity = _single("screen_return_on_equity")
screen_debt_to_equity = _single("screen_debt_to_equity")
screen_current_ratio = _single("screen_current_ratio")
screen_eps_growth = _single("screen_eps_growth")
screen_peg = _single("screen_peg")


def daily_valuations(spark, base_dir):
    """Every common stock on every trading day: its price over the newest annual report filed by then."""
    from valuescope.plans import valuations
    t = Tables(spark, base_dir)
    return valuations.daily_valuations(_wide(t), px.merge_price_history(t.eod_prices), t.listings)


def screen_backtest(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF, filters=None, positive_only=False):
    """One-year returns after annual reports that passed the screens and after those that didn't."""
    from valuescope.plans import valuations
    t = Tables(spark, base_dir)
    rows = _wide(t)
    near = valuations.prices_for_backtest(t.eod_prices, rows, t.listings)
    return valuations.screen_backtest(rows, px.merge_price_history(near), t.listings, as_of, filters, positive_only)


def forecast_annual_eps(spark, base_dir):
    """Each annual report's EPS with a forecast of the next one, made from what was known when it was filed."""
    from valuescope.operators import forecasts
    return forecasts.forecast_annual_eps(_wide(Tables(spark, base_dir)))


def earnings_reactions(spark, base_dir):
    """Each stock's return right after its quarterly earnings reports and in the weeks that followed."""
    from valuescope.operators import reactions
    t = Tables(spark, base_dir)
    return reactions.earnings_reactions(t.rows, px.merge_price_history(t.eod_prices), t.listings)


# Similarity -----------------------------------------------------------------------

def rank_by_similarity(spark, base_dir, target: str | None = None, k: int = 10,
                       as_of: dt.date = DEFAULT_AS_OF, candidates=None):
    """Screen survivors ordered by similarity to ``target``.

    Without a target, the first population symbol in name order is used.
    """
    from valuescope.operators import similarity
    t = Tables(spark, base_dir)
    snap = stage(spark, _snapshot(t, as_of), "snapshot")
    if target is None:
        first = similarity.population(snap).agg(F.min("symbol")).collect()[0][0]
        target = first or ""
    cands = screens.screen_all(snap) if candidates is None else candidates
    return similarity.rank_by_similarity(snap, target, k, cands)


def nearest_peers(spark, base_dir, k: int = 5, as_of: dt.date = DEFAULT_AS_OF):
    from valuescope.operators import peers
    t = Tables(spark, base_dir)
    snap = stage(spark, _snapshot(t, as_of), "snapshot")
    return peers.nearest_peers(snap, k)


def comoving_stocks(spark, base_dir, k: int = 5, min_days: int = 120):
    """The stocks whose daily returns correlate most with each common stock's own."""
    from valuescope.operators import comovement
    t = Tables(spark, base_dir)
    return comovement.comoving_stocks(px.merge_price_history(t.eod_prices), t.listings, k, min_days)


def sector_standing(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF):
    """Each common stock's screen metrics next to those of its own sector."""
    from valuescope.operators import sectors
    t = Tables(spark, base_dir)
    return sectors.sector_standing(_snapshot(t, as_of), sectors.company_sectors(t.fundamental_docs))


# Inventory and download planning ----------------------------------------------------

def scan_file_inventory(spark, base_dir):
    from valuescope.sources.inventory import scan_file_inventory as inventory
    return inventory(Tables(spark, base_dir).file_listing)


def download_gaps(spark, base_dir):
    from valuescope.sources.inventory import download_gaps as gaps
    t = Tables(spark, base_dir)
    return gaps(t.listings, t.file_listing)


def overdue_downloads(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF):
    """Common stocks whose fundamentals or prices have gone out of date."""
    from valuescope.plans import overdue
    t = Tables(spark, base_dir)
    return overdue.overdue_downloads(t.listings, t.fundamental_docs, px.merge_price_history(t.eod_prices), as_of)


def except_unprocessed(spark, base_dir):
    from valuescope.sources.inventory import except_unprocessed as unprocessed
    return unprocessed(Tables(spark, base_dir).file_listing)


def plan_fetch_requests(spark, base_dir, base_url: str | None = None, budget: int | None = None):
    from valuescope.plans import requests
    t = Tables(spark, base_dir)
    return requests.plan_fetch_requests(t.listings, t.file_listing, base_url or requests.DEFAULT_BASE_URL,
                                        requests.DEFAULT_BUDGET if budget is None else budget)


# Price payloads ----------------------------------------------------------------------

def parse_price_payloads(spark, base_dir):
    from valuescope.sources.payloads import parse_price_payloads as parse
    return parse(Tables(spark, base_dir).price_payloads).drop("requested_at")


def ingest_price_payloads(spark, base_dir):
    from valuescope.sources.payloads import payload_price_rows
    t = Tables(spark, base_dir)
    merged = t.eod_prices.unionByName(payload_price_rows(t.price_payloads))
    return px.merge_price_history(merged)


# Sinks ---------------------------------------------------------------------------------

def sink_raw_payloads(spark, base_dir, path: str | None = None):
    from valuescope.sinks import files
    path = path or new_work_dir(spark, "raw-payloads")
    files.write_raw_payloads(Tables(spark, base_dir).fundamental_docs, path)
    return files.read_raw_payloads(spark, path)


def sink_csv_by_symbol(spark, base_dir, path: str | None = None):
    from valuescope.sinks import files
    path = path or new_work_dir(spark, "prices-csv")
    files.write_prices_csv_by_symbol(px.merge_price_history(Tables(spark, base_dir).eod_prices), path)
    return files.read_prices_csv_by_symbol(spark, path)


def _wide_schema():
    from pyspark.sql import types as T
    fields = []
    for c in wide.WIDE_COLUMNS:
        if c in ("date", "filing_date"):
            fields.append(T.StructField(c, T.DateType()))
        elif c in wide.WIDE_DOUBLE_COLUMNS:
            fields.append(T.StructField(c, T.DoubleType()))
        else:
            fields.append(T.StructField(c, T.StringType()))
    return T.StructType(fields)


def sink_fundamentals_csv(spark, base_dir, path: str | None = None):
    from valuescope.sinks import files
    path = path or new_work_dir(spark, "fundamentals-csv")
    files.write_table_csv(_wide(Tables(spark, base_dir)), path)
    back = files.read_table_csv(spark, path, _wide_schema())
    return back.select("symbol", "period_type", "date", "Fiscal_Quarter", "EPS", "Price",
                       "marketCapitalization", "ROE", "PE", "PB", "EPS_growth", "PEG")


def _database(spark, url: str | None, properties: dict | None) -> tuple[str, dict]:
    """The given connection, or for a local session without one a Derby database inside its own process."""
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("pass a JDBC url")
        url = f"jdbc:derby:memory:valuescope_{uuid.uuid4().hex[:8]};create=true"
    props = dict(properties or {})
    if url.startswith("jdbc:derby:"):
        props.setdefault("driver", "org.apache.derby.jdbc.EmbeddedDriver")
    return url, props


def sink_jdbc(spark, base_dir, url: str | None = None, table: str = "fundamentals_line_items",
              properties: dict | None = None, as_of: dt.date = DEFAULT_AS_OF):
    """Append the line-item table over JDBC and read the table back.

    Without a URL, a local session uses an in-memory embedded Derby database
    that only this process can see.
    """
    from valuescope.sinks import jdbc
    url, props = _database(spark, url, properties)
    items = line_items.fundamentals_line_items(Tables(spark, base_dir).rows, as_of)
    jdbc.append_jdbc(items, url, table, props)
    back = jdbc.read_jdbc(spark, url, table, props, split_by="Year")
    return back.withColumn("Year", F.col("Year").cast("int"))


def append_wide_to_database(spark, base_dir, url: str | None = None, table: str = "Fundamentals",
                            properties: dict | None = None):
    """Append the wide table to a database table, whole or not at all, and read that table back."""
    from valuescope.sinks import jdbc
    url, props = _database(spark, url, properties)
    jdbc.append_table(_wide(Tables(spark, base_dir)), url, table, props)
    return jdbc.read_jdbc(spark, url, table, props, split_by="date")


def sink_timeseries_store(spark, base_dir, path: str | None = None):
    from valuescope.sinks import timeseries
    t = Tables(spark, base_dir)
    root = path or new_work_dir(spark, "timeseries")
    timeseries.write_fundamentals_store(_wide(t), f"{root}/fundamentals")
    timeseries.write_prices_store(px.merge_price_history(t.eod_prices), f"{root}/prices")
    return timeseries.partition_counts(spark, f"{root}/fundamentals", f"{root}/prices")


def expand_item_columns(spark, base_dir):
    from valuescope.plans import export
    t = Tables(spark, base_dir)
    names = export.item_names(t.rows)
    return export.expand_item_columns(wide.fundamentals_wide(t.rows, t.eod_prices, keep_records=True), names)


# Stored data readers --------------------------------------------------------------------

def scan_symbol_tables(spark, base_dir, symbols=None, path: str | None = None):
    from valuescope.sinks import symbol_tables
    root = path or new_work_dir(spark, "symbol-tables")
    if path is None:
        symbol_tables.write_symbol_tables(_wide(Tables(spark, base_dir)), root)
    back = symbol_tables.read_symbol_tables(spark, root, _wide_schema(), symbols)
    return back.select("symbol", "period_type", "date", "Fiscal_Quarter", "EPS", "Price", "PE", "PEG")


def scan_for_screen(spark, base_dir, filters=None, as_of: dt.date = DEFAULT_AS_OF, path: str | None = None):
    """Snapshot values of only the columns the selected screens need, read from the store."""
    from valuescope.sinks import timeseries
    t = Tables(spark, base_dir)
    root = path or new_work_dir(spark, "timeseries")
    if path is None:
        timeseries.write_fundamentals_store(_wide(t), f"{root}/fundamentals")
    chosen = screens.resolve_screens(filters or ["screen_market_cap", "screen_price_to_earnings"])
    return screens.scan_for_screen(spark, f"{root}/fundamentals", t.listings, chosen, as_of)


# Refresh ------------------------------------------------------------------------------------

def incremental_refresh(spark, base_dir, symbols=None, store: str | None = None):
    from valuescope.plans import refresh
    t = Tables(spark, base_dir)
    store = store or new_work_dir(spark, "refresh")
    out = refresh.incremental_refresh(spark, t.rows, t.eod_prices, t.file_listing, store, symbols)
    return out.select("symbol", "period_type", "date", "Fiscal_Quarter", "EPS", "Price",
                      "marketCapitalization", "PE", "PB", "EPS_growth", "PEG")


def streaming_price_merge(spark, base_dir, store: str | None = None):
    """Run the price stream over the folder's price table and return the maintained history."""
    from valuescope.streaming import price_merge
    root = store or new_work_dir(spark, "price-stream")
    price_merge.run_price_merge(spark, table_pattern(base_dir, "eod_prices"), f"{root}/store", f"{root}/checkpoint")
    return price_merge.read_price_store(spark, f"{root}/store")


def streaming_refresh(spark, base_dir, store: str | None = None):
    """Run the fundamentals stream over the folder's download table and return the wide rows."""
    from valuescope.streaming import refresh as stream_refresh
    t = Tables(spark, base_dir)
    root = store or new_work_dir(spark, "wide-stream")
    stream_refresh.run_refresh(spark, table_pattern(base_dir, "fundamental_docs"), t.eod_prices, f"{root}/store",
                               f"{root}/checkpoint")
    return stream_refresh.read_refreshed(spark, f"{root}/store").select(
        "symbol", "period_type", "date", "Fiscal_Quarter", "EPS", "Price", "marketCapitalization",
        "PE", "PB", "EPS_growth", "PEG")


def build_from_folders(spark, documents_dir: str, prices_dir: str, out: str | None = None, symbols=None):
    """Build the wide table from folders of per-symbol files, write it under ``out`` and read it back."""
    from valuescope.plans import build
    from valuescope.sinks import files
    apply_conf(spark)
    paths = build.build_from_folders(spark, documents_dir, prices_dir, out or new_work_dir(spark, "folder-build"), symbols)
    return files.read_table_csv(spark, paths["wide"], _wide_schema())


# Folder readers --------------------------------------------------------------------------------

def scan_fundamentals_json(spark, base_dir, path: str | None = None):
    """Land the newest successful documents as files, then scan the folder and read their envelopes."""
    from valuescope.sinks import files
    from valuescope.sources.files import read_document_files
    root = path or new_work_dir(spark, "documents")
    if path is None:
        files.write_document_files(Tables(spark, base_dir).fundamental_docs, root)
    return documents.latest_fundamentals_docs(read_document_files(spark, root))


def scan_prices_csv(spark, base_dir, path: str | None = None):
    """Save the daily history as one CSV per symbol, then scan the folder back into daily history."""
    from valuescope.sinks import files
    from valuescope.sources.files import read_price_files
    root = path or new_work_dir(spark, "price-files")
    if path is None:
        files.write_price_files(px.merge_price_history(Tables(spark, base_dir).eod_prices), root)
    return px.merge_price_history(read_price_files(spark, root)).drop("fetched_at")
