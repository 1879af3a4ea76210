"""Fundamentals documents: newest download per symbol, JSON parsing, envelope.

A document is one JSON object per ticker and download with ``General``,
``Financials`` (three statements, each with ``quarterly`` and ``yearly``
objects mapping a period date to a record of text amounts) and ``Earnings``
(``History`` and ``Annual``).  The item set is open, so statement records are
kept as ``map<string, string>`` and only the envelope is a declared struct.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuescope.functions import file_stem

STATEMENTS = ("Balance_Sheet", "Cash_Flow", "Income_Statement")
PERIOD_TYPES = ("quarterly", "yearly")
EARNINGS_SECTIONS = (("History", "quarterly"), ("Annual", "yearly"))
# Record fields that describe the record rather than being line items.
RECORD_META_FIELDS = ("date", "filing_date", "currency_symbol")

RECORD = T.MapType(T.StringType(), T.StringType())
SECTION = T.MapType(T.StringType(), RECORD)
STATEMENT = T.StructType([
    T.StructField("currency_symbol", T.StringType()),
    T.StructField("quarterly", SECTION),
    T.StructField("yearly", SECTION),
])
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("General", T.StructType([
        T.StructField("Code", T.StringType()),
        T.StructField("Type", T.StringType()),
        T.StructField("FiscalYearEnd", T.StringType()),
    ])),
    T.StructField("Financials", T.StructType([T.StructField(s, STATEMENT) for s in STATEMENTS])),
    T.StructField("Earnings", T.StructType([
        T.StructField("History", SECTION),
        T.StructField("Annual", SECTION),
    ])),
    T.StructField("_corrupt_record", T.StringType()),
])


def with_symbol(docs: DataFrame) -> DataFrame:
    """Add ``symbol``: the file name without its last extension, case kept."""
    return docs.withColumn("symbol", file_stem("file_name"))


def latest_downloads(docs: DataFrame) -> DataFrame:
    """Keep each symbol's newest download (greatest fetched_at, ties to the larger id).

    The winner is chosen on the small key columns first and the bodies are
    then fetched with a semi-join, so large bodies are never sorted or
    aggregated; the winner list has one row per ticker and AQE broadcasts it
    when its measured size allows.
    """
    docs = with_symbol(docs)
    winners = (docs.groupBy("symbol")
               .agg(F.max(F.struct("fetched_at", "download_id")).alias("w"))
               .select(F.col("w.download_id").alias("download_id")))
    return docs.join(winners, "download_id", "left_semi")


def parse_documents(latest: DataFrame) -> DataFrame:
    """Parse each body once against the declared schema.

    Adds ``doc`` (the parsed struct), ``blank`` (body empty or white space) and
    ``parsed``: whether the body is one complete JSON object, whatever the
    shape of its sections.  Such a body can stand as the only element of an
    array and as the only value of an object.  Each of the two alone would
    accept a body that closes its own wrapper and goes on.
    """
    doc = F.from_json("body", DOCUMENT_SCHEMA,
                      {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    out = latest.withColumn("doc", doc).withColumn("blank", F.col("body").rlike(r"^\s*$"))
    in_array = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"x":'), F.col("body"), F.lit("}"))) == F.array(F.lit("x"))
    parsed = F.col("body").rlike(r"^\s*\{") & in_array & in_object
    return out.withColumn("parsed", F.coalesce(parsed, F.lit(False)))


def _size_if_object(c) -> F.Column:
    return F.when(c.isNotNull(), F.size(c))


def _non_empty(c) -> F.Column:
    return F.coalesce(c.isNotNull() & (F.size(c) > 0), F.lit(False))


DOCUMENT = "Document"
EARNINGS = "Earnings"
ENVELOPE_COLUMNS = ("download_id", "fetched_at", "parsed", "blank", "fiscal_year_end", "n_quarterly",
                    "n_yearly", "n_history", "sections_ok", "layout_ok")


def _envelope(parsed: DataFrame) -> DataFrame:
    fin = [F.col(f"doc.Financials.{st}.{pt}") for st in STATEMENTS for pt in PERIOD_TYPES]
    earn = [F.col(f"doc.Earnings.{sec}") for sec, _ in EARNINGS_SECTIONS]
    sections_ok = reduce(lambda a, b: a & b, [_non_empty(c) for c in fin + earn])
    layout_ok = reduce(lambda a, b: a & b, [c.isNotNull() for c in fin]
                       + [_non_empty(F.col(f"doc.Financials.Balance_Sheet.{pt}")) for pt in PERIOD_TYPES])
    return parsed.withColumns({
        "fiscal_year_end": F.when(F.col("parsed"), F.col("doc.General.FiscalYearEnd")),
        "n_quarterly": _size_if_object(F.col("doc.Financials.Balance_Sheet.quarterly")),
        "n_yearly": _size_if_object(F.col("doc.Financials.Balance_Sheet.yearly")),
        "n_history": _size_if_object(F.col("doc.Earnings.History")),
        "sections_ok": F.col("parsed") & sections_ok,
        "layout_ok": F.col("parsed") & F.coalesce(layout_ok, F.lit(False)),
    })


def document_rows(docs: DataFrame) -> DataFrame:
    """The rows of each symbol's newest download; see ``download_rows``."""
    return download_rows(latest_downloads(docs))


def download_rows(downloads: DataFrame) -> DataFrame:
    """Parse each download (with its ``symbol``) once and lay it out as rows.

    Every statement record becomes a row (``section`` = statement name) and
    every earnings record a row (``section`` = 'Earnings', quarterly for
    History, yearly for Annual), each with ``period_type``, ``period_key`` and
    the raw ``record`` map.  Each document also gets one row with ``section``
    = 'Document' and no record, so documents without usable sections (empty,
    cut off, error text) stay visible.  Envelope columns are on every row.
    All later operators read these rows, so the JSON is parsed only once.
    """
    parsed = _envelope(parse_documents(downloads))
    no_records = F.create_map(F.lit(""), F.lit(None).cast(RECORD))
    entries = [F.struct(F.lit(DOCUMENT).alias("section"), F.lit(None).cast("string").alias("period_type"),
                        no_records.alias("records"))]
    entries += [F.struct(F.lit(st).alias("section"), F.lit(pt).alias("period_type"),
                         F.when(F.col("parsed"), F.col(f"doc.Financials.{st}.{pt}")).alias("records"))
                for st in STATEMENTS for pt in PERIOD_TYPES]
    entries += [F.struct(F.lit(EARNINGS).alias("section"), F.lit(pt).alias("period_type"),
                         F.when(F.col("parsed"), F.col(f"doc.Earnings.{sec}")).alias("records"))
                for sec, pt in EARNINGS_SECTIONS]
    exploded = parsed.select("symbol", *ENVELOPE_COLUMNS, F.inline(F.array(*entries)))
    out = exploded.select("symbol", "section", "period_type",
                          F.explode("records").alias("period_key", "record"), *ENVELOPE_COLUMNS)
    return out.withColumn("period_key", F.when(F.col("section") != DOCUMENT, F.col("period_key")))


def envelopes(rows: DataFrame) -> DataFrame:
    """One row per symbol with the newest download's envelope."""
    return rows.where(F.col("section") == DOCUMENT).select("symbol", *ENVELOPE_COLUMNS)


def latest_fundamentals_docs(docs_or_rows: DataFrame) -> DataFrame:
    """Newest fundamentals download per symbol with its envelope (unparsed bodies kept visible)."""
    rows = docs_or_rows if "section" in docs_or_rows.columns else document_rows(docs_or_rows)
    return envelopes(rows).select("symbol", "download_id", "fetched_at", "parsed", "fiscal_year_end",
                                  "n_quarterly", "n_yearly", "n_history")


def statement_records(rows: DataFrame, with_envelope: bool = False) -> DataFrame:
    """Statement records of parsed documents: (symbol, statement, period_type, period_key, record)."""
    extra = ENVELOPE_COLUMNS if with_envelope else ()
    return rows.where(F.col("section").isin(*STATEMENTS)).select(
        "symbol", F.col("section").alias("statement"), "period_type", "period_key", "record", *extra)


def earnings_records(rows: DataFrame) -> DataFrame:
    """Earnings records: History rows are quarterly, Annual rows yearly."""
    return rows.where(F.col("section") == EARNINGS).select("symbol", "period_type", "period_key", "record")
