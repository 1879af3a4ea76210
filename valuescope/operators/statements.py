"""Statement and earnings records: flatten, unpivot, match and enrich.

All functions take parsed documents (see ``valuescope.sources.documents``)
and work on every symbol at once; every key and window includes ``symbol``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuescope.functions import parse_amount, parse_iso_date, safe_divide
from valuescope.sources.documents import (RECORD_META_FIELDS, earnings_records,
                                          statement_records)

# Balance-sheet items carried into the wide table.
BALANCE_ITEMS = (
    "commonStockSharesOutstanding", "commonStockTotalEquity", "totalStockholderEquity",
    "longTermDebtTotal", "shortLongTermDebtTotal", "totalCurrentAssets",
    "totalCurrentLiabilities",
)
# Cash-flow items carried into the wide table.
CASH_FLOW_ITEMS = ("netIncome", "dividendsPaid")
STATEMENT_ITEMS = BALANCE_ITEMS + CASH_FLOW_ITEMS
EARNINGS_VALUES = ("epsEstimate", "epsDifference", "surprisePercent")
RECORD_COLUMNS = ("balance_sheet_record", "cash_flow_record", "income_statement_record")


def _line_items(record) -> F.Column:
    meta = F.array(*[F.lit(m) for m in RECORD_META_FIELDS])
    return F.map_filter(record, lambda k, v: ~F.array_contains(meta, k))


def flatten_statements(rows: DataFrame) -> DataFrame:
    """One row per statement record: its period key, dates, currency and item count."""
    rec = F.col("record")
    return statement_records(rows).select(
        "symbol", "statement", "period_type", "period_key",
        parse_iso_date(rec["date"]).alias("date"),
        parse_iso_date(rec["filing_date"]).alias("filing_date"),
        rec["currency_symbol"].alias("currency_symbol"),
        F.when(rec.isNotNull(), F.size(_line_items(rec))).cast("int").alias("n_items"),
    )


def unpivot_line_items(rows: DataFrame) -> DataFrame:
    """One row per record field (meta fields excluded), NULL values kept."""
    return (statement_records(rows)
            .select("symbol", "statement", "period_type", "period_key",
                    F.explode(_line_items(F.col("record"))).alias("item", "value_text"))
            .withColumn("value", parse_amount("value_text")))


def line_item_catalog(rows: DataFrame) -> DataFrame:
    """Every item name per statement with how many symbols report it.

    Distinct (statement, item, symbol) triples are formed first, so the hot
    path is a partial aggregation; the final per-item table is small.
    """
    per_symbol = (unpivot_line_items(rows)
                  .groupBy("statement", "item", "symbol")
                  .agg(F.max(F.col("value").isNotNull().cast("int")).alias("has_value")))
    per_item = (per_symbol.groupBy("statement", "item")
                .agg(F.count("*").alias("n_symbols"),
                     F.sum("has_value").cast("long").alias("n_non_null")))
    n_statements = F.count("*").over(Window.partitionBy("item"))
    return per_item.withColumn("in_other_statements", n_statements > 1) \
        .select("statement", "item", "n_symbols", "n_non_null", "in_other_statements")


def _statement_side(records: DataFrame, statement: str, items: dict[str, str],
                    passthrough: tuple[str, ...] = ()) -> DataFrame:
    rec = F.col("record")
    cols = [F.col("symbol"), F.col("period_type"), *[F.col(c) for c in passthrough],
            rec["date"].alias("date_text"), rec["filing_date"].alias("filing_text"),
            rec["currency_symbol"].alias("currency_symbol")]
    cols += [rec[item].alias(alias) for item, alias in items.items()]
    return records.where(F.col("statement") == statement).select(*cols)


def match_statements(rows: DataFrame, keep_records: bool = False) -> DataFrame:
    """Inner-join balance sheet, cash flow and income statement records of a period.

    Balance and cash-flow records match on date, filing_date and currency
    texts (NULL equals NULL); the income record must also carry the same raw
    ``netIncome`` text as the cash-flow record.  Several matches multiply.
    Returns raw texts (``date_text`` and items) for later joins.
    """
    records = statement_records(rows, with_envelope=True)
    keep = ("record",) if keep_records else ()
    bs = _statement_side(records, "Balance_Sheet", {i: i for i in BALANCE_ITEMS}, ("fiscal_year_end",) + keep)
    cf = _statement_side(records, "Cash_Flow", {"netIncome": "netIncome", "dividendsPaid": "dividendsPaid"}, keep)
    inc = _statement_side(records, "Income_Statement", {"netIncome": "income_netIncome"}, keep)
    keys = ("date_text", "filing_text", "currency_symbol")

    def on(left, right, cols):
        conds = [left["symbol"] == right["symbol"], left["period_type"] == right["period_type"]]
        conds += [left[c].eqNullSafe(right[c]) for c in cols]
        return reduce(lambda a, b: a & b, conds)

    b, c, i = bs.alias("b"), cf.alias("c"), inc.alias("i")
    kept_c = [F.col("c.record").alias("cash_flow_record")] if keep_records else []
    bc = b.join(c, on(b, c, keys), "inner").select(
        "b.*", F.col("c.netIncome").alias("netIncome"), F.col("c.dividendsPaid").alias("dividendsPaid"), *kept_c)
    if keep_records:
        bc = bc.withColumnRenamed("record", "balance_sheet_record")
    bc = bc.alias("bc")
    cond = on(bc, i, keys) & bc["netIncome"].eqNullSafe(i["income_netIncome"])
    kept_i = [F.col("i.record").alias("income_statement_record")] if keep_records else []
    return bc.join(i, cond, "inner").select("bc.*", *kept_i)


def join_statements(rows: DataFrame) -> DataFrame:
    """Matched statement periods with dates parsed and the nine items as numbers."""
    m = match_statements(rows)
    return m.select(
        "symbol", "period_type",
        parse_iso_date("date_text").alias("date"),
        parse_iso_date("filing_text").alias("filing_date"),
        "currency_symbol",
        *[parse_amount(f"`{item}`").alias(item) for item in STATEMENT_ITEMS],
    )


def _earnings_values(period_type: str, rec: str) -> list:
    """EPS of any record; the other three values only for quarterly (History) records."""
    return ([parse_amount(f"{rec}['epsActual']").alias("EPS")]
            + [F.expr(f"CASE WHEN {period_type} = 'quarterly' THEN "
                      f"{_amount_text(f'{rec}[{chr(39)}{v}{chr(39)}]')} END").alias(v) for v in EARNINGS_VALUES])


def _amount_text(x: str) -> str:
    return (f"CASE WHEN isnan(try_cast(CAST(({x}) AS STRING) AS DOUBLE)) OR "
            f"abs(try_cast(CAST(({x}) AS STRING) AS DOUBLE)) = double('inf') THEN NULL "
            f"ELSE try_cast(CAST(({x}) AS STRING) AS DOUBLE) END")


def flatten_earnings(rows: DataFrame) -> DataFrame:
    """One row per earnings record; History rows are quarterly, Annual rows yearly."""
    return earnings_records(rows).select(
        "symbol", "period_type", "period_key",
        parse_iso_date("record['date']").alias("date"),
        *_earnings_values("period_type", "record"))


def join_earnings_records(rows: DataFrame, keep_records: bool = False) -> DataFrame:
    """Matched statement periods joined to earnings records on the raw date text, null matching null.

    Keeps every statement column (raw texts parsed) plus the earnings values.
    Periods without a record drop out; several records multiply rows.
    """
    m = match_statements(rows, keep_records).alias("m")
    e = earnings_records(rows).select(
        "symbol", "period_type", F.col("record")["date"].alias("eps_date_text"), "record").alias("e")
    joined = m.join(e, (F.col("m.symbol") == F.col("e.symbol"))
                    & (F.col("m.period_type") == F.col("e.period_type"))
                    & F.col("m.date_text").eqNullSafe(F.col("e.eps_date_text")), "inner")
    return joined.select(
        F.col("m.symbol").alias("symbol"), F.col("m.period_type").alias("period_type"),
        F.col("m.fiscal_year_end").alias("fiscal_year_end"),
        parse_iso_date("m.date_text").alias("date"),
        parse_iso_date("m.filing_text").alias("filing_date"),
        F.col("m.currency_symbol").alias("currency_symbol"),
        *[parse_amount(f"m.`{item}`").alias(item) for item in STATEMENT_ITEMS],
        *_earnings_values("m.period_type", "e.record"),
        *[F.col(f"m.{r}").alias(r) for r in RECORD_COLUMNS if keep_records])


def join_earnings(rows: DataFrame) -> DataFrame:
    """Statement periods with their reported EPS values."""
    return join_earnings_records(rows).select(
        "symbol", "period_type", "date", "EPS", *EARNINGS_VALUES)


def book_values(rows: DataFrame, deducted_item: str = "intangibleAssets") -> DataFrame:
    """Book value (assets - liabilities) and tangible book value of every balance sheet."""
    rec = F.col("record")
    assets, liab = parse_amount(rec["totalAssets"]), parse_amount(rec["totalLiab"])
    return (statement_records(rows).where(F.col("statement") == "Balance_Sheet")
            .select("symbol", "period_type", "period_key",
                    parse_iso_date(rec["date"]).alias("date"),
                    (assets - liab).alias("book_value"),
                    (assets - parse_amount(rec[deducted_item]) - liab).alias("tangible_book_value")))


def computed_eps(statements: DataFrame) -> DataFrame:
    """EPS from the statements: net income over shares outstanding (0 for 0 shares)."""
    return statements.select(
        "symbol", "period_type", "date",
        safe_divide("netIncome", "commonStockSharesOutstanding").alias("computed_eps"))
