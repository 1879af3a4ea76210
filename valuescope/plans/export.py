"""Export the wide table with every reported line item as its own column.

The set of item names is open, so it is found first: the distinct
(statement, item) names are aggregated on the cluster and only that short
list reaches the driver, where it fixes the output columns.  A name reported
by more than one statement gets the statement name as a suffix.  Column names
are told apart without regard to case, as file formats and databases do, so of
two items that differ only in case the second also gets a number.
"""

from __future__ import annotations

from collections import Counter
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescope.functions import parse_amount
from valuescope.sources.documents import RECORD_META_FIELDS, STATEMENTS, statement_records

RECORD_BY_STATEMENT = {"Balance_Sheet": "balance_sheet_record", "Cash_Flow": "cash_flow_record",
                       "Income_Statement": "income_statement_record"}


def item_names(doc_rows: DataFrame) -> dict[str, list[str]]:
    """Item names per statement, from one distributed distinct."""
    meta = F.array(*[F.lit(m) for m in RECORD_META_FIELDS])
    names = (statement_records(doc_rows)
             .select("statement", F.explode(F.map_keys("record")).alias("item"))
             .where(~F.array_contains(meta, F.col("item"))).distinct().collect())
    out: dict[str, list[str]] = {s: [] for s in STATEMENTS}
    for row in names:
        out[row["statement"]].append(row["item"])
    return {s: sorted(v) for s, v in out.items()}


def expand_item_columns(wide_with_records: DataFrame, names: dict[str, list[str]]) -> DataFrame:
    """Wide columns (ratios etc.) followed by one column per statement item, named apart even without case."""
    counts = Counter(item.lower() for items in names.values() for item in items)
    base = [c for c in wide_with_records.columns if c not in RECORD_BY_STATEMENT.values()]
    taken = {c.lower() for c in base}
    cols = [F.col(c) for c in base]
    for statement in STATEMENTS:
        rec = F.col(RECORD_BY_STATEMENT[statement])
        for item in names.get(statement, []):
            name = item if counts[item.lower()] == 1 and item.lower() not in taken else f"{item}_{statement}"
            if name.lower() in taken:
                name = next(n for i in count(2) if (n := f"{name}_{i}").lower() not in taken)
            taken.add(name.lower())
            cols.append(parse_amount(rec[item]).alias(name))
    return wide_with_records.select(*cols)
