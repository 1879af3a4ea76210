"""Native Column expressions used across the library.

Everything here is a JVM-side expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names and their numbers, as used in a document's FiscalYearEnd.
MONTH_NUMBERS = {
    "January": 1, "February": 2, "March": 3, "April": 4, "May": 5, "June": 6,
    "July": 7, "August": 8, "September": 9, "October": 10, "November": 11, "December": 12,
}

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Each helper accepts a Column or SQL text (a column name or expression).
# Given text, it builds the whole expression in one call to the JVM, which
# keeps plan construction cheap for tables with many derived columns.

def _finite_sql(x: str) -> str:
    return f"CASE WHEN isnan({x}) OR abs({x}) = double('inf') THEN NULL ELSE {x} END"


def finite(c) -> Column:
    """The value when it is a finite number, else NULL (NaN and infinities become NULL)."""
    if isinstance(c, str):
        return F.expr(_finite_sql(f"({c})"))
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def parse_amount(c) -> Column:
    """Parse an amount given as text ('16823263000.00') or number; NULL unless finite."""
    if isinstance(c, str):
        return F.expr(_finite_sql(f"try_cast(CAST(({c}) AS STRING) AS DOUBLE)"))
    return finite(c.cast("string").try_cast("double"))


def parse_iso_date(c) -> Column:
    """Parse text written exactly yyyy-MM-dd into a date; anything else is NULL."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN ({c}) RLIKE '{_ISO_DATE}' THEN try_to_date(({c}), 'yyyy-MM-dd') END")
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def safe_divide(a, b) -> Column:
    """a / b, but 0 when b is 0 (even if a is NULL) and NULL when b is NULL."""
    if isinstance(a, str) and isinstance(b, str):
        return F.expr(f"CASE WHEN ({b}) IS NULL THEN CAST(NULL AS DOUBLE) WHEN ({b}) = 0 THEN CAST(0 AS DOUBLE) "
                      f"ELSE CAST(({a}) AS DOUBLE) / ({b}) END")
    a, b = _col(a), _col(b)
    return F.when(b.isNull(), F.lit(None).cast("double")) \
        .when(b == 0, F.lit(0.0)) \
        .otherwise(a.cast("double") / b)


def month_number(c) -> Column:
    """English month name (exact case) to 1..12; NULL for anything else."""
    pairs = []
    for name, number in MONTH_NUMBERS.items():
        pairs += [F.lit(name), F.lit(number)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def fiscal_quarter_label(date_col, fiscal_end_month) -> Column:
    """Fiscal quarter of a date from the fiscal year-end month.

    With d = (month(date) - end month) mod 12 taken non-negative: 0 is Q4,
    3 is Q1, 6 is Q2 and 9 is Q3; any other offset gives NULL.
    """
    d = F.pmod(F.month(_col(date_col)) - _col(fiscal_end_month), F.lit(12))
    return (F.when(d == 0, "Q4").when(d == 3, "Q1").when(d == 6, "Q2").when(d == 9, "Q3"))


def file_stem(c) -> Column:
    """File name without its last extension.

    'ABC.B.json' gives 'ABC.B'; a name with no '.', or whose only '.' is the
    first character ('.DS_Store'), is kept whole.
    """
    c = _col(c)
    return F.when(c.rlike(r"^.+\.[^.]*$"), F.regexp_extract(c, r"^(.+)\.[^.]*$", 1)).otherwise(c)
