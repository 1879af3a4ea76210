"""Column builders shared by the operators."""

from valuescope.functions.columns import (
    MONTH_NUMBERS,
    file_stem,
    finite,
    fiscal_quarter_label,
    month_number,
    parse_amount,
    parse_iso_date,
    safe_divide,
)
