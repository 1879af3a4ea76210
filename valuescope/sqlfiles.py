"""Reference SQL (DuckDB dialect) kept beside the code of the query it states.

Each ``.sql`` file computes one query's result directly from the raw tables,
registered as views under their table names, without sharing any code with
the Spark implementation.  The test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def reference_sql(relative_path: str) -> str:
    """Text of a reference SQL file, given relative to the package (e.g. 'operators/daily_max_price.sql')."""
    return (_PACKAGE / relative_path).read_text()
