"""Missing-value markers of the raw CSV exports.

pandas reads these strings as missing even when quoted; the exports carry
them verbatim, so every job that treats a field as "missing" compares the
value with this list exactly (untrimmed, case-sensitive).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The missing-value markers of pandas 2.x CSV parsing, the empty string included.
MISSING_MARKERS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True where the value is null or exactly a marker."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_MARKERS)


def is_present(c) -> Column:
    """True where the value is neither null nor a marker."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(*MISSING_MARKERS)


def missing_to_null(c) -> Column:
    """The value, or null where it is a marker."""
    c = _col(c)
    return F.when(c.isin(*MISSING_MARKERS), F.lit(None)).otherwise(c)


def sql_marker_list() -> str:
    """The markers as a SQL list literal, for SQL cross-checks."""
    return "(" + ", ".join("'" + m.replace("'", "''") + "'" for m in MISSING_MARKERS) + ")"
