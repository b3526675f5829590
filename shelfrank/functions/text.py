"""String cleaning used by the loaders and parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain integer and plain/scientific decimal forms accepted in text feeds.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: str | Column) -> Column:
    """Trim spaces and tabs from both ends (Spark's trim removes spaces only)."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+$", "")


def unquote(c: str | Column) -> Column:
    """Undo CSV quoting: ``"A ""Pro"" B"`` becomes ``A "Pro" B``."""
    x = _col(c)
    quoted = (F.length(x) >= 2) & x.startswith('"') & x.endswith('"')
    inner = F.substring(x, F.lit(2), F.length(x) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)


def clean_list(c: str | Column, sep_regex: str = r"\|", lower: bool = False) -> Column:
    """Split a joined list, trim each element, drop empty ones; null stays null."""
    parts = F.transform(F.split(_col(c), sep_regex, -1), strip_blanks)
    if lower:
        parts = F.transform(parts, F.lower)
    return F.filter(parts, lambda e: e != "")


def parse_long(c: str | Column) -> Column:
    """The trimmed text as a long, or null unless it is a plain integer."""
    x = strip_blanks(c)
    return F.when(x.rlike(INTEGER_PATTERN), x.try_cast("bigint"))


def parse_finite_double(c: str | Column) -> Column:
    """The trimmed text as a double, or null unless it is a finite decimal number."""
    x = strip_blanks(c)
    value = x.try_cast("double")
    return F.when(x.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)
