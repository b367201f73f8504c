"""Helpers for building SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Build columns from SQL strings, aliased by keyword: ``agg(*named_exprs(lowest="min(height)"))``."""
    return [F.expr(f"{text} AS `{name}`") for name, text in expressions.items()]


def quoted(text: str) -> str:
    """Return a SQL string literal. Dollar signs are escaped because Spark substitutes variables even inside quotes."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def is_in(expr: str, values: Iterable[str]) -> str:
    """Return an ``IN`` predicate that tests ``expr`` against the given strings."""
    return f"{expr} IN ({', '.join(map(quoted, values))})"


def double(number: float) -> str:
    """Return a double literal. Without the ``D`` suffix, Spark would parse it as a decimal."""
    return f"{float(number)!r}D"


def utc_midnight(day: date) -> str:
    """Return a timestamp literal for the start of a UTC day, regardless of the session time zone."""
    return f"TIMESTAMP_LTZ '{day.isoformat()} 00:00:00Z'"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"
