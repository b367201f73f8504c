"""Sea-level rise validation and flooding predicates.

The same validation rules apply to command-line arguments and to values in a table of requests.
"""

from __future__ import annotations

import logging
import re
from decimal import Decimal
from typing import NamedTuple

from highground.functions.population import extract_number

# The highest elevation on Earth, in metres.
MAX_RISE = 8848

# A rise in whole metres or, when several scenarios run together, the name of the column that holds it.
Rise = int | str

_PADDED_INTEGER_PATTERN = r"[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*"


class InvalidRiseError(ValueError):
    """Raised when a sea-level rise is invalid."""


class ValidationResult(NamedTuple):
    """An argument's validation status and the rise to use, which is ``None`` if the argument is rejected."""

    status: str
    rise: int | None


def validate_rise(rise: int) -> int:
    """Return the rise if it is an integer in the valid range; otherwise raise :class:`InvalidRiseError`."""
    if isinstance(rise, bool) or not isinstance(rise, int) or not 0 <= rise <= MAX_RISE:
        raise InvalidRiseError(
            f"the rise must be a whole number from 0 to {MAX_RISE}, not {rise!r}"
        )
    return rise


def is_wet(rise: Rise, elevation: str = "cell_floor") -> str:
    """Return a predicate for an elevation at or below the new sea level; null if the elevation is null."""
    return f"({elevation} <= {_resolve_sea_level(rise)})"


def is_dry(rise: Rise, elevation: str = "cell_floor") -> str:
    """Return a predicate for an elevation above the new sea level; null if the elevation is null."""
    return f"({elevation} > {_resolve_sea_level(rise)})"


def _resolve_sea_level(rise: Rise) -> Rise:
    return (
        rise if isinstance(rise, str) and rise.isidentifier() else validate_rise(rise)
    )


def check_argument(text: str | None) -> ValidationResult:
    """Validate a raw rise argument. Text that is not a 32-bit integer falls back to a rise of 0."""
    if text is None:
        return ValidationResult("missing", None)
    match = re.fullmatch(_PADDED_INTEGER_PATTERN, text)
    value = Decimal(match[1]) if match else None
    if value is None or not -(2**31) <= value < 2**31:
        return ValidationResult("not_integer", 0)
    if match[1] != text:
        return ValidationResult("padded", None)
    if not 0 <= value <= MAX_RISE:
        return ValidationResult("out_of_range", None)
    return ValidationResult("valid", int(value))


def parse_rise(text: str | None, strict: bool = False) -> int:
    """Parse a raw rise argument. With ``strict``, non-integer text is rejected instead of falling back to 0."""
    status, rise = check_argument(text)
    if rise is None or (strict and status != "valid"):
        raise InvalidRiseError(
            f"the rise must be a whole number from 0 to {MAX_RISE}, not {text!r} ({status})"
        )
    if status != "valid":
        logging.getLogger(__name__).warning(
            "%r is no integer; planning for today's sea level", text
        )
    return rise


def argument_status_expr(text: str) -> str:
    """Return a SQL expression that computes the same status as :func:`check_argument`."""
    value = _parse_integer(text)
    return rf"""CASE
        WHEN {text} IS NULL THEN 'missing'
        WHEN {value} IS NULL THEN 'not_integer'
        WHEN {text} RLIKE r'[\x00-\x20]' THEN 'padded'
        WHEN {value} NOT BETWEEN 0 AND {MAX_RISE} THEN 'out_of_range'
        ELSE 'valid' END"""


def argument_rise_expr(text: str, status: str) -> str:
    """Return a SQL expression that computes the same rise as :func:`check_argument`."""
    return f"CASE {status} WHEN 'valid' THEN {_parse_integer(text)} WHEN 'not_integer' THEN 0 END"


def _parse_integer(text: str) -> str:
    return extract_number(text, rf"\A{_PADDED_INTEGER_PATTERN}\z", "INT")
