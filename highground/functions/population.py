"""Parse numbers from free-text population tags. Malformed input yields null, even in ANSI mode."""

from __future__ import annotations

_FRACTION_ONLY_PATTERN = r"\A\s*[+-]?[.][0-9]+\s*\z"
_INTEGER_PART_PATTERN = r"\A\s*([+-]?[0-9]+)(?:[.][0-9]*)?\s*\z"
_DECIMAL_PATTERN = (
    r"\A\s*([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
)

# Captures everything before a second value, a parenthesised note or a range separator.
_LEADING_NUMBER_PATTERN = r"\A([^;(-]*)"
# Prefixes that mappers use to mark a value as approximate.
_APPROX_PREFIX_PATTERN = r"\A(?:~|>|ca[.]|about)"
_THOUSANDS_SEPARATED_PATTERN = r"\A[0-9]{1,3}(?:[ ,.][0-9]{3})++\z"
_PLAIN_NUMBER_PATTERN = r"\A([0-9]+)(?:[.][0-9]*)?\z"


def extract_number(text: str, pattern: str, sql_type: str) -> str:
    """Cast the pattern's first capture group to ``sql_type``; null if there is no match or the cast fails."""
    return (
        f"try_cast(nullif(regexp_extract({text}, r'{pattern}', 1), '') AS {sql_type})"
    )


def people(text: str) -> str:
    """Parse a plain decimal as a population count, truncated toward zero; null if it overflows 32 bits."""
    return f"IF({text} RLIKE r'{_FRACTION_ONLY_PATTERN}', 0, {extract_number(text, _INTEGER_PART_PATTERN, 'INT')})"


def parse_decimal(text: str) -> str:
    """Parse the text as a double, including any fraction and exponent."""
    return extract_number(text, _DECIMAL_PATTERN, "DOUBLE")


def extract_leading_number(text: str) -> str:
    """The figure that the text starts with: ``ca. 1 200 (2020)`` gives ``1 200``."""
    return f"trim(regexp_replace(trim(regexp_extract({text}, r'{_LEADING_NUMBER_PATTERN}', 1)), r'{_APPROX_PREFIX_PATTERN}', ''))"


def parse_formatted_number(text: str) -> str:
    """Parse a number with optional thousands separators as a bigint."""
    return (
        f"IF({text} RLIKE r'{_THOUSANDS_SEPARATED_PATTERN}', try_cast(translate({text}, ' ,.', '') AS BIGINT), "
        f"{extract_number(text, _PLAIN_NUMBER_PATTERN, 'BIGINT')})"
    )
