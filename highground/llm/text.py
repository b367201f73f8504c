"""Spark SQL expression builders for document text."""

from __future__ import annotations

from highground.functions.sql import quoted

# A word is a sequence of any characters other than ASCII whitespace.
WORD_PATTERN = quoted(r"[^\x20\x09-\x0D]+")


def split_words(text: str) -> str:
    """Build an expression that splits a text into words, in order. A null text gives an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {WORD_PATTERN}, 0)"


def word_count(text: str) -> str:
    """Build an expression that counts the words in a text, as a BIGINT."""
    return f"CAST(size({split_words(text)}) AS BIGINT)"


def let(body: str, /, **bindings: str) -> str:
    """Wrap ``body`` so that each named binding is evaluated once. A binding may reference earlier ones.

    Plain columns don't guarantee this: the optimiser may inline one into a lambda, where it is re-evaluated
    for every element. Aggregating an empty array passes the value straight to the finish lambda and, unlike
    ``transform``, doesn't deep-copy the result.
    """
    for name, value in reversed(bindings.items()):
        body = f"aggregate(array(), {value}, (same, never) -> same, {name} -> {body})"
    return body


def total(values: str, zero: str = "0L") -> str:
    """Build an expression that sums an array."""
    return f"aggregate({values}, {zero}, (so_far, term) -> so_far + term)"
