"""Cell sets stored as bitmaps. At 64 cells per 64-bit word, the whole globe takes about 50 MB.

Any other bigint column can be passed as ``key`` in place of ``cell``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highground.functions.sql import named_exprs
from highground.operators.staging import FIELD_BYTES, prepare_lookup


def build_cell_set(
    df: DataFrame, key: str = "cell", at_most: int | None = None
) -> DataFrame:
    """Build a bitmap of the cells in ``df`` for use with the other functions in this module.

    ``at_most`` is an optional upper bound on the row count, which avoids staging a small set just to measure its size.
    """
    words = df.groupBy(*named_exprs(word=_word_index(key))).agg(
        *named_exprs(bits=f"bit_or(shiftleft(1L, {_bit_index(key)}))")
    )
    return prepare_lookup(
        words, at_most=None if at_most is None else at_most * 2 * FIELD_BYTES
    )


def filter_by_cell_set(
    df: DataFrame, cell_set: DataFrame, key: str = "cell"
) -> DataFrame:
    """Filter a batch or streaming DataFrame to the rows whose cell is in the set."""
    return df.join(cell_set, _is_member(key), "left_semi")


def with_membership_flag(
    df: DataFrame, cell_set: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether the row's ``cell`` is in the set."""
    return df.join(cell_set, _is_member("cell"), "left").selectExpr(
        *df.columns, f"word IS NOT NULL AS {flag_col}"
    )


def bitmap_word_bounds(cell_set: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` cell of the range covered by each bitmap word."""
    return cell_set.selectExpr("word * 64 AS first", "word * 64 + 63 AS last")


def _word_index(key: str) -> str:
    return f"shiftright({key}, 6)"


def _bit_index(key: str) -> str:
    return f"CAST(({key}) & 63 AS INT)"


def _is_member(key: str) -> Column:
    return F.expr(f"{_word_index(key)} = word AND getbit(bits, {_bit_index(key)}) = 1")
