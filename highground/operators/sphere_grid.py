"""Spherical evacuation grid with near-equal-area cells and no discontinuities at the antimeridian or poles.

Cells match H3's geometry at the same resolution but use a different key encoding. All per-row work
uses built-in Spark expressions; Python only computes their coefficients.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from highground.functions import geodesy, hexgrid
from highground.functions.icosahedron import (
    FACES,
    OMEGA,
    VERTICES,
    IcosahedralGrid,
    FaceTransform,
    axial,
)
from highground.functions.sql import double

# Cell key = face * FACE_STRIDE + the cell's key in that face's local coordinates.
FACE_STRIDE = 1_000_000_000_039
_FACE_EXPR = f"CAST(floor((cell + {FACE_STRIDE // 2}) / {FACE_STRIDE}) AS INT)"
# Number of position codes: a cell is outside, on or inside each of three face edges. The last code is the interior.
_LIES = 3**3


class SphereGrid:
    """A :class:`~highground.operators.grids.Grid` with one local coordinate chart per icosahedron face."""

    chart: tuple[str, ...] = ("face",)

    def __init__(self, resolution: int = 7) -> None:
        self.fine = IcosahedralGrid(resolution)
        self.coarse = IcosahedralGrid(1)

    def with_cell(self, df: DataFrame) -> DataFrame:
        return _with_sphere_cell(df, self.fine, "cell")

    def with_coarse(self, df: DataFrame) -> DataFrame:
        return _with_sphere_cell(df, self.coarse, "coarse")

    @cached_property
    def _neighbourhoods(self) -> pa.Table:
        rings = self.coarse.neighbourhoods()
        neighbour_keys = [
            [_encode_cell_key(*cell) for cell in sorted(ring)]
            for ring in rings.values()
        ]
        return pa.table(
            {
                "coarse": [_encode_cell_key(*cell) for cell in rings],
                "nearby": neighbour_keys,
            }
        )

    def with_nearby(self, df: DataFrame) -> DataFrame:
        # Always safe to broadcast: there are 842 coarse cells regardless of input size.
        return df.join(
            df.sparkSession.createDataFrame(self._neighbourhoods).hint("broadcast"),
            "coarse",
        )

    def as_sources(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{_FACE_EXPR} AS face").selectExpr(
            "*", *hexgrid.axial_coordinates(f"(cell - face * {FACE_STRIDE})", prefix="")
        )

    def as_targets(self, df: DataFrame, within: int) -> DataFrame:
        face_height = int(1.5 * self.fine.radius)
        if within > face_height:
            raise ValueError(
                f"steps on the sphere are defined up to {face_height}, not {within}"
            )
        transforms_expr = _array_expr(
            _array_expr(
                f"struct({transform.onto} AS onto, {_key_coefficients_expr(transform, 0)} AS terms)"
                for transform in self.fine.unfoldings(face)
            )
            for face in range(len(FACES))
        )
        # One grid step changes a barycentric weight by at most twice the face radius.
        in_range_expr = f"least({', '.join(_weight_exprs(self.fine, 'q', 'r'))}) >= {-math.ceil(2 * self.fine.radius * within)}"
        return (
            self.as_sources(df)
            .selectExpr("*", f"inline({transforms_expr}[face]) AS (_onto, _terms)")
            .selectExpr(
                *df.columns,
                "_onto AS face",
                "_terms[0] + _terms[1] * q + _terms[2] * r AS _laid",
            )
            .selectExpr(
                "* EXCEPT (_laid)", *hexgrid.axial_coordinates("_laid", prefix="")
            )
            .filter(in_range_expr)
        )


def _with_sphere_cell(
    df: DataFrame, lattice: IcosahedralGrid, output_col: str
) -> DataFrame:
    """Project each position onto its nearest face and add the containing cell's canonical key as ``output_col``."""
    steps = [
        dict(zip("xyz", geodesy.unit_vector())),
        {"_face": _nearest_face_expr()},
        dict(zip(("_across", "_up", "_depth"), _projection_exprs(lattice))),
        {
            "_hexagon": hexgrid.latlon_to_cell(
                lat="_up / _depth", lon="_across / _depth", size=1 / math.sqrt(3)
            )
        },
        {"_q": hexgrid.cell_q("_hexagon"), "_r": hexgrid.cell_r("_hexagon")},
        {"_lie": _lie(lattice)},
    ]
    projected_df = df
    for column_exprs in steps:
        # Values are never null. coalesce marks them non-nullable, keeping generated code small enough for the JVM to compile.
        projected_df = projected_df.selectExpr(
            "*",
            *(
                f"coalesce({expr}, 0) AS {column}"
                for column, expr in column_exprs.items()
            ),
        )
    # Wrap the key in a generator so it is evaluated once. Otherwise Spark would inline the whole
    # expression chain into every predicate it infers from a downstream join.
    return projected_df.selectExpr(
        *df.columns, f"explode(array({_canonical_key_expr(lattice)})) AS {output_col}"
    )


def _nearest_face_expr() -> str:
    """Build an expression for the face whose centre is nearest to ``(x, y, z)``.

    The face index is packed into the five low bits of each dot product, so ``greatest`` acts as an argmax.
    """
    centres = (VERTICES[list(corners)].sum(axis=0) for corners in FACES)
    dot_products = (
        _dot_product_expr(double(component * 1e15) for component in centre)
        for centre in centres
    )
    packed_scores = ", ".join(
        f"shiftleft(floor({dot_product}), 5) | {face}"
        for face, dot_product in enumerate(dot_products)
    )
    return f"CAST(greatest({packed_scores}) & 31 AS INT)"


def _projection_exprs(lattice: IcosahedralGrid) -> list[str]:
    """Build expressions for the three components of ``(x, y, z)`` multiplied by the projection matrix of ``_face``."""
    matrices = np.stack(
        [lattice.projection(face) for face in range(len(FACES))], axis=-1
    )
    return [
        _dot_product_expr(
            f"{_array_expr(map(double, by_face))}[_face]" for by_face in row
        )
        for row in matrices
    ]


def _lie(lattice: IcosahedralGrid) -> str:
    """Encode whether cell ``(_q, _r)`` is outside, on or inside each edge of its face as three base-3 digits."""
    digits = zip((9, 3, 1), _weight_exprs(lattice, "_q", "_r"))
    return " + ".join(
        f"{place_value} * (greatest(least({weight}, 1), -1) + 1)"
        for place_value, weight in digits
    )


def _canonical_key_expr(lattice: IcosahedralGrid) -> str:
    """Build an expression for the canonical key of cell ``(_q, _r)`` on ``_face``.

    A cell on or outside the face's edge is keyed in the coordinates of the face that owns it.
    """
    owner_coefficients = [
        _key_coefficients(transform, transform.onto)
        for face in range(len(FACES))
        for transform in lattice.owners(face)
    ]
    # Spark parses one string much faster than hundreds of literals, and constant-folds it to the same array.
    lookup_tables = (",".join(map(str, terms)) for terms in zip(*owner_coefficients))
    a, b, c = (
        f"CAST(split('{table}', ',') AS ARRAY<BIGINT>)[{_LIES} * _face + _lie]"
        for table in lookup_tables
    )
    return f"IF(_lie = {_LIES - 1}, _face * {FACE_STRIDE} + _hexagon, {a} + {b} * _q + {c} * _r)"


def _dot_product_expr(coefficients: Iterable[str]) -> str:
    return " + ".join(
        f"{coefficient} * {axis}" for coefficient, axis in zip(coefficients, "xyz")
    )


def _array_expr(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _weight_exprs(lattice: IcosahedralGrid, q: str, r: str) -> list[str]:
    return [f"({a} + {b} * {q} + {c} * {r})" for a, b, c in lattice.weights]


def _encode_cell_key(face: int, q: int, r: int) -> int:
    return face * FACE_STRIDE + q * hexgrid.CELL_KEY_STRIDE + r


def _key_coefficients(transform: FaceTransform, face: int) -> tuple[int, int, int]:
    """Return ``(a, b, c)`` such that ``transform`` maps cell ``(q, r)`` to the key ``a + b * q + c * r``."""
    return (
        _encode_cell_key(face, *axial(transform.shift)),
        _encode_cell_key(0, *axial(transform.turn)),
        _encode_cell_key(0, *axial(transform.turn * OMEGA)),
    )


def _key_coefficients_expr(transform: FaceTransform, face: int) -> str:
    return _array_expr(f"{term}L" for term in _key_coefficients(transform, face))
