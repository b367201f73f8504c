"""Distance metrics for the nearest-neighbour search in :mod:`highground.operators.nearest`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from highground.functions.hexgrid import MAX_GRID_DISTANCE
from highground.functions.sql import double


@dataclass(frozen=True)
class MetricSpace:
    """A set of coordinate columns and a distance metric over them.

    A bounding box is stored in columns ``_low_<i>`` and ``_high_<i>``, which hold the range of measure ``i``.
    """

    axes: tuple[str, ...]
    # Hex grid distance if true, Euclidean distance otherwise.
    hexagonal: bool
    # ``diameter`` is an upper bound on any distance; ``grain`` is the minimum block width.
    diameter: float
    grain: float

    def measures(self, prefix: str = "") -> list[str]:
        """Return the coordinate expressions whose differences determine the distance."""
        columns = [prefix + axis for axis in self.axes]
        return [*columns, f"({' + '.join(columns)})"] if self.hexagonal else columns

    def distance_to(self, prefix: str) -> str:
        """Return the distance from a row's position to the position in the columns prefixed with ``prefix``."""
        return self._length(
            [
                f"abs({left} - {right})"
                for left, right in zip(self.measures(), self.measures(prefix))
            ]
        )

    def distance_to_box(self) -> str:
        """Return a lower bound on the distance from a row's position to any point in its bounding box."""
        deltas = [
            f"greatest(_low_{i} - {coord}, {coord} - _high_{i}, 0)"
            for i, coord in enumerate(self.measures())
        ]
        return self._length(deltas)

    def box_diameter(self) -> str:
        """Return an upper bound on the distance between any two points in a row's bounding box."""
        return self._length(
            [f"(_high_{i} - _low_{i})" for i in range(len(self.measures()))]
        )

    def blocks(self, prefix: str, width: float, output_prefix: str) -> list[str]:
        """Return select expressions ``<output_prefix><axis>`` that bin ``<prefix><axis>`` into blocks of ``width``."""
        return [
            f"floor({prefix}{axis} / {double(width)}) AS {output_prefix}{axis}"
            for axis in self.axes
        ]

    def _length(self, deltas: Sequence[str]) -> str:
        if self.hexagonal:
            return f"CAST(greatest({', '.join(deltas)}) AS INT)"
        return f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})"


HEX_GRID_SPACE = MetricSpace(
    ("q", "r"), hexagonal=True, diameter=MAX_GRID_DISTANCE, grain=8
)
LAT_LON_SPACE = MetricSpace(("lat", "lon"), hexagonal=False, diameter=403, grain=1e-15)
UNIT_SPHERE_SPACE = MetricSpace(
    ("x", "y", "z"), hexagonal=False, diameter=2.001, grain=1e-12
)
