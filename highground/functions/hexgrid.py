"""A planar hexagonal grid over degrees of longitude and latitude.

On a grid of size ``s``, cell ``(q, r)`` is centred on ``lon = s * sqrt(3) * (q + r/2)``, ``lat = 1.5 * s * r``.
Each cell is encoded as a single bigint key, ``q * CELL_KEY_STRIDE + r``. Keys sort in ``(q, r)`` order, and
translating by a fixed offset adds a constant to the key.
"""

from __future__ import annotations

import math

from highground.functions.sql import double

CELL_SIZE = 0.011
COARSE_CELL_SIZE = 3.773
CELL_SQUARE_DEGREES = 1.5 * math.sqrt(3) * CELL_SIZE**2
# Strict upper bounds on the grid distance between any two fine cells and any two coarse cells.
MAX_GRID_DISTANCE = 32_000
MAX_COARSE_GRID_DISTANCE = 100
# Odd, so that both coordinates affect the low bits used by Spark's aggregation hash map.
CELL_KEY_STRIDE = 1_000_003


def latlon_to_cell(lat: str = "lat", lon: str = "lon", size: float = CELL_SIZE) -> str:
    """Return the key of the cell whose centre is nearest to a position, or null if a coordinate is null.

    Three families of parallel lines split every hexagon into six triangles. The position's strip index in
    each family identifies its triangle, and therefore its hexagon, without branching.
    """
    x = f"({lon}) * {double(1 / (size * math.sqrt(3)))}"
    y = f"({lat}) * {double(1 / size)}"
    rising = f"floor({x} - {y})"
    falling = f"floor({x} + {y})"
    vertical = f"floor({x} * 2)"
    return cell_key(
        f"floor(({rising} + {vertical} + 2) / 3)",
        f"floor(({falling} - {rising} + 1) / 3)",
    )


def cell_key(q: str, r: str) -> str:
    """Encode axial coordinates ``(q, r)`` as a cell key."""
    return f"(({q}) * {CELL_KEY_STRIDE}L + ({r}))"


def cell_q(cell: str) -> str:
    """Extract the ``q`` coordinate from a cell key."""
    return f"floor(({cell} + {CELL_KEY_STRIDE // 2}) / {CELL_KEY_STRIDE})"


def cell_r(cell: str) -> str:
    """Extract the ``r`` coordinate from a cell key."""
    return f"(pmod({cell} + {CELL_KEY_STRIDE // 2}, {CELL_KEY_STRIDE}L) - {CELL_KEY_STRIDE // 2})"


def axial_coordinates(cell: str, prefix: str | None = None) -> tuple[str, str]:
    """Return select expressions for ``<prefix>q`` and ``<prefix>r``. The prefix defaults to ``<cell>_``."""
    prefix = f"{cell}_" if prefix is None else prefix
    return f"{cell_q(cell)} AS {prefix}q", f"{cell_r(cell)} AS {prefix}r"


def centre(cell: str) -> tuple[str, str]:
    """Return ``lat`` and ``lon`` select expressions for a fine cell's centre, clamped to the map bounds."""
    lat = f"{cell_r(cell)} * {double(1.5 * CELL_SIZE)}"
    lon = f"({cell_q(cell)} + {cell_r(cell)} / 2) * {double(math.sqrt(3) * CELL_SIZE)}"
    return (
        f"greatest(least({lat}, 90), -90) AS lat",
        f"greatest(least({lon}, 180), -180) AS lon",
    )


def grid_distance(cell_a: str, cell_b: str) -> str:
    """Return the number of grid steps between two cells."""
    offset = f"({cell_a} - {cell_b})"
    dq, dr = cell_q(offset), cell_r(offset)
    return f"CAST(greatest(abs({dq}), abs({dr}), abs({dq} + {dr})) AS INT)"


def grid_disk_offsets(radius: int) -> list[int]:
    """Return the key offsets of all cells within ``radius`` steps, including the zero offset."""
    deltas = range(-radius, radius + 1)
    return [
        dq * CELL_KEY_STRIDE + dr
        for dq in deltas
        for dr in deltas
        if abs(dq + dr) <= radius
    ]


ADJACENT_OFFSETS = tuple(offset for offset in grid_disk_offsets(1) if offset)


def grid_disk(cell: str, radius: int = 1) -> str:
    """Return an array of the cells within ``radius`` steps of a cell."""
    return f"array({', '.join(f'{cell} + {offset}' for offset in grid_disk_offsets(radius))})"


def adjacent_cells(cell: str) -> str:
    """Return an array of the six cells adjacent to a cell."""
    return f"array({', '.join(f'{cell} + {offset}' for offset in ADJACENT_OFFSETS)})"


def cell_to_block(cell: str, side: int, shift: int = 0) -> str:
    """Return the key of the ``side`` by ``side`` block that contains a cell."""
    return cell_key(
        f"floor(({cell_q(cell)} + {shift}) / {side})",
        f"floor(({cell_r(cell)} + {shift}) / {side})",
    )


def block_neighbourhood(block: str) -> str:
    """Return an array of a block and its eight neighbours."""
    return f"array({', '.join(f'{block} + {dq * CELL_KEY_STRIDE + dr}' for dq in (-1, 0, 1) for dr in (-1, 0, 1))})"
