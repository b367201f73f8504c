"""Spatial partitioning of the grid into square tiles. Tile area bounds a task's input regardless of data density."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from highground.functions import hexgrid
from highground.operators.staging import get_shuffle_partitions

TILE_SIDE = 256


def replicate_to_overlapping_tiles(
    df: DataFrame, cell_col: str, tile_side: int, margin: int | str, shift: int = 0
) -> DataFrame:
    """Replicate each row to the tile of its cell and to every tile within ``margin`` of that cell.

    Args:
        df: any DataFrame with a cell key.
        cell_col: the name of the cell key column.
        tile_side: the number of cells along a tile's edge.
        margin: the overlap in cells, as a constant or a SQL expression evaluated per row.
        shift: the offset of the tile boundaries along both axes, in cells.

    Returns:
        The rows with ``tile`` and ``outside``, the cell's distance beyond the tile's edge (0 in its own tile).
    """
    tiled_df = df.selectExpr(
        "*",
        f"{hexgrid.cell_q(cell_col)} + {shift} AS _q",
        f"{hexgrid.cell_r(cell_col)} + {shift} AS _r",
    )
    edge_distances = []
    for axis in ("_q", "_r"):
        first_tile = f"floor(({axis} - {margin}) / {tile_side})"
        last_tile = f"floor(({axis} + {margin}) / {tile_side})"
        tiled_df = tiled_df.selectExpr(
            "*", f"explode(sequence({first_tile}, {last_tile})) AS _tile{axis}"
        )
        edge_distances += [
            f"_tile{axis} * {tile_side} - {axis}",
            f"{axis} - _tile{axis} * {tile_side} - {tile_side - 1}",
        ]
    return tiled_df.selectExpr(
        *df.columns,
        f"{hexgrid.cell_key('_tile_q', '_tile_r')} AS tile",
        f"greatest({', '.join(edge_distances)}, 0) AS outside",
    )


def repartition_by_tile(cells: DataFrame, tile_side: int = TILE_SIDE // 4) -> DataFrame:
    """Repartition distinct cells by tile, so rows emitted to neighbours are combined map-side before the next shuffle."""
    return cells.repartition(F.expr(hexgrid.cell_to_block("cell", tile_side)))


def is_on_tile_edge(cell_col: str, tile_side: int) -> str:
    """Return a SQL predicate that is true if the cell has a neighbour in another tile."""
    axes = (hexgrid.cell_q(cell_col), hexgrid.cell_r(cell_col))
    return " OR ".join(
        f"pmod({axis}, {tile_side}) IN (0, {tile_side - 1})" for axis in axes
    )


def group_for_kernel(df: DataFrame, key: str) -> GroupedData:
    """Group by ``key`` using all shuffle partitions. AQE would coalesce them by input size, ignoring compute cost."""
    return df.repartition(get_shuffle_partitions(df), key).groupBy(key)
