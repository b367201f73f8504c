"""Iterative propagation of values between cells, as used for flood fill, routing and depression filling.

One join per step would need as many iterations as the longest path has cells. Instead, each iteration runs
every active tile to local convergence and then exchanges boundary values (a halo exchange). Only tiles that are
inconsistent with a neighbour are recomputed, so the iteration count scales with the tiles a path crosses. Later
iterations read, shuffle and write only those tiles and the boundaries of adjacent tiles.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from highground.functions.hexgrid import CELL_KEY_STRIDE
from highground.functions.sql import named_exprs
from highground.kernels.tiles import Kernel, run_tile_kernel
from highground.operators.staging import StagingScope, stage_as_table
from highground.operators.tiling import (
    TILE_SIDE,
    group_for_kernel,
    replicate_to_overlapping_tiles,
    is_on_tile_edge,
)


def spread(
    cells: DataFrame,
    kernel: Kernel,
    value_types: dict[str, str],
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Run a tile kernel to its fixed point over the whole grid.

    Args:
        cells: distinct ``cell`` keys with the kernel's input columns and a boolean ``wanted``.
        kernel: one of the kernels in :mod:`highground.kernels.tiles`.
        value_types: the name and SQL type of each column that the kernel returns.
        tile_side: controls partitioning only and does not affect the result.

    Returns:
        The cells flagged ``wanted`` with their computed values, which are null for unreached cells.
    """
    with StagingScope() as staging:
        # Sort by tile so that iterations over a few tiles can skip the other tiles' Parquet files and pages.
        tiled_cells = _replicate_to_tiles(cells, tile_side).sortWithinPartitions("tile")
        # The grid has only a few thousand tiles, so sets of tile IDs are safe to collect to the driver.
        tiled_cells, metrics = staging.stage_and_measure(
            "tiles", tiled_cells, all="collect_set(tile)"
        )
        schema = ", ".join(
            f"{name} {sql_type}"
            for name, sql_type in [*tiled_cells.dtypes, *value_types.items()]
        )
        empty_df = tiled_cells.limit(0).selectExpr(
            "*",
            *(
                f"CAST(NULL AS {sql_type}) AS {name}"
                for name, sql_type in value_types.items()
            ),
        )

        results, stale_tiles = _TileResultStore(staging, empty_df), set(metrics["all"])
        is_boundary = f"home AND ({is_on_tile_edge('cell', tile_side)})"
        while stale_tiles:
            boundary_cells = (
                results.of(_expand_to_adjacent_tiles(stale_tiles))
                .filter(is_boundary)
                .select("cell", *value_types)
            )
            halo_cells = replicate_to_overlapping_tiles(
                boundary_cells, "cell", tile_side, margin=1
            ).filter(f"outside = 1 AND {_tile_filter_expr(stale_tiles)}")
            cogrouped = group_for_kernel(
                tiled_cells.filter(_tile_filter_expr(stale_tiles)), "tile"
            ).cogroup(
                group_for_kernel(
                    halo_cells.select("tile", "cell", *value_types), "tile"
                )
            )
            results.replace(
                stale_tiles,
                cogrouped.applyInArrow(
                    lambda tile, halo: run_tile_kernel(kernel, tile, halo), schema
                ),
            )
            stale_tiles = _find_inconsistent_tiles(
                results.of(_expand_to_adjacent_tiles(stale_tiles)).filter(
                    f"NOT home OR {is_boundary}"
                ),
                value_types,
            )
        return stage_as_table(
            results.of(metrics["all"])
            .filter("home AND wanted")
            .select(*cells.columns, *value_types)
        )


class _TileResultStore:
    """Tracks the latest result for each tile, dropping an iteration's table once all its tiles are superseded."""

    def __init__(self, staging: StagingScope, empty_df: DataFrame) -> None:
        self.scratch, self.nothing = staging, empty_df
        self.passes: dict[int, tuple[set[int], DataFrame]] = {}

    def replace(self, tiles: set[int], df: DataFrame) -> None:
        iteration = max(self.passes, default=0) + 1
        staged_df = self.scratch.stage(f"pass-{iteration}", df)
        for prev_iteration, (live_tiles, _) in list(self.passes.items()):
            live_tiles -= tiles
            if not live_tiles:
                del self.passes[prev_iteration]
                self.scratch.drop(f"pass-{prev_iteration}")
        self.passes[iteration] = set(tiles), staged_df

    def of(self, tiles: Iterable[int]) -> DataFrame:
        requested = set(tiles)
        dfs = [
            df.filter(_tile_filter_expr(live_tiles & requested))
            for live_tiles, df in self.passes.values()
            if live_tiles & requested
        ]
        return reduce(DataFrame.unionByName, dfs or [self.nothing])


def _find_inconsistent_tiles(
    boundary_cells: DataFrame, value_cols: Iterable[str]
) -> set[int]:
    """Return the tiles with a halo cell whose value differs from the authoritative value in that cell's home tile."""
    comparison = boundary_cells.selectExpr(
        "tile", "cell", "home", f"struct({', '.join(value_cols)}) AS found"
    ).selectExpr(
        "tile", "found", "max(IF(home, found, NULL)) OVER (PARTITION BY cell) AS agreed"
    )
    mismatches = comparison.filter("agreed IS NOT NULL AND NOT found <=> agreed")
    return set(mismatches.agg(*named_exprs(tiles="collect_set(tile)")).first().tiles)


def _expand_to_adjacent_tiles(tiles: set[int]) -> set[int]:
    return {
        tile + dq * CELL_KEY_STRIDE + dr
        for tile in tiles
        for dq in (-1, 0, 1)
        for dr in (-1, 0, 1)
    }


def _tile_filter_expr(tiles: set[int]) -> str:
    return f"tile IN ({', '.join(f'{tile}L' for tile in sorted(tiles))})"


def _replicate_to_tiles(cells: DataFrame, tile_side: int) -> DataFrame:
    """Replicate each cell to its ``home`` tile and to every tile whose margin contains it.

    The margin lets the first iteration find short paths from adjacent tiles. ``reported`` is true for
    a tile's ``wanted`` cells, its boundary cells and the one-cell halo around it.
    """
    return replicate_to_overlapping_tiles(
        cells, "cell", tile_side, margin=max(1, tile_side // 8)
    ).selectExpr(
        "* EXCEPT (outside)",
        "outside = 0 AS home",
        f"IF(outside = 0, wanted OR {is_on_tile_edge('cell', tile_side)}, outside = 1) AS reported",
    )
