"""Connected-component labelling of cells, in a fixed number of passes regardless of component size.

Components are first labelled locally within each tile. Those that touch across tile boundaries are then
merged hierarchically in progressively larger blocks, each of which processes only the edges between its
own sub-blocks. The grid bounds every group's size: a tile by its area, a block by its internal boundary length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from highground.functions import hexgrid
from highground.kernels.tiles import label_pieces, merge_pieces
from highground.operators.staging import prepare_lookup, stage, stage_and_measure
from highground.operators.tiling import TILE_SIDE, group_for_kernel, is_on_tile_edge

# Large enough for one block to cover the whole grid, once the grid's centre is shifted away from the origin.
WORLD_SIDE = 32_768
PARTS_PER_SIDE = 16


def label_connected_regions(cells: DataFrame, tile_side: int = TILE_SIDE) -> DataFrame:
    """Add ``region`` to distinct cells: the smallest ``cell`` in each one's connected component.

    ``tile_side`` must be a power of two. It affects only how the work is partitioned, not the result.
    """
    tiled = cells.selectExpr("*", f"{_block_key_expr('cell', tile_side)} AS _tile")
    output_schema = StructType([*tiled.schema, StructField("region", LongType())])
    regions = stage(
        group_for_kernel(tiled, "_tile").applyInArrow(label_pieces, output_schema)
    )
    edges, metrics = stage_and_measure(
        _find_cross_tile_edges(regions, tile_side), sides="collect_set(side)"
    )

    for side in sorted(metrics["sides"]):
        edges_by_block = edges.filter(f"side = {side}").groupBy("block")
        merges = prepare_lookup(
            edges_by_block.applyInArrow(merge_pieces, "piece bigint, merged bigint")
        )
        regions = _apply_label_merges(regions, "region", merges)
        edges = _apply_label_merges(
            _apply_label_merges(edges, "one", merges), "other", merges
        )
    return regions.drop("_tile")


def _block_key_expr(cell: str, side: int) -> str:
    return hexgrid.cell_to_block(cell, side, shift=WORLD_SIDE // 2)


def _find_cross_tile_edges(regions: DataFrame, tile_side: int) -> DataFrame:
    """Find pairs of components (``one``, ``other``) that touch across a tile boundary.

    ``block`` and ``side`` identify the smallest block that contains both adjacent cells.
    """
    sides = [tile_side * PARTS_PER_SIDE]
    while sides[-1] < WORLD_SIDE:
        sides.append(sides[-1] * PARTS_PER_SIDE)
    smallest_common_block = " ".join(
        f"WHEN {_block_key_expr('origin', side)} = {_block_key_expr('cell', side)} "
        f"THEN struct({side} AS side, {_block_key_expr('cell', side)} AS block)"
        for side in sides
    )
    forward_neighbours = ", ".join(
        f"cell + {offset}" for offset in hexgrid.ADJACENT_OFFSETS if offset > 0
    )
    boundary_cells = regions.filter(is_on_tile_edge("cell", tile_side))
    return (
        boundary_cells.selectExpr(
            "_tile",
            "cell AS origin",
            "region AS one",
            f"explode(array({forward_neighbours})) AS cell",
        )
        .filter(f"{_block_key_expr('cell', tile_side)} != _tile")
        .join(boundary_cells.selectExpr("cell", "region AS other"), "cell")
        .selectExpr("one", "other", f"CASE {smallest_common_block} END AS common")
        .select("one", "other", "common.*")
        .distinct()
    )


def _apply_label_merges(df: DataFrame, label_col: str, merges: DataFrame) -> DataFrame:
    return df.join(
        merges.withColumnRenamed("piece", label_col), label_col, "left"
    ).selectExpr(
        f"* EXCEPT ({label_col}, merged)",
        f"coalesce(merged, {label_col}) AS {label_col}",
    )
