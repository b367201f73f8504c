"""Per-tile kernels that run inside a single task. Spark partitions cells into tiles and reconciles their boundaries."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from highground.functions.hexgrid import ADJACENT_OFFSETS

UNREACHED = 2**62

# Maps a tile's rows and their neighbour indices to the tile's value columns.
Kernel = Callable[[pa.Table, np.ndarray], list[pa.Array]]


def label_pieces(tile: pa.Table) -> pa.Table:
    """Add a ``region`` column with the smallest cell id in each cell's connected component within the tile."""
    tile = tile.sort_by("cell")
    cells = tile["cell"].to_numpy()
    neighbours = _neighbour_indices(cells)
    src, side = np.nonzero(neighbours < len(cells))
    return tile.append_column(
        "region",
        pa.array(cells[_label_components(len(cells), src, neighbours[src, side])]),
    )


def merge_pieces(seams: pa.Table) -> pa.Table:
    """Given pairs of adjacent pieces, map each piece to the smallest in its component, omitting self-mappings."""
    pieces, endpoints = np.unique(
        [seams["one"].to_numpy(), seams["other"].to_numpy()], return_inverse=True
    )
    merged = pieces[_label_components(len(pieces), *endpoints.reshape(2, -1))]
    return pa.table({"piece": pieces, "merged": merged}).filter(merged != pieces)


def run_tile_kernel(kernel: Kernel, tile: pa.Table, halo_values: pa.Table) -> pa.Table:
    """Run a kernel on a tile, seeded with halo values from other tiles, and return the ``reported`` rows."""
    tile = tile.sort_by("cell")
    halo_values = halo_values.take(
        pc.index_in(tile["cell"], halo_values["cell"])
    ).drop_columns(["tile", "cell"])
    names = tile.column_names + halo_values.column_names
    value_columns = kernel(
        pa.table(tile.columns + halo_values.columns, names),
        _neighbour_indices(tile["cell"].to_numpy()),
    )
    return pa.table(tile.columns + value_columns, names).filter(tile["reported"])


def fewest_moves(tile: pa.Table, neighbours: np.ndarray) -> list[pa.Array]:
    """Compute ``moves`` from the nearest cell with a ``start``, and that start as ``origin`` (smallest on ties)."""
    origin = pc.coalesce(tile["start"], tile["origin"])
    origins, origin_rank = np.unique(_numbers(origin, 0), return_inverse=True)
    moves = np.where(_not_null_mask(tile["start"]), 0, _numbers(tile["moves"], 0))
    # Pack (moves, origin) into a single integer sort key.
    labels = np.where(
        _not_null_mask(origin), moves * len(origins) + origin_rank, UNREACHED
    )
    labels = _propagate_labels(
        labels, neighbours, lambda label, dst: label + len(origins)
    )
    unreached = labels == UNREACHED
    moves, origin_rank = np.divmod(labels, len(origins))
    return [
        pa.array(moves.astype(np.int32), mask=unreached),
        pa.array(origins[origin_rank], mask=unreached),
    ]


def lowest_crest(tile: pa.Table, neighbours: np.ndarray) -> list[pa.Array]:
    """Compute ``crest``, the minimax ``cell_floor`` over all paths from a ``sea`` cell."""
    floors = _numbers(tile["cell_floor"], 0)
    labels = np.where(
        tile["sea"].to_numpy(), floors, _numbers(tile["crest"], UNREACHED)
    )
    labels = _propagate_labels(
        labels, neighbours, lambda label, dst: np.maximum(label, floors[dst])
    )
    return [pa.array(labels.astype(np.int32), mask=labels == UNREACHED)]


def fill_inward(tile: pa.Table, neighbours: np.ndarray) -> list[pa.Array]:
    """Compute ``layer`` and ``height`` where ``cell_floor`` is null, averaging the neighbours in earlier layers."""
    has_floor = _not_null_mask(tile["cell_floor"])
    layer = np.append(
        np.where(has_floor, 0, _numbers(tile["layer"], UNREACHED)), UNREACHED
    )
    height = np.append(
        np.where(
            has_floor,
            _numbers(tile["cell_floor"], 0),
            tile["height"].fill_null(0).to_numpy(),
        ),
        0,
    )
    voids = np.flatnonzero(layer[:-1] == UNREACHED)
    while (
        frontier_layer := layer[neighbours[voids]].min(initial=UNREACHED)
    ) < UNREACHED:
        in_frontier = layer[neighbours[voids]] == frontier_layer
        can_fill = in_frontier.any(axis=1)
        filled = voids[can_fill]
        in_frontier = in_frontier[can_fill]
        voids = voids[~can_fill]
        height[filled] = (height[neighbours[filled]] * in_frontier).sum(
            axis=1
        ) / in_frontier.sum(axis=1)
        layer[filled] = frontier_layer + 1
    unfilled = layer[:-1] == UNREACHED
    return [
        pa.array(layer[:-1].astype(np.int32), mask=unfilled),
        pa.array(height[:-1], mask=unfilled),
    ]


def _numbers(column: pa.ChunkedArray, fill_value: int) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(fill_value).to_numpy()


def _not_null_mask(column: pa.ChunkedArray) -> np.ndarray:
    return column.is_valid().to_numpy()


def _neighbour_indices(cells: np.ndarray) -> np.ndarray:
    """Return the indices of each cell's six neighbours in the sorted ``cells``, or ``len(cells)`` where missing."""
    neighbour_ids = cells[:, None] + np.array(ADJACENT_OFFSETS)
    indices = np.searchsorted(cells, neighbour_ids)
    return np.where(
        cells[np.minimum(indices, len(cells) - 1)] == neighbour_ids, indices, len(cells)
    )


def _propagate_labels(
    labels: np.ndarray, neighbours: np.ndarray, step_fn: Callable
) -> np.ndarray:
    """Relax each cell's neighbours with ``step_fn(label, neighbour)`` until no label decreases."""
    frontier = np.flatnonzero(labels < UNREACHED)
    while frontier.size:
        rows, sides = np.nonzero(neighbours[frontier] < len(labels))
        dst = neighbours[frontier[rows], sides]
        candidates = step_fn(labels[frontier[rows]], dst)
        improved = candidates < labels[dst]
        np.minimum.at(labels, dst[improved], candidates[improved])
        frontier = np.unique(dst[improved])
    return labels


def _label_components(n_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each vertex with the smallest vertex in its component, using root hooking and path compression."""
    root = np.arange(n_vertices)
    while (unmerged := root[src] != root[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root
