"""Identify flooded nodes by comparing the minimum elevation of each node's cell (its floor) with the sea level rise."""

from __future__ import annotations

from pyspark.sql import DataFrame

from highground.functions.rise import Rise, is_dry, is_wet
from highground.functions.sql import named_exprs
from highground.operators import elements as map_elements
from highground.operators.cell_sets import build_cell_set, filter_by_cell_set
from highground.operators.grids import FLAT_GRID, HAS_COORDINATES, Grid
from highground.operators.staging import (
    FIELD_BYTES,
    prepare_lookup,
    stage,
    stage_and_measure,
)
from highground.rules import STANDARD_RULES, PlanRules

CELL_FLOOR_EXPR = "min(elevation)"


def is_flooded(rise: Rise) -> str:
    """Return a SQL predicate for flooded places."""
    return f"(kind != 'harbour' AND {is_wet(rise)})"


def is_safe_city(rise: Rise) -> str:
    """Return a SQL predicate for cities above the water. A city with a null floor is neither safe nor flooded."""
    return f"(kind = 'city' AND {is_dry(rise)})"


def assign_points_to_cells(points: DataFrame, grid: Grid = FLAT_GRID) -> DataFrame:
    """Drop points without coordinates and add ``cell`` to the rest."""
    return grid.with_cell(points.filter(HAS_COORDINATES))


def cell_floors(points: DataFrame, /, **extra_aggregates: str) -> DataFrame:
    """Group points by cell and compute ``cell_floor`` and any extra aggregates."""
    return (
        assign_points_to_cells(points)
        .groupBy("cell")
        .agg(*named_exprs(cell_floor=CELL_FLOOR_EXPR, **extra_aggregates))
    )


def wet_cells(points: DataFrame, rise: int) -> DataFrame:
    """Return the flooded cells as a :func:`build_cell_set` bitmap. One low point floods a cell, so higher ones are skipped."""
    return build_cell_set(
        assign_points_to_cells(points.filter(is_wet(rise, "elevation")))
    )


def with_cell_aggregates(
    nodes: DataFrame, points: DataFrame, grid: Grid = FLAT_GRID, **aggregates: str
) -> DataFrame:
    """Add each node's ``cell`` and the aggregates of that cell's points, which are null if it has no points.

    Points are the largest input, and most are in cells with no nodes. Those are filtered out during the
    scan using a bitmap of the nodes' cells. The rest are partially aggregated before the shuffle and never
    joined to nodes individually. The aggregates must be numeric.
    """
    nodes, metrics = stage_and_measure(grid.with_cell(nodes), rows="count(*)")
    node_cells = build_cell_set(nodes, at_most=metrics["rows"])
    cells = (
        filter_by_cell_set(assign_points_to_cells(points, grid), node_cells)
        .groupBy("cell")
        .agg(*named_exprs(**aggregates))
    )
    max_lookup_bytes = metrics["rows"] * FIELD_BYTES * len(cells.columns)
    return nodes.join(prepare_lookup(cells, at_most=max_lookup_bytes), "cell", "left")


def with_cell_floors(
    nodes: DataFrame, points: DataFrame, grid: Grid = FLAT_GRID
) -> DataFrame:
    """Add ``cell`` and ``cell_floor`` to each node."""
    return with_cell_aggregates(nodes, points, grid, cell_floor=CELL_FLOOR_EXPR)


def get_places_with_floors(
    elements: DataFrame, points: DataFrame, rules: PlanRules = STANDARD_RULES
) -> DataFrame:
    """Return every place with its floor: ``node_id, lat, lon, name, kind, people, cell, cell_floor``."""
    return with_cell_floors(map_elements.places(elements, rules), points)


def stage_plan_sites(
    elements: DataFrame,
    points: DataFrame,
    rise: int,
    rules: PlanRules = STANDARD_RULES,
    grid: Grid = FLAT_GRID,
) -> DataFrame:
    """Stage the data needed to plan for this rise or any lower one, so that neither input is scanned again.

    Returns one row per harbour, city and other place not known to stay dry, with the columns of
    :func:`get_places_with_floors` plus ``population`` and ``coarse``. Other operators call this table ``sites``.
    """
    site_condition = f"kind IN ('harbour', 'city') OR {is_dry(rise)} IS NOT TRUE"
    nodes = with_cell_floors(
        map_elements.extract_places_and_harbours(elements, rules), points, grid
    )
    return stage(grid.with_coarse(nodes.filter(site_condition)))
