"""Test tiled connected-component labelling and propagation, using small tiles so paths cross many tile boundaries."""

import random
from pathlib import Path

import pytest

from highground.kernels.tiles import fewest_moves
from highground.operators import connectivity, elements
from highground.operators.regions import label_connected_regions
from highground.operators.spreading import spread
from highground.queries import connectivity_sql
from highground.queries.connectivity import elevation_void_fill
from highground.queries.elevation_sql import CELL_LOWEST_ELEVATION
from highground.sources.readers import InputTables
from highground.sources.workspace import get_shared_folder
from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_rows, run_sql
from tests.plans import measured_work
from tests.worlds import World, create_df, key, neighbours


@pytest.fixture(scope="module")
def maze(spark, tmp_path_factory):
    """Build terrain with a large elevation void, where about half the cells connect so that paths are indirect."""
    rng, world = random.Random(5), World()
    for q in range(-14, 14):
        for r in range(-14, 14):
            if rng.random() < 0.05:
                continue
            is_void = (q > -3 and r > 2) or rng.random() < 0.04
            elevation = rng.choice((None, -9999)) if is_void else rng.randint(-5, 22)
            world.point(
                (q, r),
                elevation,
                (
                    "sea"
                    if q == -14
                    else rng.choices(["land", "lake", None], [7, 2, 1])[0]
                ),
            )
            if rng.random() < 0.3:
                world.place(
                    rng.randrange(10**12),
                    (q, r),
                    "Any",
                    None,
                    "city" if rng.random() < 0.07 else "town",
                )
    world.point((40, 40), None)
    return InputTables(spark, world.write(tmp_path_factory.mktemp("maze")))


@pytest.mark.parametrize(
    ("operator", "arguments", "sql"),
    [
        (connectivity.low_zones, [10], connectivity_sql.FLOOD_ZONES),
        (connectivity.marooned_places, [10], connectivity_sql.CUT_OFF_PLACES),
        (connectivity.sea_reach, [10], connectivity_sql.SEA_CONNECTED_FLOODING),
        (connectivity.onset_rises, [], connectivity_sql.FLOOD_ONSET_RISE),
        (connectivity.overland_routes, [10], connectivity_sql.OVERLAND_ROUTE_TO_SAFETY),
    ],
    ids=["zones", "islands", "sea", "onset", "routes"],
)
def test_tiled_operators_match_cell_by_cell_reference_sql(
    maze, operator, arguments, sql
):
    assert_matches_sql(
        operator(elements.places(maze.elements), maze.points, *arguments, tile_side=8),
        sql,
        maze.folder,
    )


def compute_expected_fill(data_dir):
    min_elevations = {
        (q, r): elevation
        for q, r, elevation in to_sorted_rows(run_sql(CELL_LOWEST_ELEVATION, data_dir))
    }
    elevations = {
        cell: elevation
        for cell, elevation in min_elevations.items()
        if elevation not in (None, -9999)
    }
    voids, layer = min_elevations.keys() - elevations.keys(), 1
    while frontier := {
        cell: known_neighbours
        for cell in voids
        if (known_neighbours := elevations.keys() & neighbours(cell))
    }:
        for cell, known_neighbours in frontier.items():
            elevations[cell] = sum(
                elevations[neighbour] for neighbour in known_neighbours
            ) / len(known_neighbours)
            yield *cell, elevations[cell], layer
        voids, layer = voids - frontier.keys(), layer + 1
    yield from ((*cell, None, None) for cell in voids)


def test_fills_large_void_across_tiles(maze):
    expected = list(compute_expected_fill(maze.folder))
    assert (
        max(layer or 0 for *_, layer in expected) > 8
        and (40, 40, None, None) in expected
    )
    assert_same_rows(
        connectivity.fill_elevation_voids(maze.points, tile_side=4), expected
    )


def test_void_fill_handles_edge_case_points(spark, odd_dir):
    assert_same_rows(
        elevation_void_fill(spark, odd_dir), compute_expected_fill(odd_dir)
    )


def test_globe_spanning_region_gets_single_label(spark):
    upper_row = [(q, 1) for q in range(-9000, 9000)]
    lower_row = [(q, -1) for q in range(-8000, 9000)]
    u_shaped_region = [*upper_row, (8999, 0), *lower_row]
    isolated_region = [(q, 5) for q in range(-300, 300)]
    cells_df = create_df(
        spark,
        "cell bigint",
        [(key(cell),) for cell in u_shaped_region + isolated_region],
    )
    region_sizes_df = label_connected_regions(cells_df).groupBy("region").count()
    assert_same_rows(
        region_sizes_df,
        [
            (key((-9000, 1)), len(u_shaped_region)),
            (key((-300, 5)), len(isolated_region)),
        ],
    )


def test_spread_skips_converged_tiles_and_removes_intermediate_tables(spark, tmp_path):
    def list_table_dirs():
        return set(Path(get_shared_folder(spark)).glob("*/*"))

    path_cells = [(key((q, 3)), q == 47, 1 if q == 0 else None) for q in range(48)]
    converged_cells = [
        (key((q, r)), False, 2) for q in range(100, 180) for r in range(80)
    ]
    cells_df = create_df(
        spark, "cell bigint, wanted boolean, start bigint", path_cells + converged_cells
    )
    dirs_before = list_table_dirs()
    with measured_work(spark, tmp_path / "log") as metrics:
        result_df = spread(
            cells_df, fewest_moves, {"moves": "int", "origin": "bigint"}, tile_side=8
        )
    assert_same_rows(result_df.select("moves", "origin"), [(47, 1)])
    assert (
        metrics.rows_shuffled < 3 * len(converged_cells)
        and len(list_table_dirs() - dirs_before) == 1
    )
