"""Tests for the spherical hexagonal grid: cell indexing, grid distances and evacuation plans."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from highground.functions.icosahedron import OMEGA, IcosahedralGrid
from highground.operators.sphere_grid import SphereGrid
from highground.plans.evacuation import plan_moves
from highground.queries.evacuation import (
    evacuation_plan,
    evacuation_plan_spherical_grid,
)
from highground.rules import PlanRules
from tests.compare import assert_same_rows
from tests.worlds import World, create_df, steps


def cell_to_unit_vector(lattice, face, q, r):
    """Return the unit vector pointing to a cell's centre."""
    planar_point = q + r * OMEGA
    vector = np.linalg.solve(
        lattice.projection(face), [planar_point.real, planar_point.imag, 1]
    )
    return vector / np.linalg.norm(vector)


def vector_to_lat_lon(vector):
    return math.degrees(math.asin(vector[2])), math.degrees(
        math.atan2(vector[1], vector[0])
    )


@pytest.mark.parametrize(
    ("resolution", "position", "centre"),
    [
        # Examples from the public H3 documentation.
        (5, (37.3615593, -122.0553238), (37.34579337536848, -121.97637597255124)),
        (7, (37.3615593, -122.0553238), (37.35171820183272, -122.05032565263946)),
        (
            9,
            (37.775938728915946, -122.41795063018799),
            (37.77670234943567, -122.41845932318311),
        ),
    ],
)
def test_cell_centres_match_h3_examples(spark, resolution, position, centre):
    grid = SphereGrid(resolution)
    cell = grid.as_sources(
        grid.with_cell(create_df(spark, "lat double, lon double", [position]))
    ).first()
    assert vector_to_lat_lon(
        cell_to_unit_vector(grid.fine, cell.face, cell.q, cell.r)
    ) == pytest.approx(centre, abs=1e-7)


def test_coarse_cells_cover_globe_with_near_equal_areas(spark):
    uniform_points_df = spark.range(400_000).selectExpr(
        "degrees(asin((id + 0.5) / 200000 - 1)) AS lat",
        "pmod(id * 137.50776405003785D, 360) - 180 AS lon",
    )
    grid = SphereGrid()
    counts_df = grid.with_coarse(uniform_points_df).groupBy("coarse").count()
    cells = grid.with_nearby(counts_df).collect()
    assert len(cells) == counts_df.count() == 842
    assert Counter(len(cell.nearby) for cell in cells) == {7: 830, 6: 12}
    hexagon_counts = [cell["count"] for cell in cells if len(cell.nearby) == 7]
    assert max(hexagon_counts) < 1.7 * min(hexagon_counts)


def test_neighbourhoods_are_symmetric_and_contain_nearest_cells():
    lattice = IcosahedralGrid(1)
    rings = lattice.neighbourhoods()
    cells = list(rings)
    unit_vectors = np.array([cell_to_unit_vector(lattice, *cell) for cell in cells])
    for cell, similarities in zip(cells, unit_vectors @ unit_vectors.T):
        assert {
            cells[i] for i in np.argsort(-similarities)[: len(rings[cell])]
        } == rings[cell]
        assert all(cell in rings[neighbour] for neighbour in rings[cell])


def test_face_local_grid_distance_matches_bfs(spark):
    grid, max_steps = SphereGrid(3), 30
    rings = grid.fine.neighbourhoods()
    sample_cells = random.Random(0).sample(sorted(rings), 300) + [
        cell for cell, ring in rings.items() if len(ring) == 6
    ]
    centres = [
        (n, *vector_to_lat_lon(cell_to_unit_vector(grid.fine, *cell)))
        for n, cell in enumerate(sample_cells)
    ]
    indexed_df = grid.with_cell(
        create_df(spark, "n bigint, lat double, lon double", centres)
    )
    assert [
        (row.face, row.q, row.r)
        for row in grid.as_sources(indexed_df).orderBy("n").collect()
    ] == sample_cells

    targets = grid.as_targets(indexed_df, max_steps).collect()
    for face, *origin in sample_cells[-60:]:
        distances, frontier = {}, {(face, *origin)}
        for depth in range(max_steps + 1):
            distances |= dict.fromkeys(frontier, depth)
            frontier = {
                neighbour for cell in frontier for neighbour in rings[cell]
            } - distances.keys()
        actual = sorted(
            (
                (steps(origin, (row.q, row.r)), row.n)
                for row in targets
                if row.face == face
            ),
            reverse=True,
        )
        expected = {
            n: distances[cell]
            for n, cell in enumerate(sample_cells)
            if cell in distances
        }
        assert {
            n: distance for distance, n in actual if distance <= max_steps
        } == expected


def test_spherical_plan_crosses_antimeridian(spark, tmp_path):
    world = World()
    world.place(1, (9440, 0), "East of the line", 0)
    world.city(2, (-9440, 0), "Across")
    world.city(3, (9300, 0), "Back west")
    world.harbour(4, (9400, 0))
    data_dir = world.write(tmp_path)
    assert_same_rows(
        evacuation_plan_spherical_grid(spark, data_dir),
        [("East of the line", 100, "Across")],
    )
    assert {row.destination for row in evacuation_plan(spark, data_dir).collect()} == {
        "Back west",
        "Waterworld",
    }


def test_global_plan_matches_bfs_reference(spark):
    grid = SphereGrid(3)
    rules = PlanRules(max_steps=30)
    rng = random.Random(4)
    rings = grid.fine.neighbourhoods()
    coarse_rings = grid.coarse.neighbourhoods()
    coarse_cells = list(coarse_rings)
    coarse_centres = np.array(
        [cell_to_unit_vector(grid.coarse, *cell) for cell in coarse_cells]
    )

    sites = []
    for cell in rng.sample(sorted(rings), 1500):
        angles = np.arccos(
            np.clip(coarse_centres @ cell_to_unit_vector(grid.fine, *cell), -1, 1)
        )
        # Keep only sites well inside a coarse cell, where the nearest centre identifies the containing cell.
        if np.sort(angles)[0] < 0.7 * np.sort(angles)[1]:
            kind = rng.choices(["village", "city", "harbour"], [4, 1, 4])[0]
            sites.append((len(sites), kind, cell, coarse_cells[angles.argmin()]))

    expected, num_cross_face_moves = [], 0
    for place, _, cell, coarse in (site for site in sites if site[1] == "village"):
        distances, frontier = {}, {cell}
        for depth in range(rules.max_steps + 1):
            distances |= dict.fromkeys(frontier, depth)
            frontier = {
                neighbour
                for current in frontier
                for neighbour in rings[current]
                if neighbour not in distances
            }
        reachable = [
            (kind, dst_coarse not in coarse_rings[coarse], distances[dst], n)
            for n, kind, dst, dst_coarse in sites
            if dst in distances
        ]
        if cities := [site[1:] for site in reachable if site[0] == "city"]:
            _, city_distance, city = min(cities)
            uses_harbour = (
                min(
                    (site[2] for site in reachable if site[:2] == ("harbour", False)),
                    default=-1,
                )
                <= city_distance
            )
            expected += (
                [(place, city, 75), (place, None, 25)]
                if uses_harbour
                else [(place, city, 100)]
            )
            num_cross_face_moves += sites[city][2][0] != cell[0]

    node_rows = [
        (n, kind, *vector_to_lat_lon(cell_to_unit_vector(grid.fine, *cell)))
        for n, kind, cell, _ in sites
    ]
    nodes_df = create_df(
        spark, "id bigint, kind string, lat double, lon double", node_rows
    )
    tags_expr = "IF(kind = 'harbour', map('harbour', 'yes'), map('name', string(id), 'place', kind, 'population', '100'))"
    elements_df = nodes_df.selectExpr(
        "id", "'node' AS type", "lat", "lon", f"{tags_expr} AS tags"
    )
    points_df = nodes_df.selectExpr(
        "lat", "lon", "IF(kind = 'city', 50, 0) AS elevation"
    )
    assert num_cross_face_moves > 30
    plan_df = plan_moves(elements_df, points_df, 10, rules, grid)
    assert_same_rows(plan_df.select("place_id", "city_id", "num_evacuees"), expected)
