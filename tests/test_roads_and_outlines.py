"""Check routing and traffic against per-city Dijkstra, and outlines against ray casting in a different direction."""

import heapq
import math
import random
from collections import Counter, defaultdict

import pytest

from highground.operators.outlines import (
    NODE_SLOTS,
    EDGES_PER_CHUNK,
    compute_outline_flooding,
)
from highground.operators.routing import (
    NetworkPartitioning,
    evacuation_traffic,
    routes_to_safety,
)
from highground.operators.staging import BROADCAST_LIMIT_KEY
from highground.queries.exposure import flooded_outlines
from highground.queries.exposure_sql import FLOODED_OUTLINES
from highground.queries.roads import road_evacuation_traffic, road_route_to_safety
from highground.queries.terms_sql import BASE_CTES, great_circle_km_sql, steps
from highground.sources.readers import InputTables
from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_rows, run_sql
from tests.plans import count_join_output_rows, measured_work
from tests.worlds import World

ROAD = {"highway": "track"}
ISLAND = {"place": "island"}
ROAD_NETWORK_SQL = f"""{BASE_CTES},
stops AS (
    SELECT way_id, stop, id, lat, lon, q, r
    FROM (SELECT DISTINCT id AS way_id, unnest(nds).ref AS id, generate_subscripts(nds, 1) AS stop
          FROM map_elements WHERE type = 'way' AND tags['highway'] IS NOT NULL)
    JOIN nodes USING (id) LEFT JOIN floors USING (q, r) WHERE coalesce(cell_floor > 10, true)),
dry AS (
    SELECT a.id, a.q, a.r, b.id AS next_id, greatest(round(1000 * {great_circle_km_sql("a", "b")}), 1)::BIGINT AS metres
    FROM stops a JOIN stops b ON a.way_id = b.way_id AND abs(a.stop - b.stop) = 1)"""


def compute_expected_routes_and_traffic(data_dir):
    """Return the expected route rows and traffic rows, computed by running Dijkstra from each safe city."""
    adjacency = defaultdict(dict)
    for src, dst, metres in to_sorted_rows(
        run_sql(f"{ROAD_NETWORK_SQL} SELECT id, next_id, metres FROM dry", data_dir)
    ):
        adjacency[src][dst] = metres
    nearest_node_join = f"""p LEFT JOIN dry d ON {steps("p", "d")} <= 25
        QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY {steps("p", "d")}, d.id) = 1"""
    places, cities = (
        to_sorted_rows(
            run_sql(
                f"{ROAD_NETWORK_SQL} SELECT p.id, people, d.id FROM {table} {nearest_node_join}",
                data_dir,
            )
        )
        for table in ("flooded", "safe")
    )

    def compute_shortest_distances(start):
        distances, heap = {}, [(0, start)]
        while heap:
            metres, node = heapq.heappop(heap)
            if node not in distances:
                distances[node] = metres
                for neighbour, length in adjacency[node].items():
                    heapq.heappush(heap, (metres + length, neighbour))
        return distances

    dist_by_city = {
        city: compute_shortest_distances(node)
        for city, _, node in cities
        if node is not None
    }
    routes = []
    route_counts = Counter()
    evacuees = Counter()
    for place, people, node in places:
        metres, city = min(
            ((dist[node], city) for city, dist in dist_by_city.items() if node in dist),
            default=(None, None),
        )
        routes.append((place, node, city, metres))
        while metres and (people or 0) > 0:
            next_node = min(
                dst
                for dst, length in adjacency[node].items()
                if dist_by_city[city][dst] + length == metres
            )
            route_counts[node, next_node] += 1
            evacuees[node, next_node] += people
            node, metres = next_node, dist_by_city[city][next_node]
    return routes, [
        (*edge, route_counts[edge], evacuees[edge]) for edge in route_counts
    ]


def test_flooded_road_forces_shared_detour(spark, tmp_path):
    # Along the equator, one grid step is 2119 m.
    world = World()
    for node in range(8):
        world.element(node, (node, 0), {})
    world.point((5, 0), 10)
    world.element(1, None, ROAD, "way", [0, 1, 2, 3, 4, 5, 6, 7])
    world.element(2, None, ROAD, "way", [4, 404, 7])
    world.city(10, (0, 1), "West")
    world.city(11, (6, 1), "Cut off")
    world.place(20, (4, 1), "Near the gap", 0, population="30")
    world.place(21, (1, 1), "On the way", 0, population="5")
    world.place(22, (0, 26), "Roadless", 0)
    world.place(23, (0, 25), "Next door", 0)
    data_dir = world.write(tmp_path)
    routes = [
        (20, 4, 10, 4 * 2119),
        (21, 1, 10, 2119),
        (22, None, None, None),
        (23, 0, 10, 0),
    ]
    assert_same_rows(road_route_to_safety(spark, data_dir), routes)
    traffic = [(4, 3, 1, 30), (3, 2, 1, 30), (2, 1, 1, 30), (1, 0, 2, 35)]
    assert_same_rows(road_evacuation_traffic(spark, data_dir), traffic)


@pytest.mark.usefixtures("without_broadcasts")
def test_routing_with_small_partitions_and_ties_matches_reference(spark, tmp_path):
    rng, world = random.Random(6), World()
    ids = iter(rng.sample(range(10**6), 2000))
    nodes_by_cell = {
        (q, r): [next(ids), next(ids)] for q in range(-5, 5) for r in range(-2, 2)
    }
    for (q, r), cell_nodes in nodes_by_cell.items():
        for node in cell_nodes * 2:
            world.element(node, (3 * q, 3 * r), {})
        for next_cell in ((q + 1, r), (q, r + 1), (q + 1, r), (q, r)):
            if next_cell in nodes_by_cell and rng.random() < 0.9:
                world.element(
                    next(ids),
                    None,
                    ROAD,
                    "way",
                    [*rng.choices(cell_nodes, k=2), *nodes_by_cell[next_cell]],
                )
        world.place(
            next(ids),
            (3 * q + 1, 3 * r),
            "Low",
            0,
            population=rng.choice(["7", "2147483647", "0", "?"]),
        )
        if rng.random() < 0.1:
            world.point((3 * q, 3 * r), 0)
    for q in (-14, -14, 13):
        world.city(next(ids), (q, 1), "High")
    tables = InputTables(spark, world.write(tmp_path))
    for operator, expected in zip(
        (routes_to_safety, evacuation_traffic),
        compute_expected_routes_and_traffic(tables.folder),
    ):
        assert len(expected) > 25
        assert_same_rows(
            operator(
                tables.elements,
                tables.points,
                10,
                NetworkPartitioning(tile_side=20, segments=90),
            ),
            expected,
        )


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_routes_and_traffic_match_reference_on_full_datasets(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    routes, traffic = compute_expected_routes_and_traffic(data_dir)
    assert_same_rows(road_route_to_safety(spark, data_dir), routes)
    assert_same_rows(road_evacuation_traffic(spark, data_dir), traffic)


def test_flooded_outlines_handles_simple_self_intersecting_and_degenerate_rings(
    spark, tmp_path
):
    world = World()
    for node, vertex in enumerate([(0, 0), (10, 0), (10, 10), (0, 10), None]):
        world.element(node, vertex, {})
    rings = [
        [0, 1, 2, 3, 0],
        [0, 2, 1, 3, 0],
        [0, 1, 2, 3] * 2 + [0],
        [4, 0, 1, 404, 2, 4],
        [4, 404, 405, 4],
    ]
    for way, refs in enumerate(
        [*rings, [0, 1, 2, 3], [0, 1, 0], [None, 0, 1, 2, None]]
    ):
        world.element(way, None, ISLAND, "way", refs)
    for position, elevation in (
        ((1, 5), 10),
        ((1, 5), 10),
        ((5, 1), 11),
        ((11, 5), 0),
        ((2, 5), -9999),
        ((2, 5), None),
    ):
        world.point(position, elevation)
    world.point((2, 5), 0, "lake")
    expected = [
        (0, 3, 2, 10),
        (1, 2, 2, 10),
        (2, 0, 0, None),
        (3, 1, 0, 11),
        (4, 0, 0, None),
    ]
    assert_same_rows(flooded_outlines(spark, world.write(tmp_path)), expected)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("pack_edges", [EDGES_PER_CHUNK, 3])
def test_self_intersecting_outlines_match_sql_across_sizes(spark, tmp_path, pack_edges):
    rng, world = random.Random(7), World()
    for way, size in enumerate([0.01, 0.5, 3, 3, 40, 700, 5000]):
        nodes = range(100 * way, 100 * way + 30)
        for node in [*nodes, *nodes[:5]]:
            node_rng = random.Random(node)
            world.element(
                node, (node_rng.uniform(-size, size), node_rng.uniform(-size, size)), {}
            )
        world.element(way, None, ISLAND, "way", [*nodes, nodes[0]])
        for _ in range(100):
            position = rng.uniform(-size, size), rng.uniform(-size, size)
            for _ in range(2):
                world.point(position, rng.randint(0, 20))
    tables = InputTables(spark, world.write(tmp_path))
    actual_df = compute_outline_flooding(tables.elements, tables.points, 10, pack_edges)
    assert_matches_sql(actual_df, FLOODED_OUTLINES, tables.folder)


def test_point_edge_join_fanout_is_bounded_for_detailed_outline(spark, tmp_path):
    rng = random.Random(8)
    world = World()
    num_vertices = 2000
    num_points = 3000
    for node in range(num_vertices):
        angle = 2 * math.pi * node / num_vertices
        radius = 80 + 15 * math.sin(9 * angle)
        # Rounding to whole grid rows makes many of the edges horizontal.
        world.element(
            node, (radius * math.cos(angle), round(radius * math.sin(angle))), {}
        )
    world.element(1, None, ISLAND, "way", [*range(num_vertices), 0])
    for _ in range(num_points):
        world.point(
            (rng.uniform(-100, 100), rng.uniform(-100, 100)), rng.randint(0, 20)
        )
    tables = InputTables(spark, world.write(tmp_path))
    actual_df = compute_outline_flooding(
        tables.elements, tables.points, 10, pack_edges=1
    )
    assert_matches_sql(actual_df, FLOODED_OUTLINES, tables.folder)
    assert count_join_output_rows(actual_df) < 3 * num_points


def test_unreferenced_nodes_are_filtered_before_shuffle_for_any_id_range(
    spark, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    world, num_unreferenced = World(), 3000
    vertices = {-(2**63): (0, 0), -1: (10, 0), 0: (10, 10), 2**63 - 1: (0, 10), 7: None}
    for _ in range(2):
        for node, vertex in vertices.items():
            world.element(node, vertex, {})
        world.element(1, None, ISLAND, "way", [*vertices, None, 8, -(2**63)])
    for node in (
        NODE_SLOTS,
        NODE_SLOTS + 7,
        NODE_SLOTS + 8,
        *range(100, 100 + num_unreferenced),
    ):
        world.element(node, (-50, 5), {})
    for position, elevation in (((1, 5), 3), ((5, 5), 30), ((-5, 5), 0)):
        world.point(position, elevation)
    data_dir = world.write(tmp_path)
    with measured_work(spark, tmp_path / "log") as metrics:
        assert_same_rows(flooded_outlines(spark, data_dir), [(1, 2, 1, 3)])
    assert metrics.rows_shuffled < num_unreferenced / 10


@pytest.mark.parametrize("radius", [21, 42])
def test_point_edge_join_fanout_stays_bounded_when_radius_doubles(
    spark, tmp_path, radius
):
    rng = random.Random(9)
    world = World()
    num_vertices = 200
    num_points = 1000
    for node in range(num_vertices):
        angle = 2 * math.pi * node / num_vertices
        world.element(node, (radius * math.cos(angle), radius * math.sin(angle)), {})
    world.element(1, None, ISLAND, "way", [*range(num_vertices), 0])
    for _ in range(num_points):
        world.point((rng.uniform(-radius, radius), rng.uniform(-radius, radius)), 5)
    tables = InputTables(spark, world.write(tmp_path))
    assert (
        count_join_output_rows(
            compute_outline_flooding(tables.elements, tables.points, 10, pack_edges=1)
        )
        < 2.5 * num_points
    )


def test_points_are_shuffled_only_for_grid_levels_with_nearby_tiles(
    spark, settings, tmp_path
):
    # The limit is too small to broadcast the tiles, but large enough for the prefilter on their locations.
    settings(
        {BROADCAST_LIMIT_KEY: "10000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    rng = random.Random(10)
    world = World()
    num_points = 500
    islands = [
        (6720, 5450, 0.5),
        (-6710, -5450, 3),
        (0, 0, 20),
        (3000, -2000, 90),
        (-4000, 2000, 500),
    ]
    for way, (q, r, size) in enumerate(islands):
        nodes = range(4 * way, 4 * way + 4)
        for node, (east, north) in zip(nodes, [(-1, -1), (1, -1), (1, 1), (-1, 1)]):
            world.element(node, (q + east * size, r + north * size), {})
        world.element(way, None, ISLAND, "way", [*nodes, nodes[0]])
        for _ in range(num_points):
            world.point(
                (q + rng.uniform(-size, size), r + rng.uniform(-size, size)), way
            )
    for invalid_position in (None, (0, 1e9), (1e300, 0)):
        world.point(invalid_position, -5)
    data_dir = world.write(tmp_path)
    with measured_work(spark, tmp_path / "log") as metrics:
        assert_same_rows(
            flooded_outlines(spark, data_dir),
            [(way, num_points, num_points, way) for way in range(len(islands))],
        )
    assert metrics.rows_shuffled < 2 * num_points * len(islands)
