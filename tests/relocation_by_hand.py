"""Slow but exact reference implementations of the relocation algorithms.

Places, cities and sites are dicts of ``id: (cell, population)``.
"""

import math
from collections import Counter, defaultdict

from tests.worlds import steps


def find_candidate_pairs(places, cities, max_distance=25):
    distances = {
        (place, city): steps(places[place][0], cities[city][0])
        for place in places
        for city in cities
    }
    return {
        pair: distance
        for pair, distance in distances.items()
        if distance <= max_distance
    }


def compute_expected_admissions(places, cities):
    remaining = {
        node: population for node, (_, population) in (places | cities).items()
    }
    edges = sorted(
        (distance, city, place)
        for (place, city), distance in find_candidate_pairs(places, cities).items()
    )
    while proposals := {
        place: (distance, place, city)
        for distance, city, place in edges[::-1]
        if remaining[place] and remaining[city]
    }:
        for _, place, city in sorted(proposals.values()):
            if admitted := min(remaining[place], remaining[city]):
                remaining[place] -= admitted
                remaining[city] -= admitted
                yield place, city, admitted
    yield from ((place, None, remaining[place]) for place in places if remaining[place])


def solve_min_cost_flow(places, cities):
    """Return the maximum flow (people moved) and its minimum cost (total distance), using successive shortest paths."""
    residual, cost = Counter(), {}
    edges = [
        (*pair, math.inf, distance)
        for pair, distance in find_candidate_pairs(places, cities).items()
    ]
    edges += [
        ("source", place, population, 0) for place, (_, population) in places.items()
    ]
    edges += [(city, "sink", population, 0) for city, (_, population) in cities.items()]
    for tail, head, capacity, distance in edges:
        residual[tail, head], cost[tail, head], cost[head, tail] = (
            capacity,
            distance,
            -distance,
        )
    total_flow = total_cost = 0
    while True:
        path_cost = defaultdict(lambda: math.inf, source=0)
        predecessor = {}
        changed = True
        while changed:
            changed = False
            for (tail, head), distance in cost.items():
                if (
                    residual[tail, head]
                    and path_cost[tail] + distance < path_cost[head]
                ):
                    path_cost[head], predecessor[head], changed = (
                        path_cost[tail] + distance,
                        tail,
                        True,
                    )
        if "sink" not in predecessor:
            return total_flow, total_cost
        path = [(predecessor["sink"], "sink")]
        while path[-1][0] != "source":
            path.append((predecessor[path[-1][0]], path[-1][0]))
        path_flow = min(residual[edge] for edge in path)
        for tail, head in path:
            residual[tail, head] -= path_flow
            residual[head, tail] += path_flow
        total_flow = total_flow + path_flow
        total_cost = total_cost + path_flow * path_cost["sink"]


def select_sites_greedily(places, sites, max_sites):
    coverage = defaultdict(set)
    for place, site in find_candidate_pairs(places, sites, 10):
        coverage[site].add(place)
    uncovered = set(places)
    for rank in range(1, max_sites + 1):
        neg_gain, site = min(
            (-sum(places[place][1] for place in coverage[site] & uncovered), site)
            for site in sites
        )
        if not neg_gain:
            return
        yield rank, site, len(coverage[site] & uncovered), -neg_gain
        uncovered -= coverage[site]
