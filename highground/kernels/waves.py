"""Simulate admission waves within one tile. See :mod:`highground.operators.capacity` for the matching rules."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa

from highground.kernels.matching import (
    CELL_BATCH_SIZE,
    compute_admissions,
    has_destination_in_range,
    find_pairs_in_range,
    concat_ranges,
)

NO_CITY = -1


class CellQueues:
    """Per-cell queues of parties (places or cities), ordered by id, with people indexed consecutively across queues.

    A cell's parties are always processed in that order. Its state is therefore just the index of
    its ``next`` person, and a wave touches only the parties at the front of each queue.
    """

    def __init__(self, parties: pa.Table) -> None:
        parties = parties.sort_by([("cell", "ascending"), ("node_id", "ascending")])
        self.ids, cells, self.people = (
            parties[name].to_numpy() for name in ("node_id", "cell", "people")
        )
        self.cells, first_party, self.queue_of = np.unique(
            cells, return_index=True, return_inverse=True
        )
        self.ends = np.cumsum(self.people)
        self.next = (self.ends - self.people)[first_party]
        self.stop = np.append(self.next[1:], self.ends[-1:])
        self.home, self.exposed = (
            parties[name].to_numpy()[first_party] for name in ("home", "exposed")
        )
        # Flags cells whose local state may differ from the global result because of parties outside the tile.
        self.unsure = np.zeros(len(self.cells), bool)

    @property
    def active(self) -> np.ndarray:
        """Mask of the cells that still have people waiting (places) or spare capacity (cities)."""
        return self.next < self.stop

    def party_at(self, person: np.ndarray) -> np.ndarray:
        """Return the party index for each person index."""
        return np.searchsorted(self.ends, person, side="right")

    def remaining(self, party: np.ndarray) -> np.ndarray:
        """Return the number of people still queued in each party."""
        return np.clip(
            self.ends[party] - self.next[self.queue_of[party]], 0, self.people[party]
        )

    def advance(self, party: np.ndarray, n_people: np.ndarray) -> None:
        """Advance each party's queue by ``n_people``."""
        np.add.at(self.next, self.queue_of[party], n_people)


def admit_in_waves(parties: pa.Table, reach: int) -> pa.Table:
    """Run waves until no applicants remain, or until parties beyond the ``exposed`` ones could affect a ``home`` place.

    Returns:
        For home places, the ``evacuees`` from each ``place_id`` admitted by each ``city_id`` in each ``wave``.
        The city is null for unmatched evacuees. If the tile stopped early, an extra row holds its ``sure_waves``.
    """
    is_city = parties["is_city"].to_numpy()
    places = CellQueues(parties.filter(~is_city))
    cities = CellQueues(parties.filter(is_city))
    city_finder = _NearestCityFinder(cities, reach)
    origin = np.arange(len(places.cells))
    city, distance = city_finder.nearest_open(places.cells)

    outcomes = [np.zeros((4, 0), np.int64)]
    sure_waves = []
    for wave in count(1):
        has_city = city != NO_CITY
        stranded = origin[~has_city]
        origin = origin[has_city]
        city = city[has_city]
        distance = distance[has_city]
        _propagate_uncertainty(places, cities, origin, city, reach)
        if (places.unsure & places.home).any():
            sure_waves.append(wave - 1)
            break
        assignments = np.hstack(
            [
                _drain_stranded_cells(places, stranded),
                _run_wave(places, cities, origin, city, distance),
            ]
        )
        outcomes.append(np.vstack([assignments, np.full(assignments.shape[1], wave)]))
        if not (places.active & places.home).any():
            break
        is_waiting = places.active[origin]
        origin = origin[is_waiting]
        city = city[is_waiting]
        distance = distance[is_waiting]
        # Full cities never reopen, so a choice stays valid while its city has capacity.
        is_full = cities.remaining(city) == 0
        city[is_full], distance[is_full] = city_finder.nearest_open(
            places.cells[origin[is_full]]
        )

    place, city, evacuees, wave = np.hstack(outcomes)
    city_ids = pa.array(cities.ids).take(pa.array(city, mask=city == NO_CITY))
    rows = pa.table(
        {
            "place_id": places.ids[place],
            "city_id": city_ids,
            "evacuees": evacuees,
            "wave": wave,
        }
    )
    wave_limit = pa.table({"sure_waves": pa.array(sure_waves, pa.int64())})
    return pa.concat_tables(
        [rows.filter(places.home[places.queue_of[place]]), wave_limit],
        promote_options="default",
    )


class _NearestCityFinder:
    def __init__(self, cities: CellQueues, reach: int) -> None:
        self.cities, self.reach = cities, reach
        self.by_id = np.argsort(cities.ids)
        self.id_rank = np.argsort(self.by_id)

    def nearest_open(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's nearest city with spare capacity, or ``NO_CITY``, and the distance to it."""
        cities, is_open = self.cities, self.cities.active
        open_cells = cities.cells[is_open]
        front_rank = self.id_rank[cities.party_at(cities.next[is_open])]
        city = np.full(len(cells), NO_CITY)
        distance = np.zeros(len(cells), np.int64)
        for start in range(0, len(cells), CELL_BATCH_SIZE):
            pairs = find_pairs_in_range(
                cells[start : start + CELL_BATCH_SIZE], open_cells, self.reach
            )
            group_starts = np.flatnonzero(np.diff(pairs.origin, prepend=-1))
            # Pack (distance, city id rank) into a single integer sort key.
            sort_key = pairs.distance * len(self.by_id) + front_rank[pairs.destination]
            matched = start + pairs.origin[group_starts]
            distance[matched], rank = np.divmod(
                np.minimum.reduceat(sort_key, group_starts), len(self.by_id)
            )
            city[matched] = self.by_id[rank]
        return city, distance


def _propagate_uncertainty(
    places: CellQueues,
    cities: CellQueues,
    origin: np.ndarray,
    city: np.ndarray,
    reach: int,
) -> None:
    """Flag the cells whose local state may differ from the global result after the next wave."""
    # A place in range of an uncertain city may choose differently, which in turn may change a city's applicants.
    for queues, other_queues in ((places, cities), (cities, places)):
        certain = np.flatnonzero(queues.active & ~queues.unsure)
        queues.unsure[certain] = queues.exposed[certain] | has_destination_in_range(
            queues.cells[certain], other_queues.cells[other_queues.unsure], reach
        )
    places.unsure[origin] |= cities.unsure[cities.queue_of[city]]


def _drain_stranded_cells(places: CellQueues, stranded: np.ndarray) -> np.ndarray:
    """Drain the queues of cells with no open city in range; return stacked places, ``NO_CITY`` and unmatched counts."""
    front = places.party_at(places.next[stranded])
    place = concat_ranges(front, places.party_at(places.stop[stranded] - 1) - front + 1)
    unmatched = places.remaining(place)
    places.advance(place, unmatched)
    return np.stack([place, np.full(len(place), NO_CITY), unmatched])


def _run_wave(
    places: CellQueues,
    cities: CellQueues,
    origin: np.ndarray,
    city: np.ndarray,
    distance: np.ndarray,
) -> np.ndarray:
    """Process each ``origin`` cell's applications to its ``city``; return stacked places, cities and admitted counts."""
    last_candidate = (
        np.minimum(places.next[origin] + cities.remaining(city), places.stop[origin])
        - 1
    )
    front = places.party_at(places.next[origin])
    n_applicants = places.party_at(last_candidate) - front + 1
    place = concat_ranges(front, n_applicants)
    city = np.repeat(city, n_applicants)
    distance = np.repeat(distance, n_applicants)

    order = np.lexsort((places.ids[place], distance, city))
    place, city = place[order], city[order]
    admitted = compute_admissions(city, places.remaining(place), cities.remaining(city))
    places.advance(place, admitted)
    cities.advance(city, admitted)
    return np.stack([place, city, admitted])[:, admitted > 0]
