"""Per-tile bidding step of the auction algorithm in :mod:`highground.operators.transport`."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from highground.kernels.matching import (
    CandidatePairs,
    compute_admissions,
    find_pairs_in_range,
    concat_ranges,
)


class AuctionState:
    """Tracks the flow of people on each link, the unassigned people at each origin, and each city's price."""

    def __init__(
        self,
        links: CandidatePairs,
        n_origins: int,
        room: np.ndarray,
        price: np.ndarray,
        reward: float,
    ) -> None:
        self.links = links
        self.room = room
        self.price = price.copy()
        self.reward = reward
        self.degree = np.bincount(links.origin, minlength=n_origins)
        self.first_link = np.cumsum(self.degree) - self.degree
        self.flow = np.zeros(len(links.origin), np.int64)
        self.waiting = np.zeros(n_origins, np.int64)

    def options(self, origins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each origin's cheapest link by distance plus price, its cost, and the second-lowest cost."""
        degree = self.degree[origins]
        link = concat_ranges(self.first_link[origins], degree)
        offsets = np.cumsum(degree) - degree
        cost = self.links.distance[link] + self.price[self.links.destination[link]]
        best_cost = np.minimum.reduceat(cost, offsets)
        tied_idx = np.flatnonzero(cost == np.repeat(best_cost, degree))
        best_idx = tied_idx[np.searchsorted(tied_idx, offsets)]
        cost[best_idx] = np.inf
        return link[best_idx], best_cost, np.minimum.reduceat(cost, offsets)

    def trade(
        self, is_biddable: np.ndarray, bid_increment: float, tolerance: float
    ) -> None:
        """Run bidding rounds for the cities selected by ``is_biddable``.

        Stops once the potential gain of unassigned bidders is at most ``tolerance`` times the total travel distance.
        """
        origin, destination, distance = self.links
        assigned = np.flatnonzero(self.flow)
        is_active = self.degree > 0
        while True:
            # Prices only increase, so an origin with no link cheaper than the reward can be skipped from then on.
            bidders = np.flatnonzero(is_active & (self.waiting > 0))
            link, cost, _ = self.options(bidders)
            is_active[bidders] = cost < self.reward
            can_bid = is_active[bidders] & is_biddable[destination[link]]
            bidders, link = bidders[can_bid], link[can_bid]
            if self.waiting[bidders] @ (self.reward - cost[can_bid]) <= tolerance * (
                self.flow[assigned] @ distance[assigned]
            ):
                return

            # Tentatively assign every bidder to its cheapest city, ignoring capacity.
            assigned = np.concatenate([assigned, link[self.flow[link] == 0]])
            self.flow[link] += self.waiting[bidders]
            self.waiting[bidders] = 0

            # In an over-capacity city, each group bids slightly above its indifference price.
            demand = np.zeros_like(self.room)
            np.add.at(demand, destination[assigned], self.flow[assigned])
            contested = assigned[(demand > self.room)[destination[assigned]]]
            best_link, best_cost, second_cost = self.options(origin[contested])
            alternative_cost = np.minimum(
                np.where(best_link == contested, second_cost, best_cost), self.reward
            )
            self._turn_away(
                contested, alternative_cost - distance[contested] * (1 - bid_increment)
            )
            assigned = assigned[self.flow[assigned] > 0]

    def _turn_away(self, link: np.ndarray, bid: np.ndarray) -> None:
        """Keep the highest bids that fit each over-capacity city, and raise its price to the highest rejected bid."""
        order = np.lexsort((-bid, self.links.destination[link]))
        link, bid = link[order], bid[order]
        city = self.links.destination[link]
        rejected = self.flow[link] - compute_admissions(
            city, self.flow[link], self.room[city]
        )
        self.flow[link] -= rejected
        np.add.at(self.waiting, self.links.origin[link], rejected)
        np.maximum.at(self.price, city[rejected > 0], bid[rejected > 0])


def run_auction(
    tile: pa.Table,
    max_distance: int,
    reward: float,
    bid_increment: float,
    tolerance: float,
) -> pa.Table:
    """Advance the auction in one tile and return the updated rows.

    A row's ``role`` is ``city`` (a capacity of ``people`` at a ``price``), ``housed`` (people from ``from_cell``
    assigned to ``to_cell``) or ``waiting`` (unassigned people who would bid for ``to_cell`` next).
    Cities whose ``home`` flag is false are read-only in this tile and only supply their price. Output ``housed``
    and ``waiting`` rows also include their ``distance`` and the ``lowest_price`` of any city in range.
    """
    is_city = tile["role"].to_numpy() == "city"
    cities = tile.filter(is_city).sort_by("to_cell")
    groups = tile.filter(~is_city)
    destinations, capacity, price, home = (
        cities[name].to_numpy() for name in ("to_cell", "people", "price", "home")
    )
    origins, origin_idx = np.unique(groups["from_cell"].to_numpy(), return_inverse=True)
    links = find_pairs_in_range(origins, destinations, max_distance)

    state = AuctionState(links, len(origins), capacity, price, reward)
    housed = groups["role"].to_numpy() == "housed"
    people = groups["people"].to_numpy()
    pair_keys = origin_idx * len(capacity) + np.searchsorted(
        destinations, groups["to_cell"].to_numpy()
    )
    state.flow[
        np.searchsorted(
            links.origin * len(capacity) + links.destination, pair_keys[housed]
        )
    ] = people[housed]
    np.add.at(state.waiting, origin_idx[~housed], people[~housed])
    state.trade(home, bid_increment, tolerance)

    lowest_price = np.full(len(origins), np.inf)
    np.minimum.at(lowest_price, links.origin, state.price[links.destination])

    def build_link_rows(role: str, link: np.ndarray, counts: np.ndarray) -> pa.Table:
        origin, destination, distance = links.only(link)
        return pa.table(
            {
                "role": pa.repeat(role, len(link)),
                "from_cell": origins[origin],
                "to_cell": destinations[destination],
                "people": counts,
                "price": state.price[destination],
                "distance": distance.astype(np.int32),
                "lowest_price": lowest_price[origin],
            }
        )

    used_links = np.flatnonzero(state.flow)
    waiting_origins = np.flatnonzero((state.waiting > 0) & (state.degree > 0))
    updated_cities = cities.select(["role", "to_cell", "people"]).append_column(
        "price", pa.array(state.price)
    )
    tables = [
        build_link_rows("housed", used_links, state.flow[used_links]),
        build_link_rows(
            "waiting", state.options(waiting_origins)[0], state.waiting[waiting_origins]
        ),
        updated_cities.filter(cities["home"]),
    ]
    return pa.concat_tables(tables, promote_options="default")
