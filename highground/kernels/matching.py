"""Range search and capacity allocation shared by both relocation algorithms."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from highground.functions.hexgrid import CELL_KEY_STRIDE

# Number of cells searched per batch, which limits the pairs and key ranges held in memory.
CELL_BATCH_SIZE = 2048


class CandidatePairs(NamedTuple):
    """Pairs of a place cell and a city cell, stored as indices into two sorted arrays and ordered by ``origin``."""

    origin: np.ndarray
    destination: np.ndarray
    distance: np.ndarray

    def only(self, selector: np.ndarray) -> CandidatePairs:
        """Return the pairs selected by a boolean mask or index array."""
        return CandidatePairs(*(column[selector] for column in self))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def find_pairs_in_range(
    origins: np.ndarray, destinations: np.ndarray, radius: int
) -> CandidatePairs:
    """Find all origin-destination pairs within ``radius`` grid steps. Both inputs must be sorted cell keys."""
    dq, starts, lengths = _neighbour_key_ranges(origins, destinations, radius)
    destination = concat_ranges(starts.ravel(), lengths.ravel())
    origin, dq_idx = np.divmod(
        np.repeat(np.arange(lengths.size), lengths.ravel()), len(dq)
    )
    dr = destinations[destination] - origins[origin] - dq[dq_idx] * CELL_KEY_STRIDE
    return CandidatePairs(
        origin, destination, (abs(dq[dq_idx]) + abs(dr) + abs(dq[dq_idx] + dr)) // 2
    )


def has_destination_in_range(
    origins: np.ndarray, destinations: np.ndarray, radius: int
) -> np.ndarray:
    """Return a mask of the origins that have a destination in range, without materialising the pairs."""
    if not destinations.size:
        return np.zeros(len(origins), bool)
    batches = np.array_split(origins, len(origins) // CELL_BATCH_SIZE + 1)
    return np.concatenate(
        [
            _neighbour_key_ranges(batch, destinations, radius)[2].any(axis=1)
            for batch in batches
        ]
    )


def _neighbour_key_ranges(
    origins: np.ndarray, destinations: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    """Return the ``dq`` offsets and, per origin and offset, the start and length of the ``destinations`` slice.

    Cells within ``radius`` that share a ``q`` coordinate form a contiguous key range.
    """
    dq = np.arange(-radius, radius + 1)
    base_keys = origins[:, None] + dq * CELL_KEY_STRIDE
    starts = np.searchsorted(destinations, base_keys - radius - np.minimum(dq, 0))
    return (
        dq,
        starts,
        np.searchsorted(
            destinations, base_keys + radius - np.maximum(dq, 0), side="right"
        )
        - starts,
    )


def compute_admissions(
    city: np.ndarray, people: np.ndarray, capacity: np.ndarray
) -> np.ndarray:
    """Return how many people from each group are admitted, filling each city in input order.

    Groups must be sorted by city. ``capacity`` holds, for each group, the capacity of its city.
    """
    prefix_sum = np.cumsum(people) - people
    return np.clip(
        capacity - (prefix_sum - prefix_sum[np.searchsorted(city, city)]), 0, people
    )
