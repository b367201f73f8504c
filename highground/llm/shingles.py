"""Task-local helpers to build word shingle sets, sketch them, and compare a block of them exactly.

A shingle set is represented as a sorted array of 64-bit shingle hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from highground.llm.arrays import lengths_to_offsets

EMPTY_BIN = np.uint64(2**64 - 1)
VALUE_BITS = 48
COLUMN_BATCH_SIZE = 4096


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, which mixes every input bit into all 64 output bits."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def generate_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct ``width``-word shingles of each text, after ASCII lowercasing.

    A text with fewer words yields one shingle of all its words. A null text or one without words yields an empty set.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    dict_encoded = words.dictionary_encode()
    distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
        dict_encoded.indices.to_numpy()[is_word]
    ]
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    ].tolist()
    for start, end in zip(offsets, offsets[1:]):
        span = max(min(width, end - start), 1)
        n_shingles = end - start - span + 1
        shingles = hashes[start : start + n_shingles]
        for position in range(start + 1, start + span):
            shingles = splitmix64(shingles) + hashes[position : position + n_shingles]
        shingles = np.sort(shingles)
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def compute_similarity_sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """Compute the fast similarity sketch (Dahlgaard, Knudsen and Thorup, 2017) of a non-empty set.

    Each round hashes every shingle to a bin and a value, and a bin keeps the minimum value from the first round
    that hit it. Round ``size + i`` assigns all shingles to bin ``i``, so no bin stays empty. Two sketches match
    in a bin with probability equal to their sets' Jaccard similarity, and the number of matches obeys Chernoff
    bounds. This costs about ``len(shingles) + size * log(size)`` hashes, versus ``len(shingles) * size`` for MinHash.
    """
    bins = np.full(size, EMPTY_BIN)
    rounds_per_batch = math.ceil(size * (math.log(size) + 1) / len(shingles))
    for first_round in range(0, 2 * size, rounds_per_batch):
        rounds = np.arange(
            first_round, min(first_round + rounds_per_batch, 2 * size), dtype=np.uint64
        )[:, None]
        hashes = splitmix64(shingles ^ splitmix64(rounds))
        bin_indices = np.where(
            rounds < size,
            (hashes >> VALUE_BITS) * size >> (64 - VALUE_BITS),
            rounds - size,
        )
        values = rounds << VALUE_BITS | hashes & ((1 << VALUE_BITS) - 1)
        np.minimum.at(bins, bin_indices.view(np.int64).ravel(), values.ravel())
        if bins.max() != EMPTY_BIN:
            break
    return bins


def compute_band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each row of ``sketches`` into ``num_bands`` equal LSH bands and hash each to a signed 64-bit key."""
    size = sketches.shape[1]
    salted = splitmix64(sketches ^ splitmix64(np.arange(size, dtype=np.uint64)))
    return (
        salted.reshape(len(sketches), num_bands, size // num_bands)
        .sum(axis=2)
        .view(np.int64)
    )


def cluster_by_jaccard(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each set with the lowest index in its connected component, linking pairs with Jaccard >= ``threshold``."""
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = _pairwise_intersection_sizes(sets, sizes)
    adjacency = threshold.denominator * intersections >= threshold.numerator * (
        sizes[:, None] + sizes - intersections
    )
    np.fill_diagonal(adjacency, True)
    labels = np.arange(len(sets))
    while True:
        min_labels = np.where(adjacency, labels, len(sets)).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _pairwise_intersection_sizes(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, as an incidence matrix product over repeated shingles."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_first = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_repeated = ~(is_first[:-1] & is_first[1:])
    set_ids = set_ids[is_repeated]
    columns = np.cumsum(is_first[:-1][is_repeated]) - 1
    n_columns = columns[-1] + 1 if len(columns) else 0
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for first_column in range(0, n_columns, COLUMN_BATCH_SIZE):
        low, high = np.searchsorted(
            columns, [first_column, first_column + COLUMN_BATCH_SIZE]
        )
        incidence = np.zeros(
            (len(sets), min(COLUMN_BATCH_SIZE, n_columns - first_column)), np.float32
        )
        incidence[set_ids[low:high], columns[low:high] - first_column] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
