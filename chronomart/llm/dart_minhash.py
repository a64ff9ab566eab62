"""Weighted word shingles and their DartMinHash signatures.

Based on Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). For each element, a
deterministic, hash-seeded Poisson process generates points ("darts") in a weight-by-rank plane. A dart
hits a set if it falls below the element's weight. Each dart maps to one signature coordinate, and
each coordinate keeps its lowest-ranked hit. Two sets match in a coordinate with probability equal
to their weighted Jaccard similarity. A signature of k coordinates needs about k log k darts in
total, whereas classic MinHash needs k hashes per element.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chronomart.llm.arrays import (
    GOLDEN_GAMMA,
    find_equal_runs,
    expand_ranges,
    hash_ranges,
    mix64,
    counts_to_offsets,
    find_true_runs,
)
from chronomart.llm.texts import flatten_bytes

NO_DART = np.iinfo(np.uint64).max

# Scaled Poisson(1) CDF: a region whose hash exceeds the n-th threshold contains more than n darts.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([1 / math.e / math.factorial(n) for n in range(14)]) * 2.0**64
).astype(np.uint64)


class WeightedSets(NamedTuple):
    """A batch of weighted sets stored as parallel arrays, sorted by set index (`owner`)."""

    count: int
    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def unit_strips(self) -> "WeightedSets":
        """Split each element into sub-elements (strips) with a weight of at most 1."""
        element_idx, strip_idx = expand_ranges(np.ceil(self.weight).astype(np.int64))
        weights = np.minimum(self.weight[element_idx] - strip_idx, 1)
        return WeightedSets(
            self.count,
            self.owner[element_idx],
            mix64(self.element[element_idx], strip_idx),
            weights,
        )


def word_shingles(texts: pa.Array, size: int) -> WeightedSets:
    """Return each text's hashed shingles of `size` lowercased words, weighted by frequency.

    Words are split on ASCII whitespace. A text with fewer words, but at least one, yields one shingle.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = np.insert(data, offsets[1:], ord(" "))
    starts, ends = find_true_runs(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )
    n_words = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))

    # Zero-pad after each text so that shingles do not cross document boundaries.
    padded = np.zeros(len(starts) + size * (len(texts) + 1), np.uint64)
    pad_offsets = size * np.repeat(np.arange(len(texts)), n_words)
    padded[np.arange(len(starts)) + pad_offsets] = hash_ranges(data, starts, ends)
    hashes = np.zeros(len(padded) - size, np.uint64)
    for position in range(size):
        hashes = (hashes ^ (hashes >> 32)) * GOLDEN_GAMMA + padded[
            position : position + len(hashes)
        ]

    n_shingles = np.maximum(n_words - size + 1, np.minimum(n_words, 1))
    set_ids, position = expand_ranges(n_shingles)
    shingles = hashes[counts_to_offsets(n_words + size)[set_ids] + position]
    for doc_shingles in np.split(shingles, counts_to_offsets(n_shingles)[1:-1]):
        doc_shingles.sort()
    run_starts, occurrences = find_equal_runs(set_ids, shingles)
    return WeightedSets(
        len(texts), set_ids[run_starts], shingles[run_starts], occurrences
    )


def minhash_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Return one signature row per set, with the minimum dart rank in each of `size` coordinates.

    The rank also identifies the dart. An empty set has `NO_DART` in every coordinate.
    """
    _, set_ids, strips, weights = sets.unit_strips()
    total_weights = np.bincount(set_ids, weights, sets.count)
    signatures = np.full((sets.count, size), NO_DART)
    rank_offsets = np.zeros(len(set_ids), np.int64)
    target_darts = size * (math.log(size) + 0.5)
    while len(set_ids):
        n_regions = np.ceil(target_darts / total_weights[set_ids]).astype(np.int64)
        idx, ranks = expand_ranges(n_regions)
        ranks += rank_offsets[idx]
        _throw_darts(
            signatures,
            mix64(strips[idx], ranks),
            ranks.astype(np.uint64),
            set_ids[idx],
            weights[idx],
        )
        is_unfilled = (signatures == NO_DART).any(axis=1)[set_ids]
        set_ids = set_ids[is_unfilled]
        strips = strips[is_unfilled]
        weights = weights[is_unfilled]
        rank_offsets = (rank_offsets + n_regions)[is_unfilled]
        target_darts = 2 * size
    return signatures


def _throw_darts(
    signatures: np.ndarray,
    region_hashes: np.ndarray,
    ranks: np.ndarray,
    set_ids: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Update `signatures` with each unit region's darts. Dart hashes encode weight, coordinate and rank."""
    size = signatures.shape[1]
    active = np.arange(len(region_hashes))
    for dart_idx, threshold in enumerate(_POISSON_CDF_THRESHOLDS):
        active = active[np.flatnonzero(region_hashes[active] > threshold)]
        if not len(active):
            return
        dart_hashes = mix64(region_hashes[active], dart_idx)
        is_hit = (dart_hashes & 0xFFFF).view(np.int64) < weights[active] * 0x10000
        coordinates = (((dart_hashes >> 16) & 0xFFFF).view(np.int64) * size) >> 16
        dart_ranks = np.where(
            is_hit, (ranks[active] << 32) | (dart_hashes >> 32), NO_DART
        )
        np.minimum.at(
            signatures.reshape(-1), set_ids[active] * size + coordinates, dart_ranks
        )


def band_keys(sets: WeightedSets, n_bands: int, band_size: int) -> pa.ListArray:
    """Return one hash per LSH band of each set's signature. Empty sets have no keys."""
    signatures = minhash_signatures(sets, n_bands * band_size)
    is_nonempty = signatures[:, 0] != NO_DART
    keys = (
        mix64(signatures[is_nonempty], np.arange(n_bands * band_size))
        .reshape(-1, band_size)
        .sum(axis=1)
    )
    return pa.ListArray.from_arrays(
        counts_to_offsets(is_nonempty * n_bands).astype(np.int32), keys.view(np.int64)
    )


def pairwise_jaccard(sets: WeightedSets, matrix_cells: int = 4_000_000) -> np.ndarray:
    """Compute exact pairwise weighted Jaccard similarities for a small batch of integer-weighted sets."""
    _, set_ids, strips, _ = sets.unit_strips()
    order = np.argsort(strips)
    _, set_counts = find_equal_runs(strips[order])
    row_idx = set_ids[order[np.repeat(set_counts > 1, set_counts)]]
    col_idx, _ = expand_ranges(set_counts[set_counts > 1])

    intersection = np.zeros((sets.count, sets.count))
    block_width = max(1, matrix_cells // sets.count)
    for start, count in zip(*find_equal_runs(col_idx // block_width), strict=True):
        block_columns = col_idx[start : start + count] % block_width
        incidence = np.zeros((sets.count, block_columns[-1] + 1), np.float32)
        incidence[row_idx[start : start + count], block_columns] = 1
        intersection += incidence @ incidence.T
    total_weights = np.bincount(set_ids, minlength=sets.count)
    np.fill_diagonal(intersection, total_weights)
    return intersection / np.maximum(
        total_weights[:, None] + total_weights - intersection, 1
    )
