"""NumPy helpers for ragged arrays, shared by executor-side code."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash unsigned values with SplitMix64. Each salt gives an independent, well-distributed hash."""
    mixed = values + (np.atleast_1d(salt) + 1).astype(np.uint64) * GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive range lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive range lengths into each item's range index and position within that range."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return range_ids, np.arange(len(range_ids)) - counts_to_offsets(counts)[range_ids]


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def sliding_uint64(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Read the eight-byte window at each offset as an integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def keep_leading_bytes(words: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    """Zero all but the first `count` bytes of each little-endian word."""
    return words & _LOW_BYTE_MASKS[np.minimum(count, 8)]


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of all bytes in each range. Ranges must be non-empty."""
    words = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(keep_leading_bytes(words[starts], lengths), lengths)
    long_range_ids = np.flatnonzero(lengths > 8)
    range_ids, positions = expand_ranges((lengths[long_range_ids] - 1) // 8)
    range_ids = long_range_ids[range_ids]
    offsets = 8 * (positions + 1)
    tail_words = keep_leading_bytes(
        words[starts[range_ids] + offsets], lengths[range_ids] - offsets
    )
    np.add.at(hashes, range_ids, mix64(tail_words, -offsets))
    return hashes


def lookup_indices(values: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the index of each value in `vocabulary`, or `len(vocabulary)` if it is not found."""
    return (
        pc.index_in(pa.array(values), pa.array(vocabulary))
        .fill_null(len(vocabulary))
        .to_numpy()
    )


def min_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum label in each node's connected component. Edges are index pairs into `labels`."""
    unique_labels, nodes = np.unique(labels, return_inverse=True)
    parent = np.arange(len(unique_labels))
    left = nodes[left]
    right = nodes[right]
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return unique_labels[parent[nodes]]
