"""Deep-shallow suffix sorting, based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array
Construction Algorithm" (2004).

Suffixes are bucketed by their first two bytes and sorted by multikey quicksort down to a shallow depth.
Groups that still share a prefix at that depth are sorted with blind tries, which skip a group's common
prefix in one step. Each step is vectorized across all active groups, so it takes only a few array operations.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chronomart.llm.arrays import (
    sliding_uint64,
    find_equal_runs,
    expand_ranges,
    counts_to_offsets,
)

BUCKET_BYTES = 2
KEY_BYTES = 8
SHALLOW_DEPTH = BUCKET_BYTES + 2 * KEY_BYTES


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes, which must all lie within the text.

    Returns the suffix array and a mask of the entries that tie with the previous entry.
    """
    if depth <= SHALLOW_DEPTH:
        raise ValueError(f"the depth must be more than {SHALLOW_DEPTH} bytes")
    bucket = text[starts].astype(np.uint16) << 8 | text[starts + 1]
    order = np.argsort(bucket, kind="stable")
    suffixes = starts[order]
    group_starts, sizes = _multikey_quicksort(
        text, suffixes, *find_equal_runs(bucket[order])
    )
    return suffixes, _blind_trie_sort(text, suffixes, group_starts, sizes, depth)


def _multikey_quicksort(
    text: np.ndarray, suffixes: np.ndarray, group_starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ranges of `suffixes` in place up to `SHALLOW_DEPTH`, and return the ranges that are still tied."""
    keys_by_offset = sliding_uint64(text, ">u8").astype(np.uint64)
    rng = np.random.default_rng(0)
    # Each active group is a range of `cursor`, which holds the offset of each suffix's next key.
    cursor = suffixes + BUCKET_BYTES
    depths = np.full(len(group_starts), BUCKET_BYTES)
    tied_ranges = [(group_starts[:0], sizes[:0])]
    while len(group_starts):
        offsets, keys = counts_to_offsets(sizes)[:-1], keys_by_offset[cursor]
        a, b, c = keys[offsets + (rng.random((3, len(sizes))) * sizes).astype(np.int64)]
        pivot = np.repeat(
            np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c)), sizes
        )
        less, equal, greater = (
            np.flatnonzero(mask) for mask in (keys < pivot, keys == pivot, keys > pivot)
        )
        n_less = np.add.reduceat(keys < pivot, offsets, dtype=np.int64)
        n_equal = np.add.reduceat(keys == pivot, offsets, dtype=np.int64)

        cursor = np.concatenate(
            [cursor[less], cursor[equal] + KEY_BYTES, cursor[greater]]
        )
        depths = np.concatenate([depths, depths + KEY_BYTES, depths])
        group_starts = np.concatenate(
            [group_starts, group_starts + n_less, group_starts + n_less + n_equal]
        )
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])

        is_active = (sizes > 1) & (depths < SHALLOW_DEPTH)
        keep_mask = np.repeat(is_active, sizes)
        finished = np.flatnonzero(~is_active & (sizes > 0))
        group, position = expand_ranges(sizes[finished])
        suffixes[group_starts[finished][group] + position] = (
            cursor[~keep_mask] - depths[finished][group]
        )
        tied = finished[sizes[finished] > 1]
        tied_ranges.append((group_starts[tied], sizes[tied]))
        active = np.flatnonzero(is_active)
        cursor = cursor[keep_mask]
        group_starts = group_starts[active]
        sizes = sizes[active]
        depths = depths[active]
    group_starts, sizes = (
        np.concatenate(column) for column in zip(*tied_ranges, strict=True)
    )
    return group_starts, sizes


def _blind_trie_sort(
    text: np.ndarray,
    suffixes: np.ndarray,
    group_starts: np.ndarray,
    sizes: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Sort ranges of `suffixes` in place by building a blind trie top-down for each, and return the tie mask.

    A node stores only the first offset at which its suffixes differ, and has one child per distinct byte
    at that offset. A node with no such offset is a leaf, and its suffixes tie.
    """
    ties = np.zeros(len(suffixes), bool)
    width = depth - SHALLOW_DEPTH
    while len(group_starts):
        node, position = expand_ranges(sizes)
        indices = group_starts[node] + position
        offsets = counts_to_offsets(sizes)[:-1]
        tails = sliding_window_view(text, width)[suffixes[indices] + SHALLOW_DEPTH]
        mismatches = np.ones((len(indices), width + 1), bool)
        np.not_equal(
            tails, np.repeat(tails[offsets], sizes, axis=0), out=mismatches[:, :width]
        )
        prefix_length = np.minimum.reduceat(mismatches.argmax(axis=1), offsets)[node]
        ties[indices[(prefix_length == width) & (position > 0)]] = True

        non_leaf = np.flatnonzero(prefix_length < width)
        child = node[non_leaf] << 8 | tails[non_leaf, prefix_length[non_leaf]]
        order = np.argsort(child)
        indices = indices[non_leaf]
        suffixes[indices] = suffixes[indices[order]]
        offsets, sizes = find_equal_runs(child[order])
        group_starts = indices[offsets[sizes > 1]]
        sizes = sizes[sizes > 1]
    return ties
