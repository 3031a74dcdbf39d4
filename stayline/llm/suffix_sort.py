"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised over many small arrays.

Multikey quicksort orders suffixes by their first bytes. Groups still tied at that shallow depth
have long common prefixes, on which quicksort is slow; blind tries skip those prefixes and compare
only the bytes where a group branches. Both process all unresolved groups together, level by level.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stayline.llm.buffers import sizes_to_offsets, mark_run_starts, concat_ranges

# Maximum number of eight-byte keys that quicksort compares per suffix.
SHALLOW_KEYS = 2


def _multikey_quicksort(
    keys: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group's rows; return the permutation and a mask of where equal-row runs start."""
    n_rows, n_keys = keys.shape
    order = np.empty(n_rows, np.int64)
    is_run_start = np.zeros(n_rows + 1, bool)
    indices = np.arange(n_rows)
    starts = sizes_to_offsets(sizes)[:-1]
    depths = np.zeros_like(sizes)
    rng = np.random.default_rng(0)
    while True:
        is_run_start[starts] = True
        group_done = (sizes <= 1) | (depths == n_keys)
        row_done = np.repeat(group_done, sizes)
        order[concat_ranges(starts[group_done], sizes[group_done])] = indices[row_done]
        if group_done.all():
            return order, is_run_start[:-1]
        indices = indices[~row_done]
        starts = starts[~group_done]
        sizes = sizes[~group_done]
        depths = depths[~group_done]

        offsets = sizes_to_offsets(sizes)[:-1]
        current_keys = keys.take(indices * n_keys + np.repeat(depths, sizes))
        pivots = np.repeat(
            current_keys[offsets + (rng.random(len(sizes)) * sizes).astype(int)], sizes
        )
        less, greater = current_keys < pivots, current_keys > pivots
        n_less, n_greater = (
            np.add.reduceat(mask, offsets, dtype=int) for mask in (less, greater)
        )

        indices = np.concatenate(
            [indices[less], indices[less == greater], indices[greater]]
        )
        starts = np.concatenate([starts, starts + n_less, starts + sizes - n_greater])
        sizes = np.concatenate([n_less, sizes - n_less - n_greater, n_greater])
        depths = np.concatenate([depths, depths + 1, depths])


def _order_by_blind_tries(
    tails: np.ndarray, order: np.ndarray, is_run_start: np.ndarray
) -> None:
    """Refine ``order`` and ``is_run_start`` in place, using the bytes quicksort did not compare.

    Each group is the root of a trie. A node is a range of ``order`` with a skip value: the first
    offset at which its members differ. It branches on that byte alone, and is a leaf if all its
    members are equal.
    """
    width = tails.shape[1]
    strings = tails.view(f"S{width}").ravel()
    positions = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
    while len(positions):
        indices = order[positions]
        nodes = np.cumsum(is_run_start[positions]) - 1
        current_tails = strings[indices]
        unequal = np.flatnonzero(
            (current_tails[1:] != current_tails[:-1]) & (nodes[1:] == nodes[:-1])
        )
        mismatch_offsets = (
            tails[indices[unequal]] != tails[indices[unequal + 1]]
        ).argmax(axis=1)
        skips = np.full(nodes[-1] + 1, width)
        np.minimum.at(skips, nodes[unequal], mismatch_offsets)

        is_branching = skips[nodes] < width
        positions = positions[is_branching]
        indices = indices[is_branching]
        nodes = nodes[is_branching]
        edges = nodes * 256 + tails[indices, skips[nodes]]
        edge_order = np.argsort(edges, kind="stable")
        order[positions] = indices[edge_order]
        is_run_start[positions] = mark_run_starts(edges[edge_order])


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, group_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array for each group of consecutive ``suffixes``, comparing ``depth`` bytes.

    Returns the sorting permutation and a mask, in sorted order, of the suffixes that start a group
    or share a prefix of fewer than ``depth`` bytes with the previous suffix.
    """
    shallow_depth = 8 * min(SHALLOW_KEYS, (depth - 1) // 8)
    prefixes = sliding_window_view(data, shallow_depth)[suffixes]
    order, is_run_start = _multikey_quicksort(
        prefixes.view(">u8").astype(np.uint64), group_sizes
    )
    tails = sliding_window_view(data[shallow_depth:], depth - shallow_depth)[suffixes]
    _order_by_blind_tries(tails, order, is_run_start)
    return order, is_run_start
