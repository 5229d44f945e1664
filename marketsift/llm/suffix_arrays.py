"""An enhanced suffix array over integer symbols, built with vectorized operations in linear memory.

The last symbol must be a unique sentinel so that no comparison runs past the end.
"""

from typing import NamedTuple

import numpy as np

from marketsift.llm.tasks import change_mask

# Maximum number of symbols compared in one step.
_COMPARISONS_PER_BATCH = 1 << 21


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(symbols)
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied, keys, depth = np.arange(size), symbols, 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = starts = suffixes[tied][order]
        is_group_start = change_mask(keys[order])
        ranks[starts] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied, starts = tied[is_tied], starts[is_tied]
        keys = ranks[starts] * size + ranks[starts + depth]
        depth = 2 * depth
    return suffixes, ranks


def match_lengths(
    symbols: np.ndarray, a: np.ndarray, b: np.ndarray, step: int = 1
) -> np.ndarray:
    """Return the match length at each pair of distinct positions in ``a`` and ``b``. A step of -1 matches backward."""
    lengths, active, width = (
        np.zeros(len(a), np.int64),
        np.flatnonzero(symbols[a] == symbols[b]),
        2,
    )
    while len(active):
        offsets = step * (lengths[active, None] + np.arange(width))
        a_symbols, b_symbols = (
            symbols.take(starts[active, None] + offsets, mode="wrap")
            for starts in (a, b)
        )
        num_matched = np.logical_and.accumulate(a_symbols == b_symbols, axis=1).sum(
            axis=1
        )
        lengths[active] += num_matched
        active = active[num_matched == width]
        width = max(1, min(2 * width, _COMPARISONS_PER_BATCH // max(1, len(active))))
    return lengths


def build_lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, plus a trailing 0.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the suffixes starting
    at that symbol. Only the remaining, irreducible pairs are compared (Kärkkäinen, Manzini and Puglisi, CPM 2009).
    """
    irreducible = np.flatnonzero(change_mask(symbols[suffixes - 1]))[1:]
    starts = suffixes[irreducible]
    match_ends = np.arange(len(symbols))
    match_ends[starts] += match_lengths(symbols, starts, suffixes[irreducible - 1])
    return np.append(np.maximum.accumulate(match_ends)[suffixes] - suffixes, 0)


def _previous_smaller(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """For each index, return the nearest preceding index with a smaller value. One must exist.

    Each query ascends a tree of pairwise minima until a block to its left has a smaller value, then descends into it.
    """
    min_tree, hits_by_level = [values], []
    queries = np.arange(len(indices))
    blocks = indices - 1
    thresholds = values[indices]
    while len(queries):
        level = min_tree[-1]
        has_smaller = level[blocks] < thresholds[queries]
        hits_by_level.append((queries[has_smaller], blocks[has_smaller]))
        queries = queries[~has_smaller]
        blocks = (blocks[~has_smaller] - 1) >> 1
        min_tree.append(np.minimum(level[:-1:2], level[1::2]))
    for level, (hit_queries, hit_blocks) in reversed(
        list(zip(min_tree, hits_by_level))
    ):
        blocks = 2 * blocks + (level[2 * blocks + 1] < thresholds[queries])
        queries = np.concatenate([queries, hit_queries])
        blocks = np.concatenate([blocks, hit_blocks])
    result = np.empty_like(indices)
    result[queries] = blocks
    return result


class ChildIntervals(NamedTuple):
    """The child ranges ``[first, stop)`` of all LCP intervals, each with its parent's attributes.

    The parent's suffixes span ``[low, high)`` and share ``depth`` symbols. ``largest`` is the index of its largest child.
    """

    first: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray
    depth: np.ndarray
    largest: np.ndarray


def child_intervals(lcp: np.ndarray) -> ChildIntervals:
    """Return the children of every LCP interval of positive depth. Each positive LCP value separates two siblings."""
    boundaries = np.flatnonzero(lcp)
    last = len(lcp) - 1
    low = _previous_smaller(lcp, boundaries)
    order = np.argsort(low, kind="stable")
    boundaries, low = boundaries[order], low[order]
    group_starts = np.flatnonzero(change_mask(low) | change_mask(lcp[boundaries]))
    high = last - _previous_smaller(lcp[::-1], last - boundaries[group_starts])

    starts = np.insert(boundaries, group_starts, low[group_starts])
    first_children = group_starts + np.arange(len(group_starts))
    child_counts = np.diff(first_children, append=len(starts))
    stops = np.roll(starts, -1)
    stops[first_children + child_counts - 1] = high
    largest = np.maximum.reduceat(
        (stops - starts) * len(starts) + np.arange(len(starts)), first_children
    ) % max(1, len(starts))
    parent_fields = low[group_starts], high, lcp[boundaries[group_starts]], largest
    return ChildIntervals(
        starts, stops, *(np.repeat(values, child_counts) for values in parent_fields)
    )
