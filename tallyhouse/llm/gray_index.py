"""A Gray-order hierarchical index for Hamming joins (Tang et al., 2015).

Fingerprints that are adjacent in Gray order share many bits. Each index node covers a few adjacent
child nodes and stores the bits common to all fingerprints in its subtree. The number of bits on
which two nodes differ is a lower bound on the Hamming distance between their descendants, so node
pairs that exceed the maximum distance are pruned.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.texts import concat_ranges, find_run_starts

TREE_FANOUT = 4

_PAIRS_PER_BATCH = 1 << 13


class _TreeLevel(NamedTuple):
    """Per-node masks of the bits that are all 1 or all 0 in the subtree, and child index ranges."""

    ones: np.ndarray
    zeros: np.ndarray
    first_child: np.ndarray
    end_child: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _build_tree_levels(codes: np.ndarray, bucket_sizes: np.ndarray) -> list[_TreeLevel]:
    """Build one tree per bucket of sorted codes and return the levels from leaves to roots."""
    leaves = np.arange(len(codes))
    levels = [_TreeLevel(codes, ~codes, leaves, leaves)]
    while bucket_sizes.max() > 1:
        child_level = levels[-1]
        child_starts = np.flatnonzero(
            concat_ranges(np.zeros_like(bucket_sizes), bucket_sizes) % TREE_FANOUT == 0
        )
        common_bits = (
            np.bitwise_and.reduceat(bits, child_starts)
            for bits in (child_level.ones, child_level.zeros)
        )
        levels.append(
            _TreeLevel(
                *common_bits,
                child_starts,
                np.append(child_starts[1:], len(child_level.ones))
            )
        )
        bucket_sizes = -(-bucket_sizes // TREE_FANOUT)
    return levels


def find_near_pairs(
    codes: np.ndarray, buckets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs for same-bucket codes within ``max_distance`` bits."""
    order = np.lexsort((gray_rank(codes), buckets))
    bucket_sizes = np.diff(find_run_starts(buckets[order]), append=len(codes))
    levels = _build_tree_levels(codes[order], bucket_sizes)
    left_offsets, right_offsets = np.divmod(np.arange(TREE_FANOUT**2), TREE_FANOUT)

    roots = np.flatnonzero(bucket_sizes > 1)
    stack = [(len(levels) - 1, roots, roots)]
    while stack:
        height, left, right = stack.pop()
        if height == 0:
            yield order[left], order[right]
            continue
        if len(left) > _PAIRS_PER_BATCH:
            stack.append((height, left[_PAIRS_PER_BATCH:], right[_PAIRS_PER_BATCH:]))
        left = left[:_PAIRS_PER_BATCH, None]
        right = right[:_PAIRS_PER_BATCH, None]

        level = levels[height]
        child_level = levels[height - 1]
        a = level.first_child[left] + left_offsets
        b = level.first_child[right] + right_offsets
        is_ordered = a < b if height == 1 else a <= b
        is_valid = (
            is_ordered & (a < level.end_child[left]) & (b < level.end_child[right])
        )
        a, b = a[is_valid], b[is_valid]
        differing_bits = (child_level.ones[a] & child_level.zeros[b]) | (
            child_level.zeros[a] & child_level.ones[b]
        )
        is_near = np.bitwise_count(differing_bits) <= max_distance
        stack.append((height - 1, a[is_near], b[is_near]))
