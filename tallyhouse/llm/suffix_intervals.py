"""Find maximal repeats in a bucket of text segments using an enhanced suffix array.

The longest common prefix (LCP) intervals of a suffix array form a tree that can be traversed
bottom-up in one stack-based scan (Abouelhoda et al., 2004). Each interval is right-maximal by
construction. If its suffixes are not all preceded by the same byte, it is also left-maximal and
represents a maximal repeat whose occurrences are all the suffixes in the interval.
"""

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Sentinel for the preceding byte when it differs between suffixes or a suffix starts its segment.
LEFT_DIVERSE = -1


class Segment(NamedTuple):
    """A distinct byte string that occurs ``copies`` times, with its anchor at offset ``lead``."""

    content: bytes
    lead: int
    copies: int


class Suffix(NamedTuple):
    """A suffix array entry."""

    content: bytes
    segment: int
    offset: int
    before: int


def common_prefix(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(a), len(b))
    differing_bits = (int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length()
    return size - (differing_bits + 7) // 8


def build_suffix_array(segments: Sequence[Segment], min_length: int) -> list[Suffix]:
    """Return the sorted suffixes at which a maximal repeat can start.

    Matching substrings in a bucket are at the same offset from the anchor. Scanning left from the
    anchor, each pair of segments diverges at one distance, and a match can only start at those
    distances. A segment with multiple copies is added twice so that it matches itself.
    """
    segment_indices = [
        index for index, s in enumerate(segments) for _ in range(min(s.copies, 2))
    ]
    reversed_prefixes = sorted(
        segments[index].content[: segments[index].lead][::-1]
        for index in segment_indices
    )
    distances = set(
        itertools.starmap(common_prefix, itertools.pairwise(reversed_prefixes))
    )
    suffixes = []
    for index in segment_indices:
        content, anchor_offset, _ = segments[index]
        for offset in (anchor_offset - distance for distance in distances):
            if 0 <= offset <= len(content) - min_length:
                prev_byte = content[offset - 1] if offset else LEFT_DIVERSE
                suffixes.append(Suffix(content[offset:], index, offset, prev_byte))
    return sorted(suffixes)


def find_maximal_repeats(
    suffixes: Sequence[Suffix], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (length, start, end) for each maximal repeat, child intervals before their parents.

    The occurrences are ``suffixes[start:end]``. Repeats shorter than ``min_length`` are skipped.
    """
    stack = [[0, 0, LEFT_DIVERSE]]
    for end, suffix in enumerate(suffixes, 1):
        lcp = (
            common_prefix(suffix.content, suffixes[end].content)
            if end < len(suffixes)
            else 0
        )
        lcp = lcp if lcp >= min_length else 0
        start, prev_byte = end - 1, suffix.before
        while lcp < stack[-1][0]:
            length, start, interval_prev_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else LEFT_DIVERSE
            if prev_byte == LEFT_DIVERSE:
                yield length, start, end
        if lcp > stack[-1][0]:
            stack.append([lcp, start, prev_byte])
        elif stack[-1][2] != prev_byte:
            stack[-1][2] = LEFT_DIVERSE
