"""Bucket the suffixes of a byte block by prefix, and compute the anchors (minimizers) that
determine which suffixes of a corpus must be co-located in one block.
"""

from collections.abc import Callable

import numpy as np

from tallyhouse.llm.arrays import chained, run_starts

_Q = 8
# An anchor's position is packed into the low bits of its hash during the sliding-window minimum.
_POSITION_MASK = np.uint64(2**24 - 1)
MAX_ANCHORED_BYTES = 2**24


def bucket_pointers(data: bytes, depth: int) -> np.ndarray:
    """Return each suffix's bucket offset in the suffix array sorted by the first ``depth`` bytes.

    Two suffixes of at least ``depth`` bytes share a pointer if and only if their first ``depth``
    bytes are equal. This is bucket-pointer refinement (Schürmann and Stoye, 2007). Suffixes are
    first bucketed by their leading q-gram. Each pass then sorts every non-singleton bucket by the
    previous pass's pointers for the suffixes at an offset, which doubles the sorted depth.
    """
    size, sorted_depth = len(data), min(_Q, depth)
    # Pointers are 1-based here, with 0 reserved for suffixes past the end.
    pointers = np.zeros(size + depth, np.int64)
    suffixes = np.arange(size)
    ranks = np.arange(1, size + 1)
    keys = _q_grams(data, sorted_depth)
    while len(suffixes):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        bucket_starts = run_starts(keys[order])
        bucket_sizes = np.diff(bucket_starts, append=len(suffixes))
        new_pointers = np.repeat(ranks[bucket_starts], bucket_sizes)
        pointers[suffixes] = new_pointers
        if sorted_depth == depth:
            break
        needs_refinement = np.repeat(bucket_sizes > 1, bucket_sizes)
        suffixes = suffixes[needs_refinement]
        ranks = ranks[needs_refinement]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = new_pointers[needs_refinement] << 32 | pointers[suffixes + offset]
        sorted_depth += offset
    return pointers[:size] - 1


def anchored_runs(
    data: bytes, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the sliding windows of ``data`` into consecutive runs with the same anchor.

    A window's anchor is its minimizer: the minimum hash over its ``anchor_bytes``-byte substrings.
    Identical windows therefore share an anchor regardless of position. Returns each run's anchor,
    the offset of its first window, and its number of distinct anchor positions.
    """
    q = min(_Q, anchor_bytes)
    grams = _q_grams(data, q)[: len(data) - q + 1]
    hashes = chained(_widen_windows(chained(grams, 1), q, anchor_bytes, chained), 0)
    indexed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _widen_windows(
        indexed_hashes, 1, window - anchor_bytes + 1, np.minimum
    )
    changes = run_starts(minimizers)
    anchors = hashes[minimizers[changes] & _POSITION_MASK]
    starts = run_starts(anchors)
    return (
        anchors[starts].view(np.int64),
        changes[starts],
        np.diff(starts, append=len(changes)),
    )


def _q_grams(data: bytes, q: int) -> np.ndarray:
    """Encode the ``q`` bytes at each position as an integer, zero-padded past the end."""
    words = np.ndarray(len(data), ">u8", data + bytes(8), strides=(1,))
    return words >> np.uint64(64 - 8 * q)


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` items by doubling."""
    while width < target_width:
        offset = min(width, target_width - width)
        values = combine(values[:-offset], values[offset:])
        width = width + offset
    return values
