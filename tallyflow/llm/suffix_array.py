"""NumPy suffix array construction for a single shard of text."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyflow.llm.batches import flag_run_starts

# The initial sort key packs as many symbols as fit in this many bits. End of text counts as a symbol.
_KEY_BITS = 63

_LANE_BYTES = 64
_LONG_STRIDE = 128


def build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of a sequence of bytes or word IDs, and its inverse (the rank of each suffix).

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes that share a prefix of length `depth` form a group, and
    sorting a group by the ranks at that offset doubles the depth. Singleton groups are skipped in later iterations.
    """
    size = len(text)
    symbol_bits = (int(text.max(initial=255)) + 1).bit_length()
    depth = _KEY_BITS // symbol_bits
    symbols = np.concatenate([text + np.int64(1), np.zeros(depth, np.int64)])
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + size]

    suffix_array = np.arange(size)
    active = np.arange(size)
    rank = np.full(size + 1, -1, np.int32)
    while len(active):
        sort_idx = np.argsort(keys)
        suffix_array[active] = starts = suffix_array[active][sort_idx]
        is_group_start = flag_run_starts(keys[sort_idx])
        rank[starts] = group = np.maximum.accumulate(active * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        active = active[is_tied]
        keys = group[is_tied] * (size + 1) + rank[starts[is_tied] + depth]
        depth *= 2
    return suffix_array, rank[:size]


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, rank: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, capped at `limit`.

    Follows Kasai et al. (2001): in text order the LCP decreases by at most one, so each comparison resumes where the
    previous one ended. The text is split into lanes that advance in lockstep.
    """
    size = len(text)
    # Pad with distinct sentinels so that every comparison stops at the end of the text.
    padded = np.concatenate([text, np.arange(-_LONG_STRIDE, 0, dtype=np.int16)])
    windows = sliding_window_view(padded, _LONG_STRIDE)
    predecessors = np.concatenate([[size], suffix_array[:-1]])
    lcp = np.zeros(size, np.int32)
    length = np.zeros(-(-size // _LANE_BYTES), np.int64)
    for step in range(min(_LANE_BYTES, size)):
        curr = np.arange(step, size, _LANE_BYTES)
        prev = predecessors[rank[curr]]
        length = np.maximum(length[: len(curr)] - 1, 0)
        active = np.flatnonzero(padded[curr + length] == padded[prev + length])
        stride = 8
        while len(active):
            mismatch = (
                windows[curr[active] + length[active], :stride]
                != windows[prev[active] + length[active], :stride]
            )
            first_mismatch = mismatch.argmax(1)
            is_equal = ~mismatch[np.arange(len(active)), first_mismatch]
            length[active] += np.where(is_equal, stride, first_mismatch)
            active = active[is_equal & (length[active] < limit)]
            stride = _LONG_STRIDE
        lcp[rank[curr]] = length = np.minimum(length, limit)
    return lcp


def group_equal_windows(
    text: np.ndarray, is_start: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flagged starts in suffix order and their zero-based IDs, one ID per distinct `length`-symbol window."""
    suffix_array, rank = build_suffix_array(text)
    group_ids = np.cumsum(build_lcp_array(text, suffix_array, rank, length) < length)
    mask = is_start[suffix_array]
    return suffix_array[mask], np.cumsum(flag_run_starts(group_ids[mask])) - 1
