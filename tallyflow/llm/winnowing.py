"""Fingerprint sliding windows so that equal windows get equal keys and adjacent windows usually share a key.

Implements winnowing (Schleimer et al., 2003). A window's anchor is the position of the minimum k-gram hash in its first
half, and its key is the hash of the half window starting at the anchor. Both depend only on the window's bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tallyflow.llm.batches import flatten_to_bytes, lengths_to_indices, flag_run_starts

# Caps the range length so that periodic text, whose windows all share one key, is still split.
MAX_RANGE_WINDOWS = 4096

# Approximate number of ranges covering each byte, since the anchor changes every quarter window on average.
RANGES_PER_BYTE = 5

_CHUNK_WINDOWS = 1 << 16
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PLACE_MASK = np.uint64((1 << 32) - 1)


class Ranges(NamedTuple):
    """Runs of `windows` consecutive windows, each beginning at offset `start` of a `text`.

    A range can contain duplicate windows only if it has multiple `anchors`.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    anchors: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_anchor_changes(
    data: bytes, length: int, key_span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, and the new anchor at each."""
    padded = data + bytes(8)
    num_candidates = length - key_span + 1
    num_windows = len(data) - length + 1
    gram_mask = np.uint64((1 << 8 * min(key_span, 8)) - 1)
    changes = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    for chunk_start in range(0, num_windows, _CHUNK_WINDOWS):
        num_grams = min(_CHUNK_WINDOWS, num_windows - chunk_start) + num_candidates - 1
        grams = np.ndarray(num_grams, "<u8", padded, chunk_start, (1,)) & gram_mask
        minima = _sliding_minimum(
            grams * _MULTIPLIER & ~_PLACE_MASK | np.arange(num_grams, dtype=np.uint64),
            num_candidates,
        )
        change_idx = np.flatnonzero(flag_run_starts(minima))
        changes.append(chunk_start + change_idx)
        anchors.append(
            chunk_start + (minima[change_idx] & _PLACE_MASK).astype(np.int64)
        )
    is_new_anchor = flag_run_starts(np.concatenate(anchors))
    return (
        np.concatenate(changes)[is_new_anchor],
        np.concatenate(anchors)[is_new_anchor],
    )


def compute_keyed_ranges(texts: pa.Array, length: int) -> Ranges:
    """Group all windows of `length` bytes into ranges that share a key. Windows never cross text boundaries."""
    data, offsets = flatten_to_bytes(texts)
    key_span = (length + 1) // 2
    changes, anchors = _find_anchor_changes(data, length, key_span)
    keys = np.array(
        [
            xxhash.xxh3_64_intdigest(data[pos : pos + key_span])
            for pos in anchors.tolist()
        ],
        np.uint64,
    )

    bounds = np.union1d(changes[flag_run_starts(keys)], offsets)
    run_idx, chunk_idx = lengths_to_indices(-(-np.diff(bounds) // MAX_RANGE_WINDOWS))
    starts = bounds[run_idx] + chunk_idx * MAX_RANGE_WINDOWS
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, len(data))[1:], offsets[text_idx + 1] - length + 1
    )
    text_idx, starts, ends = (
        values[ends > starts] for values in (text_idx, starts, ends)
    )
    first = np.searchsorted(changes, starts, "right") - 1
    last = np.searchsorted(changes, ends) - 1
    return Ranges(
        text_idx,
        starts - offsets[text_idx],
        ends - starts,
        keys[first].view(np.int64),
        last - first + 1,
    )
