"""Split texts into spans so that identical byte windows get the same key.

A window's anchor is its minimiser (Roberts et al., 2004): the substring that sorts first in
a pseudo-random order. It depends only on the window's contents, and adjacent windows usually
share it. A span is a run of consecutive windows with the same anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from mapseam.functions.kernels import run_start_mask
from mapseam.llm.ragged import Ragged
from mapseam.llm.suffix_sort import sliding_byte_view

# Periodic text keeps the same anchor indefinitely, so spans are capped at about this length.
_MAX_WINDOWS = 1024
_BLOCK_WINDOWS = 1 << 14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BITS = np.uint64(0xFFFFFFFF)


class AnchorSpans(NamedTuple):
    """Ranges ``start .. stop`` of window offsets in the text ``owner``, with their anchor hash.

    ``recurs`` is true if a span's windows take that anchor from more than one position. Only
    such spans can contain duplicate windows.
    """

    owner: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_anchor_spans(text: Ragged, length: int, anchor_bytes: int) -> AnchorSpans:
    """Group all windows of ``length`` bytes into spans, using anchors of at least eight bytes."""
    if len(text.values) < length or np.diff(text.offsets).max() < length:
        return AnchorSpans(*np.empty((4, 0), np.int64), np.empty(0, bool))
    words = sliding_byte_view(text.values, "<u8")
    change_points, positions = _find_anchor_positions(
        words, len(text.values) - length + 1, length - anchor_bytes + 1
    )
    start_limits = np.maximum(text.offsets[1:] - length + 1, text.offsets[:-1])
    bounds = np.sort(np.concatenate([change_points, text.offsets, start_limits]))
    start, stop = bounds[:-1], bounds[1:]
    start, stop = start[start < stop], stop[start < stop]
    doc_index = text.owners(start)
    in_bounds = start < start_limits[doc_index]
    doc_index = doc_index[in_bounds]
    start = start[in_bounds]
    stop = stop[in_bounds]
    anchor_pos = positions[np.searchsorted(change_points, start, "right") - 1]
    anchor_hash = np.zeros(len(anchor_pos), np.uint64)
    for offset in (*range(0, anchor_bytes - 8, 8), anchor_bytes - 8):
        anchor_hash = (anchor_hash ^ words[anchor_pos + offset]) * _HASH_MULTIPLIER
        anchor_hash ^= anchor_hash >> 29
    start = start - text.offsets[doc_index]
    stop = stop - text.offsets[doc_index]
    first = np.flatnonzero(
        run_start_mask(doc_index, anchor_hash, start // _MAX_WINDOWS)
    )
    last = np.r_[first[1:], len(doc_index)] - 1
    anchor_hash = anchor_hash[first].view(np.int64)
    return AnchorSpans(
        doc_index[first], start[first], stop[last], anchor_hash, first != last
    )


def _find_anchor_positions(
    words: np.ndarray, num_windows: int, num_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows where the anchor changes and its new positions (leftmost on ties)."""
    change_points, positions, previous = [], [], -1
    for base in range(0, num_windows, _BLOCK_WINDOWS):
        end = min(base + _BLOCK_WINDOWS, num_windows) + num_candidates - 1
        keys = (words[base:end] * _HASH_MULTIPLIER) & ~_LOW_BITS | np.arange(
            base, end, dtype=np.uint64
        )
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        min_positions = (keys & _LOW_BITS).view(np.int64)
        changed = np.flatnonzero(
            np.r_[min_positions[0] != previous, min_positions[1:] != min_positions[:-1]]
        )
        change_points.append(base + changed)
        positions.append(min_positions[changed])
        previous = min_positions[-1]
    return np.concatenate(change_points), np.concatenate(positions)
